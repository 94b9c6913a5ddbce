"""Tests for language identification. Languages are synthetic except in the sample tables."""

import collections
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from idlewatch.llm import jobs
from idlewatch.llm.language import (
    bundle_text_vectors,
    fit_profiles,
    identify_languages,
    letter_hypervectors,
)
from idlewatch.llm.tables import read_table
from tests.llm import corpus


def compute_reference_vector(text: str, dimensions: int) -> np.ndarray:
    letters = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    padded = f" {letters} "
    total = np.zeros(dimensions)
    for trigram, count in collections.Counter(
        zip(padded, padded[1:], padded[2:])
    ).items():
        signs = 1 - 2 * letter_hypervectors(
            np.array([*map(ord, trigram)]), dimensions
        ).astype(int)
        trigram_vector = np.prod(
            [np.roll(sign, shift) for shift, sign in enumerate(signs)], axis=0
        )
        total += round(count**0.5) * trigram_vector
    return total


def test_bundled_vectors_match_reference():
    texts = [
        "Ab, ab  AB!",
        "",
        "a",
        "12 ?",
        "ba",
        "Größe 漢字",
        corpus.make_random_text(1, 700),
        "x",
    ]
    vectors = bundle_text_vectors(pa.array(texts), np.arange(len(texts)), 128)
    np.testing.assert_array_equal(
        vectors, [compute_reference_vector(text, 128) for text in texts]
    )
    np.testing.assert_array_equal(
        bundle_text_vectors(pa.array(texts), np.arange(len(texts)) % 2, 128),
        [vectors[::2].sum(axis=0), vectors[1::2].sum(axis=0)],
    )


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 100])
def test_vectors_are_independent_of_chunk_size(monkeypatch, piece_bytes):
    texts = pa.array(
        [
            " Ab,, ab  AB!? Größe 漢 a b " * 9,
            corpus.make_random_text(1, 90, "ab"),
            "12",
            None,
        ]
    )
    expected = bundle_text_vectors(texts, np.arange(len(texts)), 128)
    monkeypatch.setattr("idlewatch.llm.language._SLICE_BYTES", piece_bytes)
    np.testing.assert_array_equal(
        bundle_text_vectors(texts, np.arange(len(texts)), 128), expected
    )


def test_job_matches_reference_without_training_on_held_out_data(spark, tmp_path):
    alphabets = {"first": "abcdeo", "second": "cdefgo", "third": "αβγδεο"}
    langs = [*alphabets] * 8
    texts = [
        corpus.make_random_text(n, 12, alphabets[lang]) for n, lang in enumerate(langs)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(len(texts))]
    labels = np.where(held_out, "misleading", langs)
    source = corpus.write_tables(
        tmp_path, documents=corpus.table(texts, lang=labels.tolist())
    )
    vectors = np.array([compute_reference_vector(text, 2048) for text in texts])
    prototypes = np.array([vectors[labels == lang].sum(axis=0) for lang in alphabets])
    norm_products = np.outer(
        *(np.linalg.norm(matrix, axis=1) for matrix in (vectors, prototypes))
    )
    rows = corpus.collect_by_id(jobs.document_languages(spark, source))
    for n, cosines in enumerate(vectors @ prototypes.T / norm_products):
        assert rows[n]["lang_pred"] == [*alphabets][cosines.argmax()]
        assert rows[n]["score"] == pytest.approx(cosines.max())


def test_prediction_uses_full_text_and_breaks_ties_by_name(spark):
    alphabets = {"latin": "abcdeo", "greek": "αβγδεο", "twin": "αβγδεο"}
    texts = [corpus.make_random_text(1, 300, letters) for letters in alphabets.values()]
    training_docs = corpus.documents(
        spark, [*texts, "zzz", "1"], lang=[*alphabets, None, "digits"]
    )
    profiles = fit_profiles(training_docs)
    assert profiles.languages == ["greek", "latin", "twin"]

    mostly_greek = f"{corpus.make_random_text(2, 3000, 'abcdeo')} {corpus.make_random_text(3, 30_000, 'ΑΒΓΔΕΟ')}"
    docs = corpus.documents(
        spark,
        [corpus.make_random_text(4, 20, "abcdeo"), mostly_greek, None, "", "4 😀"],
    )
    rows = corpus.collect_by_id(identify_languages(docs, profiles))
    assert [rows[n]["lang_pred"] for n in range(5)] == [
        "latin",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert rows[0]["margin"] > 0.3 and rows[1]["margin"] == 0 and rows[2]["score"] == 0


def test_job_is_accurate_on_held_out_documents(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    predictions = (
        jobs.document_languages(spark, medium_tables).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_saved_profiles_reproduce_predictions_on_unlabeled_corpus(
    spark, small_tables, tmp_path
):
    models_dir = str(tmp_path / "models")
    subset = (
        read_table(spark, small_tables, "documents").where("doc_id % 3 = 0").toPandas()
    )
    unlabeled_source = corpus.write_tables(
        tmp_path, documents=corpus.table(subset.text, subset.doc_id)
    )
    jobs.document_languages(spark, unlabeled_source, output=models_dir)
    assert (
        jobs.document_languages(spark, unlabeled_source, models=models_dir)
        .where("score > 0")
        .isEmpty()
    )

    fitted_rows = corpus.collect_by_id(
        jobs.document_languages(spark, small_tables, output=models_dir)
    )
    loaded_rows = corpus.collect_by_id(
        jobs.document_languages(spark, unlabeled_source, models=models_dir)
    )
    assert loaded_rows == {n: fitted_rows[n] for n in subset.doc_id}


def test_handles_edge_case_rows_and_columns(spark):
    docs = corpus.make_edge_case_documents(spark)
    untrained_predictions = identify_languages(docs, fit_profiles(docs))
    assert untrained_predictions.where("lang_pred = 'und' AND score = 0").count() == 7
    texts = corpus.make_edge_case_texts()
    labeled_docs = corpus.documents(spark, texts, lang=["odd"] * len(texts))
    profiles = fit_profiles(labeled_docs)
    assert (
        identify_languages(labeled_docs, profiles).where("lang_pred = 'odd'").count()
        == len(texts) - 4
    )
    assert identify_languages(docs.limit(0), profiles).count() == 0
