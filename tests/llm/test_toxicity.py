"""Tests for k-nearest-neighbour toxicity scoring. The insults are invented words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from idlewatch.llm import jobs
from idlewatch.llm.block_max import BlockMaxIndex, SparseVectors
from idlewatch.llm.tables import read_table
from idlewatch.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_platt_scaling,
    fit_toxicity,
    score_toxicity,
)
from tests.llm import brute_force, corpus

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_random_vectors(
    seed: int, count: int, rate: float
) -> tuple[SparseVectors, np.ndarray]:
    rng, n_terms = np.random.default_rng(seed), 80
    counts = rng.poisson(rate / np.arange(1, n_terms + 1), (count, n_terms))
    sparse = SparseVectors(count, *np.nonzero(counts), counts[counts > 0])
    sparse = sparse.tf_idf(np.log(np.arange(3, n_terms + 3)))
    dense = np.zeros(counts.shape)
    dense[sparse.rows, sparse.terms] = sparse.weights
    return sparse, dense


@pytest.mark.parametrize(
    "k, rate, share_read", [(1, 0.7, 0.2), (15, 0.7, 0.2), (15, 8, 1.01)]
)
def test_pruned_search_matches_brute_force_including_ties(k, rate, share_read):
    (examples, dense_examples), (queries, dense_queries) = (
        make_random_vectors(seed, count, rate) for seed, count in ((1, 4000), (2, 300))
    )
    nearest, cosines, block_visits = BlockMaxIndex(examples, 80, block_size=16).nearest(
        queries, k
    )

    exact_cosines = np.rint(dense_queries @ dense_examples.T * 2**30) / 2**30
    top_k = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :k]
    top_k_cosines = np.take_along_axis(exact_cosines, top_k, axis=1)
    np.testing.assert_array_equal(cosines, top_k_cosines)
    np.testing.assert_array_equal(nearest, np.where(top_k_cosines > 0, top_k, -1))
    assert block_visits < share_read * 300 * 4000 / 16


@pytest.mark.parametrize("emphasis", [0, 8])
def test_neighbours_and_scores_match_python_reference(spark, small_tables, emphasis):
    tables = (
        read_table(spark, small_tables, name).toPandas()
        for name in ("documents", "labels")
    )
    corpus_pdf = (
        next(tables)
        .drop_duplicates("text")
        .merge(next(tables), "left")
        .set_index("doc_id")
    )
    labels = corpus_pdf.toxic.dropna().astype(int).to_dict()
    unseen_texts = {-1: "qqqq zzzz", -2: "", -3: " ".join(corpus_pdf.text[:60]) * 6}
    texts = corpus_pdf.text.to_dict() | unseen_texts
    docs = corpus.documents(spark, texts.values(), texts)
    settings = ToxicitySettings(neighbours=5, emphasis=emphasis)
    model = fit_toxicity(
        docs, spark.createDataFrame(list(labels.items()), LABELS_SCHEMA), settings
    )

    vectors = brute_force.tf_idf_vectors(texts, labels, emphasis)
    for doc_id, row in corpus.collect_by_id(score_toxicity(docs, model)).items():
        query = vectors[doc_id]
        cosines = {
            n: sum(w * query.get(term, 0) for term, w in vectors[n].items())
            for n in labels
        }
        nearest = sorted(filter(cosines.get, labels), key=lambda n: (-cosines[n], n))[
            :5
        ]
        assert row["evidence"] == [
            {
                "example_id": n,
                "similarity": pytest.approx(cosines[n], abs=1e-8),
                "toxic": labels[n],
            }
            for n in nearest
        ]
        weights = np.array([(cosines[n] / 0.03) ** 2 for n in nearest])
        vote = weights @ [labels[n] for n in nearest] / (1 + weights.sum())
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-model.curve @ [1, vote])), abs=1e-6
        )
        assert doc_id not in (-1, -2) or not row["evidence"]


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    docs, labels = (
        read_table(spark, small_tables, n).toPandas() for n in ("documents", "labels")
    )
    labels["toxic"] ^= np.int32(
        [zlib.crc32(str(n).encode()) % 5 == 0 for n in labels.doc_id]
    )
    flipped_source = corpus.write_tables(
        tmp_path, documents=pa.table(docs), labels=pa.table(labels)
    )
    scores = [
        corpus.collect_by_id(jobs.toxicity_scores(spark, source))
        for source in (small_tables, flipped_source)
    ]
    assert scores[0] == scores[1]


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(3)
    votes = rng.random(20_000)
    labels = rng.random(len(votes)) < 1 / (1 + np.exp(4 - 7 * votes))
    np.testing.assert_allclose(
        fit_platt_scaling(votes, labels.astype(int)), [-4, 7], atol=0.2
    )
    assert np.isfinite(
        fit_platt_scaling(np.array([0.0] * 500 + [0.9]), np.array([0] * 500 + [1]))
    ).all()


def test_detects_unseen_inflections_at_end_of_long_texts(spark):
    def make_text(n: int) -> str:
        insults = [
            f"{stem}{corpus.make_random_text((stem, n), 1)[:2]}"
            for stem in ("grobnik", "Zlurf")
        ]
        return " ".join(
            [
                corpus.make_random_text(n, 20_000 if n >= 395 else 60),
                *insults * 3 * (n % 5 == 0),
            ]
        )

    docs = corpus.documents(spark, map(make_text, range(400)))
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity(docs, labels, ToxicitySettings(max_examples=200))
    rows = corpus.collect_by_id(score_toxicity(docs, model))

    assert len(model.example_ids) == 200
    for n in range(300, 400):
        assert rows[n]["score"] > 0.8 if n % 5 == 0 else rows[n]["score"] < 0.1
        if n % 5 == 0:
            assert [neighbour["toxic"] for neighbour in rows[n]["evidence"]] == [1] * 15
        else:
            assert all(
                neighbour["similarity"] < 0.05 for neighbour in rows[n]["evidence"]
            )
        assert all(
            neighbour["toxic"] == (neighbour["example_id"] % 5 == 0)
            for neighbour in rows[n]["evidence"]
        )
    assert corpus.collect_by_id(score_toxicity(docs.repartition(7), model)) == rows


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, medium_tables):
    scores = jobs.toxicity_scores(spark, medium_tables)
    scores_pdf = scores.join(
        read_table(spark, medium_tables, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(scores_pdf) == read_table(spark, medium_tables, "documents").count()
    held_out = scores_pdf[scores_pdf.held_out].dropna()
    assert (held_out.predicted == held_out.toxic).mean() > max(
        0.95, 1 - held_out.toxic.mean()
    )
    assert ((held_out.score - held_out.toxic) ** 2).mean() < held_out.toxic.var() / 2


def test_saved_model_reproduces_scores_on_unlabelled_corpus(
    spark, medium_tables, tmp_path
):
    model_dir = str(tmp_path / "models")
    original_scores = corpus.collect_by_id(
        jobs.toxicity_scores(spark, medium_tables, output=model_dir)
    )
    subset = (
        read_table(spark, medium_tables, "documents").where("doc_id % 3 = 0").toArrow()
    )
    unlabelled_source = corpus.write_tables(tmp_path, documents=subset)
    subset_scores = corpus.collect_by_id(
        jobs.toxicity_scores(spark, unlabelled_source, models=model_dir)
    )
    assert subset_scores == {
        n: original_scores[n] for n in subset["doc_id"].to_pylist()
    }
    assert any(row["predicted"] for row in subset_scores.values())


def test_handles_edge_case_rows_and_columns(spark, tmp_path):
    docs = corpus.make_edge_case_documents(spark)
    rows = [(1, 0), (1, 1), (2, 0), (3, 0), (3, None), (None, 1), (9, 1), (2, 7)]
    labels = spark.createDataFrame(rows, LABELS_SCHEMA)
    model = fit_toxicity(docs, corpus.add_conflicting_columns(labels, ["text", "fold"]))
    assert (model.example_ids.tolist(), model.labels.tolist()) == (
        [1, 2, 2, 3],
        [1, 0, 0, 0],
    )
    assert score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == 7
    edge_case_docs = corpus.documents(spark, corpus.make_edge_case_texts())
    assert (
        score_toxicity(edge_case_docs, model).where("score BETWEEN 0 AND 1").count()
        == edge_case_docs.count()
    )

    fit_toxicity(docs.limit(0), labels.limit(0)).save(spark, str(tmp_path))
    empty_model = ToxicityModel.load(spark, str(tmp_path))
    assert (
        score_toxicity(docs, empty_model)
        .where("score = 0 AND size(evidence) = 0")
        .count()
        == 7
    )
    assert score_toxicity(docs.limit(0), model).count() == 0
