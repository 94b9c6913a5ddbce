"""Tests for spelling variant grouping. The misspellings are intentional, synthetic test data."""

import random

import pyarrow as pa
import pytest

from idlewatch.llm import jobs, spelling
from idlewatch.llm.spelling import VariantRule, group_variants, word_occurrences
from idlewatch.llm.tables import read_table
from tests.llm import brute_force, corpus


def make_words_df(spark, words: list[str | None]):
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def assert_matches_brute_force(variants, words: list[str], **rule_kwargs) -> None:
    expected = brute_force.find_spelling_variants(words, **rule_kwargs)
    actual = variants.toArrow().to_pylist()
    assert sorted(actual, key=lambda row: row["word"]) == sorted(
        expected, key=lambda r: r["word"]
    )


def test_forms_ties_and_chains_match_hand_computed_values(spark):
    counts = {
        "Committee": 2000,
        "commitee": 200,
        "comitee": 20,
        "comitex": 2,
        "comiteé": 3,
        "zebrasa": 20,
        "zebrasÀ": 20,
        "zebrasz": 2,
        "zebras": 500,
        "zebrasq": 1,
    }
    docs = corpus.documents(
        spark, [f"{word}-" * count for word, count in counts.items()]
    )
    assert sorted(group_variants(word_occurrences(docs)).collect()) == [
        ("comitee", "commitee", "committee", 20, 3, 200),
        ("comitex", "comitee", "committee", 2, 2, 20),
        ("comiteé", None, "comiteé", 3, 2, None),
        ("commitee", "committee", "committee", 200, 2, 2000),
        ("committee", None, "committee", 2000, 1, None),
        ("zebrasa", None, "zebrasa", 20, 2, None),
        ("zebrasz", "zebrasa", "zebrasa", 2, 2, 20),
        ("zebrasÀ", None, "zebrasÀ", 20, 2, None),
    ]


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_dense_vocabulary_with_long_chains_matches_brute_force(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr("idlewatch.operators.joins.BROADCAST_VALUES", broadcast_values)
    rng = random.Random(1)
    words = ["".join(rng.choices("aa$b😀", k=rng.randint(1, 7))) for _ in range(2500)]
    words += [word for n in range(1, 12) for word in ["z" * n] * 2**n]
    rule_kwargs = {"min_length": 1, "min_count": 1, "dominance": 2}
    words_df = make_words_df(spark, [*words, None, "", "a b"])
    assert_matches_brute_force(
        group_variants(words_df, VariantRule(**rule_kwargs)), words, **rule_kwargs
    )


def test_finds_variants_of_long_words_with_bounded_prefixes(spark):
    stem = corpus.make_random_text("long word", 3000, "abc").replace(" ", "")
    words = []
    for size in (62, 63, 64, 65, 66, len(stem) - 1, len(stem)):
        word = stem[:size]
        words += [word] * 20 + [
            word[1:],
            f"{word[:30]}é{word[31:]}",
            f"{word[:9]}xx{word[9:]}",
        ] * 2
    words_df = make_words_df(spark, words)
    assert_matches_brute_force(group_variants(words_df), words)
    rotations = spelling.generate_rotations(spelling.rank_words(words_df))
    assert rotations.selectExpr("max(length(prefix))").first()[0] == 65


def test_handles_edge_case_texts_duplicate_rows_and_extra_columns(spark):
    texts = [
        *corpus.make_edge_case_texts(),
        "ÀÉÎõü×÷ÿ ÀÉÎõü×÷ÿĀ STRASSE straße strasse",
    ] * 2
    docs = corpus.documents(spark, texts, [None] * len(texts))
    docs = corpus.add_conflicting_columns(
        docs, [*corpus.CONFLICTING_COLUMNS, "word", "n", "rank", "form"]
    )
    words = [word for text in texts for word in brute_force.extract_words(text)]
    variants = group_variants(word_occurrences(docs))
    assert_matches_brute_force(variants, words)
    empty_result = group_variants(word_occurrences(docs.limit(0)))
    assert empty_result.isEmpty() and empty_result.dtypes == variants.dtypes
    with pytest.raises(ValueError, match="dominance"):
        VariantRule(dominance=1)


def test_job_matches_brute_force_on_sample_documents(spark, small_tables):
    texts = read_table(spark, small_tables, "documents").toArrow()["text"].to_pylist()
    words = [word for text in texts for word in brute_force.extract_words(text)]
    assert_matches_brute_force(jobs.spelling_variants(spark, small_tables), words)
