"""Tests for benchmark decontamination, using synthetic benchmark items."""

import math
import operator

import numpy as np
import pytest

from idlewatch.llm import jobs
from idlewatch.llm.decontamination import flag_contaminated
from idlewatch.llm.simhash import HammingIndex, SlidingSimHash
from idlewatch.llm.tables import SCHEMAS, read_table
from tests.llm import corpus


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMAS["benchmark"]).coalesce(
        1
    )


@pytest.mark.parametrize("width", [1, 13, 255, 301])
def test_sliding_simhash_matches_bitwise_majority(width):
    features = np.random.default_rng(1).integers(
        0, 2**64, 1500, np.uint64
    ) | np.uint64(5)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    expected = [
        sum(
            1 << bit
            for bit, n in enumerate(bits[i : i + width].sum(axis=0))
            if 2 * n > width
        )
        for i in range(len(features) - width + 1)
    ]
    assert SlidingSimHash(features, width).windows(width).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, count % 14, replace=False))
        for count in range(5000)
    ]
    queries = rng.choice(fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    np.testing.assert_array_equal(
        HammingIndex.of(fingerprints, radius).search(queries), expected
    )


def test_detects_copies_of_any_length_at_any_offset(spark):
    items = [
        corpus.make_random_text(("item", size), size)
        for size in (*range(1, 70), 300, 9000)
    ]
    offsets = [8170 + 3 * n if n % 8 == 0 else n % 3 * 10 for n in range(len(items))]
    copies = [item.upper().replace(" ", ",  ") for item in items]
    texts = [
        f"{corpus.make_random_text(n, offset)}\n{copy}! {corpus.make_random_text(-n, n % 2 * 9)}"
        for n, (copy, offset) in enumerate(zip(copies, offsets))
    ]
    docs = corpus.documents(spark, texts + corpus.make_edge_case_texts())
    rows = corpus.collect_by_id(
        flag_contaminated(docs, make_benchmark_df(spark, items), block_bytes=1 << 18)
    )
    for n, (item, offset) in enumerate(zip(items, offsets)):
        match = {
            "item_id": n,
            "similarity": 1,
            "first_word": offset,
            "n_words": len(item.split()),
        }
        assert rows[n]["matches"] == [match | {"whole": True}]
    assert sum(row["contaminated"] for row in rows.values()) == len(items)


def test_reports_exact_weighted_similarity_for_edited_copies(spark):
    template = corpus.make_random_text("template", 12)
    items = [
        f"{template} {corpus.make_random_text(('item', n), 25 + n)}" for n in range(60)
    ]
    copies = [corpus.edited(item, 1 + n % 3, n) for n, item in enumerate(items)]
    texts = [
        f"{corpus.make_random_text(n, 30)} {c} {corpus.make_random_text(-n, 30)}"
        for n, c in enumerate(copies)
    ]
    fragments = [
        " ".join(items[0].split()[:18]),
        " ".join(items[0].split()[18:]),
        template,
    ]
    docs = corpus.documents(spark, texts + fragments).sort("doc_id").coalesce(1)
    rows = corpus.collect_by_id(
        flag_contaminated(docs, make_benchmark_df(spark, items))
    )

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def sum_weights(shingle_set):
        return sum(
            math.log1p(1 if s in shingles(template) else len(items))
            for s in shingle_set
        )

    similarities = [
        sum_weights(shingles(i) & shingles(c)) / sum_weights(shingles(i))
        for i, c in zip(items, copies)
    ]
    expected_ids = {
        n for n, similarity in enumerate(similarities) if similarity >= 0.75
    }
    flagged_ids = {n for n, row in rows.items() if row["contaminated"]}
    assert (
        flagged_ids <= expected_ids
        and len(flagged_ids) >= 0.9 * len(expected_ids)
        and 30 < len(expected_ids) < len(items)
    )
    for n in flagged_ids:
        (match,) = rows[n]["matches"]
        window = shingles(
            " ".join(texts[n].split()[match["first_word"] :][: match["n_words"]])
        )
        similarity = sum_weights(shingles(items[n]) & window) / sum_weights(
            shingles(items[n])
        )
        assert (match["item_id"], match["similarity"]) == (n, pytest.approx(similarity))


def test_short_item_requires_all_words_even_in_long_document(spark):
    texts = [
        "So, who wrote Hamlet first?",
        "Who wrote Macbeth first?",
        "Who wrote Hamlet",
        "first",
    ]
    docs = corpus.documents(
        spark, [*texts, f"{corpus.make_random_text(1, 80_000)} {texts[0]}"]
    )
    docs = corpus.add_conflicting_columns(
        docs.sort("doc_id").coalesce(1), ["contaminated"]
    )
    flagged = flag_contaminated(
        docs, make_benchmark_df(spark, ["Who wrote Hamlet first?", "?!"])
    )
    assert [row.doc_id for row in flagged.where("contaminated").collect()] == [0, 4]


def test_long_item_line_matches_unless_shared_across_items(spark):
    instruction = corpus.make_random_text(1, 12)
    question = corpus.make_random_text(2, 9)
    answer = corpus.make_random_text(3, 6)
    items = [
        f"{instruction}\n{question}\n{answer}",
        f"{instruction}\n{corpus.make_random_text(4, 9)}",
    ]
    parts = (instruction, answer, f"{question}\n{answer}", items[0])
    docs = corpus.documents(
        spark, [f"{corpus.make_random_text(5, 40)} {part}" for part in parts]
    )
    rows = corpus.collect_by_id(
        flag_contaminated(docs, make_benchmark_df(spark, items))
    )
    get_match_fields = operator.itemgetter("item_id", "whole", "n_words")
    actual = [list(map(get_match_fields, rows[n]["matches"])) for n in range(4)]
    assert actual == [[], [], [(0, False, 9)], [(0, True, 27)]]


def test_detects_copies_with_unicode_punctuation_and_cjk_text(spark):
    items = [
        'Who said "it\'s a well-known fact" in 1901...?',
        "河的长度是多少,它流过哪些城市?",
    ]
    texts = [
        "Quiz: «Who\N{NO-BREAK SPACE}said “it’s a well–known fa\N{SOFT HYPHEN}ct” in 1901…?»",
        "今天的问题：河的长度是多少，它流过哪些城市？请回答。",
        "今天的问题：山的高度是多少，它在哪个国家？请回答。",
    ]
    flagged = flag_contaminated(
        corpus.documents(spark, texts), make_benchmark_df(spark, items)
    )
    rows = corpus.collect_by_id(
        flagged.select("doc_id", "matches.item_id", "matches.similarity")
    )
    assert [rows[n]["item_id"] for n in range(3)] == [[0], [1], []]
    assert rows[0]["similarity"] == rows[1]["similarity"] == [1]


def test_multi_block_benchmark_matches_single_block(spark):
    items = [corpus.make_random_text(("item", n), 20) for n in range(12)]
    docs = corpus.documents(
        spark, [" ".join(items), items[3], corpus.make_random_text(1, 50), None]
    )
    benchmark = make_benchmark_df(spark, items)
    rows = corpus.collect_by_id(flag_contaminated(docs, benchmark, block_bytes=30_000))
    assert rows == corpus.collect_by_id(flag_contaminated(docs, benchmark))
    assert [match["item_id"] for match in rows[0]["matches"]] == list(range(12))


def test_scans_corpus_once_without_shuffle(spark, medium_tables):
    tables = (
        read_table(spark, medium_tables, name) for name in ("documents", "benchmark")
    )
    contaminated = flag_contaminated(*tables).where("contaminated")
    plan = contaminated._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "Join" not in plan


def test_job_flags_documents_containing_benchmark_items(spark, medium_tables):
    def normalize(text):
        return " ".join((text or "").lower().split())

    items = [
        normalize(row.text)
        for row in read_table(spark, medium_tables, "benchmark").collect()
    ]
    docs = read_table(spark, medium_tables, "documents").collect()
    rows = corpus.collect_by_id(jobs.benchmark_contamination(spark, medium_tables))
    expected = {
        doc.doc_id: any(map(normalize(doc.text).__contains__, items)) for doc in docs
    }
    assert {n: row["contaminated"] for n, row in rows.items()} == expected
    assert any(expected.values())


def test_handles_edge_case_rows_and_columns(spark):
    docs = corpus.make_edge_case_documents(spark)
    conflicting_docs = corpus.add_conflicting_columns(docs, ["matches"])
    rows = [(1, corpus.make_random_text(3, 20))] * 2 + [
        (None, corpus.make_random_text(4, 20)),
        (2, None),
        (3, "a"),
    ]
    benchmark = corpus.add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["benchmark"])
    )
    flagged = flag_contaminated(conflicting_docs, benchmark)

    assert (
        flagged.columns == [*docs.columns, "matches", "contaminated"]
        and flagged.count() == 7
    )
    assert {row.text for row in flagged.where("contaminated").collect()} == {
        corpus.make_random_text(3, 60),
        corpus.make_random_text(4, 60),
    }
    assert (
        flag_contaminated(docs, benchmark.limit(0)).where("NOT contaminated").count()
        == 7
    )
    assert flag_contaminated(docs.limit(0), benchmark).count() == 0
