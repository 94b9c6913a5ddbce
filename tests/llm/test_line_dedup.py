"""Tests for line deduplication backed by an LSM-style index of sorted runs."""

import pyarrow.parquet as pq
import pytest

from idlewatch.llm.line_dedup import LineIndex, LineRule, remove_frequent_lines
from idlewatch.sources import paths
from tests.llm import corpus


def collect_texts(df) -> list[str]:
    return [row["text"] for _, row in sorted(corpus.collect_by_id(df).items())]


def test_counts_are_preserved_across_compaction_reopen_and_replay(spark, tmp_path):
    def open_index() -> LineIndex:
        return LineIndex(spark, f"{tmp_path}/it's here", LineRule(3), runs_per_level=2)

    batches = [
        corpus.documents(
            spark, [f"Everywhere\nown {n}\npair {n // 2}\nodd {n % 2}"], [n]
        )
        for n in range(5)
    ]
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        open_index().add(batches[batch_id], f"batch {batch_id}")

    manifest = open_index().manifest()
    assert [len(level) for level in manifest.levels] == [1, 0, 1]
    newest_run, oldest_run = open_index().runs(manifest)
    assert sorted(row.documents for row in oldest_run.collect()) == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        4,
    ]
    assert (
        newest_run.count() == 3
    ), "the line that was already frequent is not stored again"
    assert collect_texts(
        open_index().remove_frequent(batches[0].union(batches[1]))
    ) == [
        "own 0\npair 0",
        "own 1\npair 0\nodd 1",
    ]
    for part_file in tmp_path.glob("*/runs/*/*.parquet"):
        hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    execution = newest_run.join(
        oldest_run.hint("merge"), "line_hash", "left_anti"
    )._jdf.queryExecution()
    plan = execution.executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, open_index().folder).manifest()


def test_each_batch_keeps_only_new_lines_even_after_a_crash(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), LineRule(min_documents=1))
    first_batch = corpus.documents(spark, ["a\nb\n\nA ", "b\n\nc"])
    second_batch = corpus.documents(spark, ["c\nd", "d"], [2, 3])
    assert collect_texts(index.keep_first(first_batch, "first")) == ["a\nb\n", "\nc"]

    def fail_publish(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(paths, "publish", fail_publish)
        index.keep_first(second_batch, "second")
    for _ in range(2):
        assert collect_texts(index.keep_first(second_batch, "second")) == ["d", ""]


def test_handles_edge_case_rows_and_columns(spark):
    docs = corpus.make_edge_case_documents(spark)
    cleaned = remove_frequent_lines(docs, LineRule(min_documents=2), batches=2)
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    assert (
        cleaned.count() == 7 and cleaned.drop("removed_lines").exceptAll(docs).isEmpty()
    )
    assert remove_frequent_lines(docs.limit(0), batches=1).count() == 0
