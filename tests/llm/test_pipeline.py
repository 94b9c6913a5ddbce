"""Tests for the five pipeline stages, using a synthetic corpus with one case per stage."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from idlewatch.session import materialize
from tests.compare import read_parquet_dataset
from tests.llm import corpus

BENCHMARK_TEXT = corpus.make_random_text("item", 30)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    clean_texts = [corpus.make_random_text(("clean", n), 100) for n in range(12)]
    texts = [
        *(f"{text}\nA notice that many hosts share" for text in clean_texts),
        "too short",
        "again and " * 50,
        None,
        clean_texts[0].upper(),
        corpus.edited(clean_texts[1], 1, "near"),
        f"{corpus.make_random_text('leak', 100)} {BENCHMARK_TEXT}",
        *[corpus.make_random_text("mirrored", 80)] * 10,
        corpus.make_random_text("long", 20_000),
    ]
    return corpus.write_tables(
        tmp_path_factory.mktemp("pipeline"),
        documents=corpus.table(texts, source=[f"host {n}" for n in range(len(texts))]),
        benchmark=pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
    )


def test_each_stage_consumes_previous_stage_output(spark, source, tmp_path):
    packed = corpus_pipeline.run(spark, source, str(tmp_path)).toArrow()

    remaining_ids = set(range(29))
    dropped_by_stage = [{12, 13, 14}, (), {15, 16, *range(19, 28)}, {17}]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = read_parquet_dataset(tmp_path / name)
        remaining_ids -= set(dropped_ids)
        assert sorted(docs.doc_id) == sorted(remaining_ids), name
        assert list(docs.columns) == corpus.DOCUMENTS_SCHEMA.names
        assert docs.n_chars.tolist() == docs.text.str.len().tolist()
    assert corpus.unpacked(packed) == dict(zip(docs.doc_id, docs.text))
    assert docs.text.str.contains("A notice").sum() == 1
    assert corpus.make_random_text("mirrored", 80) in set(docs.text)

    # The new source has no documents table, so the rerun must read the persisted stage output.
    item = corpus.make_random_text(("clean", 5), 20)
    new_source = corpus.write_tables(
        tmp_path, benchmark=pa.table({"item_id": [2], "text": [item]})
    )
    resumed = corpus_pipeline.run(
        spark, new_source, str(tmp_path), "benchmark_decontamination"
    )
    assert set(corpus.unpacked(resumed.toArrow())) == remaining_ids - {5} | {17}
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, source, first_stage="line_dedup")


def test_keeps_one_intact_document_per_duplicate_group(spark, source):
    def make_page(name: str) -> str:
        return "\n".join(
            corpus.make_random_text((name, line), 15) for line in range(40)
        )

    groups = [
        [make_page("exact")] * 10,
        [
            f"{make_page('appended')}\n{corpus.make_random_text(n, 3)}"
            for n in range(10)
        ],
        [corpus.edited(make_page("edited"), 1, n) for n in range(10)],
        [make_page("one host")] * 5,
    ]
    hosts = [*(f"host {n}" for n in range(30)), *["small host"] * 6]
    docs = corpus.documents(spark, [*sum(groups, []), ""], source=hosts).drop("n_chars")
    duplicate_doc = docs.where("doc_id = 0").withColumn("lang", lit("twin"))
    docs = docs.union(duplicate_doc)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, source))
    rows = docs.orderBy("doc_id").collect()
    assert all(row.text in group for row, group in zip(rows, groups, strict=True))
    assert rows[0].lang is None


@pytest.mark.parametrize(
    ("stage", "kept"), [*zip(corpus_pipeline.STAGES, [5, 7, 3, 7, 7])]
)
def test_handles_edge_case_rows_and_columns(spark, source, stage, kept):
    output_columns = [
        "kept",
        "n_words",
        "removed_lines",
        "matches",
        "contaminated",
        "n_tokens",
        "n_rows",
    ]
    docs = corpus.add_conflicting_columns(
        corpus.make_edge_case_documents(spark), output_columns
    )
    result = stage[1](spark, docs, source)
    if stage is corpus_pipeline.STAGES[-1]:
        assert result.select(explode("doc_ids")).count() == kept
    else:
        assert result.count() == kept
        assert result.dtypes == docs.dtypes and result.exceptAll(docs).isEmpty()
    assert stage[1](spark, docs.limit(0), source).count() == 0
