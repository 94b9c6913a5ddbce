"""Tests for sharding, checked against a recursive reference implementation of extendible hashing."""

import collections

from pyspark.sql.functions import collect_list, shiftrightunsigned, xxhash64

from idlewatch.llm.sharding import (
    HASH_BITS,
    SHARD_COLUMNS,
    assign_shards,
    list_shards,
    read_shards,
    write_shards,
)
from idlewatch.operators import joins
from tests.llm import corpus


def compute_expected_shards(rows: list, max_bytes: int, shard_id: int = 1) -> dict:
    if (
        sum(row.n_bytes for row in rows) <= max_bytes
        or len({row.hash for row in rows}) == 1
    ):
        return {row.doc_id: shard_id for row in rows}
    bit = HASH_BITS - shard_id.bit_length()
    left, right = (
        [row for row in rows if row.hash >> bit & 1 == value] for value in (0, 1)
    )
    return compute_expected_shards(
        left, max_bytes, 2 * shard_id
    ) | compute_expected_shards(right, max_bytes, 2 * shard_id + 1)


def test_splits_only_oversized_shards_and_keeps_others_stable_on_growth(spark):
    texts = (
        ["é" * (n % 50) for n in range(600)]
        + ["copy"] * 300
        + ["x" * 5000] * 4
        + [None]
    )
    docs = corpus.documents(spark, texts)
    hash_col = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS)
    rows = assign_shards(docs, 2000).withColumn("hash", hash_col).collect()

    assert len(rows) == len(texts)
    assert {row.doc_id: row.shard_id for row in rows} == compute_expected_shards(
        rows, 2000
    )
    sizes_by_shard = collections.defaultdict(list)
    for row in rows:
        assert row.n_bytes == len((row.text or "").encode())
        sizes_by_shard[row.shard_id, row.shard_depth, row.shard_bytes].append(
            row.n_bytes
        )
    for (shard_id, depth, shard_bytes), doc_sizes in sizes_by_shard.items():
        assert depth == shard_id.bit_length() - 1 and shard_bytes == sum(doc_sizes)
        assert shard_bytes <= 2000 or doc_sizes == [5000]

    full_shard_bits = {row.doc_id: bin(row.shard_id) for row in rows}
    subset_rows = assign_shards(docs.where("doc_id < 850"), 2000).collect()
    assert all(
        full_shard_bits[row.doc_id].startswith(bin(row.shard_id)) for row in subset_rows
    )
    assert (
        sum(full_shard_bits[row.doc_id] == bin(row.shard_id) for row in subset_rows)
        > len(subset_rows) / 2
    )


def test_duplicate_rows_respect_size_limit_regardless_of_partitioning(
    spark, monkeypatch
):
    texts = (
        ["again " * 10] * 300 + ["no id " * 5] * 200 + ["x" * 3000] * 2 + ["once"] * 400
    )
    docs = corpus.documents(
        spark, texts, [1] * 300 + [None] * 200 + [2] * 2 + [*range(3, 403)]
    )
    assigned = assign_shards(docs, 1000)
    row_counts = collections.Counter(assigned.collect())

    assert (
        row_counts.total() == len(texts)
        and assigned.select(*docs.columns).exceptAll(docs).isEmpty()
    )
    for shard in (
        assigned.groupBy(*SHARD_COLUMNS)
        .agg(collect_list("n_bytes").alias("sizes"))
        .collect()
    ):
        assert shard.shard_bytes == sum(shard.sizes)
        assert shard.shard_bytes <= 1000 or shard.sizes == [3000]
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    assert (
        collections.Counter(assign_shards(docs.repartition(5), 1000).collect())
        == row_counts
    )


def test_writes_edge_case_rows_and_columns_without_python_udfs(spark, tmp_path):
    docs = corpus.make_edge_case_documents(spark)
    assigned = write_shards(
        corpus.add_conflicting_columns(docs, ["shard_id"]), f"{tmp_path}/a", 600
    )
    manifest = list_shards(spark, f"{tmp_path}/a").collect()
    stored = read_shards(spark, f"{tmp_path}/a", [shard.shard_id for shard in manifest])
    assert sorted(manifest) == sorted(stored.groupBy(*SHARD_COLUMNS).count().collect())
    assert (
        assigned.count() == 7
        and assigned.exceptAll(stored.select(assigned.columns)).isEmpty()
    )
    assert not any("shard_id=" in file for file in assigned.inputFiles())
    assert stored.count() == 7
    assert stored.drop("n_bytes", *SHARD_COLUMNS).exceptAll(docs).isEmpty()
    assert stored.where("shard_bytes > 600").isEmpty()
    assert len(list(tmp_path.glob("a/documents/shard_id=*"))) == len(manifest)

    plan = assign_shards(docs, 10_000)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan
    assert write_shards(docs.limit(0), f"{tmp_path}/b", 600).count() == 0
