"""Split a corpus into size-bounded shards using extendible hashing and only built-in functions.

A shard holds the documents whose hash starts with its prefix. All documents start in one bucket,
and a bucket splits on the next bit only while it exceeds the size limit. As the corpus grows, a
document therefore stays in its shard unless that shard overflows.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from idlewatch.llm.repeats import number_duplicates
from idlewatch.llm.text import or_empty
from idlewatch.operators.joins import sized_join
from idlewatch.session import materialize

SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes")
HASH_BITS = 62
# Extra prefix bits beyond what uniformly filled buckets would need, so one page usually suffices.
_SPARE_BITS = 2


@dataclass(frozen=True)
class DirectoryPage:
    """A directory page mapping each occupied ``slot`` (a hash prefix of ``bits`` bits) to a shard.

    Slots missing from this page are split further on the next one, so a few deep buckets do not
    double the size of the whole directory.
    """

    bits: int
    slots: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``n_bytes`` (the UTF-8 size of the text) and the shard columns to every row.

    ``shard_id`` is a 1 bit followed by the ``shard_depth`` prefix bits, so shard n splits into
    2n and 2n + 1. ``shard_bytes`` is at most ``max_bytes``, unless the shard consists of a single
    oversized document.

    The hash covers both id and text, so duplicate texts and null ids do not cause skew. Null text
    counts as zero bytes. Duplicate rows are all kept and counted. They share a shard unless they
    alone would overflow it, in which case their hashes are salted with a row number.
    """
    hashed, sizes = _hash_documents(docs, max_bytes)
    return _join_shard_directory(hashed, build_directory(sizes, max_bytes))


def write_shards(docs: DataFrame, output_dir: str, max_bytes: int) -> DataFrame:
    """Write ``assign_shards`` output to a new directory and return each row's id, size and shard.

    The directory contains ``documents`` (Parquet partitioned by shard), ``placements`` (the
    returned rows) and a ``manifest``, so readers never have to list potentially millions of shards.
    """
    hashed, sizes = _hash_documents(docs, max_bytes)
    directory = build_directory(sizes, max_bytes)
    assigned = _join_shard_directory(hashed, directory).hint("rebalance", "shard_id")
    assigned.write.partitionBy("shard_id").parquet(f"{output_dir}/documents")
    _join_shard_directory(sizes, directory).write.parquet(f"{output_dir}/placements")
    placements = docs.sparkSession.read.parquet(f"{output_dir}/placements")
    placements.groupBy(*SHARD_COLUMNS).agg(count("*").alias("n_rows")).write.parquet(
        f"{output_dir}/manifest"
    )
    return placements


def list_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest from ``write_shards``: each shard's id, depth, bytes and ``n_rows``."""
    return spark.read.parquet(f"{input_dir}/manifest")


def read_shards(
    spark: SparkSession, input_dir: str, shard_ids: Iterable[int]
) -> DataFrame:
    """Read the documents of one or more manifest shards without listing or opening any others."""
    base_path = f"{input_dir}/documents"
    partition_paths = [f"{base_path}/shard_id={shard_id}" for shard_id in shard_ids]
    docs = spark.read.option("basePath", base_path).parquet(*partition_paths)
    return docs.withColumn("shard_id", col("shard_id").cast("long"))


def build_directory(sizes: DataFrame, max_bytes: int) -> list[DirectoryPage]:
    """Build the shard directory from materialized rows of ``hash`` and ``n_bytes``.

    Each page resolves several prefix bits from one histogram. Only rows in slots that are still
    oversized carry over to the next page.
    """
    largest_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    pending = sizes.select("hash", "n_bytes")
    pages = []
    depth = 0
    while True:
        required_bits = math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
        bits = min(depth + required_bits + _SPARE_BITS * 2 ** len(pages), HASH_BITS)
        with_slot = pending.withColumn("slot", _hash_prefix("hash", bits))
        slots = materialize(
            with_slot.groupBy("slot").agg(
                F.sum("n_bytes").alias("bytes"),
                F.min("hash").alias("low"),
                F.max("hash").alias("high"),
            )
        )
        pages.append(_build_directory_page(slots, depth, bits, max_bytes))
        oversized = slots.where(_must_split(max_bytes))
        largest_bytes = oversized.agg(F.max("bytes")).first()[0]
        if largest_bytes is None:
            return pages
        remaining = sized_join(
            with_slot, oversized.select("slot"), ["slot"], col("hash")
        )
        pending = materialize(remaining.drop("slot"))
        depth = bits


def _hash_documents(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return each ``document`` with ``hash`` and ``n_bytes``, plus a materialized id-only copy."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed = docs.drop("n_bytes", *SHARD_COLUMNS).select(
        struct("*").alias("document"),
        _hash("doc_id", "text"),
        octet_length(or_empty("text")).cast("long").alias("n_bytes"),
    )
    id_struct = struct("document.doc_id")
    sizes = materialize(hashed.withColumn("document", id_struct))
    oversized_hashes = _find_oversized_duplicates(sizes, max_bytes)
    if oversized_hashes.isEmpty():
        return hashed, sizes
    salted_hash = when(col("number").isNotNull(), _hash("hash", "number")).otherwise(
        col("hash")
    )
    hashed = (
        number_duplicates(hashed, oversized_hashes)
        .withColumn("hash", salted_hash)
        .drop("number")
    )
    return hashed, materialize(hashed.withColumn("document", id_struct))


def _find_oversized_duplicates(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return each ``hash`` whose duplicate rows exceed the limit; no longer prefix can split them."""
    totals = sizes.groupBy("hash").agg(
        count("*").alias("rows"), F.sum("n_bytes").alias("bytes")
    )
    return materialize(
        totals.where("rows > 1").where(col("bytes") > max_bytes).select("hash")
    )


def _join_shard_directory(
    hashed: DataFrame, directory: list[DirectoryPage]
) -> DataFrame:
    assigned = hashed.withColumn("shard", lit(None))
    for page in directory:
        with_slot = assigned.withColumn("slot", _hash_prefix("hash", page.bits))
        joined = sized_join(with_slot, page.slots, ["slot"], col("hash"), "left")
        page_shard = when(col("shard_id").isNotNull(), struct(*SHARD_COLUMNS))
        assigned = joined.withColumn("shard", coalesce("shard", page_shard)).drop(
            *SHARD_COLUMNS
        )
    return assigned.select("document.*", "n_bytes", "shard.*")


def _build_directory_page(
    slots: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DirectoryPage:
    """Map each slot to its shortest prefix that does not need splitting, if there is one."""
    prefixes = slots.withColumn(
        "shard_depth", explode(sequence(lit(min_depth), lit(bits)))
    ).withColumn(
        "shard_id",
        call_function("shiftright", col("slot") + 2**bits, bits - col("shard_depth")),
    )
    buckets = prefixes.groupBy("shard_id").agg(
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    candidate_shards = buckets.where(~_must_split(max_bytes)).selectExpr(
        "shard_id", "bytes AS shard_bytes"
    )
    assigned_slots = materialize(
        sized_join(prefixes, materialize(candidate_shards), ["shard_id"], col("slot"))
        .groupBy("slot")
        .agg(F.min(struct(*SHARD_COLUMNS)).alias("shortest"))
        .select("slot", "shortest.*")
    )
    # The page needs no more bits than its deepest shard.
    depth = assigned_slots.agg(F.max("shard_depth")).first()[0] or 0
    slot = shiftright("slot", bits - depth)
    return DirectoryPage(
        depth, materialize(assigned_slots.withColumn("slot", slot).distinct())
    )


def _must_split(max_bytes: int) -> Column:
    return (col("bytes") > max_bytes) & (col("low") < col("high"))


def _hash(*columns: str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS).alias("hash")


def _hash_prefix(hash_col: str, bits: int) -> Column:
    return shiftright(hash_col, HASH_BITS - bits)
