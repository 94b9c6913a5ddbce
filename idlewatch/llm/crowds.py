"""Prune MinHash buckets inflated by shared boilerplate, without pairwise comparisons.

A licence or template puts many documents in one bucket, though few are near-duplicates. A shingle
unique to one component adds to the union with any other component's text but never to the
intersection. Shingle counts therefore give an exact upper bound on a member's Jaccard similarities.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from idlewatch.llm.documents import document_key
from idlewatch.llm.kernels import slice_by_text_size
from idlewatch.llm.minhash import MinHash
from idlewatch.operators.joins import broadcast_if_small, sized_join
from idlewatch.session import materialize_compacted, materialize


def prune_bucket_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the (``bucket``, ``doc_id``, ``component_id``) rows that could connect two components.

    Adds ``unshared``, the number of a member's shingles found in no other component of ``members``.
    The bound assumes a best-case match that has all the remaining shingles and the bucket's minimum
    unshared count. A document with multiple ``texts`` is kept if any of them could match.
    """
    doc_components = broadcast_if_small(
        members.select("doc_id", "component_id").distinct()
    )
    counts = _count_shingles(texts.join(doc_components, "doc_id"), minhash)
    with_counts = materialize_compacted(members.join(counts, "doc_id"))
    min_unshared = materialize_compacted(
        with_counts.groupBy("bucket").agg(F.min("unshared").alias("fewest"))
    )
    min_union_size = col("shared") + col("unshared") + col("fewest")
    return (
        sized_join(with_counts, min_unshared, ["bucket"], col("doc_id"))
        .where(100 * col("shared") >= minhash.min_percent * min_union_size)
        .groupBy(*members.columns)
        .agg(F.min("unshared").alias("unshared"))
    )


def _count_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count ``shared`` and ``unshared`` shingles per document, omitting those with none shared."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, 1 << 17):
            shingle_sets = minhash.shingle_sets(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_sets.sizes)
            )
            yield with_counts.append_column("shingles", shingle_sets.to_arrow())

    schema = (
        "document struct<doc_id: bigint, text: bigint>,"
        " component_id bigint, n_shingles bigint, shingles array<bigint>"
    )
    keyed = texts.select(document_key(), "component_id", "text")
    doc_shingles = materialize(keyed.mapInArrow(extract_shingles, schema)).select(
        "document", "component_id", "n_shingles", explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component_id") < F.max("component_id")).alias("several")
    shared = materialize_compacted(
        doc_shingles.groupBy("shingle")
        .agg(is_shared)
        .where("several")
        .select("shingle")
    )
    return (
        sized_join(doc_shingles, shared, ["shingle"], col("document"))
        .groupBy("document", "n_shingles")
        .agg(count("*").alias("shared"))
        .selectExpr("document.doc_id", "shared", "n_shingles - shared AS unshared")
    )
