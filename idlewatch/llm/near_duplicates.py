"""Cluster near-duplicate documents with MinHash LSH, a sequential Bayesian test and exact Jaccard.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH bucket are candidates. They are compared in *tiles*, bounded
   blocks of a bucket that fit in one task, so pairs are never materialized as rows.
3. Each tile is screened on signatures alone. Only members of a surviving pair are joined to their
   text for exact verification, which skips already connected pairs and emits a spanning forest.
4. Each member is first compared with one pivot, which connects a duplicate cluster in linear time.
5. Buckets that remain large are pruned of members that provably have no edge, also in linear time.
6. All remaining cross-component pairs in a bucket are compared, so no edge is missed.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from idlewatch.llm.components import EDGE_SCHEMA, connected_components
from idlewatch.llm.crowds import prune_bucket_members
from idlewatch.llm.kernels import RaggedArray, changes, mix64, slice_by_text_size
from idlewatch.llm.minhash import MinHash
from idlewatch.operators.joins import broadcast_if_small, sized_join
from idlewatch.session import (
    materialize_compacted,
    materialize,
    shuffle_partition_count,
)

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_hash binary, signature binary, buckets array<bigint>"
_PIVOT_TILES_PER_BLOCK = 16


@dataclass(frozen=True)
class BlockSize:
    """Limits on the average size of one side of a tile. They affect memory use, not results."""

    documents: int = 1000
    shingles: int = 500_000
    # Above this many unconnected blocks, counting a bucket's shingles is cheaper than tiling it.
    crowd: int = 1


def group_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block: BlockSize = BlockSize()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents share an edge
    if the Jaccard similarity of their shingle sets meets the threshold of ``method``.
    ``component_id`` is the smallest id in the connected component, and only that document is kept.

    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles and no
    edges. The ``n_rows`` rows that share an id are treated as one document, with the edges of all
    its texts and the shingle count of the largest. Rows with a null id are dropped.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    sketches = materialize(_compute_sketches(texts, method))
    representatives, duplicate_edges = _deduplicate_sketches(sketches)
    members = _find_candidate_buckets(representatives, block).withColumn(
        "unshared", lit(0)
    )
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    signatures = materialize_compacted(
        representatives.join(candidate_ids, "doc_id").select("doc_id", "signature")
    )
    candidate_texts = materialize(texts.join(candidate_ids, "doc_id").distinct())

    # Exact-duplicate edges already form star graphs, so they serve as the initial components.
    components = duplicate_edges
    previous_work = math.inf
    pruned = False
    for attempt in itertools.count():
        unresolved = _find_unresolved_members(members, components, block, attempt)
        extra_tiles = col("outer_blocks") + col("core_blocks") - 2
        outer_members = unresolved.where("NOT in_core")
        work, max_outer_blocks = outer_members.agg(
            F.sum(extra_tiles), F.max("outer_blocks")
        ).first()
        if work is None:
            components = (
                components if attempt else connected_components(duplicate_edges)
            )
            break
        # Repeat pivot rounds as long as each one halves the remaining work in large buckets.
        exhaustive = attempt > 0 and (work == 0 or 2 * work > previous_work)
        if exhaustive and max_outer_blocks > block.crowd and not pruned:
            members = _prune_large_buckets(unresolved, candidate_texts, method, block)
            previous_work, pruned = math.inf, True
            continue
        tiles = (
            _build_all_pair_tiles(unresolved)
            if exhaustive
            else _build_pivot_tiles(unresolved)
        )
        edges = _verify_candidates(
            _screen(tiles, signatures, method), candidate_texts, method
        )
        components = connected_components(components.unionByName(edges))
        previous_work = work
        if exhaustive:
            break

    doc_stats = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    return _with_component(doc_stats, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "n_rows",
    )


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            shingle_sets = method.shingle_sets(batch["text"])
            buckets, signatures = method.sketch(shingle_sets)
            rehashed = RaggedArray(mix64(shingle_sets.values), shingle_sets.offsets)
            set_hashes = np.column_stack([shingle_sets.sums(), rehashed.sums()])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "set_hash": [row.tobytes() for row in set_hashes],
                    "signature": [row.tobytes() for row in signatures],
                    "buckets": list(buckets.view(np.int64)),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative sketch per shingle set, and the edges from its duplicates to it."""
    non_empty = sketches.where("n_shingles > 0")
    set_counts = non_empty.groupBy("set_hash").agg(
        F.min("doc_id").alias("root"), count("*").alias("rows")
    )
    duplicate_sets = materialize(set_counts.where("rows > 1").drop("rows"))
    joined = materialize(
        sized_join(non_empty, duplicate_sets, ["set_hash"], col("doc_id"), "left")
    )
    unique = joined.where("root IS NULL")
    roots = joined.where("root = doc_id").distinct()
    duplicate_edges = joined.where("root < doc_id").selectExpr("doc_id AS node", "root")
    return unique.unionByName(materialize_compacted(roots)), materialize_compacted(
        duplicate_edges
    )


def _find_candidate_buckets(representatives: DataFrame, block: BlockSize) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and block-sizing ``weight`` for multi-member buckets."""
    weight = greatest("n_shingles", lit(math.ceil(block.shingles / block.documents)))
    members = representatives.select(
        "doc_id", weight.alias("weight"), explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return materialize_compacted(
        sized_join(members, shared_buckets, ["bucket"], col("doc_id"))
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, block: BlockSize, seed: int
) -> DataFrame:
    """Return the members of buckets that span multiple components, each hashed to a ``block``.

    A bucket's core is its largest component. Its ``pivot`` is sampled from the core members with
    the fewest known ``unshared`` shingles, as these are the most similar to the others. Non-core
    members go to the first ``outer_blocks`` blocks, and core members to the next ``core_blocks``.
    """
    labelled = materialize_compacted(_with_component(members, components))
    similarity = (-col("unshared")).alias("likeness")
    pivot_priority = struct(
        similarity, xxhash64("doc_id", lit(seed)).alias("lot"), "doc_id"
    )
    component_stats = labelled.groupBy("bucket", "component_id").agg(
        count("*").alias("size"),
        F.max(pivot_priority).alias("pivot"),
        F.sum("weight").alias("weight"),
    )
    largest_component = F.max(struct("size", "pivot", "component_id", "weight"))
    outer_blocks = expr("weight - core.weight") / block.shingles
    buckets = (
        component_stats.groupBy("bucket")
        .agg(largest_component.alias("core"), F.sum("weight").alias("weight"))
        .where("weight > core.weight")
        .select(
            "bucket",
            col("core.component_id").alias("core_id"),
            col("core.pivot.doc_id").alias("pivot"),
            ceil(outer_blocks).alias("outer_blocks"),
            ceil(least(outer_blocks, lit(1)) * _PIVOT_TILES_PER_BLOCK).alias(
                "pivot_tiles"
            ),
            ceil(col("core.weight") / block.shingles).alias("core_blocks"),
        )
    )
    in_core = col("component_id") == col("core_id")
    member_hash = xxhash64("doc_id", "bucket")
    block_id = when(in_core, col("outer_blocks") + pmod(member_hash, "core_blocks"))
    return sized_join(
        labelled, materialize_compacted(buckets), ["bucket"], col("doc_id")
    ).withColumns(
        {
            "in_core": in_core,
            "block": block_id.otherwise(pmod(member_hash, "outer_blocks")),
        }
    )


def _prune_large_buckets(
    unresolved: DataFrame, texts: DataFrame, method: MinHash, block: BlockSize
) -> DataFrame:
    """Drop the unresolved members of large buckets that cannot have an edge in their bucket."""
    member_cols = ["bucket", "doc_id", "weight"]
    members = materialize_compacted(unresolved)
    is_large = col("outer_blocks") > block.crowd
    candidates = prune_bucket_members(
        members.where(is_large).select(*member_cols, "component_id"), texts, method
    )
    small_bucket_members = members.where(~is_large).select(*member_cols, "unshared")
    return materialize_compacted(
        small_bucket_members.unionByName(candidates.drop("component_id"))
    )


def _build_pivot_tiles(unresolved: DataFrame) -> DataFrame:
    """Pair each non-core member with the pivot it shares the most buckets with."""
    # Only the pivot is replicated across tiles, so these tiles can be much smaller than a block.
    tile_id = xxhash64("bucket", "block", pmod(xxhash64("doc_id"), "pivot_tiles"))
    pivot_candidates = (
        unresolved.where("NOT in_core")
        .groupBy("doc_id", "component_id", "pivot", "core_id")
        .agg(count("*").alias("shared"), F.min(tile_id).alias("tile"))
    )
    assignments = materialize_compacted(
        pivot_candidates.groupBy("doc_id", "component_id")
        .agg(F.max(struct("shared", "pivot", "core_id", "tile")).alias("best"))
        .select("doc_id", "component_id", "best.*")
    )
    pivots = assignments.selectExpr(
        "tile", "pivot AS doc_id", "core_id AS component_id"
    ).distinct()
    return _tile_rows(
        pivots, col("tile"), left=lit(True), right=lit(False)
    ).unionByName(
        _tile_rows(assignments, col("tile"), left=lit(False), right=lit(True))
    )


def _build_all_pair_tiles(unresolved: DataFrame) -> DataFrame:
    """Pair each outer block with itself and every other block. Core-core pairs are not needed."""
    n_blocks = col("outer_blocks") + when(
        ~col("in_core"), col("core_blocks")
    ).otherwise(0)
    paired = unresolved.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    own_block = col("block")
    other_block = col("other")
    tile_id = xxhash64(
        "bucket", least(own_block, other_block), greatest(own_block, other_block)
    )
    return _tile_rows(
        paired, tile_id, left=own_block <= other_block, right=own_block >= other_block
    )


def _tile_rows(
    members: DataFrame, tile_id: Column, left: Column, right: Column
) -> DataFrame:
    side_flags = left.alias("is_left"), right.alias("is_right")
    return members.select(tile_id.alias("tile"), "doc_id", "component_id", *side_flags)


def _screen(tiles: DataFrame, signatures: DataFrame, method: MinHash) -> DataFrame:
    """Filter each tile to the members of pairs that pass the signature test.

    Filtered tiles are re-keyed by content hash, which deduplicates a pair found in multiple bands.
    """

    def screen_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        keep_mask = np.zeros(len(tile), bool)
        for left_idx, candidates in _iter_candidate_pairs(
            tile, tile["component_id"].to_numpy(), method
        ):
            keep_mask[left_idx] = keep_mask[candidates] = True
        filtered = tile.filter(keep_mask)
        row_hashes = mix64(filtered["doc_id"].to_numpy().view(np.uint64))
        for side in ("is_left", "is_right"):
            row_hashes = mix64(row_hashes + _column_to_numpy(filtered, side))
        tile_id = row_hashes.view(np.int64).sum()
        return filtered.set_column(0, "tile", pa.array(np.full(len(filtered), tile_id)))

    with_signatures = tiles.join(signatures, "doc_id").select(
        *tiles.columns, "signature"
    )
    return _map_tiles(
        with_signatures, screen_tile, with_signatures.schema.toNullable()
    ).distinct()


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges between a tile's components wherever a pair passes the exact Jaccard check."""

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = method.shingle_sets(tile["text"])
        initial_ids = tile["component_id"].to_numpy()
        component_ids = initial_ids.copy()
        for left_idx, candidates in _iter_candidate_pairs(tile, component_ids, method):
            # The most likely matches come first; after a match, skip the rest of its component.
            batch_size = 1
            while len(candidates):
                batch, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    4 * batch_size,
                )
                matches = batch[
                    method.are_linked(
                        shingle_sets[left_idx], [shingle_sets[i] for i in batch]
                    )
                ]
                if len(matches):
                    merged_ids = component_ids[[left_idx, *matches]]
                    component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
                    candidates = candidates[
                        component_ids[candidates] != component_ids[left_idx]
                    ]
        changed = component_ids != initial_ids
        nodes, first_indices = np.unique(initial_ids[changed], return_index=True)
        return pa.record_batch(
            {"node": nodes, "root": component_ids[changed][first_indices]}
        )

    return _map_tiles(tiles.join(texts, "doc_id"), verify_tile, EDGE_SCHEMA)


def _iter_candidate_pairs(
    tile: pa.RecordBatch, component_ids: np.ndarray, method: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left index with the right indices in other components that pass screening."""
    packed = b"".join(tile["signature"].to_pylist())
    signatures = np.frombuffer(packed, np.uint8).reshape(len(tile), -1)
    is_right = _column_to_numpy(tile, "is_right")
    right_indices = np.flatnonzero(is_right)
    for i in np.flatnonzero(_column_to_numpy(tile, "is_left")):
        candidates = right_indices[right_indices > i] if is_right[i] else right_indices
        candidates = method.survivors(
            signatures, i, candidates[component_ids[candidates] != component_ids[i]]
        )
        if len(candidates):
            yield i, candidates


def _map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each tile. Most have two rows, too few to send to Python individually."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            starts = np.flatnonzero(changes(batch["tile"].to_numpy())).tolist()
            results = [
                func(batch[start:stop]) for start, stop in itertools.pairwise(starts)
            ]
            pending = [batch[starts[-1] :]]
            if results:
                yield pa.concat_batches(results)
        yield from map(func, pending)

    partitioned = df.repartition(shuffle_partition_count(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(map_partition, schema)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _column_to_numpy(tile: pa.RecordBatch, name: str) -> np.ndarray:
    return tile[name].to_numpy(zero_copy_only=False)
