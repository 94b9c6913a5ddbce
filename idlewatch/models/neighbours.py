"""Nearest-neighbour search that partitions frames into cells to avoid an all-pairs comparison.

The indexed frames are clustered into cells with k-means, and oversized cells are split recursively
until every cell is within the size limit. Each cell also gets a halo: replicas of the frames just
outside its boundary, each tagged with its home cell.

A search has two phases. The local phase compares each query frame with its home cell and halo,
giving initial neighbours and a distance bound. As in NN-descent (Dong, Moses and Li, 2011), the
remote phase then probes every cell that holds a large enough share of the neighbours' neighbours.
Few cells can qualify, so the work per query does not grow with the index, even for outliers.

A ``reach`` above 0 also probes each cell whose bounding box could hold a nearer frame and whose
boundary lies within that fraction of both the bound and the cell's width. At 1 the search is exact.

Frames are shuffled as compressed payloads, once per district of adjacent cells instead of per cell.
Local results are stored once and never shuffled; only remote results are shuffled to join them.
A large search runs in multiple passes, each freeing its scratch space before the next one starts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    try_element_at,
    var_pop,
    xxhash64,
)

from idlewatch import limits
from idlewatch.functions.lots import lot
from idlewatch.models import cells, parcels, vectors
from idlewatch.models.districts import Districts, CentroidTree
from idlewatch.models.training_set import Scaler, TrainingSet
from idlewatch.operators.joins import sized_join
from idlewatch.operators.ranking import top_k
from idlewatch.sensors import FRAME_KEY
from idlewatch.session import materialize
from idlewatch.sources.scratch import (
    BucketedScratchTable,
    ScratchTable,
    append_compressed,
    materialize_with_shuffle_cleanup,
    materialize_to_scratch,
)

DEFAULT_NUM_NEIGHBOURS = 20
DEFAULT_REACH = 0.0
VISITORS_PER_SHIFT = 8192
ROWS_PER_TASK = 120_000
FRAMES_PER_WAVE = 1_000_000
# Every pass scans the index, so beyond this limit the pass size grows instead of the pass count.
MAX_SEARCH_PASSES = 8

_KEY_SCHEMA = "log_id bigint, frame_idx bigint"
RESULT_SCHEMA = f"{_KEY_SCHEMA}, neighbours array<struct<distance double, {_KEY_SCHEMA}>>, candidates bigint"
_LOCAL_SEARCH_SCHEMA = f"{parcels.PAYLOAD_SCHEMA}, travellers binary, referrals array<bigint>, any_reaching boolean"

# Approximate space needed to query one more district, as a fraction of a frame's base footprint.
_REMOTE_QUERY_COST = 0.1
_UNMERGED_BYTES = 16 * 2**20
_SAMPLE_PER_CELL = 96


@dataclass(frozen=True)
class CellSizes:
    """Cells target ``typical`` frames; those above ``largest`` split into up to ``fan`` children.

    At each level a frame is replicated to the halos of its next ``copies`` nearest cells.
    """

    typical: int = 1024
    largest: int = 8192
    fan: int = 512
    copies: int = 2


@dataclass(frozen=True)
class SearchPass:
    """Local and remote result payloads for pass ``number`` of a search with ``waves`` passes.

    Results are partitioned into ``groups`` groups, each a bounded set of nearby frames.
    """

    number: int
    waves: int
    groups: int
    at_home: BucketedScratchTable
    abroad: DataFrame
    count: int
    skip_self: bool

    @property
    def rows(self) -> DataFrame:
        """The merged results of this pass, with schema ``RESULT_SCHEMA``."""
        return self.map_groups(lambda _, results: [results], RESULT_SCHEMA)

    def map_groups(self, func: parcels.TableFunction, schema: str) -> DataFrame:
        """Apply ``func`` to each group's ID (unique across passes) and its merged results."""
        pass_id = self.number
        num_passes = self.waves
        count = self.count
        skip_self = self.skip_self

        def merge_results(group: int, *sides: pa.Table | None) -> Iterator[pa.Table]:
            results = pa.concat_tables(filter(None, sides)).combine_chunks()
            chunk_ids = (
                cells.hash_frame_keys(results)
                // 2**32
                % math.ceil(results.nbytes / _UNMERGED_BYTES)
            )
            chunks = (
                results.take(indices) for _, indices in parcels.members(chunk_ids)
            )
            results = pa.concat_tables(
                [cells.merge_neighbours(chunk, count, skip_self) for chunk in chunks]
            )
            # Consecutive frames share most neighbours, so sorting by key improves compression.
            results = results.sort_by([(name, "ascending") for name in FRAME_KEY])
            yield from func(group * num_passes + pass_id, results)

        return parcels.cogroup_bucketed(
            self.at_home.rows, self.at_home.buckets, self.abroad, merge_results, schema
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of training frames for finding up to ``count`` nearest neighbours.

    ``centres`` and ``extents`` describe the top-level cells. Each table in ``tiers`` holds the same
    for the child cells at one level. ``points`` holds each frame's unscaled features, its ``cell``
    and its ``borders`` (the cells whose halos include it). A newly built index stores these in
    ``scratch``, and ``settled`` exposes the stored frames including excess duplicates.
    """

    scaler: Scaler
    count: int
    centres: Sequence[Sequence[float]]
    extents: Sequence[Sequence[float]]
    tiers: Sequence[DataFrame]
    points: DataFrame
    scratch: Sequence[ScratchTable] = field(default=(), metadata={"transient": True})
    settled: DataFrame | None = field(default=None, metadata={"transient": True})

    @classmethod
    def build(
        cls,
        training: TrainingSet,
        count: int = DEFAULT_NUM_NEIGHBOURS,
        sizes: CellSizes = CellSizes(),
        seed: int = limits.SEED,
    ) -> "NeighbourIndex":
        """Build the index by partitioning the training frames into cells of the given ``sizes``."""
        scaler, min_cell_size = training.scaler, count + 1
        num_top_cells = min(math.ceil(training.size / sizes.typical), sizes.fan)
        sample = scaler.apply(training.sample(num_top_cells * _SAMPLE_PER_CELL, seed))
        centroids = cells.fit_kmeans(sample, num_top_cells, min_cell_size, seed)
        frames = _flag_excess_duplicates(training.rows, scaler, min_cell_size)
        cells_per_frame = 1 + sizes.copies
        assigned = ScratchTable(
            _assign_cells(
                frames, scaler, CentroidTree(centroids, None, []), cells_per_frame
            )
        )
        points = _scaled_vectors(assigned.rows, scaler)
        extent_by_cell = dict(_cell_extents(points).collect())
        extents = [
            extent_by_cell.get(cell, [0, *centroid, *centroid])
            for cell, centroid in enumerate(centroids.tolist())
        ]
        tiers, splits = [], []
        while tier := _split_large_cells(
            points, sizes, min_cell_size, seed + len(tiers)
        ):
            splits.append(tier.toArrow())
            with assigned as frames:
                assigned = ScratchTable(
                    _assign_cells(
                        frames,
                        scaler,
                        CentroidTree(centroids, None, splits),
                        cells_per_frame,
                    )
                )
            points = _scaled_vectors(assigned.rows, scaler)
            child_extents = _cell_extents(points).withColumnRenamed("cell", "part")
            tiers.append(materialize(tier.join(child_extents, "part")))
        max_halo_size = sizes.largest * sizes.copies * (1 + len(tiers))
        points = _downsample_halos(_indexed_frames(assigned.rows), max_halo_size, seed)
        assigned_df = assigned.rows.drop("is_spare", "borders")
        return cls(
            scaler,
            count,
            centroids.tolist(),
            extents,
            tiers,
            points,
            [assigned],
            assigned_df,
        )

    def search(
        self, df: DataFrame, reach: float = DEFAULT_REACH, skip_self: bool = False
    ) -> DataFrame:
        """Return each row's key and its ``neighbours``, nearest first, with exact distances.

        ``candidates`` is the number of frames compared. With ``skip_self``, ``df`` holds the
        indexed frames, and self-matches are excluded unless there is no other neighbour.
        """
        results = self.in_waves(
            df,
            lambda search_pass: materialize_to_scratch(search_pass.rows),
            reach,
            skip_self,
        )
        return reduce(
            DataFrame.union,
            results or [df.sparkSession.createDataFrame([], RESULT_SCHEMA)],
        )

    def search_into(
        self, path: str, df: DataFrame, reach: float = DEFAULT_REACH
    ) -> None:
        """Append ``search`` results to a Parquet directory without staging them in scratch."""
        self.in_waves(
            df, lambda search_pass: append_compressed(search_pass.rows, path), reach
        )

    def in_waves(
        self,
        df: DataFrame,
        keep: Callable[[SearchPass], object],
        reach: float = DEFAULT_REACH,
        skip_self: bool = False,
    ) -> list:
        """Return the result of ``keep`` for each pass. A pass is valid only during that call."""
        tree, scaler = self._shared_tree(), self.scaler

        def assign_home_cells(frames: pa.Table) -> Iterator[pa.Table]:
            home_cells = np.empty(len(frames), np.int64)
            for leaf, indices, _ in tree.value.route(_scaled_matrix(frames, scaler)):
                home_cells[indices] = tree.value.leaves[leaf]
            yield frames.append_column("cell", [home_cells])

        frames = _select_unscaled(df, scaler)
        assigned_df = parcels.map_tables(
            frames, assign_home_cells, f"{_schema_ddl(frames)}, cell bigint"
        )
        with ScratchTable(assigned_df) as queries_df:
            return self._run_waves(queries_df, tree, keep, reach, skip_self)

    def own_waves(
        self, keep: Callable[[SearchPass], object], reach: float = DEFAULT_REACH
    ) -> list:
        """Like ``in_waves`` for a new index's own frames, reusing their stored cell assignments."""
        return self._run_waves(
            self.settled, self._shared_tree(), keep, reach, skip_self=True
        )

    def _shared_tree(self) -> Broadcast:
        tree = CentroidTree(
            self.centres, self.extents, [tier.toArrow() for tier in self.tiers]
        )
        return self.points.sparkSession.sparkContext.broadcast(tree)

    def _run_waves(
        self,
        queries_df: DataFrame,
        broadcast_tree: Broadcast,
        keep: Callable[[SearchPass], object],
        reach: float,
        skip_self: bool,
    ) -> list:
        """Run the search passes for query frames already assigned to a ``cell``."""
        tree = broadcast_tree.value
        count = self.count + skip_self
        outputs = []
        sizes = (
            self.points.selectExpr(
                "posexplode(concat(array(cell), borders)) AS (stop, cell)"
            )
            .groupBy("cell")
            .agg(expr("count_if(stop = 0) AS residents"), expr("count(*) AS hosts"))
            .toArrow()
        )
        queries_per_cell = queries_df.groupBy("cell").count().toArrow()
        point_counts, candidate_counts, query_counts = np.zeros(
            (3, len(tree.leaves)), np.int64
        )
        point_counts[tree.numbers(sizes["cell"])] = sizes["residents"]
        candidate_counts[tree.numbers(sizes["cell"])] = sizes["hosts"]
        query_counts[tree.numbers(queries_per_cell["cell"])] = queries_per_cell["count"]
        frame_cost = 1 + _REMOTE_QUERY_COST * reach * point_counts.sum() / ROWS_PER_TASK
        num_passes = min(
            math.ceil(query_counts.sum() * frame_cost / FRAMES_PER_WAVE),
            MAX_SEARCH_PASSES,
        )
        pass_by_leaf = (
            (query_counts.cumsum() - query_counts)
            * num_passes
            // max(query_counts.sum(), 1)
        )
        for pass_id in np.unique(pass_by_leaf[query_counts > 0]).tolist():
            pass_query_counts = query_counts * (pass_by_leaf == pass_id)
            pass_df = queries_df.where(
                _cell_filter_sql(tree.leaves, pass_by_leaf == pass_id)
            )
            local_df, num_groups = self._search_home(
                pass_df,
                broadcast_tree,
                pass_query_counts,
                candidate_counts,
                reach,
                count,
            )
            local_table = BucketedScratchTable(local_df, num_groups)
            with local_table as stored_df:
                results = local_table, self._search_abroad(
                    stored_df, broadcast_tree, point_counts, reach, count
                )
                outputs.append(
                    keep(
                        SearchPass(
                            pass_id,
                            num_passes,
                            num_groups,
                            *results,
                            self.count,
                            skip_self,
                        )
                    )
                )
        return outputs

    def _search_home(
        self,
        queries_df: DataFrame,
        tree: Broadcast,
        query_counts: np.ndarray,
        candidate_counts: np.ndarray,
        reach: float,
        count: int,
    ) -> tuple[DataFrame, int]:
        """Run the local phase, searching each query's home cell and its halo.

        Return payloads of the results and of the queries to forward, and the number of groups.
        """
        scaler = self.scaler
        batch_size = VISITORS_PER_SHIFT
        districts = _build_districts(
            queries_df, query_counts, candidate_counts * (query_counts > 0)
        )

        def get_row_leaf_pairs(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            borders = points["borders"].combine_chunks()
            row = np.append(np.arange(len(points)), borders.value_parent_indices())
            leaf = np.append(
                *map(tree.value.numbers, (points["cell"], borders.flatten()))
            )
            return row[query_counts[leaf] > 0], leaf[query_counts[leaf] > 0]

        def partition_points(points: pa.Table) -> Iterator[tuple[int, pa.Table]]:
            return districts.deal(
                points,
                _group_rows_by_leaf(*get_row_leaf_pairs(points)),
                to_all_shifts=True,
            )

        def partition_queries(frames: pa.Table) -> Iterator[tuple[int, pa.Table]]:
            leaf = tree.value.numbers(frames["cell"])
            with_leaf = frames.drop_columns("cell").append_column("leaf", [leaf])
            return districts.deal(with_leaf, parcels.members(leaf))

        def search_group(
            group: int, queries: pa.Table, points: pa.Table
        ) -> Iterator[pa.Table]:
            indices_by_leaf = dict(_group_rows_by_leaf(*get_row_leaf_pairs(points)))
            home_leaves = tree.value.numbers(points["cell"])
            point_vectors = _to_vector_table(points, scaler).append_column(
                "home", [home_leaves]
            )
            for leaf, indices in parcels.members(queries["leaf"].to_numpy()):
                candidates = point_vectors.take(indices_by_leaf[leaf])
                for start in range(0, len(indices), batch_size):
                    yield search_batch(
                        group,
                        queries.take(indices[start : start + batch_size]),
                        candidates,
                    )

        def search_batch(
            group: int, frames: pa.Table, candidates: pa.Table
        ) -> pa.Table:
            query_vectors = _to_vector_table(frames, scaler).append_column(
                "cell", frames["leaf"]
            )
            query_vectors = query_vectors.append_column(
                "bound", [np.full(len(query_vectors), np.inf)]
            )
            cell_search = cells.CellSearch(query_vectors, candidates, count)
            results = cell_search.results()
            referrals = cell_search.referrals()
            bound = cells.neighbour_distance_bounds(
                results["neighbours"].combine_chunks(), count
            )
            needs_range_search = np.isinf(bound) | bool(reach)
            remote_queries = (
                frames.drop_columns("leaf")
                .append_column("group", [np.full(len(frames), group)])
                .append_column("bound", [bound])
                .append_column("referrals", referrals)
                .filter(needs_range_search | (referrals.value_lengths().to_numpy() > 0))
            )
            return pa.table(
                {
                    "group": [group],
                    "parcel": [parcels.serialize_table(results)],
                    "travellers": [parcels.serialize_table(remote_queries)],
                    "referrals": [referrals.flatten().to_numpy()],
                    "any_reaching": [needs_range_search.any()],
                }
            )

        cell_filter = _cell_filter_sql(tree.value.leaves, query_counts > 0)
        points = self.points.where(
            f"exists(concat(array(cell), borders), cell -> {cell_filter})"
        )
        sides = [
            parcels.partition_into_payloads(queries_df, partition_queries),
            parcels.partition_into_payloads(points, partition_points),
        ]
        return (
            parcels.cogroup(
                sides, districts.groups, search_group, _LOCAL_SEARCH_SCHEMA
            ),
            districts.groups,
        )

    def _search_abroad(
        self,
        first: DataFrame,
        tree: Broadcast,
        point_counts: np.ndarray,
        reach: float,
        count: int,
    ) -> DataFrame:
        """Run the remote phase, searching cells listed in ``referrals`` or within ``reach``.

        ``first`` is the output of the local phase. Return result payloads keyed by its groups.
        """
        scaler = self.scaler
        batch_size = VISITORS_PER_SHIFT
        range_queries_df = first.where("any_reaching").select("travellers")
        has_range_queries = bool(reach) or range_queries_df.count() > 0
        referrals_df = first.select(explode("referrals").alias("leaf"))
        query_counts = _counts_per_leaf(
            referrals_df.groupBy("leaf").count(), tree.value
        )
        is_active = (query_counts > 0) | has_range_queries
        districts = _build_districts(first, query_counts, point_counts * is_active)

        def route_range_queries(
            frames: pa.Table, **route_options: object
        ) -> Iterator[tuple[int, np.ndarray]]:
            bound = frames["bound"].to_numpy()
            selected = np.flatnonzero(np.isinf(bound) | bool(reach))
            matrix = _scaled_matrix(
                frames.select(scaler.features).take(selected), scaler
            )
            for leaf, indices, is_home in tree.value.route(
                matrix, 1, bound[selected], reach, **route_options
            ):
                # The home cell can only be excluded when routing descends all the way to a leaf.
                yield leaf, selected[
                    indices if "suffices" in route_options else indices[~is_home]
                ]

        def route_queries(
            frames: pa.Table, **route_options: object
        ) -> Iterator[tuple[int, np.ndarray]]:
            referrals = frames["referrals"].combine_chunks()
            row = referrals.value_parent_indices()
            leaf = referrals.flatten()
            yield from _group_rows_by_leaf(row.to_numpy(), leaf.to_numpy())
            yield from route_range_queries(frames, **route_options)

        def count_range_queries(frames: pa.Table) -> Iterator[pa.Table]:
            assignments = districts.arrivals(
                route_range_queries(frames, suffices=districts.is_one)
            )
            yield pa.Table.from_pylist(
                [{"leaf": leaf, "n": len(indices)} for leaf, indices in assignments]
            )

        def partition_points(points: pa.Table) -> Iterator[tuple[int, pa.Table]]:
            leaf = tree.value.numbers(points["cell"])
            row = np.flatnonzero(is_active[leaf])
            return districts.deal(
                points, _group_rows_by_leaf(row, leaf[row]), to_all_shifts=True
            )

        def build_query_payloads(frames: pa.Table) -> Iterator[pa.Table]:
            assignments = route_queries(frames, suffices=districts.is_one)
            return parcels.serialize_partitions(districts.deal(frames, assignments))

        def search_group(
            group: int, queries: pa.Table, points: pa.Table | None
        ) -> Iterator[pa.Table]:
            if points is None:
                return
            indices_by_leaf = dict(parcels.members(tree.value.numbers(points["cell"])))
            query_vectors = _to_vector_table(queries, scaler, "bound", "group")
            point_vectors = _to_vector_table(points, scaler)
            buffer, unmerged_bytes = [], 0
            for leaf, indices in route_queries(queries, within=districts.leaves(group)):
                if leaf not in indices_by_leaf:
                    continue
                candidates = point_vectors.take(indices_by_leaf[leaf])
                for start in range(0, len(indices), batch_size):
                    batch = query_vectors.take(indices[start : start + batch_size])
                    results = cells.CellSearch(batch, candidates, count).results()
                    buffer.append(results.append_column("group", batch["group"]))
                    unmerged_bytes += results.nbytes
                    if unmerged_bytes > _UNMERGED_BYTES:
                        buffer = [
                            cells.merge_neighbours(pa.concat_tables(buffer), count)
                        ]
                        unmerged_bytes = 0
            if buffer:
                merged = cells.merge_neighbours(pa.concat_tables(buffer), count)
                yield from parcels.serialize_partitions(parcels.by_group(merged))

        if has_range_queries:
            counts = parcels.map_payloads(
                range_queries_df, count_range_queries, "leaf bigint, n bigint"
            )
            range_counts = _counts_per_leaf(
                counts.groupBy("leaf").agg(F.sum("n").alias("count")), tree.value
            )
            districts.expect(np.arange(len(range_counts)), range_counts)
        points = self.points.drop("borders").where(
            _cell_filter_sql(tree.value.leaves, is_active)
        )
        sides = [
            parcels.map_payloads(
                first.select("travellers"), build_query_payloads, parcels.PAYLOAD_SCHEMA
            ),
            parcels.partition_into_payloads(points, partition_points),
        ]
        return parcels.cogroup(
            sides, max(districts.groups, 1), search_group, parcels.PAYLOAD_SCHEMA
        )


def _select_unscaled(df: DataFrame, scaler: Scaler, *keep: str) -> DataFrame:
    keys = (f"bigint({name}) AS {name}" for name in FRAME_KEY)
    return df.selectExpr(
        *keys, *(f"double({name}) AS {name}" for name in scaler.features), *keep
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _indexed_frames(assigned_df: DataFrame) -> DataFrame:
    return assigned_df.where("NOT is_spare").drop("is_spare")


def _scaled_vectors(assigned_df: DataFrame, scaler: Scaler) -> DataFrame:
    return _indexed_frames(assigned_df).select(
        *FRAME_KEY, vectors.vector(scaler.expressions()), "cell"
    )


def _scaled_matrix(frames: pa.Table, scaler: Scaler) -> np.ndarray:
    columns = np.array([frames[name].to_numpy() for name in scaler.features])
    return scaler.apply(np.ascontiguousarray(columns.T))


def _to_vector_table(frames: pa.Table, scaler: Scaler, *keep: str) -> pa.Table:
    """Return the frame keys, ``keep`` columns and scaled ``vector`` as input for ``CellSearch``."""
    vector = vectors.to_vectors(_scaled_matrix(frames, scaler))
    return frames.select([*FRAME_KEY, *keep]).append_column("vector", vector)


def _cell_filter_sql(leaves: np.ndarray, mask: np.ndarray) -> str:
    """Build a SQL predicate that matches ``cell`` against the leaves selected by ``mask``."""
    if mask.all() or not mask.any():
        return str(mask.all())
    return f"cell IN ({', '.join(f'{leaf}L' for leaf in leaves[mask].tolist())})"


def _group_rows_by_leaf(
    row: np.ndarray, leaf: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with its row indices, given parallel ``row`` and ``leaf`` arrays."""
    return ((leaf_index, row[indices]) for leaf_index, indices in parcels.members(leaf))


def _counts_per_leaf(counts: DataFrame, tree: CentroidTree) -> np.ndarray:
    """Collect a DataFrame of ``leaf`` and ``count`` into a dense array indexed by leaf."""
    table = counts.toArrow()
    totals = np.zeros(len(tree.leaves), np.int64)
    totals[table["leaf"].to_numpy()] = table["count"].to_numpy()
    return totals


def _build_districts(
    df: DataFrame, query_counts: np.ndarray, candidate_counts: np.ndarray
) -> Districts:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    districts = Districts.sized(
        query_counts + candidate_counts, parallelism, VISITORS_PER_SHIFT, ROWS_PER_TASK
    )
    districts.expect(np.arange(len(query_counts)), query_counts)
    return districts


def _flag_excess_duplicates(df: DataFrame, scaler: Scaler, count: int) -> DataFrame:
    """Flag duplicates beyond the first ``count`` as ``is_spare``; they can never be neighbours."""
    vector = vectors.vector(scaler.expressions())
    hash_cols = ["print_a", "print_b"]
    hashed_df = df.withColumns(
        dict(zip(hash_cols, (xxhash64(vector), xxhash64(lit(1), vector))))
    )
    frequent_hashes = materialize_with_shuffle_cleanup(
        hashed_df.groupBy(hash_cols)
        .count()
        .where(col("count") > count)
        .select(hash_cols)
    )
    if frequent_hashes.isEmpty():
        return df.withColumn("is_spare", lit(False))
    salt = xxhash64(*FRAME_KEY)
    duplicates_df = sized_join(
        hashed_df.select(*hash_cols, *FRAME_KEY),
        frequent_hashes,
        hash_cols,
        salt,
        "left_semi",
    )
    cutoff_df = top_k(duplicates_df, hash_cols, FRAME_KEY, count).where(
        col("place") == count
    )
    cutoff_df = materialize_with_shuffle_cleanup(
        cutoff_df.selectExpr(
            *hash_cols, "log_id AS last_log", "frame_idx AS last_frame"
        )
    )
    is_after_cutoff = (
        "log_id > last_log OR log_id = last_log AND frame_idx > last_frame"
    )
    joined_df = sized_join(hashed_df, cutoff_df, hash_cols, salt, "left")
    return joined_df.select(
        *df.columns, expr(f"coalesce({is_after_cutoff}, false) AS is_spare")
    )


def _assign_cells(
    df: DataFrame, scaler: Scaler, tree: CentroidTree, spread: int
) -> DataFrame:
    """Add each frame's home ``cell`` and its ``borders``, the next nearest cells at each level."""

    def assign_batch(frames: pa.Table) -> Iterator[pa.Table]:
        leaves, row_indices, home_masks = zip(
            *tree.route(_scaled_matrix(frames, scaler), spread)
        )
        cell = tree.leaves[np.repeat(leaves, [len(indices) for indices in row_indices])]
        row = np.concatenate(row_indices)
        is_home = np.concatenate(home_masks)
        order = np.argsort(row, kind="stable")
        home_indices = order[is_home[order]]
        halo_indices = order[~is_home[order]]
        borders = cells.to_list_array(
            row[halo_indices], cell[halo_indices], len(frames)
        )
        yield frames.append_column("cell", [cell[home_indices]]).append_column(
            "borders", borders
        )

    unscaled_df = _select_unscaled(df, scaler, "is_spare")
    schema = f"{_schema_ddl(unscaled_df)}, cell bigint, borders array<bigint>"
    return parcels.map_tables(unscaled_df, assign_batch, schema)


def _downsample_halos(points: DataFrame, max_halo_size: int, seed: int) -> DataFrame:
    """Uniformly downsample each oversized halo to about ``max_halo_size`` replicas."""
    sizes = points.select(explode("borders").alias("cell")).groupBy("cell").count()
    if not (oversized := sizes.where(col("count") > max_halo_size).collect()):
        return points
    fractions = expr(
        f"map({', '.join(f'{cell}L, {max_halo_size / size!r}D' for cell, size in oversized)})"
    )

    def is_sampled(cell: Column) -> Column:
        fraction = try_element_at(fractions, cell)
        return fraction.isNull() | (lot("halo", seed, cell, *FRAME_KEY) < fraction)

    return points.withColumn("borders", F.filter("borders", is_sampled))


def _cell_extents(points: DataFrame) -> DataFrame:
    """Compute each cell's ``extent``: the square root of its total variance and its bounding box."""
    feature_stats = (
        points.selectExpr("cell", "posexplode(vector) AS (feature, x)")
        .groupBy("cell", "feature")
        .agg(
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            var_pop("x").alias("variance"),
        )
    )
    # Round to single precision so that the radius does not depend on summation order.
    return (
        feature_stats.groupBy("cell")
        .agg(
            expr("double(float(sqrt(sum(variance)))) AS radius"),
            expr("sort_array(collect_list(struct(feature, low, high))) AS box"),
        )
        .selectExpr("cell", "concat(array(radius), box.low, box.high) AS extent")
    )


def _split_large_cells(
    points: DataFrame, sizes: CellSizes, min_cell_size: int, seed: int
) -> DataFrame | None:
    """Return the child centroids of every oversized cell, or None if no cell is oversized."""
    oversized_df = materialize(
        points.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .where(col("size") > sizes.largest)
        .withColumn("parts", expr(f"least(ceil(size / {sizes.typical}), {sizes.fan})"))
    )
    if not oversized_df.count():
        return None

    def split_cell(sample: pa.Table) -> pa.Table:
        num_children = sample["parts"][0].as_py()
        centroids = cells.fit_kmeans(
            vectors.to_matrix(sample["vector"]), num_children, min_cell_size, seed
        )
        return pa.table(
            {"cell": sample["cell"][: len(centroids)], "vector": centroids.tolist()}
        )

    is_sampled = lot("cell sample", seed, *FRAME_KEY) < expr(
        f"{_SAMPLE_PER_CELL} * parts / size"
    )
    samples = sized_join(points, oversized_df, ["cell"], xxhash64(*FRAME_KEY)).where(
        is_sampled
    )
    centroids = samples.groupBy("cell").applyInArrow(
        split_cell, "cell bigint, vector array<double>"
    )
    return materialize(centroids.withColumn("part", xxhash64("cell", "vector")))
