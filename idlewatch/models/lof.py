"""The local outlier factor (Breunig et al., 2000), computed with joins over the k-NN graph."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.models import cells, parcels
from idlewatch.models.neighbours import (
    DEFAULT_NUM_NEIGHBOURS,
    DEFAULT_REACH,
    CellSizes,
    NeighbourIndex,
    SearchPass,
)
from idlewatch.models.training_set import Scaler, TrainingSet, fingerprint
from idlewatch.sensors import FRAME_KEY
from idlewatch.sources.scratch import (
    BucketedScratchTable,
    ScratchTable,
    materialize_to_scratch,
)

# Prevents division by zero when computing the density of duplicate frames.
_MIN_REACH_DISTANCE = 1e-10
# Bits of precision kept per term. The remaining bits allow hundreds of terms to be summed exactly.
_TERM_BITS = 44
_FRAMES_PER_BATCH = 20_000
_NODE_TYPE = "struct<log_id bigint, frame_idx bigint, place int, radius double>"
_GRAPH_SCHEMA = f"{parcels.PAYLOAD_SCHEMA}, nodes array<{_NODE_TYPE}>"


@dataclass(frozen=True)
class LocalOutlierFactor:
    """A local outlier factor (LOF) model.

    ``profile`` holds each training frame's ``radius`` (k-distance), ``density``, ``score`` and
    ``fingerprint``. ``scratch`` holds a newly fitted model's tables and is empty for a loaded one.
    """

    index: NeighbourIndex
    reach: float
    profile: DataFrame
    scratch: Sequence[ScratchTable] = field(default=(), metadata={"transient": True})

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        neighbours: int = DEFAULT_NUM_NEIGHBOURS,
        reach: float = DEFAULT_REACH,
        sizes: CellSizes = CellSizes(),
    ) -> "LocalOutlierFactor":
        """Find each training frame's nearest neighbours, then compute its density and LOF score."""
        index = NeighbourIndex.build(training, neighbours, sizes)
        spark = training.rows.sparkSession
        num_buckets = max(
            training.size // _FRAMES_PER_BATCH, spark.sparkContext.defaultParallelism
        )
        graph = BucketedScratchTable(
            spark.createDataFrame([], _GRAPH_SCHEMA).limit(0), num_buckets
        )
        with graph:
            index.own_waves(
                lambda search_pass: graph.append(_build_neighbour_graph(search_pass)),
                reach,
            )
            radii = graph.rows.selectExpr("inline(nodes)").where("radius IS NOT NULL")
            with ScratchTable(
                _aggregate_neighbours(graph, radii).drop("radius")
            ) as densities:
                score_table = ScratchTable(_aggregate_neighbours(graph, densities))
        fingerprints = training.rows.select(*FRAME_KEY, fingerprint(training.features))
        with score_table as scores:
            profile = ScratchTable(
                scores.join(fingerprints.hint("merge"), list(FRAME_KEY))
            )
        return cls(index, reach, profile.rows, [*index.scratch, profile])

    @classmethod
    def from_parameters(cls, index: dict, **parameters) -> "LocalOutlierFactor":
        """Rebuild the model from its saved fields."""
        return cls(
            NeighbourIndex(**{**index, "scaler": Scaler(**index["scaler"])}),
            **parameters,
        )

    def summary(self) -> dict:
        """Return the model settings to record with a training run."""
        return {"neighbours": self.index.count, "reach": self.reach}

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the neighbours' mean density divided by the frame's; about 1 is normal.

        Rows are scored as new frames unless they are flagged ``is_training`` and were seen during
        fitting with the same features. Those reuse their training score, which excludes a frame
        from its own neighbours.
        """

        def join_scores(
            frames: DataFrame, scores: DataFrame, join_key: list[str]
        ) -> DataFrame:
            return frames.join(
                scores.select(*join_key, "score").hint("merge"), join_key
            )

        def score_pass(search_pass: SearchPass) -> DataFrame:
            graph = BucketedScratchTable(
                _build_neighbour_graph(search_pass), search_pass.groups
            )
            with graph:
                return materialize_to_scratch(
                    _aggregate_neighbours(graph, self.profile).select(
                        *FRAME_KEY, "score"
                    )
                )

        frame_key = list(FRAME_KEY)
        fingerprint_key = [*FRAME_KEY, "fingerprint"]
        new_df, scored_dfs = df, []
        if "is_training" in df.columns:
            training_df = df.where("is_training").select(
                "*", fingerprint(self.index.scaler.features)
            )
            scored_dfs.append(
                join_scores(training_df, self.profile, fingerprint_key).drop(
                    "fingerprint"
                )
            )
            unmatched_df = training_df.join(
                self.profile.hint("merge"), fingerprint_key, "left_anti"
            )
            new_df = df.where("NOT is_training")
            unmatched_keys = materialize_to_scratch(
                unmatched_df.select(fingerprint_key)
            )
            if not unmatched_keys.isEmpty():
                rescore_df = training_df.join(
                    unmatched_keys, fingerprint_key, "left_semi"
                )
                new_df = new_df.unionByName(rescore_df.drop("fingerprint"))
        scores = self.index.in_waves(new_df, score_pass, self.reach) or [
            self.profile.limit(0)
        ]
        return _union_all(
            [join_scores(new_df, _union_all(scores), frame_key), *scored_dfs]
        )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _build_neighbour_graph(search_pass: SearchPass) -> DataFrame:
    """Build each group's serialized adjacency lists, which reference ``nodes`` by index (``place``).

    During fitting, the group's own frames are included in the nodes with their ``radius``. The
    reachability distances of a frame's edges ``inside`` the group are therefore already known, and
    only their sum is stored. Distances compress poorly, so they are kept only for ``outside`` edges.
    """
    is_fit = search_pass.skip_self

    def build_group_graph(group: int, results: pa.Table) -> Iterator[pa.Table]:
        neighbours = results["neighbours"].combine_chunks()
        counts = neighbours.value_lengths().to_numpy()
        distance, *key = (
            column.to_numpy() for column in neighbours.flatten().flatten()
        )
        radius = distance[counts.cumsum() - 1]
        src = np.arange(len(results)).repeat(counts)
        if is_fit:
            key = [
                np.append(values, results[name]) for values, name in zip(key, FRAME_KEY)
            ]
        node_ids, *key = _numbered(*key)
        (dst, query_nodes), radii = np.split(node_ids, [len(distance)]), np.full(
            len(key[0]), np.nan
        )
        edges = results.select(FRAME_KEY).append_column("radius", [radius])
        if is_fit:
            radii[query_nodes], edges = radius, edges.append_column(
                "place", [query_nodes]
            )
        # Sort by node index so the adjacency lists of consecutive frames share long runs.
        order = np.argsort(src * len(radii) + dst)
        distance, dst = distance[order], dst[order]
        is_external = np.isnan(radii[dst])
        reach_dists = np.maximum(distance, radii[dst])[~is_external]
        edges = (
            edges.append_column(
                "inside_span",
                [_deterministic_sums(reach_dists, src[~is_external], radius)],
            )
            .append_column(
                "inside",
                cells.to_list_array(src[~is_external], dst[~is_external], len(edges)),
            )
            .append_column(
                "outside",
                cells.to_list_array(src[is_external], dst[is_external], len(edges)),
            )
            .append_column(
                "distances",
                cells.to_list_array(
                    src[is_external], distance[is_external], len(edges)
                ),
            )
        )
        fields = [
            *key,
            np.arange(len(radii), dtype=np.int32),
            pa.array(radii, from_pandas=True),
        ]
        nodes = pa.StructArray.from_arrays(fields, [*FRAME_KEY, "place", "radius"])
        starts = range(0, len(edges), _FRAMES_PER_BATCH)
        (payloads,) = parcels.serialize_partitions(
            (group, edges.slice(start, _FRAMES_PER_BATCH)) for start in starts
        )
        offsets = (np.arange(len(payloads) + 1) * len(nodes) // len(payloads)).astype(
            np.int32
        )
        yield payloads.append_column("nodes", pa.ListArray.from_arrays(offsets, nodes))

    return search_pass.map_groups(build_group_graph, _GRAPH_SCHEMA)


def _numbered(log_ids: np.ndarray, frame_indices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Factorize frame keys into integer codes plus the distinct keys' log IDs and frame indices."""
    (log_codes, logs), (frame_codes, frames) = (
        pd.factorize(col, sort=True) for col in (log_ids, frame_indices)
    )
    codes, uniques = pd.factorize(log_codes * len(frames) + frame_codes, sort=True)
    return (
        codes.astype(np.int32),
        logs[uniques // len(frames)],
        frames[uniques % len(frames)],
    )


def _deterministic_sums(
    terms: np.ndarray, row_indices: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Sum terms per row, rounding them so the result is independent of order and partitioning.

    ``scale`` gives the approximate magnitude of each row's terms.
    """
    shift = (_TERM_BITS - np.frexp(np.maximum(scale, _MIN_REACH_DISTANCE))[1])[
        row_indices
    ]
    rounded = np.ldexp(np.rint(np.ldexp(terms, shift)), -shift)
    return np.bincount(row_indices, rounded, len(scale)).astype(float)


def _flatten_lists(
    batch: pa.RecordBatch, *columns: str
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the given list columns into parent row indices and values."""
    row_indices = [
        np.arange(len(batch)).repeat(batch[name].value_lengths()) for name in columns
    ]
    return np.concatenate(row_indices), np.concatenate(
        [batch[name].flatten() for name in columns]
    )


def _values_by_position(neighbours: pa.Table | None, column: str) -> np.ndarray:
    if neighbours is None:
        return np.empty(0)
    positions = neighbours["place"].to_numpy()
    values = np.full(positions.max() + 1, np.nan)
    values[positions] = neighbours[column].to_numpy()
    return values


def _aggregate_neighbours(
    graph: BucketedScratchTable, stats_df: DataFrame
) -> DataFrame:
    """Compute each frame's radius and density, plus its score if ``stats_df`` has densities.

    Density is derived from the neighbours' radii. If ``stats_df`` has no radii, it must contain
    the frame's own density.

    Frames in a ``group`` share most of their neighbours, so each is looked up once per group rather
    than once per edge. This also stops a very common neighbour from becoming a hot key. The edges
    are not shuffled.
    """
    stat_cols = [name for name in ("radius", "density") if name in stats_df.columns]
    nodes = graph.rows.selectExpr("group", "inline(nodes)")
    lookup_keys = (
        nodes if "density" in stat_cols else nodes.where("radius IS NULL")
    ).drop("radius")
    lookup = lookup_keys.join(
        stats_df.select(*FRAME_KEY, *stat_cols).hint("merge"), list(FRAME_KEY)
    )

    def aggregate_group(
        _: int, frames: pa.Table, neighbours: pa.Table | None
    ) -> Iterator[pa.Table]:
        node_stats = {
            column: _values_by_position(neighbours, column) for column in stat_cols
        }
        for batch in frames.to_batches(_FRAMES_PER_BATCH):
            src, dst = _flatten_lists(batch, "inside", "outside")
            counts = np.bincount(src)
            radius = batch["radius"].to_numpy()
            if "radius" in stat_cols:
                external_src, external_dst = _flatten_lists(batch, "outside")
                reach_dists = np.maximum(
                    batch["distances"].flatten().to_numpy(),
                    node_stats["radius"][external_dst],
                )
                reach_sum = batch["inside_span"].to_numpy() + _deterministic_sums(
                    reach_dists, external_src, radius
                )
                density = 1 / (_MIN_REACH_DISTANCE + reach_sum / counts)
            else:
                density = node_stats["density"][batch["place"].to_numpy()]
            metrics = {"radius": radius, "density": density}
            if "density" in stat_cols:
                densities = node_stats["density"][dst]
                max_density = np.zeros(len(batch))
                np.maximum.at(max_density, src, densities)
                metrics["score"] = (
                    _deterministic_sums(densities, src, max_density) / counts / density
                )
            yield pa.table({name: batch[name] for name in FRAME_KEY} | metrics)

    schema = "log_id bigint, frame_idx bigint, radius double, density double"
    schema += ", score double" if "density" in stat_cols else ""
    payloads = parcels.partition_into_payloads(
        lookup.drop(*FRAME_KEY), parcels.by_group
    )
    return parcels.cogroup_bucketed(
        graph.rows, graph.buckets, payloads, aggregate_group, schema
    )
