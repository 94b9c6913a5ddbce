"""Incrementally updated Parquet tables with atomic multi-table commits.

A run writes only its changes, to ``<root>/<table>/<run>.<attempt>``, and then publishes a commit
marker in ``<root>/_runs``. Readers ignore uncommitted attempts, so an interrupted run leaves the
tables unchanged and is safe to retry. A store supports only one writer at a time.

Tables used for key lookups are hash-partitioned into buckets by the first key column, with one
bucket per shuffle partition of the first run. A run reads and compacts only the buckets it touches.
"""

import bisect
import itertools
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from idlewatch.operators.joins import fits_broadcast, salted_join
from idlewatch.operators.ranking import top_k
from idlewatch.session import materialize, run_concurrently, shuffle_partition_count
from idlewatch.sources import paths

# Tiered compaction fan-in: this many parts of a bucket are merged into one part of the next tier.
# Read and write amplification therefore grow logarithmically with the number of runs.
MERGE_EVERY = 16


@dataclass(frozen=True)
class Table:
    """A table definition. Runs append, upsert if ``key`` is set, or overwrite if ``replaces`` is.

    ``bucketed`` enables key lookups without a full scan, at the cost of one shuffle per run.
    ``prune`` may drop rows that are no longer needed from the parts being compacted.
    ``stretch`` is a SQL expression over the key that groups rows which tend to be written together.
    Reads then shuffle only the groups that were written by more than one run.
    """

    name: str
    key: Sequence[str] = ()
    bucketed: bool = False
    replaces: bool = False
    prune: Callable[["Store", DataFrame], DataFrame] | None = None
    stretch: str | None = None


class Store:
    """The tables under ``root`` as of the latest committed run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._runs = _find_first_false(
            lambda run: paths.exists(spark, self._marker_path(run))
        )
        self._marker = {
            "notes": {},
            "buckets": shuffle_partition_count(spark),
            "tables": {},
        }
        if self._runs:
            self._marker = json.loads(
                paths.read_text(spark, self._marker_path(self._runs - 1))
            )

    @property
    def is_new(self) -> bool:
        """Whether the store has no committed runs, and so nothing to read."""
        return not self._runs

    @property
    def notes(self) -> dict:
        """Metadata recorded with previous commits, such as source offsets."""
        return self._marker["notes"]

    @property
    def buckets(self) -> int:
        """The number of hash buckets, fixed by the first run."""
        return self._marker["buckets"]

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, optionally inner-joined with ``among``.

        ``among`` must contain at least the first key column, which is used for bucket pruning.
        """
        metadata = self._marker["tables"][table.name]
        parts = metadata["parts"]
        if among is not None and table.bucketed:
            bucket_ids = among.select(self._bucket(table)).distinct().collect()
            selected_buckets = (f"bucket={bucket_id}" for (bucket_id,) in bucket_ids)
            parts = {
                bucket: parts[bucket] for bucket in selected_buckets if bucket in parts
            }
        df = self._scan(table, StructType.fromJson(metadata["schema"]), parts)
        if among is not None:
            df = _filter_by_keys(df, among.distinct(), table)
        needs_dedup = any(len(folders) > 1 for folders in parts.values())
        return (_get_latest_records(df, table) if needs_dedup else df).drop("_run")

    def commit(self, changes: Mapping[Table, DataFrame], **notes: object) -> None:
        """Atomically commit a run's changes to its tables. Keys must be unique within a run."""
        folder = next(
            name
            for name in (f"{self._runs:09}.{attempt}" for attempt in itertools.count())
            if not any(
                paths.exists(self.spark, f"{self.root}/{t.name}/{name}")
                for t in changes
            )
        )
        updates = (
            partial(self._update, table, df, folder) for table, df in changes.items()
        )
        metadata = zip(
            (table.name for table in changes), run_concurrently(self.spark, *updates)
        )
        marker = self._marker | {
            "notes": self.notes | notes,
            "tables": self._marker["tables"] | dict(metadata),
        }
        temp_path = f"{self.root}/_drafts/{folder}"
        paths.write_text(self.spark, temp_path, json.dumps(marker))
        paths.publish(self.spark, temp_path, self._marker_path(self._runs))
        self._runs, self._marker = self._runs + 1, marker

    def retired(self, table: Table) -> list[str]:
        """List folders of past runs that the table no longer references, for a retention job."""
        in_use = set().union(*self._marker["tables"][table.name]["parts"].values())
        folders = paths.children(self.spark, f"{self.root}/{table.name}")
        unused = (
            name for name in folders if name not in in_use and name < f"{self._runs:09}"
        )
        return [f"{self.root}/{table.name}/{name}" for name in unused]

    def _update(self, table: Table, changes_df: DataFrame, folder: str) -> dict:
        """Write one table's changes, compact buckets as needed, and return its new metadata."""
        previous = {} if table.replaces else self._marker["tables"].get(table.name, {})
        parts, write_counts = dict(previous.get("parts", {})), dict(
            previous.get("writes", {})
        )
        df = changes_df.withColumn("_run", lit(self._runs))
        written_buckets = self._write(table, df, folder)
        to_compact = {
            bucket: parts[bucket][-count:]
            for bucket in written_buckets
            if (count := _count_parts_to_compact(write_counts.get(bucket, 0))) > 1
        }
        if to_compact:
            merged = _get_latest_records(
                self._scan(table, df.schema, to_compact), table
            )
            self._write(
                table,
                table.prune(self, merged) if table.prune else merged,
                f"{folder}.m",
            )
            parts |= {
                b: [*parts[b][: -len(to_compact[b])], f"{folder}.m"] for b in to_compact
            }
        for bucket in written_buckets:
            parts[bucket] = [*parts.get(bucket, []), folder]
            write_counts[bucket] = write_counts.get(bucket, 0) + 1
        return {"schema": df.schema.jsonValue(), "parts": parts, "writes": write_counts}

    def _write(self, table: Table, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` to a new folder and return the names of the buckets written."""
        path = f"{self.root}/{table.name}/{folder}"
        if not table.bucketed:
            df.write.parquet(path)
            return [""]
        bucketed_df = df.withColumn("bucket", self._bucket(table)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(path)
        return [
            name
            for name in paths.children(self.spark, path)
            if name.startswith("bucket=")
        ]

    def _scan(
        self, table: Table, schema: StructType, parts: Mapping[str, Iterable]
    ) -> DataFrame:
        base = f"{self.root}/{table.name}"
        folders = [
            f"{base}/{folder}/{bucket}" for bucket in parts for folder in parts[bucket]
        ]
        return self.spark.read.schema(schema).parquet(*folders)

    def _bucket(self, table: Table) -> Column:
        return pmod(xxhash64(col(table.key[0]).cast("string")), self.buckets)

    def _marker_path(self, run: int) -> str:
        return f"{self.root}/_runs/{run:09}"


def _find_first_false(predicate: Callable[[int], bool]) -> int:
    """Find the first false index by exponential search.

    Commit markers are numbered consecutively, so this counts them without listing the folder.
    """
    limit = next(
        2**bits - 1 for bits in itertools.count() if not predicate(2**bits - 1)
    )
    return bisect.bisect_left(
        range(limit), True, lo=limit // 2, key=lambda n: not predicate(n)
    )


def _count_parts_to_compact(write_count: int) -> int:
    """Return how many of a bucket's latest parts to compact after ``write_count`` writes.

    Compaction cascades through the tiers like carries in a base-``MERGE_EVERY`` counter.
    """
    if not write_count or write_count % MERGE_EVERY:
        return 1
    return MERGE_EVERY - 1 + _count_parts_to_compact(write_count // MERGE_EVERY)


def _filter_by_keys(df: DataFrame, among: DataFrame, table: Table) -> DataFrame:
    """Join with ``among``. Partial keys may be skewed, so salt with the remaining key columns."""
    keys = [name for name in table.key if name in among.columns]
    salt_cols = [name for name in table.key if name not in keys]
    return (
        salted_join(df, among, keys, xxhash64(*salt_cols))
        if salt_cols
        else df.join(among, keys)
    )


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    def deduplicate(subset: DataFrame) -> DataFrame:
        return (
            top_k(subset, table.key, [desc("_run")], 1).drop("place")
            if table.key
            else subset
        )

    if table.stretch is None:
        return deduplicate(df)
    tagged_df = df.withColumn("_stretch", expr(table.stretch))
    groups = tagged_df.groupBy("_stretch").agg(
        expr("min(_run) < max(_run) AS is_layered")
    )
    multi_run_groups = materialize(groups.where("is_layered").select("_stretch"))
    if not fits_broadcast(multi_run_groups):
        return deduplicate(df)
    single_run_df, multi_run_df = (
        tagged_df.join(broadcast(multi_run_groups), "_stretch", how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )
    return single_run_df.unionByName(deduplicate(multi_run_df))
