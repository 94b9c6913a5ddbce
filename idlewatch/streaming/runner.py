"""Start streaming jobs and replay stored tables through them."""

import logging
import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from idlewatch.functions import clock
from idlewatch.session import materialize, shuffle_partition_count
from idlewatch.sources import paths
from idlewatch.sources.sinks import make_run_timestamp
from idlewatch.sources.store import Store, Table

Changes = Mapping[Table, DataFrame]
Job = Callable[[DataFrame, str], DataStreamWriter]

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
STREAM_SETTINGS = {
    # RocksDB keeps state off-heap, which matters for jobs that retain every ID they have seen.
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Micro-batches are small, and their latency matters more than the number of tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
# Approximate number of rows that each task sorts in memory when the batch size is known.
ROWS_PER_TASK = 500_000

_QUERY_START_LOCK = threading.Lock()

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IdleTimer:
    """A timeout whose ``changes`` are committed once a stream has been idle for ``seconds``."""

    seconds: float
    changes: Callable[[Store], Changes]


def build_store_writer(
    stream_df: DataFrame,
    folder: str,
    compute_changes: Callable[[DataFrame, Store], Changes],
    timer: IdleTimer | None = None,
) -> DataStreamWriter:
    """Build a writer that commits each batch's changes to the store in ``folder`` exactly once.

    Each commit also sets the ``timer``'s deadline, and firing clears it, so it fires once even
    across a restart. The deadline is compared with the time the batch was planned, so an empty
    batch retried after a long outage cannot fire the timer while rows are pending.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it is already committed, or the streaming state falls behind.
        df, batch_time = materialize(batch_df), None
        store = Store(batch_df.sparkSession, folder)
        if store.notes.get("batch") == batch_id:
            return
        if timer:
            df, batch_time = (
                df.where("tick IS NULL").drop("tick"),
                df.agg(F.max("tick")).first()[0],
            )
        if store.is_new or not df.isEmpty():
            deadline = timer and time.time() + timer.seconds
            store.commit(compute_changes(df, store), batch=batch_id, due=deadline)
        elif batch_time and batch_time >= (store.notes.get("due") or math.inf):
            store.commit(timer.changes(store), batch=batch_id, due=None)

    if timer:
        stream_df = stream_df.unionByName(
            create_tick_stream(stream_df.sparkSession), allowMissingColumns=True
        )
    return (
        build_checkpointed_writer(stream_df, folder)
        .outputMode("update")
        .foreachBatch(commit_batch)
    )


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per trigger, where ``tick`` is the batch time in epoch seconds."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return rate_stream.select(current_timestamp().cast("double").alias("tick"))


def build_checkpointed_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that checkpoints under ``folder`` and resumes from that checkpoint."""
    return stream_df.writeStream.option("checkpointLocation", f"{folder}/_progress")


def start(
    spark: SparkSession,
    job: DataStreamWriter,
    every: str | None = None,
    batch_rows: int = 0,
) -> StreamingQuery:
    """Start a job with a trigger interval such as ``"10 seconds"``, or ``availableNow`` by default.

    The number of state partitions is fixed when a job first starts. It equals the session's shuffle
    partition count, or more if the expected ``batch_rows`` require it.
    """
    num_partitions = max(
        shuffle_partition_count(spark), math.ceil(batch_rows / ROWS_PER_TASK)
    )
    shuffle_conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK, _override_spark_conf(
        spark, {**STREAM_SETTINGS, **shuffle_conf}
    ):
        return job.trigger(**trigger).start()


def build_arrival_period_filters(df: DataFrame, count: int) -> list[Column]:
    """Build ordered filters that split ``df`` into ``count`` equal periods of ``received_at``."""
    min_micros, max_micros = df.select(
        *(
            coalesce(clock.to_micros(agg_func("received_at")), lit(0))
            for agg_func in (F.min, F.max)
        )
    ).first()
    bounds_micros = (
        min_micros + (max_micros + 1 - min_micros) * i // count
        for i in range(count + 1)
    )
    bounds = [clock.from_micros(lit(micros)) for micros in bounds_micros]
    received_at = col("received_at")
    return [
        (received_at >= lower) & (received_at < upper)
        for lower, upper in pairwise(bounds)
    ]


def arrivals(df: DataFrame, count: int) -> list[DataFrame]:
    """Split ``df`` into one DataFrame per period from ``build_arrival_period_filters``."""
    return [
        df.where(period_filter)
        for period_filter in build_arrival_period_filters(df, count)
    ]


def replay(
    source_df: DataFrame,
    folder: str,
    job: Job,
    batches: int,
    in_order: bool = False,
    upsets: Callable[[Store, DataFrame], bool] | None = None,
) -> Store:
    """Backfill a job by delivering a table to its inbox in arrival order, one batch at a time.

    The job is stopped and resumed after every batch, as it would be by a scheduler. The inbox
    records what has been delivered, so calling this again after an interruption, or on a table that
    has grown, splits only the remaining rows into ``batches``.

    The whole table is reprocessed in ``<folder>/restated`` if ``in_order`` is set and new rows
    predate the last delivery, or if ``upsets`` reports that new rows conflict with stored results.
    Returns the current store (see ``get_current_store``).
    """
    spark = source_df.sparkSession
    folder = get_current_store(spark, folder).root
    inbox = f"{folder}/inbox"
    staging = f"{folder}/_staging/{make_run_timestamp()}"
    delivered_count = paths.count_children(spark, inbox)
    pending_df = source_df
    if delivered_count:
        delivered_df = spark.read.schema(source_df.schema).parquet(
            inbox, recursiveFileLookup=True
        )
        pending_df, backdated_df = _find_undelivered_rows(source_df, delivered_df)
        has_conflict = upsets is not None and upsets(Store(spark, folder), pending_df)
        if has_conflict or in_order and not backdated_df.isEmpty():
            logger.warning(
                "rows were added before the end of %s; replaying them all", inbox
            )
            return replay(
                source_df, f"{folder}/restated", job, batches, in_order, upsets
            )
        pending_df = pending_df.unionByName(backdated_df)

    staged_paths = stage_batches(pending_df, staging, batches)
    if not staged_paths:
        # An empty delivery still lets the job create its tables or finish an interrupted batch.
        staged_paths = [f"{staging}/nothing"]
        source_df.limit(0).write.parquet(staged_paths[0])
    writer = None
    max_batch_rows = max(
        spark.read.schema(source_df.schema).parquet(path).count()
        for path in staged_paths
    )
    for batch_number, path in enumerate(staged_paths, delivered_count):
        paths.publish(spark, path, f"{inbox}/{batch_number:09}")
        reader = spark.readStream.schema(source_df.schema).option(
            "maxFileAge", "36500d"
        )
        writer = writer or job(reader.parquet(inbox, recursiveFileLookup=True), folder)
        start(spark, writer, batch_rows=max_batch_rows).awaitTermination()
    return Store(spark, folder)


def stage_batches(df: DataFrame, folder: str, count: int) -> list[str]:
    """Write each non-empty arrival period to its own folder and return the paths in order.

    Each period is filtered separately, as a partitioned write would sort every input split in memory.
    """
    period_filters = build_arrival_period_filters(df, count)
    row_counts = df.agg(*map(count_if, period_filters)).first()
    filters_by_path = {
        f"{folder}/batch={i + 1}": period_filters[i]
        for i in range(count)
        if row_counts[i]
    }
    for path, period_filter in filters_by_path.items():
        df.where(period_filter).write.parquet(path)
    return list(filters_by_path)


def get_current_store(spark: SparkSession, folder: str) -> Store:
    """Return the store that ``replay`` maintains for ``folder``, following any restatements."""
    restated_store = Store(spark, f"{folder}/restated")
    return (
        Store(spark, folder)
        if restated_store.is_new
        else get_current_store(spark, restated_store.root)
    )


def _find_undelivered_rows(
    source_df: DataFrame, delivered_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows received after the last delivery, and the backdated rows not yet delivered.

    A checksum over ``received_at`` avoids the full comparison when there are no backdated rows.
    """
    checksum = F.sum(xxhash64("received_at").cast("decimal(38, 0)"))
    high_water_mark, expected_checksum = delivered_df.agg(
        clock.to_micros(F.max("received_at")), checksum
    ).first()
    if high_water_mark is None:
        return source_df, source_df.limit(0)
    is_later = col("received_at") > clock.from_micros(lit(high_water_mark))
    earlier_df = source_df.where(~is_later)
    checksum_matches = earlier_df.agg(checksum).first()[0] == expected_checksum
    backdated_df = (
        source_df.limit(0)
        if checksum_matches
        else materialize(earlier_df.exceptAll(delivered_df))
    )
    return source_df.where(is_later), backdated_df


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration.

    A query copies the configuration when it starts, so it can be restored immediately afterwards.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
