"""Spark session setup and helpers for the shared scratch directory."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sensor tables compress about 10x, so even small inputs benefit from multiple partitions.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # For wide tables, recording call sites and formatting plans takes longer than planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run on any other session."""
    spark_conf = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("idlewatch").config(map=spark_conf).getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, it is ``scratch`` in the session's warehouse. A cluster whose warehouse
    lies on the driver's own disk, as it does by default, is refused.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        checkpoint_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
        )
        if (
            checkpoint_dir.startswith("file:")
            and sc.master.partition("[")[0] != "local"
        ):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a unique path in the shared scratch directory."""
    return output or f"{shared_folder(spark)}/idlewatch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_compacted(
    df: DataFrame, rows_per_partition: int = 200_000
) -> DataFrame:
    """Checkpoint a narrow, possibly small DataFrame and coalesce it to avoid excess tasks."""
    df = materialize(df)
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(df.count() // rows_per_partition, default_parallelism))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for work that is compute-heavy relative to its data size.

    Uses one partition per core, or the configured number of shuffle partitions if that is higher.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]
