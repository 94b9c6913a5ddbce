"""Ranks and running totals under any ordering, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from idlewatch.session import shuffle_partition_count
from idlewatch.sources.scratch import materialize_to_scratch

Order = Sequence[Column | str]

# Slices (range partitions) are hashed to tasks, so each core needs several to balance the load.
_SLICES_PER_CORE = 4


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 in ``place``.

    The limit is first applied within each input partition, which handles skewed groups. Spark
    does this automatically for a small ``k``; a larger one needs an explicit extra window.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).where(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("share", spark_partition_id()), *keys, "share"
        ).drop("share")
    return limit_per_group(df, *keys)


def range_partition(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition the rows evenly and add the partition ID as ``slice``.

    A group can span several slices. Range boundaries are sampled, so the result is materialised to
    keep them stable across task retries.
    """
    num_partitions = shuffle_partition_count(df.sparkSession)
    num_slices = max(
        num_partitions,
        _SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = df.repartitionByRange(num_slices, *keys, *order_by)
    return materialize_to_scratch(
        partitioned.withColumn("slice", spark_partition_id()).coalesce(num_partitions)
    )


def slice_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a cumulative window partitioned by group and ``slice``."""
    window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, **measures: Column
) -> DataFrame:
    """Add each measure's running sum per group as ``<name>`` and its total as ``<name>_total``.

    ``order_by`` must be unique within a group. Each slice is summed independently and then offset
    by the preceding slices, so windows over a whole group process only one row per slice.
    """
    if not keys:
        single_group = df.withColumn("everything", lit(True))
        return running_totals(single_group, ["everything"], order_by, **measures).drop(
            "everything"
        )
    partitioned = range_partition(df, keys, order_by)
    slice_sums = partitioned.groupBy(*keys, "slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*keys).orderBy("slice")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = slice_sums.select(
        *keys,
        "slice",
        *(
            (F.sum(name).over(group_window) - col(name)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )
    running_window = slice_window(keys, order_by)
    return (
        partitioned.join(slice_offsets.hint("shuffle_hash"), [*keys, "slice"])
        .withColumns(
            {
                name: col(name) + F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .drop("slice")
    )
