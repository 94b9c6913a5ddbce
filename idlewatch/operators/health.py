"""Health metrics for running detector instances, computed from their call log.

Calls can be heavily skewed toward one instance, so no instance is sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    expr,
    lag,
    least,
    lit,
    struct,
)

from idlewatch import limits
from idlewatch.functions.cleaning import finite_or_null
from idlewatch.functions.metrics import share
from idlewatch.operators import ranking
from idlewatch.operators.joins import salted_join

_INSTANCE_KEY = ["instance_id"]
_CALL_ORDER = ["called_at", "call_id"]
_CALLS_PER_BLOCK = 4096


def outcomes(calls: DataFrame) -> DataFrame:
    """Convert each call's outcome to boolean flags and keep ``latency_ms`` only on success."""
    return calls.selectExpr(
        "call_id",
        "instance_id",
        "called_at",
        "received_at",
        "outcome = 'ok' AS is_ok",
        "outcome = 'invalid' AS is_invalid",
        "outcome IN ('fallback', 'error') AS is_error",
        "outcome = 'reset' AS is_reset",
        f"if(outcome = 'ok', {finite_or_null('latency_ms')}, null) AS latency_ms",
    )


def journal_entries(calls: DataFrame) -> DataFrame:
    """Deduplicate ``outcomes`` by ``call_id`` to build the ``entries`` other functions expect."""
    return outcomes(calls).dropDuplicates(["call_id"])


def is_tripped() -> Column:
    """Return whether ``predictions`` and ``error_rate`` trip the circuit breaker."""
    has_min_calls = col("predictions") >= limits.BREAKER_MIN_CALLS
    return has_min_calls & (col("error_rate") > limits.BREAKER_ERROR_RATE)


def current_health(
    entries: DataFrame, window_size: int = limits.LATENCY_HISTORY
) -> DataFrame:
    """Return each instance's counters since its last reset and its mean recent latency."""
    last_resets = entries.groupBy(*_INSTANCE_KEY).agg(
        expr("max(struct(called_at, call_id)) FILTER (WHERE is_reset) AS last_reset")
    )
    counters = (
        salted_join(entries, last_resets, _INSTANCE_KEY, spread=col("call_id"))
        .withColumn(
            "counts", expr("coalesce(struct(called_at, call_id) > last_reset, true)")
        )
        .groupBy(*_INSTANCE_KEY)
        .agg(
            expr("count_if(counts) AS predictions"),
            expr("count_if(counts AND is_error) AS errors"),
            expr("max(called_at) FILTER (WHERE is_ok) AS last_prediction_at"),
        )
    )
    newest_first = [desc(name) for name in _CALL_ORDER]
    latencies = (
        ranking.top_k(
            entries.where("latency_ms IS NOT NULL"),
            _INSTANCE_KEY,
            newest_first,
            window_size,
        )
        .groupBy(*_INSTANCE_KEY)
        .agg(avg("latency_ms").alias("avg_latency_ms"))
    )
    return (
        counters.join(latencies, _INSTANCE_KEY, "left")
        .withColumn("error_rate", expr("errors / greatest(predictions, 1)"))
        .select(
            "instance_id",
            "predictions",
            "errors",
            "error_rate",
            is_tripped().alias("breaker_open"),
            expr("coalesce(avg_latency_ms, 0) AS avg_latency_ms"),
            "last_prediction_at",
        )
    )


def replay_breaker(entries: DataFrame) -> DataFrame:
    """Return the circuit breaker's counters at each call and whether they trigger the fallback.

    Running counts are computed within each range partition (``slice``) of an instance's calls and
    restart after every reset. Calls before a slice's first reset are then offset by the counts
    carried over from earlier slices.
    """
    running_resets = count_if("is_reset").over(
        ranking.slice_window(_INSTANCE_KEY, _CALL_ORDER)
    )
    since_reset_window = ranking.slice_window([*_INSTANCE_KEY, "resets"], _CALL_ORDER)
    running_counts = (
        ranking.range_partition(entries, _INSTANCE_KEY, _CALL_ORDER)
        .withColumn("resets", running_resets)
        .withColumn("calls", count_if(~col("is_reset")).over(since_reset_window))
        .withColumn("errors", count_if("is_error").over(since_reset_window))
    )
    instance_window = Window.partitionBy(*_INSTANCE_KEY).orderBy("slice")
    carryover_window = Window.partitionBy(*_INSTANCE_KEY, "era").orderBy("slice")
    carryover = struct(
        *(
            F.sum(name).over(carryover_window).alias(name)
            for name in ("calls", "errors")
        )
    )
    slice_offsets = (
        running_counts.groupBy(*_INSTANCE_KEY, "slice")
        .agg(expr("max(struct(resets, calls, errors)) AS final"))
        .select(*_INSTANCE_KEY, "slice", "final.*")
        .withColumn("era", F.sum("resets").over(instance_window))
        .withColumn("left_over", carryover)
        .select(
            *_INSTANCE_KEY,
            "slice",
            lag("left_over").over(instance_window).alias("inherited"),
        )
    )
    return (
        running_counts.join(
            slice_offsets.hint("shuffle_hash"), [*_INSTANCE_KEY, "slice"]
        )
        .where("NOT is_reset")
        .withColumn("base", expr("if(resets = 0, inherited, null)"))
        .withColumn("predictions", expr("calls + coalesce(base.calls, 0)"))
        .withColumn(
            "errors_before", expr("errors + coalesce(base.errors, 0) - int(is_error)")
        )
        .withColumn("error_rate", expr("errors_before / predictions"))
        .select(
            "call_id",
            "instance_id",
            "predictions",
            "errors_before",
            "error_rate",
            (is_tripped() & ~col("is_invalid")).alias("use_fallback"),
        )
    )


def rolling_latency(
    entries: DataFrame, window_size: int = limits.LATENCY_HISTORY
) -> DataFrame:
    """Compute the rolling mean latency over each instance's last ``window_size`` successful calls.

    Calls are numbered and split into blocks. The trailing calls of each block are replicated into
    the next one so that windows can span block boundaries.
    """
    timed_calls = entries.where("latency_ms IS NOT NULL").select(
        *_INSTANCE_KEY, *_CALL_ORDER, "latency_ms"
    )
    block_size = max(_CALLS_PER_BLOCK, window_size)
    source_block = f"call_no DIV {block_size}"
    overlap_block = f"(call_no + {window_size - 1}) DIV {block_size}"
    rolling_window = (
        Window.partitionBy(*_INSTANCE_KEY, "block")
        .orderBy("call_no")
        .rowsBetween(1 - window_size, 0)
    )
    return (
        ranking.running_totals(timed_calls, _INSTANCE_KEY, _CALL_ORDER, call_no=lit(1))
        .withColumn(
            "block", expr(f"explode(sequence({source_block}, {overlap_block}))")
        )
        .withColumn("history_size", least("call_no", lit(window_size)).cast("int"))
        .withColumn("avg_latency_ms", avg("latency_ms").over(rolling_window))
        .where(f"block = {source_block}")
        .select("call_id", "instance_id", "called_at", "history_size", "avg_latency_ms")
    )


def hourly_sums(entries: DataFrame) -> DataFrame:
    """Compute additive metrics per instance and hour, which can be merged across batches."""
    hour_start = expr(
        "date(called_at)::timestamp_ntz + make_dt_interval(0, hour(called_at))"
    )
    return (
        entries.where("NOT is_reset")
        .groupBy(*_INSTANCE_KEY, hour_start.alias("hour_start"))
        .agg(
            expr("count(*) AS predictions"),
            expr("count_if(is_error) AS errors"),
            expr("count(latency_ms) AS timed_calls"),
            expr("sum(latency_ms) AS total_latency_ms"),
        )
    )


def hourly_health(partial_sums: DataFrame) -> DataFrame:
    """Merge ``hourly_sums`` and derive each hour's error rate, mean latency and health flag."""
    group_keys = [*_INSTANCE_KEY, "hour_start"]
    return (
        partial_sums.groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in partial_sums.drop(*group_keys).columns
            )
        )
        .withColumn("error_rate", expr("errors / predictions"))
        .withColumn(
            "avg_latency_ms", share(col("total_latency_ms"), col("timed_calls"))
        )
        .withColumn("is_unhealthy", is_tripped())
    )
