"""Circuit breaker replay. An open breaker falls back to the rule, and fallbacks count as errors.

Because of this feedback loop, the error count before a call is not a simple running sum. Calls can
be heavily skewed toward one instance, so they are not replayed in a single task. Instead they are
split into blocks, and each block builds a lookup table from initial to final error count. The table
is small: below a lower bound no call is diverted, and above an upper bound all are. Only these
tables are scanned sequentially; each block then replays its own calls in parallel.
"""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from idlewatch import limits
from idlewatch.functions import signs
from idlewatch.functions.arrays import fold, running_folds
from idlewatch.operators.joins import sized_join
from idlewatch.operators.ranking import running_totals
from idlewatch.session import materialize

CALLS_PER_BLOCK = 1024

_CALL_ORDER = ["called_at", "call_id"]
# An epoch (the "era" column) spans the calls between two resets of an instance.
_EPOCH_KEY = ["instance_id", "era"]
_BLOCK_KEY = [*_EPOCH_KEY, "block"]
_START_STATE_SCHEMA = "instance_id bigint, era bigint, block bigint, inherited bigint"
_START_STATE_BATCH_SIZE = 4096


def replay_calls(
    calls: DataFrame, decisions: DataFrame, model_failure: str | None = None
) -> DataFrame:
    """Replay each journal entry against its log's row in ``decisions``.

    ``decisions`` is the materialized output of ``guarded_decisions`` plus ``latency_ms``. Returns
    a journal with each call's new outcome, breaker state and decision. ``reset`` entries are kept.
    """
    entries = calls.dropDuplicates(["call_id"]).drop("latency_ms", "message")
    base_outcome = (
        when(col("outcome") == "reset", "reset")
        .when(col("problem") == "not_scorable", "error")
        .when(col("problem").isNotNull() | col("confidence").isNull(), "invalid")
        .when(col("fallback_used"), "fallback")
        .otherwise("ok")
    )
    fallback_reason = when(
        col("fallback_used"), model_failure or "the model cannot score this log"
    )
    message = coalesce(
        "problem", fallback_reason, when(col("confidence").isNull(), "unknown log")
    )
    joined = sized_join(
        materialize(entries), decisions, ["log_id"], col("call_id"), "left"
    )
    base_results = joined.select(
        *entries.drop("outcome").columns,
        base_outcome.alias("outcome"),
        message.alias("message"),
        signs.is_fault("rich_idle_ratio", "low_voltage_min").alias("rule_fault"),
        *("fault_detected", "confidence", "latency_ms"),
    )
    is_fallback = "outcome = 'fallback'"
    is_served = "outcome IN ('ok', 'fallback')"
    replayed = with_breaker_state(base_results).selectExpr(
        *entries.columns,
        f"if({is_served}, latency_ms, null) AS latency_ms",
        f"nvl(message, if({is_fallback}, 'circuit breaker open', null)) AS message",
        *("predictions", "errors_before", "breaker_open"),
        f"if({is_fallback}, rule_fault, fault_detected IS TRUE) AS fault_detected",
        f"if({is_fallback}, 'degraded', nvl(confidence, 'none')) AS confidence",
    )
    return replayed.unionByName(
        entries.where("outcome = 'reset'"), allowMissingColumns=True
    )


def with_breaker_state(entries: DataFrame) -> DataFrame:
    """Add ``predictions``, ``errors_before`` and ``breaker_open`` to deduplicated journal entries.

    Reset entries are dropped. An ``ok`` outcome becomes ``fallback`` while the breaker is open.
    """
    is_reset = col("outcome") == "reset"
    with_epochs = running_totals(
        entries, _EPOCH_KEY[:1], _CALL_ORDER, era=is_reset.cast("long")
    )
    numbered_calls = running_totals(
        with_epochs.where(~is_reset), _EPOCH_KEY, _CALL_ORDER, predictions=lit(1)
    )
    blocks_df = materialize(_pack_call_blocks(numbered_calls, entries.columns))

    def update_counts(error_counts: str, call: str) -> str:
        return f"transform({error_counts}, errors -> {_step('errors', call)})"

    final_counts = f"{fold('calls', 'sequence(low, high)', update_counts)} AS reached"
    lookup_tables = blocks_df.where("NOT is_last").selectExpr(
        *_BLOCK_KEY, "low", final_counts
    )
    start_states = (
        lookup_tables.repartition(*_EPOCH_KEY)
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInArrow(_propagate_error_counts, _START_STATE_SCHEMA)
    )
    running_counts = (
        f"array_prepend({running_folds('calls', 'inherited', _step)}, inherited)"
    )
    return (
        blocks_df.join(start_states.hint("shuffle_hash"), _BLOCK_KEY, "left")
        .withColumn("inherited", zeroifnull("inherited"))
        .selectExpr(
            f"inline(arrays_zip(calls, {running_counts})) AS (call, errors_before)"
        )
        .where("call IS NOT NULL")
        .withColumn(
            "breaker_open", signs.null_as_false("errors_before > call.tolerated")
        )
        .select("call.entry.*", "call.predictions", "errors_before", "breaker_open")
        .withColumn(
            "outcome", expr("if(outcome = 'ok' AND breaker_open, 'fallback', outcome)")
        )
    )


def _pack_call_blocks(numbered_calls: DataFrame, columns: list[str]) -> DataFrame:
    """Collect each block's sorted ``calls`` and compute the bounds of its lookup table.

    If a block starts with ``low`` or fewer errors, no call is diverted to the fallback. With
    ``high`` or more, every eligible call is.
    """
    predictions = col("predictions")
    outcome = col("outcome")
    has_min_calls = predictions >= limits.BREAKER_MIN_CALLS
    max_errors = when(has_min_calls, floor(predictions * limits.BREAKER_ERROR_RATE))
    is_failure = outcome.isin("fallback", "error")
    may_divert = has_min_calls & (outcome == "ok")
    call = struct(
        "predictions",
        max_errors.alias("tolerated"),
        is_failure.alias("fails"),
        may_divert.alias("may_divert"),
        struct(*columns).alias("entry"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("predictions")
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    bounds = {
        "low": when(may_divert, max_errors - count_if(is_failure).over(preceding)),
        "high": when(
            may_divert,
            max_errors + 1 - count_if(is_failure | may_divert).over(preceding),
        ),
    }
    return (
        numbered_calls.withColumn(
            "block", expr(f"(predictions - 1) DIV {CALLS_PER_BLOCK}")
        )
        .withColumns(bounds)
        .groupBy(*_BLOCK_KEY)
        .agg(
            sort_array(collect_list(call)).alias("calls"),
            zeroifnull(F.min("low")).alias("low"),
            zeroifnull(F.max("high")).alias("high"),
            expr("any(predictions = predictions_total) AS is_last"),
        )
    )


def _step(errors: str, call: str) -> str:
    return f"{errors} + int({call}.fails OR {call}.may_divert AND {errors} > {call}.tolerated)"


def _propagate_error_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan each epoch's sorted lookup tables and emit each following block's initial error count."""

    def scan_epoch(lookup_tables: Iterator[dict]) -> Iterator[dict]:
        errors = 0
        for table in lookup_tables:
            low = table.pop("low")
            final_counts = table.pop("reached")
            clamped = min(max(errors, low), low + len(final_counts) - 1)
            errors += final_counts[clamped - low] - clamped
            yield table | {"block": table["block"] + 1, "inherited": errors}

    rows = (row for batch in batches for row in batch.to_pylist())
    start_states = (
        row
        for _, epoch in itertools.groupby(rows, itemgetter(*_EPOCH_KEY))
        for row in scan_epoch(epoch)
    )
    return map(
        pa.RecordBatch.from_pylist,
        itertools.batched(start_states, _START_STATE_BATCH_SIZE),
    )
