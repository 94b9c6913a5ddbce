"""Parsing, deduplication and data quality metrics for the live text feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, lit, max_by, struct, when

from idlewatch.functions import cleaning, clock
from idlewatch.functions.arrays import array_of
from idlewatch.functions.grid import Grid
from idlewatch.operators import blocks
from idlewatch.operators.ranking import top_k
from idlewatch.sensors import NUMERIC_SENSORS, SENSORS, TEXT_SENSOR

SESSION_FRAME_KEY = ["session_id", "frame_idx"]


def parse_sensors(
    df: DataFrame, keep: Sequence[str], cells: Column | None = None
) -> DataFrame:
    """Return the ``keep`` columns and 20 typed sensor columns. Unparseable values become null.

    ``cells`` is an array of strings in sensor order and defaults to the sensor columns of ``df``.
    """
    cells = expr(array_of(SENSORS)) if cells is None else cells
    return (
        df.select(*keep, cleaning.clean_cells(cells).alias("texts"))
        .withColumn("numbers", cleaning.parse_numbers(col("texts")))
        .selectExpr(
            *keep,
            *(
                f"{'texts' if sensor == TEXT_SENSOR else 'numbers'}[{index}] AS {sensor}"
                for index, sensor in enumerate(SENSORS)
            ),
        )
    )


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per session and frame, breaking ties by highest ``message_id``."""
    newest_first = [desc("received_at"), desc("message_id")]
    return top_k(messages, SESSION_FRAME_KEY, newest_first, 1).drop("place")


def cleaning_losses(messages: DataFrame) -> DataFrame:
    """Count each numeric sensor's cells by parse status and find its most common invalid value."""
    cells = (
        messages.select("message_id", "session_id", *NUMERIC_SENSORS)
        .distinct()
        .selectExpr("session_id", f"{array_of(NUMERIC_SENSORS)} AS cell")
        .withColumns(
            {
                "sensor": lit(list(NUMERIC_SENSORS)),
                "text": cleaning.clean_cells(col("cell")),
            }
        )
        .withColumn("number", cleaning.parse_numbers(col("text")))
        .selectExpr("session_id", "inline(arrays_zip(sensor, cell, text, number))")
    )
    parse_status = (
        when(col("cell").isNull(), "null")
        .when(col("text").isNull(), "missing")
        .when(col("number").isNull(), "unreadable")
        .otherwise("parsed")
    )
    status_df = cells.withColumn("fate", parse_status).selectExpr(
        "sensor",
        "fate",
        "if(fate = 'unreadable', session_id, null) AS session_id",
        "if(fate = 'unreadable', cell, null) AS junk",
    )
    # Compute counts by status and invalid value, plus the affected sessions, in a single pass.
    counts = (
        status_df.groupBy(*status_df.columns)
        .count()
        .groupingSets(
            [("sensor", "fate", "junk"), ("sensor", "session_id")], *status_df.columns
        )
        .agg(F.sum("count").alias("cells"))
    )
    report = counts.groupBy("sensor").agg(
        *(
            expr(f"sum(cells) FILTER (WHERE fate = '{status}') AS {status}_cells")
            for status in ("null", "missing", "unreadable", "parsed")
        ),
        count("session_id").alias("sessions_affected"),
        expr(
            "min_by(junk, (-cells, junk)) FILTER (WHERE junk IS NOT NULL) AS top_unreadable"
        ),
    )
    sensors = Grid.of("sensor string", NUMERIC_SENSORS).table(messages.sparkSession)
    return sensors.join(report, "sensor", "left").fillna(0)


def time_steps(messages: DataFrame) -> DataFrame:
    """Return each frame's parsed timestamp and the seconds since the session's previous frame."""
    latest_ts = max_by(
        clock.parse_timestamp(col("ts_text")), struct("received_at", "message_id")
    )
    log_messages = messages.withColumnRenamed("session_id", "log_id")
    frames = log_messages.groupBy("log_id", "frame_idx").agg(latest_ts.alias("ts"))
    window_exprs = {"previous": lag("ts").over(blocks.block_window())}
    step_micros = clock.to_micros(col("ts")) - clock.to_micros(col("previous"))
    return blocks.with_lookback_columns(frames, ["ts"], 1, window_exprs).select(
        col("log_id").alias("session_id"),
        "frame_idx",
        "ts",
        (step_micros / clock.MICROS_PER_SECOND).alias("step_seconds"),
    )
