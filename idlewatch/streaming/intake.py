"""Streaming ingestion of the live text feed and uploaded files."""

from dataclasses import asdict

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from idlewatch.functions import clock
from idlewatch.operators import feed, log_files, quality, rules
from idlewatch.sources.folders import read_files
from idlewatch.sources.listing import Listing, Offset
from idlewatch.sources.store import Store, Table
from idlewatch.streaming.ledger import (
    ARRIVAL_DAY_COLUMN,
    build_deduplicating_store_writer,
)
from idlewatch.streaming.runner import (
    Changes,
    build_checkpointed_writer,
    build_store_writer,
    create_tick_stream,
)

TYPED_MESSAGES = Table("typed_messages")
UPLOAD_RESPONSES = Table("answers", key=("file_id",))


def clean_feed(
    messages: DataFrame, folder: str, horizon: str | None = None
) -> DataStreamWriter:
    """Parse and append each message exactly once, however late its duplicates arrive.

    The output table also serves as the deduplication ledger. See
    ``build_deduplicating_store_writer`` for details, including ``horizon``.
    """

    def process_batch(new_messages: DataFrame, _: Store) -> Changes:
        timestamped_messages = new_messages.withColumn(
            "ts", clock.parse_timestamp(col("ts_text"))
        )
        passthrough_columns = [
            "message_id",
            *feed.SESSION_FRAME_KEY,
            "received_at",
            ARRIVAL_DAY_COLUMN,
            "ts",
        ]
        return {
            TYPED_MESSAGES: feed.parse_sensors(
                timestamped_messages, keep=passthrough_columns
            )
        }

    return build_deduplicating_store_writer(
        messages, folder, process_batch, TYPED_MESSAGES, ["message_id"], horizon
    )


def answer_uploads(deliveries: DataFrame, folder: str) -> DataStreamWriter:
    """Evaluate each delivered file independently and append a response for it."""
    return build_store_writer(
        deliveries,
        folder,
        lambda batch_df, _: {UPLOAD_RESPONSES: build_upload_responses(batch_df)},
    )


def stream_upload_folder(
    spark: SparkSession, inbox: str, folder: str
) -> DataStreamWriter:
    """Poll a folder and respond like ``answer_uploads`` to new files of any name, size or age.

    A replaced or grown file counts as a new delivery, so move uploads in only once complete.
    """

    def poll_inbox(*_: object) -> None:
        try:
            process_new_files(Store(spark, folder), inbox)
        except AnalysisException as error:
            # A file was removed between the listing and the read. The next trigger lists again.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise

    return build_checkpointed_writer(create_tick_stream(spark), folder).foreachBatch(
        poll_inbox
    )


def process_new_files(store: Store, inbox: str) -> None:
    """Write responses for files past the stored ``Offset``, and advance it in the same commit.

    Processed files need no per-file state and are never opened or shuffled. If nothing has changed,
    no Spark job runs. The few files the offset cannot rule out are looked up in the response table.
    """
    listing = Listing.of(store.spark, inbox)
    stored_offset = Offset(**store.notes.get("offset", {}))
    latest_offset = Offset.after(listing)
    if stored_offset == latest_offset and not store.is_new:
        return
    is_new, may_be_new = stored_offset.compare(listing)
    if may_be_new.any():
        candidate_ids = store.spark.createDataFrame(
            listing.where(may_be_new).files.select(["file_id"])
        )
        processed_ids = (
            store.read(UPLOAD_RESPONSES, among=candidate_ids)
            .select("file_id")
            .toArrow()
        )
        is_new |= may_be_new & ~np.isin(
            listing.files["file_id"], processed_ids["file_id"]
        )
    responses = build_upload_responses(
        read_files(store.spark, listing.where(is_new), is_new.all())
    )
    store.commit({UPLOAD_RESPONSES: responses}, offset=asdict(latest_offset))


def build_upload_responses(deliveries: DataFrame) -> DataFrame:
    """Build a response per file: 200 with the rule decision, 400 if not CSV, or 500 with the reason."""
    csv_files = deliveries.where(log_files.is_csv())
    fleet = log_files.parse_fleet(log_files.repartition_evenly(csv_files))
    decisions = rules.decide(
        quality.assess_quality(fleet), "log_id AS file_id", "path"
    ).selectExpr(
        "file_id",
        "path",
        "if(status = 'ok', 200, 500) AS response_code",
        *rules.DECISION_COLUMNS
    )
    rejections = deliveries.where(~log_files.is_csv()).selectExpr(
        "file_id", "path", "400 AS response_code", "'not_csv' AS status"
    )
    return decisions.unionByName(rejections, allowMissingColumns=True)
