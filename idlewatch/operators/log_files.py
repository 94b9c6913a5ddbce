"""Parse delivered CSV files into typed logs.

A delivery is a row with ``file_id``, ``path``, ``received_at`` and ``content``. A large file is
chunked at line feeds, either upstream or here, into several such rows numbered from 0 in ``piece``.
The task that holds a row only finds its record boundaries; the records are then repartitioned for
the much more expensive field splitting and cleaning. Invalid content never fails the job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
)

from idlewatch import limits
from idlewatch.functions import clock, csv_text, signs
from idlewatch.functions.grid import Grid
from idlewatch.operators import blocks, log_pieces, quality
from idlewatch.operators.feed import parse_sensors
from idlewatch.operators.fleet import Fleet
from idlewatch.operators.joins import broadcast_if_small, join_logs, sized_join
from idlewatch.operators.ranking import top_k
from idlewatch.sensors import HEADERS, MANDATORY_SENSORS, SENSORS
from idlewatch.session import materialize, shuffle_partition_count
from idlewatch.sources.scratch import materialize_with_shuffle_cleanup

EXTENSION = ".csv"
# Maps top-level folders to collections. Files anywhere else are field logs.
FOLDER_COLLECTIONS = {"references/": "reference", "faults/": "fault"}
# Optional column that holds the scanner's timestamp.
CLOCK_HEADER = "timestamp"


@dataclass(frozen=True)
class FileLoad:
    """Deliveries parsed once for reuse.

    ``assessed`` holds each file's quality status, with the file's ID as ``log_id``.
    """

    deliveries: DataFrame
    fleet: Fleet
    assessed: DataFrame

    @classmethod
    def of(
        cls, deliveries: DataFrame, min_coverage: float = limits.MIN_COVERAGE
    ) -> "FileLoad":
        """Parse the deliveries and apply the quality gate."""
        fleet = parse_fleet(deliveries)
        is_reportable = quality.is_accepted() & signs.has_sensors("dtc_count")
        assessed = quality.assess_quality(fleet, min_coverage=min_coverage).withColumn(
            "trouble_fraction", when(is_reportable, col("trouble_fraction"))
        )
        return cls(deliveries, fleet, materialize(assessed))

    @property
    def accepted(self) -> DataFrame:
        """The files that passed the quality gate."""
        return self.assessed.where(quality.is_accepted())

    def accepted_frames(self) -> DataFrame:
        """Return the frames of the accepted files, each with its ``path``."""
        return join_logs(self.fleet.frames, self.accepted.select("log_id", "path"))

    def statuses(self) -> DataFrame:
        """Return each file's status, failing sensors, frame count and ``trouble_fraction``."""
        return self.assessed.selectExpr(
            "path",
            "status",
            "bad_sensors",
            "if(defect IS NULL, frames, null) AS frames",
            "trouble_fraction",
        )

    def rejections(self) -> DataFrame:
        """Return the rejected files, each with its rejection ``reason``."""
        return self.assessed.where(~quality.is_accepted()).selectExpr(
            "log_id AS file_id", "path", "status AS reason", "bad_sensors"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected files with their content so they can be fixed and resubmitted."""
        contents = self.deliveries.drop("path")
        rejections = self.rejections()
        if "piece" in contents.columns:
            return sized_join(contents, rejections, ["file_id"], col("piece"))
        return contents.join(rejections.hint("shuffle_hash"), "file_id")


def is_csv() -> Column:
    """Return whether ``path`` has the log file extension (case-sensitive)."""
    return col("path").endswith(EXTENSION)


def delivery_metadata(deliveries: DataFrame) -> DataFrame:
    """Return ``file_id``, ``path`` and ``received_at`` once per delivery, even if it is chunked."""
    if "piece" in deliveries.columns:
        deliveries = deliveries.where("piece IS NULL OR piece = 0")
    return deliveries.select("file_id", "path", "received_at")


def latest_per_path(deliveries: DataFrame) -> DataFrame:
    """Return the most recently received row per path, breaking ties by highest ``file_id``."""
    return top_k(deliveries, ["path"], [desc("received_at"), desc("file_id")], 1).drop(
        "place"
    )


def current_files(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each CSV file. The ranking step shuffles only metadata."""
    csv_files = deliveries.where(is_csv())
    metadata = delivery_metadata(csv_files)
    superseded = metadata.join(latest_per_path(metadata), "file_id", "left_anti")
    return filter_by_file_ids(csv_files, superseded, "left_anti")


def filter_by_file_ids(
    deliveries: DataFrame, file_ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join or anti-join the deliveries with ``file_ids``, then repartition for parsing."""
    return repartition_evenly(
        deliveries.join(broadcast_if_small(file_ids.select("file_id")), "file_id", how)
    )


def repartition_evenly(deliveries: DataFrame) -> DataFrame:
    """Hash-partition files and chunks evenly across tasks."""
    partition_cols = [
        name for name in ("file_id", "piece") if name in deliveries.columns
    ]
    return deliveries.repartition(
        shuffle_partition_count(deliveries.sparkSession), *partition_cols
    )


def split_files(deliveries: DataFrame) -> DataFrame:
    """Return each file's ``encoding``, ``header`` fields and ``records`` numbered from ``first_no``.

    The header is record 0, and only large files span multiple rows. An ``unreadable``,
    ``malformed`` or ``empty`` file yields one row with that ``defect`` and no header or records.
    If a record caused the defect, ``flaw`` identifies the first invalid one.
    """
    if "piece" in deliveries.columns:
        whole_files = deliveries.where("piece IS NULL")
        chunks = deliveries.where("piece IS NOT NULL")
    else:
        is_large = signs.null_as_false(
            f"length(content) > {log_pieces.WHOLE_FILE_BYTES}"
        )
        whole_files = deliveries.where(~is_large)
        chunks = materialize(
            repartition_evenly(
                log_pieces.chunk_at_line_breaks(deliveries.where(is_large))
            )
        )
    files = _split_whole_files(whole_files)
    return (
        files
        if chunks.isEmpty()
        else files.unionByName(log_pieces.parse_chunks(chunks))
    )


def text_records(deliveries: DataFrame) -> DataFrame:
    """Return records of readable files as text ``fields``, padded or truncated to header width."""
    files = split_files(deliveries).withColumn("width", array_size("header"))
    records = _numbered(files, "file_id", "path", "encoding", "width").where(
        "record IS NOT NULL"
    )
    return _split_in_parallel(records).select(
        "path",
        col("no").alias("record_no"),
        "encoding",
        csv_text.pad_or_truncate(col("fields"), col("width")).alias("fields"),
    )


def parse_fleet(deliveries: DataFrame) -> Fleet:
    """Parse each delivery into a log of typed frames. Unknown columns stay as text in ``extras``."""
    known_headers = lit(list(HEADERS.values()))
    files = split_files(deliveries).withColumn(
        "places",
        transform(
            known_headers, lambda name: array_position("header", name).cast("int") - 1
        ),
    )
    files = files.withColumns(
        {
            "sensors": F.filter(lit(list(SENSORS)), lambda _, i: get("places", i) >= 0),
            "others": expr(
                "filter(transform(header, (name, place) -> struct(name, place)),"
                " column -> NOT array_contains(places, column.place))"
            ),
        }
    )
    # File metadata is stored on the header row, or on the only row of an invalid file.
    records = _numbered(files, *files.drop("records").columns).selectExpr(
        "file_id",
        "no",
        "if(no > 0, record, null) AS record",
        "if(no > 0, null, struct(path, encoding, defect, sensors)) AS file",
        "places",
        "others",
    )
    extras_sql = (
        "transform(others, c -> struct(c.name AS header, get(fields, c.place) AS text))"
    )
    parsed = materialize_with_shuffle_cleanup(
        parse_sensors(
            _split_in_parallel(records).withColumn("extras", expr(extras_sql)),
            keep=["file_id", "no", "file", "extras"],
            cells=expr("transform(places, place -> get(fields, place))"),
        )
    )
    logs = (
        parsed.where("file IS NOT NULL")
        .selectExpr("file_id AS log_id", "file.*")
        .withColumns(
            {
                "file_name": substring_index("path", "/", -1),
                "collection": _collection_from_path(),
            }
        )
    )
    raw_timestamp = expr(
        f"get(filter(extras, extra -> extra.header = '{CLOCK_HEADER}'), 0).text"
    )
    frames = (
        parsed.where("file IS NULL")
        .withColumn("ts", clock.parse_timestamp(raw_timestamp))
        .selectExpr(
            "file_id AS log_id", "no - 1L AS frame_idx", "ts", *SENSORS, "extras"
        )
    )
    return Fleet(logs, frames, has_repeats=False)


def header_usage(deliveries: DataFrame) -> DataFrame:
    """Count the readable files with and without each expected or observed header field."""
    header_fields = split_files(deliveries).selectExpr(
        "file_id", "posexplode(if(first_no = 0, header, null)) AS (place, header)"
    )
    header_counts = materialize(
        header_fields.groupBy("file_id", "header")
        .agg(count("*").alias("copies"), F.min("place").alias("place"))
        .groupBy("header")
        .agg(
            expr("count(*) AS files_with"),
            expr("count_if(copies > 1) AS files_repeating"),
            expr("count_if(place = 0) AS files_opening"),
        )
    )
    num_files = header_counts.agg(F.sum("files_opening")).first()[0] or 0
    expected_headers = Grid("sensor string, header string", list(HEADERS.items()))
    return (
        header_counts.join(
            expected_headers.table(deliveries.sparkSession), "header", "full"
        )
        .fillna(0)
        .select(
            "header",
            "sensor",
            signs.null_as_false(f"sensor IN {MANDATORY_SENSORS}").alias("is_mandatory"),
            "files_with",
            (num_files - col("files_with")).alias("files_without"),
            "files_repeating",
        )
    )


def _split_whole_files(deliveries: DataFrame) -> DataFrame:
    content = col("content")
    text = col("text")
    header = col("header")
    num_fields = coalesce(array_size(header), lit(1))
    last_record = try_element_at("records", lit(-1))
    is_malformed = ~csv_text.is_well_formed(last_record, num_fields)
    defect = when(is_malformed, "malformed").when(header.isNull(), "empty")
    if "unreadable" in deliveries.columns:
        defect = when(col("unreadable"), "unreadable").otherwise(defect)
    parse_error = csv_text.flaw(col("defect"), size("records") - 1, last_record)
    return (
        deliveries.withColumn(
            "encoding", csv_text.encoding_name(csv_text.is_utf8(content))
        )
        .withColumn("text", csv_text.decode(content, col("encoding")))
        .withColumn("header", csv_text.split_fields(csv_text.first_record(text)))
        .withColumn("records", csv_text.split_records(text, num_fields))
        .withColumn("defect", defect)
        .withColumn("flaw", when(col("defect") == "malformed", parse_error))
        .selectExpr(
            "file_id",
            "path",
            "encoding",
            "defect",
            "flaw",
            "if(defect IS NULL, header, null) AS header",
            "0L AS first_no",
            "if(defect IS NULL, records, null) AS records",
        )
    )


def _numbered(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per ``record`` with its index ``no``; both are null for invalid files."""
    records = files.selectExpr("*", "posexplode_outer(records) AS (offset, record)")
    return records.selectExpr(*keep_cols, "first_no + offset AS no", "record")


def _split_in_parallel(records: DataFrame) -> DataFrame:
    num_partitions = shuffle_partition_count(records.sparkSession)
    repartitioned = records.repartition(
        num_partitions, "file_id", blocks.block_number("no")
    )
    return repartitioned.withColumn("fields", csv_text.split_fields(col("record")))


def _collection_from_path() -> Column:
    folder_cases = (
        when(col("path").startswith(folder), collection)
        for folder, collection in FOLDER_COLLECTIONS.items()
    )
    return coalesce(*folder_cases, lit("field"))
