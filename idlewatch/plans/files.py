"""Jobs that process raw CSV logs. ``source`` contains the ``scan_files`` table or the raw files.

Only the latest delivery of each path is used. Invalid files are reported and never fail a job.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_replace,
    substring_index,
    to_csv,
)

from idlewatch import limits
from idlewatch.operators import features, log_files, profiling, quality, rules
from idlewatch.operators.features import FeatureSettings
from idlewatch.operators.log_files import FileLoad
from idlewatch.sensors import FEATURES, SENSORS
from idlewatch.session import materialize, output_folder, run_concurrently
from idlewatch.sources import sinks
from idlewatch.sources.logs import read_current_files
from idlewatch.sources.named_files import write_named_files

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_log_files(spark: SparkSession, source: str) -> DataFrame:
    """Read logs with differing headers and encodings into numbered text records.

    Record 0 is the header. Malformed and empty files produce no rows.
    """
    return log_files.text_records(read_current_files(spark, source))


def header_schema_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the files containing each header to identify missing, misspelt and unknown columns."""
    return log_files.header_usage(read_current_files(spark, source))


def locate_file_defects(spark: SparkSession, source: str) -> DataFrame:
    """Locate the first malformed record in each defective file, to help repair long logs.

    A malformed record has an unclosed quote or an extra field. ``record_no`` is its offset from
    the header and ``excerpt`` is its leading text; both are null for empty or unreadable files.
    """
    defective = log_files.split_files(read_current_files(spark, source)).where(
        "defect IS NOT NULL"
    )
    return defective.select("path", "defect", "flaw.record_no", "flaw.excerpt")


def validate_log_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_coverage: float = limits.MIN_COVERAGE,
) -> DataFrame:
    """Validate each file's format, mandatory columns and coverage, and return its status.

    Writes ``status`` and ``quarantine``, which holds the rejected files and rejection reasons.
    """
    output = output_folder(spark, output)
    load = _load_files(spark, source, min_coverage)
    return sinks.write_tables(
        output, status=load.statuses(), quarantine=load.quarantine()
    )[0]


def load_log_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_coverage: float = limits.MIN_COVERAGE,
) -> DataFrame:
    """Load the accepted files into a single typed table of frames.

    Writes ``frames`` (unknown columns are kept as text in ``extras``), ``logs`` and ``quarantine``.
    """
    output = output_folder(spark, output)
    load = _load_files(spark, source, min_coverage)
    frames, _, _ = sinks.write_tables(
        output,
        frames=load.accepted_frames().selectExpr(
            "path", "frame_idx", *SENSORS, "extras"
        ),
        logs=load.accepted.select(
            "path", "encoding", "sensors", "frames", "trouble_fraction"
        ),
        quarantine=load.quarantine(),
    )
    return frames.drop("extras")


def export_log_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: int = FeatureSettings.window,
    span: float = FeatureSettings.span,
    write: bool = True,
) -> DataFrame:
    """Compute features for every accepted file.

    If ``write`` is true, writes ``features/<path>_features.csv`` per log, and ``rejected``.
    If a previously exported log is now rejected, its feature file is truncated to the header.
    """
    load = _load_files(spark, source)
    enriched = _enrich(load, FeatureSettings(window, span))
    if write:
        enriched = materialize(enriched)
        _write_features(load, enriched, output_folder(spark, output))
    return enriched


def detect_log_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    write_features: bool = True,
) -> DataFrame:
    """Decide for each file whether it shows a rich mixture at idle plus low battery voltage.

    Writes ``decisions`` as JSON with the reasons in words, ``rejected`` and, unless turned off,
    each accepted log's features.
    """
    output, load = output_folder(spark, output), _load_files(spark, source)
    decisions = rules.decide(load.assessed, "path")

    def write_side_outputs() -> None:
        if write_features:
            _write_features(load, _enrich(load, features.DEFAULTS), output)
        else:
            sinks.write_json(load.rejections(), output, "rejected")

    records = rules.decision_records(decisions)
    run_concurrently(
        spark,
        partial(sinks.write_json, records, output, "decisions"),
        write_side_outputs,
    )
    return decisions


def profile_log_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute coverage and exact statistics for each sensor in each accepted file.

    Writes ``rejected`` and ``profiles/<path>_<UTC time>.json``, keeping profiles from earlier runs.
    """
    output = output_folder(spark, output)
    load = _load_files(spark, source)
    accepted_files = load.accepted.select(
        "log_id", "path", "frames", "trouble_fraction"
    )
    profiles = materialize(
        profiling.sensor_statistics(load.fleet.frames, "log_id")
        .join(accepted_files.hint("shuffle_hash"), "log_id")
        .selectExpr(
            "path",
            "sensor",
            "frames",
            "frames - readings AS missing_count",
            "100 * readings / frames AS coverage_pct",
            *profiling.STATISTICS,
            "trouble_fraction",
        )
    )
    run_timestamp = sinks.make_run_timestamp()
    suffix = f"_{run_timestamp}.json"
    documents = profiling.profile_documents(profiles, run_timestamp).select(
        _path_with_suffix(suffix),
        lit(0).alias("line_no"),
        col("document").alias("line"),
    )
    _write_rejected(
        load, write_named_files(documents, f"{output}/profiles"), suffix, output
    )
    return profiles


def verify_reference_files(spark: SparkSession, source: str) -> DataFrame:
    """Report which files in ``references/`` are valid baselines, sorted by file name."""
    return _reference_report(_load_folders(spark, source, "references/"))


def verify_detection_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Run the rule on ``references/`` and ``faults/``; count indicator overlap in fault logs."""
    return _outcome_report(_load_folders(spark, source, *log_files.FOLDER_COLLECTIONS))


def run_verification(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the files once, run both verification steps and count the outcomes per folder.

    Writes ``reference_report`` and ``detection_report``.
    """
    load = _load_folders(spark, source, *log_files.FOLDER_COLLECTIONS)
    _, outcomes = sinks.write_tables(
        output_folder(spark, output),
        reference_report=_reference_report(load),
        detection_report=_outcome_report(load),
    )
    folder = substring_index("path", "/", 1).alias("folder")
    return outcomes.groupBy(folder, "outcome").agg(count("*").alias("files"))


def _load_files(
    spark: SparkSession, source: str, min_coverage: float = limits.MIN_COVERAGE
) -> FileLoad:
    return FileLoad.of(read_current_files(spark, source), min_coverage)


def _load_folders(spark: SparkSession, source: str, *folders: str) -> FileLoad:
    path_filter = " OR ".join(f"startswith(path, '{folder}')" for folder in folders)
    return FileLoad.of(read_current_files(spark, source).where(path_filter))


def _enrich(load: FileLoad, settings: FeatureSettings) -> DataFrame:
    logs = load.accepted.select("log_id", "path", "sensors")
    enriched = features.derive_features(load.fleet.frames, logs, settings)
    return enriched.selectExpr("path", "frame_idx", *SENSORS, *FEATURES)


def _path_with_suffix(suffix: str) -> Column:
    """Return the log's path with its extension replaced by ``suffix``."""
    return regexp_replace("path", r"\.csv\z", suffix).alias("name")


def _write_features(load: FileLoad, enriched: DataFrame, output: str) -> None:
    header = ",".join(enriched.drop("path").columns)
    suffix = "_features.csv"
    lines = enriched.select(
        _path_with_suffix(suffix),
        col("frame_idx").alias("line_no"),
        to_csv(expr(f"struct({header})"), _CSV_OPTIONS).alias("line"),
    ).unionByName(
        load.rejections().select(_path_with_suffix(suffix)), allowMissingColumns=True
    )
    _write_rejected(
        load, write_named_files(lines, f"{output}/features", header), suffix, output
    )


def _write_rejected(
    load: FileLoad, failed_writes: DataFrame, suffix: str, output: str
) -> None:
    """Write a report of rejected files and accepted files whose output could not be written."""
    blocked_files = (
        load.accepted.select("*", _path_with_suffix(suffix))
        .join(failed_writes, "name")
        .selectExpr(
            "log_id AS file_id", "path", "'output_blocked' AS reason", "bad_sensors"
        )
    )
    sinks.write_json(load.rejections().unionByName(blocked_files), output, "rejected")


def _reference_report(load: FileLoad) -> DataFrame:
    verdict_expr = "CASE status WHEN 'ok' THEN 'PASS' WHEN 'no_frames' THEN 'FAIL' ELSE 'ERROR' END"
    return (
        load.assessed.where("collection = 'reference'")
        .withColumn("verdict", expr(verdict_expr))
        .selectExpr(
            "path",
            "verdict",
            "nullif(status, 'ok') AS problem",
            "if(verdict = 'ERROR', null, frames) AS frames",
            "if(verdict = 'ERROR', 0, 100 * min_coverage) AS min_coverage_pct",
            "if(verdict = 'PASS', 100 * coalesce(trouble_fraction, 0), null) AS trouble_code_pct",
        )
        .withColumn("is_clean", expr("trouble_code_pct <=> 0"))
        .orderBy("path")
    )


def _outcome_report(load: FileLoad) -> DataFrame:
    fault_logs = load.assessed.where(quality.is_scorable() & quality.is_fault_log())
    flags = features.threshold_flags(
        load.fleet.frames, fault_logs.select("log_id", "sensors")
    )
    return (
        rules.decide(load.assessed, "log_id", "path")
        .join(rules.count_overlap(flags).drop("frames"), "log_id", "left")
        .selectExpr(
            "path",
            "CASE WHEN status != 'ok' THEN 'ERROR' WHEN fault_detected THEN 'YES' ELSE 'NO' END"
            " AS outcome",
            "nullif(status, 'ok') AS problem",
            "rich_idle_ratio",
            "low_voltage_ratio",
            "low_voltage_min",
            "rich_frames",
            "battery_frames",
            "overlap_frames",
        )
    )
