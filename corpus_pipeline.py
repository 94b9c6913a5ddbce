"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the source table directory. All but
the last preserve the input schema. Extra columns pass through unchanged, whatever their names, and
``n_chars``, if present, is recomputed when a stage shortens the text.

Each operator documents its handling of nulls, empty and long texts, ties and empty tables.
Duplicate rows are kept until the near-duplicate stage, which keeps one row per id and drops rows
with a null id.

A mirrored document is not boilerplate, and one copy of it must be retained. The first two stages
therefore count a line once per distinct text, and the second keeps each line in one of those texts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, max_by, size, struct, to_json, when

from idlewatch import cli
from idlewatch.llm import decontamination, jobs, line_dedup, near_duplicates, quality
from idlewatch.llm.tables import read_table
from idlewatch.operators.joins import broadcast_if_small
from idlewatch.session import output_folder
from idlewatch.sources.sinks import dataset_path, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

QUALITY_LIMITS = quality.QualityThresholds(copies_count_once=True)
LINE_RULE = line_dedup.LineRule(copies_count_once=True)


def filter_by_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove per-host boilerplate and drop documents that fail the quality rules."""
    checked_df = quality.apply_quality_rules(
        _pack_row(docs), QUALITY_LIMITS, host="original.source"
    )
    return _unpack_with_updated_counts(checked_df.where("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deduplicate lines shared by ten or more texts and drop documents that lose too much text."""
    with_length_df = _pack_row(docs).withColumn("length", length("text"))
    cleaned_df = line_dedup.remove_frequent_lines(
        with_length_df, LINE_RULE, spare_first=True
    )
    is_too_short = length("text") < QUALITY_LIMITS.min_share_left * col("length")
    return _unpack_with_updated_counts(cleaned_df.where(~is_too_short.eqNullSafe(True)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Ties on id are broken by the greatest text, then by the greatest JSON-serialized row.
    """
    groups_df = near_duplicates.group_near_duplicates(docs)
    duplicate_ids_df = broadcast_if_small(
        groups_df.where("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    keyed_df = _pack_row(docs).where(col("doc_id").isNotNull())
    deduped_df = keyed_df.join(duplicate_ids_df, "doc_id", "left_anti")
    if not duplicate_ids_df.where("kept").isEmpty():
        duplicates_by_id = keyed_df.join(
            duplicate_ids_df.where("kept"), "doc_id"
        ).groupBy("doc_id")
        tie_breaker = struct("text", to_json("original"))
        selected_row = max_by(struct("text", "original"), tie_breaker).alias("row")
        deduped_df = deduped_df.unionByName(
            duplicates_by_id.agg(selected_row).select("doc_id", "row.*")
        )
    return _unpack_row(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    benchmark_df = read_table(spark, source, "benchmark")
    flagged_df = decontamination.flag_contaminated(_pack_row(docs), benchmark_df)
    return _unpack_row(flagged_df.where("NOT contaminated"))


def pack_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize the documents and pack the ids into sequences of 512 to 8,192 tokens."""
    return jobs.encode_and_pack(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_documents),
]


def run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_stage: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage writes a Parquet dataset named after it to ``output``, which the next stage reads.
    ``output`` defaults to a new directory in the shared scratch space. Set ``first_stage`` to resume
    from an earlier run's results in ``output``, for example after a failure or a benchmark update.
    """
    stage_names = [name for name, _ in STAGES]
    if first_stage not in (None, *stage_names):
        raise ValueError(f"first_stage must be one of {stage_names}")
    start_idx = stage_names.index(first_stage) if first_stage else 0
    output_dir = output_folder(spark, output)
    input_path = (
        dataset_path(spark, output_dir, stage_names[start_idx - 1])
        if start_idx
        else f"{source}/documents.parquet"
    )
    docs = spark.read.parquet(input_path)
    for name, stage in STAGES[start_idx:]:
        docs = write_table(stage(spark, docs, source), output_dir, name)
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the other columns in a struct so operators can't overwrite them."""
    passthrough = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", passthrough.alias("original"))


def _unpack_row(packed_df: DataFrame) -> DataFrame:
    restored_row = col("original").withField("text", col("text"))
    return packed_df.select(restored_row.alias("row")).select("row.*")


def _unpack_with_updated_counts(cleaned_df: DataFrame) -> DataFrame:
    if "n_chars" not in cleaned_df.schema["original"].dataType.names:
        return _unpack_row(cleaned_df)
    n_chars = when(size("removed_lines") > 0, length("text"))
    updated_row = col("original").withField(
        "n_chars", n_chars.otherwise(col("original.n_chars"))
    )
    return _unpack_row(cleaned_df.withColumn("original", updated_row))


if __name__ == "__main__":
    cli.main(offered={"run": run})
