"""Jobs that run each corpus operator on the full tables in a folder, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
)

from idlewatch.llm import (
    bpe,
    conversations,
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    sharding,
    spelling,
    tokens,
    toxicity,
    warc,
)
from idlewatch.llm.tables import read_table
from idlewatch.llm.text import lines, or_empty
from idlewatch.session import output_folder
from idlewatch.sources.sinks import new_version, write_tables

# Default tokenizer files, relative to the folder set in the TOKENIZER_DIR environment variable.
DEFAULT_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
# Target text size per packing group. A byte-level tokenizer emits at most one token per byte.
PACKING_GROUP_BYTES = 1 << 23


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics and flag the documents to keep after per-host boilerplate removal."""
    evaluated = quality.apply_quality_rules(read_table(spark, source, "documents"))
    return evaluated.select(
        "doc_id",
        *quality.METRIC_COLUMNS,
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed ``limit``."""
    tokenizer = tokenizer or installed_tokenizer(DEFAULT_TOKENIZER)
    counts = tokens.count_tokens(read_table(spark, source, "documents"), tokenizer)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def deduplicated_archives(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, deduplicated by payload, and return the record metadata.

    The archives are written as a new version of ``archives``.
    """
    with new_version(spark, output_folder(spark, output), "archives") as folder:
        archives = warc.write_archives(read_table(spark, source, "pages"), folder)
    records = warc.resolve_revisits(warc.read_archives(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each one's highest similarity."""
    flagged = decontamination.flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return near_duplicates.group_near_duplicates(read_table(spark, source, "documents"))


def toxicity_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Train a toxicity model on an 80% split of the labels and score every document.

    The model is saved to ``output``, if given. Pass that folder as ``models`` in a later run to
    score another corpus without labels or retraining.
    """
    docs = read_table(spark, source, "documents")
    held_out = _assign_fold(5) == 0
    if models:
        model = toxicity.ToxicityModel.load(spark, models)
    else:
        model = toxicity.fit_toxicity(
            docs, read_table(spark, source, "labels").where(~held_out)
        )
    if output:
        model.save(spark, output)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def line_deduplication(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remove lines found in ten or more documents and return a digest of each cleaned text.

    The line hash index is built in ``output``. An interrupted run resumes from that index.
    """
    docs = read_table(spark, source, "documents")
    with_counts = docs.select(
        "doc_id", "text", size(lines("text")).cast("long").alias("n_lines")
    )
    return line_dedup.remove_frequent_lines(with_counts, folder=output).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_dropped"),
        sha2(or_empty("text"), 256).alias("kept_sha256"),
    )


def document_shards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Split the documents into shards of up to ``max_bytes`` and return the shard assignments.

    The shards and their manifest are written as a new version of ``shards``.
    """
    with new_version(spark, output_folder(spark, output), "shards") as folder:
        return sharding.write_shards(
            read_table(spark, source, "documents"), folder, max_bytes
        )


def document_languages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Fit language profiles on a 75% training split and predict the language of every document.

    The profiles are saved to ``output``, if given. Pass that folder as ``models`` in a later run
    to classify another corpus without retraining.
    """
    docs = read_table(spark, source, "documents")
    held_out = _assign_fold(4) == 2
    if models:
        profiles = language.LanguageProfiles.load(spark, models)
    else:
        profiles = language.fit_profiles(docs.where(~held_out))
    if output:
        profiles.save(spark, output)
    predicted = language.identify_languages(docs, profiles)
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def packed_sequences(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    end_of_text: str = END_OF_TEXT,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of 512 to 8,192 tokens."""
    return encode_and_pack(
        read_table(spark, source, "documents"), tokenizer, end_of_text
    )


def encode_and_pack(
    docs: DataFrame, tokenizer: str | None = None, end_of_text: str = END_OF_TEXT
) -> DataFrame:
    """Tokenize and pack texts, appending ``end_of_text`` so even a null text yields a token."""
    suffixed = docs.select(
        "doc_id", concat(or_empty("text"), lit(end_of_text)).alias("text")
    )
    total_bytes = suffixed.agg(F.sum(octet_length("text"))).first()[0] or 0
    encoded = bpe.encode_texts(
        suffixed, tokenizer or installed_tokenizer(TRAINING_TOKENIZER)
    )
    return packing.pack_tokens(encoded, groups=total_bytes // PACKING_GROUP_BYTES + 1)


def repaired_conversations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reorder the turns of each conversation and report the issues found and the edits applied.

    Writes two tables: ``turns`` (the repaired conversations) and ``report``.
    """
    repairs = conversations.repair_conversations(
        read_table(spark, source, "conversations")
    )
    folder = output_folder(spark, output)
    return write_tables(folder, report=repairs.report(), turns=repairs.turns())[0]


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Group long words as spelling variants of much more frequent words at edit distance 1."""
    docs = read_table(spark, source, "documents")
    return spelling.group_variants(spelling.word_occurrences(docs))


def token_round_trips(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = tokenizer or installed_tokenizer(WORD_TOKENIZER)
    return bpe.round_trip(read_table(spark, source, "documents"), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def installed_tokenizer(name: str) -> str:
    """Resolve a tokenizer file name against the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _assign_fold(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds
