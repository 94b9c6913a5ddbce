"""Split chunked CSV files into records without reassembling the files.

Chunks end at line feeds, but a quoted line feed does not end a record, and a chunk alone does not
show whether it starts inside quotes. Each chunk is therefore parsed for both initial quote states.
Each parse gives the number of records that start in the chunk and its final quote state. These
summaries compose, so a prefix scan yields every chunk's actual initial state and the number of its
first record.

Only fragments of records that span chunks are then shuffled for reassembly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    col,
    concat,
    expr,
    get,
    lit,
    min_by,
    octet_length,
    repeat,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from idlewatch.functions import csv_text
from idlewatch.functions.arrays import array_of
from idlewatch.operators import blocks
from idlewatch.operators.joins import broadcast_if_small, sized_join
from idlewatch.session import materialize

# Files above this size are processed in chunks. The threshold does not affect results.
WHOLE_FILE_BYTES = 1 << 24
PIECE_BYTES = 1 << 22

# Until the header is known, a record may have any number of fields.
_UNLIMITED_WIDTH = 2**30
# A chunk starts either outside quotes (0) or inside them (1).
_QUOTE_STATES = (0, 1)


def chunk_at_line_breaks(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into chunks after the first line feed in each byte range."""
    latin1_text = f"decode(substr(whole, at + 1, {PIECE_BYTES}), 'ISO-8859-1')"
    range_starts = f"sequence(0, length(whole), {PIECE_BYTES})"
    line_ends = rf"array_compact(transform({range_starts}, at -> at + nullif(instr({latin1_text}, '\n'), 0)))"
    boundaries = f"array_distinct(concat(array(0), {line_ends}, array(length(whole))))"
    chunk = "substr(whole, cuts[n] + 1, stop - cuts[n])"
    chunks = f"transform(slice(cuts, 2, size(cuts)), (stop, n) -> {chunk})"
    # Bind the content to a lambda variable to avoid copying it out of the row for every range.
    chunking_sql = f"transform(array(content), whole -> transform(array({boundaries}), cuts -> {chunks})[0])[0]"
    return files.selectExpr(
        "file_id", "path", f"posexplode({chunking_sql}) AS (piece, content)"
    )


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse chunks (``file_id``, ``path``, ``piece``, ``content``) into ``split_files`` rows."""
    files = materialize(
        chunks.groupBy("file_id", "path").agg(
            F.max("piece").alias("last_piece"),
            bool_and(csv_text.is_utf8(col("content"))).alias("is_utf8"),
        )
    ).withColumn("encoding", csv_text.encoding_name(col("is_utf8")))
    decoded_text = csv_text.decode(
        col("content"), col("encoding"), opens_file=col("piece") == 0
    )
    decoded_chunks = _join_file_metadata(
        chunks, files.select("file_id", "encoding")
    ).withColumn("text", decoded_text)
    parsed_chunks = materialize(
        _place(decoded_chunks, files.agg(F.max("last_piece")).first()[0] + 1)
    )

    spanning_records, fragment_errors = _join_fragments(parsed_chunks)
    num_complete = "greatest(size(parts) - starts_quoted - ends_quoted, 0)"
    complete_records = f"slice(parts, 1 + starts_quoted, {num_complete})"
    batches = parsed_chunks.selectExpr(
        "file_id", "piece", "begun AS first_no", f"{complete_records} AS records"
    )
    batches = batches.where("size(records) > 0").unionByName(spanning_records)

    header = csv_text.split_fields(get("records", 0)).alias("header")
    headers = materialize(batches.where("first_no = 0").select("file_id", header))
    valid_flags = transform(
        "records", lambda record: csv_text.is_well_formed(record, size("header"))
    )
    error_fields = lit("malformed"), expr("first_no + at"), expr("records[at]")
    field_count_errors = (
        _join_file_metadata(batches, headers)
        .withColumn("at", array_position(valid_flags, False) - 1)
        .where("at >= 0")
        .select("file_id", csv_text.flaw(*error_fields).alias("flaw"))
    )
    first_errors = (
        fragment_errors.union(field_count_errors)
        .groupBy("file_id")
        .agg(F.min("flaw").alias("flaw"))
    )
    file_metadata = materialize(
        files.join(headers, "file_id", "left")
        .join(first_errors, "file_id", "left")
        .withColumn(
            "defect", expr("coalesce(flaw.defect, if(header IS NULL, 'empty', null))")
        )
        .select("file_id", "path", "encoding", "defect", "flaw", "header")
    )
    valid_batches = _join_file_metadata(
        batches, file_metadata.where("defect IS NULL")
    ).drop("piece")
    invalid_files = file_metadata.where("defect IS NOT NULL").withColumn(
        "first_no", lit(0)
    )
    return valid_batches.unionByName(
        invalid_files.drop("header"), allowMissingColumns=True
    )


def _place(chunks: DataFrame, max_chunks: int) -> DataFrame:
    """Resolve each chunk's initial quote state and split its text into ``parts``.

    ``begun`` is the number of records that start before the chunk.
    """

    def build_transition(quote_state: int) -> Column:
        def summarise(parts: Column) -> Column:
            is_closed = csv_text.is_well_formed(
                try_element_at(parts, lit(-1)), lit(_UNLIMITED_WIDTH)
            )
            num_records = (size(parts) - quote_state).cast("long").alias("records")
            return struct(
                num_records, is_closed.eqNullSafe(False).cast("int").alias("quoted")
            )

        return transform(
            array(_split_records_and_fragments(lit(quote_state))), summarise
        )[0]

    def combine(left: str, right: str) -> str:
        def compose(first: str) -> str:
            second = f"{right}[{first}.quoted]"
            return f"struct({first}.records + {second}.records AS records, {second}.quoted AS quoted)"

        return array_of(compose(f"{left}[{state}]") for state in _QUOTE_STATES)

    identity = array_of(
        f"struct(0L AS records, {state} AS quoted)" for state in _QUOTE_STATES
    )
    transitions = array(*map(build_transition, _QUOTE_STATES)).alias("outcomes")
    summaries = chunks.select(
        expr("file_id AS log_id"), expr("piece AS block"), transitions
    )
    scanned = blocks.prefix_scan(
        summaries, blocks.BlockAggregator("outcomes", identity, combine), max_chunks
    )
    chunk_states = scanned.selectExpr(
        "log_id AS file_id",
        "block AS piece",
        "before[0].records AS begun",
        "before[0].quoted AS starts_quoted",
        "after[0].quoted AS ends_quoted",
    )
    joined = chunks.join(broadcast_if_small(chunk_states), ["file_id", "piece"])
    return joined.select(
        *chunk_states.columns,
        _split_records_and_fragments(col("starts_quoted")).alias("parts"),
    )


def _split_records_and_fragments(starts_quoted: Column) -> Column:
    """Split ``text`` into records and boundary fragments, prepending an opening quote if needed."""
    prefixed_text = concat(repeat(lit('"'), starts_quoted), "text")
    return csv_text.split_records(prefixed_text, lit(_UNLIMITED_WIDTH))


def _join_fragments(parsed_chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reassembled records that span chunks, and a ``flaw`` for each invalid one.

    Sizes are checked first, because an unclosed quote turns the rest of the file into one record.
    """
    record_key = ["file_id", "first_no"]
    continuation_fragments = parsed_chunks.where("starts_quoted = 1").selectExpr(
        "file_id",
        "piece",
        "begun - 1 AS first_no",
        "substr(parts[0], 2) AS text",
        "size(parts) > ends_quoted AS closes",
    )
    initial_fragments = parsed_chunks.where(
        "ends_quoted = 1 AND size(parts) > starts_quoted"
    ).selectExpr(
        "file_id",
        "piece",
        "begun + size(parts) - starts_quoted - 1 AS first_no",
        "element_at(parts, -1) AS text",
        "false AS closes",
    )
    fragments = materialize(continuation_fragments.union(initial_fragments))
    is_too_long = F.sum(octet_length("text")) > csv_text.MAX_RECORD_BYTES
    defect = when(~bool_or("closes"), "malformed").when(is_too_long, "unreadable")
    excerpt = min_by(F.left("text", lit(csv_text.EXCERPT_CHARS)), "piece")
    parse_error = csv_text.flaw(defect, col("first_no"), excerpt).alias("flaw")
    errors = materialize(
        fragments.groupBy(*record_key).agg(parse_error).where("flaw.defect IS NOT NULL")
    )
    record_sql = "array_join(sort_array(collect_list(struct(piece, text))).text, '')"
    reassembled = (
        sized_join(fragments, errors, record_key, col("piece"), "left_anti")
        .groupBy(*record_key)
        .agg(F.min("piece").alias("piece"), expr(f"array({record_sql}) AS records"))
    )
    return materialize(reassembled), errors.drop("first_no")


def _join_file_metadata(df: DataFrame, files: DataFrame) -> DataFrame:
    return sized_join(df, files, ["file_id"], col("piece"))
