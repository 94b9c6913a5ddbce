"""Read folders of files as deliveries, using Spark's built-in file sources where possible.

A small file becomes one row. A large file is read in parallel by byte range and becomes numbered
chunks that are split at line feeds and concatenate to exactly the original bytes.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and fail on names
that contain a colon. To account for every log, the contents are joined to our own file listing, and
files with unsupported names are read through aliases in a temporary Hadoop mount table.
"""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
    substr,
    url_decode,
    when,
)

from idlewatch.functions import clock, csv_text
from idlewatch.operators import log_pieces
from idlewatch.operators.joins import broadcast_if_small, sized_join
from idlewatch.operators.log_files import EXTENSION
from idlewatch.operators.ranking import running_totals
from idlewatch.session import materialize, shuffle_partition_count
from idlewatch.sources import paths
from idlewatch.sources.listing import Listing

# A chunk has at most 2**_CHUNK_BITS lines, all from one byte range.
_CHUNK_BITS = 14
_UNSUPPORTED_NAME_PATTERN = r"(^|/)[_.]|:|\._COPYING_"
_SCHEME_AND_HOST = r"^[^:]+:(//[^/]*)?"
_ALIASES_PER_TABLE = 512
_READ_OPTIONS = {
    "lineSep": "\n",
    "mapreduce.input.linerecordreader.line.maxlength": str(csv_text.MAX_RECORD_BYTES),
    # Unreadable files have no match in the join with the listing and are reported there.
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}
_MOUNT_TABLE = "idlewatch-aliases"
_MOUNT_OPTIONS = {
    "fs.viewfs.mount.links.as.symlinks": "false",
    # Each mount table is specific to one read, so keep it out of Hadoop's FileSystem cache.
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    # Bypass the checksum lookup for local files, which fails on names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files recursively, or a single CSV file, using ``read_files``.

    Paths are relative to the folder, so ``references/`` and ``faults/`` identify the collections.
    """
    listing = Listing.of(spark, folder)
    log_listing = listing.where(pc.ends_with(listing.files["path"], EXTENSION))
    return read_files(spark, log_listing, has_all_logs=True)


def read_files(
    spark: SparkSession, listing: Listing, has_all_logs: bool = False
) -> DataFrame:
    """Read the listed files, regardless of name or size, in the ``scan_files`` format.

    Only listed CSV files are opened. ``piece`` is the chunk index for large files and null
    otherwise. A file that cannot be read completely yields one row flagged ``unreadable``.
    """
    named_files = _with_read_names(listing)
    files_df = spark.createDataFrame(named_files).drop("is_aliased")
    specs = list(_build_read_specs(listing.root, named_files, has_all_logs))
    is_large = col("size") > log_pieces.WHOLE_FILE_BYTES
    df = files_df.selectExpr("*", "bigint(null) AS piece", "binary(null) AS content")
    if specs:
        small_files = (
            _scan(spark, specs, "binaryFile").where(~is_large).select("name", "content")
        )
        repartitioned = small_files.repartition(shuffle_partition_count(spark), "name")
        df = df.drop("content").hint("shuffle_hash").join(repartitioned, "name", "left")
    if specs and pc.max(named_files["size"]).as_py() > log_pieces.WHOLE_FILE_BYTES:
        chunks = _assemble_chunks(_scan(spark, specs, "text").where(is_large))
        chunks = sized_join(chunks, files_df.where(is_large), ["name"], col("piece"))
        chunked_names = broadcast_if_small(chunks.where("piece = 0").select("name"))
        df = df.join(chunked_names, "name", "left_anti").unionByName(chunks)
    return df.select(
        "file_id",
        "path",
        clock.from_micros(1000 * col("modified")).alias("received_at"),
        "piece",
        expr("if(size = 0, X'', content) AS content"),
        expr("name IS NOT NULL AND content IS NULL AS unreadable"),
    )


@dataclass(frozen=True)
class _ReadSpec:
    """The path pattern and options for one read, with a filter on the root-relative ``name``."""

    root: str
    pattern: str
    options: Mapping[str, str]
    wanted: Column


def _with_read_names(listing: Listing) -> pa.Table:
    """Add the ``name`` (path or alias) that Spark uses to read each non-empty log."""
    files = listing.files
    has_content = pc.and_(
        pc.ends_with(files["path"], EXTENSION), pc.greater(files["size"], 0)
    )
    has_unsupported_name = pc.match_substring_regex(
        files["path"], _UNSUPPORTED_NAME_PATTERN
    )
    is_aliased = pc.or_(has_unsupported_name, listing.is_single_file)
    name = pc.if_else(is_aliased, files["file_id"].cast(pa.string()), files["path"])
    files = files.append_column("is_aliased", is_aliased)
    return files.append_column("name", pc.if_else(has_content, name, None))


def _build_read_specs(
    root: str, named_files: pa.Table, has_all_logs: bool
) -> Iterator[_ReadSpec]:
    logs = named_files.drop_null()
    unaliased = logs.filter(~pc.field("is_aliased"))
    aliased = logs.filter(pc.field("is_aliased"))
    if len(unaliased):
        # Spark pushes name-only predicates down to its file listing, before opening any file.
        name_filter = ~col("name").rlike(_UNSUPPORTED_NAME_PATTERN)
        if not has_all_logs:
            checksums = (
                str(zlib.crc32(name.encode())) for name in unaliased["name"].to_pylist()
            )
            name_filter &= expr(f"crc32(name) IN ({', '.join(checksums)})")
        options = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{EXTENSION}"}
        yield _ReadSpec(
            root, re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", root), options, name_filter
        )
    for batch in (
        aliased.combine_chunks().to_batches(_ALIASES_PER_TABLE) if len(aliased) else ()
    ):
        link = f"fs.viewfs.mounttable.{_MOUNT_TABLE}.link./"
        links = {
            link + row["name"]: paths.as_uri(root + row["path"])
            for row in batch.to_pylist()
        }
        mount_root = f"viewfs://{_MOUNT_TABLE}/"
        yield _ReadSpec(mount_root, f"{mount_root}*", _MOUNT_OPTIONS | links, lit(True))


def _scan(spark: SparkSession, specs: list[_ReadSpec], file_format: str) -> DataFrame:
    """Read and union all specs, adding each row's file ``name``, ``size`` and ``range_start``."""

    def scan_spec(spec: _ReadSpec) -> DataFrame:
        df = spark.read.options(**_READ_OPTIONS, **spec.options).load(
            spec.pattern, file_format
        )
        encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
        path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        name = substr(path, lit(len(re.sub(_SCHEME_AND_HOST, "", spec.root)) + 1))
        metadata_exprs = (
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS range_start",
        )
        return df.select("*", name.alias("name"), *map(expr, metadata_exprs)).where(
            spec.wanted
        )

    return reduce(DataFrame.unionByName, map(scan_spec, specs))


def _assemble_chunks(lines: DataFrame) -> DataFrame:
    """Group lines into ``name``, ``piece`` and ``content`` rows, dropping partially read files.

    Hadoop strips the byte-order mark and does not report whether the last line had a terminator.
    Both are inferred from the file size.
    """
    keys = ["name", "range_start", "run"]
    text_sql = r"array_join(sort_array(collect_list(struct(place, value))).value, '\n') || '\n'"
    chunks = materialize(
        lines.withColumn("place", monotonically_increasing_id())
        .withColumn("run", shiftright("place", _CHUNK_BITS))
        .groupBy(*keys, "size")
        .agg(expr(f"binary({text_sql}) AS content"))
    )
    lengths = chunks.selectExpr(*keys, "size", "length(content) AS length")
    totals = running_totals(
        lengths, keys[:1], keys[1:], piece=lit(1), read=col("length")
    )
    bom_len = len(csv_text.BYTE_ORDER_MARK.encode())
    metadata = totals.where(
        f"size - read_total IN (-1, 0, {bom_len - 1}, {bom_len})"
    ).selectExpr(
        *keys,
        "piece - 1 AS piece",
        "piece = 1 AND size > read_total AS lost_mark",
        f"piece = piece_total AND size - read_total IN (-1, {bom_len - 1}) AS is_unended",
    )
    bom_prefix = (
        when(col("lost_mark"), csv_text.BYTE_ORDER_MARK).otherwise("").cast("binary")
    )
    content = concat(
        bom_prefix, expr("substr(content, 1, length(content) - int(is_unended))")
    )
    numbered_chunks = chunks.join(broadcast_if_small(metadata), keys)
    return numbered_chunks.select("name", "piece", content.alias("content"))
