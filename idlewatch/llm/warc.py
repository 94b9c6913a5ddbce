"""Write web pages as deduplicated WARC archives, read archives, and resolve their revisits.

Only headers are shuffled by payload digest. Each payload is stored once, in a response record;
other pages with the same payload become revisit records that reference it. Tasks access the files
through pyarrow, as Spark has no WARC writer.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from idlewatch.llm import warc_records
from idlewatch.llm.documents import screened_join
from idlewatch.llm.repeats import number_duplicates
from idlewatch.llm.text import or_empty
from idlewatch.operators.joins import sized_join
from idlewatch.session import materialize, shuffle_partition_count
from idlewatch.sources import paths

_HEADER_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_BATCH_BYTES = 1 << 19


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, date: datetime | None = None
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Among pages with identical payloads of at least ``min_bytes``, the one with the largest id is
    written as the response and the rest as revisits. Returns the manifest: each archive's ``path``,
    ``records`` and ``bytes``. Each task writes one archive to a temporary file and renames it, so a
    retry replaces the whole file. The manifest is committed only after all archives are written.

    A null html becomes an empty payload, and a null or empty url becomes ``urn:page:<id>``.
    Duplicate rows are written with distinct record ids, and revisits reference the first. Rows
    with a null id are dropped because they cannot be referenced.
    """
    spark = pages.sparkSession
    output_uri = paths.task_uri(spark, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(output_uri)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        num_records = 0
        fs.create_dir(root)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warc_records.build_info_record(file_name, warc_date))
            for batch in batches:
                for page in batch.to_struct_array():
                    stream.write(
                        warc_records.build_page_record(**page.as_py(), date=warc_date)
                    )
                num_records += len(batch)
            num_bytes = stream.tell()
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"name": [file_name], "records": [num_records], "bytes": [num_bytes]}
        )

    captures = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        "url",
        or_empty("html").cast("binary").alias("payload"),
    )
    hashed_pages = captures.withColumn("digest", unhex(sha1("payload")))
    is_eligible = (octet_length("payload") >= min_bytes).alias("is_eligible")
    headers = materialize(hashed_pages.select("digest", "page_id", "url", is_eligible))
    revisits = _find_revisits(headers.where("is_eligible").drop("is_eligible"))
    numbered_pages = _with_duplicate_numbers(hashed_pages, headers)
    records = screened_join(numbered_pages, revisits, ["page_id", "digest"]).drop(
        "digest"
    )
    manifest = records.mapInArrow(
        write_partition, "name string, records bigint, bytes bigint"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that ``write_archives`` wrote to ``folder``."""
    path = concat(lit(f"{paths.task_uri(spark, folder)}/"), "name")
    return spark.read.parquet(f"{folder}/manifest").select(
        path.alias("path"), "records", "bytes"
    )


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the responses and revisits from the ``.warc`` or ``.warc.gz`` files listed in ``path``.

    Files are streamed, so they can be any size. A response's ``payload_digest`` and
    ``payload_bytes`` are computed from the bytes read; a revisit has only the digest in its header.
    ``page_id`` is null for third-party archives. A corrupt archive fails the job.
    """
    schema = (
        _HEADER_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _HEADER_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in [path for batch in batches for path in batch["path"].to_pylist()]:
            for record in _read_archive_records(path):
                if record.field("WARC-Type") in ("response", "revisit"):
                    rows.append(_record_to_row(record))
                    buffered_bytes += len(record.block) + sum(
                        map(len, record.fields.values())
                    )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths_df = archives.select("path").repartition(
        shuffle_partition_count(archives.sparkSession)
    )
    return paths_df.mapInArrow(read_partition, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from ``read_archives`` to the response with the same payload digest.

    The revisit gets that response's ``payload_bytes`` (and ``payload``, if read) and references it
    in ``refers_to`` (page id) and ``refers_to_record``. Both are null for responses and for
    revisits whose original is not in ``records``. If several responses match, the one with the
    largest id is used.
    """
    records = materialize(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    ref_cols = col("page_id").alias("refers_to"), col("record_id").alias(
        "refers_to_record"
    )
    join_keys = ["payload_digest"]
    salt = col("record_id")
    revisit_digests = materialize(revisits.select(*join_keys).distinct())
    originals = (
        sized_join(responses, revisit_digests, join_keys, salt)
        .groupBy(*join_keys)
        .agg(F.max(struct(*ref_cols, *payload_cols)).alias("original"))
        .select(*join_keys, "original.*")
    )
    resolved = sized_join(revisits, materialize(originals), join_keys, salt, "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_duplicate_numbers(hashed_pages: DataFrame, headers: DataFrame) -> DataFrame:
    """Add a ``number`` column so that duplicate rows get distinct record ids."""
    url_hash = xxhash64("url").alias("address")
    counts = headers.groupBy("page_id", "digest", url_hash).count()
    duplicate_keys = materialize(counts.where("count > 1").drop("count"))
    if duplicate_keys.isEmpty():
        return hashed_pages.withColumn("number", lit(None).cast("long"))
    return number_duplicates(hashed_pages.select("*", url_hash), duplicate_keys).drop(
        "address"
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``digest`` and ``original`` for pages whose payload another stores."""
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("lowest"),
        )
        .where("lowest < original.page_id")
        .drop("lowest")
    )
    matched = sized_join(
        headers.drop("url"), materialize(originals), ["digest"], col("page_id")
    )
    return matched.where("page_id < original.page_id").distinct()


def _read_archive_records(uri: str) -> Iterator[warc_records.Record]:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        yield from warc_records.read_records(stream)


def _record_to_row(record: warc_records.Record) -> dict:
    page_id = record.field(warc_records.PAGE_FIELD)
    row = {
        "page_id": int(page_id) if page_id else None,
        "record_type": record.field("WARC-Type"),
        "record_id": record.field("WARC-Record-ID"),
        "url": record.field("WARC-Target-URI"),
        "date": record.field("WARC-Date"),
    }
    if row["record_type"] == "revisit":
        header_digest = record.field("WARC-Payload-Digest")
        return row | {
            "payload_digest": header_digest and header_digest.rpartition(":")[2].upper()
        }
    payload = record.payload
    digest = warc_records.digest(payload)
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
