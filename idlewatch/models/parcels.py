"""Cogroup operations that shuffle and store wide numeric rows as compressed Arrow payloads.

Spark's shuffle is row-based, takes eight bytes per number and compresses poorly. Serializing the
rows that one task sends to one group as a single Arrow table takes a fraction of that space.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit

# Splits a table into (group ID, rows) pairs. A row may be assigned to any number of groups.
Partitioner = Callable[[pa.Table], Iterable[tuple[int, pa.Table]]]
TableFunction = Callable[..., Iterable[pa.Table]]

PAYLOAD_SCHEMA = "group bigint, parcel binary"

_BYTES_AT_ONCE = 32 * 2**20
_CODEC = "zstd"


def serialize_table(rows: pa.Table) -> bytes:
    """Serialize a table to a compressed Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    with (
        pa.CompressedOutputStream(sink, _CODEC) as stream,
        pa.ipc.new_stream(stream, rows.schema) as writer,
    ):
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(parcel: bytes) -> pa.Table:
    """Deserialize a payload written by ``serialize_table``."""
    return pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(parcel), _CODEC)
    ).read_all()


def serialize_partitions(
    partitions: Iterable[tuple[int, pa.Table]],
) -> Iterator[pa.Table]:
    """Serialize each non-empty partition to one ``PAYLOAD_SCHEMA`` row."""
    if payloads := [
        {"group": group, "parcel": serialize_table(table)}
        for group, table in partitions
        if len(table)
    ]:
        yield pa.Table.from_pylist(payloads)


def by_group(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Partition the rows by ``group`` and drop that column."""
    values = rows.drop_columns("group")
    return (
        (group, values.take(indices))
        for group, indices in members(rows["group"].to_numpy())
    )


def members(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices where it occurs."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def partition_into_payloads(rows: DataFrame, partitioner: Partitioner) -> DataFrame:
    """Partition the rows and serialize them to payloads with schema ``PAYLOAD_SCHEMA``."""
    return map_tables(
        rows, lambda table: serialize_partitions(partitioner(table)), PAYLOAD_SCHEMA
    )


def cogroup(
    sides: Sequence[DataFrame], num_groups: int, func: TableFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group's ID and its rows from each side, using one task per group.

    All sides must have ``PAYLOAD_SCHEMA``. Groups with no rows on the first side are skipped; any
    other empty side is passed as None.
    """
    num_sides = len(sides)

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads_by_group = {}
        for batch in batches:
            for group, payload, side in zip(*batch.to_pydict().values()):
                payloads_by_group.setdefault(group, [[] for _ in range(num_sides)])[
                    side
                ].append(payload)
        for group, payloads in payloads_by_group.items():
            if payloads[0]:
                for result in func(group, *map(_deserialize_payloads, payloads)):
                    yield from result.to_batches()

    tagged_sides = (side.withColumn("side", lit(i)) for i, side in enumerate(sides))
    shuffled_df = reduce(DataFrame.union, tagged_sides).repartitionById(
        num_groups, col("group").cast("int")
    )
    return shuffled_df.mapInArrow(apply_to_groups, schema)


def cogroup_bucketed(
    bucketed_df: DataFrame,
    num_buckets: int,
    other_df: DataFrame,
    func: TableFunction,
    schema: str,
) -> DataFrame:
    """Like ``cogroup`` for two sides, where the first is already bucketed and needs no shuffle."""

    def collect_payloads(side: DataFrame, alias: str) -> DataFrame:
        return side.groupBy("group").agg(collect_list("parcel").alias(alias))

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for group, *sides in zip(*batch.columns):
                yield from func(
                    group.as_py(),
                    *(_deserialize_payloads(side.as_py()) for side in sides),
                )

    shuffled_df = collect_payloads(other_df.repartition(num_buckets, "group"), "sent")
    joined_df = collect_payloads(bucketed_df, "stored").join(
        shuffled_df.hint("merge"), "group", "left"
    )
    return joined_df.mapInArrow(
        lambda batches: _buffer_results(apply_to_groups(batches)), schema
    )


def map_tables(rows: DataFrame, func: TableFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's rows, coalescing record batches into larger tables."""
    all_cols = rows.columns
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    other_cols = [name for name in all_cols if name not in double_cols]

    def unpack_columns(batch: pa.RecordBatch) -> pa.Table:
        values = batch.columns[-1].flatten()
        offsets = np.arange(len(batch)) * len(double_cols)
        columns = {name: values.take(offsets + i) for i, name in enumerate(double_cols)}
        return pa.table(dict(zip(other_cols, batch.columns)) | columns).select(all_cols)

    # Spark transfers one array column to Python much faster than many scalar columns.
    array_expr = f"cast(array({', '.join(f'`{name}`' for name in double_cols)}) AS array<double>) AS bundle"
    packed_df = rows.selectExpr(*(f"`{name}`" for name in other_cols), array_expr)
    return packed_df.mapInArrow(
        lambda batches: _apply_to_tables(func, map(unpack_columns, batches)), schema
    )


def map_payloads(parcels: DataFrame, func: TableFunction, schema: str) -> DataFrame:
    """Like ``map_tables`` for the rows serialized in a single payload column."""

    def deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return (
            unpack(payload.as_py()) for batch in batches for payload in batch.column(0)
        )

    return parcels.mapInArrow(
        lambda batches: _apply_to_tables(func, deserialize_batches(batches)), schema
    )


def _deserialize_payloads(parcels: Sequence[bytes] | None) -> pa.Table | None:
    return pa.concat_tables(map(unpack, parcels)).combine_chunks() if parcels else None


def _apply_to_tables(
    func: TableFunction, tables: Iterator[pa.Table]
) -> Iterator[pa.RecordBatch]:
    return _buffer_results(
        result for table in _coalesce_tables(tables) for result in func(table)
    )


def _buffer_results(results: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Buffer results until all input is read, as large two-way transfers can block the socket."""
    writer = None
    options = pa.ipc.IpcWriteOptions(compression=_CODEC, use_threads=False)
    with tempfile.SpooledTemporaryFile(_BYTES_AT_ONCE) as buffer:
        for result in results:
            writer = writer or pa.ipc.new_stream(buffer, result.schema, options=options)
            writer.write_table(result, max_chunksize=10_000)
        if writer:
            writer.close()
            buffer.seek(0)
            yield from pa.ipc.open_stream(
                buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _coalesce_tables(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BYTES_AT_ONCE:
            table = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()
