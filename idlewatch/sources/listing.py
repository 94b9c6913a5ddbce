"""List all files in a folder and detect which are new since a previous listing.

Listing uses Hadoop's connectors with the session's configuration, so it works wherever Spark can
read. As with Spark's file sources, the listing is held on the driver, but no files are skipped.
"""

import base64
import hashlib
import itertools
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from idlewatch.sources import paths

_LISTING_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_MAX_LISTING_THREADS = 16
_FILES_PER_BATCH = 1 << 16
# Each 16-bit slice of a file ID selects a cell in one row of the sketch.
_SKETCH_ROWS, _SKETCH_CELLS = 4, 1024


@dataclass(frozen=True)
class Listing:
    """A file listing: ``path`` relative to ``root``, ``size``, and ``modified`` in milliseconds.

    ``file_id`` is a hash of all three, so a file that is replaced or appended to gets a new ID.
    """

    root: str
    files: pa.Table
    is_single_file: bool = False

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> Self:
        """List a folder recursively, or a single file."""
        if not paths.exists(spark, location):
            raise FileNotFoundError(location)
        start = paths.qualify_path(spark, location)
        is_file = paths.is_file(spark, location)
        root = f"{start.rpartition('/')[0] if is_file else start.rstrip('/')}/"
        rows = (
            _make_file_record(path.removeprefix(root), *stats)
            for path, *stats in _walk(spark, start)
        )
        row_batches = itertools.batched(rows, _FILES_PER_BATCH)
        batches = (
            pa.RecordBatch.from_pylist(batch, _LISTING_SCHEMA) for batch in row_batches
        )
        return cls(root, pa.Table.from_batches(batches, _LISTING_SCHEMA), is_file)

    def where(self, mask: np.ndarray | pa.ChunkedArray) -> Self:
        """Return the listing filtered by a boolean mask."""
        return replace(self, files=self.files.filter(mask))


@dataclass(frozen=True)
class Offset:
    """A folder's incremental read position, whose size is independent of the number of files.

    A file modified after the ``latest`` watermark is new. Files moved into the folder keep their
    old modification time, so all file IDs are also XORed into the cells of a ``sketch``. A file at
    or before the watermark can only be new if all of its cells have changed.
    """

    latest: int | None = None
    sketch: str = ""

    @classmethod
    def after(cls, listing: Listing) -> Self:
        """Return the offset after reading every file in the listing."""
        if not len(listing.files):
            return cls()
        ids, modified = (
            listing.files[name].to_numpy() for name in ("file_id", "modified")
        )
        return cls(int(modified.max()), base64.b64encode(_build_sketch(ids)).decode())

    def compare(self, listing: Listing) -> tuple[np.ndarray, np.ndarray]:
        """Return disjoint masks of the definitely new and possibly new files in a later listing."""
        ids, modified = (
            listing.files[name].to_numpy() for name in ("file_id", "modified")
        )
        if self.latest is None:
            return np.ones(len(ids), bool), np.zeros(len(ids), bool)
        is_old = modified <= self.latest
        changed = _build_sketch(ids[is_old]) != np.frombuffer(
            base64.b64decode(self.sketch), "<i8"
        )
        return ~is_old, is_old & changed[_cells(ids)].all(axis=1)


def _make_file_record(path: str, size: int, modified: int) -> dict:
    digest = hashlib.blake2b(
        f"{size} {modified} {path}".encode(), digest_size=8
    ).digest()
    return dict(
        zip(
            _LISTING_SCHEMA.names,
            (int.from_bytes(digest, signed=True), path, size, modified),
        )
    )


def _walk(spark: SparkSession, start: str) -> Iterator[tuple[str, int, int]]:
    list_entries = _make_entry_reader(spark, start)
    folders = [start]
    with ThreadPoolExecutor(_MAX_LISTING_THREADS) as pool:
        while folders:
            entries_per_folder, folders = pool.map(list_entries, folders), []
            for path, is_dir, size, modified in itertools.chain.from_iterable(
                entries_per_folder
            ):
                if is_dir == "true":
                    folders.append(path)
                else:
                    yield path, int(size), int(modified)


def _make_entry_reader(
    spark: SparkSession, start: str
) -> Callable[[str], list[tuple[str, ...]]]:
    """Build a function that lists a folder as ``(path, is_dir, size, modified)`` string tuples.

    Every Py4J call is a round trip, so each getter is applied to all entries inside the JVM and
    its results are returned as a single string.
    """
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    fs, _ = paths.get_filesystem_and_path(spark, start)
    status_class = java.lang.Class.forName("org.apache.hadoop.fs.FileStatus")
    operator_class = java.lang.Class.forName("java.util.function.UnaryOperator")
    unreflect = java.lang.invoke.MethodHandles.publicLookup().unreflect
    as_function = java.lang.invoke.MethodHandleProxies.asInterfaceInstance
    getters = [
        as_function(operator_class, unreflect(status_class.getMethod(name, None)))
        for name in ("getPath", "isDirectory", "getLen", "getModificationTime")
    ]
    new_path = hadoop.fs.Path
    new_list = java.util.ArrayList
    join = hadoop.util.StringUtils.join
    as_list = hadoop.util.functional.RemoteIterators.toList

    def list_entries(folder: str) -> list[tuple[str, ...]]:
        try:
            entries = as_list(fs.listStatusIterator(new_path(folder)))
        except Py4JJavaError:
            if fs.exists(new_path(folder)):
                raise
            return []
        columns = []
        for getter in getters if len(entries) else ():
            values = new_list(entries)
            values.replaceAll(getter)
            columns.append(join("\0", values).split("\0"))
        return list(zip(*columns))

    return list_entries


def _cells(ids: np.ndarray) -> np.ndarray:
    rows = np.arange(_SKETCH_ROWS)
    return (ids[:, None] >> 16 * rows) % _SKETCH_CELLS + _SKETCH_CELLS * rows


def _build_sketch(ids: np.ndarray) -> np.ndarray:
    cells = np.zeros(_SKETCH_ROWS * _SKETCH_CELLS, "<i8")
    np.bitwise_xor.at(cells, _cells(ids), ids[:, None])
    return cells
