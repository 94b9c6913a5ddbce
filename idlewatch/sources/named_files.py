"""Write explicitly named files, such as one CSV per log, which Spark's writers cannot do.

No task sorts a whole file. Lines are split into bounded parts, which are written in parallel to a
per-run staging folder. Each file's parts are then concatenated in order and renamed into place, so
readers see either the previous file or the complete new one.

Executors perform both steps if they can access the folder directly. If only Hadoop's connectors
can, Spark's text writer stages the parts and the driver concatenates and renames them.
"""

import hashlib
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    lpad,
    sha2,
    shiftright,
    sort_array,
    when,
    zeroifnull,
)

from idlewatch.session import materialize, shuffle_partition_count
from idlewatch.sources import paths

# A part has at most 2**PART_BITS lines.
PART_BITS = 17

_MAX_NAME_BYTES = 255
_COPY_BUFFER_BYTES = 1 << 22
_MAX_CONCURRENT_COMMITS = 32


def write_named_files(
    lines: DataFrame, folder: str, header: str | None = None
) -> DataFrame:
    """Write rows of ``name``, zero-based ``line_no`` and ``line`` as one UTF-8 file per name.

    If a name's only line is null, no file is created, but an existing one is reduced to the header.
    Returns the ``name`` of each file that could not be written because of a path conflict.
    """
    spark = lines.sparkSession
    line_no = zeroifnull("line_no")
    part = concat(
        sha2("name", 224), lpad(F.hex(shiftright(line_no, PART_BITS)), 16, "0")
    )
    part_lines = lines.select(
        "name",
        part.alias("part"),
        line_no.alias("line_no"),
        concat_ws("\n", when(line_no == 0, lit(header)), "line").alias("line"),
        col("line").isNull().alias("only_empties"),
    )
    repartitioned = part_lines.repartition(shuffle_partition_count(spark), "part")
    sorted_df = repartitioned.sortWithinPartitions("part", "line_no")
    with paths.own_folder(spark, folder) as staging:
        if paths.tasks_can_write(spark, staging):
            output_uri = paths.task_uri(spark, folder)
            return _write_on_executors(
                sorted_df, output_uri, posixpath.basename(staging)
            )
        sorted_df.select("part", "line").write.partitionBy("part").text(
            f"{staging}/parts", "none"
        )
        return _commit_from_driver(
            _group_parts_by_file(part_lines),
            _DriverTarget(spark, folder, f"{staging}/parts"),
        )


class _Target(Protocol):
    """The output folder. All paths are relative to it."""

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""

    def assemble(self, parts: list[str], path: str) -> None:
        """Concatenate staged parts into ``path``, overwriting any existing file."""


@dataclass(frozen=True)
class _ExecutorTarget:
    """The output folder as accessed by executors. Operations are idempotent for task retries."""

    system: FileSystem
    root: str
    staging: str

    def exists(self, path: str) -> bool:
        return (
            self.system.get_file_info(f"{self.root}/{path}").type != FileType.NotFound
        )

    def is_file(self, path: str) -> bool:
        return self.system.get_file_info(f"{self.root}/{path}").is_file

    def stage(self, part: str, buffers: Iterable[pa.Buffer]) -> None:
        self.system.move(self._draft(buffers), self._staged(part))

    def assemble(self, parts: list[str], path: str) -> None:
        target_path = f"{self.root}/{path}"
        self.system.create_dir(posixpath.dirname(target_path))
        if len(parts) > 1:
            self.system.move(self._draft(self._read(parts)), target_path)
        elif self.system.get_file_info(
            self._staged(*parts)
        ).is_file or not self.is_file(path):
            self.system.move(self._staged(*parts), target_path)

    def _draft(self, buffers: Iterable[pa.Buffer | bytes]) -> str:
        temp_path = self._staged(uuid.uuid4().hex)
        with self.system.open_output_stream(temp_path) as stream:
            stream.writelines(buffers)
        return temp_path

    def _read(self, parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            with self.system.open_input_stream(self._staged(part)) as stream:
                yield from iter(partial(stream.read, _COPY_BUFFER_BYTES), b"")

    def _staged(self, name: str) -> str:
        return f"{self.root}/{self.staging}/{name}"


@dataclass(frozen=True)
class _DriverTarget:
    """The output folder as accessed by the driver. ``staged`` holds the parts written by Spark."""

    spark: SparkSession
    root: str
    staged: str

    def exists(self, path: str) -> bool:
        return paths.exists(self.spark, f"{self.root}/{path}")

    def is_file(self, path: str) -> bool:
        return paths.is_file(self.spark, f"{self.root}/{path}")

    def assemble(self, parts: list[str], path: str) -> None:
        dirs = [f"{self.staged}/part={part}" for part in parts]
        files = [
            f"{dir_}/{name}"
            for dir_ in dirs
            for name in paths.children(self.spark, dir_)
        ]
        paths.replace(
            self.spark, paths.concat_files(self.spark, files), f"{self.root}/{path}"
        )


def _write_on_executors(
    sorted_df: DataFrame, output_uri: str, staging: str
) -> DataFrame:
    def stage_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = _ExecutorTarget(*FileSystem.from_uri(output_uri), staging)
        staged_parts = []
        for metadata, group in itertools.groupby(
            _iter_part_buffers(batches), key=lambda x: x[0]
        ):
            target.stage(metadata["part"], (buffer for _, buffer in group))
            staged_parts.append(metadata)
        yield from pa.Table.from_pylist(staged_parts).to_batches()

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = _ExecutorTarget(*FileSystem.from_uri(output_uri), staging)
        for batch in batches:
            failed = [not _commit_file(target, **file) for file in batch.to_pylist()]
            yield batch.select(["name"]).filter(pa.array(failed, pa.bool_()))

    lines = sorted_df.selectExpr(
        "name", "part", "only_empties", r"line || '\n' AS line"
    )
    staged_df = lines.mapInArrow(
        stage_parts, "name string, part string, only_empties boolean"
    )
    return materialize(
        _group_parts_by_file(staged_df).mapInArrow(commit_files, "name string")
    )


def _commit_from_driver(files: DataFrame, target: _DriverTarget) -> DataFrame:
    def commit(file: dict) -> bool:
        # Hadoop paths cannot contain colons.
        return _commit_file(target, **file, forbidden=":")

    rows = (row.asDict() for row in files.toLocalIterator())
    conflicts = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_COMMITS) as pool:
        for batch in itertools.batched(rows, _MAX_CONCURRENT_COMMITS**2):
            results = zip(batch, pool.map(commit, batch))
            conflicts += [file["name"] for file, succeeded in results if not succeeded]
    return target.spark.createDataFrame(
        pa.table({"name": pa.array(conflicts, pa.string())})
    )


def _group_parts_by_file(df: DataFrame) -> DataFrame:
    """Collect sorted ``parts`` per ``name``. Repartition, as each tiny row costs several calls."""
    parts = sort_array(collect_set("part")).alias("parts")
    files = df.groupBy("name").agg(
        parts, bool_and("only_empties").alias("only_empties")
    )
    return files.repartition(shuffle_partition_count(df.sparkSession), "name")


def _commit_file(
    target: _Target,
    name: str,
    parts: list[str],
    only_empties: bool,
    forbidden: str = "",
) -> bool:
    """Commit a file to its final path, unless that path is a folder or an ancestor is a file."""
    *parents, path = itertools.accumulate(
        _sanitize_path_segments(name, forbidden), posixpath.join
    )
    if not target.is_file(path):
        if only_empties or target.exists(path) or any(map(target.is_file, parents)):
            return only_empties
    target.assemble(parts, path)
    return True


def _iter_part_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Buffer]]:
    """Yield metadata and a zero-copy buffer of lines for each contiguous run of a part's rows."""
    for batch in filter(len, batches):
        last_idx = pc.subtract(pc.run_end_encode(batch["part"]).run_ends, 1)
        lines = batch["line"]
        end_offsets = (
            pc.cumulative_sum(pc.binary_length(lines)).take(last_idx).to_pylist()
        )
        metadata_rows = batch.drop_columns("line").take(last_idx).to_pylist()
        for metadata, (start, stop) in zip(
            metadata_rows, itertools.pairwise([0, *end_offsets])
        ):
            yield metadata, lines.buffers()[2][start:stop]


def _sanitize_path_segments(name: str, forbidden: str) -> list[str]:
    """Sanitize each segment. Folders ending in the file extension get a suffix to avoid clashes."""
    *folders, file = name.split("/")
    extension = posixpath.splitext(file)[1]
    safe_folders = (
        f"{folder}\0" if folder.endswith(extension) else folder for folder in folders
    )
    return [
        _sanitize_path_segment(segment, forbidden) for segment in (*safe_folders, file)
    ]


def _sanitize_path_segment(segment: str, forbidden: str) -> str:
    """Escape an untrusted segment to prevent path traversal, collisions and invalid file names."""
    if segment in ("", ".", ".."):
        return f"%{segment}"
    escaped = re.sub(
        rf"[%\\\x00-\x1f{forbidden}]", lambda match: f"%{ord(match[0]):02X}", segment
    )
    if len(escaped.encode()) <= _MAX_NAME_BYTES:
        return escaped
    return f"{hashlib.sha256(escaped.encode()).hexdigest()}_{escaped[-40:]}"
