"""Path checks, small-file I/O and renames on the file system that Spark uses for a path."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import is_instance_of
from pyarrow.fs import FileSystem
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def count_children(spark: SparkSession, folder: str) -> int:
    """Count a folder's entries without fetching their names."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme and authority, as Spark reports it."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(path: str) -> str:
    """Percent-encode a path returned by ``qualify_path``."""
    return quote(path, safe="/:@")


def task_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that pyarrow uses for ``path`` on executors, resolving any Hadoop mounts."""
    (fs, existing), suffix = (
        get_filesystem_and_path(spark, qualify_path(spark, path)),
        "",
    )
    while not (existing.isRoot() or fs.exists(existing)):
        existing, suffix = existing.getParent(), f"/{existing.getName()}{suffix}"
    resolved = fs.resolvePath(existing).toString().removesuffix("/") + suffix
    return as_uri(resolved.replace("s3a://", "s3://"))


def tasks_can_write(spark: SparkSession, folder: str) -> bool:
    """Check whether pyarrow, which ignores the session's config, can write to an existing folder.

    A task tries to write a probe file, and the driver checks for it through Hadoop.
    """
    probe_name = f"_probe-{uuid.uuid4().hex}"
    uri = task_uri(spark, folder)
    if uri.startswith("file:"):
        return True

    def write_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with suppress(OSError, pa.ArrowException):
            fs, root = FileSystem.from_uri(uri)
            fs.open_output_stream(f"{root}/{probe_name}").close()
        return batches

    spark.range(0, 1, 1, 1).mapInArrow(write_probe, "id bigint").collect()
    return exists(spark, f"{folder}/{probe_name}")


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique hidden staging folder in ``parent`` and delete it on exit."""
    folder = f"{parent}/_drafts-{uuid.uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a model's parameters."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, dst = get_filesystem_and_path(spark, path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(get_filesystem_and_path(spark, draft)[1], dst):
        raise OSError(f"cannot rename {draft} to {path}")


def replace(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file to its final path, overwriting any existing file."""
    (fs, dst), (_, src) = get_filesystem_and_path(spark, path), get_filesystem_and_path(
        spark, draft
    )
    fs.mkdirs(dst.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    if is_instance_of(spark.sparkContext._gateway, fs, hadoop.LocalFileSystem):
        # On the local file system, the generic rename would leave a stale checksum file.
        fs.getRawFileSystem().rename(*map(fs.getChecksumFile, (src, dst)))
        if fs.getRawFileSystem().rename(src, dst):
            return
    overwrite = _to_java_array(
        spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
    )
    hadoop.FileUtil.rename(fs, src, dst, overwrite)


def concat_files(spark: SparkSession, drafts: list[str]) -> str:
    """Concatenate files into one in the first file's folder. On HDFS, no data is copied."""
    first_file = drafts[0]
    folder = posixpath.dirname(drafts[0])
    if len(drafts) == 1:
        return first_file
    fs, first_path = get_filesystem_and_path(spark, first_file)
    others = []
    for index, draft in enumerate(drafts[1:]):
        publish(spark, draft, f"{folder}/{index}")
        others.append(get_filesystem_and_path(spark, f"{folder}/{index}")[1])
    with suppress(UnsupportedOperationException):
        fs.concat(
            first_path,
            _to_java_array(spark, spark._jvm.org.apache.hadoop.fs.Path, others),
        )
        return first_file
    with closing(
        fs.create(get_filesystem_and_path(spark, f"{folder}/joined")[1])
    ) as out_stream:
        for part in (first_path, *others):
            with closing(fs.open(part)) as in_stream:
                in_stream.transferTo(out_stream)
    return f"{folder}/joined"


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_java_array(spark: SparkSession, java_type: object, values: list) -> object:
    array = spark.sparkContext._gateway.new_array(java_type, len(values))
    array[: len(values)] = values
    return array
