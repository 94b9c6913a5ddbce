"""Store large intermediate tables as compressed Parquet in the shared folder."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from idlewatch.session import materialize, shared_folder
from idlewatch.sources import paths

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# With just one bucket per group, hash collisions would give some tasks several groups.
_BUCKETS_PER_GROUP = 2
_MAX_BUCKETS = 100_000

_active_writes_lock = threading.Lock()
# Per session: the number of active writes and the original config value to restore.
_active_writes: dict[SparkSession, tuple[int, str]] = {}


class ScratchTable:
    """A DataFrame materialized to a temporary Parquet folder, so it survives executor loss.

    Sensor readings take a fraction of the space of a checkpoint this way, and downstream steps
    benefit from column pruning. The folder is deleted when the ``with`` block or application exits.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        folder = f"{shared_folder(spark)}/spool-{uuid.uuid4().hex}"
        self._system, self._location = paths.get_filesystem_and_path(spark, folder)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.rows = self._stored(df, f"{folder}/rows")

    def _stored(self, df: DataFrame, path: str) -> DataFrame:
        append_compressed(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the data files. ``rows`` can no longer be read afterwards."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()


class BucketedScratchTable(ScratchTable):
    """A ``ScratchTable`` bucketed by ``group`` for shuffle-free aggregations and joins.

    ``groups`` is the expected number of groups and determines the bucket count. The table stays
    registered in the catalog until it is discarded.
    """

    def __init__(self, df: DataFrame, groups: int):
        self._table = f"spool_{uuid.uuid4().hex}"
        self.buckets = min(_BUCKETS_PER_GROUP * groups, _MAX_BUCKETS)
        super().__init__(df)

    def _stored(self, df: DataFrame, path: str) -> DataFrame:
        writer = df.limit(0).write.bucketBy(self.buckets, "group")
        writer.saveAsTable(self._table, "parquet", path=path, **_PARQUET_OPTIONS)
        self.rows = df.sparkSession.table(self._table)
        try:
            self.append(df)
        except BaseException:
            self.discard()
            raise
        return self.rows

    def append(self, df: DataFrame) -> None:
        """Append rows with the same schema."""
        with _eager_shuffle_cleanup(df.sparkSession):
            df.write.insertInto(self._table)
        self.rows = df.sparkSession.table(self._table)

    def discard(self) -> None:
        """Drop the catalog table and delete its data files."""
        self.rows.sparkSession.sql(f"DROP TABLE IF EXISTS {self._table}")
        super().discard()


def append_compressed(df: DataFrame, path: str) -> None:
    """Append ``df`` to a Parquet folder and immediately delete its upstream shuffle files."""
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path, mode="append")


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize frame-level data as a ``ScratchTable`` kept until the application exits."""
    return ScratchTable(df).rows


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize the output of large shuffles and immediately delete the shuffle files."""
    with _eager_shuffle_cleanup(df.sparkSession):
        # A DataFrame captures the setting at creation, so create a new one.
        return materialize(df.select("*"))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when an action ends instead of at garbage collection."""
    with _active_writes_lock:
        count, original = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writes[spark] = count + 1, original
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            count, original = _active_writes.pop(spark)
            if count > 1:
                _active_writes[spark] = count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original)
