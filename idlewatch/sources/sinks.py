"""Write results as versioned datasets.

Each run writes a dataset to a new folder ``<output>/<name>/<UTC time>`` and then marks it complete.
The latest complete folder is the current version. A rerun therefore replaces the dataset
atomically, a failed run leaves it unchanged, and no job ever deletes data.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from idlewatch.session import run_concurrently
from idlewatch.sources import paths

_COMPLETE = "_COMPLETE"


def make_run_timestamp() -> str:
    """Return the current UTC time in a filename-safe format."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")


def dataset_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a dataset's latest complete version."""
    for version in reversed(paths.children(spark, f"{folder}/{name}")):
        if paths.exists(spark, f"{folder}/{name}/{version}/{_COMPLETE}"):
            return f"{folder}/{name}/{version}"
    raise FileNotFoundError(f"no complete dataset {name!r} in {folder}")


def list_superseded_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the dataset versions older than the current one, for a retention job."""
    current = dataset_path(spark, folder, name)
    versions = (
        f"{folder}/{name}/{ts}" for ts in paths.children(spark, f"{folder}/{name}")
    )
    return [version for version in versions if version < current]


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the named Parquet dataset and return a DataFrame that reads the new version."""
    with new_version(rows.sparkSession, folder, name) as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, /, **datasets: DataFrame) -> list[DataFrame]:
    """Write several datasets concurrently with ``write_table``."""
    writes = (partial(write_table, df, folder, name) for name, df in datasets.items())
    return run_concurrently(next(iter(datasets.values())).sparkSession, *writes)


def write_json(rows: DataFrame, folder: str, name: str) -> None:
    """Replace the named dataset with one JSON record per row."""
    with new_version(rows.sparkSession, folder, name) as path:
        rows.write.json(path, ignoreNullFields=False)


@contextmanager
def new_version(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield the path for a dataset's next version and mark it complete if the block succeeds."""
    path = f"{folder}/{name}/{make_run_timestamp()}"
    yield path
    paths.write_text(spark, f"{path}/{_COMPLETE}", "")
