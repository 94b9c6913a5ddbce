"""Persist a fitted model's arrays as a single Parquet row, replaced atomically and never pickled."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from idlewatch.sources.sinks import dataset_path, write_table


def save_arrays(
    spark: SparkSession, base_dir: str, name: str, /, **arrays: np.ndarray | pa.Array
) -> None:
    """Write 1-D arrays, which may differ in length, as a new version of the named dataset."""
    row = {
        key: pa.ListArray.from_arrays([0, len(array)], array)
        for key, array in arrays.items()
    }
    write_table(spark.createDataFrame(pa.table(row)), base_dir, name)


def load_arrays(spark: SparkSession, base_dir: str, name: str) -> dict[str, np.ndarray]:
    """Load the arrays from the latest version of the named dataset."""
    table = spark.read.parquet(dataset_path(spark, base_dir, name)).toArrow()
    return {key: pc.list_flatten(table[key]).to_numpy() for key in table.column_names}
