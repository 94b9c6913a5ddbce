"""Conversions between Spark rows and NumPy arrays, and vectorized batch operations on them."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, spark_partition_id

from idlewatch.functions.arrays import array_of

MatrixFunction = Callable[[np.ndarray], np.ndarray]

# Maximum number of partial sums merged by one task, or by the driver in the final step.
SUM_FAN_IN = 64


def vector(expressions: Iterable[str]) -> Column:
    """Assemble columns or SQL expressions into an ``array<double>`` column named ``vector``."""
    return F.expr(f"{array_of(f'double({expr})' for expr in expressions)} AS vector")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. This is the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_vectors(
    func: MatrixFunction, return_type: str = "double"
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each batch of vectors as a matrix.

    ``func`` must return one scalar per row, or one vector per row for ``array<double>``.
    """

    def apply(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors))
        return pa.array(result) if result.ndim == 1 else to_vectors(result)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def sum_batches(df: DataFrame, func: MatrixFunction) -> np.ndarray:
    """Apply ``func`` to each batch of the ``vector`` column and return the flattened sum.

    Each task emits one partial sum, and these are merged by tree aggregation.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(to_matrix(batch["vector"])) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.tobytes()]})

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = _sum_partials(partials["total"].to_pylist())
        return pa.table({"total": [total.tobytes()], "task": partials["task"][:1]})

    sums = df.select("vector").mapInArrow(sum_partition, "total binary")
    sums, num_tasks = (
        sums.withColumn("task", spark_partition_id()),
        df.rdd.getNumPartitions(),
    )
    while num_tasks > SUM_FAN_IN:
        grouped = sums.withColumn("task", F.expr(f"task DIV {SUM_FAN_IN}")).groupBy(
            "task"
        )
        sums = grouped.applyInArrow(merge_partials, "total binary, task bigint")
        num_tasks = math.ceil(num_tasks / SUM_FAN_IN)
    return _sum_partials(row.total for row in sums.collect())


def sum_per_log(df: DataFrame, func: MatrixFunction, output_dim: int) -> DataFrame:
    """Return each log's frame count (``frames``) and element-wise ``sums`` of ``func``'s output.

    ``func`` maps each frame to ``output_dim`` values. Batches are pre-aggregated in the Python
    worker, so only one row per log and batch is sent back to the JVM.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            log_ids, log_idx = np.unique(batch["log_id"], return_inverse=True)
            mapped = func(to_matrix(batch["vector"]))
            sums = np.column_stack(
                [np.bincount(log_idx, column) for column in mapped.T]
            )
            yield pa.record_batch(
                {"log_id": log_ids, "n": np.bincount(log_idx), "s": to_vectors(sums)}
            )

    sums_expr = array_of(f"sum(s[{i}])" for i in range(output_dim))
    return (
        df.select("log_id", "vector")
        .mapInArrow(pre_aggregate, "log_id bigint, n bigint, s array<double>")
        .groupBy("log_id")
        .agg(F.expr("sum(n) AS frames"), F.expr(f"{sums_expr} AS sums"))
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between ``points`` and ``others``."""
    return np.matmul(*distance_factors(points, others))


def distance_factors(
    points: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product equals ``squared_distances(points, others)``."""
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.column_stack(
        [-2 * others, np.ones(len(others)), (others**2).sum(axis=1)]
    )
    return left, right.T


def apply_in_chunks(
    func: MatrixFunction, matrix: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Apply ``func`` to ``chunk_size`` rows at a time so temporary arrays fit in the CPU cache."""
    return np.concatenate(
        [func(matrix[i : i + chunk_size]) for i in range(0, len(matrix), chunk_size)]
    )


def _sum_partials(packed: Iterable[bytes]) -> np.ndarray:
    """Add serialized partial sums, sorted so rounding does not depend on task completion order."""
    return sum(map(np.frombuffer, sorted(packed)))
