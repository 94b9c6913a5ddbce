"""Compare results ignoring row order, with a floating-point tolerance."""

import json
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from idlewatch.plans import sql
from idlewatch.sources.tables import SCHEMAS


def run_sql(source: str, name: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB against the tables in ``source``."""
    return to_pandas(_execute_sql(source, name))


def read_json_records(dataset: Path) -> list[dict]:
    """Read the records from the latest version of a JSON dataset."""
    parts = max(dataset.iterdir()).glob("*.json")
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def read_parquet_dataset(dataset: Path) -> pd.DataFrame:
    """Read the latest version of a Parquet dataset."""
    return pd.read_parquet(max(dataset.iterdir()))


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame | list[dict]) -> pd.DataFrame:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    if isinstance(data, pa.Table):
        return data.to_pandas(timestamp_as_object=True)
    return pd.DataFrame(data).reset_index(drop=True)


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that both inputs have the same columns and rows, ignoring order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert len(actual) == len(expected)
    if expected.empty:
        return
    assert sorted(actual.columns) == sorted(expected.columns)
    float_cols = [
        c
        for c in actual.columns
        if "f" in actual[c].dtype.kind + expected[c].dtype.kind
    ]
    exact_cols = [c for c in actual.columns if c not in float_cols]
    actual, expected = (
        _sort_rows(df, exact_cols, float_cols) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual[exact_cols], expected[exact_cols])
    for column in float_cols:
        np.testing.assert_allclose(
            actual[column],
            expected[column],
            rtol=tolerance,
            atol=tolerance,
            err_msg=column,
        )


@cache
def _execute_sql(source: str, name: str) -> pa.Table:
    # Multithreaded DuckDB intermittently fails with an internal error in its hash join.
    with duckdb.connect(config={"threads": 1}) as conn:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {table} AS FROM read_parquet(?)", [str(files)]
                )
        return conn.sql(sql.build_statement(name)).to_arrow_table()


def _sort_rows(
    df: pd.DataFrame, exact_cols: list[str], float_cols: list[str]
) -> pd.DataFrame:
    normalized_df = df[exact_cols].map(_format_value).join(df[float_cols].astype(float))
    order = normalized_df.round(6).sort_values(exact_cols + float_cols).index
    return normalized_df.loc[order].reset_index(drop=True)


def _format_value(value) -> str:
    if isinstance(value, list | np.ndarray):
        return repr(list(value))
    return "<null>" if pd.isna(value) else str(value)
