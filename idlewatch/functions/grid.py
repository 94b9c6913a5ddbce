"""Small parameter grids, embedded in the query plan as literals."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


@dataclass(frozen=True)
class Grid:
    """A parameter grid, such as thresholds to sweep, with a schema like ``"a int, b int"``."""

    schema: str
    rows: Sequence[tuple]

    @classmethod
    def of(cls, schema: str, values: Iterable) -> "Grid":
        """Create a single-column grid."""
        return cls(schema, [(value,) for value in values])

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return [field.split()[0] for field in self.schema.split(",")]

    def each(self) -> Column:
        """Return a generator expression that explodes each input row into one row per grid row."""
        records = [dict(zip(self.columns, row, strict=True)) for row in self.rows]
        records_json = json.dumps(records, default=str)
        return inline(from_json(lit(records_json), f"array<struct<{self.schema}>>"))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the grid as a DataFrame so that reports can include settings with no matches."""
        return spark.range(0, 1, 1, 1).select(self.each())
