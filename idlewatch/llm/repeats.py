"""Assign row numbers to duplicate rows using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from idlewatch.operators.joins import sized_join
from idlewatch.operators.ranking import running_totals
from idlewatch.session import materialize


def number_duplicates(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a 1-based row ``number`` within each key in ``duplicate_keys``; other rows get null.

    The rows of a key are numbered across many tasks, so heavily skewed keys are supported.
    """
    key_cols = duplicate_keys.columns
    salted = df.withColumn("share", spark_partition_id())
    duplicates, unmatched = (
        sized_join(salted, duplicate_keys, key_cols, col("share"), how).drop("share")
        for how in ("left_semi", "left_anti")
    )
    duplicates = materialize(
        duplicates.withColumn("place", monotonically_increasing_id())
    )
    numbered = running_totals(duplicates, key_cols, ["place"], number=lit(1))
    return numbered.select(*df.columns, "number").unionByName(
        unmatched, allowMissingColumns=True
    )
