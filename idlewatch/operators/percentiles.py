"""Summary statistics with exact percentiles, for groups of any size."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile,
    when,
)

from idlewatch.operators.ranking import running_totals
from idlewatch.sources.scratch import ScratchTable

# Maximum number of distinct values passed to Spark's ``percentile``, which ranks them in one task.
IN_MEMORY_VALUES = 1_000_000
# Groups up to this size are sorted in memory, unless more than MAX_LARGE_GROUPS groups exceed it.
SMALL_GROUP_ROWS = 50_000
MAX_LARGE_GROUPS = 10_000
_SKETCH_ERROR = 0.0005


def describe(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Summarise the ``value`` column per group; nulls are counted only in ``entries``.

    Returns ``entries``, ``readings``, ``mean``, ``std`` (population), ``min_value``, ``max_value``
    and each named quantile, interpolated linearly between the two nearest values.

    Spark's ``percentile`` holds all of a group's values in one task's memory. Here, duplicates
    are aggregated before the shuffle, and the distinct values are ranked across range partitions.
    """
    value_counts = df.groupBy(*keys, "value").agg(
        count("*").alias("entries"), count("value").alias("copies")
    )
    ranked = running_totals(
        value_counts,
        keys,
        ["value"],
        rank=col("copies"),
        mass=expr("copies * double(value)"),
    )
    agg_exprs = [
        "sum(entries) AS entries",
        "sum(copies) AS readings",
        "max(mass_total) AS mass",
        "sum(copies * pow(value - try_divide(mass_total, rank_total), 2)) AS scatter",
        "min(value) AS min_value",
        "max(value) AS max_value",
    ]
    quantile_exprs = []
    for name, quantile in quantiles.items():
        position = f"{quantile!r}D * (rank_total - 1)"
        agg_exprs += [
            f"max(value) FILTER (WHERE rank - copies <= floor({position})) AS {name}_low",
            f"min(value) FILTER (WHERE rank > ceil({position})) AS {name}_high",
            f"max({position} % 1) AS {name}_weight",
        ]
        quantile_exprs.append(
            f"least({name}_low + ({name}_high - {name}_low) * {name}_weight, {name}_high) AS {name}"
        )
    return (
        ranked.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *keys,
            "entries",
            "readings",
            "if(min_value = max_value, min_value, try_divide(mass, readings)) AS mean",
            "if(min_value = max_value, 0, sqrt(try_divide(scatter, readings))) AS std",
            "min_value",
            *quantile_exprs,
            "max_value",
        )
    )


def describe_columns(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``describe`` statistics per ``key`` and ``column``. The key must not be null.

    Optimised for mostly small groups: only large ones are range-partitioned. Group sizes come from
    ``sized_by`` if given, a table that is cheaper to read and has at least as many rows per key.
    """
    group_sizes = (df if sized_by is None else sized_by).groupBy(key).count()
    large_groups = group_sizes.where(col("count") > SMALL_GROUP_ROWS).take(
        MAX_LARGE_GROUPS + 1
    )
    is_large = col(key).isin([row[key] for row in large_groups]) | lit(
        len(large_groups) > MAX_LARGE_GROUPS
    )
    small_group_stats = _describe_in_memory(
        df.where(~is_large), key, columns, quantiles
    )
    if not large_groups:
        return small_group_stats
    large_group_values = df.where(is_large).unpivot(
        key, list(columns), "column", "value"
    )
    return small_group_stats.unionByName(
        describe(large_group_values, [key, "column"], quantiles)
    )


def exact_quantiles(
    df: DataFrame, column: str, quantiles: Sequence[float], num_rows: int | None = None
) -> list[float]:
    """Compute exact quantiles of a non-empty column without nulls. Pass ``num_rows`` if known.

    For large inputs, a quantile sketch first finds a narrow interval around each quantile. Clamping
    all other values to an interval bound preserves the order, and therefore the result, while
    leaving few distinct values to rank.
    """
    if num_rows is not None and num_rows <= IN_MEMORY_VALUES:
        return df.agg(percentile(column, list(quantiles))).first()[0]
    with ScratchTable(df.select(col(column).alias("value"))) as values:
        return _bracketed_quantiles(values, quantiles, num_rows or values.count())


def _bracketed_quantiles(
    df: DataFrame, quantiles: Sequence[float], num_rows: int
) -> list[float]:
    margin = 2 * _SKETCH_ERROR + 2 / num_rows
    probabilities = [
        min(max(q + offset, 0.0), 1.0)
        for q in sorted(quantiles)
        for offset in (-margin, margin)
    ]
    bounds = df.approxQuantile("value", probabilities, _SKETCH_ERROR)
    value = col("value")
    clamp_exprs = [
        when(value <= high, greatest(value, lit(low)))
        for low, high in batched(bounds, 2)
    ]
    clamped = df.select(coalesce(*clamp_exprs, lit(bounds[-1])).alias("value"))
    if 3 * margin * num_rows * len(quantiles) <= IN_MEMORY_VALUES:
        return clamped.agg(percentile("value", list(quantiles))).first()[0]
    named_quantiles = {f"q{i}": quantile for i, quantile in enumerate(quantiles)}
    return list(describe(clamped, [], named_quantiles).select(*named_quantiles).first())


def _describe_in_memory(
    df: DataFrame, key: str, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def build_quantile_sql(quantile: float) -> str:
        position = f"{quantile!r}D * (readings - 1)"
        low, high = (
            f"get(sorted, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return f"least({low} + ({high} - {low}) * ({position} % 1), {high})"

    def build_mean_sql(term: str) -> str:
        return f"try_divide(reduce(sorted, 0D, (total, x) -> total + {term}), readings)"

    sorted_arrays = (
        expr(f"sort_array(collect_list({name})) AS {name}") for name in columns
    )
    return (
        df.groupBy(key)
        .agg(count("*").alias("entries"), *sorted_arrays)
        .unpivot([key, "entries"], list(columns), "column", "sorted")
        .selectExpr("*", "bigint(size(sorted)) AS readings")
        .selectExpr(
            "*", "array_min(sorted) AS min_value", "array_max(sorted) AS max_value"
        )
        .selectExpr(
            "*", f"if(min_value = max_value, min_value, {build_mean_sql('x')}) AS mean"
        )
        .selectExpr(
            *(key, "column", "entries", "readings", "mean"),
            f"sqrt({build_mean_sql('(x - mean) * (x - mean)')}) AS std",
            "min_value",
            *(
                f"{build_quantile_sql(quantile)} AS {name}"
                for name, quantile in quantiles.items()
            ),
            "max_value",
        )
    )
