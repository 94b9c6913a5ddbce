"""Joins with a lookup table, on keys of which one may own a large part of all rows.

``lookup`` has one row per key. A hot key's rows are spread over tasks by the value of ``spread``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from idlewatch.functions.lots import lot
from idlewatch.operators.blocks import block_number
from idlewatch.session import materialize, shuffle_partition_count

# The most values that a lookup table may have to be broadcast. A value is about eight bytes.
BROADCAST_VALUES = 2_000_000
# A key is hot if it has more rows than this and is among that many of the largest keys.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100_000
_HOT_KEY_SAMPLE_ROWS = 100
# With just one salt per task, hash collisions would give some tasks several shares of a hot key.
_SALTS_PER_TASK = 16

Join = Callable[[DataFrame, DataFrame, list[str], Column], DataFrame]


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], spread: Column
) -> DataFrame:
    """Salt every key, and copy its lookup row once for each salt that occurs.

    This runs no job of its own. It suits a ``spread`` that is the same throughout a small key.
    """
    salts = _SALTS_PER_TASK * shuffle_partition_count(rows.sparkSession)
    salted = rows.withColumn("salt", pmod(xxhash64(spread), salts))
    copies = (
        salted.select(*key, "salt").distinct().join(lookup.hint("shuffle_hash"), key)
    )
    return salted.join(copies.hint("shuffle_hash"), [*key, "salt"]).drop("salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a materialised table, texts and arrays included, against the broadcast limit."""
    values = sum(_estimate_field_size(field) for field in table.schema)
    return (table.agg(F.sum(values)).first()[0] or 0) <= BROADCAST_VALUES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise one side of a join without hot keys, and broadcast it if it proves small."""
    table = materialize(table)
    return broadcast(table) if fits_broadcast(table) else table


def sized_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Measure ``lookup`` and broadcast it if it proves small; otherwise salt only the hot keys.

    Both sides should be materialised. ``how`` is "inner" or one of the left joins.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    # Salts only balance the tasks and every row is joined, so a share of the rows can size them.
    share = min(_HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS, 1)
    glimpsed = rows.where(lot("hot keys", 0, *key, spread) < share)
    sizes = glimpsed.groupBy(*key).agg(
        ceil(count("*") / share / HOT_KEY_ROWS).alias("salts")
    )
    hot = materialize(
        sizes.where("salts > 1").orderBy(desc("salts")).limit(MAX_HOT_KEYS)
    )
    most = _SALTS_PER_TASK * shuffle_partition_count(rows.sparkSession)
    salts = least(coalesce("salts", lit(1)), lit(most))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot), key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted = with_salt(rows, pmod(xxhash64(spread), salts))
    copies = with_salt(lookup, explode(sequence(lit(0), salts - 1)))
    return salted.join(copies, [*key, "salt"], how).drop("salt")


def join_logs(
    frames: DataFrame, logs: DataFrame, join: Join = salted_join
) -> DataFrame:
    """The frames of the given logs, each with its log's columns."""
    return join(frames, logs, ["log_id"], block_number())


def semi_join_frames(frames: DataFrame, chosen: DataFrame) -> DataFrame:
    """The frames whose key is among the ``chosen``.

    At a bit per frame, many millions of keys can be broadcast, and wide frames need no shuffle.
    """
    word = shiftright("frame_idx", 6).alias("word")
    bit = "shiftleft(1L, int(frame_idx & 63))"
    words = materialize(
        chosen.groupBy("log_id", word).agg(expr(f"bit_or({bit}) AS bits"))
    )
    marked = sized_join(
        frames.select("*", word), words, ["log_id", "word"], col("frame_idx")
    )
    return marked.where(f"(bits & {bit}) != 0").select(frames.columns)


def _estimate_field_size(field: StructField) -> Column:
    content = col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        content = to_json(content)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(1)
    return 1 + coalesce(ceil(octet_length(content) / 8), lit(0))
