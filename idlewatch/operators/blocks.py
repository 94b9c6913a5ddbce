"""Ordered processing of arbitrarily long logs without putting a whole log in one partition.

A window partitioned by ``log_id`` is prone to skew: years of frames from a test bench end up in a
single task. Instead, each log is split into blocks of consecutive ``frame_idx`` values, and each
block is joined with the aggregated state of the preceding blocks, such as their frame count, last
readings or moving average. Windows are then partitioned by ``(log_id, block)``.

Frames are shuffled once, by ``pack_blocks``. Later shuffles move only one small state per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, shiftright

from idlewatch.functions.arrays import fold, last_items, running_folds
from idlewatch.sources.scratch import materialize_with_shuffle_cleanup

# A block spans 2**BLOCK_BITS values of frame_idx and so holds at most that many distinct frames.
BLOCK_BITS = 10
# At most 2**FAN_BITS block states are collected into one row; longer logs use tree aggregation.
FAN_BITS = 12

BLOCK_KEY = ["log_id", "block"]


@dataclass(frozen=True)
class BlockAggregator:
    """SQL expressions defining the state propagated from earlier blocks to later ones.

    ``of_block`` aggregates a block's ``rows``, and ``empty`` is the state for zero frames.
    ``combine`` merges the states of two adjacent frame ranges and must be associative.
    """

    of_block: str
    empty: str
    combine: Callable[[str, str], str]


def frame_count(condition: str = "true") -> BlockAggregator:
    """Return an aggregator counting frames that match ``condition``, a predicate on ``frame``."""
    return BlockAggregator(
        f"bigint(size(filter(rows, frame -> {condition})))", "0L", "({} + {})".format
    )


def last_rows(blocks_df: DataFrame, num_rows: int) -> BlockAggregator:
    """Return an aggregator that keeps the last ``num_rows`` frames."""
    return BlockAggregator(
        of_block=last_items("rows", num_rows),
        empty=f"cast(array() AS {blocks_df.schema['rows'].dataType.simpleString()})",
        combine=lambda earlier, later: last_items(
            f"concat({earlier}, {later})", num_rows
        ),
    )


def combine_aggregators(**parts: BlockAggregator) -> BlockAggregator:
    """Combine aggregators into one whose state is a struct with a field for each."""

    def build_struct(field_expr: Callable[[str, BlockAggregator], str]) -> str:
        return f"struct({', '.join(f'{field_expr(name, agg)} AS {name}' for name, agg in parts.items())})"

    return BlockAggregator(
        of_block=build_struct(lambda _, agg: agg.of_block),
        empty=build_struct(lambda _, agg: agg.empty),
        combine=lambda a, b: build_struct(
            lambda name, agg: agg.combine(f"{a}.{name}", f"{b}.{name}")
        ),
    )


def block_number(frame_idx: str = "frame_idx") -> Column:
    """Return the block number for a frame index column."""
    return shiftright(frame_idx, BLOCK_BITS)


def block_window() -> WindowSpec:
    """Return a window partitioned by log and block and ordered by ``frame_idx``."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("frame_idx")


def max_blocks_per_log(frames: DataFrame) -> int:
    """Return an upper bound on the number of blocks in any log. Triggers a single-column scan."""
    min_idx, max_idx = frames.selectExpr("min(frame_idx)", "max(frame_idx)").first()
    return (
        0 if min_idx is None else (max_idx >> BLOCK_BITS) - (min_idx >> BLOCK_BITS) + 1
    )


def pack_blocks(frames: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect each block's frames into a sorted ``rows`` array of ``frame_idx`` and ``columns``.

    Duplicate frames are removed, most of them map-side before the shuffle.
    """
    frame_struct = f"struct({', '.join(['frame_idx', *columns])})"
    return (
        frames.withColumn("block", block_number())
        # Filter nulls here so the null checks inferred from later joins don't cause a second scan.
        .where("log_id IS NOT NULL AND frame_idx IS NOT NULL AND block IS NOT NULL")
        # Build the struct outside the aggregate so it is one compact row instead of boxed values.
        .selectExpr(*BLOCK_KEY, f"explode(array({frame_struct})) AS frame")
        .groupBy(*BLOCK_KEY)
        .agg(expr("sort_array(collect_set(frame)) AS rows"))
    )


def with_prefix_state(
    blocks_df: DataFrame,
    aggregator: BlockAggregator,
    max_blocks: int,
    logs: DataFrame | None = None,
) -> DataFrame:
    """Add ``before`` and ``after``, the log's cumulative state at the start and end of each block.

    ``max_blocks`` comes from ``max_blocks_per_log``. If given, ``logs`` is inner-joined on
    ``log_id``; its optional ``before`` column holds the state of frames preceding ``blocks_df``.
    """
    prefixes = prefix_scan(blocks_df, aggregator, max_blocks, logs).hint("shuffle_hash")
    return blocks_df.withColumn("first_idx", expr("rows[0].frame_idx")).join(
        prefixes, BLOCK_KEY
    )


def prefix_scan(
    blocks_df: DataFrame,
    aggregator: BlockAggregator,
    max_blocks: int,
    logs: DataFrame | None = None,
) -> DataFrame:
    """Return ``before`` and ``after`` per block key, like ``with_prefix_state`` without frames."""
    totals = blocks_df.selectExpr(*BLOCK_KEY, f"{aggregator.of_block} AS total")
    return _prefixes(totals, aggregator, max_blocks, logs)


def with_position(
    frames: DataFrame, columns: Sequence[str], logs: DataFrame | None = None
) -> DataFrame:
    """Deduplicate frames and add ``frame_pos``, a zero-based row number within each log."""
    return (
        with_prefix_state(
            pack_blocks(frames, columns),
            frame_count(),
            max_blocks_per_log(frames),
            logs,
        )
        .selectExpr("*", "posexplode(rows) AS (offset, frame)")
        .selectExpr("*", "before + offset AS frame_pos", "frame.*")
        .drop("block", "rows", "first_idx", "before", "after", "offset", "frame")
    )


def with_lookback_columns(
    frames: DataFrame,
    columns: Sequence[str],
    lookback: int,
    window_exprs: dict[str, Column],
    logs: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate frames and add the ``window_exprs`` columns.

    These must be window functions over ``block_window`` that look back at most ``lookback`` frames.
    """
    blocks_df = pack_blocks(frames, columns)
    blocks_with_state = with_prefix_state(
        blocks_df, last_rows(blocks_df, lookback), max_blocks_per_log(frames), logs
    )
    return derive_and_drop_overlap(
        blocks_with_state.selectExpr("*", "inline(concat(before, rows))"), window_exprs
    )


def derive_and_drop_overlap(
    exploded: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Add window columns to exploded frames, then drop the lookback rows from earlier blocks."""
    return (
        exploded.drop("rows", "before", "after")
        .withColumns(window_exprs)
        .where("frame_idx >= first_idx")
        .drop("block", "first_idx")
    )


def _prefixes(
    totals: DataFrame,
    aggregator: BlockAggregator,
    max_blocks: int,
    logs: DataFrame | None,
) -> DataFrame:
    """Prefix-scan each ``total`` into ``before`` and ``after`` using a tree with bounded fan-in."""
    is_root = max_blocks <= 2**FAN_BITS
    parent_key = [] if is_root else [shiftright("block", FAN_BITS).alias("block")]
    groups = totals.groupBy("log_id", *parent_key).agg(
        expr("sort_array(collect_list(struct(block, total))) AS members")
    )

    def merge_member(acc: str, member: str) -> str:
        return aggregator.combine(acc, f"{member}.total")

    if not is_root:
        groups = materialize_with_shuffle_cleanup(groups)
        total_expr = f"{fold('members', aggregator.empty, merge_member)} AS total"
        max_parent_blocks = (max_blocks >> FAN_BITS) + 2
        parent_prefixes = _prefixes(
            groups.selectExpr(*BLOCK_KEY, total_expr),
            aggregator,
            max_parent_blocks,
            logs,
        )
        groups = groups.join(parent_prefixes.hint("shuffle_hash"), BLOCK_KEY)
    elif logs is not None:
        groups = groups.join(logs.hint("shuffle_hash"), "log_id")

    initial = (
        f"coalesce(before, {aggregator.empty})"
        if "before" in groups.columns
        else aggregator.empty
    )
    folds_expr = (
        f"concat(array({initial}), {running_folds('members', initial, merge_member)})"
    )
    return groups.withColumn("folds", expr(folds_expr)).selectExpr(
        *groups.drop("block", "members", "before", "after").columns,
        "inline(transform(members, (member, i) ->"
        " struct(member.block AS block, folds[i] AS before, folds[i + 1] AS after)))",
    )
