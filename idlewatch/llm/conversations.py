"""Repair conversations into a valid chat training format using minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Roles are identified by their first letter. Each row is kept (K), relabelled with the expected role
(R) or deleted (D), and empty turns may be inserted (I). ``repair_tables`` computes the edits.

A typical conversation is aggregated into one row with a single shuffle. Long ones are split into
bounded segments, each summarised by its effect on the cost vectors. A tree aggregation of these
summaries gives each segment its surrounding context, so segments can be repaired independently
with the same result as repairing the whole conversation.
"""

import hashlib
import io
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from idlewatch.llm import repair_tables
from idlewatch.llm.kernels import RaggedArray
from idlewatch.llm.repair_tables import BlockTables, EditCosts, Transitions
from idlewatch.llm.shipping import broadcast_object
from idlewatch.llm.text import WHITESPACE, has_word, or_empty
from idlewatch.operators.joins import sized_join
from idlewatch.operators.ranking import running_totals
from idlewatch.session import materialize

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_PAIRS = ("su", "ua", "au")

_SEGMENT_KEYS = ["conversation", "segment"]
_GROUP_KEYS = ["conversation", "group"]
_CONTEXT_SCHEMA = "after bigint, entered bigint, first_turn bigint"
# Per-row overhead added to the text size when sizing segments.
_ROW_OVERHEAD_BYTES = 256
# A task merges at most 2**_FAN_BITS summaries; larger inputs use multi-level aggregation.
_FAN_BITS = 10


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments: unsplit conversations in ``whole``, and any split ones in ``parts``."""

    whole: DataFrame
    parts: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

        ``edit`` is the operation applied; ``source_turn`` and ``fault`` describe the source row.
        """
        segments = (
            self.whole if self.parts is None else self.whole.unionByName(self.parts)
        )
        return segments.selectExpr("*", "posexplode(turns) AS (place, row)").selectExpr(
            "conversation.conv_id", "first_turn + place AS turn", "row.*"
        )

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with the faults found and the edits applied.

        ``gaps`` counts missing turn numbers (null on long overflow). ``blank``, ``duplicate`` and
        ``truncated`` count rows by their first fault, and ``illegal`` counts invalid role
        transitions. ``audit`` lists the edit codes in order and ``cost`` is their total cost.
        ``repaired_sha256`` is the digest of the ``role:text`` lines. It is the only field that
        cannot be partially aggregated, so a long conversation's segments stream through one task.
        """
        whole = _summarize_segments(self.whole).withColumn(
            "repaired_sha256", sha2(or_empty("lines"), 256)
        )
        report = whole.drop("segment", "lines")
        if self.parts is not None:
            report = report.unionByName(
                _merge_segment_summaries(materialize(_summarize_segments(self.parts)))
            )
        counts = (col(name).try_cast("long").alias(name) for name in COUNTS)
        return report.select(
            "conversation.conv_id", *counts, "audit", "repaired_sha256"
        )


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = 1 << 20
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Faults are checked in order: ``blank`` if a row has no words, ``duplicate`` if an earlier row
    has the same role and text, and ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank
    and duplicate rows are always deleted. Cost ties are broken lexicographically by edit codes.

    Rows are ordered by turn (nulls first), role and text. Null roles and texts are treated as
    empty, repeated rows count as duplicates, and rows with a null id form one conversation.
    ``segment_bytes`` limits how much of a conversation a task holds and does not affect the result.
    """
    get_tables = broadcast_object(df.sparkSession, BlockTables(costs))

    @arrow_udf("binary")
    def summarise(symbols: pa.Array) -> pa.Array:
        return pa.array(get_tables().summarise(_to_ragged(symbols)), pa.binary())

    @arrow_udf("cost bigint, moves array<array<struct<edit: string, role: string>>>")
    def trace(symbols: pa.Array, after: pa.Array, entered: pa.Array) -> pa.Array:
        return get_tables().trace(
            _to_ragged(symbols), after.to_numpy(), entered.to_numpy()
        )

    def repair_segments(segments: DataFrame) -> DataFrame:
        return _apply_moves(
            segments.withColumn("plan", trace(_symbols(), "after", "entered"))
        )

    # Wrap the id in a struct to make it a null-safe join key.
    normalized = df.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    sizes = normalized.groupBy("conversation").agg(
        F.sum(_estimate_row_bytes()).alias("size")
    )
    oversized = materialize(sizes.where(col("size") > segment_bytes))
    max_bytes = oversized.agg(F.max("size")).first()[0]
    if max_bytes is None:
        return RepairResult(repair_segments(_as_whole_segments(normalized)), None)

    with_size = sized_join(
        normalized, oversized, ["conversation"], xxhash64("turn", "text"), "left"
    )
    parts = materialize(
        _as_bounded_segments(with_size.where("size IS NOT NULL"), segment_bytes)
    )
    summaries = parts.select(*_SEGMENT_KEYS, summarise(_symbols()).alias("summary"))
    contexts = _compute_segment_contexts(summaries, max_bytes // segment_bytes).hint(
        "shuffle_hash"
    )
    whole = _as_whole_segments(with_size.where("size IS NULL"))
    return RepairResult(
        repair_segments(whole), repair_segments(parts.join(contexts, _SEGMENT_KEYS))
    )


def _as_whole_segments(df: DataFrame) -> DataFrame:
    """Flag duplicates and collect each conversation's sorted ``rows`` in a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    row = struct(
        "turn",
        "role",
        "text",
        (row_number().over(duplicate_window) > 1).alias("is_repeat"),
    )
    return (
        df.repartition("conversation")
        .withColumn("row", row)
        .groupBy("conversation")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .select(
            "conversation",
            lit(0).cast("long").alias("segment"),
            transform("rows", lambda row: _tag_fault(row, row["is_repeat"])).alias(
                "rows"
            ),
            lit(None).cast("struct<turn: bigint, role: string>").alias("previous"),
            lit(True).alias("is_last"),
            *_outermost_context(),
        )
    )


def _as_bounded_segments(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Return each segment with its sorted ``rows`` and the ``previous`` row's turn and role."""
    # The tag breaks ties between identical rows. Materialize it so task retries cannot change it.
    tagged = materialize(df.withColumn("tag", monotonically_increasing_id()))
    sort_cols = ["turn", "role", "text", "tag"]
    segmented = materialize(
        running_totals(
            tagged, ["conversation"], sort_cols, reached=_estimate_row_bytes()
        )
        .withColumn("start", col("reached") - _estimate_row_bytes())
        .withColumn("segment", expr(f"start DIV {segment_bytes}"))
        .withColumn("following", expr(f"reached DIV {segment_bytes}"))
    )
    first_occurrences = (
        segmented.groupBy("conversation", "role", sha2("text", 256))
        .agg(F.min("start").alias("first"), F.min("segment").alias("segment"))
        .select(*_SEGMENT_KEYS, "first")
    )
    boundaries = segmented.where("following > segment").selectExpr(
        "conversation", "following AS segment", "struct(turn, role) AS previous"
    )
    segment_metadata = (
        first_occurrences.unionByName(boundaries, allowMissingColumns=True)
        .groupBy(*_SEGMENT_KEYS)
        .agg(collect_list("first").alias("firsts"), F.max("previous").alias("previous"))
    )
    rows_with_faults = transform(
        "rows", lambda row: _tag_fault(row, ~array_contains("firsts", row["start"]))
    )
    return (
        segmented.groupBy(*_SEGMENT_KEYS)
        .agg(
            expr("sort_array(collect_list(struct(start, turn, role, text))) AS rows"),
            expr("any(reached = reached_total) AS is_last"),
        )
        .join(segment_metadata.hint("shuffle_hash"), _SEGMENT_KEYS)
        .select(*_SEGMENT_KEYS, rows_with_faults.alias("rows"), "previous", "is_last")
    )


def _compute_segment_contexts(summaries: DataFrame, last_segment: int) -> DataFrame:
    """Compute each segment's ``after`` cost vector, ``entered`` state and ``first_turn``."""
    key_schema = f"conversation {summaries.schema['conversation'].dataType.simpleString()}, segment bigint"

    def merge_summaries(members: pa.Table) -> pa.Table:
        transitions = Transitions.from_bytes(
            members.sort_by("segment")["summary"].to_pylist()
        )
        group = members.select(_GROUP_KEYS).slice(0, 1).rename_columns(_SEGMENT_KEYS)
        return group.append_column("summary", [[transitions.joined().to_bytes()]])

    def propagate_context(members: pa.Table) -> pa.Table:
        members = members.sort_by("segment")
        transitions = Transitions.from_bytes(members["summary"].to_pylist())
        indices = RaggedArray.of(np.arange(len(members)), [len(members)])
        group_context = (members[name].to_numpy()[:1] for name in ("after", "entered"))
        after, entered = transitions.walk(indices, *group_context)
        turn_counts = transitions.totals[indices.values, after, entered, 1]
        first_turn = (
            members["first_turn"].to_numpy() + np.cumsum(turn_counts) - turn_counts
        )
        key_cols = {name: members[name] for name in _SEGMENT_KEYS}
        return pa.table(
            key_cols | {"after": after, "entered": entered, "first_turn": first_turn}
        )

    members = summaries.withColumn("group", shiftright("segment", _FAN_BITS))
    if last_group := last_segment >> _FAN_BITS:
        members = materialize(members)
        groups = members.groupBy(*_GROUP_KEYS).applyInArrow(
            merge_summaries, f"{key_schema}, summary binary"
        )
        parent_contexts = materialize(
            _compute_segment_contexts(groups, last_group)
        ).withColumnRenamed("segment", "group")
        members = members.join(parent_contexts, _GROUP_KEYS)
    else:
        members = members.select("*", *_outermost_context())
    return members.groupBy(*_GROUP_KEYS).applyInArrow(
        propagate_context, f"{key_schema}, {_CONTEXT_SCHEMA}"
    )


def _outermost_context() -> list[Column]:
    """Return a conversation's initial context. The END symbol ignores the ``after`` vector."""
    values = {"after": 0, "entered": repair_tables.START, "first_turn": 0}
    return [lit(value).cast("long").alias(name) for name, value in values.items()]


def _estimate_row_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _ROW_OVERHEAD_BYTES
    )


def _tag_fault(row: Column, is_duplicate: Column) -> Column:
    fault = (
        when(~has_word(row["text"]), "blank")
        .when(is_duplicate, "duplicate")
        .when(~row["text"].rlike(rf"[.!?][{WHITESPACE}]*+\z"), "truncated")
    )
    fields = (row[name].alias(name) for name in ("turn", "role", "text"))
    return struct(*fields, fault.alias("fault"))


def _symbols() -> Column:
    def to_symbol(row: Column) -> Column:
        role = array_position(
            lit(list(repair_tables.ROLE_INITIALS)), row["role"].substr(1, 1)
        )
        return (
            when(row["fault"].isNull(), role)
            .when(row["fault"] == "truncated", role + repair_tables.TRUNCATED)
            .otherwise(repair_tables.DISCARD)
        )

    end_marker = array_repeat(lit(repair_tables.END), col("is_last").cast("int"))
    return concat(transform("rows", to_symbol), end_marker)


def _to_ragged(lists: pa.Array) -> RaggedArray:
    return RaggedArray.of(
        pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
    )


def _apply_moves(segments: DataFrame) -> DataFrame:
    turn_expr = """
        if(
            move.edit = 'I',
            struct(move.role, '' AS text, move.edit, null AS source_turn, null AS fault),
            struct(nvl(move.role, row.role) AS role, row.text, move.edit,
                   row.turn AS source_turn, row.fault)
        )"""
    turns = f"transform(filter(moves, move -> move.edit != 'D'), move -> {turn_expr})"
    return segments.selectExpr(
        *_SEGMENT_KEYS,
        "previous",
        "rows",
        "first_turn",
        "plan.cost",
        "array_join(flatten(plan.moves).edit, '') AS audit",
        f"flatten(zip_with(rows, plan.moves, (row, moves) -> {turns})) AS turns",
    )


def _summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's counts, audit string and repaired ``lines`` (null if none remain)."""
    prev_rows = (
        "array_prepend(transform(rows, row -> struct(row.turn, row.role)), previous)"
    )
    gaps = f"zip_with({prev_rows}, rows, (a, b) -> greatest(b.turn::decimal(20) - a.turn - 1, 0))"
    role_pairs = (
        f"zip_with({prev_rows}, rows, (a, b) -> left(a.role, 1) || left(b.role, 1))"
    )
    lines = r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n')"
    return segments.selectExpr(
        *_SEGMENT_KEYS,
        f"aggregate({gaps}, 0::decimal(38), (total, gap) -> total + gap) AS gaps",
        *(
            f"size(filter(rows.fault, fault -> fault = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
        f"size(filter({role_pairs}, pair -> pair NOT IN {VALID_ROLE_PAIRS})) AS illegal",
        "cost",
        "audit",
        f"if(size(turns) > 0, {lines}, null) AS lines",
    )


def _merge_segment_summaries(summaries: DataFrame) -> DataFrame:
    def build_audit_and_digest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        for _, segments in itertools.groupby(
            rows, key=lambda row: row["conversation"][0]
        ):
            audit = io.StringIO()
            digest = hashlib.sha256()
            separator = b""
            for segment in segments:
                audit.write(segment["audit"][0].as_py())
                if lines := segment["lines"][0].as_py():
                    digest.update(separator + lines)
                    separator = b"\n"
            results = {
                "audit": [audit.getvalue()],
                "repaired_sha256": [digest.hexdigest()],
            }
            yield pa.record_batch({"conversation": segment["conversation"]} | results)

    ordered = summaries.repartition("conversation").sortWithinPartitions(*_SEGMENT_KEYS)
    texts = ordered.select("conversation", "audit", col("lines").cast("binary"))
    schema = texts.selectExpr(
        "conversation", "audit", "string(null) AS repaired_sha256"
    ).schema
    totals = summaries.groupBy("conversation").agg(
        *(F.sum(name).alias(name) for name in COUNTS)
    )
    return totals.join(
        texts.mapInArrow(build_audit_and_digest, schema).hint("merge"), "conversation"
    )
