"""Tests for conversation repair. All chat turns defined here are synthetic."""

import itertools
import random

import numpy as np
import pytest

from idlewatch.llm import conversations, jobs, repair_tables
from idlewatch.llm.conversations import repair_conversations
from idlewatch.llm.kernels import RaggedArray
from idlewatch.llm.repair_tables import BlockTables, EditCosts
from idlewatch.llm.tables import SCHEMAS, read_table
from tests.compare import read_parquet_dataset
from tests.llm import brute_force, corpus

ROLES = ("system", "user", "assistant", "tool")


def make_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def assert_matches_brute_force(repairs, rows: list[tuple], **options) -> None:
    expected = brute_force.compute_conversation_repairs(rows, **options)
    assert corpus.collect_by_id(repairs.report(), "conv_id") == {
        c: e[0] for c, e in expected.items()
    }
    actual_turns = repairs.turns().select("conv_id", "turn", "role", "text").collect()
    expected_turns = [
        (c, n, *turn)
        for c, (_, turns) in expected.items()
        for n, turn in enumerate(turns)
    ]
    assert sorted(map(tuple, actual_turns), key=str) == sorted(expected_turns, key=str)


def make_malformed_turns(seed: int, turn_counts: dict) -> list[tuple]:
    rng = random.Random(seed)
    texts = [None, "", " \t", "Yes.", "Yes. \n", "no end", "Why?", "é😀!", "a\nb.\x85"]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn - 1, turn * 3, -turn, None]),
            rng.choice([ROLES[1 + turn % 2]] * 6 + [*ROLES, "", None, "User", "admin"]),
            rng.choice([f"Turn {turn}."] * 12 + [f"Turn {turn}", *texts]),
        )
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]


def test_repairs_match_hand_computed_edits(spark):
    dialogues = {
        1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [
            ("user", "Hi!"),
            ("user", "Hi!"),
            ("assistant", " "),
            ("assistant", "Hello and"),
        ],
        3: [("user", "One."), ("user", "Two.")],
        4: [("assistant", "Unasked.")],
        5: [("system", "Alone.")],
    }
    rows = [
        (c, 2 * n, *turn)
        for c, turns in dialogues.items()
        for n, turn in enumerate(turns)
    ]
    repairs = repair_conversations(make_turns_df(spark, rows))
    report_df = (
        repairs.report().orderBy("conv_id").select("audit", "cost", "gaps", "illegal")
    )
    assert report_df.collect() == [
        ("KKK", 0, 2, 0),
        ("KDDK", 7, 3, 2),
        ("KR", 2, 1, 1),
        ("IK", 2, 0, 0),
        ("D", 3, 0, 0),
    ]
    assert repairs.turns().where("conv_id IN (2, 4)").orderBy(
        "conv_id", "turn"
    ).collect() == [
        (2, 0, "user", "Hi!", "K", 0, None),
        (2, 1, "assistant", "Hello and", "K", 6, "truncated"),
        (4, 0, "user", "", "I", None, None),
        (4, 1, "assistant", "Unasked.", "K", 0, None),
    ]


def test_short_conversations_get_min_cost_repair_with_lexicographic_tiebreak(spark):
    turn_templates = [*itertools.product(ROLES, ["{}.", "{}"]), ("user", "")]
    cases = (
        case
        for size in (1, 2, 3, 4)
        for case in itertools.product(turn_templates, repeat=size)
    )
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, case in enumerate(cases)
        for turn, (role, text) in enumerate(case)
    ]
    assert_matches_brute_force(repair_conversations(make_turns_df(spark, rows)), rows)


@pytest.mark.parametrize("costs", [(2, 3, 2, 1), (1, 7, 1, 2)])
def test_handles_nulls_ties_duplicates_and_extra_columns(spark, costs):
    rows = make_malformed_turns(
        1, {None: 9, -1: 150} | {n: n % 23 + 1 for n in range(150)}
    )
    rows += rows[::7] + [(999, 0, "user", "long " * 150_000)]
    extra_cols = [
        *corpus.CONFLICTING_COLUMNS,
        "conversation",
        "segment",
        "rows",
        "size",
        "cost",
        "audit",
        "fault",
    ]
    turns_df = corpus.add_conflicting_columns(make_turns_df(spark, rows), extra_cols)
    assert_matches_brute_force(
        repair_conversations(turns_df, EditCosts(*costs)), rows, costs=costs
    )


def test_long_conversations_are_repaired_in_bounded_segments(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_FAN_BITS", 3)
    rows = (
        make_malformed_turns(2, {None: 40, 1: 500, 2: 3, 3: 31})
        + [(4, 7, "user", "Again.")] * 200
    )
    rows += [(3, 12, "assistant", "long " * 500_000), (5, 0, "tool", " " * 3000)]
    repairs = repair_conversations(make_turns_df(spark, rows), segment_bytes=1400)
    max_rows, num_segments = repairs.parts.selectExpr(
        "max(size(rows))", "count(*)"
    ).first()
    assert max_rows <= 6 and num_segments > 130
    assert_matches_brute_force(repairs, rows)


def test_trace_is_independent_of_block_length():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 40, 300)
    symbols = RaggedArray.of(rng.integers(0, repair_tables.END, sizes.sum()), sizes)
    symbols.values[symbols.offsets[1:] - 1] = repair_tables.END
    boundary_states = np.zeros(len(sizes), np.int64)
    traces = [
        BlockTables(EditCosts(), n).trace(symbols, boundary_states, boundary_states)
        for n in (1, 3, 4)
    ]
    assert traces[0] == traces[1] == traces[2]


def test_handles_extreme_turn_numbers_string_ids_and_empty_input(spark):
    rows = [("a", -(2**63), "user", "Hi."), ("a", 2**63 - 1, "assistant", "Hello.")]
    turns_df = spark.createDataFrame(
        rows, "conv_id string, turn bigint, role string, text string"
    )
    report_df = repair_conversations(turns_df).report()
    assert report_df.select("conv_id", "gaps", "audit").collect() == [("a", None, "KK")]
    empty_repairs = repair_conversations(turns_df.limit(0))
    assert empty_repairs.report().dtypes == report_df.dtypes
    assert empty_repairs.report().isEmpty() and empty_repairs.turns().isEmpty()
    with pytest.raises(ValueError, match="costs"):
        EditCosts(insert=0)


def test_job_writes_valid_conversations(spark, medium_tables, tmp_path):
    report_df = jobs.repaired_conversations(spark, medium_tables, str(tmp_path))
    rows = read_table(spark, medium_tables, "conversations").collect()
    expected = brute_force.compute_conversation_repairs(rows)
    assert corpus.collect_by_id(report_df, "conv_id") == {
        c: e[0] for c, e in expected.items()
    }
    turns_df = read_parquet_dataset(tmp_path / "turns").sort_values(["conv_id", "turn"])
    assert (
        turns_df.role.str[0]
        .groupby(turns_df.conv_id)
        .sum()
        .str.fullmatch("s?(ua)+")
        .all()
    )
