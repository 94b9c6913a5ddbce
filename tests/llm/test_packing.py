"""Tests for best-fit packing into variable-length sequences."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from idlewatch.llm import jobs
from idlewatch.llm.packing import (
    best_fit,
    cheapest_length,
    pack_sequences,
    pack_tokens,
    training_costs,
)
from idlewatch.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm import corpus

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


def test_best_fit_matches_hand_computed_example():
    costs = {4: 5, 10: 10, 16: 20}
    bins, offsets, loads = best_fit([12, 7, 6, 4, 3, 3, 2], costs)
    assert bins == [0, 1, 2, 2, 1, 0, 3] and offsets == [0, 0, 0, 6, 7, 12, 0]
    assert [cheapest_length(load, costs) for load in loads] == [16, 10, 10, 4]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_selects_tightest_open_bin_or_cheapest_new_bin(sizes):
    costs = training_costs((8, 16, 32), overhead=2, attention_span=100)
    free_space = []
    for i, (size, bin_id) in enumerate(zip(sizes, best_fit(sizes, costs)[0])):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_id] == min(candidates)
        else:
            assert bin_id == len(free_space)
            lengths = [length for length in costs if length >= size]
            free_space.append(
                min(lengths, key=lambda n: costs[n] / min(n, sum(sizes[i:])))
            )
        free_space[bin_id] -= size


def test_packs_every_token_once_with_minimal_padding(spark):
    token_counts = np.random.default_rng(1).lognormal(5.6, 1.1, 6000).astype(int) + 1
    token_counts[:2] = 1_000_000, 8192
    lengths_df = spark.createDataFrame(
        pd.DataFrame({"doc_id": range(6000), "n_tokens": token_counts})
    )
    chunks = pack_sequences(lengths_df, group_pieces=1500).toPandas()

    for id_col, offset_col in (
        ("doc_id", "doc_offset"),
        ("sequence_id", "sequence_offset"),
    ):
        ordered = chunks.sort_values([id_col, offset_col])
        assert (ordered.groupby(id_col).n_tokens.cumsum() - ordered.n_tokens).equals(
            ordered[offset_col]
        )
    assert chunks.groupby("doc_id").n_tokens.sum().tolist() == token_counts.tolist()
    assert (
        chunks.groupby("doc_id").size().tolist()
        == np.ceil(token_counts / 8192).tolist()
    )
    sequences = chunks.groupby(
        ["sequence_id", "capacity", "sequence_tokens"]
    ).n_tokens.sum()
    for (_, capacity, reported_load), load in sequences.items():
        assert reported_load == load and capacity == min(
            n for n in training_costs() if n >= load
        )
    assert token_counts.sum() > 0.995 * sequences.reset_index().capacity.sum()
    assert chunks.capacity.nunique() >= 3
    assert_same_rows(
        pack_sequences(lengths_df.repartition(5), group_pieces=1500), chunks
    )


def test_assembles_sequences_from_tokens(spark):
    rows = [
        (1, [11, 12, 13, 14, 15, 16, 17]),
        (2, [21, 22, 23]),
        (3, []),
        (None, [41]),
        (5, None),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    tokens_df = corpus.add_conflicting_columns(
        tokens_df, ["ids", "group", "lot", "n_tokens"]
    )
    sequences = pack_tokens(tokens_df, 1, {2: 3, 5: 5}, padding=-1)
    assert [tuple(row[1:]) for row in sequences.sort("sequence_id").collect()] == [
        (5, 5, [11, 12, 13, 14, 15], [1], [0], [0]),
        (5, 5, [21, 22, 23, 16, 17], [2, 1], [0, 5], [0, 3]),
        (2, 1, [41, -1], [None], [0], [0]),
    ]
    assert (
        pack_tokens(tokens_df.union(tokens_df), 3).groupBy().sum("n_tokens").first()[0]
        == 22
    )
    assert not pack_tokens(tokens_df.limit(0), 2).collect()


def test_job_packs_all_documents_at_near_optimal_cost(
    spark, medium_tables, monkeypatch
):
    monkeypatch.setattr(jobs, "PACKING_GROUP_BYTES", 1 << 20)
    sequences = jobs.packed_sequences(spark, medium_tables).toArrow()
    docs = read_table(spark, medium_tables, "documents").select("doc_id", "text")
    assert corpus.unpacked(sequences) == dict(docs.collect())
    # Total tokens times the minimum cost per token is a lower bound for any packing.
    costs = training_costs()
    total_tokens = sum(sequences["n_tokens"].to_pylist())
    lower_bound = total_tokens * min(cost / length for length, cost in costs.items())
    assert (
        lower_bound
        < sum(map(costs.get, sequences["capacity"].to_pylist()))
        < 1.03 * lower_bound
    )


def test_handles_edge_case_rows_and_columns(spark):
    rows = [(1, 5), (1, 5), (2, 5), (2, 3), (3, None), (4, 0), (5, -2), (None, 9)]
    lengths_df = corpus.add_conflicting_columns(
        spark.createDataFrame(rows, LENGTHS_SCHEMA)
    )
    packed = pack_sequences(lengths_df).select(
        "doc_id", "n_tokens", "sequence_offset", "capacity"
    )
    assert sorted(map(tuple, packed.collect())) == [
        (1, 5, 0, 512),
        (2, 5, 5, 512),
        *((n, 0, None, None) for n in (3, 4, 5)),
    ]
    assert pack_sequences(lengths_df.limit(0)).count() == 0
