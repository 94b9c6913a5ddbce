"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from idlewatch.llm import near_duplicates
from idlewatch.llm.components import EDGE_SCHEMA, connected_components
from idlewatch.llm.crowds import prune_bucket_members
from idlewatch.llm.kernels import RaggedArray, WordSpans
from idlewatch.llm.minhash import MinHash
from idlewatch.llm.near_duplicates import BlockSize, group_near_duplicates
from tests.llm import corpus


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if root == high else root for root in labels]
    return labels


def brute_force_components(texts: list[str]) -> list[int]:
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return label_connected_components(len(texts), edges)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\x00 \n\x1c", max_size=60), min_size=1, max_size=6
    )
)
def test_hashing_preserves_shingle_overlap(texts):
    hashed = WordSpans.between_spaces(pa.array(texts, pa.string())).hashes().shingles(5)
    for i, j in itertools.product(range(len(texts)), repeat=2):
        overlap = np.isin(hashed[i], hashed[j]).sum()
        assert overlap == len(shingles(texts[i]) & shingles(texts[j]))


def test_match_thresholds_bound_miss_probability_and_prune_early():
    minhash = MinHash()

    def iter_pass_probabilities(similarity: float):
        p = similarity + (1 - similarity) / 256
        n = minhash.batch_hashes
        batch_pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        unpruned_mass = np.ones(1)
        for threshold in minhash.min_matches:
            unpruned_mass = np.convolve(unpruned_mass, batch_pmf)
            unpruned_mass[:threshold] = 0
            yield unpruned_mass.sum()

    lsh_miss_probability = (1 - 0.75**minhash.band_rows) ** minhash.bands
    assert (
        lsh_miss_probability + 1 - min(iter_pass_probabilities(0.75))
        <= minhash.miss_probability
    )
    assert (
        next(iter_pass_probabilities(0.2)) < 0.02
        and min(iter_pass_probabilities(0.5)) < 0.001
    )


def test_sketch_agreement_estimates_jaccard_similarity():
    elements = np.random.default_rng(3).integers(0, 2**64, (2000, 40), np.uint64)
    (buckets, signatures), (other_buckets, other_signatures) = (
        MinHash().sketch(RaggedArray.of(part.ravel(), [35] * len(part)))
        for part in (elements[:, :35], elements[:, 5:])
    )
    agreement = (signatures == other_signatures).mean(axis=1)
    assert abs(agreement.mean() - 0.751) < 0.003
    assert abs(agreement.std() - math.sqrt(0.75 * 0.25 / 256)) < 0.002
    assert abs((buckets == other_buckets).mean() - 0.75**5) < 0.006


def test_components_converge_across_many_tasks(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [*itertools.pairwise(path), *((599, n) for n in range(200, 300)), (7, 7)]
    edges += [(rng.randrange(300, 599), rng.randrange(300, 599)) for _ in range(160)]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    actual = dict(
        map(tuple, connected_components(edges_df, links_per_task=120).collect())
    )
    assert actual == {
        n: root
        for n, root in enumerate(label_connected_components(600, edges))
        if root != n
    }


@pytest.mark.parametrize("crowd", [1, 1000])
def test_matches_brute_force_when_buckets_span_many_tiles(spark, crowd):
    base = corpus.make_random_text("base", 200)
    passage = corpus.make_random_text("passage", 100)
    chain = [corpus.make_random_text("chain", 150)]
    for step in range(25):
        chain.append(corpus.edited(chain[-1], 3, step))
    threshold_words = corpus.make_random_text("threshold", 44).split()
    texts = [
        *(corpus.edited(base, 2 + n % 4, n) for n in range(120)),
        *(f"{passage} {corpus.make_random_text(n, 12 + n)}" for n in range(60)),
        *chain,
        *(
            " ".join(words)
            for words in (threshold_words, threshold_words[:34], threshold_words[11:])
        ),
        *[base.upper()] * 5,
    ]
    random.Random(1).shuffle(texts)
    docs = corpus.documents(spark, texts)
    rows = corpus.collect_by_id(
        group_near_duplicates(docs, block=BlockSize(8, 2000, crowd))
    )
    assert [
        rows[n]["component_id"] for n in range(len(texts))
    ] == brute_force_components(texts)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Return a list that records the number of tile rows passed to each `_screen` call."""
    counts = []
    original_screen = near_duplicates._screen

    def screen_spy(tiles, *args):
        counts.append(tiles.count())
        return original_screen(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_screen", screen_spy)
    return counts


def test_large_near_duplicate_group_scales_linearly(spark, tile_rows):
    texts = [
        corpus.edited(corpus.make_random_text("base", 150), 1, n) for n in range(1500)
    ]
    groups = group_near_duplicates(
        corpus.documents(spark, texts), block=BlockSize(20, 4000)
    )
    assert groups.where("component_id = 0").count() == len(texts)
    assert sum(tile_rows) < 3 * len(texts)


def test_hot_buckets_from_shared_passage_scale_linearly(spark, tile_rows):
    passage = corpus.make_random_text("passage", 100)
    texts = [
        f"{passage} {corpus.make_random_text(n, 20 + n % 40)}" for n in range(1200)
    ]
    # The passage alone is a near-duplicate of a third of these texts, no two of which match.
    texts += [passage, *(f"{text} more" for text in texts[:100])]
    docs = corpus.documents(spark, texts)
    rows = corpus.collect_by_id(group_near_duplicates(docs, block=BlockSize(10, 2000)))
    assert [
        rows[n]["component_id"] for n in range(len(texts))
    ] == brute_force_components(texts)
    assert sum(tile_rows) < 5 * len(texts)


def test_pruning_keeps_pair_at_exact_threshold(spark):
    passage = corpus.make_random_text("passage", 34)
    suffix_specs = [(0, 3), (1, 7), (2, 8), (3, 50), (3, 6)]
    texts = [
        f"{passage} {corpus.make_random_text(spec, spec[1])}" for spec in suffix_specs
    ]
    docs = corpus.documents(spark, [*texts, None], [0, 1, 2, 3, 3, 3]).select(
        "doc_id", "text"
    )
    members = spark.range(4).selectExpr(
        "7L AS bucket", "id AS doc_id", "id AS component_id"
    )
    retained = prune_bucket_members(members, docs, MinHash()).select(
        "doc_id", "unshared"
    )
    assert sorted(map(tuple, retained.collect())) == [(0, 3), (1, 7), (3, 6)]


def test_handles_edge_case_rows_and_columns(spark):
    docs = corpus.make_edge_case_documents(spark)
    assert sorted(map(tuple, group_near_duplicates(docs).collect())) == [
        (1, 56, 1, True, 2),
        (2, 56, 2, True, 2),
        (3, 0, 3, True, 1),
    ]
    assert group_near_duplicates(docs.limit(0)).count() == 0
