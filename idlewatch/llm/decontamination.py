"""Detect verbatim or lightly edited benchmark items in documents.

Item-sized windows slide over each text one word at a time. A window whose SimHash is within a
Hamming radius of an item's becomes a candidate and is verified by exact similarity.

Item lengths are rounded down by at most a fifth so the number of window sizes stays logarithmic.
The start, middle and end of each item are fingerprinted at that size, so a verbatim copy is always
found and an edited one has three chances to match. Each text is fingerprinted map-side, once per
window size, and each worker builds the benchmark indexes once. The corpus is therefore not
shuffled, regardless of how much of it is contaminated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from idlewatch.llm.documents import document_key, with_findings
from idlewatch.llm.kernels import (
    RaggedArray,
    WordSpans,
    changes,
    expand_ranges,
    find_in_sorted,
    slice_by_text_size,
    window_hashes,
)
from idlewatch.llm.shipping import broadcast_object
from idlewatch.llm.simhash import HammingIndex, SlidingSimHash
from idlewatch.llm.text import lines
from idlewatch.operators.joins import sized_join
from idlewatch.session import materialize

_MATCHES_TYPE = (
    "array<struct<item_id: bigint, whole: boolean, similarity: double,"
    " first_word: bigint, n_words: bigint>>"
)
# Approximate memory per item word in a block, and per item for its fingerprints in an index.
_WORD_BYTES, _INDEX_BYTES = 24, 6600
_WINDOWS_PER_BATCH = 8192
_SHINGLES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a text window to a benchmark item, ignoring case and punctuation.

    Similarity is the weighted fraction of the item's distinct shingles in an equal-length window.
    The IDF weight log(1 + items / items containing the shingle) downweights shared templates.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    # Hamming radius out of 64 bits. Changing one word in 30 flips about 7; unrelated text, 32.
    radius: int = 11
    # Lines at least this long and unique to one item are also matched separately, since a question
    # may leak without its answer, and line deduplication may have split up a copy.
    min_line_words: int = 8


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 1 << 27,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark of ``item_id`` and ``text``.

    ``matches`` holds the best window per item (the earliest on ties), with ``item_id``, ``whole``
    (true for the full item, false for its longest matching line), ``similarity``, zero-based
    ``first_word`` and ``n_words``.

    Each worker holds about ``block_bytes`` of benchmark data and indexes, roughly 15,000 items by
    default. Larger benchmarks need one scan per block, with the matches joined back to the corpus.

    An item shorter than a shingle is treated as one shingle and matches wherever its words appear
    consecutively, even if it has only one. Only items with no words never match. Null and empty
    texts are never flagged. Duplicate items count once, and items with a null id still match.
    Duplicate documents and documents with a null id are processed like any other.
    """
    n_blocks, blocks = _build_item_blocks(benchmark, rule, block_bytes)
    docs, match_cols = docs.drop("matches"), (
        _find_matches(docs.sparkSession, block) for block in blocks
    )
    if n_blocks > 1:
        scans = (
            docs.select(document_key(), match_col.alias("found"))
            for match_col in match_cols
        )
        block_matches = [
            materialize(scan.select("document", inline("found"))) for scan in scans
        ]
        flagged = with_findings(docs, "matches", reduce(DataFrame.union, block_matches))
    else:
        matches = next(match_cols) if n_blocks else array().cast(_MATCHES_TYPE)
        flagged = docs.withColumn("matches", sort_array(matches))
    return flagged.withColumn("contaminated", F.size("matches") > 0)


def window_size(item_words: int) -> int:
    """Return the largest supported window size that does not exceed ``item_words``.

    Sizes are even, so a window has an odd number of bigrams and the SimHash vote cannot tie.
    A single-word window has no bigrams and uses the word's hash as its fingerprint.
    """
    size = min(item_words, 2)
    while (next_size := max(size + 2, size * 5 // 8 * 2)) <= item_words:
        size = next_size
    return size


class ItemBlock:
    """A block of benchmark items, with words for search and weighted shingles for verification."""

    def __init__(self, items: pa.Table, weights: pa.Table, rule: MatchRule):
        self._rule = rule
        self._ids, self._whole = (
            items[name].combine_chunks() for name in ("item_id", "whole")
        )
        self._owners = self._ids.dictionary_encode("encode").indices.to_numpy()
        words = RaggedArray.from_arrow(items["words"])
        shingles = RaggedArray.from_arrow(items["shingles"])
        self._words, self._lengths = words, words.sizes

        weight_idx = pc.index_in(pc.list_flatten(items["shingles"]), weights["shingle"])
        weight = weights["weight"].take(weight_idx).to_numpy()
        keys = shingles.values + shingles.rows.astype(np.uint64)
        key_order = np.argsort(keys)
        self._keys = keys[key_order]
        self._shares = (weight / np.bincount(shingles.rows, weight)[shingles.rows])[
            key_order
        ]

    def matches(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield the best window per matching text and item; ``row`` is the index into ``texts``."""
        for batch in slice_by_text_size(
            [pa.record_batch({"row": np.arange(len(texts)), "text": texts})]
        ):
            yield self._best_windows(batch)

    @cached_property
    def _rungs(self) -> list[tuple]:
        """Indexes per window size, built on each worker as they are much larger than the block."""
        sizes = np.array([window_size(length) for length in self._lengths.tolist()])
        return [
            self._rung(np.flatnonzero(sizes == size), size)
            for size in set(sizes.tolist())
        ]

    def _best_windows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans.without_punctuation(batch["text"]).hashes()
        shingles = window_hashes(words.values, self._rule.shingle_words)
        matches = [np.empty((4, 0), np.int64)]
        scores = [np.empty(0)]
        for candidates in self._candidates(words):
            similarity = self._similarity(words.values, shingles, candidates[1:]).round(
                9
            )
            is_match = similarity >= self._rule.min_similarity
            matches.append(candidates[:, is_match])
            scores.append(similarity[is_match])
        (text_idx, item_idx, start, stop), similarity = np.hstack(
            matches
        ), np.concatenate(scores)
        id_codes = self._owners[item_idx]
        order = np.lexsort(
            (-stop, start, -similarity, -self._lengths[item_idx], id_codes, text_idx)
        )
        best = order[changes(text_idx[order]) | changes(id_codes[order])]
        return pa.record_batch(
            {
                "row": batch["row"].take(text_idx[best]),
                "item_id": self._ids.take(item_idx[best]),
                "whole": self._whole.take(item_idx[best]),
                "similarity": similarity[best],
                "first_word": (start - words.offsets[text_idx])[best],
                "n_words": (stop - start)[best],
            }
        )

    def _rung(self, item_indices: np.ndarray, size: int) -> tuple:
        """Return the window size, its Hamming index, and each fingerprint's item and offset."""
        fingerprints, locations = [], []
        for item_idx in item_indices:
            bigrams = window_hashes(self._words[item_idx], 2)[:-1]
            simhash = SlidingSimHash(bigrams, size)
            windows = simhash.windows(size - 1) if size > 1 else self._words[item_idx]
            for offset in {0, len(windows) // 2, len(windows) - 1}:
                fingerprints.append(windows[offset])
                locations.append((item_idx, offset))
        return (
            size,
            HammingIndex.of(np.array(fingerprints), self._rule.radius),
            np.array(locations).T,
        )

    def _candidates(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield arrays with one column per candidate: text index, item index, start and stop."""
        bigrams = window_hashes(words.values, 2)
        max_size = max((size for size, _, _ in self._rungs), default=0)
        step = max(_WINDOWS_PER_BATCH, max_size)
        for base in range(0, len(bigrams), step):
            simhash = SlidingSimHash(bigrams[base : base + step + max_size], max_size)
            for size, index, locations in self._rungs:
                windows = simhash.windows(size - 1) if size > 1 else words.values[base:]
                window_idx, entry_idx = index.search(windows[:step])
                if not len(window_idx):
                    continue
                (item_idx, offset), position = (
                    locations[:, entry_idx],
                    base + window_idx,
                )
                text_idx = np.searchsorted(words.offsets, position, "right") - 1
                text_start = words.offsets[text_idx]
                text_end = words.offsets[text_idx + 1]
                start = np.maximum(position - offset, text_start)
                stop = np.minimum(position - offset + self._lengths[item_idx], text_end)
                within_text = np.stack([text_idx, item_idx, start, stop])[
                    :, position + size <= text_end
                ]
                n_batches = math.ceil(len(window_idx) * size / _SHINGLES_PER_BATCH)
                yield from np.array_split(within_text, n_batches, axis=1)

    def _similarity(
        self, words: np.ndarray, shingles: np.ndarray, spans: np.ndarray
    ) -> np.ndarray:
        item_idx, start, stop = spans
        counts = np.maximum(stop - start - self._rule.shingle_words + 1, 0)
        candidate, position = expand_ranges(start, counts)
        hit, key_idx = find_in_sorted(
            self._keys, shingles[position] + item_idx[candidate].astype(np.uint64)
        )
        distinct_hits = np.unique(candidate[hit] * len(self._keys) + key_idx)
        candidate, key_idx = np.divmod(distinct_hits, len(self._keys))
        similarity = np.bincount(
            candidate, self._shares[key_idx], len(item_idx)
        ).astype(float)

        sizes = self._lengths[item_idx]
        short_idx = np.flatnonzero(
            (sizes < self._rule.shingle_words) & (stop - start == sizes)
        )
        candidate, position = expand_ranges(start[short_idx], sizes[short_idx])
        _, item_position = expand_ranges(
            self._words.offsets[item_idx[short_idx]], sizes[short_idx]
        )
        mismatches = np.bincount(
            candidate,
            words[position] != self._words.values[item_position],
            len(short_idx),
        )
        similarity[short_idx] = mismatches == 0
        return similarity


def _build_item_blocks(
    benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> tuple[int, Iterator[ItemBlock]]:
    """Return the number of benchmark blocks and an iterator that collects them lazily."""
    items = materialize(_hash_benchmark_items(benchmark, rule))
    size = F.sum(F.size("words").cast("long") * _WORD_BYTES + _INDEX_BYTES)
    n_items, total_bytes = items.agg(count_if("whole"), size).first()
    n_blocks = math.ceil((total_bytes or 0) / block_bytes)
    bucketed = items.withColumn("block", pmod(xxhash64("item_id"), max(n_blocks, 1)))
    item_shingles = bucketed.select(
        "block", "whole", explode("shingles").alias("shingle")
    )
    weight = log1p(n_items / greatest(count_if("whole"), lit(1))).alias("weight")
    weights = materialize(item_shingles.groupBy("shingle").agg(weight))
    weighted = sized_join(
        item_shingles.drop("whole").distinct(), weights, ["shingle"], col("block")
    )
    block_ids = [
        block_id for (block_id,) in bucketed.select("block").distinct().collect()
    ]

    def collect_block(block_id: int) -> ItemBlock:
        in_block = col("block") == block_id
        return ItemBlock(
            bucketed.where(in_block).toArrow(), weighted.where(in_block).toArrow(), rule
        )

    return len(block_ids), map(collect_block, block_ids)


def _find_matches(spark: SparkSession, block: ItemBlock) -> Column:
    """Return a column of matches between ``text`` and the items in ``block``."""
    get_block = broadcast_object(spark, block)

    def search(texts: pa.Array) -> pa.Array:
        results = pa.concat_batches(list(get_block().matches(texts))).sort_by("row")
        offsets = np.searchsorted(results["row"].to_numpy(), np.arange(len(texts) + 1))
        matches = results.drop_columns("row").to_struct_array()
        return pa.ListArray.from_arrays(offsets.astype(np.int32), matches)

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    return arrow_udf(search, _MATCHES_TYPE).asNondeterministic()("text")


def _hash_benchmark_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            words = WordSpans.without_punctuation(batch["text"]).hashes()
            shingles = words.shingles(rule.shingle_words)
            hashed = batch.drop_columns("text").append_column("words", words.to_arrow())
            yield hashed.append_column("shingles", shingles.to_arrow())

    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    unique_lines = (
        items.where(F.size(lines("text")) > 1)
        .select("item_id", explode(array_distinct(lines("text"))).alias("text"))
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"), count("*").alias("items"))
        .where("items = 1")
    )
    passages = items.selectExpr("item_id", "true AS whole", "text").unionByName(
        unique_lines.selectExpr("item_id", "false AS whole", "text")
    )
    schema = (
        "item_id bigint, whole boolean, words array<bigint>, shingles array<bigint>"
    )
    min_words = when(~col("whole"), rule.min_line_words)
    long_enough = F.size("words") >= greatest(min_words, lit(1))
    return passages.mapInArrow(hash_items, schema).where(long_enough)
