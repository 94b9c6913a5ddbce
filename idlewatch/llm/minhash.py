"""MinHash sketches with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from idlewatch.llm.kernels import (
    GOLDEN_GAMMA,
    RaggedArray,
    WordSpans,
    find_in_sorted,
    mix64,
)

_PRODUCTS_PER_BATCH = 1 << 17
_POSTERIOR_GRID = 2000


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity matching with LSH candidate generation and Bayesian pruning.

    The false negative rate at the threshold is at most ``miss_probability``, split evenly between
    LSH banding and pruning. It is much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_probability: float = 1e-4
    band_rows: int = 5
    # Pruning compares a separate signature, one byte per hash, in up to ``batches`` steps.
    batch_hashes: int = 32
    batches: int = 8

    def __post_init__(self):
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie within (0, 100), miss_probability within (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the false negative budget at the threshold."""
        collision_probability = (self.min_percent / 100) ** self.band_rows
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_probability)
        )

    @cached_property
    def min_matches(self) -> list[int]:
        """The minimum cumulative hash matches a candidate needs after each batch to avoid pruning.

        With fewer matches, the posterior probability of meeting the similarity threshold (under a
        uniform prior) is below that batch's share of the miss probability. Accounts for signature
        bytes colliding by chance with probability 1/256.
        """
        similarity = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
        p_match = similarity + (1 - similarity) / 256
        miss_budget = self.miss_probability / 2 / self.batches
        bounds = []
        for n_hashes in self.batch_hashes * np.arange(1, self.batches + 1):
            matches = np.arange(n_hashes + 1)[:, None]
            log_likelihood = matches * np.log(p_match) + (
                n_hashes - matches
            ) * np.log1p(-p_match)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            p_similar = (
                posterior
                @ (100 * similarity >= self.min_percent)
                / posterior.sum(axis=1)
            )
            bounds.append(int(np.argmax(p_similar >= miss_budget)))
        return bounds

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        return WordSpans.between_spaces(texts).hashes().shingles(self.shingle_words)

    def sketch(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-band LSH buckets and the pruning signatures, each with one row per set."""
        n_lsh_hashes = self.bands * self.band_rows
        min_hashes = _compute_min_hashes(
            sets, n_lsh_hashes + self.batches * self.batch_hashes
        )
        mixed = mix64(
            min_hashes + np.arange(min_hashes.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = mixed[:, :n_lsh_hashes].reshape(len(sets), self.bands, -1).sum(axis=2)
        return buckets, mixed[:, n_lsh_hashes:].astype(np.uint8)

    def survivors(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that may match ``query``, highest estimated similarity first.

        Most pairs are pruned after a batch or two, and their remaining hashes are never read.
        """
        matches = np.zeros(len(candidates), np.int64)
        for batch, required_matches in enumerate(self.min_matches):
            if not len(candidates):
                break
            columns = slice(batch * self.batch_hashes, (batch + 1) * self.batch_hashes)
            matches += (
                signatures[candidates, columns] == signatures[query, columns]
            ).sum(axis=1)
            keep_mask = matches >= required_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates[np.argsort(-matches)]

    def are_linked(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check whether each candidate's exact Jaccard similarity to ``query`` meets the threshold.

        ``query`` must be sorted. Empty sets never match.
        """
        sets = RaggedArray.of(
            np.concatenate(candidates), [len(hashes) for hashes in candidates]
        )
        intersection = np.diff(
            np.searchsorted(find_in_sorted(query, sets.values)[0], sets.offsets)
        )
        union = len(query) + sets.sizes - intersection
        return (intersection > 0) & (100 * intersection >= self.min_percent * union)


def _compute_min_hashes(sets: RaggedArray, n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values for each set.

    Elements are already hashed, so multiplying by an odd number modulo 2^32 works as a permutation.
    """
    elements = (sets.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    coeffs = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    non_empty = sets.sizes > 0
    starts = sets.offsets[:-1][non_empty]
    batch_size = max(_PRODUCTS_PER_BATCH // max(len(elements), 1), 1)
    batch_minima = [
        np.minimum.reduceat(
            coeffs[offset : offset + batch_size, None] * elements, starts, axis=1
        )
        for offset in range(0, n_hashes, batch_size)
    ]
    min_hashes = np.zeros((len(sets), n_hashes), np.uint64)
    min_hashes[non_empty] = np.vstack(batch_minima).T
    return min_hashes
