"""Sliding-window SimHash fingerprints and a multi-index for exact Hamming radius search."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from idlewatch.llm.kernels import expand_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class SlidingSimHash:
    """Fingerprints every window of a sequence of 64-bit features using prefix sums of bit counts."""

    def __init__(self, features: np.ndarray, max_width: int):
        # Several counters are packed into each machine word. Carries between them cancel when two
        # prefix sums are subtracted, because no window's count can exceed a counter's range.
        self._counter = np.min_scalar_type(max_width)
        bits = np.zeros((len(features) + 1, 64), self._counter)
        bits[1:] = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
        self._running = np.cumsum(bits.view(np.uint64), axis=0)

    def windows(self, width: int) -> np.ndarray:
        """Return the fingerprint (bitwise majority) of each window of ``width`` features."""
        bit_counts = (self._running[width:] - self._running[:-width]).view(
            self._counter
        )
        return np.packbits(bit_counts > width // 2).view(np.uint64)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    The radius is split into per-block radii such that two fingerprints within the total radius are
    within the block radius in at least one block. Each fingerprint is indexed under every block
    value within that block's radius, so four lookups are guaranteed to find all of a query's
    neighbours.
    """

    fingerprints: np.ndarray
    radius: int
    occupied: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> Self:
        """Index fingerprints for searches within a Hamming distance of ``radius``."""
        masks = np.arange(_BLOCK_VALUES)
        keys, entries = [], []
        for block, block_keys in enumerate(_keys(fingerprints).T):
            block_masks = masks[np.bitwise_count(masks) <= (radius - block) // _BLOCKS]
            keys.append((block_keys[:, None] ^ block_masks).ravel())
            entries.append(
                np.repeat(np.arange(len(block_keys), dtype=np.int32), len(block_masks))
            )
        keys = np.concatenate(keys)
        entries = np.concatenate(entries)
        sizes = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return cls(fingerprints, radius, sizes > 0, offsets, entries[np.argsort(keys)])

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        keys = _keys(queries).ravel()
        hits = np.flatnonzero(self.occupied.take(keys))
        starts = self.offsets.take(keys[hits])
        hit_idx, positions = expand_ranges(
            starts, self.offsets[1:].take(keys[hits]) - starts
        )
        query_idx = (hits // _BLOCKS).take(hit_idx)
        entry_idx = self.entries.take(positions)
        in_radius = (
            np.bitwise_count(
                queries.take(query_idx) ^ self.fingerprints.take(entry_idx)
            )
            <= self.radius
        )
        pairs = np.unique(
            query_idx[in_radius] * len(self.fingerprints) + entry_idx[in_radius]
        )
        return np.divmod(pairs, len(self.fingerprints))


def _keys(fingerprints: np.ndarray) -> np.ndarray:
    blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
    return blocks + np.arange(_BLOCKS) * _BLOCK_VALUES
