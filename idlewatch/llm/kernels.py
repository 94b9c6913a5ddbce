"""Vectorized NumPy helpers for hashing the words and shingles of text batches in Spark tasks."""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idlewatch.llm.text import WHITESPACE

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# Soft hyphens, zero-width joiners and other invisible Unicode format characters.
_INVISIBLE = r"\p{Cf}"
# Non-ASCII punctuation and whitespace.
_WIDE_SEPARATOR = r"[^\x00-\x7F\P{P}]|[^ \P{Z}]"
# Scripts that are written without spaces between words.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


@dataclass(frozen=True)
class RaggedArray:
    """One list per row, stored flat: row i holds ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, hashes: pa.ChunkedArray) -> Self:
        """Build from an Arrow list column of hashes. Inverse of ``to_arrow``."""
        values = pc.list_flatten(hashes).to_numpy().view(np.uint64)
        return cls.of(values, pc.list_value_length(hashes).to_numpy())

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def sums(self) -> np.ndarray:
        """Return the sum of each row (modulo 2^64 for hashes)."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.offsets]
        )

    def sorted(self) -> Self:
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, stop in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:stop].sort()
        return type(self)(values, self.offsets)

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        values, rows = self.sorted().values, self.rows
        is_first = changes(values) | changes(rows)
        return self.of(
            values[is_first], np.bincount(rows[is_first], minlength=len(self))
        )

    def shingles(self, width: int) -> Self:
        """Return the distinct ``width``-word shingle hashes for each row of word hashes.

        A shorter row yields a single shingle of all its words; an empty row yields none.
        """
        sizes = self.sizes
        padding = (width - 1) * np.arange(len(self) + 1)
        padded = np.zeros(len(self.values) + padding[-1], np.uint64)
        padded[np.arange(len(self.values)) + np.repeat(padding[:-1], sizes)] = (
            self.values
        )
        counts = np.maximum(sizes - width + 1, sizes > 0)
        _, positions = expand_ranges((self.offsets + padding)[:-1], counts)
        return self.of(window_hashes(padded, width)[positions], counts).distinct()

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column. Hashes become int64, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


@dataclass(frozen=True)
class WordSpans:
    """The words of a text batch as spans of a shared buffer; ``offsets`` groups them by text."""

    buffer: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace and lowercase A-Z."""
        return cls._split(texts, WHITESPACE)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Self:
        """Lowercase texts and split them on Unicode whitespace and punctuation.

        Invisible characters are ignored. In scripts without spaces, each character is a word.
        """
        visible = pc.replace_substring_regex(pc.utf8_lower(texts), _INVISIBLE, "")
        spaced = pc.replace_substring_regex(
            visible, f"({_UNSPACED})|{_WIDE_SEPARATOR}", r" \1 "
        )
        return cls._split(spaced, WHITESPACE + string.punctuation)

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word (or its first ``max_bytes``), grouped by text."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))

        def hash_block(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(content + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        range_ids, block = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) // 8
        )
        idx = long_words[range_ids]
        np.add.at(
            hashes,
            idx,
            hash_block(self.starts[idx] + 8 * block, lengths[idx] - 8 * block),
        )
        return RaggedArray(hashes, self.offsets)

    @classmethod
    def _split(cls, texts: pa.Array, separators: str) -> Self:
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        boundaries = np.flatnonzero(
            changes(np.frombuffer(buffer, np.uint8) == ord(" "))
        )[1:]
        starts, stops = boundaries[::2], boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(buffer, starts, stops - starts, np.searchsorted(starts, text_starts))


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19, max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Slice batches by ``text`` size to bound the memory used by a task's temporary arrays.

    Texts are never split: one that exceeds ``max_bytes`` gets its own slice.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from slice_by_size(batch, sizes, max_bytes, max_rows)


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Slice a batch by cumulative row size. A row larger than ``max_size`` gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(batch):
        rows_that_fit = (
            np.searchsorted(offsets, offsets[start] + max_size, "right") - 1 - start
        )
        count = min(max(int(rows_that_fit), 1), max_rows)
        yield batch.slice(start, count)
        start += count


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = 1 << 19
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (first text index, size-bounded chunk) pairs for additive word-level aggregations.

    An oversized text is split into several chunks, at whitespace where possible.
    """
    offset = 0
    for batch in slice_by_text_size([pa.record_batch({"text": texts})], max_bytes):
        chunk = batch["text"]
        if len(chunk) > 1 or chunk.nbytes <= max_bytes:
            yield offset, chunk
        else:
            pattern = rf"(?as).{{1,{max_bytes}}}(?:\s|\Z)|.{{1,{max_bytes}}}"
            for match in re.finditer(pattern, chunk[0].as_py() or ""):
                yield offset, pa.array([match[0]])
        offset += len(chunk)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, size) ranges, returning the range index and value of each element."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(sizes) - sizes))[range_ids],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_in_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in a sorted ``table``; return (value indices, table indices) of hits."""
    table_idx = np.searchsorted(table, values)
    in_bounds = np.flatnonzero(table_idx < len(table))
    matched_idx = in_bounds[table[table_idx[in_bounds]] == values[in_bounds]]
    return matched_idx, table_idx[matched_idx]
