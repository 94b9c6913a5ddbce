"""Tokenize texts of any length in bounded chunks, producing the same tokens as a single pass.

A tokenizer needs many times a text's size in memory and slows down as the text grows, so long texts
are encoded in overlapping chunks. Tokens near a chunk boundary may be wrong, so adjacent chunks are
spliced inside their overlap, at a shared token boundary where the vocabulary guarantees that
neither side can affect the other. If there is no such position, the overlap is doubled.
"""

import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from idlewatch.llm.kernels import slice_by_text_size
from idlewatch.llm.text import or_empty
from idlewatch.llm.vocabularies import Vocabulary, load_vocabulary


@dataclass(frozen=True)
class ChunkingConfig:
    """The ``stride`` between chunk starts and the initial ``overlap``, both in code points."""

    stride: int = 8192
    overlap: int = 128

    def __post_init__(self):
        if self.stride < 1 or self.overlap < 1:
            raise ValueError("stride and overlap must be positive")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    with_ids: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` and optionally ``token_ids`` per row.

    ``n_chunks`` and ``n_widenings`` count the chunks and overlap doublings. ``tokenizer_path`` is a
    ``.model`` or ``.json`` file on the driver, which is broadcast to the executors.

    Rows are encoded independently with no shuffle, so duplicate rows and rows with a null id are
    processed normally. Null or empty text has zero bytes and zero tokens.
    """
    content = Path(tokenizer_path).read_bytes()
    load_vocabulary(tokenizer_path, content)
    broadcast_content = docs.sparkSession.sparkContext.broadcast(content)
    count_columns = ("n_tokens", "n_chunks", "n_widenings")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer_path, broadcast_content.value)
        for batch in slice_by_text_size(batches):
            totals = np.zeros((len(count_columns), len(batch)), np.int64)
            all_ids = []
            for row, text in enumerate(batch["text"].to_pylist()):
                for ids, n_widenings in tokenize_in_chunks(vocabulary, text, chunking):
                    totals[:, row] += (len(ids), 1, n_widenings)
                    if with_ids:
                        all_ids.append(np.array(ids, np.int32))
            columns = {name: batch[name] for name in ("doc_id", "n_bytes")}
            columns |= dict(zip(count_columns, totals))
            if with_ids:
                offsets = np.cumsum([0, *totals[0]], dtype=np.int32)
                columns["token_ids"] = pa.ListArray.from_arrays(
                    offsets, np.concatenate(all_ids)
                )
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long"),
        octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        or_empty("text").alias("text"),
    )
    schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", "n_bytes", *count_columns)
    )
    return texts.mapInArrow(
        encode_batches, f"{schema}, token_ids array<int>" if with_ids else schema
    )


def tokenize_in_chunks(
    vocabulary: Vocabulary, text: str, chunking: ChunkingConfig
) -> Iterator[tuple[list[int], int]]:
    """Yield each chunk's token ids and the number of times its overlap was doubled."""
    stride = chunking.stride
    if len(text) <= stride + chunking.overlap:
        yield vocabulary.encode(text), 0
        return
    left = _Chunk.of(vocabulary, text, 0, stride + chunking.overlap)
    last_splice = 0
    next_start = stride
    n_widenings = 0
    while left.stop < len(text):
        right = _Chunk.of(vocabulary, text, next_start, left.stop + stride)
        splice = _find_splice_point(vocabulary, text, left, right, last_splice)
        if splice is None:
            left = _Chunk.of(
                vocabulary, text, left.start, next_start + 2 * (left.stop - next_start)
            )
            n_widenings += 1
        else:
            yield left.ids[
                left.first_from(last_splice) : left.first_from(splice)
            ], n_widenings
            left = right
            last_splice = splice
            next_start = right.stop - chunking.overlap
            n_widenings = 0
    yield left.ids[left.first_from(last_splice) :], n_widenings


@dataclass(frozen=True)
class _Chunk:
    """The tokens of ``text[start:stop]``, with offsets relative to ``start``."""

    start: int
    stop: int
    ids: list[int]
    offsets: list[tuple[int, int]]

    @classmethod
    def of(cls, vocabulary: Vocabulary, text: str, start: int, stop: int) -> Self:
        return cls(start, stop, *vocabulary.encode_with_offsets(text[start:stop]))

    def first_from(self, position: int) -> int:
        """Return the index of the first token starting at or after ``position`` in the text."""
        return bisect.bisect_left(
            self.offsets, position - self.start, key=lambda span: span[0]
        )

    def boundaries(self, after: int, before: int) -> set[int]:
        """Return the token start positions strictly between ``after`` and ``before``."""
        spans = self.offsets[self.first_from(after + 1) : self.first_from(before)]
        return {self.start + start for start, _ in spans}


def _find_splice_point(
    vocabulary: Vocabulary, text: str, left: _Chunk, right: _Chunk, last_splice: int
) -> int | None:
    """Find the first shared stable boundary with enough context in both chunks to verify it."""
    overlap = max(right.start + 1, last_splice), left.stop - 1
    candidates = sorted(left.boundaries(*overlap) & right.boundaries(*overlap))
    return next(
        (position for position in candidates if vocabulary.is_stable(text, position)),
        None,
    )
