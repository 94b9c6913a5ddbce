"""Exact top-k cosine search in a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from idlewatch.llm.kernels import changes, expand_ranges

# A hit is packed into one integer: the cosine, quantized to 2^-30, in the high bits and the
# complement of the example index in the low bits. Sorting hits therefore ranks by cosine and then
# by example, without floating-point noise.
_QUANTIZATION_SCALE = 2.0**30
_NO_EXAMPLE = (1 << 32) - 1
_DENSITY_THRESHOLD = 1 / 22


@dataclass(frozen=True)
class SparseVectors:
    """``count`` sparse vectors in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Filter entries by ``mask``, preserving row indices."""
        return type(self)(
            self.count, self.rows[mask], self.terms[mask], self.weights[mask]
        )

    def take(self, rows: np.ndarray) -> Self:
        """Select the given rows and reindex them from zero."""
        starts = np.searchsorted(self.rows, rows)
        new_rows, entry_idx = expand_ranges(
            starts, np.searchsorted(self.rows, rows, "right") - starts
        )
        return type(self)(
            len(rows), new_rows, self.terms[entry_idx], self.weights[entry_idx]
        )

    def tf_idf(self, idf: np.ndarray) -> Self:
        """Convert term counts to L2-normalized TF-IDF weights, using ``(1 + log(count)) * idf``."""
        weights = (1 + np.log(self.weights)) * idf[self.terms]
        norms = np.sqrt(np.bincount(self.rows, weights**2))
        return type(self)(self.count, self.rows, self.terms, weights / norms[self.rows])


class BlockMaxIndex:
    """Inverted index of example vectors, split into blocks that store each term's maximum weight.

    The maxima give an upper bound on the score of any example in a block. Queries are evaluated
    in batches, and each query skips blocks that cannot beat its current k-th best example.
    Memory is proportional to the number of postings, regardless of vocabulary size.
    """

    def __init__(self, examples: SparseVectors, n_terms: int, block_size: int = 256):
        # Cluster similar examples to tighten the bounds. Sort by the term that contributes most to
        # their cosines with all others (e.g. a language-specific term), then by top-weighted term.
        contributions = (
            examples.weights
            * np.bincount(examples.terms, examples.weights)[examples.terms]
        )
        top_contrib_idx, top_weight_idx = (
            _argmax_per_row(examples.rows, values)
            for values in (contributions, examples.weights)
        )
        sort_keys = (
            -examples.weights[top_weight_idx],
            examples.terms[top_weight_idx],
            examples.terms[top_contrib_idx],
        )
        sorted_rows = examples.rows[top_weight_idx[np.lexsort(sort_keys)]]
        n_blocks = len(sorted_rows) // block_size + 1
        self._examples = np.full((n_blocks, block_size), _NO_EXAMPLE)
        self._examples.flat[: len(sorted_rows)] = sorted_rows
        positions = np.zeros(examples.count, np.int32)
        positions[sorted_rows] = np.arange(len(sorted_rows))
        block_ids, slots = np.divmod(positions[examples.rows], block_size)

        # Build one posting list per (term, block) pair.
        order = np.argsort(examples.terms.astype(np.int64) * n_blocks + block_ids)
        list_starts = np.flatnonzero(
            changes(examples.terms[order]) | changes(block_ids[order])
        )
        lengths = np.diff(list_starts, append=len(order))
        is_common = (
            np.bincount(examples.terms) > examples.count * _DENSITY_THRESHOLD / 2
        )
        is_dense = (lengths > block_size * _DENSITY_THRESHOLD) & is_common[
            examples.terms[order[list_starts]]
        ]
        in_dense_list = np.repeat(is_dense, lengths)

        # Store long posting lists of common terms densely so they can be scored by matrix products.
        common_terms = np.unique(examples.terms[order[list_starts[is_dense]]])
        self._column = np.full(n_terms, -1, np.int32)
        self._column[common_terms] = np.arange(len(common_terms))
        self._common_maxima = np.zeros((len(common_terms), n_blocks))
        self._dense = []
        for postings in _split_by_block(order[in_dense_list], block_ids, n_blocks):
            columns, row_idx = np.unique(
                self._column[examples.terms[postings]], return_inverse=True
            )
            weights = np.zeros((len(columns), block_size))
            weights[row_idx, slots[postings]] = examples.weights[postings]
            self._common_maxima[columns, len(self._dense)] = weights.max(axis=1)
            self._dense.append((columns, weights))

        sparse_idx = order[~in_dense_list]
        list_heads = order[list_starts[~is_dense]]
        self._slots = _downcast(slots[sparse_idx])
        self._weights = examples.weights[sparse_idx]
        self._list_offsets = np.append(0, lengths[~is_dense]).cumsum(dtype=np.int32)
        self._list_blocks = _downcast(block_ids[list_heads])
        maxima = np.maximum.reduceat(self._weights, self._list_offsets[:-1])
        self._list_maxima = np.nextafter(maxima.astype(np.float32), np.float32(2))
        self._term_offsets = np.searchsorted(
            examples.terms[list_heads], np.arange(n_terms + 1)
        )

    def nearest(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's ``k`` nearest examples, their cosines, and the total blocks read.

        Ties are broken by lowest example index. If fewer than ``k`` examples share a term with
        the query, its results are padded with example -1 and cosine 0.
        """
        n_blocks, block_size = self._examples.shape
        common_entries = queries.where(self._column[queries.terms] >= 0)
        dense_queries = np.zeros((len(self._common_maxima), queries.count))
        dense_queries[self._column[common_entries.terms], common_entries.rows] = (
            common_entries.weights
        )
        entry_idx, list_ids = _expand_selected_rows(self._term_offsets, queries.terms)
        query_ids = queries.rows[entry_idx]
        query_weights = queries.weights[entry_idx]
        block_ids = self._list_blocks[list_ids]
        term_bounds = query_weights * self._list_maxima[list_ids]
        sparse_bounds = np.bincount(
            query_ids * n_blocks + block_ids, term_bounds, queries.count * n_blocks
        )
        bounds = dense_queries.T @ self._common_maxima + sparse_bounds.reshape(
            -1, n_blocks
        )
        bounds = _pack_hits(
            np.minimum(bounds * (1 + 1e-12), 1), self._examples.min(axis=1)
        )
        matches_by_block = _split_by_block(
            np.arange(len(list_ids)), block_ids, n_blocks
        )

        def score_block(block: int, active_queries: np.ndarray) -> np.ndarray:
            query_to_row = np.full(queries.count, -1)
            query_to_row[active_queries] = np.arange(len(active_queries))
            matches = matches_by_block[block][
                query_to_row[query_ids[matches_by_block[block]]] >= 0
            ]
            match_idx, posting_idx = _expand_selected_rows(
                self._list_offsets, list_ids[matches]
            )
            flat_idx = (query_to_row[query_ids[matches]] * block_size).take(
                match_idx
            ) + self._slots.take(posting_idx)
            products = query_weights[matches].take(match_idx) * self._weights.take(
                posting_idx
            )
            sparse_scores = np.bincount(
                flat_idx, products, len(active_queries) * block_size
            ).reshape(-1, block_size)
            columns, weights = self._dense[block]
            return (
                dense_queries[np.ix_(columns, active_queries)].T @ weights
                + sparse_scores
            )

        top_k = np.zeros((queries.count, k), np.int64)
        blocks_read = 0
        # Score each query's highest-bound block first to get a threshold for pruning the rest.
        is_best_block = bounds.argmax(axis=1)[:, None] == np.arange(bounds.shape[1])
        for pass_bounds in (
            np.where(is_best_block, bounds, 0),
            np.where(is_best_block, 0, bounds),
        ):
            for block in np.flatnonzero(pass_bounds.any(axis=0)):
                active_queries = np.flatnonzero(pass_bounds[:, block] > top_k[:, 0])
                if len(active_queries):
                    scores = score_block(block, active_queries)
                    blocks_read = blocks_read + len(active_queries)
                    can_improve = (
                        _pack_hits(scores.max(axis=1), 0) > top_k[active_queries, 0]
                    )
                    rows = active_queries[can_improve]
                    hits = _pack_hits(scores[can_improve], self._examples[block])
                    top_k[rows] = np.sort(np.hstack([top_k[rows], hits]), axis=1)[
                        :, -k:
                    ]
        top_k = top_k[:, ::-1]
        example_ids = np.where(top_k > 0, _NO_EXAMPLE - (top_k & _NO_EXAMPLE), -1)
        return example_ids, (top_k >> 32) / _QUANTIZATION_SCALE, blocks_read


def _argmax_per_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each row's first maximum. Entries must be sorted by row."""
    is_row_start = changes(rows)
    maxima = np.maximum.reduceat(values, np.flatnonzero(is_row_start))
    max_idx = np.flatnonzero(values == maxima[np.cumsum(is_row_start) - 1])
    return max_idx[changes(rows[max_idx])]


def _expand_selected_rows(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return expand_ranges(offsets[rows], offsets[rows + 1] - offsets[rows])


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _split_by_block(
    indices: np.ndarray, block_ids: np.ndarray, n_blocks: int
) -> list[np.ndarray]:
    entry_blocks = _downcast(block_ids[indices])
    ends = np.cumsum(np.bincount(entry_blocks, minlength=n_blocks))
    return np.split(indices[np.argsort(entry_blocks, kind="stable")], ends[:-1])


def _pack_hits(cosines: np.ndarray, example_ids: np.ndarray | int) -> np.ndarray:
    quantized = np.rint(cosines * _QUANTIZATION_SCALE).astype(np.int64)
    return np.where(quantized > 0, (quantized << 32) | (_NO_EXAMPLE - example_ids), 0)
