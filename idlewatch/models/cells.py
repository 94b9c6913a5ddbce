"""Task-side nearest neighbour search on bounded cells: clustering, routing, search, referrals."""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from idlewatch.models import vectors
from idlewatch.sensors import FRAME_KEY

_KMEANS_STEPS = 6
_QUERIES_PER_BATCH = 128
# Fraction by which a cell's bounding box must be closer than a query's distance bound at reach 0.
# The margin falls to zero at reach 1.
_MIN_GAIN = 0.05
# Typical distance between two frames in a cell, as a multiple of its radius.
_WIDTH = 2**0.5
# Minimum fraction of a query's second-degree neighbours that a cell must contain to be probed.
REFERRAL_SHARE = 0.05
# Conservative upper bound on the relative error of a single-precision squared distance.
_APPROX_DISTANCE_TOLERANCE = 5e-5
# Sentinel for a squared distance that has overflowed.
_MAX_DISTANCE = 1e200


def fit_kmeans(
    sample: np.ndarray, max_clusters: int, min_size: int, seed: int
) -> np.ndarray:
    """Return up to ``max_clusters`` distinct k-means centres, independent of the sample order.

    Centres with fewer than ``min_size`` members are dropped, as long as two remain. A cell that
    small would give its queries no distance bound, forcing them to search every cell.
    """
    points = np.unique(sample, axis=0)
    origin = np.median(points, axis=0)
    points = points - origin
    centres = np.random.default_rng(seed).permutation(points)[:max_clusters]
    for _ in range(_KMEANS_STEPS):
        nearest_centre = vectors.squared_distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest_centre)
        sums = np.column_stack(
            [np.bincount(nearest_centre, column) for column in points.T]
        )
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    sizes = np.bincount(vectors.squared_distances(points, centres).argmin(axis=1))
    largest_clusters = np.argsort(-sizes, kind="stable")[
        : max(2, (sizes >= min_size).sum())
    ]
    return np.unique(centres[largest_clusters] + origin, axis=0)


def order_centres(centres: np.ndarray) -> list[int]:
    """Return the centre indices in an order that keeps nearby centres together.

    Chains of centres are merged by Ward's criterion and joined at their closest endpoints.
    """
    distances = np.fmin(_squared_distances_to_centres(centres, centres), _MAX_DISTANCE)
    costs = distances.clip(min=0)
    sizes = np.ones(len(centres))
    np.fill_diagonal(costs, np.inf)
    chains = [[centre] for centre in range(len(centres))]
    for _ in chains[1:]:
        i, j = sorted(divmod(costs.argmin(), len(centres)))
        orientations = product(*((chains[idx], chains[idx][::-1]) for idx in (i, j)))
        head, tail = min(
            orientations, key=lambda pair: distances[pair[0][-1], pair[1][0]]
        )
        weighted_costs = sum((sizes + sizes[idx]) * costs[idx] for idx in (i, j))
        chains[i], sizes[i] = head + tail, len(head + tail)
        costs[i] = costs[:, i] = (weighted_costs - sizes * costs[i, j]) / (
            sizes + sizes[i]
        )
        costs[j] = costs[:, j] = np.inf
    return chains[0]


def assign_probe_cells(
    queries: pa.Table,
    bound: np.ndarray,
    centres: np.ndarray,
    extents: np.ndarray | None,
    reach: float,
    candidate_mask: np.ndarray | bool = True,
    min_probes: int = 1,
) -> pa.Table:
    """Add the ``cells`` to probe per query: the nearest and, given extents, all others in reach.

    Each row of ``extents`` holds a cell's radius, then the lower and upper corners of its bounding
    box. A query flagged ``is_home`` gets at least its ``min_probes`` nearest cells. Reach is only
    tested for the cells selected by ``candidate_mask``.
    """
    matrix = vectors.to_matrix(queries["vector"])
    distances = _squared_distances_to_centres(matrix, centres)
    home_cell = distances.argmin(axis=1)
    probe_mask = home_cell[:, None] == np.arange(len(centres))
    if min_probes > 1:
        home_rows = np.flatnonzero(queries["is_home"])
        probe_mask[
            home_rows[:, None], _smallest_k_indices(distances[home_rows], min_probes)
        ] = True
    if extents is not None:
        radius, low, high = np.split(extents, [1, 1 + matrix.shape[1]], axis=1)
        centre_dist = np.sqrt(
            _squared_distances_to_centres(centres, centres).clip(min=1e-300)
        )
        border_dist = (distances - distances.min(axis=1, keepdims=True)) / (
            2 * centre_dist[home_cell]
        )
        limit = bound[:, None]
        if reach < 1:
            limit = np.where(
                np.isinf(limit), limit, reach * np.minimum(limit, _WIDTH * radius.T)
            )
        row, column = np.nonzero((border_dist <= limit) & candidate_mask)
        box_dist = np.linalg.norm(
            matrix[row] - matrix[row].clip(low[column], high[column]), axis=1
        )
        probe_mask[row, column] |= box_dist <= bound[row] * (
            1 + 1e-9 - _MIN_GAIN * (1 - reach)
        )
    row, column = np.nonzero(probe_mask)
    column = column[np.lexsort((column != home_cell[row], row))]
    return queries.append_column("cells", to_list_array(row, column, len(queries)))


def hash_frame_keys(frames: pa.Table) -> np.ndarray:
    """Return a hash of each frame's key."""
    log, frame = (frames[name].to_numpy() for name in FRAME_KEY)
    return pd.util.hash_array(pd.util.hash_array(log) + frame.astype(np.uint64))


def merge_neighbours(
    partials: pa.Table, count: int, skip_self: bool = False
) -> pa.Table:
    """Merge partial results per frame: sum ``candidates`` and keep the nearest ``neighbours``.

    Other columns are preserved. With ``skip_self``, a frame is excluded from its own neighbours
    unless it is the only one.
    """
    partials = partials.sort_by([(name, "ascending") for name in FRAME_KEY])
    keys = [partials[name].to_numpy() for name in FRAME_KEY]
    is_first = _differs_from_previous(keys)
    neighbours = partials["neighbours"].combine_chunks()
    starts = np.flatnonzero(is_first)
    entries = neighbours.flatten()
    owner = (is_first.cumsum() - 1)[neighbours.value_parent_indices().to_numpy()]
    distance, log, frame = (
        entries.field(name).to_numpy() for name in ("distance", *FRAME_KEY)
    )
    sort_keys = pa.record_batch(
        {"owner": owner, "distance": distance, "log": log, "frame": frame}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    order = order.to_numpy().view(np.int64)
    # Deduplicate, as a neighbour may have been found both in a halo and in its own cell.
    order = order[
        _differs_from_previous([column[order] for column in (owner, log, frame)])
    ]
    if skip_self:
        query = owner[order]
        is_self = (log[order] == keys[0][starts][query]) & (
            frame[order] == keys[1][starts][query]
        )
        order = order[~is_self | (np.bincount(query)[query] == 1)]
    order = order[
        np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < count
    ]
    nearest = to_list_array(owner[order], entries.take(order), len(starts))
    merged = partials.drop_columns(["neighbours", "candidates"]).take(starts)
    candidates = np.add.reduceat(partials["candidates"].to_numpy(), starts)
    return merged.append_column("neighbours", nearest).append_column(
        "candidates", [candidates]
    )


def to_list_array(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_ids``."""
    offsets = np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def neighbour_distance_bounds(neighbours: pa.ListArray, count: int) -> np.ndarray:
    """Return each query's upper bound on neighbour distance, infinite until ``count`` are found."""
    farthest = neighbours.values.field("distance").to_numpy()[
        neighbours.offsets.to_numpy()[1:] - 1
    ]
    return np.where(neighbours.value_lengths().to_numpy() == count, farthest, np.inf)


class CellSearch:
    """Search one cell for each query's ``count`` nearest reference frames within its ``bound``.

    Ties are broken by frame key.
    """

    def __init__(self, queries: pa.Table, references: pa.Table, count: int):
        self._visitors = queries
        self._count = min(count, len(references))
        self._hosts = references.sort_by([(name, "ascending") for name in FRAME_KEY])
        query_matrix, self._points = (
            vectors.to_matrix(t["vector"]) for t in (queries, self._hosts)
        )
        self._found = _find_nearest(
            query_matrix, self._points, queries["bound"].to_numpy(), count
        )

    def results(self) -> pa.Table:
        """Return each query's key, its ``neighbours`` and the number of ``candidates`` searched."""
        row, column, distance = self._found
        keys = (self._hosts[name].to_numpy()[column] for name in FRAME_KEY)
        entries = pa.StructArray.from_arrays(
            [distance, *keys], ["distance", *FRAME_KEY]
        )
        results = self._visitors.select(FRAME_KEY)
        results = results.append_column(
            "neighbours", to_list_array(row, entries, len(results))
        )
        return results.append_column(
            "candidates", [np.full(len(results), len(self._hosts))]
        )

    def referrals(self) -> pa.ListArray:
        """For unbounded queries, return the other cells that hold their second-degree neighbours.

        Each neighbour votes for the ``home`` cell of each of its own neighbours. A halo frame's
        neighbours are not all in this cell, so about half are assumed to share its home.
        """
        home_cells, home_idx = np.unique(self._hosts["home"], return_inverse=True)
        is_local = np.append(home_cells == self._visitors["cell"][0].as_py(), True)
        point_votes = np.full((len(home_idx), self._count), len(home_cells), np.int32)
        point_votes[:, ::2] = home_idx[:, None]
        _, neighbours, distances = (
            part.reshape(-1, self._count) for part in self._found
        )
        # If a query equals a reference point, as during fitting, reuse its neighbours for the point.
        exact_matches = neighbours[
            (distances[:, 0] == 0) & is_local[home_idx[neighbours[:, 0]]]
        ]
        point_votes[exact_matches[:, 0]] = home_idx[exact_matches]
        pending = np.setdiff1d(
            neighbours[is_local[home_idx[neighbours]]], exact_matches[:, 0]
        )
        if len(pending):
            unbounded = np.full(len(pending), np.inf)
            _, second_degree, _ = _find_nearest(
                self._points[pending], self._points, unbounded, self._count
            )
            point_votes[pending] = home_idx[second_degree].reshape(len(pending), -1)

        votes = np.sort(
            point_votes[neighbours].reshape(len(self._visitors), -1), axis=1
        )
        # In a sorted row, a cell has at least n votes if it also appears n - 1 positions later.
        shifted_votes = votes[:, math.ceil(REFERRAL_SHARE * votes.shape[1]) - 1 :]
        votes = votes[:, : shifted_votes.shape[1]]
        row, column = np.nonzero(
            (votes == shifted_votes) & (np.diff(votes, prepend=-1) > 0)
        )
        is_remote = ~is_local[votes[row, column]]
        return to_list_array(
            row[is_remote], home_cells[votes[row, column][is_remote]], len(votes)
        )


def _find_nearest(
    queries: np.ndarray, points: np.ndarray, bound: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, nearest point indices and distances, sorted by query, then distance."""
    results = []
    for row, column in _iter_candidate_pairs(queries, points, bound, count):
        diffs = queries[row] - points[column]
        distance = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        top_k = np.lexsort((distance, row))[
            np.arange(len(row)) - np.searchsorted(row, row) < count
        ]
        results.append((row[top_k], column[top_k], distance[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _smallest_k_indices(distances: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` smallest values, smallest first."""
    remaining, columns = distances.copy(), []
    for _ in range(min(count, distances.shape[1])):
        columns.append(remaining.argmin(axis=1))
        remaining[np.arange(len(remaining)), columns[-1]] = np.inf
    return np.column_stack(columns)


def _differs_from_previous(columns: list[np.ndarray]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def _squared_distances_to_centres(
    matrix: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Compute squared distances with the centres' median as origin, to keep small ones precise."""
    origin = np.median(centres, axis=0)
    return vectors.squared_distances(matrix - origin, centres - origin)


def _iter_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, bound: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, point) indices of candidate nearest neighbours for each batch of queries.

    Distances from a single-precision matrix product are fast but approximate. The cutoff allows for
    that error, so no true neighbour is missed. It is the ``count``-th smallest minimum over groups
    of points, which is much cheaper to find than the exact ``count``-th distance and barely larger.
    """
    origin = np.median(points[:: len(points) // 64 + 1], axis=0)
    left, right = vectors.distance_factors(queries - origin, points - origin)
    margin = _APPROX_DISTANCE_TOLERANCE * ((queries - origin) ** 2).sum(axis=1)
    if max(left.max(), right.max()) < 1e30:
        left = left.astype(np.float32)
        right = right.astype(np.float32)
    num_groups = min(len(points), 5 * count)
    num_grouped = len(points) - len(points) % num_groups
    kth = min(count, num_groups) - 1
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        approx = left[batch] @ right
        group_minima = (
            approx[:, :num_grouped].reshape(len(approx), -1, num_groups).min(axis=1)
        )
        cutoff = np.partition(group_minima, kth, axis=1)[:, kth].clip(
            0, bound[batch] ** 2
        )
        limits = (cutoff * (1 + _APPROX_DISTANCE_TOLERANCE) + margin[batch]).astype(
            approx.dtype
        )
        row, column = np.divmod(np.flatnonzero(approx <= limits[:, None]), len(points))
        yield start + row, column
