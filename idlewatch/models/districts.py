"""Route frames to index cells and to the tasks that process them during the neighbour search."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from idlewatch.models import cells, vectors
from idlewatch.models.parcels import members

# Number of frame-to-centroid and frame-to-bounding-box distances computed per batch.
_CENTROID_BATCH_SIZE = 2**19
_BOX_BATCH_SIZE = 2**15


class CentroidTree:
    """A tree of index centroids, one per cell, that lets each task route frames locally.

    ``leaves`` holds the IDs of the unsplit cells. Leaves under the same cell have consecutive
    indices. When the tree has ``extents``, as it does during a search, nearby cells also have
    nearby indices, so most of a frame's neighbours fall in its own district.
    """

    def __init__(
        self, centroids: Sequence, extents: Sequence | None, levels: Sequence[pa.Table]
    ):
        boxes = None if extents is None else np.array(extents)
        self._forks = {None: (list(range(len(centroids))), np.array(centroids), boxes)}
        for level in levels:
            for cell, indices in members(level["cell"].to_numpy()):
                children = level.take(indices).sort_by("part")
                boxes = (
                    None if extents is None else vectors.to_matrix(children["extent"])
                )
                child_centroids = vectors.to_matrix(children["vector"])
                self._forks[cell] = children["part"].to_pylist(), child_centroids, boxes
        self._spans, leaves = {}, []
        self._number(None, leaves)
        self.leaves = np.array(leaves, np.int64)
        self._order = np.argsort(self.leaves)

    def numbers(self, cell_ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Map leaf cell IDs to their indices in ``leaves``."""
        return self._order[
            np.searchsorted(self.leaves, cell_ids.to_numpy(), sorter=self._order)
        ]

    def route(
        self,
        matrix: np.ndarray,
        spread: int = 1,
        bounds: np.ndarray | None = None,
        reach: float | None = None,
        within: range | None = None,
        suffices: Callable[[range], bool] | None = None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(leaf index, row indices, is_home)`` for each leaf that receives query rows.

        ``is_home`` marks the rows whose primary cell is that leaf. Only leaves in the ``within``
        range are searched. If ``suffices`` returns true for a cell's leaf range, traversal stops
        at that cell and all its rows are assigned to its first leaf.
        """
        within = within or range(len(self.leaves))
        bounds = np.full(len(matrix), np.inf) if bounds is None else bounds
        stack = [(None, np.arange(len(matrix)), np.ones(len(matrix), bool))]
        while stack and len(matrix):
            cell, rows, is_home = stack.pop()
            if cell not in self._forks or suffices and suffices(self._spans[cell]):
                yield self._spans[cell].start, rows, is_home
                continue
            children, centroids, extents = self._forks[cell]
            spans = (self._spans[child] for child in children)
            in_range = np.array(
                [s.start < within.stop and within.start < s.stop for s in spans]
            )
            batch_size = _CENTROID_BATCH_SIZE // len(children)
            if reach is None:
                extents = None
            else:
                batch_size = min(batch_size, _BOX_BATCH_SIZE // in_range.sum())
            probe_chunks = []
            for i in range(0, len(rows), batch_size):
                batch = rows[i : i + batch_size]
                batch_is_home = is_home[i : i + batch_size]
                queries = pa.table(
                    {
                        "vector": vectors.to_vectors(matrix[batch]),
                        "is_home": batch_is_home,
                    }
                )
                assigned = cells.assign_probe_cells(
                    queries, bounds[batch], centroids, extents, reach, in_range, spread
                )
                probe_chunks += assigned["cells"].chunks
            probes = pa.concat_arrays(probe_chunks)
            query_idx = probes.value_parent_indices().to_numpy()
            is_home_probe = is_home[query_idx] & (np.diff(query_idx, prepend=-1) > 0)
            for child, batch in members(probes.flatten().to_numpy()):
                if in_range[child]:
                    stack.append(
                        (children[child], rows[query_idx[batch]], is_home_probe[batch])
                    )

    def _number(self, cell: int | None, leaves: list[int]) -> None:
        first_leaf = len(leaves)
        if cell in self._forks:
            children, centroids, extents = self._forks[cell]
            for child in (
                range(len(children))
                if extents is None
                else cells.order_centres(centroids)
            ):
                self._number(children[child], leaves)
        else:
            leaves.append(cell)
        self._spans[cell] = range(first_leaf, len(leaves))


class Districts:
    """Range partitions of the leaves (districts), each sized for one task at about ``size`` rows.

    A frame is sent to a district once, however many of its cells it probes. The query rows of a
    skewed district are salted across several groups, each with a copy of the indexed rows.
    """

    def __init__(self, row_counts: np.ndarray, size: int):
        self.size = size
        self.of_leaf = np.unique(
            (row_counts.cumsum() - row_counts) // size, return_inverse=True
        )[1]
        self._visitors = np.zeros(self.of_leaf[-1] + 1)
        self._first_groups = np.zeros(len(self._visitors) + 1, np.int64)

    @classmethod
    def sized(
        cls, row_counts: np.ndarray, num_tasks: int, min_size: int, max_size: int
    ) -> "Districts":
        """Create about one district per task, subject to the size limits."""
        return cls(
            row_counts,
            min(max(math.ceil(row_counts.sum() / num_tasks), min_size), max_size),
        )

    def expect(self, leaves: np.ndarray, query_counts: np.ndarray) -> None:
        """Add the expected ``query_counts`` for ``leaves`` and reallocate groups to districts."""
        self._visitors += np.bincount(
            self.of_leaf[leaves], query_counts, len(self._visitors)
        )
        self._first_groups[1:] = np.ceil(self._visitors / self.size).cumsum()

    @property
    def groups(self) -> int:
        """The total number of groups across all districts."""
        return int(self._first_groups[-1])

    def leaves(self, group: int) -> range:
        """Return the leaf range of a group's district."""
        district = np.searchsorted(self._first_groups, group, "right") - 1
        return range(*np.searchsorted(self.of_leaf, [district, district + 1]))

    def is_one(self, leaves: range) -> bool:
        """Return whether all the given leaves belong to the same district."""
        return self.of_leaf[leaves[0]] == self.of_leaf[leaves[-1]]

    def arrivals(
        self, assignments: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Merge per-leaf assignments into one representative leaf and distinct rows per district."""
        by_district = {}
        for leaf, rows in assignments:
            by_district.setdefault(self.of_leaf[leaf], (leaf, []))[1].append(rows)
        return (
            (leaf, np.unique(np.concatenate(rows)))
            for leaf, rows in by_district.values()
        )

    def deal(
        self,
        table: pa.Table,
        assignments: Iterator[tuple[int, np.ndarray]],
        to_all_shifts: bool = False,
    ) -> Iterator[tuple[int, pa.Table]]:
        """Partition a table into groups, given the rows assigned to each leaf.

        Rows are hashed across a district's groups, or replicated to all if ``to_all_shifts`` is set.
        """
        for leaf, rows in self.arrivals(assignments):
            district, district_rows = self.of_leaf[leaf], table.take(rows)
            groups = range(*self._first_groups[district : district + 2])
            if to_all_shifts or len(groups) == 1:
                yield from ((group, district_rows) for group in groups)
            else:
                for salt, indices in members(
                    cells.hash_frame_keys(district_rows) % len(groups)
                ):
                    yield groups[salt], district_rows.take(indices)
