"""Four Russians lookup tables for the minimum-cost edits that repair a conversation's role order.

A conversation is a sequence of symbols, and its grammar has four states. At each position, a cost
vector gives the cost of the remaining suffix from each state. After subtracting the minimum, only a
few distinct vectors exist. The effect of every block of symbols on every normalised vector can
therefore be precomputed, and a backward pass over the conversation takes one lookup per block.

The traceback then runs forward from the first row and expands each block. Since the suffix costs
are known, it can break ties between equal-cost edits immediately, taking the smallest edit letter.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa

from idlewatch.llm.kernels import RaggedArray, expand_ranges

# A row's symbol is the 1-based index of its role's initial (0 if unknown), plus TRUNCATED if the
# row is truncated.
ROLE_INITIALS = ("s", "u", "a")
TRUNCATED = len(ROLE_INITIALS) + 1
# Special symbols: a row that must be deleted, end of conversation, and padding for a partial block.
DISCARD, END, _PADDING = range(2 * TRUNCATED, 2 * TRUNCATED + 3)
_NUM_SYMBOLS = _PADDING + 1

# Grammar states: no turns yet, system turn only, after a user turn, after an assistant turn.
STATES = START, _INSTRUCTED, _ASKED, _ANSWERED = range(4)
_MOVES_TYPE = pa.list_(pa.struct({"edit": pa.string(), "role": pa.string()}))

type Moves = tuple[tuple[str, str | None], ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free, apart from the ``truncated`` penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if not all(cost in range(1, 11) for cost in astuple(self)):
            raise ValueError(
                "costs must be whole numbers from 1 to 10, to keep the tables small"
            )


@dataclass(frozen=True)
class Transitions:
    """Transition tables for symbol segments, indexed by the id of the suffix cost vector.

    ``vector[segment, suffix_vector]`` is the id of the cost vector before the segment. Its optimal
    edits lead to ``state[segment, suffix_vector, entry_state]``, and ``totals`` holds their cost
    and the resulting number of turns.
    """

    vector: np.ndarray
    state: np.ndarray
    totals: np.ndarray

    def __len__(self) -> int:
        return len(self.vector)

    def __getitem__(self, indices: np.ndarray | slice) -> Self:
        return type(self)(
            self.vector[indices], self.state[indices], self.totals[indices]
        )

    def followed_by(self, other: Self) -> Self:
        """Compose each segment with the corresponding segment of ``other``, which follows it."""
        indices = np.arange(len(self))[:, None], other.vector
        boundary_states = self.state[indices]
        return type(self)(
            self.vector[indices],
            np.take_along_axis(other.state, boundary_states, 2),
            self.totals[indices]
            + np.take_along_axis(other.totals, boundary_states[..., None], 2),
        )

    def joined(self) -> Self:
        """Compose all segments, in order, into a single segment."""
        upcast = type(self)(self.vector, self.state, self.totals.astype(np.int64))
        if len(self) == 1:
            return upcast
        composed = upcast[:-1:2].followed_by(upcast[1::2]).joined()
        return composed.followed_by(upcast[-1:]) if len(self) % 2 else composed

    def walk(
        self, rows: RaggedArray, suffix_vectors: np.ndarray, entry_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's suffix vector and entry state, given those of its whole row."""
        order = np.argsort(-rows.sizes)
        starts = rows.offsets[order]
        suffix_vectors = suffix_vectors[order]
        entry_states = entry_states[order]
        steps = list(enumerate(len(rows) - np.cumsum(np.bincount(rows.sizes))[:-1]))
        vectors, states = np.zeros((2, len(rows.values)), np.int64)
        for step, n_active in reversed(steps):
            indices = starts[:n_active] + step
            vectors[indices] = suffix_vectors[:n_active]
            suffix_vectors[:n_active] = self.vector[
                rows.values[indices], vectors[indices]
            ]
        for step, n_active in steps:
            indices = starts[:n_active] + step
            states[indices] = entry_states[:n_active]
            entry_states[:n_active] = self.state[
                rows.values[indices], vectors[indices], states[indices]
            ]
        return vectors, states

    def to_bytes(self) -> bytes:
        """Serialise a single segment for storage in a binary column."""
        columns = (
            self.vector[0],
            self.state[0],
            self.totals[0].reshape(-1, 2 * len(STATES)),
        )
        return np.column_stack(columns).astype("<i8").tobytes()

    @classmethod
    def from_bytes(cls, segments: list[bytes]) -> Self:
        """Deserialise a list of segments, each produced by ``to_bytes``."""
        cells = np.frombuffer(b"".join(segments), "<i8")
        cells = cells.reshape(len(segments), -1, 1 + 3 * len(STATES))
        vector, state, totals = np.split(cells, [1, 1 + len(STATES)], axis=2)
        return cls(vector[..., 0], state, totals.reshape(*state.shape, 2))


class BlockTables:
    """Precomputed transitions for every symbol and every block of ``block_length`` symbols."""

    def __init__(self, costs: EditCosts, block_length: int = 4):
        self._length = block_length
        self._single, self._choices, self._moves = _tabulate_symbols(costs)
        blocks = np.indices((_NUM_SYMBOLS,) * block_length).reshape(block_length, -1)
        self._blocks = reduce(
            Transitions.followed_by, (self._single[symbols] for symbols in blocks)
        )

    def summarise(self, symbols: RaggedArray) -> list[bytes]:
        """Return the composed, serialised transitions for each row of symbols."""
        _, blocks = self._in_blocks(symbols)
        return [
            self._blocks[blocks[row]].joined().to_bytes() for row in range(len(blocks))
        ]

    def trace(
        self, symbols: RaggedArray, suffix_vectors: np.ndarray, entry_states: np.ndarray
    ) -> pa.StructArray:
        """Return each row's minimum edit ``cost`` and the ``moves`` applied at each symbol."""
        padded, blocks = self._in_blocks(symbols)
        block_boundaries = self._blocks.walk(blocks, suffix_vectors, entry_states)
        costs = self._blocks.totals[blocks.values, *block_boundaries, 0]
        block_symbols = RaggedArray(
            padded, np.arange(len(blocks.values) + 1) * self._length
        )
        move_ids = self._choices[
            padded, *self._single.walk(block_symbols, *block_boundaries)
        ]
        moves = self._moves.take(move_ids[padded != _PADDING])
        row_moves = pa.ListArray.from_arrays(symbols.offsets.astype(np.int32), moves)
        row_costs = RaggedArray(costs.astype(np.int64), blocks.offsets).sums()
        return pa.StructArray.from_arrays([row_costs, row_moves], ["cost", "moves"])

    def _in_blocks(self, symbols: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Pad each row to a whole number of blocks and return the padded symbols and block ids."""
        n_blocks = -(-symbols.sizes // self._length)
        padded = np.full(n_blocks.sum() * self._length, _PADDING)
        _, positions = expand_ranges(
            (np.cumsum(n_blocks) - n_blocks) * self._length, symbols.sizes
        )
        padded[positions] = symbols.values
        digits = padded.reshape(-1, self._length).T
        return padded, RaggedArray.of(
            np.ravel_multi_index(digits, (_NUM_SYMBOLS,) * self._length), n_blocks
        )


def _tabulate_symbols(costs: EditCosts) -> tuple[Transitions, np.ndarray, pa.Array]:
    """Return the per-symbol transitions, each transition's move id, and the moves for each id."""

    def step_backward(
        symbol: int, suffix_vector: tuple[int, ...]
    ) -> tuple[tuple[int, ...], list]:
        suffix_costs = (0,) * len(STATES) if symbol == END else suffix_vector
        best = [
            min(
                (cost + suffix_costs[next_state], moves, next_state, cost)
                for moves, cost, next_state in options
            )
            for options in (
                _iter_edit_options(symbol, state, costs) for state in STATES
            )
        ]
        return tuple(option[0] - min(best)[0] for option in best), [
            option[1:] for option in best
        ]

    # Breadth-first search: the list grows during iteration until no symbol yields a new vector.
    vectors = [step_backward(END, ())[0]]
    move_ids = {}
    previous_vector_ids = []
    cells = []
    for suffix_vector in vectors:
        for symbol in range(_NUM_SYMBOLS):
            previous_vector, best_options = step_backward(symbol, suffix_vector)
            if previous_vector not in vectors:
                vectors.append(previous_vector)
            previous_vector_ids.append(vectors.index(previous_vector))
            for moves, next_state, cost in best_options:
                n_turns = sum(edit != "D" for edit, _ in moves)
                cells.append(
                    (
                        move_ids.setdefault(moves, len(move_ids)),
                        next_state,
                        cost,
                        n_turns,
                    )
                )
    vector = np.array(previous_vector_ids, np.int16).reshape(-1, _NUM_SYMBOLS).T
    table = (
        np.array(cells, np.int16)
        .reshape(*vector.T.shape, len(STATES), -1)
        .swapaxes(0, 1)
    )
    transitions = Transitions(vector, table[..., 1], table[..., 2:])
    return transitions, table[..., 0], pa.array(map(list, move_ids), _MOVES_TYPE)


def _iter_edit_options(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[Moves, int, int]]:
    """Yield the (edit, role) moves, cost and next state of each way to handle a symbol.

    At most two insertions are tried, since a third would return to the same state as the first.
    """
    if symbol == _PADDING:
        yield (), 0, state
        return
    role_initial = ("", *ROLE_INITIALS)[symbol % TRUNCATED]
    keep_cost = costs.truncated if symbol >= TRUNCATED else 0
    if symbol < DISCARD and role_initial == "s" and state == START:
        yield (("K", None),), keep_cost, _INSTRUCTED
    insertions: Moves = ()
    while len(insertions) < 3:
        expected_role, next_state = (
            ("assistant", _ANSWERED) if state == _ASKED else ("user", _ASKED)
        )
        insert_cost = len(insertions) * costs.insert
        if symbol != END:
            yield (*insertions, ("D", None)), insert_cost + costs.delete, state
        elif state in (START, _ANSWERED):
            yield insertions, insert_cost, state
        if symbol < DISCARD and role_initial == expected_role[0]:
            yield (*insertions, ("K", None)), insert_cost + keep_cost, next_state
        elif symbol < DISCARD:
            yield (
                *insertions,
                ("R", expected_role),
            ), insert_cost + keep_cost + costs.rerole, next_state
        insertions = (*insertions, ("I", expected_role))
        state = next_state
