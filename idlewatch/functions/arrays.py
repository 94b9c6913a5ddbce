"""SQL expression builders for array operations that have no Spark built-in."""

from collections.abc import Callable, Iterable

FoldStep = Callable[[str, str], str]

_FOLD_CHUNK_SIZE = 32


def array_of(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def last_items(array: str, count: int) -> str:
    """Return SQL for the last ``count`` elements of an array, or all of them if it has fewer."""
    return f"slice({array}, greatest(size({array}) - {count} + 1, 1), {count})"


def fold(array: str, initial: str, merge: FoldStep) -> str:
    """Return SQL that folds an array from ``initial`` using ``merge(accumulator, element)``."""
    return f"aggregate({array}, {initial}, (state, item) -> {merge('state', 'item')})"


def running_folds(array: str, initial: str, merge: FoldStep) -> str:
    """Return SQL for the inclusive prefix scan (cumulative ``fold``) of a non-empty array.

    Appending to an array copies it, so the scan runs in small chunks: it first computes the
    accumulator at the start of each chunk, then scans within each chunk.
    """
    chunks = f"transform(sequence(1, size({array}), {_FOLD_CHUNK_SIZE}), i -> slice({array}, i, {_FOLD_CHUNK_SIZE}))"
    initial_states = _scan_left(
        chunks, initial, lambda acc, chunk: fold(chunk, acc, merge)
    )
    chunk_scan = _scan_left("piece", "origin", merge)
    scanned_chunks = f"zip_with({chunks}, {initial_states}, (piece, origin) -> slice({chunk_scan}, 2, {_FOLD_CHUNK_SIZE}))"
    return f"flatten(array_compact({scanned_chunks}))"


def _scan_left(array: str, initial: str, merge: FoldStep) -> str:
    next_state = merge("element_at(done, -1)", "entry")
    return f"aggregate({array}, array({initial}), (done, entry) -> array_append(done, {next_state}))"
