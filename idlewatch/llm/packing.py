"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Documents are hash-partitioned into groups of bounded size, each a representative sample of the
lengths, and each group is packed by one task. ``pack_tokens`` builds the sequences in that single
shuffle; ``pack_sequences`` only plans them, from ids and lengths.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from idlewatch.llm.kernels import RaggedArray, expand_ranges
from idlewatch.session import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece bigint, doc_offset bigint, n_tokens bigint,"
    " sequence_id bigint, sequence_offset bigint, sequence_tokens bigint, capacity bigint"
)
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, capacity bigint, n_tokens bigint, token_ids array<int>,"
    " doc_ids array<bigint>, doc_offsets array<bigint>, offsets array<bigint>"
)
_SEQUENCES_PER_BATCH = 16


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_span: float = 65_536,
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    Each has a fixed ``overhead``, and attention doubles the cost per token at ``attention_span``.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Assign rows of ``doc_id`` and ``n_tokens`` to sequences, given the ``costs`` per length.

    Only documents over the maximum length are split, into full-length pieces and a remainder. The
    result has one row per ``piece``: the ``n_tokens`` starting at ``doc_offset`` go to
    ``sequence_id`` at ``sequence_offset``. That sequence holds ``sequence_tokens`` and is padded
    to ``capacity``.

    A document with a null count or no tokens gets one empty, unassigned piece. Rows that share an
    id are deduplicated to the longest. Rows with a null id are dropped, since no sequence could
    reference them. Ties in piece length are broken by id.
    """
    costs = _validate_costs(costs)
    max_length = max(costs)
    total_tokens = greatest(F.max("n_tokens").cast("long"), lit(0))
    documents = (
        doc_lengths.where(col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(total_tokens.alias("total"))
    )
    last_piece = greatest(ceil(col("total") / max_length) - 1, lit(0))
    doc_offset = col("piece") * max_length
    pieces = materialize(
        documents.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
            "doc_id",
            "piece",
            doc_offset.alias("doc_offset"),
            least(col("total") - doc_offset, lit(max_length)).alias("n_tokens"),
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bins, offsets, loads = best_fit(group["n_tokens"].to_pylist(), costs)
        capacities = np.array(
            [cheapest_length(load, costs) for load in loads], np.int64
        )
        placement = {
            "sequence_id": (group["group"][0].as_py() << 32) + np.array(bins, np.int64),
            "sequence_offset": np.array(offsets, np.int64),
            "sequence_tokens": np.array(loads, np.int64)[bins],
            "capacity": capacities[bins],
        }
        piece_table = group.drop_columns("group")
        return pa.table(
            dict(zip(piece_table.column_names, piece_table.columns)) | placement
        )

    non_empty = pieces.where("n_tokens > 0")
    n_groups = max(math.ceil(non_empty.count() / group_pieces), 1)
    with_group = non_empty.withColumn(
        "group", pmod(xxhash64("doc_id", "piece"), n_groups)
    )
    packed = with_group.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    return packed.unionByName(pieces.where("n_tokens = 0"), allowMissingColumns=True)


def pack_tokens(
    encoded: DataFrame,
    groups: int,
    costs: Mapping[int, float] | None = None,
    padding: int = 0,
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``token_ids`` into sequences, given the ``costs`` per length.

    A sequence's ``token_ids`` holds ``n_tokens`` tokens, padded to ``capacity``. For each piece,
    ``doc_ids`` gives the source document, ``doc_offsets`` the start in that document, and
    ``offsets`` the start in the sequence, which a trainer uses to build the attention mask.

    Token ids are computed and shuffled only once, so the number of ``groups`` must be chosen up
    front, such that one group fits in a task. Documents over the maximum length are split, and
    their pieces are spread across groups. Duplicate rows and rows with a null id are packed too.
    Rows with null or empty ``token_ids`` are dropped. Ties in piece length are broken by id.
    """
    costs = _validate_costs(costs)

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "lot")]
        group = group.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, offsets, loads = map(
            np.array, best_fit(group["n_tokens"].to_pylist(), costs)
        )
        assigned = group.append_column("bin", [bins]).append_column("offset", [offsets])
        bin_order = np.argsort(bins, kind="stable")
        batch_starts = np.searchsorted(
            bins[bin_order], range(0, len(loads), _SEQUENCES_PER_BATCH)
        )
        batches = (
            assigned.take(indices) for indices in np.split(bin_order, batch_starts[1:])
        )
        return pa.Table.from_batches(
            [_build_sequences(batch, costs, padding) for batch in batches]
        )

    max_length = max(costs)
    pieces = (
        encoded.where("size(token_ids) > 0")
        .selectExpr(
            "bigint(doc_id) AS doc_id",
            f"inline(transform(sequence(0L, size(token_ids) - 1, {max_length}), at ->"
            f" struct(at AS doc_offset, slice(token_ids, int(at) + 1, {max_length}) AS ids)))",
        )
        .withColumns(
            {"n_tokens": F.size("ids"), "lot": xxhash64("doc_id", "doc_offset", "ids")}
        )
    )
    with_group = pieces.withColumn("group", pmod("lot", groups).cast("int"))
    return (
        with_group.repartitionById(groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order and return each item's bin and offset, and each bin's load.

    Each item goes to the open bin, of any length, that it leaves with the least free space. If none
    fits, a new bin is opened at the length with the lowest cost per token still available to fill it.
    """
    bins, offsets, loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_idx = bisect.bisect_left(free_spaces, size)
        if best_idx < len(free_spaces):
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_idx]
        else:
            _, free_space = min(
                (cost / min(n, remaining_tokens), n)
                for n, cost in costs.items()
                if n >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            if not bins_by_free_space[free_space - size]:
                bisect.insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets, loads


def cheapest_length(load: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest sequence length that fits ``load``, used to downsize a finished bin."""
    return min((cost, length) for length, cost in costs.items() if length >= load)[1]


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    return costs


def _build_sequences(
    pieces: pa.Table, costs: Mapping[int, float], padding: int
) -> pa.RecordBatch:
    """Build padded sequences from pieces, which must be sorted by ``bin`` and ``offset``."""
    sizes, offsets = (pieces[name].to_numpy() for name in ("n_tokens", "offset"))
    bins, bin_starts, bin_indices = np.unique(
        pieces["bin"], return_index=True, return_inverse=True
    )
    loads = np.add.reduceat(sizes, bin_starts, dtype=np.int64)
    capacities = np.array([cheapest_length(load, costs) for load in loads], np.int64)
    token_ids = RaggedArray.of(np.full(capacities.sum(), padding, np.int32), capacities)
    _, positions = expand_ranges(token_ids.offsets[bin_indices] + offsets, sizes)
    token_ids.values[positions] = pc.list_flatten(pieces["ids"]).fill_null(padding)
    list_offsets = np.append(bin_starts, len(pieces)).astype(np.int32)
    columns = {
        "sequence_id": (pieces["group"][0].as_py() << 32) + bins,
        "capacity": capacities,
        "n_tokens": loads,
        "token_ids": token_ids.to_arrow(),
    }
    for name in ("doc_id", "doc_offset", "offset"):
        columns[f"{name}s"] = pa.ListArray.from_arrays(
            list_offsets, pieces[name].combine_chunks()
        )
    return pa.record_batch(columns)
