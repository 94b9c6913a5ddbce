"""Deduplicate a stream with a few bytes of state per row, however late duplicates arrive.

The streaming state consists of Bloom filters, which identify nearly all new rows without a lookup.
The remaining rows are checked exactly against the ledger, a stored table of all processed keys.

A duplicate matches its original in every column, so the filters are partitioned by arrival day.
A batch therefore rewrites only the filters for its own days and reads only those days of the ledger.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from idlewatch.functions import clock
from idlewatch.operators.joins import broadcast_if_small
from idlewatch.sources.store import Store, Table
from idlewatch.streaming.repeats import drop_local_duplicates
from idlewatch.streaming.runner import Changes, build_store_writer

ARRIVAL_DAY_COLUMN = "arrival_day"

_MILLIS_PER_DAY = 86_400_000
# These values give a full filter layer a false positive rate of about 1 in 1,700.
_BITS_PER_KEY, _PROBES = 16, 8
_FIRST_LAYER_CAPACITY = 64


def build_deduplicating_store_writer(
    stream_df: DataFrame,
    folder: str,
    compute_changes: Callable[[DataFrame, Store], Changes],
    ledger: Table,
    key_columns: Sequence[str],
    horizon: str | None = None,
    chosen_from: DataFrame | None = None,
) -> DataStreamWriter:
    """Wrap ``build_store_writer`` so that ``compute_changes`` receives only rows with unseen keys.

    ``compute_changes`` must append at least their key and ``ARRIVAL_DAY_COLUMN`` to ``ledger``.

    A ``horizon`` such as ``"7 days"`` bounds the state by evicting filters once their day is that
    far behind the stream. Rows for expired days are still processed, but all need a ledger lookup.

    Updating the filters evaluates ``stream_df`` a second time. If that is expensive, pass the
    stream it was derived from as ``chosen_from``, and the filters use that stream's keys instead.
    """
    key_hash = xxhash64(*key_columns)

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        candidates = (
            batch_df.where("suspect IS NOT NULL")
            .select(ARRIVAL_DAY_COLUMN, "suspect")
            .distinct()
        )
        new_rows = (
            batch_df.where("suspect IS NULL")
            .drop("suspect")
            .dropDuplicates(list(key_columns))
        )
        lookup_days = (
            []
            if store.is_new
            else [
                day
                for (day,) in candidates.select(ARRIVAL_DAY_COLUMN).distinct().collect()
            ]
        )
        if lookup_days:
            ledger_rows = (
                store.read(ledger)
                .where(col(ARRIVAL_DAY_COLUMN).isin(lookup_days))
                .withColumn("suspect", key_hash)
            )
            duplicates = ledger_rows.join(
                broadcast_if_small(candidates),
                [ARRIVAL_DAY_COLUMN, "suspect"],
                "left_semi",
            )
            new_rows = new_rows.join(
                duplicates.select(*key_columns), list(key_columns), "left_anti"
            )
        return compute_changes(new_rows, store)

    arrival_day = unix_date(col("received_at").cast("date")).alias(ARRIVAL_DAY_COLUMN)
    shard = pmod(F.hash("suspect"), Store(stream_df.sparkSession, folder).buckets)
    hashes = (chosen_from or stream_df).select(
        arrival_day, "received_at", key_hash.alias("suspect")
    )
    sharded_hashes = drop_local_duplicates(
        hashes, [ARRIVAL_DAY_COLUMN, "suspect"]
    ).withColumn("shard", shard)
    candidates = _find_duplicate_candidates(sharded_hashes, horizon)
    combined_stream = stream_df.select("*", arrival_day).unionByName(
        candidates, allowMissingColumns=True
    )
    return build_store_writer(combined_stream, folder, process_batch)


class BloomFilter:
    """A scalable Bloom filter for 64-bit hashes. Each new layer is twice the size of the last."""

    def __init__(self, count: int = 0, bits: bytes = b""):
        self.count = count
        self.bits = np.frombuffer(bits, np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with no false negatives and rare false positives."""
        found = np.zeros(len(hashes), bool)
        for layer in range(self._layers()):
            positions = _compute_bit_positions(hashes, np.array(layer))
            found |= (self.bits[positions >> 3] >> (positions & 7) & 1).all(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes, which must not already be in the filter."""
        ordinals = np.arange(self.count, self.count + len(hashes))
        positions = _compute_bit_positions(
            hashes, np.log2(ordinals // _FIRST_LAYER_CAPACITY + 1).astype(np.int64)
        )
        self.count += len(hashes)
        num_bytes = (
            (2 ** self._layers() - 1) * _FIRST_LAYER_CAPACITY * _BITS_PER_KEY // 8
        )
        self.bits = np.pad(self.bits, (0, num_bytes - len(self.bits)))
        np.bitwise_or.at(
            self.bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8)
        )

    def _layers(self) -> int:
        return (-(-self.count // _FIRST_LAYER_CAPACITY)).bit_length()


def _compute_bit_positions(hashes: np.ndarray, layers: np.ndarray) -> np.ndarray:
    first_layer_size = _FIRST_LAYER_CAPACITY * _BITS_PER_KEY
    layer_sizes = first_layer_size << layers[..., None]
    probes = np.arange(_PROBES)
    start = hashes[:, None] & 0xFFFFFFFF
    stride = hashes[:, None] >> 32 | 1
    return layer_sizes - first_layer_size + (start + probes * stride) % layer_sizes


def _find_duplicate_candidates(
    sharded_hashes: DataFrame, horizon: str | None
) -> DataFrame:
    """Return the arrival day and key hash (``suspect``) of rows that may be duplicates."""

    def probe_and_update_filter(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ):
        day_end_ms = (int(group_key[0]) + 1) * _MILLIS_PER_DAY
        is_expired = bool(horizon) and day_end_ms <= state.getCurrentWatermarkMs()
        bloom_filter = BloomFilter(*state.get) if state.exists else BloomFilter()
        candidates = []
        for batch in batches:
            hashes = np.unique(batch["suspect"].to_numpy(np.int64))
            is_candidate = bloom_filter.may_hold(hashes) | is_expired
            bloom_filter.add(hashes[~is_candidate])
            candidates += hashes[is_candidate].tolist()
        if is_expired:
            state.remove()
        else:
            state.update((bloom_filter.count, bloom_filter.bits.tobytes()))
            if horizon:
                state.setTimeoutTimestamp(day_end_ms)
        if candidates:
            yield pd.DataFrame(
                {ARRIVAL_DAY_COLUMN: group_key[0], "suspect": candidates}
            )

    timeout = (
        GroupStateTimeout.EventTimeTimeout if horizon else GroupStateTimeout.NoTimeout
    )
    if horizon:
        # Spark drops rows behind the watermark, so emit each row twice: a timestamped copy that
        # only advances the watermark, and a copy with a null event time that continues downstream.
        arrival_time = timestamp_micros(clock.to_micros(col("received_at")))
        exploded_hashes = sharded_hashes.withColumn(
            "arrival", explode(array(arrival_time, lit(None)))
        )
        sharded_hashes = exploded_hashes.withWatermark("arrival", horizon).where(
            "arrival IS NULL"
        )
    grouped_hashes = sharded_hashes.drop("received_at").groupBy(
        ARRIVAL_DAY_COLUMN, "shard"
    )
    return grouped_hashes.applyInPandasWithState(
        probe_and_update_filter,
        f"{ARRIVAL_DAY_COLUMN} int, suspect bigint",
        "count bigint, bits binary",
        "update",
        timeout,
    )
