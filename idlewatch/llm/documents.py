"""Document keys and helpers for joining per-document results back to the source rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from idlewatch.operators.joins import broadcast_if_small, fits_broadcast
from idlewatch.session import materialize

# Size of the broadcast Bloom filter in 64-bit words. It is ineffective above 16 keys per word.
_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 16
_BITS_PER_KEY = 3

Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def document_key() -> Column:
    """Return a null-safe join key built from ``doc_id`` and a hash of ``text``.

    Duplicate rows share a key; rows with different text do not, even if their ids match or are null.
    """
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text")
    return struct(*fields).alias("document")


def document_count_key(deduplicate_by_text: bool) -> Column:
    """Return the key for counting distinct documents: the text hash or the full ``document``."""
    return col("document.text" if deduplicate_by_text else "document")


def left_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Left join, broadcasting ``lookup`` if it is small. Assumes the join key is not skewed."""
    return rows.join(broadcast_if_small(lookup), key, "left")


def screened_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Variant of ``left_join`` for large rows that are cheap to scan twice and rarely match.

    If ``lookup`` is too large to broadcast, a Bloom filter on its first key column is broadcast
    instead. Rows rejected by the filter skip the shuffle.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, "left")
    if lookup.count() > _KEYS_PER_WORD * _FILTER_WORDS:
        return rows.join(lookup, key, "left")
    word_col, bits_col = (f"{name}_{uuid.uuid4().hex}" for name in ("word", "bits"))
    word_idx = pmod(xxhash64(key[0]), _FILTER_WORDS).alias(word_col)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, `{key[0]}`))" for seed in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = materialize(
        lookup.groupBy(word_idx).agg(bit_or(mask).alias(bits_col))
    )
    probed = rows.select("*", word_idx).join(broadcast(bloom_filter), word_col, "left")
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    joined = probed.where(may_match).drop(word_col, bits_col).join(lookup, key, "left")
    return joined.unionByName(
        probed.where(~may_match).drop(word_col, bits_col), allowMissingColumns=True
    )


def with_findings(
    docs: DataFrame, output_col: str, findings: DataFrame, join: Join = screened_join
) -> DataFrame:
    """Add ``output_col``, a sorted array of the distinct ``findings`` for each ``document``.

    The key is computed before the join, so the text is shuffled only if the findings are too large
    to broadcast and a downstream step needs the text.
    """
    finding = struct(*findings.drop("document").columns)
    key_col = f"key_{uuid.uuid4().hex}"
    findings_by_doc = findings.groupBy(col("document").alias(key_col)).agg(
        sort_array(collect_set(finding)).alias(output_col)
    )
    keyed = docs.drop(output_col).withColumn(key_col, document_key())
    joined = join(keyed, findings_by_doc, [key_col]).drop(key_col)
    return joined.withColumn(output_col, coalesce(output_col, array()))
