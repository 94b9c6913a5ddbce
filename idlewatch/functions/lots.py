"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike ``rand`` and ``sample``, they do not change with partitioning, row order or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def lot(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts or seeds give independent values."""
    key_hash = xxhash64(lit(salt), lit(seed), *key_cols)
    return shiftrightunsigned(key_hash, 11) / float(2**53)
