"""Scanner timestamp helpers. Values are timezone-naive and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trim, when

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})? *+\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]``; return null for other formats and invalid dates."""
    return when(text.rlike(_TIMESTAMP_PATTERN), trim(text).try_cast("timestamp_ntz"))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (timestamp - expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros
