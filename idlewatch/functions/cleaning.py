"""Parse the scanner's text cells, such as ``13,7 V``, into numbers.

The functions operate on an array of all cells in a row. The query plan then holds one copy of the
rules instead of one per sensor, which speeds up both planning and execution.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, transform, when

# Units that the scanner appends to readings. " m" comes last because it is a prefix of " mbar".
UNITS = (" °C", " %", " V", " mbar", " rpm", " m")
# Cleaned cell values that indicate a missing reading.
MISSING_TOKENS = ("", "N/A", "nan")

_NULL_TOKEN = "(?i)null"
# The lookbehind keeps matching linear in cells with long runs of inner whitespace.
_PADDING = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"
# Stricter than a cast, which would also accept "1d", "0x1p3" and "inf".
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(expression: str) -> str:
    """Return SQL that replaces NaN and infinite values with null so that aggregates skip them."""
    return f"if(abs({expression}) < double('inf'), {expression}, null)"


def clean_cells(cells: Column) -> Column:
    """Strip null tokens, padding and units, convert decimal commas, and set missing cells to null."""
    stripped = transform(cells, _strip_cell)
    return transform(stripped, lambda text: when(~text.isin(*MISSING_TOKENS), text))


def parse_numbers(texts: Column) -> Column:
    """Parse each cleaned string as a double, or null if it is not a finite decimal number."""
    numbers = transform(
        texts, lambda text: when(text.rlike(_DECIMAL), text.try_cast("double"))
    )
    return transform(numbers, lambda number: when(F.abs(number) < float("inf"), number))


def _strip_cell(cell: Column) -> Column:
    text = regexp_replace(cell, _NULL_TOKEN, "")
    text = replace(text, lit(","), lit("."))
    text = regexp_replace(text, _PADDING, "")
    for unit in UNITS:
        text = replace(text, lit(unit))
    return text
