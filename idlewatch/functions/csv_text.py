"""Decode and parse CSV file contents stored in a column.

Spark's CSV reader assumes one header and one encoding per directory and does not keep record
numbers. Scanner logs vary in both header and encoding, and record order is their only time axis.

All patterns use possessive quantifiers: they run in linear time and constant stack on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    concat,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Each record is a single column value. Spark limits values to 2 GB, and splitting one uses several
# times its size in memory.
MAX_RECORD_BYTES = 1 << 28
EXCERPT_CHARS = 80

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# A quote is special only at the start of a field; anything after the closing quote is plain text.
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_RECORD_END = r"(?:\r?\n|\z)"
# A record with at most %s fields after the first, followed by any number of empty fields.
_RECORD = rf'{_FIELD}(?:,{_FIELD}){{0,%s}}+(?:,(?:"")?+)*+'


def is_utf8(content: Column) -> Column:
    """Check whether the entire content is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def encoding_name(is_valid_utf8: Column) -> Column:
    """Return ``utf-8`` if the file is valid UTF-8, otherwise ``latin-1``."""
    return when(is_valid_utf8, "utf-8").otherwise("latin-1")


def decode(
    content: Column, encoding: Column, opens_file: Column | bool = True
) -> Column:
    """Decode a file or a chunk of its lines, stripping the byte-order mark at the file's start."""
    text = content.cast("string")
    return (
        when(encoding == "latin-1", F.decode(content, "ISO-8859-1"))
        .when(text.startswith(BYTE_ORDER_MARK) & opens_file, substr(text, lit(2)))
        .otherwise(text)
    )


def first_record(text: Column) -> Column:
    """Return the first non-empty record, including quoted line breaks, or null if there is none."""
    pattern = rf"\A(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+){_RECORD_END}"
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def split_records(text: Column, n_fields: Column) -> Column:
    """Split a file into ordered records, skipping empty lines and preserving quoted line breaks.

    At the first record that fails ``is_well_formed``, the remaining text becomes the last element.
    """
    pattern = format_string(rf"(?s)\G({_RECORD}|.++){_RECORD_END}", n_fields - 1)
    return array_remove(regexp_extract_all(text, pattern, 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(fields, _unquote)


def is_well_formed(record: Column, n_fields: Column) -> Column:
    """Check that every quote is closed and all fields after the first ``n_fields`` are empty."""
    # Unlike rlike, regexp_instr caches the compiled pattern between records.
    return regexp_instr(record, format_string(rf"\A{_RECORD}\z", n_fields - 1)) == 1


def flaw(defect: Column, record_no: Column, record: Column) -> Column:
    """Build an error struct of defect, record number and excerpt; ``min`` picks the first error."""
    excerpt = regexp_extract(record, rf"\A[^\r\n]{{0,{EXCERPT_CHARS}}}", 0).alias(
        "excerpt"
    )
    return struct(
        defect.alias("defect"), record_no.cast("long").alias("record_no"), excerpt
    )


def pad_or_truncate(fields: Column, n_fields: Column) -> Column:
    """Truncate or null-pad ``fields`` to exactly ``n_fields`` elements."""
    padding = array_repeat(lit(None).cast("string"), n_fields - size(fields))
    return F.slice(concat(fields, padding), 1, n_fields)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)
