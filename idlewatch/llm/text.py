"""Column expressions for working with words and lines."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    transform,
)

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def has_word(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return or_empty(text).rlike(WORD)


def lines(text: Column | str) -> Column:
    """Split the text on line feeds; empty text yields one empty line."""
    return split(or_empty(text), "\n")
