"""Explode documents into lines and remove selected lines.

Lines are selected using narrow rows of hashes and positions, then matched to the documents in a
single join. Exploded line text is never shuffled, and rebuilding a document needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from idlewatch.llm.documents import Join, document_key, screened_join, with_findings
from idlewatch.llm.text import let, lines


def explode_lines(docs: DataFrame, **columns: Column) -> DataFrame:
    """Return a row per line with the ``document`` key, given columns, ``position`` and ``line``."""
    keyed = docs.select(
        document_key(), "text", *(c.alias(name) for name, c in columns.items())
    )
    return keyed.select(
        "document", *columns, posexplode(lines("text")).alias("position", "line")
    )


def remove_lines(
    docs: DataFrame, to_remove: DataFrame, join: Join = screened_join
) -> DataFrame:
    """Remove the lines in ``to_remove``, keyed by ``document`` and ``position``, from ``text``.

    Adds ``removed_lines``, which lists them in order with their other columns. The remaining lines
    are joined with newlines. A text with no removals is unchanged, even if it is null.
    """
    removals = to_remove.select("position", *to_remove.drop("position").columns)
    removed = col("removed_lines")

    def rebuild_text(all_lines: Column) -> Column:
        kept_idx = array_except(
            sequence(lit(0), size(all_lines) - 1), removed["position"]
        )
        return array_join(
            transform(kept_idx, lambda position: all_lines[position]), "\n"
        )

    text = when(size(removed) == 0, col("text")).otherwise(
        let(lines("text"), rebuild_text)
    )
    return with_findings(docs, "removed_lines", removals, join).withColumn("text", text)
