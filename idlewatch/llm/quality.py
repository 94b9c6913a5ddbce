"""Quality rules: remove per-host boilerplate lines and reject documents with too little text left.

Menus, footers and notices repeat across the pages of a host, so boilerplate is detected by a line's
document frequency within its host. This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count_distinct,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from idlewatch.llm.documents import document_count_key, left_join
from idlewatch.llm.line_edits import explode_lines, remove_lines
from idlewatch.llm.text import has_word, let, lines, or_empty, words
from idlewatch.operators.joins import sized_join
from idlewatch.session import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection."""

    # A document fails the base checks with too few words, or too many in repeated n-grams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if its document frequency within a host exceeds both limits.
    max_line_documents: int = 4
    max_line_share: float = 0.005
    copies_count_once: bool = False
    # A document is depleted if boilerplate removal leaves too few words, by count or by fraction.
    min_words_left: int = 25
    min_share_left: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: Column | str = "source",
) -> DataFrame:
    """Return every row of ``docs`` with boilerplate removed from ``text`` and a ``kept`` flag.

    Also adds the ``with_quality_metrics`` columns, computed on the original text, ``removed_lines``
    (position and word count of each), ``n_removed_words``, and the two rejection flags,
    ``base_failed`` and ``depleted``.

    Line comparison ignores case, whitespace and numeric values; blank lines are preserved.
    Documents with a null host are grouped as one host. Duplicate rows count once but are all
    returned, and rows with a null id are evaluated normally. Null or empty texts fail the minimum
    word count.
    """
    cleaned = remove_lines(
        with_quality_metrics(docs),
        find_boilerplate_lines(docs, thresholds, host),
        left_join,
    )
    n_words = col("n_words")
    n_removed = aggregate(
        "removed_lines.n_words", lit(0).cast("long"), lambda acc, n: acc + n
    )
    min_remaining = greatest(
        lit(thresholds.min_words_left), thresholds.min_share_left * n_words
    )
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    flagged = cleaned.withColumns(
        {
            "n_removed_words": n_removed,
            "base_failed": (n_words < thresholds.min_words) | is_repetitive,
            "depleted": (n_removed > 0) & (n_words - n_removed < min_remaining),
        }
    )
    return flagged.withColumn("kept", ~(col("base_failed") | col("depleted")))


def find_boilerplate_lines(
    docs: DataFrame, thresholds: QualityThresholds, host: Column | str
) -> DataFrame:
    """Return ``document``, ``position`` and ``n_words`` for lines too frequent on their host."""
    normalised = words(regexp_replace(lower("line"), "[0-9]+", "0"))
    hashed_lines = materialize(
        explode_lines(docs, host=xxhash64(host))
        .where(has_word("line"))
        .withColumn("words", normalised)
        .select(
            "document",
            "host",
            "position",
            xxhash64("host", "words").alias("line_hash"),
            size("words").alias("n_words"),
        )
    )
    doc_count = count_distinct(document_count_key(thresholds.copies_count_once))
    host_counts = hashed_lines.groupBy("host").agg(doc_count.alias("on_host"))
    line_counts = hashed_lines.groupBy("host", "line_hash").agg(
        doc_count.alias("with_line")
    )
    frequent_lines = sized_join(
        materialize(
            line_counts.where(col("with_line") > thresholds.max_line_documents)
        ),
        materialize(host_counts.where(col("on_host") > thresholds.max_line_documents)),
        ["host"],
        col("line_hash"),
    ).where(col("with_line") > thresholds.max_line_share * col("on_host"))
    frequent_hashes = materialize(frequent_lines.select("line_hash"))
    boilerplate = sized_join(
        hashed_lines, frequent_hashes, ["line_hash"], col("document")
    )
    return boilerplate.select("document", "position", "n_words")


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add per-document quality metrics without a shuffle.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by trigrams that occur more than once in the text).
    """

    def compute_metrics(text_words: Column) -> Column:
        non_blank_lines = F.filter(lines("text"), lambda line: has_word(line))
        values = (
            size(text_words),
            length(array_join(text_words, "")),
            regexp_count(or_empty("text"), lit(SYMBOLS)),
            let(non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))),
            when(
                size(text_words) > REPEAT_WINDOW, _count_repeated_words(text_words)
            ).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    # Use a generator so the metrics are computed once and cannot be inlined into a later filter.
    metrics = inline(transform(array(words("text")), compute_metrics))
    return docs.drop(*METRIC_COLUMNS).select("*", metrics)


def _count_repeated_words(text_words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(text_words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_positions(i: Column) -> Column:
            start = sorted_ngrams[i]["start"]
            return sequence(start, start + (REPEAT_WINDOW - 1))

        duplicate_indices = F.filter(
            sequence(lit(1), size(sorted_ngrams) - 1),
            lambda i: sorted_ngrams[i]["content"] == sorted_ngrams[i - 1]["content"],
        )
        positions = transform(
            duplicate_indices, lambda i: concat(get_positions(i - 1), get_positions(i))
        )
        return size(array_distinct(flatten(positions)))

    starts = sequence(lit(0), size(text_words) - REPEAT_WINDOW)
    return let(sort_array(transform(starts, hash_ngram)), count_covered_words)
