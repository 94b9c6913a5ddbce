"""Group spelling variants in a corpus under their canonical forms using a permuterm index.

Each word is marked with a terminator and rotated to every position. In the rotation that ends on an
edited character, the unchanged characters form a prefix. Partitioning by that prefix therefore
groups the words that differ only in this character with the word that omits it. One scan of each
window partition gives every word its neighbour count and most frequent neighbour in that partition.

Regardless of the corpus, a partition holds at most one word per letter of the alphabet plus one,
and its pairs are never enumerated. Occurrences are pre-aggregated before any shuffle, so a frequent
word is a single row.
"""

import hashlib
import itertools
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    length,
    lit,
    nth_value,
    regexp_extract_all,
    transform,
    translate,
    zeroifnull,
)

from idlewatch.llm.text import or_empty
from idlewatch.operators.joins import sized_join
from idlewatch.operators.ranking import running_totals
from idlewatch.session import materialize_compacted, materialize

TERMINATOR = " "

# A word's rotations take space quadratic in its length. Prefixes longer than this are replaced by
# digests of their two sides. The combined digests exceed this limit, so they cannot collide with a
# literal prefix.
_LITERAL_CHARS = 64
_DIGEST_BYTES = _LITERAL_CHARS // 4
_ROTATION_SCHEMA = "rank bigint, is_whole boolean, prefix string, opens_run boolean"
_ROTATIONS_PER_BATCH = 4096


@dataclass(frozen=True)
class VariantRule:
    """Criteria for extracting words and for treating one word as a variant of another."""

    # A word is a maximal run of these characters, with A-Z lowercased.
    letters: str = r"[A-Za-zÀ-ÿ]"
    # Shorter words are too often one edit from an unrelated word, and rarer ones are noise.
    min_length: int = 7
    min_count: int = 2
    # Minimum ratio of a canonical form's frequency to its variant's.
    dominance: float = 10

    def __post_init__(self):
        if self.min_length < 1 or self.min_count < 1 or self.dominance <= 1:
            raise ValueError(
                "min_length and min_count must be positive, and dominance above 1"
            )


def word_occurrences(docs: DataFrame, rule: VariantRule = VariantRule()) -> DataFrame:
    """Return a row of ``doc_id`` and ``word`` for each occurrence that meets the minimum length.

    Null or empty text yields no rows. Duplicate rows and rows with a null id are counted normally.
    """
    word_pattern = f"{rule.letters}{{{rule.min_length},}}+"
    matches = regexp_extract_all(or_empty("text"), lit(word_pattern), 0)
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    words = transform(matches, lambda word: translate(word, upper, lower))
    return docs.select("doc_id", explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the minimum length and count.

    ``n`` is the word's count and ``n_near`` is the number of qualifying words at Levenshtein
    distance 1. The most frequent of them, with ties broken by code point order, becomes its
    ``form``, with count ``form_n``, if it meets the dominance ratio; otherwise both are null.
    ``root`` is the end of the chain of forms, which may be the word itself.

    Words may have any length. Nulls and entries containing a space are ignored.
    """
    vocabulary = rank_words(occurrences, rule)
    neighbour_stats = (
        find_neighbourhoods(vocabulary)
        .groupBy("rank")
        .agg(F.sum("n_near").alias("n_near"), F.min("commonest").alias("form_rank"))
    )
    words = materialize_compacted(
        vocabulary.join(neighbour_stats.hint("shuffle_hash"), "rank", "left")
    )
    forms = vocabulary.where(col("n") >= rule.dominance * rule.min_count).selectExpr(
        "rank AS form_rank", "word AS form", "n AS form_n"
    )
    links = words.where("form_rank IS NOT NULL").select("rank", "n", "form_rank")
    candidates = sized_join(links, forms, ["form_rank"], col("rank"))
    variants = candidates.where(col("form_n") >= rule.dominance * col("n")).drop("n")

    # Each step to a form multiplies the count by at least the dominance, which bounds chain length.
    max_count = vocabulary.agg(F.max("n")).first()[0] or rule.min_count
    max_chain_length = math.log(max_count / rule.min_count, rule.dominance) + 1e-9
    roots = _with_roots(variants, int(max_chain_length))
    return words.join(roots.hint("shuffle_hash"), "rank", "left").select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        "form_n",
    )


def rank_words(occurrences: DataFrame, rule: VariantRule = VariantRule()) -> DataFrame:
    """Return each qualifying ``word``, its count ``n`` and ``rank`` by descending count, then word."""
    word = col("word")
    counts = (
        occurrences.where(
            (length(word) >= rule.min_length) & ~word.contains(TERMINATOR)
        )
        .groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= rule.min_count)
    )
    return materialize_compacted(
        running_totals(
            materialize_compacted(counts), [], [desc("n"), "word"], rank=lit(1)
        )
    )


def find_neighbourhoods(vocabulary: DataFrame) -> DataFrame:
    """Return a row for each word of ``rank_words`` and each rotation prefix it shares with another.

    ``prefix`` identifies the partition and ``rank`` the word. ``commonest`` is the rank of its most
    frequent neighbour in the partition. ``n_near`` counts each neighbour in exactly one partition.
    """
    prefix_window = Window.partitionBy("prefix").orderBy("rank")
    prefix_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = generate_rotations(vocabulary).withColumns(
        {
            "words": count("*").over(prefix_window),
            "shorter": count_if("is_whole").over(prefix_window),
            "insertions": count_if("opens_run").over(prefix_window),
            "first": first("rank").over(prefix_window),
            "second": nth_value("rank", 2).over(prefix_window),
        }
    )
    return with_stats.where("words > 1").selectExpr(
        "prefix",
        "rank",
        "if(is_whole, insertions, words - 1 - if(opens_run, 0, shorter)) AS n_near",
        "if(rank = first, second, first) AS commonest",
    )


def generate_rotations(vocabulary: DataFrame) -> DataFrame:
    """Generate every rotation of every word as a ``prefix``, with and without its last letter.

    Deleting any letter in a run of identical letters gives the same word; ``opens_run`` marks the
    first letter of the run.
    """
    entries = vocabulary.selectExpr(
        "rank",
        "word",
        "length(word) AS letters",
        "explode(array(false, true)) AS is_whole",
    ).withColumn("chars", expr("letters + int(is_whole)"))
    is_literal = col("chars") <= _LITERAL_CHARS
    literal = (
        entries.where(is_literal)
        .withColumn("ring", concat("word", lit(TERMINATOR), "word"))
        .withColumn("place", expr("explode(sequence(1, chars))"))
        .selectExpr(
            "rank",
            "is_whole",
            "substr(ring, place + int(NOT is_whole), chars) AS prefix",
            "NOT is_whole AND substr(ring, place, 1) != substr(ring, place + letters, 1)"
            " AS opens_run",
        )
    )
    long_words = entries.where(~is_literal).select("rank", "is_whole", "word")
    return (
        literal
        if long_words.isEmpty()
        else literal.union(
            long_words.mapInArrow(_hash_long_rotations, _ROTATION_SCHEMA)
        )
    )


def _hash_long_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the rotations of long words in time and space linear in the word length."""

    def iter_prefix_digests(text: str) -> Iterator[bytes]:
        hasher = hashlib.blake2b(digest_size=_DIGEST_BYTES)
        for char in itertools.chain([""], text):
            hasher.update(char.encode())
            yield hasher.digest()

    def rotate(rank: int, is_whole: bool, word: str) -> Iterator[dict]:
        suffix_digests = bytearray()
        n_chars = len(word) + is_whole
        for digest in iter_prefix_digests(word[::-1]):
            suffix_digests += digest
        for position, prefix_digest in zip(range(n_chars), iter_prefix_digests(word)):
            end = (n_chars - position) * _DIGEST_BYTES
            prefix = f"{suffix_digests[end - _DIGEST_BYTES : end].hex()}{TERMINATOR}{prefix_digest.hex()}"
            opens_run = not is_whole and (
                position == 0 or word[position] != word[position - 1]
            )
            yield {
                "rank": rank,
                "is_whole": is_whole,
                "prefix": prefix,
                "opens_run": opens_run,
            }

    rows = (
        row
        for batch in batches
        for entry in batch.to_pylist()
        for row in rotate(**entry)
    )
    return map(
        pa.RecordBatch.from_pylist, itertools.batched(rows, _ROTATIONS_PER_BATCH)
    )


def _with_roots(variants: DataFrame, max_chain_length: int) -> DataFrame:
    """Add ``root`` by pointer jumping: each pass doubles the number of links followed."""
    roots = variants.selectExpr("*", "form_rank AS root_rank", "form AS root")
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        roots = materialize(roots)
        pointers = roots.selectExpr(
            "rank AS root_rank", "struct(root_rank, root) AS onward"
        )
        next_hops = materialize(
            pointers.join(roots.select("root_rank").distinct(), "root_rank")
        )
        joined = sized_join(roots, next_hops, ["root_rank"], col("rank"), "left")
        updates = {
            name: coalesce(f"onward.{name}", name) for name in ("root_rank", "root")
        }
        roots = joined.withColumns(updates).drop("onward")
    return roots
