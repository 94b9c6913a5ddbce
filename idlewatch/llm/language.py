"""Language identification with hyperdimensional profiles.

Each letter maps to a random bipolar vector. A trigram binds three letter vectors by rotating each
by its position and multiplying them. Trigram vectors are bundled (summed) into text vectors, and
text vectors into language prototypes. Texts are classified by highest cosine similarity. Letter
vectors are hashes of the code point, so no alphabet or n-gram table is stored, and a model is one
vector per language.
"""

import itertools
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from idlewatch.llm.kernels import GOLDEN_GAMMA, changes, mix64, slice_by_text_size
from idlewatch.llm.saved_arrays import load_arrays, save_arrays

UNDETERMINED = "und"
# Cap the number of prototypes, since they are collected to the driver and broadcast.
MAX_LANGUAGES = 2000
_PREDICTION_SCHEMA = "doc_id bigint, lang_pred string, score double, margin double"
_DATASET = "language_profiles"
_NGRAM_ORDER = 3
_TRIGRAMS_PER_BATCH = 1024
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language names, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the profiles to ``folder``, replacing any existing ones."""
        save_arrays(
            spark,
            folder,
            _DATASET,
            languages=pa.array(self.languages, pa.string()),
            shape=np.array(self.prototypes.shape),
            prototypes=self.prototypes.ravel(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the most recently saved profiles from ``folder``."""
        saved = load_arrays(spark, folder, _DATASET)
        return cls(
            saved["languages"].tolist(), saved["prototypes"].reshape(saved["shape"])
        )


def fit_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Sum text vectors by ``lang``, pre-aggregating per partition to shuffle only partial sums.

    Rows with no language label or no letters are ignored. Duplicate rows are each counted.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")
    labelled = docs.where(col("lang").isNotNull()).select("lang", "text")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            langs = batch["lang"].dictionary_encode()
            vectors = bundle_text_vectors(
                batch["text"], langs.indices.to_numpy(), dimensions
            )
            for lang, vector in zip(langs.dictionary.to_pylist(), vectors):
                sums[lang] += vector.astype(np.int64)
        for lang, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [lang], "vector": [vector]})

    totals = (
        labelled.mapInArrow(aggregate_partition, "lang string, vector array<bigint>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    prototypes = totals["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageProfiles(totals["lang"].unique().to_pylist(), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, nearest language ``lang_pred`` and cosine similarity ``score``.

    ``margin`` is the score gap to the runner-up. Negative similarities are clipped to 0, and ties
    are broken by language name. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the profiles are empty. Predictions depend only on the text, so duplicate rows
    and rows with a null id are handled like any other.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = [*profiles.languages, UNDETERMINED]

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prototypes = broadcast_prototypes.value
        prototype_norms = np.linalg.norm(prototypes, axis=1)
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            vectors = bundle_text_vectors(
                batch["text"], np.arange(len(batch)), prototypes.shape[1]
            )
            scale = np.outer(np.linalg.norm(vectors, axis=1), prototype_norms)
            # The last column is "und": it ranks below valid cosines but above undefined ones.
            cosines = np.full((len(batch), len(labels)), -3.0)
            cosines[:, -1] = -2.0
            np.divide(
                vectors @ prototypes.T, scale, out=cosines[:, :-1], where=scale > 0
            )
            ranked = np.sort(np.pad(cosines, ((0, 0), (1, 0))).clip(0, 1), axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(labels).take(cosines.argmax(axis=1)),
                    "score": ranked[:, -1].round(9),
                    "margin": (ranked[:, -1] - ranked[:, -2]).round(9),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(predict_partition, _PREDICTION_SCHEMA)


def bundle_text_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text vectors for each zero-based group id.

    Each distinct trigram is bound once and weighted by the rounded square root of its count in a
    text, which stops repeated trigrams from dominating and keeps all sums integral. Very long texts
    are counted in chunks, which does not affect their vectors.
    """
    sums = np.zeros((group_ids.max() + 1, dimensions))
    offset = 0
    for batch in slice_by_text_size([pa.record_batch({"text": texts})], _SLICE_BYTES):
        chunk = batch["text"]
        is_long = len(chunk) == 1 and chunk.nbytes > _SLICE_BYTES
        stats = (
            _count_trigrams_chunked(chunk[0].as_py() or "")
            if is_long
            else _count_trigrams(chunk)
        )
        _add_trigrams(sums, group_ids[offset:], *stats)
        offset += len(chunk)
    return sums


def letter_hypervectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each character's random bit vector. A set bit means -1, so XOR is multiplication."""
    lanes = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_GAMMA
    hashes = mix64(mix64(code_points.astype(np.uint64))[:, None] + lanes)
    return np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the alphabet and parallel arrays of trigram id, text index and count, sorted by id."""
    alphabet, letters, text_idx = _encode_letters(texts)
    # Adjacent texts share a separator space; exclude trigrams that cross this boundary.
    is_valid = text_idx[1:-1] == text_idx[2:]
    trigrams = _encode_trigrams(letters, len(alphabet))
    pairs, counts = np.unique(
        (trigrams * len(texts) + text_idx[2:])[is_valid], return_counts=True
    )
    return alphabet, *np.divmod(pairs, len(texts)), counts


def _count_trigrams_chunked(text: str) -> tuple[np.ndarray, ...]:
    """Like ``_count_trigrams`` for one text, in chunks that carry over their trailing letters."""
    space = ord(" ")
    shape = (sys.maxunicode + 1,) * _NGRAM_ORDER
    chunks = (
        text[start : start + _SLICE_BYTES]
        for start in range(0, len(text), _SLICE_BYTES)
    )
    code_points = np.array([space])
    trigrams = np.empty(0, np.int64)
    counts = np.empty(0)
    for chunk in itertools.chain(chunks, " "):
        alphabet, letters = _index_characters(pc.utf8_lower(chunk).as_py())
        code_points = np.concatenate(
            [code_points[1 - _NGRAM_ORDER :], alphabet[letters]]
        )
        code_points = code_points[(code_points != space) | changes(code_points)]
        new_ids, new_counts = np.unique(
            _encode_trigrams(code_points, shape[0]), return_counts=True
        )
        trigrams, inverse = np.unique(
            np.concatenate([trigrams, new_ids]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
    alphabet, letter_idx = np.unique(
        np.unravel_index(trigrams, shape), return_inverse=True
    )
    trigram_ids = _encode_trigrams(letter_idx.reshape(_NGRAM_ORDER, -1), len(alphabet))[
        0
    ]
    return alphabet, trigram_ids, np.zeros_like(trigram_ids), counts


def _encode_trigrams(letters: np.ndarray, base: int) -> np.ndarray:
    return (letters[:-2] * base + letters[1:-1]) * base + letters[2:]


def _add_trigrams(sums: np.ndarray, group_ids: np.ndarray, *stats: np.ndarray) -> None:
    alphabet, trigrams, text_idx, counts = stats
    is_new = changes(trigrams)
    distinct = trigrams[is_new]
    column = np.cumsum(is_new) - 1
    weights = np.sqrt(counts).round()

    bits = letter_hypervectors(alphabet, sums.shape[1])
    rotated = [
        np.packbits(np.roll(bits, shift, axis=1), axis=1)
        for shift in range(_NGRAM_ORDER)
    ]
    for start in range(0, len(distinct), _TRIGRAMS_PER_BATCH):
        block = distinct[start : start + _TRIGRAMS_PER_BATCH]
        letter_idx = np.unravel_index(block, (len(alphabet),) * _NGRAM_ORDER)
        first, second, third = (
            vectors[idx] for vectors, idx in zip(rotated, letter_idx)
        )
        sign_bits = np.unpackbits(first ^ second ^ third, axis=1).astype(np.float32)
        span = slice(*np.searchsorted(column, [start, start + len(block)]))
        flat_idx = group_ids[text_idx[span]] * len(block) + column[span] - start
        table = np.bincount(flat_idx, weights[span], len(sums) * len(block)).reshape(
            len(sums), -1
        )
        sums += table.sum(axis=1, keepdims=True) - 2 * (
            table.astype(np.float32) @ sign_bits
        )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of ``texts`` and each character's alphabet index and text index.

    Alphabet index 0 is the space, which replaces each run of non-letters and marks the start and
    end of each text.
    """
    lowered = [f"{text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    text_idx = np.repeat(
        np.arange(-1, len(texts), dtype=np.int32), [1, *map(len, lowered)]
    )
    alphabet, letters = _index_characters("".join([" ", *lowered]))
    keep_mask = (letters > 0) | changes(letters)
    return alphabet, letters[keep_mask], text_idx[keep_mask]


def _index_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [ord(" "), *(point for point in unique_points if chr(point).isalpha())]
    )
    index_lookup = np.zeros(unique_points[-1] + 1, np.int64)
    letter_idx = np.flatnonzero(alphabet != ord(" "))
    index_lookup[alphabet[letter_idx]] = letter_idx
    return alphabet, index_lookup[code_points]
