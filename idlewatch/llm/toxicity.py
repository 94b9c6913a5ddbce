"""Score toxicity by k-nearest neighbours, returning the labelled neighbours as evidence.

Each text is a TF-IDF vector over all its words and their stems, and its norm covers all of them.
Every term in the examples is stored in a block-max index, which each task searches exactly. Closer
neighbours get more weight in the vote, and Platt scaling converts votes to probabilities.

With plain TF-IDF, neighbours share a language and topic rather than a tone, since an insult may be
one word in hundreds. By default, a term's IDF is therefore boosted according to its association
with toxic labels. Boosting drops no terms and can be disabled. The calibration curve is fitted on
out-of-fold votes, with each example held out of both the term weights and the index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from idlewatch.functions.lots import lot
from idlewatch.llm.block_max import BlockMaxIndex, SparseVectors
from idlewatch.llm.kernels import (
    RaggedArray,
    WordSpans,
    changes,
    find_in_sorted,
    iter_text_chunks,
    slice_by_text_size,
)
from idlewatch.llm.saved_arrays import load_arrays, save_arrays
from idlewatch.llm.shipping import broadcast_object
from idlewatch.llm.text import or_empty
from idlewatch.session import materialize

# Longer words also emit a prefix of this many bytes as a language-independent stem.
STEM_BYTES = 5
FOLDS = 5
CHANCE_COSINE = 0.03
_SCORE_SCHEMA = (
    "doc_id bigint, score double, vote double,"
    " evidence array<struct<example_id: bigint, similarity: double, toxic: int>>"
)
_DATASET = "toxicity_model"
_QUERIES_PER_BATCH = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for the neighbour count, example sampling and term weighting."""

    neighbours: int = 15
    # The labelled documents with the smallest id hashes are sampled as examples. This is the only
    # limit on the model size and on the work per text.
    max_examples: int = 5000
    # A term that is more common in toxic examples gains up to ``emphasis`` times its IDF, and half
    # of that at a log-likelihood ratio of ``half_evidence``. An emphasis of 0 gives plain TF-IDF.
    emphasis: float = 8
    half_evidence: float = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term hashes, term weights, example vectors and the calibration curve.

    The last weight in ``idf`` is for out-of-vocabulary terms and assumes a document frequency of 1.
    """

    terms: np.ndarray
    idf: np.ndarray
    examples: SparseVectors
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, replacing any existing one."""
        save_arrays(
            spark,
            model_dir,
            _DATASET,
            terms=self.terms.view(np.int64),
            idf=self.idf,
            posting_examples=self.examples.rows,
            posting_terms=self.examples.terms,
            posting_weights=self.examples.weights,
            example_ids=self.example_ids,
            labels=self.labels,
            neighbours=np.array([self.neighbours]),
            curve=self.curve,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model from ``model_dir``. Its term weights reflect the training corpus."""
        fields = load_arrays(spark, model_dir, _DATASET)
        postings = [
            fields.pop(f"posting_{part}") for part in ("examples", "terms", "weights")
        ]
        fields["examples"] = SparseVectors(len(fields["labels"]), *postings)
        fields["terms"] = fields["terms"].view(np.uint64)
        fields["neighbours"] = fields["neighbours"].item()
        return cls(**fields)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on rows of ``doc_id`` and ``toxic``; document frequencies cover all ``docs``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Examples are
    deduplicated by text, and an example is toxic if any of its labels is.
    """
    examples = _examples(docs, labels, settings)
    table, terms, counts = _collect_counts(examples)
    base_idf = _compute_idf(docs, terms)
    toxic = table["toxic"].to_numpy()
    fold = table["fold"].to_numpy()

    def compute_term_weights(train_mask: np.ndarray) -> np.ndarray:
        llr = toxic_log_likelihood_ratios(
            counts.take(np.flatnonzero(train_mask)), toxic[train_mask], len(base_idf)
        )
        odds = (llr / settings.half_evidence) ** 3
        return base_idf * (1 + settings.emphasis * odds / (1 + odds))

    votes = np.zeros(len(table))
    for held_out in range(FOLDS):
        vectors = counts.tf_idf(compute_term_weights(fold != held_out))
        index = BlockMaxIndex(
            vectors.where(fold[vectors.rows] != held_out), len(base_idf)
        )
        held_out_rows = np.flatnonzero(fold == held_out)
        for start in range(0, len(held_out_rows), _QUERIES_PER_BATCH):
            batch_rows = held_out_rows[start : start + _QUERIES_PER_BATCH]
            nearest, cosines, _ = index.nearest(
                vectors.take(batch_rows), settings.neighbours
            )
            votes[batch_rows] = vote(nearest, cosines, toxic)
    ids = table["doc_id"].to_numpy()
    curve = fit_platt_scaling(votes, toxic)
    idf = compute_term_weights(fold >= 0)
    return ToxicityModel(
        terms, idf, counts.tf_idf(idf), ids, toxic, settings.neighbours, curve
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the probability ``score``, the raw ``vote`` and ``evidence`` per row.

    The evidence lists the nearest examples, each with ``example_id``, ``similarity`` and ``toxic``;
    ties go to the smaller id. Examples that share no term with the text are excluded. A text with
    no evidence, such as a null or empty one, is scored as a vote of 0. A model without examples
    scores everything 0. Each score depends only on the row's text, so duplicate rows and rows with
    a null id are processed normally.
    """
    # Tasks get the index instead of the examples, so the closure must not capture the model itself.
    arrays = model.terms, model.idf, model.example_ids, model.labels
    get_model_state = broadcast_object(
        docs.sparkSession, (BlockMaxIndex(model.examples, len(model.idf)), *arrays)
    )
    n_neighbours, (intercept, slope) = model.neighbours, model.curve

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, terms, idf, ids, labels = get_model_state()
        for batch in slice_by_text_size(batches, 1 << 21, _QUERIES_PER_BATCH):
            queries = term_counts(batch["text"], terms).tf_idf(idf)
            nearest, cosines, _ = index.nearest(queries, n_neighbours)
            votes = vote(nearest, cosines, labels)
            is_match = nearest >= 0
            evidence = pa.StructArray.from_arrays(
                [ids[nearest[is_match]], cosines[is_match], labels[nearest[is_match]]],
                ["example_id", "similarity", "toxic"],
            )
            offsets = np.cumulative_sum(
                is_match.sum(axis=1), dtype=np.int32, include_initial=True
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": _logistic(intercept + slope * votes),
                    "vote": votes,
                    "evidence": pa.ListArray.from_arrays(offsets, evidence),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, _SCORE_SCHEMA
    )


def vote(nearest: np.ndarray, cosines: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the fraction of toxic neighbours, weighted by squared cosine similarity.

    The vote is smoothed with one non-toxic pseudo-neighbour at chance-level similarity. A few
    incidental matches thus cannot decide it, while the low similarities of a very long text can.
    """
    weights = (cosines / CHANCE_COSINE) ** 2
    return (weights * np.append(labels, 0)[nearest]).sum(axis=1) / (
        1 + weights.sum(axis=1)
    )


def fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope. Smoothed targets keep the slope finite."""
    if not len(labels):
        return np.array([-np.inf, 0])
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)
    ridge = 1e-3 * np.eye(2)
    for _ in range(50):
        fitted = _logistic(design @ coefs)
        hessian = (design.T * fitted * (1 - fitted)) @ design + ridge
        coefs += np.linalg.solve(hessian, design.T @ (targets - fitted) - ridge @ coefs)
    return coefs


def toxic_log_likelihood_ratios(
    counts: SparseVectors, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return Dunning's G² for terms more common in toxic than in clean examples, else 0."""

    def log_likelihood(hits: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(total, 1)) for n in (hits, total - hits)
        )

    toxic = np.bincount(counts.terms, labels[counts.rows], n_terms), labels.sum()
    overall = np.bincount(counts.terms, None, n_terms), len(labels)
    clean = overall[0] - toxic[0], overall[1] - toxic[1]
    ratio = 2 * (
        log_likelihood(*toxic) + log_likelihood(*clean) - log_likelihood(*overall)
    )
    return np.where(toxic[0] * clean[1] > clean[0] * toxic[1], ratio.clip(0), 0)


def term_counts(texts: pa.Array, terms: np.ndarray) -> SparseVectors:
    """Count the terms in each text, identifying them by their index in the sorted ``terms``.

    Each out-of-vocabulary term gets a separate entry with index ``len(terms)``.
    """
    hashed = hashed_term_counts(texts)
    unique_hashes, inverse = np.unique(hashed.terms, return_inverse=True)
    term_indices = np.full(len(unique_hashes), len(terms))
    matched, term_indices[matched] = find_in_sorted(terms, unique_hashes)
    return SparseVectors(len(texts), hashed.rows, term_indices[inverse], hashed.weights)


def hashed_term_counts(texts: pa.Array) -> SparseVectors:
    """Count the terms in each text, keyed by term hash. Long texts are processed in chunks."""
    partial_counts = []
    for first_row, chunk in iter_text_chunks(texts):
        hashes = extract_term_hashes(chunk).sorted()
        starts = np.flatnonzero(changes(hashes.values) | changes(hashes.rows))
        counts = np.diff(starts, append=len(hashes.values))
        partial_counts.append(
            (first_row + hashes.rows[starts], hashes.values[starts], counts)
        )
    rows, hashes, counts = map(np.concatenate, zip(*partial_counts))
    if np.any(~changes(rows)[1:] & (hashes[1:] <= hashes[:-1])):
        order = np.lexsort((hashes, rows))
        starts = np.flatnonzero(changes(hashes[order]) | changes(rows))
        rows, hashes = rows[starts], hashes[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return SparseVectors(len(texts), rows, hashes, counts)


def extract_term_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's words and of the stems of its longer words."""
    words = WordSpans.without_punctuation(texts)
    hashes = np.column_stack([words.hashes().values, words.hashes(STEM_BYTES).values])
    term_mask = words.lengths[:, None] > np.array([0, STEM_BYTES])
    offsets = np.cumulative_sum(term_mask.ravel(), include_initial=True)
    return RaggedArray(hashes[term_mask], offsets[words.offsets * hashes.shape[1]])


def _examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    any_toxic = F.max(col("toxic").cast("int")).alias("toxic")
    valid_labels = (
        labels.where(col("toxic").isin(0, 1)).groupBy("doc_id").agg(any_toxic)
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter so only about twice the sample size reaches the single task that applies the limit.
    sample_key = lot("toxicity examples", 0, "doc_id")
    candidates = matched_labels.where(
        sample_key * matched_labels.count() < 2 * settings.max_examples + 100
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(settings.max_examples)
    return (
        docs.select("doc_id", or_empty("text").alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").cast("long").alias("doc_id"), any_toxic)
        .withColumn("fold", pmod(xxhash64("text"), FOLDS).cast("int"))
    )


def _compute_idf(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Compute each term's IDF over all documents, then append the IDF of a single-document term."""
    get_terms = broadcast_object(docs.sparkSession, terms)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        vocabulary = get_terms()
        doc_freqs = np.zeros(len(get_terms()) + 1)
        for batch in slice_by_text_size(batches, 1 << 21):
            term_indices = term_counts(batch["text"], vocabulary).terms
            doc_freqs[:-1] += np.bincount(term_indices, None, len(doc_freqs))[:-1]
            doc_freqs[-1] += len(batch)
        (nonzero,) = np.nonzero(doc_freqs)
        yield from pa.table({"place": nonzero, "n": doc_freqs[nonzero]}).to_batches(
            1 << 14
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "place bigint, n double"
    )
    totals = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(totals["place"], totals["n"], len(terms) + 1)
    return 1 + np.log((1 + max(doc_freqs[-1], 1)) / (1 + np.append(doc_freqs[:-1], 1)))


def _collect_counts(examples: DataFrame) -> tuple[pa.Table, np.ndarray, SparseVectors]:
    """Collect the bounded sample of examples in id order, with their sorted terms and counts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, 1 << 17):
            hashed = hashed_term_counts(batch["text"])
            sizes = np.bincount(hashed.rows, minlength=len(batch))
            list_columns = {
                "terms": hashed.terms,
                "counts": hashed.weights.astype(np.int32),
            }
            columns = {name: batch[name] for name in ("doc_id", "toxic", "fold")}
            columns |= {
                name: RaggedArray.of(values, sizes).to_arrow()
                for name, values in list_columns.items()
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, toxic int, fold int, terms array<bigint>, counts array<int>"
    )
    table = examples.mapInArrow(count_terms, schema).toArrow().sort_by("doc_id")
    hashes = RaggedArray.from_arrow(table["terms"])
    counts = pc.list_flatten(table["counts"]).to_numpy()
    terms, term_indices = np.unique(hashes.values, return_inverse=True)
    vectors = SparseVectors(
        len(table), np.int32(hashes.rows), np.int32(term_indices), counts
    )
    return table.drop_columns(["terms", "counts"]), terms, vectors


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
