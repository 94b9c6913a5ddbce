"""Incremental line deduplication backed by an LSM-style index of sorted runs of line hashes.

A run is a Parquet table of line hashes with their document counts, bucketed and sorted by hash.
Each batch is sort-merge joined with the bucketed runs, so only the batch is shuffled. The batch is
then written as a new run at level 0, and a full level is compacted into one run at the next level.
"""

import json
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count_distinct,
    length,
    lit,
    md5,
    pmod,
    struct,
    translate,
    unhex,
    xxhash64,
)

from idlewatch.llm.documents import document_count_key
from idlewatch.llm.line_edits import explode_lines, remove_lines
from idlewatch.llm.text import WHITESPACE
from idlewatch.operators.joins import sized_join
from idlewatch.session import materialize, output_folder, shuffle_partition_count
from idlewatch.sources import paths


@dataclass(frozen=True)
class LineRule:
    """Criteria for treating lines as duplicates.

    A line's key is the line with surrounding whitespace trimmed and A-Z lowercased.
    """

    # A key is frequent if it appears in at least this many documents.
    min_documents: int = 10
    # Minimum key length in code points. Shorter lines are never counted or removed.
    min_chars: int = 1
    # Whether documents with identical text within a batch count as one.
    copies_count_once: bool = False


@dataclass(frozen=True)
class Manifest:
    """Snapshot of the index state after a batch. ``levels`` lists the run names at each level."""

    rule: dict[str, int]
    buckets: int
    batches: list[str]
    levels: list[list[str]]


def remove_frequent_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    folder: str | None = None,
    batches: int = 5,
    spare_first: bool = False,
) -> DataFrame:
    """Load a corpus into a new index in batches, then remove its frequent lines.

    Lines with a frequent key are removed from every document or, with ``spare_first``, from all but
    the first document containing them. See ``LineIndex.remove_frequent`` for the result.

    The index persists in ``folder`` for later batches. Batch names include a corpus checksum, so a
    resumed or repeated job skips the batches that are already committed.
    """
    index = LineIndex(docs.sparkSession, output_folder(docs.sparkSession, folder), rule)
    hashed = index.hash_lines(docs)
    checksum = hashed.agg(
        F.sum(F.hash("document", "position").cast("decimal(38, 0)"))
    ).first()[0]
    batch_names = [f"corpus {checksum}, {i + 1} of {batches}" for i in range(batches)]
    if not set(index.manifest().batches) <= set(batch_names):
        raise ValueError(
            f"{index.folder} already holds other lines; add to it with LineIndex"
        )
    batch_idx = pmod(xxhash64(document_count_key(rule.copies_count_once)), batches)
    for i, batch_name in enumerate(batch_names):
        index.add_lines(hashed.where(batch_idx == i), batch_name)
    return remove_lines(docs, index.frequent_lines(hashed, spare_first))


@dataclass(frozen=True)
class LineIndex:
    """Single-writer index of the lines in all ingested batches, stored in ``folder``.

    Publishing the manifest commits a batch atomically, so a failed job leaves the index unchanged
    and replaying a batch under the same name is idempotent. Compacted runs are retained to support
    replays. A new index has one bucket per shuffle partition of the session.

    Results contain every input row, with ``text`` cleaned and ``removed_lines`` added. Duplicate
    rows within a batch count once, and rows with a null id count like any other. A null or empty
    text is treated as one empty line.
    """

    spark: SparkSession
    folder: str
    rule: LineRule = LineRule()
    runs_per_level: int = 4

    def add(self, docs: DataFrame, batch_name: str) -> None:
        """Add the lines of a new batch of documents to the index."""
        self.add_lines(self.hash_lines(docs), batch_name)

    def remove_frequent(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` without the lines whose key is frequent in the indexed batches."""
        return remove_lines(docs, self.frequent_lines(self.hash_lines(docs)))

    def keep_first(self, docs: DataFrame, batch_name: str) -> DataFrame:
        """Index a batch and return it with previously seen lines removed.

        Within the batch, the first occurrence in the document with the smallest id is kept.
        """
        hashed = self.hash_lines(docs)
        key_cols = ["document", "position"]
        unseen = hashed.groupBy("line_hash").agg(
            F.min(struct(*key_cols)).alias("first")
        )
        for run in self.runs(self.manifest(before=batch_name)):
            unseen = unseen.join(run.hint("merge"), "line_hash", "left_anti")
        cleaned = remove_lines(
            docs,
            hashed.select(*key_cols).join(
                unseen.select("first.*"), key_cols, "left_anti"
            ),
        )
        self.add_lines(hashed, batch_name)
        return cleaned

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``document``, ``position`` and a 128-bit ``line_hash`` for each eligible line."""
        stripped = btrim("line", lit(WHITESPACE))
        key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
        eligible_lines = explode_lines(docs).where(
            length(stripped) >= self.rule.min_chars
        )
        return materialize(
            eligible_lines.select(
                "document", "position", unhex(md5(key)).alias("line_hash")
            )
        )

    def add_lines(self, hashed: DataFrame, batch_name: str) -> None:
        """Index a batch of hashed lines, skipping keys that are already frequent in any one run."""
        state = self.manifest()
        if batch_name in state.batches:
            return
        doc_count = count_distinct(document_count_key(self.rule.copies_count_once))
        counts = hashed.groupBy("line_hash").agg(doc_count.alias("documents"))
        for run in self.runs(state):
            already_frequent = run.where(col("documents") >= self.rule.min_documents)
            counts = counts.join(
                already_frequent.hint("merge"), "line_hash", "left_anti"
            )
        levels = self._place(
            self._write_run(counts, state.buckets), state.levels, state.buckets
        )
        state = replace(state, batches=[*state.batches, batch_name], levels=levels)
        staging_path = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        paths.write_text(self.spark, staging_path, json.dumps(asdict(state)))
        paths.publish(self.spark, staging_path, self._manifest_path(len(state.batches)))

    def frequent_lines(self, hashed: DataFrame, spare_first: bool = False) -> DataFrame:
        """Return ``document`` and ``position`` for the hashed lines whose key is frequent."""
        runs = self.runs(self.manifest())
        if not runs:
            return hashed.select("document", "position").limit(0)
        frequent = _merge_runs(runs).where(col("documents") >= self.rule.min_documents)
        lookup_keys = hashed.select("line_hash").distinct()
        matched = materialize(
            lookup_keys.join(frequent.hint("merge"), "line_hash", "left_semi")
        )
        lines = sized_join(hashed, matched, ["line_hash"], col("document"))
        if spare_first:
            doc_key = document_count_key(self.rule.copies_count_once)
            first_docs = materialize(
                lines.groupBy("line_hash").agg(F.min(doc_key).alias("first"))
            )
            lines = sized_join(lines, first_docs, ["line_hash"], col("document"))
            lines = lines.where(doc_key > col("first"))
        return lines.select("document", "position")

    def manifest(self, before: str | None = None) -> Manifest:
        """Return the latest manifest, or the one preceding batch ``before`` if it is committed."""
        state = self._read_manifest(
            paths.count_children(self.spark, f"{self.folder}/manifests")
        )
        if LineRule(**state.rule) != self.rule:
            raise ValueError(f"the index in {self.folder} was built with {state.rule}")
        if before in state.batches:
            return self._read_manifest(state.batches.index(before))
        return state

    def runs(self, state: Manifest) -> list[DataFrame]:
        """Read a manifest's runs as DataFrames with ``line_hash`` and ``documents`` columns."""
        return [
            self._read_run(run, state.buckets)
            for level in state.levels
            for run in level
        ]

    def _place(
        self, run: str, levels: list[list[str]], n_buckets: int
    ) -> list[list[str]]:
        """Add a run to the lowest of ``levels``, compacting that level into the next when full."""
        level, *higher_levels = levels or [[]]
        level = [*level, run]
        if len(level) < max(self.runs_per_level, 2):
            return [level, *higher_levels]
        merged = _merge_runs([self._read_run(name, n_buckets) for name in level])
        return [
            [],
            *self._place(self._write_run(merged, n_buckets), higher_levels, n_buckets),
        ]

    def _write_run(self, counts: DataFrame, n_buckets: int) -> str:
        run = uuid.uuid4().hex
        writer = counts.repartition(n_buckets, "line_hash").write.bucketBy(
            n_buckets, "line_hash"
        )
        with self._table_name() as table:
            writer.sortBy("line_hash").saveAsTable(
                table, "parquet", path=self._run_path(run)
            )
        return run

    def _read_run(self, run: str, n_buckets: int) -> DataFrame:
        location = self._run_path(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash binary, documents bigint) USING parquet"
                f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {n_buckets} BUCKETS"
                f" LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files intact.

        A table is required because Spark stores bucketing metadata only in the catalog.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _read_manifest(self, batches: int) -> Manifest:
        if not batches:
            return Manifest(
                asdict(self.rule), shuffle_partition_count(self.spark), [], []
            )
        return Manifest(
            **json.loads(paths.read_text(self.spark, self._manifest_path(batches)))
        )

    def _manifest_path(self, batches: int) -> str:
        return f"{self.folder}/manifests/{batches:08d}.json"

    def _run_path(self, run: str) -> str:
        return paths.qualify_path(self.spark, f"{self.folder}/runs/{run}")


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    """Sum document counts across runs, bucket by bucket, without a shuffle.

    The filter forces a row-based union. In Spark 4.1, a columnar union of bucketed scans reports
    its output as co-partitioned without aligning the buckets, leaving equal hashes unmerged.
    """
    unioned = reduce(
        DataFrame.unionByName, (run.where("documents > 0") for run in runs)
    )
    return unioned.groupBy("line_hash").agg(F.sum("documents").alias("documents"))
