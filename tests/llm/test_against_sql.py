"""Check jobs that can be expressed in SQL against their SQL and pure Python references."""

import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from idlewatch.llm import jobs, sql
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpus

SQL_BACKED_JOBS = (
    "quality_rules",
    "line_deduplication",
    "deduplicated_archives",
    "near_duplicate_groups",
)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    base_text = corpus.make_random_text("base", 120)
    footers = [
        "Copyright 2024  ACME",
        " copyright 1999 acme\r",
        "\tCOPYRIGHT 2024  acme ",
    ]
    texts = [
        *corpus.make_edge_case_texts(),
        *(
            f"{corpus.make_random_text(n, 4 * n)}\n\n{footers[n % 3]}\n{footers[0]}"
            for n in range(24)
        ),
        *(corpus.edited(base_text, n % 5, n) for n in range(20)),
        *(
            f"{corpus.make_random_text('shared', 70)}\n{corpus.make_random_text(-n, 4 * n)}"
            for n in range(12)
        ),
    ]
    sources = [None if n % 2 else "host" for n in range(len(texts))]
    pages = pa.table(
        {
            "page_id": range(-5, len(texts) - 5),
            "url": [source and f"http://{source}/ä b" for source in sources],
            "html": texts,
        }
    )
    documents = corpus.table(texts, range(-5, len(texts) - 5), source=sources)
    return corpus.write_tables(
        tmp_path_factory.mktemp("corpus"), documents=documents, pages=pages
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_corpus"])
@pytest.mark.parametrize("name", SQL_BACKED_JOBS)
def test_job_matches_reference_sql(spark, request, name, tables):
    source = request.getfixturevalue(tables)
    with duckdb.connect(config={"threads": 1}) as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{source}/{table}.parquet").create_view(table)
        expected = conn.sql(sql.get_job_sql(name)).to_arrow_table()
    result_df = getattr(jobs, name)(spark, source)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_quality_rules_and_line_deduplication_match_brute_force(spark, odd_corpus):
    docs = pq.read_table(f"{odd_corpus}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    metrics = [
        {"doc_id": n} | brute_force.compute_quality_metrics(text)
        for n, text in texts.items()
    ]
    assert_same_rows(jobs.quality_rules(spark, odd_corpus).select(*metrics[0]), metrics)
    assert set(map(tuple, jobs.line_deduplication(spark, odd_corpus).collect())) == {
        (
            n,
            len(lines),
            len(lines) - len(retained),
            hashlib.sha256("\n".join(retained).encode()).hexdigest(),
        )
        for n, (lines, retained) in brute_force.remove_frequent_lines(texts).items()
    }
