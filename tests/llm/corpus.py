"""Small test corpora. All texts are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from idlewatch.llm import jobs

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "document position line line_hash host words hash slot bucket shard salt salts root node tile"
    " digest original payload row group piece total toxic fold term block weight signature a.b x`y"
).split()


def make_random_text(
    seed: object, num_words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` words in the text with random words."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = make_random_text((seed, index), 1)
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Return texts covering edge cases in word and line splitting."""
    return [
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "one",
        "ONE",
        "a b c",
        "a a a a",
        "x y z \x00 nul\x1cseparator \x85",
        "ÄÖÜ İstanbul ΣΑΣ 😀😀 漢字かな é",
        "äöü İstanbul ΣΑΣ 😀😀 漢字かな é",
        "# * $ % & | < > <s> </s> <|endoftext|> ▁ 1234567890",
        "line\r\nline\r\nline\n\nline\n",
        "w" * 30_000,
        "\n".join(make_random_text(("long", line % 900), 40) for line in range(1000)),
    ]


def table(
    texts: Iterable[str | None], ids: Iterable | None = None, **columns
) -> pa.Table:
    """Build an Arrow table of documents, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    base_columns = {
        "doc_id": list(range(len(texts)) if ids is None else ids),
        "text": texts,
        "lang": [None] * len(texts),
        "source": ["host"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(base_columns | columns, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, *args, **columns) -> DataFrame:
    """Return the result of ``table`` as a DataFrame with three partitions."""
    return spark.createDataFrame(table(*args, **columns)).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build seven rows covering duplicate rows and IDs, null IDs and values, and extra columns."""
    texts = [make_random_text(seed, 60) for seed in (1, 1, 2, 3, 4)] + [None, None]
    docs_df = documents(spark, texts, [1, 1, 2, 2, None, 3, None], source=[None] * 7)
    return add_conflicting_columns(docs_df)


def add_conflicting_columns(
    df: DataFrame, names: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def unpacked(sequences: pa.Table) -> dict[int, str]:
    """Reassemble documents from packed sequences and decode them with the tokenizers library."""
    chunks, tokens_by_doc = [], defaultdict(list)
    for row in sequences.to_pandas().itertuples():
        assert row.n_tokens <= row.capacity == len(row.token_ids)
        spans = map(slice, row.offsets, [*row.offsets[1:], row.n_tokens])
        chunks += zip(
            row.doc_ids, row.doc_offsets, (row.token_ids[s].tolist() for s in spans)
        )
    for doc_id, offset, tokens in sorted(chunks):
        assert offset == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += tokens
    tokenizer = Tokenizer.from_file(jobs.installed_tokenizer(jobs.TRAINING_TOKENIZER))
    assert all(
        tokens[-1] == tokenizer.token_to_id(jobs.END_OF_TEXT)
        for tokens in tokens_by_doc.values()
    )
    return {
        doc_id: tokenizer.decode(tokens[:-1], False)
        for doc_id, tokens in tokens_by_doc.items()
    }
