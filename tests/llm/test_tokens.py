"""Chunked tokenization must exactly match the libraries' tokenization of the full text."""

import os
from functools import cache
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from idlewatch.llm import jobs
from idlewatch.llm.tables import read_table
from idlewatch.llm.tokens import ChunkingConfig, count_tokens, tokenize_in_chunks
from idlewatch.llm.vocabularies import load_vocabulary
from tests.llm import corpus

TOKENIZER_FILES = (jobs.DEFAULT_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = (
    *(
        "the",
        "inter",
        "nation",
        "al",
        "a",
        "aaaa",
        "'s",
        "'",
        "1",
        "2024",
        ".",
        "...",
        "--",
        "é",
    ),
    *(" ", " ", " ", "   ", "\n", "\t", "\r\n", "▁", "́", "😀", "漢", "ﬁ", "Σ", "\x00"),
    *("<s>", "</s>", "<unk>", "<0x0A>", "<|endoftext|>"),
)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def vocabulary(name: str):
    return load_vocabulary(name, get_tokenizer_path(name).read_bytes())


@cache
def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=str(get_tokenizer_path(name))
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    fragments=st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=200),
    stride=st.integers(1, 40),
    overlap=st.integers(1, 12),
)
def test_chunked_tokenization_matches_full_text(name, fragments, stride, overlap):
    text = "".join(fragments)
    chunks = tokenize_in_chunks(vocabulary(name), text, ChunkingConfig(stride, overlap))
    assert [token for ids, _ in chunks for token in ids] == whole_text_encoder(name)(
        text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("run", ["a" * 701, " " * 701, "ab" * 350])
def test_overlap_widens_across_run_without_stable_boundary(name, run):
    text = f"{corpus.make_random_text(1, 40)} {run} {corpus.make_random_text(2, 300)}"
    chunks = list(tokenize_in_chunks(vocabulary(name), text, ChunkingConfig(100, 30)))
    assert len(chunks) > 10 and max(widenings for _, widenings in chunks) >= 4
    assert [token for ids, _ in chunks for token in ids] == whole_text_encoder(name)(
        text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_counts_tokens_in_edge_case_texts(spark, name):
    texts = corpus.make_edge_case_texts()
    counts_df = count_tokens(
        corpus.documents(spark, texts), str(get_tokenizer_path(name)), with_ids=True
    )
    rows = corpus.collect_by_id(counts_df)
    for doc_id, text in enumerate(texts):
        expected = whole_text_encoder(name)(text or "")
        assert rows[doc_id]["token_ids"] == expected
        assert rows[doc_id]["n_tokens"] == len(expected)
        assert rows[doc_id]["n_bytes"] == len((text or "").encode())
    assert rows[len(texts) - 1]["n_chunks"] > 30


def test_job_counts_tokens_and_flags_documents_over_limit(spark, medium_tables):
    rows = corpus.collect_by_id(jobs.token_counts(spark, medium_tables))
    docs = read_table(spark, medium_tables, "documents").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        expected_count = len(whole_text_encoder(TOKENIZER_FILES[0])(doc.text or ""))
        assert rows[doc.doc_id]["n_tokens"] == expected_count
        assert rows[doc.doc_id]["over_limit"] == (expected_count > 4096)


def test_handles_edge_case_rows_and_columns(spark):
    docs = corpus.make_edge_case_documents(spark)
    tokenizer_path = str(get_tokenizer_path(TOKENIZER_FILES[0]))
    assert count_tokens(docs, tokenizer_path).count() == 7
    assert count_tokens(docs.limit(0), tokenizer_path).count() == 0
