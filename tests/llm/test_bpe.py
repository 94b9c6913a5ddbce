"""Check prefix-based BPE against naive merging and the tokenizers library."""

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from idlewatch.llm import bpe, jobs
from idlewatch.llm.bpe_prefixes import Merges, PrefixEncoder
from idlewatch.llm.kernels import RaggedArray
from idlewatch.llm.tables import read_table
from tests.llm import corpus

# Synthetic fragments covering edge cases in normalization, pre-tokenization and chunking.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\x00\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    *"\N{MONGOLIAN VOWEL SEPARATOR}\N{BYTE ORDER MARK}\N{ANGSTROM SIGN}",
    *"\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}",
    *"\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}",
    *("a", "The", "'s", "'LL", "'", ".", "<", "=", "7", "²", "Σ", "İ", "ẞ", "😀", "한"),
    *("</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> str:
    return jobs.installed_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_file(tokenizer)


@pytest.fixture(scope="module")
def encoder(tokenizer) -> bpe.Encoder:
    return bpe.Encoder(json.loads(Path(tokenizer).read_bytes()))


def encode_with_library(library: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def apply_bpe_merges(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    """Repeatedly apply the lowest-rank merge at its leftmost position until none applies."""
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while matches := [
        (*ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        _, merged, i = min(matches)
        word = [*word[:i], merged, *word[i + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(12))
def test_prefix_encoder_matches_naive_bpe(seed):
    """Use a small alphabet so that random merges overlap and create unreachable tokens."""
    rng = random.Random(seed)
    alphabet_size = 1 + seed % 3
    tokens = [(letter,) for letter in range(alphabet_size)]
    merges = []
    for _ in range(150):
        left, right = rng.choices(range(len(tokens)), k=2)
        if len(merged := tokens[left] + tokens[right]) < 8 and merged not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(merged)
    words = [rng.choices(range(alphabet_size), k=rng.randint(0, 30)) for _ in range(80)]
    rows = RaggedArray.of(np.array(sum(words, [])), [len(word) for word in words])
    encoder = PrefixEncoder(range(alphabet_size), Merges(merges))
    expected = [
        apply_bpe_merges(word[: end + 1], merges)[-1]
        for word in words
        for end in range(len(word))
    ]
    assert encoder.last_tokens(rows).tolist() == expected
    assert encoder.encode(rows).to_arrow().to_pylist() == [
        apply_bpe_merges(word, merges) for word in words
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=30,
    )
)
def test_token_ids_match_library_for_arbitrary_text(encoder, library, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_arrow().to_pylist() == encode_with_library(library, texts)


def test_fragment_triples_match_library_with_low_memory_limits(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_CHUNKS_AT_ONCE", 5000)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 50_000)
    texts = [
        f"{a}{b}{c}x"
        for a in EDGE_CASE_FRAGMENTS
        for b in EDGE_CASE_FRAGMENTS
        for c in EDGE_CASE_FRAGMENTS
    ]
    assert encoder.encode(
        pa.array(texts)
    ).to_arrow().to_pylist() == encode_with_library(library, texts)


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "_BYTES_AT_ONCE", 100_000)
    texts = [
        *corpus.make_edge_case_texts(),
        corpus.make_random_text("word", 10_000).replace(" ", ""),
    ]
    docs_df = corpus.add_conflicting_columns(
        corpus.documents(spark, texts), ["token_ids", "a.b"]
    )
    rows = corpus.collect_by_id(
        bpe.decode_tokens(bpe.encode_texts(docs_df, tokenizer), tokenizer)
    )
    for doc_id, ids in enumerate(encode_with_library(library, texts)):
        assert rows[doc_id]["token_ids"] == ids
        assert rows[doc_id]["text"] == library.decode(ids, skip_special_tokens=False)
        assert library.decoder is None or rows[doc_id]["text"] == (texts[doc_id] or "")


def test_decoding_skips_invalid_token_ids(spark, tokenizer, library):
    rng = random.Random(1)
    id_lists = [
        None,
        [],
        [None, -1, 2**31 - 1, 300],
        *(rng.sample(range(300), 9) for _ in range(99)),
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, token_ids array<int>"
    )
    decoded = bpe.decode_tokens(df, tokenizer).orderBy("doc_id").collect()
    valid_id_lists = ([n for n in ids or [] if n in range(1000)] for ids in id_lists)
    assert [row.text for row in decoded] == [
        library.decode(ids) for ids in valid_id_lists
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer):
    docs_df = corpus.make_edge_case_documents(spark)
    assert len(bpe.encode_texts(docs_df, tokenizer).collect()) == 7
    empty_df = bpe.decode_tokens(
        bpe.encode_texts(docs_df.limit(0), tokenizer), tokenizer
    )
    assert (
        empty_df.columns == ["doc_id", "token_ids", "text"] and not empty_df.collect()
    )


def test_supports_custom_pre_tokenizer_and_rejects_unsupported_models(spark, tmp_path):
    config = json.loads(
        Path(jobs.installed_tokenizer("byte_bpe_50k.json")).read_bytes()
    )
    path = tmp_path / "changed.json"
    texts = ["Two words,\nand  more<|endoftext|>here"]
    pre_tokenizer = config["pre_tokenizer"] | {"add_prefix_space": True}
    path.write_text(json.dumps(config | {"pre_tokenizer": pre_tokenizer}))
    encoded_df = bpe.encode_texts(corpus.documents(spark, texts), str(path))
    assert [encoded_df.first().token_ids] == encode_with_library(
        Tokenizer.from_file(str(path)), texts
    )
    path.write_text(json.dumps(config | {"model": config["model"] | {"dropout": 0.1}}))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(corpus.documents(spark, texts), str(path))
    with pytest.raises(ValueError, match="made before"):
        Merges([(0, 3, 2), (0, 1, 3)])


def test_round_trip_job_digests_match_library(spark, medium_tables):
    library = Tokenizer.from_file(jobs.installed_tokenizer(jobs.WORD_TOKENIZER))
    expected = set()
    for doc in read_table(spark, medium_tables, "documents").collect():
        (ids,) = encode_with_library(library, [doc.text])
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.add((doc.doc_id, len(ids), *digests))
    assert (
        set(map(tuple, jobs.token_round_trips(spark, medium_tables).collect()))
        == expected
    )
