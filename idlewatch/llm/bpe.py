"""Encode text to byte-level BPE token ids and decode ids back to text.

Rows are processed within their partition, so there is no shuffle. Each task splits its texts into
roughly word-sized chunks at boundaries that no token can span, and encodes only the chunks missing
from the worker's cache. The tokenizer file's normalizer and pre-tokenizer turn those into words,
which ``bpe_prefixes`` tokenizes. The ids match those of the ``tokenizers`` library.
"""

import json
import re
import string
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idlewatch.llm.bpe_prefixes import Merges, PrefixEncoder
from idlewatch.llm.kernels import RaggedArray, slice_by_size, slice_by_text_size
from idlewatch.llm.shipping import broadcast_object
from idlewatch.llm.text import WHITESPACE, or_empty

# Preprocessing steps, in tokenizer file format, that give the same result on chunked and whole text.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_MATCHING = ("single_word", "lstrip", "rstrip", "normalized")

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_BYTES_AT_ONCE = 1 << 22
_CHUNKS_AT_ONCE = 1 << 20
_REMEMBERED_BYTES = 1 << 23
# Returning large batches while Spark is still sending input can stall a worker's socket.
_TOKENS_PER_BATCH = 1 << 15

_BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize the full text of each row and return ``doc_id`` and ``token_ids``.

    ``tokenizer`` is the path to a ``.json`` file on the driver. No special tokens are added, but
    any that appear in the text are mapped to their ids. Truncation and padding settings are ignored.

    Null or empty text produces an empty list. Duplicate rows and rows with a null id are encoded
    like any other. Time and memory are linear in word length.
    """
    return _select_texts(docs).mapInArrow(
        _make_encode_fn(docs.sparkSession, tokenizer), _ENCODED_SCHEMA
    )


def decode_tokens(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row and return ``doc_id``, ``token_ids`` and the decoded ``text``.

    A byte-level decoder restores the text, replacing invalid UTF-8 with U+FFFD. If the tokenizer
    has no decoder, the raw tokens are joined with single spaces. Special tokens are kept, null and
    unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    tokens_df = encoded_df.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(
        _make_decode_fn(encoded_df.sparkSession, tokenizer), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""
    encode, decode = (
        make_fn(docs.sparkSession, tokenizer)
        for make_fn in (_make_encode_fn, _make_decode_fn)
    )
    return _select_texts(docs).mapInArrow(
        lambda batches: decode(encode(batches)), _DECODED_SCHEMA
    )


class Encoder:
    """Encodes texts to token ids using a parsed tokenizer config."""

    def __init__(self, config: dict):
        import tokenizers

        model = config["model"]
        empty_model = {"vocab": {}, "merges": []}
        preprocessing_config = config | {
            "added_tokens": [],
            "model": model | empty_model,
        }
        self._preparation = tokenizers.Tokenizer.from_str(
            json.dumps(preprocessing_config)
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._cutter = _TextSplitter(list(self._special), _splits_locally(config))

        # Token id for each byte-level character: row 0 within a word, row 1 at the end of a word.
        vocab, alphabet = model["vocab"], _byte_alphabet()
        self._symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for row, suffix in enumerate(["", model.get("end_of_word_suffix") or ""]):
            self._symbols[row, list(map(ord, alphabet))] = [
                vocab[c + suffix] for c in alphabet
            ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._prefixes = PrefixEncoder(np.unique(self._symbols).tolist(), merges)
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        chunks, chunk_offsets = self._cutter.cut(texts)
        starts = range(0, len(chunks) + 1, _CHUNKS_AT_ONCE)
        ids = pa.concat_arrays(
            [self._look_up(chunks.slice(start, _CHUNKS_AT_ONCE)) for start in starts]
        )
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[chunk_offsets])

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self._met.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._met)
        dict_encoded = pa.concat_arrays([self._met, chunks]).dictionary_encode()
        new_ids = self._encode_chunks(dict_encoded.dictionary[n_cached:].to_pylist())
        self._met, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids.to_arrow()]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        normalizer = self._preparation.normalizer
        pre_tokenizer = self._preparation.pre_tokenizer
        words, word_offsets = [], [0]
        for chunk in (
            map(normalizer.normalize_str, chunks) if normalizer is not None else chunks
        ):
            words += [word for word, _ in pre_tokenizer.pre_tokenize_str(chunk)]
            word_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbol_ids = RaggedArray.of(
            self._symbols[0, code_points], np.fromiter(map(len, words), np.int64)
        )
        word_ends = symbol_ids.offsets[1:] - 1
        symbol_ids.values[word_ends] = self._symbols[1, code_points[word_ends]]
        tokens = self._prefixes.encode(symbol_ids)
        return RaggedArray(tokens.values, tokens.offsets[word_offsets])

    def _forget(self) -> None:
        """Reset the chunk-to-ids cache so that it holds only the special tokens."""
        self._met = pa.array(list(self._special), pa.large_string())
        self._ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )


class Decoder:
    """Decodes token ids to texts using a parsed tokenizer config."""

    def __init__(self, config: dict):
        self._restores_bytes = config["decoder"] is not None
        if self._restores_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("the tokenizer must have a byte-level decoder or none")
        char_to_byte = {char: value for value, char in enumerate(_byte_alphabet())}

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = self._restores_bytes and char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in (config["model"]["vocab"] | added_tokens).items()
        }
        # The last element is a null sentinel for all out-of-vocabulary ids.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        flat_ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_counts = RaggedArray.of(is_known, _list_lengths(token_ids)).sums()
        offsets = np.cumulative_sum(token_counts, dtype=np.int32, include_initial=True)
        rows = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._restores_bytes:
            return pc.binary_join(rows, b" ").view(pa.string())
        joined = pc.binary_join(rows, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class _TextSplitter:
    """Splits texts around special tokens and, if ``split_words`` is set, at word boundaries.

    A word boundary lies between non-whitespace and whitespace, or between a letter and punctuation.
    """

    def __init__(self, special_tokens: list[str], split_words: bool):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )

        def make_byte_mask(chars: str) -> np.ndarray:
            return np.isin(np.arange(256), list(chars.encode()))

        is_word_end = np.outer(~make_byte_mask(WHITESPACE), make_byte_mask(WHITESPACE))
        is_word_end |= np.outer(
            make_byte_mask(string.ascii_letters), make_byte_mask(string.punctuation)
        )
        self._is_end = is_word_end.ravel() & split_words
        multibyte_spaces = (
            chr(code_point).encode()
            for code_point in range(0x80, 0x10000)
            if chr(code_point).isspace()
        )
        space_suffixes = [int.from_bytes(space[-2:]) for space in multibyte_spaces]
        self._ends_no_wide_space = ~np.isin(np.arange(is_word_end.size), space_suffixes)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the chunks of all texts in order, and the offset of each text's first chunk."""
        content = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = np.cumulative_sum(
            pc.binary_length(texts).to_numpy(), include_initial=True
        )
        byte_values = np.frombuffer(content, np.uint8)
        byte_pairs = byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._is_end[byte_pairs]
        is_boundary[2:] &= self._ends_no_wide_space[byte_pairs]
        for match in self._special.finditer(content):
            is_boundary[match.start() : match.end()] = False
            is_boundary[list(match.span())] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(content)
        chunks = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return chunks, np.searchsorted(boundaries, text_offsets)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))


def _make_encode_fn(spark: SparkSession, tokenizer: str) -> _BatchMap:
    get_encoder = broadcast_object(spark, Encoder(_read_settings(tokenizer)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, _BYTES_AT_ONCE, sys.maxsize):
            ids = get_encoder().encode(batch["text"]).to_arrow()
            yield from _split_output_batch(
                pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})
            )

    return encode


def _make_decode_fn(spark: SparkSession, tokenizer: str) -> _BatchMap:
    get_decoder = broadcast_object(spark, Decoder(_read_settings(tokenizer)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_output_batch(batch):
                yield sub_batch.append_column(
                    "text", get_decoder().decode(sub_batch["token_ids"])
                )

    return decode


def _read_settings(tokenizer: str) -> dict:
    config = json.loads(Path(tokenizer).read_bytes())
    model = config["model"]
    pre_tokenizers = _flatten_steps(config["pre_tokenizer"])
    if model["type"] != "BPE" or [step["type"] for step in pre_tokenizers[-1:]] != [
        "ByteLevel"
    ]:
        raise ValueError(f"{tokenizer} is no byte-level BPE tokenizer")
    added_tokens = config["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_MATCHING
        if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"{tokenizer} uses options that are not supported: {unsupported}"
        )
    return config


def _flatten_steps(stage: dict | None) -> list[dict]:
    if stage is None or stage["type"] != "Sequence":
        return [stage] if stage else []
    children = stage.get("normalizers") or stage.get("pretokenizers") or []
    return [step for child in children for step in _flatten_steps(child)]


def _splits_locally(config: dict) -> bool:
    """Check whether preprocessing is known to end a word at every ``_TextSplitter`` boundary."""
    steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
        config["pre_tokenizer"]
    )
    has_split_step = any(
        step["type"] == "Split" or step.get("use_regex") for step in steps
    )
    return has_split_step and all(
        any(step | local_step == step for local_step in _LOCAL_STEPS) for step in steps
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _split_output_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return slice_by_size(
        batch, _list_lengths(batch["token_ids"]), _TOKENS_PER_BATCH, len(batch)
    )
