"""A common interface to the tokenizer libraries: token ids, offsets and safe split points."""

import itertools
from functools import cached_property
from typing import Protocol


class Vocabulary(Protocol):
    """A tokenizer that adds no special tokens and neither truncates nor pads."""

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a text."""

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return the token ids and each token's start and end offsets in code points."""

    def is_stable(self, text: str, position: int) -> bool:
        """Return whether the two sides of ``position`` are guaranteed to tokenize independently."""


def load_vocabulary(filename: str, content: bytes) -> Vocabulary:
    """Load a tokenizer, using sentencepiece for ``.model`` files and tokenizers for ``.json``."""
    if filename.endswith(".model"):
        return PieceVocabulary(content)
    if filename.endswith(".json"):
        return WordVocabulary(content)
    raise ValueError(f"{filename} is neither a .model nor a .json tokenizer file")


class PieceVocabulary:
    """A sentencepiece model, which merges pieces across the whole text."""

    _SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoded = self._model.encode_as_offset_mapping(text)
        return encoded["ids"], encoded["offsets"]

    def is_stable(self, text: str, position: int) -> bool:
        """Check that no piece contains the bigram spanning ``position``, so no merge can cross it.

        The guarantee only holds if the normalizer leaves the surrounding characters unchanged.
        """
        context = text[max(position - 2, 0) : position + 2]
        pair = tuple(text[position - 1 : position + 1].replace(" ", self._SPACE))
        return pair not in self._pairs and self._model.normalize(context).endswith(
            context.replace(" ", self._SPACE)
        )

    @cached_property
    def _pairs(self) -> set[tuple[str, str]]:
        model = self._model
        regular_ids = [
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i))
        ]
        return {
            pair
            for piece in model.id_to_piece(regular_ids)
            for pair in itertools.pairwise(piece)
        }


class WordVocabulary:
    """A Hugging Face tokenizers model, which pre-tokenizes a text and then encodes each word."""

    def __init__(self, content: bytes):
        import tokenizers

        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        # Disable post-processors, which would trim spaces from the offsets.
        self._model.post_processor = tokenizers.processors.Sequence([])
        pre_tokenizer = self._model.pre_tokenizer
        added_tokens = self._model.get_added_tokens_decoder().values()
        self._splits_at_spaces = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("two words")) > 1
            and not any(
                " " in token.content.strip() or token.rstrip for token in added_tokens
            )
        )

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoded = self._model.encode(text, add_special_tokens=False)
        return encoded.ids, encoded.offsets

    def is_stable(self, text: str, position: int) -> bool:
        """Check that ``position`` is at, or just after, a single space between letters.

        Such a space is a word boundary in any context.
        """
        if not self._splits_at_spaces:
            return False
        space_idx = position if text[position] == " " else position - 1
        context = text[max(space_idx - 1, 0) : space_idx + 2]
        return len(context) == 3 and context[1] == " " and context[::2].isalpha()
