"""Byte-pair encoding by dynamic programming over the last token of each prefix.

A token sequence is a valid encoding if and only if every adjacent pair encodes to itself (van
Antwerpen and Neubeck, 2024). Of the tokens that end a prefix, exactly one is therefore compatible
with the last token of the preceding text. An Aho-Corasick automaton lists the candidates, longest
first, and the length of the compatible token is the back-pointer to the previous prefix.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import numpy as np

from idlewatch.llm.kernels import GOLDEN_GAMMA, RaggedArray

# A cache entry packs two arguments and their result into one integer.
_FIELD_BITS = 21
_FIELD = (1 << _FIELD_BITS) - 1
_MEMO_BITS = 21
# Below this many words, a scalar loop is faster than the vectorized path.
_SMALL_BATCH_WORDS = 24


class Merges:
    """BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = {
            merged: (rank, *parts) for rank, (*parts, merged) in enumerate(merges)
        }
        out_of_order = (
            self._origin(part)[0] >= self._ranks[pair]
            for pair in self._ranks
            for part in pair
        )
        if len(self._origins) < len(merges) or any(out_of_order):
            raise ValueError(
                "each merge must make a new token from tokens that are made before it"
            )

    def can_follow(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the token boundary.

        Undoes both tokens' merges in reverse order to check every pair seen at the boundary.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = self._origin(
                left
            ), self._origin(right)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def spellings(self, symbols: Sequence[int]) -> dict[int, tuple[int, ...]]:
        """Map each reachable token to its symbols, omitting tokens pre-empted by other merges."""
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for token, (rank, left, right) in self._origins.items():
            if (
                left in token_symbols
                and right in token_symbols
                and self.can_follow(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        return token_symbols

    def _origin(self, token: int) -> tuple[int, int, int]:
        return self._origins.get(token) or (-1, token, token)


class SuffixAutomaton:
    """Automaton that finds the tokens ending at each input position (Aho and Corasick, 1975).

    A state is the longest input suffix that is also a token prefix; state 0 is the empty suffix.
    ``longest[state]`` is the longest matching token, and ``shorter[token]`` the next shorter match.
    """

    def __init__(self, token_symbols: Mapping[int, tuple[int, ...]]):
        token_ids = {symbols: token for token, symbols in token_symbols.items()}
        prefixes = {
            symbols[:end] for symbols in token_ids for end in range(len(symbols) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._edges: dict[int, int] = {}
        self._links = [0] * len(states)
        self.longest = np.full(len(states), -1)
        self.shorter = np.full(max(token_symbols) + 1, -1)
        for prefix, state in list(states.items())[1:]:
            parent, symbol = states[prefix[:-1]], prefix[-1]
            failure_link = self._links[state] = (
                self.step(self._links[parent], symbol) if parent else 0
            )
            self._edges[parent << _FIELD_BITS | symbol] = state
            self.longest[state] = token_ids.get(prefix, self.longest[failure_link])
            if prefix in token_ids:
                self.shorter[token_ids[prefix]] = self.longest[failure_link]

    def step(self, state: int, symbol: int) -> int:
        """Return the next state. Every symbol is a token, so state 0 always has a transition."""
        while (next_state := self._edges.get(state << _FIELD_BITS | symbol)) is None:
            state = self._links[state]
        return next_state


class PrefixEncoder:
    """Linear-time BPE encoder for words given as symbol sequences."""

    def __init__(self, symbols: Sequence[int], merges: Merges):
        token_symbols = merges.spellings(symbols)
        self._merges = merges
        self._automaton = SuffixAutomaton(token_symbols)
        self._lengths = np.array(
            [
                len(token_symbols.get(token, ()))
                for token in range(max(token_symbols) + 1)
            ]
        )
        if max(len(self._lengths), len(self._automaton.longest)) > _FIELD:
            raise ValueError(
                f"the vocabulary has more than {_FIELD} beginnings of tokens"
            )

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word by following the back-pointers from its end."""
        last_tokens = self.last_tokens(words)
        is_end = np.zeros(len(last_tokens), bool)
        starts = words.offsets[:-1]
        ends = words.offsets[1:] - 1
        while (unfinished := ends >= starts).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            is_end[ends] = True
            ends = ends - self._lengths[last_tokens[ends]]
        return RaggedArray(
            last_tokens[is_end],
            np.cumulative_sum(is_end, include_initial=True)[words.offsets],
        )

    def last_tokens(self, words: RaggedArray) -> np.ndarray:
        """Return the last token in the encoding of every prefix of each word."""
        (step, can_follow), automaton = self._memos, self._automaton
        size_order = np.argsort(words.sizes)
        starts = words.offsets[size_order]
        sizes = words.sizes[size_order]
        last_tokens = np.zeros(len(words.values), np.int32)
        states = np.zeros_like(starts)
        depth = 0
        while (
            len(words) - (n_done := np.searchsorted(sizes, depth, "right"))
            >= _SMALL_BATCH_WORDS
        ):
            positions = starts[n_done:] + depth
            states[n_done:] = step(states[n_done:], words.values[positions])
            tokens = automaton.longest[states[n_done:]]
            while len(positions):
                last_tokens[positions] = tokens
                non_initial = np.flatnonzero(self._lengths[tokens] <= depth)
                positions = positions[non_initial]
                tokens = tokens[non_initial]
                rejected = (
                    can_follow(last_tokens[positions - self._lengths[tokens]], tokens)
                    == 0
                )
                positions = positions[rejected]
                tokens = automaton.shorter[tokens[rejected]]
            depth += 1
        for word_idx, state in zip(size_order[n_done:], states[n_done:].tolist()):
            self._finish(
                words[word_idx],
                RaggedArray(last_tokens, words.offsets)[word_idx],
                depth,
                state,
            )
        return last_tokens

    def _finish(
        self, word: np.ndarray, last_tokens: np.ndarray, depth: int, state: int
    ) -> None:
        """Fill in ``last_tokens`` for one word, resuming from ``state`` at position ``depth``."""
        automaton = self._automaton
        can_follow = self._merges.can_follow
        for position in range(depth, len(word)):
            state = automaton.step(state, word.item(position))
            token = automaton.longest.item(state)
            while (prev_end := position - self._lengths.item(token)) >= 0:
                if can_follow(last_tokens.item(prev_end), token):
                    break
                token = automaton.shorter.item(token)
            last_tokens[position] = token

    @cached_property
    def _memos(self) -> tuple[Callable, Callable]:
        return _vectorize_with_cache(self._automaton.step), _vectorize_with_cache(
            self._merges.can_follow
        )


def _vectorize_with_cache(func: Callable[[int, int], int]) -> Callable:
    """Vectorize ``func`` over arrays, memoizing recent results in a fixed-size cache."""
    cache = np.full(1 << _MEMO_BITS, -1)

    def lookup(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << _FIELD_BITS | second
        slots = (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = cache[slots]
        misses = np.flatnonzero(entries >> _FIELD_BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = map(
                func, (new_keys >> _FIELD_BITS).tolist(), (new_keys & _FIELD).tolist()
            )
            entries[misses] = (
                new_keys << _FIELD_BITS | np.fromiter(results, np.int64)
            )[inverse]
            cache[slots[misses]] = entries[misses]
        return entries & _FIELD

    return lookup
