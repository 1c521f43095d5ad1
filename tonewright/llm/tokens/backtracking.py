"""Exact byte-pair encoding of a single word in linear time, without applying merges.

Two tokens are *compatible* if BPE encodes their concatenation as those same two tokens. A token
sequence is a word's BPE encoding if and only if all adjacent pairs are compatible, and that sequence
is unique (van Antwerpen and Neubeck, 2024). The search runs right to left, tries the longest match
first and backtracks at dead ends, which are memoised so they are never revisited.
"""

from collections.abc import Iterable, Mapping
from math import inf

from ahocorasick import Automaton

_NO_TOKEN = -1
_MAX_TABLE_PAIRS = 2**19

# Code point offset that marks the end-of-word variant of a symbol.
_WORD_END_OFFSET = 0x1000


class BacktrackingEncoder:
    """Byte-level BPE encoder built from a vocabulary and its merges in priority order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[tuple[str, str]],
        word_suffix: str = "",
    ) -> None:
        n_ids = max(vocabulary.values()) + 1
        self._marks_end = bool(word_suffix)
        self._ranks: dict[tuple[int, int], int] = {}
        self._born = [_NO_TOKEN] * n_ids
        self._parts = [(_NO_TOKEN, _NO_TOKEN)] * n_ids
        self._pair_table: dict[int, bool] = {}

        token_texts = _get_token_symbols(vocabulary, word_suffix)
        forward_refs = set()
        for rank, (first, second) in enumerate(merges):
            left, right, merged = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            forward_refs |= {part for part in (left, right) if part not in token_texts}
            # Skip unreachable merges: if an earlier merge crosses the boundary, this token is never produced.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                if merged in forward_refs:
                    raise ValueError(
                        f"Token {first + second!r} is merged further before it is made"
                    )
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._ranks[left, right], self._born[merged], self._parts[merged] = (
                    rank,
                    rank,
                    (left, right),
                )

        self._automaton = Automaton()
        for token, text in token_texts.items():
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()
        self._lengths = [0] * n_ids
        self._shorter = [_NO_TOKEN] * n_ids
        for token, text in token_texts.items():
            self._lengths[token] = len(text)
            self._shorter[token] = self._longest_by_end(text[1:]).get(
                len(text) - 2, _NO_TOKEN
            )

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids. The word must use the vocabulary's alphabet."""
        if self._marks_end and word:
            word = word[:-1] + _mark_word_end(word[-1])
        longest_matches = self._longest_by_end(word)
        if len(longest_matches) < len(word):
            raise ValueError(f"The vocabulary lacks a symbol of {word!r}")
        lengths = self._lengths
        longest_suffix = self._shorter
        compatible = self.compatible
        stack, dead_ends = [], set()
        end = len(word)
        token = longest_matches.get(end - 1)
        while end:
            if token == _NO_TOKEN:
                dead_ends.add(end)
                token = stack.pop()
                end += lengths[token]
                token = longest_suffix[token]
            elif end - lengths[token] in dead_ends or (
                stack and not compatible(token, stack[-1])
            ):
                token = longest_suffix[token]
            else:
                stack.append(token)
                end -= lengths[token]
                token = longest_matches.get(end - 1)
        return stack[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent. Cached lazily, as a table of all pairs would be too large."""
        cache_key = left << 32 | right
        is_compatible = self._pair_table.get(cache_key)
        if is_compatible is None:
            is_compatible = self._stay_apart(left, right)
            if len(self._pair_table) < _MAX_TABLE_PAIRS:
                self._pair_table[cache_key] = is_compatible
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing both tokens' merges in reverse."""
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit = self._born[left]
                left = self._parts[left][1]
            elif self._born[right] != _NO_TOKEN:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit = self._born[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _longest_by_end(self, text: str) -> dict[int, int]:
        """Map each index to the longest token ending there. The automaton reports the longest match first."""
        longest_matches = {}
        for end, token in self._automaton.iter(text):
            if end not in longest_matches:
                longest_matches[end] = token
        return longest_matches


def _get_token_symbols(
    vocabulary: Mapping[str, int], word_suffix: str
) -> dict[int, str]:
    symbols = {token: text for text, token in vocabulary.items() if len(text) == 1}
    if word_suffix:
        word_end_symbols = (
            text for text in list(symbols.values()) if text + word_suffix in vocabulary
        )
        symbols |= {
            vocabulary[text + word_suffix]: _mark_word_end(text)
            for text in word_end_symbols
        }
    return symbols


def _mark_word_end(symbol: str) -> str:
    return chr(ord(symbol) + _WORD_END_OFFSET)
