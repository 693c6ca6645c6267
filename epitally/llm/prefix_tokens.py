"""Byte-level BPE encoding of a piece of text by dynamic programming over its prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes. Each prefix therefore has exactly one valid last token: the one that forms a valid pair
with the last token of the preceding bytes. A table of these last tokens represents the encoding
of every prefix, and appending bytes only appends entries.
"""

import base64
import math
from typing import NamedTuple

import ahocorasick

# The pair validity cache is cleared at this size to bound memory per task.
_PAIR_CACHE_SIZE = 1 << 19


class Vocabulary(NamedTuple):
    """Token bytes by id, and the (left, right) merge pair of each token reachable by merging."""

    tokens: list[bytes]
    halves: dict[int, tuple[int, int]]


def parse_ranks(content: bytes) -> Vocabulary:
    """Parse a rank file. Each line has a base64 token and its rank, which is also its id."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    merge_pairs: dict[int, tuple[int, int]] = {}
    merge_ranks: dict[tuple[int, int], int] = {}
    reachable = {token: rank for token, rank in ranks.items() if len(token) == 1}
    for rank, token in enumerate(tokens):
        for split in range(1, len(token)):
            pair = reachable.get(token[:split]), reachable.get(token[split:])
            if None not in pair and _is_valid_token_pair(
                *pair, merge_pairs, merge_ranks
            ):
                merge_pairs[rank], merge_ranks[pair], reachable[token] = (
                    pair,
                    rank,
                    rank,
                )
                break
    return Vocabulary(tokens, merge_pairs)


def _is_valid_token_pair(
    left: int, right: int, merge_pairs: dict, merge_ranks: dict
) -> bool:
    """Return whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

    Undo their merges in reverse order. The pair is invalid if, at any step, the tokens at the
    boundary have a merge that would have been applied first. Rank ties go to the leftmost merge.
    """
    rank_limit = math.inf
    while merge_ranks.get((left, right), math.inf) >= rank_limit:
        if right in merge_pairs and (right >= left or left not in merge_pairs):
            rank_limit = right + 1
            right = merge_pairs[right][0]
        elif left in merge_pairs:
            rank_limit, left = left, merge_pairs[left][1]
        else:
            return True
    return False


class PrefixEncoder:
    """Incremental BPE encoder. Table entry ``i`` is the last token of the first ``i + 1`` bytes."""

    def __init__(self, vocabulary: Vocabulary):
        tokens, self._halves = vocabulary
        self._merges = {pair: token for token, pair in self._halves.items()}
        self._lengths = [len(token) for token in tokens]
        self._longest = max(self._lengths)
        self._whole = {token: rank for rank, token in enumerate(tokens) if token}
        self._verdicts: dict[int, bool] = {}
        self._suffixes = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            if len(token) == 1 or rank in self._halves:
                self._suffixes.add_word(token.decode("latin-1"), rank)
        self._suffixes.make_automaton()

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a prefix's ``table`` in place to cover all of ``piece``, and return it.

        After an append, the cost depends only on the new bytes. After an edit, pass the entries
        before the edit position.
        """
        lengths = self._lengths
        pair_cache = self._verdicts
        prefix_length = len(table)
        scan_start = max(0, prefix_length - self._longest)
        next_end = prefix_length - scan_start
        for end, token in self._suffixes.iter(piece[scan_start:].decode("latin-1")):
            if end != next_end:
                continue
            prev_end = scan_start + end - lengths[token]
            if prev_end >= 0:
                is_valid = pair_cache.get(table[prev_end] << 32 | token)
                if not (
                    self._judge(table[prev_end], token)
                    if is_valid is None
                    else is_valid
                ):
                    continue
            table.append(token)
            next_end += 1
        if len(table) < len(piece):
            raise ValueError(
                "The ranks are not in the order of a byte-pair encoding's merges."
            )
        return table

    def tokens(self, table: list[int], length: int) -> list[int]:
        """Return the token ids of the first ``length`` bytes by backtracking through ``table``."""
        token_ids = []
        while length:
            token_ids.append(token := table[length - 1])
            length -= self._lengths[token]
        token_ids.reverse()
        return token_ids

    def encode(self, piece: bytes) -> list[int]:
        """Encode ``piece`` as token ids. An exact vocabulary match is returned as a single token."""
        if piece in self._whole:
            return [self._whole[piece]]
        return self.tokens(self.extend([], piece), len(piece))

    def _judge(self, left: int, right: int) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_valid = _is_valid_token_pair(left, right, self._halves, self._merges)
        self._verdicts[left << 32 | right] = is_valid
        return is_valid
