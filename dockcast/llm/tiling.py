"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A run of tokens common to both sequences that overlaps no other tile in either."""

    pattern_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence that tracks which tokens are already covered by a tile."""

    def __init__(self, tokens: Sequence[int]) -> None:
        self.tokens = tokens
        # The trailing False is a sentinel that stops matches at both ends, since it is also at index -1.
        self.free = [True] * len(tokens) + [False]

    def rolling_hashes(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start position and hash of every unmarked run of ``length`` tokens."""
        base_power = pow(_BASE, length, _MODULUS)
        digest = run_length = 0
        for position, token in enumerate(self.tokens):
            digest, run_length = (
                ((digest * _BASE + token) % _MODULUS, run_length + 1)
                if self.free[position]
                else (0, 0)
            )
            if run_length > length:
                digest = (
                    digest - base_power * self.tokens[position - length]
                ) % _MODULUS
            if run_length >= length:
                yield position - length + 1, digest


def _maximal_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, min_length: int
) -> Iterator[Tile]:
    """Yield all unmarked matches of at least ``min_length`` tokens that cannot be extended in either direction."""

    def tokens_match(left: int, right: int) -> bool:
        return (
            pattern.free[left]
            and text.free[right]
            and pattern.tokens[left] == text.tokens[right]
        )

    starts_by_hash = defaultdict(list)
    for left, digest in pattern.rolling_hashes(min_length):
        starts_by_hash[digest].append(left)
    for right, digest in text.rolling_hashes(min_length) if starts_by_hash else ():
        for left in starts_by_hash.get(digest, ()):
            if not tokens_match(left - 1, right - 1):
                length = 0
                while tokens_match(left + length, right + length):
                    length += 1
                if length >= min_length:
                    yield Tile(left, right, length)


def _mark_tiles(
    pattern: _MarkedSequence, text: _MarkedSequence, min_length: int
) -> Iterator[Tile]:
    """Mark and yield tiles, longest first. The unmarked parts of a partially occluded match are requeued."""
    queue = [
        (-length, left, right)
        for left, right, length in _maximal_matches(pattern, text, min_length)
    ]
    heapq.heapify(queue)
    while queue:
        negative_length, left, right = heapq.heappop(queue)
        length = -negative_length
        unmarked = [
            pattern.free[left + offset] and text.free[right + offset]
            for offset in range(length)
        ]
        if all(unmarked):
            pattern.free[left : left + length] = text.free[right : right + length] = [
                False
            ] * length
            yield Tile(left, right, length)
            continue
        for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
            offsets = list(run)
            if is_unmarked and len(offsets) >= min_length:
                heapq.heappush(
                    queue, (-len(offsets), left + offsets[0], right + offsets[0])
                )


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Return tiles of at least ``min_match`` tokens, longest first, with ties ordered by pattern then text position."""
    sequences = _MarkedSequence(pattern), _MarkedSequence(text)
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    tiles = list(_mark_tiles(*sequences, search_length))
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        tiles += _mark_tiles(*sequences, search_length)
    return tiles
