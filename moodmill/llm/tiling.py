"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), for one pair of token sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def _rolling_hashes(
    tokens: Sequence[int | None], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[end - length] * outgoing_weight if run_length >= length else 0)
        ) % _MODULUS
        run_length += 1
        if run_length >= length:
            yield end - length + 1, window_hash


def _longest_matches(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return the longest matches with at least ``min_length`` unmarked tokens. Both sequences must end in None."""
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for start, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash][pattern[start - 1]].append(start)
    longest, matches = min_length, []
    for text_start, window_hash in _rolling_hashes(text, min_length):
        for prev_token, pattern_starts in starts_by_hash.get(window_hash, {}).items():
            if prev_token is not None and prev_token == text[text_start - 1]:
                # Skip suffixes of matches that start earlier.
                continue
            for start in pattern_starts:
                length = 0
                while (
                    pattern[start + length] is not None
                    and pattern[start + length] == text[text_start + length]
                ):
                    length += 1
                if length > longest:
                    longest, matches = length, []
                if length == longest:
                    matches.append(Tile(start, text_start, length))
    return sorted(matches)


def greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Build tiles by repeatedly marking the longest common run of at least ``min_match`` unmarked tokens.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in the pattern, then
    in the text. None represents a token that is already marked.
    """
    pattern, text, tiles = [*pattern, None], [*text, None], []
    search_length = max(min(len(pattern), len(text)) // 2, min_match)
    while sum(token is not None for token in pattern) >= min_match:
        matches = _longest_matches(pattern, text, search_length)
        if not matches:
            if search_length == min_match:
                break
            search_length = max(search_length // 2, min_match)
        for start, text_start, length in matches:
            # Any overlapping tile is as long as this match, so checking the endpoints is sufficient.
            endpoints = (
                pattern[start],
                pattern[start + length - 1],
                text[text_start],
                text[text_start + length - 1],
            )
            if None not in endpoints:
                pattern[start : start + length] = text[
                    text_start : text_start + length
                ] = [None] * length
                tiles.append(Tile(start, text_start, length))
    return tiles
