"""Derive the trigrams a text must contain to match a regular expression (based on Cox 2012).

Patterns are parsed with Python's own regex parser. Trigrams are extracted from UTF-8 with A-Z lowercased, so the
same query works whether or not the pattern ignores ASCII case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as nodes
from re import _parser as parser

_MAX_EXACT_STRINGS = 64
_MAX_CLASS_SIZE = 8
_EMPTY_STRING_SET = frozenset([b""])


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: frozenset[bytes] | Query) -> Query:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _analyze_character_class(members: list[tuple]) -> frozenset[bytes] | Query:
    ranges = [
        (value, value) if opcode is nodes.LITERAL else value
        for opcode, value in members
    ]
    if any(opcode not in (nodes.LITERAL, nodes.RANGE) for opcode, _ in members):
        return MATCH_ALL
    if sum(last - first + 1 for first, last in ranges) > _MAX_CLASS_SIZE:
        return MATCH_ALL
    characters = (
        chr(code) for first, last in ranges for code in range(first, last + 1)
    )
    return frozenset(
        character.encode(errors="surrogatepass").lower() for character in characters
    )


def _analyze_elements(pattern: Iterable[tuple]) -> Iterator[frozenset[bytes] | Query]:
    """Yield the exact set of strings each pattern element matches if that set is small, otherwise a query."""
    for opcode, value in pattern:
        if opcode is nodes.LITERAL:
            yield _analyze_character_class([(opcode, value)])
        elif opcode is nodes.IN:
            yield _analyze_character_class(value)
        elif opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT):
            yield _EMPTY_STRING_SET
        elif opcode is nodes.SUBPATTERN and not value[1] & re.UNICODE:
            yield from _analyze_elements(value[3])
        elif opcode is nodes.BRANCH:
            branches = [_analyze_sequence(branch) for branch in value[1]]
            all_exact = all(isinstance(branch, frozenset) for branch in branches)
            yield (
                frozenset().union(*branches)
                if all_exact
                else _any_of(map(_as_query, branches))
            )
        elif opcode in (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT):
            min_repeats = value[0]
            max_repeats = value[1]
            body = _analyze_sequence(value[2])
            required_repeats = [body] * min(min_repeats, 3)
            if (min_repeats, max_repeats) == (0, 1) and isinstance(body, frozenset):
                yield body | _EMPTY_STRING_SET
            elif max_repeats == len(required_repeats):
                yield from required_repeats
            else:
                # Emit the required repetitions twice: they adjoin both the preceding and the following element.
                yield from (*required_repeats, MATCH_ALL, *required_repeats)
        else:
            yield MATCH_ALL


def _analyze_sequence(pattern: Iterable[tuple]) -> frozenset[bytes] | Query:
    exact_strings, clauses = _EMPTY_STRING_SET, []
    for element in _analyze_elements(pattern):
        if not isinstance(element, frozenset):
            exact_strings, clauses = _EMPTY_STRING_SET, [
                *clauses,
                exact_strings,
                element,
            ]
        elif len(exact_strings) * len(element) > _MAX_EXACT_STRINGS:
            exact_strings, clauses = element, [*clauses, exact_strings]
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in element
            )
    return (
        _all_of(map(_as_query, [*clauses, exact_strings])) if clauses else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for ``pattern`` under ``re.ASCII``.

    Return ``MATCH_ALL`` if the pattern requires no trigrams.
    """
    return _as_query(_analyze_sequence(parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )
