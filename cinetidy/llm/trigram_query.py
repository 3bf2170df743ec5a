"""Boolean trigram queries that a regular expression implies.

A text can only match a pattern if it holds certain character triples. The triples are
taken from lower-cased text, so the same query serves patterns with and without regard
to case. A query is one of

* ``ANY``: nothing is required, every text is a candidate;
* a string of three characters: the text holds it;
* ``("and", queries)`` and ``("or", queries)``.
"""

from __future__ import annotations

import re
from itertools import product
from re import _constants as op
from re import _parser

ANY = ("and", ())
MAX_STRINGS = 64


def _all_of(parts) -> tuple | str:
    kept = list(dict.fromkeys(p for p in parts if p != ANY))
    return kept[0] if len(kept) == 1 else ("and", tuple(kept))


def _any_of(parts) -> tuple | str:
    kept = list(dict.fromkeys(parts))
    if ANY in kept:
        return ANY
    return kept[0] if len(kept) == 1 else ("or", tuple(kept))


def _holding(strings: set[str]) -> tuple | str:
    """The text holds at least one of the strings. A string whose trigrams include all
    of another's adds nothing."""
    grams = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return _any_of(_all_of(sorted(g)) for g in sorted(grams, key=sorted) if not any(h < g for h in grams))


def _strings_or_query(node) -> tuple[set[str] | None, tuple | str]:
    """All strings the parsed node can match, if they are few, and what it requires."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}, ANY
    if kind is op.AT or kind in (op.ASSERT, op.ASSERT_NOT):
        return {""}, ANY
    if kind is op.IN:
        letters = {chr(v).lower() for k, v in value if k is op.LITERAL}
        few = all(k is op.LITERAL for k, _ in value) and len(letters) <= 8
        return (letters if few else None), ANY
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        options = [_sequence(option) for option in value[1]]
        if all(strings is not None for strings, _ in options):
            return set().union(*(strings for strings, _ in options)), ANY
        return None, _any_of(
            _holding(strings) if strings is not None else query for strings, query in options
        )
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if strings is not None and (least, most) in ((0, 1), (1, 1)):
            return strings | ({""} if least == 0 else set()), ANY
        if least == 0:
            return None, ANY
        return None, _holding(strings) if strings is not None else query
    return None, ANY


def _sequence(nodes) -> tuple[set[str] | None, tuple | str]:
    """The same for nodes one after another: neighbouring short strings are joined."""
    required, run, exact = [], {""}, True
    for node in nodes:
        strings, query = _strings_or_query(node)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        exact = False
        required += [_holding(run), query]
        run = {""} if strings is None else strings
    return (run, ANY) if exact else (None, _all_of([*required, _holding(run)]))


def trigram_query(pattern: str) -> tuple | str:
    """What lower-cased text must hold for ``pattern`` to match anywhere in it."""
    strings, query = _sequence(_parser.parse(pattern, re.ASCII))
    return _holding(strings) if strings is not None else query


def trigrams_of(query: tuple | str) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*(trigrams_of(part) for part in query[1]))


def candidates(query: tuple | str, postings: dict[str, set[int]], everything: set[int]) -> set[int]:
    """Evaluate a query by intersecting and uniting posting lists."""
    if isinstance(query, str):
        return postings[query]
    if query == ANY:
        return everything
    found = [candidates(part, postings, everything) for part in query[1]]
    return set.intersection(*found) if query[0] == "and" else set.union(*found)
