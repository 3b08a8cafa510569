"""Build a query for the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Subpatterns that match only a
few strings are expanded into exact string sets, and any other subpattern ends the current concatenation.
Trigrams are lowercase printable ASCII, so the same query works for case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

_MAX_SPELLINGS = 16
_MAX_CLASS_SIZE = 6


@dataclass(frozen=True)
class Query:
    """A conjunction or disjunction of trigrams and subqueries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def evaluate[Truth](self, predicate: Callable[[str], Truth]) -> Truth | bool:
        """Evaluate the query using a predicate that maps each trigram to a Boolean or a column."""
        values = [
            predicate(part) if isinstance(part, str) else part.evaluate(predicate)
            for part in self.parts
        ]
        return (
            reduce(operator.and_ if self.needs_all else operator.or_, values)
            if values
            else True
        )


MATCH_ALL = Query(True, ())

# Analysis of a subpattern: its exact string set if small, otherwise None and the query that matches must satisfy.
_RegexInfo = tuple[set[str] | None, Query]


def _combine_queries(needs_all: bool, parts: Iterable[Query | str]) -> Query:
    distinct = tuple(dict.fromkeys(parts))
    if not needs_all and MATCH_ALL in distinct:
        return MATCH_ALL
    distinct = tuple(part for part in distinct if part != MATCH_ALL)
    return (
        distinct[0]
        if len(distinct) == 1 and isinstance(distinct[0], Query)
        else Query(needs_all, distinct)
    )


def _required_trigrams(strings: set[str] | None, query: Query = MATCH_ALL) -> Query:
    if strings is None:
        return query
    conjunctions = (
        _combine_queries(True, (string[i : i + 3] for i in range(len(string) - 2)))
        for string in sorted(strings)
    )
    return _combine_queries(False, conjunctions)


def _expand_char_class(members: list) -> set[str] | None:
    if len(members) > 1 and {
        (syntax.LITERAL, ord("[")),
        (syntax.LITERAL, ord("&")),
    } & set(members):
        raise re.error("Java may read this class as a union or an intersection.")
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return None
    ranges = [
        operand if opcode is syntax.RANGE else (operand, operand)
        for opcode, operand in members
    ]
    if any(low < ord(" ") or high > ord("~") for low, high in ranges):
        return None
    characters = {
        chr(code_point).lower()
        for low, high in ranges
        for code_point in range(low, high + 1)
    }
    return characters if len(characters) <= _MAX_CLASS_SIZE else None


def _analyze_node(opcode: object, operand: object) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _expand_char_class([(opcode, operand)]), MATCH_ALL
        case syntax.IN:
            return _expand_char_class(operand), MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in operand[-1]]
            if all(strings is not None for strings, _ in branches):
                return set().union(*(strings for strings, _ in branches)), MATCH_ALL
            return None, _combine_queries(
                False, (_required_trigrams(*branch) for branch in branches)
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, subpattern = operand
            strings, query = _analyze_sequence(subpattern)
            if strings is not None and (min_repeats, max_repeats) == (0, 1):
                return strings | {""}, MATCH_ALL
            return None, (
                _required_trigrams(strings, query) if min_repeats else MATCH_ALL
            )
    return None, MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    required_queries, current_strings = [], {""}
    for node in nodes:
        strings, query = _analyze_node(*node)
        if (
            strings is not None
            and len(current_strings) * len(strings) <= _MAX_SPELLINGS
        ):
            current_strings = {
                prefix + suffix for prefix in current_strings for suffix in strings
            }
        else:
            required_queries += [_required_trigrams(current_strings), query]
            current_strings = strings or {""}
    return (
        (
            None,
            _combine_queries(
                True, [*required_queries, _required_trigrams(current_strings)]
            ),
        )
        if required_queries
        else (current_strings, MATCH_ALL)
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for the pattern.

    Return ``MATCH_ALL`` if no trigram is required or the pattern uses Java-only syntax.
    """
    try:
        return _required_trigrams(*_analyze_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, ValueError):
        return MATCH_ALL
