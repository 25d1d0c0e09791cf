"""An inverted trigram index and Boolean queries derived from regular expressions.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries
are case-insensitive, so one index supports every pattern. A query may return false positives but
never false negatives.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    size,
    substring,
    transform,
    when,
)

from starfold.llm.columns import index_range, let, sanitize_text

# A subpattern that expands to more literal strings than this is treated as a wildcard.
MAX_EXPANSIONS = 8

# Block size in bytes. Texts are indexed in overlapping blocks to keep exploded rows narrow.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds_for(self, trigrams: Column) -> Column:
        """Build a predicate that evaluates the query against a document's trigram array."""
        predicates = (
            (
                array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _build_sequence_query(syntax.parse(pattern))


def min_match_length(pattern: str) -> int:
    """Return the minimum length of a match, in characters."""
    return syntax.parse(pattern).getwidth()[0]


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    include_trigrams: Collection[str] | None = None,
) -> DataFrame:
    """Build ``(trigram, doc)`` postings for the ASCII trigrams in each lowercased text.

    Store the full index to support ad hoc patterns, or pass ``include_trigrams`` to index only
    those that will be queried. Each posting is a separate row, so the posting list of a frequent
    trigram is never collected. Texts sharing an ID, including null, are indexed as one document.
    """

    def split_into_blocks(data: Column) -> Column:
        block_indices = index_range(ceil(length(data) / _BLOCK_SIZE).cast("int"))
        return transform(
            block_indices,
            lambda i: substring(data, i * _BLOCK_SIZE + 1, _BLOCK_SIZE + 2),
        )

    lowercase_bytes = lower(sanitize_text(text_col)).cast("binary")
    trigram = substring("block", col("at") + 1, 3).cast("string")
    should_index = (
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if include_trigrams is None
        else trigram.isin(sorted(include_trigrams))
    )
    return (
        docs.select(
            col(id_col).alias("doc"),
            explode(let(lowercase_bytes, split_into_blocks)).alias("block"),
        )
        .withColumn("at", explode(index_range(length("block") - 2)))
        .filter(should_index)
        .select(trigram.alias("trigram"), "doc")
        .distinct()
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc`` that matches a query, with the matching query names in ``satisfied``.

    A single aggregation by document intersects and unions the posting lists for all queries. Each
    group contains only trigrams referenced by the queries. No query may be ``MATCH_ALL``.
    """
    postings_df = index.filter(
        col("trigram").isin(sorted(collect_trigrams(queries.values())))
    )
    doc_trigrams_df = postings_df.groupBy("doc").agg(
        collect_set("trigram").alias("trigrams")
    )
    match_exprs = [
        when(query.holds_for(col("trigrams")), name) for name, query in queries.items()
    ]
    matched_names = array_compact(array(*match_exprs).cast("array<string>"))
    return doc_trigrams_df.select("doc", matched_names.alias("satisfied")).filter(
        size("satisfied") > 0
    )


def collect_trigrams(queries: Iterable[Query]) -> set[str]:
    """Return all trigrams needed to evaluate the queries."""
    return set().union(*(query.trigrams() for query in queries))


def _combine_terms(needs_all: bool, terms: Iterable[Query | str]) -> Query:
    terms = list(dict.fromkeys(terms))
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms = [term for term in terms if term != MATCH_ALL]
    if len(terms) == 1 and isinstance(terms[0], Query):
        return terms[0]
    return Query(needs_all, tuple(terms))


def _build_any_literal_query(literals: set[str]) -> Query:
    def build_literal_query(text: str) -> Query:
        return _combine_terms(True, (text[i : i + 3] for i in range(len(text) - 2)))

    return _combine_terms(False, map(build_literal_query, sorted(literals)))


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build the conjunction of the queries for each run of expandable nodes and each other node."""
    conjuncts, run_literals = [], {""}
    for node in nodes:
        expansions = _expand_node(*node)
        if extended_literals := _concat_expansions(run_literals, expansions):
            run_literals = extended_literals
        else:
            conjuncts += [
                _build_any_literal_query(run_literals),
                MATCH_ALL if expansions else _build_nested_query(*node),
            ]
            run_literals = expansions or {""}
    return _combine_terms(True, [*conjuncts, _build_any_literal_query(run_literals)])


def _build_nested_query(operator: object, argument: tuple) -> Query:
    if operator is syntax.SUBPATTERN:
        return _build_sequence_query(argument[-1])
    if operator is syntax.BRANCH:
        return _combine_terms(False, map(_build_sequence_query, argument[-1]))
    if _is_repeat(operator) and argument[0] > 0:
        return _build_sequence_query(list(argument[-1]) * min(argument[0], 3))
    return MATCH_ALL


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in nodes), {""})


def _expand_node(operator: object, argument: object) -> set[str] | None:
    """Return all lowercased strings a node matches, or ``None`` if they cannot be enumerated."""
    if operator is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if operator is syntax.RANGE and argument[1] < 128:
        return _union_expansions(
            {chr(code).lower()} for code in range(argument[0], argument[1] + 1)
        )
    if operator is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in argument)
    if operator is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, argument[-1]))
    if operator is syntax.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if _is_repeat(operator) and argument[1] <= MAX_EXPANSIONS:
        min_repeats, max_repeats, body = argument
        return _union_expansions(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    if operator in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return None


def _is_repeat(operator: object) -> bool:
    return operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None:
        return None
    return _union_expansions({head + tail for tail in tails} for head in heads)


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= MAX_EXPANSIONS else None
