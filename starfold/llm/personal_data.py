"""Detect personally identifiable information (PII) by bootstrapping from well-formed entities.

Based on Agichtein and Gravano, "Snowball" (2000). Email addresses, IP addresses, card numbers and
phone numbers are the seeds. The words around each seed or other identifier-like token are context
patterns, and patterns and values form a bipartite graph. Each iteration scores patterns by their
values, then values by their best trusted pattern. For example, ``call me on _``, learned from
international numbers, detects a local number, which can then support further patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    lower,
    nvl,
    sort_array,
    struct,
    transform,
)

from starfold.errors import require_positive_int
from starfold.llm.batches import map_slices
from starfold.llm.columns import row_key, sanitize_text
from starfold.llm.keys import join_lookup
from starfold.plans.staging import materialize

# Seed regexes. The lookbehinds only avoid retrying inside a run that already failed to match.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CONTEXTUAL_KIND = "contextual"
PII_KINDS = (*SEED_PATTERNS, CONTEXTUAL_KIND)

# A candidate identifier is a token of this length with a digit or an @; spaces may group digits.
IDENTIFIER_LENGTHS = range(6, 65)
_IDENTIFIER = regex.compile(
    r"(?<![\w./@-])[A-Za-z_./-]*+[0-9@](?:[./-]*+[\w@]|(?<=[0-9])\x20[0-9])*+",
    regex.ASCII,
)

_SEED_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in SEED_PATTERNS.items()
}
_WORD = regex.compile(r"\p{L}+")
_CONTEXT_CHARACTERS = 40
_MENTION_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTIONS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,value:string,patterns:array<string>>>"
)

# Confidence increases up to this size are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


class BootstrapConfig(NamedTuple):
    """Thresholds for trusting a pattern, and an optional iteration limit.

    A pattern's confidence is the sum of its distinct values' scores divided by (their count + 1).
    Its support is the number of those values that have a score. Duplicate texts affect neither.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    max_turns: int | None = None


def find_personal_data(
    docs: DataFrame,
    trust: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``personal_data``: the PII spans ``(kind, start, end, confidence)`` in each full text.

    Spans are sorted in ``PII_KINDS`` order, then by start; offsets are in code points and ends are
    exclusive. A seed is a leftmost non-overlapping regex match that passes validation (IP: octets
    up to 255; card: 13 to 19 digits and Luhn; phone: 9 to 15 digits), and has confidence 1. A
    discovered value is marked wherever it occurs outside a seed. ``known`` may supply additional
    seeds in a ``value`` column.

    A null or empty text has no spans. Each row gets the spans of its own text, regardless of id.
    """
    key = row_key(id_col, text_col)
    text = sanitize_text(text_col)
    extracted = map_slices(_extract_mentions, text, _MENTIONS_SCHEMA).alias("mentions")
    # Every seed and candidate identifier contains a digit or an @, so other texts can be skipped.
    scanned = docs.filter(text.rlike("[0-9@]")).select(key.alias("key"), extracted)
    mentions = materialize(scanned.select("key", inline("mentions")))

    is_seed = col("kind") != CONTEXTUAL_KIND
    seeds = mentions.filter(is_seed).select("value")
    if known is not None:
        seeds = seeds.union(known.select(lower("value")).dropna())
    graph = mentions.select(explode("patterns").alias("pattern"), "value")
    scores = bootstrap(graph, seeds, trust)

    seed_spans = mentions.filter(is_seed).withColumn("confidence", lit(1.0))
    spans = seed_spans.unionByName(
        join_lookup(mentions.filter(~is_seed), col("value"), scores, "inner")
    )
    spans_by_row = spans.groupBy("key").agg(_ordered_spans().alias("personal_data"))
    return join_lookup(docs, key, spans_by_row).withColumn(
        "personal_data", nvl("personal_data", array())
    )


def bootstrap(
    graph: DataFrame, seeds: DataFrame, trust: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each seed or discovered ``value`` with its ``confidence``.

    ``graph`` contains ``(pattern, value)`` edges. Stops after the first iteration that neither
    discovers a value nor raises a confidence. Scores are materialized on every iteration, so
    losing an executor costs at most one iteration.
    """
    if trust.max_turns is not None:
        require_positive_int("max_turns", trust.max_turns)
    edges = materialize(graph.distinct())
    pattern_counts = materialize(
        edges.groupBy("pattern").count().filter(col("count") >= trust.min_support)
    )
    edges = materialize(join_lookup(edges, col("pattern"), pattern_counts, "inner"))
    scores = materialize(seeds.distinct().withColumn("confidence", lit(1.0)))
    has_improved = col("earlier").isNull() | (
        col("confidence") > col("earlier") + _ROUNDING_TOLERANCE
    )
    for iteration in count(1):
        trusted_patterns = _find_trusted_patterns(edges, scores, trust)
        propagated_scores = join_lookup(
            edges, col("pattern"), trusted_patterns, "inner"
        ).select(scores.columns)
        best_scores = materialize(
            scores.withColumn("earlier", col("confidence"))
            .unionByName(propagated_scores, allowMissingColumns=True)
            .groupBy("value")
            .agg(
                F.max("confidence").alias("confidence"),
                F.max("earlier").alias("earlier"),
            )
        )
        scores = best_scores.drop("earlier")
        if iteration == trust.max_turns or best_scores.filter(has_improved).isEmpty():
            break
    return scores


def _find_trusted_patterns(
    edges: DataFrame, scores: DataFrame, trust: BootstrapConfig
) -> DataFrame:
    """Return each trusted ``pattern`` with its fixed-point ``confidence``.

    A pattern raises the scores of its weaker values, which in turn raise its own. This converges
    to the highest confidence it would get from its top k values alone, over all k, so the limit is
    computed directly instead of over many iterations.
    """
    confidence_counts = (
        join_lookup(edges, col("value"), scores, "inner")
        .groupBy("pattern", "count", "confidence")
        .agg(F.count("*").alias("values"))
    )
    confidence_window = Window.partitionBy("pattern").orderBy(desc("confidence"))
    running_totals = {
        "total": F.sum(col("confidence") * col("values")).over(confidence_window),
        "support": F.sum("values").over(confidence_window),
    }
    meets_min_confidence = F.max("total") / (F.max("count") + 1) >= trust.min_confidence
    return (
        confidence_counts.withColumns(running_totals)
        .groupBy("pattern")
        .agg(
            F.max(col("total") / (col("support") + 1)).alias("confidence"),
            (meets_min_confidence & (F.max("support") >= trust.min_support)).alias(
                "is_trusted"
            ),
        )
        .filter("is_trusted")
        .drop("is_trusted")
    )


def _ordered_spans() -> Column:
    rank = array_position(lit(list(PII_KINDS)), col("kind")).alias("rank")
    spans = collect_set(struct(rank, "kind", "start", "end", "confidence"))
    return transform(sort_array(spans), lambda span: span.dropFields("rank"))


def _extract_mentions(texts: pa.Array) -> pa.Array:
    mentions = [
        [
            (
                kind,
                start,
                end,
                text[start:end].lower(),
                _extract_context_patterns(text, start, end),
            )
            for start, end, kind in _find_candidate_spans(text)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(mentions, pa.list_(_MENTION_ARROW_TYPE))


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the seed spans of a text, then the candidate identifiers in the gaps between them."""
    seeds = sorted(
        (*match.span(), kind)
        for kind, pattern in _SEED_REGEXES.items()
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    )
    yield from seeds
    gap_start = 0
    for start, end, _ in [*seeds, (len(text), len(text), None)]:
        for match in _IDENTIFIER.finditer(text, gap_start, max(gap_start, start)):
            if len(match[0]) in IDENTIFIER_LENGTHS:
                yield *match.span(), CONTEXTUAL_KIND
        gap_start = max(gap_start, end)


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from one or two words before a span, one on each side, and two after it."""
    before = _WORD.findall(text[max(0, start - _CONTEXT_CHARACTERS) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]
