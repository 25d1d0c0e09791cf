"""Scan texts for credentials with a trigram index, using only built-in DataFrame functions.

Each rule's pattern implies a Boolean query over trigrams. The pattern runs only on the documents
that the index returns for that query. A rule with no required trigrams runs on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starfold.llm import trigrams
from starfold.llm.columns import let, prefix_sums, unique_column_name, sanitize_text
from starfold.llm.keys import LookupTable


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    A match counts if its capture ``group`` has at least ``min_length`` characters. The pattern
    must have the same semantics in Java, which runs it, and in Python, which analyzes it.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    SecretRule("url_password", r"://[A-Za-z0-9._%+-]+:[A-Za-z0-9._%+!$&*=~-]{4,}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: the spans ``(kind, start, end)`` in each full text.

    Spans are sorted by start, then by rule. Offsets are zero-based code points, and the end is
    exclusive. Each rule finds its leftmost non-overlapping matches, then drops those that are too
    short. ``index`` is a precomputed result of ``trigrams.build_index`` for these documents; if
    omitted, the required postings are built.

    A null or empty text has no spans. Rows with duplicate or null ids are selected as candidates
    together, but each is verified against its own text, so duplicate rows get identical results.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    if not all(trigrams.min_match_length(rule.pattern) for rule in rules):
        raise ValueError("a rule must not match the empty string")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = trigrams.build_index(
            docs, id_col, text_col, trigrams.collect_trigrams(queries.values())
        )
    candidate_kinds_col = unique_column_name("suspected", docs)
    candidates = LookupTable(
        trigrams.search_index(index, queries).toDF("doc", candidate_kinds_col)
    )

    def apply_rules(text: Column) -> Column:
        rule_spans = []
        for rank, rule in enumerate(rules):
            is_candidate = (
                array_contains(candidate_kinds_col, rule.kind)
                if rule.kind in queries
                else lit(True)
            )
            rule_spans.append(when(is_candidate, _find_rule_spans(text, rule, rank)))
        return sort_array(flatten(array_compact(array(*rule_spans))))

    spans = transform(
        let(sanitize_text(text_col), apply_rules),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return (
        candidates.attach_to(docs, col(id_col))
        .withColumn("secrets", spans)
        .drop(candidate_kinds_col)
    )


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return one rule's spans, or null if its pattern has no matches.

    Offsets are prefix sums of the lengths of the matches and the gaps before them.
    """

    def build_span(hit: Column) -> Column:
        return struct(
            (hit["end"] - length(hit["match"])).alias("start"),
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            hit["end"].alias("end"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        end_offsets = prefix_sums(
            zip_with(gaps, matches, lambda a, b: length(a) + length(b))
        )
        group_values = regexp_extract_all(text, lit(rule.pattern), rule.group)
        hits = arrays_zip(matches, group_values if rule.group else matches, end_offsets)
        hits = hits.cast("array<struct<match:string,value:string,end:int>>")
        valid_hits = F.filter(hits, lambda hit: length(hit["value"]) >= rule.min_length)
        return when(size(matches) > 0, transform(valid_hits, build_span))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)
