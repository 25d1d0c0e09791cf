"""URL filtering using explicit rules and empirical-Bayes host reputation.

The model is hierarchical: a host's bad-page rate has a beta prior centred on its registered
domain's rate, the domain's on its suffix's, and the suffix's on the global rate. Each level's prior
strength is estimated from the variance between sibling groups in the labelled data. Hosts with few
labels are therefore shrunk towards their domain's rate, while those with many rely on their own.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from starfold.llm.columns import sanitize_text
from starfold.llm.keys import join_lookup, with_struct_fields
from starfold.llm.urls import (
    COMPOUND_SUFFIXES,
    extract_domain_and_suffix,
    extract_host,
    extract_path,
)
from starfold.plans.staging import materialize

# Bounds on prior strength, as page pseudo-counts. The minimum is used when data is insufficient.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

_LEVELS = ("host", "domain", "suffix")


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    credibility: float = 0.95,
    url_col: str = "url",
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, the host's reputation, the matched ``rule`` and the ``verdict``.

    ``outcomes`` holds labelled pages with ``url`` and ``bad`` columns. The longest matching rule
    takes precedence, with ties resolved to block. If no rule matches, ``rule`` is null and the page
    is blocked when its host's ``bad_rate_floor`` (see ``compute_host_reputation``) exceeds
    ``max_bad_rate``.

    URLs that are null or lack ``://`` get an empty host and path and are classified normally.
    Duplicate pages get the same verdict.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    url = sanitize_text(url_col)
    parsed_df = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    reputation_df = compute_host_reputation(
        parsed_df.select("host"), outcomes, credibility, suffixes
    )
    scored_df = join_lookup(parsed_df, col("host"), materialize(reputation_df))
    reputation_verdict = when(col("bad_rate_floor") > max_bad_rate, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
    )
    decisions = [
        *map(_evaluate_rule, sorted_rules),
        _decision_struct(lit(None).cast("string"), reputation_verdict),
    ]
    return with_struct_fields(scored_df, coalesce(*decisions))


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    credibility: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return the posterior ``bad_rate`` and its lower bound ``bad_rate_floor`` per distinct ``host``.

    The true rate exceeds the lower bound with a posterior probability of at least ``credibility``
    (Marchal and Arbel, "On the sub-Gaussianity of the Beta and Dirichlet distributions", 2017).
    Every row of ``outcomes`` with a non-null ``bad`` is counted. If there are none, all rates are
    0.5 and all lower bounds are below that.
    """
    if not 0 < credibility < 1:
        raise ValueError("credibility must lie between 0 and 1")
    is_bad = col("bad").cast("boolean").cast("double")
    host_counts_df = (
        outcomes.filter(is_bad.isNotNull())
        .groupBy(extract_host(sanitize_text("url")).alias("host"))
        .agg(count("*").cast("double").alias("pages"), F.sum(is_bad).alias("bad"))
    )
    level_counts, strengths, global_counts = _roll_up_counts(
        _with_domain_and_suffix(host_counts_df, suffixes)
    )

    # Each beta distribution is stored as pseudo-counts: ``weight`` total pages, ``alpha`` bad pages.
    posterior_df = _with_domain_and_suffix(hosts.select("host").distinct(), suffixes)
    global_posterior = {
        "alpha": lit(global_counts.bad + 0.5),
        "weight": lit(global_counts.pages + 1),
    }
    posterior_df = posterior_df.withColumns(global_posterior)
    for level in reversed(_LEVELS):
        posterior_df = join_lookup(
            posterior_df, col(level), level_counts[level].select(level, "pages", "bad")
        )
        posterior_df = posterior_df.fillna(0, ["pages", "bad"]).withColumns(
            _child_posterior(strengths[level])
        )
    mean = col("alpha") / col("weight")
    margin = sqrt(-math.log(1 - credibility) / (2 * (col("weight") + 1)))
    lower_bound = greatest(mean - margin, lit(0.0))
    return posterior_df.select(
        "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_floor")
    )


def estimate_prior_strength(
    group_counts: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the beta-binomial concentration from the variance between sibling groups.

    Uses the ANOVA method-of-moments estimator on each group's ``pages`` and ``bad`` counts.
    """
    pages, bad = col("pages"), col("bad")
    group_sum_squares = F.sum(bad * bad / pages)
    anova_df = group_counts.groupBy(*parent_cols).agg(
        (group_sum_squares - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        (count("*") - 1).alias("between_freedom"),
        (F.sum(bad) - group_sum_squares).alias("within"),
        F.sum(pages - 1).alias("within_freedom"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("size"),
    )
    stat_cols = anova_df.drop(*parent_cols).columns
    totals = (
        anova_df.agg(*(F.sum(name).alias(name) for name in stat_cols)).fillna(0).first()
    )
    if min(totals.between_freedom, totals.within_freedom) < 1:
        return WEAKEST_PRIOR
    within_variance = totals.within / totals.within_freedom
    between_variance = (
        totals.between - totals.between_freedom * within_variance
    ) / totals.size
    strength = within_variance / between_variance if between_variance > 0 else math.inf
    return min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _roll_up_counts(
    counts: DataFrame,
) -> tuple[dict[str, DataFrame], dict[str, float], Row]:
    """Return the per-level counts, per-level prior strengths and global counts."""
    level_counts, strengths = {}, {}
    for depth, level in enumerate(_LEVELS, start=1):
        parent_cols = _LEVELS[depth:]
        level_counts[level] = materialize(counts)
        strengths[level] = estimate_prior_strength(level_counts[level], parent_cols)
        page_weight = _effective_page_weight(strengths[level])
        weighted_sums = (
            F.sum(col(name) * page_weight).alias(name) for name in ("pages", "bad")
        )
        counts = level_counts[level].groupBy(*parent_cols).agg(*weighted_sums)
    return level_counts, strengths, counts.fillna(0).first()


def _effective_page_weight(strength: float) -> Column:
    """Return each page's weight at the parent level, adjusted for within-group correlation.

    A group's total weight is at most ``strength + 1``, so a large host cannot dominate its domain.
    """
    return (strength + 1) / (strength + col("pages"))


def _child_posterior(strength: float) -> dict[str, Column]:
    """Derive a child's posterior from its parent's and its own ``pages`` and ``bad`` counts.

    The prior is the parent's leave-one-out posterior, which avoids double-counting the child's
    pages. Its weight approaches ``strength`` only when the parent has ample other evidence.
    """
    page_weight = _effective_page_weight(strength)
    leave_one_out_weight = col("weight") - page_weight * col("pages")
    prior_scale = strength / (strength + leave_one_out_weight + 1)
    return {
        "alpha": prior_scale * (col("alpha") - page_weight * col("bad")) + col("bad"),
        "weight": prior_scale * leave_one_out_weight + col("pages"),
    }


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    domain, suffix = extract_domain_and_suffix(col("host"), suffixes)
    return hosts.withColumns({"domain": domain, "suffix": suffix})


def _evaluate_rule(rule: UrlRule) -> Column:
    matches_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    decision = _decision_struct(lit(rule.host + rule.path), lit(rule.verdict))
    return when(matches_host & col("path").startswith(rule.path), decision)


def _decision_struct(rule: Column, verdict: Column) -> Column:
    return struct(rule.alias("rule"), verdict.alias("verdict"))
