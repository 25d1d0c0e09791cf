"""Exact Jaccard set similarity self-join using grouped prefix filtering.

Based on Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (VLDB 2012). With elements
sorted by ascending frequency, two similar sets must share an element in their short prefixes. Sets
with the same size and prefix form a group, group pairs are filtered by size and position, and only
the remaining pairs are expanded to their members and verified. Elements unique to one set can never
match, so only their count is kept (``blanks``): variants of a text that differ only in such
elements share a group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starfold.llm.keys import join_lookup
from starfold.plans.components import connected_components
from starfold.plans.joins import prefix_columns, salted_join
from starfold.plans.staging import materialize


class JaccardThreshold:
    """A minimum Jaccard similarity and its derived bounds, computed in exact arithmetic."""

    def __init__(self, similarity: float) -> None:
        self._over, self._under = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )
        if not 0 < self._over <= self._under:
            raise ValueError("the similarity must be above 0 and at most 1")

    def is_met(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether two sets with these intersection and union sizes meet the threshold."""
        return intersection_size.cast("long") * self._under >= union_size * self._over

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's elements that can be missing from a similar set."""
        return floor(size * (self._under - self._over) / self._under)

    def reach(self, size: Column, n_missing: Column) -> Column:
        """Return the maximum size of a similar set lacking ``n_missing`` of this set's elements."""
        return (
            floor((size - n_missing) * (self._under + self._over) / self._over) - size
        )


def find_similar_pairs(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each similar pair once, as ``node``, ``other`` and ``similarity``.

    ``sets`` has columns ``node`` (a unique long), ``size`` and ``elements`` (distinct longs).
    """
    ordered_sets = _order_by_frequency(sets, threshold)
    unassigned_sets = ordered_sets.withColumn("component", lit(None).cast("long"))
    return _verify(
        _generate_group_pairs(unassigned_sets, threshold), ordered_sets, threshold
    )


def find_similarity_components(
    sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` in the ``find_similar_pairs`` graph.

    A large cluster of near-duplicates has quadratically many edges, but a spanning tree is enough.
    To avoid enumerating them all, each set is first verified against one hub per prefix element.
    The join then skips pairs already connected by those edges and verifies the rest.
    """
    ordered_sets = _order_by_frequency(sets, threshold)
    hub_edges = _verify(
        _generate_hub_pairs(ordered_sets, threshold), ordered_sets, threshold
    ).select("node", "other")
    initial_components = materialize(
        connected_components(hub_edges).select("node", "component")
    )
    remaining_pairs = _generate_group_pairs(
        ordered_sets.join(initial_components, "node", "left"), threshold
    )
    edges = _verify(remaining_pairs, ordered_sets, threshold).select("node", "other")
    return connected_components(edges.union(initial_components)).select(
        "node", "component"
    )


def _order_by_frequency(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each set that could match, with its ``blanks``, ``shared`` elements and ``prefix``."""
    entries = sets.select("node", "size", explode("elements").alias("element"))
    shared_counts = entries.groupBy("element").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "element")))["element"]
    prefix_length = threshold.spare(col("size")) + 1 - col("blanks")
    return materialize(
        join_lookup(entries, col("element"), shared_counts, "inner")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"))
        .withColumn("blanks", col("size") - F.size("shared"))
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
    )


def _build_grouped_postings(
    sets: DataFrame, threshold: JaccardThreshold, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``group`` of each ``node``, and one posting per group and prefix ``element``.

    Sets that differ in any of ``extra_cols`` are grouped separately. If two group ids collide,
    both groups keep their postings, which only adds candidates.
    """
    group_cols = ["size", "blanks", "prefix", *extra_cols]
    group_id = xxhash64(*group_cols).alias("group")
    postings = (
        sets.groupBy(*group_cols)
        .agg(F.min("node").alias("first"))
        .select("*", group_id)
        .select("*", posexplode("prefix").alias("position", "element"))
        .withColumn(
            "reach", threshold.reach(col("size"), col("blanks") + col("position"))
        )
    )
    return sets.select("node", group_id), postings.drop("blanks", "prefix", "position")


def _passes_size_and_position_filter() -> Column:
    """Build the size and position filter, which similar sets pass at their first shared element."""
    return (col("size") <= col("other_reach")) & (col("other_size") <= col("reach"))


def _generate_hub_pairs(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pair each set with each prefix element's hub: the set where that element occurs earliest."""
    members, postings = _build_grouped_postings(sets, threshold)
    hub_priority = struct(col("reach") / col("size"), "size", "reach", "first")
    hubs = (
        postings.groupBy("element")
        .agg(F.max(hub_priority).alias("hub"))
        .select("element", "hub.*")
    )
    candidates = join_lookup(
        postings, col("element"), prefix_columns(hubs, "other_"), "inner"
    ).filter(_passes_size_and_position_filter())
    group_hubs = candidates.select(
        "group", col("other_first").alias("other")
    ).distinct()
    return join_lookup(members, col("group"), group_hubs, "inner")


def _generate_group_pairs(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the member pairs of groups that pass the filters and share no known ``component``."""
    members, postings = _build_grouped_postings(sets, threshold, "component")
    postings = _filter_active_postings(postings.drop("first"))
    other_postings = prefix_columns(postings, "other_", keep=["element"])
    is_connected = coalesce(col("component") == col("other_component"), lit(False))
    is_canonical_pair = col("other_settled") | (col("group") <= col("other_group"))
    group_pairs = (
        salted_join(postings.filter(~col("settled")), other_postings, ["element"])
        .filter(_passes_size_and_position_filter() & is_canonical_pair & ~is_connected)
        .select("group", "other_group")
        .distinct()
    )
    node_group_pairs = join_lookup(
        members, col("group"), materialize(group_pairs), "inner"
    ).drop("group")
    return salted_join(
        node_group_pairs, members.toDF("other", "other_group"), ["other_group"]
    )


def _filter_active_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that can still produce a new edge.

    Postings in an element's largest component are flagged ``settled``: they only need to be
    compared with postings outside that component.
    """
    has_component = col("component").isNotNull()
    component_stats = postings.groupBy("element", "component").agg(
        count("*").alias("groups"), F.min("size").alias("smallest")
    )
    element_stats = component_stats.groupBy("element").agg(
        F.max(when(has_component, struct("groups", "component")))["component"].alias(
            "largest"
        ),
        F.min("smallest").alias("smallest"),
        ((count("*") == 1) & every(has_component)).alias("closed"),
    )
    in_largest_component = has_component & col("component").eqNullSafe(col("largest"))
    return materialize(
        join_lookup(
            postings, col("element"), element_stats.filter(~col("closed")), "inner"
        )
        .filter(col("reach") >= col("smallest"))
        .select(*postings.columns, in_largest_component.alias("settled"))
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    distinct_pairs = (
        pairs.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    set_lookup = sets.select("node", "size", "shared")
    with_left_set = join_lookup(distinct_pairs, col("node"), set_lookup, "inner")
    with_both_sets = join_lookup(
        with_left_set, col("other"), prefix_columns(set_lookup, "other_"), "inner"
    )
    intersection_size = F.size(array_intersect("shared", "other_shared"))
    union_size = col("size") + col("other_size") - intersection_size
    matches = with_both_sets.filter(threshold.is_met(intersection_size, union_size))
    return matches.select(
        "node", "other", (intersection_size / union_size).alias("similarity")
    )
