"""Radius searches and nearest-neighbour queries over businesses. All results are exact.

Only businesses with a latitude from -90 to 90 and a longitude from -180 to 180 are included.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starfold.errors import require_positive_int
from starfold.functions.geo import (
    AXES,
    CHORD_TOLERANCE,
    EARTH_RADIUS_MILES,
    COORDINATE_COLUMNS,
    miles_to_chord,
    chord_to_miles,
)
from starfold.functions.literals import array_literal
from starfold.functions.numbers import MILE_DECIMALS, rank_key
from starfold.functions.text import folded
from starfold.plans import grid
from starfold.plans.joins import lookup_join, salted_join, union_all
from starfold.plans.parallel import ensure_parallelism
from starfold.plans.ranking import top_per_group
from starfold.plans.staging import materialize


def duplicate_listings(businesses: DataFrame, max_miles: float = 0.1) -> DataFrame:
    """Find pairs of listings within ``max_miles`` with the same name, ignoring case and padding.

    The join key includes both name and grid cell, so distant branches of a chain are not compared.
    """
    normalized = businesses.select(
        "business_id", folded(col("name")).alias("name"), *COORDINATE_COLUMNS
    )
    listings = grid.normalize_coordinates(normalized.dropna(subset="name"))
    pairs = grid.pairs_within(
        listings, grid.as_sites(listings, ["name"]), max_miles, ["name"]
    )
    return pairs.filter(col("business_id") < col("site_business_id")).select(
        "business_id",
        col("site_business_id").alias("other_id"),
        grid.miles_to_site().alias("miles"),
    )


def run_radius_searches(
    searches: DataFrame, businesses: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Run a batch of radius searches, returning ``matches`` and ``mean_miles`` for each.

    Each search is unique on ``key_columns`` and has a ``latitude``, ``longitude``, ``radius_miles``
    and ``categories`` to match. Searches with an invalid point or radius match nothing. Each uses
    a power-of-two grid sized for its radius, so large searches do not slow down small ones.
    """
    radius = col("radius_miles")
    # An arc is never shorter than its chord, so arc length is a safe upper bound.
    max_chord = least(radius / EARTH_RADIUS_MILES, lit(2.0)) + CHORD_TOLERANCE
    cell_size = F.pow(2.0, col("scale"))
    valid_searches = searches.filter(radius.between(0, math.inf))
    probes = grid.normalize_coordinates(
        valid_searches.select(
            *key_columns, *COORDINATE_COLUMNS, radius, _category_set()
        )
    )
    probes = materialize(probes.withColumn("scale", ceil(log2(max_chord))))
    # Safe to collect: the chord bounds span only about forty powers of two.
    scales = probes.agg(collect_set("scale")).first()[0]

    business_categories = _explode_categories(
        grid.normalize_coordinates(
            businesses.select(*COORDINATE_COLUMNS, _category_set())
        )
    )
    sites = (
        grid.as_sites(business_categories, ["category"])
        .withColumn("scale", explode(array_literal(scales, "bigint")))
        .withColumn(grid.CELL, grid.site_cell(cell_size))
    )
    probe_cells = grid.explode_to_nearby_cells(
        _explode_categories(probes), max_chord, cell_size
    )
    match_stats = (
        salted_join(sites, probe_cells, ["category", "scale", grid.CELL])
        .filter((grid.chord_to_site() <= max_chord) & _is_first_shared_category())
        .withColumn("miles", grid.miles_to_site())
        .filter(col("miles") <= radius)
        .groupBy(*key_columns)
        .agg(count("*").alias("matches"), avg("miles").alias("mean_miles"))
    )
    return lookup_join(
        searches.select(*key_columns), match_stats, key_columns, null_safe=True
    ).fillna({"matches": 0})


def count_competitors(businesses: DataFrame, max_miles: float = 0.5) -> DataFrame:
    """Count other businesses within ``max_miles`` that share a category, with ``nearest_miles``.

    Businesses with the same location and categories are deduplicated into one weighted ``shop``.
    """
    dedup_columns = [*COORDINATE_COLUMNS, "categories"]
    points = grid.normalize_coordinates(
        businesses.select("business_id", *COORDINATE_COLUMNS, _category_set())
    )
    shops = materialize(
        points.groupBy(*dedup_columns, *AXES).agg(
            F.min("business_id").alias("shop"), count("*").alias("weight")
        )
    )
    # Subtract one because every business with a category matches itself once.
    shop_stats = (
        _find_competitors(_sort_categories_by_frequency(shops), max_miles)
        .groupBy("shop")
        .agg(
            (F.sum("found") - 1).alias("competitors"),
            chord_to_miles(F.min("chord")).alias("nearest_miles"),
        )
    )
    stats_lookup = shops.select(*dedup_columns, "shop").join(shop_stats, "shop")
    result = lookup_join(points, stats_lookup, dedup_columns).fillna({"competitors": 0})
    return result.select("business_id", "competitors", "nearest_miles")


def _sort_categories_by_frequency(shops: DataFrame) -> DataFrame:
    """Sort each shop's categories by descending frequency, and drop shops without categories.

    Sites share a bounding box only if their preceding categories match. In this order, categories
    common enough to create dense cells have few predecessors, so they produce few boxes.
    """
    shop_categories = shops.withColumn("category", explode("categories")).drop(
        "categories"
    )
    with_counts = lookup_join(
        shop_categories, shop_categories.groupBy("category").count(), "category"
    )
    sorted_categories = sort_array(
        collect_list(struct("count", "category")), asc=False
    )["category"]
    by_shop = with_counts.groupBy(shops.drop("categories").columns)
    return materialize(by_shop.agg(sorted_categories.alias("categories")))


def _find_competitors(shops: DataFrame, max_miles: float) -> DataFrame:
    """Return partial match counts (``found``) and competitor distances (``chord``) per ``shop``.

    In dense areas, a bounding box fully in range is counted by its weight. It is then expanded only
    if it could contain the nearest competitor, with the probe flagged as ``counted`` to prevent
    double counting.
    """
    is_counted = col("counted")
    fully_in_range = col("far") <= miles_to_chord(max_miles)
    is_candidate = (
        col("near") <= miles_to_chord(max_miles)
    ) & _is_first_shared_category()
    contains_competitor = (col("box_weight") > 1) | (col("near") > 0)
    partial_counts = []

    def select_boxes_to_expand(
        probes: DataFrame, boxes: grid.BoundingBoxes
    ) -> DataFrame:
        level_stats = materialize(
            boxes.meet(probes)
            .filter(is_candidate)
            .groupBy("shop")
            .agg(
                F.sum(when(fully_in_range & ~is_counted, col("box_weight"))).alias(
                    "found"
                ),
                F.min(when(contains_competitor, col("far")).otherwise(math.inf)).alias(
                    "bound"
                ),
            )
        )
        partial_counts.append(level_stats.drop("bound"))
        candidates = boxes.meet(probes.join(level_stats.drop("found"), "shop")).filter(
            is_candidate
        )
        to_expand = candidates.filter(~fully_in_range | (col("near") <= col("bound")))
        return to_expand.withColumn("counted", is_counted | fully_in_range)

    probes = _explode_categories(ensure_parallelism(shops)).withColumn(
        "counted", lit(False)
    )
    sites = grid.as_sites(_explode_categories(shops), ["category"])
    traversal = grid.descend(
        probes, sites, max_miles, select_boxes_to_expand, ["category"], ["site_earlier"]
    )
    pairs = traversal.pairs().filter(
        grid.is_within(max_miles) & _is_first_shared_category()
    )
    is_competitor = (col("shop") != col("site_shop")) | (col("weight") > 1)
    pairwise_matches = pairs.select(
        "shop",
        when(~is_counted, col("site_weight")).alias("found"),
        when(is_competitor, grid.chord_to_site()).alias("chord"),
    )
    return union_all([pairwise_matches, *partial_counts])


def nearest_in_category(
    businesses: DataFrame, category: str, limit: int = 3
) -> DataFrame:
    """Return each business's ``limit`` nearest neighbours in ``category``, at any distance.

    The search starts from the whole globe. Bounding boxes with enough candidates give an upper
    bound on the distance, and boxes beyond the tightest bound are pruned. Ties go to the lower id.
    """
    require_positive_int("limit", limit)
    # One candidate may be the query business itself.
    num_candidates = limit + 1
    columns = ["business_id", *COORDINATE_COLUMNS]
    in_category = businesses.filter(array_contains("categories", category)).select(
        columns
    )
    # Among businesses at the same location, only the lowest ids can be selected.
    eligible = top_per_group(
        grid.normalize_coordinates(in_category),
        COORDINATE_COLUMNS,
        ["business_id"],
        num_candidates,
    ).drop("place")
    sites = materialize(grid.as_sites(eligible.withColumn("weight", lit(1))))

    single_box_bound = F.min(when(col("box_weight") >= num_candidates, col("far")))
    box_bound = least(
        single_box_bound,
        _kth_distance_upper_bound(col("far"), grid.BOX, num_candidates),
    )
    site_bound = _kth_distance_upper_bound(
        grid.chord_to_site(), "site_business_id", num_candidates
    )

    def select_boxes_to_expand(
        probes: DataFrame, boxes: grid.BoundingBoxes
    ) -> DataFrame:
        bounded = _tighten_bound(probes, boxes.meet(probes), box_bound)
        return boxes.meet(bounded).filter(col("near") <= col("bound"))

    probes = grid.normalize_coordinates(
        ensure_parallelism(businesses.select(columns))
    ).withColumn("bound", lit(math.inf))
    traversal = grid.descend(probes, sites, math.inf, select_boxes_to_expand)
    candidates = (
        traversal._replace(
            visits=_tighten_bound(traversal.visits, traversal.pairs(), site_bound)
        )
        .pairs()
        .filter(grid.chord_to_site() <= col("bound"))
        .filter(col("business_id") != col("site_business_id"))
        .withColumns(
            {"other_id": col("site_business_id"), "miles": grid.miles_to_site()}
        )
    )
    order_by = [rank_key(col("miles"), MILE_DECIMALS), "other_id"]
    nearest = top_per_group(candidates, ["business_id"], order_by, limit)
    return nearest.select("business_id", "place", "other_id", "miles")


def _tighten_bound(
    probes: DataFrame, candidates: DataFrame, bound_agg: Column
) -> DataFrame:
    """Lower each business's ``bound`` to ``bound_agg`` over its candidates, plus a tie margin."""
    tie_margin = 2 * miles_to_chord(10**-MILE_DECIMALS)
    bounds = candidates.groupBy("business_id").agg(
        (bound_agg + tie_margin).alias("tighter")
    )
    bounded = probes.join(bounds, "business_id", "left")
    return bounded.withColumn("bound", least("bound", "tighter")).drop("tighter")


def _kth_distance_upper_bound(distance: Column, id_column: str, k: int) -> Column:
    """Return an aggregate upper bound on the distance to the k-th nearest distinct candidate.

    Candidates are hashed into ``k`` buckets, and the bound is the largest per-bucket minimum, or
    infinity if a bucket is empty. This is nearly as tight as the exact distance, which would
    require sorting all candidates.
    """
    bucket = pmod(xxhash64(id_column), k)
    bucket_distances = (
        when(bucket == bucket_id, distance).otherwise(math.inf)
        for bucket_id in range(k)
    )
    return greatest(*map(F.min, bucket_distances))


def _category_set() -> Column:
    return sort_array(array_distinct(array_compact("categories"))).alias("categories")


def _explode_categories(df: DataFrame) -> DataFrame:
    """Explode sorted categories to one row per ``category``, with preceding ones in ``earlier``."""
    exploded = df.select("*", posexplode("categories").alias("_position", "category"))
    preceding = F.slice("categories", 1, col("_position"))
    return exploded.withColumn("earlier", preceding).drop("categories", "_position")


def _is_first_shared_category() -> Column:
    """Match a pair only on its first shared category, deduplicating without a ``distinct``."""
    return ~arrays_overlap("earlier", "site_earlier")
