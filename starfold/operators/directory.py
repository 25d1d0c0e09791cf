"""Search, upsert and data quality checks for business listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    struct,
    transform,
    when,
)

from starfold.functions.geo import (
    AXES,
    vector_to_coordinates,
    has_valid_coordinates,
    haversine_miles,
    point,
    to_unit_vector,
)
from starfold.functions.literals import array_literal
from starfold.functions.text import folded
from starfold.plans.joins import lookup_join
from starfold.plans.ordering import exact_medians
from starfold.plans.ranking import top_per_group
from starfold.schema import BUSINESSES

_CITY_KEY = ["state", "city"]


def miles_from(latitude: float, longitude: float) -> Column:
    """Return each row's haversine distance in miles from a point. Coordinates are not validated."""
    return haversine_miles((lit(float(latitude)), lit(float(longitude))), point())


@dataclass(frozen=True)
class NearbySearch:
    """A search for businesses in any of ``categories`` within ``max_miles`` (inclusive) of a point."""

    categories: Sequence[str]
    latitude: float
    longitude: float
    max_miles: float

    def __post_init__(self) -> None:
        if isinstance(self.categories, str):
            raise TypeError("categories must be a list of names, not one string")

    def miles(self) -> Column:
        return miles_from(self.latitude, self.longitude)

    def matches(self) -> Column:
        """Return the search predicate. Missing coordinates or categories yield false, never null."""
        matches_category = arrays_overlap(
            "categories", array_literal(self.categories, "string")
        )
        return coalesce(matches_category & (self.miles() <= self.max_miles), lit(False))


def merge_documents(businesses: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert the latest parsed document for each business, replacing the entire row.

    The added ``outcome`` column is ``updated``, ``inserted``, or ``kept`` if there is no document.
    """
    value_cols = BUSINESSES.fieldNames()[1:]
    latest_df = top_per_group(documents, ["business_id"], [desc("doc_id")], 1)
    existing_df = businesses.select("business_id", struct(*value_cols).alias("old"))
    updates_df = latest_df.select("business_id", struct(*value_cols).alias("new"))
    outcome = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_df = existing_df.join(updates_df, "business_id", "full").withColumn(
        "current", coalesce("new", "old")
    )
    return merged_df.select("business_id", "current.*", outcome.alias("outcome"))


def top_categories_per_city(businesses: DataFrame, limit: int = 5) -> DataFrame:
    """Return each city's most common categories and their ``share``, ignoring case and padding.

    Every business is also counted under a null category, which gives the city total. That row
    ranks first and supplies the denominator via a window, avoiding a second pass and a join.
    """
    normalized_categories = coalesce(transform("categories", folded), array())
    counts_df = (
        _with_normalized_city(businesses)
        .dropna(subset=_CITY_KEY)
        .withColumn(
            "category", explode(array_union(normalized_categories, array(lit(None))))
        )
        .groupBy(*_CITY_KEY, "category")
        .agg(count("*").alias("business_count"))
    )
    sort_order = [desc("business_count"), asc_nulls_first("category")]
    city_total = F.max("business_count").over(Window.partitionBy(_CITY_KEY))
    return (
        top_per_group(counts_df, _CITY_KEY, sort_order, limit + 1)
        .withColumns(
            {"place": col("place") - 1, "share": col("business_count") / city_total}
        )
        .filter(col("category").isNotNull())
        .select(*_CITY_KEY, "place", "category", "business_count", "share")
    )


def compute_city_centres(businesses: DataFrame, min_businesses: int = 5) -> DataFrame:
    """Compute each city's ``centre``, keyed by normalized state and city.

    A city needs at least ``min_businesses`` businesses with valid coordinates. The centre is the
    direction of the component-wise median of their unit vectors, which is robust to outliers and
    works across the antimeridian.
    """
    valid_df = _with_normalized_city(businesses.filter(has_valid_coordinates())).dropna(
        subset=_CITY_KEY
    )
    components_df = valid_df.withColumns(to_unit_vector(point())).unpivot(
        _CITY_KEY, AXES, "axis", "value"
    )
    medians_df = exact_medians(components_df, [*_CITY_KEY, "axis"], "value", "median")
    vectors_df = (
        medians_df.groupBy(_CITY_KEY).pivot("axis", list(AXES)).agg(first("median"))
    )
    eligible_cities_df = (
        valid_df.groupBy(_CITY_KEY).count().filter(col("count") >= min_businesses)
    )
    centres_df = vectors_df.select(
        *_CITY_KEY, vector_to_coordinates(*map(col, AXES)).alias("centre")
    )
    return centres_df.join(eligible_cities_df, _CITY_KEY, "left_semi")


def find_location_anomalies(
    businesses: DataFrame, max_miles: float = 50, min_businesses: int = 5
) -> DataFrame:
    """Return businesses whose coordinates are ``missing``, ``out_of_range`` or ``far_from_city``."""
    centres_df = compute_city_centres(businesses, min_businesses)
    distance_miles = when(
        has_valid_coordinates(), haversine_miles(point("centre."), point())
    )
    anomaly_type = (
        when(col("latitude").isNull() | col("longitude").isNull(), "missing")
        .when(~has_valid_coordinates(), "out_of_range")
        .when(col("miles") > max_miles, "far_from_city")
    )
    return (
        lookup_join(_with_normalized_city(businesses), centres_df, _CITY_KEY)
        .withColumn("miles", distance_miles)
        .select("business_id", anomaly_type.alias("problem"), "miles")
        .dropna(subset="problem")
    )


def _with_normalized_city(businesses: DataFrame) -> DataFrame:
    return businesses.withColumns({name: folded(col(name)) for name in _CITY_KEY})
