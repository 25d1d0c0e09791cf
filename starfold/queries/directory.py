"""Search, data quality and geospatial queries on the business directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.jobs.analyses import write_hubs
from starfold.jobs.directory import export_city, export_nearby, upsert_businesses
from starfold.operators import directory, proximity
from starfold.operators.districts import find_districts
from starfold.plans.staging import scratch_folder
from starfold.queries.common import (
    FOOD_SEARCH,
    MATCHES_SEARCH,
    MILES_FROM_SEARCH,
    PARSED_DOCUMENTS,
    create_input_database,
    haversine_miles_sql,
    output_database,
)
from starfold.sources.tables import read_table, table_path

IS_LOCATED = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
LOCATED = f"""(
    SELECT *, cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
    FROM businesses WHERE {IS_LOCATED})"""
MILES_A_TO_B = haversine_miles_sql(
    "a.latitude", "a.longitude", "b.latitude", "b.longitude"
)

_FOLDED_CITY = "lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city"


def _distance_join_sql(miles: float) -> str:
    """Build SQL joining businesses ``a`` and ``b`` that are within ``miles`` of each other.

    The latitude prefilter is safe because a degree of latitude is over 69 miles.
    """
    return f"""{LOCATED} a JOIN {LOCATED} b
        ON b.latitude BETWEEN a.latitude - {miles} / 69 AND a.latitude + {miles} / 69
        AND {MILES_A_TO_B} <= {miles}"""


def businesses_by_city(
    spark: SparkSession, data_dir: str, city: str = "Sarvane"
) -> DataFrame:
    """Export a city's business documents as ``$``-delimited lines."""
    collection_path = table_path(data_dir, "business_docs")
    return export_city(spark, city, collection_path, scratch_folder(spark, "export"))


BUSINESSES_BY_CITY_SQL = f"""
SELECT doc_id,
       concat_ws('$', coalesce(name, 'None'), coalesce(full_address, 'None'), city,
                 coalesce(state, 'None')) AS line
FROM {PARSED_DOCUMENTS} WHERE city = 'Sarvane'
"""


def businesses_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the names of the food businesses within thirty miles of the search point."""
    collection_path = table_path(data_dir, "business_docs")
    return export_nearby(
        spark, FOOD_SEARCH, collection_path, scratch_folder(spark, "export")
    )


BUSINESSES_NEARBY_SQL = (
    f"SELECT doc_id, name FROM {PARSED_DOCUMENTS} WHERE {MATCHES_SEARCH}"
)


def distance_from_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's distance in miles from the search point."""
    miles = directory.miles_from(FOOD_SEARCH.latitude, FOOD_SEARCH.longitude)
    return read_table(spark, data_dir, "businesses").select(
        "business_id", miles.alias("miles")
    )


DISTANCE_FROM_POINT_SQL = f"""
SELECT business_id,
       CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN {MILES_FROM_SEARCH} END AS miles
FROM businesses
"""


def business_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed documents into the business table."""
    database = create_input_database(spark, data_dir, "businesses")
    return upsert_businesses(database, read_table(spark, data_dir, "business_docs"))


NEWEST_DOCUMENTS = f"""(
    SELECT * FROM {PARSED_DOCUMENTS} WHERE business_id IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY business_id))"""

BUSINESS_UPSERT_SQL = f"""
WITH newest AS {NEWEST_DOCUMENTS}
SELECT * EXCLUDE (doc_id, readable),
       if(business_id IN (SELECT business_id FROM businesses), 'updated', 'inserted') AS outcome
FROM newest
UNION ALL
SELECT *, 'kept' FROM businesses ANTI JOIN newest USING (business_id)
"""


def city_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most common categories in each city."""
    return directory.top_categories_per_city(read_table(spark, data_dir, "businesses"))


CITY_TOP_CATEGORIES_SQL = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY state, city) AS n
    FROM (SELECT business_id, categories, {_FOLDED_CITY} FROM businesses)
    WHERE state <> '' AND city <> ''),
counted AS (
    SELECT state, city, n, category, count(DISTINCT business_id) AS business_count
    FROM (SELECT *, lower(trim(unnest(categories), ' ')) AS category FROM placed)
    WHERE category <> '' GROUP BY ALL)
SELECT state, city,
       row_number() OVER (
           PARTITION BY state, city ORDER BY business_count DESC, category)::INT AS place,
       category, business_count, business_count / n AS share
FROM counted QUALIFY place <= 5
"""


def misplaced_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses that location searches would miss because of bad coordinates."""
    return directory.find_location_anomalies(read_table(spark, data_dir, "businesses"))


_DIRECTION = "degrees(atan2(z, sqrt(x * x + y * y))) AS latitude, degrees(atan2(y, x)) AS longitude"
_IS_NOT_ZERO = "sqrt(x * x + y * y + z * z) > 1e-12"

MISPLACED_BUSINESSES_SQL = f"""
WITH placed AS (SELECT * REPLACE ({_FOLDED_CITY}) FROM {LOCATED}),
centres AS (
    SELECT state, city, {_DIRECTION}
    FROM (SELECT state, city, median(x) AS x, median(y) AS y, median(z) AS z FROM placed
          WHERE state <> '' AND city <> '' GROUP BY ALL HAVING count(*) >= 5)
    WHERE {_IS_NOT_ZERO})
SELECT business_id, 'far_from_city' AS problem, {MILES_A_TO_B} AS miles
FROM placed a JOIN centres b USING (state, city) WHERE miles > 50
UNION ALL
SELECT business_id, if(latitude IS NULL OR longitude IS NULL, 'missing', 'out_of_range'), NULL
FROM businesses WHERE {IS_LOCATED} IS NOT TRUE
"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings with the same name within a tenth of a mile of each other."""
    return proximity.duplicate_listings(read_table(spark, data_dir, "businesses"))


DUPLICATE_LISTINGS_SQL = f"""
SELECT a.business_id, b.business_id AS other_id, {MILES_A_TO_B} AS miles
FROM {_distance_join_sql(0.1)}
WHERE a.business_id < b.business_id AND trim(a.name, ' ') <> ''
  AND lower(trim(a.name, ' ')) = lower(trim(b.name, ' '))
"""


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, count the others within half a mile that share a category."""
    return proximity.count_competitors(read_table(spark, data_dir, "businesses"))


NEARBY_COMPETITORS_SQL = f"""
SELECT business_id, count(miles) AS competitors, min(miles) AS nearest_miles
FROM {LOCATED} LEFT JOIN (
    SELECT a.business_id, {MILES_A_TO_B} AS miles FROM {_distance_join_sql(0.5)}
    WHERE a.business_id <> b.business_id AND list_has_any(a.categories, b.categories)
) USING (business_id)
GROUP BY 1
"""


def nearest_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest bakeries to every business."""
    return proximity.nearest_in_category(
        read_table(spark, data_dir, "businesses"), "Bakeries"
    )


NEAREST_IN_CATEGORY_SQL = f"""
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY round(miles, 6), other_id)::INT AS place,
       other_id, miles
FROM (SELECT a.business_id, b.business_id AS other_id, {MILES_A_TO_B} AS miles
      FROM {LOCATED} a JOIN {LOCATED} b ON a.business_id <> b.business_id
      WHERE list_contains(b.categories, 'Bakeries'))
QUALIFY place <= 3
"""


def business_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into districts using density-based clustering (DBSCAN)."""
    return find_districts(read_table(spark, data_dir, "businesses"))


BUSINESS_DISTRICTS_SQL = f"""
WITH RECURSIVE near AS (SELECT a.business_id, b.business_id AS other FROM {_distance_join_sql(0.25)}),
core AS (SELECT business_id FROM near GROUP BY 1 HAVING count(*) >= 5),
reached(business_id, origin) AS (
    SELECT business_id, business_id FROM core
    UNION
    SELECT other, origin FROM reached JOIN core USING (business_id) JOIN near USING (business_id))
SELECT business_id,
       CASE WHEN business_id IN (SELECT business_id FROM core) THEN 'core'
            WHEN district_id IS NOT NULL THEN 'border' ELSE 'noise' END AS kind,
       district_id
FROM {LOCATED}
LEFT JOIN (SELECT business_id, min(origin) AS district_id FROM reached GROUP BY 1)
    USING (business_id)
"""


def business_hubs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write up to four k-means service hubs per state and assign each business to the nearest."""
    return write_hubs(
        output_database(spark, output), read_table(spark, data_dir, "businesses")
    )


def _nearest_hub_sql(hubs_table: str) -> str:
    return f"""(
    SELECT a.*, hub FROM points a JOIN {hubs_table} b USING (state)
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY round({MILES_A_TO_B}, 6), hub) = 1)"""


def _update_hubs_sql(step: int) -> str:
    return f"""
    hubs{step + 1} AS MATERIALIZED (
        SELECT state, hub, coalesce(m.latitude, h.latitude) AS latitude,
               coalesce(m.longitude, h.longitude) AS longitude
        FROM hubs{step} h LEFT JOIN (
            SELECT state, hub, {_DIRECTION}
            FROM (SELECT state, hub, sum(x) AS x, sum(y) AS y, sum(z) AS z
                  FROM {_nearest_hub_sql(f"hubs{step}")} GROUP BY ALL)
            WHERE {_IS_NOT_ZERO}) m USING (state, hub))"""


BUSINESS_HUBS_SQL = f"""
WITH points AS (SELECT * FROM {LOCATED} WHERE state IS NOT NULL),
hubs0 AS (
    SELECT state, latitude, longitude,
           row_number() OVER (PARTITION BY state ORDER BY min(business_id))::INT AS hub
    FROM points GROUP BY state, latitude, longitude QUALIFY hub <= 4),
{",".join(map(_update_hubs_sql, range(10)))}
SELECT business_id, state, hub, count(*) OVER (PARTITION BY state, hub) AS hub_size
FROM {_nearest_hub_sql("hubs10")}
"""
