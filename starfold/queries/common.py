"""Parameters, helpers and SQL fragments shared by multiple queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starfold.functions.ratings import RATING_ORDER
from starfold.jobs.ratings import partition_base_table, replace_base_table
from starfold.operators.directory import NearbySearch
from starfold.operators.genres import genre_links
from starfold.operators.partitioning import PartitionScheme
from starfold.plans.staging import scratch_folder
from starfold.sources.database import Change, Database
from starfold.sources.tables import read_table, read_tables

# Reference time for timestamp validation: 2025-01-01 UTC.
NOW = 1_735_689_600

PARTITIONS = 5
REPORTED_USER = 10
FOOD_SEARCH = NearbySearch(
    ("Food", "Specialty Food"), 33.3482589, -111.9088346, max_miles=30
)


def output_database(spark: SparkSession, output_path: str | None = None) -> Database:
    """Return the database at ``output_path``, defaulting to a new one in a scratch folder."""
    return Database(spark, output_path or scratch_folder(spark, "database"))


def create_input_database(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Database:
    """Create a database containing copies of the given input tables."""
    database = output_database(spark)
    with database.change() as transaction:
        transaction.replace_all(
            dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
        )
    return database


def store_partitioned(
    change: Change, ratings: DataFrame, schemes: Sequence[PartitionScheme]
) -> None:
    """Write the ratings as the base table, with one layout per partition scheme."""
    replace_base_table(change, ratings)
    partition_base_table(change, schemes, RATING_ORDER)


def create_partitioned_database(
    spark: SparkSession, data_dir: str, *schemes: PartitionScheme
) -> Database:
    """Create a database with the ratings as its base table and one layout per partition scheme."""
    database = output_database(spark)
    with database.change() as transaction:
        store_partitioned(transaction, read_table(spark, data_dir, "ratings"), schemes)
    return database


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct movie-genre links that reference a known genre."""
    return genre_links(*read_tables(spark, data_dir, "hasagenre", "genres"))


IS_VALID_RATING = "rating BETWEEN 0 AND 5"
IS_VALID_TIMESTAMP = f"ts BETWEEN 0 AND {NOW}"
HAS_IDS = "userid IS NOT NULL AND movieid IS NOT NULL"
RATINGS_SORT_ORDER = (
    "userid NULLS LAST, movieid NULLS LAST, ts NULLS LAST, rating NULLS LAST"
)
ARRIVAL_TIME = "CAST(round(epoch_us(received_at) * 0.000001) AS BIGINT)"
RANGE_PARTITION_INDEX = """
    CASE WHEN rating <= 1 THEN 0 WHEN rating <= 2 THEN 1 WHEN rating <= 3 THEN 2
         WHEN rating <= 4 THEN 3 ELSE 4 END"""

LINKS = """(
    SELECT DISTINCT movieid, genreid FROM hasagenre JOIN genres USING (genreid)
    WHERE movieid IS NOT NULL)"""
USABLE_RATINGS = f"(SELECT * FROM ratings WHERE {HAS_IDS} AND {IS_VALID_RATING})"
USABLE_REQUESTS = (
    f"(SELECT DISTINCT * FROM rating_inserts WHERE {HAS_IDS} AND {IS_VALID_RATING})"
)
NUMBERED_RATINGS = f"""(
    SELECT *, row_number() OVER (ORDER BY {RATINGS_SORT_ORDER}) - 1 AS ordinal FROM ratings)"""
USER_MOVIE_PAIRS = f"(SELECT DISTINCT userid, movieid FROM ratings WHERE {HAS_IDS})"


def _json_field(name: str, json_types: str, sql_type: str) -> str:
    return f"""
        CASE WHEN json_type(j, '$.{name}') IN ({json_types})
             THEN TRY_CAST(j ->> '$.{name}' AS {sql_type}) END AS {name}"""


PARSED_DOCUMENTS = f"""(
    SELECT doc_id, j IS NOT NULL AS readable,
        {_json_field("business_id", "'BIGINT', 'UBIGINT'", "BIGINT")},
        {_json_field("name", "'VARCHAR'", "VARCHAR")},
        {_json_field("full_address", "'VARCHAR'", "VARCHAR")},
        {_json_field("city", "'VARCHAR'", "VARCHAR")},
        {_json_field("state", "'VARCHAR'", "VARCHAR")},
        {_json_field("latitude", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")},
        {_json_field("longitude", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")},
        CASE WHEN json_type(j, '$.categories') = 'ARRAY'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(j, '$.categories[*]'))
             THEN j ->> '$.categories[*]' END AS categories
    FROM (
        SELECT doc_id,
               CASE WHEN json_valid(doc) THEN if(json_type(doc) = 'OBJECT', doc, NULL) END AS j
        FROM business_docs))"""


def haversine_miles_sql(lat1: object, lon1: object, lat2: object, lon2: object) -> str:
    """Return a SQL expression for the haversine distance in miles between two points."""
    haversine = f"""(
        pow(sin(radians({lat2} - ({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
          * pow(sin(radians({lon2} - ({lon1})) / 2), 2))"""
    clamped = f"CASE WHEN {haversine} > 1 THEN 1 ELSE abs({haversine}) END"
    return f"(2 * 3959 * asin(sqrt({clamped})))"


MILES_FROM_SEARCH = haversine_miles_sql(
    FOOD_SEARCH.latitude, FOOD_SEARCH.longitude, "latitude", "longitude"
)
MATCHES_SEARCH = f"""
    {MILES_FROM_SEARCH} <= 30 AND list_has_any(categories, ['Food', 'Specialty Food'])"""
