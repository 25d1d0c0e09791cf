"""Jobs that search a collection of business documents or upsert it into ``businesses``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from starfold.operators.directory import NearbySearch, merge_documents
from starfold.plans.staging import materialize
from starfold.schema import BUSINESSES
from starfold.sources.database import Database
from starfold.sources.documents import (
    may_contain_string,
    parse_businesses,
    read_documents,
)
from starfold.sources.lines import write_lines

# Listing export format: fields, delimiter and null placeholder.
LISTING_FIELDS = ("name", "full_address", "city", "state")
LISTING_SEPARATOR = "$"
MISSING_TEXT = "None"

SEARCH_FIELDS = ("name", "latitude", "longitude", "categories")


def export_city(
    spark: SparkSession, city: str, collection_path: str, output_dir: str
) -> DataFrame:
    """Export a ``line`` for each document whose city equals ``city`` and return the matches."""
    candidates = read_documents(spark, collection_path).filter(may_contain_string(city))
    businesses = parse_businesses(candidates, LISTING_FIELDS).filter(
        col("city") == city
    )
    line = concat_ws(LISTING_SEPARATOR, *map(_fill_missing_text, LISTING_FIELDS))
    matches = materialize(businesses.select("doc_id", line.alias("line")))
    write_lines(matches, output_dir)
    return matches


def export_nearby(
    spark: SparkSession, search: NearbySearch, collection_path: str, output_dir: str
) -> DataFrame:
    """Export the ``name`` of each document matching ``search`` and return the matches."""
    parsed_df = parse_businesses(read_documents(spark, collection_path), SEARCH_FIELDS)
    matches = materialize(parsed_df.filter(search.matches()).select("doc_id", "name"))
    write_lines(matches.select(_fill_missing_text("name").alias("line")), output_dir)
    return matches


def upsert_businesses(database: Database, documents: DataFrame) -> DataFrame:
    """Upsert documents into ``businesses`` and return the resulting rows with their ``outcome``.

    ``document_quarantine`` is overwritten with this batch's documents that have no ``business_id``.
    """
    has_business_id = col("business_id").isNotNull()
    raw_if_invalid = when(~has_business_id, col("doc"))
    parsed_df = materialize(
        parse_businesses(documents).withColumn("doc", raw_if_invalid)
    )
    with database.change() as txn:
        merged_df = materialize(
            merge_documents(txn.read("businesses"), parsed_df.filter(has_business_id))
        )
        quarantine_df = parsed_df.filter(~has_business_id).select(
            "doc_id", "doc", "readable"
        )
        businesses = merged_df.select(BUSINESSES.fieldNames())
        txn.replace_all(
            {"businesses": businesses, "document_quarantine": quarantine_df}
        )
    return merged_df


def _fill_missing_text(field: str) -> Column:
    return coalesce(field, lit(MISSING_TEXT))
