"""Density-based clustering of businesses into districts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, floor, lit

from starfold.functions.geo import (
    AXES,
    CHORD_TOLERANCE,
    COORDINATE_COLUMNS,
    miles_to_chord,
)
from starfold.plans import grid
from starfold.plans.components import connected_components
from starfold.plans.joins import lookup_join, union_all
from starfold.plans.parallel import ensure_parallelism
from starfold.plans.staging import materialize


def find_districts(
    businesses: DataFrame, max_miles: float = 0.25, min_neighbours: int = 5
) -> DataFrame:
    """Cluster businesses with DBSCAN, assigning each a ``kind`` and a ``district_id``.

    A ``core`` business has at least ``min_neighbours`` within ``max_miles``, including itself.
    Connected core businesses form a district, identified by their lowest id. Non-core businesses
    within range of a core business are ``border`` and take the lowest neighbouring district id.
    The rest are ``noise``.

    Following Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015), space is divided into grid cubes small
    enough that all businesses in one cube (a *block*) are neighbours. Blocks with at least
    ``min_neighbours`` businesses are core without any distance computation, and the connected
    components graph has one node per block rather than per business.
    """
    if miles_to_chord(max_miles) <= 2 * CHORD_TOLERANCE:
        raise ValueError(f"max_miles must be positive, not {max_miles}")
    points = grid.normalize_coordinates(
        businesses.select("business_id", *COORDINATE_COLUMNS)
    )
    places = _classify_places(points, max_miles, min_neighbours)
    # Label each block with its lowest core business id so component ids double as district ids.
    core = places.filter("is_core")
    block_ids = core.groupBy("cube").agg(F.min("place").alias("block"))
    core = materialize(lookup_join(core, block_ids, "cube").drop("cube", "is_core"))
    components = connected_components(_find_adjacent_blocks(core, max_miles))
    joined = lookup_join(core, components.withColumnRenamed("node", "block"), "block")
    labelled_core = materialize(
        joined.withColumn("district_id", coalesce("component", "block"))
    )

    border = (
        grid.sparse_pairs_within(
            places.filter(~col("is_core")), grid.as_sites(labelled_core), max_miles
        )
        .groupBy(COORDINATE_COLUMNS)
        .agg(
            F.min("site_district_id").alias("district_id"), lit("border").alias("kind")
        )
    )
    members = border.unionByName(
        labelled_core.select(
            *COORDINATE_COLUMNS, "district_id", lit("core").alias("kind")
        )
    )
    result = lookup_join(points, members, COORDINATE_COLUMNS).fillna({"kind": "noise"})
    return result.select("business_id", "kind", "district_id")


def _classify_places(
    points: DataFrame, max_miles: float, min_neighbours: int
) -> DataFrame:
    """Return one row per distinct location, with its ``cube`` and ``is_core`` flag.

    ``place`` is the lowest business id at the location.
    """
    cube_size = (miles_to_chord(max_miles) - CHORD_TOLERANCE) / math.sqrt(3)
    places = materialize(
        points.groupBy(*COORDINATE_COLUMNS, *AXES)
        .agg(F.min("business_id").alias("place"), count("*").alias("weight"))
        .withColumn("cube", array(*(floor(col(axis) / cube_size) for axis in AXES)))
    )
    blocks = places.groupBy("cube").agg(
        (F.sum("weight") >= min_neighbours).alias("is_full")
    )
    flagged_places = lookup_join(places, blocks, "cube")
    # Sparse blocks contain few locations, so this join stays linear even next to a dense area.
    sparse_places = flagged_places.filter(~col("is_full"))
    neighbour_counts = (
        grid.sparse_pairs_within(sparse_places, grid.as_sites(places), max_miles)
        .groupBy("place")
        .agg(F.sum("site_weight").alias("neighbours"))
    )
    is_core = col("is_full") | (col("neighbours") >= min_neighbours)
    classified = flagged_places.join(neighbour_counts, "place", "left").withColumn(
        "is_core", is_core
    )
    return materialize(classified.drop("is_full", "neighbours"))


def _find_adjacent_blocks(core: DataFrame, max_miles: float) -> DataFrame:
    """Return edges between blocks that have at least one pair of core locations within range."""
    edge_columns = ["block", "site_block"]
    is_ordered_pair = col("block") < col("site_block")
    confirmed_edges = []

    def select_boxes_to_expand(
        probes: DataFrame, boxes: grid.BoundingBoxes
    ) -> DataFrame:
        candidates = boxes.meet(probes).filter(
            is_ordered_pair & (col("near") <= miles_to_chord(max_miles))
        )
        fully_in_range = candidates.filter(col("far") <= miles_to_chord(max_miles))
        confirmed_edges.append(
            materialize(fully_in_range.select(edge_columns).distinct())
        )
        return candidates.join(confirmed_edges[-1], edge_columns, "left_anti")

    sites = grid.as_sites(core)
    traversal = grid.descend(
        ensure_parallelism(core),
        sites,
        max_miles,
        select_boxes_to_expand,
        box_by=["site_block"],
    )
    neighbour_pairs = traversal.pairs().filter(
        is_ordered_pair & grid.is_within(max_miles)
    )
    return union_all([neighbour_pairs.select(edge_columns), *confirmed_edges])
