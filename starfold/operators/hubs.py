"""Per-state service hubs for businesses, computed by spherical k-means on all states at once.

Each state's centroids are stored in one wide row, as unit vectors in the columns ``x1``, ``y1``,
``z1``, ``x2`` and so on. An iteration is then one lookup join and one mean with partial
aggregation, so the work for a large state is distributed across all tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, posexplode, when

from starfold.errors import require_positive_int
from starfold.functions.geo import (
    AXES,
    CHORD_TOLERANCE,
    COORDINATE_COLUMNS,
    vector_to_coordinates,
    has_valid_coordinates,
    length,
    chord_to_miles,
    point,
    to_unit_vector,
)
from starfold.functions.numbers import MILE_DECIMALS, rank_key
from starfold.plans.joins import lookup_join
from starfold.plans.ranking import top_per_group
from starfold.plans.staging import iterate, materialize


class HubClusters(NamedTuple):
    """Clustering result: ``places`` has one row per hub and ``members`` one row per business."""

    places: DataFrame
    members: DataFrame


def compute_hubs(
    businesses: DataFrame, hubs_per_state: int = 4, passes: int = 10
) -> HubClusters:
    """Compute each state's hub locations and assign its businesses with valid coordinates to them.

    Hubs are initialized to the state's first distinct locations by business id. Each iteration
    assigns businesses to their nearest hub, breaking ties by lowest hub id, then updates each hub
    to the normalized mean of its members.
    """
    require_positive_int("hubs_per_state", hubs_per_state)
    hub_ids = range(1, hubs_per_state + 1)
    valid_businesses = businesses.filter(
        has_valid_coordinates() & col("state").isNotNull()
    )
    points = valid_businesses.select(
        "business_id", "state", *COORDINATE_COLUMNS
    ).withColumns(to_unit_vector(point()))
    nearest_hub = _nearest_hub(hub_ids)
    mean_vectors = _centroid_aggregates(hub_ids, "pull_")
    current_centroids = [
        F.max(name).alias(name)
        for hub_id in hub_ids
        for name in _hub_column_names(hub_id)
    ]
    updated_centroids = [
        column for hub_id in hub_ids for column in _update_centroid(hub_id)
    ]

    def assign_points(hubs: DataFrame) -> DataFrame:
        return lookup_join(points, hubs, "state").withColumn("hub", nearest_hub)

    def update_hubs(hubs: DataFrame) -> DataFrame:
        return (
            assign_points(hubs)
            .groupBy("state")
            .agg(*current_centroids, *mean_vectors)
            .select("state", *updated_centroids)
        )

    hubs = materialize(iterate(_initialize_hubs(points, hub_ids), update_hubs, passes))
    members = assign_points(hubs).select("business_id", "state", "hub")
    hub_sizes = members.groupBy("state", "hub").agg(count("*").alias("hub_size"))
    return HubClusters(
        _unpivot_hub_locations(hubs, hub_ids),
        lookup_join(members, hub_sizes, ["state", "hub"]),
    )


def _hub_column_names(hub_id: int, prefix: str = "") -> list[str]:
    return [f"{prefix}{axis}{hub_id}" for axis in AXES]


def _centroid_aggregates(hub_ids: range, prefix: str = "") -> list[Column]:
    return [
        avg(when(col("hub") == hub_id, col(axis))).alias(name)
        for hub_id in hub_ids
        for axis, name in zip(AXES, _hub_column_names(hub_id, prefix))
    ]


def _initialize_hubs(points: DataFrame, hub_ids: range) -> DataFrame:
    locations = points.groupBy("state", *COORDINATE_COLUMNS, *AXES).agg(
        F.min("business_id").alias("lowest")
    )
    seeds = top_per_group(locations, ["state"], ["lowest"], len(hub_ids), "hub")
    return seeds.groupBy("state").agg(*_centroid_aggregates(hub_ids))


def _nearest_hub(hub_ids: range) -> Column:
    """Return the id of the nearest hub.

    Distance and hub id are packed into one integer, so taking the minimum also breaks ties.
    """
    packed_keys = []
    for hub_id in hub_ids:
        offset = [
            col(axis) - col(name) for axis, name in zip(AXES, _hub_column_names(hub_id))
        ]
        distance = rank_key(chord_to_miles(length(offset)), MILE_DECIMALS)
        packed_keys.append(distance * hub_ids.stop + hub_id)
    return (array_min(array(packed_keys)) % hub_ids.stop).cast("int")


def _update_centroid(hub_id: int) -> list[Column]:
    """Return the normalized mean vector of a hub's members.

    The centroid is unchanged if the cluster is empty or its mean vector is close to zero.
    """
    mean_vector = [col(name) for name in _hub_column_names(hub_id, "pull_")]
    norm = length(mean_vector)
    return [
        when(norm > CHORD_TOLERANCE, component / norm).otherwise(col(name)).alias(name)
        for component, name in zip(mean_vector, _hub_column_names(hub_id))
    ]


def _unpivot_hub_locations(hubs: DataFrame, hub_ids: range) -> DataFrame:
    locations = array(
        [
            vector_to_coordinates(*map(col, _hub_column_names(hub_id)))
            for hub_id in hub_ids
        ]
    )
    exploded = hubs.select(
        "state", posexplode(locations).alias("index", "place")
    ).dropna()
    return exploded.select("state", (col("index") + 1).alias("hub"), "place.*")
