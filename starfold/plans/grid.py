"""Distance joins using a grid of cubic cells around the unit sphere.

*Probes* are query points and *sites* are their candidate matches. Both have coordinates in degrees
and a unit vector (``normalize_coordinates``), with site columns prefixed by ``site_``. Each site is
assigned to one cell, each probe is exploded to the few cells within its search radius, and the two
are equi-joined on the cell. A 3D grid needs no special handling of the antimeridian or the poles.

Joining a cell with many probes and many sites would be quadratic. Such a *hot* cell is subdivided,
and probes are first joined only to the *bounding boxes* of its subcells. A caller-supplied rule
resolves what it can from the boxes and selects the few that must be expanded. This repeats level
by level until no hot cells remain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starfold.functions.geo import (
    AXES,
    CHORD_TOLERANCE,
    miles_to_chord,
    has_valid_coordinates,
    length,
    haversine_miles,
    point,
    to_unit_vector,
)
from starfold.plans import joins
from starfold.plans.joins import lookup_join, prefix_columns, salted_join, union_all
from starfold.plans.parallel import ensure_parallelism
from starfold.plans.staging import materialize, materialize_if_nonempty

CELL = "_cell"
BOX = "_box"

# A cell is hot if both its site count and its probe count exceed this threshold.
CROWD_SIZE = 256
CUTS_PER_AXIS = 8


class BoundingBoxes(NamedTuple):
    """Bounding boxes of hot cells' non-empty subcells, and each cell's salt count (``_lanes``)."""

    rows: DataFrame
    lanes: DataFrame
    key: list[str]

    def meet(self, probes: DataFrame) -> DataFrame:
        """Join probes to the bounding boxes in their cells.

        Adds ``BOX``, its ``box_weight`` (the sum of ``site_weight``), and ``near`` and ``far``, the
        lower and upper bounds on the chord distance to any of its sites. The join is salted because
        its output is far larger than the input sizes that adaptive query execution (AQE) sees.
        """
        gaps = [(_low(axis) - col(axis), col(axis) - _high(axis)) for axis in AXES]
        min_chord = length([greatest(below, above, lit(0.0)) for below, above in gaps])
        max_chord = length([least(below, above) for below, above in gaps])
        chord_bounds = {
            "near": min_chord - CHORD_TOLERANCE,
            "far": max_chord + CHORD_TOLERANCE,
        }
        num_partitions = int(
            probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_key = [*self.key, "_lane"]

        def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
            salted = lookup_join(rows, self.lanes, self.key, "inner").withColumn(
                "_lane", salt
            )
            return salted.drop("_lanes").repartition(num_partitions, *salted_key)

        salted_probes = add_salt(probes, pmod(xxhash64(*probes.columns), "_lanes"))
        salted_boxes = add_salt(self.rows, explode(sequence(lit(0), col("_lanes") - 1)))
        return salted_probes.join(salted_boxes, salted_key).withColumns(chord_bounds)


# Takes one level's probes and boxes, and returns the rows of ``BoundingBoxes.meet`` to expand.
BoxExpansionRule = Callable[[DataFrame, BoundingBoxes], DataFrame]


class RefinedGrid(NamedTuple):
    """One row per probe and remaining candidate cell, and sites with their cell. No cell is hot."""

    visits: DataFrame
    sites: DataFrame
    key: list[str]

    def pairs(self) -> DataFrame:
        """Join probes to sites. One side of each cell is small, so the output grows linearly."""
        return self.visits.join(self.sites, self.key)


def normalize_coordinates(rows: DataFrame) -> DataFrame:
    """Filter to valid coordinates, canonicalize equivalent longitudes and add the unit vector."""
    lat, lon = point()
    canonical_lon = when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    normalized = rows.filter(has_valid_coordinates()).withColumn(
        "longitude", canonical_lon
    )
    return normalized.withColumns(to_unit_vector(point()))


def as_sites(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Prefix the columns of normalized rows with ``site_``, except those in ``scope``."""
    return prefix_columns(rows, "site_", keep=scope)


def site_cell(cell_size: float | Column) -> Column:
    """Return the id of the cell containing a site, for cells with edge length ``cell_size``."""
    return xxhash64(*(floor((_site(axis) + 1) / cell_size) for axis in AXES))


def explode_to_nearby_cells(
    probes: DataFrame, radius: float | Column, cell_size: float | Column
) -> DataFrame:
    """Return one row per probe and ``CELL`` within the chord length ``radius`` on every axis."""
    index_cols = [f"_step_{axis}" for axis in AXES]
    for axis, index_col in zip(AXES, index_cols):
        offset = col(axis) + 1
        first = floor(greatest(offset - radius, lit(0.0)) / cell_size)
        last = floor(least(offset + radius, lit(2.0)) / cell_size)
        probes = probes.withColumn(index_col, explode(sequence(first, last)))
    return probes.withColumn(CELL, xxhash64(*index_cols)).drop(*index_cols)


def chord_to_site() -> Column:
    """Return the Euclidean (chord) distance from probe to site, which needs no trigonometry."""
    return length([col(axis) - _site(axis) for axis in AXES])


def miles_to_site() -> Column:
    """Return the great-circle distance from probe to site in miles."""
    return haversine_miles(point(), point("site_"))


def is_within(max_miles: float) -> Column:
    """Check whether the site is within ``max_miles``, using haversine only for borderline cases."""
    distance = chord_to_site()
    limit = miles_to_chord(max_miles)
    borderline_match = (distance <= limit + CHORD_TOLERANCE) & (
        miles_to_site() <= max_miles
    )
    return (distance < limit - CHORD_TOLERANCE) | borderline_match


def pairs_within(
    probes: DataFrame, sites: DataFrame, max_miles: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all probe-site pairs at most ``max_miles`` apart that match on ``scope``."""
    probe_cells, site_cells = _assign_initial_cells(probes, sites, max_miles)
    return salted_join(probe_cells, site_cells, [*scope, CELL]).filter(
        is_within(max_miles)
    )


def sparse_pairs_within(
    probes: DataFrame, sites: DataFrame, max_miles: float
) -> DataFrame:
    """Like ``pairs_within`` but without salting, for probes known to be spatially sparse."""
    probe_cells, site_cells = _assign_initial_cells(probes, sites, max_miles)
    return probe_cells.join(site_cells, CELL).filter(is_within(max_miles))


def descend(
    probes: DataFrame,
    sites: DataFrame,
    max_miles: float,
    opening_rule: BoxExpansionRule,
    scope: Sequence[str] = (),
    box_by: Sequence[str] = (),
) -> RefinedGrid:
    """Build a grid for matching probes to sites within ``max_miles``, subdividing hot cells.

    Probe-box pairs that ``opening_rule`` does not return are pruned. Probes and sites must match
    on ``scope``. Sites that differ in ``box_by`` never share a box.
    """
    key = [*scope, CELL]
    visits, sites = _assign_initial_cells(probes, sites, max_miles)
    leaf_visits, leaf_sites = [], []
    while (hot_cells := _find_hot_cells(visits, sites, key)) is not None:
        leaf_visits.append(lookup_join(visits, hot_cells, key, "left_anti"))
        leaf_sites.append(lookup_join(sites, hot_cells, key, "left_anti"))
        hot_sites = lookup_join(sites, hot_cells, key, "inner")
        sites_with_box = materialize(
            hot_sites.select(*sites.columns, _site_box_id(box_by))
        )
        weight = F.sum("site_weight").alias("box_weight")
        boxes = materialize(
            sites_with_box.groupBy(*key, BOX, *box_by).agg(
                weight, *_bounding_box_aggregates()
            )
        )
        to_expand = opening_rule(
            visits, BoundingBoxes(boxes, hot_cells.select(*key, "_lanes"), key)
        )
        visits = ensure_parallelism(
            materialize(_promote_box_to_cell(to_expand).select(visits.columns))
        )
        sites = _promote_box_to_cell(sites_with_box)
    return RefinedGrid(
        union_all([*leaf_visits, visits]), union_all([*leaf_sites, sites]), key
    )


def _assign_initial_cells(
    probes: DataFrame, sites: DataFrame, max_miles: float
) -> tuple[DataFrame, DataFrame]:
    radius = miles_to_chord(max_miles) + CHORD_TOLERANCE
    return explode_to_nearby_cells(probes, radius, 2 * radius), sites.withColumn(
        CELL, site_cell(2 * radius)
    )


def _find_hot_cells(
    visits: DataFrame, sites: DataFrame, key: list[str]
) -> DataFrame | None:
    """Return hot cells with their sites' bounding box, excluding boxes too small to subdivide."""
    exceeds_threshold = col("count") > CROWD_SIZE
    extent = greatest(*(_high(axis) - _low(axis) for axis in AXES))
    cell_stats = sites.groupBy(key).agg(
        count("*").alias("count"), *_bounding_box_aggregates()
    )
    dense_cells = materialize_if_nonempty(
        cell_stats.filter(exceeds_threshold & (extent > CHORD_TOLERANCE)).drop("count")
    )
    if dense_cells is None:
        return None
    probe_counts = (
        lookup_join(visits, dense_cells, key, "left_semi")
        .groupBy(key)
        .count()
        .filter(exceeds_threshold)
    )
    num_salts = ceil(col("count") / joins.ROWS_PER_LANE).alias("_lanes")
    hot_cells = dense_cells.join(probe_counts.select(*key, num_salts), key)
    return materialize_if_nonempty(
        hot_cells.withColumn("_box_side", extent / CUTS_PER_AXIS)
    )


def _site_box_id(box_by: Sequence[str]) -> Column:
    """Return a site's box id. Only the occupied extent is split, to avoid refining empty space."""
    indices = (floor((_site(axis) - _low(axis)) / col("_box_side")) for axis in AXES)
    return xxhash64(CELL, *indices, *box_by).alias(BOX)


def _promote_box_to_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn(CELL, col(BOX)).drop(BOX)


def _bounding_box_aggregates() -> list[Column]:
    lower_bounds = [F.min(_site(axis)).alias(f"_low_{axis}") for axis in AXES]
    return lower_bounds + [F.max(_site(axis)).alias(f"_high_{axis}") for axis in AXES]


def _site(axis: str) -> Column:
    return col(f"site_{axis}")


def _low(axis: str) -> Column:
    return col(f"_low_{axis}")


def _high(axis: str) -> Column:
    return col(f"_high_{axis}")
