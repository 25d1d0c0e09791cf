import math
import random

import pytest
from pyspark.sql.functions import col

from starfold.functions.geo import EARTH_RADIUS_MILES
from starfold.operators.directory import miles_from
from starfold.operators.proximity import run_radius_searches, count_competitors
from starfold.operators.hubs import compute_hubs
from starfold.plans import grid, joins
from starfold.queries.catalogue import all_queries
from starfold.schema import BUSINESSES
from starfold.sources.tables import read_table
from tests.odd_tables import CATEGORIES, write_tables
from tests.support import assert_same_rows, connect_duckdb

HALF_CIRCUMFERENCE_MILES = math.pi * EARTH_RADIUS_MILES


def make_business(business_id, latitude, longitude, categories=("Food",)):
    return (
        business_id,
        "Shop",
        None,
        "Town",
        "ZV",
        latitude,
        longitude,
        list(categories),
    )


def miles(lat1, lon1, lat2, lon2):
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2))
    return 2 * EARTH_RADIUS_MILES * math.asin(min(chord / 2, 1))


def test_distance_edge_cases(spark):
    cases = [
        (30.0, 10.0, 0.0),
        (30.0, 370.0, 0.0),
        (31.0, 10.0, HALF_CIRCUMFERENCE_MILES / 180),
        (-30.0, -170.0, HALF_CIRCUMFERENCE_MILES),
        (150.0, -170.0, 0.0),
        (None, 10.0, None),
        (math.nan, 10.0, None),
        (30.0, -math.inf, None),
    ]
    df = spark.createDataFrame(
        cases, "latitude double, longitude double, expected double"
    )
    for expected, actual in df.select("expected", miles_from(30, 10)).collect():
        assert actual == pytest.approx(expected, abs=1e-3)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write clusters of varying density at edge-case locations, a line of points and outliers."""
    rng, points = random.Random(3), []
    for latitude, longitude in [
        (33.3, -111.9),
        (0.0, 180.0),
        (89.999, 0.0),
        (33.3041, -111.9),
    ]:
        for stddev in (0, 1e-9, 1e-5, 2e-4, 4e-3):
            for _ in range(35):
                jittered_lon = (longitude + rng.gauss(0, stddev) + 180) % 360 - 180
                points.append(
                    (min(latitude + rng.gauss(0, stddev), 90.0), jittered_lon)
                )
    points += [(10 + step * 0.0016, 20.0) for step in range(120)]
    points += [(90.0, rng.uniform(-180, 180)) for _ in range(30)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rng.shuffle(points)
    rows = [
        make_business(business_id, *point, rng.choices(CATEGORIES, k=rng.randrange(4)))
        for business_id, point in enumerate(points)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {"businesses": rows})


@pytest.mark.parametrize(
    "name",
    [
        "nearby_competitors",
        "nearest_in_category",
        "business_districts",
        "duplicate_listings",
    ],
)
def test_splitting_dense_cells_preserves_results(spark, crowded_dir, monkeypatch, name):
    monkeypatch.setattr(grid, "CROWD_SIZE", 24)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 24)
    query = all_queries()[name]
    expected = connect_duckdb(crowded_dir).execute(query.sql).fetchall()
    assert_same_rows(query.run(spark, crowded_dir), expected)


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    original_descend, pair_counts = grid.descend, []

    def descend_spy(*args, **kwargs):
        traversal = original_descend(*args, **kwargs)
        pair_counts.append(traversal.pairs().count())
        return traversal

    monkeypatch.setattr(grid, "descend", descend_spy)
    rng, size = random.Random(4), 5000
    rows = [
        make_business(n, 45 + rng.random() / 500, 9 + rng.random() / 500)
        for n in range(size)
    ]
    counts_df = count_competitors(spark.createDataFrame(rows, BUSINESSES))
    assert_same_rows(counts_df.groupBy("competitors").count(), [(size - 1, size)])
    assert pair_counts[0] < size**2 / 10


def test_bounding_box_join_scales_near_linearly_with_varied_categories(
    spark, monkeypatch
):
    original_meet = grid.BoundingBoxes.meet
    join_row_counts = []

    def meet_spy(boxes, probes):
        join_row_counts[-1] += original_meet(boxes, probes).count()
        return original_meet(boxes, probes)

    monkeypatch.setattr(grid.BoundingBoxes, "meet", meet_spy)
    rng = random.Random(5)
    for size in (1000, 4000):
        points = [
            (45 + rng.random() / 500, 9 + rng.random() / 500) for _ in range(size)
        ]
        rows = [
            make_business(n, *point, ["Food", f"Cuisine {n % 200}"])
            for n, point in enumerate(points)
        ]
        join_row_counts.append(0)
        counts_df = count_competitors(spark.createDataFrame(rows, BUSINESSES))
        assert_same_rows(counts_df.groupBy("competitors").count(), [(size - 1, size)])
    assert 0 < join_row_counts[1] <= 6 * join_row_counts[0]


def test_searches_of_any_radius_match_brute_force(spark, crowded_dir):
    businesses = read_table(spark, crowded_dir, "businesses")
    valid_searches = [
        (*origin, radius, categories)
        for origin in [(33.3, -111.9), (0.001, -179.999), (89.9, 77.0)]
        for radius in (0.0, 0.2, 40.0, 5000.0, 1e9)
        for categories in (["Food"], ["Food", "Bakeries", "Food", None], [])
    ]
    expected, rows = [], businesses.collect()
    for i, (latitude, longitude, radius, categories) in enumerate(valid_searches):
        candidates = [
            row for row in rows if set(row.categories) & set(categories) - {None}
        ]
        distances = [
            miles(latitude, longitude, row.latitude, row.longitude)
            for row in candidates
        ]
        in_radius = [distance for distance in distances if distance <= radius]
        expected.append(
            (i, len(in_radius), sum(in_radius) / len(in_radius) if in_radius else None)
        )
    invalid_searches = [(None, 0.0, 9e9, ["Food"])]
    invalid_searches += [(0.0, 0.0, radius, ["Food"]) for radius in (-1.0, math.nan)]
    expected += [
        (len(valid_searches) + i, 0, None) for i in range(len(invalid_searches))
    ]
    searches = spark.createDataFrame(
        [(i, *search) for i, search in enumerate(valid_searches + invalid_searches)],
        "id int, latitude double, longitude double, radius_miles double, categories array<string>",
    )
    assert_same_rows(run_radius_searches(searches, businesses, ["id"]), expected)


def test_hub_of_antipodal_points_keeps_initial_position(spark):
    df = spark.createDataFrame(
        [make_business(1, 0.0, 10.0), make_business(2, 0.0, -170.0)], BUSINESSES
    )
    hubs = compute_hubs(df, hubs_per_state=1, passes=1)
    assert_same_rows(hubs.places, [("ZV", 1, 0.0, 10.0)])
    assert hubs.members.filter(col("hub_size") == 2).count() == 2
