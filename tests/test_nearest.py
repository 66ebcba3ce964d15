"""Nearest neighbours on the globe against every distance."""

from __future__ import annotations

import numpy as np
import pytest

from comptoir.operators import nearest
from comptoir.plans import addresses

from .conftest import tables_dir

POINT = "id string, latitude double, longitude double"


def plain_distances(queries, points):
    """For each query the distance to its nearest point, from the full table of distances."""
    a, b = (np.array([r[1:3] for r in rows], float) for rows in (queries, points))
    table = nearest.great_circle_m(a[:, :1], a[:, 1:], b[None, :, 0], b[None, :, 1])
    return dict(zip([r[0] for r in queries], table.min(axis=1), strict=True))


def spread_points(random, n, name):
    """Made-up positions: crowded towns, both poles, both sides of the date line, and lonely islands."""
    town = random.normal(0, 0.01, (n, 2)) + np.array([[48.85, 2.35], [45.7, 4.8]])[random.integers(0, 2, n)]
    far = np.stack([random.uniform(-90, 90, n // 10), random.uniform(-180, 180, n // 10)], axis=1)
    odd = np.array([[90, 0], [90, 120], [-90, 5], [0, 180], [0, -180], [0.001, -179.999], [48.85, 2.35]])
    places = np.concatenate([town, far, odd, odd[-1:].repeat(n // 4, axis=0)])
    return [(f"{name}{i}", float(a), float(b)) for i, (a, b) in enumerate(places)]


@pytest.mark.parametrize("block_points", [4, 256])
def test_no_point_is_nearer(spark, monkeypatch, block_points):
    monkeypatch.setattr(nearest, "BLOCK_POINTS", block_points)
    random = np.random.default_rng(2)
    queries, points = spread_points(random, 600, "q"), spread_points(random, 900, "p")[:-400]
    found = nearest.nearest_points(spark.createDataFrame(queries, POINT), spark.createDataFrame(points, POINT)).collect()
    expected, places = plain_distances(queries, points), {r[0]: r[1:] for r in points}
    assert len(found) == len(expected)
    origin = {r[0]: r[1:] for r in queries}
    for r in found:
        assert r.distance_m == pytest.approx(expected[r.id], rel=1e-9, abs=1e-6)
        assert nearest.great_circle_m(*map(np.float64, origin[r.id]), *places[r.nearest_id]) == pytest.approx(r.distance_m)


def test_points_at_one_position_are_no_distance_apart(spark):
    rows = [(f"a{i}", 12.5, -7.25) for i in range(50)]
    found = nearest.nearest_points(spark.createDataFrame(rows, POINT), spark.createDataFrame(rows, POINT)).collect()
    assert len(found) == 50 and {r.distance_m for r in found} == {0.0}


def test_without_points_nothing_is_near(spark):
    some, none = spark.createDataFrame([("a", 1.0, 2.0)], POINT), spark.createDataFrame([], POINT)
    assert nearest.nearest_points(some, none).collect() == [] == nearest.nearest_points(none, some).collect()


def test_degrees_are_numbers_in_range(spark):
    texts = ["48.5", " -90 ", "90.01", "NaN", "Infinity", "1f", "", "x", None, "1e1", ".5"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(nearest.degrees(nearest.F.col("t"), 90).alias("d")).collect()
    assert [r.d for r in found] == [48.5, -90, None, None, None, None, None, None, None, 10, 0.5]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cadastral_addresses_find_the_nearest_open_one(spark, tables):
    def number(text, limit):
        try:
            return float(text) if abs(float(text)) <= limit else None
        except (TypeError, ValueError):
            return None

    rows = {r.id_bano: r for r in spark.read.parquet(f"{tables_dir(tables)}/addresses.parquet").collect()}
    placed = [(r.code_source_bano, r.id_bano, number(r.latitude, 90), number(r.longitude, 180)) for r in rows.values()]
    queries, points = ([r[1:] for r in placed if r[0] == source and None not in r] for source in ("CAD", "OSM"))
    expected = {r[1]: None for r in placed if r[0] == "CAD"} | plain_distances(queries, points)
    found = addresses.cadastre_nearest_osm(spark, tables_dir(tables))
    assert found.columns == ["id_bano", "nearest_id", "distance_m"]
    found = {r.id_bano: r.distance_m for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all((found[i] is None and d is None) or found[i] == pytest.approx(d, rel=1e-9, abs=1e-6) for i, d in expected.items())


def test_boxes_of_blocks_hardly_overlap(spark):
    random = np.random.default_rng(5)
    points = [(f"p{i}", float(a), float(b)) for i, (a, b) in enumerate(random.uniform(0, 1, (4000, 2)))]
    blocks = nearest._blocks(spark.createDataFrame(points, POINT).coalesce(1), 16).collect()
    low, high = (np.array([b[c] for b in blocks]) for c in ("low", "high"))
    spots = nearest._on_sphere(*np.array([p[1:] for p in points]).T)
    within = ((spots[:, None] >= low) & (spots[:, None] <= high)).all(axis=2).sum(axis=1)
    assert sorted(i for b in blocks for i in b.ids) == sorted(p[0] for p in points)
    assert within.min() >= 1 and within.mean() < 1.5
