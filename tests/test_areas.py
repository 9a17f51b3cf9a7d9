"""Areas of points against testing every outline, with holes and several parts."""

import json
import math
import random

from tensio.plans.areas import areas_of_points, demand_by_area
from tensio.sources.geojson import boundary_features
from tensio.sources.tables import schema_of


def star(rng, x, y, size):
    """A closed ring around a centre, of uneven radius."""
    ring = [[x + (r := size * rng.uniform(0.4, 1)) * math.cos(a * math.pi / 6), y + r * math.sin(a * math.pi / 6)] for a in range(12)]
    return [*ring, ring[0]]


def winding(x, y, ring):
    """How often the ring goes around the point."""
    angles = [math.atan2(b - y, a - x) for a, b in ring]
    return round(sum((b - a + math.pi) % (2 * math.pi) - math.pi for a, b in zip(angles, angles[1:])) / (2 * math.pi))


def holds(geometry, x, y):
    parts = geometry["coordinates"] if geometry["type"] == "MultiPolygon" else [geometry["coordinates"]]
    return any(winding(x, y, part[0]) and not any(winding(x, y, hole) for hole in part[1:]) for part in parts)


def collection(shapes):
    return json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": code, "nom": None}, "geometry": shape} for code, shape in shapes]})


def test_like_testing_every_area(spark):
    rng = random.Random(2)
    shapes = []
    for i in range(12):
        x, y = 2 + i % 4, 50 + i // 4 - 0.5
        body = [star(rng, x, y, 0.45), star(rng, x, y, 0.12)]  # with a hole
        shapes.append((f"a{i:02d}", {"type": "Polygon", "coordinates": body} if i % 2 else
                       {"type": "MultiPolygon", "coordinates": [body, [star(rng, x + 0.5, y + 0.5, 0.1)]]}))
    files = spark.createDataFrame([("one", collection(shapes[:7])), ("two", collection(shapes[7:])), ("none", collection([]))],
                                  schema_of("boundary_files"))
    points = [(rng.uniform(49, 52.5), rng.uniform(1.5, 5.5)) for _ in range(3000)]
    found = areas_of_points(spark.createDataFrame([*points, *points[:9], (None, 3.0)], "lat double, lon double"), boundary_features(files))
    got = {(r.lat, r.lon): r.code for r in found.collect()}
    want = {(lat, lon): code for lat, lon in points for code, shape in reversed(shapes) if holds(shape, lon, lat)}
    assert len(want) > 500 and got == want


def test_demand_counts_students_outside_all_areas(spark):
    square = {"type": "Polygon", "coordinates": [[[3, 50], [4, 50], [4, 51], [3, 51], [3, 50]]]}
    files = spark.createDataFrame([("f", collection([("in", square)]))], schema_of("boundary_files"))
    columns = schema_of("allocation_facts")
    wishes = [("s1", 50.5, 3.5), ("s1", 50.5, 3.5), ("s1", 50.2, 3.1), ("s2", 49.0, 3.5), ("s3", None, None), (None, 50.5, 3.5)]
    facts = spark.createDataFrame([tuple({"fact_id": i, "year": 2023, "student": s, "lat": lat, "lon": lon}.get(f.name)
                                         for f in columns.fields) for i, (s, lat, lon) in enumerate(wishes)], columns)
    assert {(r.code, r.demand) for r in demand_by_area(facts, boundary_features(files)).collect()} == {("in", 1), (None, 2)}
