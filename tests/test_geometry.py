"""Geometry: worked cases, an independent projection check and brute-force joins."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroflux.functions.geometry import ZONE_PROJECTION, geodesic_ring, lcc_inverse, parse_polyline
from metroflux.operators.spatial import assign_zone, ring_line_matches, ring_polygon_matches
from metroflux.plans import dropoffs, geography

RING_T = "array<struct<lon:double,lat:double>>"
RINGS_T = "array<array<struct<lon:double,lat:double>>>"


def _square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def _zones(spark, rows):
    data = [
        (zid, [[{"lon": float(x), "lat": float(y)} for x, y in ring] for ring in rings] if rings else None)
        for zid, rings in rows
    ]
    return spark.createDataFrame(data, f"location_id long, rings {RINGS_T}")


def test_point_in_square_with_hole(spark):
    zones = _zones(spark, [(7, [_square(1, 1, 5, 5), _square(2, 2, 3, 3)]), (9, None)])
    pts = spark.createDataFrame(
        [(1, 4.0, 4.0), (2, 2.5, 2.5), (3, 1.0, 3.0), (4, 9.0, 9.0), (5, None, None)], "id int, lon double, lat double"
    )
    got = {r.id: r.zone for r in assign_zone(pts, "lon", "lat", zones, "location_id", "zone", cell=1.0).collect()}
    assert got == {1: 7, 2: None, 3: None, 4: None, 5: None}


def test_overlapping_zones_take_lowest_id(spark):
    zones = _zones(spark, [(5, [_square(0, 0, 4, 4)]), (3, [_square(1, 1, 3, 3)])])
    pts = spark.createDataFrame([(1, 2.0, 2.0), (2, 0.5, 0.5)], "id int, lon double, lat double")
    got = {r.id: r.zone for r in assign_zone(pts, "lon", "lat", zones, "location_id", "zone", cell=0.7).collect()}
    assert got == {1: 3, 2: 5}


def _ring_sites(spark, rows):
    data = [(sid, [{"lon": float(x), "lat": float(y)} for x, y in pts]) for sid, pts in rows]
    return spark.createDataFrame(data, f"station_id long, ring {RING_T}")


def test_ring_zone_cases(spark):
    zones = _zones(spark, [(1, [_square(0, 0, 10, 10), _square(4, 4, 6, 6)])])
    sites = _ring_sites(
        spark,
        [
            (1, _square(1, 1, 2, 2)[:-1]),  # ring inside the zone
            (2, _square(-1, -1, 11, 11)[:-1]),  # zone inside the ring
            (3, _square(4.5, 4.5, 5.5, 5.5)[:-1]),  # ring inside the hole
            (4, _square(10, 2, 12, 3)[:-1]),  # ring touching the boundary
            (5, _square(20, 20, 21, 21)[:-1]),  # far away
        ],
    )
    got = {r.station_id for r in ring_polygon_matches(sites, ["station_id"], "ring", zones, "location_id", cell=1.0).collect()}
    assert got == {1, 2, 4}


def test_link_crossing_ring_with_both_ends_outside(spark):
    sites = _ring_sites(spark, [(1, _square(0, 0, 2, 2)[:-1]), (2, _square(10, 10, 11, 11)[:-1])])
    lines = spark.createDataFrame(
        [(1, [{"lon": -1.0, "lat": 1.0}, {"lon": 3.0, "lat": 1.0}]), (2, [{"lon": 0.5, "lat": 0.5}, {"lon": 1.0, "lat": 1.5}])],
        f"link_id long, polyline {RING_T}",
    )
    got = {(r.station_id, r.link_id) for r in ring_line_matches(sites, ["station_id"], "ring", lines, "link_id", "polyline", cell=1.0).collect()}
    assert got == {(1, 1), (1, 2)}


def test_polyline_drops_truncated_pairs(spark):
    df = spark.createDataFrame([("40.7001,-74.0001 40.71,-74.0100 40.7200,-74.0200 40.73",), ("40.7001,-74.0001",), (None,)], "t string")
    got = [r.p for r in df.select(parse_polyline("t").alias("p")).collect()]
    assert [(p.lon, p.lat) for p in got[0]] == [(-74.0001, 40.7001), (-74.02, 40.72)]
    assert got[1] is None and got[2] is None


def _forward(lon, lat, proj=ZONE_PROJECTION):
    """Forward conic (Snyder eqs. 15-1 to 15-10), independent of the library's inverse."""
    n, big_f, rho0 = proj.constants()
    e = proj.e
    phi = math.radians(lat)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)
    rho = proj.a * big_f * t**n
    theta = n * math.radians(lon - proj.lon0)
    x = rho * math.sin(theta) / proj.unit_m + proj.false_easting
    y = (rho0 - rho * math.cos(theta)) / proj.unit_m + proj.false_northing
    return x, y


def test_inverse_projection_round_trips(spark, sf_root):
    verts = geography.reproject_zones(spark, sf_root).limit(200).collect()
    raw = spark.read.parquet(f"{sf_root}/taxi_zones.parquet").select("location_id", F.posexplode("rings").alias("ri", "r"))
    raw = {(r.location_id, r.ri): r.r for r in raw.collect()}
    for v in verts:
        p = raw[(v.location_id, v.ring_index)][v.vertex_index]
        x, y = _forward(v.lon, v.lat)
        assert abs(x - p.x) < 1e-4 and abs(y - p.y) < 1e-4


def test_origin_maps_to_false_origin(spark):
    df = spark.createDataFrame([(984250.0, 0.0)], "x double, y double")
    p = df.select(lcc_inverse(F.col("x"), F.col("y")).alias("p")).first().p
    assert p.lon == pytest.approx(-74.0, abs=1e-9) and p.lat == pytest.approx(40 + 10 / 60, abs=1e-9)


def test_ring_radius_on_the_sphere(spark):
    df = spark.createDataFrame([(-73.9, 40.7)], "lon double, lat double")
    ring = df.select(geodesic_ring("lon", "lat", 0.5, closed=True).alias("r")).first().r
    assert len(ring) == 20 and ring[0] == ring[-1]
    for p in ring:
        a = math.radians(40.7)
        b = math.radians(p.lat)
        d = 2 * 6371000 * math.asin(
            math.sqrt(math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(p.lon + 73.9) / 2) ** 2)
        )
        assert d == pytest.approx(0.5 * 1609.34, rel=1e-9)


# ---------------------------------------------------------------- brute force on the feed tables


def _edges(rings):
    out = []
    for ring in rings:
        for a, b in zip(ring[:-1], ring[1:]):
            out.append((a.lon, a.lat, b.lon, b.lat))
    return np.array(out)


def _inside(px, py, e, strict=True):
    x1, y1, x2, y2 = e.T
    d = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    straddle = (y1 > py) != (y2 > py)
    right = np.where(y2 > y1, d > 0, d < 0)
    odd = np.count_nonzero(straddle & right) % 2 == 1
    on = np.any((d == 0) & (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2)) & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2)))
    return (odd and not on) if strict else (odd or on)


def test_assign_zones_equals_brute_force(spark, sf_root):
    zones = [(z.location_id, _edges(z.rings)) for z in geography.zones_in_degrees(spark, sf_root).collect() if z.rings]
    got = dropoffs.assign_zones(spark, sf_root).collect()
    assert len(got) == spark.read.parquet(f"{sf_root}/cab_trips.parquet").filter("dropoff_longitude is not null").count()
    for r in got[:1500]:
        want = None
        if r.dropoff_latitude is not None and r.dropoff_longitude != 0.0 and r.dropoff_latitude != 0.0:
            hits = [zid for zid, e in zones if _inside(r.dropoff_longitude, r.dropoff_latitude, e)]
            want = min(hits) if hits else None
        assert r.zone == want


def _seg_hit(a, b):
    def orient(p, q, r):
        return np.sign((q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0]))

    ax1, ay1, ax2, ay2 = a[:, 0][:, None], a[:, 1][:, None], a[:, 2][:, None], a[:, 3][:, None]
    bx1, by1, bx2, by2 = b[:, 0][None, :], b[:, 1][None, :], b[:, 2][None, :], b[:, 3][None, :]
    o1 = orient((ax1, ay1), (ax2, ay2), (bx1, by1))
    o2 = orient((ax1, ay1), (ax2, ay2), (bx2, by2))
    o3 = orient((bx1, by1), (bx2, by2), (ax1, ay1))
    o4 = orient((bx1, by1), (bx2, by2), (ax2, ay2))
    box = (np.maximum(ax1, ax2) >= np.minimum(bx1, bx2)) & (np.maximum(bx1, bx2) >= np.minimum(ax1, ax2)) & (
        np.maximum(ay1, ay2) >= np.minimum(by1, by2)) & (np.maximum(by1, by2) >= np.minimum(ay1, ay2))
    return bool(np.any(box & (o1 * o2 <= 0) & (o3 * o4 <= 0)))


def test_ring_zone_matches_equal_brute_force(spark, sf_root):
    zones = [(z.location_id, z.rings, _edges(z.rings)) for z in geography.zones_in_degrees(spark, sf_root).collect() if z.rings]
    rings = geography.station_rings(spark, sf_root, 0.5).collect()
    want = set()
    for s in rings[:80]:
        pts = s.ring[:-1]
        re = np.array([(pts[i].lon, pts[i].lat, pts[(i + 1) % 19].lon, pts[(i + 1) % 19].lat) for i in range(19)])
        for zid, zr, ze in zones:
            hit = _seg_hit(re, ze) or _inside(pts[0].lon, pts[0].lat, ze, strict=False) or any(
                _inside(r[0].lon, r[0].lat, re, strict=False) for r in zr
            )
            if hit:
                want.add((s.station_id, zid))
    ids = {s.station_id for s in rings[:80]}
    got = {(r.station_id, r.location_id) for r in geography.ring_zone_matches(spark, sf_root).collect() if r.station_id in ids}
    assert got == want


def test_larger_ring_keeps_every_match(spark, sf_root):
    small = {(r.station_id, r.location_id) for r in geography.ring_zone_matches(spark, sf_root, 0.25).collect()}
    large = {(r.station_id, r.location_id) for r in geography.ring_zone_matches(spark, sf_root, 0.75).collect()}
    assert small <= large


def test_bridge_keeps_smallest_radius(spark, sf_root):
    bridge = {(r.station_id, r.locationid): r.weight for r in geography.zone_bridge(spark, sf_root).collect()}
    at_half = {(r.station_id, r.location_id) for r in geography.ring_zone_matches(spark, sf_root, 0.5).collect()}
    at_quarter = {(r.station_id, r.location_id) for r in geography.ring_zone_matches(spark, sf_root, 0.25).collect()}
    for pair in at_half:
        assert bridge[pair] <= 0.5
    for pair in at_half - at_quarter:
        assert bridge[pair] == 0.5
    assert set(bridge.values()) <= {0.25, 0.5, 0.75, 1.0, 1.25}


def _python_inside(px, py, rings):
    """Even-odd test over all rings; points on an edge count as outside."""
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0:
                    return False
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def test_interior_cells_agree_with_a_plain_even_odd_test(spark):
    # A zone much larger than the cells, with a hole and a slanted edge, so that most cells are interior.
    outer = [(0.0, 0.0), (1.0, 0.0), (1.0, 0.7), (0.6, 1.0), (0.0, 1.0), (0.0, 0.0)]
    hole = _square(0.41, 0.41, 0.59, 0.59)
    zones = _zones(spark, [(4, [outer, hole])])
    grid = [(i, j) for i in range(-2, 103) for j in range(-2, 103)]
    pts = [(k, i / 100 + 0.003, j / 100 + 0.007) for k, (i, j) in enumerate(grid)]
    pts += [(len(pts) + k, x, y) for k, (x, y) in enumerate([(0.5, 0.41), (0.41, 0.5), (1.0, 0.3), (0.8, 0.85), (0.0, 0.0)])]
    df = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = {r.id: r.zone for r in assign_zone(df, "lon", "lat", zones, "location_id", "zone", cell=0.05).collect()}
    for k, x, y in pts:
        want = 4 if (x != 0.0 and y != 0.0 and _python_inside(x, y, [outer, hole])) else None
        assert got[k] == want, (x, y)
