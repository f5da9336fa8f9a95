"""Geometry as plain Spark columns.

Points are ``struct<lon double, lat double>``; polylines are arrays of points;
polygons are arrays of rings (outer rings and holes alike, first point
repeated at the end) and inside is decided by the even-odd rule. Predicates
are planar in degrees. Everything here is a Column expression (higher-order
functions over small arrays), so it runs inside the JVM with no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = "struct<lon:double,lat:double>"

# Metres per statute mile, and the mean Earth radius used for rings.
METRES_PER_MILE = 1609.34
EARTH_RADIUS_M = 6371000.0
# Ring vertices: angles k*360/19 degrees for k = 0..18, anticlockwise from east.
RING_VERTICES = 19

# A kept polyline pair: two numbers, each an optional minus sign, optional
# digits, a point and at least four decimals, separated by a comma.
POLYLINE_PAIR = r"^-?\d*\.\d{4,},-?\d*\.\d{4,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(lon: Column | str, lat: Column | str) -> Column:
    return F.struct(_col(lon).cast("double").alias("lon"), _col(lat).cast("double").alias("lat"))


# ---------------------------------------------------------------- polylines


def polyline_tokens(text: Column | str) -> Column:
    return F.split(_col(text), " ")


def polyline_kept(text: Column | str) -> Column:
    """Number of well-formed pairs; NULL text gives 0."""
    return F.coalesce(F.size(F.filter(polyline_tokens(text), lambda t: t.rlike(POLYLINE_PAIR))), F.lit(0))


def polyline_dropped(text: Column | str) -> Column:
    return F.coalesce(F.size(polyline_tokens(text)), F.lit(0)) - polyline_kept(text)


def polyline_vertices(text: Column | str) -> Column:
    """Kept ``lat,lon`` pairs in order as (lon, lat) points, without the two-vertex rule."""
    kept = F.filter(polyline_tokens(text), lambda t: t.rlike(POLYLINE_PAIR))
    return F.transform(
        kept,
        lambda t: F.struct(
            F.split(t, ",")[1].cast("double").alias("lon"), F.split(t, ",")[0].cast("double").alias("lat")
        ),
    )


def parse_polyline(text: Column | str) -> Column:
    """Polyline from a point string; NULL when fewer than two pairs are well formed."""
    v = polyline_vertices(text)
    return F.when(F.size(v) >= 2, v)


# ---------------------------------------------------------------- rings


def geodesic_ring(lon: Column | str, lat: Column | str, miles: Column | float, closed: bool = False) -> Column:
    """Vertices at great-circle distance ``miles`` around a point (spherical destination formula).

    Vertex k lies at angle k*360/19 degrees anticlockwise from east, that is at
    initial bearing 90 - angle. With ``closed`` the first vertex is repeated at
    the end (20 points).
    """
    phi1 = F.radians(_col(lat).cast("double"))
    lam1 = F.radians(_col(lon).cast("double"))
    dist = (miles if isinstance(miles, Column) else F.lit(float(miles))) * METRES_PER_MILE / EARTH_RADIUS_M

    def vertex(k: Column) -> Column:
        theta = F.radians(F.lit(90.0) - k.cast("double") * 360.0 / RING_VERTICES)
        phi2 = F.asin(F.sin(phi1) * F.cos(dist) + F.cos(phi1) * F.sin(dist) * F.cos(theta))
        lam2 = lam1 + F.atan2(F.sin(theta) * F.sin(dist) * F.cos(phi1), F.cos(dist) - F.sin(phi1) * F.sin(phi2))
        return F.struct(F.degrees(lam2).alias("lon"), F.degrees(phi2).alias("lat"))

    ring = F.transform(F.sequence(F.lit(0), F.lit(RING_VERTICES - 1)), vertex)
    return F.concat(ring, F.slice(ring, 1, 1)) if closed else ring


# ---------------------------------------------------------------- reprojection


@dataclass(frozen=True)
class LambertConformalConic:
    """Lambert conformal conic with two standard parallels (Snyder 1987, ch. 15).

    Angles in degrees; false easting and northing in projected units, which are
    ``unit_m`` metres each.
    """

    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float
    unit_m: float
    a: float = 6378137.0
    inv_f: float = 298.257222101

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    def constants(self) -> tuple[float, float, float]:
        """Cone constant n, scale F and radius rho0 at the origin latitude (metres)."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        n = (math.log(self._m(p1)) - math.log(self._m(p2))) / (math.log(self._t(p1)) - math.log(self._t(p2)))
        big_f = self._m(p1) / (n * self._t(p1) ** n)
        rho0 = self.a * big_f * self._t(p0) ** n
        return n, big_f, rho0


# Zone polygons: US survey feet of the conic with parallels 40°40' and 41°02' N,
# origin 40°10' N and 74° W, false easting 984250 ft, on GRS80.
ZONE_PROJECTION = LambertConformalConic(
    lat1=40 + 40 / 60,
    lat2=41 + 2 / 60,
    lat0=40 + 10 / 60,
    lon0=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_m=1200 / 3937,
)


def lcc_inverse(x: Column, y: Column, proj: LambertConformalConic = ZONE_PROJECTION) -> Column:
    """Projected (x, y) to a (lon, lat) point in degrees.

    The latitude comes from the conformal latitude by Snyder's series (3-5),
    accurate far below a millimetre, so no iteration is needed.
    """
    n, big_f, rho0 = proj.constants()
    e2 = proj.e**2
    e4, e6, e8 = e2**2, e2**3, e2**4
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280

    xm = (x - proj.false_easting) * proj.unit_m
    ym = (y - proj.false_northing) * proj.unit_m
    dy = F.lit(rho0) - ym
    rho = F.sqrt(xm * xm + dy * dy) * (1.0 if n > 0 else -1.0)
    theta = F.atan2(xm, dy) if n > 0 else F.atan2(-xm, -dy)
    t = F.pow(rho / (proj.a * big_f), 1.0 / n)
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    phi = chi + c2 * F.sin(2 * chi) + c4 * F.sin(4 * chi) + c6 * F.sin(6 * chi) + c8 * F.sin(8 * chi)
    lon = F.degrees(theta / n) + proj.lon0
    return F.struct(lon.alias("lon"), F.degrees(phi).alias("lat"))


def reproject_rings(rings: Column | str, proj: LambertConformalConic = ZONE_PROJECTION) -> Column:
    """Every vertex of every ring from projected ``(x, y)`` to degrees; order kept, NULL stays NULL."""
    return F.transform(_col(rings), lambda ring: F.transform(ring, lambda p: lcc_inverse(p["x"], p["y"], proj)))


# ---------------------------------------------------------------- predicates


def _cross(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """z of (b - a) x (c - a): positive when c is left of a->b."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def edge_crossings(px: Column, py: Column, edges: Column) -> Column:
    """Edges a rightward ray from (px, py) crosses; edges are structs x1, y1, x2, y2.

    The test uses the sign of a cross product instead of the intersection
    abscissa, so it needs no division.
    """

    def crosses(e: Column) -> Column:
        straddle = (e["y1"] > py) != (e["y2"] > py)
        d = _cross(e["x1"], e["y1"], e["x2"], e["y2"], px, py)
        right = F.when(e["y2"] > e["y1"], d > 0).otherwise(d < 0)
        return F.when(straddle & right, 1).otherwise(0)

    return F.aggregate(edges, F.lit(0), lambda acc, e: acc + crosses(e))


def on_any_edge(px: Column, py: Column, edges: Column) -> Column:
    def on(e: Column) -> Column:
        d = _cross(e["x1"], e["y1"], e["x2"], e["y2"], px, py)
        return (
            (d == 0)
            & (px >= F.least(e["x1"], e["x2"]))
            & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"]))
            & (py <= F.greatest(e["y1"], e["y2"]))
        )

    return F.exists(edges, on)


def inside_even_odd(px: Column, py: Column, edges: Column, strict: bool = True) -> Column:
    """Point inside the polygon given by its edges (even-odd rule).

    With ``strict`` a point on an edge is outside.
    """
    odd = (edge_crossings(px, py, edges) % 2) == 1
    return (odd & ~on_any_edge(px, py, edges)) if strict else (odd | on_any_edge(px, py, edges))


def _sgn(v: Column) -> Column:
    return F.signum(v)


def segments_intersect(
    ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column, dx: Column, dy: Column
) -> Column:
    """Closed segments a-b and c-d share a point (touching and collinear overlap count)."""
    o1 = _sgn(_cross(ax, ay, bx, by, cx, cy))
    o2 = _sgn(_cross(ax, ay, bx, by, dx, dy))
    o3 = _sgn(_cross(cx, cy, dx, dy, ax, ay))
    o4 = _sgn(_cross(cx, cy, dx, dy, bx, by))
    boxes = (
        (F.greatest(ax, bx) >= F.least(cx, dx))
        & (F.greatest(cx, dx) >= F.least(ax, bx))
        & (F.greatest(ay, by) >= F.least(cy, dy))
        & (F.greatest(cy, dy) >= F.least(ay, by))
    )
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def ring_edges(points: Column) -> Column:
    """Edges of a closed ring given without its repeated first point."""
    n = F.size(points)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.element_at(points, i + 1)["lon"].alias("x1"),
            F.element_at(points, i + 1)["lat"].alias("y1"),
            F.element_at(points, ((i + 1) % n) + 1)["lon"].alias("x2"),
            F.element_at(points, ((i + 1) % n) + 1)["lat"].alias("y2"),
        ),
    )
