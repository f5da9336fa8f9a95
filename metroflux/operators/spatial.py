"""Spatial joins on a regular grid of cells.

Spark has no spatial index, so candidate pairs come from equi-joins on grid
cells (``cell`` degrees wide) and exact planar tests run only on candidates:

* ``assign_zone`` (point within polygon): each cell keeps the edges of every
  zone whose bounding box covers it, restricted to the edges a rightward ray
  from inside the cell can cross. A point joins exactly one cell row, so the
  join never fans out and every input row is kept. The cell table is
  broadcast after its size is measured; beyond the limit it is joined by a
  shuffle on the cell key instead, where adaptive execution splits hot cells.
* ``ring_polygon_matches`` / ``ring_line_matches`` (intersects): edges of
  both sides are exploded to the cells their bounding boxes cover and joined
  on the cell; a pair matches when two edges touch or cross, or, with no
  crossing, when one shape holds a vertex of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflux.functions.geometry import inside_even_odd, ring_edges, segments_intersect
from metroflux.session import checkpoint_root

DEFAULT_CELL = 0.01
# Largest cell lookup table broadcast to every executor, in estimated bytes.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
_EDGE_BYTES = 48


def _cell_index(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def polygon_edges(zones: DataFrame, key: str, rings: str = "rings") -> DataFrame:
    """One row per edge of every ring: ``key, ring_index, x1, y1, x2, y2``."""
    ringed = zones.select(key, F.posexplode(rings).alias("ring_index", "ring"))
    return ringed.select(
        key,
        "ring_index",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("ring") - 1),
                lambda i: F.struct(
                    F.element_at("ring", i)["lon"].alias("x1"),
                    F.element_at("ring", i)["lat"].alias("y1"),
                    F.element_at("ring", i + 1)["lon"].alias("x2"),
                    F.element_at("ring", i + 1)["lat"].alias("y2"),
                ),
            )
        ).alias("e"),
    ).select(key, "ring_index", "e.*")


def polyline_edges(lines: DataFrame, key: str, vertices: str) -> DataFrame:
    """One row per segment of every polyline: ``key, x1, y1, x2, y2``."""
    return lines.filter(F.col(vertices).isNotNull()).select(
        key,
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(vertices) - 1),
                lambda i: F.struct(
                    F.element_at(vertices, i)["lon"].alias("x1"),
                    F.element_at(vertices, i)["lat"].alias("y1"),
                    F.element_at(vertices, i + 1)["lon"].alias("x2"),
                    F.element_at(vertices, i + 1)["lat"].alias("y2"),
                ),
            )
        ).alias("e"),
    ).select(key, "e.*")


def _explode_cells(df: DataFrame, cell: float) -> DataFrame:
    """Add ``cx, cy`` for every cell the edge's bounding box covers."""
    xs = F.sequence(
        _cell_index(F.least("x1", "x2"), cell), _cell_index(F.greatest("x1", "x2"), cell)
    )
    ys = F.sequence(
        _cell_index(F.least("y1", "y2"), cell), _cell_index(F.greatest("y1", "y2"), cell)
    )
    return df.withColumn("cx", F.explode(xs)).withColumn("cy", F.explode(ys))


# ---------------------------------------------------------------- point in polygon


def zone_cell_table(zones: DataFrame, key: str, rings: str = "rings", cell: float = DEFAULT_CELL) -> DataFrame:
    """Per grid cell, the zones that may contain its points.

    Returns ``cx, cy, zones`` where ``zones`` is an array of
    ``struct(id, interior, edges)`` sorted by id. A cell that no edge of a
    zone touches lies wholly inside or wholly outside that zone: inside, the
    zone is listed with ``interior`` true and no edges, so its points need no
    test; outside, the zone is left out. Otherwise ``edges`` holds the zone's
    edges that a rightward ray from the cell can cross.
    """
    edges = polygon_edges(zones.filter(F.col(rings).isNotNull()), key, rings)
    boxes = edges.groupBy(key).agg(
        F.min(F.least("x1", "x2")).alias("minx"),
        F.max(F.greatest("x1", "x2")).alias("maxx"),
        F.min(F.least("y1", "y2")).alias("miny"),
        F.max(F.greatest("y1", "y2")).alias("maxy"),
    )
    cells = boxes.select(
        key,
        F.explode(F.sequence(_cell_index(F.col("minx"), cell), _cell_index(F.col("maxx"), cell))).alias("cx"),
        F.explode(F.sequence(_cell_index(F.col("miny"), cell), _cell_index(F.col("maxy"), cell))).alias("cy"),
    )
    banded = edges.select(
        key,
        "x1", "y1", "x2", "y2",
        F.explode(
            F.sequence(_cell_index(F.least("y1", "y2"), cell), _cell_index(F.greatest("y1", "y2"), cell))
        ).alias("cy"),
    )
    # One cell of slack on the left keeps edges whose position rounds across a cell border.
    per_cell = cells.join(banded, [key, "cy"]).filter(
        F.greatest("x1", "x2") >= (F.col("cx") - 1).cast("double") * F.lit(cell)
    )
    grouped = per_cell.groupBy("cx", "cy", key).agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")
    )
    # Cells an edge's bounding box covers; cell indices are monotone in the coordinate, so a
    # point that indexes into any other cell has no edge of the zone between it and the centre.
    touched = _explode_cells(edges, cell).select(key, "cx", "cy").distinct().withColumn("__touched", F.lit(True))
    marked = grouped.join(touched, [key, "cx", "cy"], "left")
    centre_x = (F.col("cx").cast("double") + 0.5) * F.lit(cell)
    centre_y = (F.col("cy").cast("double") + 0.5) * F.lit(cell)
    free = F.col("__touched").isNull()
    interior = free & inside_even_odd(centre_x, centre_y, F.col("edges"), strict=True)
    kept = marked.withColumn("__interior", interior).filter(~free | F.col("__interior"))
    entry = F.struct(
        F.col(key).alias("id"),
        F.col("__interior").alias("interior"),
        F.when(F.col("__interior"), F.filter("edges", lambda e: F.lit(False))).otherwise(F.col("edges")).alias("edges"),
    )
    return kept.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(entry)).alias("zones"))


def contains(z: Column, px: Column, py: Column, strict: bool) -> Column:
    """Whether the zone entry ``z`` of a cell table contains the point."""
    return z["interior"] | inside_even_odd(px, py, z["edges"], strict=strict)


def _broadcast_if_small(table: DataFrame, edge_count: Column, limit: int) -> tuple[DataFrame, bool]:
    """Broadcast a lookup table only when its measured size is under ``limit`` bytes."""
    stats = table.agg(F.count("*").alias("rows"), F.sum(edge_count).alias("edges")).first()
    size = int(stats["rows"] or 0) * 64 + int(stats["edges"] or 0) * _EDGE_BYTES
    if size <= limit:
        return F.broadcast(table), True
    return table, False


def zone_lookup(
    zones: DataFrame,
    key: str,
    rings: str = "rings",
    cell: float = DEFAULT_CELL,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """The cell table of ``zone_cell_table``, marked for broadcast when its measured size allows."""
    return zone_lookup_checked(zones, key, rings, cell, broadcast_limit)[0]


def zone_lookup_checked(
    zones: DataFrame,
    key: str,
    rings: str = "rings",
    cell: float = DEFAULT_CELL,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> tuple[DataFrame, bool]:
    """``zone_lookup`` and whether it is broadcast (its measured size is under the limit).

    The table (one row per grid cell of the zones) is written once to the
    session's checkpoint folder, so measuring it and joining it do not build
    it twice.
    """
    checkpoint_root(zones.sparkSession)
    table = zone_cell_table(zones, key, rings, cell).checkpoint()
    return _broadcast_if_small(
        table, F.aggregate(F.col("zones"), F.lit(0), lambda acc, z: acc + F.size(z["edges"])), broadcast_limit
    )


def assign_zone(
    df: DataFrame,
    lon: str,
    lat: str,
    zones: DataFrame,
    key: str,
    out: str,
    rings: str = "rings",
    cell: float = DEFAULT_CELL,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the lowest zone id whose rings strictly contain (lon, lat), else NULL.

    Every input row is kept exactly once. NULL or 0.0 coordinates match nothing.
    ``lookup`` is a table from ``zone_lookup`` (same ``cell``) to reuse across calls.
    """
    table = lookup if lookup is not None else zone_lookup(zones, key, rings, cell, broadcast_limit)
    usable = F.col(lon).isNotNull() & F.col(lat).isNotNull() & (F.col(lon) != 0.0) & (F.col(lat) != 0.0)
    keyed = df.withColumn("cx", F.when(usable, _cell_index(F.col(lon), cell))).withColumn(
        "cy", F.when(usable, _cell_index(F.col(lat), cell))
    )
    joined = keyed.join(table, ["cx", "cy"], "left")
    px, py = F.col(lon), F.col(lat)
    hits = F.filter(F.col("zones"), lambda z: contains(z, px, py, strict=True))
    zone = F.when(F.size(hits) > 0, F.array_min(F.transform(hits, lambda z: z["id"])))
    return joined.withColumn(out, zone.cast("long")).drop("cx", "cy", "zones")


# ---------------------------------------------------------------- ring intersections


def _ring_rows(sites: DataFrame, site_keys: list[str], ring: str) -> DataFrame:
    """Site ring edges with their cells (ring given without its closing point)."""
    edges = sites.select(*site_keys, F.explode(ring_edges(F.col(ring))).alias("e")).select(*site_keys, "e.*")
    return edges


def ring_cell_table(sites: DataFrame, site_keys: list[str], ring: str, cell: float) -> DataFrame:
    """Per cell of each ring's bounding box, the ring's edges (for vertex-in-ring tests)."""
    boxed = sites.select(
        *site_keys,
        ring_edges(F.col(ring)).alias("edges"),
        F.array_min(F.transform(ring, lambda p: p["lon"])).alias("minx"),
        F.array_max(F.transform(ring, lambda p: p["lon"])).alias("maxx"),
        F.array_min(F.transform(ring, lambda p: p["lat"])).alias("miny"),
        F.array_max(F.transform(ring, lambda p: p["lat"])).alias("maxy"),
    )
    return boxed.select(
        *site_keys,
        "edges",
        F.explode(F.sequence(_cell_index(F.col("minx"), cell), _cell_index(F.col("maxx"), cell))).alias("cx"),
        F.explode(F.sequence(_cell_index(F.col("miny"), cell), _cell_index(F.col("maxy"), cell))).alias("cy"),
    )


def _edge_pairs(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], cell: float) -> DataFrame:
    lc = _explode_cells(left, cell).select(
        *left_keys, "cx", "cy", *[F.col(c).alias("a" + c) for c in ("x1", "y1", "x2", "y2")]
    )
    rc = _explode_cells(right, cell).select(
        *right_keys, "cx", "cy", *[F.col(c).alias("b" + c) for c in ("x1", "y1", "x2", "y2")]
    )
    pairs = lc.join(rc, ["cx", "cy"])
    hit = segments_intersect(
        F.col("ax1"), F.col("ay1"), F.col("ax2"), F.col("ay2"),
        F.col("bx1"), F.col("by1"), F.col("bx2"), F.col("by2"),
    )
    return pairs.filter(hit).select(*left_keys, *right_keys).distinct()


def ring_polygon_matches(
    sites: DataFrame,
    site_keys: list[str],
    ring: str,
    zones: DataFrame,
    zone_key: str,
    rings: str = "rings",
    cell: float = DEFAULT_CELL,
) -> DataFrame:
    """``site_keys..., zone_key`` for every ring that intersects a zone polygon.

    ``ring`` holds the ring's distinct vertices in order. Matches are edge
    contacts, a ring vertex inside the zone (ring inside the zone), or a
    vertex of any zone ring inside the site ring (zone or hole inside the
    ring). A ring wholly inside a hole has none of these.
    """
    ring_e = _ring_rows(sites, site_keys, ring)
    zone_e = polygon_edges(zones.filter(F.col(rings).isNotNull()), zone_key, rings).drop("ring_index")
    crossing = _edge_pairs(ring_e, zone_e, site_keys, [zone_key], cell)

    table = zone_cell_table(zones, zone_key, rings, cell)
    first = sites.select(*site_keys, F.col(ring)[0]["lon"].alias("px"), F.col(ring)[0]["lat"].alias("py"))
    keyed = first.withColumn("cx", _cell_index(F.col("px"), cell)).withColumn("cy", _cell_index(F.col("py"), cell))
    ring_in_zone = keyed.join(table, ["cx", "cy"]).select(
        *site_keys, "px", "py", F.explode("zones").alias("z")
    ).filter(contains(F.col("z"), F.col("px"), F.col("py"), strict=False)).select(
        *site_keys, F.col("z.id").alias(zone_key)
    )

    starts = zones.filter(F.col(rings).isNotNull()).select(zone_key, F.explode(rings).alias("r")).select(
        zone_key, F.col("r")[0]["lon"].alias("px"), F.col("r")[0]["lat"].alias("py")
    )
    rcells = ring_cell_table(sites, site_keys, ring, cell)
    zkeyed = starts.withColumn("cx", _cell_index(F.col("px"), cell)).withColumn("cy", _cell_index(F.col("py"), cell))
    zone_in_ring = zkeyed.join(rcells, ["cx", "cy"]).filter(
        inside_even_odd(F.col("px"), F.col("py"), F.col("edges"), strict=False)
    ).select(*site_keys, zone_key)

    return crossing.unionByName(ring_in_zone).unionByName(zone_in_ring).distinct()


def ring_line_matches(
    sites: DataFrame,
    site_keys: list[str],
    ring: str,
    lines: DataFrame,
    line_key: str,
    vertices: str,
    cell: float = DEFAULT_CELL,
) -> DataFrame:
    """``site_keys..., line_key`` for every ring a polyline touches, crosses or enters.

    A polyline with no edge contact lies wholly inside or outside the ring,
    so its first vertex decides.
    """
    ring_e = _ring_rows(sites, site_keys, ring)
    line_e = polyline_edges(lines, line_key, vertices)
    crossing = _edge_pairs(ring_e, line_e, site_keys, [line_key], cell)

    starts = lines.filter(F.col(vertices).isNotNull()).select(
        line_key, F.col(vertices)[0]["lon"].alias("px"), F.col(vertices)[0]["lat"].alias("py")
    )
    rcells = ring_cell_table(sites, site_keys, ring, cell)
    keyed = starts.withColumn("cx", _cell_index(F.col("px"), cell)).withColumn("cy", _cell_index(F.col("py"), cell))
    inside = keyed.join(rcells, ["cx", "cy"]).filter(
        inside_even_odd(F.col("px"), F.col("py"), F.col("edges"), strict=False)
    ).select(*site_keys, line_key)
    return crossing.unionByName(inside).distinct()


def nearest_radius(matches: DataFrame, keys: list[str], radius: str = "radius", out: str = "weight") -> DataFrame:
    """One row per pair with the smallest radius that matched."""
    return matches.groupBy(*keys).agg(F.min(radius).alias(out))
