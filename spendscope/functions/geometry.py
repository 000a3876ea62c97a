"""Planar polygon geometry as native Spark expressions.

A geometry is ``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``: parts, rings, vertices,
``[x, y]``; ring 0 of a part is its shell, later rings are holes. A ``POLYGON``
becomes one part. Everything here is array arithmetic with higher-order functions
(``transform``, ``zip_with``, ``aggregate``), evaluated on the executors inside the
JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOMETRY_TYPE = "array<array<array<array<double>>>>"
POINT_TYPE = "struct<x: double, y: double>"

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wkt_to_json(text: Column) -> Column:
    """Rewrite the bracketed body of polygon WKT as a JSON array of arrays."""
    body = F.regexp_replace(text, r"(?i)^\s*(MULTI)?POLYGON\s*", "")
    pairs = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]")
    return F.regexp_replace(F.translate(pairs, "()", "[]"), r"\s+", "")


def _ring_closed(ring: Column) -> Column:
    return (F.size(ring) > 0) & (F.try_element_at(ring, F.lit(1)) == F.try_element_at(ring, F.lit(-1)))


def parse_wkt(c) -> Column:
    """Parse ``POLYGON`` / ``MULTIPOLYGON`` WKT into a struct of ``geometry`` and ``is_valid``.

    Null, ``EMPTY``, other geometry types, truncated or unbalanced text, and rings
    whose first vertex differs from their last give a null geometry and
    ``is_valid = false``. Use :func:`with_parsed_geometry` on DataFrames, which
    evaluates each step once per row.
    """
    parsed = parse_json_geometry(wkt_json(c))
    ok = geometry_ok(parsed)
    return F.struct(F.when(ok, parsed).alias("geometry"), ok.alias("is_valid"))


def vertices(geom) -> Column:
    """All vertices of all rings as one array of ``[x, y]``."""
    return F.flatten(F.flatten(_col(geom)))


def vertex_count(geom) -> Column:
    return F.size(vertices(geom))


def bounding_box(geom) -> list[Column]:
    """``x_min, y_min, x_max, y_max`` of all vertices; null for a null geometry."""
    pts = vertices(geom)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return [F.array_min(xs).alias("x_min"), F.array_min(ys).alias("y_min"),
            F.array_max(xs).alias("x_max"), F.array_max(ys).alias("y_max")]


def _edges(ring: Column, fn):
    n = F.size(ring)
    return F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), fn)


def centroid(geom) -> Column:
    """Planar area-weighted centroid over all parts; holes subtract their area.

    Shoelace sums per ring are taken relative to the geometry's first vertex, to
    keep precision on large coordinates. Each shell counts with its absolute
    area and each hole with minus its absolute area, so ring direction does not
    matter. Zero total area gives null. The centroid may lie outside the shape.
    """
    g = _col(geom)
    ox = g[0][0][0][0]
    oy = g[0][0][0][1]

    def ring_sums(ring, j):
        terms = _edges(ring, lambda p, q: F.struct(
            ((p[0] - ox) * (q[1] - oy) - (q[0] - ox) * (p[1] - oy)).alias("c"),
            ((p[0] - ox) + (q[0] - ox)).alias("sx"),
            ((p[1] - oy) + (q[1] - oy)).alias("sy")))
        zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
        sums = F.aggregate(terms, zero, lambda acc, e: F.struct(
            (acc["a"] + e["c"]).alias("a"),
            (acc["mx"] + e["sx"] * e["c"]).alias("mx"),
            (acc["my"] + e["sy"] * e["c"]).alias("my")))
        return F.struct(j.alias("j"), sums["a"].alias("a"), sums["mx"].alias("mx"), sums["my"].alias("my"))

    rings = F.flatten(F.transform(g, lambda part: F.transform(part, ring_sums)))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc, r):
        f = F.when(r["j"] == 0, F.signum(r["a"])).otherwise(-F.signum(r["a"]))
        return F.struct((acc["a"] + f * r["a"]).alias("a"),
                        (acc["mx"] + f * r["mx"]).alias("mx"),
                        (acc["my"] + f * r["my"]).alias("my"))

    total = F.aggregate(rings, zero, add)
    area3 = total["a"] * F.lit(3.0)
    return F.when(g.isNotNull() & (total["a"] != 0),
                  F.struct((total["mx"] / area3 + ox).alias("x"), (total["my"] / area3 + oy).alias("y")))


def contains_point(geom, point) -> Column:
    """True when the point lies strictly inside the geometry.

    Inside means inside some part's shell, outside that part's holes, and on no
    edge or vertex of any ring. Crossings use a ray towards +x: with
    ``d = (x2-x1)(y-y1) - (x-x1)(y2-y1)``, an edge is crossed when
    ``(y1 > y) != (y2 > y)`` and ``(d > 0) == (y2 > y1)``; the point is on the edge
    when ``d = 0`` inside the edge's box.
    """
    g = _col(geom)
    px = _col(point)["x"]
    py = _col(point)["y"]

    def ring_test(ring):
        def edge(p, q):
            x1, y1, x2, y2 = p[0], p[1], q[0], q[1]
            d = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            crosses = ((y1 > py) != (y2 > py)) & ((d > 0) == (y2 > y1))
            on = ((d == 0) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
                  & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
            return F.struct(crosses.alias("cross"), on.alias("on"))

        tests = _edges(ring, edge)
        odd = (F.size(F.filter(tests, lambda t: t["cross"])) % 2) == 1
        return F.struct(odd.alias("odd"), F.exists(tests, lambda t: t["on"]).alias("on"))

    stats = F.transform(g, lambda part: F.transform(part, ring_test))
    on_any = F.exists(F.flatten(stats), lambda s: s["on"])
    inside = F.exists(stats, lambda rings: rings[0]["odd"]
                      & ~F.exists(F.filter(rings, lambda s, j: j > 0), lambda s: s["odd"]))
    return F.coalesce(~on_any & inside, F.lit(False))


def geometry_to_geojson(geom) -> Column:
    """A GeoJSON ``MultiPolygon`` geometry object as a struct (to be written with ``to_json``)."""
    return F.struct(F.lit("MultiPolygon").alias("type"), _col(geom).alias("coordinates"))


def evaluate_once(df, **columns):
    """Add ``columns`` to ``df``, each computed exactly once per row.

    The optimizer folds a projected struct into every field access and every
    repeated reference to an expensive expression, so a parsed geometry read as
    ``g.geometry`` and ``g.is_valid``, or a centroid read as ``c.x`` and ``c.y``
    inside polygon tests, would be recomputed many times per row. Emitting the
    values from a one-element ``inline`` produces them in a generator node that
    later projections read as plain columns.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def wkt_json(c) -> Column:
    """Polygon WKT rewritten as JSON nested arrays (null for other geometry types)."""
    text = _col(c)
    multi = text.rlike(r"(?i)^\s*MULTIPOLYGON\s*\(")
    single = text.rlike(r"(?i)^\s*POLYGON\s*\(")
    body = _wkt_to_json(text)
    return F.when(multi, body).when(single, F.concat(F.lit("["), body, F.lit("]")))


def parse_json_geometry(json) -> Column:
    """Nested arrays from :func:`wkt_json` text; null unless every number sits in an ``[x,y]`` pair."""
    j = _col(json)
    clean = F.regexp_replace(j, rf"\[{_NUM},{_NUM}\]", "").rlike(r"^[\[\],]+$")
    return F.when(clean, F.from_json(j, GEOMETRY_TYPE))


def geometry_ok(parsed) -> Column:
    """Non-empty parts and rings, every ring closed (first vertex equals last)."""
    p = _col(parsed)
    ok = (p.isNotNull() & (F.size(p) > 0)
          & F.forall(p, lambda part: (F.size(part) > 0) & F.forall(part, _ring_closed)))
    return F.coalesce(ok, F.lit(False))


def with_parsed_geometry(df, wkt_col: str, geometry: str = "geometry", valid: str = "is_valid"):
    """Add the parsed geometry and its validity flag for the WKT in ``wkt_col``.

    Rules as in :func:`parse_wkt`; the text rewrite and the JSON parse each run
    once per row.
    """
    step = evaluate_once(df, _wj=wkt_json(F.col(wkt_col)))
    step = evaluate_once(step, _pg=parse_json_geometry(F.col("_wj")))
    # JSON parsing stops at the first complete value, so text after it has to be ruled out: brackets
    # must pair up, every vertex in the text must have been read, and a POLYGON is one part.
    brackets = [F.length(F.translate("_wj", other, "")) for other in ("[", "]")]
    whole = ((brackets[0] == brackets[1])
             & (F.regexp_count("_wj", F.lit(rf"\[{_NUM},{_NUM}\]")) == F.size(F.flatten(F.flatten("_pg"))))
             & (F.col(wkt_col).rlike(r"(?i)^\s*MULTI") | (F.size("_pg") == 1)))
    step = evaluate_once(step, **{valid: F.coalesce(whole, F.lit(False)) & geometry_ok(F.col("_pg"))})
    step = step.withColumn(geometry, F.when(F.col(valid), F.col("_pg")))
    return step.select(*df.columns, geometry, valid)


def with_centroid(df, geometry: str = "geometry", out: str = "centroid"):
    """Add the centroid of ``geometry``, evaluated once per row."""
    return evaluate_once(df, **{out: centroid(F.col(geometry))})
