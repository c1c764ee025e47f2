"""Polygon geometry on nested arrays (part, ring, vertex, [x, y]) with native
higher-order functions: normalisation, Web Mercator, area, centroid and the
nearest-polygon join. No geometry library and no Python UDF is involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contract as C
from tidemark.operators.nearest import cell_pyramid, descend
from tidemark.session import cut_lineage

R = C.MERCATOR_RADIUS_M
# Stored area and sediment code, as map layers name them.
AREA_NAMES = ("Shape_STArea", "Shape.STArea()")
SEDIMENT_NAMES = ("SEDIMENT",)


def feature_property(layer: DataFrame, names: tuple[str, ...], kind: str) -> Column:
    """The first property of ``names`` that a feature has, typed as ``kind``.

    ``properties`` may be a struct or a map of strings; absent ones are NULL.
    """
    held = layer.schema["properties"].dataType
    if isinstance(held, T.MapType):
        found = [F.try_element_at("properties", F.lit(n)) for n in names]
    else:
        found = [F.col("properties").getField(n) for n in names if n in held.fieldNames()]
    return F.coalesce(*found, F.lit(None)).try_cast(kind)


def _next(ring: Column) -> Column:
    """The ring rotated by one vertex, so zip_with pairs every edge (wrap included)."""
    return F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))


def close_rings(coords: Column) -> Column:
    """Appends the first vertex to every ring that does not end on it."""
    return F.transform(coords, lambda part: F.transform(part, lambda ring: F.when(
        (F.size(ring) > 0) & (F.element_at(ring, -1) != F.element_at(ring, 1)),
        F.concat(ring, F.array(F.element_at(ring, 1))),
    ).otherwise(ring)))


def to_mercator(coords: Column, radius_m: float = R) -> Column:
    """[lon, lat] degrees to Web Mercator [x, y] metres, vertex by vertex."""
    q = math.pi / 4

    def vertex(v: Column) -> Column:
        return F.array(F.lit(radius_m) * F.radians(v[0]),
                       F.lit(radius_m) * F.log(F.tan(F.lit(q) + F.radians(v[1]) / 2)))

    return F.transform(coords, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))


def normalize_features(layer: DataFrame, kind: str) -> DataFrame:
    """One row per feature with closed rings and counts; Polygon rows are already one-part."""
    closed = close_rings(F.col("coordinates"))
    area_key = feature_property(layer, AREA_NAMES if kind == "habitat" else (), "double")
    code = feature_property(layer, SEDIMENT_NAMES if kind == "sediment" else (), "string")
    return layer.select(
        F.lit(kind).alias("layer_kind"), "feature_no", "layer", "feature_index",
        closed.alias("coordinates"),
        F.coalesce(F.size("coordinates"), F.lit(0)).cast("int").alias("_parts"),
        area_key.alias("area_key"), code.alias("sediment_code"),
    ).select(
        "layer_kind", "feature_no", "layer", "feature_index", "coordinates",
        F.when(F.col("coordinates").isNull(), F.lit(0)).otherwise(F.size("coordinates")).cast("int").alias("n_parts"),
        F.coalesce(F.aggregate(F.col("coordinates"), F.lit(0), lambda acc, p: acc + F.size(p)), F.lit(0))
        .cast("int").alias("n_rings"),
        F.coalesce(F.aggregate(F.col("coordinates"), F.lit(0), lambda acc, p: acc + F.aggregate(
            p, F.lit(0), lambda a2, r: a2 + F.size(r))), F.lit(0)).cast("int").alias("n_vertices"),
        "area_key", "sediment_code",
    )


def normalize_polygon_features(habitat: DataFrame, sediment: DataFrame) -> DataFrame:
    return normalize_features(habitat, "habitat").unionByName(normalize_features(sediment, "sediment"))


def polygon_edges(df: DataFrame, keys: list[str], coords: str = "coordinates", project: bool = True) -> DataFrame:
    """One row per ring edge: (keys..., part, ring, ax, ay, bx, by).

    The wrap-around edge from the last vertex back to the first is included,
    so unclosed rings are closed implicitly and a closed ring adds one
    zero-length edge. Vertices are projected to Web Mercator when ``project``.
    The arithmetic on edge rows runs in whole-stage codegen.
    """
    parts = df.select(*keys, F.posexplode(coords).alias("part", "_p"))
    rings = parts.select(*keys, "part", F.posexplode("_p").alias("ring", "_r"))
    edges = rings.select(
        *keys, "part", "ring", F.explode(F.arrays_zip(F.col("_r").alias("a"), _next(F.col("_r")).alias("b"))).alias("_e")
    )
    ax, ay, bx, by = F.col("_e.a")[0], F.col("_e.a")[1], F.col("_e.b")[0], F.col("_e.b")[1]
    if project:
        q = math.pi / 4
        ax, bx = F.lit(R) * F.radians(ax), F.lit(R) * F.radians(bx)
        ay = F.lit(R) * F.log(F.tan(F.lit(q) + F.radians(ay) / 2))
        by = F.lit(R) * F.log(F.tan(F.lit(q) + F.radians(by) / 2))
    return edges.select(*keys, "part", "ring", ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))


def area_and_centroid(df: DataFrame, key: str = "feature_no", coords: str = "coordinates") -> DataFrame:
    """(key, area_m2, cx, cy) in Web Mercator for every feature with at least one edge.

    The first ring of each part is its shell and adds; later rings are holes
    and subtract, whatever their winding. Shoelace sums are taken about the
    feature's first vertex to keep precision; the centroid is area-weighted
    and NULL when the area is zero.
    """
    origin = df.select(key, F.element_at(F.flatten(F.flatten(F.col(coords))), 1).alias("_o")).select(
        key,
        (F.lit(R) * F.radians(F.col("_o")[0])).alias("ox"),
        (F.lit(R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(F.col("_o")[1]) / 2))).alias("oy"),
    )
    e = polygon_edges(df, [key], coords).join(origin, key)
    ax, ay = F.col("ax") - F.col("ox"), F.col("ay") - F.col("oy")
    bx, by = F.col("bx") - F.col("ox"), F.col("by") - F.col("oy")
    cross = ax * by - bx * ay
    rings = e.groupBy(key, "part", "ring").agg(
        F.sum(cross).alias("a2"), F.sum((ax + bx) * cross).alias("mx"), F.sum((ay + by) * cross).alias("my"),
        F.first("ox").alias("ox"), F.first("oy").alias("oy"),
    )
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum("a2")
    tot = rings.groupBy(key).agg(
        F.sum(sign * F.col("a2") / 2).alias("area_m2"),
        F.sum(sign * F.col("mx") / 6).alias("mx"),
        F.sum(sign * F.col("my") / 6).alias("my"),
        F.first("ox").alias("ox"), F.first("oy").alias("oy"),
    )
    nonzero = F.col("area_m2") != 0
    return tot.select(
        key, "area_m2",
        F.when(nonzero, F.col("ox") + F.col("mx") / F.col("area_m2")).alias("cx"),
        F.when(nonzero, F.col("oy") + F.col("my") / F.col("area_m2")).alias("cy"),
    )


def polygon_centroid_area(habitat: DataFrame) -> DataFrame:
    """Mercator area, centroid in degrees and hectares chosen per layer.

    A layer in which any feature carries Shape_STArea reports that value / 1e4
    for all its features; other layers report the Mercator area / 1e4.
    """
    located = habitat.where(F.col("coordinates").isNotNull())
    geo = area_and_centroid(located)
    key = feature_property(habitat, AREA_NAMES, "double")
    layers = habitat.groupBy("layer").agg((F.count(key) > 0).alias("_layer_has_area"))
    area = F.coalesce(F.col("area_m2"), F.lit(0.0))
    return (
        located.join(geo, "feature_no", "left")
        .join(layers, "layer", "left")
        .select(
            "feature_no", "layer", "feature_index",
            area.alias("mercator_area_m2"),
            F.degrees(2 * F.atan(F.exp(F.col("cy") / R)) - F.lit(math.pi / 2)).alias("latitude"),
            F.degrees(F.col("cx") / R).alias("longitude"),
            F.when(F.col("_layer_has_area"), key / 10000.0).otherwise(area / 10000.0).alias("habitat_area_ha"),
        )
    )


def recode_sediment(code: Column, mapping: dict | None = None, default: str = "unknown") -> Column:
    """Closed recode of raw sediment codes (exact match); all else, and NULL, to ``default``."""
    mapping = mapping or C.SEDIMENT_RECODE
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, code), F.lit(default))


def recode_sediment_classes(sediment: DataFrame) -> DataFrame:
    code = feature_property(sediment, SEDIMENT_NAMES, "string")
    return sediment.select("feature_no", code.alias("raw_code"), recode_sediment(code).alias("sediment_type"))


def polygons_to_mercator(habitat: DataFrame, sediment: DataFrame) -> DataFrame:
    return habitat.select(F.lit("habitat").alias("layer_kind"), "feature_no",
                          to_mercator(F.col("coordinates")).alias("coordinates")).unionByName(
        sediment.select(F.lit("sediment").alias("layer_kind"), "feature_no",
                        to_mercator(F.col("coordinates")).alias("coordinates")))


# ---------------------------------------------------------------- point-to-polygon distance

def edge_distance(px: Column, py: Column, e: str = "") -> Column:
    """Planar distance from a point to the edge in the columns ``ax, ay, bx, by`` (of the struct ``e``, if named)."""
    ax, ay, bx, by = (F.col(f"{e}{c}") for c in ("ax", "ay", "bx", "by"))
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / len2).otherwise(F.lit(0.0))
    t = F.when(t < 0, F.lit(0.0)).when(t > 1, F.lit(1.0)).otherwise(t)
    ex, ey = ax + t * dx - px, ay + t * dy - py
    return F.sqrt(ex * ex + ey * ey)


def containing_polygons(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(pid, poly_id) for every polygon that holds a point: inside a shell and outside its holes (even-odd rule).

    ``edges`` are rows of ``polygon_edges`` by ``poly_id``. Each polygon is
    registered in the at most 2 x 2 cells that its box touches at the grid level
    of its size. A point that lies in the box then meets only the edges in its
    own horizontal strip of the polygon. There are as many strips as the square
    root of the number of edges, so a huge polygon is no hot key.
    """
    boxes = edges.groupBy("poly_id").agg(
        F.min(F.least("ax", "bx")).alias("minx"), F.max(F.greatest("ax", "bx")).alias("maxx"),
        F.min(F.least("ay", "by")).alias("miny"), F.max(F.greatest("ay", "by")).alias("maxy"), F.count(F.lit(1)).alias("n"),
    )
    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"), F.lit(1.0))
    boxes = cut_lineage(boxes.withColumns({
        "lvl": F.ceil(F.log2(extent)).cast("int"),
        "height": F.greatest((F.col("maxy") - F.col("miny")) / F.ceil(F.sqrt("n")), F.lit(1e-6)),
    }))
    size = F.pow(F.lit(2.0), F.col("lvl"))

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))

    held = boxes.withColumn("i", cells("minx", "maxx")).withColumn("j", cells("miny", "maxy"))
    # At most one level per power of two of a polygon's size.
    levels = F.array(*[F.lit(r["lvl"]) for r in boxes.select("lvl").distinct().collect()]).cast("array<int>")
    probes = points.select("pid", "px", "py", F.explode(levels).alias("lvl")).withColumns(
        {"i": F.floor(F.col("px") / size), "j": F.floor(F.col("py") / size)})

    def strip(y: Column) -> Column:
        return F.floor((y - F.col("miny")) / F.col("height"))

    pairs = probes.join(held, ["lvl", "i", "j"]).where(
        F.col("px").between(F.col("minx"), F.col("maxx")) & F.col("py").between(F.col("miny"), F.col("maxy"))
    ).select("pid", "px", "py", "poly_id", strip(F.col("py")).alias("strip"))
    rows = edges.where("ay <> by").join(boxes.select("poly_id", "miny", "height"), "poly_id").withColumn(
        "strip", F.explode(F.sequence(strip(F.least("ay", "by")), strip(F.greatest("ay", "by")))))
    ax, ay, bx, by, px, py = (F.col(c) for c in ("ax", "ay", "bx", "by", "px", "py"))
    crosses = ((ay > py) != (by > py)) & (px < (bx - ax) * (py - ay) / (by - ay) + ax)
    rings = pairs.join(rows, ["poly_id", "strip"]).where(crosses).groupBy("pid", "poly_id", "part", "ring").agg(
        (F.count(F.lit(1)) % 2 == 1).alias("odd")).where("odd")
    parts = rings.groupBy("pid", "poly_id", "part").agg(F.min("ring").alias("first"), F.max("ring").alias("last"))
    return parts.where("first = 0 AND last = 0").select("pid", "poly_id").distinct()


def nearest_edges(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(pid, poly_id, distance_m): for each point, the polygons with an edge that may be the nearest of all.

    Edges are items of a pyramid of cells. Each point follows only the cells
    that may hold a closer edge than the closest known, whatever polygon they belong to.
    """
    ends = {"x": ("ax", "bx"), "y": ("ay", "by")}
    whole = edges.agg(
        F.count(F.lit(1)).alias("n"),
        *[f(F.least(*c) if f is F.min else F.greatest(*c)).alias(f"{name}_{a}") for a, c in ends.items()
          for name, f in (("low", F.min), ("high", F.max))]).first()
    span = max(whole["high_x"] - whole["low_x"], whole["high_y"] - whole["low_y"], 1.0)
    # About one edge in a finest cell if they were spread evenly, and two levels more where they are not.
    levels = max(1, min(12, math.ceil(math.log(max(whole["n"], 1), 16)) + 2))
    scale = 4**levels
    cells = {
        f"c{a}": F.least(F.floor(((F.col(c[0]) + F.col(c[1])) / 2 - whole[f"low_{a}"]) / span * scale), F.lit(scale - 1)).cast("int")
        for a, c in ends.items()
    }
    edges = cut_lineage(edges.withColumns(cells))
    items = edges.select(
        "cx", "cy", F.struct("ax", "ay", "bx", "by").alias("one"),
        *[f(*c).alias(f"{name}_{a}") for a, c in ends.items() for name, f in (("low", F.least), ("high", F.greatest))])
    known = edge_distance(F.col("px"), F.col("py"), "one.")
    near = descend(points, cell_pyramid(items, levels, "xy"), "xy", ["pid"], known)
    return near.join(points, "pid").join(edges, ["cx", "cy"]).groupBy("pid", "poly_id").agg(
        F.min(edge_distance(F.col("px"), F.col("py"))).alias("distance_m"))


def nearest_polygon(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """For each point (pid, px, py), the nearest polygon of (poly_id, coordinates, payload).

    The distance is 0 inside a polygon, else that to its nearest edge. Ties go
    to the smallest poly_id. Returns (pid, poly_id, payload, distance_m); points
    are absent if there is no polygon.
    """
    points = cut_lineage(points.select("pid", "px", "py"))
    edges = cut_lineage(polygon_edges(polygons.where(F.col("coordinates").isNotNull()), ["poly_id"]))
    if edges.isEmpty():
        return points.limit(0).select("pid", F.lit(None).cast("long").alias("poly_id"),
                                      F.lit(None).cast("string").alias("payload"),
                                      F.lit(None).cast("double").alias("distance_m"))
    inside = cut_lineage(containing_polygons(points, edges).withColumn("distance_m", F.lit(0.0)))
    outside = points.join(inside.select("pid").distinct(), "pid", "left_anti")
    best = inside.unionByName(nearest_edges(cut_lineage(outside), edges)).groupBy("pid").agg(
        F.min(F.struct("distance_m", "poly_id")).alias("_w")).select("pid", "_w.*")
    return best.join(polygons.select("poly_id", "payload"), "poly_id").select("pid", "poly_id", "payload", "distance_m")


def nearest_sediment_polygon(habitat: DataFrame, sediment: DataFrame, centroids: DataFrame | None = None) -> DataFrame:
    """Each habitat centroid's nearest sediment polygon (planar Mercator metres).

    ``centroids`` may pass the already computed ``polygon_centroid_area`` of
    ``habitat`` (any subset of its rows) so the edges are not exploded twice.
    """
    cents = polygon_centroid_area(habitat) if centroids is None else centroids
    cents = cents.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = cents.select(
        F.col("feature_no").alias("pid"),
        (F.lit(R) * F.radians("longitude")).alias("px"),
        (F.lit(R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians("latitude") / 2))).alias("py"),
    )
    polys = sediment.select(F.col("feature_no").alias("poly_id"), "coordinates",
                            feature_property(sediment, SEDIMENT_NAMES, "string").alias("payload"))
    best = nearest_polygon(points, polys)
    return points.join(best, "pid", "left").select(
        F.col("pid").alias("feature_no"), F.col("poly_id").alias("sediment_feature_no"), "distance_m",
        F.when(F.col("poly_id").isNotNull(), recode_sediment(F.col("payload"))).alias("sediment_type"),
    )


# ---------------------------------------------------------------- ordinals and generated ids

def dense_ordinal(df: DataFrame, order: list[str], name: str = "ordinal") -> DataFrame:
    """1-based position of each row in the total order ``order``, all JVM-side.

    A range-partitioned sort gives ordered partitions; each row takes its
    partition id and position, the per-partition row counts (one row per
    partition, so bounded by the partition count) become offsets, and the
    ordinal is offset + position. No unpartitioned window and no Python rows.
    """
    spark = df.sparkSession
    ordered = cut_lineage(
        df.orderBy(*order).withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    counts = sorted((r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid INT, _offset BIGINT")
    # Position inside a partition: the id's low 33 bits.
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(table), "_pid")
        .withColumn(name, F.col("_offset") + pos + 1)
        .drop("_pid", "_mid", "_offset")
    )


def site_ids(ordinal: Column, prefix: str = C.POLYGON_SITE_ID_PREFIX) -> Column:
    """prefix + n zero-padded to at least three digits (1000 stays 1000)."""
    return F.concat(F.lit(prefix), F.format_string("%03d", ordinal))


def sequential_polygon_ids(habitat: DataFrame, prefix: str = C.POLYGON_SITE_ID_PREFIX) -> DataFrame:
    areas = polygon_centroid_area(habitat).where(F.col("mercator_area_m2") != 0)
    ranked = dense_ordinal(areas.select("feature_no", "layer", "feature_index"), ["layer", "feature_index", "feature_no"])
    return ranked.select(
        "feature_no", "ordinal", site_ids(F.col("ordinal"), prefix).alias("site_id"),
        F.concat(F.lit(C.POLYGON_SITE_NAME_PREFIX), F.col("ordinal").cast("string")).alias("site_name"),
    )
