"""Exact nearest-neighbour and radius joins on the sphere, without a Cartesian plan.

Points become unit vectors and fall into cubic cells whose edge is the chord
of the search radius, so any pair within the radius lies in the same or an
adjacent cell. The probe side is exploded to its 27 neighbouring cells and
equi-joined to the build side; the exact haversine distance then filters.

The nearest join has no cutoff. It searches radius r, accepts a winner only
when it lies within r (nothing closer can hide outside the neighbour cells),
and retries the unresolved points with a larger radius a few times. Points that
are far from all donors then descend a pyramid of cells, from those that halve
the globe to small ones, and follow only cells that may hold a closer donor than
the best one known. Identical coordinates are collapsed on both sides first, so
a location holding a third of all rows costs one probe, not millions. The
first radius is the donor spacing inside the densest cell.

The radius count deals locations to tiles with their surroundings and counts
neighbours there by ranges of sorted longitudes, so that only locations near
the circle's line are compared one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.contract import EARTH_RADIUS_KM, MEAN_EARTH_RADIUS_KM
from tidemark.functions import chord_for_km, haversine_km, unit_vector
from tidemark.session import cut_lineage

#: Rounds of growing radius before points count as far from all donors.
NEAR_ROUNDS = 3
_SLACK = 1.0 + 1e-9
# Radians that rounding surely doesn't exceed, and the room of a strip of latitude among sorted longitudes.
_SAFE, _STRIP = 1e-9, 32.0
# Width of a tile in radii, and how much one group of the radius count holds and compares at once.
_TILE, _LOCATIONS_AT_ONCE, _PAIRS_AT_ONCE = 3, 50_000, 1_000_000
_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _with_cell(df: DataFrame, lat: str, lon: str, edge: float, prefix: str = "c") -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return df.withColumns({
        f"{prefix}x": F.floor(x / edge).cast("int"),
        f"{prefix}y": F.floor(y / edge).cast("int"),
        f"{prefix}z": F.floor(z / edge).cast("int"),
    })


def _neighbour_cells(df: DataFrame, prefix: str = "c") -> DataFrame:
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in _OFFSETS])
    return (
        df.withColumn("_o", F.explode(offsets))
        .withColumns({
            f"{prefix}x": F.col(f"{prefix}x") + F.col("_o")[0],
            f"{prefix}y": F.col(f"{prefix}y") + F.col("_o")[1],
            f"{prefix}z": F.col(f"{prefix}z") + F.col("_o")[2],
        })
        .drop("_o")
    )


def _start_radius(donors: DataFrame, radius_km: float, floor_km: float = 0.1) -> float:
    """First search radius: the donor spacing inside the densest cell.

    The typical spacing, sqrt(area / n), comes from one small aggregate of the
    donor extent. Donors bunched in a cluster are much closer than that, so the
    spacing is divided by the square root of the largest donor count of a cell
    of that size: dense areas resolve in the first, small rounds with few
    candidates each, and sparse areas grow outward round by round.
    """
    row = donors.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("dlat").alias("s"), F.max("dlat").alias("n_"),
        F.min("dlon").alias("w"), F.max("dlon").alias("e"),
    ).first()
    if not row or not row["n"]:
        return floor_km
    km_per_deg = radius_km * 3.141592653589793 / 180.0
    height = max(row["n_"] - row["s"], 1e-6) * km_per_deg
    width = max(row["e"] - row["w"], 1e-6) * km_per_deg
    typical = max(floor_km, (height * width / row["n"]) ** 0.5)
    edge = chord_for_km(typical, radius_km) * _SLACK
    densest = (_with_cell(donors, "dlat", "dlon", edge).groupBy("cx", "cy", "cz").count()
               .agg(F.max("count").alias("m")).first()["m"])
    return max(floor_km, typical / max(1, densest) ** 0.5)


def cell_pyramid(items: DataFrame, levels: int, axes: str) -> list[DataFrame]:
    """Cells of ``items`` for each level from 1 to ``levels``, each a quarter as wide as those above.

    ``items`` carry their finest cell (``c<axis>``), their own box
    (``low_<axis>``, ``high_<axis>``) and ``one``, what a cell should name of one
    of them. A cell has the box around its items, their number ``n``, and the
    least ``one``. The finest cells are computed once, and all levels sum them up.
    """
    cells = [f"c{a}" for a in axes]
    box = [f(f"{name}_{a}").alias(f"{name}_{a}") for a in axes for name, f in (("low", F.min), ("high", F.max))]
    finest = cut_lineage(items.groupBy(*cells).agg(*box, F.count(F.lit(1)).alias("n"), F.min("one").alias("one")))
    return [
        finest.groupBy(*[F.shiftright(c, 2 * up).alias(c) for c in cells]).agg(*box, F.sum("n").alias("n"), F.min("one").alias("one"))
        for up in range(levels - 1, 0, -1)
    ] + [finest]


def descend(points: DataFrame, pyramid: list[DataFrame], axes: str, key: list[str], known: Column, wanted: int = 1) -> DataFrame:
    """(key, cell) for the finest cells that may hold the ``wanted`` items nearest to each of ``points`` (``key``, ``p<axis>``).

    ``known`` is a distance that the nearest item of a cell surely doesn't
    exceed, from the columns of point and cell, or NULL; with several items
    ``wanted``, no item of the cell may exceed it. Level by level, cells whose
    box is farther than the least distance known to reach enough items are left out.
    """
    cells, place = [f"c{a}" for a in axes], [f"p{a}" for a in axes]
    # The top level has a few cells: four for each axis at most.
    top = F.array(*[F.struct(*[F.lit(c[x]).alias(x) for x in cells]) for c in pyramid[0].select(*cells).collect()])
    near = points.select(*key, *place, F.explode(top.cast(f"array<struct<{','.join(f'{c}:int' for c in cells)}>>")).alias("_c"))
    near = near.select(*key, *place, "_c.*")
    gaps = [F.greatest(F.col(f"low_{a}") - F.col(f"p{a}"), F.lit(0.0), F.col(f"p{a}") - F.col(f"high_{a}")) for a in axes]
    least = F.sqrt(sum((g * g for g in gaps), F.lit(0.0)))
    for level, own in enumerate(pyramid):
        joined = cells
        if level:
            joined = [f"u{a}" for a in axes]
            near = near.withColumnsRenamed(dict(zip(cells, joined, strict=True)))
            own = own.withColumns({u: F.shiftright(c, 2) for u, c in zip(joined, cells, strict=True)})
        near = near.join(own, joined).select(*key, *place, *cells, "n", least.alias("_least"), known.alias("_known"))
        own_cells, enough = Window.partitionBy(*key), F.col("_known")
        if wanted > 1:
            near = near.withColumn("_reached", F.sum("n").over(own_cells.orderBy("_known")))
            enough = F.when(F.col("_reached") >= wanted, enough)
        near = near.withColumn("_best", F.min(enough).over(own_cells))
        near = near.where("_best IS NULL OR _least <= _best * (1 + 1e-9) + 1e-9").select(*key, *place, *cells)
    return near.select(*key, *cells)


def far_candidates(
    points: DataFrame, donors: DataFrame, finest: float, exclude_same_point: bool = False, wanted: int = 1
) -> DataFrame:
    """The donors that may be among the ``wanted`` nearest to each of ``points`` (``lat``, ``lon``): a few, however far away all are.

    ``finest`` is the width of the smallest cells on the unit sphere. Level by
    level, the donor that a cell names bounds the distance of the nearest one
    from above, and cells whose box is farther than that are left out.
    """
    levels = max(1, min(14, math.ceil(math.log(2.0 / finest, 4))))
    axes, scale = "xyz", 4**levels
    vector = dict(zip(axes, unit_vector("dlat", "dlon"), strict=True))
    donors = donors.withColumns(vector).withColumns(
        {f"c{a}": F.least(F.floor((F.col(a) + 1) / 2 * scale), F.lit(scale - 1)).cast("int") for a in axes})
    donors = cut_lineage(donors)
    items = donors.select("cx", "cy", "cz", F.struct("dlat", "dlon", *axes).alias("one"),
                          *[F.col(a).alias(f"{name}_{a}") for a in axes for name in ("low", "high")])

    def length(parts: list[Column]) -> Column:
        return F.sqrt(sum((x * x for x in parts), F.lit(0.0)))

    known = length([F.col(f"one.{a}") - F.col(f"p{a}") for a in axes])
    if exclude_same_point:
        # The point's own place is no donor. Others in its cell are at most as far as the box is wide.
        own_place = (F.col("one.dlat") == F.col("lat")) & (F.col("one.dlon") == F.col("lon"))
        wide = length([F.col(f"high_{a}") - F.col(f"low_{a}") for a in axes])
        known = F.when(~own_place, known).when(F.col("n") > 1, wide)
    if wanted > 1:
        known = length([F.greatest(F.col(f"high_{a}") - F.col(f"p{a}"), F.col(f"p{a}") - F.col(f"low_{a}")) for a in axes])
    places = {f"p{a}": x for a, x in zip(axes, unit_vector("lat", "lon"), strict=True)}
    near = descend(points.select("lat", "lon").withColumns(places), cell_pyramid(items, levels, axes), axes, ["lat", "lon"], known, wanted)
    return near.join(donors.drop(*axes), ["cx", "cy", "cz"]).drop("cx", "cy", "cz")


def nearest_neighbour(
    recipients: DataFrame,
    donors: DataFrame,
    donor_id: str,
    payload: list[str] | None = None,
    radius_km: float = EARTH_RADIUS_KM,
    start_km: float | None = None,
    growth: float = 4.0,
    exclude_same_point: bool = False,
) -> DataFrame:
    """For each distinct recipient (lat, lon), the nearest donor.

    ``recipients`` and ``donors`` carry ``lat`` and ``lon`` (non-NULL).
    Distance ties go to the smallest ``donor_id``. With ``exclude_same_point``
    donors at the recipient's own coordinates are skipped. Returns
    ``(lat, lon, <donor_id>, <payload...>, distance_km)``; recipients without
    any donor are absent. The first search radius defaults to the typical
    donor spacing; each later round multiplies it by ``growth``. What ``NEAR_ROUNDS``
    rounds leave open goes to ``far_candidates``.
    """
    payload = list(payload or [])
    points = recipients.select("lat", "lon").distinct()
    # At one location only the smallest id can win a tie, so keep just that donor.
    best_at_point = cut_lineage(
        donors.groupBy("lat", "lon")
        .agg(F.min(F.struct(donor_id, *payload)).alias("_d"))
        .select(F.col("lat").alias("dlat"), F.col("lon").alias("dlon"), "_d.*")
    )
    r = first = start_km if start_km is not None else _start_radius(best_at_point, radius_km)
    found: list[DataFrame] = []
    pending = points

    def winners(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn("distance_km", haversine_km("lat", "lon", "dlat", "dlon", radius_km))
        if exclude_same_point:
            pairs = pairs.where(~((F.col("lat") == F.col("dlat")) & (F.col("lon") == F.col("dlon"))))
        return pairs.groupBy("lat", "lon").agg(
            F.min(F.struct("distance_km", donor_id, *payload)).alias("_b")
        ).select("lat", "lon", "_b.*")

    for _ in range(NEAR_ROUNDS):
        edge = chord_for_km(r, radius_km) * _SLACK
        last = edge >= 2.0
        probe = _neighbour_cells(_with_cell(pending, "lat", "lon", edge))
        build = _with_cell(best_at_point, "dlat", "dlon", edge)
        best = winners(probe.join(build, ["cx", "cy", "cz"]))
        # Points with no candidate at all stay pending, as do winners beyond r.
        attempt = cut_lineage(
            pending.join(best, ["lat", "lon"], "left").withColumn(
                "_ok", F.lit(True) if last else F.coalesce(F.col("distance_km") <= F.lit(r), F.lit(False))
            )
        )
        found.append(attempt.where(F.col("_ok") & F.col("distance_km").isNotNull()).drop("_ok"))
        if last:
            break
        pending = attempt.where(~F.col("_ok")).select("lat", "lon")
        if pending.isEmpty():
            break
        r *= growth
    else:
        found.append(winners(far_candidates(pending, best_at_point, chord_for_km(first, radius_km), exclude_same_point)))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("lat", "lon", donor_id, *payload, "distance_km")


def nearest_several(points: DataFrame, donors: DataFrame, order: list[str], wanted: int, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """The ``wanted`` donors nearest to each distinct point, or all if there are fewer, with their ``distance_km``.

    ``points`` and ``donors`` carry ``lat`` and ``lon`` (non-NULL); the donors'
    come back as ``dlat`` and ``dlon``. Equal distances go by ``order``, columns
    that tell donors apart. Of the donors at one place only the first ``wanted``
    can matter, so a crowded place costs no more than a small one.
    """
    crowd = Window.partitionBy("dlat", "dlon").orderBy(*order)
    donors = donors.withColumnsRenamed({"lat": "dlat", "lon": "dlon"})
    donors = cut_lineage(donors.withColumn("_n", F.row_number().over(crowd)).where(F.col("_n") <= wanted).drop("_n"))
    finest = chord_for_km(_start_radius(donors.select("dlat", "dlon").distinct(), radius_km), radius_km)
    pairs = far_candidates(points.select("lat", "lon").distinct(), donors, finest, wanted=wanted)
    pairs = pairs.withColumn("distance_km", haversine_km("lat", "lon", "dlat", "dlon", radius_km))
    nearest = Window.partitionBy("lat", "lon").orderBy("distance_km", *order)
    return pairs.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= wanted).drop("_n")


def _within(lat1, lon1, lat2, lon2, radius_km: float, earth_radius_km: float) -> np.ndarray:
    """Whether pairs of places, in radians, are at most ``radius_km`` apart: ``haversine_km`` on arrays."""
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    a = np.clip(a, 0.0, 1.0)
    return 2.0 * earth_radius_km * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a)) <= radius_km


def _sums_of_ranges(start: np.ndarray, end: np.ndarray, value) -> np.ndarray:
    """For each range, the sum of ``value(range numbers, places)`` over its places; a few million places at once."""
    sizes = np.maximum(end - start, 0)
    sums, total = np.zeros(len(sizes), dtype="int64"), np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + _PAIRS_AT_ONCE, side="right")))
        own = np.repeat(np.arange(first, last), sizes[first:last])
        places = np.arange(len(own)) - np.repeat(total[first:last] - sizes[first:last] - done, sizes[first:last]) + start[own]
        sums[first:last] = np.bincount(own - first, value(own, places), last - first)
        first = last
    return sums


def _counts_within(lat, lon, weights, asks, radius_km: float, earth_radius_km: float, split: int | None) -> np.ndarray:
    """The total weight within the radius of each place that ``asks``.

    Places are sorted by longitude within strips of latitude. Of each strip, a
    circle surely holds one range and surely misses all beyond a wider one, so
    two running sums count most places, and only those near the circle's line
    are compared. Strips get narrower with the number of places, which keeps
    the places to compare few.
    """
    lat, lon = np.radians(lat), np.radians(lon)
    # The same places with latitudes within a quarter turn and longitudes within half a turn.
    x, y, z = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    phi, lam = np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)
    angle = radius_km / earth_radius_km
    out = np.zeros(len(lat), dtype="int64")

    # A circle around a pole has no range of longitudes.
    polar = np.flatnonzero(asks & (np.abs(phi) + angle >= math.pi / 2 - _SAFE))
    everything = np.full(len(polar), len(lat))
    out[polar] = _sums_of_ranges(everything * 0, everything, lambda own, at: weights[at] * _within(
        lat[polar[own]], lon[polar[own]], lat[at], lon[at], radius_km, earth_radius_km))
    asking = np.flatnonzero(asks & (np.abs(phi) + angle < math.pi / 2 - _SAFE))
    if not len(asking):
        return out[asks]

    height = angle / (split or min(512, max(4, round(math.sqrt(len(lat)) / 8))))
    bottom = phi.min()
    strip = np.floor((phi - bottom) / height)
    widest = np.arcsin(np.minimum(1.0, math.sin(angle) / np.cos(phi[asking]))) + _SAFE
    low, high = (lam[asking] - widest).min(), (lam[asking] + widest).max()
    # Places beyond the date line count at their longitude one turn on or back.
    turned = [(np.flatnonzero((lam + t >= low) & (lam + t <= high)), t) for t in (-2 * math.pi, 0.0, 2 * math.pi)]
    place = np.concatenate([found for found, _ in turned])
    order = np.concatenate([strip[found] * _STRIP + lam[found] + t for found, t in turned])
    by_order = np.argsort(order, kind="stable")
    place, order = place[by_order], order[by_order]
    running = np.concatenate([[0], np.cumsum(weights[place])])

    asking = asking[np.lexsort((lam[asking], strip[asking]))]
    own_phi, own_lam, own_strip = phi[asking], lam[asking], strip[asking]
    widest = np.arcsin(np.minimum(1.0, math.sin(angle) / np.cos(own_phi))) + _SAFE
    widest_at = np.arcsin(np.clip(np.sin(own_phi) / math.cos(angle), -1.0, 1.0))
    found = np.zeros(len(asking), dtype="int64")

    def reach(at: np.ndarray) -> np.ndarray:
        """How far in longitude the circles extend at latitude ``at``; -1 where they don't."""
        share = (math.sin(angle / 2) ** 2 - np.sin((at - own_phi) / 2) ** 2) / (np.cos(at) * np.cos(own_phi))
        return np.where(share < 0, -1.0, 2 * np.arcsin(np.sqrt(np.clip(share, 0.0, 1.0))))

    def compare(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _sums_of_ranges(start, end, lambda own, at: weights[place[at]] * _within(
            lat[asking[own]], lon[asking[own]], lat[place[at]], lon[place[at]], radius_km, earth_radius_km))

    steps = math.ceil(angle / height) + 1
    for step in range(-steps, steps + 1):
        begin = bottom + (own_strip + step) * height - _SAFE
        end = begin + height + 2 * _SAFE
        ends = reach(np.clip(begin, -math.pi / 2, math.pi / 2)), reach(np.clip(end, -math.pi / 2, math.pi / 2))
        outer = np.where((begin <= widest_at) & (widest_at <= end), widest, np.maximum(*ends) + _SAFE)
        inner = np.minimum(*ends) - _SAFE
        middle = (own_strip + step) * _STRIP + own_lam
        first, last = (np.searchsorted(order, middle + side * np.maximum(outer, 0.0)) for side in (-1, 1))
        sure, unsure = (np.searchsorted(order, middle + side * np.maximum(inner, 0.0)) for side in (-1, 1))
        found += running[unsure] - running[sure] + compare(first, sure) + compare(unsure, last)
    out[asking] = found
    return out[asks]


def radius_count(
    points: DataFrame,
    key: str,
    radius_km: float,
    earth_radius_km: float = MEAN_EARTH_RADIUS_KM,
    split: int | None = None,
) -> DataFrame:
    """For each row of ``points`` (``key``, ``lat``, ``lon``), how many other rows lie
    within ``radius_km`` (inclusive). Rows at the same coordinates count. Rows with a
    NULL coordinate get NULL and are nobody's neighbour.

    Locations fall into tiles a few radii wide, and each tile also gets the
    locations around it. A crowded tile is dealt to several groups, each of which
    counts one part of the locations around another part. Within a group, strips
    of latitude count most neighbours by ranges, not one by one: ``split`` strips
    for each radius, by default the more the more locations there are.
    """
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    chord = chord_for_km(radius_km, earth_radius_km)
    if chord >= 2.0:
        # The radius spans half the globe: every located row is every other's neighbour.
        total = located.count()
        return points.select(key, F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                                         F.lit(total - 1)).cast("bigint").alias("n_within"))
    weights = located.where(~F.isnan("lat") & ~F.isnan("lon")).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))
    edge = max(chord, 1e-6) * _TILE
    around = chord * _SLACK + 1e-12
    vector = dict(zip("xyz", unit_vector("lat", "lon"), strict=True))
    tiled = weights
    for a, v in vector.items():
        tiled = tiled.withColumn(f"_own{a}", F.floor(v / edge)).withColumn(
            f"t{a}", F.explode(F.sequence(F.floor((v - around) / edge), F.floor((v + around) / edge))))
    own = (F.col("tx") == F.col("_ownx")) & (F.col("ty") == F.col("_owny")) & (F.col("tz") == F.col("_ownz"))
    tile = ["tx", "ty", "tz"]
    tiled = cut_lineage(tiled.select(*tile, "lat", "lon", "w", own.alias("asks")))
    # The rows are few bytes but much work, so they are dealt to more tasks than their size asks for.
    tasks = 1 + 4 * tiled.count() // _LOCATIONS_AT_ONCE
    sizes = tiled.groupBy(*tile).agg(F.ceil(F.count(F.lit(1)) / _LOCATIONS_AT_ONCE).alias("parts"), F.max("asks").alias("_asked"))
    dealt = tiled.join(sizes.where("_asked").drop("_asked"), tile).withColumn("part", F.pmod(F.xxhash64("lat", "lon"), "parts"))
    # Group (i, j) counts the locations of part i around those of part j.
    groups = dealt.select(*tile, "lat", "lon", F.explode(F.expr("""concat(
        transform(sequence(0L, parts - 1), k -> struct(part AS i, k AS j, w AS w, asks AND k = part AS asks)),
        filter(transform(sequence(0L, parts - 1), k -> struct(k AS i, part AS j, 0L AS w, asks AS asks)), g -> g.asks AND g.i <> part))"""
    )).alias("g")).select(*tile, "lat", "lon", "g.*")

    def count(table: pa.Table) -> pa.Table:
        lat, lon, w, asks = (table[c].to_numpy() for c in ("lat", "lon", "w", "asks"))
        found = _counts_within(lat, lon, w, asks, radius_km, earth_radius_km, split)
        return pa.table({"lat": lat[asks], "lon": lon[asks], "n": found})

    groups = groups.repartition(tasks, *tile, "i", "j")
    counts = groups.groupBy(*tile, "i", "j").applyInArrow(count, "lat double, lon double, n bigint")
    counts = counts.groupBy("lat", "lon").agg(F.sum("n").alias("_n"))
    return (
        points.join(counts, ["lat", "lon"], "left")
        .select(key, F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.coalesce("_n", F.lit(1)) - 1)
                .cast("bigint").alias("n_within"))
    )
