"""Site records that describe the same place under different or missing ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contract import EARTH_RADIUS_KM
from tidemark.functions import chord_for_km, haversine_km, unit_vector
from tidemark.operators.components import connected_components
from tidemark.session import cut_lineage, materialize

_SPLIT = 4
_REACH = range(-2, 3)


def same_place_records(sites: DataFrame, distance_km: float = 0.5) -> DataFrame:
    """Groups the rows of ``sites`` by place and names the record of each group to keep.

    Two records are linked when their names agree, but for letter case and
    spaces around them, and they lie within ``distance_km``; links chain. A
    record without a name or a coordinate is alone. The kept record has the
    highest source rank, then the highest record number.

    Records of one name in one cell, whose diagonal is the distance, need no
    comparison. Two cells are linked by their finer cells alone wherever these
    are surely close enough. Only what remains is compared point by point, so
    a name with very many records costs per cell.
    """
    me = F.struct("source_rank", "record_no")
    rows = sites.select(me.alias("me"), F.lower(F.trim("site_name")).alias("name"),
                        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    chord = chord_for_km(distance_km, EARTH_RADIUS_KM)
    edge = chord / (math.sqrt(3) * (1 + 1e-9) * _SPLIT)
    usable = F.coalesce((F.col("name") != "") & F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.lit(False))
    fine = {f"f{a}": F.floor(v / edge) for a, v in zip("xyz", unit_vector("lat", "lon"), strict=True)}
    coarse = {f"c{a}": F.floor(F.col(f"f{a}") / _SPLIT) for a in "xyz"}
    placed = rows.where(usable).withColumns(fine).withColumns(coarse)
    cell = ["name", "cx", "cy", "cz"]
    cells = cut_lineage(placed.groupBy(*cell).agg(F.max("me").alias("node")))
    placed = cut_lineage(placed.join(cells, cell).select("me", "node", "fx", "fy", "fz", "lat", "lon"))

    roots = connected_components(_links(cells, placed, chord / edge, distance_km))
    grouped = placed.join(roots, "node", "left").select("me", F.coalesce("root", "node").alias("place"))
    grouped = cut_lineage(grouped.unionByName(rows.where(~usable).select("me", F.col("me").alias("place"))))
    places = grouped.groupBy("place").agg(
        F.max("me").alias("kept"), F.count(F.lit(1)).alias("n_members"),
        F.count_distinct("me.source_rank").cast("int").alias("n_sources"))
    return grouped.join(places, "place").select(
        "me.*", F.col("kept.source_rank").alias("kept_source_rank"), F.col("kept.record_no").alias("kept_record_no"),
        "n_members", "n_sources")


def _links(cells: DataFrame, placed: DataFrame, reach: float, distance_km: float) -> DataFrame:
    """Pairs ``a``, ``b`` of cells that hold points within the distance; ``reach`` is the distance in fine edges."""
    # A name in a single cell, as most are, links nothing.
    several = cells.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    cells = materialize(cells.join(several, "name"), "cells_of_places")
    offsets = [(x, y, z) for x in _REACH for y in _REACH for z in _REACH if (x, y, z) > (0, 0, 0)]
    offset = F.explode(F.array(*[F.array(*map(F.lit, o)) for o in offsets]))
    near = cells.select("*", offset.alias("o")).select(
        "name", F.col("node").alias("a"), *[(F.col(f"c{x}") + F.col("o")[i]).alias(f"c{x}") for i, x in enumerate("xyz")])
    # Each cell has many neighbours to look up: far too many rows to broadcast, though the planner can't tell.
    near = near.hint("merge").join(cells.withColumnRenamed("node", "b"), ["name", "cx", "cy", "cz"]).select("a", "b")
    near = materialize(near, "near_cells")

    def side(df: DataFrame, s: str) -> DataFrame:
        return df.select(*[F.col(c).alias(s if c == "node" else f"{s}_{c}") for c in df.columns if c != "me"])

    spots = placed.select("node", "fx", "fy", "fz").distinct()
    apart = [F.abs(F.col(f"a_f{x}") - F.col(f"b_f{x}")) for x in "xyz"]
    least = sum((F.pow(F.greatest(d - 1, F.lit(0)), F.lit(2)) for d in apart), F.lit(0.0))
    most = sum((F.pow(d + 1, F.lit(2)) for d in apart), F.lit(0.0))
    pairs = cut_lineage(
        near.join(side(spots, "a"), "a").join(side(spots, "b"), "b")
        .where(least <= (reach * (1 + 1e-9)) ** 2).withColumn("sure", most <= (reach * (1 - 1e-9)) ** 2))
    sure = pairs.where("sure").select("a", "b").distinct()
    points = placed.select("node", "fx", "fy", "fz", "lat", "lon").distinct()
    compared = (
        pairs.join(sure, ["a", "b"], "left_anti")
        .join(side(points, "a"), ["a", "a_fx", "a_fy", "a_fz"])
        .join(side(points, "b"), ["b", "b_fx", "b_fy", "b_fz"])
        .where(haversine_km("a_lat", "a_lon", "b_lat", "b_lon") <= distance_km)
    )
    return sure.unionByName(compared.select("a", "b").distinct())
