"""Site-level spatial operators: donors, ports, neighbour density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.functions import haversine_km
from tidemark.operators.nearest import nearest_neighbour, radius_count


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def nearest_donor_carbon(
    typed: DataFrame,
    donor_habitat: str = "eelgrass",
    radius_km: float = C.EARTH_RADIUS_KM,
) -> DataFrame:
    """Each located row without a target gets the value of the nearest located
    ``donor_habitat`` row with one (ties to the lowest record number), no cutoff."""
    located = _located(typed).withColumns({"lat": F.col("latitude"), "lon": F.col("longitude")})
    recipients = located.where(F.col(C.TARGET).isNull()).select("record_no", "lat", "lon")
    donors = located.where(
        F.col(C.TARGET).isNotNull() & (F.col("habitat_type") == F.lit(donor_habitat))
    ).select(F.col("record_no").alias("donor_record_no"), F.col(C.TARGET).alias("donor_carbon_gCm2"), "lat", "lon")
    best = nearest_neighbour(recipients, donors, "donor_record_no", ["donor_carbon_gCm2"], radius_km)
    return recipients.join(best, ["lat", "lon"], "left").select(
        "record_no", "donor_record_no", "donor_carbon_gCm2", "distance_km"
    )


def donor_baseline_predictions(typed: DataFrame, radius_km: float = C.EARTH_RADIUS_KM) -> DataFrame:
    """Stand-in held-out predictions: each measured located row is predicted by the
    nearest *other* measured located row (ties to the lowest record number)."""
    rows = _located(typed).where(F.col(C.TARGET).isNotNull()).select(
        "record_no", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col(C.TARGET).alias("actual"),
    )
    # Rows sharing a location predict each other at distance 0: the smallest other id wins.
    first = rows.groupBy("lat", "lon").agg(
        F.min(F.struct("record_no", "actual")).alias("b1"), F.count(F.lit(1)).alias("n_here")
    )
    second = (
        rows.join(first.select("lat", "lon", F.col("b1.record_no").alias("r1")), ["lat", "lon"])
        .where(F.col("record_no") != F.col("r1"))
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("record_no", "actual")).alias("b2"))
    )
    lonely = first.where(F.col("n_here") == 1).select("lat", "lon")
    donors = rows.select(F.col("record_no").alias("donor_record_no"), F.col("actual").alias("donor_value"), "lat", "lon")
    elsewhere = nearest_neighbour(
        lonely, donors, "donor_record_no", ["donor_value"], radius_km, exclude_same_point=True
    )
    here = first.join(second, ["lat", "lon"], "left")
    out = (
        rows.join(here, ["lat", "lon"], "left")
        .join(elsewhere, ["lat", "lon"], "left")
        .select(
            "record_no",
            "actual",
            F.when(F.col("n_here") > 1,
                   F.when(F.col("record_no") == F.col("b1.record_no"), F.col("b2.actual")).otherwise(F.col("b1.actual")))
            .otherwise(F.col("donor_value")).alias("prediction"),
            F.when(F.col("n_here") > 1,
                   F.when(F.col("record_no") == F.col("b1.record_no"), F.col("b2.record_no")).otherwise(F.col("b1.record_no")))
            .otherwise(F.col("donor_record_no")).alias("donor_record_no"),
        )
    )
    return out.select(
        "record_no", "actual", "prediction", (F.col("actual") - F.col("prediction")).alias("residual"),
        "donor_record_no",
    )


def port_columns(
    ports: list[tuple[str, float, float]] | None = None, radius_km: float = C.EARTH_RADIUS_KM
) -> dict[str, Column]:
    """Distance to the nearest port and the stress index 1 / (d + 1), as columns over latitude and longitude.

    The port list is a small literal, so the minimum is one ``least`` over
    per-port distances evaluated in the same codegen stage, with no join.
    """
    ports = ports or C.PORTS
    dists = [haversine_km("latitude", "longitude", F.lit(lat), F.lit(lon), radius_km) for _, lat, lon in ports]
    dmin = F.least(*dists) if len(dists) > 1 else dists[0]
    d = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), dmin)
    return {"min_distance_to_port_km": d, "anthropogenic_stress_index": F.lit(1.0) / (d + F.lit(1.0))}


def nearest_port_distance(typed: DataFrame, **options) -> DataFrame:
    """``port_columns``, which takes the ``options``, of every record."""
    return typed.select("record_no", *[x.alias(name) for name, x in port_columns(**options).items()])


def nearest_facility_distance(points: DataFrame, facilities: DataFrame, radius_km: float = C.EARTH_RADIUS_KM) -> DataFrame:
    """Distance from each (record_no, latitude, longitude) row to the nearest row of a
    facility table (latitude, longitude) of any size, through the cell-based join."""
    recipients = _located(points).select("record_no", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    donors = facilities.select(
        F.monotonically_increasing_id().alias("facility_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    best = nearest_neighbour(recipients, donors, "facility_id", [], radius_km)
    d = best.select("lat", "lon", "distance_km")
    return (
        points.join(recipients.join(d, ["lat", "lon"]).select("record_no", "distance_km"), "record_no", "left")
        .select("record_no", F.col("distance_km").alias("min_distance_to_port_km"),
                (F.lit(1.0) / (F.col("distance_km") + 1.0)).alias("anthropogenic_stress_index"))
    )


def neighbor_density(
    typed: DataFrame,
    radius_km: float = C.NEIGHBOR_RADIUS_KM,
    earth_radius_km: float = C.MEAN_EARTH_RADIUS_KM,
    key: str = "record_no",
) -> DataFrame:
    """Other located rows within ``radius_km`` of each located row; NULL when unlocated."""
    pts = typed.select(key, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return radius_count(pts, key, radius_km, earth_radius_km).withColumnRenamed(
        "n_within", "neighbor_density_15km"
    )


__all__ = [
    "nearest_donor_carbon", "donor_baseline_predictions", "nearest_port_distance", "port_columns",
    "nearest_facility_distance", "neighbor_density",
]
