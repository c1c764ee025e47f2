"""Continuous surfaces from scattered samples by ordinary kriging."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contract import EARTH_RADIUS_KM
from tidemark.operators.nearest import nearest_several
from tidemark.session import cut_lineage


def _arc_km(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Great-circle distances between all places of each row."""
    p, q = np.radians(lat), np.radians(lon)
    half = np.sin((p[:, :, None] - p[:, None, :]) / 2) ** 2
    half += np.cos(p)[:, :, None] * np.cos(p)[:, None, :] * np.sin((q[:, :, None] - q[:, None, :]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def weigh(lat: np.ndarray, lon: np.ndarray, shared: float, range_km: float) -> tuple[np.ndarray, np.ndarray]:
    """Kriging weights and expected squared errors, for samples of variance one.

    Each row of ``lat`` and ``lon`` holds a node and then its samples. The
    weights of a row add up to one and make the expected squared error smallest.
    """
    alike = shared * np.exp(-_arc_km(lat, lon) / range_km)
    n = lat.shape[1] - 1
    alike[:, range(n + 1), range(n + 1)] = 1.0
    system = np.ones((len(lat), n + 1, n + 1))
    system[:, :n, :n], system[:, n, n] = alike[:, 1:, 1:], 0.0
    to_node = np.ones((len(lat), n + 1, 1))
    to_node[:, :n, 0] = alike[:, 0, 1:]
    solved = np.linalg.solve(system, to_node)[:, :, 0]
    return solved[:, :n], np.maximum(0.0, 1.0 - (solved * to_node[:, :, 0]).sum(axis=1))


def krige(
    nodes: DataFrame, samples: DataFrame, order: list[str], neighbours: int = 16, shared: float = 0.5, range_km: float = 10.0
) -> DataFrame:
    """``estimate`` and ``standard_error`` for each of ``nodes`` (latitude, longitude), from its nearest ``samples``.

    ``samples`` hold latitude, longitude, ``value`` and the columns ``order``,
    which decide between samples at equal distance; those without a coordinate
    are left out. Every sample has the variance V of all values. Two samples
    at a distance h have the covariance V * ``shared`` * exp(-h / ``range_km``),
    so two cores from one place still differ. Without samples both results are NULL.
    """
    samples = cut_lineage(
        samples.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumnsRenamed({"latitude": "lat", "longitude": "lon"}))
    variance = samples.agg(F.var_pop("value").alias("v")).first()["v"]
    if variance is None:
        empty = F.lit(None).cast("double")
        return nodes.select("latitude", "longitude", empty.alias("estimate"), empty.alias("standard_error"))
    near = nearest_several(nodes.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), samples, order, neighbours)
    around = near.groupBy("lat", "lon").agg(
        F.sort_array(F.collect_list(F.struct("distance_km", *order, "dlat", "dlon", "value"))).alias("_s"))
    around = around.select("lat", "lon", *[F.col(f"_s.{c}").alias(c) for c in ("dlat", "dlon", "value")])

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            # Every node has equally many samples: as many as wanted, or all there are.
            lat, lon, values = (batch[c].flatten().to_numpy().reshape(len(batch), -1) for c in ("dlat", "dlon", "value"))
            weights, errors = weigh(np.column_stack([batch["lat"], lat]), np.column_stack([batch["lon"], lon]), shared, range_km)
            yield pa.record_batch({
                "latitude": batch["lat"], "longitude": batch["lon"],
                "estimate": (weights * values).sum(axis=1), "standard_error": np.sqrt(variance * errors)})

    return around.mapInArrow(estimate, "latitude double, longitude double, estimate double, standard_error double")
