"""Model features: indicators, median filling, clusters and the feature selection."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators import stats
from tidemark.session import cut_lineage

ONE_HOT_COLUMNS = ["region", "habitat_type", "sediment_type"]
# Levels that one array of the long indicators holds, about.
LEVELS_AT_ONCE = 1000
# Parts of the table that meet an array of levels apart from each other.
LEVEL_SHARES = 128
LEVELS_SUFFIX = "_levels"
# Points that a task of the clustering takes, about: each start runs very many short jobs.
CLUSTER_TASK_POINTS = 50_000

# Columns median-filled once the spatial features exist.
LATE_MEDIAN_COLUMNS = [
    "latitude", "longitude", "habitat_area_ha", "anthropogenic_stress_index", "percent_fines", "percent_oc",
    "d13C", "d15N", "sea_surface_temperature_c", "sea_surface_salinity_pss", "neighbor_density_15km",
]
EARLY_MEDIAN_COLUMNS = ["measurement_depth_cm", "survey_year"]

# Feature families of the default model preset, selected by name prefix.
FEATURE_PREFIXES = [
    "region_", "habitat_type_", "habitat_area_ha", "anthropogenic_stress_index", "percent_fines",
    "percent_oc", "d13C", "d15N", "sea_surface_temperature", "sea_surface_salinity", "buoy_temperature",
    "buoy_salinity", "neighbor_density_15km", "spatial_cluster_",
]
FEATURE_EXCLUDES = ["latitude", "longitude", "spatial_cluster_id"]


def one_hot_long(df: DataFrame, columns: list[str] | None = None, key: str = "record_no") -> DataFrame:
    """(key, indicator, is_set) for every observed level of each column; NULL sets none.

    The levels are dealt to arrays of about ``LEVELS_AT_ONCE``, and each row meets
    every array in a join on the array's number. So a column may have any number
    of levels: neither the driver nor a task holds all of them. The rows are dealt
    to ``LEVEL_SHARES``, each with its own copy of the arrays, so that no task
    unfolds the whole table.
    """
    columns = columns or ONE_HOT_COLUMNS
    stored = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    levels = cut_lineage(df.select(F.explode(stored).alias("_l")).select("_l.*").where("value IS NOT NULL").distinct())
    arrays = -(-levels.count() // LEVELS_AT_ONCE) or 1
    dealt = levels.groupBy(F.pmod(F.xxhash64("column", "value"), F.lit(arrays)).alias("_array")).agg(
        F.collect_list(F.struct("column", "value")).alias("_levels"))
    dealt = dealt.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LEVEL_SHARES - 1).cast("long"))))
    rows = df.select(key, *columns, F.pmod(F.xxhash64(key), F.lit(LEVEL_SHARES)).alias("_share"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(arrays - 1).cast("long"))).alias("_array"))
    own = [F.when(F.col("_l.column") == c, F.col(c).cast("string") == F.col("_l.value")) for c in columns]
    return rows.repartition("_array", "_share").join(dealt, ["_array", "_share"]).select(key, *columns, F.explode("_levels").alias("_l")).select(
        key, F.concat_ws("_", "_l.column", "_l.value").alias("indicator"), F.coalesce(*own, F.lit(False)).alias("is_set"))


def one_hot_sparse(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Adds ``<column>_levels`` per column: a sparse vector with a place for each observed level; NULL sets none.

    A row stores only the level that it has, so the width of the table does not
    depend on the number of levels. A column without any value adds nothing.
    """
    columns = columns or ONE_HOT_COLUMNS
    found = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    columns = [c for c in columns if found[c]]
    if not columns:
        return df
    places = [f"_{c}_place" for c in columns]
    indexer = StringIndexer(inputCols=columns, outputCols=places, handleInvalid="keep", stringOrderType="alphabetAsc")
    placed = indexer.fit(df).transform(df)
    # The last place stands for NULL, and the encoder leaves the last one out.
    encoder = OneHotEncoder(inputCols=places, outputCols=[f"{c}{LEVELS_SUFFIX}" for c in columns], dropLast=True)
    return encoder.fit(placed).transform(placed).drop(*places)


def cluster_indicators(df: DataFrame, k: int = C.N_CLUSTERS) -> DataFrame:
    """Adds one boolean column ``spatial_cluster_<id>`` for each of the ``k`` cluster ids."""
    return df.withColumns({
        f"spatial_cluster_{i}": F.coalesce(F.col("spatial_cluster_id") == i, F.lit(False)) for i in range(k)})


def median_fill(df: DataFrame, columns: list[str], approximate: bool = False) -> DataFrame:
    """Fills NULLs of ``columns`` (as DOUBLE) with each column's median; adds ``filled_count``."""
    meds = stats.approx_medians(df, columns) if approximate else stats.exact_medians(df, columns)
    return stats.fill_with_medians(df, columns, stats.median_map(meds))


def spatial_clusters(
    df: DataFrame,
    k: int = C.N_CLUSTERS,
    seed: int = C.SEED,
    starts: int = C.N_CLUSTER_STARTS,
    key: str = "record_no",
) -> DataFrame:
    """k-means on raw (latitude, longitude) degrees, best of ``starts`` seeds by cost.

    Identical coordinates are collapsed into one weighted point before fitting,
    so they always share a cluster and a hot location costs one row. ``k`` is
    capped at the number of distinct points. Unlocated rows get NULL.
    """
    spark = df.sparkSession
    located = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).cast("double").alias("w"))
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points).cache()
    n = points.count()
    if n == 0:
        return df.select(key, F.lit(None).cast("int").alias("spatial_cluster_id"))
    k = max(1, min(k, n))
    dealt = points.coalesce(-(-n // CLUSTER_TASK_POINTS))
    if k == 1:
        return df.select(key, F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.lit(0))
                         .cast("int").alias("spatial_cluster_id"))

    def fit(s: int):
        model = KMeans(k=k, seed=s, weightCol="w", maxIter=300, tol=1e-6).fit(dealt)
        return model.summary.trainingCost, s, model

    # The starts are independent small jobs: submit them all so they share the executors.
    with ThreadPoolExecutor(max_workers=starts) as pool:
        results = list(pool.map(fit, [seed + i for i in range(starts)]))
    best = min(results, key=lambda t: (t[0], t[1]))[2]
    # Relabel clusters 0..k'-1 in order of their centres so ids in use are dense.
    assigned = best.transform(points).select("latitude", "longitude", F.col("prediction").alias("_c"))
    used = sorted({r["_c"] for r in assigned.select("_c").distinct().collect()})
    relabel = F.create_map(*[F.lit(x) for i, c in enumerate(used) for x in (c, i)])
    assigned = assigned.select("latitude", "longitude", relabel[F.col("_c")].cast("int").alias("spatial_cluster_id"))
    out = df.join(assigned, ["latitude", "longitude"], "left").select(key, "spatial_cluster_id")
    points.unpersist()
    return out


def select_features(df: DataFrame, prefixes: list[str] | None = None, excludes: list[str] | None = None) -> list[str]:
    prefixes = prefixes or FEATURE_PREFIXES
    excludes = excludes if excludes is not None else FEATURE_EXCLUDES
    usable = {"double", "float", "int", "bigint", "smallint", "tinyint", "boolean", "vector"}
    return [c for c, t in df.dtypes if c.startswith(tuple(prefixes)) and c not in excludes and t in usable]
