"""Ocean covariates: station trailing means, gridded box means and the stored lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.functions import nan_to_null, parse_double
from tidemark.session import cut_lineage

READING_KEYS = {"station", "time", "received_at"}
_SMALL_DIMENSION_ROWS = 100_000


def _name_key(c: Column) -> Column:
    """Variable names compare without case or underscores: WaterTemp_Avg ~ water_temp_avg."""
    return F.lower(F.regexp_replace(c, "_", ""))


def reading_columns(readings: DataFrame) -> list[str]:
    return [c for c in readings.columns if c not in READING_KEYS]


def pick_by_name(name: Column, columns: list[str], prefix: str = "") -> Column:
    """The value of whichever column ``name`` designates (case- and underscore-insensitive)."""
    out = F.lit(None).cast("double")
    for c in columns:
        out = F.when(_name_key(name) == F.lit(c.replace("_", "").lower()), F.col(prefix + c)).otherwise(out)
    return out


def small_dimension(df: DataFrame, limit: int = _SMALL_DIMENSION_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it is small; otherwise leave the plan to Spark."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def trailing_station_means(
    stations: DataFrame,
    readings: DataFrame,
    as_of: str = C.DEFAULT_AS_OF,
    days: int = C.TRAILING_DAYS,
) -> DataFrame:
    """Per station, mean temperature and salinity over [as_of - days, as_of].

    Readings are reduced to per-station means of every reading column first
    (a partial aggregate, so a station holding a tenth of all rows is
    pre-combined in every task), and only then matched to the station's own
    variable names.
    """
    cols = reading_columns(readings)
    end = F.to_timestamp_ntz(F.lit(as_of))
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    window = readings.where((F.col("time") >= start) & (F.col("time") <= end))
    means = window.groupBy("station").agg(
        *[F.avg(nan_to_null(c)).alias(f"m_{c}") for c in cols], F.count(F.lit(1)).alias("n_readings")
    )
    return stations.select("station", "temp_var", "sal_var").join(means, "station", "left").select(
        "station",
        pick_by_name(F.col("temp_var"), cols, "m_").alias("mean_temp"),
        pick_by_name(F.col("sal_var"), cols, "m_").alias("mean_sal"),
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
    )


def region_stations(stations: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Each vocabulary region and the station whose served regions name it."""
    regions = regions or C.REGIONS
    vocab = stations.sparkSession.createDataFrame([(i, r) for i, r in enumerate(regions)], "ord INT, region STRING")
    served = (
        stations.select("station", F.explode("served_regions").alias("region"))
        .groupBy("region")
        .agg(F.min("station").alias("station"))
    )
    return vocab.join(served, "region", "left")


def region_station_covariates(
    stations: DataFrame, readings: DataFrame, as_of: str = C.DEFAULT_AS_OF, regions: list[str] | None = None
) -> DataFrame:
    means = trailing_station_means(stations, readings, as_of)
    return (
        region_stations(stations, regions)
        .join(means, "station", "left")
        .orderBy("ord")
        .select("region", "station", F.col("mean_temp").alias("buoy_temperature_c"),
                F.col("mean_sal").alias("buoy_salinity_pss"))
    )


def cell_keys(lat: str | Column, lon: str | Column) -> tuple[Column, Column]:
    """Integer keys of the 0.01-degree cell: floor(100 * c + 0.5)."""
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    return (F.floor(lat_c * 100 + 0.5), F.floor(lon_c * 100 + 0.5))


def site_cells(typed: DataFrame) -> DataFrame:
    """Distinct cells (integer keys and centres) of located site rows."""
    ki, kj = cell_keys("latitude", "longitude")
    return (
        typed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(ki.alias("ki"), kj.alias("kj"))
        .distinct()
        .withColumns({"cell_lat": F.col("ki") / 100.0, "cell_lon": F.col("kj") / 100.0})
    )


def grid_box_means(
    cells: DataFrame,
    grid: DataFrame,
    half_box: float = C.GRID_HALF_BOX_DEG,
    sst_dataset: str = C.SST_DATASET,
    sss_dataset: str = C.SSS_DATASET,
) -> DataFrame:
    """Per cell (ki, kj, cell_lat, cell_lon), the mean grid value of each dataset
    within +-``half_box`` degrees, inclusive.

    A range join made an equi-join: grid nodes fall into buckets of twice the
    half box, each cell is exploded to the (at most 2 x 2) buckets its box
    touches, and the exact box test filters the bucket matches.
    """
    size = 2.0 * half_box
    eps = 1e-9

    def span(c: str) -> Column:
        lo = F.floor((F.col(c) - half_box) / size - eps).cast("long")
        hi = F.floor((F.col(c) + half_box) / size + eps).cast("long")
        return F.sequence(lo, hi)

    probe = cells.select(
        "ki", "kj", "cell_lat", "cell_lon",
        F.explode(span("cell_lat")).alias("bi"),
    ).select("*", F.explode(span("cell_lon")).alias("bj"))
    nodes = grid.where(F.col("dataset").isin(sst_dataset, sss_dataset)).select(
        "dataset", F.col("latitude").alias("g_lat"), F.col("longitude").alias("g_lon"),
        nan_to_null("value").alias("value"),
        F.floor(F.col("latitude") / size).cast("long").alias("bi"),
        F.floor(F.col("longitude") / size).cast("long").alias("bj"),
    ).where(F.col("value").isNotNull())
    # Site cells are few next to the grid: broadcast them (after a row-count check) so the
    # grid streams through the join without a shuffle; a large probe side shuffles as usual.
    hits = small_dimension(probe).join(nodes, ["bi", "bj"]).where(
        (F.abs(F.col("g_lat") - F.col("cell_lat")) <= half_box + eps)
        & (F.abs(F.col("g_lon") - F.col("cell_lon")) <= half_box + eps)
    )
    is_sst = F.col("dataset") == F.lit(sst_dataset)
    is_sss = F.col("dataset") == F.lit(sss_dataset)
    means = hits.groupBy("ki", "kj").agg(
        F.avg(F.when(is_sst, F.col("value"))).alias("sst"),
        F.avg(F.when(is_sss, F.col("value"))).alias("sss"),
        F.count(F.when(is_sst, F.col("value"))).alias("n_sst"),
        F.count(F.when(is_sss, F.col("value"))).alias("n_sss"),
    )
    return cells.join(means, ["ki", "kj"], "left").select(
        "ki", "kj", "cell_lat", "cell_lon", "sst", "sss",
        F.coalesce("n_sst", F.lit(0)).cast("bigint").alias("n_sst"),
        F.coalesce("n_sss", F.lit(0)).cast("bigint").alias("n_sss"),
    )


def site_ocean_covariates(
    sites: DataFrame, grid: DataFrame, stations: DataFrame, readings: DataFrame, as_of: str = C.DEFAULT_AS_OF
) -> DataFrame:
    """Adds grid sea-surface values and station values (grid filling gaps) to ``sites``.

    ``<column>_origin`` tells for each station value whether it is the ``station``'s or the ``grid``'s.
    """
    box = grid_box_means(site_cells(sites), grid).select(
        "ki", "kj", F.col("sst").alias("sea_surface_temperature_c"), F.col("sss").alias("sea_surface_salinity_pss")
    )
    ki, kj = cell_keys("latitude", "longitude")
    by_region = region_station_covariates(stations, readings, as_of).select(
        F.col("region").alias("_st_region"), F.col("buoy_temperature_c").alias("_st_t"),
        F.col("buoy_salinity_pss").alias("_st_s"),
    )
    return (
        sites.withColumns({"ki": ki, "kj": kj})
        .join(box, ["ki", "kj"], "left")
        .join(F.broadcast(by_region), F.col("region") == F.col("_st_region"), "left")
        .withColumns({
            "buoy_temperature_c": F.coalesce("_st_t", "sea_surface_temperature_c"),
            "buoy_salinity_pss": F.coalesce("_st_s", "sea_surface_salinity_pss"),
            "buoy_temperature_c_origin": F.when(F.col("_st_t").isNotNull(), "station").otherwise("grid"),
            "buoy_salinity_pss_origin": F.when(F.col("_st_s").isNotNull(), "station").otherwise("grid"),
        })
        .drop("ki", "kj", "_st_region", "_st_t", "_st_s")
    )


# ---------------------------------------------------------------- stored lookup

_CELL_KEY = r"^\s*([^,]+),([^,]+)\s*$"
_STATION_KEY = r"^stn_(.+)_12mo$"


def latest_cache_entries(cache: DataFrame) -> DataFrame:
    """Per key the latest ``stored_at``; equal instants go to the greatest payload text."""
    return (
        cache.groupBy("cache_key")
        .agg(F.max(F.struct("stored_at", "payload")).alias("_w"))
        .select("cache_key", "_w.payload", "_w.stored_at")
    )


def parse_covariate_cache(cache: DataFrame) -> DataFrame:
    """Typed cell rows (sst, sss) and station rows (temp, sal) of the latest entries."""
    return _parsed_entries(cache).drop("payload")


def _parsed_entries(cache: DataFrame) -> DataFrame:
    latest = latest_cache_entries(cache)
    fields = F.from_json("payload", "map<string,double>", {"allowNonNumericNumbers": "true"})
    lat = parse_double(F.regexp_extract("cache_key", _CELL_KEY, 1))
    lon = parse_double(F.regexp_extract("cache_key", _CELL_KEY, 2))
    is_cell = F.col("cache_key").rlike(_CELL_KEY) & lat.isNotNull() & lon.isNotNull()
    is_station = F.col("cache_key").rlike(_STATION_KEY)
    typed = latest.withColumn("_m", fields).select(
        "cache_key",
        F.when(is_cell, F.lit("cell")).when(is_station, F.lit("station")).alias("kind"),
        F.when(is_cell, lat).alias("lat"),
        F.when(is_cell, lon).alias("lon"),
        F.when(~is_cell & is_station, F.regexp_extract("cache_key", _STATION_KEY, 1)).alias("station"),
        nan_to_null(F.when(is_cell, F.col("_m")["sst"]).otherwise(F.col("_m")["temp"])).alias("value_a"),
        nan_to_null(F.when(is_cell, F.col("_m")["sss"]).otherwise(F.col("_m")["sal"])).alias("value_b"),
        "stored_at", "payload",
    )
    return typed.where(F.col("kind").isNotNull())


def cached_cells(cache: DataFrame) -> DataFrame:
    """Cell entries with integer keys round(100 * value); per cell the latest, then the greatest payload text."""
    cells = _parsed_entries(cache).where(F.col("kind") == "cell")
    keyed = cells.select(
        F.round(F.col("lat") * 100).cast("long").alias("ki"),
        F.round(F.col("lon") * 100).cast("long").alias("kj"),
        "value_a", "value_b", "stored_at", "payload",
    )
    return (
        keyed.groupBy("ki", "kj")
        .agg(F.max(F.struct("stored_at", "payload", "value_a", "value_b")).alias("_w"))
        .select("ki", "kj", F.col("_w.value_a").alias("sst"), F.col("_w.value_b").alias("sss"))
    )


def covariate_cache_misses(typed: DataFrame, cache: DataFrame) -> DataFrame:
    """Located site cells that the stored lookup does not hold, with their row counts."""
    ki, kj = cell_keys("latitude", "longitude")
    located = typed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = located.groupBy(ki.alias("ki"), kj.alias("kj")).agg(F.count(F.lit(1)).alias("n_records"))
    held = parse_covariate_cache(cache).where(F.col("kind") == "cell").select(
        F.round(F.col("lat") * 100).cast("long").alias("ki"), F.round(F.col("lon") * 100).cast("long").alias("kj")
    ).distinct()
    return counts.join(held, ["ki", "kj"], "left_anti").select(
        (F.col("ki") / 100.0).alias("cell_lat"), (F.col("kj") / 100.0).alias("cell_lon"), "n_records"
    )


def cache_rows_for_cells(values: DataFrame, stored_at: Column | None = None) -> DataFrame:
    """Cells (cell_lat, cell_lon, sst, sss) in the stored-lookup layout.

    Missing values are written as JSON ``NaN`` so that an empty result is
    stored as such and never computed again.
    """
    def num(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("NaN"))

    payload = F.concat(F.lit('{"sst": '), num("sst"), F.lit(', "sss": '), num("sss"), F.lit("}"))
    return values.select(
        F.concat_ws(",", F.col("cell_lat").cast("string"), F.col("cell_lon").cast("string")).alias("cache_key"),
        payload.alias("payload"),
        (stored_at if stored_at is not None else F.localtimestamp()).cast("timestamp_ntz").alias("stored_at"),
    )


def refresh_ocean_covariates(typed: DataFrame, grid: DataFrame, store_path: str) -> DataFrame:
    """Incremental covariates: compute only the site cells the store lacks, append
    them (empty results too) to the store at ``store_path``, and return the
    covariates of every site row, all NULL where a coordinate is missing.

    The store is a Parquet table in the stored-lookup layout. A rerun finds
    every cell cached and computes nothing; a run stopped before the append
    leaves the store as it was, so the next run recomputes only what is missing.
    """
    spark = typed.sparkSession
    # Both sides are materialised before the append, so the store is read once.
    held = cut_lineage(cached_cells(spark.read.parquet(store_path)))
    cells = site_cells(typed)
    missing = cells.join(held.select("ki", "kj"), ["ki", "kj"], "left_anti")
    fresh = cut_lineage(grid_box_means(missing, grid).select("ki", "kj", "cell_lat", "cell_lon", "sst", "sss"))
    if not fresh.isEmpty():
        cache_rows_for_cells(fresh).write.mode("append").parquet(store_path)
    values = held.withColumn("from_cache", F.lit(True)).unionByName(
        fresh.select("ki", "kj", "sst", "sss").withColumn("from_cache", F.lit(False))
    )
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ki, kj = (F.when(located, key) for key in cell_keys("latitude", "longitude"))
    return (
        typed.withColumns({"ki": ki, "kj": kj})
        .join(values, ["ki", "kj"], "left")
        .select(
            "record_no",
            (F.col("ki") / 100.0).alias("cell_lat"),
            (F.col("kj") / 100.0).alias("cell_lon"),
            F.col("sst").alias("sea_surface_temperature_c"),
            F.col("sss").alias("sea_surface_salinity_pss"),
            "from_cache",
        )
    )
