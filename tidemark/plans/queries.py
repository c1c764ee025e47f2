"""Registered queries over a dataset folder of landed tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame built
from the operators; jobs that must persist a table write it below the
session's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.functions import mercator_x, mercator_y
from tidemark.operators import covariates, features, fuse, models, places, polygons, screening, spatial, surface
from tidemark.session import cut_lineage, run_dir
from tidemark.plans import jobs
from tidemark.streaming import daily_sums, readings
from tidemark.sources.tables import is_folder, read_table


# ---------------------------------------------------------------- shared inputs

def typed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuse.typed_site_records(read_table(spark, data_dir, "site_records"))


def merged_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuse.merge_site_sources(
        read_table(spark, data_dir, "site_records"),
        read_table(spark, data_dir, "core_surveys"),
        read_table(spark, data_dir, "carbon_surveys"),
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- ingest and checks


def flag_note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_sites(spark, data_dir).transform(fuse.note_flags).select(
        "record_no", *C.NOTE_TOKENS.keys(), "is_carbon_gap"
    )


# ---------------------------------------------------------------- fusion

def latest_record_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuse.latest_record_per_site(read_table(spark, data_dir, "site_records"))


def adapt_core_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuse.adapt_core_surveys(read_table(spark, data_dir, "core_surveys"))


def adapt_carbon_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuse.adapt_carbon_surveys(read_table(spark, data_dir, "carbon_surveys"))


def merge_site_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified site table, written once and read back."""
    return _write_and_read(merged_sites(spark, data_dir), f"{run_dir(spark, 'merge_site_sources')}/sites")


def site_carbon_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon density of re-surveyed sites by year, over all records of all sources."""
    tables = [read_table(spark, data_dir, n) for n in ("site_records", "core_surveys", "carbon_surveys")]
    records = fuse.all_site_records(*tables).select("site_id", "survey_year", C.TARGET, "is_carbon_gap")
    # Typed once: filters on parsed columns would repeat their parsing over and over in the plan.
    return fuse.carbon_changes(cut_lineage(records))


def reconcile_duplicate_sites(spark: SparkSession, data_dir: str, distance_km: float = 0.5) -> DataFrame:
    """Which unified records describe the same place, and which of them to keep."""
    return places.same_place_records(_materialised_merged(spark, data_dir), distance_km)


def split_labelled_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_sites(spark, data_dir).select(
        "source_rank", "record_no",
        F.when(F.col("is_carbon_gap"), F.lit("score")).otherwise(F.lit("train")).alias("role"),
        C.TARGET,
    )


def coverage_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        merged_sites(spark, data_dir)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("source_rank", "record_no", mercator_x("longitude").alias("x"),
                mercator_y("latitude").alias("y"), "data_source")
    )


# ---------------------------------------------------------------- point joins

def nearest_donor_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_donor_carbon(typed_sites(spark, data_dir))


def donor_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.donor_baseline_predictions(typed_sites(spark, data_dir))


def nearest_port_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_port_distance(typed_sites(spark, data_dir))


def neighbor_density_15km(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.neighbor_density(typed_sites(spark, data_dir))


def carbon_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon density and its standard error at every sea node of the ocean grid, from measured sites alone."""
    nodes = read_table(spark, data_dir, "ocean_grid").where(F.col("value").isNotNull()).select("latitude", "longitude").distinct()
    measured = merged_sites(spark, data_dir).where(~F.col("is_carbon_gap"))
    return surface.krige(nodes, measured.select("latitude", "longitude", "source_rank", "record_no", F.col(C.TARGET).alias("value")),
                         ["source_rank", "record_no"]).withColumnsRenamed(
        {"estimate": C.TARGET, "standard_error": "standard_error_gCm2"})


# ---------------------------------------------------------------- samples


def _materialised_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(merged_sites(spark, data_dir))


# ---------------------------------------------------------------- covariates

def trailing_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariates.trailing_station_means(
        read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "station_readings")
    )


def region_station_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariates.region_station_covariates(
        read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "station_readings")
    )


def grid_box_means(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = covariates.site_cells(typed_sites(spark, data_dir))
    return covariates.grid_box_means(cells, read_table(spark, data_dir, "ocean_grid")).drop("ki", "kj")


def site_ocean_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    out = covariates.site_ocean_covariates(
        merged_sites(spark, data_dir),
        read_table(spark, data_dir, "ocean_grid"),
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "station_readings"),
    )
    return out.select("source_rank", "record_no", "sea_surface_temperature_c", "sea_surface_salinity_pss",
                      "buoy_temperature_c", "buoy_salinity_pss")


def parse_covariate_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariates.parse_covariate_cache(read_table(spark, data_dir, "covariate_cache"))


def covariate_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariates.covariate_cache_misses(
        typed_sites(spark, data_dir), read_table(spark, data_dir, "covariate_cache")
    )


def refresh_ocean_covariates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Computes what ``store`` lacks and adds it; a new store, the default, begins with the landed lookup."""
    store = store or f"{run_dir(spark, 'refresh_ocean_covariates')}/store"
    if not is_folder(spark, store):
        read_table(spark, data_dir, "covariate_cache").write.parquet(store)
    out = covariates.refresh_ocean_covariates(
        typed_sites(spark, data_dir), read_table(spark, data_dir, "ocean_grid"), store
    )
    return _write_and_read(out, f"{run_dir(spark, 'refresh_ocean_covariates')}/result")


# ---------------------------------------------------------------- polygons

def normalize_polygon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.normalize_polygon_features(
        read_table(spark, data_dir, "habitat_polygons"), read_table(spark, data_dir, "sediment_polygons"))


def polygons_to_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.polygons_to_mercator(
        read_table(spark, data_dir, "habitat_polygons"), read_table(spark, data_dir, "sediment_polygons"))


def polygon_centroid_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.polygon_centroid_area(read_table(spark, data_dir, "habitat_polygons")).select(
        "feature_no", "mercator_area_m2", "latitude", "longitude", "habitat_area_ha")


def recode_sediment_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.recode_sediment_classes(read_table(spark, data_dir, "sediment_polygons"))


def nearest_sediment_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.nearest_sediment_polygon(
        read_table(spark, data_dir, "habitat_polygons"), read_table(spark, data_dir, "sediment_polygons"))


def sequential_polygon_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.sequential_polygon_ids(read_table(spark, data_dir, "habitat_polygons"))


# ---------------------------------------------------------------- diagnostics of the stand-in predictions

def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(spatial.donor_baseline_predictions(typed_sites(spark, data_dir)))


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.regression_metrics(_baseline(spark, data_dir))


# ---------------------------------------------------------------- features

def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_long(typed_sites(spark, data_dir).transform(fuse.fill_unknown_sediment))


def _median_columns() -> list[str]:
    return ["latitude", "longitude", "measurement_depth_cm", "survey_year", "sequestration_rate_gCm2yr"]


def median_fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = _median_columns()
    return features.median_fill(typed_sites(spark, data_dir), cols).select("record_no", *cols, "filled_count")


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = _median_columns()
    return features.median_fill(typed_sites(spark, data_dir), cols, approximate=True).select(
        "record_no", *cols, "filled_count")


def spatial_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.spatial_clusters(typed_sites(spark, data_dir))


# ---------------------------------------------------------------- models on the seed records

def _training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(fuse.load_site_records(read_table(spark, data_dir, "site_records")))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = _training_frame(spark, data_dir)
    train = sites.where(~F.col("is_carbon_gap"))
    imp = models.Imputer.fit(train, models.BASIC_FEATURES)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               F.coalesce(F.col(f).cast("double"), F.lit(imp.medians[f])).alias("value"))
                      for f in imp.kept]).cast("array<struct<feature:string,value:double>>")  # empty without training rows
    return sites.select("record_no", (~F.col("is_carbon_gap")).alias("is_training"), F.explode(pairs).alias("_p")) \
        .select("record_no", "_p.feature", "_p.value", "is_training")


def _fit_on_seed(spark: SparkSession, data_dir: str, members: list[str]) -> DataFrame:
    sites = _training_frame(spark, data_dir)
    train = sites.where(~F.col("is_carbon_gap"))
    out, _, _ = models.fit_predict(train, sites, models.BASIC_FEATURES, C.TARGET, members, ["record_no"])
    return out


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _fit_on_seed(spark, data_dir, [models.FOREST])
    return out.select("record_no", F.col(f"pred_{models.FOREST}").alias("prediction"))


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [f"gbt_{p}" for p in models.GBT_PRESETS]
    out = cut_lineage(_fit_on_seed(spark, data_dir, names))
    parts = [out.select(F.lit(p).alias("preset"), "record_no", F.col(f"pred_gbt_{p}").alias("prediction"))
             for p in models.GBT_PRESETS]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    members = models.ENSEMBLE
    out = _fit_on_seed(spark, data_dir, members)
    return out.select("record_no", models.mean_of([f"pred_{m}" for m in members]).alias("prediction"),
                      F.lit(len(members)).cast("int").alias("member_count"))


def cross_val_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = _training_frame(spark, data_dir).where(~F.col("is_carbon_gap"))
    out = models.cross_val_predict(sites, "record_no", models.BASIC_FEATURES, C.TARGET, [models.FOREST], k=5)
    return out.select("record_no", "fold", "actual", F.col(f"pred_{models.FOREST}").alias("prediction"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = _training_frame(spark, data_dir).where(~F.col("is_carbon_gap"))
    return models.feature_importance(sites, models.BASIC_FEATURES, C.TARGET)


# ---------------------------------------------------------------- streaming

def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings as a stream; the table may be a single file or a folder of files."""
    schema, table = read_table(spark, data_dir, "station_readings").schema, f"{data_dir.rstrip('/')}/station_readings.parquet"
    if is_folder(spark, table):
        return readings.telemetry_stream(spark, table, schema)
    return readings.telemetry_stream(spark, data_dir.rstrip("/"), schema, file_glob="station_readings.parquet")


def ingest_station_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingests new readings into ``out_dir`` and resumes there when called again; by default a fresh folder."""
    return readings.ingest_station_readings(
        spark, _telemetry(spark, data_dir), read_table(spark, data_dir, "stations"),
        out_dir or run_dir(spark, "ingest_station_readings"))


def stream_station_daily_means(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily means of all readings so far; resumes in ``out_dir`` when called again, by default a fresh folder."""
    return readings.stream_station_daily_means(
        spark, _telemetry(spark, data_dir), read_table(spark, data_dir, "stations"),
        out_dir or run_dir(spark, "stream_station_daily_means"))


def screen_station_faults(spark: SparkSession, data_dir: str, allowed: float = 10.0) -> DataFrame:
    """Yearly means of each station without its sensor faults; the faulty readings get a table of their own."""
    out = run_dir(spark, "screen_station_faults")
    marked = screening.mark_faults(ingest_station_readings(spark, data_dir, f"{out}/ingest"), allowed)
    marked.where("is_faulty").select("station", "time", "measure", "value").write.parquet(f"{out}/faulty_readings")
    return screening.faults_by_year(marked)


def trailing_means_by_month(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The station drivers as they stood at the start of every month: means over the 365 days before.

    Shows how much the temperature and salinity behind a prediction depend on
    the chosen instant. ``store`` keeps daily sums between calls, which then
    read new readings only; by default it is a fresh folder.
    """
    store = store or run_dir(spark, "trailing_means_by_month")
    daily_sums.update_daily_sums(spark, _telemetry(spark, data_dir), store)
    return daily_sums.trailing_means(spark, read_table(spark, data_dir, "stations"), store, daily_sums.month_starts(spark, store))


# ---------------------------------------------------------------- composite jobs

def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def polygons_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy site rows; the unified table with them appended at rank 2 is written too."""
    seed = typed_sites(spark, data_dir)
    proxies = cut_lineage(jobs.polygons_to_sites(
        read_table(spark, data_dir, "habitat_polygons"), read_table(spark, data_dir, "sediment_polygons"), seed))
    unified = fuse.merge_site_sources(
        read_table(spark, data_dir, "site_records"), read_table(spark, data_dir, "core_surveys"),
        read_table(spark, data_dir, "carbon_surveys"),
        extra=[(C.RANK_POLYGONS, jobs.proxy_site_frame(proxies))],
    )
    unified.write.parquet(f"{run_dir(spark, 'polygons_to_sites')}/unified_sites")
    return proxies.drop("record_no")


def habitat_carbon_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hectares and tonnes of carbon per habitat layer."""
    return jobs.habitat_carbon_stock(read_table(spark, data_dir, "habitat_polygons"), typed_sites(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["stations", "station_readings", "ocean_grid", "covariate_cache"])
    store = f"{run_dir(spark, 'build_feature_table')}/covariate_store"
    t["covariate_cache"].write.parquet(store)
    table = jobs.build_feature_table(cut_lineage(merged_sites(spark, data_dir)), t["stations"],
                                     t["station_readings"], t["ocean_grid"], store)
    return table.select("source_rank", "record_no", "site_id", "is_carbon_gap", C.TARGET,
                        *features.select_features(table))


def fill_carbon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["site_records", "core_surveys", "carbon_surveys", "habitat_polygons", "sediment_polygons",
             "grain_samples", "isotope_samples", "stations", "station_readings", "ocean_grid", "covariate_cache"]
    return jobs.fill_carbon_gaps(spark, _tables(spark, data_dir, names), run_dir(spark, "fill_carbon_gaps"))


def filled_carbon_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the fill job and sums up its published table by region."""
    return jobs.carbon_by_region(fill_carbon_gaps(spark, data_dir))


def audit_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published driver of every unified site, with where its value comes from."""
    names = ["grain_samples", "isotope_samples", "stations", "station_readings", "ocean_grid"]
    return jobs.audit_filled_values(_materialised_merged(spark, data_dir), *_tables(spark, data_dir, names).values())


def diagnostic_figures_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.diagnostic_figures_data(_materialised_merged(spark, data_dir), run_dir(spark, "diagnostic_figures_data"))
