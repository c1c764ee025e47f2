"""Composite jobs: polygon proxy sites, the feature table, gap prediction,
model evaluation and the whole fill job from raw sources to a published CSV.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators import covariates, features, fuse, models, polygons, quality, samples, spatial, stats
from tidemark.operators.nearest import nearest_neighbour
from tidemark.session import cut_lineage
from tidemark.sources.csv import read_csv, read_survey_csv, write_csv
from tidemark.sources.geojson import read_feature_collections

KEY = "site_key"
_RANK_SCALE = 1_000_000_000_000


def with_site_key(sites: DataFrame) -> DataFrame:
    """A single BIGINT key for (source_rank, record_no) of the unified table."""
    return sites.withColumn(KEY, F.col("source_rank").cast("long") * _RANK_SCALE + F.col("record_no"))


# ---------------------------------------------------------------- polygons to proxy sites

def valued_polygons(habitat: DataFrame, seed_typed: DataFrame, donor_habitat: str = "eelgrass") -> DataFrame:
    """Habitat polygons with nonzero area, each with the carbon value of a donor.

    The donor is the measured seed site of ``donor_habitat`` nearest to the
    centroid by great circle (ties to the lowest record number).
    """
    cents = cut_lineage(polygons.polygon_centroid_area(habitat).where(F.col("mercator_area_m2") != 0))
    donors = seed_typed.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col(C.TARGET).isNotNull()
        & (F.col("habitat_type") == F.lit(donor_habitat))
    ).select(F.col("record_no").alias("donor_record_no"), F.col(C.TARGET).alias("donor_value"),
             F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    located = cents.where(F.col("latitude").isNotNull()).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    best = nearest_neighbour(located, donors, "donor_record_no", ["donor_value"], C.EARTH_RADIUS_KM)
    same_point = (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lon"))
    return cents.join(best, same_point, "left").select(*cents.columns, "donor_value")


def polygons_to_sites(habitat: DataFrame, sediment: DataFrame, seed_typed: DataFrame,
                      donor_habitat: str = "eelgrass") -> DataFrame:
    """Proxy site rows for ``valued_polygons``.

    Ids follow (layer, feature_index) order; the centroid and hectares come
    from the polygon and the sediment class from the nearest seabed polygon.
    """
    cents = cut_lineage(valued_polygons(habitat, seed_typed, donor_habitat))
    ranked = polygons.dense_ordinal(cents.select("feature_no", "layer", "feature_index"),
                                    ["layer", "feature_index", "feature_no"])
    sed = polygons.nearest_sediment_polygon(habitat, sediment, cents).select(
        "feature_no", F.col("sediment_type").alias("_sed"))
    d = C.POLYGON_SITE_DEFAULTS
    return (
        cents.join(ranked.select("feature_no", "ordinal"), "feature_no")
        .join(sed, "feature_no", "left")
        .select(
            polygons.site_ids(F.col("ordinal")).alias("site_id"),
            F.concat(F.lit(C.POLYGON_SITE_NAME_PREFIX), F.col("ordinal").cast("string")).alias("site_name"),
            "latitude", "longitude", "habitat_area_ha",
            F.coalesce("_sed", F.lit("unknown")).alias("sediment_type"),
            F.col("donor_value").alias(C.TARGET),
            F.lit(d["region"]).alias("region"), F.lit(d["habitat_type"]).alias("habitat_type"),
            F.lit(d["survey_year"]).cast("bigint").alias("survey_year"),
            F.lit(d["access_type"]).alias("access_type"), F.lit(True).alias("is_proxy"),
            F.col("ordinal").alias("record_no"),
        )
    )


def habitat_carbon_stock(habitat: DataFrame, seed_typed: DataFrame) -> DataFrame:
    """Area and carbon of the mapped habitat per layer, in hectares and tonnes.

    Layers without stored areas go by the Web Mercator area, which the squared
    cosine of the latitude brings back to the ground.
    """
    stored = F.count(polygons.feature_property(habitat, polygons.AREA_NAMES, "double")) > 0
    layers = habitat.groupBy("layer").agg(stored.alias("_stored"))
    shrink = F.when(F.col("_stored"), F.lit(1.0)).otherwise(F.pow(F.cos(F.radians("latitude")), F.lit(2)))
    area = F.col("habitat_area_ha") * shrink
    return (
        valued_polygons(habitat, seed_typed)
        .join(layers, "layer")
        .select("layer", area.alias("area_ha"), (area * F.col("donor_value") / 100).alias("carbon_t"))
        .groupBy("layer")
        .agg(F.count(F.lit(1)).alias("n_polygons"), F.count("carbon_t").alias("n_valued"),
             F.sum("area_ha").alias("area_ha"), F.sum("carbon_t").alias("carbon_t"))
    )


def proxy_site_frame(
    proxies: DataFrame,
    data_source: str = C.POLYGON_SITE_DEFAULTS["data_source"],
    notes: str = C.POLYGON_SITE_DEFAULTS["notes"],
) -> DataFrame:
    """Proxy rows in the site schema, ready for the union at source rank 2."""
    return proxies.withColumns({
        "sequestration_rate_gCm2yr": F.lit(None).cast("double"),
        "measurement_depth_cm": F.lit(None).cast("bigint"),
        "data_source": F.lit(data_source),
        "notes": F.lit(notes),
    })


# ---------------------------------------------------------------- delivered files to sites

SURVEY_COLUMNS = {
    "site_records": ["record_no", *C.SITE_COLUMN_NAMES],
    "core_surveys": ["record_no", "Ecosystem", *(c for c in C.SITE_COLUMN_NAMES if c not in (
        "habitat_type", "sediment_type", "sequestration_rate_gCm2yr", "access_type"))],
    "carbon_surveys": ["record_no", *(c for c in C.SITE_COLUMN_NAMES if c != "data_source")],
}


def sites_from_files(spark: SparkSession, paths: dict[str, str], out_dir: str, layer: str = r"([^/]+)$") -> DataFrame:
    """The unified site table from the files that sources deliver, polygon sites included.

    ``paths`` names the files or folders of ``site_records``, ``core_surveys``
    and ``carbon_surveys`` (CSV) and of ``habitat_polygons`` and
    ``sediment_polygons`` (GeoJSON, whose layers ``layer`` names within their
    paths). Polygon sites join between seed and surveys, before the latest record
    of each site is kept. The table is written below ``out_dir``, beside rows that
    no reader could take (``rejected``) and the range, vocabulary and unique-id
    checks ``before`` and ``after`` the merge.
    """
    surveys = {}
    for name, columns in SURVEY_COLUMNS.items():
        rows, rejected = read_survey_csv(spark, paths[name], columns)
        rejected.write.parquet(f"{out_dir}/rejected/{name}")
        surveys[name] = rows.withColumn("record_no", F.col("record_no").try_cast("bigint"))
    habitat, sediment = (read_feature_collections(spark, paths[x], layer) for x in ("habitat_polygons", "sediment_polygons"))
    seed = cut_lineage(fuse.typed_site_records(surveys["site_records"]))
    _write_checks(seed, f"{out_dir}/checks/before")
    proxies = cut_lineage(polygons_to_sites(cut_lineage(habitat), cut_lineage(sediment), seed)).drop("is_proxy")
    proxies = proxy_site_frame(proxies, "habitat polygons", C.CARBON_GAP_TOKEN.rstrip(":"))
    merged = fuse.merge_site_sources(*surveys.values(), extra=[(C.RANK_POLYGONS, proxies)])
    merged.write.parquet(f"{out_dir}/sites")
    merged = spark.read.parquet(f"{out_dir}/sites")
    _write_checks(merged, f"{out_dir}/checks/after")
    return merged


def _write_checks(sites: DataFrame, folder: str) -> None:
    quality.check_value_ranges(sites).write.parquet(f"{folder}/ranges")
    quality.check_domains(sites).write.parquet(f"{folder}/domains")
    quality.check_duplicate_ids(sites).write.parquet(f"{folder}/duplicates")


# ---------------------------------------------------------------- feature table

def build_feature_table(
    sites: DataFrame,
    stations: DataFrame | None = None,
    readings: DataFrame | None = None,
    grid: DataFrame | None = None,
    cache_store: str | None = None,
    as_of: str = C.DEFAULT_AS_OF,
    fill_features: bool = True,
) -> DataFrame:
    """The model-ready site table, in dependency order.

    Indicators first; depth and year medians; port distance and stress index;
    sea-surface covariates (from the incremental store when given, else the
    grid directly) and station values filled from the grid; neighbour density
    and clusters on the original coordinates; then medians of the late
    columns. Covariate inputs that are absent leave their columns NULL. Models
    learn medians from their own training rows: for them, ``fill_features=False``
    leaves the late columns as they are.
    """
    df = with_site_key(sites)
    df = features.one_hot_sparse(df)
    df = features.median_fill(df, features.EARLY_MEDIAN_COLUMNS).drop("filled_count")
    df = df.withColumns(spatial.port_columns())
    if grid is not None and cache_store is not None:
        cov = covariates.refresh_ocean_covariates(
            df.select(F.col(KEY).alias("record_no"), "latitude", "longitude"), grid, cache_store
        ).select(F.col("record_no").alias(KEY), "sea_surface_temperature_c", "sea_surface_salinity_pss")
        df = df.join(cov, KEY, "left")
    elif grid is not None:
        box = covariates.grid_box_means(covariates.site_cells(df), grid).select(
            "ki", "kj", F.col("sst").alias("sea_surface_temperature_c"), F.col("sss").alias("sea_surface_salinity_pss"))
        ki, kj = covariates.cell_keys("latitude", "longitude")
        df = df.withColumns({"ki": ki, "kj": kj}).join(box, ["ki", "kj"], "left").drop("ki", "kj")
    else:
        df = df.withColumns({"sea_surface_temperature_c": F.lit(None).cast("double"),
                             "sea_surface_salinity_pss": F.lit(None).cast("double")})
    if stations is not None and readings is not None:
        st = covariates.region_station_covariates(stations, readings, as_of).select(
            F.col("region").alias("_st_region"), F.col("buoy_temperature_c").alias("_st_t"),
            F.col("buoy_salinity_pss").alias("_st_s"))
        df = df.join(F.broadcast(st), F.col("region") == F.col("_st_region"), "left").withColumns({
            "buoy_temperature_c": F.coalesce("_st_t", "sea_surface_temperature_c"),
            "buoy_salinity_pss": F.coalesce("_st_s", "sea_surface_salinity_pss"),
        }).drop("_st_region", "_st_t", "_st_s")
    else:
        df = df.withColumns({"buoy_temperature_c": F.col("sea_surface_temperature_c"),
                             "buoy_salinity_pss": F.col("sea_surface_salinity_pss")})
    df = cut_lineage(df)
    dens = spatial.neighbor_density(df, key=KEY)
    clusters = features.spatial_clusters(df, key=KEY)
    df = df.join(dens, KEY, "left").join(clusters, KEY, "left")
    for c in ["habitat_area_ha", "percent_fines", "percent_oc", "d13C", "d15N"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    # Medians read the table before it is written, and would count all neighbours once more.
    df = cut_lineage(features.cluster_indicators(df))
    return cut_lineage(fill_late_features(df)) if fill_features else df


def fill_late_features(df: DataFrame) -> DataFrame:
    """The feature table with the medians of all its rows in the late columns."""
    return features.median_fill(df, features.LATE_MEDIAN_COLUMNS).drop("filled_count")


def measured_sites(table: DataFrame, train_on_proxies: bool = False) -> DataFrame:
    """Rows that models may learn from: measured, and not copied from a donor unless asked for."""
    rows = table.where(~F.col("is_carbon_gap") & F.col(C.TARGET).isNotNull())
    if "is_proxy" in table.columns and not train_on_proxies:
        rows = rows.where(~F.coalesce(F.col("is_proxy"), F.lit(False)))
    return rows


# ---------------------------------------------------------------- prediction and evaluation

def predict_gaps(table: DataFrame, members: list[str] | None = None, train_on_proxies: bool = False) -> DataFrame:
    """Fits the ensemble on non-gap rows and adds ``predicted_carbon_density_gCm2``
    for gap rows (NULL elsewhere, and everywhere without training rows) and
    ``carbon_density_gCm2_final``. A model that cannot be fitted raises."""
    members = members or models.ENSEMBLE
    feats = features.select_features(table)
    train = measured_sites(table, train_on_proxies)
    score = table.where(F.col("is_carbon_gap"))
    try:
        pred, _, _ = models.fit_predict(train, score, feats, C.TARGET, members, [KEY])
        pred = pred.select(KEY, models.mean_of([f"pred_{m}" for m in members]).alias("predicted_carbon_density_gCm2"))
    except models.NoTrainingRows:
        pred = score.select(KEY, F.lit(None).cast("double").alias("predicted_carbon_density_gCm2"))
    return table.join(pred, KEY, "left").withColumn(
        "carbon_density_gCm2_final", F.coalesce(F.col(C.TARGET), F.col("predicted_carbon_density_gCm2")))


#: Fewer measured rows than this can't tell how far a model's predictions are off.
CALIBRATION_ROWS = 100


def error_bounds(error: str, level: float, usual: float = 0.9) -> Column:
    """An aggregate with ``low`` and ``high``, between which a share ``level`` of the errors lies.

    Carbon densities have a long upper tail, so equal tails would waste width.
    The tails are cut in the proportion that gives the narrowest bounds at the
    ``usual`` level. As that doesn't depend on ``level``, bounds of a higher
    level always enclose those of a lower one.
    """
    below = [i / 20 for i in range(21)]
    ends = [min(1.0, start + share * (1 - x)) for x in (usual, level) for start in (0.0, x) for share in below]
    at, n = F.percentile_approx(error, ends, 100_000), len(below)
    return F.array_min(F.array(*[
        F.struct((at[n + i] - at[i]).alias("width"), at[2 * n + i].alias("low"), at[3 * n + i].alias("high")) for i in range(n)]))


def carbon_intervals(
    table: DataFrame, level: float = 0.9, members: list[str] | None = None, k: int = 4, train_on_proxies: bool = False
) -> DataFrame:
    """The rows of ``table`` with ``predicted_carbon_density_gCm2`` and the interval that holds the true value at ``level``.

    Measured rows fall into ``k`` folds. For every pair of folds the ensemble
    learns from the others; its errors on one fold of the pair calibrate the
    intervals of the other fold, so that nothing about a measured row's interval
    comes from its own carbon density. Bounds are quantiles of the errors that are left
    after a line from predictions to true values. Gap rows are predicted by an ensemble
    fitted on all measured rows and go by the errors of all folds. Habitats with
    ``CALIBRATION_ROWS`` errors have bounds of their own.

    With fewer measured rows than that, a measured row gets mean, least and
    greatest density of the others, and a gap's interval spans all of them. With
    fewer than two, all three columns are NULL.
    """
    members, feats = members or models.ENSEMBLE, features.select_features(table)
    known = measured_sites(table, train_on_proxies)
    few = known.select(KEY, C.TARGET).limit(CALIBRATION_ROWS).collect()
    result = ["predicted_carbon_density_gCm2", "lower_gCm2", "upper_gCm2"]
    if len(few) < 2:
        return table.withColumns({c: F.lit(None).cast("double") for c in result})
    vote = models.mean_of([f"pred_{m}" for m in members]).alias("predicted_carbon_density_gCm2")
    pairs_of_folds = list(combinations(range(k), 2))
    ensembles = len(pairs_of_folds) + 1  # the gaps have one of their own

    def predicted_gaps() -> DataFrame:
        gaps = table.join(known.select(KEY), KEY, "left_anti")
        try:
            return models.fit_predict(
                known, gaps, feats, C.TARGET, members, [KEY, "habitat_type"], ensembles)[0].select(KEY, "habitat_type", vote)
        except models.NoTrainingRows:
            return gaps.select(KEY, "habitat_type", F.lit(None).cast("double").alias("predicted_carbon_density_gCm2"))

    if len(few) < CALIBRATION_ROWS:
        rows, values = [], [r[C.TARGET] for r in few]
        for i, r in enumerate(few):
            others = values[:i] + values[i + 1 :]
            low, high = min(others), max(others)
            rows.append((r[KEY], min(max(low, sum(others) / len(others)), high), low, high))
        own = table.sparkSession.createDataFrame(rows, table.select(KEY, *[F.lit(0.0).alias(c) for c in result]).schema)
        value = F.coalesce("predicted_carbon_density_gCm2", F.lit(sum(values) / len(values)))
        gaps = predicted_gaps().select(KEY, value.alias(result[0]), F.least(value, F.lit(min(values))).alias(result[1]),
                           F.greatest(value, F.lit(max(values))).alias(result[2]))
        return table.join(own.unionByName(gaps), KEY)

    folded = cut_lineage(models.assign_folds(known, KEY, k)[0])

    def held_out(pair: tuple[int, int]) -> DataFrame:
        inside = F.col("fold").isin(*pair)
        pred, _, _ = models.fit_predict(
            folded.where(~inside), folded.where(inside), feats, C.TARGET, members, [KEY, "habitat_type", "fold", C.TARGET],
            ensembles)
        return pred.select(KEY, "habitat_type", "fold", (F.lit(sum(pair)) - F.col("fold")).alias("calibrates"), C.TARGET, vote)

    with ThreadPoolExecutor(max_workers=models.MAX_PARALLEL_FITS) as pool:
        gaps = pool.submit(predicted_gaps)
        held = cut_lineage(reduce(DataFrame.unionByName, pool.map(held_out, pairs_of_folds)))
    # Gaps count as one more fold, which every error calibrates.
    pairs = held.withColumn("fold", F.explode(F.array("calibrates", F.lit(k))))
    # Predictions for unseen sites scatter more than the truth that they tell; the line through both evens that out.
    lines = cut_lineage(pairs.groupBy("fold").agg(
        F.coalesce(F.regr_slope(C.TARGET, result[0]), F.lit(0.0)).alias("_slope"),
        F.coalesce(F.regr_intercept(C.TARGET, result[0]), F.avg(C.TARGET)).alias("_start")))
    centre = F.col("_start") + F.col("_slope") * F.col(result[0])
    errors = pairs.join(lines, "fold").select("fold", "habitat_type", (F.col(C.TARGET) - centre).alias("error"))
    bounds = error_bounds("error", level)
    overall = errors.groupBy("fold").agg(bounds.alias("_all"))
    own = errors.groupBy("fold", "habitat_type").agg(bounds.alias("_own"), F.count(F.lit(1)).alias("_n"))
    own = own.where(F.col("_n") >= CALIBRATION_ROWS).drop("_n")
    predicted = held.groupBy(KEY, "habitat_type", "fold").agg(F.avg(result[0]).alias(result[0]))
    predicted = predicted.unionByName(gaps.result().withColumn("fold", F.lit(k)))
    error = F.coalesce("_own", "_all")
    intervals = predicted.join(lines, "fold").join(overall, "fold").join(own, ["fold", "habitat_type"], "left").select(
        KEY, result[0], F.least(result[0], centre + error["low"]).alias(result[1]),
        F.greatest(result[0], centre + error["high"]).alias(result[2]))
    return table.join(intervals, KEY)


HELPER_COLUMNS = ("predicted_carbon_density_gCm2", "percent_fines_tier", "percent_oc_tier", "isotope_matched", KEY)


def published_columns(df: DataFrame) -> list[str]:
    """The filled table without categorical indicator families, helper columns or the raw prediction."""
    drop_prefixes = ("region_", "habitat_type_", "sediment_type_")
    return [c for c in df.columns
            if not c.startswith(drop_prefixes) and c not in HELPER_COLUMNS]


def evaluate_models(
    table: DataFrame, suite: list[str] | None = None, k: int | None = 5, train_on_proxies: bool = False
) -> DataFrame:
    """Out-of-fold RMSE and R^2 per model of the suite plus their mean, ranked by R^2.

    A model that fails in a fold has no metrics; the mean goes by the others.
    """
    suite = suite or models.SUITE
    spark = table.sparkSession
    feats = features.select_features(table)
    labelled = measured_sites(table, train_on_proxies)
    oof = cut_lineage(models.cross_val_predict(labelled, KEY, feats, C.TARGET, suite, k, skip_failures=True))
    if oof.isEmpty():
        return spark.createDataFrame([], "model STRING, rmse DOUBLE, r2 DOUBLE, n BIGINT, rank INT")
    names = suite + ["mean"]
    held = oof.agg(F.count(F.lit(1)).alias("n"), *[F.count(f"pred_{m}").alias(m) for m in suite]).first()
    n = held["n"]
    whole = [f"pred_{m}" for m in suite if held[m] == n]
    oof = oof.withColumn("pred_mean", models.mean_of(whole) if whole else F.lit(None).cast("double"))
    rows = []
    for m in names:
        r = models.regression_metrics(oof.select("actual", F.col(f"pred_{m}").alias("prediction"))).first()
        ok = r["n"] == n
        rows.append((m, r["rmse"] if ok else None, r["r2"] if ok else None, n))
    df = spark.createDataFrame(rows, "model STRING, rmse DOUBLE, r2 DOUBLE, n BIGINT")
    from pyspark.sql import Window
    # One row per model: a tiny ranking.
    w = Window.orderBy(F.desc_nulls_last("r2"), F.asc("model"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def fill_carbon_gaps(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    train_on_proxies: bool = False,
) -> DataFrame:
    """Raw sources to the published, gap-filled site table (headed CSV in ``out_dir``).

    Seed records are typed and checked, habitat polygons become proxy sites
    (source rank 2), the two surveys are adapted, all are fused with the later
    source winning per site id, samples and covariates are attached, the
    ensemble predicts the gaps, and the table is written as CSV and read back.
    """
    seed = fuse.typed_site_records(tables["site_records"])
    for name, check in (("ranges", quality.check_value_ranges(seed)),
                        ("required_and_format", quality.check_required_and_format(seed)),
                        ("domains", quality.check_domains(tables["site_records"])),
                        ("duplicates", quality.check_duplicate_ids(seed))):
        check.write.mode("overwrite").parquet(f"{out_dir}/checks/{name}")
    proxies = cut_lineage(polygons_to_sites(tables["habitat_polygons"], tables["sediment_polygons"], seed))
    merged = fuse.merge_site_sources(
        tables["site_records"], tables["core_surveys"], tables["carbon_surveys"],
        extra=[(C.RANK_POLYGONS, proxy_site_frame(proxies))],
    )
    merged = cut_lineage(merged.withColumn("is_proxy", F.coalesce(F.col("is_proxy"), F.lit(False))))
    enriched = cut_lineage(samples.enrich_sample_measures(merged, tables["grain_samples"], tables["isotope_samples"]))
    store = f"{out_dir}/covariate_store"
    tables["covariate_cache"].write.mode("overwrite").parquet(store)
    table = build_feature_table(enriched, tables["stations"], tables["station_readings"],
                                tables["ocean_grid"], store, fill_features=False)
    filled = fill_late_features(predict_gaps(table, train_on_proxies=train_on_proxies))
    published = filled.select(*published_columns(filled))
    write_csv(published, f"{out_dir}/filled_csv")
    return read_csv(spark, f"{out_dir}/filled_csv", published.schema)


# Origin of each published driver before medians fill the rest: a fixed one, or the column that tells it.
_FIXED_ORIGINS = {
    "latitude": "own", "longitude": "own", "measurement_depth_cm": "own", "survey_year": "own",
    "anthropogenic_stress_index": "own", "neighbor_density_15km": "own",
    "sea_surface_temperature_c": "grid", "sea_surface_salinity_pss": "grid",
}
_STATION_MEASURES = ("buoy_temperature_c", "buoy_salinity_pss")


def audit_filled_values(
    merged: DataFrame, grain: DataFrame, isotopes: DataFrame, stations: DataFrame, readings: DataFrame, grid: DataFrame,
    as_of: str = C.DEFAULT_AS_OF,
) -> DataFrame:
    """(source_rank, record_no, measure, value, origin) for the fourteen numeric drivers of every site.

    Every step that fills a value also says so: a driver is the site's ``own``,
    from its samples (``site``) or a fallback (``region``, ``default``,
    ``mean``), from the sea-surface ``grid`` or a ``station``, or the column's
    ``median``, which only ever fills what all others left empty. Station values
    get no median; what is still NULL is ``missing``.
    """
    sites = samples.enrich_sample_measures(with_site_key(merged), grain, isotopes)
    sites = covariates.site_ocean_covariates(sites, grid, stations, readings, as_of).withColumns(spatial.port_columns())
    sites = cut_lineage(sites)
    sites = cut_lineage(sites.join(spatial.neighbor_density(sites, key=KEY), KEY, "left"))
    origins = {m: F.lit(origin) for m, origin in _FIXED_ORIGINS.items()}
    for m in samples.MEASURES:
        origins[m] = F.when(F.col(f"{m}_tier") == "column_mean", "mean").otherwise(F.col(f"{m}_tier"))
    for m in ("d13C", "d15N"):
        origins[m] = F.when(F.col("isotope_matched"), "site").otherwise("mean")
    medians = stats.median_map(stats.exact_medians(sites, list(origins)))
    drivers = []
    for m in [*origins, *_STATION_MEASURES]:
        value, median = F.col(m).cast("double"), F.lit(medians.get(m)).cast("double")
        origin = origins.get(m, F.col(f"{m}_origin") if m in _STATION_MEASURES else None)
        drivers.append(F.struct(
            F.lit(m).alias("measure"), F.coalesce(value, median).alias("value"),
            F.when(value.isNotNull(), origin).when(median.isNotNull(), "median").otherwise("missing").alias("origin")))
    return sites.select("source_rank", "record_no", F.explode(F.array(*drivers)).alias("_d")).select(
        "source_rank", "record_no", "_d.*")


def carbon_by_region(filled: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """The gap analysis after filling: one row per region with its measured, copied and predicted sites.

    A site with a stored value is a proxy when a polygon site copied it, else
    measured; one without is predicted.
    """
    regions = regions or C.REGIONS
    stored = F.col(C.TARGET).isNotNull()
    proxy = F.coalesce(F.col("is_proxy"), F.lit(False))
    final = F.col("carbon_density_gCm2_final")
    counts = filled.where(F.col("region").isin(*regions)).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_sites"), F.count_if(stored & ~proxy).alias("n_measured"),
        F.count_if(stored & proxy).alias("n_proxy"), F.count_if(~stored).alias("n_predicted"),
        F.avg(F.when(stored & ~proxy, F.col(C.TARGET))).alias("mean_measured"),
        F.avg(F.when(~stored, final)).alias("mean_predicted"), F.avg(final).alias("mean_final"),
    )
    listed = filled.sparkSession.createDataFrame([(r,) for r in regions], "region string")
    return listed.join(counts, "region", "left").fillna(0, ["n_sites", "n_measured", "n_proxy", "n_predicted"])


def unseen_region_errors(table: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Errors of a forest that predicts each region's measured sites from those of all other regions.

    ``baseline_rmse`` is the error of the other regions' mean. Regions without
    measured sites are left out; errors are NULL when there are none elsewhere.
    """
    labelled = cut_lineage(measured_sites(table))
    feats = features.select_features(table)
    regions = regions or C.REGIONS
    sizes = {r["region"]: r["count"] for r in labelled.where(F.col("region").isin(*regions)).groupBy("region").count().collect()}

    def errors(region: str) -> tuple:
        own = F.col("region").eqNullSafe(F.lit(region))
        train, held = labelled.where(~own), labelled.where(own)
        try:
            pred, _, _ = models.fit_predict(train, held, feats, C.TARGET, [models.FOREST], [KEY, C.TARGET], len(sizes))
        except models.NoTrainingRows:
            return region, sizes[region], None, None, None
        mean = train.agg(F.avg(C.TARGET).alias("m")).first()["m"]
        pred = cut_lineage(pred.select(F.col(C.TARGET).alias("actual"), F.col(f"pred_{models.FOREST}").alias("prediction")))
        own_errors = models.regression_metrics(pred).first()
        baseline = models.regression_metrics(pred.withColumn("prediction", F.lit(mean))).first()
        return region, sizes[region], own_errors["rmse"], own_errors["r2"], baseline["rmse"]

    with ThreadPoolExecutor(max_workers=len(regions)) as pool:
        rows = list(pool.map(errors, [r for r in regions if r in sizes]))
    return table.sparkSession.createDataFrame(rows, "region STRING, n BIGINT, rmse DOUBLE, r2 DOUBLE, baseline_rmse DOUBLE")


__all__ = ["polygons_to_sites", "build_feature_table", "predict_gaps", "evaluate_models", "fill_carbon_gaps"]


# ---------------------------------------------------------------- evaluation entry points

NOTEBOOK_PREFIXES = [
    "habitat_area_ha", "anthropogenic_stress_index", "percent_fines", "percent_oc", "d13C", "d15N",
    "sea_surface_temperature", "sea_surface_salinity", "buoy_temperature", "buoy_salinity",
    "neighbor_density_15km", "spatial_cluster_",
]
FIGURE_PREFIXES = [
    "latitude", "longitude", "anthropogenic_stress_index", "sea_surface_temperature_c",
    "sea_surface_salinity_pss", "neighbor_density_15km", "spatial_cluster_",
]


def notebook_evaluation(spark: SparkSession, filled_csv: str, schema, out_dir: str,
                        suite: list[str] | None = None, k: int | None = 5) -> DataFrame:
    """Second entry point: reads a published filled table, cross-validates a model
    suite on its measured rows and reports residuals and the top ten features.

    Returns the ranked metrics; residual summary, histogram, density and the
    top features are written under ``out_dir``.
    """
    from tidemark.operators import diagnostics

    suite = suite or models.SUITE
    table = with_site_key(read_csv(spark, filled_csv, schema))
    feats = features.select_features(table, NOTEBOOK_PREFIXES, excludes=["latitude", "longitude"])
    labelled = cut_lineage(table.where(~F.col("is_carbon_gap") & F.col(C.TARGET).isNotNull()))
    oof = cut_lineage(models.cross_val_predict(labelled, KEY, feats, C.TARGET, suite, k))
    oof = oof.withColumn("pred_vote", models.mean_of([f"pred_{m}" for m in suite]))
    rows = []
    for m in suite + ["vote"]:
        r = models.regression_metrics(oof.select("actual", F.col(f"pred_{m}").alias("prediction"))).first()
        rows.append((m, r["rmse"], r["r2"], r["n"]))
    metrics = spark.createDataFrame(rows, "model STRING, rmse DOUBLE, r2 DOUBLE, n BIGINT")
    resid = oof.select("actual", F.col("pred_vote").alias("prediction"),
                       (F.col("actual") - F.col("pred_vote")).alias("residual"))
    diagnostics.residual_summary(resid).write.mode("overwrite").parquet(f"{out_dir}/residual_summary")
    diagnostics.residual_histogram(resid).write.mode("overwrite").parquet(f"{out_dir}/residual_histogram")
    diagnostics.residual_density(resid).write.mode("overwrite").parquet(f"{out_dir}/residual_density")
    models.feature_importance(labelled, feats, C.TARGET).where(F.col("rank") <= 10) \
        .write.mode("overwrite").parquet(f"{out_dir}/top_features")
    from pyspark.sql import Window
    # One row per model: a tiny ranking.
    return metrics.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("r2"), F.asc("model"))).cast("int"))


def diagnostic_figures_data(merged: DataFrame, out_dir: str, k: int | None = 10) -> DataFrame:
    """Third entry point: the coverage-map table and out-of-fold diagnostics of
    measured eelgrass sites (the gap flag is ignored; features are median-filled
    before the split, as the figures do). ``k=None`` gives leave-one-out.

    Returns (site_key, actual, prediction, residual); the map table and the
    metrics, histogram and density are written under ``out_dir``.
    """
    from tidemark.functions import mercator_x, mercator_y
    from tidemark.operators import diagnostics

    located = merged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located.select("source_rank", "record_no", mercator_x("longitude").alias("x"), mercator_y("latitude").alias("y"),
                   "data_source").write.mode("overwrite").parquet(f"{out_dir}/map_points")
    table = build_feature_table(merged)
    rows = table.where((F.col("habitat_type") == F.lit("eelgrass")) & F.col(C.TARGET).isNotNull())
    feats = features.select_features(rows, FIGURE_PREFIXES, excludes=[])
    rows = cut_lineage(features.median_fill(rows, feats).drop("filled_count"))
    oof = models.cross_val_predict(rows, KEY, feats, C.TARGET, [models.FOREST], k)
    pred = cut_lineage(oof.select(KEY, "actual", F.col(f"pred_{models.FOREST}").alias("prediction"),
                                  (F.col("actual") - F.col(f"pred_{models.FOREST}")).alias("residual")))
    models.regression_metrics(pred).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    diagnostics.residual_histogram(pred).write.mode("overwrite").parquet(f"{out_dir}/residual_histogram")
    diagnostics.residual_density(pred).write.mode("overwrite").parquet(f"{out_dir}/residual_density")
    return pred
