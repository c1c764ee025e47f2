"""Exact and approximate medians for imputation, computed without gathering a column.

``F.median`` keeps every value of a group in one aggregation buffer, so a
large column would land in a single task. The exact median here is a
distributed selection instead: each pass counts values per bucket of the
current [lo, hi] range (a partial aggregate), keeps the bucket that holds the
wanted rank and narrows the range to that bucket's own min and max. Only the
small per-target state reaches the driver. Even counts average the two middle
ranks, as ``F.median`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.polygons import dense_ordinal
from tidemark.session import cut_lineage, materialize

_BUCKETS = 1024


def long_values(df: DataFrame, columns: list[str], groups: list[str] | None = None) -> DataFrame:
    """(groups..., feature, v) for the non-NULL, non-NaN values of ``columns``."""
    groups = groups or []
    if len(columns) == 1:
        single = df.select(*groups, F.lit(columns[0]).alias("feature"), F.col(columns[0]).cast("double").alias("v"))
        return single.where(F.col("v").isNotNull() & ~F.isnan("v"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])
    pairs = pairs.cast("array<struct<feature:string,v:double>>")  # without columns, too
    return (
        df.select(*groups, F.explode(pairs).alias("_kv"))
        .select(*groups, "_kv.feature", "_kv.v")
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )


def exact_medians(df: DataFrame, columns: list[str], groups: list[str] | None = None, stored: bool = False) -> DataFrame:
    """(groups..., feature, median) for every group and column holding a value.

    Every pass reads the values again, from a copy of their own unless ``df`` is
    ``stored``: a written table, or little work on top of one.
    """
    groups = groups or []
    keys = groups + ["feature"]
    spark = df.sparkSession
    values = long_values(df, columns, groups)
    if not stored:
        values = materialize(values, "median-values")
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).collect()
    # The middle ranks, one or two, share a range until a bucket's end parts them.
    targets = [{**{c: r[c] for c in keys}, "first": (r["n"] + 1) // 2, "last": r["n"] // 2 + 1, "lo": r["lo"], "hi": r["hi"]}
               for r in stats]
    schema = values.select(*keys).schema.add("first", "long").add("last", "long").add("lo", "double").add("hi", "double")
    done: list[dict] = []
    while True:
        open_ = [x for x in targets if x["lo"] != x["hi"]]
        done += [x for x in targets if x["lo"] == x["hi"]]
        if not open_:
            break
        state = spark.createDataFrame([tuple(x[f] for f in schema.fieldNames()) for x in open_], schema)
        # Both ends have buckets of their own, so every pass narrows the range, whatever the spread.
        width = F.col("hi") - F.col("lo")
        share = F.when(width < 1e300, (F.col("v") - F.col("lo")) / width).otherwise(
            (F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2))
        between = 1 + F.least(F.floor(F.nanvl(share, F.lit(0.0)) * _BUCKETS), F.lit(_BUCKETS - 1))
        bucket = F.when(F.col("v") == F.col("lo"), 0).when(F.col("v") == F.col("hi"), _BUCKETS + 1).otherwise(between)
        wanted = [*keys, "first", "last", "lo"]
        counted = (
            values.join(F.broadcast(state), keys)
            .where(F.col("v").between(F.col("lo"), F.col("hi")))
            .groupBy(*wanted, bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
        )
        w = Window.partitionBy(*wanted).orderBy("b")
        picked = (
            counted.withColumn("cum", F.sum("c").over(w))
            .withColumn("before", F.col("cum") - F.col("c"))
            .where((F.col("before") < F.col("last")) & (F.col("first") <= F.col("cum")))
            .select(*keys, (F.greatest("first", F.col("before") + 1) - F.col("before")).alias("first"),
                    (F.least("last", "cum") - F.col("before")).alias("last"),
                    F.col("bmin").alias("lo"), F.col("bmax").alias("hi"))
            .collect()
        )
        targets = [r.asDict() for r in picked]
    rows = {}
    for x in done:
        rows.setdefault(tuple(x[c] for c in keys), []).append(x["lo"])
    out = [key + (sum(vs) / len(vs),) for key, vs in rows.items()]
    out_schema = values.select(*keys).schema.add("median", "double")
    return spark.createDataFrame(out, out_schema)


def medians_without_own_fold(df: DataFrame, columns: list[str], fold: str) -> DataFrame:
    """(fold, feature, median): for every fold, the exact medians over the rows of all other folds.

    No row is copied to the folds that need it, so any number of folds is fine,
    down to one row each. Values are ranked once over all folds. The k-th value
    of the others then stands at rank k plus the number of the fold's own values
    with fewer than k others before them. Features without a value elsewhere are absent.
    """
    ranked = dense_ordinal(long_values(df, columns, [fold]), ["feature", "v", fold], "_at")
    sizes = ranked.groupBy("feature").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_all"))
    ranked = ranked.join(sizes, "feature").withColumn("_at", F.col("_at") - F.col("_first")).drop("_first")
    own = dense_ordinal(ranked.select("feature", fold, "_at"), ["feature", fold, "_at"], "_own")
    mine = own.groupBy("feature", fold).agg(F.min("_own").alias("_begin"), F.count(F.lit(1)).alias("_mine"))
    own = own.join(mine, ["feature", fold]).select(
        "feature", fold, (F.col("_at") - (F.col("_own") - F.col("_begin"))).alias("_others_before"))

    # Every fold needs every feature, also those of which it holds no value itself.
    folds = df.select(fold, F.explode(F.array(*map(F.lit, columns)).cast("array<string>")).alias("feature")).distinct()
    left = F.col("_all") - F.coalesce("_mine", F.lit(0))
    middle = F.array(F.floor((left - 1) / 2), F.floor(left / 2))
    wanted = folds.join(sizes.select("feature", "_all"), "feature").join(mine, ["feature", fold], "left").where(left > 0)
    wanted = cut_lineage(wanted.select("feature", fold, F.posexplode(middle).alias("_side", "_k")))
    passed = own.join(wanted, ["feature", fold]).where("_others_before <= _k").groupBy("feature", fold, "_side").agg(
        F.count(F.lit(1)).alias("_passed"))
    places = wanted.join(passed, ["feature", fold, "_side"], "left").select(
        "feature", fold, (F.col("_k") + F.coalesce("_passed", F.lit(0))).alias("_at"))
    return places.join(ranked.select("feature", "_at", "v"), ["feature", "_at"]).groupBy(fold, "feature").agg(
        F.avg("v").alias("median"))


def approx_medians(
    df: DataFrame, columns: list[str], groups: list[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """(groups..., feature, median) from ``percentile_approx``; rank error <= n / accuracy."""
    groups = groups or []
    return (
        long_values(df, columns, groups)
        .groupBy(*groups, "feature")
        .agg(F.percentile_approx("v", 0.5, accuracy).alias("median"))
    )


def fill_with_medians(df: DataFrame, columns: list[str], medians: dict[str, float | None]) -> DataFrame:
    """Replaces NULLs (and NaN) of each column by its median; adds ``filled_count``."""
    filled = F.lit(0)
    replaced = {}
    for c in columns:
        x = F.col(c).cast("double")
        missing = x.isNull() | F.isnan(x)
        m = medians.get(c)
        filled = filled + F.when(missing & F.lit(m is not None), F.lit(1)).otherwise(F.lit(0))
        replaced[c] = F.when(missing, F.lit(m).cast("double")).otherwise(x)
    # Count on the original values, then replace them all in one projection.
    return df.withColumn("filled_count", filled.cast("int")).withColumns(replaced)


def median_map(medians: DataFrame) -> dict[str, float]:
    return {r["feature"]: r["median"] for r in medians.collect()}
