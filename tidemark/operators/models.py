"""Regression models on MLlib: imputation, forests, boosted trees, voting and
out-of-fold evaluation.

Independent fits (members, presets, folds) are submitted from a bounded
thread pool so the scheduler runs their small jobs side by side.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators import stats
from tidemark.operators.features import LEVELS_SUFFIX
from tidemark.operators.polygons import dense_ordinal
from tidemark.session import cut_lineage

BASIC_FEATURES = ["latitude", "longitude", "measurement_depth_cm", "survey_year", "sequestration_rate_gCm2yr"]

FOREST = "forest"
GBT_PRESETS = {
    "deep": {"maxDepth": 6, "stepSize": 0.3},
    "leafy": {"maxDepth": 5, "stepSize": 0.1, "minInstancesPerNode": 20},
    "sampled": {"maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8},
}
SUITE = [FOREST, "gbt_deep", "gbt_leafy", "gbt_sampled"]
ENSEMBLE = [FOREST, "gbt_deep"]
MAX_PARALLEL_FITS = 16
#: Rows that a task of a boosted fit takes, about. Such a fit runs hundreds of short jobs, one after the other, and
#: each of them pays for all of its tasks.
BOOSTED_TASK_ROWS = 50_000
#: Rows that a task of a forest takes, about, once every core has a task of some forest.
FOREST_TASK_ROWS = 50_000
_FILLED = "_filled_"
log = logging.getLogger(__name__)


def estimator(name: str, features: str = "features", label: str = "label", prediction: str = "prediction",
              seed: int = C.SEED):
    """MLlib estimator for a member name: 'forest' or 'gbt_<preset>'."""
    if name == FOREST:
        # Rows keep their nodes, instead of finding them from the root of every tree in each pass.
        return RandomForestRegressor(
            numTrees=100, featureSubsetStrategy="all", maxDepth=12, minInstancesPerNode=1, seed=seed, cacheNodeIds=True,
            featuresCol=features, labelCol=label, predictionCol=prediction,
        )
    if name.startswith("gbt_") and name[4:] in GBT_PRESETS:
        return GBTRegressor(maxIter=100, lossType="squared", seed=seed, featuresCol=features, labelCol=label,
                            predictionCol=prediction, **GBT_PRESETS[name[4:]])
    raise ValueError(f"unknown model {name!r}")


def fit_member(name: str, rows: DataFrame, n: int, side_by_side: int = 1):
    """The member's model of ``rows`` (label, features), of which there are about ``n``.

    Every task of a forest sends histograms of all nodes of all trees, however few
    rows it has. So a forest takes no more tasks than its rows need, or its share of
    the cores when as many as ``side_by_side`` forests grow at the same time.
    """
    if name == FOREST:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        tasks = max(-(-n // FOREST_TASK_ROWS), -(-cores // side_by_side))
    else:
        tasks = -(-n // BOOSTED_TASK_ROWS) or 1
    return estimator(name).fit(rows.coalesce(tasks))


def vector_columns(df: DataFrame, features: list[str]) -> list[str]:
    """Those of ``features`` that are vectors of indicators, which have no gaps to fill."""
    return [c for c, t in df.dtypes if t == "vector" and c in features]


def plain_columns(df: DataFrame, features: list[str]) -> list[str]:
    """Those of ``features`` that are plain numbers."""
    vectors = vector_columns(df, features)
    return [f for f in features if f not in vectors]


@dataclass
class Imputer:
    """Medians learned on training rows; features NULL in every training row are dropped."""

    features: list[str]
    medians: dict[str, float] = field(default_factory=dict)

    @property
    def kept(self) -> list[str]:
        return [f for f in self.features if self.medians.get(f) is not None]

    @classmethod
    def fit(cls, train: DataFrame, features: list[str]) -> "Imputer":
        return cls(features, stats.median_map(stats.exact_medians(train, plain_columns(train, features))))

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        filled = {}
        for f in self.kept:
            x = F.col(f).cast("double")
            filled[f"{_FILLED}{f}"] = F.when(x.isNull() | F.isnan(x), F.lit(self.medians[f])).otherwise(x)
        inputs = [*filled, *vector_columns(df, self.features)]
        if not inputs:
            return df.withColumn(out, F.lit(None))
        return VectorAssembler(inputCols=inputs, outputCol=out).transform(df.withColumns(filled)).drop(*filled)


def feature_names(df: DataFrame, column: str = "features") -> list[str]:
    """The name of each place of an assembled vector; indicators are named ``<column>_<level>``."""
    kinds = df.schema[column].metadata["ml_attr"]["attrs"].values()
    places = sorted((x["idx"], x["name"]) for kind in kinds for x in kind)
    return [name.removeprefix(_FILLED).replace(f"{LEVELS_SUFFIX}_", "_", 1) for _, name in places]


def _fit_all(jobs: list, skip_failures: bool) -> dict:
    """Runs ``fn()`` for each (name, fn) side by side. A failure is raised, or logged and left out of the result."""
    def run(item):
        name, fn = item
        try:
            return [(name, fn())]
        except Exception:
            if not skip_failures:
                raise
            log.exception("model %s could not be fitted", name)
            return []

    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_FITS) as pool:
        return dict(x for found in pool.map(run, jobs) for x in found)


class NoTrainingRows(ValueError):
    """There is nothing to learn from: no labelled row, or no feature with a value in one."""


def fit_predict(
    train: DataFrame,
    score: DataFrame,
    features: list[str],
    label: str,
    members: list[str],
    key: list[str],
    side_by_side: int = 1,
) -> tuple[DataFrame, Imputer, dict]:
    """Fits each member on ``train`` (medians from ``train``) and predicts ``score``.

    A member that fails raises. ``side_by_side`` tells how many such calls run at the same time. Returns (score keys with one ``pred_<member>`` column per member, imputer, models).
    """
    imputer = Imputer.fit(train, features)
    if not imputer.kept and not vector_columns(train, features):
        raise NoTrainingRows("no feature has a value in the training rows")
    tr = cut_lineage(imputer.transform(train.where(F.col(label).isNotNull())).select(
        *key, F.col(label).cast("double").alias("label"), "features"))
    n = tr.count()
    if not n:
        raise NoTrainingRows("no training rows")
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_FITS) as pool:
        models = dict(zip(members, pool.map(lambda m: fit_member(m, tr, n, side_by_side), members), strict=True))
    out = imputer.transform(score).select(*key, "features")
    for m in members:
        out = models[m].setPredictionCol(f"pred_{m}").transform(out)
    return out.drop("features"), imputer, models


def mean_of(columns: list[str]):
    """Unweighted mean of member predictions (NULL if any member is NULL)."""
    total = F.lit(0.0)
    for c in columns:
        total = total + F.col(c)
    return total / F.lit(float(len(columns)))


def assign_folds(df: DataFrame, key: str, k: int | None) -> DataFrame:
    """Deterministic folds from the key's rank: fold = (rank - 1) mod k; k=None means leave-one-out."""
    ranked = dense_ordinal(df.select(key), [key], "_rank")
    n = ranked.count()
    k = n if k is None else min(k, n)
    folds = ranked.select(key, ((F.col("_rank") - 1) % F.lit(max(k, 1))).cast("int").alias("fold"))
    return df.join(folds, key), k


def cross_val_predict(
    df: DataFrame,
    key: str,
    features: list[str],
    label: str,
    members: list[str],
    k: int | None = 5,
    skip_failures: bool = False,
) -> DataFrame:
    """Out-of-fold predictions (key, fold, actual, pred_<member>...) for labelled rows.

    Each fold refits the medians and every member on the other folds only; all
    fold x member fits run concurrently. A model that cannot be fitted raises, or
    with ``skip_failures`` leaves its predictions of that fold NULL.
    """
    labelled = df.where(F.col(label).isNotNull())
    withfold, k = assign_folds(labelled, key, k)
    withfold = cut_lineage(withfold)
    if k < 2:
        return withfold.limit(0).select(key, "fold", F.col(label).alias("actual"),
                                        *[F.lit(None).cast("double").alias(f"pred_{m}") for m in members])
    medians: dict[int, dict[str, float]] = {}
    for r in stats.medians_without_own_fold(withfold, plain_columns(withfold, features), "fold").collect():
        medians.setdefault(r["fold"], {})[r["feature"]] = r["median"]

    imputers = {f: Imputer(features, medians.get(f, {})) for f in range(k)}
    n = withfold.count()

    def fit(f: int, m: str):
        rows = imputers[f].transform(withfold.where(F.col("fold") != f))
        return fit_member(m, rows.select(F.col(label).cast("double").alias("label"), "features"), n, min(k, MAX_PARALLEL_FITS))

    fitted = _fit_all([((f, m), partial(fit, f, m)) for f in range(k) for m in members], skip_failures)
    parts = []
    for f in range(k):
        out = imputers[f].transform(withfold.where(F.col("fold") == f)).select(
            key, "fold", F.col(label).cast("double").alias("actual"), "features")
        for m in members:
            model = fitted.get((f, m))
            out = (model.setPredictionCol(f"pred_{m}").transform(out) if model
                   else out.withColumn(f"pred_{m}", F.lit(None).cast("double")))
        parts.append(out.drop("features"))
    return reduce(DataFrame.unionByName, parts)


def regression_metrics(pred: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Pooled RMSE and R^2 = 1 - SSE/SST over rows with a prediction."""
    rows = pred.where(F.col(prediction).isNotNull() & F.col(actual).isNotNull())
    e = F.col(actual) - F.col(prediction)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"), F.var_pop(actual).alias("spread"),
    )
    sst = F.col("spread") * F.col("n")
    return agg.select(
        "n",
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.when((F.col("n") > 0) & (sst > 0), 1 - F.col("sse") / sst).alias("r2"),
    )


def feature_importance(train: DataFrame, features: list[str], label: str) -> DataFrame:
    """Impurity importances of the forest fitted on all labelled rows, by surviving feature."""
    spark = train.sparkSession
    labelled = train.where(F.col(label).isNotNull())
    imp = Imputer.fit(labelled, features)
    tr = imp.transform(labelled).select(F.col(label).cast("double").alias("label"), "features")
    model = fit_member(FOREST, tr, labelled.count())
    vals = model.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(feature_names(tr), vals, strict=True)]
    df = spark.createDataFrame(rows, "feature STRING, importance DOUBLE")
    return df.select(
        "feature", "importance",
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        F.array_join(F.transform(F.split("feature", "[_ ]"), _capitalised), " ").alias("label"),
    )


def _capitalised(word):
    """The first letter in upper case, the others as they are, so that d13C becomes D13C."""
    return F.concat(F.upper(F.substring(word, 1, 1)), word.substr(F.lit(2), F.length(word)))


def _rank_window():
    from pyspark.sql import Window
    # Importances are one row per feature: a small, bounded ranking.
    return Window.orderBy(F.desc("importance"), F.asc("feature"))
