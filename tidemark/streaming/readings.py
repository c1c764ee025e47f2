"""Station telemetry as a stream: deduplicated ingest and daily means with a lateness limit.

Both jobs read the telemetry folder with ``readStream`` and process it in
micro-batches through ``foreachBatch``. Every batch writes its results into a
folder named by its batch id (overwriting on replay), and the streaming
checkpoint records which batches are committed, so a job stopped at any point
resumes where it stopped without losing or double counting a reading. The
final tables are the merge of the batch increments: per key the winning copy
and the summed counts, a bounded aggregation that Spark partitions by key.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null
from tidemark.operators.covariates import pick_by_name, reading_columns, small_dimension


def telemetry_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _typed_readings(batch: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(known readings with temp/sal picked by the station's variable names, unknown-station rows)."""
    cols = reading_columns(batch)
    dims = small_dimension(stations.select("station", "temp_var", "sal_var"))
    known = batch.join(dims, "station", "inner").select(
        "station", "time", "received_at",
        nan_to_null(pick_by_name(F.col("temp_var"), cols)).alias("temp"),
        nan_to_null(pick_by_name(F.col("sal_var"), cols)).alias("sal"),
    )
    unknown = batch.join(stations.select("station"), "station", "left_anti")
    return known, unknown


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Pass everything that is new in ``stream`` to ``handler``, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_station_readings(
    spark: SparkSession, stream: DataFrame, stations: DataFrame, out_dir: str
) -> DataFrame:
    """Runs (or resumes) the ingest stream into ``out_dir`` and returns the final table.

    Output: one row per (station, time) with the copy received last, its
    temperature and salinity, and the number of copies delivered. Readings of
    unknown stations land in ``out_dir/quarantine``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        known, unknown = _typed_readings(batch, stations)
        unknown.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        per_key = known.groupBy("station", "time").agg(
            F.max(F.struct("received_at", "temp", "sal")).alias("_w"), F.count(F.lit(1)).alias("n_copies"))
        per_key.select("station", "time", "_w.received_at", "_w.temp", "_w.sal", "n_copies") \
            .write.mode("overwrite").parquet(f"{out_dir}/increments/batch={batch_id}")

    run_stream(stream, handle, f"{out_dir}/_checkpoint")
    return final_readings(spark, out_dir)


def final_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    inc = spark.read.parquet(f"{out_dir}/increments")
    if len({posixpath.dirname(file) for file in inc.inputFiles()}) == 1:
        # A batch holds each key once, so there is nothing to merge yet.
        return inc.select("station", "time", "temp", "sal", "received_at", F.col("n_copies").cast("bigint").alias("n_copies"))
    return inc.groupBy("station", "time").agg(
        F.max(F.struct("received_at", "temp", "sal")).alias("_w"), F.sum("n_copies").alias("n_copies")
    ).select("station", "time", F.col("_w.temp").alias("temp"), F.col("_w.sal").alias("sal"),
             F.col("_w.received_at").alias("received_at"), F.col("n_copies").cast("bigint").alias("n_copies"))


def stream_station_daily_means(
    spark: SparkSession, stream: DataFrame, stations: DataFrame, out_dir: str, lateness_days: int = 30
) -> DataFrame:
    """Runs (or resumes) the daily-means stream into ``out_dir`` and returns the result.

    A reading received more than ``lateness_days`` after its time is late: it
    is counted in ``out_dir/late`` and dropped. Of repeated (station, time)
    readings the earliest received copy counts once; because a late copy can
    never be the earliest on-time one, dropping late copies first and then
    keeping the earliest copy gives the same readings. Daily means are over
    non-NULL, non-NaN values.
    """
    limit = F.expr(f"INTERVAL {int(lateness_days)} DAYS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known, _ = _typed_readings(batch, stations)
        late = F.col("received_at") > F.col("time") + limit
        known.where(late).groupBy("station").agg(F.count(F.lit(1)).alias("n_late")) \
            .write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        known.where(~late).groupBy("station", "time").agg(
            F.min(F.struct("received_at", "temp", "sal")).alias("_w")
        ).select("station", "time", "_w.*").write.mode("overwrite").parquet(f"{out_dir}/kept/batch={batch_id}")

    run_stream(stream, handle, f"{out_dir}/_checkpoint")
    return daily_means(spark, out_dir)


def daily_means(spark: SparkSession, out_dir: str) -> DataFrame:
    kept = spark.read.parquet(f"{out_dir}/kept")
    first = kept.groupBy("station", "time").agg(F.min(F.struct("received_at", "temp", "sal")).alias("_w")) \
        .select("station", "time", "_w.temp", "_w.sal")
    return first.groupBy("station", F.to_date("time").alias("day")).agg(
        F.avg("temp").alias("mean_temp"), F.avg("sal").alias("mean_sal"),
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
    )
