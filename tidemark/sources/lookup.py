"""A stored covariate lookup landed as one JSON object, to cache-table rows.

The object maps keys ('LAT,LON' cells or 'stn_<station>_12mo' stations) to
objects of numbers, possibly with bare NaN. Each key becomes one row in the
covariate-cache layout (cache_key, payload, stored_at), so the same parser,
refresh and miss report apply to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lookup_json(spark: SparkSession, path: str, stored_at: str | None = None) -> DataFrame:
    """Rows (cache_key, payload, stored_at); ``stored_at`` defaults to the file's modification time."""
    text = spark.read.option("wholetext", "true").text(path).select(
        "value", F.col("_metadata.file_modification_time").alias("_mtime"))
    entries = text.select(
        F.explode(F.from_json("value", "map<string,map<string,double>>", {"allowNonNumericNumbers": "true"}))
        .alias("cache_key", "_fields"),
        "_mtime",
    )
    when = F.to_timestamp_ntz(F.lit(stored_at)) if stored_at else F.col("_mtime").cast("timestamp_ntz")
    return entries.select(
        "cache_key",
        F.to_json("_fields", {"allowNonNumericNumbers": "true"}).alias("payload"),
        when.alias("stored_at"),
    )
