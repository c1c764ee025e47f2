"""GeoJSON layers to polygon feature rows.

A layer is one FeatureCollection document, often a single line of any length. It
is read in parallel all the same: the scan cuts the text at closing braces, the
tasks count quotes and braces in their own piece of the file, and sums over the
pieces tell where each feature begins and ends.

Every feature becomes a row: ``feature_no`` (over all layers, by layer and
position), ``layer`` (file name), ``feature_index`` (position in its layer),
``geom_type``, ``coordinates`` as (part, ring, vertex, [x, y]) and ``properties``
as a map of strings. Polygons are wrapped as one-part multipolygons, so all rows
have the same layout, the one that ``tidemark.operators.polygons`` takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

_FEATURE = "type string, properties map<string,string>, geometry struct<type:string, coordinates:string>"
_POLY = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"
_FILE_NAME = r"([^/]+)$"
# Members before a brace that opens an object: anything but braces, and whole strings.
_MEMBERS = r'(?:[^{"]++|"(?:[^"\\]++|\\.)*+")*+'


def _geometry(df: DataFrame) -> DataFrame:
    gtype = F.col("f.geometry.type")
    raw = F.col("f.geometry.coordinates")
    coords = F.when(gtype == "Polygon", F.array(F.from_json(raw, _POLY))).when(
        gtype == "MultiPolygon", F.from_json(raw, _MULTI))
    return df.select(
        "feature_no", "layer", "feature_index", gtype.alias("geom_type"), coords.alias("coordinates"),
        F.col("f.properties").alias("properties"),
    )


def _numbered(features: DataFrame) -> DataFrame:
    """Add ``feature_no``: the position over all files (columns ``file``, ``layer``, ``feature_index``), from 0."""
    files = features.groupBy("layer", "file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file.
    before = Window.orderBy("layer", "file").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return features.join(first, "file").withColumn("feature_no", F.col("_first") + F.col("feature_index"))


def _count(text: Column, letter: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(letter), F.lit("")))


def _so_far(value: Column | str, window) -> Column:
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _opened(text: Column) -> Column:
    """Opening braces outside strings; a string may be open at the end."""
    return _count(F.regexp_replace(text, '"[^"]*("|$)', ""), "{")


def _objects(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``number`` and ``text`` of every object one level below the document's own, in file order.

    ``text`` still begins with what stands before the object.
    """
    pieces = materialize(
        spark.read.option("lineSep", "}").option("recursiveFileLookup", "true").text(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("at"), "value"),
        "geojson-pieces")
    own = Window.partitionBy("file", "split").orderBy("at")
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    splits = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)

    # Braces count outside strings only, and whether a piece begins inside one depends on all quotes before it.
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    marks = pieces.select(
        "file", "split", "at", _count(bare, '"').alias("quotes"),
        _opened(bare).alias("opened"), _opened(F.concat(F.lit('"'), bare)).alias("opened_inside"),
    ).withColumn("before", _so_far("quotes", earlier))

    def depth_change(inside_first: Column | int) -> Column:
        inside = (F.col("before") + inside_first) % 2
        closed = F.when((inside + F.col("quotes")) % 2 == 0, 1).otherwise(0)
        return F.when(inside == 1, F.col("opened_inside")).otherwise(F.col("opened")) - closed

    marks = materialize(marks, "geojson-marks")
    per_split = marks.groupBy("file", "split").agg(
        F.sum("quotes").alias("quotes"), F.sum(depth_change(0)).alias("outside"), F.sum(depth_change(1)).alias("inside"))
    begins = per_split.withColumn("odd", _so_far("quotes", splits) % 2).select(
        "file", "split", "odd",
        _so_far(F.when(F.col("odd") == 1, F.col("inside")).otherwise(F.col("outside")), splits).alias("depth"))
    change = depth_change(F.col("odd"))
    ended = (F.col("odd") + F.col("before") + F.col("quotes")) % 2 == 0
    marks = materialize(
        marks.join(begins, ["file", "split"]).select(
            "file", "split", "at", (ended & (F.col("depth") + F.sum(change).over(own) == 1)).cast("int").alias("ends")),
        "geojson-ends")
    counts = marks.groupBy("file", "split").agg(F.sum("ends").alias("ends"))
    counts = counts.select("file", "split", _so_far("ends", splits).alias("first"))
    numbers = marks.join(counts, ["file", "split"]).select(
        "file", "split", "at", (F.col("first") + _so_far("ends", earlier)).alias("number"))
    parts = F.sort_array(F.collect_list(F.struct("split", "at", "value")))
    return pieces.join(numbers, ["file", "split", "at"]).groupBy("file", "number").agg(
        F.concat(F.array_join(F.transform(parts, lambda x: x["value"]), "}"), F.lit("}")).alias("text"))


def read_feature_collections(spark: SparkSession, path: str, layer: str = _FILE_NAME) -> DataFrame:
    """One row per feature of every FeatureCollection file under ``path``.

    ``layer`` is a pattern whose first group names a file's layer within its path.
    """
    text = F.when(F.col("number") == 0, F.regexp_replace("text", r"^[^{]*\{", "")).otherwise(F.col("text"))
    found = materialize(
        _objects(spark, path).select(
            "file", "number", F.from_json(F.regexp_extract(text, rf"(?s)^{_MEMBERS}(\{{.*)$", 1), _FEATURE).alias("f")),
        "geojson-features")
    is_feature = F.col("f.type").eqNullSafe("Feature")
    # Other objects, such as a coordinate system before the features, take no position.
    others = found.where(~is_feature).groupBy("file").agg(F.collect_list("number").alias("others"))
    skipped = F.coalesce(F.size(F.filter("others", lambda x: x < F.col("number"))), F.lit(0))
    features = found.where(is_feature).join(others, "file", "left").select(
        "file", F.url_decode(F.regexp_extract("file", layer, 1)).alias("layer"),
        (F.col("number") - F.when(F.col("others").isNull(), 0).otherwise(skipped)).alias("feature_index"), "f")
    return _geometry(_numbered(features))


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited features (one Feature object per line), read in parallel.

    ``feature_index`` is the line's position within its file, from a
    distributed ordinal over (file, byte offset order).
    """
    lines = spark.read.schema(_FEATURE).json(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.struct("type", "properties", "geometry").alias("f"),
    ).withColumn("layer", F.url_decode(F.regexp_extract("file", _FILE_NAME, 1)))
    from tidemark.operators.polygons import dense_ordinal

    ranked = dense_ordinal(lines, ["layer", "file", "_split", "_pos"], "_ord")
    first = ranked.groupBy("file").agg(F.min("_ord").alias("_first"))
    indexed = ranked.join(first, "file").withColumn("feature_index", (F.col("_ord") - F.col("_first")).cast("bigint"))
    return _geometry(indexed.withColumn("feature_no", F.col("_ord") - 1))
