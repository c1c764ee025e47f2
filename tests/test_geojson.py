"""Landed GeoJSON layers parse into the uniform polygon layout."""

from __future__ import annotations

import json
import os
import tempfile

from tests.compare import same_rows, spark_rows
from tidemark.operators import fuse, polygons
from tidemark.plans import jobs
from tidemark.sources.geojson import read_feature_collections, read_feature_lines

# A made-up two-feature layer: a polygon with a hole and a two-part multipolygon.
SQUARE = [[-123.0, 48.0], [-122.9, 48.0], [-122.9, 48.1], [-123.0, 48.1], [-123.0, 48.0]]
HOLE = [[-122.98, 48.02], [-122.96, 48.02], [-122.96, 48.04], [-122.98, 48.04], [-122.98, 48.02]]
FEATURES = [
    {"type": "Feature", "properties": {"Shape.STArea()": 123.5, "SEDIMENT": "mud/sand"},
     "geometry": {"type": "Polygon", "coordinates": [SQUARE, HOLE]}},
    {"type": "Feature", "properties": {"SEDIMENT": None},
     "geometry": {"type": "MultiPolygon", "coordinates": [[SQUARE], [[[-122.0, 49.0], [-121.9, 49.0], [-121.9, 49.1]]]]}},
    {"type": "Feature", "properties": {}, "geometry": None},
]


def test_feature_collection(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-geojson-")
    with open(os.path.join(folder, "layer_a.geojson"), "w") as fh:
        json.dump({"type": "FeatureCollection", "features": FEATURES}, fh, indent=1)
    rows = sorted(read_feature_collections(spark, folder).collect(), key=lambda r: r.feature_index)
    assert [r.feature_index for r in rows] == [0, 1, 2]
    assert rows[0].layer == "layer_a.geojson" and rows[0].geom_type == "Polygon"
    assert rows[0].coordinates == [[SQUARE, HOLE]]
    assert len(rows[1].coordinates) == 2 and rows[2].coordinates is None
    assert rows[0].properties["SEDIMENT"] == "mud/sand"
    assert float(rows[0].properties["Shape.STArea()"]) == 123.5


def test_one_line_of_features_is_read_by_several_tasks(spark):
    # made up for the test: braces, quotes and backslashes in names, and other members around the features
    names = ['}{', '"', '\\', '{"a": "}"}', 'é}', '\\"}', "plain", "Feature"]
    features = [
        {"id": i, "type": "Feature", "geometry": {"type": "Polygon", "coordinates": [[[x + i / 1000, y] for x, y in SQUARE]]},
         "properties": {"name": names[i % len(names)] * (i % 5), "deep": {"a": [{}]}}}
        for i in range(400)
    ]
    layer = {"type": "FeatureCollection", "na{me": "}", "crs": {"type": "name", "properties": {"name": "x"}}, "features": features,
             "more": {"a": {}}}
    folder = tempfile.mkdtemp(prefix="tidemark-geojson-")
    for name, document in (("b.geojson", layer), ("a b.geojson", {"type": "FeatureCollection", "features": features[:3]}),
                           ("empty.geojson", {"type": "FeatureCollection", "features": []})):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(document, fh, ensure_ascii=False)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    try:
        assert spark.read.text(os.path.join(folder, "b.geojson"), lineSep="}").rdd.getNumPartitions() > 8
        rows = read_feature_collections(spark, folder).orderBy("feature_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [(r.layer, r.feature_index) for r in rows] == [("a b.geojson", i) for i in range(3)] + [("b.geojson", i) for i in range(400)]
    assert [r.feature_no for r in rows] == list(range(403))
    for row, feature in zip(rows, features[:3] + features, strict=True):
        assert row.properties["name"] == feature["properties"]["name"]
        assert row.coordinates == [feature["geometry"]["coordinates"]]


def test_rows_of_files_feed_every_polygon_operator(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("habitat_polygons", "sediment_polygons")]
    layers = []
    for table in tables:
        folder = tempfile.mkdtemp(prefix="tidemark-geojson-")
        documents = {}
        for r in table.orderBy("layer", "feature_index", "feature_no").collect():
            kind = "Polygon" if len(r.coordinates or []) == 1 else "MultiPolygon"
            shape = r.coordinates and {"type": kind, "coordinates": r.coordinates[0] if kind == "Polygon" else r.coordinates}
            own = {("Shape.STArea()" if k == "Shape_STArea" else k): v for k, v in r.properties.asDict().items()}
            documents.setdefault(r.layer, []).append({"type": "Feature", "properties": own, "geometry": shape})
        for layer, features in documents.items():
            with open(os.path.join(folder, layer), "w") as fh:
                json.dump({"type": "FeatureCollection", "features": features}, fh)
        layers.append(read_feature_collections(spark, folder))
    seed = fuse.typed_site_records(spark.read.parquet(f"{small_dir}/site_records.parquet"))
    for job in (
        polygons.normalize_polygon_features, polygons.polygons_to_mercator, polygons.nearest_sediment_polygon,
        lambda habitat, _: polygons.polygon_centroid_area(habitat), lambda _, sediment: polygons.recode_sediment_classes(sediment),
        lambda habitat, _: polygons.sequential_polygon_ids(habitat), lambda habitat, _: jobs.habitat_carbon_stock(habitat, seed),
        lambda habitat, sediment: jobs.polygons_to_sites(habitat, sediment, seed),
    ):
        assert same_rows(spark_rows(job(*layers)), spark_rows(job(*tables))) is None


def test_feature_lines_keep_order(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-geojsonl-")
    with open(os.path.join(folder, "layer_b.json"), "w") as fh:
        for f in FEATURES:
            fh.write(json.dumps(f) + "\n")
    df = read_feature_lines(spark, folder)
    rows = sorted(df.collect(), key=lambda r: r.feature_index)
    assert [r.geom_type for r in rows] == ["Polygon", "MultiPolygon", None]
    area = polygons.area_and_centroid(df.where("coordinates IS NOT NULL"))
    assert area.count() == 2


def test_lookup_json_round_trips_through_the_parser(spark):
    from tidemark.operators.covariates import parse_covariate_cache
    from tidemark.sources.lookup import read_lookup_json

    folder = tempfile.mkdtemp(prefix="tidemark-lookup-")
    # A made-up lookup object with a bare NaN, as such files are stored.
    with open(os.path.join(folder, "lookup.json"), "w") as fh:
        fh.write('{"49.0,-123.5": {"sst": 10.5, "sss": NaN}, "stn_AB1_12mo": {"temp": 9.0, "sal": 28.0}, "x": {}}')
    rows = {r.cache_key: r for r in parse_covariate_cache(read_lookup_json(spark, folder)).collect()}
    assert set(rows) == {"49.0,-123.5", "stn_AB1_12mo"}
    assert rows["49.0,-123.5"].value_a == 10.5 and rows["49.0,-123.5"].value_b is None
    assert rows["stn_AB1_12mo"].station == "AB1" and rows["stn_AB1_12mo"].value_b == 28.0
