"""Numeric typing of CSV-born text, gap flags and deduplication laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions import parse_double, parse_whole
from tidemark.operators import fuse


def test_numeric_text(spark):
    # Made-up cell values as they arrive from survey CSV files.
    cells = [" 2021", "25.0", "25.5", "nan", "NA", "", None, "12.3?", "~5", "12,3", "n/a", "-1e3", "+.5", "7.", "\t42\n"]
    df = spark.createDataFrame([(c,) for c in cells], "s STRING")
    got = {r.s: (r.d, r.w) for r in df.select("s", parse_double("s").alias("d"), parse_whole("s").alias("w")).collect()}
    assert got[" 2021"] == (2021.0, 2021)
    assert got["25.0"] == (25.0, 25)
    assert got["25.5"] == (25.5, None)
    for bad in ["nan", "NA", "", None, "12.3?", "~5", "12,3", "n/a"]:
        assert got[bad] == (None, None), bad
    assert got["-1e3"] == (-1000.0, -1000)
    assert got["+.5"] == (0.5, None)
    assert got["7."] == (7.0, 7)
    assert got["\t42\n"] == (42.0, 42)


def test_gap_flag_needs_colon(spark):
    rows = [(1, "CARBON_GAP: none", "10"), (2, "proxy CARBON_GAP", "10"), (3, "carbon_gap: x", "10"),
            (4, None, None), (5, "mid CARBON_GAP: x", None), (6, "CARBON_GAP:", "12.5")]
    df = spark.createDataFrame(rows, "record_no BIGINT, notes STRING, carbon_density_gCm2 STRING")
    df = fuse.coerce_sites(df).transform(fuse.note_flags)
    got = {r.record_no: r.is_carbon_gap for r in df.collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: True, 6: True}


def test_keep_latest_is_idempotent_and_keeps_null_ids(spark):
    rows = [(1, "A", "1990"), (2, "A", "2020"), (3, "a", "1999"), (4, None, "2000"), (5, None, "2001"),
            (6, "A ", "2001"), (7, "B", "1980")]
    df = spark.createDataFrame(rows, "record_no BIGINT, site_id STRING, survey_year STRING")
    once = fuse.latest_record_per_site(df)
    twice = fuse.latest_record_per_site(once)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert {r[0] for r in a} == {2, 3, 4, 5, 6, 7}


def test_merge_prefers_later_source(spark):
    seed = spark.createDataFrame([(1, "X-1", "seed", "10"), (2, None, "seed", None)],
                                 "record_no BIGINT, site_id STRING, site_name STRING, carbon_density_gCm2 STRING")
    core = spark.createDataFrame([(1, "SG", "X-1", "core", "20", None), (2, "sg", "X-1", "core2", "30", "src")],
                                 "record_no BIGINT, Ecosystem STRING, site_id STRING, site_name STRING, "
                                 "carbon_density_gCm2 STRING, data_source STRING")
    carbon = spark.createDataFrame([(9, None, "carbon", "5")],
                                   "record_no BIGINT, site_id STRING, site_name STRING, carbon_density_gCm2 STRING")
    merged = fuse.merge_site_sources(seed, core, carbon)
    rows = {(r.source_rank, r.record_no): r for r in merged.collect()}
    assert set(rows) == {(3, 1), (1, 2), (4, 9)}
    assert rows[(3, 1)].data_source == "; core survey compilation"
    assert rows[(3, 1)].habitat_type == "eelgrass" and rows[(3, 1)].access_type == "academic"
    assert rows[(4, 9)].access_type == "open" and rows[(4, 9)].sediment_type == "unknown"
    assert rows[(1, 2)].is_carbon_gap
    assert merged.where(F.col("site_id").isNotNull()).groupBy("site_id").count().where("count > 1").count() == 0
