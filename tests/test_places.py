"""Records of the same place: how their cells meet."""

from __future__ import annotations

from tidemark.operators import places


def test_neighbouring_cells_of_a_place_are_never_broadcast(spark, monkeypatch):
    plans, write = {}, places.materialize

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(places, "materialize", noted)
    rows = [(0, i, "Long Bay", 49.0 + i / 500, -123.0) for i in range(30)] + [(0, 100 + i, f"Cove {i}", 49.0, -123.0) for i in range(30)]
    sites = spark.createDataFrame(rows, "source_rank INT, record_no BIGINT, site_name STRING, latitude DOUBLE, longitude DOUBLE")
    got = {r.record_no: (r.kept_record_no, r.n_members) for r in places.same_place_records(sites).collect()}
    assert got == {i: (29, 30) for i in range(30)} | {100 + i: (100 + i, 1) for i in range(30)}
    assert "SortMergeJoin" in plans["near_cells"] and "BroadcastHashJoin" not in plans["near_cells"]
