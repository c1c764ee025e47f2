"""Intervals around predicted carbon density."""

from __future__ import annotations

import random

import pytest

from tidemark import contract as C
from tidemark.operators import models
from tidemark.plans import jobs

TABLE = f"{jobs.KEY} BIGINT, habitat_type STRING, percent_fines DOUBLE, is_carbon_gap BOOLEAN, {C.TARGET} DOUBLE"


def sites(n: int, gaps: int) -> list[tuple]:
    rnd = random.Random(n)
    rows = []
    for i in range(n + gaps):
        fines, habitat = rnd.uniform(0, 100), rnd.choice(["eelgrass", "kelp", None])
        noise = rnd.gauss(0, 150 if habitat == "kelp" else 20)
        rows.append((i, habitat, fines, i >= n, 10 * fines + noise if i < n else None))
    return rows


def intervals(spark, rows, level=0.9):
    found = jobs.carbon_intervals(spark.createDataFrame(rows, TABLE).coalesce(1), level, [models.FOREST]).collect()
    assert sorted(x[jobs.KEY] for x in found) == [r[0] for r in rows]
    return {x[jobs.KEY]: (x.lower_gCm2, x.predicted_carbon_density_gCm2, x.upper_gCm2) for x in found}


def test_intervals_hold_nine_values_in_ten(spark):
    rows = sites(900, 30)
    found, wide = intervals(spark, rows), intervals(spark, rows, 0.98)
    for key, (low, predicted, high) in found.items():
        assert low <= predicted <= high and wide[key][0] <= low and high <= wide[key][2]
    for habitat in ("eelgrass", "kelp"):
        inside = [found[r[0]][0] <= r[4] <= found[r[0]][2] for r in rows[:900] if r[1] == habitat]
        assert 0.85 <= sum(inside) / len(inside) <= 0.95
    widths = {h: max(found[r[0]][2] - found[r[0]][0] for r in rows if r[1] == h) for h in ("eelgrass", "kelp")}
    assert widths["eelgrass"] < widths["kelp"] / 2

    # A site's own density has no part in its interval.
    rows[7] = (*rows[7][:4], 1e6)
    assert intervals(spark, rows)[7] == pytest.approx(found[7])


def test_few_measured_sites(spark):
    found = intervals(spark, [(0, None, 1.0, False, 5.0), (1, "kelp", None, False, 9.0), (2, "kelp", 3.0, True, None)])
    assert found[0] == (9.0, 9.0, 9.0) and found[1] == (5.0, 5.0, 5.0)
    assert found[2][0] == 5.0 and found[2][2] == 9.0 and 5.0 <= found[2][1] <= 9.0
    assert set(intervals(spark, [(0, None, 1.0, False, 5.0), (1, None, 1.0, True, None)]).values()) == {(None, None, None)}
