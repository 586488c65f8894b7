"""Sketch-based quartiles stay within the rank bounds; outlier counts are exact for the returned fences."""

import math
import os

import numpy as np
import pytest

from gridwright.plans import profiling
from gridwright.plans.warehouse import Warehouse


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_iqr_outliers_approx_within_rank_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    if not os.path.isdir(folder):
        pytest.skip("no data")
    cur = Warehouse(spark, folder).latest_generation_values().toPandas()
    got = {r.fuel_type_id: r for r in profiling.iqr_outliers_approx(spark, folder).collect()}
    groups = {k: np.sort(g.net_generation_mwh.dropna().to_numpy()) for k, g in cur.groupby("fuel_type_id")}
    groups = {k: v for k, v in groups.items() if len(v)}
    assert set(got) == set(groups)
    for fuel, vals in groups.items():
        r, n = got[fuel], len(vals)
        assert r["count"] == n
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            lo = vals[max(0, math.floor((p - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((p + 0.01) * n))]
            assert lo <= q <= hi, (fuel, p, q, lo, hi)
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        assert r.outliers == int(((vals < r.lower) | (vals > r.upper)).sum())
