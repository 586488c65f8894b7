import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwright.operators.cleaning import latest_by, with_global
from gridwright.operators.cube import cube
from gridwright.operators.reshape import annual_to_monthly, melt, month_calendar, pivot
from gridwright.operators.stats import correlation_matrix, linear_fit, pearson_test
from gridwright.operators.timeseries import average_rank, forward_fill, pct_change, rolling_std


def test_rolling_std_needs_full_window(spark):
    vals = [1.0, 3.0, 2.0, 8.0, 5.0, 7.0, 4.0]
    df = spark.createDataFrame([("s", f"2022-0{i + 1}", v) for i, v in enumerate(vals)], "k string, p string, v double")
    got = [r.v_rolling_std for r in rolling_std(df, ["k"], ["p"], "v", 6).orderBy("p").collect()]
    assert got[:5] == [None] * 5
    assert got[5] == pytest.approx(np.std(vals[0:6], ddof=1)) and got[6] == pytest.approx(np.std(vals[1:7], ddof=1))


def test_average_rank_ties(spark):
    df = spark.createDataFrame([("g", v) for v in [1.0, 2.0, 2.0, 5.0]], "k string, v double")
    got = sorted(r.v_rank for r in average_rank(df, ["k"], "v").collect())
    assert got == [1.0, 2.5, 2.5, 4.0]


def test_pearson_test_constant_and_min_n(spark):
    rows = [("c", float(i), 3.0) for i in range(6)] + [("s", float(i), float(i) * 2) for i in range(4)]
    out = {r.k: r for r in pearson_test(spark.createDataFrame(rows, "k string, x double, y double"),
                                        ["k"], "x", "y", min_n=5).collect()}
    assert set(out) == {"c"} and out["c"].r is None and out["c"].p is None


def test_linear_fit_matches_numpy(spark):
    x = [1.0, 2.0, 3.0, 4.0, 6.0]
    y = [2.1, 3.9, 6.2, 8.1, 11.8]
    f = linear_fit(spark.createDataFrame(list(zip(x, y)), "x double, y double"), [], "x", "y").collect()[0]
    slope, intercept = np.polyfit(x, y, 1)
    assert f.slope == pytest.approx(slope) and f.intercept == pytest.approx(intercept)


def test_forward_fill_carries_last_value(spark):
    rows = [("US", "2022-01", 1.0), ("US", "2023-01", None), ("US", "2024-01", 3.0), ("CN", "2022-01", None)]
    out = forward_fill(spark.createDataFrame(rows, "c string, p string, v double"), ["c"], ["p"], ["v"])
    got = {(r.c, r.p): r.v for r in out.collect()}
    assert got[("US", "2023-01")] == 1.0 and got[("US", "2024-01")] == 3.0 and got[("CN", "2022-01")] is None


def test_annual_to_monthly_missing_year_gives_nulls(spark):
    yearly = spark.createDataFrame([("US", 2022, 10.0), ("US", 2024, 30.0)], "c string, year int, gdp double")
    out = annual_to_monthly(yearly, ["c"], "year", "gdp", [2022, 2023, 2024]).collect()
    assert len(out) == 36
    assert {r.gdp for r in out if r.year == 2023} == {None}
    assert {r.gdp for r in out if r.year == 2022} == {10.0}


def test_pct_change_zero_base_is_null(spark):
    rows = [("a", 1, 0.0), ("a", 2, 5.0), ("a", 3, 10.0)]
    out = pct_change(spark.createDataFrame(rows, "k string, i int, v double"), ["k"], ["i"], ["v"])
    assert [r.v_chg for r in out.orderBy("i").collect()] == [None, None, 100.0]


def test_melt_pivot_round_trip(spark):
    wide = spark.createDataFrame([("2022-01", 1.0, None), ("2022-02", 2.0, 4.0)], "p string, us double, cn double")
    long = melt(wide, ["p"], ["us", "cn"], "country", "v")
    assert long.count() == 4
    back = pivot(long, ["p"], "country", ["us", "cn"], "v", "first").orderBy("p").collect()
    assert [tuple(r) for r in back] == [("2022-01", 1.0, None), ("2022-02", 2.0, 4.0)]


def test_month_calendar(spark):
    cal = month_calendar(spark, "2022-01", "2024-12").orderBy("time_id").collect()
    assert len(cal) == 36 and cal[0].period == "2022-01" and cal[-1].time_id == 36
    assert cal[4].month_name == "May" and cal[11].quarter == 4


def test_cube_means_come_from_base_rows(spark):
    rows = [("R1", "A", 1.0), ("R1", "A", 3.0), ("R1", "B", 10.0), ("R2", "C", 5.0)]
    base = spark.createDataFrame(rows, "region string, country string, v double")
    out = cube(base, [("geo_level", ["region", "country"])], [F.avg("v").alias("m"), F.count(F.lit(1)).alias("n")])
    got = {(r.geo_level, r.region, r.country): (r.m, r.n) for r in out.collect()}
    assert got[(0, None, None)] == (pytest.approx(19.0 / 4), 4)
    assert got[(1, "R1", None)] == (pytest.approx(14.0 / 3), 3)
    assert got[(2, "R1", "A")] == (2.0, 2)
    assert len(got) == 1 + 2 + 3


def test_correlation_matrix_symmetric(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 4.0, 5.0), (4.0, 3.0, 5.0), (None, 1.0, 5.0)]
    out = {(r.x, r.y): r for r in correlation_matrix(
        spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert len(out) == 9 and out[("a", "a")].r == 1.0 and out[("c", "c")].r is None
    assert out[("a", "b")].r == out[("b", "a")].r == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 1, 4, 3])[0, 1])
    assert out[("a", "b")].n == 4


def test_latest_by_picks_greatest_order(spark):
    rows = [("k", 1, 5, 1.0), ("k", 2, 7, None), ("k", 2, 3, 9.0), ("j", 1, 1, 4.0)]
    df = spark.createDataFrame(rows, "key string, fetch int, seq int, v double")
    out = {r.key: r for r in latest_by(df, ["key"], ["fetch", -F.col("seq")], ["v", "seq"]).collect()}
    assert out["k"].seq == 3 and out["k"].v == 9.0 and out["j"].v == 4.0


def test_with_global_attaches_one_row(spark):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    g = df.agg(F.sum("a").alias("total"))
    assert sorted((r.a, r.total) for r in with_global(df, g).collect()) == [(1, 3), (2, 3)]


def test_lagged_pairs_by_position(spark):
    from gridwright.operators.timeseries import lagged_pairs

    rows = [("a", p, float(i), float(10 * i)) for i, p in enumerate(["2022-01", "2022-03", "2022-04", "2022-07"])]
    out = lagged_pairs(spark.createDataFrame(rows, "k string, p string, x double, y double"), ["k"], ["p"], "x", "y",
                       [0, 2])
    got = sorted((r.lag, r.x, r.y) for r in out.collect())
    assert got == [(0, 0.0, 0.0), (0, 1.0, 10.0), (0, 2.0, 20.0), (0, 3.0, 30.0), (2, 0.0, 20.0), (2, 1.0, 30.0)]


def test_zscore_imputes_and_uses_population_std(spark):
    from gridwright.operators.timeseries import zscore

    vals = [1.0, 2.0, None, 5.0]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "k string, i int, v double")
    got = [r.v_z for r in zscore(df, ["k"], ["v"]).orderBy("i").collect()]
    s = np.array([1.0, 2.0, np.mean([1, 2, 5]), 5.0])
    want = (s - s.mean()) / s.std()
    assert got == pytest.approx(list(want))
    const = spark.createDataFrame([("c", 1, 3.0), ("c", 2, 3.0)], "k string, i int, v double")
    assert [r.v_z for r in zscore(const, ["k"], ["v"]).collect()] == [None, None]


def test_top_k_and_peak_period(spark):
    from gridwright.operators.ordering import peak_period, top_k

    rows = [("2022Q1", 5.0), ("2022Q2", 7.0), ("2022Q3", 7.0), ("2022Q4", None)]
    df = spark.createDataFrame(rows, "q string, v double")
    got = [(r["rank"], r.q) for r in top_k(df, "v", 2, ["q"]).orderBy("rank").collect()]
    assert got == [(1, "2022Q2"), (2, "2022Q3")]
    peaks = spark.createDataFrame([("s", "2022-01", None), ("s", "2022-02", 3.0), ("s", "2022-03", 3.0)],
                                  "k string, p string, v double")
    assert peak_period(peaks, ["k"], "p", "v").collect()[0].v_peak_period == "2022-02"


def test_period_labels_and_lookup(spark):
    from gridwright.functions.columns import map_lookup, period_label

    df = spark.createDataFrame([("2022-01", "US"), ("2023-11", "XX")], "p string, c string")
    rows = df.select(period_label("p", "YYYYMmm").alias("a"), period_label("p", "YYYY-Qn").alias("b"),
                     map_lookup("c", {"US": "North America"}, "Unknown").alias("r")).collect()
    assert [tuple(r) for r in rows] == [("2022M01", "2022-Q1", "North America"), ("2023M11", "2023-Q4", "Unknown")]
