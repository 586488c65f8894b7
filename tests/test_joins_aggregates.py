"""Join, aggregate and reshape operators on small invented frames."""

from pyspark.sql import functions as F

from gridwright.operators.aggregates import conditional_shares, having, resample, value_counts
from gridwright.operators.cleaning import conform_types
from gridwright.operators.joins import indicator_panel, prior_year_join, reindex_labels
from gridwright.operators.reshape import densify_periods, surrogate_keys, transpose_panel


def test_prior_year_join_leaves_gaps_null(spark):
    df = spark.createDataFrame([("IND", 2022, 10.0), ("IND", 2024, 12.0), ("RES", 2023, 5.0), ("RES", 2024, 6.0)],
                               "s string, year int, p double")
    got = {(r.s, r.year): r.prev for r in prior_year_join(df, ["s"], "p").collect()}
    assert got == {("IND", 2022): None, ("IND", 2024): None, ("RES", 2023): None, ("RES", 2024): 5.0}


def test_indicator_panel_keeps_spine_keys_only(spark):
    cpi = spark.createDataFrame([("2022-01", "US", 1.0), ("2022-02", "US", 2.0)], "period string, c string, cpi double")
    une = spark.createDataFrame([("2022-01", "US", 4.0), ("2022-03", "US", 5.0)], "period string, c string, u double")
    got = {(r.period, r.c): (r.cpi, r.u) for r in indicator_panel(cpi, [une], ["period", "c"]).collect()}
    assert got == {("2022-01", "US"): (1.0, 4.0), ("2022-02", "US"): (2.0, None)}


def test_reindex_labels(spark):
    labels = spark.createDataFrame([("Q1",), ("Q2",), ("Q3",)], "q string")
    df = spark.createDataFrame([("Q1", 1.0), ("Q3", 3.0)], "q string, v double")
    assert sorted((r.q, r.v) for r in reindex_labels(labels, df, "q").collect()) == [("Q1", 1.0), ("Q2", None), ("Q3", 3.0)]
    assert reindex_labels(labels, df, "q", drop_gaps=True).count() == 2


def test_conditional_shares_and_value_counts(spark):
    df = spark.createDataFrame([("2022-01", "Fossil", 60.0), ("2022-01", "Renewable", 40.0), ("2022-02", "Fossil", 10.0)],
                               "period string, cat string, v double")
    got = {r.period: r for r in conditional_shares(df, ["period"], "v", {
        "ren": F.col("cat") == "Renewable", "fos": F.col("cat") == "Fossil"}).collect()}
    assert got["2022-01"].ren == 40.0 and got["2022-01"].fos == 60.0
    assert got["2022-02"].ren is None and got["2022-02"].fos == 100.0
    assert {r.cat: r.rows for r in value_counts(df, "cat").collect()} == {"Fossil": 2, "Renewable": 1}


def test_resample_and_having(spark):
    df = spark.createDataFrame([("US", "2022-01", 1.0), ("US", "2022-02", 3.0), ("US", "2022-04", 5.0),
                                ("US", "2023-01", 9.0)], "c string, period string, v double")
    q = {(r.year, r.quarter): r.m for r in resample(df, ["c"], "quarter", {"m": ("avg", "v")}).collect()}
    assert q == {(2022, 1): 2.0, (2022, 2): 5.0, (2023, 1): 9.0}
    h = having(df, ["c"], {"n": ("count", "*")}, F.col("n") > 3).collect()
    assert len(h) == 1 and h[0].n == 4


def test_densify_periods_fills_the_grid(spark):
    df = spark.createDataFrame([("US", "2022-02", 1.0), ("CN", "2022-03", 2.0)], "c string, period string, v double")
    out = densify_periods(df, ["c"], "2022-01", "2022-03").collect()
    assert len(out) == 6
    assert {(r.c, r.period): r.v for r in out}[("US", "2022-01")] is None


def test_surrogate_keys_dense_in_order(spark, scratch):
    values = [(i * 7919) % 1000 for i in range(3000)] + [None]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(6)
    numbered = surrogate_keys(df, ["v", "i"], "id", start=10)
    want = sorted(((v, i) for i, v in enumerate(values)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.v, r.i, r.id) for r in numbered.collect()] == [(*r, 10 + n) for n, r in enumerate(want)]
    assert surrogate_keys(df.limit(0), ["v"], "id").count() == 0


def test_transpose_and_conform_types(spark):
    wide = spark.createDataFrame([("US", 1.0, 2.0), ("CN", 3.0, 4.0)], "c string, p1 double, p2 double")
    t = {r.label: (r.CN, r.US) for r in transpose_panel(wide, "c", ["CN", "US"], ["p1", "p2"]).collect()}
    assert t == {"p1": (3.0, 1.0), "p2": (4.0, 2.0)}
    raw = spark.createDataFrame([("2022-05", "7", "x")], "period string, n string, label string")
    out = conform_types(raw, {"n": "int", "label": "string"}, period="period").collect()[0]
    assert (out.n, out.year, out.month, out.quarter) == (7, 2022, 5, 2)
