import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwright.functions import (
    api_period,
    fuel_attributes,
    indicator_period,
    pearson_r,
    to_number,
    two_sided_t_p,
    whole_number_int,
)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_indicator_period_forms(spark):
    good = ["2022M1", " 2022M01 ", "2022-01", "2022.0", "2022"]
    assert _one_col(spark, good, indicator_period) == ["2022-01"] * 5
    assert _one_col(spark, ["junk", "2022M13", "2022-13", "", None, "2022M0"], indicator_period) == [None] * 6
    assert _one_col(spark, ["2024M12", "1999M7"], indicator_period) == ["2024-12", "1999-07"]


def test_api_period_forms(spark):
    vals = ["2023-04", " 2023-04", "2023-4", "202304", "junk", "2024-13", "", None, "2023-00"]
    assert _one_col(spark, vals, api_period) == ["2023-04", "2023-04", "2023-04", None, None, None, None, None, None]


def test_to_number(spark):
    vals = [" 1.5 ", "x", "", "NaN", "1,491.132", "NA", "2.808803e+02", " -8.496 ", "--", "W", "+3", None, "Infinity"]
    got = _one_col(spark, vals, to_number)
    assert got[0] == 1.5 and got[6] == pytest.approx(280.8803) and got[7] == -8.496 and got[10] == 3.0
    assert [got[i] for i in (1, 2, 3, 4, 5, 8, 9, 11, 12)] == [None] * 9


def test_whole_number_int(spark):
    assert _one_col(spark, ["1.0", " 1", "01", "99 ", "1.5", "x", None], whole_number_int) == [1, 1, 1, 99, None, None, None]


def test_fuel_attributes_unknown_is_other(spark):
    df = spark.createDataFrame([("SUN",), ("XYZ",), (None,)], "c string")
    attrs = fuel_attributes("c")
    rows = df.select(*[v.alias(k) for k, v in attrs.items()]).collect()
    assert tuple(rows[0]) == ("Solar", "Renewable", True)
    assert tuple(rows[1]) == ("Other", "Other", False)
    assert tuple(rows[2]) == ("Other", "Other", False)


def _t_p_numeric(r, n):
    """Two-sided p of Student's t by numeric integration of the density (brute force)."""
    v = n - 2
    t = abs(r) * math.sqrt(v / (1 - r * r))
    xs = np.linspace(0.0, t, 200001)
    dens = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2)) * (1 + xs * xs / v) ** (-(v + 1) / 2)
    return 1.0 - 2 * np.trapezoid(dens, xs)


@pytest.mark.parametrize("n", [3, 4, 5, 6, 9, 12, 25, 36])
def test_t_p_value_matches_integration(spark, n):
    rs = [-0.93, -0.4, 0.05, 0.3, 0.77]
    df = spark.createDataFrame([(r, n) for r in rs], "r double, n int")
    got = [x[0] for x in df.select(two_sided_t_p("r", "n")).collect()]
    for r, p in zip(rs, got):
        assert p == pytest.approx(_t_p_numeric(r, n), abs=2e-5)


def test_tiny_p_values_keep_their_digits(spark):
    """Against the series of the incomplete beta function, whose terms are all positive."""
    def tail(r, n):
        a, x, term, total, k = (n - 2) / 2, 1 - r * r, 1.0, 0.0, 0
        while term > 1e-18 * total:
            total, term, k = total + term, term * (a + 0.5 + k) / (a + 1 + k) * x, k + 1
        return total * math.exp(a * math.log(x) + math.log(r) - math.log(a) - math.lgamma(a) - math.lgamma(0.5) + math.lgamma(a + 0.5))

    cases = [(r, n) for r in (0.01, 0.3, 0.8, 0.99) for n in (3, 4, 11, 36, 37, 400, 5000)]
    got = spark.createDataFrame(cases, "r double, n int").select("r", "n", two_sided_t_p("r", "n").alias("p")).collect()
    assert min(row.p for row in got if row.p > 0) < 1e-30
    for row in got:
        assert row.p == pytest.approx(tail(row.r, row.n), rel=1e-9, abs=1e-300)


def test_t_p_value_edges(spark):
    df = spark.createDataFrame([(1.0, 10), (-1.0, 7), (0.0, 10), (0.5, 2), (None, 10)], "r double, n int")
    got = [x[0] for x in df.select(two_sided_t_p("r", "n")).collect()]
    assert got[0] == 0.0 and got[1] == 0.0 and got[2] == pytest.approx(1.0) and got[3] is None and got[4] is None


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert df.agg(pearson_r("x", "y")).collect()[0][0] is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (None, 1.0)], "x double, y double")
    want = np.corrcoef([1, 2, 3], [2.0, 4.1, 5.9])[0, 1]
    assert df2.agg(pearson_r("x", "y")).collect()[0][0] == pytest.approx(want)
