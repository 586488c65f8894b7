"""Grouped statistics as aggregates: correlation tests, regression and correlation matrices.

Every test runs for all groups at once as one grouped aggregate of moments
(``regr_*`` functions); p-values come from `gridwright.functions.stats`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwright.functions.stats import pearson_r, two_sided_t_p


def pearson_test(df: DataFrame, keys: Sequence[str], x: str, y: str, min_n: int = 0) -> DataFrame:
    """Per group: n complete pairs, Pearson r and its two-sided p; groups under `min_n` pairs dropped."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pearson_r(x, y).alias("r"))
    agg = agg.filter(F.col("n") >= min_n) if min_n else agg
    return agg.withColumn("p", two_sided_t_p("r", "n"))


def linear_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group least-squares moments and fit of y on x: n, distinct x, slope, intercept, r, se."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(x).alias("distinct_x"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    varies = F.col("sxx") > 0
    return g.withColumns({
        "slope": F.when(varies, slope),
        "intercept": F.when(varies, F.col("mean_y") - slope * F.col("mean_x")),
        "r": F.when(varies & (F.col("syy") > 0),
                    F.least(F.greatest(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))),
                                       F.lit(-1.0)), F.lit(1.0))),
        "rss": F.when(varies, F.greatest(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")),
                                         F.lit(0.0))),
    })


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of `cols` after listwise deletion, in long form (x, y, n, r)."""
    complete = df.select(*cols).na.drop(how="any")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            r = (F.when(F.var_pop(a) > 0, F.lit(1.0)) if a == b else pearson_r(a, b))
            aggs.append(r.alias(f"r__{a}__{b}"))
    wide = complete.agg(*aggs)
    pairs = []
    for a in cols:
        for b in cols:
            i, j = cols.index(a), cols.index(b)
            name = f"r__{a}__{b}" if i <= j else f"r__{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(name).alias("r")))
    out = wide.select("n", F.explode(F.array(*pairs)).alias("p"))
    return out.select(F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("n").cast("long").alias("n"),
                      F.when(F.col("n") >= 2, F.col("p.r")).alias("r"))
