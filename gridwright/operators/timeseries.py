"""Window operators over keyed, period-ordered series.

All windows are partitioned by the series keys.  Callers aggregate to period grain
first, so a partition holds one row per period of one series (bounded by the
calendar, not by the data volume).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: Sequence[str | Column]):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy(*order)


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Carry the last non-NULL value forward per series, without limit; leading gaps stay NULL."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def pct_change(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
               suffix: str = "_chg") -> DataFrame:
    """100 * (x / previous row's x - 1) by row position; NULL on the first row or a zero base."""
    w = series_window(keys, order)
    return df.withColumns({
        f"{c}{suffix}": F.try_multiply(F.try_subtract(F.try_divide(F.col(c), F.lag(c).over(w)),
                                                      F.lit(1.0)), F.lit(100.0))
        for c in cols})


def rolling_std(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, n: int = 6,
                out: str | None = None) -> DataFrame:
    """Trailing n-row sample standard deviation; NULL until the frame holds n values."""
    w = series_window(keys, order).rowsBetween(1 - n, 0)
    out = out or f"{col}_rolling_std"
    return df.withColumn(out, F.when(F.count(col).over(w) == n, F.stddev_samp(col).over(w)))


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, out: str = "share_pct") -> DataFrame:
    """100 * value / the partition total of value; NULL when that total is NULL or 0."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return df.withColumn(out, F.try_divide(F.col(value) * 100.0, F.sum(value).over(w)))


def average_rank(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Tie-averaged 1-based rank of `col` within each key (NULLs get no rank)."""
    out = out or f"{col}_rank"
    w = series_window(keys, [F.col(col).asc()])
    ties = Window.partitionBy(*keys, col) if keys else Window.partitionBy(col)
    rank = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return df.withColumn(out, F.when(F.col(col).isNotNull(), rank.cast("double")))


def row_index(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "idx") -> DataFrame:
    """1-based row position per series."""
    return df.withColumn(out, F.row_number().over(series_window(keys, order)))


def lagged_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], x: str, y: str,
                 lags: Sequence[int]) -> DataFrame:
    """Pairs x at row i with y at row i + k for every lag k, by row position within each series.

    Rows are numbered per series, the x side is exploded over the lags and joined to the
    y side on (keys, position); the result has one row per (keys, lag, position).
    """
    indexed = row_index(df, keys, order, "_pos")
    xs = indexed.select(*keys, "_pos", F.col(x).alias("x"),
                        F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("lag"))
    xs = xs.withColumn("_tpos", F.col("_pos") + F.col("lag"))
    ys = indexed.select(*keys, F.col("_pos").alias("_tpos"), F.col(y).alias("y"))
    return xs.join(ys, [*keys, "_tpos"], "inner").drop("_tpos")


def zscore(df: DataFrame, keys: Sequence[str], cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Mean-impute NULLs, then standardize by the population std of the imputed series.

    The series statistics come from one grouped aggregate joined back by key; a
    constant series gives NULL scores.
    """
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                  *[F.avg(c).alias(f"_m_{c}") for c in cols],
                                  *[F.var_pop(c).alias(f"_v_{c}") for c in cols],
                                  *[F.count(c).alias(f"_n_{c}") for c in cols])
    if keys:
        joined = df.join(stats, list(keys), "inner")
    else:
        from gridwright.operators.cleaning import with_global
        joined = with_global(df, stats)
    out = joined
    for c in cols:
        std = F.sqrt(F.col(f"_v_{c}") * F.col(f"_n_{c}") / F.col("_rows"))
        val = F.coalesce(F.col(c), F.col(f"_m_{c}"))
        out = out.withColumn(f"{c}{suffix}", F.when(std > 0, (val - F.col(f"_m_{c}")) / std))
    return out.select(*df.columns, *[f"{c}{suffix}" for c in cols])
