"""Grouped aggregate operators: group/having, distinct values, value counts, shares, resampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FUNCS = {"sum": F.sum, "avg": F.avg, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count}


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Grouped (or global, with no keys) aggregates: {out: (func, column)}; column '*' counts rows."""
    cols = [(F.count(F.lit(1)) if c == "*" else _FUNCS[f](c)).alias(out) for out, (f, c) in aggs.items()]
    return df.groupBy(*keys).agg(*cols)


def having(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, tuple[str, str]], predicate: Column) -> DataFrame:
    """Grouped aggregates filtered on an aggregate."""
    return group_aggregate(df, keys, aggs).filter(predicate)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per category."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def conditional_shares(df: DataFrame, keys: Sequence[str], value: str,
                       conditions: Mapping[str, Column]) -> DataFrame:
    """Percent of each group's total for every named condition, in one pass; NULL if no row matches."""
    total = F.sum(value)
    shares = [F.try_divide(F.sum(F.when(cond, F.col(value))) * 100.0, total).alias(name)
              for name, cond in conditions.items()]
    return df.groupBy(*keys).agg(total.alias("total"), *shares)


def resample(df: DataFrame, keys: Sequence[str], grain: str, aggs: Mapping[str, tuple[str, str]],
             period: str = "period") -> DataFrame:
    """Months to quarters or years; a mean is the unweighted mean of the monthly values."""
    year = F.substring(period, 1, 4).cast("int").alias("year")
    if grain == "year":
        groups = [year]
    elif grain == "quarter":
        groups = [year, (((F.substring(period, 6, 2).cast("int") - 1) / 3).cast("int") + 1).alias("quarter")]
    else:
        raise ValueError(f"unknown grain {grain!r}")
    cols = [(F.count(F.lit(1)) if c == "*" else _FUNCS[f](c)).alias(out) for out, (f, c) in aggs.items()]
    return df.groupBy(*keys, *groups).agg(*cols)
