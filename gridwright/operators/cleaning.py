"""Row selection and cleaning operators.

"Keep one row per key" operators use ``max_by``/``min_by`` over a struct ordering.
Those are ordinary aggregates, so Spark combines them map-side before the shuffle:
a key holding a large share of all rows is reduced in every task instead of being
sorted in one, which a ``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              values: Sequence[str]) -> DataFrame:
    """One row per key: the `values` of the row with the greatest `order` (compared left to right)."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(picked.alias("_pick")).select(*keys, "_pick.*")


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             values: Sequence[str]) -> DataFrame:
    """One row per key: the `values` of the row with the smallest `order`."""
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(picked.alias("_pick")).select(*keys, "_pick.*")


def select_available(df: DataFrame, wanted: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Keep the wanted columns that exist, in wanted order; also return the absent names."""
    present = [c for c in wanted if c in df.columns]
    missing = [c for c in wanted if c not in df.columns]
    return df.select(*present), missing


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Trim column names, then rename by map."""
    out = df.toDF(*[c.strip() for c in df.columns])
    return out.withColumnsRenamed(renames) if renames else out


def drop_missing(df: DataFrame, subset: Sequence[str], how: str = "any") -> DataFrame:
    """Drop rows where any (or all) of `subset` are NULL."""
    return df.na.drop(how=how, subset=list(subset))


def drop_negative(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose measure is >= 0; NULL also drops."""
    return df.filter(F.col(col) >= 0)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Constant for missing values."""
    return df.na.fill(defaults)


def impute_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace NULLs by the series mean per key (means computed by one grouped aggregate)."""
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    joined = df.join(means, list(keys), "left") if keys else with_global(df, means)
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in cols else F.col(c)
          for c in df.columns])


def with_global(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The aggregate has exactly one row, so broadcasting it is bounded; the join is an
    equi-join on a constant key.
    """
    key = "_global_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner")
            .drop(key))


def conform_types(df: DataFrame, schema: dict[str, str], period: str | None = None) -> DataFrame:
    """Cast columns to the given SQL types (labels to string, date parts to int) with safe casts.

    When `period` names a 'YYYY-MM' column, absent year, month and quarter columns are
    derived from it.
    """
    from gridwright.functions.columns import period_parts

    out = df.withColumns({c: F.col(c).try_cast(t) for c, t in schema.items() if c in df.columns})
    if period is not None:
        parts = period_parts(period)
        out = out.withColumns({k: v for k, v in parts.items() if k not in out.columns})
    return out
