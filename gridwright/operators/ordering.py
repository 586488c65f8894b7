"""Sort, limit and top-k operators with explicit total orders.

Ascending sorts put NULLs last, as the warehouse's reports expect; ties are broken by
the listed keys so results do not depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Multi-key sort; each key is (column, ascending); NULLs last either way."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys])


def head(df: DataFrame, keys: Sequence[tuple[str, bool]], n: int) -> DataFrame:
    """First n rows in the given order."""
    return order_by(df, keys).limit(n)


def top_k(df: DataFrame, value: str, k: int, tie_keys: Sequence[str], partition: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """The k rows with the highest `value` (per partition), ties to the smallest `tie_keys`.

    Intended for aggregated inputs (one row per period or group); rows with NULL values
    are skipped.
    """
    w = (Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))).orderBy(
        F.col(value).desc(), *[F.col(c).asc() for c in tie_keys])
    ranked = df.filter(F.col(value).isNotNull()).withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)


def peak_period(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Earliest period of each series' maximum; NULL values never win (one aggregate, no sort)."""
    order: Column = F.when(F.col(value).isNotNull(), F.struct(-F.col(value), F.col(period)))
    return df.groupBy(*keys).agg(F.min_by(period, order).alias(f"{value}_peak_period"))
