"""Join operators of the warehouse, all equi-joins.

Dimension-sized sides (calendars, member lists, one row per period) are broadcast
explicitly only where their size is bounded by the configuration; everything else is
left to Spark's size-checked automatic broadcast and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def indicator_panel(spine: DataFrame, others: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join indicator frames onto the spine on `keys`; keys missing from the spine are lost."""
    out = spine
    for df in others:
        out = out.join(df, list(keys), "left")
    return out


def dimension_lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Add dimension attributes; unmatched fact rows stay (the dimension is broadcast)."""
    return fact.join(F.broadcast(dim), on, "left")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Inner join of a fact to each (dimension, key); rows without a match drop out."""
    out = fact
    for dim, on in dims:
        out = out.join(F.broadcast(dim), on, "inner")
    return out


def enrich_by_period(fact: DataFrame, panel: DataFrame, entity_col: str, entity: str,
                     columns: Sequence[str], period: str = "period") -> DataFrame:
    """Attach one entity's monthly series to every fact row of the same month."""
    series = panel.filter(F.col(entity_col) == entity).select(period, *columns)
    return fact.join(F.broadcast(series), period, "left")


def align_series(driver: DataFrame, panel: DataFrame, on: str = "period",
                 x: str = "x", y: str = "y") -> DataFrame:
    """Pair a driver series with every entity's series; keep complete pairs only."""
    return panel.join(F.broadcast(driver), on, "inner").filter(F.col(x).isNotNull() & F.col(y).isNotNull())


def prior_year_join(df: DataFrame, keys: Sequence[str], value: str, year: str = "year",
                    out: str = "prev") -> DataFrame:
    """The same key's value for year - 1 (NULL across a gap; never an earlier year)."""
    prev = df.select(*keys, (F.col(year) + 1).alias(year), F.col(value).alias(out))
    return df.join(prev, [*keys, year], "left")


def reindex_labels(labels: DataFrame, df: DataFrame, key: str, drop_gaps: bool = False) -> DataFrame:
    """Align a series to a label list; labels without data keep NULLs unless `drop_gaps`."""
    return labels.join(df, key, "inner" if drop_gaps else "left")
