"""Reshaping operators: melt, pivot, month calendars and annual-to-monthly expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwright.functions.columns import month_name, period_parts
from gridwright.session import shared_dir


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "variable",
         value: str = "value", drop_null: bool = False) -> DataFrame:
    """Wide to long; NULL values are kept unless `drop_null`."""
    out = df.unpivot(list(ids), list(values), variable, value)
    return out.filter(F.col(value).isNotNull()) if drop_null else out


def pivot(df: DataFrame, rows: Sequence[str], col: str, values: Sequence[object], measure: str,
          agg: str = "sum", fill: object | None = None) -> DataFrame:
    """Long to wide with a fixed column order; optional fill of absent cells."""
    fn = {"sum": F.sum, "mean": F.avg, "avg": F.avg, "first": F.first, "max": F.max,
          "min": F.min}[agg]
    out = df.groupBy(*rows).pivot(col, list(values)).agg(fn(measure))
    if fill is not None:
        out = out.na.fill({str(v): fill for v in values})
    return out


def month_sequence(start: str, end: str) -> Column:
    """Array of first-of-month dates from `start` to `end` ('YYYY-MM', inclusive)."""
    return F.sequence(F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")),
                      F.expr("interval 1 month"))


def month_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Month calendar: 1-based time_id, period 'YYYY-MM', year, month, quarter, month_name."""
    base = spark.range(1).select(F.posexplode(month_sequence(start, end)).alias("pos", "d"))
    period = F.date_format("d", "yyyy-MM")
    return base.select(
        (F.col("pos") + 1).cast("int").alias("time_id"),
        period.alias("period"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.quarter("d").alias("quarter"),
        F.date_format("d", "MMMM").alias("month_name"),
    )


def time_id(period: Column | str, start: str, end: str) -> Column:
    """The calendar's time_id of a period, computed arithmetically; NULL outside [start, end]."""
    p = F.col(period) if isinstance(period, str) else period
    parts = period_parts(p)
    sy, sm = int(start[:4]), int(start[5:7])
    idx = (parts["year"] - sy) * 12 + (parts["month"] - sm) + 1
    return F.when(p.between(start, end), idx.cast("int"))


def annual_to_monthly(df: DataFrame, keys: Sequence[str], year: str, value: str,
                      years: Sequence[int], members: DataFrame | None = None) -> DataFrame:
    """Repeat a yearly value over 12 months, undivided, on a full key x year x month grid.

    `df` holds at most one row per (keys, year).  The grid is every key of `members`
    (default: the keys of `df`) times `years` times months 1-12, generated by explode;
    a missing year gives twelve NULL months.
    """
    base = members.select(*keys) if members is not None else df.select(*keys)
    grid = (base.distinct()
            .select(*keys, F.explode(F.array(*[F.lit(int(y)) for y in years])).alias(year))
            .select(*keys, year, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    out = grid.join(df.select(*keys, year, value), [*keys, year], "left")
    return out.withColumn("period", F.concat(F.col(year).cast("string"), F.lit("-"),
                                             F.lpad(F.col("month").cast("string"), 2, "0")))


def add_period_parts(df: DataFrame, period: str = "period",
                     with_month_name: bool = False) -> DataFrame:
    """Add year, month and quarter (and optionally month_name) from a 'YYYY-MM' column."""
    parts = period_parts(period)
    out = df.withColumns(parts)
    if with_month_name:
        out = out.withColumn("month_name", month_name(period))
    return out


def transpose_panel(df: DataFrame, index: str, members: Sequence[str], labels: Sequence[str], name: str = "label") -> DataFrame:
    """Swap entity and period axes: the columns `labels` become rows, and each of `members` a column."""
    long = df.unpivot([index], list(labels), name, "_value")
    return long.groupBy(name).pivot(index, list(members)).agg(F.first("_value"))


def densify_periods(df: DataFrame, keys: Sequence[str], start: str, end: str, period: str = "period") -> DataFrame:
    """Every month in [start, end] for every observed key, values left-joined (NULL where absent).

    The grid is generated by exploding the month sequence per key, not by a join.
    """
    grid = (df.select(*keys).distinct()
            .select(*keys, F.explode(month_sequence(start, end)).alias("_d"))
            .select(*keys, F.date_format("_d", "yyyy-MM").alias(period)))
    return grid.join(df, [*keys, period], "left")


def surrogate_keys(df: DataFrame, order_by: Sequence[str], out: str, start: int = 1) -> DataFrame:
    """Dense ids in `order_by` order, starting at `start`; rows keep that order, also when written to files.

    Rows are dealt to tasks by ranges of the order and sorted there. An id is the row's place in
    its range after the rows of all earlier ranges, so no task sees more than one range. The rows
    are checkpointed in between: counted and numbered ranges must be the same.
    """
    shared_dir(df.sparkSession)
    row = F.monotonically_increasing_id()  # range number in the upper half, place in the lower 33 bits
    ranges = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_row", row).checkpoint()
    part = F.shiftright("_row", 33)
    sizes = ranges.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", before.alias("_before"))  # one row per task
    place = F.col("_row").bitwiseAND((1 << 33) - 1)
    numbered = ranges.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_before") + place + start).alias(out), *df.columns)
