"""Indicator workbooks delivered as sheet cells: monthly layout and header-detected layout.

Workbooks arrive as one row per cell (workbook, sheet, row, column, text).  Both readers
are joins and aggregates over cells: the sheet choice and the header row are small
per-workbook aggregates joined back, and the country/period labels are joined to the
value cells on (workbook, row) and (workbook, column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.functions.columns import to_number

TARGET_NAMES = [name for name, _, _ in C.TARGET_COUNTRIES]
_MONTHLY_LABEL = r"^([0-9]{4})M([0-9]{1,2})$"
_HEADER_LABEL = r"^([0-9]{4})M([0-9]{2})$"


def _label_period(text, pattern: str):
    t = F.trim(text)
    month = F.regexp_extract(t, pattern, 2).try_cast("int")
    ok = t.rlike(pattern) & month.between(1, 12)
    return F.when(ok, F.concat(F.regexp_extract(t, pattern, 1), F.lit("-"),
                               F.lpad(F.regexp_extract(t, pattern, 2), 2, "0")))


def workbooks_of_kind(files: DataFrame, marker: str) -> DataFrame:
    """Workbooks whose file name contains `marker`, with the indicator named before it."""
    return files.filter(F.col("file_name").contains(marker)).select(
        "workbook_id", F.substring_index("file_name", marker, 1).alias("indicator"))


def monthly_sheet_choice(cells: DataFrame) -> DataFrame:
    """Per workbook: the sheet named 'monthly', else the smallest sheet_index."""
    sheets = cells.select("workbook_id", "sheet_index", "sheet_name").distinct()
    order = F.struct((F.col("sheet_name") != "monthly").alias("not_monthly"), F.col("sheet_index"))
    return sheets.groupBy("workbook_id").agg(F.min_by(F.struct("sheet_index", "sheet_name"), order).alias("s")).select(
        "workbook_id", "s.sheet_index", "s.sheet_name")


def first_sheet_choice(cells: DataFrame) -> DataFrame:
    """Per workbook: the sheet with the smallest sheet_index."""
    sheets = cells.select("workbook_id", "sheet_index", "sheet_name").distinct()
    return sheets.groupBy("workbook_id").agg(F.min(F.struct("sheet_index", "sheet_name")).alias("s")).select(
        "workbook_id", "s.sheet_index", "s.sheet_name")


def workbook_scan(files: DataFrame, cells: DataFrame, years: Sequence[int] = (2022, 2023, 2024),
                  countries: Sequence[str] = TARGET_NAMES) -> DataFrame:
    """Monthly-layout workbooks (row 0 countries, column 0 periods) to long rows."""
    books = workbooks_of_kind(files, "_monthly_")
    wc = cells.join(books.select("workbook_id"), "workbook_id", "left_semi")
    sheet = monthly_sheet_choice(wc)
    used = wc.join(sheet.select("workbook_id", "sheet_index"), ["workbook_id", "sheet_index"], "left_semi")
    header = used.filter((F.col("row_idx") == 0) & (F.col("col_idx") >= 1)).select(
        "workbook_id", "col_idx", F.trim("cell").alias("country_name"))
    labels = used.filter((F.col("row_idx") >= 1) & (F.col("col_idx") == 0)).select(
        "workbook_id", "row_idx", _label_period(F.col("cell"), _MONTHLY_LABEL).alias("period")).filter(
        F.col("period").isNotNull() & F.substring("period", 1, 4).cast("int").isin(list(years)))
    values = used.filter((F.col("row_idx") >= 1) & (F.col("col_idx") >= 1)).select(
        "workbook_id", "row_idx", "col_idx", to_number("cell").alias("value")).filter(F.col("value").isNotNull())
    out = (values.join(labels, ["workbook_id", "row_idx"], "inner")
           .join(header.filter(F.col("country_name").isin(list(countries))), ["workbook_id", "col_idx"], "inner")
           .join(books, "workbook_id", "inner"))
    return out.select("workbook_id", "indicator", "period", "country_name", "value")


def header_detect_scan(files: DataFrame, cells: DataFrame, countries: Sequence[str] = TARGET_NAMES,
                       min_cells: int = 5) -> DataFrame:
    """Workbooks with metadata rows above a header and countries in rows, to long rows.

    The header is the first row of the first sheet with more than `min_cells` non-empty
    cells; 'Country Name' marks the country column and 'YYYYMmm' cells the periods.
    """
    books = workbooks_of_kind(files, "_bycountry_")
    wc = cells.join(books.select("workbook_id"), "workbook_id", "left_semi")
    sheet = first_sheet_choice(wc)
    used = wc.join(sheet.select("workbook_id", "sheet_index"), ["workbook_id", "sheet_index"], "left_semi")
    nonempty = F.col("cell").isNotNull() & (F.trim("cell") != "")
    header_row = (used.groupBy("workbook_id", "row_idx").agg(F.count_if(nonempty).alias("n"))
                  .filter(F.col("n") > min_cells)
                  .groupBy("workbook_id").agg(F.min("row_idx").alias("header_row")))
    cells_h = used.join(header_row, "workbook_id", "inner")
    head = cells_h.filter(F.col("row_idx") == F.col("header_row"))
    country_col = head.filter(F.trim("cell") == "Country Name").groupBy("workbook_id").agg(
        F.min("col_idx").alias("country_col"))
    period_cols = head.select("workbook_id", "col_idx",
                              _label_period(F.col("cell"), _HEADER_LABEL).alias("period")).filter(
        F.col("period").isNotNull())
    body = cells_h.filter(F.col("row_idx") > F.col("header_row"))
    names = body.join(country_col, "workbook_id", "inner").filter(F.col("col_idx") == F.col("country_col")).select(
        "workbook_id", "row_idx", F.trim("cell").alias("country_name")).filter(
        F.col("country_name").isin(list(countries)))
    values = body.select("workbook_id", "row_idx", "col_idx", to_number("cell").alias("value")).filter(
        F.col("value").isNotNull())
    out = (values.join(period_cols, ["workbook_id", "col_idx"], "inner")
           .join(names, ["workbook_id", "row_idx"], "inner")
           .join(books, "workbook_id", "inner"))
    return out.select("workbook_id", "indicator", "country_name", "period", "value")


def workbook_file_status(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per uploaded workbook: readable or not, sheet used and long rows produced."""
    has_cells = cells.groupBy("workbook_id").agg(F.lit(True).alias("_has"))
    monthly_sheet = monthly_sheet_choice(cells).select("workbook_id", F.col("sheet_name").alias("_m_sheet"))
    first_sheet = first_sheet_choice(cells).select("workbook_id", F.col("sheet_name").alias("_b_sheet"))
    rows_m = workbook_scan(files, cells).groupBy("workbook_id").agg(F.count(F.lit(1)).alias("_m_rows"))
    rows_b = header_detect_scan(files, cells).groupBy("workbook_id").agg(F.count(F.lit(1)).alias("_b_rows"))
    out = (files.join(has_cells, "workbook_id", "left").join(monthly_sheet, "workbook_id", "left")
           .join(first_sheet, "workbook_id", "left").join(rows_m, "workbook_id", "left")
           .join(rows_b, "workbook_id", "left"))
    ok = F.coalesce(F.col("_has"), F.lit(False))
    is_m = F.col("file_name").contains("_monthly_")
    is_b = F.col("file_name").contains("_bycountry_")
    sheet = F.when(~ok, F.lit(None).cast("string")).when(is_m, F.col("_m_sheet")).when(is_b, F.col("_b_sheet"))
    rows = F.when(~ok, F.lit(0)).when(is_m, F.coalesce("_m_rows", F.lit(0))).when(
        is_b, F.coalesce("_b_rows", F.lit(0))).otherwise(F.lit(0))
    return out.select("workbook_id", "file_name", F.when(ok, "ok").otherwise("error").alias("status"),
                      sheet.alias("sheet_used"), rows.cast("long").alias("long_rows"))
