"""Workbook readers on small invented cell tables."""

import datetime as dt

from gridwright.sources.tables import SCHEMAS
from gridwright.sources.workbooks import header_detect_scan, workbook_file_status, workbook_scan


def _inputs(spark):
    t = dt.datetime(2025, 3, 1)
    files = spark.createDataFrame([
        (1, "cpi_monthly_1.xlsx", t, 100), (2, "gdp_monthly_2.xlsx", t, 100),
        (3, "industrial_bycountry_3.xlsx", t, 100), (4, "cpi_monthly_4.xls", t, 10)], SCHEMAS["workbook_files"])
    cells = [
        # workbook 1: sheet 'monthly' is the second sheet; row 2 is blank
        (1, 0, "notes", 0, 0, "about"), (1, 1, "monthly", 0, 1, " United States "), (1, 1, "monthly", 0, 2, "Canada"),
        (1, 1, "monthly", 0, 3, "Japan"),
        (1, 1, "monthly", 1, 0, "2022M01"), (1, 1, "monthly", 1, 1, "1.5"), (1, 1, "monthly", 1, 2, "9"),
        (1, 1, "monthly", 1, 3, ".."),
        (1, 1, "monthly", 3, 0, "2022M2"), (1, 1, "monthly", 3, 1, " 2.5 "), (1, 1, "monthly", 3, 3, "4"),
        (1, 1, "monthly", 4, 0, "2021M12"), (1, 1, "monthly", 4, 1, "7"),
        (1, 1, "monthly", 5, 0, "2022M13"), (1, 1, "monthly", 5, 1, "8"),
        # workbook 2: no sheet named monthly, so the first sheet is used
        (2, 0, "Sheet1", 0, 1, "Brazil"), (2, 0, "Sheet1", 1, 0, "2024M12"), (2, 0, "Sheet1", 1, 1, "3.25"),
        (2, 1, "other", 0, 1, "Brazil"), (2, 1, "other", 1, 0, "2024M11"), (2, 1, "other", 1, 1, "1"),
        # workbook 3: metadata rows, then a header with more than five cells, countries in rows
        (3, 0, "Data", 0, 0, "Data Source"), (3, 0, "Data", 0, 1, "WDI"),
        (3, 0, "Data", 2, 0, "Country Name"), (3, 0, "Data", 2, 1, "Country Code"),
        (3, 0, "Data", 2, 2, "Indicator Name"), (3, 0, "Data", 2, 3, "Indicator Code"),
        (3, 0, "Data", 2, 4, "2022M01"), (3, 0, "Data", 2, 5, "2022M02"),
        (3, 0, "Data", 3, 0, "Germany "), (3, 0, "Data", 3, 4, "10"), (3, 0, "Data", 3, 5, "x"),
        (3, 0, "Data", 4, 0, "Atlantis"), (3, 0, "Data", 4, 4, "5"),
        (3, 1, "Metadata - Countries", 0, 0, "Country Name"),
    ]
    return files, spark.createDataFrame(cells, SCHEMAS["sheet_cells"])


def test_workbook_scan(spark):
    files, cells = _inputs(spark)
    got = {(r.workbook_id, r.period, r.country_name): (r.indicator, r.value)
           for r in workbook_scan(files, cells).collect()}
    assert got == {(1, "2022-01", "United States"): ("cpi", 1.5), (1, "2022-02", "United States"): ("cpi", 2.5),
                   (1, "2022-02", "Japan"): ("cpi", 4.0), (2, "2024-12", "Brazil"): ("gdp", 3.25)}


def test_header_detect_scan(spark):
    files, cells = _inputs(spark)
    got = [tuple(r) for r in header_detect_scan(files, cells).collect()]
    assert got == [(3, "industrial", "Germany", "2022-01", 10.0)]


def test_workbook_file_status(spark):
    files, cells = _inputs(spark)
    got = {r.workbook_id: (r.status, r.sheet_used, r.long_rows) for r in workbook_file_status(files, cells).collect()}
    assert got == {1: ("ok", "monthly", 3), 2: ("ok", "Sheet1", 1), 3: ("ok", "Data", 1), 4: ("error", None, 0)}
