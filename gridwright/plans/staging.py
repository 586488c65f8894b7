"""Extract and cleaning queries: raw pages, indicator files and workbooks to staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.sources import api_pages as P
from gridwright.sources import workbooks as W
from gridwright.plans import warehouse as WH
from gridwright.plans.warehouse import Warehouse
from gridwright.session import shared_dir
from gridwright.sources.csv_files import read_csv, write_csv
from gridwright.sources.sinks import next_version_path


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def extract_generation_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw pages of generation fetches flattened to one staged row per record."""
    raw = _wh(spark, data_dir).raw
    return P.extract_generation_pages(raw.api_pages, raw.fetch_runs)


def extract_retail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw pages of retail-sales fetches flattened to one staged row per record."""
    raw = _wh(spark, data_dir).raw
    return P.extract_retail_pages(raw.api_pages, raw.fetch_runs)


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of raw pages the extract does not use, with the reason."""
    return P.rejected_pages(_wh(spark, data_dir).raw.api_pages)


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: records received in accepted pages against the total the API announced."""
    return P.fetch_completeness(_wh(spark, data_dir).raw.api_pages)


def paged_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every fetch read page after page from the saved answers, as a reader of the live API would."""
    return P.paged_records(_wh(spark, data_dir).raw.api_pages)


def csv_staging_handoff(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Delivered generation records staged as CSV files and read back for the load, unchanged but for empty texts, which become NULL."""
    records = _wh(spark, data_dir).raw.generation_records
    path = next_version_path(spark, target or f"{shared_dir(spark)}/gridwright/csv_staging")
    write_csv(records, path)
    back = read_csv(spark, path, records.schema)
    return back.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in back.dtypes])


def extract_indicator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide indicator file unpivoted to long rows per target country, missing values kept."""
    return _wh(spark, data_dir).extracted_indicators()


def clean_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long indicator rows with periods normalized and restricted to the analysis window."""
    return _wh(spark, data_dir).clean_indicators()


def clean_indicators_dropna(spark: SparkSession, data_dir: str) -> DataFrame:
    """One non-NULL indicator value per (indicator, country, month), latest vintage first."""
    return WH.clean_indicators_dropna(_wh(spark, data_dir).clean_indicators())


def clean_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """US utility-sector generation records, typed, fuel-classified, dated and de-duplicated."""
    return _wh(spark, data_dir).clean_generation()


def clean_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """US retail-sales records, typed, dated and de-duplicated."""
    return _wh(spark, data_dir).clean_retail()


def latest_generation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current generation value per month, location, sector and fuel: the latest fetch wins."""
    return _wh(spark, data_dir).latest_generation_values()


def latest_retail_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current retail price, sales and revenue per month, state and sector: the latest fetch wins."""
    return _wh(spark, data_dir).latest_retail_values()


def generation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generation key: fetches, distinct values, first and latest value and largest revision."""
    raw = _wh(spark, data_dir).raw
    return WH.generation_revisions(raw.generation_records, raw.fetch_runs)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly-layout indicator workbooks read from their cells into long rows."""
    raw = _wh(spark, data_dir).raw
    return W.workbook_scan(raw.workbook_files, raw.sheet_cells)


def header_detect_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-row workbooks with metadata above a detected header, read into long rows."""
    raw = _wh(spark, data_dir).raw
    return W.header_detect_scan(raw.workbook_files, raw.sheet_cells)


def workbook_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded workbook: readable or not, the sheet used and the long rows produced."""
    raw = _wh(spark, data_dir).raw
    return W.workbook_file_status(raw.workbook_files, raw.sheet_cells)


def annual_to_monthly_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target country's annual GDP spread undivided over the twelve months of 2022-2024."""
    wh = _wh(spark, data_dir)
    members = wh.dim_country().select("country_code")
    return WH.annual_gdp_by_month(wh.clean_indicators(), members=members)
