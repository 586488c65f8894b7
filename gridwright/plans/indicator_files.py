"""Indicator figures from raw workbook files, and one current wide file per indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridwright.functions.columns import indicator_period, to_number
from gridwright.operators.cleaning import conform_types, latest_by, normalize_columns, select_available
from gridwright.operators.reshape import melt, pivot
from gridwright.plans.warehouse import Warehouse
from gridwright.session import shared_dir
from gridwright.sources.csv_files import read_csv, write_csv
from gridwright.sources.sinks import next_version_path
from gridwright.sources.workbooks import workbook_scan
from gridwright.sources.xlsx import read_workbooks

FILE_COUNTRIES = ["united_states", "china", "germany", "japan", "india", "united_kingdom", "france", "brazil", "canada", "italy", "mexico"]
FILE_NAME = r"^wb_(.+?)_([0-9]{8})_"


def workbook_file_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Figures per month and country from uploaded .xlsx files, written as a table beside the list of unreadable files."""
    uploads = Warehouse(spark, data_dir).raw.workbook_uploads
    path = next_version_path(spark, target or f"{shared_dir(spark)}/gridwright/workbook_uploads")
    read_workbooks(uploads, "upload_id").write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    broken = cells.where("sheet_index is null").select(F.col("workbook_id").alias("upload_id"))
    uploads.join(broken, "upload_id", "left_semi").select("upload_id", "file_name").write.parquet(f"{path}/unreadable")
    rows = workbook_scan(uploads.select(F.col("upload_id").alias("workbook_id"), "file_name"), cells.where("sheet_index is not null"))
    rows.select(F.col("workbook_id").alias("upload_id"), "indicator", "period", "country_name", "value").write.parquet(f"{path}/figures")
    return spark.read.parquet(f"{path}/figures")


def current_figures(indicator_wide: DataFrame) -> DataFrame:
    """(indicator, period, country columns): the latest number that any file has for each; missing cells displace none."""
    dated = indicator_wide.select(
        F.regexp_extract("file_name", FILE_NAME, 1).alias("indicator"), F.regexp_extract("file_name", FILE_NAME, 2).alias("vintage"),
        "file_name", "line_no", indicator_period("period_raw").alias("period"), *FILE_COUNTRIES).where("indicator <> '' and period is not null")
    cells = melt(dated, ["indicator", "vintage", "file_name", "line_no", "period"], FILE_COUNTRIES, "country", "cell")
    numbers = cells.withColumn("value", to_number("cell")).where("value is not null")
    latest = latest_by(numbers, ["indicator", "period", "country"], ["vintage", "file_name", -F.col("line_no")], ["value"])
    return pivot(latest, ["indicator", "period"], "country", FILE_COUNTRIES, "value", "first")


def read_wide_file(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A wide indicator file with its period and those of the country columns that it has, as numbers."""
    header = spark.read.option("header", True).csv(path).columns
    texts = read_csv(spark, path, StructType([StructField(c, StringType()) for c in header]))
    rows, _ = select_available(normalize_columns(texts), ["period", *columns])
    return conform_types(rows, {c: "double" for c in rows.columns if c != "period"})


def consolidated_indicator_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All downloads of each indicator merged into one wide CSV file set per indicator, and read back from there."""
    path = next_version_path(spark, target or f"{shared_dir(spark)}/gridwright/consolidated_indicators")
    current_figures(Warehouse(spark, data_dir).raw.indicator_wide).write.parquet(f"{path}/all")
    merged = spark.read.parquet(f"{path}/all")
    out = None
    for name in sorted(r.indicator for r in merged.select("indicator").distinct().collect()):
        write_csv(merged.where(F.col("indicator") == name).drop("indicator"), f"{path}/csv/{name}")
        rows = read_wide_file(spark, f"{path}/csv/{name}", FILE_COUNTRIES).select(F.lit(name).alias("indicator"), "period", *FILE_COUNTRIES)
        out = rows if out is None else out.unionByName(rows)
    return merged if out is None else out
