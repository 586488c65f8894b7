"""Declared schemas of the raw warehouse inputs and a reader that applies them.

Staged API values arrive as text exactly as delivered, so every measure column is
declared as STRING and coerced later by the cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, T = StringType(), IntegerType(), LongType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "fetch_runs": _schema(
        ("fetch_id", L), ("route", S), ("frequency", S), ("request_start", S), ("request_end", S),
        ("facets", S), ("page_size", I), ("attempt", I), ("started_at", T), ("finished_at", T),
        ("status", S), ("reported_total", I)),
    "generation_records": _schema(
        ("fetch_id", L), ("row_seq", I), ("period", S), ("location", S), ("state_description", S),
        ("sectorid", S), ("sector_description", S), ("fueltypeid", S), ("fuel_type_description", S),
        ("generation", S), ("generation_units", S)),
    "retail_records": _schema(
        ("fetch_id", L), ("row_seq", I), ("period", S), ("stateid", S), ("state_description", S),
        ("sectorid", S), ("sector_name", S), ("customers", S), ("price", S), ("revenue", S),
        ("sales", S), ("price_units", S), ("revenue_units", S), ("sales_units", S)),
    "api_pages": _schema(
        ("page_id", L), ("fetch_id", L), ("request_offset", I), ("http_status", I),
        ("received_at", T), ("body", S)),
    "indicator_wide": _schema(
        ("file_name", S), ("line_no", I), ("period_raw", S), ("united_states", S), ("china", S),
        ("germany", S), ("japan", S), ("india", S), ("united_kingdom", S), ("france", S),
        ("brazil", S), ("canada", S), ("italy", S), ("mexico", S)),
    "workbook_files": _schema(
        ("workbook_id", L), ("file_name", S), ("uploaded_at", T), ("byte_size", L)),
    "sheet_cells": _schema(
        ("workbook_id", L), ("sheet_index", I), ("sheet_name", S), ("row_idx", I), ("col_idx", I),
        ("cell", S)),
    "workbook_uploads": _schema(("upload_id", L), ("file_name", S), ("received_at", T), ("content", BinaryType())),
    "country_members": _schema(
        ("change_id", L), ("country_code", S), ("country_name", S), ("region", S),
        ("income_group", S), ("changed_at", T)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, as a pattern that names a folder of files or a single file alike.

    Spark takes a plain path for a folder and refuses a file there.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from `data_dir` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class RawTables:
    """Lazy access to the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
