"""Releases of warehouse tables: readers see all tables of one load together, or those of the load before.

A load writes each table once, under `<target>/<table>/release=<n>`, facts in one folder per period.
It ends with the release's manifest, `<target>/manifest/release=<n>`: a row for every stored part,
with the release whose files hold it. A period that a load did not deliver keeps pointing at older
files, so replacing one month of a large fact writes one month. A load that fails leaves files that
no manifest names; the next load uses a new number.

Rules on single rows are counted while the rows are written, keys are grouped in what was written,
and a table that breaks a rule stops the release.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridwright.sources.contracts import TABLE_SPECS, assert_no_violations, row_rules, table_violations
from gridwright.sources.sinks import latest_version, next_version

MANIFEST = "table_name STRING, part STRING, files BIGINT, row_count BIGINT, first_period STRING, last_period STRING, total DOUBLE"


class Release:
    """One load in the making: add tables, then publish."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        self.number = next_version(spark, f"{target}/manifest", "release=")
        before = latest_version(spark, f"{target}/manifest", "release=")
        self.before = None if before is None else _manifest(spark, target, before)
        self.parts: list[DataFrame] = []

    def add(self, name: str, rows: DataFrame, total: str | None = None, by_period: bool = False) -> DataFrame:
        """Write a table and return it as stored. With by_period, periods that rows lacks stay as they were."""
        path = f"{self.target}/{name}/release={self.number}"
        rules = {n: F.count_if(broken) for n, broken in row_rules(name, rows.columns).items()} if name in TABLE_SPECS else {}
        seen = Observation(f"{name} {self.number}")
        out = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *[n.alias(rule) for rule, n in rules.items()]).write.mode("overwrite")
        (out.partitionBy("period") if by_period else out).parquet(path)
        new = self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        if name in TABLE_SPECS:
            broken = any(seen.get[rule] for rule in rules)
            keys = new if broken else new.select(*dict.fromkeys([*TABLE_SPECS[name]["key"], *TABLE_SPECS[name].get("unique", [])]))
            assert_no_violations(table_violations(keys, name), name)
        parts = _measured(new, name, self.number, total, by_period)
        if by_period and self.before is not None:
            kept = self.before.where(F.col("table_name") == name).join(parts.select("part"), "part", "left_anti")
            parts = parts.unionByName(kept.select(*parts.columns))
        self.parts.append(parts)
        return _read(self.spark, self.target, name, parts, rows.schema) if by_period else new

    def publish(self) -> DataFrame:
        """Make the added tables the current ones; returns their manifest."""
        parts = self.parts[0]
        for more in self.parts[1:]:
            parts = parts.unionByName(more)
        parts.coalesce(1).write.mode("overwrite").parquet(f"{self.target}/manifest/release={self.number}")
        return _manifest(self.spark, self.target, self.number)


def _measured(rows: DataFrame, name: str, number: int, total: str | None, by_period: bool) -> DataFrame:
    """Manifest rows of a stored table, one for each period or for the whole."""
    period: Column = F.col("period") if "period" in rows.columns else F.lit(None).cast("string")
    # Summed as decimals, so that the order of the rows does not show.
    amount = F.sum(F.col(total).cast("decimal(30,6)")).cast("double") if total else F.lit(None).cast("double")
    part = F.col("period") if by_period else F.lit("").cast("string")
    grouped = rows.groupBy(part.alias("part")) if by_period else rows.groupBy()
    measured = grouped.agg(F.count(F.lit(1)).alias("row_count"), F.min(period).alias("first_period"),
                           F.max(period).alias("last_period"), amount.alias("total"))
    return measured.select(F.lit(name).alias("table_name"), "part" if by_period else part.alias("part"), F.lit(number).cast("long").alias("files"),
                           "row_count", "first_period", "last_period", "total")


def _manifest(spark: SparkSession, target: str, number: int) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{target}/manifest/release={number}")


def _read(spark: SparkSession, target: str, name: str, parts: DataFrame, schema) -> DataFrame:
    """A table from the folders of its parts; their list is as short as the calendar."""
    places = [f"{target}/{name}/release={r.files}" + (f"/period={r.part}" if r.part else "")
              for r in parts.where(F.col("table_name") == name).select("part", "files").collect()]
    if not places:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", f"{target}/{name}")
    return (reader.schema(schema) if schema is not None else reader).parquet(*places).drop("release")


def current_manifest(spark: SparkSession, target: str) -> DataFrame | None:
    """Manifest of the newest published release; None before the first."""
    number = latest_version(spark, f"{target}/manifest", "release=")
    return None if number is None else _manifest(spark, target, number)


def read_release(spark: SparkSession, target: str, name: str, columns: Sequence[str] | None = None) -> DataFrame | None:
    """A table as of the newest published release; None if no release holds it."""
    manifest = current_manifest(spark, target)
    if manifest is None or manifest.where(F.col("table_name") == name).isEmpty():
        return None
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(TABLE_SPECS[name]["ddl"]) if name in TABLE_SPECS else None
    table = _read(spark, target, name, manifest, schema)
    return table.select(*columns) if columns else table


def summarize(manifest: DataFrame) -> DataFrame:
    """One row per table: (table_name, row_count, first_period, last_period, total)."""
    return manifest.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"), F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"), F.sum(F.col("total").cast("decimal(30,6)")).cast("double").alias("total"))
