"""Streaming load of staged retail records into the period-partitioned retail-economy fact.

Micro-batches are cleaned like the batch job (successful retail fetches, US rows, the
four warehouse sectors) and merged per period touched: the fetch latest by
(started_at, fetch_id) wins the period and within it the smallest row_seq per sector
is kept.  The US macro indicators come from the indicator files and are attached when
the fact is read, so they follow the current indicator fact.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.operators.cleaning import first_by
from gridwright.operators.reshape import time_id
from gridwright.plans.warehouse import (
    ENERGY_FACT_COLUMNS,
    Warehouse,
    attach_us_indicators,
    clean_retail,
    with_fetch_order,
)
from gridwright.session import shared_dir
from gridwright.sources.sinks import path_exists
from gridwright.sources.tables import SCHEMAS, stream_path, table_path
from gridwright.streaming.merge import overwrite_partitions, read_touched

STATE_DDL = ("period STRING, sector_id STRING, country_code STRING, fetch_id BIGINT, started_at TIMESTAMP_NTZ, "
             "row_seq INT, time_id INT, year INT, price_cents_kwh DOUBLE, retail_sales_mwh DOUBLE, "
             "revenue_million_usd DOUBLE")
STATE_COLUMNS = [c.split()[0] for c in STATE_DDL.split(", ")]


def merge_retail(batch: DataFrame, fetch_runs: DataFrame, target: str, start: str = C.PERIOD_START,
                 end: str = C.PERIOD_END) -> None:
    """Merge one micro-batch of staged retail records into the stored fact under `target`."""
    spark = batch.sparkSession
    path = f"{target}/fact_energy_economy"
    sectors = [s for s, _ in C.SECTORS]
    cleaned = clean_retail(batch, fetch_runs).filter(F.col("sector_id").isin(sectors))
    rows = with_fetch_order(cleaned, fetch_runs, C.ROUTE_RETAIL).withColumns(
        {"country_code": F.lit("US"), "time_id": time_id("period", start, end)}).select(*STATE_COLUMNS)
    stored = read_touched(spark, path, STATE_DDL, "period", rows)
    both = stored.unionByName(rows)
    winners = both.groupBy("period").agg(F.max(F.struct("started_at", "fetch_id")).alias("w")).select(
        "period", F.col("w.fetch_id").alias("fetch_id"))
    won = both.join(F.broadcast(winners), ["period", "fetch_id"], "left_semi")
    keys = ["period", "sector_id", "country_code", "fetch_id", "started_at"]
    merged = first_by(won, keys, ["row_seq"], [c for c in STATE_COLUMNS if c not in keys])
    overwrite_partitions(merged.select(*STATE_COLUMNS), path, "period")


def run_retail_stream(spark: SparkSession, source_dir: str, fetch_runs: DataFrame, target: str,
                      max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Process every available retail record file in `source_dir` into `target`, resuming from its checkpoint."""
    reader = spark.readStream.schema(SCHEMAS["retail_records"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source_dir).writeStream
         .foreachBatch(lambda df, _id: merge_retail(df, fetch_runs, target))
         .option("checkpointLocation", f"{target}/_stream_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_retail_fact(spark: SparkSession, target: str, indicators: DataFrame) -> DataFrame:
    """The stored fact with the US indicators of each month attached."""
    path = f"{target}/fact_energy_economy"
    stored = (spark.read.schema(STATE_DDL).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], STATE_DDL))
    return attach_us_indicators(stored, indicators).select(*ENERGY_FACT_COLUMNS)


def stream_retail_replace(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Staged retail records read as a stream, each fetch replacing its months in the retail-economy fact."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    target = target or f"{shared_dir(spark)}/gridwright/stream_retail_replace/{tag}"
    fetch_runs = spark.read.schema(SCHEMAS["fetch_runs"]).parquet(table_path(data_dir, "fetch_runs"))
    run_retail_stream(spark, stream_path(data_dir, "retail_records"), fetch_runs, target)
    return read_retail_fact(spark, target, Warehouse(spark, data_dir).fact_indicators())
