"""Streaming load of staged generation records into the period-partitioned generation fact.

Each micro-batch is cleaned like the batch job (successful generation fetches, US
utility sector, typed and dated) and merged into the fact: for every period the batch
touches, the stored rows and the batch rows are combined, the fetch that is latest by
(started_at, fetch_id) wins the period, and within it the smallest row_seq per fuel is
kept.  Order comes from the fetch runs, never from arrival, so a late older fetch never
displaces a newer one and a fetch split over micro-batches counts as one batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.operators.cleaning import first_by
from gridwright.operators.reshape import time_id
from gridwright.plans.warehouse import GENERATION_FACT_COLUMNS, clean_generation, with_fetch_order
from gridwright.session import shared_dir
from gridwright.sources.sinks import path_exists
from gridwright.sources.tables import SCHEMAS, stream_path, table_path
from gridwright.streaming.merge import overwrite_partitions, read_touched

STATE_DDL = ("period STRING, fuel_type_id STRING, fetch_id BIGINT, started_at TIMESTAMP_NTZ, row_seq INT, "
             "time_id INT, fuel_name STRING, fuel_category STRING, is_renewable BOOLEAN, "
             "net_generation_mwh DOUBLE, year INT")


def merge_generation(batch: DataFrame, fetch_runs: DataFrame, target: str, start: str = C.PERIOD_START,
                     end: str = C.PERIOD_END) -> None:
    """Merge one micro-batch of staged generation records into the fact under `target`."""
    spark = batch.sparkSession
    path = f"{target}/fact_generation"
    rows = with_fetch_order(clean_generation(batch, fetch_runs), fetch_runs, C.ROUTE_GENERATION)
    rows = rows.withColumn("time_id", time_id("period", start, end)).select(*[
        c.split()[0] for c in STATE_DDL.split(", ")])
    stored = read_touched(spark, path, STATE_DDL, "period", rows)
    both = stored.unionByName(rows)
    winners = both.groupBy("period").agg(F.max(F.struct("started_at", "fetch_id")).alias("w")).select(
        "period", F.col("w.fetch_id").alias("fetch_id"))
    won = both.join(F.broadcast(winners), ["period", "fetch_id"], "left_semi")
    values = [c.split()[0] for c in STATE_DDL.split(", ") if c.split()[0] not in ("period", "fuel_type_id",
                                                                                  "fetch_id", "started_at")]
    merged = first_by(won, ["period", "fuel_type_id", "fetch_id", "started_at"], ["row_seq"], values)
    overwrite_partitions(merged.select(*[c.split()[0] for c in STATE_DDL.split(", ")]), path, "period")


def run_generation_stream(spark: SparkSession, source_dir: str, fetch_runs: DataFrame, target: str,
                          max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Process every available record file in `source_dir` into `target`, resuming from its checkpoint."""
    reader = spark.readStream.schema(SCHEMAS["generation_records"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    q = (stream.writeStream.foreachBatch(lambda df, _id: merge_generation(df, fetch_runs, target))
         .option("checkpointLocation", f"{target}/_stream_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_generation_fact(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/fact_generation"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STATE_DDL).select(*GENERATION_FACT_COLUMNS)
    return spark.read.schema(STATE_DDL).parquet(path).select(*GENERATION_FACT_COLUMNS)


def stream_generation_replace(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Staged generation records read as a stream, each fetch replacing its months in the fact."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    target = target or f"{shared_dir(spark)}/gridwright/stream_generation_replace/{tag}"
    fetch_runs = spark.read.schema(SCHEMAS["fetch_runs"]).parquet(table_path(data_dir, "fetch_runs"))
    run_generation_stream(spark, stream_path(data_dir, "generation_records"), fetch_runs, target)
    return read_generation_fact(spark, target)
