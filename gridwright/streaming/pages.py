"""Streaming extract of raw API pages into staged records, with superseded pages retracted.

Each micro-batch of pages is merged into two tables: ``page_winners`` (the accepted page of
every (fetch_id, request_offset)) and ``records`` (the flattened records of accepted pages).
Both are partitioned by ``folder``, a group of fetches, so the number of files stays small
however many fetches there are.  For the folders a micro-batch touches, the stored winners and
the batch's valid pages are combined with the same "received last, then larger page_id" rule as
the batch extract; records of pages that lost are dropped and records of new winners added.
Pages may arrive in any order and split over any micro-batches; the final tables equal the
batch extract.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.session import shared_dir
from gridwright.sources.api_pages import records_as_fields, with_validity
from gridwright.sources.sinks import path_exists, replace_periods_write
from gridwright.sources.tables import SCHEMAS, stream_path, table_path
from gridwright.streaming.merge import read_touched

WINNERS_DDL = "fetch_id BIGINT, request_offset INT, page_id BIGINT, received_at TIMESTAMP_NTZ, folder INT"
RECORDS_DDL = ("fetch_id BIGINT, request_offset INT, record_index INT, route STRING, "
               "fields MAP<STRING, STRING>, page_id BIGINT, folder INT")
WINNER_COLUMNS = ["fetch_id", "request_offset", "page_id", "received_at", "folder"]
OUTPUT_COLUMNS = ["fetch_id", "request_offset", "record_index", "route", "fields"]
#: Fetches with neighbouring ids, which arrive together, share a folder: a micro-batch then rewrites few of them.
FOLDER = "cast(pmod(xxhash64(fetch_id div 100), 64) as int)"


def _flatten(accepted: DataFrame) -> DataFrame:
    parts = []
    for route, fields in ((C.ROUTE_GENERATION, C.GENERATION_FIELDS), (C.ROUTE_RETAIL, C.RETAIL_FIELDS)):
        rows = accepted.filter(F.col("route") == route)
        parts.append(records_as_fields(rows, fields, route, carry=["page_id", "folder"]))
    return parts[0].unionByName(parts[1])


def newest_pages(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The accepted page of every request, from raw pages with their route and the winners stored before.

    Only pages of the batch have `data`, their parsed records. Bodies take by far the most time, so they are
    spread over all tasks, however few row groups the files have. Valid pages are told apart after the
    comparison: a filter before it would parse each body again.
    """
    checked = with_validity(batch.repartition("page_id")).withColumn("valid", F.col("cause").isNull())
    pages = checked.select(*WINNER_COLUMNS, "route", "data", "valid").unionByName(
        stored.withColumn("valid", F.lit(True)), allowMissingColumns=True)
    turn = Window.partitionBy("fetch_id", "request_offset").orderBy(
        F.desc("valid"), F.desc("received_at"), F.desc("page_id"), F.col("data").isNull())
    return pages.withColumn("turn", F.row_number().over(turn)).filter("turn = 1 and valid").drop("turn", "valid")


def merge_pages(batch: DataFrame, fetch_runs: DataFrame, target: str) -> None:
    """Merge one micro-batch of raw pages into the winners and records tables under `target`."""
    spark = batch.sparkSession
    winners_path, records_path = f"{target}/page_winners", f"{target}/records"
    routes = fetch_runs.filter(F.col("route").isin(C.ROUTE_GENERATION, C.ROUTE_RETAIL)).select("fetch_id", "route")
    batch = batch.withColumn("folder", F.expr(FOLDER))
    stored = read_touched(spark, winners_path, WINNERS_DDL, "folder", batch)
    # Pages are parsed once, for both tables.
    shared_dir(spark)
    newest = newest_pages(batch.join(routes, "fetch_id", "inner"), stored).checkpoint(eager=True)
    kept = read_touched(spark, records_path, RECORDS_DDL, "folder", batch).join(
        newest.filter("data is null").select("fetch_id", "page_id"), ["fetch_id", "page_id"], "left_semi")
    records = kept.unionByName(_flatten(newest.filter("data is not null")))
    # New files replace the ones read here when the write commits. The winners come last: until then a repeated batch finds the old ones.
    for table, path in ((records, records_path), (newest.select(*WINNER_COLUMNS), winners_path)):
        replace_periods_write(table.hint("rebalance", "folder"), path, "folder")


def run_page_stream(spark: SparkSession, source_dir: str, fetch_runs: DataFrame, target: str,
                    max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Process every available page file in `source_dir` into `target`, resuming from its checkpoint."""
    reader = spark.readStream.schema(SCHEMAS["api_pages"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    q = (stream.writeStream.foreachBatch(lambda df, _id: merge_pages(df, fetch_runs, target))
         .option("checkpointLocation", f"{target}/_stream_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_page_records(spark: SparkSession, target: str) -> DataFrame:
    """Records of the accepted pages.

    A fetch whose last page with records lost to an empty one keeps its old files, since an empty
    merge rewrites no partition; the winners tell which records still count.
    """
    path = f"{target}/records"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORDS_DDL).select(*OUTPUT_COLUMNS)
    winners = spark.read.schema(WINNERS_DDL).parquet(f"{target}/page_winners").select("fetch_id", "page_id")
    records = spark.read.schema(RECORDS_DDL).parquet(path)
    return records.join(winners, ["fetch_id", "page_id"], "left_semi").select(*OUTPUT_COLUMNS)


def stream_page_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw pages read as a stream and flattened into staged records of both routes."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    target = target or f"{shared_dir(spark)}/gridwright/stream_page_records/{tag}"
    fetch_runs = spark.read.schema(SCHEMAS["fetch_runs"]).parquet(table_path(data_dir, "fetch_runs"))
    run_page_stream(spark, stream_path(data_dir, "api_pages"), fetch_runs, target)
    return read_page_records(spark, target)
