"""Fact and dimension builds, period-replacing loads, the daily run and the resumable load."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.operators.reshape import surrogate_keys
from gridwright.plans import warehouse as WH
from gridwright.plans.warehouse import (
    ENERGY_FACT_COLUMNS,
    GENERATION_FACT_COLUMNS,
    INDICATOR_FACT_COLUMNS,
    Warehouse,
)
from gridwright.session import shared_dir
from gridwright.sources.contracts import TABLE_SPECS
from gridwright.sources.releases import Release, read_release, summarize
from gridwright.sources.sinks import latest_version_path, next_version_path


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def default_target(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable folder for a job's written tables under the shared checkpoint folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/gridwright/{job}/{tag}"


# ---------------------------------------------------------------------------
# Batches and final facts
# ---------------------------------------------------------------------------

def build_fact_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's generation load batch: first record per month and fuel of the latest full-range fetch."""
    return _wh(spark, data_dir).daily_generation_batch().select(
        "period", "time_id", "fuel_type_id", "fuel_name", "fuel_category", "is_renewable",
        "net_generation_mwh", "year")


def build_fact_energy_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's retail-economy load batch: US retail by month and sector with US macro indicators."""
    return _wh(spark, data_dir).daily_energy_batch().select(
        "period", "time_id", "sector_id", "country_code", "year", *WH.RETAIL_MEASURES,
        "cpi_pct_yoy", "gdp_current_usd_mn", "industrial_prod_usd", "unemployment_rate", "exchange_rate_lcu_usd")


def build_fact_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-country monthly indicator fact on the CPI spine with GDP carried forward."""
    return _wh(spark, data_dir).fact_indicators().select(*INDICATOR_FACT_COLUMNS)


def replace_periods_fact_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation fact after loading every successful fetch in order, each replacing its periods."""
    return _wh(spark, data_dir).fact_generation()


def replace_periods_fact_energy_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail-economy fact after loading every successful fetch in order, each replacing its periods."""
    return _wh(spark, data_dir).fact_energy_economy()


def upsert_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension after a type-1 upsert of the country change log."""
    wh = _wh(spark, data_dir)
    return WH.upsert_dim_country(wh.dim_country(), wh.raw.country_members)


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------

def generation_summary(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Generation per month and fuel with year, quarter and fuel attributes."""
    t = dim_time.select("period", "quarter")
    f = fact.join(F.broadcast(t), "period", "left")
    return f.groupBy("period", "year", "quarter", "fuel_type_id", "fuel_name", "fuel_category", "is_renewable").agg(
        F.sum("net_generation_mwh").alias("total_generation_mwh"), F.count(F.lit(1)).alias("record_count"))


def retail_summary(fact: DataFrame, dim_time: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """Retail price, volume and US macro indicators per month and sector."""
    t = dim_time.select("period", "quarter")
    f = fact.join(F.broadcast(t), "period", "left").join(F.broadcast(dim_sector), "sector_id", "left")
    return f.groupBy("period", "year", "quarter", "sector_id", "sector_name").agg(
        F.avg("price_cents_kwh").alias("avg_price_cents_kwh"), F.sum("retail_sales_mwh").alias("total_sales_mwh"),
        F.sum("revenue_million_usd").alias("total_revenue_usd_mn"), F.avg("cpi_pct_yoy").alias("avg_cpi_pct_yoy"),
        F.avg("gdp_current_usd_mn").alias("avg_gdp_usd_mn"), F.avg("unemployment_rate").alias("avg_unemployment_rate"))


# ---------------------------------------------------------------------------
# Daily run
# ---------------------------------------------------------------------------

FACT_DDL = {name: TABLE_SPECS[name]["ddl"] for name in
            ("fact_generation", "fact_energy_economy", "fact_worldbank_indicators")}


def _release(release: Release, wh: Warehouse, countries: DataFrame, generation: Callable[[], DataFrame],
             energy: Callable[[], DataFrame]) -> DataFrame:
    """Write the seven warehouse tables and the two summaries and publish them; returns the manifest.

    The retail fact takes its indicators from the stored indicator fact, and the summaries read
    the stored facts, so each fact is built once.
    """
    dim_time = release.add("dim_time", wh.dim_time())
    dim_sector = release.add("dim_sector", wh.dim_sector())
    release.add("dim_fuel_type", wh.dim_fuel_type())
    release.add("dim_country", countries)
    wh.use("fact_indicators", release.add("fact_worldbank_indicators", wh.fact_indicators().select(*INDICATOR_FACT_COLUMNS), by_period=True))
    gen = release.add("fact_generation", generation().select(*GENERATION_FACT_COLUMNS), "net_generation_mwh", by_period=True)
    retail = release.add("fact_energy_economy", energy().select(*ENERGY_FACT_COLUMNS), "retail_sales_mwh", by_period=True)
    release.add("mv_generation_monthly", generation_summary(gen, dim_time), "total_generation_mwh")
    release.add("mv_retail_economic", retail_summary(retail, dim_time, dim_sector), "total_sales_mwh")
    return release.publish()


def run_daily_load(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load today's batches into the warehouse under `target` and publish the result as one release.

    Facts replace the periods that today's batches hold and keep the others. The country dimension
    is upserted into the published one, keeping ids. Returns the manifest; `read_release` gives
    the tables.
    """
    wh = Warehouse(spark, data_dir)
    countries = read_release(spark, target, "dim_country")
    countries = WH.upsert_dim_country(wh.dim_country() if countries is None else countries, wh.raw.country_members)
    return _release(Release(spark, target), wh, countries, wh.daily_generation_batch, wh.daily_energy_batch)


def daily_warehouse_etl(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the daily load into the shared folder and report what each table then holds."""
    return summarize(run_daily_load(spark, data_dir, target or default_target(spark, data_dir, "daily_warehouse_etl")))


def publish_warehouse_release(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the warehouse after all fetches so far as one release, and report what each table holds."""
    wh = Warehouse(spark, data_dir)
    release = Release(spark, target or default_target(spark, data_dir, "warehouse_release"))
    return summarize(_release(release, wh, wh.dim_country(), wh.fact_generation, wh.fact_energy_economy))


# ---------------------------------------------------------------------------
# Resumable load
# ---------------------------------------------------------------------------

def resumable_generation_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply every successful generation fetch that no earlier run has applied, in one pass.

    Each run writes a new version of the fact beside the list of all fetches in it, and the end
    of that list publishes the version: readers and later runs never see a half-written one.
    A fetch that arrives late replaces a period only if it started after the fetch stored there.
    Without new fetches nothing is written. Old versions stay in place.
    """
    target = target or default_target(spark, data_dir, "resumable_generation_load")
    columns = [*GENERATION_FACT_COLUMNS, "started_at"]
    batches = Warehouse(spark, data_dir).generation_batches().select(*columns)
    latest = latest_version_path(spark, target, "fetches/_SUCCESS")
    if latest:
        applied = spark.read.parquet(f"{latest}/fetches")
        stored = spark.read.parquet(f"{latest}/fact").select(*columns)
        batches = batches.join(applied, "fetch_id", "left_anti").select(*columns)
    shared_dir(spark)
    batches = batches.checkpoint()
    if not latest or not batches.isEmpty():
        fetches = batches.select("fetch_id").distinct()
        if latest:
            batches, fetches = stored.unionByName(batches), applied.unionByName(fetches)
        latest = next_version_path(spark, target)
        WH.replace_periods(batches).select(*columns).write.parquet(f"{latest}/fact")
        fetches.write.parquet(f"{latest}/fetches")
    return spark.read.parquet(f"{latest}/fact").select(*GENERATION_FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Change feed
# ---------------------------------------------------------------------------

def changes_by_load(batches: DataFrame, key: str, value: str) -> DataFrame:
    """What each batch inserted, updated or deleted when it replaced its periods, in no order.

    Every batch that holds a period replaces the one before it there, so a batch's rows are the new
    state of one load and the old state of the next, and both meet by period, load and key.
    """
    loads = batches.select("period", "started_at", "fetch_id").distinct()
    turns = loads.withColumn("next", F.lead(F.struct("started_at", "fetch_id")).over(Window.partitionBy("period").orderBy("started_at", "fetch_id")))
    new = batches.select("period", "started_at", "fetch_id", key, F.struct(F.col(value).alias("value")).alias("new"), F.lit(None).alias("old"))
    old = batches.join(turns.where("next is not null"), ["period", "started_at", "fetch_id"]).select(
        "period", "next.started_at", "next.fetch_id", key, F.lit(None).alias("new"), F.struct(F.col(value).alias("value")).alias("old"))
    both = new.unionByName(old).groupBy("started_at", "fetch_id", "period", key).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    kind = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
            .when(~F.col("old.value").eqNullSafe(F.col("new.value")), "update"))
    return both.withColumn("change_type", kind).where("change_type is not null").select(
        "started_at", "fetch_id", "period", key, "change_type", F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))


def generation_change_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every change that the loads made to the generation fact, numbered and written in the order in which they happened."""
    changes = changes_by_load(Warehouse(spark, data_dir).generation_batches(), "fuel_type_id", "net_generation_mwh")
    feed = surrogate_keys(changes, ["started_at", "fetch_id", "period", "fuel_type_id"], "change_no").drop("started_at")
    path = next_version_path(spark, target or default_target(spark, data_dir, "generation_change_feed"))
    feed.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Ad-hoc SQL
# ---------------------------------------------------------------------------

# Example report over the registered warehouse views: yearly mean price per sector
# with its rank inside the year, using a common table expression.
YEARLY_SECTOR_PRICE_SQL = """
WITH yearly AS (
    SELECT f.year, s.sector_name, AVG(f.price_cents_kwh) AS avg_price, COUNT(*) AS months
    FROM fact_energy_economy f
    JOIN dim_sector s ON s.sector_id = f.sector_id
    GROUP BY f.year, s.sector_name
)
SELECT year, sector_name, avg_price, months,
       RANK() OVER (PARTITION BY year ORDER BY avg_price DESC) AS price_rank
FROM yearly
"""


def register_warehouse(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Register the warehouse tables as temporary views under their table names."""
    views = {
        "dim_time": wh.dim_time(), "dim_sector": wh.dim_sector(), "dim_fuel_type": wh.dim_fuel_type(),
        "dim_country": wh.dim_country(), "fact_generation": wh.fact_generation(),
        "fact_energy_economy": wh.fact_energy_economy(), "fact_worldbank_indicators": wh.fact_indicators(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_warehouse_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run caller-supplied SQL (CTEs included) over the registered warehouse tables."""
    register_warehouse(spark, Warehouse(spark, data_dir))
    return spark.sql(sql)


def adhoc_warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-hoc SQL over the warehouse; runs the yearly sector price example."""
    return run_warehouse_sql(spark, data_dir, YEARLY_SECTOR_PRICE_SQL)
