"""The three warehouse cubes and their slices, each one grouping-sets aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.operators.cube import cube
from gridwright.plans.warehouse import Warehouse

TIME_LEVELS = ("time_level", ["year", "quarter", "period"])


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def macro_base(wh: Warehouse) -> DataFrame:
    """Indicator fact rows with the region of their country."""
    regions = wh.dim_country().select("country_code", "region")
    return wh.fact_indicators().join(F.broadcast(regions), "country_code", "left")


def cube_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of five indicators over time levels (year, quarter, month) x geography levels (region, country)."""
    base = macro_base(_wh(spark, data_dir))
    measures = [F.avg(m).alias(f"avg_{m}") for m in C.MACRO_MEASURES] + [F.count(F.lit(1)).alias("base_rows")]
    return cube(base, [TIME_LEVELS, ("geo_level", ["region", "country_code"])], measures)


def cube_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retail price and total sales over time levels and sector, the stored total excluded."""
    f = _wh(spark, data_dir).fact_energy_economy().filter(F.col("sector_id") != C.TOTAL_SECTOR)
    base = f.withColumn("quarter", ((F.substring("period", 6, 2).cast("int") - 1) / 3).cast("int") + 1)
    measures = [F.avg("price_cents_kwh").alias("avg_price_cents_kwh"),
                F.sum("retail_sales_mwh").alias("total_sales_mwh"), F.count(F.lit(1)).alias("base_rows")]
    return cube(base, [TIME_LEVELS, ("sector_level", ["sector_id"])], measures)


def cube_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total generation over fuel levels (category, name) x time levels (year, month)."""
    base = _wh(spark, data_dir).fact_generation()
    measures = [F.sum("net_generation_mwh").alias("total_generation_mwh"), F.count(F.lit(1)).alias("base_rows")]
    return cube(base, [("fuel_level", ["fuel_category", "fuel_name"]), ("time_level", ["year", "period"])],
                measures)


def cube_production_geo_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean industrial production by (none | year) x (none | region | region+country)."""
    base = macro_base(_wh(spark, data_dir))
    return cube(base, [("time_level", ["year"]), ("geo_level", ["region", "country_code"])],
                [F.avg("industrial_prod_usd").alias("avg_industrial_prod_usd")])


def cube_cpi_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPI change per year and country."""
    return _wh(spark, data_dir).fact_indicators().groupBy("year", "country_code").agg(
        F.avg("cpi_pct_yoy").alias("avg_cpi_pct_yoy"))


def cube_cpi_year_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPI change per year and region over monthly country rows (not a mean of country means)."""
    return macro_base(_wh(spark, data_dir)).groupBy("year", "region").agg(F.avg("cpi_pct_yoy").alias("avg_cpi_pct_yoy"))


def cube_gdp_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP per country and year: the mean of the carried monthly figure, never a sum over months."""
    return _wh(spark, data_dir).fact_indicators().groupBy("country_code", "year").agg(
        F.avg("gdp_current_usd_mn").alias("avg_gdp_current_usd_mn"))
