"""Data-quality profiles of the raw inputs and the warehouse tables, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.functions.columns import is_plain_number, round_half_away
from gridwright.functions.columns import indicator_period
from gridwright.operators.joins import reindex_labels
from gridwright.operators import quality as Q
from gridwright.plans.warehouse import Warehouse, clean_generation, clean_retail


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def _raw_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.raw.table(t) for t in C.RAW_TABLES}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the raw tables with position, SQL type, nullability and the table's row count."""
    return Q.table_overview(spark, _raw_tables(_wh(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, columns, missing cells, sparsity and numeric column count."""
    return Q.quality_report(_raw_tables(_wh(spark, data_dir)))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value count and percent per column of the staged API record tables (gaps only)."""
    wh = _wh(spark, data_dir)
    return Q.missing_by_column({t: wh.raw.table(t) for t in ("generation_records", "retail_records")})


def missing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing indicator values per indicator and country in the long staged indicator rows."""
    ext = _wh(spark, data_dir).extracted_indicators()
    g = ext.groupBy("indicator", "country_code").agg(F.count(F.lit(1)).alias("rows"),
                                                      F.count_if(F.col("value").isNull()).alias("missing"))
    return g.select("indicator", "country_code", F.col("rows").cast("long"), F.col("missing").cast("long"),
                    round_half_away(F.try_divide(F.col("missing") * 100.0, F.col("rows")), 2).alias("pct"))


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with values, first and last month and value range per indicator and country."""
    from gridwright.plans.warehouse import clean_indicators_dropna

    d = clean_indicators_dropna(_wh(spark, data_dir).clean_indicators())
    return d.groupBy("indicator", "country_code").agg(
        F.count(F.lit(1)).alias("months"), F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def _macro_long(wh: Warehouse) -> DataFrame:
    f = wh.fact_indicators()
    return f.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in C.MACRO_MEASURES])).alias("s")).select(
        "s.measure", "s.value")


def _all_measures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(m,) for m in C.MACRO_MEASURES], "measure string")


def fact_indicator_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each macro indicator (3 dp)."""
    wh = _wh(spark, data_dir)
    d = Q.describe(_macro_long(wh).filter(F.col("value").isNotNull()), ["measure"], "value", 3)
    out = _all_measures(spark).join(d, "measure", "left")
    return out.withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile-range outlier profile of each macro indicator; one without values has count 0."""
    wh = _wh(spark, data_dir)
    measures = spark.createDataFrame([(m,) for m in C.MACRO_MEASURES], "measure string")
    p = reindex_labels(measures, Q.iqr_profile(_macro_long(wh), ["measure"], "value"), "measure").na.fill(0, ["count", "outliers"])
    return p.select("measure", "count", "q1", "q3", "lower", "upper", "outliers",
                    round_half_away(F.try_divide(F.col("outliers") * 100.0, F.col("count")), 2).alias("pct"),
                    "min", "max")


def iqr_outliers_by_location_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier profile of current generation values with fences per location and fuel."""
    cur = _wh(spark, data_dir).latest_generation_values()
    p = Q.iqr_profile(cur, ["location", "fuel_type_id"], "net_generation_mwh")
    return p.select("location", "fuel_type_id", "count", "q1", "q3", "lower", "upper", "outliers")


def iqr_outliers_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate IQR fences per fuel over all current generation values (sketch quantiles, exact counts)."""
    cur = _wh(spark, data_dir).latest_generation_values()
    p = Q.iqr_profile(cur, ["fuel_type_id"], "net_generation_mwh", approx=True, accuracy=accuracy)
    return p.select("fuel_type_id", "count", "q1", "q3", "lower", "upper", "outliers")


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present measure texts of the staged API records that do not read as plain numbers, with counts."""
    wh = _wh(spark, data_dir)
    checks = [("generation_records", ["generation"]), ("retail_records", ["customers", "price", "revenue", "sales"])]
    out = None
    for table, cols in checks:
        df = wh.raw.table(table)
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
                                              for c in cols])).alias("s"))
        t = F.trim(F.col("s.raw"))
        bad = long.filter(F.col("s.raw").isNotNull() & (t != "") & ~is_plain_number(F.col("s.raw")))
        g = bad.groupBy(F.col("s.column_name").alias("column_name"), t.alias("raw_text")).agg(
            F.count(F.lit(1)).alias("rows"))
        g = g.select(F.lit(table).alias("table_name"), "column_name", "raw_text", "rows")
        out = g if out is None else out.unionByName(g)
    return out


def normalize_period_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw period text of the indicator files with its normalized month and row count."""
    iw = _wh(spark, data_dir).raw.indicator_wide
    g = iw.groupBy("period_raw").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("period_raw", indicator_period("period_raw").alias("period"), "rows")


def distinct_generation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row de-duplication of the staged generation records."""
    return _wh(spark, data_dir).raw.generation_records.distinct()


def fact_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch keys that break the fact tables' primary key or length rules, per fetch."""
    from gridwright.sources.contracts import key_violations

    wh = _wh(spark, data_dir)
    fr = wh.raw.fetch_runs
    gen_ok = fr.filter(F.col("route") == C.ROUTE_GENERATION).select("fetch_id")
    ret_ok = fr.filter(F.col("route") == C.ROUTE_RETAIL).select("fetch_id")
    gen = clean_generation(wh.raw.generation_records, fr).join(gen_ok, "fetch_id", "left_semi")
    ret = clean_retail(wh.raw.retail_records, fr).join(ret_ok, "fetch_id", "left_semi").filter(
        F.col("sector_id").isin([s for s, _ in C.SECTORS]))
    g = key_violations(gen, "fact_generation", ["period", "fuel_type_id"],
                       {"fuel_type_id": 5, "fuel_name": 50})
    r = key_violations(ret, "fact_energy_economy", ["period", "sector_id"], {"sector_id": 5})
    return g.unionByName(r)
