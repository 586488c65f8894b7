"""Named reports over the warehouse: star-join aggregates, coverage, mixes and summaries.

Each report takes (spark, data_dir) and returns one DataFrame.  Facts are joined to the
dimensions by broadcast (the dimensions are bounded by the calendar and the member
lists); aggregates run with map-side partial aggregation; windows only run over
aggregated rows (one per period, quarter or year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.functions.columns import fuel_attributes, period_label, quarter_label, round_half_away
from gridwright.operators.cleaning import with_global
from gridwright.operators.aggregates import having, resample, value_counts
from gridwright.operators.joins import prior_year_join
from gridwright.operators.ordering import top_k
from gridwright.operators.timeseries import share_of_total
from gridwright.plans.warehouse import Warehouse

INF = float("inf")


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def _star(wh: Warehouse) -> DataFrame:
    return wh.with_dims(wh.fact_energy_economy())


# ---------------------------------------------------------------------------
# Star-join reports
# ---------------------------------------------------------------------------

def revenue_share_frame(wh: Warehouse) -> DataFrame:
    base = _star(wh).filter(~F.col("sector_id").isin(C.TOTAL_SECTOR, "OTH"))
    g = base.groupBy(F.col("dim_year").alias("year"), "sector_name").agg(
        F.sum("revenue_million_usd").alias("_total"), F.avg("revenue_million_usd").alias("_avg"))
    year_total = F.sum("_total").over(Window.partitionBy("year"))
    return g.select(
        "year", "sector_name",
        round_half_away("_total", 2).alias("total_revenue_musd"),
        round_half_away("_avg", 2).alias("avg_monthly_revenue"),
        round_half_away(F.try_divide(F.col("_total") * 100.0, year_total), 2).alias("revenue_share_pct"))


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and sector: total and mean monthly revenue and percent share of the year's revenue."""
    return revenue_share_frame(_wh(spark, data_dir))


def revenue_share_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year whether industry earns over 30% of revenue; whether the residential share moved over 1 point."""
    rs = revenue_share_frame(_wh(spark, data_dir))
    ind = rs.filter(F.col("sector_name") == "Industrial").select(
        F.concat(F.lit("industrial_share_"), F.col("year").cast("string")).alias("test"),
        F.col("revenue_share_pct").alias("value"),
        F.when(F.col("revenue_share_pct") > 30, "strong").otherwise("weak").alias("verdict"))
    res = rs.filter((F.col("sector_name") == "Residential") & F.col("year").isin(2023, 2024))
    shift = res.agg(
        F.count_if(F.col("year") == 2023).alias("n23"), F.count_if(F.col("year") == 2024).alias("n24"),
        F.max(F.when(F.col("year") == 2023, F.col("revenue_share_pct"))).alias("s23"),
        F.max(F.when(F.col("year") == 2024, F.col("revenue_share_pct"))).alias("s24"),
    ).filter((F.col("n23") > 0) & (F.col("n24") > 0)).select(
        F.lit("residential_shift").alias("test"), (F.col("s24") - F.col("s23")).alias("value"))
    shift = shift.withColumn("verdict", F.when(F.abs("value") > 1, "shift").otherwise("no shift"))
    return ind.unionByName(shift)


def monthly_price_vs_cpi_frame(wh: Warehouse, sector: str = "IND") -> DataFrame:
    base = _star(wh).filter(F.col("sector_id") == sector)
    g = base.groupBy("period", F.col("dim_year").alias("year"), "month", "dim_quarter", "sector_name").agg(
        F.avg("price_cents_kwh").alias("_p"), F.avg("cpi_pct_yoy").alias("_c"))
    return g.select("period", "year", "month", quarter_label("year", "dim_quarter", "Qn").alias("quarter_label"),
                    "sector_name", round_half_away("_p", 4).alias("avg_price"),
                    round_half_away("_c", 4).alias("avg_cpi"))


def monthly_price_vs_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industrial-sector monthly mean retail price and mean CPI with quarter label."""
    return monthly_price_vs_cpi_frame(_wh(spark, data_dir))


def peak_months_price_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest month of peak industrial price and of peak US CPI, and whether they coincide."""
    m = monthly_price_vs_cpi_frame(_wh(spark, data_dir))
    out = m.agg(
        F.min_by("period", F.when(F.col("avg_price").isNotNull(), F.struct(-F.col("avg_price"), F.col("period"))))
        .alias("price_peak_period"),
        F.min_by("period", F.when(F.col("avg_cpi").isNotNull(), F.struct(-F.col("avg_cpi"), F.col("period"))))
        .alias("cpi_peak_period"))
    return out.withColumn("same_month", F.when(
        F.col("price_peak_period").isNotNull() & F.col("cpi_peak_period").isNotNull(),
        F.col("price_peak_period") == F.col("cpi_peak_period")))


def quarterly_price_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, quarter and sector: mean, highest and lowest price and mean CPI, totals excluded."""
    base = _star(_wh(spark, data_dir)).filter(~F.col("sector_id").isin(C.TOTAL_SECTOR, "OTH"))
    g = base.groupBy(F.col("dim_year").alias("year"), F.col("dim_quarter").alias("quarter"), "sector_name").agg(
        F.avg("price_cents_kwh").alias("_avg"), F.max("price_cents_kwh").alias("_max"),
        F.min("price_cents_kwh").alias("_min"), F.avg("cpi_pct_yoy").alias("_cpi"))
    return g.select("year", "quarter", quarter_label("year", "quarter", "Qn").alias("quarter_label"),
                    "sector_name", round_half_away("_avg", 4).alias("avg_price"),
                    round_half_away("_max", 4).alias("max_price"), round_half_away("_min", 4).alias("min_price"),
                    round_half_away("_cpi", 4).alias("avg_cpi"))


def yoy_price_change(spark: SparkSession, data_dir: str, sectors=("RES", "COM", "IND"),
                     years=(2023, 2024)) -> DataFrame:
    """Yearly mean price per sector with the previous year's mean and the percent change."""
    base = _star(_wh(spark, data_dir)).filter(F.col("sector_id").isin(*sectors))
    yearly = base.groupBy(F.col("dim_year").alias("year"), "sector_name").agg(
        F.avg("price_cents_kwh").alias("avg_price"))
    out = prior_year_join(yearly, ["sector_name"], "avg_price").filter(F.col("year").isin(*years))
    return out.select(
        "sector_name", "year", round_half_away("avg_price", 4).alias("avg_price_current"),
        round_half_away("prev", 4).alias("avg_price_prev_year"),
        round_half_away(F.try_divide((F.col("avg_price") - F.col("prev")) * 100.0, F.col("prev")), 2)
        .alias("yoy_change_pct"))


def quarterly_production_vs_sales_frame(wh: Warehouse, sector: str = "IND") -> DataFrame:
    base = _star(wh).filter(F.col("sector_id") == sector)
    g = base.groupBy(F.col("dim_year").alias("year"), F.col("dim_quarter").alias("quarter")).agg(
        F.avg("industrial_prod_usd").alias("_ip"), F.sum("retail_sales_mwh").alias("_sales"),
        F.avg("price_cents_kwh").alias("_p"), F.avg("unemployment_rate").alias("_u"))
    return g.select("year", "quarter", quarter_label("year", "quarter", "Qn").alias("quarter_label"),
                    round_half_away("_ip", 2).alias("avg_industrial_prod"),
                    round_half_away("_sales", 2).alias("total_retail_mwh"),
                    round_half_away("_p", 4).alias("avg_price_cents_kwh"),
                    round_half_away("_u", 4).alias("avg_unemployment"))


def quarterly_production_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industrial sector per quarter: mean production, total sales, mean price and mean unemployment."""
    return quarterly_production_vs_sales_frame(_wh(spark, data_dir))


def exchange_rate_vs_price_frame(wh: Warehouse) -> DataFrame:
    base = _star(wh).filter(F.col("sector_id") == C.TOTAL_SECTOR)
    g = base.groupBy("period", F.col("dim_year").alias("year"), "month", "month_name").agg(
        F.avg("exchange_rate_lcu_usd").alias("_x"), F.avg("price_cents_kwh").alias("_p"),
        F.avg("gdp_current_usd_mn").alias("_g"))
    return g.select("period", "year", "month", "month_name", round_half_away("_x", 4).alias("avg_exchange_rate"),
                    round_half_away("_p", 4).alias("avg_price_cents_kwh"),
                    round_half_away("_g", 2).alias("avg_gdp_usd_mn"))


def exchange_rate_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-sector monthly mean US exchange rate, retail price and GDP."""
    return exchange_rate_vs_price_frame(_wh(spark, data_dir))


def exchange_rate_quarterly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly unweighted means of the monthly exchange rate and retail price."""
    m = exchange_rate_vs_price_frame(_wh(spark, data_dir))
    g = resample(m, [], "quarter", {c: ("avg", c) for c in ("avg_exchange_rate", "avg_price_cents_kwh")})
    return g.select("year", "quarter", quarter_label("year", "quarter", "YYYYQn").alias("quarter_label"),
                    "avg_exchange_rate", "avg_price_cents_kwh")


def sector_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail fact rows per sector name."""
    wh = _wh(spark, data_dir)
    j = wh.fact_energy_economy().join(F.broadcast(wh.dim_sector()), "sector_id", "inner")
    return j.groupBy("sector_name").agg(F.count(F.lit(1)).alias("record_count"))


def measure_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector with any exchange-rate value: non-NULL count, row count and mean rate."""
    wh = _wh(spark, data_dir)
    j = wh.fact_energy_economy().join(F.broadcast(wh.dim_sector()), "sector_id", "inner")
    rate = "exchange_rate_lcu_usd"
    g = having(j, ["sector_name"], {"non_null_exchange": ("count", rate), "total_records": ("count", "*"), "_avg": ("avg", rate)},
               F.col("non_null_exchange") > 0)
    return g.select(
        "sector_name", "non_null_exchange", "total_records", round_half_away("_avg", 4).alias("avg_exchange"))


def cpi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPI coverage of the all-sector retail fact rows per country."""
    f = _wh(spark, data_dir).fact_energy_economy().filter(F.col("sector_id") == C.TOTAL_SECTOR)
    g = f.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count("cpi_pct_yoy").alias("non_null_cpi"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.avg("cpi_pct_yoy").alias("_avg"))
    return g.select("country_code", "total_rows", "non_null_cpi", "first_period", "last_period",
                    round_half_away("_avg", 4).alias("avg_cpi"))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """US retail price coverage per sector."""
    f = _wh(spark, data_dir).fact_energy_economy().filter(F.col("country_code") == "US")
    g = f.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.min("period").alias("first_period"),
        F.max("period").alias("last_period"), F.avg("price_cents_kwh").alias("_avg"))
    return g.select("sector_id", "total_rows", "first_period", "last_period",
                    round_half_away("_avg", 4).alias("avg_price"))


def revenue_estimate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported revenue of each retail fact row against sales times price / 100."""
    f = _wh(spark, data_dir).fact_energy_economy()
    est = F.col("retail_sales_mwh") * F.col("price_cents_kwh") / 100.0
    return f.select("period", "sector_id", "revenue_million_usd", est.alias("revenue_estimate")).withColumn(
        "diff_pct", F.try_divide((F.col("revenue_million_usd") - F.col("revenue_estimate")) * 100.0,
                                 F.col("revenue_estimate")))


def top_price_quarters(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k quarters with the highest mean industrial retail price (ties to the earlier quarter)."""
    f = _wh(spark, data_dir).fact_energy_economy().filter(F.col("sector_id") == "IND")
    g = resample(f, [], "quarter", {"avg_price_cents_kwh": ("avg", "price_cents_kwh")})
    ranked = top_k(g, "avg_price_cents_kwh", k, ["year", "quarter"])
    return ranked.select("rank", "year", "quarter", quarter_label("year", "quarter", "YYYY-Qn").alias("quarter_label"),
                         "avg_price_cents_kwh")


# ---------------------------------------------------------------------------
# Summary tables (refreshed after each load)
# ---------------------------------------------------------------------------

def mv_generation_monthly_frame(wh: Warehouse) -> DataFrame:
    from gridwright.plans.loads import generation_summary

    return generation_summary(wh.fact_generation(), wh.dim_time())


def mv_retail_economic_frame(wh: Warehouse) -> DataFrame:
    from gridwright.plans.loads import retail_summary

    return retail_summary(wh.fact_energy_economy(), wh.dim_time(), wh.dim_sector())


def mv_generation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of generation per month and fuel with time and fuel attributes."""
    return mv_generation_monthly_frame(_wh(spark, data_dir))


def mv_retail_economic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of retail price, volume and US macro indicators per month and sector."""
    return mv_retail_economic_frame(_wh(spark, data_dir))


# ---------------------------------------------------------------------------
# Generation mix
# ---------------------------------------------------------------------------

def quarterly_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's generation by fuel category as percent of the quarter's total, zero-filled.

    One pass over the fact sums quarters and categories; the grid of both is built from those sums.
    """
    f = _wh(spark, data_dir).fact_generation()
    sums = f.groupBy(period_label("period", "YYYYQn").alias("quarter_label"), "fuel_category").agg(F.sum("net_generation_mwh").alias("total"))
    quarters = sums.groupBy("quarter_label").agg(F.map_from_entries(F.collect_list(F.struct("fuel_category", "total"))).alias("held"))
    categories = F.array_distinct(F.flatten(F.collect_set(F.map_keys("held")).over(Window.partitionBy())))
    grid = quarters.withColumn("categories", categories).withColumn("fuel_category", F.explode("categories"))
    out = grid.select("quarter_label", "fuel_category", F.coalesce(F.try_element_at("held", F.col("fuel_category")), F.lit(0.0)).alias("total"))
    return share_of_total(out, ["quarter_label"], "total", "pct")


def yearly_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly generation per fuel category and the renewable percent as a ratio of sums."""
    f = _wh(spark, data_dir).fact_generation()

    def cat_sum(cat):
        return F.coalesce(F.sum(F.when(F.col("fuel_category") == cat, F.col("net_generation_mwh"))), F.lit(0.0))

    g = f.groupBy("year").agg(cat_sum("Fossil").alias("fossil"), cat_sum("Nuclear").alias("nuclear"),
                              cat_sum("Renewable").alias("renewable"), cat_sum("Other").alias("other"))
    tot = F.col("fossil") + F.col("nuclear") + F.col("renewable") + F.col("other")
    return g.withColumn("renewable_pct", F.when(tot > 0, F.col("renewable") * 100.0 / tot).otherwise(F.lit(0.0)))


def generation_fuel_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation total per fuel, its share of the grand total and its ratio to the smallest fuel total."""
    f = _wh(spark, data_dir).fact_generation()
    per = f.groupBy("fuel_type_id").agg(F.coalesce(F.sum("net_generation_mwh"), F.lit(0.0)).alias("total"))
    glob = per.agg(F.sum("total").alias("_grand"), F.min("total").alias("_min"))
    out = with_global(per, glob)
    return out.select(
        "fuel_type_id", "total",
        F.when(F.col("_grand") != 0, F.col("total") * 100.0 / F.col("_grand")).alias("share_pct"),
        F.when(F.col("_min") <= 0, F.lit(INF)).otherwise(F.col("total") / F.col("_min")).alias("ratio_to_min"))


def production_mean_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean industrial production per country and the largest-to-smallest ratio of those means."""
    f = _wh(spark, data_dir).fact_indicators()
    per = f.groupBy("country_code").agg(F.avg("industrial_prod_usd").alias("mean_value"),
                                        F.count("industrial_prod_usd").alias("_n")).filter(F.col("_n") > 0)
    glob = per.agg(F.max("mean_value").alias("_max"), F.min("mean_value").alias("_min"))
    out = with_global(per, glob)
    return out.select("country_code", "mean_value",
                      F.when(F.col("_min") <= 0, F.lit(INF)).otherwise(F.col("_max") / F.col("_min"))
                      .alias("max_min_ratio"))


def fuel_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean generation rows per fuel code."""
    return value_counts(_wh(spark, data_dir).clean_generation(), "fuel_type_id")


# ---------------------------------------------------------------------------
# Current values across all locations
# ---------------------------------------------------------------------------

def generation_monthly_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current utility-sector generation per month, location and fuel, summed over records."""
    cur = _wh(spark, data_dir).latest_generation_values().filter(F.col("sector_id") == C.UTILITY_SECTOR)
    g = cur.groupBy("period", "location", "fuel_type_id").agg(
        F.sum("net_generation_mwh").alias("total_generation_mwh"), F.count(F.lit(1)).alias("record_count"))
    fuel = fuel_attributes("fuel_type_id")
    return g.select("period", "location", "fuel_type_id", *[v.alias(k) for k, v in fuel.items()],
                    "total_generation_mwh", "record_count")


def state_yoy_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of the mean retail price for every state and sector, from current values."""
    cur = _wh(spark, data_dir).latest_retail_values()
    yearly = cur.groupBy("state_id", "sector_id", F.substring("period", 1, 4).cast("int").alias("year")).agg(
        F.avg("price_cents_kwh").alias("avg_price")).filter(F.col("avg_price").isNotNull())
    out = prior_year_join(yearly, ["state_id", "sector_id"], "avg_price", out="avg_price_prev_year")
    return out.select("state_id", "sector_id", "year", "avg_price", "avg_price_prev_year",
                      F.try_divide((F.col("avg_price") - F.col("avg_price_prev_year")) * 100.0,
                                   F.col("avg_price_prev_year")).alias("yoy_change_pct"))


def production_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country x quarter mean industrial production in billions, one column per quarter 'YYYY-Qn'.

    The quarter columns are those of the warehouse's analysis window (a fixed, ordered
    list), so the result keeps one schema whatever quarters the data holds.
    """
    wh = _wh(spark, data_dir)
    f = wh.fact_indicators().withColumn("quarter_label", quarter_label("year", "quarter", "YYYY-Qn"))
    first, last = int(wh.start[:4]), int(wh.end[:4])
    labels = [f"{y}-Q{q}" for y in range(first, last + 1) for q in range(1, 5)
              if wh.start <= f"{y}-{3 * q:02d}" and f"{y}-{3 * q - 2:02d}" <= wh.end]
    wide = f.groupBy("country_code").pivot("quarter_label", labels).agg(F.avg("industrial_prod_usd") / 1e9)
    return wide.select("country_code", *labels)


def generation_by_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly utility-sector generation mix per location from current values.

    Sums the current values of the mapped fuel codes by category for every location and
    year; codes outside the fuel map (totals such as ALL or REN stored beside their
    parts, and minor fuels) are left out so nothing is counted twice.  renewable_pct is
    a ratio of sums, NULL when the mapped total is not positive.
    """
    cur = _wh(spark, data_dir).latest_generation_values().filter(
        (F.col("sector_id") == C.UTILITY_SECTOR) & F.col("fuel_type_id").isin(list(C.FUEL_MAP)))
    cat = fuel_attributes("fuel_type_id")["fuel_category"]
    v = F.col("net_generation_mwh")

    def part(name):
        return F.coalesce(F.sum(F.when(cat == name, v)), F.lit(0.0))

    g = cur.groupBy("location", F.substring("period", 1, 4).cast("int").alias("year")).agg(
        part("Fossil").alias("fossil"), part("Nuclear").alias("nuclear"), part("Renewable").alias("renewable"),
        part("Other").alias("other"), F.count_distinct("period").alias("months"))
    total = F.col("fossil") + F.col("nuclear") + F.col("renewable") + F.col("other")
    return g.select("location", "year", "fossil", "nuclear", "renewable", "other",
                    F.when(total > 0, F.col("renewable") * 100.0 / total).alias("renewable_pct"), "months")
