"""Hypothesis tests and anomaly analyses over the warehouse.

Every test runs for all countries at once as grouped aggregates of moments; the series
are aggregated to period grain before any ordered window, so a window partition holds
one row per month of one series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.functions.columns import round_half_away, significance_label
from gridwright.functions.stats import pearson_r, two_sided_t_p
from gridwright.operators.aggregates import conditional_shares
from gridwright.operators.cleaning import with_global
from gridwright.operators.joins import align_series
from gridwright.operators.stats import correlation_matrix as corr_matrix
from gridwright.operators.stats import linear_fit, pearson_test
from gridwright.operators.timeseries import average_rank, pct_change, rolling_std, row_index, series_window
from gridwright.plans.reports import (
    exchange_rate_vs_price_frame,
    quarterly_production_vs_sales_frame,
)
from gridwright.plans.warehouse import Warehouse

ANOMALY_WINDOW = ("2022-06", "2022-08")


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def _us_series(wh: Warehouse, sector: str, measure: str, name: str = "x") -> DataFrame:
    f = wh.fact_energy_economy().filter((F.col("country_code") == "US") & (F.col("sector_id") == sector))
    return f.select("period", F.col(measure).alias(name))


def country_pairs(wh: Warehouse, sector: str, price: str, indicator: str) -> DataFrame:
    """(country, period, x = US sector price, y = country indicator) with both present."""
    x = _us_series(wh, sector, price)
    y = wh.fact_indicators().select("period", "country_code", F.col(indicator).alias("y"))
    return align_series(x, y)


def _direction(r):
    return F.when(F.col(r) < 0, F.lit("negative")).otherwise(F.lit("positive"))


def h1_frame(wh: Warehouse) -> DataFrame:
    """Pearson and rank correlation per country from one ranked pass over the pairs.

    Ranks are tie-averaged within each country (a window per country over its monthly
    pairs); one grouped aggregate then gives both correlations.
    """
    pairs = country_pairs(wh, "IND", "price_cents_kwh", "industrial_prod_usd")
    ranked = average_rank(average_rank(pairs, ["country_code"], "x", "rx"), ["country_code"], "y", "ry")
    g = ranked.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"), pearson_r("x", "y").alias("r"), pearson_r("rx", "ry").alias("sr"))
    g = g.filter(F.col("n") >= 5)
    in_g7 = F.col("country_code").isin(C.G7_CODES)
    p = two_sided_t_p("r", "n")
    return g.select(
        "country_code", in_g7.alias("in_g7"), F.col("n").cast("long").alias("n"),
        F.col("r").alias("pearson_r"), p.alias("pearson_p"), significance_label(p).alias("sig"),
        _direction("r").alias("direction"), F.when(in_g7, F.col("sr")).alias("spearman_r"),
        F.when(in_g7, two_sided_t_p("sr", "n")).alias("spearman_p"))


def h1_price_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """US industrial price against each country's industrial production; rank test for five economies."""
    return h1_frame(_wh(spark, data_dir))


def h1_lagged_frame(wh: Warehouse, lags=(0, 1, 2, 3), min_rows: int = 10, min_pairs: int = 5) -> DataFrame:
    pairs = country_pairs(wh, "IND", "price_cents_kwh", "industrial_prod_usd")
    counts = pairs.groupBy("country_code").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
    kept = pairs.join(counts.select("country_code"), "country_code", "left_semi")
    chg = pct_change(kept, ["country_code"], ["period"], ["x", "y"]).filter(
        F.col("x_chg").isNotNull() & F.col("y_chg").isNotNull())
    chg = row_index(chg, ["country_code"], ["period"], "idx")
    xs = chg.select("country_code", "idx", "x_chg", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"))
    xs = xs.withColumn("tidx", F.col("idx") + F.col("lag"))
    ys = chg.select("country_code", F.col("idx").alias("tidx"), "y_chg")
    lagged = xs.join(ys, ["country_code", "tidx"], "inner")
    tests = pearson_test(lagged, ["country_code", "lag"], "x_chg", "y_chg", min_n=min_pairs).filter(
        F.col("r").isNotNull() & (F.abs("r") > 0))
    best = tests.groupBy("country_code").agg(
        F.max_by(F.struct("lag", "r", "p"), F.struct(F.abs("r"), -F.col("lag"))).alias("b"))
    out = counts.select("country_code").join(best, "country_code", "left")
    best_p = F.coalesce(F.col("b.p"), F.lit(1.0))
    return out.select("country_code", F.coalesce(F.col("b.lag"), F.lit(0)).cast("int").alias("best_lag"),
                      F.coalesce(F.col("b.r"), F.lit(0.0)).alias("best_r"), best_p.alias("best_p"),
                      significance_label(best_p).alias("sig"))


def h1_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best lag 0-3 months at which US industrial price changes lead production changes."""
    return h1_lagged_frame(_wh(spark, data_dir))


def h2_frame(wh: Warehouse) -> DataFrame:
    pairs = country_pairs(wh, C.TOTAL_SECTOR, "price_cents_kwh", "cpi_pct_yoy")
    t = pearson_test(pairs, ["country_code"], "x", "y", min_n=5)
    return t.select("country_code", F.col("n").cast("long").alias("n"), "r", "p",
                    significance_label("p").alias("sig"), _direction("r").alias("direction"))


def h2_price_vs_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """US all-sector retail price against each country's CPI change."""
    return h2_frame(_wh(spark, data_dir))


def ols_summary(pairs: DataFrame, x: str, y: str, order: str) -> DataFrame:
    """Simple OLS of y on x with classical errors, information criteria and Durbin-Watson.

    One series: moments come from one aggregate; residuals need the fit joined back and
    a lag in `order`, over a window holding one row per period of the series.
    """
    fit = linear_fit(pairs, [], x, y)
    ok = (F.col("sxx") > 0) & (F.col("n") >= 3)
    resid = with_global(pairs.filter(F.col(x).isNotNull() & F.col(y).isNotNull()),
                        fit.select("slope", "intercept"))
    resid = resid.withColumn("e", F.col(y) - (F.col("intercept") + F.col("slope") * F.col(x)))
    resid = resid.withColumn("_de", F.col("e") - F.lag("e").over(series_window([], [order])))
    dw = resid.agg(F.sum(F.col("_de") * F.col("_de")).alias("_num"), F.sum(F.col("e") * F.col("e")).alias("_den"))
    g = with_global(fit, dw)
    v = F.col("n") - 2
    s2 = F.col("rss") / v
    slope_se = F.sqrt(F.try_divide(s2, F.col("sxx")))
    intercept_se = F.sqrt(s2 * (F.lit(1.0) / F.col("n") + F.try_divide(F.col("mean_x") * F.col("mean_x"), F.col("sxx"))))
    t = F.try_divide(F.col("slope"), slope_se)
    r_equiv = F.signum(t) * F.sqrt(F.try_divide(t * t, t * t + v))
    p = F.when(t.isNotNull(), two_sided_t_p(r_equiv, F.col("n")))
    r2 = F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))
    loglik = -F.col("n") / 2.0 * (F.lit(math.log(2 * math.pi)) + F.log(F.try_divide(F.col("rss"), F.col("n"))) + 1.0)
    cols = {
        "intercept": F.col("intercept"), "slope": F.col("slope"), "intercept_se": intercept_se,
        "slope_se": slope_se, "slope_t": t, "slope_p": p, "r_squared": r2,
        "adj_r_squared": F.lit(1.0) - (F.lit(1.0) - r2) * (F.col("n") - 1) / v,
        "f_stat": t * t, "f_p": p, "log_lik": loglik, "aic": F.lit(4.0) - 2.0 * loglik,
        "bic": F.lit(2.0) * F.log(F.col("n").cast("double")) - 2.0 * loglik,
        "durbin_watson": F.try_divide(F.col("_num"), F.col("_den")),
    }
    return g.select(F.col("n").cast("long").alias("n"), *[F.when(ok, c).alias(k) for k, c in cols.items()])


def h2_us_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of US all-sector retail price on US CPI change with the usual fit statistics."""
    pairs = country_pairs(_wh(spark, data_dir), C.TOTAL_SECTOR, "price_cents_kwh", "cpi_pct_yoy").filter(
        F.col("country_code") == "US")
    return ols_summary(pairs.select("period", F.col("y").alias("cpi"), F.col("x").alias("price")),
                       "cpi", "price", "period")


def monthly_mix_volatility_frame(wh: Warehouse, window: int = 6) -> DataFrame:
    g = conditional_shares(wh.fact_generation(), ["period"], "net_generation_mwh",
                           {"renew_share": F.col("is_renewable"), "fossil_share": F.col("fuel_category") == "Fossil"})
    cpi = _us_series(wh, C.TOTAL_SECTOR, "cpi_pct_yoy", "cpi_pct_yoy")
    vol = rolling_std(cpi.filter(F.col("cpi_pct_yoy").isNotNull()), [], ["period"], "cpi_pct_yoy", window,
                      "cpi_volatility").select("period", "cpi_volatility")
    return (g.join(F.broadcast(cpi), "period", "left").join(F.broadcast(vol), "period", "left")
            .select("period", "renew_share", "fossil_share", "cpi_pct_yoy", "cpi_volatility"))


def monthly_mix_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly renewable and fossil shares with US CPI and its six-month rolling volatility."""
    return monthly_mix_volatility_frame(_wh(spark, data_dir))


def h3_frame(wh: Warehouse) -> DataFrame:
    """All three correlations from one pass over the months."""
    m = monthly_mix_volatility_frame(wh).filter(
        F.col("renew_share").isNotNull() & F.col("cpi_volatility").isNotNull() & F.col("cpi_pct_yoy").isNotNull())
    tests = [("renew_share", "cpi_volatility"), ("renew_share", "cpi_pct_yoy"), ("fossil_share", "cpi_volatility")]
    moments = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.count(x).alias("n"), pearson_r(x, y).alias("r")) for x, y in tests])
    rows = m.agg(moments.alias("tests")).select(F.inline("tests"))
    return rows.select("x", "y", "n", F.when(F.col("n") >= 3, F.col("r")).alias("r")).withColumn("p", two_sided_t_p("r", "n"))


def h3_mix_vs_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of the generation mix with US CPI volatility and CPI."""
    return h3_frame(_wh(spark, data_dir))


def yearly_mix_shares_frame(wh: Warehouse) -> DataFrame:
    m = monthly_mix_volatility_frame(wh)
    y = m.groupBy(F.substring("period", 1, 4).cast("int").alias("year")).agg(
        round_half_away(F.avg("renew_share"), 2).alias("renew_share"),
        round_half_away(F.avg("fossil_share"), 2).alias("fossil_share"))
    ends = y.agg((F.max_by("renew_share", "year") - F.min_by("renew_share", "year")).alias("renew_change"),
                 (F.max_by("fossil_share", "year") - F.min_by("fossil_share", "year")).alias("fossil_change"))
    return with_global(y, ends)


def yearly_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean renewable and fossil shares and their first-to-last-year change."""
    return yearly_mix_shares_frame(_wh(spark, data_dir))


def _zscores(series: DataFrame, cols, min_values: int | None) -> DataFrame:
    """Adds z_<col> per column: NULLs imputed by the mean, population std of the imputed series."""
    stats = series.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.avg(c).alias(f"_m_{c}") for c in cols],
                       *[F.var_pop(c).alias(f"_v_{c}") for c in cols],
                       *[F.count(c).alias(f"_n_{c}") for c in cols])
    z = with_global(series, stats)
    out = {}
    for c in cols:
        std = F.sqrt(F.col(f"_v_{c}") * F.col(f"_n_{c}") / F.col("_rows"))
        val = F.coalesce(F.col(c), F.col(f"_m_{c}"))
        zc = F.when(std > 0, (val - F.col(f"_m_{c}")) / std)
        if min_values is not None:
            zc = F.when(F.col(f"_n_{c}") > min_values, zc)
        out[f"z_{c}"] = zc
        out[f"counted_{c}"] = (F.col(f"_n_{c}") > min_values) if min_values is not None else F.lit(True)
    return z.withColumns(out)


def simultaneous_anomalies_frame(wh: Warehouse, threshold: float = 2.0, min_values: int = 10) -> DataFrame:
    cols = ["price_cents_kwh", "cpi_pct_yoy", "industrial_prod_usd", "unemployment_rate"]
    f = wh.fact_energy_economy().filter((F.col("country_code") == "US") & (F.col("sector_id") == C.TOTAL_SECTOR))
    z = _zscores(f.select("period", *cols), cols, min_values)
    k = sum(F.col(f"counted_{c}").cast("int") for c in cols)
    absz = [F.abs(F.col(f"z_{c}")) for c in cols]
    n_anom = sum(F.coalesce((a > threshold).cast("int"), F.lit(0)) for a in absz)
    return z.select(
        "period", F.greatest(*absz).alias("max_abs_z"), n_anom.cast("int").alias("n_anomalies"),
        (n_anom >= F.greatest(F.lit(2), (k / 2).cast("int"))).alias("simultaneous"),
        F.col("period").between(*ANOMALY_WINDOW).alias("in_window"))


def simultaneous_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: standardized scores of four US indicators and whether several are anomalous at once."""
    return simultaneous_anomalies_frame(_wh(spark, data_dir))


def h4_frame(wh: Warehouse) -> DataFrame:
    s = simultaneous_anomalies_frame(wh).filter(F.col("in_window"))
    g = s.agg(F.count(F.lit(1)).alias("window_months"), F.avg("max_abs_z").alias("mean_max_abs_z"),
              F.min("n_anomalies").alias("min_anomalies"))
    verdict = (F.when((F.col("mean_max_abs_z") > 2) & (F.col("min_anomalies") >= 2), "supported")
               .when(F.col("mean_max_abs_z") > 1.5, "partly supported").otherwise("not supported"))
    return g.select(F.col("window_months").cast("long"), "mean_max_abs_z",
                    F.col("min_anomalies").cast("int"), verdict.alias("verdict"))


def h4_anomaly_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether June-August 2022 was a simultaneous anomaly across US indicators."""
    return h4_frame(_wh(spark, data_dir))


def zscore_anomalies(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Months where a US monthly-mean indicator lies more than `threshold` population stds from its mean."""
    cols = ["price_cents_kwh", "cpi_pct_yoy", "industrial_prod_usd", "retail_sales_mwh"]
    f = _wh(spark, data_dir).fact_energy_economy().filter(F.col("country_code") == "US")
    monthly = f.groupBy("period").agg(*[F.avg(c).alias(c) for c in cols])
    z = _zscores(monthly, cols, None)
    long = z.select("period", F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(f"z_{c}").alias("z")) for c in cols])).alias("s"))
    return long.select(F.col("s.indicator").alias("indicator"), "period", F.col("s.z").alias("z")).filter(
        F.abs("z") > threshold)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of eight US all-sector measures after listwise deletion."""
    cols = ["price_cents_kwh", "retail_sales_mwh", "revenue_million_usd", "cpi_pct_yoy", "gdp_current_usd_mn",
            "industrial_prod_usd", "unemployment_rate", "exchange_rate_lcu_usd"]
    f = _wh(spark, data_dir).fact_energy_economy().filter(
        (F.col("country_code") == "US") & (F.col("sector_id") == C.TOTAL_SECTOR))
    return corr_matrix(f, cols)


def production_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly industrial price against quarterly US production: r, trend line, fitted values, verdict."""
    q = quarterly_production_vs_sales_frame(_wh(spark, data_dir)).select(
        "year", "quarter", F.col("avg_industrial_prod").alias("x"), F.col("avg_price_cents_kwh").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = linear_fit(q, [], "x", "y")
    ok = (F.col("sxx") > 0) & (F.col("n") >= 2)
    fit = fit.select(F.col("n").cast("long").alias("n"), F.when(ok, F.col("r")).alias("r"),
                     F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"))
    verdict = F.when(F.col("r") > 0.5, "supported").when(F.col("r") < -0.5, "reversed").otherwise("not supported")
    out = with_global(q, fit.withColumn("verdict", verdict))
    return out.select("year", "quarter", "x", "y", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
                      "n", "r", "slope", "intercept", "verdict")


def exchange_rate_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression of monthly all-sector retail price on the US exchange rate, if the rate varies."""
    m = exchange_rate_vs_price_frame(_wh(spark, data_dir)).select(
        F.col("avg_exchange_rate").alias("x"), F.col("avg_price_cents_kwh").alias("y"))
    fit = linear_fit(m, [], "x", "y")
    ok = (F.col("distinct_x") >= 2) & (F.col("n") >= 3)
    r = F.when(ok, F.col("r"))
    p = two_sided_t_p(r, F.col("n"))
    se = F.sqrt(F.try_divide(F.col("rss") / (F.col("n") - 2), F.col("sxx")))
    out = fit.select(F.col("n").cast("long").alias("n"), F.col("distinct_x").cast("long").alias("distinct_x"),
                     F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
                     r.alias("r"), (r * r).alias("r_squared"), p.alias("p"), F.when(ok, se).alias("slope_se"))
    verdict = (F.when(F.col("r").isNull(), "not testable").when(F.col("r") > 0.5, "strong")
               .when(F.col("r") > 0.3, "moderate").when(F.col("r") < -0.3, "reversed").otherwise("not supported"))
    return out.withColumn("significant", F.col("p") < 0.05).withColumn("verdict", verdict)


def hypothesis_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four hypothesis result tables reduced to verdicts by fixed counting rules.

    All tests read the same facts, which are built and checkpointed first: each raw table is read once.
    """
    wh = _wh(spark, data_dir)
    wh.keep_facts()

    def counts(df, r, p):
        rr = F.round(F.col(r), 4)
        return df.agg(F.count_if(rr < 0).alias("neg"), F.count_if(rr > 0).alias("pos"),
                      F.count_if(F.col(p) < 0.05).alias("sig"))

    h1 = h1_frame(wh)
    five = counts(h1.filter("in_g7"), "pearson_r", "pearson_p").select(
        F.lit("h1_five").alias("test"),
        F.when((F.col("neg") >= 3) & (F.col("sig") >= 3), "supported").otherwise("not supported").alias("verdict"))

    def eight_rule(df, name):
        return df.select(F.lit(name).alias("test"), F.when((F.col("neg") >= 5) & (F.col("sig") >= 3), "supported")
                         .when(F.col("neg") >= 3, "partly supported").otherwise("not supported").alias("verdict"))

    eight = eight_rule(counts(h1, "pearson_r", "pearson_p"), "h1_eight")
    lagged = eight_rule(counts(h1_lagged_frame(wh), "best_r", "best_p"), "h1_lagged")
    h2 = counts(h2_frame(wh), "r", "p").select(
        F.lit("h2").alias("test"),
        F.when((F.col("pos") >= 5) & (F.col("sig") >= 4), "supported")
        .when((F.col("pos") >= 5) & (F.col("sig") >= 2), "partly supported").otherwise("not supported").alias("verdict"))
    h3r = h3_frame(wh).filter((F.col("x") == "renew_share") & (F.col("y") == "cpi_volatility")).agg(
        F.first("r").alias("r"), F.first("p").alias("p"))
    change = yearly_mix_shares_frame(wh).agg(F.first("renew_change").alias("change"))
    h3 = with_global(h3r, change).select(
        F.lit("h3").alias("test"),
        F.when((F.col("r") < 0) & (F.col("p") < 0.05) & (F.col("change") > 0), "supported")
        .when(F.col("change") > 0, "partly supported").otherwise("not supported").alias("verdict"))
    h4 = h4_frame(wh).select(F.lit("h4").alias("test"), "verdict")
    return five.unionByName(eight).unionByName(lagged).unionByName(h2).unionByName(h3).unionByName(h4)
