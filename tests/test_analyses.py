"""Statistics queries against brute-force pandas/NumPy versions over the same warehouse facts."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from gridwright import config as C
from gridwright.plans import analyses, reports
from gridwright.plans.warehouse import Warehouse


def t_p(r, n):
    """Two-sided Student-t p-value of r over n pairs, by numeric integration of the density."""
    if r is None or n < 3 or (isinstance(r, float) and math.isnan(r)):
        return None
    v = n - 2
    if abs(r) >= 1:
        return 0.0
    t = abs(r) * math.sqrt(v / (1 - r * r))
    xs = np.linspace(0.0, t, 200001)
    dens = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2)) * (1 + xs * xs / v) ** (-(v + 1) / 2)
    return 1.0 - 2 * np.trapezoid(dens, xs)


def pearson(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def wh_data(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip("no data")
    wh = Warehouse(spark, folder)
    return (folder, wh.fact_energy_economy().toPandas(), wh.fact_indicators().toPandas(),
            wh.fact_generation().toPandas())


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _pairs(fee, ind, sector, measure):
    x = fee[(fee.country_code == "US") & (fee.sector_id == sector)][["period", "price_cents_kwh"]]
    y = ind[["period", "country_code", measure]]
    p = y.merge(x, on="period").dropna(subset=[measure, "price_cents_kwh"])
    return p.rename(columns={"price_cents_kwh": "x", measure: "y"})


def test_h1_matches_brute_force(spark, wh_data):
    folder, fee, ind, _ = wh_data
    got = {r.country_code: r for r in analyses.h1_price_vs_production(spark, folder).collect()}
    pairs = _pairs(fee, ind, "IND", "industrial_prod_usd")
    want = {}
    for c, g in pairs.groupby("country_code"):
        if len(g) >= 5:
            r = pearson(g.x, g.y)
            sr = pearson(g.x.rank(method="average"), g.y.rank(method="average")) if c in C.G7_CODES else None
            want[c] = (len(g), r, t_p(r, len(g)), sr, t_p(sr, len(g)) if sr is not None else None)
    assert set(got) == set(want)
    for c, (n, r, p, sr, sp) in want.items():
        g = got[c]
        assert g.n == n and _close(g.pearson_r, r) and _close(g.pearson_p, p, 1e-4)
        if c in C.G7_CODES:
            assert _close(g.spearman_r, sr) and _close(g.spearman_p, sp, 1e-4)
        assert g.direction == ("negative" if r is not None and r < 0 else "positive")


def test_h1_lagged_matches_brute_force(spark, wh_data):
    folder, fee, ind, _ = wh_data
    got = {r.country_code: r for r in analyses.h1_lagged_correlation(spark, folder).collect()}
    pairs = _pairs(fee, ind, "IND", "industrial_prod_usd")
    want = {}
    for c, g in pairs.sort_values("period").groupby("country_code"):
        if len(g) < 10:
            continue
        xs, ys = g.x.to_numpy(float), g.y.to_numpy(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            xc = 100 * (xs[1:] / xs[:-1] - 1)
            yc = 100 * (ys[1:] / ys[:-1] - 1)
        ok = np.isfinite(xc) & np.isfinite(yc)
        xc, yc = xc[ok], yc[ok]
        best = (0, 0.0, 1.0)
        for k in range(4):
            a, b = xc[: len(xc) - k] if k else xc, yc[k:]
            if len(a) < 5:
                continue
            r = pearson(a, b)
            if r is None:
                continue
            if abs(r) > abs(best[1]):
                best = (k, r, t_p(r, len(a)))
        want[c] = best
    assert set(got) == set(want)
    for c, (k, r, p) in want.items():
        assert got[c].best_lag == k and _close(got[c].best_r, r) and _close(got[c].best_p, p, 1e-4)


def test_h2_and_ols_match_brute_force(spark, wh_data):
    folder, fee, ind, _ = wh_data
    got = {r.country_code: r for r in analyses.h2_price_vs_cpi(spark, folder).collect()}
    pairs = _pairs(fee, ind, "ALL", "cpi_pct_yoy")
    for c, g in pairs.groupby("country_code"):
        if len(g) >= 5:
            r = pearson(g.x, g.y)
            assert got[c].n == len(g) and _close(got[c].r, r) and _close(got[c].p, t_p(r, len(g)), 1e-4)
    us = pairs[pairs.country_code == "US"].sort_values("period")
    ols = analyses.h2_us_ols_summary(spark, folder).collect()[0]
    x, y = us.y.to_numpy(float), us.x.to_numpy(float)
    assert ols.n == len(us)
    if len(us) >= 3 and np.ptp(x) > 0:
        slope, intercept = np.polyfit(x, y, 1)
        e = y - (intercept + slope * x)
        rss = float(e @ e)
        n = len(x)
        sxx = float(((x - x.mean()) ** 2).sum())
        se = math.sqrt(rss / (n - 2) / sxx)
        ll = -n / 2 * (math.log(2 * math.pi) + math.log(rss / n) + 1)
        assert _close(ols.slope, slope) and _close(ols.intercept, intercept) and _close(ols.slope_se, se)
        assert _close(ols.log_lik, ll) and _close(ols.aic, 4 - 2 * ll) and _close(ols.bic, 2 * math.log(n) - 2 * ll)
        assert _close(ols.durbin_watson, float(np.sum(np.diff(e) ** 2) / rss))
        assert _close(ols.r_squared, 1 - rss / float(((y - y.mean()) ** 2).sum()))


def test_mix_volatility_matches_brute_force(spark, wh_data):
    folder, fee, _, gen = wh_data
    got = {r.period: r for r in analyses.monthly_mix_volatility(spark, folder).collect()}
    g = gen.groupby("period")
    for period, rows in g:
        v = rows.net_generation_mwh
        total = v.sum(min_count=1)
        ren = rows[rows.is_renewable.astype(bool)].net_generation_mwh.sum(min_count=1)
        want = None if pd.isna(total) or total == 0 or pd.isna(ren) else 100 * ren / total
        assert _close(got[period].renew_share, want)
    cpi = fee[(fee.country_code == "US") & (fee.sector_id == "ALL")][["period", "cpi_pct_yoy"]].dropna()
    cpi = cpi.sort_values("period")
    vol = cpi.cpi_pct_yoy.rolling(6).std()
    for p, v in zip(cpi.period, vol):
        if p in got:
            assert _close(got[p].cpi_volatility, None if pd.isna(v) else float(v))


def test_anomalies_match_brute_force(spark, wh_data):
    folder, fee, _, _ = wh_data
    us_all = fee[(fee.country_code == "US") & (fee.sector_id == "ALL")].set_index("period")
    cols = ["price_cents_kwh", "cpi_pct_yoy", "industrial_prod_usd", "unemployment_rate"]
    counted = [c for c in cols if us_all[c].notna().sum() > 10]
    z = {}
    for c in counted:
        s = us_all[c].fillna(us_all[c].mean())
        sd = s.std(ddof=0)
        z[c] = (s - s.mean()) / sd if sd > 0 else s * np.nan
    got = {r.period: r for r in analyses.simultaneous_anomalies(spark, folder).collect()}
    for p in us_all.index:
        vals = [abs(z[c][p]) for c in counted if not pd.isna(z[c][p])]
        n_anom = sum(v > 2 for v in vals)
        assert got[p].n_anomalies == n_anom
        assert _close(got[p].max_abs_z, max(vals) if vals else None)
        assert got[p].simultaneous == (n_anom >= max(2, len(counted) // 2))


def test_correlation_matrix_matches_pandas(spark, wh_data):
    folder, fee, _, _ = wh_data
    cols = ["price_cents_kwh", "retail_sales_mwh", "revenue_million_usd", "cpi_pct_yoy", "gdp_current_usd_mn",
            "industrial_prod_usd", "unemployment_rate", "exchange_rate_lcu_usd"]
    rows = fee[(fee.country_code == "US") & (fee.sector_id == "ALL")][cols].dropna()
    got = {(r.x, r.y): r for r in analyses.correlation_matrix(spark, folder).collect()}
    assert len(got) == 64
    for a in cols:
        for b in cols:
            want = pearson(rows[a], rows[b]) if len(rows) >= 2 else None
            if a == b and want is not None:
                want = 1.0
            assert got[(a, b)].n == len(rows) and _close(got[(a, b)].r, want), (a, b)


def test_revenue_share_sums_to_100(spark, wh_data):
    folder = wh_data[0]
    df = reports.revenue_share(spark, folder).toPandas()
    for _, g in df.groupby("year"):
        if g.revenue_share_pct.notna().all():
            assert abs(g.revenue_share_pct.sum() - 100) < 0.05
