"""A key holding a third of all rows: results stay whole and equal a brute-force pandas version.

All fetch runs and records below are made up for the test.
"""

import datetime as dt
import random

import pandas as pd

from gridwright import config as C
from gridwright.plans import warehouse as WH
from gridwright.sources.tables import SCHEMAS


def _inputs(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 1, 1)
    runs, recs = [], []
    for f in range(1, 31):
        started = t0 + dt.timedelta(days=f if f != 5 else 40)
        status = "success" if f % 7 else " Failed "
        runs.append((f, C.ROUTE_GENERATION, "monthly", "2022-01", "2024-12", '{"location": ["US"]}', 5000, 1,
                     started, started, status, 100))
        seq = 0
        for i in range(100):
            seq += 1
            recs.append((f, seq, "2023-01", " us", None, "1", "Electric Utility", "NG", None,
                         f"{1000 + rnd.randint(0, 3)}.5", "thousand megawatthours"))
            if i % 10 == 0:
                recs.append(recs[-1])
        for i in range(200):
            seq += 1
            month = 1 + (i % 12)
            loc = ["US", "TX", "CA"][i % 3]
            recs.append((f, seq, f"2024-{month:02d}", loc, None, ["1", "99"][i % 2], "x", ["COL", "SUN", "ALL"][i % 3],
                         None, rnd.choice([f"{rnd.random() * 100:.3f}", "NA", None]), "thousand megawatthours"))
    return (spark.createDataFrame(recs, SCHEMAS["generation_records"]),
            spark.createDataFrame(runs, SCHEMAS["fetch_runs"]))


def _num(x):
    try:
        return float(x.strip()) if x is not None and x.strip() not in ("", "NA") else None
    except ValueError:
        return None


def test_latest_values_with_a_hot_key(spark):
    recs, runs = _inputs(spark)
    got = {(r.period, r.location, r.sector_id, r.fuel_type_id): (r.net_generation_mwh, r.fetch_id)
           for r in WH.latest_generation_values(recs, runs).collect()}
    r = recs.toPandas()
    f = runs.toPandas()
    f = f[f.status.str.strip().str.lower() == "success"][["fetch_id", "started_at"]]
    r = r.merge(f, on="fetch_id")
    r["location"] = r.location.str.strip().str.upper()
    r["sector_id"] = r.sectorid.str.strip().astype(float).astype(int)
    r["fuel_type_id"] = r.fueltypeid.str.strip()
    r = r.sort_values(["started_at", "fetch_id", "row_seq"], ascending=[False, False, True])
    want = {}
    for key, g in r.groupby(["period", "location", "sector_id", "fuel_type_id"], sort=False):
        top = g.iloc[0]
        want[key] = (_num(top.generation), int(top.fetch_id))
    assert got == want
    hot = ("2023-01", "US", 1, "NG")
    assert got[hot][1] == 5


def test_replace_periods_with_a_hot_period(spark):
    recs, runs = _inputs(spark)
    batches = WH.generation_batches(WH.clean_generation(recs, runs), runs)
    fact = WH.replace_periods(batches).select(*WH.GENERATION_FACT_COLUMNS).toPandas()
    b = batches.toPandas()
    winners = b.sort_values(["started_at", "fetch_id"]).groupby("period").tail(1)[["period", "fetch_id"]]
    want = b.merge(winners, on=["period", "fetch_id"])[WH.GENERATION_FACT_COLUMNS]
    key = ["period", "fuel_type_id"]
    pd.testing.assert_frame_equal(fact.sort_values(key).reset_index(drop=True),
                                  want.sort_values(key).reset_index(drop=True), check_dtype=False)
    assert set(fact[fact.period == "2023-01"].fetch_id) == {5}
