"""Loads, upserts, the resumable load and the streaming jobs against their batch definitions."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.plans import warehouse as WH
from gridwright.plans import reports
from gridwright.plans.loads import (
    FACT_DDL,
    changes_by_load,
    generation_change_feed,
    publish_warehouse_release,
    resumable_generation_load,
    run_daily_load,
)
from gridwright.plans.warehouse import GENERATION_FACT_COLUMNS, Warehouse
from gridwright.sources.contracts import TABLE_SPECS
from gridwright.sources.releases import Release, read_release, summarize
from gridwright.sources.sinks import latest_version, read_partitioned, replace_periods_write
from gridwright.sources.tables import SCHEMAS
from gridwright.streaming.generation import read_generation_fact, run_generation_stream
from gridwright.streaming.pages import merge_pages, read_page_records


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_replace_periods_write_is_idempotent(spark, scratch):
    path = f"{scratch}/fact"
    ddl = "period string, k string, v double"
    first = spark.createDataFrame([("2022-01", "a", 1.0), ("2022-01", "b", 2.0), ("2022-02", "a", 3.0)], ddl)
    replace_periods_write(first, path)
    reload = spark.createDataFrame([("2022-01", "a", 9.0)], ddl)
    replace_periods_write(reload, path)
    replace_periods_write(reload, path)
    replace_periods_write(spark.createDataFrame([], ddl), path)
    got = _rows(read_partitioned(spark, path, ddl, ["period", "k", "v"]))
    assert got == [("2022-01", "a", 9.0), ("2022-02", "a", 3.0)]


def test_upsert_dim_country(spark):
    dim = WH.dim_country(spark)
    t = dt.datetime(2025, 5, 1)
    changes = spark.createDataFrame([
        (1, " us ", "United States ", "Americas", None, t),
        (2, "ca", "Canada", "North America", "High", t),
        (3, "MX", "Mexico", None, None, t + dt.timedelta(days=1)),
        (4, "CA", "CANADA", "North America", "High", t + dt.timedelta(days=2)),
        (5, "us", "United States", "North America", "High", t),
    ], SCHEMAS["country_members"])
    once = WH.upsert_dim_country(dim, changes)
    got = {r.country_code: r for r in once.collect()}
    assert got["US"].country_id == 1 and got["US"].region == "North America" and got["US"].income_group == "High"
    assert got["CA"].country_id == 9 and got["CA"].country_name == "CANADA"
    assert got["MX"].country_id == 10 and got["MX"].region is None
    assert got["DE"].region == "Europe" and len(got) == 10
    assert _rows(WH.upsert_dim_country(once, changes)) == _rows(once)


def test_resumable_load_applies_new_and_late_fetches(spark, small_dir, scratch):
    data, target = f"{scratch}/growing", f"{scratch}/resumable"
    os.makedirs(data)
    for name in os.listdir(small_dir):
        if name != "fetch_runs.parquet":
            os.symlink(f"{small_dir}/{name}", f"{data}/{name}")
    wh = Warehouse(spark, small_dir)
    runs = wh.raw.fetch_runs
    ids = [r.fetch_id for r in wh.generation_batches().select("fetch_id", "started_at").distinct().orderBy("started_at").collect()]
    known = F.col("fetch_id").isin(ids[1::2])  # the others arrive late, among them older ones
    runs.where(known).write.parquet(f"{data}/fetch_runs.parquet")
    assert _rows(resumable_generation_load(spark, data, target)) == _rows(Warehouse(spark, data).fact_generation())
    runs.where(~known).write.mode("append").parquet(f"{data}/fetch_runs.parquet")
    os.makedirs(f"{target}/v=2/fact")  # left by a run that stopped half-way
    want = _rows(wh.fact_generation())
    assert _rows(resumable_generation_load(spark, data, target)) == want
    versions = os.listdir(target)
    assert _rows(resumable_generation_load(spark, data, target)) == want
    assert os.listdir(target) == versions


def test_stream_pages_retracts_records_for_an_empty_retry(spark, scratch):
    schema = SCHEMAS["api_pages"]
    run = spark.createDataFrame([(1, C.ROUTE_GENERATION)], "fetch_id long, route string")
    full = '{"response": {"total": 1, "data": [{"period": "2022-01", "generation": 5}]}}'
    empty = '{"response": {"total": 0, "data": []}}'
    for i, body in enumerate((full, empty)):  # both pages are made up for the test
        page = {"page_id": i, "fetch_id": 1, "request_offset": 0, "http_status": 200, "body": body,
                "received_at": dt.datetime(2025, 1, 1 + i)}
        batch = spark.createDataFrame([tuple(page[n] for n in schema.names)], schema)
        merge_pages(batch, run, f"{scratch}/retry")
        assert read_page_records(spark, f"{scratch}/retry").count() == 1 - i


def _land(df, landing, name):
    """Write `df` as one parquet file named `name` inside the landing folder."""
    tmp = f"{landing}/_tmp_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    os.rename(f"{tmp}/{part}", f"{landing}/{name}")


def test_stream_generation_matches_batch_with_late_fetches(spark, small_dir, scratch):
    wh = Warehouse(spark, small_dir)
    want = _rows(wh.fact_generation())
    raw = wh.raw.generation_records
    ids = [r[0] for r in raw.select("fetch_id").distinct().orderBy(F.desc("fetch_id")).collect()]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, fid in enumerate(ids):
        _land(raw.filter(F.col("fetch_id") == fid), landing, f"batch_{i:04d}.parquet")
    target = f"{scratch}/stream"
    run_generation_stream(spark, landing, wh.raw.fetch_runs, target, max_files_per_trigger=3,
                          file_glob="batch_*.parquet")
    assert _rows(read_generation_fact(spark, target)) == want
    run_generation_stream(spark, landing, wh.raw.fetch_runs, target, max_files_per_trigger=3,
                          file_glob="batch_*.parquet")
    assert _rows(read_generation_fact(spark, target)) == want


@pytest.mark.parametrize("name", ["fact_generation", "fact_energy_economy", "fact_worldbank_indicators"])
def test_fact_ddl_matches_columns(name):
    cols = [c.split()[0] for c in FACT_DDL[name].split(", ")]
    expected = {"fact_generation": WH.GENERATION_FACT_COLUMNS, "fact_energy_economy": WH.ENERGY_FACT_COLUMNS,
                "fact_worldbank_indicators": WH.INDICATOR_FACT_COLUMNS}[name]
    assert sorted(cols) == sorted(expected)


TABLES = ["dim_time", "dim_sector", "dim_fuel_type", "dim_country", "fact_generation", "fact_energy_economy",
          "fact_worldbank_indicators", "mv_generation_monthly", "mv_retail_economic"]


def test_daily_run_is_idempotent(spark, small_dir, scratch):
    target = f"{scratch}/warehouse"
    first = _rows(summarize(run_daily_load(spark, small_dir, target)))
    snap = {name: _rows(read_release(spark, target, name)) for name in TABLES}
    assert _rows(summarize(run_daily_load(spark, small_dir, target))) == first and [r[0] for r in first] == sorted(TABLES)
    for name in TABLES:
        assert _rows(read_release(spark, target, name)) == snap[name], name
    stored = read_release(spark, target, "fact_generation", GENERATION_FACT_COLUMNS)
    assert _rows(stored) == _rows(Warehouse(spark, small_dir).daily_generation_batch().select(*GENERATION_FACT_COLUMNS))
    assert latest_version(spark, f"{target}/manifest", "release=") == 2


def test_release_replaces_periods_and_appears_as_a_whole(spark, scratch):
    """The facts here are made up for the test."""
    ddl = TABLE_SPECS["fact_generation"]["ddl"]
    row = lambda period, fuel, mwh: (period, fuel, 1, 1, "name", "category", True, mwh, 2022)
    fact = lambda *rows: spark.createDataFrame([row(*r) for r in rows], ddl)

    def load(df, publish=True):
        release = Release(spark, scratch)
        release.add("fact_generation", df, "net_generation_mwh", by_period=True)
        return _rows(summarize(release.publish())) if publish else None

    current = lambda: _rows(read_release(spark, scratch, "fact_generation", ["period", "fuel_type_id", "net_generation_mwh"]))
    assert read_release(spark, scratch, "fact_generation") is None
    assert load(fact(("2022-01", "A", 0.1), ("2022-01", "B", 0.2), ("2022-02", "A", None))) == [("fact_generation", 3, "2022-01", "2022-02", 0.3)]
    before = current()
    load(fact(("2022-01", "A", 9.0)), publish=False)
    assert current() == before
    for broken in (fact(("2022-01", "A", 1.0), ("2022-01", "A", 1.0)), fact((None, "A", 1.0)), fact(("2022-03", "TOOLONG", 1.0))):
        with pytest.raises(ValueError, match="contract violations"):
            load(broken)
        assert current() == before
    assert load(fact(("2022-01", "C", 5.0), ("2022-03", "A", 2.0))) == [("fact_generation", 3, "2022-01", "2022-03", 7.0)]
    assert current() == [("2022-01", "C", 5.0), ("2022-02", "A", None), ("2022-03", "A", 2.0)]
    assert load(fact()) == [("fact_generation", 3, "2022-01", "2022-03", 7.0)]


def test_published_release_matches_the_queries(spark, small_dir, scratch):
    wh = Warehouse(spark, small_dir)
    manifest = {r.table_name: r for r in publish_warehouse_release(spark, small_dir, scratch).collect()}
    assert sorted(manifest) == sorted(TABLES)
    for name, rows in (("fact_generation", wh.fact_generation()), ("fact_energy_economy", wh.fact_energy_economy()),
                       ("fact_worldbank_indicators", wh.fact_indicators()), ("mv_retail_economic", reports.mv_retail_economic_frame(wh))):
        stored = read_release(spark, scratch, name)
        assert _rows(stored, sorted(stored.columns)) == _rows(rows, sorted(rows.columns)), name
        assert manifest[name].row_count == rows.count()
    assert manifest["mv_generation_monthly"].total == pytest.approx(manifest["fact_generation"].total)
    assert manifest["dim_time"].row_count == 36 and manifest["dim_sector"].first_period is None


def test_stream_retail_matches_batch_with_late_fetches(spark, small_dir, scratch):
    from gridwright.streaming.retail import read_retail_fact, run_retail_stream

    wh = Warehouse(spark, small_dir)
    want = _rows(wh.fact_energy_economy())
    raw = wh.raw.retail_records
    ids = [r[0] for r in raw.select("fetch_id").distinct().orderBy(F.desc("fetch_id")).collect()]
    landing = f"{scratch}/retail_landing"
    os.makedirs(landing)
    for i, fid in enumerate(ids):
        _land(raw.filter(F.col("fetch_id") == fid), landing, f"batch_{i:04d}.parquet")
    target = f"{scratch}/retail_stream"
    run_retail_stream(spark, landing, wh.raw.fetch_runs, target, max_files_per_trigger=2, file_glob="batch_*.parquet")
    assert _rows(read_retail_fact(spark, target, wh.fact_indicators())) == want


def test_change_feed_follows_every_load(spark, scratch):
    """Loads made up at random, replayed one after another."""
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    loads = [(start + dt.timedelta(hours=rng.randrange(6)), fetch) for fetch in range(12)]
    rows = [(t, f, p, k, rng.choice([None, 1.0, 2.0])) for t, f in loads for p in rng.sample("abcd", rng.randrange(4)) for k in rng.sample("xyz", rng.randrange(1, 4))]
    want, fact = [], {}
    for t, f in sorted(loads):
        new = {(p, k): v for tt, ff, p, k, v in rows if (tt, ff) == (t, f)}
        periods = {p for p, _ in new}
        for key in sorted({*new, *(k for k in fact if k[0] in periods)}):
            if key not in fact:
                want.append((f, *key, "insert", None, new[key]))
            elif key not in new:
                want.append((f, *key, "delete", fact[key], None))
            elif fact[key] != new[key]:
                want.append((f, *key, "update", fact[key], new[key]))
        fact = {k: v for k, v in fact.items() if k[0] not in periods} | new
    batches = spark.createDataFrame(rows, "started_at timestamp_ntz, fetch_id long, period string, fuel string, v double")
    assert _rows(changes_by_load(batches, "fuel", "v").drop("started_at")) == sorted(want, key=str)


def test_change_feed_rebuilds_the_fact(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    fact, feed = {}, generation_change_feed(spark, folder, scratch).orderBy("change_no").collect()
    for r in feed:
        assert fact.get((r.period, r.fuel_type_id)) == r.old_value
        fact[r.period, r.fuel_type_id] = r.new_value
        if r.change_type == "delete":
            del fact[r.period, r.fuel_type_id]
    assert [r.change_no for r in feed] == list(range(1, len(feed) + 1))
    assert fact == {(r.period, r.fuel_type_id): r.net_generation_mwh for r in Warehouse(spark, folder).fact_generation().collect()}


def test_reports_over_the_stored_warehouse(spark, small_dir, scratch):
    target = f"{scratch}/stored"
    run_daily_load(spark, small_dir, target)
    stored = Warehouse(spark, small_dir, stored_dir=target)
    assert _rows(stored.fact_energy_economy()) == _rows(read_release(spark, target, "fact_energy_economy", WH.ENERGY_FACT_COLUMNS))
    assert reports.revenue_share_frame(stored).count() > 0
    assert _rows(stored.fact_indicators()) == _rows(Warehouse(spark, small_dir).fact_indicators())
