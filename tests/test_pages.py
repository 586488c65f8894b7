"""Raw API page handling on small invented pages (all bodies below are made up for the test)."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.sources.paged_api import PagedApiDataSource, page_count
from gridwright.sources.tables import SCHEMAS


def _page(data, total):
    return json.dumps({"response": {"total": str(total), "data": data}, "request": {"offset": 0}})


def _pages(spark):
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    rec = '{"period": "2023-01", "location": "US", "sectorid": "1", "fueltypeid": "NG", "generation": 12.50, ' \
          '"generation-units": "thousand megawatthours", "stateDescription": null}'
    rows = [
        (1, 10, 0, 200, t, '{"response": {"total": "3", "data": [' + rec + ', {"period": "2023-02", "generation": "NA"}]}}'),
        (2, 10, 25, 200, t, _page([{"period": "2023-03", "generation": "1"}], 3)),
        (3, 10, 25, 200, t + dt.timedelta(minutes=5), _page([{"period": "2023-03", "generation": "2"}], 3)),
        (4, 10, 50, 500, t, '{"error": "boom"}'),
        (5, 10, 50, 200, t, '{"response": {"total": "3", "data": [{"period": '),
        (6, 10, 75, 200, t, '{"warning": "invalid facet"}'),
        (7, 10, 100, 200, t, _page([], 3)),
        (8, 11, 0, 200, t, _page([{"period": "2022-01", "stateid": "US", "price": 9.07, "sectorid": "ALL"}], "x")),
        (9, 10, 25, 200, t + dt.timedelta(minutes=5), _page([{"period": "2023-03", "generation": "3"}], 3)),
    ]
    pages = spark.createDataFrame(rows, SCHEMAS["api_pages"])
    runs = spark.createDataFrame(
        [(10, C.ROUTE_GENERATION, "monthly", "2023-01", "2023-12", "{}", 5000, 1, t, t, "success", 3),
         (11, C.ROUTE_RETAIL, "monthly", "2022-01", "2022-12", "{}", 5000, 1, t, t, "success", 1)],
        SCHEMAS["fetch_runs"])
    return pages, runs


def test_paged_api_reader_needs_no_total(spark, scratch):
    """Seven made-up pages of two records, the last one short, with a total that is absent or wrong."""
    spark.dataSource.register(PagedApiDataSource)
    for page in range(7):
        data = [{"period": f"2024-{page + 1:02d}", "price": 10.50 + i, "note": None} for i in range(1 if page == 6 else 2)]
        total = '"total": "3", ' if page % 2 else ""
        with open(f"{scratch}/{2 * page}.json", "w") as fh:
            fh.write('{"response": {' + total + '"data": ' + json.dumps(data).replace("10.5,", "10.50,") + "}}")
    df = (spark.read.format("paged_api").option("url", "https://example.invalid/v2/route/data")
          .option("page_size", "2").option("transport", f"dir:{scratch}").load())
    rows = sorted((r.request_offset, r.record_index, dict(r.fields)) for r in df.collect())
    assert [r[:2] for r in rows] == [(n // 2 * 2, n % 2) for n in range(13)]
    assert rows[0][2] == {"period": "2024-01", "price": "10.50"}


def test_page_count_asks_few_pages():
    for pages in range(70):
        asked = []
        assert page_count(lambda page: asked.append(page) or page < pages) == pages
        assert len(asked) <= 2 + 2 * pages.bit_length()


def test_streamed_page_table_may_be_a_folder(spark, tmp_path):
    from gridwright.streaming.pages import stream_page_records

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("fetch_runs", "api_pages"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/in/{name}.parquet")
    folder = stream_page_records(spark, f"{tmp_path}/in", f"{tmp_path}/folder")
    file = stream_page_records(spark, source, f"{tmp_path}/file")
    assert folder.count() == file.count() > 0


def test_page_stream_keeps_few_folders_and_retracts_superseded_pages(spark, tmp_path):
    """Made-up pages of 300 fetches in three deliveries; the later ones supersede pages, also by empty ones."""
    from gridwright.streaming.pages import read_page_records, run_page_stream

    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([(f, C.ROUTE_RETAIL if f % 2 else C.ROUTE_GENERATION, "monthly", "2023-01", "2023-12", "{}", 25, 1, t, t, "success", 1)
                                  for f in range(1000, 301000, 1000)], SCHEMAS["fetch_runs"])
    page = lambda n, fetch, minute, *periods: (n, fetch, 0, 200, t + dt.timedelta(minutes=minute), _page([{"period": p} for p in periods], 1))
    deliveries = [
        [page(f, f, 5, "first", "second") for f in range(1000, 301000, 1000)],
        [page(1, 1000, 9, "newer"), page(2, 2000, 1, "older"), page(3, 3000, 9)],
        [page(4, 1000, 9, "newest"), page(3000, 3000, 5, "first", "second")],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, SCHEMAS["api_pages"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_page_stream(spark, f"{tmp_path}/in", runs, f"{tmp_path}/out")
    got = sorted((r.fetch_id, r.record_index, r.fields["period"]) for r in read_page_records(spark, f"{tmp_path}/out").collect())
    others = [(f, i, p) for f in [2000, *range(4000, 301000, 1000)] for i, p in enumerate(("first", "second"))]
    assert got == [(1000, 0, "newest"), *others]
    for table in ("records", "page_winners"):
        assert len([x for x in os.listdir(f"{tmp_path}/out/{table}") if "=" in x]) <= 64


def test_page_stream_parses_each_body_once_and_in_many_tasks(spark):
    from gridwright.streaming.pages import WINNERS_DDL, newest_pages

    pages, runs = _pages(spark)
    batch = pages.coalesce(1).join(runs.select("fetch_id", "route"), "fetch_id").withColumn("folder", F.lit(0))
    newest = newest_pages(batch, spark.createDataFrame([], WINNERS_DDL))
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "RepartitionByExpression" in plan[plan.index("parseJson"):]
    assert sorted(r.page_id for r in newest.collect()) == [1, 7, 8, 9]
