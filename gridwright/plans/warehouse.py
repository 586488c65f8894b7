"""The warehouse jobs: clean staged records, build dimensions and facts, keep current values.

Every function here is DataFrame -> DataFrame.  The `Warehouse` class wires them to the
raw tables of one input folder and memoizes the derived frames, so one query plan
reuses one definition of, say, the indicator fact.

Fetch history is applied declaratively.  Loading fetch batches one after another, each
replacing the periods it delivers, leaves every period holding the rows of the last
fetch (by started_at, then fetch_id) whose batch contains that period.  That final
state is computed with one grouped aggregate per period and one join, instead of a
loop over fetches, so it scales with the data and not with the fetch count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwright import config as C
from gridwright.functions.columns import (
    api_period,
    fuel_attributes,
    indicator_period,
    period_parts,
    status_is_success,
    to_number,
    whole_number_int,
)
from gridwright.operators.cleaning import first_by, latest_by
from gridwright.operators.joins import enrich_by_period, star_join
from gridwright.operators.reshape import annual_to_monthly, month_calendar, time_id
from gridwright.operators.timeseries import forward_fill, series_window
from gridwright.session import shared_dir
from gridwright.sources.tables import RawTables

GENERATION_FACT_COLUMNS = ["period", "fuel_type_id", "fetch_id", "time_id", "fuel_name", "fuel_category",
                           "is_renewable", "net_generation_mwh", "year"]
RETAIL_MEASURES = ["price_cents_kwh", "retail_sales_mwh", "revenue_million_usd"]
US_INDICATORS = ["cpi_pct_yoy", "gdp_current_usd_mn", "industrial_prod_usd", "unemployment_rate",
                 "exchange_rate_lcu_usd"]
ENERGY_FACT_COLUMNS = ["period", "sector_id", "country_code", "fetch_id", "time_id", "year",
                       *RETAIL_MEASURES, *US_INDICATORS]
INDICATOR_FACT_COLUMNS = ["period", "year", "quarter", "month", "country_code", "country_name",
                          *C.MACRO_MEASURES]


# ---------------------------------------------------------------------------
# Fetch runs
# ---------------------------------------------------------------------------

def successful_fetches(fetch_runs: DataFrame, route: str | None = None) -> DataFrame:
    """Fetches whose status reads 'success' (trimmed, any case), optionally of one route."""
    ok = fetch_runs.filter(status_is_success("status"))
    if route is not None:
        ok = ok.filter(F.col("route") == route)
    return ok


def facet_equals(facet: str, values: Sequence[str]):
    """True when the facets JSON holds exactly `values` under `facet`."""
    arr = F.expr(f"try_variant_get(try_parse_json(facets), '$.{facet}', 'array<string>')")
    return F.coalesce(arr == F.array(*[F.lit(v) for v in values]), F.lit(False))


def latest_full_range_fetch(fetch_runs: DataFrame, route: str, facet: str, start: str, end: str) -> DataFrame:
    """One-row frame naming the latest successful national full-range fetch of a route."""
    cand = successful_fetches(fetch_runs, route).filter(
        (F.col("request_start") == start) & (F.col("request_end") == end) & facet_equals(facet, ["US"]))
    return cand.agg(F.max_by("fetch_id", F.struct("started_at", "fetch_id")).alias("fetch_id")).filter(
        F.col("fetch_id").isNotNull())


# ---------------------------------------------------------------------------
# Cleaning staged records
# ---------------------------------------------------------------------------

def clean_generation(generation_records: DataFrame, fetch_runs: DataFrame,
                     sector: int = C.UTILITY_SECTOR, location: str = "US") -> DataFrame:
    """US utility-sector generation records of successful fetches, typed, classified and de-duplicated.

    Rows equal in every output column but row_seq collapse to one with the smallest row_seq.
    """
    ok = successful_fetches(fetch_runs).select("fetch_id")
    rows = (generation_records.join(ok, "fetch_id", "left_semi")
            .filter((F.upper(F.trim("location")) == location) & (to_number("sectorid") == float(sector)))
            .select("fetch_id", "row_seq", api_period("period").alias("period"),
                    F.trim("fueltypeid").alias("fuel_type_id"),
                    to_number("generation").alias("net_generation_mwh"))
            .filter(F.col("period").isNotNull()))
    dedup = rows.groupBy("fetch_id", "period", "fuel_type_id", "net_generation_mwh").agg(
        F.min("row_seq").alias("row_seq"))
    fuel = fuel_attributes("fuel_type_id")
    return dedup.select(
        "fetch_id", "row_seq", "period", *[v.alias(k) for k, v in period_parts("period").items()],
        "fuel_type_id", *[v.alias(k) for k, v in fuel.items()], "net_generation_mwh")


def clean_retail(retail_records: DataFrame, fetch_runs: DataFrame, state: str = "US") -> DataFrame:
    """US retail-sales records of successful fetches, typed and de-duplicated; all sectors kept."""
    ok = successful_fetches(fetch_runs).select("fetch_id")
    rows = (retail_records.join(ok, "fetch_id", "left_semi")
            .filter(F.upper(F.trim("stateid")) == state)
            .select("fetch_id", "row_seq", api_period("period").alias("period"),
                    F.upper(F.trim("stateid")).alias("state_id"),
                    F.upper(F.trim("sectorid")).alias("sector_id"),
                    F.trim("sector_name").alias("sector_name"),
                    to_number("sales").alias("retail_sales_mwh"),
                    to_number("price").alias("price_cents_kwh"),
                    to_number("revenue").alias("revenue_million_usd"))
            .filter(F.col("period").isNotNull()))
    keys = ["fetch_id", "period", "state_id", "sector_id", "sector_name", "retail_sales_mwh",
            "price_cents_kwh", "revenue_million_usd"]
    dedup = rows.groupBy(*keys).agg(F.min("row_seq").alias("row_seq"))
    return dedup.select(
        "fetch_id", "row_seq", "period", *[v.alias(k) for k, v in period_parts("period").items()],
        "state_id", "sector_id", "sector_name", "retail_sales_mwh", "price_cents_kwh", "revenue_million_usd")


def generation_natural_key(generation_records: DataFrame) -> DataFrame:
    """Generation records keyed by (period, location, sector_id, fuel_type_id); incomplete keys dropped."""
    return (generation_records.select(
        "fetch_id", "row_seq", api_period("period").alias("period"),
        F.upper(F.trim("location")).alias("location"),
        whole_number_int("sectorid").alias("sector_id"),
        F.trim("fueltypeid").alias("fuel_type_id"),
        to_number("generation").alias("net_generation_mwh"))
        .na.drop(subset=["period", "location", "sector_id", "fuel_type_id"]))


def with_fetch_order(records: DataFrame, fetch_runs: DataFrame, route: str | None = None) -> DataFrame:
    """Attach started_at of successful fetches (inner join: other fetches drop out)."""
    fetches = successful_fetches(fetch_runs, route).select("fetch_id", "started_at")
    return records.join(fetches, "fetch_id", "inner")


def latest_generation_values(generation_records: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Current value per generation key: the last successful fetch holding it, its smallest row_seq."""
    keyed = with_fetch_order(generation_natural_key(generation_records), fetch_runs)
    keys = ["period", "location", "sector_id", "fuel_type_id"]
    return latest_by(keyed, keys, ["started_at", "fetch_id", -F.col("row_seq")],
                     ["net_generation_mwh", "fetch_id"])


def generation_revisions(generation_records: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """How each generation key's value moved across successive fetches."""
    keyed = with_fetch_order(generation_natural_key(generation_records), fetch_runs)
    keys = ["period", "location", "sector_id", "fuel_type_id"]
    per_fetch = first_by(keyed, [*keys, "fetch_id", "started_at"], ["row_seq"], ["net_generation_mwh"])
    w = series_window(keys, ["started_at", "fetch_id"])
    steps = per_fetch.withColumn("_prev", F.lag("net_generation_mwh").over(w))
    order = F.struct("started_at", "fetch_id")
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("net_generation_mwh").alias("distinct_values"),
        F.min_by("net_generation_mwh", order).alias("first_value"),
        F.max_by("net_generation_mwh", order).alias("latest_value"),
        F.max(F.abs(F.col("net_generation_mwh") - F.col("_prev"))).alias("max_abs_revision"),
    ).select(*keys, F.col("fetches").cast("long"), F.col("distinct_values").cast("long"),
             "first_value", "latest_value", "max_abs_revision")


def latest_retail_values(retail_records: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Current retail measures per (period, state, sector): last successful fetch, smallest row_seq."""
    rows = retail_records.select(
        "fetch_id", "row_seq", api_period("period").alias("period"),
        F.upper(F.trim("stateid")).alias("state_id"), F.upper(F.trim("sectorid")).alias("sector_id"),
        to_number("price").alias("price_cents_kwh"), to_number("sales").alias("retail_sales_mwh"),
        to_number("revenue").alias("revenue_million_usd")).filter(F.col("period").isNotNull())
    keyed = with_fetch_order(rows, fetch_runs)
    return latest_by(keyed, ["period", "state_id", "sector_id"],
                     ["started_at", "fetch_id", -F.col("row_seq")],
                     ["price_cents_kwh", "retail_sales_mwh", "revenue_million_usd", "fetch_id"])


# ---------------------------------------------------------------------------
# Indicator files
# ---------------------------------------------------------------------------

def extract_indicator_files(indicator_wide: DataFrame,
                            countries: Sequence[tuple[str, str, str]] = C.TARGET_COUNTRIES) -> DataFrame:
    """Wide indicator files to long rows per target country, tagged with indicator and vintage.

    A country column is present in a file when any of its rows has a non-NULL cell
    there; presence is one small per-file aggregate joined back by file name.
    """
    cols = [c for _, _, c in countries]
    tagged = indicator_wide.withColumns({
        "indicator": F.regexp_extract("file_name", r"wb_(.+?)_([0-9]{8})_", 1),
        "vintage": F.try_to_date(F.regexp_extract("file_name", r"wb_(.+?)_([0-9]{8})_", 2), "yyyyMMdd"),
    })
    present = indicator_wide.groupBy("file_name").agg(
        *[F.max(F.col(c).isNotNull()).alias(f"_has_{c}") for c in cols])
    joined = tagged.join(present, "file_name", "inner")
    cells = F.array(*[
        F.struct(F.lit(name).alias("country_name"), F.lit(code).alias("country_code"),
                 F.col(c).alias("cell"), F.col(f"_has_{c}").alias("present"))
        for name, code, c in countries])
    long = joined.select("file_name", "indicator", "vintage", "line_no", "period_raw",
                         F.explode(F.filter(cells, lambda x: x["present"])).alias("x"))
    return long.select("file_name", F.nullif(F.col("indicator"), F.lit("")).alias("indicator"), "vintage",
                       "line_no", "period_raw", F.col("x.country_name").alias("country_name"),
                       F.col("x.country_code").alias("country_code"), to_number("x.cell").alias("value"))


def require_indicators(extracted: DataFrame, indicator_wide: DataFrame, expected: Sequence[str] = tuple(C.INDICATORS)) -> DataFrame:
    """The extracted rows, from a plan that fails when an expected indicator has no file."""
    found = F.collect_set(F.regexp_extract("file_name", r"wb_(.+?)_([0-9]{8})_", 1))
    missing = F.array_except(F.array(*[F.lit(i) for i in expected]), found)
    complaint = F.concat(F.lit("no indicator file for: "), F.array_join(missing, ", "))
    complete = indicator_wide.agg(F.when(F.size(missing) > 0, F.raise_error(complaint).cast("boolean")).otherwise(True))
    return extracted.where(complete.scalar())


def clean_indicators(extracted: DataFrame, start: str = C.PERIOD_START, end: str = C.PERIOD_END) -> DataFrame:
    """Long indicator rows with period normalized to 'YYYY-MM' and restricted to [start, end]."""
    return extracted.withColumn("period", indicator_period("period_raw")).filter(
        F.col("period").between(start, end)).select(
        "file_name", "indicator", "vintage", "line_no", "period", "country_name", "country_code", "value")


def clean_indicators_dropna(cleaned: DataFrame) -> DataFrame:
    """One non-NULL value per (indicator, country, period): latest vintage, greatest file, first line."""
    vals = cleaned.filter(F.col("value").isNotNull())
    return latest_by(vals, ["indicator", "country_code", "period"],
                     ["vintage", "file_name", -F.col("line_no")], ["value", "file_name"])


def indicator_fact(cleaned: DataFrame, start: str = C.PERIOD_START, end: str = C.PERIOD_END,
                   countries: Sequence[tuple[str, str, str]] = C.TARGET_COUNTRIES) -> DataFrame:
    """All-country monthly indicator fact on the CPI spine, GDP carried forward by month.

    One aggregate per (period, country) picks, for every indicator, the value of the
    latest vintage (NULLs count) and flags CPI presence; a window per country then
    carries the annual GDP forward.
    """
    order = F.struct("vintage", "file_name", -F.col("line_no"))
    picks = []
    for tag, column in C.INDICATORS.items():
        is_tag = F.col("indicator") == tag
        picks.append(F.max_by("value", F.when(is_tag, order)).alias(column))
    panel = cleaned.groupBy("period", "country_code").agg(
        F.max(F.col("indicator") == "cpi").alias("_has_cpi"), *picks)
    filled = forward_fill(panel, ["country_code"], ["period"], ["gdp_current_usd_mn"])
    names = F.create_map(*[x for name, code, _ in countries for x in (F.lit(code), F.lit(name))])
    spine = filled.filter(F.col("_has_cpi"))
    parts = period_parts("period")
    return spine.select(
        "period", parts["year"].alias("year"), parts["quarter"].alias("quarter"), parts["month"].alias("month"),
        "country_code", F.try_element_at(names, F.col("country_code")).alias("country_name"),
        *C.MACRO_MEASURES)


def annual_gdp_by_month(cleaned: DataFrame, years: Sequence[int] = (2022, 2023, 2024),
                        members: DataFrame | None = None) -> DataFrame:
    """Annual GDP ('YYYY-01' value of the latest vintage) repeated over its twelve months."""
    gdp = cleaned.filter((F.col("indicator") == "gdp") & F.col("period").endswith("-01"))
    yearly = latest_by(gdp, ["country_code", "period"], ["vintage", "file_name", -F.col("line_no")], ["value"])
    yearly = yearly.select("country_code", F.substring("period", 1, 4).cast("int").alias("year"),
                           F.col("value").alias("gdp_current_usd_mn"))
    out = annual_to_monthly(yearly, ["country_code"], "year", "gdp_current_usd_mn", years, members=members)
    return out.select("country_code", "period", "year", "month", "gdp_current_usd_mn")


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def dim_time(spark: SparkSession, start: str = C.PERIOD_START, end: str = C.PERIOD_END) -> DataFrame:
    return month_calendar(spark, start, end)


def dim_sector(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(C.SECTORS, "sector_id string, sector_name string")


def dim_fuel_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        C.FUEL_TYPES, "fuel_id int, fuel_type_id string, fuel_name string, fuel_category string, is_renewable boolean")


def dim_country(spark: SparkSession) -> DataFrame:
    members = spark.createDataFrame(
        C.COUNTRIES, "country_id int, country_code string, country_name string, region string, income_group string, column string")
    return members.drop("column")


def upsert_dim_country(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-1 upsert of a change log into the country dimension, keeping surrogate ids.

    The last change per key (by changed_at, then change_id) wins, NULLs included; new keys
    get ids after the current maximum in the order of their first change.  Re-applying
    the same log gives the same table.
    """
    from pyspark.sql import Window

    ch = changes.select(
        F.upper(F.trim("country_code")).alias("country_code"), F.trim("country_name").alias("country_name"),
        "region", "income_group", "changed_at", "change_id").filter(
        F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    order = F.struct("changed_at", "change_id")
    latest = ch.groupBy("country_code").agg(
        F.max_by(F.struct("country_name", "region", "income_group"), order).alias("v"),
        F.min(order).alias("first_change"))
    cur = dim.alias("d").join(latest.alias("l"), "country_code", "full_outer")
    max_id = dim.agg(F.coalesce(F.max("country_id"), F.lit(0)).alias("_max_id"))
    new_keys = cur.filter(F.col("d.country_id").isNull()).select("country_code", "first_change")
    new_ids = (new_keys.withColumn("_k", F.lit(1))
               .join(F.broadcast(max_id.withColumn("_k", F.lit(1))), "_k", "inner")
               .withColumn("country_id", (F.col("_max_id") + F.row_number().over(
                   Window.partitionBy("_k").orderBy("first_change", "country_code"))).cast("int"))
               .select("country_code", F.col("country_id").alias("_new_id")))
    out = cur.join(new_ids, "country_code", "left")
    changed = F.col("l.v").isNotNull()
    return out.select(
        F.coalesce(F.col("d.country_id"), F.col("_new_id")).alias("country_id"),
        "country_code",
        F.when(changed, F.col("l.v.country_name")).otherwise(F.col("d.country_name")).alias("country_name"),
        F.when(changed, F.col("l.v.region")).otherwise(F.col("d.region")).alias("region"),
        F.when(changed, F.col("l.v.income_group")).otherwise(F.col("d.income_group")).alias("income_group"))


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

def generation_batches(cleaned: DataFrame, fetch_runs: DataFrame, start: str = C.PERIOD_START,
                       end: str = C.PERIOD_END) -> DataFrame:
    """Load batch of every successful generation fetch: first row per (period, fuel) by row_seq."""
    rows = with_fetch_order(cleaned, fetch_runs, C.ROUTE_GENERATION)
    first = first_by(rows, ["fetch_id", "started_at", "period", "fuel_type_id"], ["row_seq"],
                     ["net_generation_mwh", "year", "fuel_name", "fuel_category", "is_renewable"])
    return first.withColumn("time_id", time_id("period", start, end))


def energy_batches(cleaned: DataFrame, fetch_runs: DataFrame, start: str = C.PERIOD_START,
                   end: str = C.PERIOD_END, sectors: Sequence[str] | None = None) -> DataFrame:
    """Load batch of every successful retail fetch: first row per (period, sector) by row_seq."""
    sectors = [s for s, _ in C.SECTORS] if sectors is None else list(sectors)
    rows = with_fetch_order(cleaned.filter(F.col("sector_id").isin(sectors)), fetch_runs, C.ROUTE_RETAIL)
    first = first_by(rows, ["fetch_id", "started_at", "period", "sector_id"], ["row_seq"],
                     ["year", *RETAIL_MEASURES])
    return first.withColumns({"country_code": F.lit("US"), "time_id": time_id("period", start, end)})


def replace_periods(batches: DataFrame, period: str = "period") -> DataFrame:
    """Final table after applying batches in fetch order, each replacing the periods it holds.

    Per period the winning fetch is the greatest (started_at, fetch_id); the winners
    table has one row per period, so it is broadcast (bounded by the calendar).
    """
    winners = batches.groupBy(period).agg(F.max(F.struct("started_at", "fetch_id")).alias("_w")).select(
        period, F.col("_w.fetch_id").alias("fetch_id"))
    return batches.join(F.broadcast(winners), [period, "fetch_id"], "left_semi")


def attach_us_indicators(facts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Attach the US row of the indicator fact for the same period (NULL if none)."""
    return enrich_by_period(facts, indicators, "country_code", "US", US_INDICATORS)


class Warehouse:
    """Warehouse tables derived from the raw inputs of one folder (all lazy, memoized).

    With `stored_dir` (the folder that loads publish releases in), the three facts are read
    from the newest release instead of being recomputed from the raw records, so reports run
    over the loaded star schema.
    """

    def __init__(self, spark: SparkSession, data_dir: str, start: str = C.PERIOD_START,
                 end: str = C.PERIOD_END, stored_dir: str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.start, self.end = start, end
        self.stored_dir = stored_dir.rstrip("/") if stored_dir else None
        self._memo: dict[str, DataFrame] = {}

    def _stored(self, table: str, columns: list[str]) -> DataFrame | None:
        if not self.stored_dir:
            return None
        from gridwright.sources.releases import read_release

        return read_release(self.spark, self.stored_dir, table, columns)

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def use(self, name: str, stored: DataFrame) -> None:
        """Take a stored table for the derived frame of that name from now on."""
        self._memo[name] = stored

    def keep_facts(self) -> None:
        """Build the three facts once, for plans that read them many times."""
        shared_dir(self.spark)
        for name in ("fact_indicators", "fact_energy_economy", "fact_generation"):
            self.use(name, getattr(self, name)().checkpoint())

    # staged and cleaned
    def clean_generation(self) -> DataFrame:
        return self._get("clean_generation", lambda: clean_generation(
            self.raw.generation_records, self.raw.fetch_runs))

    def clean_retail(self) -> DataFrame:
        return self._get("clean_retail", lambda: clean_retail(self.raw.retail_records, self.raw.fetch_runs))

    def latest_generation_values(self) -> DataFrame:
        return self._get("latest_generation_values", lambda: latest_generation_values(
            self.raw.generation_records, self.raw.fetch_runs))

    def latest_retail_values(self) -> DataFrame:
        return self._get("latest_retail_values", lambda: latest_retail_values(
            self.raw.retail_records, self.raw.fetch_runs))

    def extracted_indicators(self) -> DataFrame:
        return self._get("extracted_indicators", lambda: require_indicators(
            extract_indicator_files(self.raw.indicator_wide), self.raw.indicator_wide))

    def clean_indicators(self) -> DataFrame:
        return self._get("clean_indicators", lambda: clean_indicators(
            self.extracted_indicators(), self.start, self.end))

    # dimensions
    def dim_time(self) -> DataFrame:
        return self._get("dim_time", lambda: dim_time(self.spark, self.start, self.end))

    def dim_sector(self) -> DataFrame:
        return self._get("dim_sector", lambda: dim_sector(self.spark))

    def dim_fuel_type(self) -> DataFrame:
        return self._get("dim_fuel_type", lambda: dim_fuel_type(self.spark))

    def dim_country(self) -> DataFrame:
        return self._get("dim_country", lambda: dim_country(self.spark))

    # facts
    def fact_indicators(self) -> DataFrame:
        def build():
            stored = self._stored("fact_worldbank_indicators", INDICATOR_FACT_COLUMNS)
            return stored if stored is not None else indicator_fact(self.clean_indicators(), self.start, self.end)
        return self._get("fact_indicators", build)

    def generation_batches(self) -> DataFrame:
        return self._get("generation_batches", lambda: generation_batches(
            self.clean_generation(), self.raw.fetch_runs, self.start, self.end))

    def energy_batches(self) -> DataFrame:
        return self._get("energy_batches", lambda: energy_batches(
            self.clean_retail(), self.raw.fetch_runs, self.start, self.end))

    def fact_generation(self) -> DataFrame:
        """Generation fact after every successful fetch replaced its periods."""
        def build():
            stored = self._stored("fact_generation", GENERATION_FACT_COLUMNS)
            if stored is not None:
                return stored
            return replace_periods(self.generation_batches()).select(*GENERATION_FACT_COLUMNS)
        return self._get("fact_generation", build)

    def fact_energy_economy(self) -> DataFrame:
        """Retail-economy fact after every successful fetch replaced its periods."""
        def build():
            stored = self._stored("fact_energy_economy", ENERGY_FACT_COLUMNS)
            if stored is not None:
                return stored
            final = replace_periods(self.energy_batches())
            return attach_us_indicators(final, self.fact_indicators()).select(*ENERGY_FACT_COLUMNS)
        return self._get("fact_energy_economy", build)

    def daily_generation_batch(self) -> DataFrame:
        """Today's generation batch: the latest successful national full-range fetch."""
        def build():
            pick = latest_full_range_fetch(self.raw.fetch_runs, C.ROUTE_GENERATION, "location",
                                           self.start, self.end)
            return self.generation_batches().join(F.broadcast(pick), "fetch_id", "left_semi")
        return self._get("daily_generation_batch", build)

    def daily_energy_batch(self) -> DataFrame:
        """Today's retail batch with US indicators: the latest successful national full-range fetch."""
        def build():
            pick = latest_full_range_fetch(self.raw.fetch_runs, C.ROUTE_RETAIL, "stateid", self.start, self.end)
            batch = self.energy_batches().join(F.broadcast(pick), "fetch_id", "left_semi")
            return attach_us_indicators(batch, self.fact_indicators())
        return self._get("daily_energy_batch", build)

    def with_dims(self, fact: DataFrame) -> DataFrame:
        """Retail-economy fact inner-joined to the time and sector dimensions (star join)."""
        t = self.dim_time().select("time_id", F.col("quarter").alias("dim_quarter"), "month",
                                   "month_name", F.col("year").alias("dim_year"))
        return star_join(fact, [(t, "time_id"), (self.dim_sector(), "sector_id")])
