"""Table contracts: the columns, keys and limits of the warehouse tables, and checks of rows against them.

A check is one aggregate over the rows, grouped by key; a load stops when it returns any.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Primary keys, NOT NULL columns and text length limits of the warehouse tables.
TABLE_SPECS: dict[str, dict] = {
    "dim_time": {"key": ["time_id"], "not_null": ["period"], "lengths": {"period": 7, "month_name": 20},
                 "ddl": "time_id INT, period STRING, year INT, month INT, quarter INT, month_name STRING"},
    "dim_sector": {"key": ["sector_id"], "not_null": [], "lengths": {"sector_id": 5, "sector_name": 50},
                   "ddl": "sector_id STRING, sector_name STRING"},
    "dim_fuel_type": {"key": ["fuel_id"], "not_null": ["fuel_type_id"], "unique": ["fuel_type_id"],
                      "lengths": {"fuel_type_id": 5, "fuel_name": 50, "fuel_category": 20},
                      "ddl": "fuel_id INT, fuel_type_id STRING, fuel_name STRING, fuel_category STRING, "
                             "is_renewable BOOLEAN"},
    "dim_country": {"key": ["country_id"], "not_null": ["country_code"], "unique": ["country_code"],
                    "lengths": {"country_code": 3, "country_name": 50, "region": 50, "income_group": 20},
                    "ddl": "country_id INT, country_code STRING, country_name STRING, region STRING, "
                           "income_group STRING"},
    "fact_energy_economy": {"key": ["period", "sector_id", "country_code"], "not_null": [],
                            "lengths": {"period": 7, "sector_id": 5, "country_code": 3},
                            "ddl": "period STRING, sector_id STRING, country_code STRING, fetch_id BIGINT, "
                                   "time_id INT, year INT, price_cents_kwh DOUBLE, retail_sales_mwh DOUBLE, "
                                   "revenue_million_usd DOUBLE, cpi_pct_yoy DOUBLE, gdp_current_usd_mn DOUBLE, "
                                   "industrial_prod_usd DOUBLE, unemployment_rate DOUBLE, "
                                   "exchange_rate_lcu_usd DOUBLE"},
    "fact_generation": {"key": ["period", "fuel_type_id"], "not_null": [],
                        "lengths": {"period": 7, "fuel_type_id": 5, "fuel_name": 50, "fuel_category": 20},
                        "ddl": "period STRING, fuel_type_id STRING, fetch_id BIGINT, time_id INT, "
                               "fuel_name STRING, fuel_category STRING, is_renewable BOOLEAN, "
                               "net_generation_mwh DOUBLE, year INT"},
    "fact_worldbank_indicators": {"key": ["period", "country_code"], "not_null": [],
                                  "lengths": {"period": 7, "country_code": 3, "country_name": 50},
                                  "ddl": "period STRING, year INT, quarter INT, month INT, country_code STRING, "
                                         "country_name STRING, cpi_pct_yoy DOUBLE, industrial_prod_usd DOUBLE, "
                                         "exchange_rate_lcu_usd DOUBLE, unemployment_rate DOUBLE, "
                                         "gdp_current_usd_mn DOUBLE"},
}


def key_violations(batch: DataFrame, table_name: str, key: Sequence[str], lengths: Mapping[str, int],
                   group: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Rows (table_name, fetch_id, key_text, rule, rows) for duplicate keys and over-long texts."""
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    too_long = F.greatest(F.lit(False), F.lit(False), *[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in lengths.items()])
    counted = batch.groupBy(*group, key_text.alias("key_text")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(too_long).alias("too_long"))
    out = _broken(counted, [*group, "key_text"], ["too_long"])
    return out.select(F.lit(table_name).alias("table_name"), *group, "key_text", "rule", "rows")


def _broken(counted: DataFrame, keys: Sequence[str], rules: Sequence[str]) -> DataFrame:
    """One row per key and broken rule, from the key's number of rows `n` and its count for each rule."""
    duplicate = F.struct(F.lit("duplicate_key").alias("rule"), F.when(F.col("n") > 1, F.col("n")).alias("rows"))
    others = [F.struct(F.lit(r).alias("rule"), F.when(F.col(r) > 0, F.col(r)).alias("rows")) for r in rules]
    return counted.select(*keys, F.inline(F.array(duplicate, *others))).where("rows is not null")


def row_rules(table_name: str, columns: Sequence[str]) -> dict[str, Column]:
    """The rules that a row breaks by itself, by name: NULL in a key or required column, text too long.

    Rules on other columns than the given ones are left out.
    """
    spec = TABLE_SPECS[table_name]
    return ({f"null_{c}": F.col(c).isNull() for c in [*spec["key"], *spec["not_null"]] if c in columns}
            | {f"too_long_{c}": F.length(c) > n for c, n in spec["lengths"].items() if c in columns})


def table_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Rows (table_name, key_text, rule, rows) breaking the table's key, NOT NULL, UNIQUE or length rules.

    One pass over df groups it by key; each UNIQUE column, which only dimensions have, takes one
    more. Rules on columns that df lacks are left out.
    """
    spec = TABLE_SPECS[table_name]
    rules = row_rules(table_name, df.columns)
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in spec["key"]])
    counted = df.groupBy(key_text.alias("key_text")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(broken).alias(r) for r, broken in rules.items()])
    out = _broken(counted, ["key_text"], list(rules))
    for u in spec.get("unique", []):
        repeated = df.groupBy(F.col(u).cast("string").alias("key_text")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        out = out.unionByName(repeated.select("key_text", F.lit(f"unique_{u}").alias("rule"), "rows"))
    return out.select(F.lit(table_name).alias("table_name"), "key_text", "rule", "rows")


def assert_no_violations(violations: DataFrame, what: str) -> None:
    """Block a load when a contract check returns rows (only a bounded sample is collected)."""
    sample = violations.limit(20).collect()
    if sample:
        raise ValueError(f"{what}: contract violations, e.g. {[r.asDict() for r in sample[:5]]}")
