"""Reference SQL (DuckDB dialect) stating what queries return, used to test the Spark plans.

The raw tables are registered as views under their own names.  Each statement restates
a query's definition independently of the Spark implementation: windows with
row_number where the Spark plans use max_by aggregates, explicit calendars where the
Spark plans compute ids arithmetically, and so on.  Shared steps are CTE fragments;
every entry of QUERIES is one complete statement.
"""

from __future__ import annotations

# Plain decimal test and parse (trimmed text, optional sign, digits, fraction, exponent).
_PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), {_PLAIN}) THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def _api_period(x: str) -> str:
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') "
            f"AND TRY_CAST(split_part({t}, '-', 2) AS INT) BETWEEN 1 AND 12 "
            f"THEN split_part({t}, '-', 1) || '-' || lpad(split_part({t}, '-', 2), 2, '0') END)")


def _indicator_period(x: str) -> str:
    t = f"trim({x})"
    m = f"regexp_extract({t}, '^[0-9]{{4}}M([0-9]+)$', 1)"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}M[0-9]{{1,2}}') AND TRY_CAST({m} AS INT) BETWEEN 1 AND 12 "
            f"THEN substr({t}, 1, 4) || '-' || lpad({m}, 2, '0') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}') AND TRY_CAST(substr({t}, 6, 2) AS INT) BETWEEN 1 AND 12 "
            f"THEN {t} "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}(\\.0)?') THEN substr({t}, 1, 4) || '-01' END)")


# Fuel code -> name / category / renewable flag; unknown codes are Other / Other / false.
_FUEL_NAME = ("CASE fuel_type_id WHEN 'COL' THEN 'Coal' WHEN 'NG' THEN 'Natural Gas' WHEN 'NUC' THEN 'Nuclear' "
              "WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'HYC' THEN 'Hydroelectric' "
              "WHEN 'GEO' THEN 'Geothermal' WHEN 'OTH' THEN 'Other' ELSE 'Other' END")
_FUEL_CATEGORY = ("CASE WHEN fuel_type_id IN ('COL', 'NG') THEN 'Fossil' WHEN fuel_type_id = 'NUC' THEN 'Nuclear' "
                  "WHEN fuel_type_id IN ('WND', 'SUN', 'HYC', 'GEO') THEN 'Renewable' ELSE 'Other' END")
_FUEL_RENEWABLE = "(fuel_type_id IN ('WND', 'SUN', 'HYC', 'GEO'))"

_PARTS = ("CAST(substr(period, 1, 4) AS INT) AS year, CAST(substr(period, 6, 2) AS INT) AS month, "
          "(CAST(substr(period, 6, 2) AS INT) - 1) // 3 + 1 AS quarter")

CALENDAR_CTE = """
dim_time AS (
    SELECT strftime(d, '%Y-%m') AS period, CAST(row_number() OVER (ORDER BY d) AS INT) AS time_id,
           CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(quarter(d) AS INT) AS quarter,
           strftime(d, '%B') AS month_name
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(d)
),
dim_sector AS (
    SELECT * FROM (VALUES ('ALL', 'All Sectors'), ('RES', 'Residential'), ('COM', 'Commercial'),
                          ('IND', 'Industrial')) s(sector_id, sector_name)
)"""

CLEAN_GENERATION_CTE = f"""
ok_fetch AS (SELECT fetch_id, route, started_at FROM fetch_runs WHERE lower(trim(status)) = 'success'),
gen_typed AS (
    SELECT r.fetch_id, r.row_seq, {_api_period('r.period')} AS period, trim(r.fueltypeid) AS fuel_type_id,
           {_num('r.generation')} AS net_generation_mwh
    FROM generation_records r
    WHERE r.fetch_id IN (SELECT fetch_id FROM ok_fetch) AND upper(trim(r.location)) = 'US'
      AND {_num('r.sectorid')} = 1
),
gen_dedup AS (
    SELECT fetch_id, period, fuel_type_id, net_generation_mwh, min(row_seq) AS row_seq
    FROM gen_typed WHERE period IS NOT NULL GROUP BY ALL
),
clean_generation AS (
    SELECT fetch_id, row_seq, period, {_PARTS}, fuel_type_id, {_FUEL_NAME} AS fuel_name,
           {_FUEL_CATEGORY} AS fuel_category, {_FUEL_RENEWABLE} AS is_renewable, net_generation_mwh
    FROM gen_dedup
)"""

CLEAN_RETAIL_CTE = f"""
ok_fetch_r AS (SELECT fetch_id FROM fetch_runs WHERE lower(trim(status)) = 'success'),
ret_typed AS (
    SELECT r.fetch_id, r.row_seq, {_api_period('r.period')} AS period, upper(trim(r.stateid)) AS state_id,
           upper(trim(r.sectorid)) AS sector_id, trim(r.sector_name) AS sector_name,
           {_num('r.sales')} AS retail_sales_mwh, {_num('r.price')} AS price_cents_kwh,
           {_num('r.revenue')} AS revenue_million_usd
    FROM retail_records r
    WHERE r.fetch_id IN (SELECT fetch_id FROM ok_fetch_r) AND upper(trim(r.stateid)) = 'US'
),
ret_dedup AS (
    SELECT fetch_id, period, state_id, sector_id, sector_name, retail_sales_mwh, price_cents_kwh,
           revenue_million_usd, min(row_seq) AS row_seq
    FROM ret_typed WHERE period IS NOT NULL GROUP BY ALL
),
clean_retail AS (
    SELECT fetch_id, row_seq, period, {_PARTS}, state_id, sector_id, sector_name, retail_sales_mwh,
           price_cents_kwh, revenue_million_usd
    FROM ret_dedup
)"""

_COUNTRIES = [("United States", "US", "united_states"), ("China", "CN", "china"), ("Germany", "DE", "germany"),
              ("Japan", "JP", "japan"), ("India", "IN", "india"), ("United Kingdom", "GB", "united_kingdom"),
              ("France", "FR", "france"), ("Brazil", "BR", "brazil")]

_PRESENCE = ", ".join(f"bool_or({c} IS NOT NULL) AS has_{c}" for _, _, c in _COUNTRIES)
_UNPIVOT = "\n    UNION ALL\n    ".join(
    f"SELECT w.file_name, w.line_no, w.period_raw, '{n}' AS country_name, '{k}' AS country_code, w.{c} AS cell "
    f"FROM indicator_wide w JOIN file_presence p USING (file_name) WHERE p.has_{c}"
    for n, k, c in _COUNTRIES)

EXTRACT_INDICATORS_CTE = f"""
file_presence AS (SELECT file_name, {_PRESENCE} FROM indicator_wide GROUP BY file_name),
ind_long AS (
    {_UNPIVOT}
),
extracted AS (
    SELECT file_name, nullif(regexp_extract(file_name, 'wb_(.+?)_([0-9]{{8}})_', 1), '') AS indicator,
           TRY_CAST(strptime(regexp_extract(file_name, 'wb_(.+?)_([0-9]{{8}})_', 2), '%Y%m%d') AS DATE) AS vintage,
           line_no, period_raw, country_name, country_code, {_num('cell')} AS value
    FROM ind_long
),
clean_ind AS (
    SELECT file_name, indicator, vintage, line_no, {_indicator_period('period_raw')} AS period, country_name,
           country_code, value
    FROM extracted
),
clean_indicators AS (SELECT * FROM clean_ind WHERE period BETWEEN '2022-01' AND '2024-12')"""

INDICATOR_FACT_CTE = f"""
{EXTRACT_INDICATORS_CTE},
ind_pick AS (
    SELECT indicator, country_code, period, value FROM (
        SELECT *, row_number() OVER (PARTITION BY indicator, country_code, period
                                     ORDER BY vintage DESC, file_name DESC, line_no ASC) AS rn
        FROM clean_indicators) WHERE rn = 1
),
ind_panel AS (
    SELECT period, country_code,
           bool_or(indicator = 'cpi') AS has_cpi,
           max(value) FILTER (WHERE indicator = 'cpi') AS cpi_pct_yoy,
           max(value) FILTER (WHERE indicator = 'industrial') AS industrial_prod_usd,
           max(value) FILTER (WHERE indicator = 'exchange_rate') AS exchange_rate_lcu_usd,
           max(value) FILTER (WHERE indicator = 'unemployment') AS unemployment_rate,
           max(value) FILTER (WHERE indicator = 'gdp') AS gdp_raw
    FROM ind_pick GROUP BY period, country_code
),
gdp_grid AS (
    SELECT c.country_code, m.period, p.gdp_raw
    FROM (SELECT DISTINCT country_code FROM ind_panel WHERE has_cpi) c
    CROSS JOIN (SELECT strftime(d, '%Y-%m') AS period
                FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(d)) m
    LEFT JOIN ind_panel p ON p.country_code = c.country_code AND p.period = m.period
),
gdp_filled AS (
    SELECT country_code, period,
           last_value(gdp_raw IGNORE NULLS) OVER (PARTITION BY country_code ORDER BY period
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gdp_current_usd_mn
    FROM gdp_grid
),
fact_indicators AS (
    SELECT p.period, CAST(substr(p.period, 1, 4) AS INT) AS year,
           (CAST(substr(p.period, 6, 2) AS INT) - 1) // 3 + 1 AS quarter,
           CAST(substr(p.period, 6, 2) AS INT) AS month, p.country_code,
           CASE p.country_code {' '.join(f"WHEN '{k}' THEN '{n}'" for n, k, _ in _COUNTRIES)} END AS country_name,
           p.cpi_pct_yoy, p.industrial_prod_usd, p.exchange_rate_lcu_usd, p.unemployment_rate,
           g.gdp_current_usd_mn
    FROM ind_panel p JOIN gdp_filled g ON g.country_code = p.country_code AND g.period = p.period
    WHERE p.has_cpi
)"""

FACT_GENERATION_CTE = f"""
{CALENDAR_CTE},
{CLEAN_GENERATION_CTE},
gen_batch AS (
    SELECT * FROM (
        SELECT c.*, f.started_at,
               row_number() OVER (PARTITION BY c.fetch_id, c.period, c.fuel_type_id ORDER BY c.row_seq) AS rn
        FROM clean_generation c JOIN ok_fetch f USING (fetch_id)
        WHERE f.route = 'electricity/electric-power-operational-data') WHERE rn = 1
),
gen_winner AS (
    SELECT period, fetch_id FROM (
        SELECT period, fetch_id, row_number() OVER (PARTITION BY period ORDER BY started_at DESC, fetch_id DESC) AS rn
        FROM (SELECT DISTINCT period, fetch_id, started_at FROM gen_batch)) WHERE rn = 1
),
fact_generation AS (
    SELECT b.period, b.fuel_type_id, b.fetch_id, t.time_id, b.fuel_name, b.fuel_category, b.is_renewable,
           b.net_generation_mwh, b.year
    FROM gen_batch b JOIN gen_winner w USING (period, fetch_id) LEFT JOIN dim_time t USING (period)
)"""

FACT_ENERGY_CTE = f"""
{INDICATOR_FACT_CTE},
{CALENDAR_CTE},
{CLEAN_RETAIL_CTE},
ok_retail AS (SELECT fetch_id, started_at FROM fetch_runs
              WHERE lower(trim(status)) = 'success' AND route = 'electricity/retail-sales'),
ret_batch AS (
    SELECT * FROM (
        SELECT c.*, f.started_at,
               row_number() OVER (PARTITION BY c.fetch_id, c.period, c.sector_id ORDER BY c.row_seq) AS rn
        FROM clean_retail c JOIN ok_retail f USING (fetch_id)
        WHERE c.sector_id IN ('ALL', 'RES', 'COM', 'IND')) WHERE rn = 1
),
ret_winner AS (
    SELECT period, fetch_id FROM (
        SELECT period, fetch_id, row_number() OVER (PARTITION BY period ORDER BY started_at DESC, fetch_id DESC) AS rn
        FROM (SELECT DISTINCT period, fetch_id, started_at FROM ret_batch)) WHERE rn = 1
),
fact_energy_economy AS (
    SELECT b.period, b.sector_id, 'US' AS country_code, b.fetch_id, t.time_id, b.year, b.price_cents_kwh,
           b.retail_sales_mwh, b.revenue_million_usd, i.cpi_pct_yoy, i.gdp_current_usd_mn, i.industrial_prod_usd,
           i.unemployment_rate, i.exchange_rate_lcu_usd
    FROM ret_batch b JOIN ret_winner w USING (period, fetch_id) LEFT JOIN dim_time t USING (period)
    LEFT JOIN (SELECT * FROM fact_indicators WHERE country_code = 'US') i USING (period)
)"""

_STAR = """(SELECT f.*, t.quarter AS dim_quarter, t.month AS dim_month, t.month_name, t.year AS dim_year, s.sector_name
            FROM fact_energy_economy f JOIN dim_time t USING (time_id) JOIN dim_sector s USING (sector_id))"""

CLEAN_GENERATION_SQL = f"WITH {CLEAN_GENERATION_CTE} SELECT * FROM clean_generation"

CLEAN_RETAIL_SQL = f"WITH {CLEAN_RETAIL_CTE} SELECT * FROM clean_retail"

LATEST_GENERATION_VALUES_SQL = f"""
WITH ok AS (SELECT fetch_id, started_at FROM fetch_runs WHERE lower(trim(status)) = 'success'),
keyed AS (
    SELECT r.fetch_id, r.row_seq, {_api_period('r.period')} AS period, upper(trim(r.location)) AS location,
           CASE WHEN {_num('r.sectorid')} = floor({_num('r.sectorid')}) THEN CAST({_num('r.sectorid')} AS INT) END
               AS sector_id,
           trim(r.fueltypeid) AS fuel_type_id, {_num('r.generation')} AS net_generation_mwh, ok.started_at
    FROM generation_records r JOIN ok USING (fetch_id)
)
SELECT period, location, sector_id, fuel_type_id, net_generation_mwh, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY period, location, sector_id, fuel_type_id
                                 ORDER BY started_at DESC, fetch_id DESC, row_seq ASC) AS rn
    FROM keyed
    WHERE period IS NOT NULL AND location IS NOT NULL AND sector_id IS NOT NULL AND fuel_type_id IS NOT NULL)
WHERE rn = 1"""

LATEST_RETAIL_VALUES_SQL = f"""
WITH ok AS (SELECT fetch_id, started_at FROM fetch_runs WHERE lower(trim(status)) = 'success'),
keyed AS (
    SELECT r.fetch_id, r.row_seq, {_api_period('r.period')} AS period, upper(trim(r.stateid)) AS state_id,
           upper(trim(r.sectorid)) AS sector_id, {_num('r.price')} AS price_cents_kwh,
           {_num('r.sales')} AS retail_sales_mwh, {_num('r.revenue')} AS revenue_million_usd, ok.started_at
    FROM retail_records r JOIN ok USING (fetch_id)
)
SELECT period, state_id, sector_id, price_cents_kwh, retail_sales_mwh, revenue_million_usd, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY period, state_id, sector_id
                                 ORDER BY started_at DESC, fetch_id DESC, row_seq ASC) AS rn
    FROM keyed WHERE period IS NOT NULL)
WHERE rn = 1"""

EXTRACT_INDICATOR_FILES_SQL = f"WITH {EXTRACT_INDICATORS_CTE} SELECT * FROM extracted"

CLEAN_INDICATORS_SQL = f"WITH {EXTRACT_INDICATORS_CTE} SELECT * FROM clean_indicators"

CLEAN_INDICATORS_DROPNA_SQL = f"""
WITH {EXTRACT_INDICATORS_CTE}
SELECT indicator, country_code, period, value, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, country_code, period
                                 ORDER BY vintage DESC, file_name DESC, line_no ASC) AS rn
    FROM clean_indicators WHERE value IS NOT NULL) WHERE rn = 1"""

NORMALIZE_PERIOD_VALUES_SQL = f"""
SELECT period_raw, {_indicator_period('period_raw')} AS period, count(*) AS rows
FROM indicator_wide GROUP BY period_raw"""

NUMERIC_PARSE_FAILURES_SQL = f"""
WITH vals AS (
    SELECT 'generation_records' AS table_name, 'generation' AS column_name, generation AS raw FROM generation_records
    UNION ALL SELECT 'retail_records', 'customers', customers FROM retail_records
    UNION ALL SELECT 'retail_records', 'price', price FROM retail_records
    UNION ALL SELECT 'retail_records', 'revenue', revenue FROM retail_records
    UNION ALL SELECT 'retail_records', 'sales', sales FROM retail_records
)
SELECT table_name, column_name, trim(raw) AS raw_text, count(*) AS rows FROM vals
WHERE raw IS NOT NULL AND trim(raw) <> '' AND NOT regexp_full_match(trim(raw), {_PLAIN})
GROUP BY ALL"""

BUILD_FACT_INDICATORS_SQL = f"WITH {INDICATOR_FACT_CTE} SELECT * FROM fact_indicators"

REPLACE_PERIODS_FACT_GENERATION_SQL = f"WITH {FACT_GENERATION_CTE} SELECT * FROM fact_generation"

REPLACE_PERIODS_FACT_ENERGY_ECONOMY_SQL = f"WITH {FACT_ENERGY_CTE} SELECT * FROM fact_energy_economy"

REVENUE_SHARE_SQL = f"""
WITH {FACT_ENERGY_CTE},
g AS (
    SELECT dim_year AS year, sector_name, sum(revenue_million_usd) AS total, avg(revenue_million_usd) AS mean
    FROM {_STAR} WHERE sector_id NOT IN ('ALL', 'OTH') GROUP BY ALL
)
SELECT year, sector_name, round(total, 2) AS total_revenue_musd, round(mean, 2) AS avg_monthly_revenue,
       round(100.0 * total / nullif(sum(total) OVER (PARTITION BY year), 0), 2) AS revenue_share_pct
FROM g"""

MONTHLY_PRICE_VS_CPI_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT period, dim_year AS year, dim_month AS month, 'Q' || dim_quarter AS quarter_label, sector_name,
       round(avg(price_cents_kwh), 4) AS avg_price, round(avg(cpi_pct_yoy), 4) AS avg_cpi
FROM {_STAR} WHERE sector_id = 'IND' GROUP BY period, dim_year, dim_month, dim_quarter, sector_name"""

SECTOR_RECORD_COUNTS_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT s.sector_name, count(*) AS record_count
FROM fact_energy_economy f JOIN dim_sector s USING (sector_id) GROUP BY s.sector_name"""

CPI_COVERAGE_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT country_code, count(*) AS total_rows, count(cpi_pct_yoy) AS non_null_cpi, min(period) AS first_period,
       max(period) AS last_period, round(avg(cpi_pct_yoy), 4) AS avg_cpi
FROM fact_energy_economy WHERE sector_id = 'ALL' GROUP BY country_code"""

MV_GENERATION_MONTHLY_SQL = f"""
WITH {FACT_GENERATION_CTE}
SELECT f.period, f.year, t.quarter, f.fuel_type_id, f.fuel_name, f.fuel_category, f.is_renewable,
       sum(f.net_generation_mwh) AS total_generation_mwh, count(*) AS record_count
FROM fact_generation f LEFT JOIN dim_time t USING (period) GROUP BY ALL"""

YEARLY_ENERGY_MIX_SQL = f"""
WITH {FACT_GENERATION_CTE},
y AS (
    SELECT year,
           coalesce(sum(net_generation_mwh) FILTER (WHERE fuel_category = 'Fossil'), 0) AS fossil,
           coalesce(sum(net_generation_mwh) FILTER (WHERE fuel_category = 'Nuclear'), 0) AS nuclear,
           coalesce(sum(net_generation_mwh) FILTER (WHERE fuel_category = 'Renewable'), 0) AS renewable,
           coalesce(sum(net_generation_mwh) FILTER (WHERE fuel_category = 'Other'), 0) AS other
    FROM fact_generation GROUP BY year
)
SELECT year, fossil, nuclear, renewable, other,
       CASE WHEN fossil + nuclear + renewable + other > 0
            THEN 100.0 * renewable / (fossil + nuclear + renewable + other) ELSE 0 END AS renewable_pct
FROM y"""

CUBE_ENERGY_SQL = f"""
WITH {FACT_ENERGY_CTE},
base AS (SELECT *, (CAST(substr(period, 6, 2) AS INT) - 1) // 3 + 1 AS quarter
         FROM fact_energy_economy WHERE sector_id <> 'ALL')
SELECT CAST(3 - grouping(year) - grouping(quarter) - grouping(period) AS INT) AS time_level,
       CAST(1 - grouping(sector_id) AS INT) AS sector_level, year, quarter, period, sector_id,
       avg(price_cents_kwh) AS avg_price_cents_kwh, sum(retail_sales_mwh) AS total_sales_mwh,
       count(*) AS base_rows
FROM base
GROUP BY GROUPING SETS ((), (sector_id), (year), (year, sector_id), (year, quarter), (year, quarter, sector_id),
                        (year, quarter, period), (year, quarter, period, sector_id))"""

FUEL_TYPE_COUNTS_SQL = f"""
WITH {CLEAN_GENERATION_CTE}
SELECT fuel_type_id, count(*) AS rows FROM clean_generation GROUP BY fuel_type_id"""

DISTINCT_GENERATION_RECORDS_SQL = "SELECT DISTINCT * FROM generation_records"

ANNUAL_TO_MONTHLY_GDP_SQL = f"""
WITH {EXTRACT_INDICATORS_CTE},
gdp AS (
    SELECT country_code, CAST(substr(period, 1, 4) AS INT) AS year, value FROM (
        SELECT *, row_number() OVER (PARTITION BY country_code, period
                                     ORDER BY vintage DESC, file_name DESC, line_no ASC) AS rn
        FROM clean_indicators WHERE indicator = 'gdp' AND period LIKE '%-01') WHERE rn = 1
)
SELECT c.code AS country_code, CAST(y.y AS VARCHAR) || '-' || lpad(CAST(m.m AS VARCHAR), 2, '0') AS period,
       CAST(y.y AS INT) AS year, CAST(m.m AS INT) AS month, g.value AS gdp_current_usd_mn
FROM (VALUES {', '.join(f"('{k}')" for _, k, _ in _COUNTRIES)}) c(code)
CROSS JOIN (VALUES (2022), (2023), (2024)) y(y)
CROSS JOIN range(1, 13) m(m)
LEFT JOIN gdp g ON g.country_code = c.code AND g.year = y.y"""

QUERIES: dict[str, str] = {
    "clean_generation": CLEAN_GENERATION_SQL,
    "clean_retail": CLEAN_RETAIL_SQL,
    "latest_generation_values": LATEST_GENERATION_VALUES_SQL,
    "latest_retail_values": LATEST_RETAIL_VALUES_SQL,
    "extract_indicator_files": EXTRACT_INDICATOR_FILES_SQL,
    "clean_indicators": CLEAN_INDICATORS_SQL,
    "clean_indicators_dropna": CLEAN_INDICATORS_DROPNA_SQL,
    "normalize_period_values": NORMALIZE_PERIOD_VALUES_SQL,
    "numeric_parse_failures": NUMERIC_PARSE_FAILURES_SQL,
    "build_fact_indicators": BUILD_FACT_INDICATORS_SQL,
    "replace_periods_fact_generation": REPLACE_PERIODS_FACT_GENERATION_SQL,
    "replace_periods_fact_energy_economy": REPLACE_PERIODS_FACT_ENERGY_ECONOMY_SQL,
    "revenue_share": REVENUE_SHARE_SQL,
    "monthly_price_vs_cpi": MONTHLY_PRICE_VS_CPI_SQL,
    "sector_record_counts": SECTOR_RECORD_COUNTS_SQL,
    "cpi_coverage": CPI_COVERAGE_SQL,
    "mv_generation_monthly": MV_GENERATION_MONTHLY_SQL,
    "yearly_energy_mix": YEARLY_ENERGY_MIX_SQL,
    "cube_energy": CUBE_ENERGY_SQL,
    "fuel_type_counts": FUEL_TYPE_COUNTS_SQL,
    "distinct_generation_records": DISTINCT_GENERATION_RECORDS_SQL,
    "annual_to_monthly_gdp": ANNUAL_TO_MONTHLY_GDP_SQL,
}


# ---------------------------------------------------------------------------
# Reports, cubes, slices, batches and profiles
# ---------------------------------------------------------------------------

_REGIONS = ("(VALUES ('US', 'United States', 'North America', 'High'), ('CN', 'China', 'Asia Pacific', 'Upper-Middle'), "
            "('DE', 'Germany', 'Europe', 'High'), ('JP', 'Japan', 'Asia Pacific', 'High'), "
            "('IN', 'India', 'Asia Pacific', 'Lower-Middle'), ('GB', 'United Kingdom', 'Europe', 'High'), "
            "('FR', 'France', 'Europe', 'High'), ('BR', 'Brazil', 'South America', 'Upper-Middle')) "
            "dc(country_code, country_name, region, income_group)")

QUARTERLY_PRICE_BY_SECTOR_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT dim_year AS year, dim_quarter AS quarter, 'Q' || dim_quarter AS quarter_label, sector_name,
       round(avg(price_cents_kwh), 4) AS avg_price, round(max(price_cents_kwh), 4) AS max_price,
       round(min(price_cents_kwh), 4) AS min_price, round(avg(cpi_pct_yoy), 4) AS avg_cpi
FROM {_STAR} WHERE sector_id NOT IN ('ALL', 'OTH') GROUP BY dim_year, dim_quarter, sector_name"""

YOY_PRICE_CHANGE_SQL = f"""
WITH {FACT_ENERGY_CTE},
y AS (SELECT dim_year AS year, sector_name, avg(price_cents_kwh) AS p
      FROM {_STAR} WHERE sector_id IN ('RES', 'COM', 'IND') GROUP BY dim_year, sector_name)
SELECT c.sector_name, c.year, round(c.p, 4) AS avg_price_current, round(v.p, 4) AS avg_price_prev_year,
       round(100.0 * (c.p - v.p) / nullif(v.p, 0), 2) AS yoy_change_pct
FROM y c LEFT JOIN y v ON v.sector_name = c.sector_name AND v.year = c.year - 1
WHERE c.year IN (2023, 2024)"""

QUARTERLY_PRODUCTION_VS_SALES_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT dim_year AS year, dim_quarter AS quarter, 'Q' || dim_quarter AS quarter_label,
       round(avg(industrial_prod_usd), 2) AS avg_industrial_prod, round(sum(retail_sales_mwh), 2) AS total_retail_mwh,
       round(avg(price_cents_kwh), 4) AS avg_price_cents_kwh, round(avg(unemployment_rate), 4) AS avg_unemployment
FROM {_STAR} WHERE sector_id = 'IND' GROUP BY dim_year, dim_quarter"""

_EXCHANGE_MONTHLY = f"""
xm AS (
    SELECT period, dim_year AS year, dim_month AS month, month_name,
           round(avg(exchange_rate_lcu_usd), 4) AS avg_exchange_rate, round(avg(price_cents_kwh), 4) AS avg_price_cents_kwh,
           round(avg(gdp_current_usd_mn), 2) AS avg_gdp_usd_mn
    FROM {_STAR} WHERE sector_id = 'ALL' GROUP BY period, dim_year, dim_month, month_name
)"""

EXCHANGE_RATE_VS_PRICE_SQL = f"WITH {FACT_ENERGY_CTE}, {_EXCHANGE_MONTHLY} SELECT * FROM xm"

EXCHANGE_RATE_QUARTERLY_MEANS_SQL = f"""
WITH {FACT_ENERGY_CTE}, {_EXCHANGE_MONTHLY}
SELECT year, (month - 1) // 3 + 1 AS quarter, year || 'Q' || ((month - 1) // 3 + 1) AS quarter_label,
       avg(avg_exchange_rate) AS avg_exchange_rate, avg(avg_price_cents_kwh) AS avg_price_cents_kwh
FROM xm GROUP BY year, (month - 1) // 3 + 1"""

MEASURE_AVAILABILITY_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT s.sector_name, count(exchange_rate_lcu_usd) AS non_null_exchange, count(*) AS total_records,
       round(avg(exchange_rate_lcu_usd), 4) AS avg_exchange
FROM fact_energy_economy f JOIN dim_sector s USING (sector_id) GROUP BY s.sector_name
HAVING count(exchange_rate_lcu_usd) > 0"""

PRICE_COVERAGE_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT sector_id, count(*) AS total_rows, min(period) AS first_period, max(period) AS last_period,
       round(avg(price_cents_kwh), 4) AS avg_price
FROM fact_energy_economy WHERE country_code = 'US' GROUP BY sector_id"""

REVENUE_ESTIMATE_CHECK_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT period, sector_id, revenue_million_usd, retail_sales_mwh * price_cents_kwh / 100 AS revenue_estimate,
       100 * (revenue_million_usd - retail_sales_mwh * price_cents_kwh / 100)
           / nullif(retail_sales_mwh * price_cents_kwh / 100, 0) AS diff_pct
FROM fact_energy_economy"""

TOP_PRICE_QUARTERS_SQL = f"""
WITH {FACT_ENERGY_CTE},
q AS (SELECT CAST(substr(period, 1, 4) AS INT) AS year, (CAST(substr(period, 6, 2) AS INT) - 1) // 3 + 1 AS quarter,
             avg(price_cents_kwh) AS p
      FROM fact_energy_economy WHERE sector_id = 'IND' GROUP BY ALL HAVING count(price_cents_kwh) > 0)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY p DESC, year, quarter) AS INT) AS rank, year, quarter,
           year || '-Q' || quarter AS quarter_label, p AS avg_price_cents_kwh FROM q) WHERE rank <= 2"""

PEAK_MONTHS_PRICE_CPI_SQL = f"""
WITH {FACT_ENERGY_CTE},
m AS (SELECT period, round(avg(price_cents_kwh), 4) AS avg_price, round(avg(cpi_pct_yoy), 4) AS avg_cpi
      FROM {_STAR} WHERE sector_id = 'IND' GROUP BY period),
pp AS (SELECT min(period) AS p FROM m WHERE avg_price = (SELECT max(avg_price) FROM m)),
cp AS (SELECT min(period) AS p FROM m WHERE avg_cpi = (SELECT max(avg_cpi) FROM m))
SELECT pp.p AS price_peak_period, cp.p AS cpi_peak_period,
       CASE WHEN pp.p IS NOT NULL AND cp.p IS NOT NULL THEN pp.p = cp.p END AS same_month
FROM pp, cp"""

MV_RETAIL_ECONOMIC_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT f.period, f.year, t.quarter, f.sector_id, s.sector_name, avg(price_cents_kwh) AS avg_price_cents_kwh,
       sum(retail_sales_mwh) AS total_sales_mwh, sum(revenue_million_usd) AS total_revenue_usd_mn,
       avg(cpi_pct_yoy) AS avg_cpi_pct_yoy, avg(gdp_current_usd_mn) AS avg_gdp_usd_mn,
       avg(unemployment_rate) AS avg_unemployment_rate
FROM fact_energy_economy f LEFT JOIN dim_time t USING (period) LEFT JOIN dim_sector s USING (sector_id)
GROUP BY f.period, f.year, t.quarter, f.sector_id, s.sector_name"""

QUARTERLY_ENERGY_MIX_SQL = f"""
WITH {FACT_GENERATION_CTE},
g AS (SELECT substr(period, 1, 4) || 'Q' || ((CAST(substr(period, 6, 2) AS INT) - 1) // 3 + 1) AS quarter_label,
             fuel_category, net_generation_mwh FROM fact_generation),
grid AS (SELECT q.quarter_label, c.fuel_category FROM (SELECT DISTINCT quarter_label FROM g) q,
         (SELECT DISTINCT fuel_category FROM g) c),
t AS (SELECT grid.quarter_label, grid.fuel_category, coalesce(sum(g.net_generation_mwh), 0) AS total
      FROM grid LEFT JOIN g USING (quarter_label, fuel_category) GROUP BY ALL)
SELECT quarter_label, fuel_category, total,
       100.0 * total / nullif(sum(total) OVER (PARTITION BY quarter_label), 0) AS pct FROM t"""

GENERATION_FUEL_IMBALANCE_SQL = f"""
WITH {FACT_GENERATION_CTE},
t AS (SELECT fuel_type_id, coalesce(sum(net_generation_mwh), 0) AS total FROM fact_generation GROUP BY fuel_type_id)
SELECT fuel_type_id, total, 100.0 * total / nullif((SELECT sum(total) FROM t), 0) AS share_pct,
       CASE WHEN (SELECT min(total) FROM t) <= 0 THEN 'Infinity'::DOUBLE ELSE total / (SELECT min(total) FROM t) END
           AS ratio_to_min
FROM t"""

PRODUCTION_MEAN_IMBALANCE_SQL = f"""
WITH {INDICATOR_FACT_CTE},
t AS (SELECT country_code, avg(industrial_prod_usd) AS mean_value FROM fact_indicators GROUP BY country_code
      HAVING count(industrial_prod_usd) > 0)
SELECT country_code, mean_value,
       CASE WHEN (SELECT min(mean_value) FROM t) <= 0 THEN 'Infinity'::DOUBLE
            ELSE (SELECT max(mean_value) FROM t) / (SELECT min(mean_value) FROM t) END AS max_min_ratio
FROM t"""

_MACRO_BASE = f"macro AS (SELECT f.*, dc.region FROM fact_indicators f LEFT JOIN {_REGIONS} USING (country_code))"

CUBE_MACRO_SQL = f"""
WITH {INDICATOR_FACT_CTE}, {_MACRO_BASE}
SELECT CAST(3 - grouping(year) - grouping(quarter) - grouping(period) AS INT) AS time_level,
       CAST(2 - grouping(region) - grouping(country_code) AS INT) AS geo_level,
       year, quarter, period, region, country_code,
       avg(cpi_pct_yoy) AS avg_cpi_pct_yoy, avg(industrial_prod_usd) AS avg_industrial_prod_usd,
       avg(exchange_rate_lcu_usd) AS avg_exchange_rate_lcu_usd, avg(unemployment_rate) AS avg_unemployment_rate,
       avg(gdp_current_usd_mn) AS avg_gdp_current_usd_mn, count(*) AS base_rows
FROM macro
GROUP BY GROUPING SETS (
    (), (region), (region, country_code),
    (year), (year, region), (year, region, country_code),
    (year, quarter), (year, quarter, region), (year, quarter, region, country_code),
    (year, quarter, period), (year, quarter, period, region), (year, quarter, period, region, country_code))"""

CUBE_GENERATION_SQL = f"""
WITH {FACT_GENERATION_CTE}
SELECT CAST(2 - grouping(fuel_category) - grouping(fuel_name) AS INT) AS fuel_level,
       CAST(2 - grouping(year) - grouping(period) AS INT) AS time_level,
       fuel_category, fuel_name, year, period, sum(net_generation_mwh) AS total_generation_mwh, count(*) AS base_rows
FROM fact_generation
GROUP BY GROUPING SETS ((), (year), (year, period), (fuel_category), (fuel_category, year),
                        (fuel_category, year, period), (fuel_category, fuel_name), (fuel_category, fuel_name, year),
                        (fuel_category, fuel_name, year, period))"""

CUBE_PRODUCTION_GEO_TIME_SQL = f"""
WITH {INDICATOR_FACT_CTE}, {_MACRO_BASE}
SELECT CAST(1 - grouping(year) AS INT) AS time_level, CAST(2 - grouping(region) - grouping(country_code) AS INT) AS geo_level,
       year, region, country_code, avg(industrial_prod_usd) AS avg_industrial_prod_usd
FROM macro
GROUP BY GROUPING SETS ((), (region), (region, country_code), (year), (year, region), (year, region, country_code))"""

CUBE_CPI_YEAR_COUNTRY_SQL = f"""
WITH {INDICATOR_FACT_CTE}
SELECT year, country_code, avg(cpi_pct_yoy) AS avg_cpi_pct_yoy FROM fact_indicators GROUP BY year, country_code"""

CUBE_CPI_YEAR_REGION_SQL = f"""
WITH {INDICATOR_FACT_CTE}, {_MACRO_BASE}
SELECT year, region, avg(cpi_pct_yoy) AS avg_cpi_pct_yoy FROM macro GROUP BY year, region"""

CUBE_GDP_COUNTRY_YEAR_SQL = f"""
WITH {INDICATOR_FACT_CTE}
SELECT country_code, year, avg(gdp_current_usd_mn) AS avg_gdp_current_usd_mn FROM fact_indicators
GROUP BY country_code, year"""

_LATEST_FETCH = """
    SELECT fetch_id FROM fetch_runs
    WHERE lower(trim(status)) = 'success' AND route = '{route}' AND request_start = '2022-01' AND request_end = '2024-12'
      AND TRY_CAST(json_extract(facets, '$.{facet}') AS VARCHAR[]) = ['US']
    ORDER BY started_at DESC, fetch_id DESC LIMIT 1"""

BUILD_FACT_GENERATION_SQL = f"""
WITH {FACT_GENERATION_CTE}
SELECT b.period, t.time_id, b.fuel_type_id, b.fuel_name, b.fuel_category, b.is_renewable, b.net_generation_mwh,
       b.year
FROM gen_batch b LEFT JOIN dim_time t USING (period)
WHERE b.fetch_id = ({_LATEST_FETCH.format(route='electricity/electric-power-operational-data', facet='location')})"""

BUILD_FACT_ENERGY_ECONOMY_SQL = f"""
WITH {FACT_ENERGY_CTE}
SELECT b.period, t.time_id, b.sector_id, 'US' AS country_code, b.year, b.price_cents_kwh, b.retail_sales_mwh,
       b.revenue_million_usd, i.cpi_pct_yoy, i.gdp_current_usd_mn, i.industrial_prod_usd, i.unemployment_rate,
       i.exchange_rate_lcu_usd
FROM ret_batch b LEFT JOIN dim_time t USING (period)
LEFT JOIN (SELECT * FROM fact_indicators WHERE country_code = 'US') i USING (period)
WHERE b.fetch_id = ({_LATEST_FETCH.format(route='electricity/retail-sales', facet='stateid')})"""

_GEN_KEYED = f"""
ok AS (SELECT fetch_id, started_at FROM fetch_runs WHERE lower(trim(status)) = 'success'),
keyed AS (
    SELECT r.fetch_id, r.row_seq, {_api_period('r.period')} AS period, upper(trim(r.location)) AS location,
           CASE WHEN {_num('r.sectorid')} = floor({_num('r.sectorid')}) THEN CAST({_num('r.sectorid')} AS INT) END
               AS sector_id,
           trim(r.fueltypeid) AS fuel_type_id, {_num('r.generation')} AS v, ok.started_at
    FROM generation_records r JOIN ok USING (fetch_id)
),
keyed_ok AS (SELECT * FROM keyed WHERE period IS NOT NULL AND location IS NOT NULL AND sector_id IS NOT NULL
             AND fuel_type_id IS NOT NULL)"""

GENERATION_REVISIONS_SQL = f"""
WITH {_GEN_KEYED},
per_fetch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period, location, sector_id, fuel_type_id, fetch_id
                                                ORDER BY row_seq) AS rn FROM keyed_ok) WHERE rn = 1
),
seq AS (
    SELECT *, lag(v) OVER (PARTITION BY period, location, sector_id, fuel_type_id ORDER BY started_at, fetch_id) AS prev,
           row_number() OVER (PARTITION BY period, location, sector_id, fuel_type_id ORDER BY started_at, fetch_id) AS pos,
           count(*) OVER (PARTITION BY period, location, sector_id, fuel_type_id) AS cnt
    FROM per_fetch
)
SELECT period, location, sector_id, fuel_type_id, count(*) AS fetches, count(DISTINCT v) AS distinct_values,
       max(v) FILTER (WHERE pos = 1) AS first_value, max(v) FILTER (WHERE pos = cnt) AS latest_value,
       max(abs(v - prev)) AS max_abs_revision
FROM seq GROUP BY period, location, sector_id, fuel_type_id"""

GENERATION_MONTHLY_BY_LOCATION_SQL = f"""
WITH latest AS ({LATEST_GENERATION_VALUES_SQL})
SELECT period, location, fuel_type_id, {_FUEL_NAME} AS fuel_name, {_FUEL_CATEGORY} AS fuel_category,
       {_FUEL_RENEWABLE} AS is_renewable, sum(net_generation_mwh) AS total_generation_mwh, count(*) AS record_count
FROM latest WHERE sector_id = 1 GROUP BY period, location, fuel_type_id"""

STATE_YOY_PRICE_CHANGE_SQL = f"""
WITH latest AS ({LATEST_RETAIL_VALUES_SQL}),
y AS (SELECT state_id, sector_id, CAST(substr(period, 1, 4) AS INT) AS year, avg(price_cents_kwh) AS p
      FROM latest GROUP BY ALL HAVING avg(price_cents_kwh) IS NOT NULL)
SELECT c.state_id, c.sector_id, c.year, c.p AS avg_price, v.p AS avg_price_prev_year,
       100.0 * (c.p - v.p) / nullif(v.p, 0) AS yoy_change_pct
FROM y c LEFT JOIN y v ON v.state_id = c.state_id AND v.sector_id = c.sector_id AND v.year = c.year - 1"""

MISSING_BY_COUNTRY_SQL = f"""
WITH {EXTRACT_INDICATORS_CTE}
SELECT indicator, country_code, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS missing,
       round(100.0 * count(*) FILTER (WHERE value IS NULL) / count(*), 2) AS pct
FROM extracted GROUP BY indicator, country_code"""

INDICATOR_COVERAGE_SQL = f"""
WITH d AS ({CLEAN_INDICATORS_DROPNA_SQL})
SELECT indicator, country_code, count(*) AS months, min(period) AS first_period, max(period) AS last_period,
       min(value) AS min_value, max(value) AS max_value
FROM d GROUP BY indicator, country_code"""

_MACRO_LONG = """
macro_long AS (
    SELECT 'cpi_pct_yoy' AS measure, cpi_pct_yoy AS value FROM fact_indicators
    UNION ALL SELECT 'industrial_prod_usd', industrial_prod_usd FROM fact_indicators
    UNION ALL SELECT 'exchange_rate_lcu_usd', exchange_rate_lcu_usd FROM fact_indicators
    UNION ALL SELECT 'unemployment_rate', unemployment_rate FROM fact_indicators
    UNION ALL SELECT 'gdp_current_usd_mn', gdp_current_usd_mn FROM fact_indicators
)"""

FACT_INDICATOR_DESCRIBE_SQL = f"""
WITH {INDICATOR_FACT_CTE}, {_MACRO_LONG},
m AS (SELECT * FROM (VALUES ('cpi_pct_yoy'), ('industrial_prod_usd'), ('exchange_rate_lcu_usd'),
                            ('unemployment_rate'), ('gdp_current_usd_mn')) v(measure))
SELECT m.measure, count(value) AS count, round(avg(value), 3) AS mean,
       round(CASE WHEN count(value) >= 2 THEN stddev_samp(value) END, 3) AS std, round(min(value), 3) AS min,
       round(quantile_cont(value, 0.25), 3) AS q25, round(quantile_cont(value, 0.5), 3) AS q50,
       round(quantile_cont(value, 0.75), 3) AS q75, round(max(value), 3) AS max
FROM m LEFT JOIN macro_long l USING (measure) GROUP BY m.measure"""

IQR_OUTLIERS_SQL = f"""
WITH {INDICATOR_FACT_CTE}, {_MACRO_LONG},
q AS (SELECT measure, count(value) AS count, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
             min(value) AS min, max(value) AS max FROM macro_long WHERE value IS NOT NULL GROUP BY measure),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.measure, f.count, f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) AS outliers,
       round(100.0 * count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) / f.count, 2) AS pct,
       f.min, f.max
FROM f JOIN macro_long l ON l.measure = f.measure AND l.value IS NOT NULL
GROUP BY f.measure, f.count, f.q1, f.q3, f.lower, f.upper, f.min, f.max"""

IQR_OUTLIERS_BY_LOCATION_FUEL_SQL = f"""
WITH latest AS ({LATEST_GENERATION_VALUES_SQL}),
v AS (SELECT location, fuel_type_id, net_generation_mwh AS x FROM latest WHERE net_generation_mwh IS NOT NULL),
q AS (SELECT location, fuel_type_id, count(*) AS count, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.location, f.fuel_type_id, f.count, f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE v.x < f.lower OR v.x > f.upper) AS outliers
FROM f JOIN v USING (location, fuel_type_id)
GROUP BY f.location, f.fuel_type_id, f.count, f.q1, f.q3, f.lower, f.upper"""

_PAGE_CHECK = """
checked AS (
    SELECT page_id, fetch_id, request_offset, http_status, received_at, body,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
                WHEN coalesce(json_type(body, '$.response.data'), '') <> 'ARRAY' THEN 'no_envelope' END AS cause
    FROM api_pages
),
winners AS (
    SELECT page_id FROM (
        SELECT page_id, row_number() OVER (PARTITION BY fetch_id, request_offset
                                           ORDER BY received_at DESC, page_id DESC) AS rn
        FROM checked WHERE cause IS NULL) WHERE rn = 1
)"""

REJECTED_PAGES_SQL = f"""
WITH {_PAGE_CHECK}
SELECT page_id, fetch_id, request_offset, http_status, coalesce(cause, 'superseded') AS reason
FROM checked WHERE page_id NOT IN (SELECT page_id FROM winners)"""

FETCH_COMPLETENESS_SQL = f"""
WITH {_PAGE_CHECK},
acc AS (SELECT c.*, json_array_length(body, '$.response.data') AS n,
               TRY_CAST(trim(json_extract_string(body, '$.response.total')) AS BIGINT) AS total
        FROM checked c WHERE page_id IN (SELECT page_id FROM winners)),
first_acc AS (SELECT fetch_id, total FROM (
    SELECT fetch_id, total, row_number() OVER (PARTITION BY fetch_id ORDER BY request_offset, page_id) AS rn FROM acc)
    WHERE rn = 1),
per AS (SELECT fetch_id, count(*) AS pages_total FROM api_pages GROUP BY fetch_id),
got AS (SELECT fetch_id, count(*) AS pages_accepted, sum(n) AS records FROM acc GROUP BY fetch_id)
SELECT p.fetch_id, p.pages_total, coalesce(g.pages_accepted, 0) AS pages_accepted,
       CAST(coalesce(g.records, 0) AS BIGINT) AS records, f.total AS reported_total,
       CASE WHEN f.total IS NOT NULL THEN coalesce(g.records, 0) = f.total END AS complete
FROM per p LEFT JOIN got g USING (fetch_id) LEFT JOIN first_acc f USING (fetch_id)"""

_TARGET_NAMES = "('United States', 'China', 'Germany', 'Japan', 'India', 'United Kingdom', 'France', 'Brazil')"

WORKBOOK_SCAN_SQL = f"""
WITH books AS (SELECT workbook_id, split_part(file_name, '_monthly_', 1) AS indicator FROM workbook_files
               WHERE contains(file_name, '_monthly_')),
sheets AS (SELECT DISTINCT c.workbook_id, sheet_index, sheet_name FROM sheet_cells c JOIN books USING (workbook_id)),
pick AS (SELECT workbook_id, sheet_index FROM (
    SELECT *, row_number() OVER (PARTITION BY workbook_id ORDER BY sheet_name <> 'monthly', sheet_index) AS rn
    FROM sheets) WHERE rn = 1),
cells AS (SELECT c.* FROM sheet_cells c JOIN pick USING (workbook_id, sheet_index)),
head AS (SELECT workbook_id, col_idx, trim(cell) AS country_name FROM cells WHERE row_idx = 0 AND col_idx >= 1),
lab AS (SELECT workbook_id, row_idx,
               CASE WHEN regexp_full_match(trim(cell), '[0-9]{{4}}M[0-9]{{1,2}}')
                         AND TRY_CAST(regexp_extract(trim(cell), 'M([0-9]+)$', 1) AS INT) BETWEEN 1 AND 12
                    THEN substr(trim(cell), 1, 4) || '-' || lpad(regexp_extract(trim(cell), 'M([0-9]+)$', 1), 2, '0')
               END AS period
        FROM cells WHERE row_idx >= 1 AND col_idx = 0)
SELECT v.workbook_id, b.indicator, l.period, h.country_name, {_num('v.cell')} AS value
FROM cells v JOIN lab l USING (workbook_id, row_idx) JOIN head h USING (workbook_id, col_idx)
JOIN books b USING (workbook_id)
WHERE v.row_idx >= 1 AND v.col_idx >= 1 AND l.period IS NOT NULL AND substr(l.period, 1, 4) IN ('2022', '2023', '2024')
  AND h.country_name IN {_TARGET_NAMES} AND {_num('v.cell')} IS NOT NULL"""

HEADER_DETECT_SCAN_SQL = f"""
WITH books AS (SELECT workbook_id, split_part(file_name, '_bycountry_', 1) AS indicator FROM workbook_files
               WHERE contains(file_name, '_bycountry_')),
pick AS (SELECT c.workbook_id, min(sheet_index) AS sheet_index FROM sheet_cells c JOIN books USING (workbook_id)
         GROUP BY c.workbook_id),
cells AS (SELECT c.* FROM sheet_cells c JOIN pick USING (workbook_id, sheet_index)),
hrow AS (SELECT workbook_id, min(row_idx) AS header_row FROM (
    SELECT workbook_id, row_idx FROM cells GROUP BY workbook_id, row_idx
    HAVING count(*) FILTER (WHERE cell IS NOT NULL AND trim(cell) <> '') > 5) GROUP BY workbook_id),
head AS (SELECT c.* FROM cells c JOIN hrow h ON h.workbook_id = c.workbook_id AND c.row_idx = h.header_row),
ccol AS (SELECT workbook_id, min(col_idx) AS country_col FROM head WHERE trim(cell) = 'Country Name' GROUP BY workbook_id),
pcol AS (SELECT workbook_id, col_idx, substr(trim(cell), 1, 4) || '-' || substr(trim(cell), 6, 2) AS period FROM head
         WHERE regexp_full_match(trim(cell), '[0-9]{{4}}M[0-9]{{2}}') AND TRY_CAST(substr(trim(cell), 6, 2) AS INT) BETWEEN 1 AND 12),
body AS (SELECT c.* FROM cells c JOIN hrow h ON h.workbook_id = c.workbook_id AND c.row_idx > h.header_row),
names AS (SELECT b.workbook_id, b.row_idx, trim(b.cell) AS country_name FROM body b
          JOIN ccol c ON c.workbook_id = b.workbook_id AND b.col_idx = c.country_col)
SELECT b.workbook_id, k.indicator, n.country_name, p.period, {_num('b.cell')} AS value
FROM body b JOIN pcol p USING (workbook_id, col_idx) JOIN names n USING (workbook_id, row_idx)
JOIN books k USING (workbook_id)
WHERE n.country_name IN {_TARGET_NAMES} AND {_num('b.cell')} IS NOT NULL"""

UPSERT_DIM_COUNTRY_SQL = f"""
WITH dim AS (SELECT row_number() OVER () AS country_id, * FROM {_REGIONS}),
ch AS (SELECT upper(trim(country_code)) AS code, trim(country_name) AS name, region, income_group, changed_at, change_id
       FROM country_members WHERE upper(trim(country_code)) <> ''),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY changed_at DESC, change_id DESC) AS rn
                        FROM ch) WHERE rn = 1),
firsts AS (SELECT code, min((changed_at, change_id)) AS f FROM ch GROUP BY code),
new AS (SELECT code, 8 + row_number() OVER (ORDER BY f, code) AS country_id FROM firsts
        WHERE code NOT IN (SELECT country_code FROM dim))
SELECT CAST(coalesce(d.country_id, n.country_id) AS INT) AS country_id, coalesce(d.country_code, l.code) AS country_code,
       CASE WHEN l.code IS NOT NULL THEN l.name ELSE d.country_name END AS country_name,
       CASE WHEN l.code IS NOT NULL THEN l.region ELSE d.region END AS region,
       CASE WHEN l.code IS NOT NULL THEN l.income_group ELSE d.income_group END AS income_group
FROM dim d FULL OUTER JOIN last l ON l.code = d.country_code LEFT JOIN new n ON n.code = l.code"""

MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR trim(' + c + ') = ' + chr(39) * 2 if s else ''}) AS missing, "
    f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL{' OR trim(' + c + ') = ' + chr(39) * 2 if s else ''}) "
    f"/ count(*), 2) AS pct FROM {t}) WHERE missing > 0"
    for t, cols in [
        ("generation_records", [("fetch_id", 0), ("row_seq", 0), ("period", 1), ("location", 1),
                                ("state_description", 1), ("sectorid", 1), ("sector_description", 1),
                                ("fueltypeid", 1), ("fuel_type_description", 1), ("generation", 1),
                                ("generation_units", 1)]),
        ("retail_records", [("fetch_id", 0), ("row_seq", 0), ("period", 1), ("stateid", 1),
                            ("state_description", 1), ("sectorid", 1), ("sector_name", 1), ("customers", 1),
                            ("price", 1), ("revenue", 1), ("sales", 1), ("price_units", 1), ("revenue_units", 1),
                            ("sales_units", 1)])]
    for c, s in cols)

PRODUCTION_MATRIX_SQL = f"""
WITH {INDICATOR_FACT_CTE}
SELECT country_code, {', '.join(f"avg(industrial_prod_usd) FILTER (WHERE year = {y} AND quarter = {q}) / 1e9 AS \"{y}-Q{q}\"" for y in (2022, 2023, 2024) for q in (1, 2, 3, 4))}
FROM fact_indicators GROUP BY country_code"""

QUERIES.update({
    "quarterly_price_by_sector": QUARTERLY_PRICE_BY_SECTOR_SQL,
    "yoy_price_change": YOY_PRICE_CHANGE_SQL,
    "quarterly_production_vs_sales": QUARTERLY_PRODUCTION_VS_SALES_SQL,
    "exchange_rate_vs_price": EXCHANGE_RATE_VS_PRICE_SQL,
    "exchange_rate_quarterly_means": EXCHANGE_RATE_QUARTERLY_MEANS_SQL,
    "measure_availability": MEASURE_AVAILABILITY_SQL,
    "price_coverage": PRICE_COVERAGE_SQL,
    "revenue_estimate_check": REVENUE_ESTIMATE_CHECK_SQL,
    "top_price_quarters": TOP_PRICE_QUARTERS_SQL,
    "peak_months_price_cpi": PEAK_MONTHS_PRICE_CPI_SQL,
    "mv_retail_economic": MV_RETAIL_ECONOMIC_SQL,
    "quarterly_energy_mix": QUARTERLY_ENERGY_MIX_SQL,
    "generation_fuel_imbalance": GENERATION_FUEL_IMBALANCE_SQL,
    "production_mean_imbalance": PRODUCTION_MEAN_IMBALANCE_SQL,
    "cube_macro": CUBE_MACRO_SQL,
    "cube_generation": CUBE_GENERATION_SQL,
    "cube_production_geo_time": CUBE_PRODUCTION_GEO_TIME_SQL,
    "cube_cpi_year_country": CUBE_CPI_YEAR_COUNTRY_SQL,
    "cube_cpi_year_region": CUBE_CPI_YEAR_REGION_SQL,
    "cube_gdp_country_year": CUBE_GDP_COUNTRY_YEAR_SQL,
    "build_fact_generation": BUILD_FACT_GENERATION_SQL,
    "build_fact_energy_economy": BUILD_FACT_ENERGY_ECONOMY_SQL,
    "generation_revisions": GENERATION_REVISIONS_SQL,
    "generation_monthly_by_location": GENERATION_MONTHLY_BY_LOCATION_SQL,
    "state_yoy_price_change": STATE_YOY_PRICE_CHANGE_SQL,
    "missing_by_country": MISSING_BY_COUNTRY_SQL,
    "indicator_coverage": INDICATOR_COVERAGE_SQL,
    "fact_indicator_describe": FACT_INDICATOR_DESCRIBE_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "iqr_outliers_by_location_fuel": IQR_OUTLIERS_BY_LOCATION_FUEL_SQL,
    "rejected_pages": REJECTED_PAGES_SQL,
    "fetch_completeness": FETCH_COMPLETENESS_SQL,
    "workbook_scan": WORKBOOK_SCAN_SQL,
    "header_detect_scan": HEADER_DETECT_SCAN_SQL,
    "upsert_dim_country": UPSERT_DIM_COUNTRY_SQL,
    "missing_by_column": MISSING_BY_COLUMN_SQL,
    "production_matrix": PRODUCTION_MATRIX_SQL,
})


# ---------------------------------------------------------------------------
# Mix, volatility, anomalies, correlations, verdicts, profiles and page extracts
# ---------------------------------------------------------------------------

BOTH_FACTS_CTE = FACT_ENERGY_CTE + ",\n" + FACT_GENERATION_CTE.replace(CALENDAR_CTE + ",", "", 1)

_MIX = """
mix_g AS (SELECT period, sum(net_generation_mwh) AS total,
                 sum(net_generation_mwh) FILTER (WHERE is_renewable) AS renew,
                 sum(net_generation_mwh) FILTER (WHERE fuel_category = 'Fossil') AS fossil
          FROM fact_generation GROUP BY period),
us_cpi AS (SELECT period, cpi_pct_yoy FROM fact_energy_economy WHERE country_code = 'US' AND sector_id = 'ALL'),
cpi_vol AS (SELECT period, CASE WHEN count(cpi_pct_yoy) OVER w = 6 THEN stddev_samp(cpi_pct_yoy) OVER w END AS cpi_volatility
            FROM us_cpi WHERE cpi_pct_yoy IS NOT NULL
            WINDOW w AS (ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
mix AS (SELECT g.period, 100.0 * renew / nullif(total, 0) AS renew_share, 100.0 * fossil / nullif(total, 0) AS fossil_share,
               c.cpi_pct_yoy, v.cpi_volatility
        FROM mix_g g LEFT JOIN us_cpi c USING (period) LEFT JOIN cpi_vol v USING (period))"""

MONTHLY_MIX_VOLATILITY_SQL = f"WITH {BOTH_FACTS_CTE}, {_MIX} SELECT * FROM mix"

YEARLY_MIX_SHARES_SQL = f"""
WITH {BOTH_FACTS_CTE}, {_MIX},
y AS (SELECT CAST(substr(period, 1, 4) AS INT) AS year, round(avg(renew_share), 2) AS renew_share,
             round(avg(fossil_share), 2) AS fossil_share FROM mix GROUP BY 1)
SELECT year, renew_share, fossil_share,
       (SELECT renew_share FROM y ORDER BY year DESC LIMIT 1) - (SELECT renew_share FROM y ORDER BY year LIMIT 1)
           AS renew_change,
       (SELECT fossil_share FROM y ORDER BY year DESC LIMIT 1) - (SELECT fossil_share FROM y ORDER BY year LIMIT 1)
           AS fossil_change
FROM y"""

ZSCORE_ANOMALIES_SQL = f"""
WITH {FACT_ENERGY_CTE},
mm AS (SELECT period, avg(price_cents_kwh) AS p, avg(cpi_pct_yoy) AS c, avg(industrial_prod_usd) AS i,
              avg(retail_sales_mwh) AS s FROM fact_energy_economy WHERE country_code = 'US' GROUP BY period),
long AS (SELECT 'price_cents_kwh' AS indicator, period, p AS v FROM mm
         UNION ALL SELECT 'cpi_pct_yoy', period, c FROM mm
         UNION ALL SELECT 'industrial_prod_usd', period, i FROM mm
         UNION ALL SELECT 'retail_sales_mwh', period, s FROM mm),
imp AS (SELECT indicator, period, coalesce(v, avg(v) OVER (PARTITION BY indicator)) AS x FROM long),
st AS (SELECT *, avg(x) OVER (PARTITION BY indicator) AS mu, stddev_pop(x) OVER (PARTITION BY indicator) AS sd FROM imp)
SELECT indicator, period, (x - mu) / sd AS z FROM st WHERE sd > 0 AND abs((x - mu) / sd) > 2"""

_SIMULTANEOUS = """
base AS (SELECT period, price_cents_kwh, cpi_pct_yoy, industrial_prod_usd, unemployment_rate
         FROM fact_energy_economy WHERE country_code = 'US' AND sector_id = 'ALL'),
long AS (SELECT 'price' AS indicator, period, price_cents_kwh AS v FROM base
         UNION ALL SELECT 'cpi', period, cpi_pct_yoy FROM base
         UNION ALL SELECT 'industrial', period, industrial_prod_usd FROM base
         UNION ALL SELECT 'unemployment', period, unemployment_rate FROM base),
cnt AS (SELECT indicator, count(v) AS n FROM long GROUP BY indicator),
imp AS (SELECT l.indicator, l.period, coalesce(l.v, avg(l.v) OVER (PARTITION BY l.indicator)) AS x
        FROM long l JOIN cnt USING (indicator) WHERE cnt.n > 10),
st AS (SELECT *, (x - avg(x) OVER (PARTITION BY indicator))
                 / nullif(stddev_pop(x) OVER (PARTITION BY indicator), 0) AS z FROM imp),
k AS (SELECT count(*) AS k FROM cnt WHERE n > 10),
sim AS (SELECT b.period, max(abs(st.z)) AS max_abs_z, CAST(count(*) FILTER (WHERE abs(st.z) > 2) AS INT) AS n_anomalies,
               count(*) FILTER (WHERE abs(st.z) > 2) >= greatest(2, (SELECT k FROM k) // 2) AS simultaneous,
               b.period BETWEEN '2022-06' AND '2022-08' AS in_window
        FROM base b LEFT JOIN st USING (period) GROUP BY b.period)"""

SIMULTANEOUS_ANOMALIES_SQL = f"WITH {FACT_ENERGY_CTE}, {_SIMULTANEOUS} SELECT * FROM sim"

H4_ANOMALY_WINDOW_SQL = f"""
WITH {FACT_ENERGY_CTE}, {_SIMULTANEOUS},
w AS (SELECT count(*) AS window_months, avg(max_abs_z) AS mean_max_abs_z, CAST(min(n_anomalies) AS INT) AS min_anomalies
      FROM sim WHERE in_window)
SELECT window_months, mean_max_abs_z, min_anomalies,
       CASE WHEN mean_max_abs_z > 2 AND min_anomalies >= 2 THEN 'supported'
            WHEN mean_max_abs_z > 1.5 THEN 'partly supported' ELSE 'not supported' END AS verdict
FROM w"""

_EIGHT = ["price_cents_kwh", "retail_sales_mwh", "revenue_million_usd", "cpi_pct_yoy", "gdp_current_usd_mn",
          "industrial_prod_usd", "unemployment_rate", "exchange_rate_lcu_usd"]


def _pair_r(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
    return f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END"


CORRELATION_MATRIX_SQL = f"""
WITH {FACT_ENERGY_CTE},
rows8 AS (SELECT * FROM fact_energy_economy WHERE country_code = 'US' AND sector_id = 'ALL'
          AND {' AND '.join(f'{c} IS NOT NULL' for c in _EIGHT)})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) AS n, {_pair_r(a, b)} AS r FROM rows8" for a in _EIGHT for b in _EIGHT)

PRODUCTION_PRICE_TREND_SQL = f"""
WITH q AS ({QUARTERLY_PRODUCTION_VS_SALES_SQL}),
d AS (SELECT year, quarter, avg_industrial_prod AS x, avg_price_cents_kwh AS y FROM q
      WHERE avg_industrial_prod IS NOT NULL AND avg_price_cents_kwh IS NOT NULL),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(x, y) AS r,
             var_pop(x) AS vx, var_pop(y) AS vy FROM d),
g AS (SELECT n, CASE WHEN vx > 0 AND n >= 2 THEN slope END AS slope, CASE WHEN vx > 0 AND n >= 2 THEN intercept END AS intercept,
             CASE WHEN vx > 0 AND vy > 0 AND n >= 2 THEN r END AS r FROM f)
SELECT d.year, d.quarter, d.x, d.y, g.intercept + g.slope * d.x AS fitted, g.n, g.r, g.slope, g.intercept,
       CASE WHEN g.r > 0.5 THEN 'supported' WHEN g.r < -0.5 THEN 'reversed' ELSE 'not supported' END AS verdict
FROM d, g"""

REVENUE_SHARE_VERDICTS_SQL = f"""
WITH rs AS ({REVENUE_SHARE_SQL})
SELECT 'industrial_share_' || year AS test, revenue_share_pct AS value,
       CASE WHEN revenue_share_pct > 30 THEN 'strong' ELSE 'weak' END AS verdict
FROM rs WHERE sector_name = 'Industrial'
UNION ALL
SELECT 'residential_shift', s24 - s23, CASE WHEN abs(s24 - s23) > 1 THEN 'shift' ELSE 'no shift' END
FROM (SELECT max(revenue_share_pct) FILTER (WHERE year = 2023) AS s23, max(revenue_share_pct) FILTER (WHERE year = 2024) AS s24,
             count(*) FILTER (WHERE year = 2023) AS n23, count(*) FILTER (WHERE year = 2024) AS n24
      FROM rs WHERE sector_name = 'Residential') WHERE n23 > 0 AND n24 > 0"""

# Raw table columns with their kind: 's' text, 'n' numeric, 'o' other.
_RAW_COLUMNS = {
    "generation_records": "fetch_id n, row_seq n, period s, location s, state_description s, sectorid s, "
                          "sector_description s, fueltypeid s, fuel_type_description s, generation s, generation_units s",
    "retail_records": "fetch_id n, row_seq n, period s, stateid s, state_description s, sectorid s, sector_name s, "
                      "customers s, price s, revenue s, sales s, price_units s, revenue_units s, sales_units s",
    "fetch_runs": "fetch_id n, route s, frequency s, request_start s, request_end s, facets s, page_size n, attempt n, "
                  "started_at o, finished_at o, status s, reported_total n",
    "api_pages": "page_id n, fetch_id n, request_offset n, http_status n, received_at o, body s",
    "indicator_wide": "file_name s, line_no n, period_raw s, united_states s, china s, germany s, japan s, india s, "
                      "united_kingdom s, france s, brazil s, canada s, italy s, mexico s",
    "workbook_files": "workbook_id n, file_name s, uploaded_at o, byte_size n",
    "sheet_cells": "workbook_id n, sheet_index n, sheet_name s, row_idx n, col_idx n, cell s",
    "country_members": "change_id n, country_code s, country_name s, region s, income_group s, changed_at o",
}


def _quality_row(table: str, spec: str) -> str:
    cols = [c.split() for c in spec.split(", ")]
    missing = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL{' OR trim(' + c + ') = ' + chr(39) * 2 if k == 's' else ''})"
                         for c, k in cols)
    numeric = sum(k == "n" for _, k in cols)
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, {len(cols)} AS columns, ({missing}) AS missing_cells, "
            f"({missing}) / (count(*) * {len(cols)}) AS sparsity, {numeric} AS numeric_columns FROM {table}")


QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_row(t, c) for t, c in _RAW_COLUMNS.items())

FACT_CONTRACT_VIOLATIONS_SQL = f"""
WITH {CLEAN_GENERATION_CTE}, {CLEAN_RETAIL_CTE},
g AS (SELECT c.fetch_id, c.period || '|' || c.fuel_type_id AS key_text,
             (length(c.fuel_type_id) > 5 OR length(c.fuel_name) > 50) AS too_long
      FROM clean_generation c JOIN fetch_runs f USING (fetch_id)
      WHERE f.route = 'electricity/electric-power-operational-data'),
r AS (SELECT c.fetch_id, c.period || '|' || c.sector_id AS key_text, length(c.sector_id) > 5 AS too_long
      FROM clean_retail c JOIN fetch_runs f USING (fetch_id)
      WHERE f.route = 'electricity/retail-sales' AND c.sector_id IN ('ALL', 'RES', 'COM', 'IND')),
k AS (SELECT 'fact_generation' AS table_name, fetch_id, key_text, count(*) AS n, count(*) FILTER (WHERE too_long) AS l
      FROM g GROUP BY ALL
      UNION ALL
      SELECT 'fact_energy_economy', fetch_id, key_text, count(*), count(*) FILTER (WHERE too_long) FROM r GROUP BY ALL)
SELECT table_name, fetch_id, key_text, 'duplicate_key' AS rule, n AS rows FROM k WHERE n > 1
UNION ALL
SELECT table_name, fetch_id, key_text, 'too_long', l FROM k WHERE l > 0"""

_QUOTED_BODY = (r"""regexp_replace(body, '("[^"\\]*"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}}\]])', """
                r"""'\1"\2"\3', 'g')""")


def _page_extract(route: str, fields: list[tuple[str, str]]) -> str:
    cols = ", ".join(f"json_extract_string(e, '$.\"{k}\"') AS {c}" for k, c in fields)
    return f"""
WITH {_PAGE_CHECK},
acc AS (SELECT c.fetch_id, c.request_offset, {_QUOTED_BODY} AS qbody
        FROM checked c JOIN fetch_runs f USING (fetch_id)
        WHERE c.page_id IN (SELECT page_id FROM winners) AND f.route = '{route}'),
els AS (SELECT fetch_id, request_offset, CAST(i - 1 AS INT) AS record_index, els[i] AS e
        FROM (SELECT fetch_id, request_offset, CAST(json_extract(qbody, '$.response.data') AS JSON[]) AS els FROM acc),
             range(1, 1 + len(els)) r(i))
SELECT fetch_id, request_offset, record_index, {cols} FROM els"""


EXTRACT_GENERATION_PAGES_SQL = _page_extract("electricity/electric-power-operational-data", [
    ("period", "period"), ("location", "location"), ("stateDescription", "state_description"),
    ("sectorid", "sectorid"), ("sectorDescription", "sector_description"), ("fueltypeid", "fueltypeid"),
    ("fuelTypeDescription", "fuel_type_description"), ("generation", "generation"),
    ("generation-units", "generation_units")])

EXTRACT_RETAIL_PAGES_SQL = _page_extract("electricity/retail-sales", [
    ("period", "period"), ("stateid", "stateid"), ("stateDescription", "state_description"), ("sectorid", "sectorid"),
    ("sectorName", "sector_name"), ("price", "price"), ("revenue", "revenue"), ("sales", "sales"),
    ("price-units", "price_units"), ("revenue-units", "revenue_units"), ("sales-units", "sales_units")])

QUERIES.update({
    "monthly_mix_volatility": MONTHLY_MIX_VOLATILITY_SQL,
    "yearly_mix_shares": YEARLY_MIX_SHARES_SQL,
    "zscore_anomalies": ZSCORE_ANOMALIES_SQL,
    "simultaneous_anomalies": SIMULTANEOUS_ANOMALIES_SQL,
    "h4_anomaly_window": H4_ANOMALY_WINDOW_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "production_price_trend": PRODUCTION_PRICE_TREND_SQL,
    "revenue_share_verdicts": REVENUE_SHARE_VERDICTS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "fact_contract_violations": FACT_CONTRACT_VIOLATIONS_SQL,
    "extract_generation_pages": EXTRACT_GENERATION_PAGES_SQL,
    "extract_retail_pages": EXTRACT_RETAIL_PAGES_SQL,
})


WORKBOOK_FILE_STATUS_SQL = f"""
WITH has AS (SELECT DISTINCT workbook_id FROM sheet_cells),
msheet AS (SELECT workbook_id, sheet_name FROM (
    SELECT workbook_id, sheet_name, row_number() OVER (PARTITION BY workbook_id ORDER BY sheet_name <> 'monthly', sheet_index) AS rn
    FROM (SELECT DISTINCT workbook_id, sheet_index, sheet_name FROM sheet_cells)) WHERE rn = 1),
fsheet AS (SELECT workbook_id, sheet_name FROM (
    SELECT workbook_id, sheet_name, row_number() OVER (PARTITION BY workbook_id ORDER BY sheet_index) AS rn
    FROM (SELECT DISTINCT workbook_id, sheet_index, sheet_name FROM sheet_cells)) WHERE rn = 1),
mrows AS (SELECT workbook_id, count(*) AS n FROM ({WORKBOOK_SCAN_SQL}) GROUP BY workbook_id),
brows AS (SELECT workbook_id, count(*) AS n FROM ({HEADER_DETECT_SCAN_SQL}) GROUP BY workbook_id)
SELECT f.workbook_id, f.file_name, CASE WHEN h.workbook_id IS NULL THEN 'error' ELSE 'ok' END AS status,
       CASE WHEN h.workbook_id IS NULL THEN NULL WHEN contains(f.file_name, '_monthly_') THEN m.sheet_name
            WHEN contains(f.file_name, '_bycountry_') THEN b.sheet_name END AS sheet_used,
       CASE WHEN h.workbook_id IS NULL THEN 0 WHEN contains(f.file_name, '_monthly_') THEN coalesce(mr.n, 0)
            WHEN contains(f.file_name, '_bycountry_') THEN coalesce(br.n, 0) ELSE 0 END AS long_rows
FROM workbook_files f LEFT JOIN has h USING (workbook_id) LEFT JOIN msheet m USING (workbook_id)
LEFT JOIN fsheet b USING (workbook_id) LEFT JOIN mrows mr USING (workbook_id) LEFT JOIN brows br USING (workbook_id)"""

ADHOC_WAREHOUSE_SQL = f"""
WITH {FACT_ENERGY_CTE},
yearly AS (SELECT f.year, s.sector_name, avg(f.price_cents_kwh) AS avg_price, count(*) AS months
           FROM fact_energy_economy f JOIN dim_sector s ON s.sector_id = f.sector_id GROUP BY f.year, s.sector_name)
SELECT year, sector_name, avg_price, months,
       CAST(rank() OVER (PARTITION BY year ORDER BY avg_price DESC) AS INT) AS price_rank
FROM yearly"""

_SQL_TYPES = ("CASE data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT' "
              "WHEN 'TIMESTAMP' THEN 'TIMESTAMP' ELSE data_type END")

TABLE_OVERVIEW_SQL = f"""
WITH cols AS (
    SELECT table_name, CAST(ordinal_position AS INT) AS position, column_name, {_SQL_TYPES} AS data_type,
           is_nullable = 'YES' AS nullable
    FROM information_schema.columns
    WHERE table_name IN ({', '.join(f"'{t}'" for t in _RAW_COLUMNS)})
),
counts AS ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _RAW_COLUMNS)})
SELECT c.table_name, c.position, c.column_name, c.data_type, c.nullable, n.row_count
FROM cols c JOIN counts n USING (table_name)"""

QUERIES.update({
    "workbook_file_status": WORKBOOK_FILE_STATUS_SQL,
    "adhoc_warehouse_sql": ADHOC_WAREHOUSE_SQL,
    "table_overview": TABLE_OVERVIEW_SQL,
    "resumable_generation_load": REPLACE_PERIODS_FACT_GENERATION_SQL,
    "stream_generation_replace": REPLACE_PERIODS_FACT_GENERATION_SQL,
})


GENERATION_BY_STATE_MIX_SQL = f"""
WITH latest AS ({LATEST_GENERATION_VALUES_SQL}),
m AS (SELECT location, CAST(substr(period, 1, 4) AS INT) AS year, period, {_FUEL_CATEGORY} AS cat, net_generation_mwh AS v
      FROM latest WHERE sector_id = 1 AND fuel_type_id IN ('COL', 'NG', 'NUC', 'WND', 'SUN', 'HYC', 'GEO', 'OTH')),
g AS (SELECT location, year, coalesce(sum(v) FILTER (WHERE cat = 'Fossil'), 0) AS fossil,
             coalesce(sum(v) FILTER (WHERE cat = 'Nuclear'), 0) AS nuclear,
             coalesce(sum(v) FILTER (WHERE cat = 'Renewable'), 0) AS renewable,
             coalesce(sum(v) FILTER (WHERE cat = 'Other'), 0) AS other, count(DISTINCT period) AS months
      FROM m GROUP BY location, year)
SELECT location, year, fossil, nuclear, renewable, other,
       CASE WHEN fossil + nuclear + renewable + other > 0
            THEN 100.0 * renewable / (fossil + nuclear + renewable + other) END AS renewable_pct, months
FROM g"""

QUERIES["generation_by_state_mix"] = GENERATION_BY_STATE_MIX_SQL
QUERIES["stream_retail_replace"] = REPLACE_PERIODS_FACT_ENERGY_ECONOMY_SQL


# ---------------------------------------------------------------------------
# States, staging and releases
# ---------------------------------------------------------------------------

STATE_RETAIL_FACT_SQL = f"""
WITH latest AS ({LATEST_RETAIL_VALUES_SQL}), {CALENDAR_CTE}
SELECT row_number() OVER (ORDER BY period, state_id, l.sector_id) AS fact_id, period, t.time_id,
       'Q' || CAST((CAST(substr(period, 6, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) AS quarter_label,
       CASE WHEN substr(period, 6, 2) IN ('12', '01', '02') THEN 'Winter' WHEN substr(period, 6, 2) IN ('03', '04', '05') THEN 'Spring'
            WHEN substr(period, 6, 2) IN ('06', '07', '08') THEN 'Summer' ELSE 'Fall' END AS season,
       state_id, l.sector_id, CASE l.sector_id WHEN 'RES' THEN 1 WHEN 'COM' THEN 2 WHEN 'IND' THEN 3 ELSE 4 END AS sector_key,
       price_cents_kwh, retail_sales_mwh, revenue_million_usd
FROM latest l LEFT JOIN dim_time t USING (period)
WHERE l.sector_id IN ('RES', 'COM', 'IND', 'ALL') AND NOT (price_cents_kwh IS NULL AND retail_sales_mwh IS NULL)"""

STATE_SUPPLY_BALANCE_SQL = f"""
WITH g AS (SELECT period, location, net_generation_mwh AS g FROM ({LATEST_GENERATION_VALUES_SQL}) WHERE sector_id = 99 AND fuel_type_id = 'ALL'),
r AS (SELECT period, state_id AS location, retail_sales_mwh AS s FROM ({LATEST_RETAIL_VALUES_SQL}) WHERE sector_id = 'ALL'),
places AS (SELECT period, location FROM g UNION SELECT period, location FROM r)
SELECT period, location, g AS generation_gwh, s AS sales_gwh, g - s AS balance_gwh, CASE WHEN s <> 0 THEN 100 * g / s END AS supply_pct
FROM places LEFT JOIN g USING (period, location) LEFT JOIN r USING (period, location)"""


def _apart(name: str) -> str:
    return (f"CASE WHEN {name}_total <> 0 THEN CASE WHEN abs({name}_total - {name}_parts) < abs({name}_total) / 1e9 THEN 0 "
            f"ELSE 100 * ({name}_total - {name}_parts) / {name}_total END END AS {name}_diff_pct")


SECTOR_TOTAL_CHECK_SQL = f"""
WITH latest AS ({LATEST_RETAIL_VALUES_SQL}),
parts AS (
    SELECT period, state_id, sum(retail_sales_mwh) AS sales_parts, count(retail_sales_mwh) AS sales_n,
           sum(revenue_million_usd) AS revenue_parts, count(revenue_million_usd) AS revenue_n
    FROM latest WHERE sector_id IN ('RES', 'COM', 'IND', 'TRA', 'OTH') GROUP BY ALL),
both_sides AS (
    SELECT period, state_id, retail_sales_mwh AS sales_total, sales_parts, CAST(coalesce(sales_n, 0) AS INT) AS sales_part_count,
           revenue_million_usd AS revenue_total, revenue_parts, CAST(coalesce(revenue_n, 0) AS INT) AS revenue_part_count
    FROM latest LEFT JOIN parts USING (period, state_id) WHERE sector_id = 'ALL')
SELECT period, state_id, sales_total, sales_parts, sales_part_count, {_apart('sales')},
       revenue_total, revenue_parts, revenue_part_count, {_apart('revenue')}
FROM both_sides"""

GENERATION_MISSING_MONTHS_SQL = f"""
WITH v AS (SELECT location, sector_id, fuel_type_id, CAST(period || '-01' AS DATE) AS d FROM ({LATEST_GENERATION_VALUES_SQL}) WHERE net_generation_mwh IS NOT NULL),
grid AS (
    SELECT location, sector_id, fuel_type_id, last_d, CAST(unnest(range(first_d, (SELECT max(d) FROM v) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS d
    FROM (SELECT location, sector_id, fuel_type_id, min(d) AS first_d, max(d) AS last_d FROM v GROUP BY ALL)),
gaps AS (
    SELECT *, (year(d) * 12 + month(d)) - row_number() OVER (PARTITION BY location, sector_id, fuel_type_id ORDER BY d) AS run
    FROM grid ANTI JOIN v USING (location, sector_id, fuel_type_id, d))
SELECT location, sector_id, fuel_type_id, strftime(min(d), '%Y-%m') AS gap_start, strftime(max(d), '%Y-%m') AS gap_end,
       CAST(count(*) AS INT) AS months, max(d) > max(last_d) AS still_open
FROM gaps GROUP BY location, sector_id, fuel_type_id, run"""

ROLLING_PRICE_CPI_CORRELATION_SQL = f"""
WITH {FACT_ENERGY_CTE},
pairs AS (
    SELECT i.country_code, i.period, e.price_cents_kwh AS x, i.cpi_pct_yoy AS y,
           row_number() OVER (PARTITION BY i.country_code ORDER BY i.period) AS n
    FROM fact_indicators i JOIN fact_energy_economy e USING (period)
    WHERE e.sector_id = 'ALL' AND e.price_cents_kwh IS NOT NULL AND i.cpi_pct_yoy IS NOT NULL)
SELECT a.country_code, a.period, min(b.period) AS window_start,
       CASE WHEN min(b.x) < max(b.x) AND min(b.y) < max(b.y) THEN corr(b.x, b.y) END AS r
FROM pairs a JOIN pairs b ON a.country_code = b.country_code AND b.n BETWEEN a.n - 11 AND a.n
WHERE a.n >= 12 GROUP BY a.country_code, a.period"""

RENEWABLES_LEAD_SPELLS_SQL = f"""
WITH v AS (
    SELECT location, CAST(period || '-01' AS DATE) AS d, fuel_type_id IN ('WND', 'SUN', 'HYC', 'GEO', 'WAS', 'BIO') AS green, net_generation_mwh AS mwh
    FROM ({LATEST_GENERATION_VALUES_SQL})
    WHERE sector_id = 99 AND net_generation_mwh >= 0 AND fuel_type_id IN ('WND', 'SUN', 'HYC', 'GEO', 'WAS', 'BIO', 'COL', 'NG', 'PET', 'OOG')),
span AS (SELECT location, min(d) AS first_d, max(d) AS last_d FROM v GROUP BY location),
ends AS (SELECT location, last_d, CAST(unnest(range(first_d + INTERVAL 11 MONTH, last_d + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS e FROM span),
sums AS (
    SELECT location, last_d, e, coalesce(sum(mwh) FILTER (WHERE green), 0) AS g, coalesce(sum(mwh) FILTER (WHERE NOT green), 0) AS f, count(mwh) AS n
    FROM ends LEFT JOIN v USING (location) WHERE d BETWEEN e - INTERVAL 11 MONTH AND e GROUP BY ALL),
ahead AS (SELECT *, (year(e) * 12 + month(e)) - row_number() OVER (PARTITION BY location ORDER BY e) AS run FROM sums WHERE g - f > 0.0005)
SELECT location, strftime(min(e), '%Y-%m') AS lead_start, strftime(max(e), '%Y-%m') AS lead_end, CAST(count(*) AS INT) AS months,
       max(e) = max(last_d) AS still_ahead, arg_max(g, e) AS renewable_gwh, arg_max(f, e) AS fossil_gwh, arg_max(n, e) AS figures
FROM ahead GROUP BY location, run"""

CSV_STAGING_HANDOFF_SQL = """
SELECT fetch_id, row_seq, nullif(period, '') AS period, nullif(location, '') AS location, nullif(state_description, '') AS state_description,
       nullif(sectorid, '') AS sectorid, nullif(sector_description, '') AS sector_description, nullif(fueltypeid, '') AS fueltypeid,
       nullif(fuel_type_description, '') AS fuel_type_description, nullif(generation, '') AS generation, nullif(generation_units, '') AS generation_units
FROM generation_records"""


def _record_outcomes(table: str, national: str, other: str, same: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(fetch_id AS VARCHAR) AS source, outcome, count(*) AS row_count FROM (
    SELECT fetch_id, CASE WHEN reason <> 'kept' THEN reason
                          WHEN row_number() OVER (PARTITION BY reason, fetch_id, {_api_period('period')}, {same} ORDER BY row_seq) = 1 THEN 'kept'
                          ELSE 'repeat' END AS outcome
    FROM (SELECT *, CASE WHEN fetch_id NOT IN (SELECT fetch_id FROM fetch_runs WHERE lower(trim(status)) = 'success') THEN 'failed_fetch'
                         WHEN upper(trim({national})) <> 'US' THEN 'not_national' {other}
                         WHEN {_api_period('period')} IS NULL THEN 'bad_period' ELSE 'kept' END AS reason FROM {table}))
GROUP BY ALL"""


STAGING_RUN_LEDGER_SQL = f"""
WITH {_PAGE_CHECK}
SELECT 'api_pages' AS table_name, CAST(fetch_id AS VARCHAR) AS source,
       coalesce(cause, CASE WHEN page_id IN (SELECT page_id FROM winners) THEN 'kept' ELSE 'superseded' END) AS outcome, count(*) AS row_count
FROM checked GROUP BY ALL
UNION ALL {_record_outcomes('generation_records', 'location', f"WHEN coalesce({_num('sectorid')}, 0) <> 1 THEN 'other_sector'",
                            f"trim(fueltypeid), {_num('generation')}")}
UNION ALL {_record_outcomes('retail_records', 'stateid', '', ', '.join(['upper(trim(sectorid))', 'trim(sector_name)', *map(_num, ('sales', 'price', 'revenue'))]))}
UNION ALL SELECT 'indicator_wide', file_name,
       CASE WHEN {_indicator_period('period_raw')} IS NULL THEN 'bad_period'
            WHEN {_indicator_period('period_raw')} BETWEEN '2022-01' AND '2024-12' THEN 'kept' ELSE 'out_of_range' END AS outcome, count(*)
FROM indicator_wide GROUP BY ALL"""

QUERIES |= {
    "csv_staging_handoff": CSV_STAGING_HANDOFF_SQL,
}


def _decimal_rounding(sql: str) -> str:
    """Rewrite round(x, d) to round the decimal text of x, halves away from zero.

    DuckDB rounds the binary value of a double, so a mean such as 21.33125 (stored just
    below the half) would round down; the queries round the decimal value it denotes.
    """
    out, i = [], 0
    while True:
        j = sql.find("round(", i)
        if j < 0 or (j > 0 and (sql[j - 1].isalnum() or sql[j - 1] == "_")):
            if j < 0:
                out.append(sql[i:])
                return "".join(out)
            out.append(sql[i:j + 6])
            i = j + 6
            continue
        depth, k, comma = 0, j + 6, None
        while True:
            ch = sql[k]
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                comma = k
            k += 1
        arg, digits = _decimal_rounding(sql[j + 6:comma]), sql[comma + 1:k].strip()
        out.append(sql[i:j])
        out.append(f"CAST(round(CAST(CAST({arg} AS VARCHAR) AS DECIMAL(38, 20)), {digits}) AS DOUBLE)")
        i = k + 1


QUERIES = {name: _decimal_rounding(sql) for name, sql in QUERIES.items()}
