"""Fixed members of the warehouse: countries, sectors, fuels, routes and the period range.

These values define the warehouse configuration.  They are parameters of the jobs
(every job accepts overrides), collected here so the whole warehouse agrees on them.
"""

from __future__ import annotations

from typing import NamedTuple

# Analysis window of the warehouse, inclusive, as YYYY-MM.
PERIOD_START = "2022-01"
PERIOD_END = "2024-12"


class Country(NamedTuple):
    """A member of the country dimension, and its column in the wide indicator files."""

    country_id: int
    country_code: str
    country_name: str
    region: str
    income_group: str
    column: str


COUNTRIES = [
    Country(1, "US", "United States", "North America", "High", "united_states"),
    Country(2, "CN", "China", "Asia Pacific", "Upper-Middle", "china"),
    Country(3, "DE", "Germany", "Europe", "High", "germany"),
    Country(4, "JP", "Japan", "Asia Pacific", "High", "japan"),
    Country(5, "IN", "India", "Asia Pacific", "Lower-Middle", "india"),
    Country(6, "GB", "United Kingdom", "Europe", "High", "united_kingdom"),
    Country(7, "FR", "France", "Europe", "High", "france"),
    Country(8, "BR", "Brazil", "South America", "Upper-Middle", "brazil"),
]
TARGET_COUNTRIES = [(c.country_name, c.country_code, c.column) for c in COUNTRIES]
COUNTRY_REGION = {c.country_code: c.region for c in COUNTRIES}
COUNTRY_INCOME = {c.country_code: c.income_group for c in COUNTRIES}
UNKNOWN_MEMBER = "Unknown"

# The five-country group used by the rank-correlation test.
G7_CODES = ["US", "DE", "JP", "GB", "FR"]

# Retail sectors of the sector dimension: ALL is a stored total beside its parts.
SECTORS = [
    ("ALL", "All Sectors"),
    ("RES", "Residential"),
    ("COM", "Commercial"),
    ("IND", "Industrial"),
]
TOTAL_SECTOR = "ALL"


class FuelType(NamedTuple):
    """A member of the fuel dimension."""

    fuel_id: int
    fuel_type_id: str
    fuel_name: str
    fuel_category: str
    is_renewable: bool


FUEL_TYPES = [
    FuelType(1, "COL", "Coal", "Fossil", False),
    FuelType(2, "NG", "Natural Gas", "Fossil", False),
    FuelType(3, "NUC", "Nuclear", "Nuclear", False),
    FuelType(4, "WND", "Wind", "Renewable", True),
    FuelType(5, "SUN", "Solar", "Renewable", True),
    FuelType(6, "HYC", "Hydroelectric", "Renewable", True),
    FuelType(7, "GEO", "Geothermal", "Renewable", True),
    FuelType(8, "OTH", "Other", "Other", False),
]
# Unknown codes are Other/Other/false.
FUEL_MAP = {f.fuel_type_id: (f.fuel_name, f.fuel_category, f.is_renewable) for f in FUEL_TYPES}
FUEL_DEFAULT = ("Other", "Other", False)

# Generation records come from the utility producer sector only.
UTILITY_SECTOR = 1

# API routes of the two staged record families.
ROUTE_RETAIL = "electricity/retail-sales"
ROUTE_GENERATION = "electricity/electric-power-operational-data"

# Records that the API returns with one request of the saved pages.
PAGE_SIZE = 25

# Indicator files: indicator tag -> fact column.
INDICATORS = {
    "cpi": "cpi_pct_yoy",
    "industrial": "industrial_prod_usd",
    "exchange_rate": "exchange_rate_lcu_usd",
    "unemployment": "unemployment_rate",
    "gdp": "gdp_current_usd_mn",
}

# Macro measures of the indicator fact, in column order.
MACRO_MEASURES = [
    "cpi_pct_yoy",
    "industrial_prod_usd",
    "exchange_rate_lcu_usd",
    "unemployment_rate",
    "gdp_current_usd_mn",
]

# Field names of API data records as written in the page JSON, with the staged column name.
GENERATION_FIELDS = [
    ("period", "period"),
    ("location", "location"),
    ("stateDescription", "state_description"),
    ("sectorid", "sectorid"),
    ("sectorDescription", "sector_description"),
    ("fueltypeid", "fueltypeid"),
    ("fuelTypeDescription", "fuel_type_description"),
    ("generation", "generation"),
    ("generation-units", "generation_units"),
]
RETAIL_FIELDS = [
    ("period", "period"),
    ("stateid", "stateid"),
    ("stateDescription", "state_description"),
    ("sectorid", "sectorid"),
    ("sectorName", "sector_name"),
    ("price", "price"),
    ("revenue", "revenue"),
    ("sales", "sales"),
    ("price-units", "price_units"),
    ("revenue-units", "revenue_units"),
    ("sales-units", "sales_units"),
]

# Raw input tables of the warehouse.
RAW_TABLES = [
    "generation_records",
    "retail_records",
    "fetch_runs",
    "api_pages",
    "indicator_wide",
    "workbook_files",
    "sheet_cells",
    "country_members",
]
