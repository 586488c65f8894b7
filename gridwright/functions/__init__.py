"""Column expressions used throughout the warehouse.

All functions return ``pyspark.sql.Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from gridwright.functions.columns import (
    api_period,
    fuel_attributes,
    indicator_period,
    is_plain_number,
    month_name,
    period_parts,
    quarter_label,
    round_half_away,
    safe_ratio,
    significance_label,
    status_is_success,
    to_number,
    whole_number_int,
)
from gridwright.functions.stats import pearson_r, two_sided_t_p

__all__ = [
    "api_period",
    "fuel_attributes",
    "indicator_period",
    "is_plain_number",
    "month_name",
    "period_parts",
    "quarter_label",
    "round_half_away",
    "safe_ratio",
    "significance_label",
    "status_is_success",
    "to_number",
    "whole_number_int",
    "pearson_r",
    "two_sided_t_p",
]
