"""Scalar column expressions: number and period parsing, labels, lookups and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridwright.config import FUEL_DEFAULT, FUEL_MAP

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_NUMBER), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Trimmed plain decimal text as DOUBLE; anything else (markers, separators, NaN) is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def whole_number_int(c: Column | str) -> Column:
    """Numeric text read as a number and kept as INT only when it is whole ('1.0' -> 1)."""
    t = F.trim(_col(c))
    v = F.when(t.rlike(PLAIN_NUMBER), t).try_cast("double")
    return F.when((v % 1 == 0) & (F.abs(v) < 2147483648.0), v.cast("int"))


def _month_text(year: Column, month: Column) -> Column:
    return F.concat(year, F.lit("-"), F.lpad(month, 2, "0"))


def api_period(c: Column | str) -> Column:
    """API period text: trimmed 'YYYY-MM' or 'YYYY-M' with month 1-12 -> 'YYYY-MM', else NULL."""
    t = F.trim(_col(c))
    month = F.regexp_extract(t, r"^[0-9]{4}-([0-9]{1,2})$", 1)
    ok = month.try_cast("int").between(1, 12)
    return F.when(ok, _month_text(F.substring(t, 1, 4), month))


def indicator_period(c: Column | str) -> Column:
    """Indicator-file period text to 'YYYY-MM'.

    'YYYYMm' / 'YYYYMmm' (month 1-12) -> 'YYYY-MM'; a valid 'YYYY-MM' is kept;
    'YYYY' or 'YYYY.0' (annual) -> 'YYYY-01'; anything else is NULL.
    """
    t = F.trim(_col(c))
    monthly = r"^([0-9]{4})M([0-9]{1,2})$"
    dashed = r"^([0-9]{4})-([0-9]{2})$"
    annual = r"^([0-9]{4})(\.0)?$"
    m_month = F.regexp_extract(t, monthly, 2).try_cast("int")
    d_month = F.regexp_extract(t, dashed, 2).try_cast("int")
    return (
        F.when(t.rlike(monthly) & m_month.between(1, 12),
               _month_text(F.regexp_extract(t, monthly, 1), F.regexp_extract(t, monthly, 2)))
        .when(t.rlike(dashed) & d_month.between(1, 12), t)
        .when(t.rlike(annual), F.concat(F.regexp_extract(t, annual, 1), F.lit("-01")))
    )


def period_parts(period: Column | str) -> dict[str, Column]:
    """Year, month and quarter of a 'YYYY-MM' period column."""
    p = _col(period)
    year = F.substring(p, 1, 4).try_cast("int")
    month = F.substring(p, 6, 2).try_cast("int")
    quarter = ((month - 1) / 3).cast("int") + 1
    return {"year": year, "month": month, "quarter": quarter}


def month_name(period: Column | str) -> Column:
    """English month name ('January') of a 'YYYY-MM' period."""
    return F.date_format(F.try_to_date(F.concat(_col(period), F.lit("-01")), "yyyy-MM-dd"), "MMMM")


def quarter_label(year: Column | str, quarter: Column | str, style: str = "YYYYQn") -> Column:
    """Quarter label in one of the styles 'Qn', 'YYYYQn' or 'YYYY-Qn'."""
    y, q = _col(year).cast("string"), _col(quarter).cast("string")
    if style == "Qn":
        return F.concat(F.lit("Q"), q)
    if style == "YYYYQn":
        return F.concat(y, F.lit("Q"), q)
    if style == "YYYY-Qn":
        return F.concat(y, F.lit("-Q"), q)
    raise ValueError(f"unknown quarter label style {style!r}")


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to `digits` decimals, halves away from zero."""
    return F.round(_col(c), digits)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to `digits` decimals, halves to the even neighbour (banker's rounding)."""
    return F.bround(_col(c), digits)


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """scale * num / den, NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(_col(num) * F.lit(scale), _col(den))


def status_is_success(c: Column | str) -> Column:
    """A fetch status counts as success when it reads 'success' trimmed, in any case."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("success"), F.lit(False))


def fuel_attributes(code: Column | str, fuel_map: dict | None = None) -> dict[str, Column]:
    """Fuel name, category and renewable flag of a fuel code; unknown codes are Other/Other/false."""
    fuel_map = FUEL_MAP if fuel_map is None else fuel_map
    c = _col(code)
    name = cat = ren = None
    for k, (n, g, r) in fuel_map.items():
        name = (F.when(c == k, F.lit(n)) if name is None else name.when(c == k, F.lit(n)))
        cat = (F.when(c == k, F.lit(g)) if cat is None else cat.when(c == k, F.lit(g)))
        ren = (F.when(c == k, F.lit(r)) if ren is None else ren.when(c == k, F.lit(r)))
    dn, dg, dr = FUEL_DEFAULT
    return {
        "fuel_name": name.otherwise(F.lit(dn)),
        "fuel_category": cat.otherwise(F.lit(dg)),
        "is_renewable": ren.otherwise(F.lit(dr)),
    }


def significance_label(p: Column | str) -> Column:
    """Stars for a p-value: '***' < .001, '**' < .01, '*' < .05, else 'ns'; NULL stays NULL."""
    pc = _col(p)
    return (F.when(pc.isNull(), F.lit(None).cast("string"))
            .when(pc < 0.001, "***").when(pc < 0.01, "**").when(pc < 0.05, "*")
            .otherwise("ns"))


def period_label(period: Column | str, style: str) -> Column:
    """Label of a 'YYYY-MM' period: 'YYYYMmm' (2022M01), 'Qn', 'YYYYQn' or 'YYYY-Qn'."""
    parts = period_parts(period)
    if style == "YYYYMmm":
        p = _col(period)
        return F.concat(F.substring(p, 1, 4), F.lit("M"), F.substring(p, 6, 2))
    return quarter_label(parts["year"], parts["quarter"], style)


def map_lookup(c: Column | str, mapping: dict, default: object | None = None) -> Column:
    """Look a value up in a fixed mapping (a literal map); unmapped values get `default`."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    found = F.try_element_at(m, _col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def rowwise_max_abs(cols: list[str]) -> Column:
    """Largest absolute value across columns (NULLs skipped; NULL when all are NULL)."""
    return F.greatest(*[F.abs(F.col(c)) for c in cols])


def rowwise_count_above(cols: list[str], threshold: float) -> Column:
    """Number of columns whose absolute value exceeds `threshold`."""
    return sum(F.coalesce((F.abs(F.col(c)) > threshold).cast("int"), F.lit(0)) for c in cols)


def direction_label(r: Column | str) -> Column:
    """'negative' when r < 0, else 'positive'."""
    return F.when(_col(r) < 0, F.lit("negative")).otherwise(F.lit("positive"))
