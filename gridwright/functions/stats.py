"""Statistical column expressions: Pearson r from moments and Student-t p-values.

Spark ships no t distribution. With v = n - 2 degrees of freedom, the two-sided p-value of a
correlation r is the regularized incomplete beta function I_x(v/2, 1/2) at x = 1 - r^2, which is
computed here from its continued fraction. Nothing is subtracted from 1 where p is small, so tiny
values keep their digits. The fraction runs as a higher-order ``aggregate`` over a sequence, a
JVM expression evaluated once per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over pairs where both are non-NULL; NULL if either is constant."""
    xc, yc = _col(x), _col(y)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    den = F.sqrt(sxx * syy)
    r = F.try_divide(sxy, den)
    return F.when(den > 0, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _fraction(a: Column, b: Column, x: Column, steps: Column) -> Column:
    """The continued fraction of the incomplete beta function: x^a (1-x)^b / (a B(a, b)) over it is I_x(a, b)."""
    def term(k: Column) -> Column:
        m = F.floor(k / 2).cast("double")
        odd = -(a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1))
        even = m * (b - m) / ((a + 2 * m - 1) * (a + 2 * m))
        return F.when(k % 2 == 1, odd).otherwise(even) * x

    return F.aggregate(F.sequence(steps, F.lit(1), F.lit(-1)), F.lit(1.0), lambda below, k: 1 + term(k) / below)


def _gamma_ratio(v: Column) -> Column:
    """Gamma((v+1)/2) / Gamma(v/2 + 1), by its asymptotic series 20 steps further up and the recurrence back."""
    z = v / 2 + 20
    series = 1 - 1 / (8 * z) + 1 / (128 * z**2) + 5 / (1024 * z**3) - 21 / (32768 * z**4) - 399 / (262144 * z**5)
    return F.aggregate(F.sequence(F.lit(0), F.lit(19)), series / F.sqrt(z), lambda up, j: up * (v + 2 * j + 2) / (v + 2 * j + 1))


def two_sided_t_p(r: Column | str, n: Column | str) -> Column:
    """Two-sided p-value of correlation r over n pairs (t = r sqrt((n-2)/(1-r^2))).

    NULL when r is NULL or n < 3; 0 when |r| = 1.
    """
    raw = _col(r).cast("double")
    size = F.least(F.abs(raw), F.lit(1.0))
    v = F.when(_col(n) >= 3, _col(n) - 2).cast("double")
    half, x = v / 2, (1 - size) * (1 + size)
    steps = (60 + 5 * F.sqrt(v)).cast("int")
    front = size * F.pow(x, half) * _gamma_ratio(v) / math.sqrt(math.pi)
    # The fraction converges fast on either side of the distribution's bulk, at x or at 1 - x.
    tail = front / _fraction(half, F.lit(0.5), x, steps)
    bulk = 1 - v * front / _fraction(F.lit(0.5), half, size * size, steps)
    p = F.when(x < (half + 1) / (half + 2.5), tail).otherwise(bulk)
    return F.when(raw.isNotNull() & v.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
