"""Rounding and normal-distribution expressions.

Spark SQL has no ``erf`` and its ``round`` on doubles differs from exact
decimal rounding on ties, so ratios of counts are rounded half up in
integer arithmetic, and the normal tail uses Hart's rational approximation
as published by G. West, "Better approximations to cumulative normal
functions" (2005).  Everything stays a Catalyst expression.
"""

from __future__ import annotations

import math
import statistics

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's approximation of the standard normal tail, |x| < 7.07106781186547:
# numerator and denominator coefficients, highest power first.
HART_NUMERATOR = (
    0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
HART_DENOMINATOR = (
    0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
# Below this |x| the rational form applies; above it a continued fraction.
HART_CUTOFF = 7.07106781186547
# sqrt(2 * pi), used by the continued-fraction branch.
SQRT_TWO_PI = 2.506628274631


def _horner(x: Column, coefficients) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_tail(x: Column) -> Column:
    """P(Z > |x|) for a standard normal Z, as a double expression."""
    a = F.abs(x.cast("double"))
    dens = F.exp(-a * a / 2.0)
    rational = dens * _horner(a, HART_NUMERATOR) / _horner(a, HART_DENOMINATOR)
    cf = a + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    continued = dens / cf / SQRT_TWO_PI
    return F.when(a < HART_CUTOFF, rational).when(a <= 37.0, continued).otherwise(F.lit(0.0))


def two_sided_p(z: Column) -> Column:
    """Two-sided p-value 2 * (1 - F(|z|))."""
    return F.lit(2.0) * normal_tail(z)


def critical_value(level: float) -> float:
    """Standard normal quantile at 1 - (1 - level) / 2; one constant per job."""
    if not 0.0 < level < 1.0:
        raise ValueError(f"confidence level must lie in (0, 1), got {level}")
    return statistics.NormalDist().inv_cdf(1.0 - (1.0 - level) / 2.0)


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """scale * num / den for non-negative integer counts, rounded half up to
    ``places`` decimals on the exact ratio; NULL when den is 0 or NULL."""
    k = (10 ** places) * scale
    n = num.cast("long")
    d = den.cast("long")
    q = (n * F.lit(2 * k) + d).cast("long")
    quotient = F.call_function("div", q, F.when(d > 0, d * 2))
    return F.when(d > 0, quotient.cast("double") / F.lit(float(10 ** places)))


def rate(num: Column, den: Column) -> Column:
    """Unrounded num / den, 0 when den is 0."""
    return F.when(den.cast("double") == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def chi_square_tail(x: Column, freedom: Column) -> Column:
    """Chance that a chi-square variable with ``freedom`` (1 or more) degrees
    of freedom is at least ``x``.

    For whole degrees the tail is a finite sum.  Each term follows from the
    logarithm of the one before, so large values neither overflow nor vanish.
    """
    half = x / 2.0
    odd = freedom % 2 == 1
    # Log of the first term: exp(-h) for even degrees, exp(-h) * sqrt(h) / gamma(3/2) for odd ones.
    first = F.when(odd, F.log(half) / 2.0 - math.log(math.gamma(1.5))).otherwise(F.lit(0.0)) - half
    start = F.when(odd, two_sided_p(F.sqrt(x))).otherwise(F.lit(0.0))
    terms = F.floor(freedom / 2).cast("int")
    summed = F.aggregate(
        F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>")),
        F.struct(first.alias("log"), start.alias("sum")),
        lambda acc, k: F.struct(
            (acc["log"] + F.log(half / (k + F.when(odd, 0.5).otherwise(0.0)))).alias("log"),
            (acc["sum"] + F.exp(acc["log"])).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )
    return F.when(x <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), summed))
