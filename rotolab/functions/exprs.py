"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column``; nothing runs a job.  The
helpers keep arithmetic exact where the standings depend on exact ties and
keep random draws independent of how the data happens to be partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values carry at most six decimals (AVG has five, innings one), so a sum of
# values scaled by 10**6 as whole numbers is exact and does not depend on the
# order in which partitions are combined.
FIXED_PLACES = 6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column, places: int = FIXED_PLACES) -> Column:
    """Sum of decimal values, computed on scaled whole numbers.

    Float sums vary in the last bits with the order of addition, and a broken
    tie moves standings points; a fixed-point sum does not.
    """
    scale = 10**places
    return F.sum(F.round(col(c) * scale).cast("long")) / F.lit(float(scale))


def whole_units(c: str | Column) -> Column:
    """A decimal value as a whole number of its last place, so that sums and quotients see no float error."""
    return F.round(col(c) * 10**FIXED_PLACES).cast("long")


def half_even_mean(total: Column, n: int, places: int) -> Column:
    """Mean of ``n`` values with ``total`` whole units, rounded half to even.

    A tie is a whole number and a half, which the quotient of two whole numbers gives exactly.
    """
    return F.rint(total / F.lit(float(n * 10 ** (FIXED_PLACES - places)))) / F.lit(float(10**places))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null on a zero or null divisor, also in ANSI mode."""
    return F.try_divide(num, den)


def keyed_uniform(seed: int, *keys: str | Column, salt: int = 0) -> Column:
    """A uniform draw in (0, 1) that depends only on the seed and the keys.

    The 53 high bits of a 64-bit hash of (seed, keys, salt) give the draw, so
    it is the same whichever executor computes the row and however the rows
    are partitioned, and a recomputed task reproduces it exactly.
    """
    h = F.xxhash64(F.lit(seed), *[col(k) for k in keys], F.lit(salt))
    top = F.shiftrightunsigned(h, 11).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(2**53))


def keyed_normal(seed: int, *keys: str | Column, salt: int = 0) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, *keys, salt=2 * salt + 1)
    u2 = keyed_uniform(seed, *keys, salt=2 * salt + 2)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def log_factorial(x: Column) -> Column:
    """ln(x!) for whole x >= 0, as a sum of logs (Spark has no lgamma)."""
    return F.when(x <= 1, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(2), x.cast("int")), F.lit(0.0), lambda acc, j: acc + F.log(j))
    )


def log_rising(r: Column, x: Column) -> Column:
    """ln(Gamma(x + r) / Gamma(r)) for whole x >= 0: the sum of ln(r + j), j < x."""
    return F.when(x <= 0, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(0), x.cast("int") - 1), F.lit(0.0), lambda acc, j: acc + F.log(r + j))
    )


def any_true(cols: Iterable[Column]) -> Column:
    """Logical OR of boolean columns, false when there are none."""
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out
