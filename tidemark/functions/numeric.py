"""Arithmetic with IEEE results where Spark would give null or raise.

Spark returns null for ``ln(0)`` and raises (ANSI) or returns null for a
division by zero. Features need the IEEE values instead: ``-inf`` and ``NaN``
for logarithms, signed infinities and ``NaN`` for division. The expressions
behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def null_double() -> Column:
    return F.lit(None).cast("double")


def ieee_ln(x: Column) -> Column:
    """Natural log: ``ln(0) = -inf``, negative gives NaN, NaN stays NaN, null stays null."""
    return (
        F.when(x.isNull(), null_double())
        .when(F.isnan(x), F.lit(NAN))
        .when(x > 0, F.ln(x))
        .when(x == 0, F.lit(-INF))
        .otherwise(F.lit(NAN))
    )


def ieee_divide(x: Column, y: Column) -> Column:
    """``x / y`` in IEEE arithmetic: a zero divisor gives a signed infinity, or NaN for ``0 / 0``."""
    # pow(+-0.0, -1) is +-inf, so x * pow(y, -1) carries the IEEE sign rules.
    return (
        F.when(x.isNull() | y.isNull(), null_double())
        .when(y == 0, x * F.pow(y, F.lit(-1.0)))
        .otherwise(x / y)
    )


def is_finite(x: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def finite_or_null(x: Column) -> Column:
    """The value when finite, else null."""
    return F.when(is_finite(x), x)


def nan_to_null(x: Column) -> Column:
    """Turn NaN into null, keep everything else."""
    return F.when(~F.isnan(x), x)
