"""Numeric helpers that safely handle nulls, NaNs, infinities and empty tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, stddev_samp, try_divide, when

# Relative tolerance for detecting rounding ties; covers the error of a few float operations.
_FLOAT_TOLERANCE = 4e-15


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places using half-even (banker's) rounding.

    Values within floating-point error of an exact decimal tie are treated as ties, so results
    don't depend on the order of operations.
    """
    scale = 10.0**decimals
    scaled = value * scale
    half = rint(scaled * 2) / 2
    snapped = when(
        F.abs(scaled - half) <= F.abs(scaled) * _FLOAT_TOLERANCE, half
    ).otherwise(scaled)
    return rint(snapped) / scale + 0.0


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return ``numerator / denominator`` rounded half to even, or 0 if ``denominator`` is 0."""
    return coalesce(
        round_half_even(try_divide(numerator, denominator), decimals), lit(0.0)
    )


def sample_std(value: Column) -> Column:
    """Aggregate to the sample standard deviation: exactly 0 if constant, null for a single value."""
    std = stddev_samp(value)
    return when(F.min(value) == F.max(value), std * 0.0).otherwise(std)


def double_sql(value: float) -> str:
    """Format ``value`` as a SQL double expression that round-trips exactly."""
    return f"double('{float(value)!r}')"


def balanced_sql(operator: str, terms: Sequence[str]) -> str:
    """Combine SQL ``terms`` with ``operator`` as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    halves = (balanced_sql(operator, half) for half in (terms[:middle], terms[middle:]))
    return "(" + f" {operator} ".join(halves) + ")"


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL expression that sums ``terms``."""
    return balanced_sql("+", terms)
