"""Scalar column helpers. Everything here is a built-in expression, so it stays
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, which would poison max and avg."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def epoch_seconds(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a naive timestamp, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), c)


def time_bucket(col: str | Column, seconds: int) -> Column:
    """Index of the fixed-width time bucket holding a naive timestamp."""
    return F.floor(epoch_seconds(col) / F.lit(seconds)).cast("long")


def round_half_even(col: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even, as 100 * x rounded to an integer."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, with 0 for a zero or missing denominator (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, NULL for a zero or missing denominator."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def finite_or_zero(col: str | Column) -> Column:
    """NULL, NaN and infinities become 0."""
    c = F.col(col) if isinstance(col, str) else col
    bad = c.isNull() | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def level_rank(level: Column) -> Column:
    """GREEN 0, YELLOW 1, RED 2."""
    return F.when(level == "RED", 2).when(level == "YELLOW", 1).otherwise(0)


def rank_level(rank: Column) -> Column:
    return F.when(rank >= 2, "RED").when(rank == 1, "YELLOW").otherwise("GREEN")
