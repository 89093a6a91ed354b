"""Sums and ratios that are exact where possible and null where undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

MONEY_TOTAL_TYPE = "decimal(28,2)"


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as decimals so that the total does not depend on row order."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum counts, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0)).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def has_variation(values: Column | str) -> Column:
    """Check whether a group has at least two distinct values; a computed variance may not be exactly 0."""
    return F.min(values) < F.max(values)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, or null if the group is empty or either column is constant."""
    stddev_product = sqrt(var_pop(x) * var_pop(y))
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), stddev_product)
    )


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
