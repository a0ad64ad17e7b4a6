"""Predicates and aggregates that define the payment metrics."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tillwatch.conventions import (
    AMBER,
    AMBER_RATE,
    FAILURE,
    GREEN,
    RED,
    RED_RATE,
    SUCCESS,
)
from tillwatch.schemas import MONEY, MONEY_TOTAL


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def succeeded() -> Column:
    """Return whether a payment's status is exactly `success`."""
    return col("status") == SUCCESS


def is_failed_payment() -> Column:
    """Return whether a payment's status is exactly `failure`. A timeout is not a failure."""
    return col("status") == FAILURE


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount; the inverse of `to_cents`."""
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)


def health_level(
    failure_rate: Column,
    amber_threshold: float = AMBER_RATE,
    red_threshold: float = RED_RATE,
) -> Column:
    """Classify a failure rate as green, amber or red; thresholds are inclusive lower bounds."""
    return (
        when(failure_rate >= red_threshold, RED)
        .when(failure_rate >= amber_threshold, AMBER)
        .otherwise(GREEN)
    )
