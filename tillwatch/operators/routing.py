"""Classify events as accepted, late or invalid. Supports batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.conventions import (
    INVALID_SCHEMA,
    LATE_ARRIVAL,
    MAX_DELAY,
    ON_TIME,
    REQUIRED_PAYMENT_FIELDS,
)
from tillwatch.functions.measures import any_null
from tillwatch.functions.times import to_micros, micros_between


def event_delay_us(reference_ts: Column | str = "ingest_ts") -> Column:
    """Return microseconds from event time to `reference_ts`, negative for future-dated events."""
    return micros_between("event_timestamp", reference_ts)


def effective_event_time(max_future: timedelta | None = None) -> Column:
    """Return the event time, falling back to the ingestion time when it is missing.

    An event time more than `max_future` after ingestion is treated as missing.
    """
    is_within_tolerance = (
        lit(True) if max_future is None else -event_delay_us() <= to_micros(max_future)
    )
    return coalesce(when(is_within_tolerance, col("event_timestamp")), "ingest_ts")


def classify(
    events: DataFrame,
    required_fields: Sequence[str] = REQUIRED_PAYMENT_FIELDS,
    reference_ts: Column | str = "ingest_ts",
    max_delay: timedelta = MAX_DELAY,
    max_future: timedelta | None = None,
) -> DataFrame:
    """Add a `route` column marking each event as invalid, late or on time, checked in that order.

    Lateness is measured against the broker timestamp by default, so downtime and replays do not
    affect routing. If `max_future` is set, events dated further ahead than that are also invalid.
    """
    is_invalid = any_null([*required_fields, "event_timestamp"])
    if max_future is not None:
        is_invalid |= -event_delay_us(reference_ts) > to_micros(max_future)
    route = when(is_invalid, INVALID_SCHEMA).when(
        event_delay_us(reference_ts) > to_micros(max_delay), LATE_ARRIVAL
    )
    return events.withColumn("route", route.otherwise(ON_TIME))


def accepted(routed: DataFrame) -> DataFrame:
    """Return the classified events that are valid and on time."""
    return routed.filter(col("route") == ON_TIME).drop("route")


def rejected(routed: DataFrame) -> DataFrame:
    """Return the classified events that are invalid or late, with `route` renamed to `reason`."""
    return routed.filter(col("route") != ON_TIME).withColumnRenamed("route", "reason")


def split_valid(
    events: DataFrame, required_fields: Sequence[str] = REQUIRED_PAYMENT_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split events into (valid, invalid) by null-checking required fields. Empty strings pass."""
    is_incomplete = any_null(required_fields)
    return events.filter(~is_incomplete), events.filter(is_incomplete)


def split_late(
    valid_events: DataFrame,
    reference_ts: Column | str = "ingest_ts",
    max_delay: timedelta = MAX_DELAY,
) -> tuple[DataFrame, DataFrame]:
    """Split valid events into (on time, late). A delay of exactly `max_delay` is on time."""
    is_late = event_delay_us(reference_ts) > to_micros(max_delay)
    return valid_events.filter(~is_late), valid_events.filter(is_late)


def filter_future_dated(
    valid_events: DataFrame, max_future: timedelta = MAX_DELAY
) -> DataFrame:
    """Return events dated more than `max_future` after ingestion, with the gap as `lead_us`."""
    return valid_events.withColumn("lead_us", -event_delay_us()).filter(
        col("lead_us") > to_micros(max_future)
    )
