"""Current and historical dashboard views, built from the revision logs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.conventions import (
    AMBER,
    AMBER_RATE,
    DASHBOARD_LOOKBACK,
    DASHBOARD_REFRESH,
    GATEWAYS,
    RED,
    RED_RATE,
    REJECT_REASONS,
)
from tillwatch.functions.measures import health_level
from tillwatch.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    period_start,
    shift_timestamp,
)
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS, get_latest_revisions


def max_timestamp_subquery(
    df: DataFrame, column: str = "loaded_at", less: timedelta = timedelta(0)
) -> Column:
    """Return a scalar subquery for the maximum of a timestamp column minus the duration `less`.

    Spark pushes comparisons with it down to scans, but only if no other expression wraps it.
    """
    return df.agg(shift_timestamp(F.max(column), -less)).scalar()


def filter_recent_windows(
    windows: DataFrame,
    as_of: datetime | Column | None = None,
    lookback: timedelta = DASHBOARD_LOOKBACK,
) -> DataFrame:
    """Keep windows starting at or after `as_of - lookback`; `as_of` defaults to the last load."""
    if as_of is None:
        return windows.filter(
            col("window_start") >= max_timestamp_subquery(windows, less=lookback)
        )
    return windows.filter(
        col("window_start") >= shift_timestamp(timestamp_literal(as_of), -lookback)
    )


def pivot_to_series(
    metrics: DataFrame, label_col: str, labels: Sequence[str], measure: str
) -> DataFrame:
    """Pivot to one row per window, in time order, and one column per label; gaps are null, not 0."""
    columns = [
        F.max(when(col(label_col) == name, col(measure))).alias(name) for name in labels
    ]
    return metrics.groupBy("window_start").agg(*columns).orderBy("window_start")


def build_panel(
    revision_log: DataFrame,
    measure: str,
    as_of: datetime | Column | None = None,
    label_col: str = "gateway",
    labels: Sequence[str] = GATEWAYS,
    lookback: timedelta = DASHBOARD_LOOKBACK,
) -> DataFrame:
    """Return a measure's latest values for recent windows; `as_of` defaults to the last load."""
    recent = filter_recent_windows(revision_log, as_of, lookback)
    return pivot_to_series(
        get_latest_revisions(recent, ["window_start", label_col]),
        label_col,
        labels,
        measure,
    )


def gateway_health(
    metrics: DataFrame, amber_rate: float = AMBER_RATE, red_rate: float = RED_RATE
) -> DataFrame:
    """Return each window's volume, failure rate and health `level`, with no minimum volume."""
    level = health_level(col("failure_rate"), amber_rate, red_rate)
    return metrics.select(
        *GATEWAY_WINDOW_KEYS, "total_payments", "failure_rate", level.alias("level")
    )


def replay_refreshes(
    revision_log: DataFrame,
    refresh_interval: timedelta = DASHBOARD_REFRESH,
    lookback: timedelta = DASHBOARD_LOOKBACK,
) -> DataFrame:
    """Reconstruct the revision of each window shown at each refresh, and flag final revisions."""
    revision = struct("loaded_at", "total_payments", "total_amount", "failure_rate")
    refresh_times = [
        shift_timestamp("window_start", refresh_interval, n + 1)
        for n in range(lookback // refresh_interval)
    ]
    snapshots = [
        struct(
            refresh_ts.alias("refresh_ts"),
            F.max(when(col("loaded_at") <= refresh_ts, revision)).alias("shown"),
        )
        for refresh_ts in refresh_times
    ]
    return (
        revision_log.groupBy(*GATEWAY_WINDOW_KEYS)
        .agg(
            array(*snapshots).alias("views"), F.max("loaded_at").alias("last_loaded_at")
        )
        .select(*GATEWAY_WINDOW_KEYS, "last_loaded_at", inline("views"))
        .filter(
            isnotnull("shown")
            & (col("refresh_ts") <= max_timestamp_subquery(revision_log))
        )
        .select(
            "refresh_ts",
            *GATEWAY_WINDOW_KEYS,
            "shown.total_payments",
            "shown.total_amount",
            "shown.failure_rate",
            "shown.loaded_at",
            (col("shown.loaded_at") == col("last_loaded_at")).alias("is_final"),
        )
    )


def rejected_share(
    gateway_metrics: DataFrame, dead_letter_metrics: DataFrame
) -> DataFrame:
    """Compute accepted and rejected payment counts and the rejected share per window."""
    accepted = gateway_metrics.select(
        "window_start", col("total_payments").alias("accepted")
    )
    rejected = dead_letter_metrics.select(
        "window_start",
        *[
            when(col("reason") == r, col("event_count")).alias(r)
            for r in REJECT_REASONS
        ],
    )
    sums = [coalesce(F.sum(n), lit(0)).alias(n) for n in ("accepted", *REJECT_REASONS)]
    combined = accepted.unionByName(rejected, allowMissingColumns=True)
    rejected_count = sum(col(reason) for reason in REJECT_REASONS)
    share = try_divide(rejected_count, rejected_count + col("accepted"))
    return (
        combined.groupBy("window_start").agg(*sums).withColumn("rejected_share", share)
    )


def rollup(metrics: DataFrame) -> DataFrame:
    """Roll up window metrics by UTC hour and day. Rates are recomputed from sums, not averaged."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("window_start", duration).alias("period_start"),
        )
        for grain, duration in (("hour", HOUR), ("day", DAY))
    ]
    level = health_level(col("failure_rate"))
    sum_cols = (
        "total_payments",
        "successful_payments",
        "failed_payments",
        "total_amount",
    )
    return (
        metrics.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "gateway")
        .agg(
            count("*").alias("windows"),
            count_if(level == AMBER).alias("amber_windows"),
            count_if(level == RED).alias("red_windows"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .withColumn("avg_amount", try_divide("total_amount", "total_payments"))
        .withColumn("failure_rate", try_divide("failed_payments", "total_payments"))
    )
