"""Gateway trends across windows. The input holds the latest row per window and gateway."""

import math
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tillwatch.conventions import AMBER_RATE, RED_RATE, WINDOW
from tillwatch.functions.times import period_index, shift_timestamp
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS
from tillwatch.operators.ordered import with_history
from tillwatch.operators.slices import daily_slices
from tillwatch.sources.tables import materialize

SPIKE_LOOKBACK_WINDOWS = 6

# Decay factor over one block of windows: small enough that only the previous block contributes.
_DECAY_PER_BLOCK = 1e-250


def volume_spikes(
    metrics: DataFrame,
    min_count: int = 50,
    factor: float = 2,
    lookback_windows: int = SPIKE_LOOKBACK_WINDOWS,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Find windows with at least `min_count` payments and `factor` times the trailing mean.

    The mean covers the preceding `lookback_windows` windows, with missing ones counted as 0. A
    gateway is not evaluated until it has that much history.
    """
    payment_count = col("total_payments")
    prior_total = col("before")
    offset = col("ahead")
    # Explode each count to its own window and the windows that look back on it, avoiding a sort.
    window_totals = (
        metrics.withColumn("ahead", explode(sequence(lit(0), lit(lookback_windows))))
        .groupBy(
            "gateway",
            shift_timestamp("window_start", window, offset).alias("window_start"),
        )
        .agg(
            F.sum(when(offset == 0, payment_count)).alias("total_payments"),
            F.sum(when(offset > 0, payment_count).otherwise(0)).alias("before"),
        )
    )
    first_seen = metrics.groupBy("gateway").agg(F.min("window_start").alias("debut"))
    return (
        window_totals.filter(
            (payment_count >= min_count)
            & (payment_count * lookback_windows >= prior_total * factor)
        )
        .join(first_seen, "gateway")
        .filter(
            col("window_start") >= shift_timestamp("debut", window * lookback_windows)
        )
        .select(
            *GATEWAY_WINDOW_KEYS,
            payment_count,
            (prior_total / lookback_windows).alias("baseline"),
        )
    )


def with_streak(
    windows: DataFrame, keys: list[str], window: timedelta = WINDOW
) -> DataFrame:
    """Add `streak`, an id for each run of consecutive windows within a key (gaps and islands)."""
    slices = daily_slices("window_start")
    numbered = with_history(
        windows, keys, ["window_start"], slices, totals={"streak": lit(1)}
    )
    return numbered.withColumn(
        "streak", period_index("window_start", window) - col("streak")
    )


def find_incidents(
    metrics: DataFrame, red_rate: float = RED_RATE, window: timedelta = WINDOW
) -> DataFrame:
    """Summarise each gateway's runs of consecutive windows at or above `red_rate` as incidents."""
    return (
        with_streak(
            metrics.filter(col("failure_rate") >= red_rate), ["gateway"], window
        )
        .groupBy("gateway", "streak")
        .agg(
            F.min("window_start").alias("incident_start"),
            shift_timestamp(F.max("window_start"), window).alias("incident_end"),
            count("*").alias("windows"),
            F.sum("total_payments").alias("total_payments"),
            F.sum("failed_payments").alias("failed_payments"),
            F.max("failure_rate").alias("peak_failure_rate"),
        )
        .drop("streak")
    )


def compute_failure_correlation(
    metrics: DataFrame, red_rate: float = RED_RATE, min_windows: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of gateways' failure rates over their shared windows.

    Returns one row per gateway pair. The self-join uses one row per gateway and window, never
    payments or revisions, and the pairs are partially aggregated in the task that produces them.
    """

    def select_join_side(side: str) -> DataFrame:
        return metrics.select(
            "window_start",
            col("gateway").alias(f"gateway_{side}"),
            col("failure_rate").alias(side),
        )

    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlation = when(both_vary & (count("*") >= min_windows), F.round(pearson, 8))
    return (
        select_join_side("a")
        .join(select_join_side("b"), "window_start")
        .filter(col("gateway_a") < col("gateway_b"))
        .groupBy("gateway_a", "gateway_b")
        .agg(
            count("*").alias("shared_windows"),
            count_if(least("a", "b") >= red_rate).alias("both_red"),
            correlation.alias("correlation"),
        )
    )


def compute_failure_rate_drift(
    metrics: DataFrame,
    weight: float = 0.2,
    tolerated_rate: Decimal = Decimal(str(AMBER_RATE)),
    alarm_threshold: int = 10,
) -> DataFrame:
    """Compute the exponentially smoothed failure rate (EWMA) and excess failures per window.

    The excess is a CUSUM of failures above `tolerated_rate`, floored at 0. Both recurrences are
    expressed as running sums so that they can be computed in parallel. The CUSUM is the cumulative
    surplus minus its running minimum. The EWMA is a sum of terms scaled by the inverse of their
    decay factor; processing in blocks keeps that scale from overflowing a double.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must be between 0 and 1")
    block_size = math.ceil(math.log(_DECAY_PER_BLOCK, 1 - weight))
    position = col("position")
    decay = col("decay")
    totals = {
        "position": lit(1),
        "surplus": col("failed_payments") - col("total_payments") * lit(tolerated_rate),
    }
    slices = daily_slices("window_start")
    row_weight = when(position == 1, 1.0).otherwise(weight)
    windows = materialize(
        with_history(metrics, ["gateway"], ["window_start"], slices, totals=totals)
        .withColumn("block", floor(position / block_size))
        .withColumn("decay", F.pow(lit(1 - weight), position % block_size))
        .withColumn("term", col("failure_rate") * row_weight / decay)
        .select(*GATEWAY_WINDOW_KEYS, "block", "decay", "term", "surplus")
    )

    block_keys = ["gateway", "block"]
    block_spec = Window.partitionBy("gateway").orderBy("block")
    prior_blocks_spec = block_spec.rowsBetween(Window.unboundedPreceding, -1)
    carry_in = windows.groupBy(*block_keys).agg(
        lag(F.sum("term") * (1 - weight) ** block_size, 1, 0.0)
        .over(block_spec)
        .alias("inherited"),
        F.min(F.min("surplus")).over(prior_blocks_spec).alias("earlier_low"),
    )
    running_spec = Window.partitionBy(*block_keys).orderBy("window_start")
    min_surplus = least(lit(0), "earlier_low", F.min("surplus").over(running_spec))
    decimal_type = DecimalType(28, max(0, -tolerated_rate.as_tuple().exponent))
    drift = windows.join(carry_in, block_keys).select(
        "gateway",
        "window_start",
        (decay * (col("inherited") + F.sum("term").over(running_spec))).alias(
            "smoothed_rate"
        ),
        (col("surplus") - min_surplus).cast(decimal_type).alias("excess_failures"),
    )
    return drift.withColumn("is_drifting", col("excess_failures") >= alarm_threshold)
