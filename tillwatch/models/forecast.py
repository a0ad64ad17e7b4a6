"""Day-ahead forecast of hourly payment volume per gateway."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_timestamp,
)
from tillwatch.sources.tables import materialize

# Daily volume at which a gateway's own hourly profile and the global profile have equal weight.
_SHRINKAGE_VOLUME = 5000
_MIN_DAYS_FOR_TRIMMING = 5


def forecast_volume(
    payments: DataFrame, cutoff: datetime, half_life_days: float = 14
) -> DataFrame:
    """Forecast the 24 hours starting at `cutoff` from all earlier rows, alongside actual counts.

    Each hour's baseline is an exponentially weighted mean over past days, with a half-life of
    `half_life_days`. The highest and lowest days are trimmed so that a single spike or outage
    cannot distort it. Days with no payments at any gateway are treated as archive gaps and
    skipped. Low-volume gateways have noisy hourly profiles, so their forecasts are shrunk more
    strongly towards the global profile.
    """
    hour_offset = floor(
        micros_between(timestamp_literal(cutoff), "event_timestamp") / to_micros(HOUR)
    )
    volumes = materialize(
        payments.filter(
            col("event_timestamp") < shift_timestamp(timestamp_literal(cutoff), DAY)
        )
        .groupBy(
            "gateway",
            floor(hour_offset / 24).alias("day"),
            pmod(hour_offset, lit(24)).alias("hour"),
        )
        .count()
    )
    baseline = col("typical")
    daily_total = col("daily")
    baselines = _baseline_volumes(
        volumes.filter(col("day") < 0), half_life_days
    ).withColumn("daily", F.sum(baseline).over(Window.partitionBy("gateway")))
    share = coalesce(try_divide(F.sum(baseline), F.sum(daily_total)), lit(0.0))
    hourly_shares = baselines.groupBy("hour").agg(share.alias("share"))
    gateway_weight = daily_total / (daily_total + _SHRINKAGE_VOLUME)
    forecast = gateway_weight * baseline + (1 - gateway_weight) * daily_total * col(
        "share"
    )
    return (
        baselines.join(broadcast(hourly_shares), "hour")
        .join(volumes.filter(col("day") == 0), ["gateway", "hour"], "left")
        .select(
            "gateway",
            shift_timestamp(timestamp_literal(cutoff), HOUR, col("hour")).alias(
                "hour_start"
            ),
            coalesce("count", lit(0)).alias("actual_payments"),
            forecast.alias("forecast_payments"),
        )
    )


def _baseline_volumes(history: DataFrame, half_life_days: float) -> DataFrame:
    """Compute baseline volume per gateway and hour of day since the gateway's first payment."""
    decay = 0.5 ** (1 / half_life_days)
    recency_rank = row_number().over(Window.orderBy(desc("day"))) - 1
    with_age = history.join(
        history.select("day").distinct().withColumn("age", recency_rank), "day"
    )
    count = col("count")
    weight = F.pow(decay, "age").alias("weight")
    hourly_stats = with_age.groupBy("gateway", "hour").agg(
        F.count("*").alias("busy_days"),
        F.sum(weight).alias("busy_weight"),
        F.sum(weight * count).alias("volume"),
        F.max(struct(count, weight)).alias("highest"),
        F.min(struct(count, weight)).alias("lowest"),
    )
    first_seen = with_age.groupBy("gateway").agg(
        F.min(struct("day", "hour", "age")).alias("debut")
    )

    days = col("debut.age") + (col("hour") >= col("debut.hour")).cast("int")
    total_weight = (1 - F.pow(decay, days)) / (1 - decay)
    idle_days = days - col("busy_days")
    idle_day = struct(
        lit(0).cast("long").alias("count"),
        try_divide(total_weight - col("busy_weight"), idle_days).alias("weight"),
    )
    extremes = col("highest"), when(idle_days > 0, idle_day).otherwise(col("lowest"))

    def weighted_mean(excluded: tuple[Column, ...]) -> Column:
        volume = col("volume") - sum(day["count"] * day["weight"] for day in excluded)
        return try_divide(volume, total_weight - sum(day["weight"] for day in excluded))

    baseline = when(days >= _MIN_DAYS_FOR_TRIMMING, weighted_mean(extremes)).otherwise(
        weighted_mean(())
    )
    return (
        first_seen.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(hourly_stats, ["gateway", "hour"], "left")
        .select("gateway", "hour", greatest(baseline, lit(0.0)).alias("typical"))
    )
