"""Data quality metrics for topics: invalid messages, schema drift, lateness and partition skew."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    octet_length,
    struct,
    transform_values,
    try_divide,
    when,
)

from tillwatch.conventions import (
    MAX_DELAY,
    ON_TIME,
    REQUIRED_PAYMENT_FIELDS,
    TRIGGER_INTERVAL,
    WINDOW,
)
from tillwatch.functions import payloads
from tillwatch.functions.measures import any_null, any_of, is_failed_payment
from tillwatch.functions.times import HOUR, to_micros, period_start, shift_timestamp
from tillwatch.operators.percentiles import exact_percentiles
from tillwatch.operators.routing import event_delay_us
from tillwatch.sources.tables import materialize

CANDIDATE_THRESHOLD_SECONDS = (30, 60, 120, 300, 600, 3600)


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames of several topics, adding the topic name as `topic`."""
    tagged = [df.select(lit(name).alias("topic"), "*") for name, df in topics.items()]
    return reduce(DataFrame.unionByName, tagged)


def count_reject_causes(
    events: DataFrame, required_fields: Sequence[str] = REQUIRED_PAYMENT_FIELDS
) -> DataFrame:
    """Count invalid messages by cause: `malformed`, or the list of missing required fields."""
    missing_fields = concat_ws(
        ",", *[when(isnull(name), name) for name in sorted(required_fields)]
    )
    cause = when(col("is_malformed"), "malformed").otherwise(missing_fields)
    causes = (
        events.filter(any_null(required_fields))
        .groupBy(cause.alias("cause"))
        .agg(*_occurrence_agg_exprs())
    )
    # An unpartitioned window is safe: there is at most one row per subset of the required fields.
    share = col("messages") / F.sum("messages").over(Window.partitionBy())
    return causes.select(
        "cause", "messages", share.alias("share"), "first_seen", "last_seen"
    )


def detect_schema_drift(
    messages: DataFrame, declared_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """List each topic's observed top-level fields and JSON types, flagging the declared fields.

    Most messages share a schema, so they are aggregated by schema before it is exploded.
    """
    fields = payloads.parse_variant_map(col("msg_value").cast("string"))
    payload_schema = map_entries(
        transform_values(fields, lambda _, value: payloads.json_type(value))
    )
    is_declared = any_of(
        (col("topic") == topic) & col("field_name").isin(*names)
        for topic, names in declared_fields.items()
    )
    return (
        messages.groupBy("topic", payload_schema.alias("shape"))
        .agg(*_occurrence_agg_exprs())
        .select("*", inline("shape").alias("field_name", "json_type"))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            is_declared.alias("is_declared"),
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_delay_percentiles(
    valid_payments: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Compute exact percentiles of event-to-broker delay per gateway and ingestion hour."""
    return exact_percentiles(
        valid_payments.withColumn("hour_start", period_start("ingest_ts", HOUR)),
        ["gateway", "hour_start"],
        event_delay_us(),
        percents={"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100},
        tallies={
            "payments": lit(True),
            "late_payments": event_delay_us() > to_micros(max_delay),
        },
    )


def sweep_lateness_thresholds(
    valid_payments: DataFrame,
    threshold_seconds: Sequence[int] = CANDIDATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Compute late and on-time counts and the on-time failure rate per gateway and threshold."""
    threshold_aggs = []
    for seconds in threshold_seconds:
        is_on_time = event_delay_us() <= to_micros(timedelta(seconds=seconds))
        failure_rate = try_divide(
            count_if(is_on_time & is_failed_payment()), count_if(is_on_time)
        )
        threshold_aggs.append(
            struct(
                lit(seconds).alias("threshold_seconds"),
                count_if(~is_on_time).alias("late_payments"),
                count_if(is_on_time).alias("kept_payments"),
                failure_rate.alias("kept_failure_rate"),
            )
        )
    per_gateway = valid_payments.groupBy("gateway").agg(
        array(*threshold_aggs).alias("outcomes")
    )
    return per_gateway.select("gateway", inline("outcomes"))


def simulate_watermark_drops(
    routed: DataFrame,
    watermark_delay: timedelta = MAX_DELAY,
    window: timedelta = WINDOW,
    trigger: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count the rows a plain event-time watermark would drop per streaming metric and micro-batch.

    `dropped_if_capped` is the count if event times were capped at ingestion time when advancing
    the watermark. Messages are pre-aggregated by batch and window, and the running maximum only
    processes one row per batch.
    """
    flow = when(col("route") == ON_TIME, "payments").otherwise("dead_letters")
    window_stats = materialize(
        routed.filter(isnotnull("event_timestamp"))
        .groupBy(
            flow.alias("flow"),
            period_start("ingest_ts", trigger).alias("batch_start"),
            shift_timestamp(period_start("event_timestamp", window), window).alias(
                "window_end"
            ),
        )
        .agg(
            count("*").alias("messages"),
            F.max("event_timestamp").alias("newest"),
            F.max(least("event_timestamp", "ingest_ts")).alias("newest_capped"),
        )
    )
    batch_keys = ["flow", "batch_start"]
    prior_batches = (
        Window.partitionBy("flow")
        .orderBy("batch_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = window_stats.groupBy(*batch_keys).agg(
        shift_timestamp(
            F.max(F.max("newest")).over(prior_batches), -watermark_delay
        ).alias("mark"),
        shift_timestamp(
            F.max(F.max("newest_capped")).over(prior_batches), -watermark_delay
        ).alias("capped_mark"),
    )

    def count_dropped(watermark_col: str) -> Column:
        return F.sum(
            when(col("window_end") <= col(watermark_col), col("messages")).otherwise(0)
        )

    drop_counts = count_dropped("mark").alias("dropped"), count_dropped(
        "capped_mark"
    ).alias("dropped_if_capped")
    return (
        window_stats.join(watermarks, batch_keys)
        .groupBy(*batch_keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.max("mark").alias("watermark_ts"),
            *drop_counts
        )
    )


def compute_partition_load(
    messages: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Compute traffic and key skew per topic, partition and ingestion-time window."""
    group_cols = ["topic", "msg_partition", "window_start"]
    per_key = (
        messages.withColumn("window_start", period_start("ingest_ts", window))
        .groupBy(*group_cols, "msg_key")
        .agg(count("*").alias("sent"), F.sum(octet_length("msg_value")).alias("bytes"))
    )
    has_key = isnotnull("msg_key")
    message_count = col("sent")
    return per_key.groupBy(*group_cols).agg(
        F.sum(message_count).alias("messages"),
        coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
        F.sum(when(has_key, 0).otherwise(message_count)).alias("keyless_messages"),
        count_if(has_key).alias("distinct_keys"),
        F.max(when(has_key, message_count).otherwise(0)).alias("top_key_messages"),
    )


def _occurrence_agg_exprs() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    ]
