"""Message delivery diagnostics: key consistency, ordering and redeliveries.

Use these metrics to validate the streaming jobs' assumptions and tune their thresholds.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
)

from tillwatch.conventions import ARRIVAL_ORDER
from tillwatch.functions.times import HOUR, to_micros, micros_between, period_start
from tillwatch.operators.ordered import with_history
from tillwatch.operators.slices import balanced_slices, slices_by
from tillwatch.sources.tables import materialize

CANDIDATE_DEDUP_TTL_SECONDS = (1, 10, 60, 120, 300, 3600)

_OFFSETS_PER_SLICE = 200_000


def audit_message_keys(events: DataFrame, id_field: str) -> DataFrame:
    """Count message keys that are missing or differ from the payload id, per ingestion hour.

    A topic guarantees order only within a partition, so ids that span several partitions
    (`scattered_ids`) have no ordering guarantee. Messages with a null id are excluded.
    """
    is_miskeyed = col("msg_key") != col(id_field).cast("binary")
    stats_per_id = (
        events.filter(isnotnull(id_field))
        .groupBy(period_start("ingest_ts", HOUR).alias("hour_start"), id_field)
        .agg(
            count("*").alias("messages"),
            count_if(isnull("msg_key")).alias("keyless_messages"),
            count_if(is_miskeyed).alias("miskeyed_messages"),
            (F.min("msg_partition") != F.max("msg_partition")).alias("is_scattered"),
        )
    )
    count_cols = ("messages", "keyless_messages", "miskeyed_messages")
    return stats_per_id.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        count("*").alias("ids"),
        count_if("is_scattered").alias("scattered_ids"),
    )


def measure_out_of_order_arrivals(messages: DataFrame) -> DataFrame:
    """Measure how often and how much `ingest_ts` decreases between offsets, per topic partition.

    A watermark on broker time needs at least that much delay; see `Intake.partition_lag`.
    """
    keys = ["topic", "msg_partition"]
    slices = slices_by(floor(col("msg_offset") / _OFFSETS_PER_SLICE))
    arrivals = messages.select(*keys, "msg_offset", "ingest_ts")
    regression_us = greatest(micros_between("ingest_ts", "previous.ingest_ts"), lit(0))
    return (
        with_history(arrivals, keys, ["msg_offset"], slices, previous=["ingest_ts"])
        .groupBy(*keys)
        .agg(
            count("*").alias("messages"),
            count_if(regression_us > 0).alias("steps_back"),
            F.max(regression_us).alias("max_step_back_us"),
        )
    )


def sweep_dedup_ttl(
    payments: DataFrame, ttl_seconds: Sequence[int] = CANDIDATE_DEDUP_TTL_SECONDS
) -> DataFrame:
    """Count redeliveries that streaming deduplication would catch or miss, per gateway and TTL."""
    arrivals = materialize(payments.select("event_id", "gateway", *ARRIVAL_ORDER))
    slices = balanced_slices(arrivals, ["event_id"], ARRIVAL_ORDER)
    ttl_us = col("memory_seconds").cast("long") * to_micros(timedelta(seconds=1))
    is_within_ttl = micros_between("previous.ingest_ts", "ingest_ts") <= ttl_us
    return (
        with_history(
            arrivals, ["event_id"], ARRIVAL_ORDER, slices, previous=["ingest_ts"]
        )
        .filter(isnotnull("previous"))
        .withColumn("memory_seconds", explode(lit(list(ttl_seconds))))
        .groupBy("gateway", "memory_seconds")
        .agg(
            count_if(is_within_ttl).alias("caught"),
            count_if(~is_within_ttl).alias("missed"),
        )
    )
