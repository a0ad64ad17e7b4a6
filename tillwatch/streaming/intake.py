"""Parse and classify message streams, using a watermark that producers cannot affect.

An event-time watermark depends on producer clocks: one payment dated next year would close every
window, and all subsequent valid payments would be dropped. The watermark therefore trails the
broker timestamp by `max_delay`. No accepted event can be older than that, so it is also a valid
lower bound on event time, and state is evicted by comparing event time against it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tillwatch.conventions import MAX_DELAY, REQUIRED_PAYMENT_FIELDS
from tillwatch.functions.times import format_interval
from tillwatch.operators import routing
from tillwatch.operators.parsing import parse_orders, parse_payments
from tillwatch.schemas import ORDER_FIELDS


@dataclass(frozen=True)
class Intake:
    """Routing and watermark settings for a live stream.

    `partition_lag` is how far, in broker time, consumption of one topic partition may lag behind
    another. State is retained that much longer. Increase it when limiting the micro-batch size.
    """

    max_delay: timedelta = MAX_DELAY
    max_future: timedelta | None = None
    partition_lag: timedelta = timedelta(seconds=10)

    def __post_init__(self) -> None:
        # Spark drops rows exactly at the watermark, but a delay of exactly `max_delay` is on time.
        if self.partition_lag < timedelta(milliseconds=1):
            raise ValueError("partition_lag must be at least a millisecond")

    @property
    def allowance(self) -> timedelta:
        """The watermark delay: how far an accepted event can lag the latest arrival read so far."""
        return self.max_delay + self.partition_lag

    def routed_payments(
        self, messages: DataFrame, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse payment messages and add a `route` column."""
        return self.classified(parse_payments(self.clocked(messages), fields))

    def routed_orders(self, messages: DataFrame) -> DataFrame:
        """Parse order messages and add a `route` column. All order fields are required."""
        return self.classified(parse_orders(self.clocked(messages)), ORDER_FIELDS)

    def clocked(self, messages: DataFrame) -> DataFrame:
        """Set the watermark on `ingest_ts`, so every message advances it regardless of payload."""
        return messages.withWatermark("ingest_ts", format_interval(self.allowance))

    def classified(
        self,
        events: DataFrame,
        required_fields: Sequence[str] = REQUIRED_PAYMENT_FIELDS,
        clock: str = "ingest_ts",
    ) -> DataFrame:
        """Add a `route` column to parsed events, measuring lateness against the `clock` column."""
        return routing.classify(
            events, required_fields, clock, self.max_delay, self.max_future
        )


def on_time_events(routed: DataFrame) -> DataFrame:
    """Return the accepted events, ready for windows, sessions and joins on `event_timestamp`.

    Stateful operators compare the watermark with the column that carries its metadata. That
    metadata is moved to `event_timestamp`, while the broker timestamp still advances the watermark.
    """
    watermark_metadata = routed.schema["ingest_ts"].metadata
    events = routing.accepted(routed)
    return events.withMetadata("event_timestamp", watermark_metadata).drop("ingest_ts")
