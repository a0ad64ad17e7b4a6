"""Explicit schemas for messages, events and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
COUNT = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_SCHEMA = schema_of(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    ingest_ts=TIMESTAMP,
)

PAYMENT_SCHEMA = schema_of(
    event_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    payment_id=STRING,
    order_id=STRING,
    amount=MONEY,
    currency=STRING,
    gateway=STRING,
    status=STRING,
    failure_reason=STRING,
)

ORDER_SCHEMA = schema_of(
    event_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    order_id=STRING,
    customer_id=STRING,
    amount=MONEY,
    currency=STRING,
    items_count=IntegerType(),
)

DEAD_LETTER_SCHEMA = StructType([StructField("reason", STRING), *PAYMENT_SCHEMA])

GATEWAY_LOG_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    gateway=STRING,
    total_payments=COUNT,
    successful_payments=COUNT,
    failed_payments=COUNT,
    total_amount=DoubleType(),
    avg_amount=DoubleType(),
    failure_rate=DoubleType(),
    loaded_at=TIMESTAMP,
)

DEAD_LETTER_LOG_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    reason=STRING,
    event_count=COUNT,
    loaded_at=TIMESTAMP,
)

PAYMENT_FIELDS = tuple(PAYMENT_SCHEMA.names)
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)
