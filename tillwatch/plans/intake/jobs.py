"""Jobs that parse and route raw messages."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.conventions import REQUIRED_PAYMENT_FIELDS
from tillwatch.operators import dead_letters, parsing, repair, routing
from tillwatch.schemas import ORDER_FIELDS, PAYMENT_FIELDS
from tillwatch.sources.tables import read_table

_MESSAGE_POSITION_COLS = ("msg_partition", "msg_offset")
_PAYMENT_MESSAGE_COLS = (*_MESSAGE_POSITION_COLS, "ingest_ts", *PAYMENT_FIELDS)


def parse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every payment message into ten typed fields, with nulls where parsing fails."""
    events = parsing.parse_payments(read_table(spark, data_dir, "payment_messages"))
    return events.select(
        *_MESSAGE_POSITION_COLS, "ingest_ts", "is_malformed", *PAYMENT_FIELDS
    )


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every order message into eight typed fields and flag whether all are present."""
    events = parsing.parse_orders(read_table(spark, data_dir, "order_messages"))
    return events.select(
        *_MESSAGE_POSITION_COLS, "ingest_ts", "is_malformed", "is_valid", *ORDER_FIELDS
    )


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every payment message as on time, late or invalid."""
    messages = read_table(spark, data_dir, "payment_messages")
    routed = routing.classify(parsing.parse_payments(messages, REQUIRED_PAYMENT_FIELDS))
    return routed.select(
        *_MESSAGE_POSITION_COLS, "event_id", "event_timestamp", "route"
    )


def valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment messages that have every required field, including late ones."""
    valid, _ = routing.split_valid(parse_payments(spark, data_dir))
    return valid.select(*_PAYMENT_MESSAGE_COLS)


def invalid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment messages missing a required field, with any fields that did parse."""
    _, invalid = routing.split_valid(parse_payments(spark, data_dir))
    return invalid.select(*_PAYMENT_MESSAGE_COLS)


def on_time_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid payment messages that reached the broker within two minutes."""
    on_time, _ = routing.split_late(valid_payments(spark, data_dir))
    return on_time


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid payment messages that took more than two minutes to reach the broker."""
    _, late = routing.split_late(valid_payments(spark, data_dir))
    return late


def rejected_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid and late payment messages, each tagged with its rejection reason."""
    rejects = routing.rejected(routing.classify(parse_payments(spark, data_dir)))
    return rejects.select(*_PAYMENT_MESSAGE_COLS, "reason")


def repair_invalid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid payments with misspelled field names, quoted amounts or epoch timestamps."""
    events = parsing.parse_payments(read_table(spark, data_dir, "payment_messages"))
    return repair.repair_payments(events).select(
        *_PAYMENT_MESSAGE_COLS, "repaired_fields"
    )


def dead_letter_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter key and JSON value for each rejected payment message."""
    events = parsing.parse_payments(read_table(spark, data_dir, "payment_messages"))
    return dead_letters.build_dead_letters(routing.rejected(routing.classify(events)))


def parse_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored dead letters into typed rows and flag duplicates."""
    triaged = dead_letters.triage_dead_letters(
        read_table(spark, data_dir, "dead_letter_messages")
    )
    return triaged.select(
        "msg_offset", "ingest_ts", "reason", "is_repeat", *PAYMENT_FIELDS
    )


def dead_letter_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample ten dead letters per day and reason for manual review, deterministically by `seed`."""
    messages = read_table(spark, data_dir, "dead_letter_messages")
    return dead_letters.stratified_sample(messages, seed=seed)
