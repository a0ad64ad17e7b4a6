"""Repair invalid payments that use nonstandard field names or value formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    lower,
    map_entries,
    replace,
    timestamp_millis,
    when,
)

from tillwatch.functions import payloads
from tillwatch.operators.routing import split_valid
from tillwatch.schemas import TIMESTAMP, MONEY, PAYMENT_SCHEMA


def repair_payments(events: DataFrame) -> DataFrame:
    """Return the invalid payments that lenient parsing recovers, with their `repaired_fields`.

    Field names are matched ignoring case and underscores. Quoted decimal amounts and epoch
    millisecond timestamps are accepted. No values are imputed and valid values are never replaced.
    """
    _, invalid = split_valid(events.filter(~col("is_malformed")))
    entries = map_entries(payloads.parse_string_map(col("msg_value").cast("string")))
    parsers = {TIMESTAMP: _parse_timestamp, MONEY: _amount}
    column_updates, repaired_fields = {}, []
    for field in PAYMENT_SCHEMA:
        text = _get_field_lenient(col("_members"), field.name)
        value = parsers[field.dataType](text) if field.dataType in parsers else text
        column_updates[field.name] = coalesce(field.name, value)
        repaired_fields.append(when(isnull(field.name) & value.isNotNull(), field.name))
    column_updates["repaired_fields"] = concat_ws(",", *repaired_fields)
    repaired, _ = split_valid(
        invalid.withColumn("_members", entries).withColumns(column_updates)
    )
    return repaired.drop("_members")


def _get_field_lenient(entries: Column, name: str) -> Column:
    def matches_name(entry: Column) -> Column:
        return lower(replace(entry["key"], lit("_"))) == name.replace("_", "")

    return get(F.filter(entries, matches_name), 0)["value"]


def _parse_timestamp(text: Column) -> Column:
    epoch_millis = when(text.rlike(r"\A\d{13}\z"), text).try_cast("long")
    return coalesce(payloads.parse_iso_timestamp(text), timestamp_millis(epoch_millis))


def _amount(text: Column) -> Column:
    return when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text).try_cast(MONEY)
