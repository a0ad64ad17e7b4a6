"""Builders for small synthetic test events, messages and tables."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.tables import TABLE_SCHEMAS

NOON = datetime(2025, 3, 8, 12, tzinfo=timezone.utc)


def timestamp_at(seconds: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(seconds=seconds, **offset)


def payment(event_id: str = "e1", event_time: datetime = NOON, **overrides) -> dict:
    defaults = {
        "event_id": event_id,
        "event_type": "payment_attempted",
        "event_timestamp": event_time,
        "payment_id": f"p-{event_id}",
        "order_id": "o1",
        "amount": Decimal("99.99"),
        "currency": "USD",
        "gateway": "stripe",
        "status": "success",
        "failure_reason": None,
    }
    return defaults | overrides


def order(order_id: str = "o1", event_time: datetime = NOON, **overrides) -> dict:
    defaults = {
        "event_id": f"r-{order_id}",
        "event_type": "order_created",
        "event_timestamp": event_time,
        "order_id": order_id,
        "customer_id": "c1",
        "amount": Decimal("99.99"),
        "currency": "USD",
        "items_count": 2,
    }
    return defaults | overrides


def metric_revision(
    start: datetime, loaded_at: datetime, total: int, failed: int = 0, **overrides
) -> dict:
    """Build a row compatible with both metric log schemas."""
    defaults = {
        "window_start": start,
        "window_end": start + timedelta(minutes=5),
        "gateway": "stripe",
        "total_payments": total,
        "successful_payments": total - failed,
        "failed_payments": failed,
        "total_amount": total * 12.5,
        "avg_amount": 12.5,
        "failure_rate": failed / total,
        "reason": "late_arrival",
        "event_count": total,
        "loaded_at": loaded_at,
    }
    return defaults | overrides


def payload(event: dict | str | bytes | None) -> bytes | None:
    """Serialize an event as a producer would. Strings are only encoded; bytes pass through."""
    if isinstance(event, dict):
        event = json.dumps(event, default=_json_value)
    return event.encode() if isinstance(event, str) else event


def messages(
    arrivals: Iterable[tuple[dict | str | bytes | None, datetime]],
) -> list[dict]:
    """Convert (event, ingestion time) pairs into rows of a three-partition topic."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": offset % 3,
            "msg_key": _key(event) if isinstance(event, dict) else None,
            "msg_value": payload(event),
            "ingest_ts": ingest_ts,
        }
        for offset, (event, ingest_ts) in enumerate(arrivals)
    ]


def on_time_messages(events: Iterable[dict]) -> list[dict]:
    """Build messages that reach the broker one second after their event time."""
    return messages(
        (event, event["event_timestamp"] + timedelta(seconds=1)) for event in events
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to `data_dir`; all other tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _json_value(value: datetime | Decimal) -> str | float:
    return value.isoformat() if isinstance(value, datetime) else float(value)


def _key(event: dict) -> bytes | None:
    key = event.get("customer_id", event.get("order_id"))
    return key.encode() if isinstance(key, str) else None
