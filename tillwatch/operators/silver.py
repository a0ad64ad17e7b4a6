"""Silver table of valid, deduplicated payments enriched with point-in-time order attributes."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from tillwatch.functions.measures import any_of
from tillwatch.functions.times import utc_date
from tillwatch.operators.ordered import first_per_key, with_history
from tillwatch.operators.routing import split_valid
from tillwatch.operators.skew import with_bloom_flag, split_by_bloom_filter
from tillwatch.operators.slices import balanced_slices
from tillwatch.schemas import (
    TIMESTAMP,
    MONEY,
    ORDER_FIELDS,
    PAYMENT_SCHEMA,
    PAYMENT_FIELDS,
    STRING,
    schema_of,
)
from tillwatch.session import cached
from tillwatch.sources.storage import passing_scratch
from tillwatch.sources.tables import materialize
from tillwatch.sources.versions import DatePartitionedTable

# Payment sources, from highest to lowest priority.
ORIGIN_PRIORITY = ["archive", "letter", "topic"]

_ORDER_ATTRIBUTES_SCHEMA = schema_of(
    customer_id=STRING, order_ts=TIMESTAMP, order_amount=MONEY, order_currency=STRING
)
SILVER_SCHEMA = StructType(
    [*PAYMENT_SCHEMA, *schema_of(origin=STRING), *_ORDER_ATTRIBUTES_SCHEMA]
)
_STORED_SILVER_SCHEMA = StructType([*SILVER_SCHEMA, *schema_of(event_date=DateType())])
_HASH_COL = "_hash"


def load(payments: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Upsert payments (tagged with `origin`) and order events, and return the silver table.

    Incremental loads produce the same result as a full load, and repeating a load writes no
    payments. Order events are stored alongside the table to enrich payments that arrive later.
    Only date partitions with changed payments are rewritten, in a single step.

    Most IDs are unique, so their hashes are compared first and only potential duplicates are
    shuffled for deduplication. Hash collisions add work but never affect the result.
    """
    spark = payments.sparkSession
    table = DatePartitionedTable(
        spark, f"{path}/payments", "event_date", shuffle_busy=False
    )
    order_log = DatePartitionedTable(
        spark, f"{path}/orders", "event_date", shuffle_busy=False
    )
    stored = table.read(_STORED_SILVER_SCHEMA)
    with passing_scratch(spark):
        with cached(_dated(orders.select(*ORDER_FIELDS).dropna())) as new_orders:
            updated_order_hashes = _find_common_hashes(stored, new_orders, ["order_id"])
            order_log.upsert(
                new_orders,
                lambda existing, new: _deduplicate_orders(existing.unionByName(new)),
            )
        incoming = materialize(
            split_valid(payments.select(*PAYMENT_FIELDS, "origin"))[0]
        )

        duplicate_hashes = _find_duplicate_hashes(
            incoming.unionByName(stored[incoming.columns]), ["event_id"]
        )
        possible_duplicates, unique_payments = _split_by_hashes(
            incoming, ["event_id"], duplicate_hashes
        )
        affected = _filter_by_any_hash(
            stored, {"event_id": duplicate_hashes, "order_id": updated_order_hashes}
        )
        deduplicated = materialize(
            _deduplicate_by_origin_priority(possible_duplicates, affected)
        )
        upserts = deduplicated.unionByName(unique_payments, allowMissingColumns=True)

        insert_counts = table.dates_of(_dated(upserts.filter(isnull("before"))))
        order_events = order_log.read(new_orders.schema)
        row_count = (
            insert_counts.total()
            + deduplicated.filter(isnotnull("before")).count()
            + order_events.count()
        )
        _rewrite_changed_partitions(
            table, join_orders_as_of(upserts, order_events, row_count), insert_counts
        )
    return table.read(SILVER_SCHEMA)


def join_orders_as_of(
    payments: DataFrame, orders: DataFrame, row_count: int | None = None
) -> DataFrame:
    """As-of join each payment to its order's latest event at or before the payment time.

    `orders` must have one row per ID and timestamp. Order attributes are forward-filled within
    each order ID, so every row is shuffled once and each payment matches at most one event.
    `row_count` is the combined row count of both inputs, if known.
    """
    attributes = struct("customer_id", "event_timestamp", "amount", "currency").cast(
        _ORDER_ATTRIBUTES_SCHEMA
    )
    order_events = orders.select(
        "order_id", "event_timestamp", attributes.alias("order")
    )
    combined = payments.unionByName(
        order_events.dropna(subset="order_id"), allowMissingColumns=True
    )
    timeline = combined.withColumn("is_payment", isnull("order"))
    sort_cols = ["event_timestamp", "is_payment", "event_id"]
    slices = balanced_slices(timeline, ["order_id"], sort_cols, row_count)
    forward_filled = with_history(
        timeline, ["order_id"], sort_cols, slices, filled=["order"]
    )
    return forward_filled.filter("is_payment").select(*payments.columns, "order.*")


def _deduplicate_by_origin_priority(
    incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Keep the highest-priority payment per event ID, with its stored row, if any, as `before`."""
    flagged_stored = stored.withColumn("is_stored", lit(True))
    priority = array_position(lit(ORIGIN_PRIORITY), col("origin"))
    candidates = incoming.unionByName(
        flagged_stored, allowMissingColumns=True
    ).withColumn("trust", priority)
    stored_row = F.max(
        when(col("is_stored"), struct(*_STORED_SILVER_SCHEMA.names))
    ).alias("before")
    deduplicated = first_per_key(
        candidates, ["event_id"], ["trust", "event_timestamp"], stored_row
    )
    return deduplicated.select(*incoming.columns, "before")


def _rewrite_changed_partitions(
    table: DatePartitionedTable, enriched: DataFrame, insert_counts: Counter[str]
) -> None:
    """Rewrite the old and new date partitions of each payment that differs from its `before` row.

    `insert_counts` holds the number of new payments (those with no `before` row) per date.
    """
    is_changed = ~col("before").eqNullSafe(struct(*_STORED_SILVER_SCHEMA.names))
    old_key = struct("before.event_id", "before.event_date").alias("old")
    changes = materialize(
        _dated(enriched)
        .filter(is_changed)
        .select(*_STORED_SILVER_SCHEMA.names, old_key)
    )
    updates = materialize(
        changes.filter(isnotnull("old.event_id")).select("event_date", "old")
    )
    old_and_new_dates = explode(array("event_date", "old.event_date")).alias(
        "event_date"
    )
    update_counts = table.dates_of(updates.select(old_and_new_dates))

    affected_dates = insert_counts + update_counts
    retained = table.read(_STORED_SILVER_SCHEMA, affected_dates)
    partition_sizes = affected_dates + table.dates_of(retained)
    if update_counts:
        replaced_ids = updates.select("old.event_id")
        candidates, unchanged = split_by_bloom_filter(
            retained, "event_id", replaced_ids
        )
        retained = unchanged.unionByName(
            candidates.join(replaced_ids, "event_id", "anti")
        )
    table.replace_dates(
        affected_dates,
        changes[_STORED_SILVER_SCHEMA.names].unionByName(retained),
        sizes=partition_sizes,
    )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    keys = ["order_id", "event_timestamp", "event_date"]
    possible_duplicates, unique_orders = _split_by_hashes(
        orders, keys, _find_duplicate_hashes(orders, keys)
    )
    return unique_orders.unionByName(first_per_key(possible_duplicates, keys, []))


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias(_HASH_COL))


def _find_duplicate_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    hash_counts = _hash_keys(df, keys).groupBy(_HASH_COL).count()
    return materialize(hash_counts.filter(col("count") > 1).select(_HASH_COL))


def _find_common_hashes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    left_hashes, right_hashes = (
        _hash_keys(df, keys).distinct() for df in (left, right)
    )
    return materialize(left_hashes.join(right_hashes, _HASH_COL, "semi"))


def _split_by_hashes(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key hash may be in `hashes` and the rest. Equal keys stay together."""
    candidates, unmatched = split_by_bloom_filter(
        df.withColumn(_HASH_COL, xxhash64(*keys)), _HASH_COL, hashes
    )
    return candidates.drop(_HASH_COL), unmatched.drop(_HASH_COL)


def _filter_by_any_hash(
    df: DataFrame, hashes_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep rows where any key column's hash may be among that column's hashes, in a single scan."""
    flagged = df
    for key, hashes in hashes_by_key.items():
        flagged = with_bloom_flag(
            flagged.withColumn(_HASH_COL, xxhash64(key)),
            _HASH_COL,
            hashes,
            f"_by_{key}",
        )
    return flagged.filter(any_of(col(f"_by_{key}") for key in hashes_by_key)).select(
        *df.columns
    )


def _dated(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("event_timestamp"))
