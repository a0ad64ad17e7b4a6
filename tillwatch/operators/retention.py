"""Apply retention to the archives and dead letters, expiring all rows of an order together."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tillwatch.functions.times import timestamp_literal, utc_date
from tillwatch.operators.parsing import parse_dead_letters
from tillwatch.operators.skew import build_hot_key_predicate, salted_join
from tillwatch.sources.tables import materialize
from tillwatch.sources.versions import DatePartitionedTable

# Timestamp column for each table. Orders are processed first because only they can have null
# timestamps. If a run were interrupted after deleting an order's timestamped rows, later runs
# would never expire its remaining rows.
RETENTION_TIME_COLUMNS = {
    "order_archive": "event_timestamp",
    "payment_archive": "event_timestamp",
    "dead_letter_messages": "ingest_ts",
}


def delete_expired(
    sources: Mapping[str, DataFrame], base_path: str, cutoff: datetime
) -> DataFrame:
    """Delete expired rows from stored copies of `sources` and return counts per table and date.

    Rows sharing an order ID expire together when their latest timestamp is before `cutoff`. Rows
    without an order ID expire individually. Orders and standalone rows with no timestamp at all
    are retained. The copies are created under `base_path` on the first run, and only date
    partitions with deletions are rewritten.
    """
    spark = next(iter(sources.values())).sparkSession
    tables = {
        name: DatePartitionedTable(spark, f"{base_path}/{name}", "row_date")
        for name in RETENTION_TIME_COLUMNS
    }
    stored_dfs = {}
    for name, table in tables.items():
        df = sources[name].withColumn(
            "row_date", utc_date(RETENTION_TIME_COLUMNS[name])
        )
        if "order_id" not in df.columns:
            df = parse_dead_letters(df, ["order_id"]).drop("is_malformed")
        stored_dfs[name] = (
            table.read(df.schema) if table.exists() else table.replace(df)
        )

    timestamp_dfs = [
        df.select("order_id", RETENTION_TIME_COLUMNS[name])
        for name, df in stored_dfs.items()
    ]
    order_activity = reduce(DataFrame.union, timestamp_dfs).toDF("order_id", "time")
    is_hot = build_hot_key_predicate(order_activity, ["order_id"])
    is_expired = (F.max("time") < timestamp_literal(cutoff)).alias("is_expired")
    expired_orders = materialize(
        order_activity.dropna().groupBy("order_id").agg(is_expired).filter("is_expired")
    )

    reports = []
    for name, table in tables.items():
        df, is_before_cutoff = stored_dfs[name], col(
            RETENTION_TIME_COLUMNS[name]
        ) < timestamp_literal(cutoff)
        should_delete = (
            col("is_expired") | (isnull("order_id") & is_before_cutoff)
        ).eqNullSafe(True)
        row_keys = df.select("row_date", "order_id", RETENTION_TIME_COLUMNS[name])
        counts_before = materialize(
            salted_join(row_keys, expired_orders, ["order_id"], "left", is_hot)
            .groupBy("row_date")
            .agg(
                count("*").alias("rows_before"),
                count_if(should_delete).alias("rows_deleted"),
            )
        )
        affected_dates = table.dates_of(counts_before.filter(col("rows_deleted") > 0))
        partition_rows = salted_join(
            table.read(df.schema, affected_dates),
            expired_orders,
            ["order_id"],
            "left",
            is_hot,
        )
        table.replace_dates(
            affected_dates, partition_rows.filter(~should_delete).select(*df.columns)
        )
        table.remove_superseded()

        counts_after = (
            table.read(df.schema).groupBy(col("row_date").alias("date")).count()
        )
        report = counts_before.join(
            counts_after, col("row_date").eqNullSafe(col("date")), "left"
        )
        rows_after = coalesce("count", lit(0)).alias("rows_after")
        reports.append(
            report.select(lit(name).alias("store"), *counts_before.columns, rows_after)
        )
    return reduce(DataFrame.union, reports)
