"""Maintain a serving table of current gateway metrics so readers can avoid a full log scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillwatch.functions.times import utc_date
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS, get_latest_revisions
from tillwatch.schemas import GATEWAY_LOG_SCHEMA, TIMESTAMP
from tillwatch.sources.versions import DatePartitionedTable
from tillwatch.streaming.runtime import Runtime

CURRENT_METRICS_SCHEMA = StructType(
    [*GATEWAY_LOG_SCHEMA, StructField("first_loaded_at", TIMESTAMP)]
)


def start_current_metrics(
    revisions: DataFrame, path: str, runtime: Runtime
) -> StreamingQuery:
    """Upsert a stream of gateway revisions, in any order, into a table with one row per window."""
    table = serving_table(runtime.spark, path)
    writer = revisions.writeStream.foreachBatch(
        lambda batch_df, _: upsert_revisions(batch_df, table)
    )
    return runtime.start("current_metrics", writer)


def serving_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the serving table at `path`, whose rows follow `CURRENT_METRICS_SCHEMA`."""
    return DatePartitionedTable(spark, path, "window_date")


def upsert_revisions(revisions: DataFrame, table: DatePartitionedTable) -> None:
    """Merge revisions into the table, rewriting only the affected date partitions.

    The merge keeps each window's latest revision and earliest load time, so it is idempotent.
    """
    updates = revisions.select(
        *GATEWAY_LOG_SCHEMA.names,
        col("loaded_at").alias("first_loaded_at"),
        utc_date("window_start").alias("window_date"),
    )
    table.upsert(
        _combine(updates),
        lambda existing, changes: _combine(existing.unionByName(changes)),
    )


def _combine(revisions: DataFrame) -> DataFrame:
    return get_latest_revisions(
        revisions, GATEWAY_WINDOW_KEYS, first_loaded_at=F.min("first_loaded_at")
    )
