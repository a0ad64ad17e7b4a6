"""Read and write Parquet tables.

Writers never truncate the target directory. They either append files or overwrite only the
partitions present in the input.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.session import use_default_settings
from tillwatch.sources import storage

TABLE_SCHEMAS = {
    "payment_messages": schemas.MESSAGE_SCHEMA,
    "order_messages": schemas.MESSAGE_SCHEMA,
    "dead_letter_messages": schemas.MESSAGE_SCHEMA,
    "payment_archive": schemas.PAYMENT_SCHEMA,
    "order_archive": schemas.ORDER_SCHEMA,
    "gateway_metric_log": schemas.GATEWAY_LOG_SCHEMA,
    "dead_letter_metric_log": schemas.DEAD_LETTER_LOG_SCHEMA,
}
TOPIC_TABLES = {"payments": "payment_messages", "orders": "order_messages"}

# Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the retained messages of both input topics, keyed by topic name."""
    return {
        topic: read_table(spark, data_dir, name) for topic, name in TOPIC_TABLES.items()
    }


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(lit(False))


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table's `schema` columns, or return an empty DataFrame if `path` does not exist."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .load(path, file_format, **options)
        .select(*schema.names)
    )


def partitions(spark: SparkSession, path: str, partition_col: str) -> list[int]:
    """List the values of an integer partition column in ascending order."""
    prefix = f"{partition_col}="
    names = storage.list_dir(spark, path)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table in the shared directory, which survives executor loss.

    Unlike a checkpoint, a table supports column pruning and gives the planner an accurate size.
    """
    path = storage.create_scratch_dir(rows.sparkSession)
    append(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_materialized_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run the stages in order, materializing each output as the input to the next.

    After each write, the previous output and the stage's intermediate tables are deleted.
    """
    spark = rows.sparkSession
    owned_dirs = storage.OwnedDirectories(spark)
    previous_path = ""
    for stage in stages:
        path = storage.create_scratch_dir(spark)
        owned_dirs.adopt(path)
        with storage.passing_scratch(spark):
            result_df = stage(rows)
            append(result_df, path)
        owned_dirs.release(previous_path)
        rows = spark.read.schema(result_df.schema).parquet(path)
        previous_path = path
    return rows


def append(
    rows: DataFrame, path: str, partition_cols: str | list[str] | None = None
) -> None:
    """Append `rows` to a table. A partitioned write of an empty DataFrame creates no data files."""
    _check_not_file_sink(rows.sparkSession, path)
    with use_default_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.parquet(path, mode="append", partitionBy=partition_cols)


def append_once(
    rows: DataFrame,
    path: str,
    name: str,
    partition_col: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Append `rows` to a table, using the batch `name` as the idempotency key.

    The batch is staged and marked complete before its files are moved in, so a retry only moves
    the remaining files. Existing files are never overwritten, so streams can read the table.
    """
    spark = rows.sparkSession
    staging_dir = batch_dir(path, name)
    _check_not_file_sink(spark, path)
    if storage.exists(spark, f"{staging_dir}/_COMPLETE"):
        # A stateful query commits its state only if the batch is evaluated.
        rows.write.format("noop").mode("append").save()
    else:
        attempt_id = uuid.uuid4().hex
        with use_default_settings(spark, WRITE_SETTINGS):
            rows.write.partitionBy(partition_col).save(
                f"{staging_dir}/{attempt_id}", file_format, **options
            )
        storage.write_text(spark, f"{staging_dir}/_COMPLETE", attempt_id)
    attempt_dir = (
        f"{staging_dir}/{storage.read_text(spark, f'{staging_dir}/_COMPLETE')}"
    )
    for file in storage.list_data_files(spark, attempt_dir):
        *_, partition_dir, file_name = file.split("/")
        storage.make_dir(spark, f"{path}/{partition_dir}")
        storage.move(spark, file, f"{path}/{partition_dir}/{file_name}")


def batch_dir(path: str, name: str) -> str:
    """Return the `append_once` staging directory, needed only while the batch may be retried."""
    return f"{path}/_batches/{name}"


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write `rows` idempotently using dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with use_default_settings(rows.sparkSession, WRITE_SETTINGS):
        writer.partitionBy(partition_col).save(path, file_format, **options)


def _check_not_file_sink(spark: SparkSession, path: str) -> None:
    if storage.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a Spark file sink; readers would not see new rows."
        )
