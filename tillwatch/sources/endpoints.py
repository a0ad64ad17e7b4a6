"""Vendor-neutral streaming sources and sinks, configured by a Spark format and its options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillwatch.schemas import MESSAGE_SCHEMA
from tillwatch.session import cached
from tillwatch.sources import storage, tables

KAFKA = "kafka"
_FILE_FORMATS = ("parquet", "orc")
_RECORD_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Endpoint:
    """A Parquet or ORC directory, a Kafka topic, or a table behind any other Spark connector."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.is_files and not self.path:
            raise ValueError(f"An endpoint of format {self.format} needs a path.")

    @classmethod
    def kafka_source(
        cls, servers: str, topic: str, starting_offsets: str = "latest"
    ) -> "Endpoint":
        """Create a Kafka source. `starting_offsets` is ignored once a checkpoint exists."""
        options = {"subscribe": topic, "startingOffsets": starting_offsets}
        return cls(
            format=KAFKA, options={"kafka.bootstrap.servers": servers, **options}
        )

    @classmethod
    def kafka_sink(cls, servers: str, topic: str) -> "Endpoint":
        """Create a Kafka sink with at-least-once delivery."""
        return cls(
            format=KAFKA, options={"kafka.bootstrap.servers": servers, "topic": topic}
        )

    @property
    def is_files(self) -> bool:
        """Whether the endpoint is file-based and can therefore support exactly-once writes."""
        return self.format in _FILE_FORMATS

    @property
    def is_topic(self) -> bool:
        """Whether the endpoint is a Kafka topic, which stores rows as key-value records."""
        return self.format == KAFKA

    def read_stream(
        self,
        spark: SparkSession,
        schema: StructType = MESSAGE_SCHEMA,
        skipped_files: Sequence[str] = (),
    ) -> DataFrame:
        """Read the endpoint as a streaming DataFrame with the columns in `schema`."""
        reader = spark.readStream.format(self.format).options(**self._read_options())
        if self.is_files:
            # Disable partition discovery so new directories do not add columns to later batches.
            reader = reader.schema(schema).option("recursiveFileLookup", "true")
        raw_df = reader.load(self.path)
        if skipped_files:
            raw_df = raw_df.filter(~col("_metadata.file_path").isin(*skipped_files))
        return self._rows(raw_df, schema)

    def backlog(self, spark: SparkSession) -> list[str]:
        """List the existing files to skip when a file source has `startingOffsets=latest`."""
        if not (self.is_files and self.options.get("startingOffsets") == "latest"):
            return []
        return [
            storage.qualify_path(spark, file)
            for file in storage.list_data_files(spark, self.path)
        ]

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the entire endpoint as a batch DataFrame with the columns in `schema`."""
        if self.is_files:
            return tables.read_or_empty(
                spark, self.path, schema, self.format, **self.options
            )
        return self._rows(
            spark.read.load(self.path, self.format, **self._read_options()), schema
        )

    def dates(self, spark: SparkSession, partition_col: str) -> list[str]:
        """Return the date partition values, or an empty list if the endpoint is not file-based."""
        names = storage.list_dir(spark, self.path) if self.is_files else []
        prefix = f"{partition_col}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read_since(
        self,
        spark: SparkSession,
        schema: StructType,
        partition_col: str,
        start_date: str,
    ) -> DataFrame:
        """Read rows from `start_date` onward, pruning earlier partitions before listing files.

        Falls back to a full read if the endpoint has no date partitions.
        """
        if not (dates := self.dates(spark, partition_col)):
            return self.read(spark, schema)
        # Five-digit years are formatted with a leading plus sign.
        paths = [
            f"{self.path}/{partition_col}={d}"
            for d in dates
            if d >= start_date or d.startswith("+")
        ]
        if not paths:
            return tables.empty_table(spark, schema)
        reader = spark.read.schema(schema).options(**self.options, basePath=self.path)
        return reader.load(paths, self.format).select(*schema.names)

    def appender(
        self, stream_df: DataFrame, partition_col: str | None = None
    ) -> DataStreamWriter:
        """Build an append-mode stream writer. `partition_col` applies only to file sinks."""
        writer = (
            self._records(stream_df)
            .writeStream.format(self.format)
            .options(**self.options)
        )
        if self.path:
            writer = writer.option("path", self.path)
        return (
            writer.partitionBy(partition_col)
            if self.is_files and partition_col
            else writer
        )

    def write_batch(self, batch_df: DataFrame, batch_id_col: str) -> None:
        """Write a micro-batch whose rows all have the same value in `batch_id_col`.

        File sinks get one partition per batch, which is overwritten on retry. Other sinks append
        the rows without that column. An empty batch writes nothing in either case.
        """
        if self.is_files:
            tables.overwrite_partitions(
                batch_df, self.path, batch_id_col, self.format, **self.options
            )
        else:
            self._append(batch_df.drop(batch_id_col))

    def append_once(
        self, batch_df: DataFrame, batch_name: str, partition_col: str
    ) -> None:
        """Append a batch to a partitioned file sink, using `batch_name` as the idempotency key.

        Other sinks append on every call and drop `partition_col`.
        """
        if self.is_files:
            tables.append_once(
                batch_df,
                self.path,
                batch_name,
                partition_col,
                self.format,
                **self.options,
            )
        else:
            self._append(batch_df.drop(partition_col))

    def _append(self, batch_df: DataFrame) -> None:
        # Unlike `isEmpty`, `count` evaluates every partition, which stateful operators require.
        with cached(self._records(batch_df)) as records:
            if records.count():
                records.write.save(self.path, self.format, "append", **self.options)

    def _read_options(self) -> Mapping[str, str]:
        """Return reader options, mapping the Kafka writer's `topic` option to `subscribe`."""
        if self.is_topic and "topic" in self.options:
            return {"subscribe": self.options["topic"], **self.options}
        return self.options

    def _rows(self, raw_df: DataFrame, schema: StructType) -> DataFrame:
        return (
            from_kafka(raw_df, schema)
            if self.is_topic
            else raw_df.select(*schema.names)
        )

    def _records(self, df: DataFrame) -> DataFrame:
        return to_kafka(df) if self.is_topic else df


def from_kafka(records: DataFrame, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Map Kafka records to `MESSAGE_SCHEMA` or, for other schemas, parse the JSON from `to_kafka`.

    The topic should use `LogAppendTime` so that `ingest_ts` is the broker timestamp.
    """
    if schema != MESSAGE_SCHEMA:
        return records.select(
            inline(array(from_json(col("value").cast("string"), schema)))
        )
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("ingest_ts"),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `value` column, unless that column already exists."""
    if "value" in df.columns:
        return df
    return df.select(to_json(struct("*"), _RECORD_JSON_OPTIONS).alias("value"))
