"""Tables that are written once per micro-batch, for logic that runs in `foreachBatch`.

Spark replays a batch if the query stopped before committing it. Partitioning the output by batch
ID makes the writes idempotent. These tables are tied to a single checkpoint, because batch IDs
restart with a new one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tillwatch.session import cached
from tillwatch.sources import storage, tables
from tillwatch.sources.endpoints import Endpoint

BATCH_ID_COL = "batch_id"
_CHANGED_IN_COL = "changed_in"

StatefulStep = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def write_micro_batch(rows: DataFrame, target: Endpoint, batch_id: int) -> None:
    """Write the output of one micro-batch to `target`."""
    target.write_batch(rows.withColumn(BATCH_ID_COL, lit(batch_id)), BATCH_ID_COL)


class BatchPartitionedTable:
    """A Parquet table with one partition per micro-batch.

    A batch is committed only once its marker file exists. Object stores have no atomic directory
    rename, so a crash can leave a partially written partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._own = storage.OwnedDirectories(spark)

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = tables.partitions(self._spark, self._path, BATCH_ID_COL)
        return [
            batch_id
            for batch_id in batch_ids
            if storage.exists(self._spark, self._marker(batch_id))
        ]

    def read(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, raising an error if any of them is missing."""
        if not batch_ids:
            return tables.empty_table(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*map(self._folder, batch_ids))

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save one batch's rows, overwriting any earlier attempt at the same batch."""
        self._own.claim(self._folder(batch_id))
        write_micro_batch(
            rows.select(*self._schema.names), Endpoint(self._path), batch_id
        )
        storage.create_marker_file(self._spark, self._marker(batch_id))

    def forget_before(self, batch_id: int) -> None:
        """Delete this run's batches before `batch_id`. Batches from earlier runs are retained."""
        for saved_id in self.numbers():
            if saved_id < batch_id:
                self._own.release(self._folder(saved_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{BATCH_ID_COL}={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self._folder(batch_id)}/_SAVED"


def build_stateful_writer(
    stream: DataFrame,
    step: StatefulStep,
    state_table: BatchPartitionedTable,
    target: Endpoint,
) -> DataStreamWriter:
    """Build a writer that calls `step(batch, state)` to get each batch's output and next state.

    Spark's arbitrary stateful processing passes all of a key's rows in a batch to one Python call.
    A step is plain DataFrame code instead, so it runs in the JVM and can split a hot key.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = state_table.read(batch.sparkSession, [batch_id - 1] if batch_id else [])
        with cached(batch):
            output, next_state = step(batch, state)
            state_table.save(next_state, batch_id)
            write_micro_batch(output, target, batch_id)
        state_table.forget_before(batch_id - 1)

    return stream.writeStream.outputMode("append").foreachBatch(process_batch)


class UpsertTable:
    """A keyed merge-on-read table that supports upserts without a full rewrite.

    Keys are hashed into `buckets` buckets, a count that must not change. Each batch writes its
    changed rows to a change log and compacts the pending changes of one bucket, chosen round-robin,
    into a new version of that bucket. Readers merge only keys with pending changes. `combine`
    reduces rows of the table's schema to one per `key`, and must be associative and commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        buckets: int = 64,
    ):
        self._spark = spark
        self._key = key
        self._combine = combine
        self._buckets = storage.pinned(spark, f"{path}/_buckets", buckets)
        self._versions = BatchPartitionedTable(spark, f"{path}/versions", schema)
        changes_schema = StructType([*schema, StructField(_CHANGED_IN_COL, LongType())])
        self._changes = BatchPartitionedTable(spark, f"{path}/changes", changes_schema)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Replaying a merged batch is a no-op."""
        if batch_id <= max(self._versions.numbers(), default=-1):
            return
        changes = self._combine(rows).withColumn(
            _CHANGED_IN_COL, lit(batch_id).cast("long")
        )
        self._changes.save(changes, batch_id)
        self._versions.save(self._current([batch_id % self._buckets]), batch_id)
        # Retain the data this batch just superseded for in-flight readers.
        self._versions.forget_before(batch_id - self._buckets)
        self._changes.forget_before(batch_id - self._buckets)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(range(self._buckets))

    def _current(self, buckets: Sequence[int]) -> DataFrame:
        latest_by_bucket = {
            batch_id % self._buckets: batch_id for batch_id in self._versions.numbers()
        }
        last_compacted = [
            latest_by_bucket.get(n, -1) if n in buckets else None
            for n in range(self._buckets)
        ]
        versions = [last_compacted[bucket] for bucket in buckets]
        compacted = self._versions.read(
            self._spark, [batch_id for batch_id in versions if batch_id >= 0]
        )

        pending_ids = [
            batch_id for batch_id in self._changes.numbers() if batch_id > min(versions)
        ]
        bucket = pmod(xxhash64(self._key), lit(self._buckets)).cast("int")
        is_pending = col(_CHANGED_IN_COL) > lit(last_compacted)[bucket]
        changes = (
            self._changes.read(self._spark, pending_ids)
            .filter(is_pending)
            .drop(_CHANGED_IN_COL)
        )
        changed, unchanged = (
            compacted.join(changes, self._key, how) for how in ("semi", "anti")
        )
        return unchanged.unionByName(self._combine(changed.unionByName(changes)))
