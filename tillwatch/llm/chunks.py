"""Run Arrow and NumPy kernels inside Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# Small enough that a chunk's working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Rows],
) -> Iterator[Rows]:
    """Slice batches into chunks of about `CHUNK_BYTES`. A row is never split, however large."""
    for batch in batches:
        columns = batch.columns if isinstance(batch, pa.RecordBatch) else [batch]
        row_sizes = sum(
            map(_estimate_value_sizes, columns),
            np.full(len(batch), _ROW_OVERHEAD_BYTES),
        )
        _, starts, lengths = np.unique(
            np.cumsum(row_sizes) // CHUNK_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


def map_column(
    kernel: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply `kernel` to chunks of `values` as an Arrow UDF. Other columns stay in the JVM."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(kernel, iter_chunks(batches))

    _limit_batch_size(SparkSession.active())
    # Mark the UDF as nondeterministic so Spark does not rerun it for every filter on its result.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(values)


def map_chunks(
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch], df: DataFrame, schema: str
) -> DataFrame:
    """Apply `kernel` to each chunk of `df`. It may return any number of rows."""
    return map_partitions(partial(map, kernel), df, schema)


def map_partitions(
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    df: DataFrame,
    schema: StructType | str,
) -> DataFrame:
    """Apply `kernel` to each partition of `df`, passed as an iterator of chunks."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: kernel(iter_chunks(batches)), schema)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into a single struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


class BoundedCache(dict):
    """Memoization cache with a capacity measured in characters.

    When full, it evicts the newer half, because frequent words tend to be cached first.
    """

    _ENTRY_SIZE = 32

    def __init__(self, function: Callable, capacity: int = 12_000_000):
        self._function = function
        self._capacity = capacity
        self._size = 0

    def __missing__(self, key: str):
        if self._size > self._capacity:
            while self._size > self._capacity // 2:
                self._size -= self._ENTRY_SIZE + len(self.popitem()[0])
        self._size += self._ENTRY_SIZE + len(key)
        value = self[key] = self._function(key)
        return value

    def clear(self) -> None:
        """Remove all cached entries."""
        super().clear()
        self._size = 0

    def of_each(self, keys: pa.Array, result_type: pa.DataType) -> pa.Array:
        """Return the value for each key as an Arrow array, computing it on a cache miss."""
        return pa.array(
            [self[key] for key in keys.to_numpy(zero_copy_only=False)], result_type
        )


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. A batch has several off-heap copies."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def _estimate_value_sizes(column: pa.Array) -> np.ndarray | int:
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy()
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return 0
