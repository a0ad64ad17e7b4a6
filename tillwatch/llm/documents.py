"""Column expressions and joins shared by the document operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    crc32,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillwatch.operators.skew import split_by_bloom_filter
from tillwatch.sources.tables import materialize, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Python would fail to decode them."""
    return make_valid_utf8(col_name).alias(col_name)


def digest(value: Column | str) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to avoid collisions in trillions of values."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def row_key() -> Column:
    """Build a key for joining results back to rows, even if ids are null or shared across texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a column, evaluating the struct only once."""
    temp_col = f"results_{uuid.uuid4().hex}"
    df = docs.withColumn(temp_col, struct_col)
    fields = {
        name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Add `row_key` and nest the input columns in a `document` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("document"))


def unpack_documents(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the `document` struct; `extra_cols` replace matching columns or are appended."""
    columns = {
        name: F.col("document")[name]
        for name in rows.schema["document"].dataType.names
        if name in extra_cols or name.lower() not in extra_cols
    }
    return rows.select(
        *(col.alias(name) for name, col in (columns | extra_cols).items())
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` is in `excluded`, leaving the rest unchanged."""
    keys = materialize(excluded.select("row_key").distinct())
    candidates, unmatched = split_by_bloom_filter(pack_documents(docs), "row_key", keys)
    return unpack_documents(
        unmatched.union(candidates.join(keys, "row_key", "left_anti"))
    )


def is_held_out() -> Column:
    """Flag a deterministic third of ids as held out from training. Null ids are never held out."""
    return (crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
