"""Synthetic test documents and helpers for inspecting results."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows, collect_records, rows
from tillwatch.llm.documents import TABLE_SCHEMAS
from tillwatch.llm.statements import load_statement

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 !?",
    "ÄÖÜ İstanbul ǅ ß\u00a0no-break\u2003space",
    "日本語のテキスト 🙂 e\u0301 \x00 nul",
    "x" * 70_000,
]


def table(
    spark: SparkSession, tuples: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from row tuples, with at most three partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in tuples]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus some that operators use internally."""
    default_names = ("document", "row_key", "count", "_lane", "odd.name")
    return df.withColumns({name: lit("clutter") for name in (*default_names, *names)})


def generate_words(
    rng: Random, length: int, syllables: str = "ka lo mi ne ru sta pe vo di an"
) -> list[str]:
    """Generate `length` random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(length)
    ]


def collect_by_doc_id(df: DataFrame, column_name: str) -> dict:
    """Collect one column into a dictionary keyed by `doc_id`."""
    return {row["doc_id"]: row[column_name] for row in collect_records(df)}


def assert_matches_corpus_sql(
    result: DataFrame, data_dir: Path | str, statement_name: str
) -> None:
    """Assert that `result` matches the columns, types and rows of the named SQL statement."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_statement(statement_name)).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))
