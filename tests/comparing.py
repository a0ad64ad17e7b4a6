"""Helpers to inspect results, query plans and stored files, and compare results against DuckDB."""

import io
import math
from contextlib import redirect_stdout, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import catalog
from tillwatch.session import changed_settings
from tillwatch.sources.tables import TABLE_SCHEMAS

JOBS = catalog.jobs()
STATEMENTS = catalog.load_sql_statements()


def query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with UTC timestamps regardless of the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, in the order Spark returns them."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column, in the order Spark returns them."""
    return df.select(column_name).toArrow()[column_name].to_pylist()


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scans(df: DataFrame, directory: Path) -> int:
    """Count the file scans of `directory` in the physical plan of `df`."""
    with changed_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        lines = physical_plan(df).splitlines()
    return sum(
        line.startswith("Location:") and str(directory) in line for line in lines
    )


def data_files(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under `directory`, recursively."""
    return {
        file: file.stat().st_mtime_ns
        for file in directory.rglob("*.parquet")
        if file.is_file()
    }


def shuffle_files(spark: SparkSession) -> dict[Path, int]:
    """Return a local session's shuffle file sizes. Spark may delete old files at any time."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for file in Path(local_dir).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def remove_last_commits(directory: Path) -> int:
    """Delete each checkpoint's latest commit to simulate a crash after its last write.

    Returns the number of checkpoints found under `directory`.
    """
    commit_logs = list(directory.rglob("commits"))
    for commit_log in commit_logs:
        last_batch_id = max(
            int(file.name) for file in commit_log.iterdir() if file.name.isdigit()
        )
        (commit_log / str(last_batch_id)).unlink()
        (commit_log / f".{last_batch_id}.crc").unlink(missing_ok=True)
    return len(commit_logs)


def sort_rows(records) -> list[tuple]:
    """Sort rows that may contain nulls. Floats are compared last because of rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float | None) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: Path | str, statement_name: str
) -> None:
    """Assert that `result` matches the columns, types and rows of the named SQL statement."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query(data_dir, STATEMENTS[statement_name])
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(rows(actual), rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
