"""Versioned storage that a rerun replaces atomically, without deleting data from earlier runs.

New data is written to new directories, then a small numbered manifest records which are current.
Readers use the latest manifest, so they never see a partial write. Only one writer at a time is
supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillwatch.session import cached
from tillwatch.sources import storage, tables

_VERSION_COL = "version"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A date with at least this row count and share of a write is hot: it justifies one file per task.
_BUSY_ROWS, _BUSY_SHARE = 10_000, 1 / 32


class ManifestStore:
    """Numbered JSON manifests that describe the versions of the data stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_manifests"

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order. Numbering starts at 1."""
        return sorted(
            map(int, filter(str.isdigit, storage.list_dir(self._spark, self._folder)))
        )

    def path(self, version: int) -> str:
        """Return the path of the manifest for `version`."""
        return f"{self._folder}/{version:08d}"

    def latest(self, default: Any = None) -> Any:
        """Return the content of the latest manifest, or `default` if there is none."""
        if not (versions := self.numbers()):
            return default
        return json.loads(storage.read_text(self._spark, self.path(versions[-1])))

    def next_path(self) -> str:
        """Return the path that the next manifest will be written to."""
        return self.path(max(self.numbers(), default=0) + 1)

    def commit(self, content: Any) -> None:
        """Write `content` as the next manifest."""
        storage.write_text(self._spark, self.next_path(), json.dumps(content))


def save_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Write a new version directory with `write_fn`, commit it, and return its path."""
    version_dir = f"{_VERSION_COL}={uuid.uuid4().hex}"
    write_fn(f"{path}/{version_dir}")
    ManifestStore(spark, path).commit(version_dir)
    return f"{path}/{version_dir}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory last committed by `save_version`, or None if there is none."""
    version_dir = ManifestStore(spark, path).latest()
    return version_dir and f"{path}/{version_dir}"


class DatePartitionedTable:
    """A Parquet table laid out as `<partition>=<date>/version=<id>`, one current version per date.

    Of the versions written by this instance, the current one is retained, as is the previous one
    for in-flight readers. Versions from earlier runs remain until they are deleted externally.

    With `shuffle_busy=False`, hot date partitions are written without a shuffle. This scans the
    input several times, so it is best suited to DataFrames read from stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        shuffle_busy: bool = True,
    ):
        self._spark = spark
        self._path = path
        self._partition = partition_col
        self._shuffle_busy = shuffle_busy
        self._manifests = ManifestStore(spark, path)
        self._own = storage.OwnedDirectories(spark)
        self._superseded: list[str] = []

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return bool(self._manifests.numbers())

    def label(self) -> str | None:
        """Return the writer's latest label for the table contents, committed with the data."""
        return self._state()["label"]

    def folders(self, dates: Collection[str] | None = None) -> list[str]:
        """Return the current directories for `dates` (default: all). Readers need no others."""
        return [
            f"{self._path}/{self._partition}={date}/{_VERSION_COL}={version}"
            for date, version in self._state()["dates"].items()
            if dates is None or date in dates
        ]

    def dates_of(self, df: DataFrame) -> Counter[str]:
        """Count rows per date. Dates are strings, to allow any value a faulty clock produces."""
        return Counter(dict(df.groupBy(self._date_name()).count().collect()))

    def read(
        self, schema: StructType, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the `schema` columns of the current rows for `dates` (default: all)."""
        if not (paths := self.folders(dates)):
            return tables.empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the whole table with `df` and return it as read back from storage."""
        self._commit({"label": label, "dates": self._write(df)})
        return self.read(df.schema)

    def replace_dates(
        self,
        dates: Collection[str],
        df: DataFrame,
        label: str | None = None,
        sizes: Counter[str] | None = None,
    ) -> None:
        """Overwrite the partitions for `dates` with `df`. Any left without rows are dropped.

        Passing approximate row counts per date in `sizes` avoids evaluating `df` just to find hot
        partitions. The counts only affect which task writes a row.
        """
        if dates:
            unchanged = {
                date: version
                for date, version in self._state()["dates"].items()
                if date not in dates
            }
            written = self._write(df, sizes)
            self._commit({"label": label or self.label(), "dates": unchanged | written})

    def upsert(
        self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge(existing, changes)`."""
        with cached(changes):
            date_counts = self.dates_of(changes)
            existing = self.read(changes.schema, date_counts)
            sizes = (
                None if self._shuffle_busy else date_counts + self.dates_of(existing)
            )
            self.replace_dates(date_counts, merge(existing, changes), sizes=sizes)

    def remove_superseded(self) -> None:
        """Delete the superseded versions that this instance wrote."""
        for path in self._superseded:
            self._own.release(path)

    def _state(self) -> dict:
        return self._manifests.latest({"label": None, "dates": {}})

    def _date_name(self) -> Column:
        return coalesce(col(self._partition).cast("string"), lit(_NULL_PARTITION))

    def _busy_dates(self, sizes: Counter[str]) -> list[str]:
        threshold = max(_BUSY_ROWS, _BUSY_SHARE * sum(sizes.values()))
        return [date for date, size in sizes.items() if size >= threshold]

    def _balanced(self, df: DataFrame, sizes: Counter[str] | None) -> DataFrame:
        """Rebalance so that many tasks write a hot partition and a small one yields few files."""
        if self._shuffle_busy or not (
            hot_dates := self._busy_dates(sizes or self.dates_of(df))
        ):
            return df.hint("rebalance", self._partition)
        if sizes and len(hot_dates) == len(sizes):
            return df
        is_hot = self._date_name().isin(hot_dates)
        return df.filter(is_hot).union(
            df.filter(~is_hot).hint("rebalance", self._partition)
        )

    def _write(
        self, df: DataFrame, sizes: Counter[str] | None = None
    ) -> dict[str, str]:
        version = f"v{uuid.uuid4().hex}"
        balanced = self._balanced(df, sizes).withColumn(_VERSION_COL, lit(version))
        tables.append(balanced, self._path, [self._partition, _VERSION_COL])
        written = {}
        for name in storage.list_dir(self._spark, self._path):
            version_dir = f"{self._path}/{name}/{_VERSION_COL}={version}"
            if name.startswith(f"{self._partition}=") and storage.exists(
                self._spark, version_dir
            ):
                self._own.adopt(version_dir)
                written[name.partition("=")[2]] = version
        return written

    def _commit(self, manifest: dict) -> None:
        previous_paths = [
            *self.folders(),
            *map(self._manifests.path, self._manifests.numbers()[-1:]),
        ]
        self._own.claim(self._manifests.next_path())
        self._manifests.commit(manifest)
        self.remove_superseded()
        self._superseded = list(set(previous_paths).difference(self.folders()))


def store(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite the date-partitioned table at `path` with `df` and return it as read back."""
    return DatePartitionedTable(df.sparkSession, path, partition_col).replace(df)
