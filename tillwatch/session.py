"""Spark session helpers.

Results do not depend on session settings (including time zone and ANSI mode), so every job can
also run on an externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The monitor's queries run concurrently; a slow batch in one must not block the others.
    "spark.scheduler.mode": "FAIR",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit `master` under `spark-submit`."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map=_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply the settings that are not already set on the session."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return changed_settings(spark, defaults)


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run jobs started in this context in the named fair scheduler pool."""
    sc = spark.sparkContext
    property_key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(property_key)
    sc.setLocalProperty(property_key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(property_key, previous_pool)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
