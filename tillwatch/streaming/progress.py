"""Log streaming query progress to surface backlogs and dropped rows."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

logger = logging.getLogger(__name__)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log every batch of the session's queries, and warn when a watermark drops rows."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s started as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        logger.info(
            "%s read %d rows in %d ms",
            progress.name,
            progress.numInputRows,
            progress.batchDuration,
        )
        if any(op.numRowsDroppedByWatermark for op in progress.stateOperators):
            logger.warning(
                "%s dropped accepted events in batch %d because they were read out of arrival"
                " order. Raise partition_lag. Only the gateway log is recounted from bronze.",
                progress.name,
                progress.batchId,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        logger.info("%s ended", event.id)
