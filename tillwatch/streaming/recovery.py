"""Backfill late or dropped payments into bronze and the gateway log."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.conventions import LATE_ARRIVAL, WINDOW
from tillwatch.functions.times import MICROSECOND, shift_timestamp
from tillwatch.operators import maintenance, metrics
from tillwatch.operators.archive_quality import deduplicate
from tillwatch.operators.parsing import parse_dead_letters
from tillwatch.operators.routing import split_valid
from tillwatch.schemas import GATEWAY_LOG_SCHEMA, PAYMENT_SCHEMA, PAYMENT_FIELDS
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.tables import materialize
from tillwatch.sources.versions import ManifestStore
from tillwatch.streaming import outputs
from tillwatch.streaming.runtime import Runtime, supervise

logger = logging.getLogger(__name__)


def recover_late_payments(
    dead_letters: DataFrame, recovered: Endpoint, bronze: Endpoint, checkpoint_dir: str
) -> None:
    """Deduplicate late payments from the dead letters and backfill those missing from bronze.

    The payments are first inserted into `recovered` so that later revisions include them. That
    directory is then streamed into bronze, so the next run completes an interrupted recovery.
    """
    spark = dead_letters.sparkSession
    parsed_df = parse_dead_letters(dead_letters, payload="letter_value")
    valid_df, _ = split_valid(
        parsed_df.filter(col("reason") == LATE_ARRIVAL).select(*PAYMENT_FIELDS)
    )
    archived_ids = bronze.read(spark, PAYMENT_SCHEMA).select("event_id").distinct()
    missing_df = (
        deduplicate(valid_df).drop("copies").join(archived_ids, "event_id", "anti")
    )
    maintenance.insert_new_events(missing_df, recovered.path)
    recovered_stream = recovered.read_stream(spark, PAYMENT_SCHEMA)
    runtime = Runtime(spark, checkpoint_dir, drain=True)
    supervise([outputs.start_archiving("recovery", recovered_stream, bronze, runtime)])


def correct_undercounted_windows(
    spark: SparkSession,
    bronze: Endpoint,
    log: Endpoint,
    window: timedelta = WINDOW,
    since: str = "",
    keep_counts: bool = False,
) -> DataFrame:
    """Append a corrected revision for each window that has more payments in bronze than logged.

    Reads only UTC dates on or after `since` and is idempotent. Returns the gateway metrics computed
    from bronze for those dates, materialized in a scratch table if `keep_counts` is set.
    """
    bronze_metrics = metrics.gateway_metrics(
        bronze.read_since(spark, PAYMENT_SCHEMA, "event_date", since), window
    )
    if keep_counts:
        bronze_metrics = materialize(bronze_metrics)
    latest_revisions = metrics.get_latest_revisions(
        log.read_since(spark, GATEWAY_LOG_SCHEMA, "window_date", since)
    )
    join_keys = list(metrics.GATEWAY_WINDOW_KEYS)
    total = col("total_payments")
    logged_counts = latest_revisions.select(
        *join_keys, total.alias("logged"), "loaded_at"
    )
    undercounted_df = bronze_metrics.join(logged_counts, join_keys, "left").filter(
        total > coalesce("logged", lit(0))
    )
    next_loaded_at = greatest(
        current_timestamp(), shift_timestamp("loaded_at", MICROSECOND)
    )
    corrections = metrics.with_loaded_at(undercounted_df, next_loaded_at).select(
        *GATEWAY_LOG_SCHEMA.names
    )
    outputs.append_revisions(corrections, log, f"recount-{uuid.uuid4().hex}")
    return bronze_metrics


class WatermarkDropMonitor:
    """Call `repair` with the earliest arrival time of batches where a watermark dropped payments.

    Repair is deferred until the bronze query completes a batch that started after the drop or, if
    `drains` is set, until it terminates. Pending repairs are persisted in `manifest_store` so that
    they survive a restart.
    """

    def __init__(
        self,
        log: StreamingQuery,
        bronze: StreamingQuery,
        drains: bool,
        manifest_store: ManifestStore,
        repair: Callable[[datetime], None],
    ):
        self._log = log
        self._bronze = bronze
        self._drains = drains
        self._notes = manifest_store
        self._repair = repair
        self._seen_batch = -1
        # Pending repairs: each affected batch's earliest arrival time -> drop detection time.
        self._due = dict.fromkeys(manifest_store.latest([]), datetime.now(timezone.utc))

    def __call__(self) -> None:
        """Record drops in new batches and repair those that bronze has caught up with."""
        previously_pending = list(self._due)
        for progress in self._log.recentProgress:
            has_dropped_rows = any(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if has_dropped_rows and progress.batchId > self._seen_batch:
                self._due[progress.eventTime["min"]] = datetime.now(timezone.utc)
                self._seen_batch = progress.batchId
        if list(self._due) != previously_pending:
            self._notes.commit(list(self._due))
        if ready := [
            arrival
            for arrival, detected_at in self._due.items()
            if self._is_archived(detected_at)
        ]:
            logger.warning(
                "Recounting the gateway log for arrivals since %s", min(ready)
            )
            self._repair(datetime.fromisoformat(min(ready)))
            self._due = {
                arrival: self._due[arrival] for arrival in self._due.keys() - ready
            }
            self._notes.commit(list(self._due))

    def _is_archived(self, detected_at: datetime) -> bool:
        if self._drains:
            return not self._bronze.isActive
        progress = self._bronze.lastProgress
        return (
            bool(progress) and datetime.fromisoformat(progress.timestamp) > detected_at
        )
