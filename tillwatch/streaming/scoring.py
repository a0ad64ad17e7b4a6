"""Score streaming payments with a saved failure model trained on the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType

from tillwatch.functions.times import utc_date
from tillwatch.models import failure
from tillwatch.operators import routing
from tillwatch.schemas import STRING, schema_of
from tillwatch.sources.endpoints import Endpoint
from tillwatch.streaming.runtime import Runtime

FAILURE_SCORE_SCHEMA = schema_of(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    event_id=STRING,
    is_failure=BooleanType(),
    failure_probability=DoubleType(),
)


def train(events: DataFrame, model_path: str) -> None:
    """Train a model on per-payment features only and save it as a new version.

    Scoring is stateless, so restarts and batch boundaries cannot change a score.
    """
    failure.train(failure.with_payment_features(events), model_path)


def start_failure_scores(
    routed: DataFrame, model_path: str, target: Endpoint, runtime: Runtime
) -> StreamingQuery:
    """Append a score for each accepted payment, using the latest model version at query startup."""
    features_df = failure.with_payment_features(routing.accepted(routed))
    scored_df = failure.score(failure.load(runtime.spark, model_path), features_df)
    output_df = scored_df.select(
        *FAILURE_SCORE_SCHEMA.names, utc_date("ingest_ts").alias("ingest_date")
    )
    append_batch = runtime.appender("failure_scores", target, "ingest_date")
    return runtime.start(
        "failure_scores", output_df.writeStream.foreachBatch(append_batch)
    )
