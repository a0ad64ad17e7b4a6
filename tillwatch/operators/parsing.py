"""Parse raw messages into typed events. Supports batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, struct, when
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions import payloads
from tillwatch.functions.measures import any_null


def decode(
    messages: DataFrame,
    schema: StructType,
    fields: Sequence[str] | None = None,
    payload: str = "msg_value",
) -> DataFrame:
    """Add `is_malformed` and the typed payload fields without dropping or failing on any message.

    A payload that is not a JSON object is malformed, and all its fields are null. Pass `fields`
    to convert only the fields a job needs.
    """
    selected_schema = StructType(
        [field for field in schema if fields is None or field.name in fields]
    )
    text = col(payload).cast("string")
    document = col("_document")
    exact_fields = col("_exact")
    typed_fields = struct(
        *[
            payloads.extract_typed_field(document, text, exact_fields, field).alias(
                field.name
            )
            for field in selected_schema
        ]
    )
    return (
        messages.withColumn("_document", payloads.parse_document(text, selected_schema))
        .withColumn(
            "_exact", payloads.extract_exact_fields(document, text, selected_schema)
        )
        .withColumn(
            "_typed", when(payloads.is_json_object(document, text), typed_fields)
        )
        # Generators block predicate pushdown. Without this single-element `explode`, every
        # downstream filter on a field would be rewritten to parse the payload again.
        .withColumn("_event", explode(array("_typed")))
        .select(*messages.columns, isnull("_event").alias("is_malformed"), "_event.*")
    )


def parse_payments(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse payment messages into typed columns."""
    return decode(messages, schemas.PAYMENT_SCHEMA, fields)


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse order messages and add `is_valid`, which is true when no order field is null."""
    return decode(messages, schemas.ORDER_SCHEMA).withColumn(
        "is_valid", ~any_null(schemas.ORDER_FIELDS)
    )


def parse_dead_letters(
    dead_letters: DataFrame,
    fields: Sequence[str] | None = None,
    payload: str = "msg_value",
) -> DataFrame:
    """Parse the rejection reason and any available payment fields from dead letters."""
    return decode(dead_letters, schemas.DEAD_LETTER_SCHEMA, fields, payload)
