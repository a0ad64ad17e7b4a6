"""Build dead letters from rejected payments, and triage, recover and sample stored ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tillwatch.conventions import LATE_ARRIVAL
from tillwatch.functions.times import utc_date
from tillwatch.operators.ordered import first_per_key, top_n_per_key
from tillwatch.operators.parsing import parse_dead_letters
from tillwatch.operators.routing import split_valid
from tillwatch.schemas import PAYMENT_FIELDS

# Dead letters omit null fields and serialize the event time in UTC, truncated to milliseconds.
_DEAD_LETTER_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def build_dead_letters(rejects: DataFrame, key_col: str = "order_id") -> DataFrame:
    """Serialize rejected payments as `letter_key`, a JSON `letter_value` and `ingest_ts`.

    Malformed payloads are preserved in `raw_value` to avoid data loss.
    """
    raw_value = when(col("is_malformed"), col("msg_value").cast("string"))
    payload = struct(*PAYMENT_FIELDS, "reason", raw_value.alias("raw_value"))
    return rejects.select(
        col(key_col).alias("letter_key"),
        to_json(payload, _DEAD_LETTER_JSON_OPTIONS).alias("letter_value"),
        "ingest_ts",
    )


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse dead letters and flag byte-for-byte duplicates of an earlier one with `is_repeat`.

    Records without an event id are never flagged, since unrelated rejects can be identical. First
    occurrences are joined back on the unique offset, so heavy duplication causes no join skew.
    """
    first_occurrences = (
        dead_letters.groupBy(unhex(sha2("msg_value", 256)))
        .agg(F.min("msg_offset").alias("msg_offset"))
        .select("msg_offset", lit(True).alias("_is_original"))
    )
    flagged = parse_dead_letters(dead_letters).join(
        first_occurrences, "msg_offset", "left"
    )
    is_duplicate = isnull("_is_original") & isnotnull("event_id")
    return flagged.withColumn("is_repeat", is_duplicate).drop("_is_original")


def recoverable_payments(dead_letters: DataFrame) -> DataFrame:
    """Return valid payments rejected only for arriving late, keeping the first per event id."""
    late_payments = parse_dead_letters(dead_letters).filter(
        col("reason") == LATE_ARRIVAL
    )
    valid_payments, _ = split_valid(late_payments.select("msg_offset", *PAYMENT_FIELDS))
    return first_per_key(valid_payments, ["event_id"], ["msg_offset"]).drop(
        "msg_offset"
    )


def stratified_sample(
    dead_letters: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` dead letters per UTC day and reason.

    Rows with the lowest hash of the seed and offset are selected, so the sample is uniform and
    independent of row order and partitioning.
    """
    stratum = struct(utc_date("ingest_ts").alias("letter_date"), "reason")
    population = parse_dead_letters(dead_letters, ["reason"]).select(
        "msg_offset", stratum.alias("stratum")
    )
    sample_hash = xxhash64(lit(seed), "msg_offset")
    sampled = top_n_per_key(
        population, ["stratum"], [sample_hash, "msg_offset"], sample_size, "place"
    )
    stratum_sizes = population.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "msg_offset", "stratum.*", "stratum_size"
    )
