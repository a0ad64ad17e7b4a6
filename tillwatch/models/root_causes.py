"""Root cause analysis: attribute failure incidents to traffic segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    repeat,
    sequence,
    struct,
    when,
)

from tillwatch.conventions import UNKNOWN, WINDOW
from tillwatch.functions.measures import any_of, is_failed_payment
from tillwatch.functions.times import period_start, shift_timestamp
from tillwatch.operators.gateway_trends import find_incidents
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS, gateway_metrics
from tillwatch.operators.skew import (
    build_hot_key_predicate,
    broadcast_join_if_small,
    salted_join,
)
from tillwatch.sources.tables import materialize

_INCIDENT_BOUNDS = ["incident_start", "incident_end"]
_INCIDENT_KEYS = ["gateway", *_INCIDENT_BOUNDS]
_SEGMENT_KEYS = ["gateway", "currency", "amount_range"]
_CONDITION_COLUMNS = ["currency", "amount_range", "customer_id"]
_COUNT_COLUMNS = ["payments", "failures", "expected_failures"]

# Pseudo-count for smoothing a segment's baseline failure rate towards the overall rate.
_PRIOR_PAYMENTS = 50
# Penalty subtracted from the log-likelihood ratio for each condition in a cause.
_CONDITION_PENALTY = 1.5


def find_root_causes(
    payments: DataFrame, orders: DataFrame, max_causes: int = 3
) -> DataFrame:
    """Find root causes for every incident (a gateway's consecutive red windows), of any size.

    Each combination of currency, amount range and customer at the gateway is scored against the
    baseline failure rates outside incidents; null is a wildcard. To correct for multiple
    comparisons, the best combination is reported only if its likelihood ratio exceeds the number
    of combinations searched. Its payments are then excluded and the search repeats, up to
    `max_causes` times. Remaining failures go into a row with `is_explained` false, so an
    incident's rows are disjoint and sum to its total failures.
    """
    cells = materialize(_incident_cells(payments, orders))
    totals = cells.groupBy(*_INCIDENT_KEYS).agg(
        F.sum("failures").alias("incident_failures")
    )
    is_hot = build_hot_key_predicate(cells, _INCIDENT_KEYS)
    ranked_causes = []
    for rank in range(1, max_causes + 1):
        best_causes = materialize(_best_combination(cells))
        ranked_causes.append(best_causes.withColumn("cause_rank", lit(rank)))
        cells = _filter_unexplained_cells(cells, best_causes, is_hot)
    causes = (
        cells.groupBy(*_INCIDENT_KEYS)
        .agg(*_summed_counts())
        .filter(col("failures") > 0)
    )
    for best_causes in ranked_causes:
        causes = causes.unionByName(best_causes, allowMissingColumns=True)
    return causes.join(totals, _INCIDENT_KEYS).select(
        *_INCIDENT_KEYS,
        isnotnull("cause_rank").alias("is_explained"),
        "cause_rank",
        *_CONDITION_COLUMNS,
        *_COUNT_COLUMNS,
        "incident_failures",
        (col("failures") / col("incident_failures")).alias("explained_share"),
        "score",
    )


def amount_range(amount: Column) -> Column:
    """Bucket an amount into a power-of-ten range, e.g. `100 to 1000` (upper bound exclusive)."""
    zeros = repeat(lit("0"), length(amount.cast("long").cast("string")) - 1)
    bounds = concat(lit("1"), zeros, lit(" to 10"), zeros)
    return when(amount < 1, "below 1").otherwise(bounds)


def _incident_cells(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments, failures and expected failures by incident and all condition columns."""
    incident_windows = (
        find_incidents(gateway_metrics(payments))
        .withColumn("step", explode(sequence(lit(0), col("windows") - 1)))
        .select(
            shift_timestamp("incident_start", WINDOW, col("step")).alias(
                "window_start"
            ),
            *_INCIDENT_KEYS,
        )
    )
    segmented = payments.select(
        period_start("event_timestamp", WINDOW).alias("window_start"),
        "order_id",
        "gateway",
        coalesce("currency", lit(UNKNOWN)).alias("currency"),
        amount_range(col("amount")).alias("amount_range"),
        "status",
    )
    in_incident = isnotnull("incident_start")
    counts = materialize(
        broadcast_join_if_small(
            segmented, incident_windows, GATEWAY_WINDOW_KEYS, "left"
        )
        .groupBy(
            *_INCIDENT_BOUNDS,
            *_SEGMENT_KEYS,
            when(in_incident, col("order_id")).alias("order_id"),
        )
        .agg(
            count("*").alias("payments"),
            count_if(is_failed_payment()).alias("failures"),
        )
    )
    baseline_counts = counts.filter(~in_incident)
    incident_counts = counts.filter(in_incident)

    failures, total = baseline_counts.agg(F.sum("failures"), F.sum("payments")).first()
    overall_rate = ((failures or 0) + 1) / ((total or 0) + 2)
    smoothed_rate = (col("failures") + _PRIOR_PAYMENTS * overall_rate) / (
        col("payments") + _PRIOR_PAYMENTS
    )
    per_customer = (
        salted_join(
            incident_counts,
            orders.select("order_id", "customer_id"),
            ["order_id"],
            "left",
        )
        .fillna({"customer_id": UNKNOWN})
        .groupBy(*_INCIDENT_KEYS, *_CONDITION_COLUMNS)
        .agg(*_summed_counts()[:2])
    )
    baseline_rates = baseline_counts.select(
        *_SEGMENT_KEYS, smoothed_rate.alias("usual_rate")
    )
    joined = salted_join(
        per_customer,
        baseline_rates,
        _SEGMENT_KEYS,
        "left",
        build_hot_key_predicate(incident_counts, _SEGMENT_KEYS),
    )
    expected = col("payments") * coalesce("usual_rate", lit(overall_rate))
    return joined.withColumn("expected_failures", expected).drop("usual_rate")


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _best_combination(cells: DataFrame) -> DataFrame:
    """Return each incident's top-scoring combination if it passes the significance threshold."""
    payments, failures, expected = (col(name) for name in _COUNT_COLUMNS)

    def llr_term(observed: Column, baseline: Column) -> Column:
        return when(observed > 0, observed * log(observed / baseline)).otherwise(0.0)

    log_likelihood_ratio = llr_term(failures, expected) + llr_term(
        payments - failures, payments - expected
    )
    num_conditions = sum(isnotnull(name).cast("int") for name in _CONDITION_COLUMNS)
    score = F.round(
        log_likelihood_ratio - _CONDITION_PENALTY * num_conditions, 6
    ).alias("score")
    expanded = cells
    for name in _CONDITION_COLUMNS:
        expanded = expanded.withColumn(name, explode(array(name, lit(None))))
    candidate = when(
        failures > expected, struct(score, *_CONDITION_COLUMNS, *_COUNT_COLUMNS)
    )
    return (
        expanded.groupBy(*_INCIDENT_KEYS, *_CONDITION_COLUMNS)
        .agg(*_summed_counts())
        .groupBy(*_INCIDENT_KEYS)
        .agg(F.max(candidate).alias("best"), count("*").alias("searched"))
        .filter(col("best.score") > log("searched"))
        .select(*_INCIDENT_KEYS, "best.*")
    )


def _filter_unexplained_cells(
    cells: DataFrame, causes: DataFrame, is_hot: Column
) -> DataFrame:
    """Drop cells that match their incident's latest cause, if one was found."""
    conditions = causes.select(
        *_INCIDENT_KEYS, struct(*_CONDITION_COLUMNS).alias("cause")
    )
    is_unmatched = any_of(
        col(name) != col(f"cause.{name}") for name in _CONDITION_COLUMNS
    )
    joined = salted_join(cells, conditions, _INCIDENT_KEYS, "left", is_hot)
    return joined.filter(isnull("cause") | is_unmatched).drop("cause")
