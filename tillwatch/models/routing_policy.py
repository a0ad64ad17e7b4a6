"""Gateway routing policy for first attempts and retries.

Checkout is modelled as a Markov decision process per order currency. The state is the gateway of
the last unsuccessful attempt, the action is the next gateway to try, and a customer may abandon
checkout after any unsuccessful attempt. Probabilities are estimated from historical attempts,
which were not randomly assigned, so the policy should be validated with an experiment.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    try_divide,
)

from tillwatch.conventions import UNKNOWN
from tillwatch.functions.measures import succeeded
from tillwatch.operators.attempts import attempts_until_paid
from tillwatch.operators.ordered import first_per_key, top_n_per_key
from tillwatch.sources.tables import materialize

# Pseudo-count for smoothing an estimate towards its prior, the next coarser estimate.
PRIOR_ATTEMPTS = 20

_STATE_KEYS = ["currency", "after_gateway"]


def count_transitions(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count attempts and successes by order currency, previous gateway and attempted gateway.

    Orders missing from `orders` fall back to the first non-null currency among their payments.
    """
    transition_keys = ["after_gateway", "gateway"]
    currency = col("currency")
    currencies = (
        payments.select(
            "order_id", lit(True).alias("is_fallback"), "event_timestamp", currency
        )
        .union(orders.select("order_id", lit(False), "event_timestamp", currency))
        .where(currency.isNotNull())
        .transform(first_per_key, ["order_id"], ["is_fallback", "event_timestamp"])
    )
    return (
        attempts_until_paid(payments)
        .groupBy("order_id", col("previous.gateway").alias("after_gateway"), "gateway")
        .agg(count("*").alias("attempts"), count_if(succeeded()).alias("successes"))
        .join(currencies, "order_id", "left")
        .groupBy(coalesce(currency, lit(UNKNOWN)).alias("currency"), *transition_keys)
        .agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"))
    )


def routing_policy(transitions: DataFrame) -> DataFrame:
    """Select the best `next_gateway` per currency and `after_gateway` (null for a first attempt).

    `success_probability` applies to the next attempt and can be compared with the historical
    `observed_success_rate`. `paid_probability` is the probability of eventual payment under the
    policy. Each currency is solved by policy iteration on its transition table, whose size
    depends on the number of gateways rather than on payment volume.
    """

    # Nested so that it is pickled by value and executors do not need this package.
    def solve_policy(candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("next_gateway", ignore_index=True)
        gateways = pd.concat([candidates.after_gateway, candidates.next_gateway])
        state, next_state = gateways.factorize(use_na_sentinel=False)[0].reshape(2, -1)
        success_prob = candidates.success_probability.to_numpy()
        continue_prob = (1 - success_prob) * candidates.pop(
            "retry_probability"
        ).to_numpy()
        values = np.zeros(state.max() + 1)
        while True:
            q_values = success_prob + continue_prob * values[next_state]
            best = pd.Series(q_values.round(12)).groupby(state).idxmax().to_numpy()
            if (q_values[best] <= values + 1e-11).all():
                return candidates.assign(paid_probability=q_values.clip(max=1)).iloc[
                    best
                ]
            values = success_prob[best]
            discount = continue_prob[best]
            successor = next_state[best]
            # Policy evaluation: each iteration doubles the number of attempts the values cover.
            for _ in range(64):
                values = values + discount * values[successor]
                discount = discount * discount[successor]
                successor = successor[successor]

    transitions = materialize(transitions)
    candidates = _candidate_gateways(
        transitions, materialize(_gateway_rates(transitions))
    ).select(
        *_STATE_KEYS,
        col("gateway").alias("next_gateway"),
        col("attempts").alias("supporting_attempts"),
        "observed_success_rate",
        "success_probability",
        "retry_probability",
    )
    output_schema = candidates.withColumnRenamed(
        "retry_probability", "paid_probability"
    ).schema
    return candidates.groupBy("currency").applyInPandas(
        solve_policy, output_schema.toNullable()
    )


def _smoothed_rate(hits: Column, trials: Column, prior_rate: Column) -> Column:
    return (hits + PRIOR_ATTEMPTS * prior_rate) / (trials + PRIOR_ATTEMPTS)


def _gateway_rates(transitions: DataFrame) -> DataFrame:
    """Estimate success and retry-after-failure probabilities per currency and gateway."""
    retries = transitions.dropna(subset="after_gateway").select(
        "currency",
        col("after_gateway").alias("gateway"),
        col("attempts").alias("retries"),
    )
    sums = [
        coalesce(F.sum(n), lit(0)).alias(n)
        for n in ("attempts", "successes", "retries")
    ]
    gateways = (
        transitions.unionByName(retries, True).groupBy("currency", "gateway").agg(*sums)
    )
    attempts = col("attempts")
    successes = col("successes")
    currency_window = Window.partitionBy("currency")

    def estimate_rate(hits: Column, trials: Column) -> Column:
        overall_rate = try_divide(
            F.sum(hits).over(currency_window), F.sum(trials).over(currency_window)
        )
        return _smoothed_rate(hits, trials, coalesce(overall_rate, lit(0.0)))

    return gateways.select(
        "currency",
        "gateway",
        estimate_rate(successes, attempts).alias("gateway_rate"),
        estimate_rate(col("retries"), attempts - successes).alias("retry_probability"),
    )


def _candidate_gateways(transitions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each state's candidates: the gateways tried from it plus the currency's best one."""
    best = top_n_per_key(
        rates, ["currency"], [desc("gateway_rate"), "gateway"], 1, "place"
    )
    after_gateway = explode(array("gateway", lit(None))).alias("after_gateway")
    states = rates.select("currency", after_gateway).distinct()
    fallbacks = states.join(best.select("currency", "gateway"), "currency")

    attempts = col("attempts")
    successes = col("successes")
    state_window = Window.partitionBy(*_STATE_KEYS)
    observed_rate = try_divide(
        F.sum(successes).over(state_window), F.sum(attempts).over(state_window)
    )
    # Retries succeed less often than first attempts at any gateway, so the gateway's overall
    # rate must be adjusted before it is used for an unobserved transition.
    stage_window = Window.partitionBy("currency", isnull("after_gateway"))
    expected = F.sum(attempts * col("gateway_rate")).over(stage_window)
    stage_factor = _smoothed_rate(
        F.sum(successes).over(stage_window), expected, lit(1.0)
    )
    prior_rate = least(col("gateway_rate") * stage_factor, lit(1.0))
    return (
        transitions.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy(*_STATE_KEYS, "gateway")
        .agg(*[coalesce(F.sum(n), lit(0)).alias(n) for n in ("attempts", "successes")])
        .withColumn("observed_success_rate", observed_rate)
        .join(rates, ["currency", "gateway"])
        .withColumn(
            "success_probability", _smoothed_rate(successes, attempts, prior_rate)
        )
    )
