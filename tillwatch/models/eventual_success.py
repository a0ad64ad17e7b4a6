"""The probability that a payment attempt eventually succeeds, including retries.

Retries form an absorbing Markov chain whose states are the gateways: an attempt succeeds, is
abandoned, or is retried at some gateway. The linear system is solved exactly for any retry depth
by Gauss-Jordan elimination, one block of gateways per pass.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from tillwatch.functions.measures import succeeded
from tillwatch.operators.attempts import attempts_until_paid
from tillwatch.operators.skew import salted_join
from tillwatch.sources.tables import run_materialized_stages, materialize

GATEWAYS_PER_BLOCK = 1000


def eventual_success(
    payments: DataFrame, gateways_per_block: int = GATEWAYS_PER_BLOCK
) -> DataFrame:
    """Return each gateway's attempt count, direct success rate, and success rate with retries."""
    transitions_df = materialize(
        attempts_until_paid(payments)
        .groupBy(col("previous.gateway").alias("origin"), "gateway")
        .agg(count("*").alias("attempts"), count_if(succeeded()).alias("successes"))
    )
    # High-volume gateways connect to most others; eliminating them last keeps the system sparse.
    elimination_order = (
        row_number().over(Window.orderBy(F.sum("attempts"), "gateway")) - 1
    )
    gateways_df = materialize(
        transitions_df.groupBy("gateway").agg(
            F.sum("attempts").alias("attempts"),
            (F.sum("successes") / F.sum("attempts")).alias("direct_success"),
            floor(elimination_order / gateways_per_block).alias("block"),
        )
    )

    # P(gateway) is the sum of its terms: weight * P(onward), or just weight if `onward` is null.
    retries_df = transitions_df.select("origin", "gateway", "attempts").toDF(
        "gateway", "onward", "count"
    )
    successes_df = transitions_df.select(
        "gateway", lit(None).cast("string"), "successes"
    )
    terms = salted_join(
        retries_df.union(successes_df), gateways_df, ["gateway"]
    ).select(
        "block", "gateway", "onward", (col("count") / col("attempts")).alias("weight")
    )
    blocks = range(math.ceil(gateways_df.count() / gateways_per_block))
    terms = run_materialized_stages(
        terms, [partial(_eliminate, block=block) for block in blocks]
    )

    solution_df = terms.groupBy("gateway").agg(F.sum("weight").alias("value"))
    clamped_rate = least(greatest("value", "direct_success"), lit(1.0)).alias(
        "eventual_success"
    )
    return gateways_df.join(solution_df, "gateway").select(
        "gateway", "attempts", "direct_success", clamped_rate
    )


def _eliminate(terms: DataFrame, block: int) -> DataFrame:
    """Eliminate the block's gateways from the right-hand side of every equation."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_block(equations: pa.Table) -> pa.Table:
        gateway_names = pa.concat_arrays(
            [equations[side].combine_chunks() for side in ("gateway", "onward")]
        )
        encoded = gateway_names.dictionary_encode(null_encoding="encode")
        rows, columns = encoded.indices.to_numpy().reshape(2, -1)
        block_size = rows.max() + 1
        weights = np.zeros((block_size, len(encoded.dictionary)))
        np.add.at(weights, (rows, columns), equations["weight"].to_numpy())
        solution = np.linalg.solve(
            np.eye(block_size) - weights[:, :block_size], weights[:, block_size:]
        )
        is_constant = encoded.dictionary.is_null().to_numpy(zero_copy_only=False)[
            block_size:
        ]
        rows, columns = ((solution != 0) | is_constant).nonzero()
        gateway = encoded.dictionary.take(rows)
        next_gateway = encoded.dictionary.take(block_size + columns)
        return pa.table(
            {
                "gateway": gateway,
                "onward": next_gateway,
                "weight": solution[rows, columns],
            }
        )

    is_in_block = col("block") == block
    schema = "gateway string, onward string, weight double"
    solved_df = materialize(
        terms.filter(is_in_block).groupBy("block").applyInArrow(solve_block, schema)
    )
    substituted_df = salted_join(
        terms.filter(~is_in_block),
        solved_df.toDF("onward", "beyond", "factor"),
        ["onward"],
        "left",
    )
    next_gateway = when(isnull("factor"), col("onward")).otherwise(col("beyond"))
    return (
        substituted_df.groupBy("block", "gateway", next_gateway.alias("onward"))
        .agg(F.sum(col("weight") * coalesce("factor", lit(1.0))).alias("weight"))
        .unionByName(solved_df.withColumn("block", lit(block)))
    )
