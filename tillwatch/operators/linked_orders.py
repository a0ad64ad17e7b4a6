"""Group orders linked by shared payment ids into reconciliation cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import broadcast_join_if_small, salted_join
from tillwatch.sources.tables import materialize


def group_linked_orders(payments: DataFrame) -> DataFrame:
    """Return each order's group id (the minimum order id) and group order and payment id counts.

    Only payment ids shared by several orders enter the graph. Each links its orders to the one
    with the minimum id (its `owner`), so the edge count is linear rather than quadratic.
    """
    order_payments = payments.select("order_id", "payment_id")
    shared_payments = (
        order_payments.dropna()
        .groupBy("payment_id")
        .agg(F.min("order_id").alias("owner"), F.max("order_id").alias("other"))
        .filter(col("owner") != col("other"))
        .drop("other")
    )
    edges = materialize(
        broadcast_join_if_small(order_payments, shared_payments, ["payment_id"])
        .filter(col("order_id") != col("owner"))
        .distinct()
    )
    components = connected_components(
        edges.select("order_id", "owner").toDF("node", "peer")
    )

    # Count a shared payment id only for its owner to avoid double counting within a group.
    has_payment_id = isnotnull("payment_id").cast("long")
    payment_counts = order_payments.distinct().select(
        "order_id", has_payment_id.alias("owned")
    )
    non_owner_adjustments = edges.select("order_id", lit(-1).alias("owned"))
    orders = materialize(
        payment_counts.unionByName(non_owner_adjustments)
        .groupBy("order_id")
        .agg(F.sum("owned").alias("owned"))
        .join(components.toDF("order_id", "leader"), "order_id", "left")
    )

    linked = orders.filter(isnotnull("leader"))
    groups = linked.groupBy("leader").agg(
        F.min("order_id").alias("group_id"),
        count("*").alias("group_orders"),
        F.sum("owned").alias("group_payments"),
    )
    unlinked = orders.filter(isnull("leader")).select(
        "order_id",
        col("order_id").alias("group_id"),
        lit(1).cast("long").alias("group_orders"),
        col("owned").alias("group_payments"),
    )
    return unlinked.unionByName(
        salted_join(linked, groups, ["leader"]).select(*unlinked.columns)
    )
