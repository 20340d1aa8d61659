"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.relational import skew_join
from tickloom.session import store

# Contraction leaves star subgraphs around the lowest-ranked nodes. They only collapse in one step under the same
# node ordering, so each ordering is reused for several levels.
_LEVELS_PER_ORDER = 3


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` with its ``component``, given materialized ``edges`` with endpoints ``a`` and ``b``.

    Each node is merged into the lowest-ranked node among itself and its neighbours until no edges remain. The first
    levels rank by id, which resolves stars centred on their smallest id. Later levels rank by hash, which shrinks any
    graph geometrically. The result is materialized, and each component is identified by one of its nodes.
    """
    order_seed = depth // _LEVELS_PER_ORDER
    rank = (
        F.xxhash64("neighbour", F.lit(order_seed)) if order_seed else F.col("neighbour")
    )
    endpoints = edges.selectExpr("a", "b", "stack(2, a, b) AS node")
    neighbours = endpoints.selectExpr("node", "stack(2, a, b) AS neighbour")
    hubs = store(
        neighbours.groupBy("node").agg(F.min_by("neighbour", rank).alias("hub"))
    )

    contracted = (
        skew_join(endpoints, hubs, ["node"])
        .groupBy("a", "b")
        .agg(F.min("hub").alias("low"), F.max("hub").alias("high"))
    )
    remaining_edges = store(
        contracted.filter("low < high").selectExpr("low AS a", "high AS b").distinct()
    )
    if remaining_edges.isEmpty():
        return hubs.withColumnRenamed("hub", "component")
    hub_components = connected_components(remaining_edges, depth + 1).withColumnRenamed(
        "node", "hub"
    )
    labelled = skew_join(hubs, hub_components, ["hub"], "left")
    return store(labelled.selectExpr("node", "coalesce(component, hub) AS component"))


def update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with additional materialized ``edges``."""
    return (
        components
        if edges.isEmpty()
        else connected_components(edges.union(components.select("component", "node")))
    )
