"""Cluster records that are transitively linked by shared identifiers.

The components are found by alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). The number of steps grows logarithmically with the longest path. Each step is an
aggregation and a `lookup_join`, so the edges of a high-degree node never end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.text import normalize_email, normalize_phone
from changeflow.operators.joins import lookup_join
from changeflow.storage.scratch import stage


def cluster_by_contact(customers: DataFrame) -> DataFrame:
    """Cluster by past or present emails and phones, returning each `id` with its cluster's minimum id and size."""
    valid_customers = customers.filter("id IS NOT NULL")
    # An email contains @ and a phone only digits, so one column can hold both.
    contacts = F.array(normalize_email(F.col("email")), normalize_phone(F.col("phone")))
    id_contacts = valid_customers.select(
        "id", F.explode(contacts).alias("contact")
    ).filter("contact IS NOT NULL")
    # Linking each id to the minimum id for its contact gives the same components as linking all pairs.
    shared = (
        id_contacts.groupBy("contact")
        .agg(F.min("id").alias("low"), F.max("id").alias("top"))
        .filter("low < top")
    )
    edges = (
        lookup_join(id_contacts, shared, ["contact"], "inner")
        .filter("id > low")
        .selectExpr("id AS high", "low")
    )

    members = connected_components(edges).selectExpr("high AS id", "low AS cluster_id")
    sizes = members.groupBy("cluster_id").agg(F.expr("count(*) + 1 AS cluster_size"))
    clustered = lookup_join(members, sizes, ["cluster_id"]).unionByName(
        sizes.withColumn("id", F.col("cluster_id"))
    )
    return (
        valid_customers.select("id")
        .distinct()
        .join(clustered, "id", "left")
        .selectExpr(
            "id",
            "coalesce(cluster_id, id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from `high` to a smaller `low` to one edge from each non-root node to its component's minimum."""
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges), like=edges))
    return edges


def _with_min_neighbour(edges: DataFrame, node_col: str, like: DataFrame) -> DataFrame:
    """Add `least`: the minimum of the node in `node_col` and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_col)
    )
    return lookup_join(edges, min_neighbours, [node_col], like=like).withColumn(
        "least", F.coalesce("least", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return _with_min_neighbour(edges, "low", edges).selectExpr("high", "least AS low")


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges, "high", like)
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
