"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hashing node among itself and its neighbours. The graph
shrinks by a constant factor regardless of topology, so long chains converge as quickly as large stars.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotabook.scaling.joins import salted_join
from quotabook.sources.scratch import materialize


def build_edges_by_shared_key(node_keys: DataFrame, shared_key: str) -> DataFrame:
    """Build edges (`a`, `b`) connecting `node` values that have the same `shared_key` value.

    Each node links only to the lowest node in its group, so a key shared by n nodes yields fewer than n edges.
    """
    hubs = node_keys.groupBy(shared_key).agg(
        F.min("node").alias("a"), F.max("node").alias("highest")
    )
    edges = salted_join(
        node_keys, hubs.filter("a < highest"), shared_key, spread_by="node"
    )
    return edges.selectExpr("a", "node AS b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another by an edge (`a`, `b`) with a representative node of its `component`."""
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        # Use each seed twice: a star's hub takes the min-hash label first, then propagates it to all leaves.
        mapping = materialize(
            _find_min_hash_neighbours(edges, seed=len(contractions) // 2)
        )
        contractions.append(mapping)
        for end in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(end, "merged"), end)
                .withColumn(end, col("merged"))
                .drop("merged")
            )
        edges = _normalize_edges(edges)

    components = edges.toDF("node", "component").limit(0)
    for mapping in reversed(contractions):
        labelled_nodes = mapping.join(
            components.toDF("merged", "component"), "merged", "left"
        )
        components = labelled_nodes.selectExpr(
            "node", "coalesce(component, merged) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS merged")
    )
