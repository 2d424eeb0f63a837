"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.steps import skew_join, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the edges (``a``, ``b``) with a ``root`` that uniquely identifies its component.

    Each iteration contracts every node into the neighbor (or itself) with the smallest hash and rewrites the edges
    between the contracted nodes. A high-degree node is eliminated within two iterations. The hash is reseeded every
    three iterations, so a long chain needs only a logarithmic number of them. Neighbors are aggregated, never collected
    into lists, and the edges of a high-degree node are spread across tasks to avoid skew.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        candidates = endpoints.select(
            "node", F.explode(F.array("a", "b")).alias("choice")
        )
        root = F.min_by(
            "choice", F.xxhash64("choice", F.lit(len(mappings) // 3))
        ).alias("root")
        degree = F.count_if(F.col("node") == F.col("choice")).alias("uses")
        mapping = store(candidates.groupBy("node").agg(root, degree), "merges")
        for endpoint_col in ("a", "b"):
            edges = skew_join(
                edges,
                mapping.withColumnRenamed("node", endpoint_col),
                endpoint_col,
                ["a", "b"],
            )
            edges = edges.withColumn(endpoint_col, F.col("root")).drop("root")
        edges = _normalize_edges(edges)
        mappings.append(mapping.drop("uses"))

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, roots.toDF("root", "final"), "root", ["node"], "left"
        )
        roots = joined.select("node", F.coalesce("final", "root").alias("root"))
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return store(ordered.distinct(), "links")
