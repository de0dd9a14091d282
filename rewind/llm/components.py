"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewind.llm.staging import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with its component: rows (node, root).

    Each pass sends a node to the smallest of itself and its neighbours and contracts the
    links along those steps, until none is left. Node ids should be hashes, so that a pass
    removes a constant share of the nodes. Every step is a map-side combined aggregation or
    a join with one row per node, so a node with very many links is no hot spot. An empty
    link table gives an empty result.
    """
    left = stored(links.selectExpr("least(a, b) a", "greatest(a, b) b").where("a != b").distinct(), "links")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        both = left.union(left.selectExpr("b", "a"))
        parent = stored(both.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a node", "least(a, b) parent"), "parents")
        steps.append(parent)
        moved = left.join(parent.selectExpr("node a", "parent pa"), "a").join(parent.selectExpr("node b", "parent pb"), "b")
        left = stored(moved.where("pa != pb").selectExpr("least(pa, pb) a", "greatest(pa, pb) b").distinct(), "links")
    if not steps:
        return left.selectExpr("a node", "b root")
    labels = steps[0].selectExpr("node", "parent root")
    for step in steps[1:]:
        labels = labels.join(step.selectExpr("node root", "parent"), "root", "left").selectExpr("node", "coalesce(parent, root) root")
    return stored(labels, "labels")
