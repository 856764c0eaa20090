"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node with an edge; a component is named after its smallest node.

    ``edges`` has columns a and b of whole numbers. Every round ties the
    neighbours of each node to the smallest node around it, first the larger
    ones and then the smaller ones, which keeps components and ends with a star
    around each smallest node after about as many rounds as the logarithm of the
    longest path. Nodes with many edges are only ever aggregated and joined,
    never gathered. Loops and repeated edges do no harm; edges with a missing
    end are left out.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        tied = larger.join(root, "a").select(
            F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        now = stored(tied.select("e.*").where("a != b").distinct(), "edges")
        roots = now.select(F.col("b").alias("star")).distinct()
        if now.join(roots, F.col("a") == F.col("star"), "left_semi").isEmpty() and not _forked(now):
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                roots.select(F.col("star").alias("id"), F.col("star").alias("component")))


def _forked(edges: DataFrame) -> bool:
    """Whether some node is tied to two others."""
    return not edges.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
