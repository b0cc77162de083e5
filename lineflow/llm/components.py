"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.storage import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Each linked node's smallest reachable node: ``node``, ``root``, from ``links`` (``a``, ``b``; long).

    Every node keeps its smallest neighbour as parent; further smaller
    neighbours are linked with that parent, and parents are replaced by
    their own parents.  Both steps keep what is reachable, and chains halve,
    so the number of passes grows with the logarithm of the longest chain.
    Parents are saved before each join, so the join can split a hub with very
    many links.  Roots are left out.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = saved(links.filter("a != b").select(larger.alias("node"), smaller.alias("low")).distinct(), "links")
    while True:
        parents = saved(edges.groupBy("node").agg(F.min("low").alias("parent")), "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        climbed = parents.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("low"), F.col("above").isNotNull().alias("moved"))
        crossed = edges.join(parents, "node").filter("low != parent").select(
            F.greatest("low", "parent").alias("node"), F.least("low", "parent").alias("low"), F.lit(True).alias("moved"))
        step = saved(climbed.unionByName(crossed).groupBy("node", "low").agg(F.max("moved").alias("moved")), "links")
        if step.filter("moved").isEmpty():
            return parents.withColumnRenamed("parent", "root")
        edges = step.select("node", "low")
