"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curato.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of `links` (a, b): rows (node, root), the root being its smallest node.

    Every round hands each node the smallest root among its neighbours, which it
    passes on to its former root, and then follows the roots' own roots, so chains
    shorten by half or more.  All state
    lives in stored tables; the driver only sees how many nodes changed.
    Both joins read stored tables, which lets Spark split a hub's links over tasks.
    No links give no rows.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links"
    )
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        offered = (
            both.join(roots, both["a"] == roots["node"]).select(F.col("b").alias("node"), "root", F.lit(False).alias("own"))
        )
        hooked = stored(
            offered.union(roots.select("node", "root", F.lit(True)))
            .groupBy("node").agg(F.min("root").alias("root"), F.min(F.when(F.col("own"), F.col("root"))).alias("before")),
            "hooked",
        )
        told = hooked.where("root < before").select(F.col("before").alias("node"), "root", F.lit(None).cast(hooked.schema["before"].dataType))
        passed = stored(hooked.select("node", "root", "before").union(told).groupBy("node").agg(F.min("root").alias("root"), F.min("before").alias("before")), "passed")
        above = passed.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        roots = stored(
            passed.join(above, "root", "left")
            .select("node", F.least("root", "higher").alias("root"), "before"),
            "roots",
        )
        if roots.where("root < before").isEmpty():
            return roots.select("node", "root")
        roots = roots.select("node", "root")
