"""Connected components of a large set of links, by shrinking them into stars.

Each round ties every node's larger neighbours to its smallest one, then does the same among
its smaller neighbours. Links are only ever moved towards smaller nodes, so the graph keeps its
components while they flatten into stars. A round is a few aggregations and joins; nothing is
gathered per component, and each round is cut to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsanalytics.llm.common import cut


def _towards_smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``: its neighbours ``b`` and ``a`` itself, each tied to the smallest of them."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    ends = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return ends.filter(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, root), roots included.

    ``links``: two columns of one orderable type, in either direction; rows with a null end or
    two equal ends are ignored. No links give no rows."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("apart"))
    links, state = cut(links.filter("apart").drop("apart").distinct()), None
    while True:
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == tuple(sums):
            break
        state = tuple(sums)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut(_towards_smallest(large.distinct()))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
