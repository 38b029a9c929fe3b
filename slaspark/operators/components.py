"""Connected components by alternating star contraction.

Every node first links its larger neighbours to its least neighbour, then each node
links its smaller neighbours and itself to the least of them.  Both steps shorten all
paths at once, so the rounds grow with the logarithm of the longest path rather than
with its length.  Each round is written to the shared folder, which cuts the
lineage: a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaspark.sources.storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """For links (u, v): every v with the least of u and all its v."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return links.join(least, "u")


def _is_done(links: DataFrame) -> bool:
    """True if every node links to one least node that links to none itself."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an edge list with the least node it is connected to.

    ``left`` and ``right`` hold nodes of one ordered type.  Edges with a null end are
    ignored; repeated edges and loops do no harm.  Returns ``node`` and ``component``.
    """
    pairs = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    pairs = stored(pairs.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(), "components")
    links = pairs.where("u > v")
    while not _is_done(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_least(large)
        links = small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(small.select("u", F.col("least").alias("v")))
        links = stored(links.where("u > v").distinct(), "components")
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    return nodes.join(links.select(F.col("u").alias("node"), "v"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the least left node of its connected component.

    ``edges`` holds one row per (left, right) link; the result has ``left`` and
    ``component``.  Each right node is replaced by links to its least left node.
    """
    links = edges.select(left, right).distinct()
    least = links.groupBy(right).agg(F.min(left).alias("__least"))
    found = connected_components(links.join(least, right), left, "__least")
    return found.withColumnRenamed("node", left)
