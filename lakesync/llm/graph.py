"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.selection import PARTITION_ROWS


def _toward_least(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least of its neighbourhood."""
    both = links.union(links.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root")


def _fold(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("root"))
    moved = down.join(least, "node").where("other > root").select(F.col("other").alias("node"), "root")
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node, root (the least node of its component).

    ``links`` has two columns of ids.  Alternates two local steps until
    nothing changes, in about log(N) rounds; a node with very many links
    needs no task that holds them all.  Roots themselves are not listed.
    """
    links = links.toDF("node", "root").where("node <> root").select("node", "root").distinct().checkpoint()
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if mark == state:
            return links
        state = mark
        # The steps add no links, so this many partitions do for all of them.
        parts = mark[0] // PARTITION_ROWS + 1
        links = _fold(_toward_least(links.coalesce(parts)).coalesce(parts)).coalesce(parts).checkpoint()
