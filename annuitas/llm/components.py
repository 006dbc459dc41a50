"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuitas.llm.joins import SMALL_ROWS
from annuitas.session import ensure_checkpoint_dir

#: Edges in a stored partition; few edges aren't spread over very many files.
PARTITION_EDGES = 200_000


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each node: one row (node, component) per node that has an edge.

    ``edges`` holds two columns of one comparable type; direction, repeats and self-loops don't matter.
    Each round links every node to the smallest of its neighbours, first from the larger nodes' side,
    then from the smaller ones'; it ends when a round changes nothing. Minima are combined before each
    shuffle, so a node with very many edges doesn't gather in one task. Rounds are cut off from their
    history by checkpoints in the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        # a round neither adds edges nor nodes to those counted here
        state = links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before, n = state, state[0]
        side = F.broadcast if 2 * n <= SMALL_ROWS else lambda rows: rows
        links = links.coalesce(-(-n // PARTITION_EDGES) or 1)
        both = links.union(links.select("v", "u"))
        low = _neighbour_minimum(both).withColumn("low", F.least("low", "u"))
        links = both.join(side(low), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = _neighbour_minimum(links)
        links = (links.join(side(low), "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low)).distinct().checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
