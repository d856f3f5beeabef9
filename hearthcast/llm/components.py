"""Connected components of a graph that is a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.storage import stored


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself."""
    if larger_only:
        sides = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    # Stored, so that the links of a node with very many neighbours can be split in the join.
    lowest = stored(sides.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "components")
    moved = sides.join(lowest, "u")
    if larger_only:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return (moved.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(lowest.select("u", F.col("low").alias("v"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with a link.

    ``links`` has columns ``u`` and ``v``. Each round links the neighbours of
    every node to the smallest one, alternately over larger and over smaller
    neighbours, until only stars are left; their number of rounds grows with
    the logarithm of the longest chain. Every round is written to the shared
    folder, and only a count and a checksum come back.
    """
    edges = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        for larger_only in (True, False):
            edges = stored(_toward_smallest(edges, larger_only).where("u <> v").distinct(), "components")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
