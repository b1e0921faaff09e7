"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.storage import checkpointed


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def _edges(pairs: DataFrame) -> DataFrame:
    """Distinct edges with the larger end first; loops are left out."""
    return pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _reattach_above(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node in its neighbourhood."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lows = _lowest_neighbour(both).select("u", F.least("u", "low").alias("low"))
    return _edges(both.join(lows, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))


def _reattach_below(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    joined = links.join(_lowest_neighbour(links), "u")
    return _edges(joined.select(F.explode(F.array(
        F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
    )).alias("e")).select("e.*"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``pairs (u, v)`` that has a smaller node in its component.

    ``component`` is the smallest node reachable. Nodes that are themselves the
    smallest, and nodes without links, have no row. Edges are re-tied to ever
    smaller neighbours until every component is a star; the number of edges
    never grows and no step gathers a component in one place. Each round is
    checkpointed. Null ends are ignored; an empty table gives an empty one.
    """
    links = checkpointed(_edges(pairs.select("u", "v").dropna()))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        links = checkpointed(_reattach_below(_reattach_above(links)))
