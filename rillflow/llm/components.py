"""Connected components of a graph whose links lie spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.texts import stored


def _to_smallest(links: DataFrame, inward: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them.

    With ``inward``, a node ties itself and its smaller neighbours; otherwise its
    larger ones. The minimum is found by aggregation and joined back, so a node
    with very many neighbours is never gathered in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if not inward:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = links.join(smallest, "a")
    if inward:
        return tied.select("b", "least").union(smallest.select("a", "least")).toDF("a", "b").where("a != b").distinct()
    return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps until the links stay the same: tie larger neighbours to
    the smallest one, then smaller neighbours. Every component ends as a star
    around its smallest node, after a number of rounds that grows with the
    logarithm of its size. Each round is kept in the shared folder; only a row
    count and a checksum reach the driver. Null ends and loops are left out.
    """
    links = stored(links.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        count, check = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not count or (count, check) == before:
            return links.toDF("node", "component").union(links.select("b", F.col("b"))).distinct()
        before = count, check
        links = stored(_to_smallest(_to_smallest(links, inward=False), inward=True))
