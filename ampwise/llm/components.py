"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampwise.llm.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each link with ``m``, the least neighbour of its node ``u``. A node with very many
    links costs one row for each task before the shuffle, and its join is split by Spark."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (u, v; each link once, any direction) -> (node, root), root being
    the least node of the component. Nodes without a link to another one are left out.

    Alternates two steps until nothing changes, which takes about log(n)
    rounds: every node passes its larger neighbours to the least node it
    knows, then its smaller ones. Every round is written to the shared folder."""
    links = stored(links, "links").where("u <> v").selectExpr("greatest(u, v) u", "least(u, v) v").distinct()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        large = _to_least(both).selectExpr("v u", "least(m, u) v", "u mid").where("u > mid").select("u", "v")
        small = _to_least(large.distinct())
        small = small.select("u", F.col("m").alias("v")).union(small.where("v <> m").select("v", "m")).distinct()
        links = stored(small, "components")
        # The links form stars around the least nodes once a round changes nothing.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.selectExpr("u node", "v root").union(links.selectExpr("v node", "v root").distinct())
        before = now
