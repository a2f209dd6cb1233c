"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linescope.session import stored


def _rank(turn: int, node: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), node).alias("hash"), node.alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that a link touches.

    `links` has long columns `a` and `b`; direction, repeats and self links do not matter,
    and a link with a null end is ignored. Returns `node` and `component`, where
    `component` is one of the component's nodes, the same for all of them. No links give
    an empty table.

    Each round joins every node to its neighbour (or itself) of smallest hash, then
    replaces the ends of all links by these choices and drops links that became loops. The
    hash changes per round, so chains and stars alike shrink by a constant factor and the
    number of rounds grows with the logarithm of the component size. Choices are
    aggregates and joins; no component is ever gathered in one place.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct()
    links = stored(links, "links")
    members = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not links.isEmpty():
        choice = (
            links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
            .groupBy(F.col("l.a").alias("from"))
            .agg(F.min(_rank(turn, F.col("l.b"))).alias("best"))
            .select("from", F.least(F.col("best"), _rank(turn, F.col("from")))["id"].alias("to"))
        )
        choice = stored(choice, "choices")
        members = stored(
            members.join(choice, members["component"] == choice["from"], "left").select("node", F.coalesce("to", "component").alias("component")),
            "components",
        )
        left, right = choice.toDF("a", "a2"), choice.toDF("b", "b2")
        links = stored(
            links.join(left, "a").join(right, "b").where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
            "links",
        )
        turn += 1
    return members
