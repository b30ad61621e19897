"""Connected components of an undirected graph, by repeated contraction.

Every round points each remaining node at its least neighbour, follows these
pointers to their ends and replaces the endpoints of all edges by what they
point at. Edges inside one group vanish, so the edge table shrinks from round to
round and long chains take a number of rounds that grows with the logarithm of
their length. All steps are joins and partially aggregated groupings: a node
with very many edges is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is the least node reachable.

    Edges with a null end are ignored; repeated edges, both directions of one
    edge and loops are allowed. A node that has only a loop is its own
    component. An empty edge table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    members = given.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root"))
    left = _proper(given).checkpoint()
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("at"), F.least("a", "b").alias("to")).checkpoint()
        jump = _to_the_end(least)
        members = _follow(members, jump, "root").checkpoint()
        left = _proper(_follow(_follow(left, jump, "a"), jump, "b")).checkpoint()
    return members.select("node", F.col("root").alias("component"))


def _to_the_end(jump: DataFrame) -> DataFrame:
    """Follow every pointer to its end; each step doubles the distance that a pointer spans."""
    while True:
        onward = jump.select(F.col("at").alias("to"), F.col("to").alias("beyond"))
        further = jump.join(onward, "to").select("at", F.col("beyond").alias("to"), (F.col("to") != F.col("beyond")).alias("moved")).checkpoint()
        jump = further.drop("moved")
        if further.where("moved").isEmpty():
            return jump


def _proper(edges: DataFrame) -> DataFrame:
    """Each edge once, without loops."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(df: DataFrame, jump: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by what it points at; values without a pointer stay."""
    moved = df.join(jump, F.col(column) == F.col("at"), "left")
    return moved.withColumn(column, F.coalesce("to", column)).drop("at", "to")
