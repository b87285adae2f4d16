"""Connected components of a table of links, found by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmflow.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id of the component) for every id in ``links`` (columns ``a``, ``b``).

    In each step every id joins the neighbour that comes first in that step's
    order, and links between joined ids vanish. The first order is that of the
    ids, which settles stars around small ids at once. Later orders are drawn
    anew by hashing, so that long chains also shrink by a constant factor. Both
    links and labels stay in written tables; only emptiness is asked for.
    """
    links = settled(links.select("a", "b").where("a <> b").distinct(), "links")
    labels, step = None, 0
    while labels is None or not links.isEmpty():

        def rank(id_col: str | Column, step: int = step) -> Column:
            column = F.col(id_col) if isinstance(id_col, str) else id_col
            return (column if step == 0 else F.xxhash64(column, F.lit(step))).alias("rank")

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = F.struct(rank("a"), F.col("a").alias("id"))
        moves = both.groupBy("a").agg(F.min(F.struct(rank("b"), F.col("b").alias("id"))).alias("best"))
        moves = settled(moves.select(F.col("a").alias("id"), F.least(own, "best")["id"].alias("to")), "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "at")
        else:
            step_to = moves.select(F.col("id").alias("at"), "to")
            labels = settled(labels.join(step_to, "at", "left").select("id", F.coalesce("to", "at").alias("at")), "labels")
        moved = links.join(moves.select(F.col("id").alias("a"), F.col("to").alias("x")), "a").join(
            moves.select(F.col("id").alias("b"), F.col("to").alias("y")), "b"
        )
        links = settled(moved.select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct(), "links")
        step += 1
    roots = labels.groupBy("at").agg(F.min("id").alias("root"))
    return labels.join(roots, "at").select("id", "root")
