"""Connected components of a graph given as an edge table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import ensure_checkpoint_dir

#: Parts into which a node's neighbours are dealt, so that the middle of a large star is no single task's work.
PARTS = 16


def _point_at_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Let each node's larger (or smaller) neighbours point at the least node around it."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    around = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other"))) if larger else down
    least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    dealt = around.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(PARTS)))
    moved = dealt.join(least.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint")))), ["node", "part"])
    if larger:
        moved = moved.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(own)
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node of each node's component: ``node``, ``root``; roots themselves are left out.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Each round
    hangs neighbours on smaller nodes until only stars are left, which takes
    about as many rounds as the largest component has binary digits.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = _point_at_least(_point_at_least(edges, True), False).checkpoint()
