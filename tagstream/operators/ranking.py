"""Counting and ranking: label and time-zone counts, top-k cuts, global ranks.

Counts are ``groupBy().count()``: Spark aggregates partially on each task
before the shuffle, so a label or zone holding a third of all rows costs one
partial row per task, not a third of the data in one task.  Top-k cuts use
``orderBy().limit()``, which Spark runs as a bounded per-task top-k and a
merge of k rows per task; ranks are numbered only after that cut, over at
most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import ensure_checkpoint_dir


def value_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null value of ``key``: columns key, count.

    Null keys are left out, as pandas' value_counts does; '' is a value.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def count_order(key: str) -> list[Column]:
    """Ranking order: count descending, then key ascending (ties keep the smaller key)."""
    return [F.col("count").desc(), F.col(key).asc()]


def top_k(counts: DataFrame, key: str, k: int, skip: int = 0) -> DataFrame:
    """The ``k`` most frequent keys, minus the first ``skip`` by position.

    Columns key, count, rank (1-based position among the k).  With ``skip=1``
    this is the charted leaderboard: ranks 2 to k, whatever holds rank 1.
    """
    if k < 0 or skip < 0:
        raise ValueError("k and skip must be non-negative")
    order = count_order(key)
    cut = counts.orderBy(*order).limit(k)
    ranked = cut.select(key, "count", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return ranked.where(F.col("rank") > F.lit(skip))


def top_k_without(counts: DataFrame, key: str, k: int, value: str) -> DataFrame:
    """The ``k`` most frequent keys with ``value`` then removed by value; ranks keep their positions."""
    return top_k(counts, key, k).where(F.col(key) != F.lit(value))


def rank_all(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number every row of ``df`` by ``order`` (1-based), without a single-task window.

    The rows are range-partitioned and sorted, the partitioning is frozen with
    a reliable checkpoint (under ``spark.checkpoint.dir``), and each row gets
    the number of rows in earlier partitions plus its position in its own
    partition.  Only one row per partition reaches the small offset table.
    """
    part = "__rank_part"
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn(part, F.spark_partition_id())
    frozen = sorted_rows.checkpoint(eager=True)
    sizes = frozen.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(
        part,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__start"),
    )
    within = Window.partitionBy(part).orderBy(*order)
    numbered = frozen.join(F.broadcast(starts), part).withColumn(
        name, (F.col("__start") + F.row_number().over(within)).cast("int")
    )
    return numbered.drop(part, "__start")
