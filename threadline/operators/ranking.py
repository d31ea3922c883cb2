"""Ranking: top-k reports and full rankings with a 1-based ``rank`` column.

A top-k report sorts with ``orderBy(...).limit(k)`` (Spark's
``TakeOrderedAndProject``: every partition keeps its own k best rows), then
numbers the k survivors.

A full ranking cannot use an unpartitioned window, which would pull every
row into one task.  Instead the rows are range-sorted, each row takes its
index inside its sorted partition, and a rank offset per partition (one row
per partition, so its size is bounded by the partition count) is added.
The sorted rows are checkpointed first so that the range boundaries are
computed once and both uses of them agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.session import checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order) with their rank."""
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def _in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted and stored, with each row's partition (``_pid``) and its
    place in it (``_mid``, ascending)."""
    checkpoint_dir(df.sparkSession)
    return (df.orderBy(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def _before_partition(rows: DataFrame, amount: Column) -> DataFrame:
    """``(_pid, _offset)``: the amount in all partitions before each."""
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("_pid").agg(amount.alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``.

    ``order`` must be a total order (add a unique key as the last column) so
    the result does not depend on partitioning.
    """
    rows = _in_order(df, order)
    first = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    ranked = rows.join(F.broadcast(_before_partition(rows, F.count("*"))), "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + first + 1).cast("bigint")) \
        .drop("_pid", "_mid", "_offset")


def running_total(df: DataFrame, value: str, total_col: str, order: list[Column]) -> DataFrame:
    """Every row of ``df`` with the sum of ``value`` over all rows before it
    in ``order``, a total order."""
    rows = _in_order(df, order)
    before = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(value).over(before), F.lit(0))
    totals = rows.withColumn("_inside", inside).join(F.broadcast(_before_partition(rows, F.sum(value))), "_pid")
    return totals.withColumn(total_col, F.col("_inside") + F.col("_offset")) \
        .drop("_pid", "_mid", "_inside", "_offset")


def with_next(df: DataFrame, value: str, next_col: str) -> DataFrame:
    """Every row of ``df`` with the ``value`` of the row after it in ascending
    order; null for the last one."""
    rows = _in_order(df, [F.col(value).asc()])
    inside = F.lead(value).over(Window.partitionBy("_pid").orderBy("_mid"))
    after = rows.groupBy("_pid").agg(F.min(value).alias("_n")).select(
        "_pid", F.lead("_n").over(Window.orderBy("_pid")).alias("_after"))
    return rows.withColumn("_inside", inside).join(F.broadcast(after), "_pid") \
        .withColumn(next_col, F.coalesce("_inside", "_after")).drop("_pid", "_mid", "_inside", "_after")


def best_of_each(df: DataFrame, group: str, value: str, tie: str, k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the greatest positive ``value`` in each group.

    Values are compared to 11 digits, so equal ones that were computed in
    another way are ties, which go by ``tie``.  Every task keeps its own best
    rows before they shuffle.
    """
    unit = F.pow(F.lit(10.0), F.floor(F.log10(value)) - 10)
    order = Window.partitionBy(group).orderBy((F.round(F.col(value) / unit) * unit).desc(), F.col(tie))
    return df.withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= k)


def count_groups(df: DataFrame, key: str) -> DataFrame:
    """``(key, n)``: rows per exact key value; NULL is one group."""
    return df.groupBy(key).agg(F.count("*").alias("n"))
