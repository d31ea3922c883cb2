"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps neither recompute it nor depend on any one executor, and
    Spark knows its size when it picks a join strategy.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def once(value: Column) -> Column:
    """``value``, computed once a row.

    Spark merges projections, which would move an array's expression into the
    lambda functions that read the array and evaluate it for every element.
    It doesn't do so with the output of a generator.
    """
    return F.explode(F.array(value))
