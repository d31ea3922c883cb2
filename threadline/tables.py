"""Names and readers of the stored tables and the dump-line table.

A table root is a folder holding one Parquet dataset per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMMENT = "forum_comment"
SUBMISSION = "forum_submission"
SUBREDDIT = "forum_subreddit"
DUMP_LINES = "dump_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COMMENT)


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBMISSION)


def subreddits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBREDDIT)


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """The dump lines, in at least one partition per core.

    Decoding a line costs far more than moving it, so a table whose few row
    groups would leave cores idle is spread first.  Larger tables are read
    as they are, without a shuffle.
    """
    lines = read_table(spark, root, DUMP_LINES)
    cores = spark.sparkContext.defaultParallelism
    return lines if lines.rdd.getNumPartitions() >= cores else lines.repartition(cores)
