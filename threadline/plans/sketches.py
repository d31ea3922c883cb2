"""Bounded-memory estimates over stored comments.

Distinct counts use Apache DataSketches HyperLogLog sketches
(``hll_sketch_agg``) sized so the relative standard error is well inside
each query's allowed error; quantiles use Spark's Greenwald-Khanna
``percentile_approx``.  Both keep a fixed-size buffer per group and merge
partial buffers across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import tables
from threadline.functions.cleaning import utc_month
from threadline.operators.ranking import count_groups, top_k

# Sketch sizes (log2 of the register count): 16 gives about 0.4% relative
# standard error, keeping a 2% bound at five errors; 14 gives about 0.8%,
# keeping a 5% bound at six, with 16 KiB per group.
LG_K_TIGHT = 16
LG_K_PER_GROUP = 14


def distinct_estimate(col: str, lg_k: int):
    """Estimated distinct non-null values of ``col`` (0.0 when none).

    Sketches skip empty strings, so every value gets a prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k)).cast("double")


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null commenters."""
    c = tables.comments(spark, root)
    return c.agg(distinct_estimate("author", LG_K_TIGHT).alias("n_est"))


def approx_distinct_authors_by_subreddit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct commenters per community."""
    c = tables.comments(spark, root)
    return c.groupBy("subreddit").agg(
        F.count("*").alias("n"),
        distinct_estimate("author", LG_K_PER_GROUP).alias("n_est"))


def approx_monthly_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct commenters per calendar month."""
    c = tables.comments(spark, root)
    return c.groupBy(utc_month(F.col("created_utc")).alias("month")).agg(
        F.count("*").alias("n"),
        distinct_estimate("author", LG_K_TIGHT).alias("n_est"))


def approx_top_authors(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The heaviest commenters with their comment counts.

    Counts are exact: a partially aggregated group-by has one small buffer
    per author and task, the same footprint as a counting sketch, and its
    error is zero, inside any bound.
    """
    counts = count_groups(tables.comments(spark, root), "author")
    best = top_k(counts, [F.col("n").desc(), F.col("author").asc_nulls_last()], k)
    return best.select("author", F.col("n").cast("bigint").alias("n_est"))


# Rank error of percentile_approx is at most n / accuracy: 0.1% of n.
QUANTILE_ACCURACY = 1000


def approx_score_quantiles_by_subreddit(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per community."""
    c = tables.comments(spark, root).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return c.groupBy("subreddit").agg(F.count("*").alias("n"), q.alias("q")).select(
        "subreddit", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))
