"""Influence of authors from the replies they draw.

An author's influence is a small base share plus what the authors who reply
to them pass on, each in proportion to their replies.  It is the sum of an
endless series: the base shares, what these pass on, what that passes on, and
so on.  Each term takes one join and one grouped sum.

The terms soon shrink by nearly the same factor for every author.  If each
author's term is between ``low`` and ``high`` times the one before, this holds
for all later terms too, as they are weighted sums of earlier ones.  So the
rest of the series is known within bounds, and the series ends where the
bounds are narrow enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.operators.threads import parent_links
from threadline.session import written

EXCLUDED = ("[deleted]", "AutoModerator")


def reply_counts(comments: DataFrame, exclude: tuple[str, ...] = EXCLUDED) -> DataFrame:
    """``(source, target, n)``: comments by one author in reply to another."""
    named = comments.where(F.col("author").isNotNull() & ~F.col("author").isin(*exclude)).select("id", "author")
    links = parent_links(comments).where(F.col("parent").isNotNull())
    replies = (links.join(named.withColumnRenamed("author", "source"), "id")
               .join(named.select(F.col("id").alias("parent"), F.col("author").alias("target")), "parent"))
    return replies.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))


def author_influence(comments: DataFrame, damping: float = 0.85, exclude: tuple[str, ...] = EXCLUDED,
                     tolerance: float = 2e-4) -> DataFrame:
    """``(author, replies, influence)`` of every author; influence sums to 1.

    The relative error of each influence is at most ``tolerance``.  Authors
    who reply to nobody pass their influence on to all authors alike.  A table
    without authors gives no rows.
    """
    counts = written(reply_counts(comments, exclude), "reply-counts")
    given = counts.groupBy("source").agg(F.sum("n").alias("given"))
    drawn = counts.groupBy(F.col("target").alias("author")).agg(F.sum("n").alias("replies"))
    shares = written(counts.join(given, "source").select(
        "source", "target", (F.col("n") / F.col("given")).alias("share")), "reply-shares")
    authors = written(comments.select("author").where(F.col("author").isNotNull() & ~F.col("author").isin(*exclude)).distinct()
               .join(drawn, "author", "left").join(given.withColumnRenamed("source", "author"), "author", "left")
               .select("author", F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
                       F.col("given").isNull().alias("silent")), "authors")
    n, silent = authors.agg(F.count("*"), F.count_if("silent")).first()
    if not n:
        return authors.select("author", "replies", F.lit(0.0).alias("influence"))
    base = (1 - damping) / n
    now = authors.withColumns({"total": F.lit(base), "term": F.lit(base)})
    spread, left, rest = base * silent, 1 - damping, damping / (1 - damping)
    while True:
        passed = (shares.join(now.select(F.col("author").alias("source"), "term"), "source")
                  .groupBy(F.col("target").alias("author")).agg(F.sum(F.col("share") * F.col("term")).alias("passed")))
        term = damping * (F.coalesce("passed", F.lit(0.0)) + spread / n)
        now = written(now.join(passed, "author", "left").withColumn("next", term)
               .select("author", "replies", "silent", (F.col("total") + F.col("next")).alias("total"),
                       F.col("next").alias("term"), F.try_divide("next", "term").alias("factor")), "influence")
        low, high, largest, spread = now.agg(
            F.min("factor"), F.max("factor"), F.max(F.col("term") / F.col("total")),
            F.sum(F.when(F.col("silent"), F.col("term")).otherwise(0.0))).first()
        left *= damping
        bounded = high is not None and high < 1
        if bounded and largest * max(high / (1 - high) - rest, rest - low / (1 - low)) <= tolerance:
            break
        if left * rest <= tolerance * base:  # all that is left is too little for any author
            break
    return now.select("author", "replies", (F.col("total") + F.col("term") * rest).alias("influence"))
