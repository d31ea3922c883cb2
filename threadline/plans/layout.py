"""Physical layouts of the stored tables: partitioned and clustered copies,
column profiles and table management.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline import tables
from threadline.operators.ranking import count_groups, running_total, top_k
from threadline.schemas import (COMMENT_COLUMNS, COMMENT_SCHEMA, SUBMISSION_SCHEMA,
                                SUBREDDIT_SCHEMA)
from threadline.session import scratch_path, written

CATCH_ALL = "__other__"


def busiest_subreddits(comments: DataFrame, listed: int) -> list[str]:
    """The ``listed`` non-null communities with the most comments (ties by
    name).  The result has at most ``listed`` names, so it is safe to bring
    to the driver."""
    counts = count_groups(comments.where(F.col("subreddit").isNotNull()), "subreddit")
    best = top_k(counts, [F.col("n").desc(), F.col("subreddit").asc()], listed)
    return [r.subreddit for r in best.select("subreddit").collect()]


def with_partition_value(comments: DataFrame, names: list[str]) -> DataFrame:
    part = F.when(F.col("subreddit").isin(*names), F.col("subreddit")) \
        .otherwise(F.lit(CATCH_ALL))
    return comments.select(*COMMENT_COLUMNS, part.alias("part"))


def partition_by_subreddit(spark: SparkSession, root: str, out_path: str | None = None,
                           listed: int = 10) -> DataFrame:
    """Write the comment table partitioned by community: one folder per busy
    community and one shared catch-all folder for the rest.

    The number of folders is fixed (``listed + 1``), so each task writes at
    most that many files and no shuffle is needed.  Folder values carry a
    leading ``=``, as an empty one would be read back as NULL; filters on
    ``part`` still skip folders.
    """
    path = out_path or scratch_path(spark, "by-subreddit")
    names = busiest_subreddits(tables.comments(spark, root), listed)
    with_partition_value(tables.comments(spark, root), names) \
        .select(*COMMENT_COLUMNS, F.concat(F.lit("="), "part").alias("folder")) \
        .write.mode("errorifexists").partitionBy("folder").parquet(path)
    schema = T.StructType(COMMENT_SCHEMA.fields + [T.StructField("folder", T.StringType())])
    return spark.read.schema(schema).parquet(path) \
        .select(*COMMENT_COLUMNS, F.expr("substring(folder, 2)").alias("part"))


def cluster_table(df: DataFrame, keys: list[str], path: str, tiebreak: str | None = "id",
                  bloom_columns: tuple[str, ...] = ()) -> None:
    """Rewrite ``df`` range-clustered by ``keys`` and sorted inside each file.

    Ranges are cut on the keys plus a unique tie-breaker, so one very common
    key value can spread over several files instead of one oversized file;
    Parquet keeps per-file and per-row-group min/max for pruning, and bloom
    filters can be added for equality lookups.
    """
    order = [*keys, tiebreak] if tiebreak else list(keys)
    writer = df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists")
    for col in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(path)


def cluster_comment_table(spark: SparkSession, root: str, out_path: str | None = None,
                          keys: tuple[str, ...] = ("subreddit", "author")) -> DataFrame:
    """The comment table rewritten clustered by community and author."""
    path = out_path or scratch_path(spark, "clustered-comments")
    cluster_table(tables.comments(spark, root), list(keys), path,
                  bloom_columns=("subreddit", "author"))
    return spark.read.parquet(path)


def _as_text(col: str, dtype: str):
    c = F.col(col)
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """``(column_name, data_type, rows, nulls, distinct_values, min_value,
    max_value)`` for every column, from one aggregation pass."""
    aggs = [F.count("*").alias("_rows")]
    for name, dtype in df.dtypes:
        aggs += [F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"),
                 F.count_distinct(F.col(name)).alias(f"{name}__distinct"),
                 F.min(name).alias(f"{name}__min"),
                 F.max(name).alias(f"{name}__max")]
    one = df.agg(*aggs)
    rows = []
    for name, dtype in df.dtypes:
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                             F.col("_rows").alias("rows"),
                             F.col(f"{name}__nulls").cast("bigint").alias("nulls"),
                             F.col(f"{name}__distinct").cast("bigint").alias("distinct_values"),
                             _as_text(f"{name}__min", dtype).alias("min_value"),
                             _as_text(f"{name}__max", dtype).alias("max_value")))
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the stored post table."""
    return profile(tables.submissions(spark, root))


def value_distribution(df: DataFrame, target: int = 500) -> DataFrame:
    """``(column_name, nulls, common, bounds)`` for every column.

    ``common`` holds the values on more than one in ``target`` of the non-null
    rows, with their rows; ``bounds`` the ``target + 1`` values that cut them
    into ranges of equal height.  Both are exact.

    Each column is scanned on its own and reduced to its distinct values
    before anything shuffles, so no row is multiplied by the columns.  Counts
    are added up over one sort of all values.
    """
    present = df.agg(F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in df.columns))
    sizes = written(present.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled"), (F.col("_rows") - F.col(c)).alias("nulls"))
        for c in df.columns)))), "column-sizes")
    whole = {c for c, kind in df.dtypes if kind == "bigint"}
    counts = [df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("n")).select(
        F.lit(c).alias("column_name"), (F.col(c) if c in whole else F.lit(None)).cast("bigint").alias("number"),
        F.col(c).cast("string").alias("value"), "n") for c in df.columns]
    ordered = running_total(reduce(DataFrame.unionAll, counts), "n", "before",
                            [F.col("column_name"), F.col("number"), F.col("value")])
    ordered = written(ordered, "column-values")
    starts = ordered.groupBy("column_name").agg(F.min("before").alias("start"))
    placed = ordered.join(F.broadcast(sizes.join(starts, "column_name")), "column_name") \
        .withColumn("before", F.col("before") - F.col("start"))

    common = (placed.where((F.col("n") * target > F.col("filled")) & (F.col("n") > 1)).groupBy("column_name")
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "value", "n"))).alias("common")))
    first = F.when(F.col("before") == 0, F.lit(0)).otherwise(F.expr(f"before * {target} div filled + 1"))
    last = F.expr(f"(before + n) * {target} div filled")
    cuts = (placed.select("column_name", "value", first.alias("first"), last.alias("last")).where("first <= last")
            .select("column_name", F.explode(F.sequence("first", "last")).alias("i"), "value")
            .groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("i", "value"))).alias("bounds")))
    pair = lambda e: F.struct(e["value"].alias("value"), e["n"].alias("n"))
    none = lambda kind: F.array().cast(kind)
    return sizes.join(common, "column_name", "left").join(cuts, "column_name", "left").select(
        "column_name", "nulls",
        F.coalesce(F.transform("common", pair), none("array<struct<value:string,n:bigint>>")).alias("common"),
        F.coalesce(F.col("bounds.value"), none("array<string>")).alias("bounds"))


def comment_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequent values and ranges of equal height of every comment column."""
    return value_distribution(tables.comments(spark, root).select(*COMMENT_SCHEMA.fieldNames()))


_SCHEMAS = {"comment": COMMENT_SCHEMA, "submission": SUBMISSION_SCHEMA,
            "subreddit": SUBREDDIT_SCHEMA}


def manage_forum_tables(spark: SparkSession, location: str, action: str = "create",
                        database: str = "forum") -> list[str]:
    """Create the three stored tables if absent, or truncate or drop them.

    Tables are managed Parquet tables of a catalog database whose data
    lives under ``location``.  Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for table, schema in _SCHEMAS.items():
        name = f"{database}.{table}"
        names.append(name)
        if action == "create":
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")
        elif action == "truncate":
            spark.sql(f"TRUNCATE TABLE {name}")
        elif action == "drop":
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        else:
            raise ValueError(f"unknown action {action!r}")
    return names


def analyze_forum_tables(spark: SparkSession, database: str = "forum") -> DataFrame:
    """Refresh the optimizer's table and column statistics of the stored
    tables and return the table-level figures Spark recorded."""
    rows = None
    for table in _SCHEMAS:
        name = f"{database}.{table}"
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
        stats = spark.sql(f"DESCRIBE TABLE EXTENDED {name}") \
            .where(F.col("col_name") == "Statistics") \
            .select(F.lit(name).alias("table_name"), F.col("data_type").alias("statistics"))
        rows = stats if rows is None else rows.unionByName(stats)
    return rows


def create_forum_tables(spark: SparkSession, root: str, location: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Create the stored tables (if absent) under ``location``, fill any
    empty one from the tables in ``root``, and report their row counts.

    Unless named, each root has a database of its own.
    """
    database = database or f"forum_{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:10]}"
    where = location or scratch_path(spark, "tables")
    names = manage_forum_tables(spark, where, "create", database)
    sources = {"comment": tables.COMMENT, "submission": tables.SUBMISSION,
               "subreddit": tables.SUBREDDIT}
    report = None
    for name in names:
        kind = name.split(".")[1]
        if spark.table(name).isEmpty():
            src = tables.read_table(spark, root, sources[kind])
            src.select(*[F.col(f.name) for f in _SCHEMAS[kind].fields]).write \
                .insertInto(name)
        part = spark.table(name).agg(F.count("*").alias("rows")) \
            .select(F.lit(name).alias("table_name"), "rows")
        report = part if report is None else report.unionByName(part)
    return report


_PROFILE_TYPES = {"id": "string", "author": "string", "author_created_utc": "bigint",
                  "created_utc": "bigint", "domain": "string", "is_original_content": "boolean",
                  "is_self": "boolean", "name": "string", "num_comments": "bigint",
                  "num_crossposts": "bigint", "over18": "boolean", "pinned": "boolean",
                  "score": "bigint", "subreddit": "string", "thumbnail": "string",
                  "title": "string", "total_awards_received": "bigint",
                  "upvote_ratio": "double", "url": "string", "url_overridden_by_dest": "string",
                  "view_count": "bigint"}

PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
    f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value "
    f"FROM forum_submission" for c, t in _PROFILE_TYPES.items())
