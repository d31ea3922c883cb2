"""English full-text search queries over stored comments and post titles.

The text is normalised by ``threadline.operators.search``: letter-and-digit
tokens, lower-cased, Snowball stop words dropped (they still use up a
position), Snowball English stems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import tables
from threadline.operators import search as S
from threadline.operators.ranking import best_of_each, top_k
from threadline.schemas import COMMENT_COLUMNS, SUBMISSION_COLUMNS
from threadline.session import scratch_path

DEFAULT_TERM = "license"


def text_vectors(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The search vector of every stored comment, stored as a table of
    ``(id, tsv)`` and read back."""
    path = out_path or scratch_path(spark, "text-vectors")
    vectors = S.text_vectors(tables.comments(spark, root), "id", "text")
    vectors.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def text_postings(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The inverted index of stored comments, written clustered by lexeme
    and read back."""
    path = out_path or scratch_path(spark, "text-postings")
    S.write_postings(S.text_postings(tables.comments(spark, root), "id", "text"), path)
    return S.read_postings(spark, path)


def search_text(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Stored comments containing the term after English normalisation."""
    return S.search_text(tables.comments(spark, root), term).select(*COMMENT_COLUMNS)


def search_stored_index(spark: SparkSession, root: str, term: str = DEFAULT_TERM,
                        index: str | None = None) -> DataFrame:
    """Stored comments that the search index lists under the term.

    ``index`` is the folder that ``text_postings`` wrote; any number of
    searches can share it.  Without one, the index is stored first.
    """
    if index is None:
        index = scratch_path(spark, "search-index")
        text_postings(spark, root, out_path=index)
    return S.search_index(tables.comments(spark, root), index, term).select(*COMMENT_COLUMNS)


def search_hits_by_subreddit(spark: SparkSession, root: str,
                             term: str = DEFAULT_TERM) -> DataFrame:
    """Per community, the stored comments containing the term."""
    hits = S.search_text(tables.comments(spark, root).select("id", "text", "subreddit"), term)
    return hits.groupBy("subreddit").agg(F.count("*").alias("n"))


def top_lexemes(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The lexemes found in the most stored comments."""
    counts = S.lexeme_document_counts(tables.comments(spark, root))
    order = [F.col("docs").desc(), F.col("lexeme").asc()]
    return top_k(counts, order, k).select("rank", "lexeme", F.col("docs").cast("bigint"),
                                          F.col("occurrences").cast("bigint"))


def subreddit_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words that set each community's comments apart from all others.

    ``weight`` is the number of the community's comments with a lexeme times
    the logarithm of how much more frequent it is there than in all comments.
    Counts are summed per community and lexeme before they shuffle, and each
    task keeps its own best ``k`` before a community's rows meet.
    """
    comments = tables.comments(spark, root)
    per_group = S.document_lexemes(comments, "text", "subreddit").groupBy("subreddit", "lexeme").agg(
        F.count("*").alias("comments"))
    path = scratch_path(spark, "community-lexemes")
    per_group.write.parquet(path)
    counts = spark.read.parquet(path)
    overall = counts.groupBy("lexeme").agg(F.sum("comments").alias("all_comments"))
    sizes = comments.groupBy("subreddit").agg(F.count("*").alias("size"))
    total = comments.agg(F.count("*")).scalar()
    lift = F.col("comments") * total / (F.col("size") * F.col("all_comments"))
    weighted = (counts.where("subreddit IS NOT NULL").join(overall, "lexeme").join(sizes, "subreddit")
                .where(F.col("comments") * total > F.col("size") * F.col("all_comments"))
                .withColumn("weight", F.col("comments") * F.log(lift)))
    return best_of_each(weighted, "subreddit", "weight", "lexeme", k).select(
        "subreddit", "rank", "lexeme", "comments", "all_comments", "weight")


def search_submission_titles(spark: SparkSession, root: str,
                             term: str = DEFAULT_TERM) -> DataFrame:
    """Stored posts whose title contains the term after normalisation."""
    return S.search_text(tables.submissions(spark, root), term, "title") \
        .select(*SUBMISSION_COLUMNS)
