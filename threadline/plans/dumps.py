"""Queries over raw dump lines: routing, cleaning, quarantine, load
previews and dump-quality reports.

Every query decodes each line once (``parse_dump_lines``) with narrow
projections; the only shuffles are the group-bys and key joins each report
needs, and those are pre-aggregated per id before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline import tables
from threadline.functions.cleaning import utc_month
from threadline.operators import load as L
from threadline.operators.ranking import with_next
from threadline.schemas import COMMENT_COLUMNS, COMMENT_FIELDS, SUBMISSION_COLUMNS, SUBMISSION_FIELDS
from threadline.sources import dumps as D


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_dump_lines(tables.dump_lines(spark, root))


def route_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every dump line, blank ones included, tagged with its file's kind."""
    return D.route_dump_lines(tables.dump_lines(spark, root))


def clean_comment_records(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted comment line cleaned into the stored comment shape."""
    return D.clean_comment_records(_parsed(spark, root))


def clean_submission_records(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted post line cleaned into the stored post shape."""
    return D.clean_submission_records(_parsed(spark, root))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line that cannot be loaded, with the reason."""
    return D.quarantine_rejects(_parsed(spark, root))


def reject_budget(spark: SparkSession, root: str,
                  max_rejects: int = L.DEFAULT_REJECT_BUDGET) -> DataFrame:
    """Rejected lines per file against the error budget."""
    lines = tables.dump_lines(spark, root)
    return L.reject_budget(D.parse_dump_lines(lines), lines, max_rejects)


def ingest_comment_dumps(spark: SparkSession, root: str) -> DataFrame:
    """The comment rows a load of the dump lines would insert."""
    return L.new_comments(D.clean_comment_records(_parsed(spark, root)),
                          tables.comments(spark, root))


def ingest_submission_dumps(spark: SparkSession, root: str) -> DataFrame:
    """The post rows a load of the dump lines would insert."""
    return L.new_submissions(D.clean_submission_records(_parsed(spark, root)),
                             tables.submissions(spark, root))


def load_subreddits(spark: SparkSession, root: str) -> DataFrame:
    """The community rows a load would add, from each unseen name's first post."""
    return L.new_subreddits(D.submission_records_with_subreddit(_parsed(spark, root)),
                            tables.subreddits(spark, root))


def unseen_subreddits(spark: SparkSession, root: str) -> DataFrame:
    """Community names in accepted posts that the community table lacks."""
    return L.unseen_subreddits(D.clean_submission_records(_parsed(spark, root)),
                               tables.subreddits(spark, root))


def ingest_dumps_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-file outcome counts a whole load of the dump lines would report."""
    lines = tables.dump_lines(spark, root)
    staged = D.staged_records(D.parse_dump_lines(lines))
    return L.load_report(lines, staged, tables.comments(spark, root),
                         tables.submissions(spark, root))


def subreddit_subscriber_history(spark: SparkSession, root: str) -> DataFrame:
    """Per community and month, the subscribers that the latest post of the
    month reports, and the change since the last month with a report.

    The last of equally late reports in source order counts.  Reports shrink
    to one per task, community and month before they shuffle.
    """
    posts = D.submission_records_with_subreddit(_parsed(spark, root))
    reports = posts.where((F.col("sub_subscribers") != 0) & (F.col("created_utc") != 0))
    latest = reports.groupBy("subreddit", utc_month(F.col("created_utc")).alias("month")).agg(
        F.max(F.struct("created_utc", "file", "line", "sub_subscribers")).alias("last"))
    by_month = Window.partitionBy("subreddit").orderBy("month")
    subscribers = F.col("last.sub_subscribers")
    return latest.select("subreddit", "month", subscribers.alias("subscribers"),
                         (subscribers - F.lag(subscribers).over(by_month)).alias("change"))


def dump_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids shipped more than once per kind: copies, distinct versions and
    the first copy's position.

    One pass over the flat staged shape (both kinds' cleaned columns, the
    other kind's NULL).  Each cleaned record is reduced to the SHA-256 of its
    JSON form, so the shuffle carries 64-character keys instead of bodies of
    up to thousands of characters; copies are first collapsed per identical
    record (partial aggregation), then per id.
    """
    staged = D.staged_records(_parsed(spark, root)).where(F.col("reason").isNull())
    record = [f"c_{c}" for c in COMMENT_COLUMNS] + [f"s_{c}" for c in SUBMISSION_COLUMNS]
    key = F.coalesce(F.col("c_id"), F.col("s_id")).alias("id")
    digest = F.sha2(F.to_json(F.struct(*record)), 256).alias("record")
    versions = staged.groupBy("kind", key, digest).agg(
        F.count("*").alias("n"), F.min(F.struct("file", "line")).alias("f"))
    per_id = versions.groupBy("kind", "id").agg(
        F.sum("n").alias("copies"), F.count("*").alias("versions"), F.min("f").alias("f"))
    return per_id.where(F.col("copies") >= 2).select(
        "kind", "id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
        F.col("f.file").alias("first_file"), F.col("f.line").alias("first_line"))


FILE_MONTH_PATTERN = r"R[CS]_(\d{4}-\d{2})"


def late_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records created in an earlier month than their file's month.

    ``id`` and ``created_utc`` are decoded alike for both kinds, so one
    pass covers comments and posts."""
    acc = _parsed(spark, root).where(F.col("reason").isNull())
    doc = F.col("doc")
    month = F.regexp_extract(D.file_name(F.col("file")), FILE_MONTH_PATTERN, 1)
    return (acc.select("file", "line", "kind", D.cleaned_id(doc).alias("id"),
                       D.cleaned_epoch(doc, "created_utc").alias("created_utc"))
            .select("file", "line", "kind", "id", "created_utc", month.alias("file_month"),
                    utc_month(F.col("created_utc")).alias("record_month"))
            .where((F.col("file_month") != "") & (F.col("created_utc") != 0)
                   & (F.col("record_month") < F.col("file_month"))))


def late_record_rate_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per dump file named with a month: accepted records, how many were
    created in an earlier month, and that share."""
    acc = _parsed(spark, root).where(F.col("reason").isNull())
    month = F.regexp_extract(D.file_name(F.col("file")), FILE_MONTH_PATTERN, 1)
    created = D.cleaned_epoch(F.col("doc"), "created_utc")
    rows = acc.select("file", "kind", month.alias("file_month"),
                      utc_month(created).alias("record_month")) \
        .where(F.col("file_month") != "")
    late = F.col("record_month").isNotNull() & (F.col("record_month") < F.col("file_month"))
    return rows.groupBy("file", "kind").agg(
        F.count("*").alias("records"), F.count_if(late).alias("late")) \
        .select("file", "kind", "records", "late",
                (F.col("late") / F.col("records")).alias("late_share"))


# Top-level keys each record kind decodes; all other keys are ignored.
KNOWN_KEYS = {
    D.COMMENT: [name for name, _ in COMMENT_FIELDS],
    D.SUBMISSION: [name for name, _ in SUBMISSION_FIELDS],
}


def unknown_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the ignored top-level keys and how many lines carry each."""
    parsed = _parsed(spark, root).where(
        F.col("reason").isNull() | (F.col("reason") != "malformed"))
    keys = parsed.select("file", "kind",
                         F.explode(F.array_distinct(F.json_object_keys("value"))).alias("key"))
    known = (F.when(F.col("kind") == D.COMMENT, F.col("key").isin(*KNOWN_KEYS[D.COMMENT]))
             .otherwise(F.col("key").isin(*KNOWN_KEYS[D.SUBMISSION])))
    return keys.where(~known).groupBy("file", "key").agg(F.count("*").alias("lines"))


def score_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored comments that dumps ship again: stored score versus the score of
    the last dump copy, and how many copies there are."""
    recs = D.clean_comment_records(_parsed(spark, root))
    last = recs.groupBy("id").agg(F.max(F.struct("file", "line", "score")).alias("last"),
                                  F.count("*").alias("copies"))
    stored = tables.comments(spark, root).select("id", F.col("score").alias("stored_score"))
    # Decoded lines are wide, so Spark takes the few columns kept of them for a
    # small table and would send all their ids to every task.
    joined = stored.join(last.hint("merge"), "id")
    dump_score = F.col("last.score")
    changed = F.col("stored_score").isNull() | (dump_score != F.col("stored_score"))
    return joined.select("id", "stored_score", dump_score.alias("dump_score"),
                         F.col("copies").cast("bigint"), changed.alias("changed"))


def missing_comment_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The comments an archive lacks after a load, as ranges of ids to fetch.

    The source numbers comments in sequence and writes the number in base 36.
    A range is a maximal run of numbers between the smallest and the greatest
    known one that neither the stored comments nor the dump lines have.  Ids
    that are no such numbers are passed over.
    """
    ids = tables.comments(spark, root).select("id").unionAll(clean_comment_records(spark, root).select("id"))
    numbers = ids.where(F.col("id").rlike(r"\A[0-9a-z]{1,12}\z")).select(
        F.conv("id", 36, 10).cast("bigint").alias("number")).distinct()
    base_36 = lambda number: F.lower(F.conv(number.cast("string"), 10, 36))
    # The gaps are few, the numbers many: only neighbours are compared.
    gaps = with_next(numbers, "number", "next").where("next > number + 1")
    return gaps.select(base_36(F.col("number") + 1).alias("first_id"), base_36(F.col("next") - 1).alias("last_id"),
                       (F.col("next") - F.col("number") - 1).alias("missing"))


# ------------------------------------------------------------------ SQL
# The same results stated as SQL over views named like the tables (DuckDB
# dialect), built on the parsed-lines statement of ``threadline.sources``.

_PARSED = f"WITH parsed AS ({D.PARSED_DUMP_LINES_SQL})\n"

_KIND_SQL = ("CASE WHEN contains(regexp_extract(file, '[^/]*$'), 'RS_') THEN 'submission' "
             "ELSE 'comment' END")

_COMMENT_SELECT = """
    id, body AS text,
    CASE WHEN contains(link_id, '_') THEN split_part(link_id, '_', 2) ELSE link_id END
        AS submission_id,
    CASE WHEN contains(parent_id, '_') THEN split_part(parent_id, '_', 2) ELSE parent_id END
        AS parent_id,
    subreddit, author, score, created_utc
"""

_SUBMISSION_SELECT = """
    id, author, author_created_utc, created_utc, domain, is_original_content, is_self, name,
    num_comments, num_crossposts, over18, pinned, score, subreddit, thumbnail, title,
    total_awards_received, upvote_ratio, url, url_overridden_by_dest, view_count
"""

_COMMENT_VALUES = """
    id, body,
    CASE WHEN contains(link_id, '_') THEN split_part(link_id, '_', 2) ELSE link_id END,
    CASE WHEN contains(parent_id, '_') THEN split_part(parent_id, '_', 2) ELSE parent_id END,
    subreddit, author, score, created_utc
"""

ROUTE_DUMP_LINES_SQL = f"SELECT file, line, {_KIND_SQL} AS kind, value FROM dump_lines"

CLEAN_COMMENT_RECORDS_SQL = _PARSED + f"""
SELECT file, line, {_COMMENT_SELECT}
FROM parsed WHERE reason IS NULL AND kind = 'comment'
"""

CLEAN_SUBMISSION_RECORDS_SQL = _PARSED + f"""
SELECT file, line, {_SUBMISSION_SELECT}
FROM parsed WHERE reason IS NULL AND kind = 'submission'
"""

QUARANTINE_REJECTS_SQL = _PARSED + """
SELECT file, line, value, reason FROM parsed WHERE reason IS NOT NULL
"""

REJECT_BUDGET_SQL = _PARSED + """
, per_file AS (
    SELECT f.file, count(p.file) AS rejected
    FROM (SELECT DISTINCT file FROM dump_lines) f
    LEFT JOIN (SELECT file FROM parsed WHERE reason IS NOT NULL) p ON p.file = f.file
    GROUP BY f.file)
SELECT file, rejected, rejected > 10000 AS over_budget,
       (SELECT count(*) FROM parsed WHERE reason IS NOT NULL) AS run_rejected
FROM per_file
"""

INGEST_COMMENT_DUMPS_SQL = _PARSED + f"""
, cleaned AS (
    SELECT file, line, {_COMMENT_SELECT} FROM parsed
    WHERE reason IS NULL AND kind = 'comment'),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file, line) AS rn FROM cleaned)
SELECT id, text, submission_id, parent_id, subreddit, author, score, created_utc
FROM firsts f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM forum_comment c WHERE c.id = f.id)
"""

REFRESH_COMMENT_SCORES_SQL = _PARSED + f"""
, cleaned AS (
    SELECT file, line, {_COMMENT_SELECT} FROM parsed
    WHERE reason IS NULL AND kind = 'comment'),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file, line) AS rn FROM cleaned),
newest AS (
    SELECT id, score, row_number() OVER (PARTITION BY id ORDER BY file DESC, line DESC) AS rn
    FROM parsed WHERE reason IS NULL AND kind = 'comment'
        AND TRY_CAST(json_extract_string(value, '$.score') AS BIGINT) IS NOT NULL),
loaded AS (
    SELECT * FROM forum_comment
    UNION ALL
    SELECT id, text, submission_id, parent_id, subreddit, author, score, created_utc
    FROM firsts f
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM forum_comment c WHERE c.id = f.id))
SELECT l.id, l.text, l.submission_id, l.parent_id, l.subreddit, l.author,
       coalesce(n.score, l.score) AS score, l.created_utc
FROM loaded l LEFT JOIN newest n ON n.id = l.id AND n.rn = 1
"""

_DIGITS = "'0123456789abcdefghijklmnopqrstuvwxyz'"

_BASE_36 = f"""ltrim(array_to_string(list_transform(range(11, -1, -1),
    lambda i: substr({_DIGITS}, (({{}} // power(36, i)::BIGINT) % 36)::INT + 1, 1)), ''), '0')"""

MISSING_COMMENT_RANGES_SQL = _PARSED + f"""
, numbers AS (
    SELECT DISTINCT list_sum(list_transform(range(1, length(id) + 1),
        lambda i: (strpos({_DIGITS}, id[i]) - 1) * power(36, length(id) - i)::BIGINT))::BIGINT AS n
    FROM (SELECT id FROM forum_comment
          UNION ALL SELECT id FROM parsed WHERE reason IS NULL AND kind = 'comment')
    WHERE regexp_full_match(id, '[0-9a-z]{{1,12}}')),
neighbours AS (SELECT n, lead(n) OVER (ORDER BY n) AS next FROM numbers)
SELECT {_BASE_36.format("(n + 1)")} AS first_id, {_BASE_36.format("(next - 1)")} AS last_id,
       next - n - 1 AS missing
FROM neighbours WHERE next > n + 1
"""

INGEST_SUBMISSION_DUMPS_SQL = _PARSED + f"""
, cleaned AS (
    SELECT file, line, {_SUBMISSION_SELECT} FROM parsed
    WHERE reason IS NULL AND kind = 'submission'),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file, line) AS rn FROM cleaned)
SELECT {_SUBMISSION_SELECT}
FROM firsts f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM forum_submission s WHERE s.id = f.id)
"""

LOAD_SUBREDDITS_SQL = _PARSED + """
, firsts AS (
    SELECT subreddit AS name, subreddit_id AS id, subreddit_subscribers AS subscribers,
           subreddit_type AS type,
           row_number() OVER (PARTITION BY subreddit ORDER BY file, line) AS rn
    FROM parsed WHERE reason IS NULL AND kind = 'submission')
SELECT name, id, subscribers, type FROM firsts f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM forum_subreddit d WHERE d.name = f.name)
"""

UNSEEN_SUBREDDITS_SQL = _PARSED + """
SELECT DISTINCT subreddit AS name FROM parsed p
WHERE reason IS NULL AND kind = 'submission'
  AND NOT EXISTS (SELECT 1 FROM forum_subreddit d WHERE d.name = p.subreddit)
"""

INGEST_DUMPS_SQL = _PARSED + f"""
, acc AS (
    SELECT file, line, kind, id,
           row_number() OVER (PARTITION BY kind, id ORDER BY file, line) AS rn,
           CASE WHEN kind = 'comment'
                THEN EXISTS (SELECT 1 FROM forum_comment c WHERE c.id = parsed.id)
                ELSE EXISTS (SELECT 1 FROM forum_submission s WHERE s.id = parsed.id) END
               AS stored
    FROM parsed WHERE reason IS NULL),
files AS (SELECT DISTINCT file, {_KIND_SQL} AS kind FROM dump_lines)
SELECT f.file, f.kind,
    (SELECT count(*) FROM parsed p WHERE p.file = f.file) AS lines,
    (SELECT count(*) FROM parsed p WHERE p.file = f.file AND p.reason IS NOT NULL) AS rejected,
    (SELECT count(*) FROM acc a WHERE a.file = f.file AND NOT a.stored AND a.rn > 1)
        AS duplicates,
    (SELECT count(*) FROM acc a WHERE a.file = f.file AND a.stored) AS already_stored,
    (SELECT count(*) FROM acc a WHERE a.file = f.file AND NOT a.stored AND a.rn = 1)
        AS inserted
FROM files f
"""

DUMP_DUPLICATE_REPORT_SQL = _PARSED + f"""
, recs AS (
    SELECT kind, file, line, id,
           CASE WHEN kind = 'comment' THEN row({_COMMENT_VALUES}) END AS c_rec,
           CASE WHEN kind = 'submission' THEN row({_SUBMISSION_SELECT}) END AS s_rec
    FROM parsed WHERE reason IS NULL),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY file, line) AS rn FROM recs)
SELECT kind, id, count(*) AS copies,
       count(DISTINCT c_rec) + count(DISTINCT s_rec) AS versions,
       max(CASE WHEN rn = 1 THEN file END) AS first_file,
       max(CASE WHEN rn = 1 THEN line END) AS first_line
FROM ordered GROUP BY kind, id HAVING count(*) >= 2
"""

LATE_RECORDS_REPORT_SQL = _PARSED + """
, recs AS (
    SELECT file, line, kind, id, created_utc,
           regexp_extract(regexp_extract(file, '[^/]*$'), 'R[CS]_([0-9]{4}-[0-9]{2})', 1)
               AS file_month,
           strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS record_month
    FROM parsed WHERE reason IS NULL)
SELECT file, line, kind, id, created_utc, file_month, record_month FROM recs
WHERE file_month <> '' AND created_utc <> 0 AND record_month < file_month
"""

UNKNOWN_KEY_REPORT_SQL = _PARSED + """
, keys AS (
    SELECT file, kind, unnest(json_keys(value)) AS key
    FROM parsed WHERE reason IS NULL OR reason <> 'malformed')
SELECT file, key, count(*) AS lines FROM keys
WHERE NOT (CASE WHEN kind = 'comment'
                THEN key IN ('id', 'body', 'link_id', 'parent_id', 'subreddit', 'author',
                             'score', 'created_utc')
                ELSE key IN ('id', 'author', 'author_created_utc', 'created_utc', 'domain',
                             'is_original_content', 'is_self', 'name', 'num_comments',
                             'num_crossposts', 'over_18', 'pinned', 'score', 'subreddit',
                             'subreddit_id', 'subreddit_subscribers', 'subreddit_type',
                             'thumbnail', 'title', 'total_awards_received', 'upvote_ratio',
                             'url', 'url_overridden_by_dest', 'view_count') END)
GROUP BY file, key
"""

SCORE_DRIFT_REPORT_SQL = _PARSED + """
, recs AS (
    SELECT id, score, row_number() OVER (PARTITION BY id ORDER BY file DESC, line DESC) AS rn,
           count(*) OVER (PARTITION BY id) AS copies
    FROM parsed WHERE reason IS NULL AND kind = 'comment')
SELECT c.id, c.score AS stored_score, r.score AS dump_score, r.copies,
       c.score IS NULL OR c.score <> r.score AS changed
FROM forum_comment c JOIN recs r ON r.id = c.id AND r.rn = 1
"""


def export_comments_tsv(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Accepted comment records, repeats kept, written as headerless TSV."""
    from threadline.operators.export import export_comments_tsv as export

    return export(spark, tables.dump_lines(spark, root), out_path).select("file", "line", "tsv")


def subreddit_ranking_after_load(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """Communities ranked by comments once the dump lines are loaded: the
    stored comments plus those a load would insert."""
    from threadline.operators.ranking import count_groups, top_k

    new = ingest_comment_dumps(spark, root)
    all_comments = tables.comments(spark, root).select(*COMMENT_COLUMNS).unionByName(new)
    counts = count_groups(all_comments, "subreddit")
    return top_k(counts, [F.col("n").desc(), F.col("subreddit").asc_nulls_last()], k) \
        .select("rank", "subreddit", "n")


SUBREDDIT_SUBSCRIBER_HISTORY_SQL = _PARSED + """
, reports AS (
    SELECT subreddit, strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS month,
           subreddit_subscribers AS subscribers,
           row_number() OVER (PARTITION BY subreddit, strftime(make_timestamp(created_utc * 1000000), '%Y-%m')
                              ORDER BY created_utc DESC, file DESC, line DESC) AS rn
    FROM parsed
    WHERE reason IS NULL AND kind = 'submission' AND subreddit_subscribers <> 0 AND created_utc <> 0)
SELECT subreddit, month, subscribers,
       subscribers - lag(subscribers) OVER (PARTITION BY subreddit ORDER BY month) AS change
FROM reports WHERE rn = 1
"""


def subreddit_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the communities whose first comments fall into it, and how
    many comments these got in that month, once the dump lines are loaded.

    Comments are counted per community and month before they shuffle, so a
    busy community is no hot key."""
    names = tables.subreddits(spark, root).select("name").union(load_subreddits(spark, root).select("name"))
    comments = tables.comments(spark, root).select("subreddit", "created_utc").union(
        ingest_comment_dumps(spark, root).select("subreddit", "created_utc"))
    monthly = (comments.where(F.col("created_utc") != 0)
               .groupBy("subreddit", utc_month(F.col("created_utc")).alias("month")).agg(F.count("*").alias("n")))
    first = (monthly.join(names.distinct(), F.col("subreddit") == F.col("name"), "left_semi")
             .groupBy("subreddit").agg(F.min(F.struct("month", "n")).alias("first")))
    return first.groupBy(F.col("first.month").alias("month")).agg(
        F.count("*").alias("new_subreddits"), F.sum("first.n").alias("first_month_comments"))


SUBREDDIT_GROWTH_BY_MONTH_SQL = f"""
WITH names AS (
    SELECT name FROM forum_subreddit UNION SELECT name FROM ({LOAD_SUBREDDITS_SQL})),
comments AS (
    SELECT subreddit, created_utc FROM forum_comment
    UNION ALL SELECT subreddit, created_utc FROM ({INGEST_COMMENT_DUMPS_SQL})),
monthly AS (
    SELECT subreddit, strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS month, count(*) AS n
    FROM comments WHERE created_utc <> 0 AND subreddit IN (SELECT name FROM names) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY month) AS rn FROM monthly)
SELECT month, count(*) AS new_subreddits, sum(n)::BIGINT AS first_month_comments
FROM ranked WHERE rn = 1 GROUP BY month
"""

EXPORT_COMMENTS_TSV_SQL = _PARSED + """
SELECT file, line, concat_ws(chr(9),
    translate(id, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0), '    '),
    translate(body, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0), '    '),
    CASE WHEN contains(translate(link_id, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0),
                                 '    '), '_')
         THEN split_part(translate(link_id, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0),
                                   '    '), '_', 2)
         ELSE translate(link_id, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0), '    ')
    END,
    CASE WHEN contains(translate(parent_id, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0),
                                 '    '), '_')
         THEN split_part(translate(parent_id, chr(10) || chr(13) || chr(9) || '\\' || '"'
                                   || chr(0), '    '), '_', 2)
         ELSE translate(parent_id, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0), '    ')
    END,
    translate(subreddit, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0), '    '),
    translate(author, chr(10) || chr(13) || chr(9) || '\\' || '"' || chr(0), '    '),
    CAST(score AS VARCHAR), CAST(created_utc AS VARCHAR)) AS tsv
FROM parsed WHERE reason IS NULL AND kind = 'comment'
"""

STREAM_SUBREDDIT_COMMENT_COUNTS_SQL = _PARSED + """
, firsts AS (
    SELECT subreddit, row_number() OVER (PARTITION BY id ORDER BY file, line) AS rn
    FROM parsed WHERE reason IS NULL AND kind = 'comment')
SELECT subreddit, count(*) AS n FROM firsts WHERE rn = 1 GROUP BY subreddit
"""

STREAM_REJECT_COUNTS_SQL = _PARSED + """
SELECT file, reason, count(*) AS n FROM parsed WHERE reason IS NOT NULL GROUP BY file, reason
"""

LATE_RECORD_RATE_BY_FILE_SQL = _PARSED + """
, recs AS (
    SELECT file, kind,
           regexp_extract(regexp_extract(file, '[^/]*$'), 'R[CS]_([0-9]{4}-[0-9]{2})', 1)
               AS file_month,
           CASE WHEN created_utc = 0 THEN NULL
                ELSE strftime(make_timestamp(created_utc * 1000000), '%Y-%m') END AS record_month
    FROM parsed WHERE reason IS NULL)
SELECT file, kind, count(*) AS records,
       count(*) FILTER (WHERE record_month < file_month) AS late,
       count(*) FILTER (WHERE record_month < file_month) / count(*) AS late_share
FROM recs WHERE file_month <> '' GROUP BY file, kind
"""

SUBREDDIT_RANKING_AFTER_LOAD_SQL = _PARSED + f"""
, cleaned AS (
    SELECT file, line, {_COMMENT_SELECT} FROM parsed
    WHERE reason IS NULL AND kind = 'comment'),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file, line) AS rn FROM cleaned),
loaded AS (
    SELECT subreddit FROM forum_comment
    UNION ALL
    SELECT subreddit FROM firsts f
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM forum_comment c WHERE c.id = f.id)),
counts AS (SELECT subreddit, count(*) AS n FROM loaded GROUP BY subreddit)
SELECT row_number() OVER (ORDER BY n DESC, subreddit ASC NULLS LAST) AS rank, subreddit, n
FROM counts ORDER BY rank LIMIT 1000
"""
