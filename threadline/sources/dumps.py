"""Dump lines -> routed, validated and cleaned records.

A dump line is one row ``(file, line, value)``.  Every step here is a narrow
projection, so parsing never shuffles: the line is decoded once into a struct
with a VARIANT for each record field, and the reject reason and the cleaned
columns are computed from those values.

Acceptance rules (checked in this order; the first failing one is the
reject reason):

* ``malformed``  – the line is not exactly one JSON object (truncated, two
  objects, an array, a bare value, trailing text);
* ``wrong_type`` – a field has a JSON type its class does not accept;
* ``bad_epoch``  – an epoch is not null, ``''``, a number or a numeric string;
* ``empty_id``   – ``id`` is missing, null or empty after NUL removal.

Blank lines (empty or only white space) are skipped, never rejected.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.functions.cleaning import epoch_seconds, strip_nul, strip_type_prefix
from threadline.schemas import COMMENT_COLUMNS, COMMENT_FIELDS, SUBMISSION_COLUMNS, SUBMISSION_FIELDS

COMMENT = "comment"
SUBMISSION = "submission"

REJECT_REASONS = ("malformed", "wrong_type", "bad_epoch", "empty_id")

# The same acceptance and cleaning rules as one SQL statement (DuckDB
# dialect) over a ``dump_lines`` view; tests check the Spark parser with it.
PARSED_DUMP_LINES_SQL = Path(__file__).with_name("parsed_dump_lines.sql").read_text()

# Where the decoder leaves a line that it cannot read.
UNREADABLE = "unreadable"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


def file_name(file: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(file, "/", -1)


def kind_of(file: Column) -> Column:
    """``submission`` when the file name contains ``RS_``, else ``comment``.

    Only the file name decides: a folder called ``RS_fixups`` does not make
    its comment files post files.  Matching is case-sensitive.
    """
    return F.when(file_name(file).contains("RS_"), F.lit(SUBMISSION)).otherwise(F.lit(COMMENT))


def route_dump_lines(lines: DataFrame) -> DataFrame:
    """Tag every line with the record kind of its file (blank lines too)."""
    return lines.select("file", "line", kind_of(F.col("file")).alias("kind"), "value")


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(r"^\s*$")


# Bracket shapes of an object that closes once, at its end, for the common
# nestings (empty or flat objects and arrays, arrays of flat objects);
# anything else is checked by the full depth scan.
_SIMPLE_OBJECT_SHAPE = r"^\{(?:\{\}|\[(?:\{\}|\[\])*\])*\}$"

# A whole line that is one object whose values are at most flat objects and
# arrays, found in a single pass.  Possessive groups neither backtrack nor
# recurse, however long the line is.
_FLAT = r'[^"\\{}\[\]]++|"(?:[^"\\]++|\\.)*+"'
PLAIN_OBJECT = rf"^\s*+\{{(?:{_FLAT}|\{{(?:{_FLAT})*+\}}|\[(?:{_FLAT})*+\])*+\}}\s*$"


def _single_object(value: Column, decoded: Column) -> Column:
    """True when ``value`` holds exactly one JSON object and nothing else.

    The JSON decoder accepts text after the first value, so the line is
    checked again: escapes and string literals are blanked out, leaving
    only the structural brackets, and the object must close exactly once,
    at the end of the line.  Lines of a plain shape need no such copies.
    """
    no_escapes = F.when(value.contains("\\"), F.regexp_replace(value, r"\\.", "_")) \
        .otherwise(value)
    no_strings = F.regexp_replace(no_escapes, r'"[^"]*+"', '""')
    brackets = F.regexp_replace(no_strings, r"[^\[\]{}]++", "")
    scan = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1)
             .otherwise(0)).alias("depth"),
            (acc["closed"] + F.when(ch.isin("}", "]") & (acc["depth"] == 1), 1)
             .otherwise(0)).alias("closed")),
    )
    closes_once = F.when(brackets.rlike(_SIMPLE_OBJECT_SHAPE), F.lit(True)).otherwise(
        brackets.startswith("{") & (scan["depth"] == 0) & (scan["closed"] == 1))
    scanned = value.rlike(r"^\s*\{") & no_strings.rlike(r"\}\s*$") & closes_once
    # Only a conditional keeps Spark from making the copies for every line.
    return decoded[UNREADABLE].isNull() & F.when(value.rlike(PLAIN_OBJECT), F.lit(True)).otherwise(scanned)


def _json_type(decoded: Column, field: str) -> Column:
    """JSON type name of a top-level field; NULL when the key is absent."""
    return F.schema_of_variant(decoded[field])


def field_value(decoded: Column, field: str, type_name: str) -> Column:
    """A top-level field as the given type; NULL when it is absent or differs."""
    return F.try_variant_get(decoded[field], "$", type_name)


def _is_numeric_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def _type_ok(t: Column, cls: str) -> Column:
    absent_or_null = t.isNull() | (t == "VOID")
    if cls == "string":
        return absent_or_null | (t == "STRING")
    if cls == "ref":
        return absent_or_null | (t == "STRING") | _is_numeric_type(t)
    if cls == "int":
        return absent_or_null | t.isin(*_INTEGER_TYPES)
    if cls == "bool":
        return absent_or_null | (t == "BOOLEAN")
    if cls == "number":
        return absent_or_null | _is_numeric_type(t)
    if cls == "epoch":
        return F.lit(True)
    raise ValueError(cls)


def _epoch_text(decoded: Column, field: str) -> Column:
    return field_value(decoded, field, "string")


def _epoch_ok(decoded: Column, t: Column, field: str) -> Column:
    text = _epoch_text(decoded, field)
    numeric_text = (t == "STRING") & ((text == "") | epoch_seconds(text).isNotNull())
    numeric_value = _is_numeric_type(t) & epoch_seconds(text).isNotNull()
    return t.isNull() | (t == "VOID") | numeric_text | numeric_value


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _decoded(value: Column) -> Column:
    """The record fields of a JSON object, each as a VARIANT, and the line
    itself in ``UNREADABLE`` if it is no JSON object."""
    names = dict.fromkeys(name for name, _ in COMMENT_FIELDS + SUBMISSION_FIELDS)
    schema = ", ".join([*(f"{name} variant" for name in names), f"{UNREADABLE} string"])
    return F.from_json(value, schema, {
        "columnNameOfCorruptRecord": UNREADABLE, "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false"})


def _fields_ok(doc: Column, fields: list[tuple[str, str]], epochs: bool) -> Column:
    """Whether the epoch fields, or all others, hold what their class accepts."""
    return _all([_epoch_ok(doc, _json_type(doc, name), name) if epochs
                 else _type_ok(_json_type(doc, name), cls)
                 for name, cls in fields if (cls == "epoch") == epochs])


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Decode and validate non-blank dump lines of both kinds in one pass.

    Returns ``file, line, kind, value, reason, doc`` where ``reason`` is
    NULL for accepted lines and ``doc`` holds the decoded fields that the
    cleaning projections read.  Blank lines are dropped here.
    """
    # An object may name a key twice; the last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The line is decoded inside a one-element explode: a generator output is
    # computed once per row, and filters on the reason (which reads the
    # decoded value dozens of times) cannot be pushed below it, where they
    # would re-decode the line at every reference.
    routed = (lines.where(~is_blank(F.col("value")))
              .select("file", "line", kind_of(F.col("file")).alias("kind"), "value",
                      F.explode(F.array(_decoded(F.col("value")))).alias("doc")))
    doc = F.col("doc")
    by_kind = lambda epochs: F.when(
        F.col("kind") == COMMENT, _fields_ok(doc, COMMENT_FIELDS, epochs)) \
        .otherwise(_fields_ok(doc, SUBMISSION_FIELDS, epochs))
    reason = (F.when(~_single_object(F.col("value"), doc), F.lit("malformed"))
              .when(~by_kind(False), F.lit("wrong_type"))
              .when(~by_kind(True), F.lit("bad_epoch"))
              .when(cleaned_id(doc) == "", F.lit("empty_id")))
    return routed.withColumn("reason", reason)


def _string(doc: Column, field: str) -> Column:
    return F.coalesce(strip_nul(field_value(doc, field, "string")), F.lit(""))


def number_or_string(doc: Column, field: str) -> Column:
    """A string field that also accepts a number, as its decimal text:
    integers as written, other numbers as their exact value without
    exponent or trailing fractional zeros (``1.6725e9`` -> ``1672500000``)."""
    t = _json_type(doc, field)
    decimal_text = F.regexp_replace(
        field_value(doc, field, "decimal(38,9)").cast("string"), r"\.?0*$", "")
    number = (F.when(t.isin(*_INTEGER_TYPES), field_value(doc, field, "bigint")
                     .cast("string"))
              .otherwise(decimal_text))
    text = F.when(_is_numeric_type(t), number).otherwise(
        field_value(doc, field, "string"))
    return F.coalesce(strip_nul(text), F.lit(""))


def _int(doc: Column, field: str) -> Column:
    return F.coalesce(field_value(doc, field, "bigint"), F.lit(0).cast("bigint"))


def _bool(doc: Column, field: str) -> Column:
    return F.coalesce(field_value(doc, field, "boolean"), F.lit(False))


def _double(doc: Column, field: str) -> Column:
    return F.coalesce(field_value(doc, field, "double"), F.lit(0.0))


def _epoch(doc: Column, field: str) -> Column:
    return F.coalesce(epoch_seconds(_epoch_text(doc, field)), F.lit(0).cast("bigint"))


def cleaned_id(doc: Column) -> Column:
    """The record id with NUL removed (``''`` when missing)."""
    return _string(doc, "id")


def cleaned_epoch(doc: Column, field: str) -> Column:
    """An epoch field as whole seconds (0 when missing or empty)."""
    return _epoch(doc, field)


def comment_columns(doc: Column) -> list[Column]:
    """The 8 stored comment columns cleaned from a decoded comment record."""
    return [
        _string(doc, "id").alias("id"),
        _string(doc, "body").alias("text"),
        strip_type_prefix(_string(doc, "link_id")).alias("submission_id"),
        strip_type_prefix(number_or_string(doc, "parent_id")).alias("parent_id"),
        _string(doc, "subreddit").alias("subreddit"),
        _string(doc, "author").alias("author"),
        _int(doc, "score").alias("score"),
        _epoch(doc, "created_utc").alias("created_utc"),
    ]


def submission_columns(doc: Column) -> list[Column]:
    """The 21 stored post columns cleaned from a decoded post record."""
    cols = []
    for name in SUBMISSION_COLUMNS:
        source = "over_18" if name == "over18" else name
        cls = dict(SUBMISSION_FIELDS)[source]
        maker = {"string": _string, "int": _int, "bool": _bool, "number": _double,
                 "epoch": _epoch}[cls]
        cols.append(maker(doc, source).alias(name))
    return cols


def subreddit_columns(doc: Column) -> list[Column]:
    """Community attributes a post record carries."""
    return [
        _string(doc, "subreddit").alias("name"),
        _string(doc, "subreddit_id").alias("id"),
        _int(doc, "subreddit_subscribers").alias("subscribers"),
        _string(doc, "subreddit_type").alias("type"),
    ]


def accepted(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where(F.col("reason").isNull() & (F.col("kind") == kind))


def clean_comment_records(parsed: DataFrame) -> DataFrame:
    """Every accepted comment line in the stored comment shape, keyed by
    ``(file, line)``; ids may repeat."""
    return accepted(parsed, COMMENT).select("file", "line", *comment_columns(F.col("doc")))


def clean_submission_records(parsed: DataFrame) -> DataFrame:
    """Every accepted post line in the stored post shape, keyed by
    ``(file, line)``; ids may repeat."""
    return accepted(parsed, SUBMISSION).select("file", "line", *submission_columns(F.col("doc")))


def submission_records_with_subreddit(parsed: DataFrame) -> DataFrame:
    """Accepted post lines with both the post columns and the community
    attributes they carry (``sub_id``, ``sub_subscribers``, ``sub_type``)."""
    doc = F.col("doc")
    return accepted(parsed, SUBMISSION).select(
        "file", "line", *submission_columns(doc),
        _string(doc, "subreddit_id").alias("sub_id"),
        _int(doc, "subreddit_subscribers").alias("sub_subscribers"),
        _string(doc, "subreddit_type").alias("sub_type"))


def quarantine_rejects(parsed: DataFrame) -> DataFrame:
    """Every non-blank line that cannot be loaded, with its raw value and the
    first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "line", "value", "reason")


def staged_records(parsed: DataFrame, *more: Column) -> DataFrame:
    """One flat row per non-blank line with the reason and the cleaned columns
    of its kind (the other kind's columns are NULL), and ``more`` columns.

    This is the shape a load job writes once as its staging table, so later
    steps never decode JSON again.
    """
    doc = F.col("doc")
    is_comment = F.col("kind") == COMMENT
    is_post = F.col("kind") == SUBMISSION
    ok = F.col("reason").isNull()
    c_cols = [F.when(ok & is_comment, c).alias(f"c_{n}")
              for c, n in zip(comment_columns(doc), COMMENT_COLUMNS)]
    s_cols = [F.when(ok & is_post, c).alias(f"s_{n}")
              for c, n in zip(submission_columns(doc), SUBMISSION_COLUMNS)]
    d_cols = [F.when(ok & is_post, c).alias(f"d_{n}")
              for c, n in zip(subreddit_columns(doc), ["name", "id", "subscribers", "type"])]
    return parsed.select("file", "line", "kind", "reason",
                         F.when(~ok, F.col("value")).alias("value"),
                         *c_cols, *s_cols, *d_cols, *more)


def given_score() -> Column:
    """The score of an accepted line as ``given_score``: NULL where the record
    has none, which cleaning turns into 0."""
    return F.when(F.col("reason").isNull(), field_value(F.col("doc"), "score", "bigint")).alias("given_score")


def staged_comments(staged: DataFrame, columns: list[str] = COMMENT_COLUMNS) -> DataFrame:
    return staged.where(F.col("reason").isNull() & (F.col("kind") == COMMENT)).select(
        "file", "line", *[F.col(f"c_{n}").alias(n) for n in columns])


def staged_submissions(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull() & (F.col("kind") == SUBMISSION)).select(
        "file", "line", *[F.col(f"s_{n}").alias(n) for n in SUBMISSION_COLUMNS],
        F.col("d_id").alias("sub_id"), F.col("d_subscribers").alias("sub_subscribers"),
        F.col("d_type").alias("sub_type"))


def staged_rejects(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNotNull()).select("file", "line", "value", "reason")


__all__ = [
    "COMMENT", "SUBMISSION", "REJECT_REASONS", "route_dump_lines", "parse_dump_lines",
    "clean_comment_records", "clean_submission_records", "quarantine_rejects",
    "staged_records", "staged_comments", "staged_submissions", "staged_rejects",
    "submission_records_with_subreddit", "kind_of", "file_name", "is_blank",
    "comment_columns", "submission_columns", "COMMENT_COLUMNS",
]
