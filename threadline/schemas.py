"""Record schemas of the dumps and the stored tables.

Dump records are decoded against fixed field lists; every other JSON key is
ignored.  Each dump field has a value class that decides which JSON types it
accepts:

* ``string``  – a JSON string or null
* ``ref``     – a string, a number (kept as its decimal text) or null
* ``int``     – a JSON integer or null
* ``bool``    – true/false or null
* ``number``  – any JSON number or null
* ``epoch``   – null, absent, ``""``, a number or a numeric string
"""

from __future__ import annotations

from pyspark.sql import types as T

# Comment dump fields and their value classes, in record order.
COMMENT_FIELDS = [
    ("id", "string"), ("body", "string"), ("link_id", "string"), ("parent_id", "ref"),
    ("subreddit", "string"), ("author", "string"), ("score", "int"), ("created_utc", "epoch"),
]

# Post dump fields and their value classes, in record order.
SUBMISSION_FIELDS = [
    ("id", "string"), ("author", "string"), ("author_created_utc", "epoch"),
    ("created_utc", "epoch"), ("domain", "string"), ("is_original_content", "bool"),
    ("is_self", "bool"), ("name", "string"), ("num_comments", "int"),
    ("num_crossposts", "int"), ("over_18", "bool"), ("pinned", "bool"), ("score", "int"),
    ("subreddit", "string"), ("subreddit_id", "string"), ("subreddit_subscribers", "int"),
    ("subreddit_type", "string"), ("thumbnail", "string"), ("title", "string"),
    ("total_awards_received", "int"), ("upvote_ratio", "number"), ("url", "string"),
    ("url_overridden_by_dest", "string"), ("view_count", "int"),
]

COMMENT_COLUMNS = ["id", "text", "submission_id", "parent_id", "subreddit", "author",
                   "score", "created_utc"]

SUBMISSION_COLUMNS = [
    "id", "author", "author_created_utc", "created_utc", "domain", "is_original_content",
    "is_self", "name", "num_comments", "num_crossposts", "over18", "pinned", "score",
    "subreddit", "thumbnail", "title", "total_awards_received", "upvote_ratio", "url",
    "url_overridden_by_dest", "view_count",
]

SUBREDDIT_COLUMNS = ["name", "id", "subscribers", "type"]

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "boolean": T.BooleanType(),
          "double": T.DoubleType()}

COMMENT_TYPES = dict(zip(COMMENT_COLUMNS, ["string"] * 6 + ["bigint"] * 2))

SUBMISSION_TYPES = {
    "id": "string", "author": "string", "author_created_utc": "bigint",
    "created_utc": "bigint", "domain": "string", "is_original_content": "boolean",
    "is_self": "boolean", "name": "string", "num_comments": "bigint",
    "num_crossposts": "bigint", "over18": "boolean", "pinned": "boolean", "score": "bigint",
    "subreddit": "string", "thumbnail": "string", "title": "string",
    "total_awards_received": "bigint", "upvote_ratio": "double", "url": "string",
    "url_overridden_by_dest": "string", "view_count": "bigint",
}

SUBREDDIT_TYPES = {"name": "string", "id": "string", "subscribers": "bigint", "type": "string"}


def struct_of(columns: list[str], types: dict[str, str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[types[c]], True) for c in columns])


COMMENT_SCHEMA = struct_of(COMMENT_COLUMNS, COMMENT_TYPES)
SUBMISSION_SCHEMA = struct_of(SUBMISSION_COLUMNS, SUBMISSION_TYPES)
SUBREDDIT_SCHEMA = struct_of(SUBREDDIT_COLUMNS, SUBREDDIT_TYPES)
