"""Credentials in texts, with false findings removed by a random forest.

Any long word part of letters and digits is a candidate, and so is whatever is
given as the value of a password or key, however short.  A forest trained on
labelled findings tells credentials from checksums, numbers, file names and
the like by the candidate's length, its character transitions, how much of it
common words cover, whether it is part of a path, and the words beside it.

Everything is a DataFrame expression or Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.stored import once

MIN_LENGTH = 16
#: Fewest characters of a value given for a password or key.
MIN_NAMED = 6
#: Words before a candidate that count as beside it.
BESIDE = 3
MAX_TRAINING = 20_000

#: Words that names and placeholders are made of.
DICTIONARY = ("account", "admin", "access", "build", "cache", "change", "client", "config", "data", "default",
              "demo", "example", "file", "first", "handler", "index", "insert", "last", "main", "manager", "module",
              "name", "number", "object", "order", "page", "password", "placeholder", "sample", "secret", "server",
              "service", "static", "string", "table", "test", "the", "this", "token", "user", "value", "version",
              "with", "your")
CREDENTIAL_WORDS = "key|token|secret|passw|pwd|auth|bearer|credential"
REFERENCE_WORDS = "commit|hash|sha|md5|checksum|digest|etag|revision|uuid|guid|order|invoice|phone|card|build"

FEATURES = ["length", "transitions", "digits", "capitals", "variety", "dictionary", "in_path", "assigned",
            "credential_word", "reference_word"]

_CANDIDATE = rf"[A-Za-z0-9+/_\-]{{{MIN_LENGTH},}}={{0,2}}"
_NAME = rf"(?i)(?:{CREDENTIAL_WORDS})[\w\-]{{0,20}}[\"']?[\x20\x09-\x0D]{{0,4}}[=:]"
#: The value of a named password or key at the end of a word.
_NAMED = rf"{_NAME} ?[\"']?([^\s\"'=:/,;]{{{MIN_NAMED},}}?)[\"',;.)]*$"


def _quoted(pattern: str) -> str:
    """A pattern as a literal of Spark SQL."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def findings(texts: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns, the number of the word (from 0) and the candidate,
    with its features, for every candidate in ``text``.

    Null and empty texts have none; each occurrence counts, also several in
    one word, as in addresses and texts without spaces.  What stands before a
    later candidate of a word is the one before it and the text between them.
    A word with a long candidate has no other named value.
    """
    words = F.split("text", r"[\x20\x09-\x0D]+")
    spots = F.expr(f"""transform(
        filter(transform(words, (w, i) -> struct(i AS word, w AS written, if(names AND length(w) >= {MIN_NAMED},
                   regexp_extract(concat_ws(' ', get(words, i - 2), get(words, i - 1), w), {_quoted(_NAMED)}, 1), '')
                   AS named)),
               s -> s.named <> '' OR length(s.written) >= {MIN_LENGTH} AND s.written RLIKE '[0-9]'
                    AND s.written RLIKE '{_CANDIDATE}'),
        s -> struct(s.word, s.written, s.named,
                    array_join(slice(words, greatest(s.word - {BESIDE - 1}, 1), least(s.word, {BESIDE})), ' ') AS beside))
        """)
    names = F.col("text").rlike(_NAME)
    found = (texts.where(F.col("text").rlike(_CANDIDATE) | names)
             .select(*keep, names.alias("names"), once(words).alias("words"))
             .select(*keep, F.inline(spots)))
    c, n = F.col("candidate"), F.length("candidate")
    parts = F.struct(F.regexp_extract_all("written", F.lit(f"({_CANDIDATE})"), F.lit(1)).alias("found"),
                     F.split("written", _CANDIDATE, -1).alias("between"))
    found = found.select(*keep, "word", "written", "named", "beside", once(parts).alias("parts")) \
        .select(*keep, "word", "named", F.inline(F.expr("""
        if(size(parts.found) = 0, array(struct(named AS candidate, written AS around,
            concat_ws(' ', beside, substring_index(written, named, 1)) AS before)), transform(parts.found, (c, i) -> struct(
            c AS candidate, concat(parts.between[i], c, parts.between[i + 1]) AS around,
            if(i = 0, concat_ws(' ', beside, parts.between[0]),
               concat(parts.found[greatest(i - 1, 0)], parts.between[i])) AS before)))"""))) \
        .where("candidate RLIKE '[0-9]' OR contains(candidate, named) AND named <> ''")
    before = F.lower("before")
    number = lambda condition: condition.cast("double")
    return found.select(
        *keep, "word", "candidate", n.cast("double").alias("length"),
        (F.regexp_count(c, F.lit("(?<=[0-9])[^0-9]|(?<=[^0-9])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]")) / n)
        .alias("transitions"),
        (F.regexp_count(c, F.lit("[0-9]")) / n).alias("digits"),
        (F.regexp_count(c, F.lit("[A-Z]")) / n).alias("capitals"),
        (F.size(F.array_distinct(F.split(c, ""))) / n).alias("variety"),
        (1 - F.length(F.regexp_replace(F.lower(c), "|".join(DICTIONARY), "")) / n).alias("dictionary"),
        number(F.col("around").rlike(rf"[/.@\\]\w|\w[/.@\\]")).alias("in_path"),
        number(before.rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        number(before.rlike(CREDENTIAL_WORDS)).alias("credential_word"),
        number(before.rlike(REFERENCE_WORDS)).alias("reference_word"))


def train(labelled: DataFrame, max_training: int = MAX_TRAINING) -> PipelineModel | None:
    """A forest from ``labelled``: text and secret (1 if the candidates in the
    text are credentials, else 0), of which at most ``max_training`` rows,
    chosen by a hash of the text, are used.  None if no text has a candidate."""
    rows = labelled.where("secret IS NOT NULL").orderBy(F.xxhash64("text"), "text").limit(max_training)
    found = findings(rows, "secret")
    if found.isEmpty():
        return None
    forest = RandomForestClassifier(labelCol="secret", numTrees=30, maxDepth=8, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]) \
        .fit(found)


def secrets(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """doc_id, word, length, digest (SHA-256 of the candidate, so that reports
    don't spread it), score and secret for every candidate of ``docs``.

    An empty table gives no rows.  Without a model every candidate counts as
    a secret."""
    found = findings(docs, "doc_id")
    scored = found if model is None else model.transform(found)
    score = F.lit(1.0) if model is None else vector_to_array("probability")[1]
    return scored.select("doc_id", "word", F.col("length").cast("int").alias("length"),
                         F.sha2(F.col("candidate").cast("binary"), 256).alias("digest"),
                         F.round(score, 4).alias("score"), (score >= 0.5).alias("secret"))
