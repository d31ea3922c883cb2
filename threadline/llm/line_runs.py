"""Removal of line runs that an earlier document, or the same one, already has.

Winnowing finds them without comparing documents.  The fingerprint of a run is
its line with the smallest hash, so copies of a run choose the same line,
whatever surrounds them.  Runs of ``window`` lines have one, and so do runs of
fewer lines that hold ``min_words`` or more words; a line that is the smallest
of no such run is dropped at once.

The positions of fingerprints that occur more than once are joined, and each
match is extended up and down: the runs around the fingerprint are compared as
a whole, and equal runs that overlap add up to the maximal repeated one.  The
first occurrence, by document id and line, stays; later ones that don't
overlap it are deleted, so the first copy of every line survives.

Blank lines are skipped when lines are compared, as are spaces around a line.
Everything is a DataFrame expression.  What is known of each hash is stored
before it meets the occurrences, so that adaptive execution can split the
occurrences of a very common line over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.stored import fresh_name, once, stored
from threadline.tables import read_table

BLANKS = " \t\r\u000b\u000c"
#: Words from which on a run of fewer lines than the window counts as repeated.
MIN_WORDS = 8


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, and (line number, hash, number of words) of
    each line that is not blank."""
    trimmed = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(F.btrim(x, F.lit(BLANKS))).alias("hash"),
        F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]++")).alias("words")))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        once(F.filter(trimmed, lambda x: x.words > 0)).alias("lines"))
    return lines.select("doc_id", "text_key", once(F.struct(
        F.col("lines.line").alias("line"), F.col("lines.hash").alias("hash"),
        F.col("lines.words").alias("words"))).alias("of")) \
        .select("doc_id", "text_key", "of.line", "of.hash", "of.words")


def fingerprints(docs: DataFrame, window: int, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint, runs): the lines that are the smallest
    of a run, the first one of equals, with the hash and the line numbers of
    each run that they stand for."""

    def run(above: int, below: int) -> str:
        # Elements are read one by one, as slicing copies the whole array.
        # Those outside of the text are null, which fails the conditions.
        of = lambda name, between: between.join(f"get({name}, at + {k})" for k in range(-above, below + 1))
        smallest = [f"get(hash, at - {k}) > least" for k in range(1, above + 1)]
        smallest += [f"get(hash, at + {k}) >= least" for k in range(1, below + 1)]
        if above + below + 1 < window:
            smallest.append(f"{of('words', ' + ')} >= {min_words}")
        return f"""if({" AND ".join(smallest) or "true"}, struct(
            xxhash64({of("hash", ", ")}) AS hash, array({of("line", ", ")}) AS lines), NULL)"""

    runs = ", ".join(run(above, size - 1 - above) for size in range(1, window + 1) for above in range(size))
    return _lines(docs).select("doc_id", "text_key", F.inline(F.expr(f"""filter(transform(hash, (least, at) -> struct(
        least AS fingerprint, array_compact(array({runs})) AS runs)), x -> size(x.runs) > 0)""")))


def repeated_lines(docs: DataFrame, window: int = 3, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_key, repeated): the numbers, from 0 and in order, of the
    lines of each text that lie in a later occurrence of a run of ``window``
    or more lines, or of ``min_words`` or more words."""
    found = fingerprints(docs, window, min_words)
    twice = stored(found.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "fingerprints")
    runs = stored(found.join(twice, "fingerprint").select("doc_id", "text_key", F.inline("runs")), "line-runs")
    place = F.struct("doc_id", "text_key", "lines")
    first = stored(runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first <> last").select("hash", "first"), "first-runs")
    elsewhere = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
    later = elsewhere | (F.col("lines")[0] > F.element_at("first.lines", -1))
    return (runs.join(first, "hash").where(later).select("doc_id", "text_key", F.explode("lines").alias("line"))
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("repeated")))


def without_repeated_lines(docs: DataFrame, window: int = 3, removed: str = "n_removed",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeated line runs cut from ``text`` and the number
    of lines cut in a new column ``removed``.

    A text with fewer lines than ``window`` and fewer words than ``min_words``,
    an empty and a null text stay as they are.  Rows with equal id and text are one document and get the same
    result; rows without an id come first in order.
    """
    # A mark for each line up to the last repeated one: a line of a long text is looked up at once.
    marks = F.expr("""flatten(transform(repeated, (line, i) -> concat(
        array_repeat(false, line - coalesce(get(repeated, i - 1), -1) - 1), array(true))))""")
    lines = stored(repeated_lines(docs, window, min_words).select(
        "doc_id", "text_key", F.size("repeated").alias("n"), marks.alias("marks")), "repeated-lines")
    found = fresh_name(docs, "cut")
    # The lines to cut grow with the corpus, so they are never broadcast.
    cut = lines.select(F.struct("doc_id", "text_key", "n", "marks").alias(found)).hint("merge")
    joined = docs.join(cut, docs.doc_id.eqNullSafe(cut[found].doc_id)
                       & (F.xxhash64(docs.text) == cut[found].text_key), "left")
    marks = F.col(found).marks
    text = F.when(marks.isNull(), docs.text).otherwise(F.array_join(
        F.filter(F.split(docs.text, "\n"), lambda x, i: ~F.coalesce(F.get(marks, i), F.lit(False))), "\n"))
    kept = [text.alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*kept, F.coalesce(F.col(found).n, F.lit(0)).alias(removed))


def drop_repeated_lines(docs: DataFrame, window: int = 3, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated runs cut; a document left without any word is
    dropped, since earlier ones hold all that it said."""
    removed = fresh_name(docs, "removed")
    cut = without_repeated_lines(docs, window, removed, min_words)
    return cut.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of a corpus without the line runs that occurred before."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_removed", "text")
