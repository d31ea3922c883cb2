"""Quality rules whose cutoffs keep good documents with a stated certainty.

Every text gets simple measures (symbols, capitals, repeated lines and word
runs).  ``severity`` is the largest of three shares, each divided by a level
that only junk reaches.  For each stratum (by default the language) a labelled
holdout decides from which severity on documents are rejected:

* the cutoffs are tried from the most lenient to the strictest;
* one is certified if, were more than ``max_false_rejection`` of the
  stratum's good documents above it, so few rejections in the holdout would
  have a binomial probability of at most ``error / number of strata``;
* the first cutoff that fails ends the sequence, so trying many costs nothing,
  and dividing ``error`` by the strata makes all guarantees hold together.

Of the certified cutoffs the one that rejects the most bad documents, less the
good ones it rejects, is used.  A stratum with too few labels for any
certificate rejects nothing by severity.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.llm.stored import fresh_name, stored
from threadline.llm.text_arrays import (SPACE, TextBlock, between, byte_set, repeats, shingles,
                                        text_blocks, within_text)
from threadline.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_upper", "n_letters")
WINDOW = 8
#: Severities above which documents may be rejected, the most lenient first.
CUTOFFS = tuple(round(2 - 0.05 * i, 2) for i in range(37))

_SYMBOL = byte_set("#*$%&|<>")
_UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | byte_set("abcdefghijklmnopqrstuvwxyz")


def _measure(block: TextBlock) -> np.ndarray:
    """One row per text, in the order of MEASURES."""
    n, data = len(block), block.data
    words = block.words()
    count = lambda index: np.bincount(index, minlength=n)[:n]
    start, end, line_doc = block.lines()
    _, dup_lines = repeats(block.hashes(start, end), line_doc)

    whole = within_text(words.doc, WINDOW)
    at = np.flatnonzero(whole)
    again, _ = repeats(shingles(words.hash, WINDOW)[at], words.doc[at])
    steps = np.zeros(len(words.hash) + 1, np.int64)
    steps[at[again]] += 1
    steps[at[again] + WINDOW] -= 1
    repeated = np.cumsum(steps)[:-1] > 0

    inner = (data & 0xC0) == 0x80  # bytes after the first of a character
    return np.stack([
        count(words.doc), block.per_text(~SPACE[data] & ~inner), block.per_text(_SYMBOL[data]),
        count(line_doc), np.pad(dup_lines, (0, n))[:n], count(words.doc[repeated]),
        block.per_text(_UPPER[data]), block.per_text(_LETTER[data])])


def with_measures(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column of its texts' measures; null texts have
    no words.  Needs a column ``text``; the others pass through."""
    text = docs.columns.index("text")

    def add(batches):
        for batch in batches:
            parts = [_measure(b) for b in text_blocks(batch.column(text))]
            rows = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), int)
            measures = pa.StructArray.from_arrays([pa.array(r, pa.int64()) for r in rows], MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, measures], [*batch.schema.names, name])

    kind = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))


def base_failed(m: Column) -> Column:
    """Too short, or over three tenths of the words in repeated runs."""
    return (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)


def severity(m: Column) -> Column:
    share = lambda part, whole, level: part / F.greatest(whole, F.lit(1)) / level
    return F.greatest(share(m.n_symbols, m.word_chars, 0.1), share(m.n_upper, m.n_letters, 0.5),
                      share(m.n_dup_lines, m.n_lines, 0.5))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    i = np.arange(k + 1)
    ways = np.array([math.lgamma(n + 1) - math.lgamma(x + 1) - math.lgamma(n - x + 1) for x in i])
    return float(np.exp(ways + i * math.log(p) + (n - i) * math.log1p(-p)).sum())


def select_cutoffs(holdout: DataFrame, max_false_rejection: float = 0.05,
                   error: float = 0.05) -> DataFrame:
    """One row (stratum, cutoff, n_good, n_good_rejected) per stratum with a
    certified cutoff.  ``holdout``: stratum, severity, quality (1 good, 0 bad)."""
    rank = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: F.col("severity") > c))
    counts = (holdout.where("quality IS NOT NULL AND severity IS NOT NULL")
              .groupBy("stratum", rank.alias("exceeded"), "quality").count())
    counts = stored(counts, "quality-counts")
    level = error / max(1, counts.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        # A text above i of the cutoffs is above the i strictest.
        rejected = lambda q: np.array([rows.loc[(rows.quality == q) & (rows.exceeded >= len(CUTOFFS) - i),
                                                "count"].sum() for i in range(len(CUTOFFS))])
        good, bad = rejected(1), rejected(0)
        n_good = int(rows.loc[rows.quality == 1, "count"].sum())
        best = None
        for i, cutoff in enumerate(CUTOFFS):
            if binomial_at_most(int(good[i]), n_good, max_false_rejection) > level:
                break
            if best is None or bad[i] - good[i] > best[0]:
                best = bad[i] - good[i], cutoff, int(good[i])
        found = [] if best is None else [(rows.stratum.iloc[0], best[1], n_good, best[2])]
        return pd.DataFrame(found, columns=["stratum", "cutoff", "n_good", "n_good_rejected"])

    kind = holdout.schema["stratum"].dataType.simpleString()
    return counts.groupBy("stratum").applyInPandas(
        choose, f"stratum {kind}, cutoff double, n_good long, n_good_rejected long")


def calibrate(measured: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """Cutoffs from the labelled documents that pass the base rules.

    ``measured``: doc_id, stratum, m.  A document with contradicting labels
    counts as bad; labels without a document count for nothing.
    """
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    holdout = (measured.where(~base_failed(F.col("m"))).join(quality, "doc_id")
               .select("stratum", severity(F.col("m")).alias("severity"), "quality"))
    return stored(select_cutoffs(holdout, **limits), "quality-cutoffs")


def _with_verdict(measured: DataFrame, cutoffs: DataFrame, stratum: str, m: str, kept: str) -> DataFrame:
    """``measured`` with a boolean column: whether the document is kept."""
    name = fresh_name(measured, "limit")
    limits = cutoffs.select(F.struct("stratum", "cutoff").alias(name))
    return (measured.join(limits, measured[stratum].eqNullSafe(limits[name].stratum), "left")
            .withColumn(kept, ~base_failed(F.col(m))
                        & F.coalesce(severity(F.col(m)) <= F.col(name).cutoff, F.lit(True)))
            .drop(name))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """doc_id, stratum, m (the measures) and kept, for every document.

    Null and empty texts fail the base rules; a null stratum is a stratum of
    its own; repeated rows are judged alike; an empty table gives no rows.
    """
    slim = docs.select("doc_id", F.col(stratum).alias("stratum"), "text")
    measured = stored(with_measures(slim, "m").drop("text"), "quality-measures")
    return _with_verdict(measured, calibrate(measured, labels, **limits), "stratum", "m", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns as they are.

    Texts are measured again while they are filtered, which costs less than
    shuffling them to meet the verdicts.
    """
    slim = docs.select("doc_id", F.col(stratum).alias("stratum"), "text")
    measured = stored(with_measures(slim, "m").drop("text"), "quality-measures")
    cutoffs = calibrate(measured, labels, **limits)
    m, kept = fresh_name(docs, "measures"), fresh_name(docs, "kept")
    return (_with_verdict(with_measures(docs, m), cutoffs, stratum, m, kept)
            .where(F.col(kept)).select(*docs.columns))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document of a corpus."""
    judged = judge(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    m = F.col("m")
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                         "m.n_repeat_words", base_failed(m).alias("base_failed"), "kept",
                         F.round(severity(m), 4).alias("severity"))
