"""Document quality from a conditional random field over lines.

Every line is good or bad.  Which one depends on measures of the line and of
both neighbours and on the states beside it, as runs of good or bad lines are
long.  Forward and backward messages give each line's probability to be good;
a document's score is their mean, weighted by the lines' lengths.

With two states a message is a ratio, and passing it on is a product with a
2x2 matrix.  All messages of a block of texts are found together, by products
over 1, 2, 4, ... lines, so no code runs per line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.stored import stored
from threadline.llm.text_arrays import TextBlock, between, byte_set, repeats, shingles, text_blocks, within_text
from threadline.tables import read_table

#: Labelled documents, and lines of them, that a model is fitted on at most.
MAX_LABELLED, MAX_LINES = 10_000, 60_000
#: The bonus of equal neighbouring states from which training starts; twice as much is the limit.
START_STAY = 5.0

#: A share of marks, capitals or repeats from which on more of them tells nothing new.
CLEAR = 0.15

_UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | byte_set("abcdefghijklmnopqrstuvwxyz")
_MARKS = tuple(map(byte_set, ("#*$%&<>", "|", "!?", "0123456789")))
MEASURES = len(_MARKS) + 6


def measures(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures (a row each), text index and bytes of every line with a word."""
    start, end, doc = block.lines()
    words, size = block.words(), np.maximum(end - start, 1)
    n = len(start)
    line = np.searchsorted(start, words.start, side="right") - 1
    share = lambda found, whole: np.minimum(found / np.maximum(whole, 1) / CLEAR, 1)
    of_words = lambda marked: np.bincount(line[marked], minlength=n)[:n]
    n_words = np.bincount(line, minlength=n)[:n]
    letters = between(_LETTER[block.data], start, end)
    twice = np.append(False, (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1]))[:len(line)]
    inside = np.flatnonzero(within_text(words.doc, 3))
    again, _ = repeats(shingles(words.hash, 3)[inside], words.doc[inside])
    copied, _ = repeats(block.hashes(start, end), doc)
    return np.stack([
        *(share(between(marks[block.data], start, end), size) for marks in _MARKS),
        share(between(_UPPER[block.data], start, end), letters), share(of_words(twice), n_words),
        share(of_words(inside[again]), n_words), copied.astype(float),
        np.log1p(n_words) / 5, size / np.maximum(n_words, 1) / 20], axis=1), doc, size


def with_neighbours(x: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """A constant, a line's measures and those of the lines before and after;
    where a text has none, they are 0."""
    same = (doc[1:] == doc[:-1])[:, None]
    none = np.zeros((min(len(x), 1), x.shape[1]))
    return np.hstack([np.ones((len(x), 1)), x, np.vstack([none, x[:-1] * same]), np.vstack([x[1:] * same, none])])


def _messages(good: np.ndarray, first: np.ndarray, stay: float, longest: int) -> np.ndarray:
    """Log odds of each line's state given it and all lines before.

    ``good``: log odds of each line alone; ``first``: lines that start a text.
    """
    up, keep = np.exp(np.clip(good, -40, 40)), np.exp(stay)
    # Rows: the line's state, good or bad; columns: that of the line before.
    # The first line of a text doesn't depend on what is before it.
    a, b = up * np.where(first, 1, keep), up.copy()
    c, d = np.ones_like(up), np.where(first, 1, keep)
    step = 1
    while step < longest:
        e, f, g, h = a[:-step], b[:-step], c[:-step], d[:-step]
        i, j, k, m = a[step:], b[step:], c[step:], d[step:]
        new = i * e + j * g, i * f + j * h, k * e + m * g, k * f + m * h
        top = np.maximum.reduce(new)
        for old, value in zip((a, b, c, d), new):
            old[step:] = value / top
        step *= 2
    return np.log(np.maximum(a + b, 1e-300)) - np.log(np.maximum(c + d, 1e-300))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def marginals(good: np.ndarray, doc: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and that of each line but the first
    to be in the state of the line before (0 across texts)."""
    if not len(good):
        return np.zeros(0), np.zeros(0)
    same = doc[1:] == doc[:-1]
    longest = int(np.bincount(doc - doc.min()).max())
    before = _messages(good, np.append(True, ~same), stay, longest)
    after = _messages(good[::-1], np.append(True, ~same[::-1]), stay, longest)[::-1]
    p, q = _sigmoid(before[:-1]), _sigmoid(after[1:])
    alike = np.exp(stay) * (p * q + (1 - p) * (1 - q))
    return _sigmoid(before + after - good), np.where(same, alike / (alike + p * (1 - q) + (1 - p) * q), 0)


@dataclass
class LineModel:
    """Weights of ``with_neighbours``, the bonus of equal neighbouring states,
    and the score of a text without lines."""

    weights: np.ndarray
    stay: float
    blank: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Quality of each text from 0 to 1."""
        out = [np.zeros(0)]
        for block in text_blocks(column):
            x, doc, size = measures(block)
            good, _ = marginals(with_neighbours(x, doc) @ self.weights, doc, self.stay)
            total = np.bincount(doc, size, minlength=len(block))
            mean = np.bincount(doc, size * good, minlength=len(block)) / np.maximum(total, 1)
            out.append(np.where(total > 0, np.clip(mean, 0, 1), self.blank))
        return np.concatenate(out)


def train(x: np.ndarray, doc: np.ndarray, good: np.ndarray, blank: float, steps: int = 250,
          penalty: float = 1e-5) -> LineModel:
    """Fit to lines in text order, whose labels are those of their texts.

    Adam climbs the mean log-likelihood per text; its slope is the difference
    between what the labels and what the model expects.
    """
    x, texts = with_neighbours(x, doc), max(len(np.unique(doc)), 1)
    same = doc[1:] == doc[:-1]
    w = np.append(np.zeros(x.shape[1]), START_STAY)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1 if len(x) else 0):
        p, alike = marginals(x @ w[:-1], doc, w[-1])
        slope = np.append(x.T @ (p - good), alike.sum() - same.sum()) / texts + penalty * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w = w - 0.2 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
        w[-1] = np.clip(w[-1], 0, 2 * START_STAY)
    return LineModel(w[:-1], float(w[-1]), blank)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_lines: int = MAX_LINES) -> LineModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of
    their ids, with at most ``max_lines`` lines together.

    Whole documents only: those that would exceed the lines are left out.
    Only their lines' measures reach the driver.  A document with
    contradicting labels counts as bad.  Without labels every text scores 0.5.
    """
    chosen = stored(labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "line-labels")

    def measure(batches):
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                x, doc, _ = measures(block)
                ends = np.searchsorted(doc, np.arange(len(block) + 1))
                rows = [x[a:b].astype(np.float32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                part = slice(block.first, block.first + len(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[part], batch.column(2)[part], pa.array(np.diff(ends)), pa.array(rows, pa.binary())],
                    ["rank", "good", "lines", "measures"])

    texts = (docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.xxhash64("doc_id").alias("rank"), "good")
             .mapInArrow(measure, "rank long, good int, lines long, measures binary"))
    texts = stored(texts.where(F.col("lines") <= max_lines), "line-measures")
    sizes = texts.select("rank", "lines").toPandas().sort_values("rank")
    last = sizes[sizes.lines.cumsum() <= max_lines]["rank"].max() if len(sizes) else None
    if last is None or np.isnan(last):
        return LineModel(np.zeros(1 + 3 * MEASURES), 0.0, 0.5)
    rows = texts.where(F.col("rank") <= int(last)).toPandas().sort_values(["rank", "lines"])
    x = np.frombuffer(b"".join(rows.measures), np.float32).reshape(-1, MEASURES).astype(float)
    doc = np.repeat(np.arange(len(rows)), rows.lines)
    return train(x, doc, np.repeat(rows.good.to_numpy(float), rows.lines), blank=float(rows.good.mean()))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and score of every row of ``docs``.

    Null texts and those without a word get the share of good documents
    among the labelled.  Other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, whose labels only serve to test."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model of the labels not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
