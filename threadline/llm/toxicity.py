"""A toxicity score from character n-grams.

A linear classifier over the presence of hashed n-grams, each scaled by its
naive Bayes log-count ratio: how much more often it occurs in toxic than in
other labelled texts.  The ratios also pick the n-grams that enter the model:
those whose ratio is furthest from chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.stored import stored
from threadline.llm.text_arrays import TextBlock, mix, text_blocks
from threadline.tables import read_table

SIZES = (3, 4, 5)
BITS = 18
#: N-grams in the model, and labelled texts it is fitted on at most.
FEATURES, MAX_LABELLED = 2000, 10_000


def _ngrams(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text index and hash bucket of every n-gram of characters, by size."""
    lead = (block.data & 0xC0) != 0x80
    chars = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    total = np.append(0, np.cumsum(lead))
    doc = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(total[block.offsets]))
    for size in SIZES:
        n = len(chars) - size + 1
        if n <= 0:
            return
        code = np.full(n, size, np.uint64)
        for k in range(size):
            code = code * np.uint64(0x100000001B3) + chars[k:k + n]
        inside = doc[:n] == doc[size - 1:]
        yield doc[:n][inside], (mix(code)[inside] >> np.uint64(64 - BITS)).astype(np.int32)


def present(block: TextBlock, slots: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and number of every model feature (below ``n``) that a text
    has; ``slots`` gives each bucket's number, or ``n``."""
    found = []
    for doc, bucket in _ngrams(block):
        slot = slots[bucket]
        hit = slot < n
        found.append(doc[hit].astype(np.int64) * n + slot[hit])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // n, pairs % n


@dataclass
class ToxicityModel:
    """``weights`` of the features that ``slots`` assigns to hash buckets."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Score of each text from 0 to 1, higher for likelier toxic ones."""
        out, n = [np.zeros(0)], len(self.weights)
        for block in text_blocks(column, lower=True):
            doc, slot = present(block, self.slots, n)
            out.append(np.bincount(doc, self.weights[slot], minlength=len(block)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out) + self.bias, -30, 30)))


def _bucket_counts(texts: DataFrame) -> DataFrame:
    """(bucket, toxic, n): in how many texts of either label a bucket occurs."""
    def count(batches):
        counts = np.zeros((2, 1 << BITS), np.int64)
        every = np.arange(1 << BITS, dtype=np.int32)
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for block in text_blocks(batch.column(0), lower=True):
                doc, bucket = present(block, every, 1 << BITS)
                label = toxic[block.first + doc]
                for k in (0, 1):
                    counts[k] += np.bincount(bucket[label == k], minlength=1 << BITS)
        for k in (0, 1):
            at = np.flatnonzero(counts[k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.int32()), pa.array(np.full(len(at), k), pa.int32()), pa.array(counts[k][at])],
                ["bucket", "toxic", "n"])

    return texts.mapInArrow(count, "bucket int, toxic int, n long").groupBy("bucket", "toxic").agg(F.sum("n").alias("n"))


def _presence(texts: DataFrame, slots: np.ndarray, n: int) -> DataFrame:
    """(features, toxic): the model features of each text as packed bits."""
    def pack(batches):
        for batch in batches:
            for block in text_blocks(batch.column(0), lower=True):
                bits = np.zeros((len(block), n), bool)
                bits[present(block, slots, n)] = True
                rows = [r.tobytes() for r in np.packbits(bits, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.binary()), batch.column(1).slice(block.first, len(block))],
                    ["features", "toxic"])

    return texts.mapInArrow(pack, "features binary, toxic int")


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by Adam over all rows."""
    w = np.zeros(x.shape[1] + 1, np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        wrong = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - y
        slope = np.append(x.T @ wrong / len(y) + penalty * w[:-1], wrong.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w = w - 0.05 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on at most ``max_labelled`` documents with a label, chosen by a
    hash of their ids.

    What reaches the driver is bounded by that number, the hash buckets and
    the features.  Without labels of both kinds every text scores 0.5 or, if
    all labels agree, towards them.
    """
    # Whole-table joins with few, small rows: Spark broadcasts them by size.
    chosen = stored(labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "toxicity-labels")
    texts = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "toxicity-texts")
    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    counts = np.zeros((2, 1 << BITS))
    table = _bucket_counts(texts).toPandas()
    counts[table.toxic, table.bucket] = table.n
    share = np.stack([(counts[k] + 1) / (size.get(k, 0) + 2) for k in (0, 1)])
    ratio = np.log(share[1] / share[0])
    spread = np.sqrt(sum((1 - share[k]) / (share[k] * (size.get(k, 0) + 2)) for k in (0, 1)))
    best = np.sort(np.argsort(-np.abs(ratio / spread), kind="stable")[:FEATURES])
    slots = np.full(1 << BITS, FEATURES, np.int32)
    slots[best] = np.arange(FEATURES)

    rows = _presence(texts, slots, FEATURES).toPandas()
    if rows.empty:
        return ToxicityModel(slots, np.zeros(FEATURES), 0.0)
    bits = np.frombuffer(b"".join(rows.features), np.uint8).reshape(len(rows), -1)
    scale = ratio[best].astype(np.float32)
    weights, bias = _logistic(np.unpackbits(bits, axis=1, count=FEATURES) * scale, rows.toxic.to_numpy(np.float32))
    return ToxicityModel(slots, weights * scale, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every text; null and empty texts get the score of a
    text without any known n-gram."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, whose labels only serve to test."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
