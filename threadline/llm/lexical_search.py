"""The best documents for each of a set of queries, ranked by shared terms.

Terms are owned by stages, the rarest by the first.  A query travels through
all stages as one bundle for each block of documents, with the scores of the
documents found so far.  Every stage adds what its terms contribute.

A bundle drops a document as soon as the terms still to come cannot lift it to
the 50th place of its block.  So common terms, whose stages come last, mostly
meet documents that can still win, and the result is that of scoring all.

Blocks hold about ``BLOCK_POSTINGS`` pairs of document and term, however long
or frequent these are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm.stored import stored
from threadline.llm.text_arrays import byte_set, text_blocks
from threadline.tables import read_table

TOP = 50
BLOCK_POSTINGS = 1_000_000
#: A stage owns the terms in up to this share of all documents, the last stage all others.
SHARES = (0.001, 0.01, 0.1)

#: ASCII letters, digits and everything outside ASCII.
TERM = byte_set("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
TERM[128:] = True
#: A term that every document with terms has; no text holds it.
ANY = 0


def terms(texts: DataFrame) -> DataFrame:
    """id, n, term and tf: each distinct term of a text as a 64-bit hash, how
    often it occurs, and the number of all terms of the text.

    ``texts`` has the columns id and text.  Each text with terms also gets a
    row for the term ``ANY``.
    """
    def count(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True):
                words = block.words(TERM)
                n = np.bincount(words.doc, minlength=len(block))
                full = np.flatnonzero(n)
                order = np.lexsort((words.hash, words.doc))
                doc, term = words.doc[order], words.hash[order].view(np.int64)
                first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1]))[:len(doc)])
                tf = np.diff(np.append(first, len(doc)))
                doc = np.append(doc[first], full)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block.first + doc)), pa.array(n[doc], pa.int64()),
                     pa.array(np.append(term[first], np.full(len(full), ANY))),
                     pa.array(np.append(tf, np.ones(len(full), np.int64)))], ["id", "n", "term", "tf"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(count, f"id {kind}, n long, term long, tf long")


def _weighted(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings with the share of a term's weight that each gets, and per term
    its weight, its stage and the most that it adds to any score."""
    n_docs, n_terms = postings.where(F.col("term") == ANY).agg(F.count("*"), F.sum("n")).first()
    length = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms or 0, 1)}L")
    shared = (postings.where(F.col("term") != ANY).withColumn("m", length)
              .withColumn("part", F.expr("(1000000000 * tf) div (1000 * tf + 20 * m)")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    stage = sum(((F.col("df") > share * n_docs).cast("int") for share in SHARES), F.lit(0))
    found = (shared.groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("best"))
             .select("term", weight.alias("weight"), stage.alias("stage"), (weight * F.col("best")).alias("most")))
    return shared, stored(found, "search-terms")


def _lists(table: pa.Table, name: str) -> list[np.ndarray]:
    column = table.column(name).combine_chunks()
    column = column if isinstance(column, pa.ListArray) else pa.concat_arrays(column.chunks)
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def visit(bundles: pa.Table, postings: pa.Table, stage: int, top: int) -> pa.Table:
    """The bundles of a block after a stage.

    Where rows of the postings share term and document, the largest counts.
    """
    doc, term, value = (postings.column(c).to_numpy() for c in ("doc_id", "term", "value"))
    order = np.lexsort((-value, doc, term))
    doc, term, value = doc[order], term[order], value[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1]))[:len(doc)]
    doc, term, value = doc[new], term[new], value[new]
    held, scores = _lists(bundles, "docs"), _lists(bundles, "scores")
    docs = np.unique(np.concatenate([doc, *held]))
    at = np.searchsorted(docs, doc)

    kept_docs, kept_scores = [], []
    columns = zip(held, scores, *(_lists(bundles, c) for c in ("terms", "stages", "most")))
    for own, gained, wanted, stages, most in columns:
        total = np.zeros(len(docs), np.int64)
        total[np.searchsorted(docs, own)] = gained
        mine = wanted[stages == stage]
        for a, b in zip(np.searchsorted(term, mine), np.searchsorted(term, mine, side="right")):
            total[at[a:b]] += value[a:b]
        left = np.flatnonzero(total)
        if len(left) > top:
            least = np.partition(total[left], -top)[-top]
            left = left[total[left] + most[stages > stage].sum() >= least]
        if stage == len(SHARES):
            left = left[np.lexsort((docs[left], -total[left]))[:top]]
        kept_docs.append(docs[left])
        kept_scores.append(total[left])
    for name, lists in (("docs", kept_docs), ("scores", kept_scores)):
        ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
        values = np.concatenate([np.zeros(0, np.int64), *lists])
        bundles = bundles.set_column(bundles.column_names.index(name), name,
                                     pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
    return bundles


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of each query's best documents.

    ``docs`` has an integer doc_id and a text, ``queries`` an item_id and a
    text; other columns are ignored.  Only scores above 0 count and equal ones
    go by doc_id.  Null and empty texts have no terms, so they find nothing
    and are never found.  Documents without a doc_id count in the statistics
    but are not ranked.  Of rows that share a doc_id, each term counts where
    it weighs most; rows that share an item_id are one query.  An empty table
    gives no rows.
    """
    asked = stored(terms(queries.select(F.col("item_id").alias("id"), "text")).where(F.col("term") != ANY)
                   .select(F.col("id").alias("item_id"), "term").distinct(), "search-queries")
    # Spark broadcasts the terms asked for if they are few and shuffles both sides otherwise.
    wanted = stored(asked.select("term").union(docs.sparkSession.range(ANY, ANY + 1)).distinct(), "search-wanted")
    every = terms(docs.select(F.col("doc_id").cast("long").alias("id"), "text"))
    postings = stored(every.join(wanted, "term"), "search-postings")
    shared, weights = _weighted(postings)
    blocks = 1 + postings.count() // BLOCK_POSTINGS

    plan = asked.join(weights, "term").groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("stage", "term", "most"))).alias("t"))
    none = F.array().cast("array<bigint>")
    bundles = plan.select(
        F.expr(f"explode(sequence(0, {blocks - 1}))").alias("block"), "item_id",
        F.col("t.term").alias("terms"), F.col("t.stage").alias("stages"), F.col("t.most").alias("most"),
        none.alias("docs"), none.alias("scores"))
    valued = shared.where("id IS NOT NULL").join(weights, "term").select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "stage", "term",
        F.col("id").alias("doc_id"), (F.col("weight") * F.col("part")).alias("value"))
    at = lambda stage: lambda left, right: visit(left, right, stage, top)
    for stage in range(len(SHARES) + 1):
        owned = valued.where(F.col("stage") == stage).drop("stage")
        bundles = bundles.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(at(stage), bundles.schema)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (bundles.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("d"))
            .select("item_id", F.col("d.docs").alias("doc_id"), F.col("d.scores").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
