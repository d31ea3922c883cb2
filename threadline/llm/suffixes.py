"""Long passages that repeat across documents, found with sparse suffix arrays.

A full suffix array has an entry for every word.  This one keeps the suffixes
that start at minimisers: among every ``SPAN`` consecutive word triples the one
with the smallest hash.  Every run of ``length`` words is stood for by the
minimiser of its own first ``SPAN`` triples.  Copies of the run choose the same
one, whatever surrounds them, and the next ``length - SPAN + 1`` words agree.

The suffixes are sorted over the whole cluster by those words, and only those
that equal a neighbour go on.  From them the matches are extended to the left
and right: every run of ``length`` words that such a suffix stands for is
compared as a whole, and repeated runs that follow each other add up to the
full passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm.stored import stored
from threadline.llm.text_arrays import Words, long_shingles, shingles, text_blocks, within_text
from threadline.tables import read_table

SPAN = 16
TRIPLE = 3


def run_suffixes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` words starts, and the place of the suffix
    that stands for it: the smallest of its first SPAN triples, the first one
    of equals.  It depends on the run's own words only."""
    triples, start = shingles(words.hash, TRIPLE), np.flatnonzero(within_text(words.doc, length))
    least, done = np.arange(len(triples)), 1
    while done < SPAN and len(start):
        step = min(done, SPAN - done)
        left, right = least[:-step], least[step:]
        least = np.where(triples[right] < triples[left], right, left)
        done += step
    return start, least[start]


def suffix_table(docs: DataFrame, length: int) -> DataFrame:
    """(head, doc_id): every retained suffix, by the hash of its first words."""
    size = length - SPAN + 1

    def suffixes(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1), lower=True):
                words = block.words()
                at = np.unique(run_suffixes(words, length)[1])
                heads = long_shingles(words.hash, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads[at].view(np.int64)),
                     batch.column(0).take(pa.array(words.doc[at] + block.first))], ["head", "doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(suffixes, f"head long, doc_id {kind}")


def equal_neighbours(suffixes: DataFrame) -> DataFrame:
    """The suffixes that agree with the one before or after them in sorted
    order.  Those at the edges of a partition always stay, as their neighbours
    are elsewhere; a later step compares whole passages anyway."""

    def compare(batches):
        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            heads = table.column("head").to_numpy()
            same = heads[1:] == heads[:-1]
            keep = np.concatenate([[held is None or held_same], same]) | np.concatenate([same, [False]])
            keep[-1] = False
            yield from table.filter(pa.array(keep)).to_batches()
            held, held_same = table.slice(len(table) - 1).to_batches()[0], bool(len(same) and same[-1])
        if held is not None:
            yield held

    return (suffixes.repartitionByRange("head", "doc_id").sortWithinPartitions("head", "doc_id")
            .mapInArrow(compare, suffixes.schema))


def passages_at(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, place, hash): each run of ``length`` words whose
    suffix has its head among the document's ``heads``."""
    docs, size = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), "heads"), length - SPAN + 1

    def runs(batches):
        for batch in batches:
            offsets = np.append(0, np.cumsum(batch.column(3).value_lengths().to_numpy()))
            wanted = batch.column(3).flatten().to_numpy()
            for block in text_blocks(batch.column(1), lower=True):
                words = block.words()
                start, suffix = run_suffixes(words, length)
                hashes, heads = long_shingles(words.hash, length), long_shingles(words.hash, size).view(np.int64)
                known = wanted[offsets[block.first]:offsets[block.first + len(block)]]
                at, repeated = np.unique(suffix), np.zeros(len(heads), bool)
                repeated[at] = np.isin(heads[at], known)
                start = start[repeated[suffix]]
                doc = words.doc[start]
                first = np.searchsorted(words.doc, doc)
                rows = pa.array(doc + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(start - first, pa.int32()),
                     pa.array(hashes[start].view(np.int64))], ["doc_id", "text_key", "place", "hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(runs, f"doc_id {kind}, text_key long, place int, hash long")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, start_word, n_words, first_doc_ids): the passages of every
    document that consist of runs of ``length`` or more words found earlier,
    and the documents in which those runs occur first (also the same one).

    ``length`` is at least SPAN + TRIPLE - 1.  Words are compared without
    regard to the case of A-Z.  Shorter, empty and
    null texts repeat nothing; rows without an id are passed over, and rows
    with equal id and text are one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    suffixes = stored(suffix_table(docs, length), "suffixes")
    heads = stored(equal_neighbours(suffixes).groupBy("doc_id").agg(F.collect_set("head").alias("heads")),
                   "repeated-heads")
    runs = stored(passages_at(docs.join(heads, "doc_id"), length), "word-runs")
    spot = F.struct("doc_id", "text_key", "place")
    first = (runs.groupBy("hash").agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
             .where("first <> last").select("hash", "first"))
    later = runs.join(first, "hash").where(spot != F.col("first")).select(
        "doc_id", "text_key", "place", F.col("first.doc_id").alias("first_doc_id"))
    # Repeated runs at consecutive places form a passage.
    along = Window.partitionBy("doc_id", "text_key").orderBy("place")
    return (later.withColumn("passage", F.col("place") - F.dense_rank().over(along))
            .groupBy("doc_id", "text_key", "passage")
            .agg(F.min("place").alias("start_word"), (F.max("place") - F.min("place") + length).alias("n_words"),
                 F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"))
            .select("doc_id", "start_word", "n_words", "first_doc_ids"))


def corpus_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents of a corpus repeat."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))
