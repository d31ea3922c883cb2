"""Groups of near-duplicate documents, found with MinHash and verified exactly.

Two documents are linked if the Jaccard similarity of their word-shingle sets
reaches a threshold.  The steps:

1. Documents with equal shingle sets form a class; only its representative
   goes on, so thousands of copies cost no more than one.
2. MinHash signatures are cut into bands.  Classes that agree in a band are
   candidates; each bucket is named by its smallest member, so that a family
   of near copies forms one or few groups instead of one for each band.
3. Within a group, signatures are compared batch by batch.  A pair is dropped
   as soon as the posterior probability that it reaches the threshold falls
   below ``miss``.
4. Survivors are verified on their full shingle sets, unless they are
   connected already.  What leaves a task is a forest of verified links, never
   all pairs.
5. The links' connected components are the groups.

Large groups are dealt out in blocks of at most ``2 * CHUNK`` classes, each
pair of classes meeting in one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.components import components
from threadline.llm.quality import binomial_at_most
from threadline.llm.stored import stored
from threadline.llm.text_arrays import TextBlock, mix, shingles, text_blocks
from threadline.tables import read_table

ROWS = 5  # hashes of a band
CHUNK = 1000


def bands_needed(threshold: float, miss: float) -> int:
    """Bands with which a pair at the threshold shares none with a
    probability of at most ``miss``."""
    same = threshold ** ROWS
    return 1 if same >= 1 else math.ceil(math.log(miss) / math.log1p(-same))


def _shingle_sets(block: TextBlock, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text with fewer words
    than ``size`` has its whole word sequence as the one shingle."""
    words = block.words()
    edges = np.searchsorted(words.doc, np.arange(len(block) + 1))
    runs = shingles(words.hash, size)
    for a, b in zip(edges[:-1], edges[1:]):
        yield np.unique(runs[a:b - size + 1]) if b - a >= size else shingles(words.hash[a:b], max(b - a, 1))


def _signatures(values: np.ndarray, starts: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash signature of each (non-empty) set, a row each."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    random = np.random.default_rng(7).integers(0, 1 << 32, (hashes, 2), dtype=np.uint32)
    out = np.empty((len(starts), hashes), np.uint32)
    for k, (factor, term) in enumerate(random):
        out[:, k] = np.minimum.reduceat(short * (factor | np.uint32(1)) + term, starts)
    return out


def profiles(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """doc_id, number of shingles, a 128-bit digest of the set, signature."""
    docs, hashes = docs.select("doc_id", "text"), bands * ROWS

    def profile(batches):
        for batch in batches:
            counts, digests, signatures = [], [], []
            for block in text_blocks(batch.column(1), lower=True):
                sets = list(_shingle_sets(block, size))
                n = np.array([len(s) for s in sets])
                digest = np.zeros((len(sets), 2), np.uint64)
                sig = np.zeros((len(sets), hashes), np.uint32)
                if n.any():
                    values, full = np.concatenate(sets), n > 0
                    starts = (np.cumsum(n) - n)[full]
                    digest[full, 0] = np.add.reduceat(mix(values), starts)
                    digest[full, 1] = np.add.reduceat(mix(~values), starts)
                    sig[full] = _signatures(values, starts, hashes)
                counts.append(n), digests.append(digest.view(np.int64)), signatures.append(sig)
            if counts:
                digest = np.concatenate(digests)
                rows = [s.tobytes() for s in np.concatenate(signatures)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(counts), pa.int64()),
                     pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array(rows, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        profile, f"doc_id {kind}, n_shingles long, set_a long, set_b long, signature binary")


def blocks(classes: DataFrame, bands: int) -> DataFrame:
    """Candidate groups: (hub, x, y, part, class_id, signature).  Classes of
    one block (hub, x, y) are to be compared, those of part x with those of
    part y."""
    shared = classes.select("class_id", F.explode(F.expr(
        f"transform(sequence(0, {bands - 1}), i -> "
        f"xxhash64(i, substring(signature, {4 * ROWS} * i + 1, {4 * ROWS})))")).alias("bucket"))
    buckets = shared.groupBy("bucket").agg(F.min("class_id").alias("hub"), F.max("class_id").alias("top"))
    members = stored(shared.join(buckets.where("hub < top"), "bucket").select("hub", "class_id").distinct(),
                     "candidates")
    parts = members.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"))
    dealt = (members.join(parts, "hub")
             .withColumn("part", F.expr("cast(pmod(xxhash64(class_id), parts) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("hub", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"),
                     "part", "class_id"))
    return dealt.join(classes.select("class_id", "signature"), "class_id")


def least_matches(threshold: float, miss: float, hashes: int, batch: int = 4 * ROWS) -> list[tuple[int, int]]:
    """(hashes seen, matches needed to go on) after each batch.

    With a uniform prior, the posterior probability that a pair with m matches
    in n hashes reaches the threshold equals that of at most m successes in
    n + 1 trials at the threshold.
    """
    need = lambda n: next(m for m in range(n + 1) if binomial_at_most(m, n + 1, threshold) >= miss)
    return [(n, need(n)) for n in [*range(batch, hashes, batch), hashes]]


def surviving_pairs(part: np.ndarray, signature: np.ndarray, x: int, y: int,
                    steps: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a block that no posterior bound prunes, and their matches."""
    first, second = np.flatnonzero(part == x), np.flatnonzero(part == y)
    out = []
    for at, i in enumerate(first):
        j = second[at + 1:] if x == y else second
        matches, done = np.zeros(len(j), np.int64), 0
        for n, need in steps:
            matches += (signature[j, done:n] == signature[i, done:n]).sum(axis=1)
            on = matches >= need
            j, matches, done = j[on], matches[on], n
            if not len(j):
                break
        out.append((np.full(len(j), i), j, matches))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int),) * 3


def runs_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, from sorted batches."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        columns = [table.column(k).to_numpy() for k in range(keys)]
        change = np.zeros(len(table) - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        if held and any(h != c[0] for h, c in zip(last, columns)):
            yield pa.concat_tables(held).combine_chunks()
            held = []
        cuts = [0, *(np.flatnonzero(change) + 1), len(table)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(table.slice(a, b - a))
            if b < len(table):
                yield pa.concat_tables(held).combine_chunks()
                held = []
        last = [c[-1] for c in columns]
    if held:
        yield pa.concat_tables(held).combine_chunks()


def _signature_rows(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(len(table), -1)


def _in_blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("hub", "x", "y").sortWithinPartitions("hub", "x", "y")


def survivors(candidates: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """The candidates that have a partner left after the posterior bounds."""
    rows = candidates.select("hub", "x", "y", "part", "class_id", "signature")

    def prune(batches):
        for table in runs_of(batches, 3):
            i, j, _ = surviving_pairs(table.column("part").to_numpy(), _signature_rows(table),
                                      table.column("x")[0].as_py(), table.column("y")[0].as_py(), steps)
            if len(i):
                yield from table.take(np.union1d(i, j)).to_batches()

    return _in_blocks(rows).mapInArrow(prune, rows.schema)


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = i = parent[parent[i]]
    return i


def verified_links(rows: DataFrame, percent: int, steps: list[tuple[int, int]]) -> DataFrame:
    """A forest of exactly verified links for each block."""
    rows = rows.select("hub", "x", "y", "part", "class_id", "signature", "shingles")
    kind = rows.schema["class_id"].dataType.simpleString()

    def verify(batches):
        for table in runs_of(batches, 3):
            i, j, matches = surviving_pairs(
                table.column("part").to_numpy(), _signature_rows(table),
                table.column("x")[0].as_py(), table.column("y")[0].as_py(), steps)
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            size = np.array([len(s) for s in sets])
            fit = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
            order = np.argsort(-matches[fit], kind="stable")
            parent, links = list(range(len(sets))), []
            for a, b in zip(i[fit][order].tolist(), j[fit][order].tolist()):
                ra, rb = _root(parent, a), _root(parent, b)
                if ra == rb:
                    continue
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    parent[max(ra, rb)] = min(ra, rb)
                    links.append((a, b))
            if links:
                ids, ends = table.column("class_id"), np.array(links)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(ends[:, 0]).combine_chunks(), ids.take(ends[:, 1]).combine_chunks()],
                    ["a", "b"])

    return _in_blocks(rows).mapInArrow(verify, f"a {kind}, b {kind}")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """class_id and its sorted shingle hashes as 64-bit values in one binary."""
    docs = docs.select("doc_id", "text")

    def sets(batches):
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1), lower=True):
                rows = [s.tobytes() for s in _shingle_sets(block, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(rows)), pa.array(rows, pa.binary())],
                    ["class_id", "shingles"])
                at += len(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sets, f"class_id {kind}, shingles binary")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, miss: float = 1e-6) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of ``percent`` or more
    similarity reach.  Texts without a word (null ones too) are linked with
    nothing.  Rows that share a doc_id are one document; rows without one
    take part but never give a component its name.  An empty table gives no
    rows.
    """
    bands = bands_needed(percent / 100, miss)
    profile = stored(profiles(docs, size, bands), "shingle-profiles")
    key = ["set_a", "set_b", "n_shingles"]
    classes = stored(profile.where("n_shingles > 0").groupBy(*key)
                     .agg(F.min("doc_id").alias("class_id"), F.first("signature").alias("signature")),
                     "shingle-classes")
    named = classes.where("class_id IS NOT NULL")
    steps = least_matches(percent / 100, miss, bands * ROWS)
    left = stored(survivors(blocks(named, bands), steps), "surviving-candidates")
    wanted = stored(left.select(F.col("class_id").alias("doc_id")).distinct(), "wanted-texts")
    sets = shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), size)
    groups = components(verified_links(left.join(sets, "class_id"), percent, steps))
    return (profile.drop("signature")
            .join(classes.drop("signature"), key, "left")
            .join(groups, F.col("class_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("root", "class_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, **how: float) -> DataFrame:
    """``docs`` without those that a document with a smaller id stands for."""
    copies = near_duplicates(docs, **how).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies.distinct(), "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of a corpus at a similarity of 0.85."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
