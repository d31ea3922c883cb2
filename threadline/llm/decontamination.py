"""Benchmark items that occur in a corpus, also with other numbers and names.

Texts are turned into templates: numbers with their units and runs of
capitalised words become typed placeholders, the rest is lower-cased.  Runs of
``WINDOW`` template words of the items are hash-joined with those of all
documents.  Where a document has at least ``share`` of an item's windows, at
distances that differ by a few words at most, the words behind the
placeholders are compared: a name that the item repeats must have one
counterpart throughout (one that stands for two different ones is chance, not
a re-parameterised question).  Equal numbers may change into different ones,
as they often are equal by chance.

Spark broadcasts the item windows if its size threshold allows and shuffles
by window hash otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm.stored import once, stored
from threadline.tables import read_table

WINDOW = 5
#: Template words other than placeholders that a window needs to say anything.
PLAIN_WORDS = 2
UNITS = ("mm|cm|m|km|in|ft|yd|mi|miles?|met(?:er|re)s?|mg|g|kg|lbs?|oz|ml|l|lit(?:er|re)s?|s|sec|seconds?|"
         "min|minutes?|h|hours?|days?|weeks?|months?|years?|kmh|mph|%|percent|dollars?|euros?|cents?|°[CF]")

SPACE = r"[\x20\x09-\x0D]"
#: Distances around the most frequent one that count as the same occurrence.
DRIFT = 4
#: Stands for the spaces between words that share a placeholder.
JOINT = "\u0001"
_NAME = r"\p{Lu}++\p{Ll}\p{L}*+"


def joined(text: Column) -> Column:
    """``text`` with runs of capitalised words, and numbers and their units,
    each joined to one word."""
    text = F.replace(text, F.lit(JOINT), F.lit("\u0002"))
    text = F.regexp_replace(text, rf"((?<![\p{{L}}\p{{N}}]){_NAME}){SPACE}++(?=\p{{Lu}}++\p{{Ll}})", f"$1{JOINT}")
    return F.regexp_replace(text, rf"([0-9]\S*+){SPACE}++(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", f"$1{JOINT}")


def template(text: Column) -> Column:
    """A joined text in lower case, with placeholders for names (any run of
    capitalised words, as names start sentences too), units and numbers.

    Every placeholder stands inside the word it replaces, so that a joined
    text and its template have the same number of words.
    """
    text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}]){_NAME}(?:{JOINT}{_NAME})*+", "<name>")
    text = F.regexp_replace(text, rf"([0-9]{JOINT}?+|{JOINT})(?:{UNITS})(?![\p{{L}}\p{{N}}])", "$1<unit>")
    text = F.regexp_replace(text, r"[0-9]++(?:[.,:/][0-9]++)*+", "<number>")
    return F.lower(F.replace(text, F.lit(JOINT), F.lit("")))


def _words(text: Column) -> Column:
    return once(F.split(F.btrim(text, F.lit(" \t\n\u000b\f\r")), f"{SPACE}+"))


def _windows(texts: DataFrame, *keys: str) -> DataFrame:
    """The keys, place and hash of every run of WINDOW template words."""
    run = ", ".join(f"words[place + {k}]" for k in range(WINDOW))
    return (texts.select(*keys, _words(template(joined(F.col("text")))).alias("words"))
            .select(*keys, "words", F.posexplode("words").alias("place", "word"))
            .where(F.col("place") <= F.size("words") - WINDOW)
            .select(*keys, "place", F.expr(f"xxhash64({run})").alias("window")))


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, item_place, window, n_windows) of every telling window.

    The first word is left out where others remain: in a document it may be
    joined to what stands before it.
    """
    plain = F.expr(f"transform(sequence(0, greatest(size(t) - {WINDOW}, 0)), i -> "
                   f"size(filter(slice(t, i + 1, {WINDOW}), w -> NOT w LIKE '%<%>%')) >= {PLAIN_WORDS})")
    telling = (items.select("item_id", _words(template(joined(F.col("text")))).alias("t"))
               .where(F.size("t") >= WINDOW)
               .select("item_id", F.size("t").alias("n"), F.posexplode(plain).alias("place", "telling"))
               .where(f"telling AND (place > 0 OR n = {WINDOW})").drop("n"))
    counts = telling.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    return (_windows(items, "item_id").join(telling.drop("telling"), ["item_id", "place"])
            .join(counts, "item_id").withColumnRenamed("place", "item_place"))


def leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, place, share, n_slots, n_changed): every occurrence
    of an item, the word at which it starts in the document, the share of its
    windows found, its placeholders and how many of them hold other words.

    Null texts, and items without a run of WINDOW words of which PLAIN_WORDS
    are neither names nor numbers, match nothing.  Items
    and documents are known by their ids; rows without one are passed over.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    wanted = stored(item_windows(items), "item-windows")
    spot = F.struct((F.col("place") - F.col("item_place")).alias("start"), "item_place")
    pairs = (_windows(docs, "doc_id").join(wanted, "window")
             .groupBy("doc_id", "item_id").agg(F.collect_set(spot).alias("spots"), F.max("n_windows").alias("n_windows"))
             .where(F.size(F.array_distinct("spots.item_place")) >= share * F.col("n_windows")))
    around = Window.partitionBy("doc_id", "item_id").orderBy("start").rangeBetween(-DRIFT, DRIFT)
    # Of the distances of one occurrence, the one with the most windows stands for it.
    found = (pairs.select("doc_id", "item_id", "n_windows", F.inline("spots"))
             .groupBy("doc_id", "item_id", "n_windows", "start").agg(F.collect_set("item_place").alias("places"))
             .withColumn("near", F.collect_list(F.struct("start", "places")).over(around))
             .withColumn("n", F.size(F.array_distinct(F.flatten("near.places"))))
             .where(F.col("n") >= share * F.col("n_windows"))
             .where("array_min(transform(near, x -> struct(-size(x.places) AS n, x.start AS start))).start = start")
             .drop("places"))
    found = stored(found, "item-matches")

    of = lambda df, prefix: df.select(df.columns[0], _words(joined(F.col("text"))).alias(f"{prefix}_words"),
                                      _words(template(joined(F.col("text")))).alias(f"{prefix}_template"))
    sides = (found.join(of(docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi"), "doc"), "doc_id")
             .join(of(items, "item"), "item_id"))
    # A word of the item is as far from its counterpart as the nearest window found.
    distance = lambda i: f"""array_min(transform(near, x -> struct(
        array_min(transform(x.places, p -> greatest(p - {i}, {i} - p - {WINDOW - 1}, 0))) AS gap,
        abs(x.start - start) AS off, x.start AS start))).start"""
    # Placeholders that both texts have at the same place, with the words behind them.
    slots = F.expr(f"""filter(transform(transform(
            filter(transform(item_template, (t, i) -> struct(t AS kind, i AS i)), s -> s.kind LIKE '%<%>%'),
            s -> struct(s.kind AS kind, s.i AS i, s.i + {distance('s.i')} AS at)),
        s -> struct(s.kind AS kind, replace(item_words[s.i], '{JOINT}', '') AS asked,
                    replace(get(doc_words, s.at), '{JOINT}', '') AS given, get(doc_template, s.at) AS other)),
        s -> s.kind = s.other)""")
    # Places count the words of the text as it is, without those before the item in its first joined word.
    joints = lambda words: f"(length({words}) - length(replace({words}, '{JOINT}', '')))"
    before = joints("array_join(slice(doc_words, 1, greatest(begin, 0)), '')")
    place = F.expr(f"""begin + {before} + if(endswith(get(doc_words, begin), item_words[0]),
        {joints('get(doc_words, begin)')} - {joints('item_words[0]')}, 0)""")
    checked = sides.withColumn("begin", F.expr(distance("0"))).select(
        "doc_id", "item_id", F.coalesce(place, F.col("begin")).alias("place"),
        F.round(F.col("n") / F.col("n_windows"), 4).alias("share"), once(slots).alias("slots"))
    names = "filter(slots, s -> s.kind LIKE '%<name>%')"
    consistent = F.expr(f"size(array_distinct(transform({names}, s -> s.asked))) = "
                        f"size(array_distinct(transform({names}, s -> struct(s.asked, s.given))))")
    return checked.where(consistent).select(
        "doc_id", "item_id", "place", "share", F.size("slots").alias("n_slots"),
        F.expr("size(filter(slots, s -> s.asked <> s.given))").alias("n_changed")).distinct()


def without_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = stored(leaks(docs, items, share).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents of a corpus."""
    return leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
