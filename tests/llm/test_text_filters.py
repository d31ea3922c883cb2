"""Quality rules, line runs, near duplicates, repeated passages and benchmark
leaks against brute force, over made-up texts."""

import random

from pyspark.sql import functions as F

from threadline.llm import decontamination, line_runs, near_duplicates, quality, suffixes

DOCS = "doc_id long, text string, lang string, repeated string, _cut string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in texts], DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def test_measures(spark):
    lines = " ".join(prose(1, 9))
    texts = [None, "", " \n\t", "é# b\nb\nb \n\nb", f"{lines} x\n{lines} y", "a " * 9]
    rows = quality.with_measures(table(spark, enumerate(texts)), "m").orderBy("doc_id").collect()
    got = [tuple(r.m)[:6] for r in rows]
    assert got[:3] == [(0,) * 6] * 3
    assert got[3] == (5, 6, 1, 4, 1, 0)
    assert got[4][0] == 20 and got[4][5] == 18
    assert got[5][5] == 9


def test_lines_of_texts_in_one_partition(spark):
    texts = ["b\nb", "b\nc\nb\nb", "", "c", "\nd\nd\n", "d\nd"]
    rows = quality.with_measures(table(spark, enumerate(texts)).coalesce(1), "m").orderBy("doc_id").collect()
    assert [(r.m.n_lines, r.m.n_dup_lines) for r in rows] == [(2, 1), (4, 2), (0, 0), (1, 0), (2, 1), (2, 1)]


def test_bands_keep_the_stated_miss_probability():
    for threshold in (0.5, 0.8, 0.85, 0.95):
        bands = near_duplicates.bands_needed(threshold, 1e-6)
        missed = lambda n: (1 - threshold ** near_duplicates.ROWS) ** n
        assert missed(bands) <= 1e-6 < missed(bands - 1)


def test_cutoffs_need_evidence(spark):
    rows = [("en", 0.1 + i % 3 / 10, 1) for i in range(300)] + [("en", 1.2, 0)] * 40 + [("fr", 0.1, 1)] * 20
    holdout = spark.createDataFrame(rows, "stratum string, severity double, quality int")
    found = {r.stratum: r for r in quality.select_cutoffs(holdout).collect()}
    assert set(found) == {"en"}
    assert 0.3 < found["en"].cutoff < 1.2 and found["en"].n_good_rejected == 0


def test_quality_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(table(spark, []), labels).count() == 0
    kept = quality.keep_good(table(spark, [(1, " ".join(prose(1, 50))), (2, "short"), (3, None)]), labels)
    assert [r.doc_id for r in kept.collect()] == [1] and kept.columns[0] == "doc_id"


def without_runs(texts, window=3, min_words=8):
    """Line runs removed by comparing every run with the first equal one."""
    first, left = {}, {}
    for i, text in texts:
        lines = (text or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.strip()]
        cut = set()
        for size in range(1, window + 1):
            for at in range(len(full) - size + 1):
                places = full[at:at + size]
                run = tuple(lines[k].strip() for k in places)
                if size < window and sum(len(x.split()) for x in run) < min_words:
                    continue
                doc, end = first.setdefault(run, (i, places[-1]))
                if doc != i or places[0] > end:
                    cut.update(places)
        left[i] = text if text is None else "\n".join(x for k, x in enumerate(lines) if k not in cut)
    return left


def test_line_runs(spark):
    rng, long = random.Random(5), " ".join(prose(1, 8))
    pick = lambda: rng.choice(["a", "b", " ", "c c", " a b c d e", "e d c b a ", long if rng.random() < 0.2 else "d"])
    texts = [(i, "\n".join(pick() for _ in range(rng.randint(0, 14)))) for i in range(80)] + [(80, None), (81, "")]
    got = line_runs.without_repeated_lines(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == without_runs(texts)
    assert all(len((dict(texts)[r.doc_id] or "").split("\n")) - r.n_removed == len((r.text or "").split("\n"))
               for r in got if r.text)


def test_runs_that_overlap_themselves(spark):
    texts = ["a\na\na\na", "x\ny\nx\ny\nx\ny", "p\nq\nr\np\nq\nr\np", "\n".join(["z"] * 20_000)]
    got = line_runs.without_repeated_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [r.text for r in got] == [*texts[:2], "p\nq\nr", "z\nz\nz"]


def test_line_runs_of_an_empty_table(spark):
    assert line_runs.without_repeated_lines(table(spark, [])).count() == 0


def test_runs_of_few_lines_with_many_words(spark):
    long, half, other = " ".join(prose(1, 8)), " ".join(prose(2, 4)), " ".join(prose(3, 4))
    texts = [f"a\n{long}\nb", f"c\n {long}\nd", f"{half}\n\n{other}\ne", f"f\n{half}\n{other}\ng", f"{half}\nh",
             f"i\n{long}\nj\n{long}", long]
    got = line_runs.without_repeated_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "c\nd", texts[2], "f\ng", texts[4], "i\nj", ""]


def test_near_duplicates(spark):
    rng, texts = random.Random(3), []
    for family in range(12):
        base = prose(family, rng.choice([3, 30, 120]))
        for _ in range(6):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed" + str(rng.random())
            texts.append((len(texts), " ".join(words)))
    texts += [(900, None), (901, " "), texts[0], (902, texts[0][1].upper())]
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    got = near_duplicates.near_duplicates(table(spark, texts), percent=85).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_repeated_passages(spark):
    shared, texts = prose(99, 60), []
    for i in range(8):
        own = prose(i, 80)
        texts.append((i, " ".join(own[:i * 5] + (shared if i % 2 else shared[:49]) + own[i * 5:])))
    got = suffixes.repeated_passages(table(spark, texts + [(50, None), (51, "")])).collect()
    assert {(r.doc_id, r.start_word, r.n_words, tuple(r.first_doc_ids)) for r in got} == {
        (3, 15, 60, (1,)), (5, 25, 60, (1,)), (7, 35, 60, (1,))}


def test_two_copies_of_a_passage_in_other_surroundings(spark):
    texts, expected = [], set()
    for i in range(160):
        shared, n = prose(1000 + i, 50 + i % 16), 50 + i % 16
        for k in (0, 1):
            own = prose(5000 + 2 * i + k, 60)
            texts.append((2 * i + k, " ".join([*own[:30], f"{k}before", *shared, f"{k}after", *own[30:]])))
        expected.add((2 * i + 1, 31, n, (2 * i,)))
    got = suffixes.repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.start_word, r.n_words, tuple(r.first_doc_ids)) for r in got} == expected


def test_leaks(spark):
    """Made-up questions; the documents change their numbers and names."""
    asked = "a train left with Alice at 5 km from here and then Alice walked 7 km back to the old station"
    same = asked.replace("Alice", "Bob").replace("5", "12").replace("7", "31.5")
    mixed = same.replace("then Bob", "then Carol")
    items = spark.createDataFrame([(1, asked), (2, "too short"), (3, None)], "item_id long, text string")
    docs = table(spark, [(1, "so it was said: " + same + " or so"), (2, mixed), (3, " ".join(prose(4, 90))),
                         (4, None), (5, "")])
    found = decontamination.leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.place) for r in found] == [(1, 1, 4)]
    assert found[0].n_changed == 4
    left = decontamination.without_leaks(docs, items)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5] and left.columns == docs.columns


def test_equal_numbers_may_change_apart(spark):
    """Made-up questions; a name may not change into two."""
    asked = ("In the morning Alice puts 5 apples and then another 5 pears into the old basket by the door, "
             "and later Alice takes some of them out again. How much fruit is left in it?")
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    apart = asked.replace("5 apples", "3 apples").replace("5 pears", "8 pears")
    docs = table(spark, [(1, apart), (2, asked.replace("5", "9")), (3, asked.replace("Alice takes", "Bob takes"))])
    assert sorted((r.doc_id, r.n_changed) for r in decontamination.leaks(docs, items).collect()) == [(1, 2), (2, 2)]


def test_leaks_with_names_and_units_of_other_lengths(spark):
    """Made-up questions; names start sentences and differ in their number of words."""
    apples = ("Alice has 5 apples. Alice buys 7 more apples at the shop and gives 3 to her friend. "
              "How many are left?")
    road = ("on the first day of the trip to the old town by the sea they rode 5 km with Alice and "
            "on the second day of the trip they rode back by the same road along the river")
    items = spark.createDataFrame([(1, apples), (2, road)], "item_id long, text string")
    docs = table(spark, [
        (1, apples.replace("Alice", "Bob")), (2, "so " + apples.replace("Alice", "Mary Ann")), (3, "As New York says " + apples),
        (4, road.replace("5 km", "5km")), (5, road.replace("Alice", "Mary Ann")),
        (6, road.replace("with Alice", "with my dear Alice"))])
    found = decontamination.leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.place) for r in found) == [
        (1, 1, 0), (2, 1, 1), (3, 1, 4), (4, 2, 0), (5, 2, 0), (6, 2, 0)]
