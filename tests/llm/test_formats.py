"""Tokens, chats, archives, toxicity and secrets over made-up texts."""

import gzip
import hashlib
import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F

from threadline.llm import chat, pieces, secret_scan, toxicity, warc


def test_tokens_equal_the_library_and_cover_the_text(spark):
    texts = ["", " a", "Hé 中𝄞 x  yz\n", "tab\tand  spaces ", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.token_spans(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_bos=True, add_eos=True)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(r.starts, r.ends)) == source


def test_longest_key_of_a_character_map():
    """A map made for this test that turns A into bc."""
    units = [0] * 1024
    units[0] = 256 << 10
    units[256 ^ 65] = 65 | 1 << 8 | 512 << 10
    units[256 ^ 65 ^ 512] = 1 << 31
    blob = b"".join(u.to_bytes(4, "little") for u in units)
    compiled = pieces.CharacterMap(len(blob).to_bytes(4, "little") + blob + b"bc\0")
    assert compiled.longest(b"xA", 1) == (1, b"bc") and compiled.longest(b"xA", 0) is None


def test_nothing_is_left_of_white_space():
    normalize = pieces.Normalizer.__new__(pieces.Normalizer)
    normalize.map, normalize.prefix, normalize.squeeze = pieces.CharacterMap(b""), True, True
    normalize.space = pieces.SPACE_SYMBOL
    for text, length in ((b"", 0), (b"   ", 0), (b"  a ", 4)):
        assert normalize(text)[0] == length and normalize(text)[1][-1] == len(text)


def test_chats_read_back(spark):
    """Made-up turns full of control strings."""
    rng = random.Random(2)
    parts = ["<s>", "</s>", "<\\s>", "<n>", "<\\\\/s>", "\n", "hi ", "[INST]", "<", ">"]
    say = lambda: "".join(rng.choices(parts, k=rng.randint(0, 6)))
    turns = [(c, t, rng.choice(["user", "assistant", "a\nb", "<n>"]), say()) for c in range(40) for t in range(4)]
    turns += [(99, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(df).select("*", chat.parse(F.col("formatted")).alias("turns"),
                                                chat.unescape(F.col("formatted")).alias("_")).collect()
    assert len(rows) == 41
    for r in rows:
        want = [(x[2] or "", x[3] or "") for x in turns if x[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.formatted == "".join(s.text for s in r.segments)


def test_archives_read_back(spark, scratch_dir):
    same = "<p>é</p>" * 200
    pages = [(1, "http://a", same), (2, None, same), (3, "c\r\nd", "x"), (4, "d", "x"), (5, "e", None),
             (6, "f", "WARC/1.1\r\n\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w")
    rows = warc.page_records(warc.read_archives(spark, f"{scratch_dir}/w")).orderBy("page_id").collect()
    assert [r.page_id for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.payload_bytes for r in rows] == [len((p[2] or "").encode()) for p in pages]
    assert [(r.record_type, r.refers_to) for r in rows][:3] == [("revisit", 2), ("response", None), ("response", None)]
    assert rows[0].payload_digest == rows[1].payload_digest


def test_large_pages_get_files_of_their_own(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "LARGE", 100)
    pages = spark.createDataFrame([(i, None, "x" * (i * 30)) for i in range(8)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/w")
    rows = warc.read_archives(spark, f"{scratch_dir}/w").collect()
    files = Counter(r.file for r in rows if r.payload_bytes > 100)
    assert len(rows) == 8 and len(files) == 4 and set(files.values()) == {1}


def test_salvage_of_damaged_archives():
    """Records corrupted for this test."""
    record = lambda text: (f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n").encode()
    good = [record("one"), record("two"), record("three")]
    broken = record("lost").replace(b"lost", b"longer than it says")
    found = list(warc.salvage(good[0] + broken + good[1] + b"tail"))
    assert [f[3] for f in found if f[2]] == [b"one", b"two"]
    assert [(f[0], f[1]) for f in found if f[2] is None] == [
        (len(good[0]), len(broken)), (len(good[0] + broken + good[1]), 4)]
    members = [gzip.compress(r) for r in good]
    hurt = members[1][:-9] + b"?" + members[1][-8:]
    found = list(warc.salvage(members[0] + hurt + members[2]))
    assert [f[3] for f in found if f[2]] == [b"one", b"three"]
    assert list(warc.salvage(b"")) == []


def test_salvage_inside_gzip_members():
    """Records corrupted for this test."""
    def record(text, stated=None):
        digest = hashlib.sha1((stated or text).encode()).hexdigest()
        return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
                f"Content-Length: {len(text)}\r\n\r\n{text}\r\n\r\n").encode()
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefgh", k=30_000)) for _ in range(9)]
    kept = lambda data: [f[3].decode() for f in warc.salvage(data) if f[2]]
    gaps = lambda data: [f[:2] for f in warc.salvage(data) if f[2] is None]
    whole = gzip.compress(b"".join(map(record, texts)))
    after = gzip.compress(record("after"))
    assert kept(whole + after) == [*texts, "after"] and gaps(whole + after) == []
    bad = gzip.compress(record(texts[0]) + record("lost", "other") + record(texts[1]))
    assert kept(bad + after) == [*texts[:2], "after"] and gaps(bad + after) == [(0, len(bad))]
    cut = whole[:len(whole) // 2]
    assert kept(cut) == texts[:4] and gaps(cut) == [(0, len(cut))]
    assert kept(cut + after)[-1] == "after" and set(kept(cut + after)) <= {*texts, "after"}
    hurt = bytearray(whole)
    hurt[len(whole) // 2] ^= 255
    assert texts[:4] == kept(bytes(hurt) + after)[:4] and set(kept(bytes(hurt) + after)) <= {*texts, "after"}
    many = after * 20_000  # pieces are of bounded size, so time grows with the file
    assert len(kept(many)) == 20_000


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    def text(toxic):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(10, 60))]
        return " ".join(words[:5] + ["blockhead"] * toxic + words[5:])
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 300"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(t) for i, _, t in rows[300:]) >= 95
    assert got[900] == got[901] < 0.5


def test_secrets(spark):
    """Made-up credentials and checksums."""
    rng = random.Random(4)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    labelled = [(f'token = "{value()}"', 1) for _ in range(60)] + [(f"commit {value()} merged", 0) for _ in range(60)]
    model = secret_scan.train(spark.createDataFrame(labelled, "text string, secret int"))
    docs = [(1, f'so token = "{value()}" and commit {value()} now'), (2, None), (3, ""), (4, "plain words")]
    got = secret_scan.secrets(spark.createDataFrame(docs, "doc_id long, text string"), model).orderBy("word").collect()
    assert [(r.doc_id, r.word, r.secret) for r in got] == [(1, 3, True), (1, 6, False)]


def test_secrets_without_rows_or_labels(spark):
    labelled = spark.createDataFrame([("plain words", 1)], "text string, secret int")
    docs = spark.createDataFrame([(1, "token=0123456789abcdef01")], "doc_id long, text string")
    assert secret_scan.train(labelled.limit(0)) is None and secret_scan.train(labelled) is None
    assert [r.secret for r in secret_scan.secrets(docs, None).collect()] == [True]
    assert secret_scan.secrets(docs.limit(0), None).count() == 0


def test_several_candidates_in_one_word(spark):
    """The keys and addresses are made up for the test."""
    key, token = "wJalr7XUtnFEMI/K7MDENG/bPxRfi", "9f8e7d6c5b4a39281706f5e4"
    texts = [(1, f"set AWS_SECRET_ACCESS_KEY={key}"), (2, f"https://host.com/v1/accounts/list?access_token={token}"),
             (3, f'{{"commit":"{token}","password":"{key}","again":"{token}"}}'), (4, None)]
    found = secret_scan.findings(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id").collect()
    assert sorted((r.doc_id, r.word, r.candidate, r.assigned) for r in found) == sorted([
        (1, 1, key, 1.0), (2, 0, "com/v1/accounts/list", 0.0), (2, 0, token, 1.0),
        (3, 0, token, 1.0), (3, 0, key, 1.0), (3, 0, token, 1.0)])
    assert [r.credential_word for r in found if r.candidate == key] == [1.0, 1.0]


def test_short_values_of_named_credentials(spark):
    """Made-up credentials without digits or with few characters."""
    texts = [(1, "password=hunter"), (2, 'set the DB_PASSWORD = "Tr0ub4dor&3", then'), (3, "api_key: abcdefghijklmnopqrstu"),
             (4, "hunter2 is short"), (5, "pwd: abc"), (6, "internationalisation"), (7, None), (8, "password: "),
             (9, "token=0123456789abcdef01234")]
    found = secret_scan.findings(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id").collect()
    assert sorted((r.doc_id, r.word, r.candidate) for r in found) == [
        (1, 0, "hunter"), (2, 4, "Tr0ub4dor&3"), (3, 1, "abcdefghijklmnopqrstu"), (9, 0, "0123456789abcdef01234")]
    assert all(r.credential_word == r.assigned == 1 for r in found)
