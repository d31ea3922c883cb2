"""Hand-written dump lines and scalar cleaning vectors."""

import json

import pytest
from pyspark.sql import functions as F

from threadline.functions.cleaning import epoch_seconds, strip_nul, strip_type_prefix, tsv_safe
from threadline.sources import dumps as D

# Made-up dump lines, several deliberately broken.
LINES = [
    ('{"id":"a"}', None),
    ('{"id":"b","parent_id":123}', None),
    ('{"id":"c","parent_id":null}', None),
    ('{"id":"d","score":"7"}', "wrong_type"),
    ('{"id":"d2","score":1.5}', "wrong_type"),
    ('{"id":"e","body":"tru', "malformed"),
    ('{"body":"x"}', "empty_id"),
    ('{"id":"a"}{"id":"b"}', "malformed"),
    ('{"id":"a"} x', "malformed"),
    ('{"id":"a"} "x}"', "malformed"),
    ('{"id":"a"}]', "malformed"),
    ('[{"id":"a"}]', "malformed"),
    ('"abc"', "malformed"),
    ("5 {}", "malformed"),
    ('{"id":"f","created_utc":"soon"}', "bad_epoch"),
    ('{"id":"h","created_utc":true}', "bad_epoch"),
    ('{"id":"\\u0000"}', "empty_id"),
    ('{"id":"i","created_utc":-1.9,"body":"a\\"}{b"}', None),
    ('{"id":"j","score":"7","created_utc":"soon"}', "wrong_type"),
    ('{"id":"k","body":5}', "wrong_type"),
    ('{"id":"n","x":{"a":[{"b":[1,{"c":{"d":[]}}]}]}}', None),
    ('{"id":"o","x":{"a":{"b":{"c":{}}}}} ', None),
    ('{"id":"p","x":[[[]]]}{"q":[1]}', "malformed"),
    ('  {"id":"q","ID":"ignored","created_utc":"1.67253120075E9"}', None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("dumps/RC_2024-01", i + 1, v) for i, (v, _) in enumerate(LINES)]
    rows += [("dumps/RC_2024-01", 100, ""), ("dumps/RC_2024-01", 101, "  \t")]
    df = spark.createDataFrame(rows, "file string, line long, value string")
    return D.parse_dump_lines(df)


def test_reasons(parsed):
    got = {r.line: r.reason for r in parsed.select("line", "reason").collect()}
    assert 100 not in got and 101 not in got
    for i, (_, reason) in enumerate(LINES):
        assert got[i + 1] == reason, LINES[i]


def test_cleaned_values(parsed):
    rows = {r.id: r for r in D.clean_comment_records(parsed).collect()}
    assert rows["a"].text == "" and rows["a"].score == 0 and rows["a"].created_utc == 0
    assert rows["b"].parent_id == "123"
    assert rows["c"].parent_id == ""
    assert rows["i"].created_utc == -1 and rows["i"].text == 'a"}{b'
    assert rows["q"].created_utc == 1672531200


def test_routing(spark):
    df = spark.createDataFrame([("dumps/RS_fixups/RC_2024-01", 1, "{}"),
                                ("dumps/RS_2024-01.zst", 1, "{}"),
                                ("dumps/rs_2024-01", 1, "{}")],
                               "file string, line long, value string")
    kinds = [r.kind for r in D.route_dump_lines(df).orderBy("file").collect()]
    assert kinds == ["submission", "comment", "comment"]


def test_scalar_vectors(spark):
    df = spark.createDataFrame([(1,)], "x int")
    one = lambda c: df.select(c.alias("v")).collect()[0].v
    assert one(strip_nul(F.lit("a\u0000b\n"))) == "ab\n"
    for raw, want in [("1672531200", 1672531200), ("1672531200.75", 1672531200),
                      ("1.67253120075E9", 1672531200), ("-1.9", -1), ("", 0), ("soon", None)]:
        assert one(epoch_seconds(F.lit(raw))) == want
    assert one(epoch_seconds(F.lit(None).cast("string"))) == 0
    for raw, want in [("t3_abc", "abc"), ("abc", "abc"), ("a_b_c", "b"), ("t1_", "")]:
        assert one(strip_type_prefix(F.lit(raw))) == want
    assert one(tsv_safe(F.lit("a\r\nb"))) == "a  b"
    assert one(tsv_safe(F.lit('a\t"q"\\z\u0000!'))) == "a q z!"


def test_objects_of_any_shape_and_length(spark):
    # Made-up lines: long, nested, with brackets and quotes in texts, and damaged ones.
    good = [json.dumps({"id": "a", "body": '"{\\' * 100_000}),
            json.dumps({"id": "a", **{f"k{i}": [i, "]"] for i in range(20_000)}}),
            '{"id": "a", "x": {"y": [{"z": "}"}, []]}, "w": {}}  ', ' {"id":"a","body":"\\u0000b\\u0000"}']
    bad = ['{"id": "a"} {"id": "b"}', '{"id": "a"}]', '{"id": "a"} "}"', '{"id": "a", "x": [1, 2}', '[{"id": "a"}]']
    lines = spark.createDataFrame([("RC_1", n, v) for n, v in enumerate(good + bad)],
                                  "file string, line long, value string")
    parsed = D.parse_dump_lines(lines)
    assert [r.reason for r in parsed.select("line", "reason").sort("line").collect()] == \
        [None] * len(good) + ["malformed"] * len(bad)
    assert D.clean_comment_records(parsed).where("line = 3").first().text == "b"


def test_common_lines_are_checked_in_one_pass(spark):
    # Made-up records; the full bracket scan is only for deeper nestings.
    flat = json.dumps({"id": "a", "body": 'x "y" {', "awards": [], "gildings": {"g": 1}})
    lines = spark.createDataFrame([(flat,), ('{"x": {"y": {}}}',)], "value string")
    assert [r[0] for r in lines.select(F.col("value").rlike(D.PLAIN_OBJECT)).collect()] == [True, False]
