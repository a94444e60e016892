"""Column functions: body decoding, event times, minutes, tokenisers and reading parsing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventflow.functions.json_events import with_decoded_body
from eventflow.functions.readings import parse_reading
from eventflow.functions.times import minutes_between, parse_event_time
from eventflow.functions.tokens import space_tokens, whitespace_tokens


def test_decoding_accepts_one_object_only(spark):
    # Made-up bodies, some deliberately malformed.
    bodies = ['{"uid":"a","time":"t"}', '{uid:"a"}', '{"uid":"a"} trailing', '{"uid":"a"}{"uid":"b"}',
              '[{"uid":"a"}]', '"text"', '', None, '{"uid":123}', '{"uid":null}', '{}', '{"uid":"a"',
              "{'uid':'a'}", '  {"uid":"\\u00e9"}  ', '{"uid":"a","uid":"b"}']
    df = spark.createDataFrame([(b,) for b in bodies], "value string")
    rows = with_decoded_body(df).collect()
    got = [(r["is_object"], r["uid"]) for r in rows]
    assert got == [(True, "a"), (True, "a"), (False, None), (False, None), (False, None), (False, None),
                   (False, None), (False, None), (True, None), (True, None), (True, None), (False, None),
                   (False, None), (True, "é"), (True, "b")]


def test_event_time_parsing(spark):
    texts = ["2025-3-4 9:5:7", "2025-03-04 25:10:00", "2025-03-04 09:05", "2025-03-04T09:05:07Z",
             "2025-03-04 09:05:07.250", "2025-02-30 10:00:00", "2025-03-04 10:10:60", "2025-03-04 09:05:07\n",
             " 2025-03-04 09:05:07", "04/03/2025 09:05:07", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t")).cast("string")).collect()]
    assert got == ["2025-03-04 09:05:07"] + [None] * 10


def test_minutes_truncate_toward_zero(spark):
    pairs = [("2020-03-24 15:16:00", "2020-03-25 3:16:03", 720), ("2020-01-01 00:00:30", "2020-01-01 01:01:29", 60),
             ("2020-01-01 00:01:30", "2020-01-01 00:00:00", -1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "pre string, later string")
    got = [r[0] for r in df.select(minutes_between(parse_event_time(F.col("pre")),
                                                    parse_event_time(F.col("later")))).collect()]
    assert got == [m for _, _, m in pairs]


def test_space_tokens_follow_a_plain_split(spark):
    lines = ["a  b", " a", "a  ", "", "  ", "a\tb"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(space_tokens(F.col("v"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"]]


def test_whitespace_tokens_drop_empties_and_keep_unicode_spaces(spark):
    lines = ["a  b", " a", "a  ", "", "  ", "a\tb", "a\x0bb\x0cc\rd\ne", "a b"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(whitespace_tokens(F.col("v"))).collect()]
    assert got == [["a", "b"], ["a"], ["a"], [], [], ["a", "b"], ["a", "b", "c", "d", "e"], ["a b"]]


def test_reading_parsing_and_reasons(spark):
    lines = ["sensor_1, 1547718199, 35.80018327300259", "s\t,\t5 , 30", "s,5,NaN,extra", "s,1", "s,1.0,2",
             "s,+7,-Infinity", "", "id, time, temperature", "s,5,", "s,5,1e3\r", "s,99999999999999999999,1"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [tuple(r[0]) for r in df.select(parse_reading(F.col("v"))).collect()]
    assert got[0] == ("sensor_1", 1547718199, 35.80018327300259, None)
    assert got[1] == ("s", 5, 30.0, None)
    assert got[2][:2] == ("s", 5) and math.isnan(got[2][2])
    assert [g[3] for g in got[3:5]] == ["fields", "time"]
    assert got[5] == ("s", 7, float("-inf"), None)
    assert [g[3] for g in got[6:9]] == ["fields", "time", "temperature"]
    assert got[9] == ("s", 5, 1000.0, None)
    assert got[10][3] == "time"
