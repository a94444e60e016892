"""Word counts and sensor jobs on small hand-built files."""

from __future__ import annotations

import math

from eventflow.plans import sensors, text
from eventflow.plans.user_functions import user_reduce
from tests.builders import write_lines

HELLO = ["hello flink", "hello world", "hello scala", "how are you", "fine thank you", "hadoop spark"]
SENSOR = ["sensor_1, 1547718199, 35.80018327300259", "sensor_6, 1547718201, 15.402984393403084",
          "sensor_7, 1547718202, 6.720945201171228", "sensor_7, 1547718204, 7.720945201171228",
          "sensor_7, 1547718209, 8.720945201171228", "sensor_10, 1547718205, 38.101067604893444"]


def test_word_count_of_the_sample(spark, tmp_path):
    root = write_lines(str(tmp_path), "text_lines", HELLO, with_arrival=True)
    counts = {r["word"]: r["count"] for r in text.word_count(spark, root).collect()}
    assert len(counts) == 11 and sum(counts.values()) == 14
    assert counts["hello"] == 3 and counts["you"] == 2


def test_running_counts_emit_every_step(spark, tmp_path):
    root = write_lines(str(tmp_path), "text_lines", HELLO, with_arrival=True)
    rows = text.stream_running_count_view(spark, root, block_size=2).orderBy("seq", "pos").collect()
    assert len(rows) == 14
    assert [r["running_count"] for r in rows if r["word"] == "hello"] == [1, 2, 3]
    assert [r["running_count"] for r in rows if r["word"] == "you"] == [1, 2]


def test_empty_and_space_lines_in_word_count(spark, tmp_path):
    root = write_lines(str(tmp_path), "text_lines", ["", "  ", "a  b", "a\tb"], with_arrival=True)
    counts = {r["word"]: r["count"] for r in text.word_count(spark, root).collect()}
    assert counts == {"": 2, "a": 1, "b": 1, "a\tb": 1}


def by_seq(rows):
    return {r["seq"]: r for r in rows}


def test_tags_routes_and_union(spark, tmp_path):
    root = write_lines(str(tmp_path), "sensor_lines", SENSOR)
    tags = {r["seq"]: r["tags"] for r in sensors.split_tags(spark, root).collect()}
    assert tags == {0: ["high"], 1: ["low"], 2: ["low"], 3: ["low"], 4: ["low"], 5: ["high"]}
    routes = {r["seq"]: r["route"] for r in sensors.sensor_side_outputs(spark, root).collect()}
    assert routes == {0: "tag1", 1: "tag1", 2: "tag2", 3: "tag2", 4: "tag2", 5: "tag1"}
    union = sensors.sensor_split_union(spark, root).collect()
    assert len(union) == 8 and sorted(r["seq"] for r in union) == [0, 0, 1, 2, 3, 4, 5, 5]
    comap = sensors.connect_comap(spark, root).collect()
    assert sum(r["status"] == "warning" for r in comap) == 2
    assert all(r["temperature"] is None for r in comap if r["status"] == "healthy")


def test_running_sum_and_rolling_reduce(spark, tmp_path):
    root = write_lines(str(tmp_path), "sensor_lines", SENSOR)
    rs = by_seq(sensors.running_sum(sensors.readings(sensors._lines(spark, root)), block_size=2).collect())
    assert (rs[3]["time"], rs[3]["temperature"]) == (1547718202, 14.441890402342455)
    assert (rs[4]["time"], rs[4]["temperature"]) == (1547718202, 23.162835603513685)
    assert rs[0]["temperature"] == 35.80018327300259
    rr = by_seq(sensors.rolling_reduce(sensors.readings(sensors._lines(spark, root)), block_size=2).collect())
    assert (rr[3]["time"], rr[3]["temperature"]) == (1547718203, 17.720945201171226)
    assert (rr[4]["time"], rr[4]["temperature"]) == (1547718204, 18.720945201171226)
    assert rr[2]["temperature"] == 6.720945201171228
    folded = by_seq(user_reduce(spark, root).collect())
    assert {k: (v["time"], v["temperature"]) for k, v in folded.items()} == \
        {k: (v["time"], v["temperature"]) for k, v in rr.items()}


def test_sensor_edges(spark, tmp_path):
    lines = ["s, 1, 30", "s, 2, 30.0", "t, 3, 10", "u, 4, NaN", "v\t,\t5\t,\t31\t", "w, 6, 31, extra",
             "s,1", "s,1.0,2", "x, 7, Infinity", "y, 8, -Infinity"]
    root = write_lines(str(tmp_path), "sensor_lines", lines)
    tags = {r["seq"]: r["tags"][0] for r in sensors.split_tags(spark, root).collect()}
    assert tags == {0: "low", 1: "low", 2: "low", 3: "low", 4: "high", 5: "high", 8: "high", 9: "low"}
    routes = {r["seq"]: r["route"] for r in sensors.sensor_side_outputs(spark, root).collect()}
    assert routes[2] == "tag2" and routes[3] == "tag2" and routes[9] == "tag2"
    quality = sensors.sensor_quality_by_file(spark, root).collect()[0]
    assert (quality["lines"], quality["parsed"], quality["bad_fields"], quality["bad_time"]) == (10, 8, 1, 1)
    ids = {r["seq"]: r["id"] for r in sensors.sensor_ingest(spark, root).collect()}
    assert ids[4] == "v"


def test_running_sum_propagates_nan_and_opposite_infinities(spark, tmp_path):
    lines = ["a, 1, 1.5", "a, 2, NaN", "a, 3, 2.0", "b, 4, Infinity", "b, 5, -Infinity", "b, 6, 1"]
    root = write_lines(str(tmp_path), "sensor_lines", lines)
    rs = by_seq(sensors.running_sum(sensors.readings(sensors._lines(spark, root)), block_size=2).collect())
    assert rs[0]["temperature"] == 1.5 and all(math.isnan(rs[s]["temperature"]) for s in (1, 2, 4, 5))
    assert rs[3]["temperature"] == float("inf") and rs[3]["time"] == 4
