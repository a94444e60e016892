"""Landing typed rows with their quarantine, and indexing plain text files.  All rows are made up."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import AnalysisException

from eventflow.plans import ingest, sensors, word_index
from eventflow.sources.landed import MESSAGE_SCHEMA


def test_rerun_leaves_landed_messages(spark, tmp_path):
    bodies = ['{"uid": "a", "time": "2025-3-1 1:2:3"}', None, "broken", '{"time": "2025-3-1 1:2:3"}', '{"uid": "a", "time": "x"}']
    messages = spark.createDataFrame([(i, "BPE_BUY", 0, None, None, b) for i, b in enumerate(bodies)], MESSAGE_SCHEMA)
    target = str(tmp_path / "landed")
    good, quarantine = ingest.run_ingest(messages, target, "purchase_time")
    files = sorted(glob.glob(f"{target}/*/*"))
    assert [r.log_offset for r in good.collect()] == [0]
    reasons = {1: "null_value", 2: "not_json", 3: "no_uid", 4: "bad_time"}
    assert {r.log_offset: r.reason for r in quarantine.collect()} == reasons
    good, quarantine = ingest.run_ingest(messages, target, "purchase_time")
    assert (good.count(), quarantine.count()) == (1, 4) and sorted(glob.glob(f"{target}/*/*")) == files


def test_incomplete_folder_is_refused(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "part-0").write_text("left by another writer")
    lines = spark.createDataFrame([(1, "f", "a, 1, 2")], "seq long, source_file string, value string")
    with pytest.raises(AnalysisException):
        sensors.run_sensor_ingest(lines, str(tmp_path / "landed"))
    readings, quarantine = sensors.run_sensor_ingest(lines, str(tmp_path / "new"))
    assert (readings.count(), quarantine.count()) == (1, 0)


def test_word_index_of_text_files(spark, tmp_path):
    texts = {"a b.txt": "one two\rone\n\nTwo one\n", "7": "two\u00a0two one\n" * 2, "empty": ""}
    for name, text in texts.items():
        folder = tmp_path / "files" / f"source_file={name}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_bytes(text.encode())
    index = str(tmp_path / "index")
    word_index.index_text_files(spark, str(tmp_path / "files"), index)
    found = {(r.word, r.source_file): (r.occurrences, r.lines) for r in spark.read.parquet(index).collect()}
    assert found == {("one", "a b.txt"): (3, 2), ("two", "a b.txt"): (1, 1), ("Two", "a b.txt"): (1, 1),
                     ("one", "7"): (2, 2), ("two\u00a0two", "7"): (2, 2)}
    one = word_index.look_up(spark, index, "one")
    assert one.count() == 2
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,one)]" in one._jdf.queryExecution().toString()
