"""The small building blocks against reference SQL, and the store-key functions on odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventflow.functions.store_keys import blank_as_missing, prefixed_key
from eventflow.plans import basics, skew
from tests.conftest import assert_same, duck

CASES = {
    "text_scan": (basics.text_scan, basics.TEXT_SCAN_SQL),
    "text_stream": (basics.text_stream, basics.TEXT_STREAM_SQL),
    "print_batch": (basics.print_batch, basics.PRINT_BATCH_SQL),
    "key_payload": (basics.key_payload, basics.KEY_PAYLOAD_SQL),
    "project": (basics.project, basics.PROJECT_SQL),
    "filter_non_empty": (basics.filter_non_empty, basics.FILTER_NON_EMPTY_SQL),
    "prefixed_key": (basics.prefixed_keys, basics.PREFIXED_KEY_SQL),
    "blank_as_missing": (basics.lookup_hits, basics.LOOKUP_HITS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_block_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same(query(spark, tables_dir), duck(tables_dir).execute(sql).df())


def test_print_stream_lines(spark, sf0001):
    printed = basics.print_stream(spark, sf0001)
    parsed = basics.sensors.sensor_ingest(spark, sf0001)
    assert printed.count() == parsed.count()
    bad = printed.where(~F.col("line").rlike(r"^sensor> SensorReading\([^,]*,-?[0-9]+,[^,]+\)$"))
    assert bad.count() == 0


def test_blank_values_are_misses(spark):
    rows = [(None,), ("",), ("   ",), ("\t\n\r",), ("\u2003",), ("\u00a0",), (" x ",), ('{"uid":"u1"}',)]
    df = spark.createDataFrame(rows, "value string")
    got = [r["miss"] for r in df.select(blank_as_missing(F.col("value")).alias("miss")).collect()]
    # An em space is white space on the JVM; a no-break space is not, so it is a stored value.
    assert got == [True, True, True, True, True, False, False, False]


def test_prefixed_key_keeps_uid_text(spark):
    df = spark.createDataFrame([("u1",), (" u1",), ("",), (None,)], "uid string")
    got = [r["k"] for r in df.select(prefixed_key(F.col("uid")).alias("k")).collect()]
    assert got == ["BUY_u1", "BUY_ u1", "BUY_", None]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_busiest_user_share_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(skew.busiest_user_share(spark, tables_dir), duck(tables_dir).execute(skew.BUSIEST_USER_SHARE_SQL).df())
