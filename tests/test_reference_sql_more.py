"""Message, store, text and sensor queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from eventflow.plans import ingest, messages, offsets, purchase_store, sensors, shoppers, text
from eventflow.streaming import sensors as sensor_stream
from tests.conftest import assert_same, duck

CASES = {
    "decode_json_events": (messages.decode_json_events, messages.DECODE_JSON_EVENTS_SQL),
    "parse_event_time": (messages.parse_event_time_view, messages.PARSE_EVENT_TIME_SQL),
    "minutes_between": (messages.minutes_between_view, messages.MINUTES_BETWEEN_SQL),
    "minutes_since": (messages.minutes_since_view, messages.MINUTES_SINCE_SQL),
    "route_by_age": (messages.route_by_age, messages.ROUTE_BY_AGE_SQL),
    "late_arrival_counts": (messages.late_arrival_counts, messages.LATE_ARRIVAL_COUNTS_SQL),
    "duplicate_message_counts": (messages.duplicate_message_counts, messages.DUPLICATE_MESSAGE_COUNTS_SQL),
    "cycle_resend_counts": (messages.cycle_resend_counts, messages.CYCLE_RESEND_COUNTS_SQL),
    "click_ingest": (ingest.click_ingest, ingest.CLICK_INGEST_SQL),
    "purchase_ingest": (ingest.purchase_ingest, ingest.PURCHASE_INGEST_SQL),
    "topic_landing_upsert": (ingest.topic_landing_table, ingest.TOPIC_LANDING_UPSERT_SQL),
    "latest_per_key_ttl": (purchase_store.latest_per_key_ttl, purchase_store.LATEST_PER_KEY_TTL_SQL),
    "purchase_store_job": (purchase_store.purchase_store, purchase_store.PURCHASE_STORE_SQL),
    "stream_latest_ttl": (purchase_store.stream_latest_ttl_changes, purchase_store.STORE_CHANGES_SQL),
    "store_expiry_counts": (purchase_store.store_expiry_counts, purchase_store.STORE_EXPIRY_COUNTS_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "tokenize_space": (text.tokenize_space, text.TOKENIZE_SPACE_SQL),
    "tokenize_whitespace": (text.tokenize_whitespace, text.TOKENIZE_WHITESPACE_SQL),
    "stream_word_count": (text.whitespace_word_count, text.STREAM_WORD_COUNT_SQL),
    "stream_running_count": (text.stream_running_count_view, text.STREAM_RUNNING_COUNT_SQL),
    "line_feed_ingest": (text.text_line_table, text.LINE_FEED_INGEST_SQL),
    "sensor_ingest": (sensors.sensor_ingest, sensors.SENSOR_INGEST_SQL),
    "sensor_quality_by_file": (sensors.sensor_quality_by_file, sensors.SENSOR_QUALITY_BY_FILE_SQL),
    "split_tags": (sensors.split_tags, sensors.SPLIT_TAGS_SQL),
    "select_tags": (sensors.select_tags, sensors.SELECT_TAGS_SQL),
    "sensor_split_union_job": (sensors.sensor_split_union, sensors.SENSOR_SPLIT_UNION_SQL),
    "sensor_side_output_job": (sensors.sensor_side_outputs, sensors.SENSOR_SIDE_OUTPUT_SQL),
    "sensor_warning_episodes": (sensors.sensor_warning_episodes, sensors.SENSOR_WARNING_EPISODES_SQL),
    "connect_comap": (sensors.connect_comap, sensors.CONNECT_COMAP_SQL),
    "running_sum": (sensors.running_sum_view, sensors.RUNNING_SUM_SQL),
    "sensor_rolling_reduce_job": (sensors.rolling_reduce_view, sensors.SENSOR_ROLLING_REDUCE_SQL),
    "sensor_latest_upsert": (sensors.sensor_latest_view, sensors.SENSOR_LATEST_UPSERT_SQL),
    "landed_offset_ranges": (offsets.landed_offset_ranges, offsets.LANDED_OFFSET_RANGES_SQL),
    "purchase_attribution": (shoppers.purchase_attribution, shoppers.PURCHASE_ATTRIBUTION_SQL),
    "user_retention": (shoppers.user_retention, shoppers.USER_RETENTION_SQL),
    "sensor_hourly_summary": (sensor_stream.sensor_hourly_summary, sensors.SENSOR_HOURLY_SUMMARY_SQL),
    "sensor_topic_echo": (sensors.sensor_echo_view, sensors.SENSOR_TOPIC_ECHO_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same(query(spark, tables_dir), duck(tables_dir).execute(sql).df())
