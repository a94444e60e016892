"""Each query against its DuckDB reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from eventflow.plans import abandonment, sessions, verdicts
from tests.conftest import assert_same, duck

CASES = {
    "abandoned_clicks": (abandonment.abandoned_clicks, abandonment.ABANDONED_CLICKS_SQL),
    "abandoned_clicks_per_product": (abandonment.abandoned_clicks_per_product,
                                     abandonment.ABANDONED_CLICKS_PER_PRODUCT_SQL),
    "abandonment_by_day": (abandonment.abandonment_by_day, abandonment.ABANDONMENT_BY_DAY_SQL),
    "abandonment_by_partition": (abandonment.abandonment_by_partition, abandonment.ABANDONMENT_BY_PARTITION_SQL),
    "abandonment_by_hour_of_day": (abandonment.abandonment_by_hour_of_day, abandonment.ABANDONMENT_BY_HOUR_OF_DAY_SQL),
    "purchase_gap_by_product": (abandonment.purchase_gap_by_product, abandonment.PURCHASE_GAP_BY_PRODUCT_SQL),
    "user_sessions": (sessions.user_sessions, sessions.USER_SESSIONS_SQL),
    "user_funnel_summary": (abandonment.user_funnel_summary, abandonment.USER_FUNNEL_SUMMARY_SQL),
    "classify_clicks": (verdicts.classify_clicks, verdicts.CLASSIFY_CLICKS_SQL),
    "outcome_counts_by_hour": (verdicts.outcome_counts_by_hour, verdicts.OUTCOME_COUNTS_BY_HOUR_SQL),
    "route_by_verdict": (verdicts.route_by_verdict, verdicts.ROUTE_BY_VERDICT_SQL),
    "topic_sink": (verdicts.topic_sink, verdicts.TOPIC_SINK_SQL),
    "lookup_join": (verdicts.lookup_join, verdicts.LOOKUP_JOIN_SQL),
    "asof_join_ttl": (verdicts.asof_join_ttl, verdicts.ASOF_JOIN_TTL_SQL),
    "abandoned_click_job": (verdicts.clicks_judged_on_arrival, verdicts.ABANDONED_CLICK_JOB_SQL),
    "stream_destination_counts": (verdicts.destination_counts, verdicts.STREAM_DESTINATION_COUNTS_SQL),
    "retry_pending_clicks": (verdicts.retry_pending_clicks, verdicts.RETRY_PENDING_CLICKS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same(query(spark, tables_dir), duck(tables_dir).execute(sql).df())
