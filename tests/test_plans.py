"""Physical-plan properties the jobs rely on at scale."""

import os

from fareline.operators import messages, reports
from fareline.plans import jobs, producer
from fareline.session import scratch_path
from fareline.sources.topic import read_topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_suite_scans_the_located_table_twice(spark, sf001):
    located = jobs.store_located_trips(spark, sf001, scratch_path(spark, "test_plan_suite"))
    text = plan(reports.report_suite(located))
    assert text.count("FileScan parquet") == 2
    assert "Expand" in text


def test_reports_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(jobs.tips_by_pickup_zone(spark, sf001))
    assert "partial_percentile" in text and "partial_count" in text
    assert "SortMergeJoin" not in text


def test_window_counts_join_labels_by_broadcast_after_counting(spark, sf001):
    text = plan(producer.ride_event_window_counts(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert text.index("BroadcastHashJoin") < text.index("partial_count")


def test_store_dedupe_needs_one_exchange_after_range_partitioning(spark, sf001):
    rows = (messages.decode_messages(read_topic(spark, os.path.join(sf001, "ride_messages.parquet")))
            .where("uuid IS NOT NULL").repartitionByRange("key", "uuid"))
    text = plan(messages.latest_per_key(rows))
    assert text.count("Exchange") == 1
