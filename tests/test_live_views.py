"""Zone balance and open windows: corrections, copies, restarts and other batches change nothing wrongly."""

import datetime as dt
import json
import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark, same_rows
from fareline.operators.messages import decode_messages
from fareline.plans.sql_equivalents import LIVE_ZONE_BALANCE_SQL, OPEN_ZONE_EVENT_COUNTS_SQL
from fareline.operators.zones import zone_labels
from fareline.schemas import MESSAGE_SCHEMA
from fareline.session import scratch_path
from fareline.sources.topic import read_topic_stream
from fareline.sources.zones import read_zone_lookup
from fareline.streaming import balance, metrics
from fareline.streaming.runner import CATCH_UP, run
from test_streaming import link, split_topic


def decoded_stream(spark, topic):
    return decode_messages(read_topic_stream(spark, topic, max_files_per_trigger=1))


def catch_up(spark, base):
    run(balance.start_zone_balance(decoded_stream(spark, f"{base}/topic"), f"{base}/out", f"{base}/cp", trigger=CATCH_UP))
    return {r.location_id: (r.n_pickups, r.n_dropoffs, r.balance)
            for r in balance.read_zone_balance(spark, f"{base}/out").collect()}


def send(spark, base, messages):
    """Append made-up messages (minute, offset, uuid, type, zone) to a topic."""
    rows = [(b"k", json.dumps({"uuid": u, "event_type": t, "location_id": z, "event_time": None}).encode(), "t", 0, o,
             dt.datetime(2024, 1, 1, 0, m), 0) for m, o, u, t, z in messages]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/topic")


def test_corrections_move_events_between_zones(spark):
    base = scratch_path(spark, "test_balance")
    first = [(1, 1, "a", "pickup", 7), (1, 2, "b", "dropoff", 7), (1, 3, "c", "pickup", None), (1, 4, None, "pickup", 7),
             (1, 5, "d", "other", 8)]
    send(spark, base, first)
    assert catch_up(spark, base) == {7: (1, 1, 0), None: (1, 0, -1)}
    send(spark, base, [(2, 6, "a", "pickup", 9), (2, 7, "d", "dropoff", 8), (2, 8, "c", "other", None)])
    corrected = {7: (0, 1, 1), 9: (1, 0, -1), 8: (0, 1, 1)}
    assert catch_up(spark, base) == corrected
    send(spark, base, first)  # older messages come again
    assert catch_up(spark, base) == corrected
    send(spark, base, [(2, 5, "a", "pickup", 1), (2, 9, "b", "pickup", 7)])  # an equal time goes by offset
    assert catch_up(spark, base) == {7: (1, 0, -1), 9: (1, 0, -1), 8: (0, 1, 1)}


def test_state_rows_do_not_grow_with_the_number_of_events(spark):
    base = scratch_path(spark, "test_balance_state")
    send(spark, base, [(1, i, f"id{i}", "pickup", i % 3) for i in range(300)])
    send(spark, base, [(2, 300 + i, f"id{i}", "pickup", 5) for i in range(100)])
    query = run(balance.start_zone_balance(decoded_stream(spark, f"{base}/topic"), f"{base}/out", f"{base}/cp",
                                           trigger=CATCH_UP, buckets=7))
    assert max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) == 7
    got = {r.location_id: r.n_pickups for r in balance.read_zone_balance(spark, f"{base}/out").collect()}
    assert got == {0: 66, 1: 67, 2: 67, 5: 100}


def test_balance_before_any_message_is_empty(spark):
    assert balance.read_zone_balance(spark, f"{scratch_path(spark, 'test_no_balance')}/out").count() == 0


def test_balance_over_several_runs_equals_one_count(spark, odd_dir):
    base = scratch_path(spark, "test_balance_runs")
    paths = split_topic(spark, odd_dir, base)
    for upto in (1, 3):
        link(paths, f"{base}/topic", upto)
        run(balance.start_zone_balance(decoded_stream(spark, f"{base}/topic"), f"{base}/out", f"{base}/cp", trigger=CATCH_UP))
    got = rows_of_spark(balance.read_zone_balance(spark, f"{base}/out"))
    want = rows_of_duck(duck(odd_dir), LIVE_ZONE_BALANCE_SQL)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("look_between", [False, True])
def test_open_windows_do_not_depend_on_batches_or_on_looking(spark, odd_dir, look_between):
    base = scratch_path(spark, "test_open")
    paths = split_topic(spark, odd_dir, base)
    labels = zone_labels(read_zone_lookup(spark, os.path.join(odd_dir, "taxi_zones.parquet")))
    assert metrics.read_open_windows(spark, f"{base}/cp", labels).count() == 0
    for upto in (2, 3):
        link(paths, f"{base}/topic", upto)
        run(metrics.start_window_metrics(decoded_stream(spark, f"{base}/topic"), labels, f"{base}/out", f"{base}/cp",
                                         trigger=CATCH_UP))
        if look_between:
            assert metrics.read_open_windows(spark, f"{base}/cp", labels).count() > 0
    still_open = metrics.read_open_windows(spark, f"{base}/cp", labels)
    got, want = rows_of_spark(still_open), rows_of_duck(duck(odd_dir), OPEN_ZONE_EVENT_COUNTS_SQL)
    assert same_rows(got, want), diff(got, want)
    closed = metrics.read_window_output(spark, f"{base}/out", "counts", metrics.WINDOW_COLUMNS)
    assert closed.join(still_open, "window_start", "left_semi").count() == 0
