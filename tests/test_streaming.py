"""Streaming queries: restarts, replays and equality with the batch definitions."""

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareline.operators import messages
from fareline.operators.zones import zone_labels
from fareline.session import scratch_path
from fareline.sources.topic import read_topic, read_topic_stream
from fareline.sources.zones import read_zone_lookup
from fareline.streaming import metrics, store
from fareline.streaming.runner import CATCH_UP, run


def split_topic(spark, data_dir, base, parts=3):
    """Copy the topic into ``parts`` files by broker-time order (one per micro-batch)."""
    msgs = spark.read.parquet(os.path.join(data_dir, "ride_messages.parquet"))
    ranked = msgs.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("timestamp", "partition", "offset")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{base}/src{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def link(paths, topic_dir, upto):
    os.makedirs(topic_dir, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        dst = os.path.join(topic_dir, f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            shutil.copy(os.path.join(p, f), dst)
            os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def decoded_stream(spark, topic_dir):
    return messages.decode_messages(read_topic_stream(spark, topic_dir, max_files_per_trigger=1))


def test_store_restart_equals_one_pass(spark, odd_dir):
    base = scratch_path(spark, "test_store")
    paths = split_topic(spark, odd_dir, base)
    topic_dir = f"{base}/topic"
    link(paths, topic_dir, 2)
    run(store.start_event_store(decoded_stream(spark, topic_dir), f"{base}/table", f"{base}/cp",
                                trigger=CATCH_UP))
    link(paths, topic_dir, 3)
    run(store.start_event_store(decoded_stream(spark, topic_dir), f"{base}/table", f"{base}/cp",
                                trigger=CATCH_UP))
    got = {tuple(r) for r in store.store_rows(store.read_event_store(spark, f"{base}/table")).collect()}
    everything = messages.decode_messages(read_topic(spark, topic_dir)).where(F.col("uuid").isNotNull())
    want = {tuple(r) for r in messages.latest_per_key(
        everything.select("key", "uuid", "event_type", "event_time", "location_id", "timestamp", "offset"))
        .select(*messages.STORE_COLUMNS).collect()}
    assert got == want
    skipped = store.skipped_counts(spark, f"{base}/table").agg(F.sum("n_skipped")).first()[0]
    assert skipped == messages.skipped_messages(read_topic(spark, topic_dir)).count()


def test_store_batch_write_is_idempotent(spark, odd_dir):
    base = scratch_path(spark, "test_store_idem")
    batch = messages.decode_messages(read_topic(spark, os.path.join(odd_dir, "ride_messages.parquet")))
    handle = store._upsert_batch(f"{base}/table")
    handle(batch, 0)
    first = store.read_event_store(spark, f"{base}/table").count()
    handle(batch, 0)  # a retried batch
    handle(batch, 1)  # the same messages delivered again
    assert spark.read.schema(store.STORE_SCHEMA).parquet(f"{base}/table").count() == 2 * first
    assert store.read_event_store(spark, f"{base}/table").count() == first


def test_ongoing_trips_restart_does_not_double_count(spark, odd_dir):
    base = scratch_path(spark, "test_ongoing")
    paths = split_topic(spark, odd_dir, base)
    topic_dir = f"{base}/topic"
    link(paths, topic_dir, 1)
    run(metrics.start_ongoing_trips(decoded_stream(spark, topic_dir), f"{base}/out", f"{base}/cp",
                                    trigger=CATCH_UP))
    link(paths, topic_dir, 3)
    run(metrics.start_ongoing_trips(decoded_stream(spark, topic_dir), f"{base}/out", f"{base}/cp",
                                    trigger=CATCH_UP))
    got = metrics.read_ongoing_trips(spark, f"{base}/out").first()[0]
    want = metrics.ongoing_trips_total(messages.decode_messages(read_topic(spark, topic_dir))).first()[0]
    assert got == want


def test_multi_batch_windows_are_emitted_once_and_never_overcount(spark, odd_dir):
    base = scratch_path(spark, "test_windows")
    paths = split_topic(spark, odd_dir, base)
    topic_dir = f"{base}/topic"
    link(paths, topic_dir, 3)
    labels = zone_labels(read_zone_lookup(spark, os.path.join(odd_dir, "taxi_zones.parquet")))
    run(metrics.start_window_metrics(decoded_stream(spark, topic_dir), labels, f"{base}/out",
                                     f"{base}/cp", trigger=CATCH_UP))
    streamed = metrics.read_window_output(spark, f"{base}/out", "counts", metrics.WINDOW_COLUMNS + ["batch_id"])
    keys = ["window_start", "location_id", "event_type", "location"]
    assert streamed.groupBy(*keys).count().where("count > 1").count() == 0
    from fareline.operators.events import label_window_counts, window_counts
    full = label_window_counts(window_counts(messages.decode_messages(read_topic(spark, topic_dir))), labels)
    joined = streamed.alias("s").join(full.alias("f"), keys, "left")
    assert joined.where(F.col("f.event_count").isNull()).count() == 0
    assert joined.where(F.col("s.event_count") > F.col("f.event_count")).count() == 0
    assert streamed.select("batch_id").distinct().count() >= 2


def test_ongoing_trips_prints_to_console_without_a_store(spark, odd_dir):
    base = scratch_path(spark, "test_console")
    path = os.path.join(odd_dir, "ride_messages.parquet")
    q = run(metrics.start_ongoing_trips(messages.decode_messages(read_topic_stream(spark, path)),
                                        None, f"{base}/cp", trigger=CATCH_UP))
    progress = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert "Console" in progress[-1]["sink"]["description"]
    assert sum(p["numInputRows"] for p in q.recentProgress) == read_topic(spark, path).count()


def test_compaction_keeps_the_current_rows(spark, odd_dir):
    base = scratch_path(spark, "test_compact")
    paths = split_topic(spark, odd_dir, base)
    topic_dir = f"{base}/topic"
    link(paths, topic_dir, 3)
    run(store.start_event_store(decoded_stream(spark, topic_dir), f"{base}/table", f"{base}/cp",
                                trigger=CATCH_UP))
    before = {tuple(r) for r in store.store_rows(store.read_event_store(spark, f"{base}/table")).collect()}
    compacted = store.compact_event_store(spark, f"{base}/table", f"{base}/compacted", "ride_events_compacted")
    after = {tuple(r) for r in store.store_rows(compacted).collect()}
    assert after == before
    raw = spark.read.schema(store.STORE_SCHEMA).parquet(f"{base}/compacted")
    assert raw.count() == len(before)
    assert {tuple(r) for r in store.store_rows(store.read_event_store(spark, "ride_events_compacted")).collect()} == before


def event_batch(spark, rows):
    """Decoded messages (key, uuid, type) made up for the test."""
    return spark.createDataFrame(
        [(0, i, k, dt.datetime(2024, 1, 1, 0, i), u, e, None, 1) for i, (k, u, e) in enumerate(rows)],
        "partition int, offset long, key string, timestamp timestamp, uuid string, event_type string, "
        "event_time timestamp, location_id int")


def test_replaying_the_newest_batch_after_compaction_loses_nothing(spark):
    base = scratch_path(spark, "test_replay_compacted")
    first = event_batch(spark, [("1", "a", "pickup"), ("1", "b", "pickup"), ("2", "c", "pickup")])
    last = event_batch(spark, [("1", "d", "pickup")])
    handle = store._upsert_batch(f"{base}/table")
    handle(first, 0)
    handle(last, 1)
    store.compact_event_store(spark, f"{base}/table", f"{base}/compacted")
    store._upsert_batch(f"{base}/compacted")(last, 1)
    got = {r.uuid for r in store.read_event_store(spark, f"{base}/compacted").collect()}
    assert got == {"a", "b", "c", "d"}


def test_empty_and_null_keys_are_two_keys(spark):
    base = scratch_path(spark, "test_keys")
    store._upsert_batch(f"{base}/table")(event_batch(spark, [("", "a", "pickup"), (None, "a", "dropoff")]), 0)
    got = {(r.key, r.event_type) for r in store.read_event_store(spark, f"{base}/table").collect()}
    assert got == {("", "pickup"), (None, "dropoff")}


def test_a_registered_store_shows_batches_and_is_never_replaced(spark, odd_dir):
    base = scratch_path(spark, "test_registered")
    name = "store_of_this_test"
    path = os.path.join(odd_dir, "ride_messages.parquet")
    run(store.start_event_store(messages.decode_messages(read_topic_stream(spark, path)), f"{base}/table",
                                f"{base}/cp", trigger=CATCH_UP, table_name=name))
    n = store.read_event_store(spark, name).count()
    assert n == store.read_event_store(spark, f"{base}/table").count() > 0
    store.register_event_store(spark, name, f"{base}/table")
    with pytest.raises(ValueError):
        store.register_event_store(spark, name, f"{base}/elsewhere")
    assert store.read_event_store(spark, name).count() == n


def test_dropped_events_are_what_the_stream_did_not_count(spark, odd_dir):
    from fareline.operators.events import label_window_counts, window_counts

    base = scratch_path(spark, "test_dropped")
    topic_dir = f"{base}/topic"
    link(split_topic(spark, odd_dir, base, 4), topic_dir, 4)
    labels = zone_labels(read_zone_lookup(spark, os.path.join(odd_dir, "taxi_zones.parquet")))
    query = run(metrics.start_window_metrics(decoded_stream(spark, topic_dir), labels, f"{base}/out",
                                             f"{base}/cp", trigger=CATCH_UP))
    reported = sum(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"])
    streamed = metrics.read_window_output(spark, f"{base}/out", "counts", metrics.WINDOW_COLUMNS)
    recount = label_window_counts(window_counts(messages.decode_messages(read_topic(spark, topic_dir))), labels)
    rows = messages.dropped_from_windows(streamed, recount).collect()
    assert rows and all(r.n_dropped >= 0 for r in rows)
    assert (sum(r.n_dropped for r in rows) > 0) == (reported > 0)


def test_stream_uses_its_own_partition_count_and_restores_the_session(spark, odd_dir):
    base = scratch_path(spark, "test_partitions")
    path = os.path.join(odd_dir, "ride_messages.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = run(metrics.start_ongoing_trips(messages.decode_messages(read_topic_stream(spark, path)),
                                        f"{base}/out", f"{base}/cp", trigger=CATCH_UP,
                                        state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = [s for p in q.recentProgress for s in p.get("stateOperators", [])]
    assert state and all(s["numShufflePartitions"] == 3 for s in state)


def test_per_batch_top_zone_equals_the_top_closed_window_in_one_catch_up(spark, odd_dir):
    from compare import duck
    from fareline.plans import live
    from fareline.plans.sql_equivalents import SLIDING_ZONE_EVENT_COUNTS_SQL

    got = [(r.window_start, r.location_id, r.location, r.event_count)
           for r in live.busiest_pickup_zone_per_batch(spark, odd_dir).collect()]
    sql = (f"SELECT timezone('UTC', window_start), location_id, location, event_count "
           f"FROM ({SLIDING_ZONE_EVENT_COUNTS_SQL}) WHERE event_type = 'pickup' "
           f"ORDER BY event_count DESC, window_start, location_id, location LIMIT 1")
    want = duck(odd_dir).sql(sql).fetchall()
    assert got == [tuple(w) for w in want]


def current_rows(spark, table):
    return sorted(map(str, store.store_rows(store.read_event_store(spark, table)).collect()))


def test_compacting_between_batches_changes_no_row_and_leaves_one_version(spark):
    # Made-up batches with a correction, a moved event, odd keys and a copy.
    batches = [[("1", "a", "pickup"), ("it's %=/", "b", "pickup"), (None, "c", "pickup"), ("", "c", "pickup")],
               [("1", "a", "pickup"), ("1", "a", "dropoff"), ("2", "b", "pickup")], [("1", "d", "pickup"), (None, "c", "x")]]
    later = [event_batch(spark, b).withColumn("timestamp", F.expr(f"timestamp + INTERVAL {i} HOURS"))
             for i, b in enumerate(batches)]
    results = []
    for compact_after in ((), (0,), (1,), (0, 1, 2, 2)):
        base = scratch_path(spark, "test_compact_live")
        name = f"compacted_{len(results)}_of_this_test"
        store.register_event_store(spark, name, f"{base}/table")
        handle = store._upsert_batch(f"{base}/table", name)
        for i, batch in enumerate(later):
            handle(batch, i)
            for _ in range(compact_after.count(i)):
                store.compact_registered_store(spark, name)
            if i in compact_after:
                assert spark.table(name).count() == store.read_event_store(spark, name).count()
        handle(later[2], 2)  # the newest batch is written again
        results.append(current_rows(spark, name))
    assert len(results[0]) == 6 and all(r == results[0] for r in results)
    assert len(list(store._shown_partitions(spark, name))) == 7


def test_compaction_rewrites_only_keys_with_new_batches(spark):
    base, name = scratch_path(spark, "test_compact_new"), "compacted_new_keys_of_this_test"
    store.register_event_store(spark, name, f"{base}/table")
    handle = store._upsert_batch(f"{base}/table", name)
    for i, rows in enumerate([[("1", "a", "pickup"), ("2", "b", "pickup")], [("1", "c", "pickup")]]):
        handle(event_batch(spark, rows), i)
        store.compact_registered_store(spark, name)
    assert set(store._shown_partitions(spark, name)) == {("=1", -2), ("=2", -1)}
    assert {(r.key, r.uuid) for r in spark.table(name).collect()} == {("1", "a"), ("1", "c"), ("2", "b")}


def test_store_growth_and_compaction_follow_the_running_stream(spark, odd_dir):
    from fareline.plans import live

    final = store.store_rows(store.read_event_store(spark, live.run_event_store(spark, odd_dir)))
    want = sorted(map(str, final.collect()))
    growth = live.event_store_growth_by_hour(spark, odd_dir).orderBy("hour_start").collect()
    events = [r.n_events for r in growth]
    assert len(growth) > 2 and events == sorted(events) and events[-1] == len(want)
    assert sum(r.n_new for r in growth) == len(want)
    decoded = live.decoded_messages(spark, odd_dir)
    for r in growth[:2]:
        before = decoded.where(F.col("timestamp") < r.hour_start + dt.timedelta(hours=1)).where("uuid IS NOT NULL")
        assert r.n_events == before.select("key", "uuid").distinct().count()
    assert sum(r.n_messages for r in growth) == decoded.count()
    assert sorted(map(str, live.compact_event_store(spark, odd_dir).collect())) == want


def test_a_replayed_day_is_stored_event_by_event_also_after_a_restart(spark, odd_dir):
    from fareline.plans import live, producer

    def counted(rows):
        return Counter((r.key, r.event_type, r.event_time, r.location_id) for r in rows)

    stored = live.replay_day_to_store(spark, odd_dir).collect()
    events = producer.encode_ride_events(spark, odd_dir).withColumn("event_time", F.date_trunc("millisecond", "event_time"))
    assert counted(stored) == counted(events.collect())
    assert len({r.uuid for r in stored}) == len(stored)
    base = scratch_path(spark, "test_replay_restart")
    published = producer.publish_events(spark, odd_dir, f"{base}/topic", f"{base}/staged")
    records = read_topic(spark, f"{base}/topic")
    assert records.select("offset").distinct().count() == published.count() == len(stored)
    for _ in range(2):  # the second start finds nothing new
        query = run(store.start_event_store(decoded_stream_of(spark, f"{base}/topic"), f"{base}/table", f"{base}/cp",
                                            trigger=CATCH_UP))
        assert store.read_event_store(spark, f"{base}/table").count() == len(stored)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 0


def decoded_stream_of(spark, topic_dir):
    return messages.decode_messages(read_topic_stream(spark, topic_dir))
