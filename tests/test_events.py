import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fareline.operators import events, messages
from fareline.plans import producer

T = dt.datetime


def test_day_filter_drops_trips_crossing_midnight(spark):
    df = spark.createDataFrame([
        (T(2024, 9, 3, 0, 0), T(2024, 9, 3, 0, 10)),
        (T(2024, 9, 2, 23, 50), T(2024, 9, 3, 0, 10)),
        (T(2024, 9, 3, 23, 50), T(2024, 9, 4, 0, 0)),
        (T(2024, 9, 3, 23, 50), T(2024, 9, 3, 23, 59, 59)),
        (None, T(2024, 9, 3, 1)),
    ], "pickup_datetime timestamp, dropoff_datetime timestamp")
    assert events.rides_on_day(df).count() == 2


def test_events_have_distinct_ids_even_for_repeated_rides(spark, odd_dir):
    ev = producer.day_events(spark, odd_dir)
    n = ev.count()
    assert n == 2 * producer.rides_on_day(spark, odd_dir).count()
    assert ev.select("uuid").distinct().count() == n


def test_events_are_the_same_and_ids_distinct_in_any_partitioning(spark, odd_dir):
    def events_and_ids():
        rows = producer.day_events(spark, odd_dir).collect()
        assert len({r.uuid for r in rows}) == len(rows)
        return Counter((r.event_type, r.event_time, r.location_id) for r in rows)

    a = events_and_ids()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        b = events_and_ids()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert a == b


def test_replay_slice_boundaries(spark):
    times = [T(2024, 9, 3, 19, 59, 59), T(2024, 9, 3, 20), T(2024, 9, 3, 20, 0, 29, 999999),
             T(2024, 9, 3, 20, 0, 30), T(2024, 9, 3, 23, 59, 59)]
    df = spark.createDataFrame([(t,) for t in times], "event_time timestamp")
    assert [r.slice for r in events.with_replay_slices(df).collect()] == [0, 1, 1, 2, 480]


def test_encoding_round_trips_through_decoding(spark, sf001):
    enc = producer.encode_ride_events(spark, sf001)
    msgs = enc.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                      F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                      F.current_timestamp().alias("timestamp"),
                      "uuid", "event_type", "event_time", "location_id")
    dec = messages.decode_messages(msgs.select("partition", "offset", "key", "value", "timestamp"))
    want = {(str(r.uuid), r.event_type, r.event_time.replace(microsecond=r.event_time.microsecond // 1000 * 1000)
             if r.event_time else None, r.location_id) for r in enc.collect()}
    got = {(r.uuid, r.event_type, r.event_time, r.location_id) for r in dec.collect()}
    assert got == want
    sample = enc.where(F.col("location_id").isNotNull()).first()
    assert sample.value.startswith('{"event_type":')
    assert sample.key == str(sample.location_id)


def test_null_fields_are_omitted_from_messages(spark):
    df = spark.createDataFrame([("pickup", T(2024, 9, 3, 1, 2, 3, 456789), None, 7)],
                               "event_type string, event_time timestamp, location_id int, uuid long")
    r = events.encode_events(df).first()
    assert r.key is None
    assert r.value == '{"event_type":"pickup","event_time":"2024-09-03T01:02:03.456Z","uuid":7}'


def test_ongoing_at_cutoff_is_null_without_events(spark):
    df = spark.createDataFrame([("pickup", T(2024, 9, 3, 21))],
                               "event_type string, event_time timestamp")
    r = events.ongoing_at_cutoff(df, T(2024, 9, 3, 20)).first()
    assert (r.pickups, r.dropoffs, r.ongoing_trips) == (0, 0, None)


def test_publish_sends_every_message_once(spark, sf001):
    from fareline.session import scratch_path
    base = scratch_path(spark, "test_publish")
    staged = producer.publish_events(spark, sf001, f"{base}/topic", f"{base}/staged")
    from fareline.sources.topic import read_topic
    topic = read_topic(spark, f"{base}/topic")
    want = producer.encode_ride_events(spark, sf001)
    assert topic.count() == staged.count() == want.count()
    assert topic.select(F.col("value").cast("string")).exceptAll(want.select("value")).count() == 0
    assert want.select("value").exceptAll(topic.select(F.col("value").cast("string"))).count() == 0
    assert staged.where("slice > 0").count() > 0


def test_interrupted_publish_resumes_without_resending(spark, sf001):
    from fareline.session import scratch_path
    from fareline.sources import topic as tp
    base = scratch_path(spark, "test_resume")
    calls = []
    original = tp.publish_in_order

    def fail_after_three(spark_, staged, col, slices, location):
        calls.append(1)
        original(spark_, staged, col, range(3), location)
        raise RuntimeError("stopped mid-replay")

    producer.publish_in_order = fail_after_three
    try:
        try:
            producer.publish_events(spark, sf001, f"{base}/topic", f"{base}/staged")
        except RuntimeError:
            pass
    finally:
        producer.publish_in_order = original
    sent_before = tp.read_topic(spark, f"{base}/topic").count()
    producer.publish_events(spark, sf001, f"{base}/topic", f"{base}/staged")
    topic = tp.read_topic(spark, f"{base}/topic")
    want = producer.encode_ride_events(spark, sf001)
    assert 0 < sent_before < topic.count() == want.count()
    assert topic.select(F.col("value").cast("string")).exceptAll(want.select("value")).count() == 0


def test_busiest_zone_tie_breaks(spark):
    w1, w2 = T(2024, 9, 3, 8, 0), T(2024, 9, 3, 8, 1)
    rows = [(w1, 7, "pickup", "B", 3), (w1, 5, "pickup", "Z", 3), (w1, 5, "pickup", "A", 3),
            (w1, 2, "pickup", "C", 1), (w1, 1, "dropoff", "D", 9),
            (w2, 9, "pickup", "E", 3), (w2, 8, "pickup", "F", 2)]
    df = spark.createDataFrame(rows, "window_start timestamp, location_id int, event_type string, "
                                     "location string, event_count long") \
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 5 MINUTES"))
    per_window = {r.window_start: (r.location_id, r.location)
                  for r in events.busiest_per_window(df, "pickup").collect()}
    assert per_window == {w1: (5, "A"), w2: (9, "E")}
    cols = ["window_start", "location_id", "location", "event_count"]
    top = [tuple(r) for r in events.busiest_overall(df, "pickup", cols).collect()]
    assert top == [(w1, 5, "A", 3)]


def test_day_events_match_sql_events_and_come_in_time_order(spark, odd_dir):
    from compare import duck, rows_of_duck, rows_of_spark
    from fareline.plans.sql_equivalents import REPLAY_SLICES_SQL

    out = producer.ride_events_for_day(spark, odd_dir)
    rows = out.collect()
    times = [r.event_time for r in rows]
    assert times == sorted(times)
    got = rows_of_spark(out.select("event_type", "event_time", "location_id"))
    sql = f"SELECT event_type, event_time, location_id FROM ({REPLAY_SLICES_SQL})"
    assert got == rows_of_duck(duck(odd_dir), sql)
