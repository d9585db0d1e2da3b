import datetime as dt

from fareline.operators import messages

T = dt.datetime
MSG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def topic(spark, values, start=T(2024, 11, 20, 15)):
    rows = []
    for i, (k, v) in enumerate(values):
        rows.append((None if k is None else k.encode(), None if v is None else v.encode(), "t", 0, i,
                     start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, MSG)


def test_decoding_reads_each_field_alone(spark):
    # Made-up messages covering the malformed shapes a producer can emit.
    values = [
        ("7", '{"event_type":"pickup","event_time":"2024-09-03T20:00:12.000Z","location_id":7,"uuid":42}'),
        ("7", '{"event_type":"dropoff","event_time":"09/03/2024 20:00","location_id":7,"uuid":"43"}'),
        ("7", '{"event_type":"pickup","event_time":"2024-09-03T20:00:12.000Z","location_id":"x","uuid":44}'),
        ("7", '{"uuid":null,"event_type":"pickup","event_time":"2024-09-03T20:00:12.000Z"}'),
        ("7", '{"event_type":"pickup","event_time":"2024-09-03T9'),
        ("7", "bad"), ("7", "{}"), ("7", ""), (None, None), ("7", "[1,2]"),
    ]
    got = [(r.uuid, r.event_type, r.event_time, r.location_id)
           for r in messages.decode_messages(topic(spark, values)).orderBy("offset").collect()]
    assert got[0] == ("42", "pickup", T(2024, 9, 3, 20, 0, 12), 7)
    assert got[1] == ("43", "dropoff", None, 7)
    assert got[2] == ("44", "pickup", T(2024, 9, 3, 20, 0, 12), None)
    assert got[3] == (None, "pickup", T(2024, 9, 3, 20, 0, 12), None)
    assert all(g == (None, None, None, None) for g in got[4:])
    skipped = messages.skipped_messages(topic(spark, values)).collect()
    assert len(skipped) == 7
    assert {r.value for r in skipped} >= {"bad", "{}", "", None}


def test_resent_messages_group_exact_bytes_with_null_keys(spark):
    values = [("1", "a"), ("1", "a"), (None, "a"), (None, "a"), (None, "a"), ("1", "b"), (None, None),
              (None, None)]
    got = {(r.key, r.value): (r.n_copies, r.first_offset, r.last_offset)
           for r in messages.resent_messages(topic(spark, values)).collect()}
    assert got == {("1", "a"): (2, 0, 1), (None, "a"): (3, 2, 4), (None, None): (2, 6, 7)}


def test_latest_per_key_breaks_time_ties_by_offset(spark):
    rows = [("k", "u", "pickup", T(2024, 1, 1), 1), ("k", "u", "dropoff", T(2024, 1, 1), 2),
            ("k", "v", "pickup", T(2024, 1, 2), 9), ("k", "v", "dropoff", T(2024, 1, 1), 10),
            (None, "u", "pickup", T(2024, 1, 1), 0)]
    df = spark.createDataFrame(rows, "key string, uuid string, event_type string, timestamp timestamp, offset long")
    got = {(r.key, r.uuid): r.event_type for r in messages.latest_per_key(df).collect()}
    assert got == {("k", "u"): "dropoff", ("k", "v"): "pickup", (None, "u"): "pickup"}


def test_uuid_conflicts_list_keys_and_latest(spark):
    rows = [("10", "u", T(2024, 1, 1), 1), ("9", "u", T(2024, 1, 2), 1), (None, "u", T(2024, 1, 1), 5),
            (None, "w", T(2024, 1, 3), 1), ("5", "w", T(2024, 1, 1), 1), ("5", "x", T(2024, 1, 1), 1)]
    df = spark.createDataFrame(rows, "key string, uuid string, timestamp timestamp, offset long")
    got = {r.uuid: (r.n_keys, list(r.keys), r.latest_key)
           for r in messages.uuid_key_conflicts(df).collect()}
    assert got == {"u": (3, ["10", "9"], "9"), "w": (2, ["5"], None)}


def test_ongoing_by_minute_is_a_running_total(spark):
    rows = [("pickup", T(2024, 9, 3, 8, 0, 5)), ("pickup", T(2024, 9, 3, 8, 0, 50)),
            ("dropoff", T(2024, 9, 3, 8, 2, 0)), ("other", T(2024, 9, 3, 8, 3)), ("pickup", None)]
    df = spark.createDataFrame(rows, "event_type string, event_time timestamp")
    got = [tuple(r) for r in messages.ongoing_by_minute(df).orderBy("minute_start").collect()]
    assert got == [(T(2024, 9, 3, 8, 0), 2, 0, 2), (T(2024, 9, 3, 8, 2), 0, 1, 1)]


def test_decoding_is_strict_about_json_and_times(spark):
    # Values made up for the test, with a good one first.
    values = ['{"uuid":1,"event_time":"2024-09-03T20:00:12.000Z"}', '{"uuid":2,"event_time":1725393612}',
              '{"uuid":3,"event_time":"20:00"}', '{"uuid":4} junk', "{'uuid':5}", '{"uuid":6},{"uuid":7}',
              '{"uuid":8,"event_time":"2024-09-03"}', '{"uuid":9,"event_time":"2024-09-03 01:02:03"}', '', None]
    df = spark.createDataFrame(
        [(0, i, b"7", T(2024, 1, 1), None if v is None else v.encode()) for i, v in enumerate(values)],
        "partition int, offset long, key binary, timestamp timestamp, value binary")
    got = [(r.uuid, r.event_time) for r in messages.decode_messages(df).orderBy("offset").collect()]
    assert got == [("1", T(2024, 9, 3, 20, 0, 12)), ("2", None), ("3", None), (None, None), (None, None),
                   (None, None), ("8", T(2024, 9, 3)), ("9", T(2024, 9, 3, 1, 2, 3)), (None, None), (None, None)]
    assert messages.skipped_messages(df).count() == 5


def test_text_after_the_object_and_other_ids_than_numbers_and_strings_are_rejected(spark):
    # Values made up for the test.
    values = ['{"uuid":1}] junk', '{"uuid":2},"end":1}', '{"uuid":true}', '{"uuid":"true"}', '{"uuid":{"a":1}}',
              '{"uuid":"{a}"}', '{"uuid":[1]}', '{"uuid":1.5}', ' {"uuid":"x"}\n', '{"uuid":3,"event_time":"2024-09-03\\n"}',
              '{"uuid":4,"event_type":"a\\"}b"}']
    got = messages.decode_messages(topic(spark, [("7", v) for v in values])).orderBy("offset").collect()
    assert [r.uuid for r in got] == [None, None, None, "true", None, "{a}", None, "1.5", "x", "3", "4"]
    assert got[9].event_time is None and got[10].event_type == 'a"}b'
    assert messages.skipped_messages(topic(spark, [("7", v) for v in values])).count() == 5


def test_counted_events_without_a_type_are_not_dropped(spark):
    window = (T(2024, 9, 3, 8), T(2024, 9, 3, 8, 5))
    counts = spark.createDataFrame([(*window, 1, None, "A", 3), (*window, 1, "pickup", "A", 2)],
                                   "window_start timestamp, window_end timestamp, location_id int, event_type string, "
                                   "location string, event_count long")
    assert {r.n_dropped for r in messages.dropped_from_windows(counts, counts).collect()} == {0}
