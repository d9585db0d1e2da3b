"""Event-topic messages: decoding, quarantine, duplicates and the keyed store.

Every function works on batch and streaming DataFrames with the broker's
record columns (key, value, topic, partition, offset, timestamp).  Decoding
declares the event schema and parses each field on its own, so one bad field
does not void the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DECODED_COLUMNS = ["partition", "offset", "key", "timestamp",
                   "uuid", "event_type", "event_time", "location_id"]
_EVENT = "event struct<uuid: string, event_type: string, event_time: string, location_id: int>, end long"
ISO_TIME = (r"\A\d{4}-\d{2}-\d{2}"
            r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z")
STORE_COLUMNS = ["key", "uuid", "event_type", "event_time", "location_id", "timestamp"]


def _event(value: Column) -> Column:
    """The JSON object in ``value``; null unless the whole text is one object.

    The parser stops after an object and would accept whatever follows.  So the
    text is read as a field of a larger object that ends with the text's own
    hash: anything behind the inner object keeps the parser from reaching it.
    The hash is checked inside an array, so that each text is parsed only once.
    """
    text = value.cast("string")
    end = F.xxhash64(text)
    found = F.from_json(F.concat(F.lit('{"event":'), text, F.lit(',"end":'), end.cast("string"), F.lit("}")),
                        _EVENT, {"allowSingleQuotes": "false"})
    return F.get(F.filter(F.array(found), lambda whole: whole["end"] == end), F.lit(0))["event"]


def _event_id(event: Column, value: Column) -> Column:
    """The id as text if it is a JSON number or string; other values give null.

    Objects, arrays and truth values come out of the parser as text, too, so
    ids that look like one are looked up in the message again.
    """
    uuid = event["uuid"]
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value.cast("string")), "$.uuid", "variant"))
    return F.when(uuid.rlike(r"\A(true\z|false\z|[\[{])"), F.when(kind == "STRING", uuid)).otherwise(uuid)


def _event_time(text: Column) -> Column:
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON value into uuid, event_type, event_time, location_id.

    A missing, null or unconvertible field is null while the other fields
    survive; a uuid is a number or a string and kept as text; an event time must be an
    ISO-8601 date, alone or with a time of day; a value that is not exactly one
    JSON object gives four nulls.
    """
    return (messages
            .select("partition", "offset", F.col("key").cast("string").alias("key"), "timestamp", "value",
                    _event(F.col("value")).alias("_e"))
            .select(*DECODED_COLUMNS[:4], _event_id(F.col("_e"), F.col("value")).alias("uuid"), "_e.event_type",
                    _event_time(F.col("_e.event_time")).alias("event_time"), "_e.location_id"))


def skipped_messages(messages: DataFrame) -> DataFrame:
    """Messages that decode to no event id, with their raw value as text."""
    parsed = messages.select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp",
        _event_id(_event(F.col("value")), F.col("value")).alias("_uuid"))
    return parsed.where(F.col("_uuid").isNull()).drop("_uuid")


def resent_messages(messages: DataFrame) -> DataFrame:
    """(key, value) pairs delivered two or more times, with their spread.

    Grouping is on the raw bytes (null equals null); a partial aggregate per
    task keeps the shuffle at one row per pair and task.
    """
    return (messages.groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("n_copies") >= 2)
            .select(F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    "n_copies", "first_timestamp", "last_timestamp", "first_offset", "last_offset"))


def latest_per_key(rows: DataFrame, keys=("key", "uuid"),
                   order=("timestamp", "offset")) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    One hash shuffle on ``keys`` and one sort inside each group.  A group is
    one event id under one key, so it holds only the re-sent copies and
    corrections of one event: groups stay small however hot a key is, and a
    partial aggregate would not shrink the shuffle.
    """
    keys, order = list(keys), list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def store_summary(store: DataFrame) -> DataFrame:
    """Stored events, pickups and dropoffs per partition key (null key included)."""
    return (store.groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("event_type") == "pickup", 1)).alias("n_pickups"),
                 F.count(F.when(F.col("event_type") == "dropoff", 1)).alias("n_dropoffs")))


def store_growth(decoded: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per hour of broker time: messages, those without an event id, and the stored events.

    ``sizes`` holds ``n_events`` of the table at the end of each hour (``second``:
    the hour's start in seconds since 1970).
    """
    hours = decoded.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count(F.when(F.col("uuid").isNull(), 1)).alias("n_skipped"))
    in_order = Window.orderBy("hour_start")  # one row per hour
    return (hours.join(sizes.select(F.timestamp_seconds("second").alias("hour_start"), "n_events"), "hour_start")
            .select("hour_start", "n_messages", "n_skipped",
                    (F.col("n_events") - F.lag("n_events", 1, 0).over(in_order)).alias("n_new"), "n_events"))


def uuid_key_conflicts(store: DataFrame) -> DataFrame:
    """Event ids stored under two or more keys (a null key counts as one).

    The store holds one row per (key, uuid), so the number of keys is the
    row count per uuid and the key list is bounded by the number of zones.
    The latest row per uuid is ranked in the same shuffle as the aggregate.
    """
    w = Window.partitionBy("uuid").orderBy(F.col("timestamp").desc_nulls_last(),
                                           F.col("offset").desc_nulls_last())
    ranked = store.withColumn("_latest", F.row_number().over(w) == 1)
    return (ranked.groupBy("uuid")
            .agg(F.count(F.lit(1)).cast("int").alias("n_keys"),
                 F.sort_array(F.collect_set("key")).alias("keys"),
                 F.collect_list(F.when(F.col("_latest"), F.col("key"))).alias("_latest_key"))
            .where(F.col("n_keys") >= 2)
            .select("uuid", "n_keys", "keys", F.try_element_at("_latest_key", F.lit(1)).alias("latest_key")))


def ongoing_by_minute(decoded: DataFrame) -> DataFrame:
    """Pickups, dropoffs and the running count of trips in progress per minute.

    Events are first reduced to one row per minute; the running sum then runs
    over those minute rows only (one row per minute of the covered span).
    """
    typed = decoded.where(F.col("event_time").isNotNull()
                          & F.col("event_type").isin("pickup", "dropoff"))
    per_minute = (typed.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"))
                  .agg(F.count(F.when(F.col("event_type") == "pickup", 1)).alias("pickups"),
                       F.count(F.when(F.col("event_type") == "dropoff", 1)).alias("dropoffs")))
    running = Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.withColumn(
        "ongoing_trips", F.sum(F.col("pickups") - F.col("dropoffs")).over(running))


def dropped_from_windows(streamed: DataFrame, recount: DataFrame) -> DataFrame:
    """Events that the stream's watermark kept out of windows it had closed.

    ``streamed`` holds the closed windows' counts as the stream gave them,
    ``recount`` the counts over all events; the difference was dropped.
    Windows that end after the last closed one are still open and left out.
    """
    keys = ["window_start", "location_id", "event_type", "location"]
    last = streamed.agg(F.max("window_end").alias("_last"))
    counted = streamed.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.sum("event_count").alias("counted"))
    closed = recount.join(F.broadcast(last), F.col("window_end") <= F.col("_last")).drop("_last")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]  # the event type can be null
    return (closed.join(counted, same, "left")
            .select("window_start", "window_end", *keys[1:], "event_count",
                    F.coalesce("counted", F.lit(0)).alias("counted"))
            .withColumn("n_dropped", F.col("event_count") - F.col("counted")))
