"""Consumer jobs over the event topic of a data folder.

The folder's ``ride_messages`` table is the topic as a consumer receives it
(Kafka record columns).  Streaming jobs read it with the file stream source
from the earliest record, run until they have caught up (``availableNow``) and
return what their sinks hold; live deployments start the same queries with a
one-minute processing-time trigger (``fareline.streaming.monitor``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import messages as msg
from fareline.operators.events import label_window_counts, window_counts
from fareline.operators.zones import zone_labels
from fareline.schemas import REPLAY_DAY, WINDOW_DURATION, WINDOW_SLIDE
from fareline.session import scratch_path, table_path, use_utc
from fareline.plans.producer import publish_events
from fareline.sources.topic import create_topic, publish_in_order, read_topic, read_topic_stream
from fareline.sources.zones import read_zone_lookup
from fareline.streaming import balance, metrics, store
from fareline.streaming.monitor import start_live_monitor
from fareline.streaming.runner import CATCH_UP, run

# A trigger for streams that a job feeds and waits for.
AT_ONCE = {"processingTime": "0 seconds"}
HOUR = 3600


def _topic(data_dir: str) -> str:
    return table_path(data_dir, "ride_messages")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_labels(read_zone_lookup(spark, table_path(data_dir, "taxi_zones")))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages as a batch DataFrame (every copy kept)."""
    use_utc(spark)
    return msg.decode_messages(read_topic(spark, _topic(data_dir)))


def decode_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest record, decode it, return the sink's rows."""
    use_utc(spark)
    base = scratch_path(spark, "decode_ride_messages")
    decoded = msg.decode_messages(read_topic_stream(spark, _topic(data_dir)))
    run(decoded.writeStream.format("parquet").option("path", f"{base}/data")
        .option("checkpointLocation", f"{base}/checkpoint").trigger(**CATCH_UP).start())
    return spark.read.parquet(f"{base}/data").select(*msg.DECODED_COLUMNS)


def skipped_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose decoded event id is null, quarantined with their raw value."""
    use_utc(spark)
    return msg.skipped_messages(read_topic(spark, _topic(data_dir)))


def resent_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key, value) pairs delivered more than once."""
    use_utc(spark)
    return msg.resent_messages(read_topic(spark, _topic(data_dir)))


def new_table_name() -> str:
    """A catalog name of its own for the event store of one run."""
    return f"ride_events_{uuid.uuid4().hex}"


def run_event_store(spark: SparkSession, data_dir: str, table_name: str | None = None) -> str:
    """Catch a new event store up with the topic; returns its name in the catalog."""
    use_utc(spark)
    base, table_name = scratch_path(spark, "event_store"), table_name or new_table_name()
    decoded = msg.decode_messages(read_topic_stream(spark, _topic(data_dir)))
    run(store.start_event_store(decoded, f"{base}/table", f"{base}/checkpoint", trigger=CATCH_UP,
                                table_name=table_name))
    return table_name


def store_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's storage job; returns the registered table's current rows."""
    table = run_event_store(spark, data_dir)
    return store.store_rows(store.read_event_store(spark, table))


def stored_hours(spark: SparkSession, data_dir: str, table_name: str) -> Iterator[int]:
    """Replay the topic hour by hour of broker time into the running event store ``table_name``.

    One stream runs all the time.  The start of each hour (in hours since 1970) is
    given once its messages, and none after them, are stored.
    """
    base = scratch_path(spark, "event_store_hours")
    hour = F.floor(F.unix_timestamp("timestamp") / HOUR)
    messages = read_topic(spark, _topic(data_dir)).withColumn("_hour", hour)
    messages.repartitionByRange("_hour", "timestamp").write.partitionBy("_hour").parquet(f"{base}/staged")
    hours = [r[0] for r in spark.read.parquet(f"{base}/staged").select("_hour").distinct().orderBy("_hour").collect()]
    create_topic(spark, f"{base}/topic")
    query = store.start_event_store(msg.decode_messages(read_topic_stream(spark, f"{base}/topic")), f"{base}/table",
                                    f"{base}/checkpoint", trigger=AT_ONCE, table_name=table_name)
    try:
        for start in hours:
            publish_in_order(spark, f"{base}/staged", "hour", [start], f"{base}/topic")
            query.processAllAvailable()
            yield start
    finally:
        query.stop()


def event_store_growth_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of each hour of broker time, and the events the table showed when the hour was stored."""
    use_utc(spark)
    table = new_table_name()
    sizes = [(hour * HOUR, store.read_event_store(spark, table).count()) for hour in stored_hours(spark, data_dir, table)]
    return msg.store_growth(decoded_messages(spark, data_dir), spark.createDataFrame(sizes, "second long, n_events long"))


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event table after every hour of a running stream; returns all its rows, by name."""
    use_utc(spark)
    table = new_table_name()
    for _ in stored_hours(spark, data_dir, table):
        store.compact_registered_store(spark, table)
    return store.store_rows(spark.table(table))


def replay_day_to_store(spark: SparkSession, data_dir: str, day: dt.date = REPLAY_DAY) -> DataFrame:
    """Publish one day's rides slice by slice while the event store consumes the topic; returns its rows."""
    use_utc(spark)
    base, table = scratch_path(spark, "replay_day"), new_table_name()
    create_topic(spark, f"{base}/ride-events")
    query = store.start_event_store(
        msg.decode_messages(read_topic_stream(spark, f"{base}/ride-events")), f"{base}/table", f"{base}/checkpoint",
        trigger=AT_ONCE, table_name=table)
    try:
        publish_events(spark, data_dir, f"{base}/ride-events", f"{base}/staged", day)
        query.processAllAvailable()
    finally:
        query.stop()
    return store.read_event_store(spark, table).select("key", "uuid", "event_type", "event_time", "location_id")


def event_store_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events, pickups and dropoffs per partition key."""
    table = run_event_store(spark, data_dir)
    return msg.store_summary(store.read_event_store(spark, table))


def uuid_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids stored under more than one key (left by zone corrections)."""
    table = run_event_store(spark, data_dir)
    return msg.uuid_key_conflicts(store.read_event_store(spark, table))


def ongoing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups minus dropoffs since the stream began (complete mode)."""
    use_utc(spark)
    base = scratch_path(spark, "ongoing_trips")
    decoded = msg.decode_messages(read_topic_stream(spark, _topic(data_dir)))
    run(metrics.start_ongoing_trips(decoded, f"{base}/result", f"{base}/checkpoint",
                                    trigger=CATCH_UP))
    return metrics.read_ongoing_trips(spark, f"{base}/result")


def ongoing_trips_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and trips in progress at the end of each event-time minute."""
    return msg.ongoing_by_minute(decoded_messages(spark, data_dir))


def live_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live dropoffs minus pickups per zone, each event counted once by its latest message."""
    use_utc(spark)
    base = scratch_path(spark, "zone_balance")
    decoded = msg.decode_messages(read_topic_stream(spark, _topic(data_dir)))
    run(balance.start_zone_balance(decoded, f"{base}/out", f"{base}/checkpoint", trigger=CATCH_UP))
    return balance.read_zone_balance(spark, f"{base}/out")


def run_window_metrics(spark: SparkSession, data_dir: str, duration: str = WINDOW_DURATION,
                       slide: str = WINDOW_SLIDE, base: str | None = None) -> str:
    """Catch the window query up with the topic; returns its output folder.

    That folder and ``checkpoint`` lie in ``base``, by default a new folder.
    """
    use_utc(spark)
    base = base or scratch_path(spark, "zone_windows")
    decoded = msg.decode_messages(read_topic_stream(spark, _topic(data_dir)))
    run(metrics.start_window_metrics(decoded, _labels(spark, data_dir), f"{base}/out",
                                     f"{base}/checkpoint", duration, slide, trigger=CATCH_UP))
    return f"{base}/out"


def sliding_zone_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed five-minute windows sliding by one minute: events per zone and type."""
    out = run_window_metrics(spark, data_dir)
    return metrics.read_window_output(spark, out, "counts", metrics.WINDOW_COLUMNS)


def open_zone_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per zone and type in the five-minute windows that are still filling."""
    base = scratch_path(spark, "open_windows")
    run_window_metrics(spark, data_dir, base=base)
    return metrics.read_open_windows(spark, f"{base}/checkpoint", _labels(spark, data_dir))


def tumbling_zone_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed back-to-back five-minute windows: events per zone and type."""
    out = run_window_metrics(spark, data_dir, WINDOW_DURATION, WINDOW_DURATION)
    return metrics.read_window_output(spark, out, "counts", metrics.WINDOW_COLUMNS)


def _busiest(spark: SparkSession, data_dir: str, part: str, event_type: str,
             with_batch: bool = False) -> DataFrame:
    out = run_window_metrics(spark, data_dir)
    cols = metrics.BUSIEST_COLUMNS + (["batch_id"] if with_batch else [])
    return metrics.read_window_output(spark, out, part, cols).where(F.col("event_type") == event_type)


def busiest_pickup_zone_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed sliding window, the zone with most pickups (computed per micro-batch)."""
    return _busiest(spark, data_dir, "busiest_window", "pickup")


def busiest_dropoff_zone_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed sliding window, the zone with most dropoffs (computed per micro-batch)."""
    return _busiest(spark, data_dir, "busiest_window", "dropoff")


def busiest_pickup_zone_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, the window and zone with most pickups among the windows it closed."""
    return _busiest(spark, data_dir, "busiest_batch", "pickup", with_batch=True)


def busiest_dropoff_zone_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, the window and zone with most dropoffs among the windows it closed."""
    return _busiest(spark, data_dir, "busiest_batch", "dropoff", with_batch=True)


def late_events_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed sliding window, zone and type: events in all, counted live, and dropped as late."""
    streamed = metrics.read_window_output(spark, run_window_metrics(spark, data_dir), "counts",
                                          metrics.WINDOW_COLUMNS)
    recount = label_window_counts(window_counts(decoded_messages(spark, data_dir)), _labels(spark, data_dir))
    return msg.dropped_from_windows(streamed, recount)


def live_trip_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three consumer queries on one decoded stream until caught up.

    Returns (query, metric, value) rows summarising what each sink holds.
    """
    use_utc(spark)
    base = scratch_path(spark, "live_trip_monitor")
    outputs = start_live_monitor(spark, _topic(data_dir), _labels(spark, data_dir), base,
                                 trigger=CATCH_UP, table_name=new_table_name(), wait=True)
    return outputs
