"""The producer side: one day's ride-hail trips become keyed event messages.

Events are derived once, staged as a table partitioned by replay slice, and
then sent slice by slice: the backfill (slice 0) first, then each half-minute
slice in order, every send finished before the next starts.  Each send reads
only its own slice folder (partition pruning), never re-deriving the events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import events as ev
from fareline.operators.zones import zone_labels
from fareline.schemas import (
    REPLAY_CUTOFF_SECONDS, REPLAY_DAY, REPLAY_SLICE_SECONDS, WINDOW_DURATION, WINDOW_SLIDE,
)
from fareline.session import scratch_path, table_path, use_utc
from fareline.sources.topic import path_exists, publish_in_order, topic_records, with_offsets
from fareline.sources.trips import read_rideshare_trips
from fareline.sources.zones import read_zone_lookup

TRIP_ID = "trip_id"


def rides_on_day(spark: SparkSession, data_dir: str, day: dt.date = REPLAY_DAY) -> DataFrame:
    """Ride-hail trips that start and end on ``day``."""
    use_utc(spark)
    return ev.rides_on_day(read_rideshare_trips(spark, table_path(data_dir, "rideshare_trips")), day)


def day_events(spark: SparkSession, data_dir: str, day: dt.date = REPLAY_DAY) -> DataFrame:
    """Pickup and dropoff events of ``day`` with unique ids (unordered)."""
    trips = rides_on_day(spark, data_dir, day).withColumn(TRIP_ID, F.monotonically_increasing_id())
    return ev.trips_to_events(trips, TRIP_ID)


def ride_events_for_day(spark: SparkSession, data_dir: str, day: dt.date = REPLAY_DAY) -> DataFrame:
    """The day's events in event-time order."""
    return ev.sort_by_time(day_events(spark, data_dir, day))


def replay_slices(spark: SparkSession, data_dir: str, cutoff: int = REPLAY_CUTOFF_SECONDS,
                  width: int = REPLAY_SLICE_SECONDS) -> DataFrame:
    """Each day event with its replay slice."""
    return (ev.with_replay_slices(day_events(spark, data_dir), cutoff, width)
            .select("event_type", "event_time", "location_id", "slice"))


def encode_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's events as keyed JSON messages."""
    return ev.encode_events(day_events(spark, data_dir))


def publish_events(spark: SparkSession, data_dir: str, topic: str, staging: str,
                   day: dt.date = REPLAY_DAY, cutoff: int = REPLAY_CUTOFF_SECONDS,
                   width: int = REPLAY_SLICE_SECONDS) -> DataFrame:
    """Stage the day's messages by slice in one job, then send the slices in order.

    ``topic`` is a Kafka location (``kafka://servers/topic``) or a folder used
    as a file topic.  The slices sent are the backfill plus one per ``width``
    seconds after ``cutoff`` (a count fixed by the parameters, not the data).
    Returns the messages as sent, with their slice.  Rerunning with the same
    ``staging`` folder after a failure resumes the replay: a completed stage
    is reused and only slices not yet sent go out.  If the stage itself broke off,
    give a new folder.
    """
    use_utc(spark)
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        events = ev.with_replay_slices(day_events(spark, data_dir, day), cutoff, width)
        messages = ev.encode_events(events, keep=("slice",))
        staged = topic_records(messages, topic).withColumn("_slice", F.col("slice"))
        # Range-partition by (slice, time): each half-minute slice lands in one
        # or two files, while the large backfill slice is still split across tasks.
        ordered = staged.repartitionByRange("_slice", "event_time").sortWithinPartitions("_slice", "event_time")
        with_offsets(ordered, topic).write.partitionBy("_slice").parquet(staging)
    n_slices = 1 + -(-(24 * 3600 - cutoff) // width)
    publish_in_order(spark, staging, "slice", range(n_slices), topic)
    sent = spark.read.parquet(staging if topic.startswith("kafka://") else topic)
    return sent.select("slice", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"),
                       "uuid", "event_type", "event_time", "location_id")


def publish_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer job with a file topic below the checkpoint folder."""
    use_utc(spark)
    base = scratch_path(spark, "publish_day_events")
    return publish_events(spark, data_dir, f"{base}/ride-events", f"{base}/staged")


def ongoing_trips_at_cutoff(spark: SparkSession, data_dir: str,
                            cutoff: dt.datetime = dt.datetime(2024, 9, 3, 20, 0, 0)) -> DataFrame:
    """Trips in progress at ``cutoff``: pickups minus dropoffs before it."""
    return ev.ongoing_at_cutoff(day_events(spark, data_dir), cutoff)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer-keyed zone labels of the data folder's lookup."""
    return zone_labels(read_zone_lookup(spark, table_path(data_dir, "taxi_zones")))


def ride_event_window_counts(spark: SparkSession, data_dir: str,
                             duration: str = WINDOW_DURATION,
                             slide: str = WINDOW_SLIDE) -> DataFrame:
    """The whole day's events per sliding window, zone and event type, labelled."""
    counts = ev.window_counts(day_events(spark, data_dir), duration, slide)
    return ev.label_window_counts(counts, labels(spark, data_dir))


def busiest_pickup_zone_by_window_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-minute window of the day, the zone with most pickups."""
    return ev.busiest_per_window(ride_event_window_counts(spark, data_dir), "pickup")


def busiest_dropoff_zone_by_window_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-minute window of the day, the zone with most dropoffs."""
    return ev.busiest_per_window(ride_event_window_counts(spark, data_dir), "dropoff")
