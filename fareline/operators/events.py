"""Ride events: one day's trips become pickup and dropoff events.

Each trip row yields two events in one pass over the data (``inline`` of a
two-element array rather than a union that scans the trips twice).  Event ids
are made from a trip id, so they are distinct if the trip ids are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import event_json, seconds_since_midnight, utc_timestamp
from fareline.functions.joins import broadcast_bounded
from fareline.schemas import (
    REPLAY_CUTOFF_SECONDS, REPLAY_DAY, REPLAY_SLICE_SECONDS, WINDOW_DURATION, WINDOW_SLIDE,
)

EVENT_COLUMNS = ["event_type", "event_time", "location_id", "uuid"]


def rides_on_day(trips: DataFrame, day: dt.date = REPLAY_DAY,
                 pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> DataFrame:
    """Trips that start and end on ``day`` (UTC); trips crossing midnight are dropped."""
    lo, hi = utc_timestamp(day), utc_timestamp(day + dt.timedelta(days=1))
    return trips.where((F.col(pickup) >= lo) & (F.col(pickup) < hi)
                       & (F.col(dropoff) >= lo) & (F.col(dropoff) < hi))


def trips_to_events(rides: DataFrame, trip_id: str,
                    pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime",
                    pickup_zone: str = "PULocationID", dropoff_zone: str = "DOLocationID") -> DataFrame:
    """Two events per trip: (pickup, time, zone) and (dropoff, time, zone).

    ``uuid`` is ``2 * trip_id`` for the pickup and ``2 * trip_id + 1`` for the
    dropoff, so distinct trip ids give distinct event ids.
    """
    pair = F.array(
        F.struct(F.lit("pickup").alias("event_type"), F.col(pickup).alias("event_time"),
                 F.col(pickup_zone).alias("location_id"),
                 (F.col(trip_id) * 2).alias("uuid")),
        F.struct(F.lit("dropoff").alias("event_type"), F.col(dropoff).alias("event_time"),
                 F.col(dropoff_zone).alias("location_id"),
                 (F.col(trip_id) * 2 + 1).alias("uuid")))
    return rides.select(F.inline(pair)).select(*EVENT_COLUMNS)


def filter_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Keep events (or counts) of one type, 'pickup' or 'dropoff'."""
    return events.where(F.col("event_type") == event_type)


def sort_by_time(events: DataFrame, ts: str = "event_time") -> DataFrame:
    """Global ascending order by ``ts`` (a range-partitioned sort)."""
    return events.orderBy(F.col(ts).asc_nulls_last())


def replay_slice(ts: str = "event_time", cutoff: int = REPLAY_CUTOFF_SECONDS,
                 width: int = REPLAY_SLICE_SECONDS):
    """0 before ``cutoff`` seconds after midnight, else 1 + whole ``width`` steps past it."""
    s = seconds_since_midnight(ts)
    return F.when(s < cutoff, F.lit(0)).otherwise(
        F.lit(1) + F.floor((s - cutoff) / width)).cast("int")


def with_replay_slices(events: DataFrame, cutoff: int = REPLAY_CUTOFF_SECONDS,
                       width: int = REPLAY_SLICE_SECONDS) -> DataFrame:
    return events.withColumn("slice", replay_slice("event_time", cutoff, width))


def encode_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed JSON messages: key = zone id text, value = the event as JSON.

    ``keep`` names extra columns to carry along (for example the replay slice).
    """
    return events.select(
        *keep,
        F.col("location_id").cast("string").alias("key"),
        event_json("event_type", "event_time", "location_id", "uuid").alias("value"),
        "uuid", "event_type", "event_time", "location_id")


def ongoing_at_cutoff(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Pickups, dropoffs and their difference among events before ``cutoff`` (naive = UTC).

    One global aggregate (partial per task).  With no event before the cutoff
    both counts are 0 and ``ongoing_trips`` is null.
    """
    cut = utc_timestamp(cutoff)
    before = events.where(F.col("event_time") < cut)
    agg = before.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("event_type") == "pickup", 1)).alias("pickups"),
        F.count(F.when(F.col("event_type") == "dropoff", 1)).alias("dropoffs"))
    return agg.select(cut.alias("cutoff"), "pickups", "dropoffs",
                      F.when(F.col("_n") > 0, F.col("pickups") - F.col("dropoffs"))
                      .alias("ongoing_trips"))


def window_counts(events: DataFrame, duration: str = WINDOW_DURATION,
                  slide: str = WINDOW_SLIDE) -> DataFrame:
    """Events per (window, location_id, event_type); rows without a time are ignored."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", duration, slide).alias("window"),
                     "location_id", "event_type")
            .agg(F.count(F.lit(1)).alias("event_count")))


def label_window_counts(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach zone labels after counting; unlisted or null zones vanish.

    Labels are joined as distinct (location_id, location) pairs: an id listed
    with two labels gives two rows, an id listed twice with the same label one.
    """
    dim = broadcast_bounded(labels.select("location_id", "location").distinct())
    return (counts.join(dim, "location_id")
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "location_id", "event_type", "location", "event_count"))


def busiest_per_window(counts: DataFrame, event_type: str,
                       columns: list[str] | None = None) -> DataFrame:
    """Per window_start, the row of ``event_type`` with the most events.

    Ties go to the smaller location_id, then the smaller label.  A window holds
    at most one row per zone label, so each ranking partition is small.
    """
    cols = columns or ["window_start", "window_end", "location_id", "location", "event_count"]
    w = Window.partitionBy("window_start").orderBy(
        F.desc("event_count"), F.asc("location_id"), F.asc("location"))
    return (filter_event_type(counts, event_type)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).select(*cols))


def busiest_overall(counts: DataFrame, event_type: str, columns: list[str]) -> DataFrame:
    """The single row of ``event_type`` with the most events (one micro-batch's top-1).

    Ties go to the earlier window, then the smaller location_id and label.
    """
    return (filter_event_type(counts, event_type)
            .orderBy(F.desc("event_count"), F.asc("window_start"), F.asc("location_id"),
                     F.asc("location"))
            .limit(1).select(*columns))
