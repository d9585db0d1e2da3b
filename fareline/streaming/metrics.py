"""Live metrics: trips in progress and zone event counts over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.events import (
    busiest_overall, busiest_per_window, label_window_counts, window_counts,
)
from fareline.schemas import WATERMARK_DELAY, WINDOW_DURATION, WINDOW_SLIDE
from fareline.sources.topic import path_exists
from fareline.streaming.runner import (
    LIVE, default_state_partitions, shuffle_partitions, write_batch_partition,
)

WINDOW_COLUMNS = ["window_start", "window_end", "location_id", "event_type", "location",
                  "event_count"]
BUSIEST_COLUMNS = ["window_start", "window_end", "event_type", "location_id", "location",
                   "event_count"]


# Trips in progress ----------------------------------------------------------

def ongoing_trips_total(decoded: DataFrame) -> DataFrame:
    """Pickups minus dropoffs over everything seen (one row; null on no rows)."""
    return decoded.agg(
        (F.sum(F.when(F.col("event_type") == "pickup", 1).otherwise(0))
         - F.sum(F.when(F.col("event_type") == "dropoff", 1).otherwise(0)))
        .cast("long").alias("ongoing_trips"))


def start_ongoing_trips(decoded: DataFrame, out_path: str | None, checkpoint: str,
                        trigger: dict = LIVE, name: str = "ongoing_trips",
                        state_partitions: int | None = None):
    """Complete-mode count; each trigger emits the whole (one-row) result.

    With ``out_path`` every trigger's result is stored under its batch id;
    without it the result is printed untruncated to the console, the live
    operator's view.
    """
    spark = decoded.sparkSession
    writer = (ongoing_trips_total(decoded).writeStream.queryName(name).outputMode("complete")
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if out_path is None:
        writer = writer.format("console").option("truncate", "false")
    else:
        def handle(batch: DataFrame, batch_id: int) -> None:
            write_batch_partition(batch, out_path, batch_id)
        writer = writer.foreachBatch(handle)
    with shuffle_partitions(spark, state_partitions or default_state_partitions(spark)):
        return writer.start()


def read_ongoing_trips(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest result of the ongoing-trips query; null before its first batch."""
    schema = "ongoing_trips long, batch_id long"
    results = (spark.read.schema(schema).parquet(out_path) if path_exists(spark, out_path)
               else spark.createDataFrame([], schema))
    latest = results.groupBy().agg(F.max_by("ongoing_trips", "batch_id").alias("ongoing_trips"))
    return latest.select(F.col("ongoing_trips").cast("long"))


# Window counts --------------------------------------------------------------

def windowed_zone_counts(decoded: DataFrame, labels: DataFrame,
                         duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE,
                         delay: str = WATERMARK_DELAY) -> DataFrame:
    """Counts per window, zone and event type under an event-time watermark,
    labelled after counting (stream-static broadcast join)."""
    counts = window_counts(decoded.withWatermark("event_time", delay), duration, slide)
    return label_window_counts(counts, labels).select(*WINDOW_COLUMNS)


def start_window_metrics(decoded: DataFrame, labels: DataFrame, out_dir: str, checkpoint: str,
                         duration: str = WINDOW_DURATION, slide: str = WINDOW_SLIDE,
                         delay: str = WATERMARK_DELAY, trigger: dict | None = None,
                         name: str = "zone_windows", state_partitions: int | None = None):
    """Append closed windows; per micro-batch also derive the busiest zones.

    Writes ``counts/``, ``busiest_window/`` (top zone per closed window and
    event type) and ``busiest_batch/`` (top window and zone among all windows
    closed in the batch, per event type) below ``out_dir``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_partition(batch, f"{out_dir}/counts", batch_id)
            per_window = busiest_per_window(batch, "pickup", BUSIEST_COLUMNS).unionByName(
                busiest_per_window(batch, "dropoff", BUSIEST_COLUMNS))
            write_batch_partition(per_window, f"{out_dir}/busiest_window", batch_id)
            per_batch = busiest_overall(batch, "pickup", BUSIEST_COLUMNS).unionByName(
                busiest_overall(batch, "dropoff", BUSIEST_COLUMNS))
            write_batch_partition(per_batch, f"{out_dir}/busiest_batch", batch_id)
        finally:
            batch.unpersist()

    writer = (windowed_zone_counts(decoded, labels, duration, slide, delay)
              .writeStream.queryName(name).outputMode("append").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    spark = decoded.sparkSession
    with shuffle_partitions(spark, state_partitions or default_state_partitions(spark)):
        return writer.start()


def read_window_output(spark: SparkSession, out_dir: str, part: str, columns: list[str]) -> DataFrame:
    """One of the window query's outputs (``counts``, ``busiest_window``, ``busiest_batch``)."""
    if not path_exists(spark, f"{out_dir}/{part}"):
        return spark.createDataFrame([], _OUTPUT_SCHEMAS[part]).select(*columns)
    return spark.read.schema(_OUTPUT_SCHEMAS[part]).parquet(f"{out_dir}/{part}").select(*columns)


def read_open_windows(spark: SparkSession, checkpoint: str, labels: DataFrame) -> DataFrame:
    """Counts so far of the windows that the window query still holds back.

    They are read from the state that the query's last finished batch left below
    its checkpoint.  No message is counted again, and the query, running or
    stopped, does not notice.
    """
    if not path_exists(spark, f"{checkpoint}/commits/0"):
        return spark.createDataFrame([], _COMMON).select(*WINDOW_COLUMNS)
    state = spark.read.format("statestore").load(checkpoint)
    counts = state.select("key.*", F.col("value.count").alias("event_count"))
    return label_window_counts(counts, labels).select(*WINDOW_COLUMNS)


_COMMON = ("window_start timestamp, window_end timestamp, location_id int, event_type string, "
           "location string, event_count long, batch_id long")
_OUTPUT_SCHEMAS = {"counts": _COMMON, "busiest_window": _COMMON, "busiest_batch": _COMMON}
