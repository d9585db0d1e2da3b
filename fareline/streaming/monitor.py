"""The consumer entry point: store, ongoing trips and window metrics together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.messages import decode_messages
from fareline.sources.topic import read_topic_stream
from fareline.streaming import metrics, store
from fareline.streaming.runner import LIVE, await_all


def start_live_monitor(spark: SparkSession, topic: str, labels: DataFrame, base: str,
                       trigger: dict = LIVE, table_name: str = "ride_events",
                       wait: bool = True, console: bool = False) -> DataFrame | list:
    """Start the three consumer queries on one decoded stream.

    The event store and the ongoing-trips query use ``trigger``; the window
    query runs on the default trigger when live.  With ``wait`` the call
    blocks until all queries end, stops the rest if one fails and returns a summary (query, metric, value): rows stored,
    messages skipped for a missing event id, the ongoing-trips count and the
    window rows emitted; otherwise it returns the running queries.
    """
    decoded = decode_messages(read_topic_stream(spark, topic))
    window_trigger = None if trigger == LIVE else trigger
    queries = [
        store.start_event_store(decoded, f"{base}/store", f"{base}/checkpoints/store",
                                trigger=trigger, table_name=table_name),
        metrics.start_ongoing_trips(decoded, None if console else f"{base}/ongoing",
                                    f"{base}/checkpoints/ongoing", trigger=trigger),
        metrics.start_window_metrics(decoded, labels, f"{base}/windows",
                                     f"{base}/checkpoints/windows", trigger=window_trigger),
    ]
    if not wait:
        return queries
    await_all(queries, spark)
    stored = store.read_event_store(spark, table_name)
    skipped = store.skipped_counts(spark, f"{base}/store")
    ongoing = metrics.read_ongoing_trips(spark, f"{base}/ongoing")
    windows = metrics.read_window_output(spark, f"{base}/windows", "counts",
                                         metrics.WINDOW_COLUMNS)

    def metric(df: DataFrame, query: str, name: str, value) -> DataFrame:
        return df.agg(value.cast("long").alias("value")).select(
            F.lit(query).alias("query"), F.lit(name).alias("metric"), "value")

    return (metric(stored, "event_store", "stored_rows", F.count(F.lit(1)))
            .unionByName(metric(skipped, "event_store", "skipped_messages",
                                F.coalesce(F.sum("n_skipped"), F.lit(0))))
            .unionByName(metric(ongoing, "ongoing_trips", "ongoing_trips", F.max("ongoing_trips")))
            .unionByName(metric(windows, "zone_windows", "window_rows", F.count(F.lit(1)))))
