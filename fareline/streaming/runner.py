"""Small helpers shared by the streaming queries."""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.schemas import SINK_RETRIES, TRIGGER_INTERVAL

# Trigger settings: the live cadence, and a catch-up run that processes what
# is on the topic now and stops.
LIVE = {"processingTime": TRIGGER_INTERVAL}
CATCH_UP = {"availableNow": True}


def default_state_partitions(spark: SparkSession, cap: int = 200) -> int:
    """Shuffle partitions for a streaming query whose state is small.

    The window and trip-count state is bounded (open windows x zones x event
    types), and partial aggregation shrinks each micro-batch before the
    shuffle, so the cluster's parallelism (capped) is enough at any scale.
    """
    return max(1, min(spark.sparkContext.defaultParallelism, cap))


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions for queries started inside the block.

    A streaming query copies the session configuration when it starts and
    keeps the partition count of its first run in its checkpoint, so the
    caller's setting is restored right after ``start()``.
    """
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          partition_by: tuple[str, ...] = (), retries: int = SINK_RETRIES) -> None:
    """Write one micro-batch's rows under ``batch_id`` partitions, idempotently.

    Dynamic partition overwrite replaces only the partitions this batch
    writes, so re-running the batch after a failure or restart leaves one copy.
    A failed write is retried up to ``retries`` times.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    for attempt in range(retries + 1):
        try:
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by, "batch_id").parquet(path))
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(2 ** attempt, 30))


def await_all(queries: list[StreamingQuery], spark) -> None:
    """Wait until every query ends; if one fails, stop the others and re-raise."""
    try:
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
