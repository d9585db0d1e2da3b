"""Live dropoffs minus pickups per zone, with every event counted once.

The query remembers the latest message of each event id.  A first message adds
its event to a zone; a correction takes it out of the old zone and adds it to
the new one; a copy or an older message changes nothing.  Only these changes
leave the stateful step, summed per zone and batch.

Event ids are dealt into a fixed number of buckets, and the state holds one row
per bucket, with all its ids.  So the Python function is called once per bucket,
not once per event, and a batch reads and writes only the buckets that its
messages fall into.  Give long-running streams a RocksDB state store.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fareline.sources.topic import path_exists
from fareline.streaming.runner import LIVE, shuffle_partitions, write_batch_partition

# Stands for a missing location_id in the state; no int has this value.
NO_ZONE = -(1 << 40)
BUCKETS = 1 << 11
_MESSAGE = ["uuid", "sent", "offset", "partition", "zone", "pickup", "dropoff"]
# For each event id, the other fields of its latest message.
_LATEST = "latest map<string, array<long>>"
_CHANGE = "zone long, n_pickups long, n_dropoffs long"
_STORED = "location_id int, n_pickups long, n_dropoffs long, batch_id long"


def _changes(key: tuple, messages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new messages of one bucket of event ids change in the counts of zones."""
    latest = dict(state.get[0]) if state.exists else {}
    counts = defaultdict(lambda: [0, 0])
    for part in messages:
        for uuid, *new in zip(*(part[c].tolist() for c in _MESSAGE)):
            old = latest.get(uuid)
            if uuid is None or old is not None and new <= old:
                continue
            latest[uuid] = new
            for sign, message in ((1, new), (-1, old)):
                if message:
                    zone, pickup, dropoff = message[3:]
                    counts[zone][0] += sign * pickup
                    counts[zone][1] += sign * dropoff
    state.update((latest,))
    rows = [(zone, *n) for zone, n in counts.items() if any(n)]
    if rows:
        yield pd.DataFrame(rows, columns=["zone", "n_pickups", "n_dropoffs"])


def zone_balance_changes(decoded: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Stream of changes to the pickups and dropoffs of each zone.

    Of an event id's messages the one sent last counts (then the highest offset,
    then the highest partition), whatever its key.  Messages without an id are
    dealt out by offset and left out later: a filter here would parse every
    message again.
    """
    is_type = [F.coalesce(F.col("event_type") == t, F.lit(False)).cast("long") for t in ("pickup", "dropoff")]
    messages = decoded.select(
        F.pmod(F.xxhash64(F.coalesce("uuid", F.col("offset").cast("string"))), F.lit(buckets)).alias("bucket"),
        "uuid", F.unix_micros("timestamp").alias("sent"), "offset", F.col("partition").cast("long").alias("partition"),
        F.coalesce(F.col("location_id").cast("long"), F.lit(NO_ZONE)).alias("zone"),
        is_type[0].alias("pickup"), is_type[1].alias("dropoff"))
    return messages.groupBy("bucket").applyInPandasWithState(
        _changes, _CHANGE, _LATEST, "update", GroupStateTimeout.NoTimeout)


def start_zone_balance(decoded: DataFrame, out_path: str, checkpoint: str, trigger: dict = LIVE,
                       name: str = "zone_balance", shuffle: int | None = None, buckets: int = BUCKETS):
    """Start the query; each batch stores its changes, at most one row per zone, under its batch id.

    ``shuffle`` is the number of state partitions, by default the session's
    shuffle partitions, and ``buckets`` the number of state rows: more make small
    batches cheaper, fewer a catch-up run.  Both stay as they are in the first run.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.groupBy(F.when(F.col("zone") != NO_ZONE, F.col("zone")).cast("int").alias("location_id")).agg(
            F.sum("n_pickups").alias("n_pickups"), F.sum("n_dropoffs").alias("n_dropoffs"))
        write_batch_partition(changed.coalesce(1), out_path, batch_id)

    writer = (zone_balance_changes(decoded, buckets).writeStream.queryName(name).outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with shuffle_partitions(decoded.sparkSession, shuffle):
        return writer.start()


def read_zone_balance(spark: SparkSession, out_path: str) -> DataFrame:
    """Pickups, dropoffs and their difference for each zone with any, as of the last finished batch."""
    stored = (spark.read.schema(_STORED).parquet(out_path) if path_exists(spark, out_path)
              else spark.createDataFrame([], _STORED))
    return (stored.groupBy("location_id")
            .agg(F.sum("n_pickups").alias("n_pickups"), F.sum("n_dropoffs").alias("n_dropoffs"))
            .where(F.col("n_pickups") + F.col("n_dropoffs") > 0)
            .withColumn("balance", F.col("n_dropoffs") - F.col("n_pickups")))
