"""The keyed event store: upsert streamed events by (key, uuid).

Each micro-batch keeps the latest message per (key, uuid) by broker time and
offset, and writes it below ``zone_key=<key>/batch_id=<n>/`` of the table folder
(``=<key>``, or ``none`` for a null key, which is not the same as an empty one).
Reads settle rows across batches the same way (merge on read), so re-sent
copies change nothing and a corrected event replaces the earlier one.  Messages
without an event id are skipped and counted per batch in ``_skipped/``.

A registered table gains only the partitions of each new batch, so a batch costs
the same however long the stream has run.  ``compact_registered_store`` keeps the
number of partitions and row versions low while the stream goes on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.messages import STORE_COLUMNS, latest_per_key
from fareline.sources.topic import path_exists
from fareline.streaming.runner import LIVE, shuffle_partitions, write_batch_partition

STORE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("zone_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
PARTITIONS = ("zone_key", "batch_id")
# The batch id of compacted rows: no micro-batch has it, so replaying any batch
# after a compaction leaves them in place.
COMPACTED = -1
SKIPPED_SCHEMA = "n_skipped long, batch_id long"


def _with_zone_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("zone_key", F.coalesce(F.concat(F.lit("="), "key"), F.lit("none")))


def _partition(zone_key: str, batch_id: int) -> str:
    text = zone_key.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION (zone_key = '{text}', batch_id = {batch_id})"


def _zone_keys(rows: DataFrame) -> list[str]:
    return [r.zone_key for r in _with_zone_key(rows.select("key").distinct()).collect()]


def _show_batch(spark: SparkSession, name: str, zone_keys: Iterable[str], batch_id: int) -> None:
    """Let table ``name`` show the partitions of a written batch, one for each zone key in it."""
    found = [_partition(key, batch_id) for key in zone_keys]
    if found:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(found)}")
    spark.catalog.refreshTable(name)


def _upsert_batch(table_path: str, table_name: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Range-partition by (key, uuid): the dedupe below needs no second
            # shuffle, small keys are written by one task (one file per key
            # folder), and a hot key is split across several tasks.
            rows = batch.where(F.col("uuid").isNotNull()).select(
                "key", "uuid", "event_type", "event_time", "location_id", "timestamp",
                "partition", "offset").repartitionByRange("key", "uuid")
            write_batch_partition(_with_zone_key(latest_per_key(rows, order=("timestamp", "offset"))),
                                  table_path, batch_id, partition_by=("zone_key",))
            skipped = batch.where(F.col("uuid").isNull()).agg(
                F.count(F.lit(1)).alias("n_skipped"))
            write_batch_partition(skipped, f"{table_path}/_skipped", batch_id)
            if table_name:
                _show_batch(batch.sparkSession, table_name, _zone_keys(batch.where("uuid IS NOT NULL")), batch_id)
        finally:
            batch.unpersist()
    return handle


def start_event_store(decoded: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict = LIVE, name: str = "event_store",
                      shuffle: int | None = None, table_name: str | None = None):
    """Start the upsert query over a decoded message stream.

    ``shuffle`` is the partition count of each micro-batch's dedupe, by default
    the session's.  With ``table_name`` the store is registered in the catalog
    before the stream starts, and each batch shows there once it is written.
    """
    spark = decoded.sparkSession
    if table_name:
        register_event_store(spark, table_name, table_path)
    writer = (decoded.writeStream.queryName(name).foreachBatch(_upsert_batch(table_path, table_name))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with shuffle_partitions(spark, shuffle):
        return writer.start()


def _location(spark: SparkSession, name: str) -> str:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}.get("Location", "")


def register_event_store(spark: SparkSession, name: str, table_path: str) -> None:
    """Register the store folder as a partitioned table ``name`` in the catalog.

    The name must be free or already stand for this folder: an existing table
    is never dropped.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORE_SCHEMA.fields)
    if spark.catalog.tableExists(name):
        place = _location(spark, name)
        if place.split(":", 1)[-1].lstrip("/") != table_path.split(":", 1)[-1].lstrip("/"):
            raise ValueError(f"table {name} exists at {place}; choose another name")
    else:
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
                  f"PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{table_path}'")
    if path_exists(spark, table_path):
        spark.catalog.recoverPartitions(name)


def read_event_store(spark: SparkSession, source: str) -> DataFrame:
    """Current rows of the store: one per (key, uuid), latest message wins.

    ``source`` is a catalog table name or the store folder.
    """
    if "/" in source:
        raw = spark.read.schema(STORE_SCHEMA).parquet(source)
    else:
        raw = spark.table(source)
    return latest_per_key(raw, keys=("key", "uuid"), order=("timestamp", "offset", "batch_id"))


def skipped_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Messages skipped for a null event id, per micro-batch."""
    return spark.read.schema(SKIPPED_SCHEMA).parquet(f"{table_path}/_skipped")


def store_rows(store: DataFrame) -> DataFrame:
    """The store's public columns."""
    return store.select(*STORE_COLUMNS)


def compact_event_store(spark: SparkSession, source: str, target: str,
                        table_name: str | None = None) -> DataFrame:
    """Write the store's current rows to ``target`` as one batch and return them.

    Reads settle many micro-batch files per key; compaction writes only the
    latest row per (key, uuid), under a batch id that no micro-batch has.
    Rows are range-partitioned, so a hot key is written by several tasks.  The
    source folder is left as it is, and ``target`` must be new.  With
    ``table_name``, a free name, the result is registered in the catalog;
    restart the store query with ``target`` as its table path.
    """
    current = read_event_store(spark, source)
    (current.drop("batch_id").repartitionByRange("key", "uuid")
     .withColumn("batch_id", F.lit(COMPACTED).cast("long"))
     .write.partitionBy(*PARTITIONS).parquet(target))
    if table_name:
        register_event_store(spark, table_name, target)
    return read_event_store(spark, target)


def _shown_partitions(spark: SparkSession, name: str) -> Iterable[tuple[str, int]]:
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        key, batch = (unquote(part.split("=", 1)[1]) for part in row.partition.split("/"))
        yield key, int(batch)


def compact_registered_store(spark: SparkSession, name: str) -> None:
    """Store each event of table ``name`` once, in one set of files per key, while the stream goes on.

    The current rows of all batches shown so far are written below a new negative
    batch id and shown next to them; then the table stops showing what they
    replace.  Reads settle row versions all the time, so they are right before,
    between and after these steps, and a compaction that breaks off can be
    repeated.  A batch that is written again later adds only rows that reads
    settle.  Superseded files stay in the folder, for readers that began before.
    Keys without a new batch since the last compaction are left as they are.
    """
    shown = sorted(_shown_partitions(spark, name))
    seen = Counter(key for key, _ in shown)
    old = [(key, batch) for key, batch in shown if batch >= 0 or seen[key] > 1]
    if not old:
        return
    batches = {batch for _, batch in shown}
    new = min(0, *batches) - 1
    keys = sorted({key for key, _ in old})
    versions = spark.table(name).where(F.col("zone_key").isin(keys) & (F.col("batch_id") <= max(batches)))
    # As in each batch, one range shuffle serves both the choice of versions and the files.
    current = latest_per_key(versions.repartitionByRange("key", "uuid"), order=("timestamp", "offset", "batch_id"))
    write_batch_partition(current, _location(spark, name), new, partition_by=("zone_key",))
    _show_batch(spark, name, keys, new)
    for at in range(0, len(old), 500):
        replaced = ", ".join(_partition(*p) for p in old[at:at + 500])
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {replaced}")
