"""The event topic: read it as a stream or a table, and publish to it.

Online, the topic is Kafka (``format("kafka")``; the connector jar must be on
the classpath).  Offline, a topic is a folder of Parquet files holding the
Kafka record columns (key, value, topic, partition, offset, timestamp,
timestampType); Spark's file stream source reads new files in order, which
gives the same at-least-once replay semantics for tests and backfills.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import utc_timestamp
from fareline.schemas import MESSAGE_SCHEMA


def _is_kafka(location: str) -> bool:
    return location.startswith("kafka://")


def _kafka_parts(location: str) -> tuple[str, str]:
    # kafka://host:port[,host:port]/topic
    servers, topic = location[len("kafka://"):].split("/", 1)
    return servers, topic


def read_topic_stream(spark: SparkSession, location: str,
                      max_files_per_trigger: int = 1000,
                      max_offsets_per_trigger: int = 5_000_000) -> DataFrame:
    """Stream the topic from its earliest record, in micro-batches of bounded size."""
    if _is_kafka(location):
        servers, topic = _kafka_parts(location)
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
                .load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, location):
        # The file source watches folders: watch the parent for this file name.
        parent, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(location)


def _is_file(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Every record currently on the topic, as a batch DataFrame."""
    if _is_kafka(location):
        servers, topic = _kafka_parts(location)
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load())
    return spark.read.schema(MESSAGE_SCHEMA).parquet(location)


def topic_records(messages: DataFrame, location: str, partitions: int = 8,
                  sent_at: dt.datetime | None = None) -> DataFrame:
    """Turn keyed messages (text ``key``, ``value``) into Kafka-shaped records.

    ``key`` and ``value`` become bytes; the record columns are added.

    The topic name is the folder name, the partition is chosen from the key,
    the timestamp is the send time.  ``offset`` is left null for
    :func:`with_offsets`.  Other columns are kept.
    """
    name = location.rstrip("/").rsplit("/", 1)[-1]
    stamp = utc_timestamp(sent_at) if sent_at else F.current_timestamp()
    rest = [c for c in messages.columns if c not in ("key", "value")]
    return messages.select(
        *rest,
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(name).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        stamp.alias("timestamp"),
        F.lit(0).alias("timestampType"))


def with_offsets(records: DataFrame, location: str) -> DataFrame:
    """Number the records in their present order, behind all that the file topic holds.

    Offsets ascend within each topic partition and never repeat; as on a broker,
    they may have gaps.
    """
    spark, last = records.sparkSession, None
    if not _is_kafka(location) and path_exists(spark, location):
        last = read_topic(spark, location).agg(F.max("offset")).first()[0]
    return records.withColumn("offset", F.monotonically_increasing_id() + F.lit(-1 if last is None else last) + 1)


def create_topic(spark: SparkSession, location: str) -> None:
    """Make the folder of a file topic, so that a consumer can start before the first message."""
    _, path, fs = _fs(spark, location)
    fs.mkdirs(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def publish_in_order(spark: SparkSession, staged_path: str, slice_col: str, slices: Iterable[int],
                     location: str) -> None:
    """Send staged slices to the topic one after another, in ``slices`` order.

    ``staged_path`` holds messages partitioned by ``_<slice_col>``.  For Kafka
    each slice is one batch write that finishes before the next starts; a
    marker under ``_sent/`` records each finished slice.  For a file topic each
    slice's files are renamed into the topic folder (an atomic step per file
    on HDFS) under their own names and stamped with increasing modification
    times, so a file-stream consumer sees the slices in order.  Either way a
    rerun after a failure sends only what was not sent yet.
    """
    jvm, root, fs = _fs(spark, staged_path)
    Path = jvm.org.apache.hadoop.fs.Path
    if _is_kafka(location):
        servers, topic = _kafka_parts(location)
        staged = spark.read.parquet(staged_path)
        for s in slices:
            marker = Path(root, f"_sent/{slice_col}={s}")
            if fs.exists(marker):
                continue
            (staged.where(F.col(f"_{slice_col}") == s).select("key", "value")
             .write.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).save())
            fs.create(marker, True).close()
        return
    dest = Path(location)
    fs.mkdirs(dest)
    clock = int(time.time() * 1000)
    for s in slices:
        folder = Path(root, f"_{slice_col}={s}")
        if not fs.exists(folder):
            continue
        files = sorted(st.getPath().getName() for st in fs.listStatus(folder)
                       if st.getPath().getName().endswith(".parquet"))
        for name in files:
            target = Path(dest, f"slice-{s:05d}-{name}")
            if not fs.rename(Path(folder, name), target):
                raise OSError(f"could not publish {name} of slice {s}")
            clock += 1
            fs.setTimes(target, clock, -1)
