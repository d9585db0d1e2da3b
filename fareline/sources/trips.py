"""Trip file readers.

Trip files are Parquet.  The readers walk the whole folder tree
(``recursiveFileLookup``), so monthly sub-folders are read as one table and
folder names never turn into columns.  Both readers project the declared
columns with their declared types, so the rest of the package can rely on one
schema even when files add columns.

``row_id`` asks for a number derived from each row's file, as named below the
table's folder, and its position in that file.  It is the same on every run over
the same files, wherever the folder lies and however many executors there are.  It tells copies of a row
apart for splits and ordering; it is a hash, so it is no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.schemas import RIDESHARE_TRIP_SCHEMA, YELLOW_TRIP_SCHEMA


def _file_below(spark: SparkSession, path: str) -> Column:
    """The file of each row, without the folders that lead to ``path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    depth = fs.makeQualified(root).toUri().getPath().rstrip("/").count("/") + 1
    names = F.split(F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", ""), "/")
    return F.array_join(F.slice(names, depth + 1, 10_000), "/")


def _read(spark: SparkSession, path: str, schema, row_id: str | None) -> DataFrame:
    raw = spark.read.option("recursiveFileLookup", "true").parquet(path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if row_id:
        cols.append(F.xxhash64(_file_below(spark, path), "_metadata.row_index").alias(row_id))
    return raw.select(cols)


def read_yellow_trips(spark: SparkSession, path: str, row_id: str | None = None) -> DataFrame:
    """Every yellow trip below ``path`` (a file or a folder of any depth)."""
    return _read(spark, path, YELLOW_TRIP_SCHEMA, row_id)


def read_rideshare_trips(spark: SparkSession, path: str, row_id: str | None = None) -> DataFrame:
    """Every ride-hail trip below ``path`` (a file or a folder of any depth)."""
    return _read(spark, path, RIDESHARE_TRIP_SCHEMA, row_id)


def read_yellow_trip_stream(spark: SparkSession, path: str) -> DataFrame:
    """Yellow trip files below the folder ``path`` as a stream, each file once, however old it is."""
    return (spark.readStream.schema(YELLOW_TRIP_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d").parquet(path))
