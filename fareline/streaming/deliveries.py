"""Keep the located trip table up to date as new trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.cleaning import clean_trips
from fareline.operators.zones import attach_zone_names
from fareline.sources.trips import read_yellow_trip_stream
from fareline.streaming.runner import CATCH_UP, run


def load_new_trips(spark: SparkSession, folder: str, labels: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Clean and label the trip files that are new below ``folder``, add them to ``table``, and read it.

    The checkpoint remembers each loaded file by its path, so a file counts once
    even if it is delivered again, and trips loaded before are neither read nor
    rewritten.  The table's own log names the files of finished loads: readers
    see all trips of a load or none, and a load that broke off is finished by
    the next call.  Files must be complete when they appear (write them
    elsewhere and move them in).
    """
    located = attach_zone_names(clean_trips(read_yellow_trip_stream(spark, folder)), labels)
    run(located.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(**CATCH_UP).start())
    return spark.read.schema(located.schema).parquet(table)
