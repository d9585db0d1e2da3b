"""The zone lookup reader.

The lookup is published as a CSV file with a header row.  It is read as text
(no schema inference), exactly as written; ids are converted later by
``fareline.operators.zones.zone_labels``.  A Parquet copy of the lookup is
accepted too and read with every column cast to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.schemas import ZONE_LOOKUP_COLUMNS


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The lookup rows with columns LocationID, Borough, Zone, service_zone as text."""
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "csv":
        schema = T.StructType([T.StructField(c, T.StringType()) for c in ZONE_LOOKUP_COLUMNS])
        raw = (spark.read.option("header", "true").option("inferSchema", "false")
               .option("enforceSchema", "false").schema(schema).csv(path))
    else:
        raw = spark.read.parquet(path)
    present = set(raw.columns)
    return raw.select([(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
                       for c in ZONE_LOOKUP_COLUMNS])
