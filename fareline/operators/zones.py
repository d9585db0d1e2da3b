"""Zone lookup operators: the label dimension, its checks, and trip labelling.

The lookup is a fixed-size table (one row per taxi zone, a few hundred rows),
so the label dimension is joined by broadcast: the trips are never shuffled
for labelling.  ``broadcast_bounded`` checks that bound before hinting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import zone_label
from fareline.functions.joins import broadcast_bounded

def zone_labels(lookup: DataFrame) -> DataFrame:
    """(location_id int, location 'Zone,Borough') per lookup row with an integer id.

    Ids that are not integers (such as 'n/a') give no row; text is kept
    exactly; a repeated id gives one row per lookup row.
    """
    text = F.col("LocationID")
    is_int = text.rlike(r"^[+-]?[0-9]+$")
    return (lookup.where(is_int)
            .select(F.expr("try_cast(LocationID AS INT)").alias("location_id"),
                    zone_label("Zone", "Borough").alias("location"))
            .where(F.col("location_id").isNotNull()))


def attach_zone_names(trips: DataFrame, labels: DataFrame,
                      pickup: str = "PULocationID", dropoff: str = "DOLocationID",
                      pickup_label: str = "PULocation", dropoff_label: str = "DOLocation",
                      broadcast: bool = True) -> DataFrame:
    """Replace both zone ids with their labels through two inner joins.

    A trip whose zone is not in the lookup vanishes; a zone listed twice
    multiplies the trip.  The label dimension is broadcast (after a size
    check), so the trip side is never shuffled.
    """
    dim = broadcast_bounded(labels) if broadcast else labels
    pu = dim.select(F.col("location_id").alias("_pu_id"), F.col("location").alias(pickup_label))
    do = dim.select(F.col("location_id").alias("_do_id"), F.col("location").alias(dropoff_label))
    rest = [c for c in trips.columns if c not in (pickup, dropoff)]
    return (trips.join(pu, trips[pickup] == pu["_pu_id"])
            .join(do, F.col(dropoff) == do["_do_id"])
            .select(*rest, pickup_label, dropoff_label))


def zone_lookup_problems(lookup: DataFrame) -> DataFrame:
    """Lookup rows that break joins: bad ids, repeated ids, shared labels.

    Columns: problem, raw_id, location_id, location, n_rows.
    """
    text = F.col("LocationID")
    is_int = text.rlike(r"^[+-]?[0-9]+$")
    parsed = lookup.select(
        "LocationID",
        F.when(is_int, F.expr("try_cast(LocationID AS INT)")).alias("location_id"),
        zone_label("Zone", "Borough").alias("location"))

    bad = (parsed.where(F.col("location_id").isNull())
           .select(F.lit("bad_id").alias("problem"), F.col("LocationID").alias("raw_id"),
                   F.lit(None).cast("int").alias("location_id"),
                   F.lit(None).cast("string").alias("location"),
                   F.lit(1).cast("long").alias("n_rows")))

    ok = parsed.where(F.col("location_id").isNotNull())
    repeated = (ok.groupBy("location_id")
                .agg(F.min("LocationID").alias("raw_id"), F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") >= 2)
                .select(F.lit("repeated_id").alias("problem"), "raw_id", "location_id",
                        F.lit(None).cast("string").alias("location"), "n_rows"))

    pairs = ok.select("LocationID", "location_id", "location").distinct()
    ids_per_label = Window.partitionBy("location")
    shared = (pairs
              .withColumn("n_rows", F.size(F.collect_set("location_id").over(ids_per_label)).cast("long"))
              .where(F.col("n_rows") >= 2)
              .groupBy("location_id", "location", "n_rows")
              .agg(F.min("LocationID").alias("raw_id"))
              .select(F.lit("shared_label").alias("problem"), "raw_id", "location_id",
                      "location", "n_rows"))
    return bad.unionByName(repeated).unionByName(shared)
