"""Popularity and tipping reports over located trips.

Every report is one hash aggregate: Spark aggregates partially inside each
task (map-side combine) and shuffles only one partial row per group and task,
so the hot airport zone does not concentrate raw rows in one task.  The exact
median of tip amounts (``percentile``) keeps a map of distinct values per
group; amounts are cents with a bounded number of distinct values, so that map
stays small.  The tip ratio is continuous: its median is computed from ranges
of values, over which a large group is spread (:mod:`fareline.operators.quantiles`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import is_tipped, tip_ratio
from fareline.functions.joins import broadcast_bounded
from fareline.operators.cleaning import PICKUP, filter_card_payments, in_date_range, outside_zones
from fareline.operators.quantiles import median_of_ranges, value_ranges
from fareline.schemas import MIN_ZONE_TRIPS, OUTSIDE_CITY_ZONE, UNKNOWN_ZONE

# Relative rank error of the approximate median: 1 / accuracy of the sketch.
APPROX_MEDIAN_ACCURACY = 10_000
# Size parameter of the tip summaries.  The rank of a median read from them, merged
# or not, is off by about 0.25 % of the tips at most (in 99 of 100 cases).
TIP_SUMMARY_SIZE = 2000


def popular(located: DataFrame, keys: Sequence[str], count_name: str = "n_trips") -> DataFrame:
    """Trips per group of ``keys``, largest first, ties by the keys ascending."""
    keys = list(keys)
    return (located.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), *[F.asc(k) for k in keys]))


def popular_pickup_zones(located: DataFrame) -> DataFrame:
    return popular(located, ["PULocation"])


def popular_dropoff_zones(located: DataFrame) -> DataFrame:
    return popular(located, ["DOLocation"])


def popular_routes(located: DataFrame) -> DataFrame:
    return popular(located, ["PULocation", "DOLocation"])


def top_k(report: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``report`` in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (``TakeOrderedAndProject``); the rank window then runs over k rows only.
    """
    head = report.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return (head.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .select(rank_name, *report.columns).orderBy(rank_name))


def top_pickup_zones(located: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup labels with their rank."""
    return top_k(popular_pickup_zones(located), k,
                 [F.desc("n_trips"), F.asc("PULocation")])


def tip_stats(card_trips: DataFrame, keys: Sequence[Column | str], measure: str = "tip_amount",
              median_name: str = "median_tip", avg_name: str = "avg_tip",
              median_method: str = "percentile") -> DataFrame:
    """Exact median and mean of ``measure``, trip count, tipped count and share.

    Median and mean skip nulls; the trip count counts every row.  A trip is
    tipped unless its tip_amount is exactly zero.  ``median_method`` picks
    Spark's one-pass ``percentile`` (per-group state = the group's distinct
    values; right for cent amounts) or ``distributed``: rows are first reduced
    to (group, value) counts, stored once in the checkpoint folder, and both
    the plain measures and the median are derived from them.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    base = card_trips.select(*key_cols, F.col(measure).alias("_measure"),
                             F.col("tip_amount").alias("_tip"))
    names = base.columns[:len(key_cols)]
    if median_method == "percentile":
        stats = base.groupBy(*names).agg(
            F.median("_measure").alias(median_name),
            F.avg("_measure").alias(avg_name),
            F.count(F.lit(1)).alias("n_trips"),
            F.sum(is_tipped("_tip")).cast("long").alias("n_tipped"))
    else:
        pairs = value_ranges(
            base.groupBy(*names, "_measure")
            .agg(F.count(F.lit(1)).alias("_c"), F.sum(is_tipped("_tip")).alias("_t")),
            names, "_measure")
        present = F.col("_measure").isNotNull()
        stats = pairs.groupBy(*names).agg(
            F.try_divide(F.sum(F.col("_measure") * F.col("_c")),
                         F.sum(F.when(present, F.col("_c")))).alias(avg_name),
            F.sum("_c").cast("long").alias("n_trips"),
            F.sum("_t").cast("long").alias("n_tipped"))
        med = median_of_ranges(pairs, names, "_measure", "_c", median_name)
        med = med.select(*[F.col(n).alias(f"_mk_{i}") for i, n in enumerate(names)], median_name)
        cond = [stats[n].eqNullSafe(med[f"_mk_{i}"]) for i, n in enumerate(names)]
        stats = stats.join(med, cond, "left").drop(*[f"_mk_{i}" for i in range(len(names))])
    return (stats.withColumn("tipped_share", F.col("n_tipped") / F.col("n_trips"))
            .select(*names, median_name, avg_name, "n_trips", "n_tipped", "tipped_share"))


def _ranked(stats: DataFrame, by: str, keys: Sequence[str]) -> DataFrame:
    return stats.orderBy(F.desc_nulls_last(by), *[F.asc(k) for k in keys])


def tips_by_zone(located: DataFrame, zone: str, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    """Tip statistics of card trips per zone label with at least ``min_trips`` trips."""
    stats = tip_stats(filter_card_payments(located), [zone])
    return _ranked(stats.where(F.col("n_trips") >= min_trips), "median_tip", [zone])


def tips_by_pickup_zone(located: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    return tips_by_zone(located, "PULocation", min_trips)


def tips_by_dropoff_zone(located: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    return tips_by_zone(located, "DOLocation", min_trips)


def tips_by_route(located: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    stats = tip_stats(filter_card_payments(located), ["PULocation", "DOLocation"])
    return _ranked(stats.where(F.col("n_trips") >= min_trips), "median_tip",
                   ["PULocation", "DOLocation"])


def tips_by_hour(located: DataFrame) -> DataFrame:
    """Tip statistics of card trips per UTC pickup hour, no threshold."""
    stats = tip_stats(filter_card_payments(located), [F.hour(PICKUP).alias("hour")])
    return _ranked(stats, "median_tip", ["hour"])


def tips_by_passenger_count(located: DataFrame) -> DataFrame:
    """Tip statistics of card trips per passenger count, ranked by mean tip."""
    stats = tip_stats(filter_card_payments(located), ["passenger_count"])
    return _ranked(stats, "avg_tip", ["passenger_count"])


def tip_ratio_per_trip(located: DataFrame) -> DataFrame:
    """Per card trip, tip / (total - tip) as ``tip_ratio``; null on a zero divisor."""
    return (filter_card_payments(located)
            .select(PICKUP, "PULocation", "DOLocation", "tip_amount", "total_amount",
                    tip_ratio("tip_amount", "total_amount").alias("tip_ratio")))


def tip_ratio_stats(per_trip: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Tip-ratio statistics; the ratio is continuous, so its median is distributed."""
    return tip_stats(per_trip, keys, measure="tip_ratio", median_name="median_ratio",
                     avg_name="avg_ratio", median_method="distributed")


def tip_ratio_by_pickup_zone(located: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    stats = tip_ratio_stats(tip_ratio_per_trip(located), ["PULocation"])
    return _ranked(stats.where(F.col("n_trips") >= min_trips), "median_ratio", ["PULocation"])


def tip_ratio_by_hour(located: DataFrame) -> DataFrame:
    stats = tip_ratio_stats(tip_ratio_per_trip(located), [F.hour(PICKUP).alias("hour")])
    return _ranked(stats, "median_ratio", ["hour"])


def approx_median_tip(located: DataFrame, keys: Sequence[Column | str],
                      accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median tip per group from a mergeable quantile sketch.

    ``percentile_approx`` returns a value present in the group with rank error
    at most ``m / accuracy``; its buffer per group is bounded by the accuracy,
    whatever the group size.
    """
    return (filter_card_payments(located).groupBy(*keys)
            .agg(F.percentile_approx("tip_amount", 0.5, accuracy).alias("approx_median_tip"),
                 F.count(F.lit(1)).alias("n_trips")))


def approx_median_tip_by_pickup_zone(located: DataFrame, min_trips: int = MIN_ZONE_TRIPS,
                                     accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    stats = approx_median_tip(located, ["PULocation"], accuracy)
    return _ranked(stats.where(F.col("n_trips") >= min_trips), "approx_median_tip", ["PULocation"])


def approx_median_tip_by_hour(located: DataFrame,
                              accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    stats = approx_median_tip(located, [F.hour(PICKUP).alias("hour")], accuracy)
    return _ranked(stats, "approx_median_tip", ["hour"])


SUITE_COLUMNS = ["report", "zone1", "zone2", "hour", "passenger_count", "median_tip",
                 "avg_tip", "n_trips", "n_tipped", "tipped_share"]


def report_suite(located: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    """All seven reports in one long table tagged by ``report``.

    Two aggregations with grouping sets instead of seven: one over all trips
    for the pickup, dropoff and route counts, one over card trips for the
    four tip reports.  Each reads ``located`` once (column-pruned) and
    aggregates every grouping set in the same partial/final hash aggregate;
    ``grouping_id`` tells the sets apart.
    """
    counts = (located.groupingSets([["PULocation"], ["DOLocation"], ["PULocation", "DOLocation"]],
                                   "PULocation", "DOLocation")
              .agg(F.count(F.lit(1)).alias("n_trips"), F.grouping_id().alias("_gid")))
    # grouping_id bits (PULocation, DOLocation): 1 = only pickup kept, 2 = only dropoff kept.
    count_rows = counts.select(
        F.when(F.col("_gid") == 1, "pickups").when(F.col("_gid") == 2, "dropoffs")
         .otherwise("routes").alias("report"),
        F.when(F.col("_gid") == 2, F.col("DOLocation")).otherwise(F.col("PULocation")).alias("zone1"),
        F.when(F.col("_gid") == 0, F.col("DOLocation")).alias("zone2"),
        F.lit(None).cast("int").alias("hour"), F.lit(None).cast("long").alias("passenger_count"),
        F.lit(None).cast("double").alias("median_tip"), F.lit(None).cast("double").alias("avg_tip"),
        "n_trips", F.lit(None).cast("long").alias("n_tipped"),
        F.lit(None).cast("double").alias("tipped_share"))

    card = filter_card_payments(located).select(
        "PULocation", "DOLocation", F.hour(PICKUP).alias("hour"), "passenger_count", "tip_amount")
    keys = ["PULocation", "DOLocation", "hour", "passenger_count"]
    tips = (card.groupingSets([[k] for k in keys], *keys)
            .agg(F.median("tip_amount").alias("median_tip"), F.avg("tip_amount").alias("avg_tip"),
                 F.count(F.lit(1)).alias("n_trips"),
                 F.sum(is_tipped("tip_amount")).cast("long").alias("n_tipped"),
                 F.grouping_id().alias("_gid")))
    # grouping_id bits over (PULocation, DOLocation, hour, passenger_count):
    # the kept column has bit 0, all others 1.
    tags = {7: ("tips_pickup", "PULocation"), 11: ("tips_dropoff", "DOLocation"),
            13: ("tips_hour", None), 14: ("tips_passengers", None)}
    report = F.lit(None).cast("string")
    zone1 = F.lit(None).cast("string")
    for gid, (name, zone) in tags.items():
        report = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(report)
        if zone:
            zone1 = F.when(F.col("_gid") == gid, F.col(zone)).otherwise(zone1)
    zone_set = F.col("_gid").isin(7, 11)
    tip_rows = (tips.where(~zone_set | (F.col("n_trips") >= min_trips))
                .select(report.alias("report"), zone1.alias("zone1"),
                        F.lit(None).cast("string").alias("zone2"),
                        F.when(F.col("_gid") == 13, F.col("hour")).alias("hour"),
                        F.when(F.col("_gid") == 14, F.col("passenger_count")).alias("passenger_count"),
                        "median_tip", "avg_tip", "n_trips", "n_tipped",
                        (F.col("n_tipped") / F.col("n_trips")).alias("tipped_share")))
    return count_rows.unionByName(tip_rows).select(*SUITE_COLUMNS)


def daily_tip_summaries(located: DataFrame) -> DataFrame:
    """Card trips per pickup label and UTC date, with a mergeable sketch of their tips.

    A sketch keeps a few thousand tips at most, so the table grows with zones and
    dates and not with trips.
    """
    return (filter_card_payments(located).groupBy("PULocation", F.to_date(PICKUP).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.kll_sketch_agg_double("tip_amount", F.lit(TIP_SUMMARY_SIZE)).alias("tips")))


def tip_median_trend(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Approximate median tip and number of trips over the last ``days`` dates, per label and date with trips.

    Only the summaries are read: those of the dates in a range are merged.
    """
    last_days = Window.partitionBy("PULocation").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = summaries.select(
        "PULocation", "day", F.sum("n_trips").over(last_days).alias("n_trips"),
        F.kll_merge_agg_double("tips", F.lit(TIP_SUMMARY_SIZE)).over(last_days).alias("tips"))
    median = F.when(F.kll_sketch_get_n_double("tips") > 0, F.kll_sketch_get_quantile_double("tips", F.lit(0.5)))
    return merged.select("PULocation", "day", median.alias("approx_median_tip"), "n_trips")


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Trips and summed tips per table name and pickup label."""
    parts = [df.groupBy("PULocation").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("tip_amount").alias("total_tip"))
             .select(F.lit(name).alias("table_name"), "PULocation", "n_trips", "total_tip") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def pickups_of_both(yellow: DataFrame, rideshare: DataFrame, labels: DataFrame,
                    first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Yellow-cab and ride-hail pickups per zone label and UTC hour, from ``first_day`` to ``last_day``.

    Each side is counted per zone id and hour before labels are joined, so no
    trip is shuffled.  A zone or hour with only one kind of trip has 0 of the other.
    """
    def counted(trips: DataFrame, pickup: str, yellow_trip: int) -> DataFrame:
        n = F.count(F.lit(1))
        return (trips.where(in_date_range(pickup, first_day, last_day))
                .groupBy(F.col("PULocationID").alias("location_id"), F.hour(pickup).alias("hour"))
                .agg((n * yellow_trip).alias("n_yellow"), (n * (1 - yellow_trip)).alias("n_rideshare")))

    both = counted(yellow, "tpep_pickup_datetime", 1).unionByName(counted(rideshare, "pickup_datetime", 0))
    zones = broadcast_bounded(labels.select("location_id", "location").distinct())
    return (both.join(zones, "location_id").groupBy("location", "hour")
            .agg(F.sum("n_yellow").alias("n_yellow"), F.sum("n_rideshare").alias("n_rideshare"))
            .withColumn("rideshare_share", F.col("n_rideshare") / (F.col("n_yellow") + F.col("n_rideshare"))))


def shareable_rides(rides: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=5),
                    excluded_zones: Sequence[int] = (UNKNOWN_ZONE, OUTSIDE_CITY_ZONE)) -> DataFrame:
    """Per pickup zone, the rides that another one on the same route within ``max_gap`` could have joined.

    Equal rows are one ride.  Neighbours in time are looked for within a route and
    a stretch of a day; rides near its border also stand in the next stretch, so a
    busy route is spread over its days and midnight is no border.
    """
    gap = int(max_gap / dt.timedelta(microseconds=1))
    width = max(gap, 86_400_000_000)

    def stretch(t: Column) -> Column:
        return F.floor(t / width)

    at = F.unix_micros("pickup_datetime")
    found = (rides.distinct().where(outside_zones(excluded_zones)).select("PULocationID", "DOLocationID", at.alias("at"))
             .withColumn("stretch", F.explode(F.array_distinct(F.array(
                 stretch(F.col("at") - gap), stretch(F.col("at")), stretch(F.col("at") + gap))))))
    near = Window.partitionBy("PULocationID", "DOLocationID", "stretch").orderBy("at")
    joined = F.coalesce(F.col("at") - F.lag("at").over(near) <= gap, F.lit(False)) | F.coalesce(
        F.lead("at").over(near) - F.col("at") <= gap, F.lit(False))
    return (found.withColumn("joined", joined).where(F.col("stretch") == stretch(F.col("at")))
            .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n_trips"), F.count(F.when(F.col("joined"), 1)).alias("n_shareable"))
            .withColumn("shareable_share", F.col("n_shareable") / F.col("n_trips")))
