"""Yellow-trip cleaning rules.

Each rule is a plain filter, so Catalyst merges them into one predicate and
pushes the comparisons on raw columns into the Parquet scan.  A null in a
tested column fails the comparison and drops the row, which is the intended
rule.  ``rejects_by_rule`` evaluates the same rules as flags over every raw
row in a single aggregation pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import utc_timestamp
from fareline.functions.joins import broadcast_bounded
from fareline.session import checkpoint_root
from fareline.schemas import (
    CARD_PAYMENT, STUDY_END, STUDY_START, TOTAL_AMOUNT_CAP, UNKNOWN_ZONE,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _day_bounds(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    # Comparing timestamps with day bounds is the same as comparing their UTC
    # dates with [start, end], and the scan can use it as a row-group filter.
    return utc_timestamp(start), utc_timestamp(end + dt.timedelta(days=1))


def in_date_range(ts: str, start: dt.date, end: dt.date) -> Column:
    """The UTC date of ``ts`` lies in [start, end]; null is false."""
    lo, hi = _day_bounds(start, end)
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def filter_date_range(trips: DataFrame, start: dt.date = STUDY_START,
                      end: dt.date = STUDY_END, pickup: str = PICKUP,
                      dropoff: str = DROPOFF) -> DataFrame:
    """Keep trips whose pickup and dropoff dates both lie in [start, end]."""
    return trips.where(in_date_range(pickup, start, end) & in_date_range(dropoff, start, end))


def valid_record() -> Column:
    """Record-level validity: flag present, passengers, amounts and distance."""
    return (F.col("store_and_fwd_flag").isNotNull()
            & (F.col("passenger_count") >= 1)
            & (F.col("total_amount") > 0)
            & (F.col("fare_amount") > 3)
            & (F.col("trip_distance") > 0))


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips that pass the record-level validity rules."""
    return trips.where(valid_record())


def outside_zones(zone_ids: Iterable[int]) -> Column:
    """Neither trip end is in ``zone_ids``; a null id is false."""
    ids = sorted(set(int(z) for z in zone_ids))
    return ~F.col("PULocationID").isin(ids) & ~F.col("DOLocationID").isin(ids)


def exclude_zones(trips: DataFrame, zone_ids: Iterable[int] = (UNKNOWN_ZONE,)) -> DataFrame:
    """Drop trips that start or end in any of ``zone_ids``."""
    return trips.where(outside_zones(zone_ids))


def filter_payment(trips: DataFrame, payment: int) -> DataFrame:
    """Keep trips paid in one way."""
    return trips.where(F.col("payment_type") == payment)


def filter_card_payments(trips: DataFrame) -> DataFrame:
    """Keep card-paid trips, the only ones whose tips are recorded."""
    return filter_payment(trips, CARD_PAYMENT)


def cap_total_amount(trips: DataFrame, cap: float = TOTAL_AMOUNT_CAP) -> DataFrame:
    """Drop outliers: keep trips with total_amount strictly below ``cap``."""
    return trips.where(F.col("total_amount") < cap)


def clean_trips(trips: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END,
                excluded_zones: Iterable[int] = (UNKNOWN_ZONE,)) -> DataFrame:
    """The cleaning job's rules: study period, valid record, known zones."""
    return exclude_zones(filter_valid_trips(filter_date_range(trips, start, end)), excluded_zones)


def number_in_order(rows: DataFrame, order: list[str], name: str = "seq",
                    tie_breaker: str | None = None) -> DataFrame:
    """Attach ``name``, the 1-based position of each row in ``order``.

    The first ordering column sorts with nulls last, the others with nulls
    first.  ``tie_breaker`` (a unique row id) makes the order total, so
    range partitioning can split any run of equal keys, even many copies of
    one row, across tasks.

    Plan: one range shuffle on the order, a sort inside each partition, and a
    checkpoint that fixes which partition holds which rows.  A table with one
    count per partition gives each partition's offset; a row's position is
    that offset plus its place inside the partition.  No task sees more than
    one range partition, and the result comes out in order.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(order[0]).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in order[1:]]
    if tie_breaker:
        keys.append(F.col(tie_breaker).asc())
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    placed = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    seq = F.col("_off") + (F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1
    return (placed.join(broadcast_bounded(offsets), "_pid")
            .select(seq.alias(name), *rows.columns))


def number_by_pickup_time(trips: DataFrame, columns: list[str] | None = None,
                          ts: str = PICKUP, name: str = "seq",
                          tie_breaker: str | None = None) -> DataFrame:
    """Rows in ascending ``ts`` order with ``name``, their 1-based position.

    Rows with equal times are ordered by the remaining columns (nulls first),
    then by ``tie_breaker`` when given, so the numbering is the same on every
    run.  Output order is by position: partitions hold consecutive position
    ranges in partition order, so a sort inside each partition suffices and
    no second shuffle is needed.
    """
    cols = columns or trips.columns
    extra = [tie_breaker] if tie_breaker else []
    numbered = number_in_order(trips.select(*cols, *extra), [ts] + [c for c in cols if c != ts],
                               name, tie_breaker)
    return numbered.select(name, *cols).sortWithinPartitions(name)


# The cleaning rules as named rejection tests, each judged alone on a raw row.
def rejection_flags(start: dt.date = STUDY_START, end: dt.date = STUDY_END,
                    zone: int = UNKNOWN_ZONE) -> dict[str, Column]:
    def fails(passes: Column) -> Column:
        return F.coalesce(~passes, F.lit(True))
    return {
        "date_range": fails(in_date_range(PICKUP, start, end) & in_date_range(DROPOFF, start, end)),
        "flag_missing": F.col("store_and_fwd_flag").isNull(),
        "passengers": fails(F.col("passenger_count") >= 1),
        "total_amount": fails(F.col("total_amount") > 0),
        "fare_amount": fails(F.col("fare_amount") > 3),
        "distance": fails(F.col("trip_distance") > 0),
        "zone_264": fails((F.col("PULocationID") != zone) & (F.col("DOLocationID") != zone)),
    }


def rejects_by_rule(trips: DataFrame, start: dt.date = STUDY_START,
                    end: dt.date = STUDY_END) -> DataFrame:
    """How many raw rows each cleaning rule rejects, one row per rule.

    One pass: a single global aggregate of seven conditional counts (partial
    per task, merged once), then unpivoted into rows.
    """
    flags = rejection_flags(start, end)
    sums = [F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name)
            for name, cond in flags.items()]
    totals = trips.agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    stack = ", ".join(f"'{name}', `{name}`" for name in flags)
    return (totals.selectExpr(f"stack({len(flags)}, {stack}) AS (rule, n_rejected)", "n_rows")
            .select("rule", F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
                    "n_rows",
                    F.try_divide(F.col("n_rejected").cast("double"), F.col("n_rows")).alias("rejected_share")))
