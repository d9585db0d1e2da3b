"""Model-table features: time of day, duration and the amount before the tip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import epoch_seconds, seconds_since_midnight
from fareline.operators.cleaning import (
    DROPOFF, PICKUP, cap_total_amount, exclude_zones, filter_payment,
)
from fareline.operators.zones import attach_zone_names
from fareline.schemas import CARD_PAYMENT, ML_COLUMNS, OUTSIDE_CITY_ZONE, TOTAL_AMOUNT_CAP


def with_time_features(trips: DataFrame) -> DataFrame:
    """Add starting_time (seconds since UTC midnight), trip_duration, no_tip_amount.

    trip_duration is whole epoch seconds of dropoff minus those of pickup and
    may be zero or negative; no_tip_amount is total_amount - tip_amount.
    """
    return (trips
            .withColumn("starting_time", seconds_since_midnight(PICKUP).cast("int"))
            .withColumn("trip_duration", (epoch_seconds(DROPOFF) - epoch_seconds(PICKUP)).cast("long"))
            .withColumn("no_tip_amount", F.col("total_amount") - F.col("tip_amount")))


def trip_time_features(clean: DataFrame) -> DataFrame:
    """Per clean trip: its times, zone ids and the three derived features."""
    return with_time_features(clean).select(
        PICKUP, DROPOFF, "PULocationID", "DOLocationID",
        "starting_time", "trip_duration", "no_tip_amount")


def tip_features(clean: DataFrame, labels: DataFrame, cap: float = TOTAL_AMOUNT_CAP,
                 excluded_zones=(OUTSIDE_CITY_ZONE,), keep: tuple[str, ...] = (),
                 payment: int = CARD_PAYMENT) -> DataFrame:
    """The model table: card-paid, in-city, non-outlier clean trips with labels.

    Filters run before the label joins so the broadcast joins see fewer rows.
    ``keep`` names extra columns to carry (for example a row id); ``payment``
    chooses trips paid in another way.
    """
    rows = cap_total_amount(filter_payment(exclude_zones(clean, excluded_zones), payment), cap)
    located = attach_zone_names(rows, labels)
    return with_time_features(located).select(*ML_COLUMNS, *keep)
