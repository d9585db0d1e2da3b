"""Column names, schemas and the default parameters of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 19 columns of a yellow-taxi trip record, in file order.
YELLOW_TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])
YELLOW_TRIP_COLUMNS = [f.name for f in YELLOW_TRIP_SCHEMA.fields]

# The 20 columns of a high-volume ride-hail trip record, in file order.
RIDESHARE_TRIP_SCHEMA = T.StructType([
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampType()),
    T.StructField("on_scene_datetime", T.TimestampType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("wav_request_flag", T.StringType()),
])
RIDESHARE_TRIP_COLUMNS = [f.name for f in RIDESHARE_TRIP_SCHEMA.fields]

# The zone lookup as read from its CSV file: every column is text.
ZONE_LOOKUP_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

# A broker record as the Kafka source hands it to Spark.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON payload of one ride event; declared, never inferred.
EVENT_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("location_id", T.IntegerType()),
])

# Study period of the batch analytics (inclusive UTC dates).
STUDY_START = dt.date(2024, 1, 1)
STUDY_END = dt.date(2024, 9, 30)
# Zone ids with special meaning in the lookup.
UNKNOWN_ZONE = 264
OUTSIDE_CITY_ZONE = 265
CARD_PAYMENT = 1
CASH_PAYMENT = 2
# Trips at or above this total are treated as outliers by the model table.
TOTAL_AMOUNT_CAP = 250.0
# Groups below this many trips are left out of the zone tip reports.
MIN_ZONE_TRIPS = 1000

# The day the event producer replays.
REPLAY_DAY = dt.date(2024, 9, 3)
# Events before this second of the day go out as one backfill; later events
# are sent in half-minute slices.
REPLAY_CUTOFF_SECONDS = 20 * 3600
REPLAY_SLICE_SECONDS = 30

# Live window settings.
WINDOW_DURATION = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "5 minutes"
TRIGGER_INTERVAL = "1 minute"
SINK_RETRIES = 6

# Train/test split of the model job.
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 64

# The columns of the model table, in order.
ML_COLUMNS = ["tip_amount", "no_tip_amount", "starting_time", "trip_duration",
              "trip_distance", "PULocation", "DOLocation", "passenger_count"]
ML_LABEL = "tip_amount"
