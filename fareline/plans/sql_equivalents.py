"""Plain-SQL statements of what the deterministic jobs return.

Each constant is one query over the raw tables registered as views under
their names (yellow_trips, taxi_zones, rideshare_trips, ride_messages), in the
DuckDB dialect.  The test suite runs them in DuckDB and compares the results
with the Spark jobs row for row; they document each job's semantics in a
form independent of the DataFrame code.  Jobs whose output is not fixed by
their inputs alone (random splits, fitted models, generated ids, streaming
batch boundaries) have no entry.
"""

from __future__ import annotations

# UTC views of the raw timestamps and the cleaning rules.
_CLEAN = """
clean AS (
  SELECT * FROM yellow_trips
  WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
    AND CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
    AND store_and_fwd_flag IS NOT NULL
    AND passenger_count >= 1 AND total_amount > 0 AND fare_amount > 3 AND trip_distance > 0
    AND PULocationID <> 264 AND DOLocationID <> 264
)"""

_LABELS = """
labels AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id,
         concat_ws(',', Zone, Borough) AS location
  FROM taxi_zones
  WHERE regexp_full_match(LocationID, '[+-]?[0-9]+') AND TRY_CAST(LocationID AS INTEGER) IS NOT NULL
)"""

_TRIP_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
                 "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
                 "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                 "improvement_surcharge, total_amount, congestion_surcharge, Airport_fee")

_LOCATED_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
                    "trip_distance, RatecodeID, store_and_fwd_flag, payment_type, fare_amount, "
                    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
                    "congestion_surcharge, Airport_fee")

_LOCATED = f"""
located AS (
  SELECT {', '.join('c.' + c.strip() for c in _LOCATED_COLUMNS.split(','))},
         pu.location AS PULocation, d.location AS DOLocation
  FROM clean c JOIN labels pu ON c.PULocationID = pu.location_id
               JOIN labels d ON c.DOLocationID = d.location_id
)"""

_CARD = """
card AS (SELECT * FROM located WHERE payment_type = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _tip_stats(key_sql: str, key_names: str, measure: str = "tip_amount",
               median: str = "median_tip", avg: str = "avg_tip", source: str = "card",
               having: str = "") -> str:
    return f"""
SELECT {key_sql},
       median({measure}) AS {median}, avg({measure}) AS {avg},
       count(*) AS n_trips,
       CAST(sum(CASE WHEN tip_amount = 0.0 THEN 0 ELSE 1 END) AS BIGINT) AS n_tipped,
       CAST(sum(CASE WHEN tip_amount = 0.0 THEN 0 ELSE 1 END) AS DOUBLE) / count(*) AS tipped_share
FROM {source}
GROUP BY {key_names}
{having}"""


SCAN_YELLOW_TRIPS_SQL = f"SELECT {_TRIP_COLUMNS} FROM yellow_trips"

ZONE_LABELS_SQL = _with(_LABELS) + "SELECT location_id, location FROM labels"

ZONE_LOOKUP_CHECK_SQL = """
WITH parsed AS (
  SELECT LocationID,
         CASE WHEN regexp_full_match(LocationID, '[+-]?[0-9]+')
              THEN TRY_CAST(LocationID AS INTEGER) END AS location_id,
         concat_ws(',', Zone, Borough) AS location
  FROM taxi_zones
),
ok AS (SELECT * FROM parsed WHERE location_id IS NOT NULL),
pairs AS (SELECT DISTINCT LocationID, location_id, location FROM ok),
label_ids AS (SELECT location, count(DISTINCT location_id) AS n FROM ok GROUP BY location)
SELECT 'bad_id' AS problem, LocationID AS raw_id, CAST(NULL AS INTEGER) AS location_id,
       CAST(NULL AS VARCHAR) AS location, CAST(1 AS BIGINT) AS n_rows
FROM parsed WHERE location_id IS NULL
UNION ALL
SELECT 'repeated_id', min(LocationID), location_id, CAST(NULL AS VARCHAR), count(*)
FROM ok GROUP BY location_id HAVING count(*) >= 2
UNION ALL
SELECT 'shared_label', min(p.LocationID), p.location_id, p.location, CAST(l.n AS BIGINT)
FROM pairs p JOIN label_ids l ON p.location = l.location
WHERE l.n >= 2
GROUP BY p.location_id, p.location, l.n
"""

TRIPS_IN_DATE_RANGE_SQL = f"""
SELECT {_TRIP_COLUMNS} FROM yellow_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
  AND CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
"""

VALID_TRIPS_SQL = f"""
SELECT {_TRIP_COLUMNS} FROM yellow_trips
WHERE store_and_fwd_flag IS NOT NULL AND passenger_count >= 1 AND total_amount > 0
  AND fare_amount > 3 AND trip_distance > 0
"""

EXCLUDE_ZONE_TRIPS_SQL = f"""
SELECT {_TRIP_COLUMNS} FROM yellow_trips
WHERE PULocationID NOT IN (264) AND DOLocationID NOT IN (264)
"""

CLEAN_YELLOW_TRIPS_SQL = _with(_CLEAN) + f"SELECT {_TRIP_COLUMNS} FROM clean"

CLEAN_TRIPS_BY_PICKUP_TIME_SQL = _with(_CLEAN) + """
SELECT row_number() OVER (
         ORDER BY tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS FIRST,
                  PULocationID NULLS FIRST, DOLocationID NULLS FIRST, passenger_count NULLS FIRST,
                  trip_distance NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST,
                  tip_amount NULLS FIRST, total_amount NULLS FIRST) AS seq,
       tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, payment_type, fare_amount, tip_amount, total_amount
FROM clean
"""

CLEANING_REJECTS_BY_RULE_SQL = """
WITH flags AS (
  SELECT
    coalesce(NOT (CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
              AND CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'), TRUE) AS date_range,
    store_and_fwd_flag IS NULL AS flag_missing,
    coalesce(NOT (passenger_count >= 1), TRUE) AS passengers,
    coalesce(NOT (total_amount > 0), TRUE) AS total_amount,
    coalesce(NOT (fare_amount > 3), TRUE) AS fare_amount,
    coalesce(NOT (trip_distance > 0), TRUE) AS distance,
    coalesce(NOT (PULocationID <> 264 AND DOLocationID <> 264), TRUE) AS zone_264
  FROM yellow_trips
),
n AS (SELECT count(*) AS n_rows FROM flags),
r AS (
  SELECT 'date_range' AS rule, count(*) FILTER (WHERE date_range) AS n_rejected FROM flags
  UNION ALL SELECT 'flag_missing', count(*) FILTER (WHERE flag_missing) FROM flags
  UNION ALL SELECT 'passengers', count(*) FILTER (WHERE passengers) FROM flags
  UNION ALL SELECT 'total_amount', count(*) FILTER (WHERE total_amount) FROM flags
  UNION ALL SELECT 'fare_amount', count(*) FILTER (WHERE fare_amount) FROM flags
  UNION ALL SELECT 'distance', count(*) FILTER (WHERE distance) FROM flags
  UNION ALL SELECT 'zone_264', count(*) FILTER (WHERE zone_264) FROM flags
)
SELECT rule, CAST(n_rejected AS BIGINT) AS n_rejected, n_rows,
       CAST(n_rejected AS DOUBLE) / n_rows AS rejected_share
FROM r, n
"""

CARD_PAYMENT_TRIPS_SQL = _with(_CLEAN) + f"SELECT {_TRIP_COLUMNS} FROM clean WHERE payment_type = 1"

CAPPED_TOTAL_TRIPS_SQL = _with(_CLEAN) + f"SELECT {_TRIP_COLUMNS} FROM clean WHERE total_amount < 250"

TRIP_TIME_FEATURES_SQL = _with(_CLEAN) + """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       CAST(hour(timezone('UTC', tpep_pickup_datetime)) * 3600
            + minute(timezone('UTC', tpep_pickup_datetime)) * 60
            + second(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS starting_time,
       CAST(floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6) AS BIGINT)
         AS trip_duration,
       total_amount - tip_amount AS no_tip_amount
FROM clean
"""

LOCATE_YELLOW_TRIPS_SQL = _with(_CLEAN, _LABELS, _LOCATED) + "SELECT * FROM located"

POPULAR_PICKUP_ZONES_SQL = _with(_CLEAN, _LABELS, _LOCATED) + """
SELECT PULocation, count(*) AS n_trips FROM located GROUP BY PULocation
ORDER BY n_trips DESC, PULocation
"""

POPULAR_DROPOFF_ZONES_SQL = _with(_CLEAN, _LABELS, _LOCATED) + """
SELECT DOLocation, count(*) AS n_trips FROM located GROUP BY DOLocation
ORDER BY n_trips DESC, DOLocation
"""

POPULAR_ROUTES_SQL = _with(_CLEAN, _LABELS, _LOCATED) + """
SELECT PULocation, DOLocation, count(*) AS n_trips FROM located GROUP BY PULocation, DOLocation
ORDER BY n_trips DESC, PULocation, DOLocation
"""

TOP_PICKUP_ZONES_SQL = _with(_CLEAN, _LABELS, _LOCATED) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, PULocation) AS INTEGER) AS rank,
         PULocation, count(*) AS n_trips
  FROM located GROUP BY PULocation
) WHERE rank <= 10 ORDER BY rank
"""

TIPS_BY_PICKUP_ZONE_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD) + _tip_stats(
    "PULocation", "PULocation", having="HAVING count(*) >= 1000")

TIPS_BY_DROPOFF_ZONE_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD) + _tip_stats(
    "DOLocation", "DOLocation", having="HAVING count(*) >= 1000")

TIPS_BY_ROUTE_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD) + _tip_stats(
    "PULocation, DOLocation", "PULocation, DOLocation", having="HAVING count(*) >= 1000")

TIPS_BY_HOUR_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD) + _tip_stats(
    "CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS hour", "1")

TIPS_BY_PASSENGER_COUNT_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD) + _tip_stats(
    "passenger_count", "passenger_count")

_RATIO = """
ratio AS (
  SELECT tpep_pickup_datetime, PULocation, DOLocation, tip_amount, total_amount,
         CASE WHEN total_amount - tip_amount = 0 THEN NULL
              ELSE tip_amount / (total_amount - tip_amount) END AS tip_ratio
  FROM card
)"""

TIP_RATIO_PER_TRIP_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD, _RATIO) + "SELECT * FROM ratio"

TIP_RATIO_BY_PICKUP_ZONE_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD, _RATIO) + _tip_stats(
    "PULocation", "PULocation", measure="tip_ratio", median="median_ratio", avg="avg_ratio",
    source="ratio", having="HAVING count(*) >= 1000")

TIP_RATIO_BY_HOUR_SQL = _with(_CLEAN, _LABELS, _LOCATED, _CARD, _RATIO) + _tip_stats(
    "CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS hour", "1",
    measure="tip_ratio", median="median_ratio", avg="avg_ratio", source="ratio")

_ML = """
ml AS (
  SELECT c.tip_amount, c.total_amount - c.tip_amount AS no_tip_amount,
         CAST(hour(timezone('UTC', c.tpep_pickup_datetime)) * 3600
              + minute(timezone('UTC', c.tpep_pickup_datetime)) * 60
              + second(timezone('UTC', c.tpep_pickup_datetime)) AS INTEGER) AS starting_time,
         CAST(floor(epoch_us(c.tpep_dropoff_datetime) / 1e6) - floor(epoch_us(c.tpep_pickup_datetime) / 1e6) AS BIGINT)
           AS trip_duration,
         c.trip_distance, pu.location AS PULocation, d.location AS DOLocation, c.passenger_count
  FROM clean c JOIN labels pu ON c.PULocationID = pu.location_id
               JOIN labels d ON c.DOLocationID = d.location_id
  WHERE c.PULocationID <> 265 AND c.DOLocationID <> 265 AND c.payment_type = 1
    AND c.total_amount < 250
)"""

BUILD_TIP_FEATURES_SQL = _with(_CLEAN, _LABELS, _ML) + "SELECT * FROM ml"

TIP_CATEGORY_INDEX_SQL = _with(_CLEAN, _LABELS, _ML) + """
, counts AS (
  SELECT 'PULocation' AS column_name, PULocation AS label, count(*) AS n_rows FROM ml GROUP BY 2
  UNION ALL
  SELECT 'DOLocation', DOLocation, count(*) FROM ml GROUP BY 2
)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, label) - 1 AS INTEGER)
         AS label_index,
       n_rows
FROM counts
"""

TIP_FEATURE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('tip_amount', 'label', CAST(NULL AS INTEGER)),
  ('PULocation', 'categorical', 1), ('DOLocation', 'categorical', 2),
  ('no_tip_amount', 'numeric', 3), ('starting_time', 'numeric', 4),
  ('trip_duration', 'numeric', 5), ('trip_distance', 'numeric', 6),
  ('passenger_count', 'numeric', 7)
) AS t(column_name, role, position)
"""

# Ride-hail day events ------------------------------------------------------

_DAY = """
day AS (
  SELECT * FROM rideshare_trips
  WHERE CAST(timezone('UTC', pickup_datetime) AS DATE) = DATE '2024-09-03'
    AND CAST(timezone('UTC', dropoff_datetime) AS DATE) = DATE '2024-09-03'
)"""

_EVENTS = """
events AS (
  SELECT 'pickup' AS event_type, pickup_datetime AS event_time, PULocationID AS location_id FROM day
  UNION ALL
  SELECT 'dropoff', dropoff_datetime, DOLocationID FROM day
)"""

RIDES_ON_DAY_SQL = _with(_DAY) + "SELECT * FROM day"

REPLAY_SLICES_SQL = _with(_DAY, _EVENTS) + """
SELECT event_type, event_time, location_id,
       CAST(CASE WHEN s < 72000 THEN 0 ELSE 1 + floor((s - 72000) / 30) END AS INTEGER) AS slice
FROM (SELECT *, hour(timezone('UTC', event_time)) * 3600 + minute(timezone('UTC', event_time)) * 60
                + second(timezone('UTC', event_time)) AS s FROM events)
"""

ONGOING_TRIPS_AT_CUTOFF_SQL = _with(_DAY, _EVENTS) + """
SELECT TIMESTAMPTZ '2024-09-03 20:00:00+00' AS cutoff,
       count(*) FILTER (WHERE event_type = 'pickup') AS pickups,
       count(*) FILTER (WHERE event_type = 'dropoff') AS dropoffs,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE event_type = 'pickup')
                                   - count(*) FILTER (WHERE event_type = 'dropoff') END AS ongoing_trips
FROM events WHERE event_time < TIMESTAMPTZ '2024-09-03 20:00:00+00'
"""

_DAY_WINDOWS = """
windows AS (
  SELECT to_timestamp(floor(epoch(event_time) / 60) * 60 - k * 60) AS window_start,
         location_id, event_type
  FROM events, range(0, 5) AS r(k)
  WHERE event_time IS NOT NULL
),
per_zone AS (
  SELECT window_start, location_id, event_type, count(*) AS event_count
  FROM windows GROUP BY ALL
),
counts AS (
  SELECT w.window_start, w.window_start + INTERVAL 5 MINUTE AS window_end, w.location_id,
         w.event_type, l.location, w.event_count
  FROM per_zone w JOIN (SELECT DISTINCT location_id, location FROM labels) l
    ON w.location_id = l.location_id
)"""

RIDE_EVENT_WINDOW_COUNTS_SQL = _with(_LABELS, _DAY, _EVENTS, _DAY_WINDOWS) + "SELECT * FROM counts"


def _busiest_day(event_type: str) -> str:
    return _with(_LABELS, _DAY, _EVENTS, _DAY_WINDOWS) + f"""
SELECT window_start, window_end, location_id, location, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY event_count DESC, location_id, location) AS rn
  FROM counts WHERE event_type = '{event_type}'
) WHERE rn = 1
"""


BUSIEST_PICKUP_ZONE_BY_WINDOW_FOR_DAY_SQL = _busiest_day("pickup")
BUSIEST_DROPOFF_ZONE_BY_WINDOW_FOR_DAY_SQL = _busiest_day("dropoff")

# Event topic -----------------------------------------------------------------

_DECODED = """
decoded AS (
  SELECT partition, "offset", key, timestamp,
         json_extract_string(j, '$.uuid') AS uuid,
         json_extract_string(j, '$.event_type') AS event_type,
         TRY_CAST(json_extract_string(j, '$.event_time') AS TIMESTAMPTZ) AS event_time,
         CASE WHEN json_type(j, '$.location_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.location_id') AS INTEGER) END AS location_id
  FROM (SELECT partition, "offset", decode(key) AS key, timestamp,
               CASE WHEN coalesce(json_valid(decode(value)), FALSE)
                         AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
        FROM ride_messages)
)"""

DECODE_RIDE_MESSAGES_SQL = _with(_DECODED) + "SELECT * FROM decoded"

SKIPPED_RIDE_MESSAGES_SQL = _with(_DECODED) + """
SELECT m.partition, m."offset", decode(m.key) AS key, decode(m.value) AS value, m.timestamp
FROM ride_messages m JOIN decoded d ON m.partition = d.partition AND m."offset" = d."offset"
WHERE d.uuid IS NULL
"""

RESENT_RIDE_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, count(*) AS n_copies,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM ride_messages GROUP BY key, value HAVING count(*) >= 2
"""

_STORE = """
store AS (
  SELECT key, uuid, event_type, event_time, location_id, timestamp, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY key, uuid
                                 ORDER BY timestamp DESC, "offset" DESC) AS rn
    FROM decoded WHERE uuid IS NOT NULL
  ) WHERE rn = 1
)"""

STORE_RIDE_EVENTS_SQL = _with(_DECODED, _STORE) + """
SELECT key, uuid, event_type, event_time, location_id, timestamp FROM store
"""

EVENT_STORE_BY_ZONE_SQL = _with(_DECODED, _STORE) + """
SELECT key, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'pickup') AS n_pickups,
       count(*) FILTER (WHERE event_type = 'dropoff') AS n_dropoffs
FROM store GROUP BY key
"""

UUID_KEY_CONFLICTS_SQL = _with(_DECODED, _STORE) + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY timestamp DESC, "offset" DESC) AS rn
  FROM store
)
SELECT uuid, CAST(count(*) AS INTEGER) AS n_keys,
       list_sort(list(key) FILTER (WHERE key IS NOT NULL)) AS keys,
       max(CASE WHEN rn = 1 THEN key END) AS latest_key
FROM ranked GROUP BY uuid HAVING count(*) >= 2
"""

LIVE_ZONE_BALANCE_SQL = _with(_DECODED) + """
, latest AS (
  SELECT location_id, event_type FROM decoded WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY timestamp DESC, "offset" DESC, partition DESC) = 1
)
SELECT location_id, count(*) FILTER (WHERE event_type = 'pickup') AS n_pickups,
       count(*) FILTER (WHERE event_type = 'dropoff') AS n_dropoffs, n_dropoffs - n_pickups AS balance
FROM latest WHERE event_type IN ('pickup', 'dropoff') GROUP BY location_id
"""

ONGOING_TRIPS_SQL = _with(_DECODED) + """
SELECT CAST(sum(CASE WHEN event_type = 'pickup' THEN 1 ELSE 0 END)
            - sum(CASE WHEN event_type = 'dropoff' THEN 1 ELSE 0 END) AS BIGINT) AS ongoing_trips
FROM decoded
"""

ONGOING_TRIPS_BY_MINUTE_SQL = _with(_DECODED) + """
, per_minute AS (
  SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS minute_start,
         count(*) FILTER (WHERE event_type = 'pickup') AS pickups,
         count(*) FILTER (WHERE event_type = 'dropoff') AS dropoffs
  FROM decoded
  WHERE event_time IS NOT NULL AND event_type IN ('pickup', 'dropoff')
  GROUP BY 1
)
SELECT minute_start, pickups, dropoffs,
       CAST(sum(pickups - dropoffs) OVER (ORDER BY minute_start) AS BIGINT) AS ongoing_trips
FROM per_minute
"""


def _stream_windows(size_minutes: int, slide_minutes: int, state: str = "closed") -> str:
    n = size_minutes // slide_minutes
    return f"""
watermark AS (SELECT max(event_time) - INTERVAL 5 MINUTE AS w FROM decoded),
windows AS (
  SELECT to_timestamp(floor(epoch(event_time) / {slide_minutes * 60}) * {slide_minutes * 60}
                      - k * {slide_minutes * 60}) AS window_start,
         location_id, event_type
  FROM decoded, range(0, {n}) AS r(k)
  WHERE event_time IS NOT NULL
),
per_zone AS (
  SELECT window_start, location_id, event_type, count(*) AS event_count
  FROM windows GROUP BY ALL
),
counts AS (
  SELECT w.window_start, w.window_start + INTERVAL {size_minutes} MINUTE AS window_end,
         w.location_id, w.event_type, l.location, w.event_count
  FROM per_zone w JOIN (SELECT DISTINCT location_id, location FROM labels) l
    ON w.location_id = l.location_id, watermark m
  WHERE w.window_start + INTERVAL {size_minutes} MINUTE {"<=" if state == "closed" else ">"} m.w
)"""


SLIDING_ZONE_EVENT_COUNTS_SQL = _with(_LABELS, _DECODED, _stream_windows(5, 1)) + "SELECT * FROM counts"

OPEN_ZONE_EVENT_COUNTS_SQL = _with(_LABELS, _DECODED, _stream_windows(5, 1, "open")) + "SELECT * FROM counts"

TUMBLING_ZONE_EVENT_COUNTS_SQL = _with(_LABELS, _DECODED, _stream_windows(5, 5)) + "SELECT * FROM counts"


def _busiest_stream(event_type: str) -> str:
    return _with(_LABELS, _DECODED, _stream_windows(5, 1)) + f"""
SELECT window_start, window_end, event_type, location_id, location, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY event_count DESC, location_id, location) AS rn
  FROM counts WHERE event_type = '{event_type}'
) WHERE rn = 1
"""


BUSIEST_PICKUP_ZONE_PER_WINDOW_SQL = _busiest_stream("pickup")
BUSIEST_DROPOFF_ZONE_PER_WINDOW_SQL = _busiest_stream("dropoff")

REFRESH_TRIP_TABLES_SQL = _with(_CLEAN, _LABELS, _LOCATED, _ML) + """
SELECT 'located' AS table_name, PULocation, count(*) AS n_trips, sum(tip_amount) AS total_tip
FROM located GROUP BY PULocation
UNION ALL
SELECT 'model', PULocation, count(*), sum(tip_amount) FROM ml GROUP BY PULocation
"""

TAXI_AND_RIDESHARE_PICKUPS_SQL = _with(_LABELS) + """
, pickups AS (
  SELECT PULocationID AS location_id, timezone('UTC', tpep_pickup_datetime) AS t, 1 AS yellow FROM yellow_trips
  UNION ALL
  SELECT PULocationID, timezone('UTC', pickup_datetime), 0 FROM rideshare_trips
)
SELECT location, CAST(hour(t) AS INTEGER) AS hour, CAST(sum(yellow) AS BIGINT) AS n_yellow,
       CAST(sum(1 - yellow) AS BIGINT) AS n_rideshare, sum(1 - yellow) / count(*) AS rideshare_share
FROM pickups JOIN (SELECT DISTINCT * FROM labels) USING (location_id)
WHERE CAST(t AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-09-07'
GROUP BY location, hour(t)
"""

SHAREABLE_RIDES_SQL = """
WITH rides AS (SELECT DISTINCT * FROM rideshare_trips
               WHERE PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)),
near AS (
  SELECT PULocationID,
         coalesce(pickup_datetime - lag(pickup_datetime) OVER route <= INTERVAL 5 MINUTES, false)
           OR coalesce(lead(pickup_datetime) OVER route - pickup_datetime <= INTERVAL 5 MINUTES, false) AS joined
  FROM rides WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime)
)
SELECT PULocationID, count(*) AS n_trips, count(*) FILTER (WHERE joined) AS n_shareable,
       count(*) FILTER (WHERE joined) / count(*) AS shareable_share
FROM near GROUP BY PULocationID
"""

# Job name -> the SQL that states its result.
SQL_EQUIVALENTS: dict[str, str] = {
    "scan_yellow_trips": SCAN_YELLOW_TRIPS_SQL,
    "zone_labels": ZONE_LABELS_SQL,
    "zone_lookup_check": ZONE_LOOKUP_CHECK_SQL,
    "trips_in_date_range": TRIPS_IN_DATE_RANGE_SQL,
    "valid_trips": VALID_TRIPS_SQL,
    "exclude_zone_trips": EXCLUDE_ZONE_TRIPS_SQL,
    "clean_yellow_trips": CLEAN_YELLOW_TRIPS_SQL,
    "clean_trips_by_pickup_time": CLEAN_TRIPS_BY_PICKUP_TIME_SQL,
    "cleaning_rejects_by_rule": CLEANING_REJECTS_BY_RULE_SQL,
    "card_payment_trips": CARD_PAYMENT_TRIPS_SQL,
    "capped_total_trips": CAPPED_TOTAL_TRIPS_SQL,
    "trip_time_features": TRIP_TIME_FEATURES_SQL,
    "locate_yellow_trips": LOCATE_YELLOW_TRIPS_SQL,
    "popular_pickup_zones": POPULAR_PICKUP_ZONES_SQL,
    "popular_dropoff_zones": POPULAR_DROPOFF_ZONES_SQL,
    "popular_routes": POPULAR_ROUTES_SQL,
    "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
    "tips_by_pickup_zone": TIPS_BY_PICKUP_ZONE_SQL,
    "tips_by_dropoff_zone": TIPS_BY_DROPOFF_ZONE_SQL,
    "tips_by_route": TIPS_BY_ROUTE_SQL,
    "tips_by_hour": TIPS_BY_HOUR_SQL,
    "tips_by_passenger_count": TIPS_BY_PASSENGER_COUNT_SQL,
    "tip_ratio_per_trip": TIP_RATIO_PER_TRIP_SQL,
    "tip_ratio_by_pickup_zone": TIP_RATIO_BY_PICKUP_ZONE_SQL,
    "tip_ratio_by_hour": TIP_RATIO_BY_HOUR_SQL,
    "build_tip_features": BUILD_TIP_FEATURES_SQL,
    "tip_category_index": TIP_CATEGORY_INDEX_SQL,
    "tip_feature_columns": TIP_FEATURE_COLUMNS_SQL,
    "rides_on_day": RIDES_ON_DAY_SQL,
    "replay_slices": REPLAY_SLICES_SQL,
    "ongoing_trips_at_cutoff": ONGOING_TRIPS_AT_CUTOFF_SQL,
    "ride_event_window_counts": RIDE_EVENT_WINDOW_COUNTS_SQL,
    "busiest_pickup_zone_by_window_for_day": BUSIEST_PICKUP_ZONE_BY_WINDOW_FOR_DAY_SQL,
    "busiest_dropoff_zone_by_window_for_day": BUSIEST_DROPOFF_ZONE_BY_WINDOW_FOR_DAY_SQL,
    "decode_ride_messages": DECODE_RIDE_MESSAGES_SQL,
    "skipped_ride_messages": SKIPPED_RIDE_MESSAGES_SQL,
    "resent_ride_messages": RESENT_RIDE_MESSAGES_SQL,
    "store_ride_events": STORE_RIDE_EVENTS_SQL,
    "compact_event_store": STORE_RIDE_EVENTS_SQL,
    "refresh_trip_tables": REFRESH_TRIP_TABLES_SQL,
    "shareable_rides": SHAREABLE_RIDES_SQL,
    "taxi_and_rideshare_pickups": TAXI_AND_RIDESHARE_PICKUPS_SQL,
    "event_store_by_zone": EVENT_STORE_BY_ZONE_SQL,
    "uuid_key_conflicts": UUID_KEY_CONFLICTS_SQL,
    "ongoing_trips": ONGOING_TRIPS_SQL,
    "ongoing_trips_by_minute": ONGOING_TRIPS_BY_MINUTE_SQL,
    "sliding_zone_event_counts": SLIDING_ZONE_EVENT_COUNTS_SQL,
    "open_zone_event_counts": OPEN_ZONE_EVENT_COUNTS_SQL,
    "live_zone_balance": LIVE_ZONE_BALANCE_SQL,
    "tumbling_zone_event_counts": TUMBLING_ZONE_EVENT_COUNTS_SQL,
    "busiest_pickup_zone_per_window": BUSIEST_PICKUP_ZONE_PER_WINDOW_SQL,
    "busiest_dropoff_zone_per_window": BUSIEST_DROPOFF_ZONE_PER_WINDOW_SQL,
}
