import datetime as dt

from pyspark.sql import Row

from fareline.operators import cleaning
from fareline.schemas import YELLOW_TRIP_SCHEMA


def trip(**kw):
    # A made-up trip record for the tests; keyword arguments override fields.
    base = dict(VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 5, 1, 10, 0),
                tpep_dropoff_datetime=dt.datetime(2024, 5, 1, 10, 20), passenger_count=1,
                trip_distance=2.0, RatecodeID=1, store_and_fwd_flag="N", PULocationID=10,
                DOLocationID=20, payment_type=1, fare_amount=12.0, extra=0.0, mta_tax=0.5,
                tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=15.5,
                congestion_surcharge=2.5, Airport_fee=0.0)
    base.update(kw)
    return Row(**base)


def frame(spark, rows):
    return spark.createDataFrame([tuple(r) for r in rows], YELLOW_TRIP_SCHEMA)


def test_date_range_is_inclusive_on_both_ends(spark):
    t = dt.datetime
    rows = [
        trip(tpep_pickup_datetime=t(2023, 12, 31, 23, 59, 59), tpep_dropoff_datetime=t(2024, 1, 1, 0, 5)),
        trip(tpep_pickup_datetime=t(2024, 1, 1, 0, 0), tpep_dropoff_datetime=t(2024, 1, 1, 0, 5)),
        trip(tpep_pickup_datetime=t(2024, 9, 30, 23, 50), tpep_dropoff_datetime=t(2024, 9, 30, 23, 59, 59)),
        trip(tpep_pickup_datetime=t(2024, 9, 30, 23, 50), tpep_dropoff_datetime=t(2024, 10, 1, 0, 0)),
        trip(tpep_pickup_datetime=t(2024, 5, 2), tpep_dropoff_datetime=t(2024, 5, 1)),
        trip(tpep_pickup_datetime=None),
    ]
    kept = cleaning.filter_date_range(frame(spark, rows)).collect()
    assert [r.tpep_pickup_datetime for r in kept] == [t(2024, 1, 1), t(2024, 9, 30, 23, 50), t(2024, 5, 2)]


def test_validity_rules_and_their_boundaries(spark):
    rows = [
        trip(),
        trip(fare_amount=3.0),
        trip(fare_amount=3.01),
        trip(store_and_fwd_flag=None),
        trip(passenger_count=0),
        trip(passenger_count=None),
        trip(total_amount=0.0),
        trip(trip_distance=0.0),
        trip(trip_distance=None),
        trip(tip_amount=-5.0),
    ]
    kept = cleaning.filter_valid_trips(frame(spark, rows)).collect()
    assert len(kept) == 3
    assert {r.fare_amount for r in kept} == {12.0, 3.01}


def test_exclude_zones_drops_either_end_and_nulls(spark):
    rows = [trip(), trip(PULocationID=264), trip(DOLocationID=264), trip(DOLocationID=265),
            trip(PULocationID=None)]
    assert cleaning.exclude_zones(frame(spark, rows)).count() == 2
    assert cleaning.exclude_zones(frame(spark, rows), (264, 265)).count() == 1


def test_cap_and_card_filters(spark):
    rows = [trip(total_amount=250.0), trip(total_amount=249.99), trip(total_amount=None),
            trip(payment_type=2), trip(payment_type=None)]
    df = frame(spark, rows)
    assert [r.total_amount for r in cleaning.cap_total_amount(df).collect()] == [249.99, 15.5, 15.5]
    assert cleaning.filter_card_payments(df).count() == 3


def test_repeated_rows_stay_repeated(spark):
    rows = [trip(), trip(), trip(fare_amount=1.0)]
    assert cleaning.clean_trips(frame(spark, rows)).count() == 2


def test_rejects_by_rule_counts_each_rule_alone(spark):
    rows = [trip(), trip(fare_amount=3.0, passenger_count=None), trip(PULocationID=None),
            trip(tpep_dropoff_datetime=dt.datetime(2024, 10, 1, 1))]
    got = {r.rule: (r.n_rejected, r.n_rows) for r in cleaning.rejects_by_rule(frame(spark, rows)).collect()}
    assert got == {"date_range": (1, 4), "flag_missing": (0, 4), "passengers": (1, 4),
                   "total_amount": (0, 4), "fare_amount": (1, 4), "distance": (0, 4),
                   "zone_264": (1, 4)}


def test_pickup_numbering_is_dense_and_ordered(spark):
    t = dt.datetime
    rows = [trip(tpep_pickup_datetime=t(2024, 5, 1, 10, m, s)) for m in (5, 1, 1, 3) for s in (0, 30)]
    rows.append(trip(tpep_pickup_datetime=t(2024, 5, 1, 10, 1, 0)))  # a tie
    out = cleaning.number_by_pickup_time(frame(spark, rows)).collect()
    assert [r.seq for r in out] == list(range(1, len(rows) + 1))
    times = [r.tpep_pickup_datetime for r in out]
    assert times == sorted(times)


def test_date_filter_reaches_the_parquet_scan(spark, sf001):
    from fareline.plans import jobs
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = jobs.clean_yellow_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "GreaterThan(fare_amount,3.0)" in plan


def test_numbering_splits_a_hot_group_of_copies(spark):
    from pyspark.sql import functions as F
    t = dt.datetime(2024, 5, 1, 10, 0)
    # Made-up rows: 4000 copies of one trip and 400 others, each with a row id.
    rows = [(i, t, 1.0) for i in range(4000)] + [(4000 + i, t + dt.timedelta(seconds=i), 2.0) for i in range(400)]
    df = spark.createDataFrame(rows, "rid long, tpep_pickup_datetime timestamp, fare double")
    # Adaptive execution would merge this small input into one partition;
    # keep the range partitions to see the copies split across them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = cleaning.number_in_order(df, ["tpep_pickup_datetime", "fare"], "seq", tie_breaker="rid")
        parts = out.where(F.col("fare") == 1.0).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    seqs = sorted(r.seq for r in out.select("seq").collect())
    assert seqs == list(range(1, len(rows) + 1))
    first = {r.rid for r in out.where("seq <= 4000").collect()}
    assert first == set(range(4000))
