import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from fareline.operators import reports
from fareline.plans import jobs

LOCATED = ("tpep_pickup_datetime timestamp, PULocation string, DOLocation string, "
           "payment_type long, passenger_count long, tip_amount double, total_amount double")


def located(spark, rows):
    # Rows are made-up located trips built by each test.
    return spark.createDataFrame(rows, LOCATED)


def test_tip_stats_against_plain_python(spark):
    t = dt.datetime(2024, 3, 1, 8, 15)
    tips = [0.0, 1.0, 2.5, None, -1.0, 4.0, 0.0, 3.0]
    rows = [(t, "A,X", "B,X", 1, 1, tip, 20.0) for tip in tips]
    rows += [(t, "A,X", "B,X", 2, 1, 100.0, 120.0)]  # cash trip: ignored
    got = reports.tips_by_pickup_zone(located(spark, rows), min_trips=1).collect()
    assert len(got) == 1
    r = got[0]
    present = [x for x in tips if x is not None]
    assert r.median_tip == statistics.median(present)
    assert abs(r.avg_tip - sum(present) / len(present)) < 1e-12
    assert r.n_trips == len(tips)
    assert r.n_tipped == len([x for x in tips if x != 0.0])  # null and negative count as tipped
    assert abs(r.tipped_share - r.n_tipped / r.n_trips) < 1e-12


def test_zone_threshold_and_order(spark):
    t = dt.datetime(2024, 3, 1, 8, 15)
    rows = [(t, "A", "Z", 1, 1, 1.0, 10.0)] * 3 + [(t, "B", "Z", 1, 1, 5.0, 10.0)] * 2 + \
           [(t, "C", "Z", 1, 1, 5.0, 10.0)] * 2 + [(t, "D", "Z", 1, 1, 9.0, 10.0)]
    got = [(r.PULocation, r.n_trips) for r in reports.tips_by_pickup_zone(located(spark, rows), 2).collect()]
    assert got == [("B", 2), ("C", 2), ("A", 3)]


def test_hour_report_uses_utc_hours(spark):
    rows = [(dt.datetime(2024, 3, 1, h, 59, 59), "A", "Z", 1, 1, float(h), 30.0) for h in (0, 0, 23)]
    got = {r.hour: r.n_trips for r in reports.tips_by_hour(located(spark, rows)).collect()}
    assert got == {0: 2, 23: 1}


def test_tip_ratio_nulls_on_zero_divisor(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [(t, "A", "Z", 1, 1, 2.0, 12.0), (t, "A", "Z", 1, 1, 5.0, 5.0), (t, "A", "Z", 1, 1, None, 5.0),
            (t, "A", "Z", 1, 1, -2.0, -12.0)]
    got = [r.tip_ratio for r in reports.tip_ratio_per_trip(located(spark, rows)).collect()]
    assert got[0] == 0.2 and got[1] is None and got[2] is None and abs(got[3] - 0.2) < 1e-12


def test_top_k_ranks_with_ties_by_label(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [(t, z, "Z", 1, 1, 1.0, 2.0) for z, n in (("B", 3), ("A", 3), ("C", 1), ("D", 2)) for _ in range(n)]
    got = [tuple(r) for r in reports.top_pickup_zones(located(spark, rows), k=3).collect()]
    assert got == [(1, "A", 3), (2, "B", 3), (3, "D", 2)]


def test_approx_median_is_a_member_with_bounded_rank_error(spark):
    t = dt.datetime(2024, 3, 1)
    tips = [float(i % 97) for i in range(5000)]
    rows = [(t, "A", "Z", 1, 1, x, 100.0) for x in tips]
    r = reports.approx_median_tip_by_pickup_zone(located(spark, rows), min_trips=1).collect()[0]
    s = sorted(tips)
    m = len(s)
    positions = [i + 1 for i, v in enumerate(s) if v == r.approx_median_tip]
    assert positions and min(abs(p - m / 2) for p in positions) <= 0.01 * m + 1
    assert r.n_trips == m


def test_report_suite_has_all_seven_reports(spark, sf001):
    from fareline.plans import jobs
    got = {r.report for r in jobs.trip_report_suite(spark, sf001, min_trips=1).select("report").distinct().collect()}
    assert got == {"pickups", "dropoffs", "routes", "tips_pickup", "tips_dropoff", "tips_hour",
                   "tips_passengers"}


def test_report_suite_equals_the_separate_reports(spark, odd_dir):
    from compare import diff, rows_of_spark, same_rows
    from fareline.plans import jobs

    loc = jobs.located_trips(spark, odd_dir)

    def shape(df, report, z1=None, z2=None, hour=None, pc=None, tips=True):
        def col(name, typ):
            return F.col(name) if name else F.lit(None).cast(typ)
        cols = [F.lit(report), col(z1, "string"), col(z2, "string"), col(hour, "int"), col(pc, "long")]
        cols += [F.col("median_tip"), F.col("avg_tip")] if tips else [F.lit(None).cast("double")] * 2
        cols += [F.col("n_trips")]
        cols += ([F.col("n_tipped"), F.col("tipped_share")] if tips
                 else [F.lit(None).cast("long"), F.lit(None).cast("double")])
        return df.select(*cols)

    parts = [shape(reports.popular_pickup_zones(loc), "pickups", "PULocation", tips=False),
             shape(reports.popular_dropoff_zones(loc), "dropoffs", "DOLocation", tips=False),
             shape(reports.popular_routes(loc), "routes", "PULocation", "DOLocation", tips=False),
             shape(reports.tips_by_pickup_zone(loc, 10), "tips_pickup", "PULocation"),
             shape(reports.tips_by_dropoff_zone(loc, 10), "tips_dropoff", "DOLocation"),
             shape(reports.tips_by_hour(loc), "tips_hour", hour="hour"),
             shape(reports.tips_by_passenger_count(loc), "tips_passengers", pc="passenger_count")]
    want = parts[0]
    for p in parts[1:]:
        want = want.unionAll(p)
    got, exp = rows_of_spark(reports.report_suite(loc, 10)), rows_of_spark(want)
    assert same_rows(got, exp), diff(got, exp)


def test_approx_median_by_hour_respects_the_rank_bound_on_odd_rows(spark, odd_dir):
    from collections import defaultdict

    from fareline.plans import jobs
    loc = jobs.located_trips(spark, odd_dir).where("payment_type = 1")
    tips = defaultdict(list)
    counts = defaultdict(int)
    for r in loc.select(F.hour("tpep_pickup_datetime").alias("h"), "tip_amount").collect():
        counts[r.h] += 1
        if r.tip_amount is not None:
            tips[r.h].append(r.tip_amount)
    got = jobs.approx_median_tip_by_hour(spark, odd_dir).collect()
    assert {r.hour for r in got} == set(counts)
    for r in got:
        s = sorted(tips[r.hour])
        m = len(s)
        assert r.n_trips == counts[r.hour]
        positions = [i + 1 for i, v in enumerate(s) if v == r.approx_median_tip]
        assert positions and min(abs(p - m / 2) for p in positions) <= 0.01 * m + 1


def test_stored_tables_are_replaced_and_read_by_reports_and_model_jobs(spark, odd_dir, data_root):
    names = {"located": "located_of_this_test", "features": "features_of_this_test"}
    small = os.path.join(data_root, "sf0.001")
    jobs.refresh_trip_tables(spark, small, **names)
    jobs.refresh_trip_tables(spark, odd_dir, **names)
    stored, want = spark.table(names["located"]), jobs.located_trips(spark, odd_dir)
    assert stored.columns == want.columns and stored.count() == want.count()
    assert stored.exceptAll(want).count() == 0
    report = jobs.popular_routes(spark, "no folder", located=names["located"])
    assert report.collect() == jobs.popular_routes(spark, odd_dir).collect()
    n = jobs.fit_tip_model(spark, "no folder", features=names["features"]).first().n_rows
    assert n == jobs.build_tip_features(spark, odd_dir).count() == spark.table(names["features"]).count()


def test_rides_on_both_sides_of_midnight_are_shareable_up_to_the_gap(spark):
    # Made-up rides: two around midnight, one exactly and one just over five minutes from another, and a copy.
    t = dt.datetime
    rows = [(1, 2, t(2024, 9, 1, 23, 58)), (1, 2, t(2024, 9, 2, 0, 1)), (3, 2, t(2024, 9, 2, 8, 0)), (3, 2, t(2024, 9, 2, 8, 5)),
            (4, 2, t(2024, 9, 2, 8, 0)), (4, 2, t(2024, 9, 2, 8, 5, 0, 1)), (5, 2, t(2024, 9, 2)), (5, 2, t(2024, 9, 2)),
            (1, 264, t(2024, 9, 2)), (1, 3, t(2024, 9, 2))]
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, pickup_datetime timestamp")
    got = {r.PULocationID: (r.n_trips, r.n_shareable) for r in reports.shareable_rides(df).collect()}
    assert got == {1: (3, 2), 3: (2, 2), 4: (2, 0), 5: (1, 0)}
    wide = {r.PULocationID: r.n_shareable for r in reports.shareable_rides(df, dt.timedelta(days=2)).collect()}
    assert wide == {1: 2, 3: 2, 4: 2, 5: 0}


@pytest.mark.parametrize("days", [1, 28, 400])
def test_tip_trend_medians_keep_their_rank_in_every_range(spark, odd_dir, days):
    trips = jobs.located_trips(spark, odd_dir).where("payment_type = 1").select(
        "PULocation", F.to_date("tpep_pickup_datetime").alias("day"), "tip_amount").toPandas()
    rows = jobs.tip_median_trend(spark, odd_dir, days).collect()
    assert len(rows) == len(trips[["PULocation", "day"]].drop_duplicates()) > 100
    by_zone = dict(list(trips.groupby("PULocation")))
    for r in rows:
        zone = by_zone[r.PULocation]
        tips = zone.tip_amount[(zone.day <= r.day) & (zone.day > r.day - dt.timedelta(days=days))]
        assert r.n_trips == len(tips)
        below, upto = (tips < r.approx_median_tip).sum() + 1, (tips <= r.approx_median_tip).sum()
        assert upto >= below and below - len(tips) / 2 <= 0.01 * len(tips) + 1 and len(tips) / 2 - upto <= 0.01 * len(tips) + 1


def test_merged_tip_summaries_stay_exact_enough_and_skip_missing_tips(spark):
    # Made-up trips: many different tips a day, and one day without any tip.
    trips = spark.range(200_000).select(
        F.lit("Z").alias("PULocation"), F.lit(1).cast("long").alias("payment_type"),
        F.expr("timestamp'2024-01-01' + make_interval(0, 0, 0, cast(id % 20 as int))").alias("tpep_pickup_datetime"),
        F.when(F.col("id") % 20 > 0, F.col("id").cast("double")).alias("tip_amount"))
    rows = reports.tip_median_trend(reports.daily_tip_summaries(trips), 20).orderBy("day").collect()
    assert rows[0].approx_median_tip is None and rows[0].n_trips == 10_000
    for r in rows[1:]:
        assert abs(r.approx_median_tip - 100_000) <= 2_000
