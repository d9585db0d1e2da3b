"""Every deterministic job equals its plain-SQL statement run in DuckDB.

Runs on the small table copies with nulls, repeated rows and repeated keys,
and on the smallest scale factor.
"""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark, same_rows
from fareline.plans import jobs, live, producer
from fareline.plans.sql_equivalents import SQL_EQUIVALENTS


def job(name):
    for module in (jobs, producer, live):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL_EQUIVALENTS))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    got = rows_of_spark(job(name)(spark, odd_dir))
    want = rows_of_duck(odd_duck, SQL_EQUIVALENTS[name])
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", ["clean_yellow_trips", "locate_yellow_trips", "tips_by_hour",
                                  "popular_routes", "ride_event_window_counts",
                                  "sliding_zone_event_counts", "store_ride_events"])
def test_job_matches_sql_at_small_scale(spark, data_root, name):
    d = os.path.join(data_root, "sf0.001")
    got = rows_of_spark(job(name)(spark, d))
    want = rows_of_duck(duck(d), SQL_EQUIVALENTS[name])
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", ["tips_by_pickup_zone", "tips_by_dropoff_zone", "tips_by_route",
                                  "tip_ratio_by_pickup_zone"])
def test_reports_with_a_low_threshold_match_sql(spark, odd_dir, odd_duck, name):
    # Few groups of the small tables have the usual number of trips.
    want = rows_of_duck(odd_duck, SQL_EQUIVALENTS[name].replace(">= 1000", ">= 5"))
    got = rows_of_spark(job(name)(spark, odd_dir, min_trips=5))
    assert len(want) > 10
    assert same_rows(got, want), diff(got, want)
