"""Trip files that arrive one after another end up in one located table."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark, same_rows
from fareline.plans import jobs
from fareline.session import scratch_path
from fareline.streaming.deliveries import load_new_trips


@pytest.fixture(scope="module")
def parts(spark, odd_dir):
    """Folders with a part of the trips each; the last one holds only trips that cleaning drops."""
    base = scratch_path(spark, "test_deliveries")
    trips = jobs.scan_yellow_trips(spark, odd_dir)
    month = F.month("tpep_pickup_datetime")
    for name, rows in {"a": trips.where(month <= 3), "b": trips.where((month > 3) & (month <= 6)),
                       "c": trips.where(month > 6), "none": trips.where("trip_distance < 0 OR fare_amount < 0")}.items():
        rows.coalesce(2).write.parquet(f"{base}/{name}")
    return base


def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("steps", [("a", "b", "c"), ("c", "none", "a", "b"), ("abc",), ("b", "ac", "b")])
def test_any_order_of_deliveries_gives_the_located_table(spark, odd_dir, parts, steps):
    base = scratch_path(spark, "test_loads")
    labels = jobs.zone_labels(spark, odd_dir)
    for step in steps:
        for part in [step] if step == "none" else step:
            # A delivery that comes again is copied over the same files.
            shutil.copytree(f"{parts}/{part}", f"{base}/inbox/2024/{part}", dirs_exist_ok=True)
        before = files_below(f"{base}/table")
        table = load_new_trips(spark, f"{base}/inbox", labels, f"{base}/table", f"{base}/checkpoint")
        assert before.items() <= files_below(f"{base}/table").items()
    got, want = rows_of_spark(table), rows_of_spark(jobs.located_trips(spark, odd_dir))
    assert same_rows(got, want), diff(got, want)


def test_a_folder_without_trips_gives_an_empty_table(spark, odd_dir):
    base = scratch_path(spark, "test_no_trips")
    os.makedirs(f"{base}/inbox")
    table = load_new_trips(spark, f"{base}/inbox", jobs.zone_labels(spark, odd_dir), f"{base}/table", f"{base}/cp")
    assert table.count() == 0 and table.columns == jobs.located_trips(spark, odd_dir).columns
