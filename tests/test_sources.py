import os
import shutil
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareline.schemas import YELLOW_TRIP_COLUMNS
from fareline.session import scratch_path
from fareline.sources.tables import publish_table, write_table
from fareline.sources.trips import read_yellow_trips
from fareline.sources.zones import read_zone_lookup


def test_trip_folder_is_read_recursively_without_folder_columns(spark, odd_dir):
    src = spark.read.parquet(os.path.join(odd_dir, "yellow_trips.parquet"))
    base = scratch_path(spark, "test_recursive")
    month = F.month("tpep_pickup_datetime")
    src.where(month <= 3).write.parquet(f"{base}/year=2024/q1")
    src.where(month > 3).write.parquet(f"{base}/year=2024/later/deeper")
    src.where(month.isNull()).write.parquet(f"{base}/nulls")
    got = read_yellow_trips(spark, base)
    assert got.columns == YELLOW_TRIP_COLUMNS
    assert got.exceptAll(src.select(*YELLOW_TRIP_COLUMNS)).count() == 0
    assert src.select(*YELLOW_TRIP_COLUMNS).exceptAll(got).count() == 0


def test_equally_named_files_and_any_ending_are_read_with_distinct_ids(spark, odd_dir):
    src = spark.read.parquet(os.path.join(odd_dir, "yellow_trips.parquet")).limit(500)
    base = scratch_path(spark, "test_names")
    src.coalesce(1).write.parquet(f"{base}/one")
    part = next(f for f in os.listdir(f"{base}/one") if f.endswith(".parquet"))
    for name in ("a/part-0.parquet", "b/part-0.parquet", "c/part-00001"):
        os.makedirs(os.path.dirname(f"{base}/all/{name}"))
        shutil.copy(f"{base}/one/{part}", f"{base}/all/{name}")
    got = read_yellow_trips(spark, f"{base}/all", row_id="id")
    assert got.count() == 3 * src.count() == got.select("id").distinct().count()
    assert "Join" not in got._jdf.queryExecution().toString()


def test_zone_lookup_reads_csv_text_with_header(spark, odd_dir):
    parquet = read_zone_lookup(spark, os.path.join(odd_dir, "taxi_zones.parquet"))
    base = scratch_path(spark, "test_csv")
    path = f"{base}/taxi_zone_lookup.csv"
    os.makedirs(base, exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write('"LocationID","Borough","Zone","service_zone"\n')
        for r in parquet.collect():
            out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r) + "\n")
    csv = read_zone_lookup(spark, path)
    assert dict(csv.dtypes) == {"LocationID": "string", "Borough": "string", "Zone": "string",
                                "service_zone": "string"}
    def norm(df):
        # CSV cannot tell an empty field from a missing one; both read as null.
        return Counter(tuple(None if v in (None, "") else v for v in r) for r in df.collect())
    assert norm(csv) == norm(parquet)


def test_a_second_run_replaces_what_the_name_stands_for(spark):
    base, name = scratch_path(spark, "test_publish"), "table_of_this_test"
    for i in (1, 2):
        write_table(spark.range(i), f"{base}/{i}")
        publish_table(spark, name, f"{base}/{i}")
        assert spark.table(name).count() == i
    assert spark.read.parquet(f"{base}/1").count() == 1
    with pytest.raises(AnalysisException):
        write_table(spark.range(3), f"{base}/2")
    spark.sql(f"DROP VIEW {name}")


def test_row_ids_do_not_depend_on_where_the_folder_lies(spark, odd_dir):
    trips = spark.read.parquet(os.path.join(odd_dir, "yellow_trips.parquet")).limit(300)
    base = scratch_path(spark, "test_places")
    trips.repartition(2).write.parquet(f"{base}/here/trips")
    shutil.copytree(f"{base}/here/trips", f"{base}/a b/deeper/copy")
    ids = [{r.id for r in read_yellow_trips(spark, path, row_id="id").select("id").collect()}
           for path in (f"{base}/here/trips", f"{base}/a b/deeper/copy", f"{base}/a b/deeper/copy/")]
    assert len(ids[0]) == 300 and ids[0] == ids[1] == ids[2]
