from fareline.operators import zones
from fareline.plans import jobs


def lookup(spark, rows):
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")


def test_labels_keep_text_and_skip_bad_ids(spark):
    rows = [("1", "Eastmoor", " Öster Park ", "Core"), ("2", None, "Lone", "Core"),
            ("3", "Westvale", None, "Core"), ("4", None, None, None), ("n/a", "X", "Y", None),
            ("2", "Westvale", "Other", "Core")]
    got = sorted(zones.zone_labels(lookup(spark, rows)).collect())
    assert [tuple(r) for r in got] == [(1, " Öster Park ,Eastmoor"), (2, "Lone"), (2, "Other,Westvale"),
                                       (3, "Westvale"), (4, "")]


def test_located_trips_vanish_or_multiply(spark):
    labels = zones.zone_labels(lookup(spark, [("1", "B", "A", None), ("2", "B", "C", None),
                                               ("2", "B", "D", None)]))
    trips = spark.createDataFrame([(1, 2, 9.0), (1, 3, 8.0), (2, 2, 7.0)],
                                  "PULocationID int, DOLocationID int, fare double")
    got = sorted(tuple(r) for r in zones.attach_zone_names(trips, labels).collect())
    assert got == [(7.0, "C,B", "C,B"), (7.0, "C,B", "D,B"), (7.0, "D,B", "C,B"), (7.0, "D,B", "D,B"),
                   (9.0, "A,B", "C,B"), (9.0, "A,B", "D,B")]


def test_labelling_broadcasts_the_dimension(spark, sf001):
    plan = jobs.located_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_lookup_check_reports_each_problem(spark):
    rows = [("07", "B", "A", None), ("7", "B", "A", None), ("8", "B", "A", None), ("x", "B", "Q", None),
            ("9", "B", "Z", None)]
    got = sorted(tuple(r) for r in zones.zone_lookup_problems(lookup(spark, rows)).collect())
    assert got == [("bad_id", "x", None, None, 1), ("repeated_id", "07", 7, None, 2),
                   ("shared_label", "07", 7, "A,B", 2), ("shared_label", "8", 8, "A,B", 2)]
