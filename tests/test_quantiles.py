import random
import statistics

import pytest

from fareline.operators.quantiles import exact_median


@pytest.fixture(params=["true", "false"], ids=["one range", "several ranges"], autouse=True)
def ranges(spark, request):
    """Small tables are coalesced to one range, unless that is turned off."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, request.param)
    yield
    spark.conf.unset(name)


def test_exact_median_equals_python_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("hot", 20000), ("mid", 301), ("two", 2), ("one", 1)):
        for _ in range(n):
            rows.append((g, rng.choice([None, rng.random(), round(rng.random(), 2), 0.25])))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) < 1e-12, g


def test_exact_median_matches_spark_percentile(spark):
    from pyspark.sql import functions as F
    rows = [(i % 3, float((i * 7919) % 1000) / 7.0) for i in range(5000)]
    rows += [(None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got == want


def test_weighted_rows_count_as_repeats(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 2.0, 1), ("a", 10.0, 2), ("b", 5.0, 2)],
                               "g string, v double, n long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", weight="n").collect()}
    assert got == {"a": 1.5, "b": 5.0}
