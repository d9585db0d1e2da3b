import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from fareline.operators import model
from fareline.plans import jobs
from fareline.session import scratch_path


def test_feature_roles_follow_the_table_schema(spark, sf001):
    got = {r.column_name: (r.role, r.position) for r in jobs.tip_feature_columns(spark, sf001).collect()}
    assert got == {"tip_amount": ("label", None), "PULocation": ("categorical", 1),
                   "DOLocation": ("categorical", 2), "no_tip_amount": ("numeric", 3),
                   "starting_time": ("numeric", 4), "trip_duration": ("numeric", 5),
                   "trip_distance": ("numeric", 6), "passenger_count": ("numeric", 7)}


def test_split_is_repeatable_across_layouts_and_near_80_20(spark, sf001):
    a = jobs.tip_train_test_split(spark, sf001)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = jobs.tip_train_test_split(spark, sf001)
        rows_b = sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == rows_b
    n = len(rows_a)
    assert n >= 10_000
    share = sum(1 for r in rows_a if r[-1] == "train") / n
    assert abs(share - 0.8) <= 0.01


def test_vectors_follow_the_category_index(spark, sf001):
    base = scratch_path(spark, "test_vectors")
    table = jobs.store_tip_features(spark, sf001, f"{base}/t")
    index = {(r.column_name, r.label): r.label_index
             for r in model.category_index(table, ["PULocation", "DOLocation"]).collect()}
    k_pu = sum(1 for c, _ in index if c == "PULocation")
    k_do = sum(1 for c, _ in index if c == "DOLocation")
    cats, nums = model.feature_columns(table.schema)
    stages = model.feature_stages(cats, nums)
    fitted = Pipeline(stages=stages).fit(table)
    sample = (fitted.transform(table.limit(200))
              .select("PULocation", "DOLocation", "no_tip_amount", "passenger_count",
                      F.col("features")).collect())
    for r in sample:
        v = r.features.toArray()
        assert len(v) == (k_pu - 1) + (k_do - 1) + 5
        i = index[("PULocation", r.PULocation)]
        assert v[: k_pu - 1].sum() == (1.0 if i < k_pu - 1 else 0.0)
        if i < k_pu - 1:
            assert v[i] == 1.0
        assert v[-5] == r.no_tip_amount and v[-1] == r.passenger_count


def test_predictions_equal_least_squares_fitted_values(spark, sf001):
    vectors = jobs.tip_feature_vectors(spark, sf001).toPandas()
    X = np.vstack(vectors["features"].to_numpy())
    X = np.hstack([np.ones((X.shape[0], 1)), X])
    y = vectors["tip_amount"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    fitted_np = X @ beta
    pred = jobs.predict_tips(spark, sf001).toPandas()
    assert len(pred) == len(y)
    # Same rows, same order is not guaranteed: compare sorted residual sums of squares and moments.
    sse_np = float(((y - fitted_np) ** 2).sum())
    sse_spark = float(((pred["tip_amount"] - pred["prediction"]) ** 2).sum())
    assert abs(sse_np - sse_spark) <= 1e-6 * max(1.0, sse_np)
    assert np.allclose(np.sort(fitted_np), np.sort(pred["prediction"].to_numpy()), atol=1e-6)
    metrics = jobs.fit_tip_model(spark, sf001).first()
    assert metrics.n_rows == len(y)
    assert abs(metrics.rmse - np.sqrt(sse_np / len(y))) < 1e-9
    assert abs(metrics.r2 - (1 - sse_np / ((y - y.mean()) ** 2).sum())) < 1e-9


def test_held_out_scoring_and_metrics(spark, sf001):
    base = scratch_path(spark, "test_training")
    scored = jobs.run_training(spark, sf001, base)
    assert scored.where("split = 'train' AND prediction IS NOT NULL").count() == 0
    test = scored.where("split = 'test'")
    train_pu = {r[0] for r in scored.where("split = 'train'").select("PULocation").distinct().collect()}
    train_do = {r[0] for r in scored.where("split = 'train'").select("DOLocation").distinct().collect()}
    for r in test.collect():
        seen = r.PULocation in train_pu and r.DOLocation in train_do
        assert (r.prediction is not None) == seen
    m = spark.read.parquet(f"{base}/metrics").first()
    ml_rows = jobs.build_tip_features(spark, sf001).count()
    assert m.n_train + m.n_test == ml_rows
    assert m.n_scored == test.where("prediction IS NOT NULL").count()
    pdf = test.where("prediction IS NOT NULL").toPandas()
    sse = float(((pdf.tip_amount - pdf.prediction) ** 2).sum())
    assert abs(m.rmse - np.sqrt(sse / len(pdf))) < 1e-9
    assert abs(m.r2 - (1 - sse / ((pdf.tip_amount - pdf.tip_amount.mean()) ** 2).sum())) < 1e-9


def test_random_split_keeps_every_row_once(spark):
    df = spark.range(2000).selectExpr("id", "cast(id % 7 as string) AS z")
    tagged = model.train_test_split(df, ["id"], method="random")
    assert tagged.count() == 2000
    assert tagged.select("id").distinct().count() == 2000
    assert set(r.split for r in tagged.select("split").distinct().collect()) == {"train", "test"}


def test_empty_zone_label_is_a_category(spark, odd_dir):
    # The odd lookup has a zone with neither name part, whose label is ''.
    table = jobs.store_tip_features(spark, odd_dir, scratch_path(spark, "test_empty") + "/t")
    assert table.where("PULocation = '' OR DOLocation = ''").count() > 0
    scored = jobs.run_training(spark, odd_dir, scratch_path(spark, "test_empty_train"))
    empty = scored.where("split = 'test' AND (PULocation = '' OR DOLocation = '')")
    assert empty.where("prediction IS NOT NULL").count() > 0
    pred = jobs.predict_tips(spark, odd_dir)
    assert pred.where("prediction IS NULL").count() == 0
    assert pred.count() == table.count()


def test_residuals_by_zone_match_pandas(spark, odd_dir):
    pred = jobs.predict_tips(spark, odd_dir)
    base = scratch_path(spark, "test_residuals") + "/pred"
    pred.write.parquet(base)
    stored = spark.read.parquet(base)
    got = {r.PULocation: (r.n_rows, r.mean_residual, r.rmse)
           for r in model.residuals_by(stored, "PULocation").collect()}
    pdf = stored.toPandas()
    pdf["r"] = pdf.tip_amount - pdf.prediction
    grouped = pdf.groupby("PULocation")["r"]
    assert set(got) == set(grouped.groups)
    for zone, res in grouped:
        n, mean, rmse = got[zone]
        assert n == len(res)
        assert abs(mean - res.mean()) < 1e-9
        assert abs(rmse - float(np.sqrt((res ** 2).mean()))) < 1e-9


def test_copies_of_a_row_are_split_independently(spark, odd_dir):
    from pyspark.sql import functions as F
    tagged = jobs.tip_train_test_split(spark, odd_dir)
    cols = [c for c in tagged.columns if c != "split"]
    groups = (tagged.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"),
                                        F.countDistinct("split").alias("sides"))
              .where("n >= 2"))
    assert groups.count() > 0
    assert groups.where("sides = 2").count() > 0


def made_up_rows(spark, n=400, seed=3):
    """Model rows made up for the test; zone C is always left for zone Z, which nothing else reaches."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        pickup = "ABCD"[i % 4]
        rows.append((float(draw.normal(3, 1)), float(draw.uniform(5, 60)), int(draw.integers(0, 86400)),
                     int(draw.integers(60, 4000)), float(draw.uniform(0.5, 20)), pickup,
                     "Z" if pickup == "C" else "ABX"[int(draw.integers(3))], 1))
    return spark.createDataFrame(rows, "tip_amount double, no_tip_amount double, starting_time int, trip_duration long, "
                                       "trip_distance double, PULocation string, DOLocation string, passenger_count long")


def test_dependent_columns_do_not_keep_the_fit_from_least_squares(spark):
    table = made_up_rows(spark).cache()
    fitted = model.fit(table)
    scored = fitted.transform(table).toPandas()
    x = np.column_stack([np.ones(len(scored)), *(scored[c] == v for c in ("PULocation", "DOLocation") for v in sorted(set(scored[c]))),
                         scored[["no_tip_amount", "starting_time", "trip_duration", "trip_distance", "passenger_count"]]]).astype(float)
    scale = np.abs(x).max(axis=0)
    want = x / scale @ np.linalg.lstsq(x / scale, scored.tip_amount, rcond=1e-12)[0]
    assert np.abs(scored.prediction - want).max() < 1e-9
    assert model.n_features(fitted) == len(scored.features[0]) == 3 + 3 + 5
    assert len(scored.independent_features[0]) == 3 + 2 + 4


def test_test_rows_do_not_influence_the_fit(spark):
    table = made_up_rows(spark)
    tagged = table.withColumn("split", F.when(F.col("starting_time") % 5 == 0, "test").otherwise("train"))
    changed = tagged.withColumn("tip_amount", F.when(F.col("split") == "test", 1e6).otherwise(F.col("tip_amount")))
    scored = [{(r.starting_time, r.no_tip_amount): r.prediction for r in model.score_held_out(
        model.fit(t.where("split = 'train'").drop("split")), t, t.columns[1:-1]).collect()} for t in (tagged, changed)]
    assert scored[0] == scored[1] and any(v is not None for v in scored[0].values())


def test_cash_tips_match_numpy_and_unknown_zones_get_none(spark, odd_dir):
    table = jobs.build_tip_features(spark, odd_dir).toPandas()
    got = jobs.estimate_cash_tips(spark, odd_dir).toPandas()
    assert "tip_amount" not in got and len(got) > 100
    numbers = ["no_tip_amount", "starting_time", "trip_duration", "trip_distance", "passenger_count"]
    labels = {c: sorted(set(table[c])) for c in ("PULocation", "DOLocation")}

    def design(rows):
        return np.column_stack([np.ones(len(rows)), *(rows[c] == v for c in labels for v in labels[c]), rows[numbers]]).astype(float)

    known = got.PULocation.isin(labels["PULocation"]) & got.DOLocation.isin(labels["DOLocation"])
    assert (got.prediction.notna() == known).all()
    x, rows = design(table), design(got[known])
    scale = np.abs(x).max(axis=0)
    fit, _, rank, _ = np.linalg.lstsq(x / scale, table.tip_amount, rcond=1e-12)
    _, _, directions = np.linalg.svd(x / scale, full_matrices=True)
    fixed = np.abs(rows / scale @ directions[rank:].T).max(axis=1) < 1e-9  # one right value
    assert fixed.sum() > 100
    assert np.abs(got.prediction[known] - rows / scale @ fit)[fixed].max() < 1e-6
