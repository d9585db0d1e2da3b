"""Jobs over a trip data folder.

A data folder holds one Parquet table per name: ``yellow_trips``,
``taxi_zones``, ``rideshare_trips`` and ``ride_messages`` (each
``<name>.parquet``, a file or a folder of files).  Every job here takes
``(spark, data_dir)``, pins the session to UTC and returns a DataFrame; jobs
that store tables or checkpoints put them in a fresh folder below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import cleaning, model, reports, zones
from fareline.operators.features import tip_features as features_of
from fareline.operators.features import trip_time_features as time_features_of
from fareline.schemas import CASH_PAYMENT, ML_COLUMNS, ML_LABEL, OUTSIDE_CITY_ZONE, UNKNOWN_ZONE
from fareline.session import scratch_path, table_path, use_utc
from fareline.sources.tables import publish_table, write_table
from fareline.sources.trips import read_rideshare_trips, read_yellow_trips
from fareline.sources.zones import read_zone_lookup

ROW_ID = "source_row_id"


# Sources ------------------------------------------------------------------

def scan_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow trip file below the trip folder, as one table."""
    use_utc(spark)
    return read_yellow_trips(spark, table_path(data_dir, "yellow_trips"))


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as text."""
    return read_zone_lookup(spark, table_path(data_dir, "taxi_zones"))


def zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-keyed 'Zone,Borough' labels from the zone lookup."""
    use_utc(spark)
    return zones.zone_labels(zone_lookup(spark, data_dir))


def zone_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows that break joins: bad ids, repeated ids, shared labels."""
    use_utc(spark)
    return zones.zone_lookup_problems(zone_lookup(spark, data_dir))


# Cleaning -----------------------------------------------------------------

def trips_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips whose pickup and dropoff dates are both in the study period."""
    return cleaning.filter_date_range(scan_yellow_trips(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips that pass the record-level validity rules."""
    return cleaning.filter_valid_trips(scan_yellow_trips(spark, data_dir))


def exclude_zone_trips(spark: SparkSession, data_dir: str,
                       zone_ids=(UNKNOWN_ZONE,)) -> DataFrame:
    """Yellow trips with neither end in ``zone_ids``."""
    return cleaning.exclude_zones(scan_yellow_trips(spark, data_dir), zone_ids)


def clean_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: study period, valid records, known zones."""
    return cleaning.clean_trips(scan_yellow_trips(spark, data_dir))


def clean_trips_by_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips numbered by ascending pickup time (``seq``).

    Copies of one trip are told apart by their source-row id, so even a
    large group of repeated rows is spread over several tasks.
    """
    use_utc(spark)
    cols = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
            "passenger_count", "trip_distance", "payment_type", "fare_amount",
            "tip_amount", "total_amount"]
    trips = read_yellow_trips(spark, table_path(data_dir, "yellow_trips"), row_id=ROW_ID)
    return cleaning.number_by_pickup_time(cleaning.clean_trips(trips), cols, tie_breaker=ROW_ID)


def cleaning_rejects_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw trips each cleaning rule rejects."""
    return cleaning.rejects_by_rule(scan_yellow_trips(spark, data_dir))


def card_payment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips paid by card."""
    return cleaning.filter_card_payments(clean_yellow_trips(spark, data_dir))


def capped_total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with total_amount below the outlier cap."""
    return cleaning.cap_total_amount(clean_yellow_trips(spark, data_dir))


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean trip: seconds since midnight, duration, amount before tip."""
    return time_features_of(clean_yellow_trips(spark, data_dir))


# Labelling ----------------------------------------------------------------

def located_trips(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean trips with zone labels in place of the ids, or the stored ``table`` of them."""
    if table:
        use_utc(spark)
        return spark.table(table)
    return zones.attach_zone_names(clean_yellow_trips(spark, data_dir),
                                   zone_labels(spark, data_dir))


def store_located_trips(spark: SparkSession, data_dir: str, out_path: str,
                        name: str | None = None) -> DataFrame:
    """Write the located table to the new folder ``out_path`` and read it back.

    ``name`` then stands for it in the catalog, in place of the run before.
    """
    write_table(located_trips(spark, data_dir), out_path)
    if name:
        publish_table(spark, name, out_path)
    return spark.read.parquet(out_path)


def locate_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelling job: the located table every report reads."""
    use_utc(spark)
    return store_located_trips(spark, data_dir, scratch_path(spark, "located_trips"))


# Reports ------------------------------------------------------------------
# Each reads the raw trips, or the stored located table that ``located`` names.

def popular_pickup_zones(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Located trips per pickup label, busiest first."""
    return reports.popular_pickup_zones(located_trips(spark, data_dir, located))


def popular_dropoff_zones(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Located trips per dropoff label, busiest first."""
    return reports.popular_dropoff_zones(located_trips(spark, data_dir, located))


def popular_routes(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Located trips per directed (pickup, dropoff) label pair, busiest first."""
    return reports.popular_routes(located_trips(spark, data_dir, located))


def top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10, located: str | None = None) -> DataFrame:
    """The ``k`` busiest pickup labels with their 1-based rank."""
    return reports.top_pickup_zones(located_trips(spark, data_dir, located), k)


def tips_by_pickup_zone(spark: SparkSession, data_dir: str, min_trips: int = 1000, located: str | None = None) -> DataFrame:
    """Card-trip tip statistics per pickup label with at least ``min_trips`` trips."""
    return reports.tips_by_pickup_zone(located_trips(spark, data_dir, located), min_trips)


def tips_by_dropoff_zone(spark: SparkSession, data_dir: str, min_trips: int = 1000, located: str | None = None) -> DataFrame:
    """Card-trip tip statistics per dropoff label with at least ``min_trips`` trips."""
    return reports.tips_by_dropoff_zone(located_trips(spark, data_dir, located), min_trips)


def tips_by_route(spark: SparkSession, data_dir: str, min_trips: int = 1000, located: str | None = None) -> DataFrame:
    """Card-trip tip statistics per directed label pair with at least ``min_trips`` trips."""
    return reports.tips_by_route(located_trips(spark, data_dir, located), min_trips)


def tips_by_hour(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Card-trip tip statistics per UTC pickup hour."""
    return reports.tips_by_hour(located_trips(spark, data_dir, located))


def tips_by_passenger_count(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Card-trip tip statistics per passenger count, ranked by mean tip."""
    return reports.tips_by_passenger_count(located_trips(spark, data_dir, located))


def tip_ratio_per_trip(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Per card trip, the tip as a fraction of the amount before the tip."""
    return reports.tip_ratio_per_trip(located_trips(spark, data_dir, located))


def tip_ratio_by_pickup_zone(spark: SparkSession, data_dir: str, min_trips: int = 1000, located: str | None = None) -> DataFrame:
    """Tip-ratio statistics per pickup label with at least ``min_trips`` trips."""
    return reports.tip_ratio_by_pickup_zone(located_trips(spark, data_dir, located), min_trips)


def tip_ratio_by_hour(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Tip-ratio statistics per UTC pickup hour."""
    return reports.tip_ratio_by_hour(located_trips(spark, data_dir, located))


def approx_median_tip_by_pickup_zone(spark: SparkSession, data_dir: str,
                                     min_trips: int = 1000, located: str | None = None) -> DataFrame:
    """Sketch median tip per pickup label (rank error at most 1/10000 of the group)."""
    return reports.approx_median_tip_by_pickup_zone(located_trips(spark, data_dir, located), min_trips)


def approx_median_tip_by_hour(spark: SparkSession, data_dir: str, located: str | None = None) -> DataFrame:
    """Sketch median tip per UTC pickup hour."""
    return reports.approx_median_tip_by_hour(located_trips(spark, data_dir, located))


def tip_median_trend(spark: SparkSession, data_dir: str, days: int = 28, located: str | None = None) -> DataFrame:
    """Median tip per pickup label over the ``days`` dates up to each date, from a stored table of daily summaries."""
    path = scratch_path(spark, "daily_tip_summaries")
    write_table(reports.daily_tip_summaries(located_trips(spark, data_dir, located)), path)
    return reports.tip_median_trend(spark.read.parquet(path), days)


def trip_report_suite(spark: SparkSession, data_dir: str, min_trips: int = 1000,
                      located: str | None = None) -> DataFrame:
    """The report job: store the located table once, derive all seven reports from it."""
    use_utc(spark)
    trips = (spark.table(located) if located
             else store_located_trips(spark, data_dir, scratch_path(spark, "report_suite")))
    return reports.report_suite(trips, min_trips)


def taxi_and_rideshare_pickups(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 9, 1),
                               last_day: dt.date = dt.date(2024, 9, 7)) -> DataFrame:
    """Pickups of yellow cabs and ride-hail cars per zone label and UTC hour, over the same days."""
    return reports.pickups_of_both(
        scan_yellow_trips(spark, data_dir), read_rideshare_trips(spark, table_path(data_dir, "rideshare_trips")),
        zone_labels(spark, data_dir), first_day, last_day)


def shareable_rides(spark: SparkSession, data_dir: str, max_gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """How many ride-hail trips per pickup zone another trip on the same route could have joined."""
    use_utc(spark)
    return reports.shareable_rides(read_rideshare_trips(spark, table_path(data_dir, "rideshare_trips")), max_gap)


# Model table --------------------------------------------------------------

def tip_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table with a stable source-row id (not stored)."""
    use_utc(spark)
    trips = read_yellow_trips(spark, table_path(data_dir, "yellow_trips"), row_id=ROW_ID)
    clean = cleaning.clean_trips(trips)
    return features_of(clean, zone_labels(spark, data_dir),
                       excluded_zones=(OUTSIDE_CITY_ZONE,), keep=(ROW_ID,))


def store_tip_features(spark: SparkSession, data_dir: str, out_path: str,
                       name: str | None = None) -> DataFrame:
    """Write the model table to the new folder ``out_path`` and read it back.

    ``name`` then stands for it in the catalog, in place of the run before.
    """
    write_table(tip_feature_rows(spark, data_dir).select(*ML_COLUMNS), out_path)
    if name:
        publish_table(spark, name, out_path)
    return spark.read.parquet(out_path)


def build_tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job: writes the model table and returns its eight columns."""
    use_utc(spark)
    table = store_tip_features(spark, data_dir, scratch_path(spark, "tip_features"))
    return table.select(*ML_COLUMNS)



def refresh_trip_tables(spark: SparkSession, data_dir: str, located: str = "located_trips",
                        features: str = "tip_features") -> DataFrame:
    """Prepare the located table and the model table, and let both names stand for the new contents.

    Reports and model jobs read the names (their ``located`` and ``features``
    arguments).  Both tables are written first, so a run that fails changes
    neither name.  Returns trips and tips per table and pickup label.
    """
    use_utc(spark)
    base = scratch_path(spark, "trip_tables")
    store_located_trips(spark, data_dir, f"{base}/located")
    store_tip_features(spark, data_dir, f"{base}/features")
    publish_table(spark, located, f"{base}/located")
    publish_table(spark, features, f"{base}/features")
    return reports.table_overview({"located": spark.table(located), "model": spark.table(features)})


# Model --------------------------------------------------------------------

SPLIT_KEY = (ROW_ID, "PULocation", "DOLocation")


def _model_table(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    return store_tip_features(spark, data_dir, f"{base}/tip_features")


def tip_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table's rows, each tagged 'train' or 'test' (about 80/20, seed 64)."""
    use_utc(spark)
    return model.train_test_split(tip_feature_rows(spark, data_dir), SPLIT_KEY).select(*ML_COLUMNS, "split")


def tip_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles and vector positions of the model table's columns."""
    use_utc(spark)
    return model.feature_roles(tip_feature_rows(spark, data_dir).select(*ML_COLUMNS))


def tip_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of each zone label in the model's categorical columns."""
    use_utc(spark)
    table = _model_table(spark, data_dir, scratch_path(spark, "tip_category_index"))
    categorical, _ = model.feature_columns(table.schema)
    return model.category_index(table, categorical)


def tip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and dense feature vector of every model-table row."""
    use_utc(spark)
    table = _model_table(spark, data_dir, scratch_path(spark, "tip_feature_vectors"))
    return model.feature_vectors(table)


def _fit_all(spark: SparkSession, data_dir: str, job: str, features: str | None = None):
    """(rows, model, its folder): the model fitted on all rows of a new or the stored model table."""
    use_utc(spark)
    base = scratch_path(spark, job)
    table = spark.table(features) if features else _model_table(spark, data_dir, base)
    fitted = model.fit(table)
    fitted.save(f"{base}/model")
    return table, fitted, f"{base}/model"


def fit_tip_model(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Fit on every model-table row, save the model, report the in-sample fit.

    ``features`` names a stored model table to read instead of making one.
    """
    table, fitted, _ = _fit_all(spark, data_dir, "fit_tip_model", features)
    metrics = model.fit_metrics(fitted.transform(table))
    return metrics.select("n_rows", F.lit(model.n_features(fitted)).cast("int").alias("n_features"),
                          "rmse", "r2")


def predict_tips(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Every model-table row scored by the model fitted on all rows."""
    table, fitted, _ = _fit_all(spark, data_dir, "predict_tips", features)
    return fitted.transform(table).select(*ML_COLUMNS, "prediction")


def estimate_cash_tips(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Estimate the tips of cash trips, which no meter records, with the saved model of card trips.

    A trip from or to a zone label that no card trip has there gets no estimate.
    """
    _, _, saved = _fit_all(spark, data_dir, "estimate_cash_tips", features)
    clean = clean_yellow_trips(spark, data_dir)
    cash = features_of(clean, zone_labels(spark, data_dir), payment=CASH_PAYMENT)
    columns = [c for c in ML_COLUMNS if c != ML_LABEL]
    return model.score(PipelineModel.load(saved), cash.select(*columns), columns)


def tip_model_residuals_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual and RMSE per pickup label of the all-rows model."""
    return model.residuals_by(predict_tips(spark, data_dir), "PULocation")


def run_training(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Split, fit on training rows, save the model, score the held-out rows.

    Returns every model-table row with its split and prediction; also writes
    the held-out metrics next to the model.
    """
    use_utc(spark)
    write_table(tip_train_test_split(spark, data_dir), f"{base}/tip_features")
    tagged = spark.read.parquet(f"{base}/tip_features")
    fitted = model.fit(tagged.where(F.col("split") == "train").drop("split"))
    fitted.save(f"{base}/model")
    scored = model.score_held_out(fitted, tagged, ML_COLUMNS)
    write_table(scored, f"{base}/scored")
    stored = spark.read.parquet(f"{base}/scored")
    write_table(model.held_out_metrics(stored), f"{base}/metrics")
    return stored


def train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model job: held-out predictions for the test rows."""
    use_utc(spark)
    return run_training(spark, data_dir, scratch_path(spark, "train_tip_model"))


def tip_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and R² of the model job, with split sizes and scored count."""
    use_utc(spark)
    base = scratch_path(spark, "tip_model_metrics")
    run_training(spark, data_dir, base)
    return spark.read.parquet(f"{base}/metrics")
