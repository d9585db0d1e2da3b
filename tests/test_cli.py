from fareline.__main__ import available_jobs, main
from fareline.session import scratch_path


def test_cli_lists_dataframe_jobs():
    names = available_jobs()
    assert {"clean_yellow_trips", "tips_by_hour", "sliding_zone_event_counts"} <= set(names)
    assert "run_event_store" not in names


def test_cli_writes_a_job_result(spark, odd_dir):
    out = scratch_path(spark, "test_cli") + "/rejects"
    assert main(["cleaning_rejects_by_rule", odd_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 7
