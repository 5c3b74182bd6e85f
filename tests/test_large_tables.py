"""Plans that keep large tables where they are."""

from opsight.jobs import telemetry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_stay_in_the_task_that_makes_them(spark, sf001):
    steps = plan(telemetry.sequence_windows(spark, sf001))
    assert steps.index("collect_list") < steps.index("Exchange")


def test_scaled_rows_reuse_the_filled_gauges_of_the_statistics(spark, sf001):
    for job in (telemetry.standardize, telemetry.client_standardize):
        assert "Window" not in plan(job(spark, sf001))


def test_ingested_readings_are_not_dealt_by_batch(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for a table too large to send
    try:
        assert "SortMergeJoin" not in plan(telemetry.telemetry_ingest(spark, sf001))
    finally:
        spark.conf.set(limit, before)
