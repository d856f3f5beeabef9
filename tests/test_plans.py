"""The physical plans have the shape the design relies on."""

import pytest

from hearthcast import jobs
from hearthcast.operators import features as feat
from hearthcast.operators import ingest
from hearthcast.operators.timeseries import hourly_mean
from hearthcast.plans import features as plan
from hearthcast.sources.tables import Landing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_udf(spark, sf001):
    text = _plan(jobs.feature_table(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_moving_averages_share_one_window(spark, sf001):
    inputs = plan.export_inputs(Landing(spark, sf001))
    grid = feat.daily_ranges(feat.daily_grid(feat.daily_rollup(plan.joined_from(inputs), inputs.zones)))
    smoothed = feat.with_moving_averages(grid)
    optimized = smoothed._jdf.queryExecution().optimizedPlan().toString()
    top = optimized.split("\n")
    window_lines = [line for line in top if line.lstrip(" :+-").startswith("Window [")
                    and "_MA3" in line]
    assert len(window_lines) == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = _plan(jobs.entity_range_filter(spark, sf001))
    assert "ReadSchema" in text
    text = _plan(jobs.sensor_readings(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in text or "EqualTo(status,200)" in text
    text = _plan(jobs.weather_hours(spark, sf001))
    meta_scans = [line for line in text.split("\n") if "ReadSchema: struct<response_id:bigint,site_id:bigint,kind"
                  in line and "body" not in line]
    assert meta_scans, "latest-fetch ranking should read metadata columns only"


@pytest.mark.parametrize("job", ["route_sensors", "export_readings", "hourly_mean"])
def test_a_hot_sensor_is_split_when_nothing_can_be_broadcast(spark, job):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    states = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id % 50) as site_id", "concat('sensor.', site_id) as entity_id", "cast(id % 30 as string) as state",
        "concat('2025-03-20T10:00:00.', lpad(id, 6, '0'), '+00:00') as last_changed", "last_changed as last_updated",
        "'{}' as attributes", "timestamp'2025-03-21' as landed_at")
    sites = spark.range(50).selectExpr("id as site_id", "'Asia/Kolkata' as tz", "'export' as connector")
    catalog = spark.range(50).selectExpr("id as site_id", "concat('sensor.', site_id) as entity_id", "'temperature' as sensor",
                                         "'temp_int' as data_col", "'numeric' as kind", "'input' as role")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        result = {"route_sensors": lambda: ingest.route_sensors(states, catalog),
                  "export_readings": lambda: ingest.export_readings(states, catalog, sites),
                  "hourly_mean": lambda: hourly_mean(ingest.export_readings(states, catalog, sites))}[job]()
        result.tail(1)
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
