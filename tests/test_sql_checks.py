"""Each job with check SQL returns exactly what DuckDB computes over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from hearthcast import jobs
from hearthcast.sql import check_sql

TABLES = ("sites", "sensor_catalog", "state_changes", "state_responses", "weather_responses", "sensor_history")
JOBS = {
    "export_readings": jobs.export_readings,
    "hourly_mean": jobs.hourly_mean,
    "day_coverage": jobs.day_coverage,
    "last_day_slice": jobs.last_day_slice,
    "time_order": jobs.time_order,
    "local_time": jobs.local_times,
    "late_arrivals": jobs.late_arrivals,
    "route_sensors": jobs.route_sensors,
    "valid_readings": jobs.valid_readings,
    "numeric_state": jobs.numeric_state_values,
    "binary_state": jobs.binary_state_values,
    "parse_time": jobs.parse_state_times,
    "entity_range_filter": jobs.entity_range_filter,
    "history_csv_scan": jobs.history_csv_scan,
    "missing_history": jobs.missing_history,
    "catalog_check": jobs.catalog_check,
    "weather_scan": jobs.weather_scan,
    "state_history_scan": jobs.state_history_scan,
    "sunshine_hours": jobs.sunshine_hours,
    "weather_hours": jobs.weather_hours,
    "drop_invalid_time": jobs.drop_invalid_time,
    "union_weather": jobs.union_weather,
    "shift_24h": jobs.shift_24h,
    "localize_dst": jobs.localize_dst,
    "resample_hourly": jobs.resample_hourly,
    "time_grid": jobs.time_grid,
    "bounded_ffill": jobs.bounded_ffill,
    "daily_features": jobs.daily_features,
    "feature_table": jobs.feature_table,
    "joined_hours": jobs.joined_hours,
    "daily_rollup": jobs.daily_rollup,
    "daily_ranges": jobs.daily_ranges,
    "next_day_weather": jobs.next_day_weather,
    "moving_averages": jobs.moving_averages,
    "drop_empty_days": jobs.drop_empty_days,
    "season_label": jobs.season_label,
    "new_days_only": jobs.new_days_only,
    "history_sync": jobs.history_sync,
    "history_overwrite": jobs.history_overwrite,
    "history_append": jobs.history_append,
    "latest_row": jobs.latest_row,
    "date_cutoff_split": jobs.date_cutoff_split,
    "holdout_split": jobs.holdout_split,
    "tomorrow_label": jobs.tomorrow_label,
    "recurring_season_label": jobs.recurring_season_label,
    "align_hourly": jobs.align_hourly,
    "hourly_differences": jobs.hourly_differences,
    "require_temperatures": jobs.require_temperatures,
    "drop_first_day": jobs.drop_first_day,
    "sensor_readings": jobs.sensor_readings,
    "lookback_window": jobs.lookback_window,
    "indoor_daily_summary": jobs.indoor_daily_summary,
    "feature_names": jobs.feature_names,
    "weather_rejects": jobs.weather_rejects,
    "state_response_rejects": jobs.state_response_rejects,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def coarse(v):
        if isinstance(v, float):
            return f"{v:.5g}"
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return repr(v)
    return tuple(coarse(v) for v in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _assert_same(got, want):
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_every_check_has_a_job():
    assert set(check_sql()) <= set(JOBS)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(check_sql()))
def test_job_matches_check_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = JOBS[name](spark, folder)
    want = _duck(folder, check_sql()[name])
    _assert_same(_rows(got.collect()), _rows(want))
