import datetime as dt

from pyspark.sql import functions as F

from hearthcast.operators import ingest
from hearthcast.schemas import SENSOR_CATALOG, SITES, STATE_CHANGES, STATE_RESPONSES

# Invented sites, entities and states, made up for these tests.
CATALOG = [
    (1, "temperature", "sensor.room_temperature", "temp_int", "numeric", "input"),
    (1, "humidity", "sensor.room_humidity", "humid_int", "numeric", "input"),
    (1, "boiler", "switch.boiler", "boiler_state", "binary", "input"),
    (1, "prediction", "input_boolean.cold_forecast", "pred_freezing", "binary", "output"),
    (2, "temperature", "sensor.room_temperature", "temp_int", "numeric", "input"),
]
SITE_ROWS = [(1, "S1", None, "export", None, None, dt.datetime(2024, 1, 1)),
             (2, "S2", "Asia/Kolkata", "api", None, None, dt.datetime(2024, 1, 1))]
L1, L2 = dt.datetime(2025, 3, 21, 3), dt.datetime(2025, 3, 22, 3)


def _frames(spark, states):
    return (spark.createDataFrame(states, STATE_CHANGES), spark.createDataFrame(CATALOG, SENSOR_CATALOG),
            spark.createDataFrame(SITE_ROWS, SITES))


def _state(site, entity, state, changed, updated=None, attrs="{}", landed=L1):
    return (site, entity, state, changed, updated or changed, attrs, landed)


STATES = [
    _state(1, "sensor.room_temperature", "20.5", "2025-03-20T22:30:00+00:00"),
    _state(1, "sensor.room_temperature", "20.5", "2025-03-20T22:30:00+00:00", landed=L2),  # landed again
    _state(1, "sensor.room_temperature", "20.5", "2025-03-20T22:30:00+00:00"),  # exact copy
    _state(1, "sensor.room_temperature", "20.5", "2025-03-20T22:30:00+00:00",
           updated="2025-03-20T22:40:00+00:00"),  # attribute-only update
    _state(1, "sensor.room_temperature", "unavailable", "2025-03-20T23:00:00+00:00"),
    _state(1, "sensor.room_temperature", "21", "not a time"),
    _state(1, "switch.boiler", "on", "2025-03-20T10:00:00+00:00"),
    _state(1, "switch.boiler", "ON", "2025-03-20T11:00:00+00:00"),
    _state(1, "binary_sensor.window", "on", "2025-03-20T10:00:00+00:00"),
    _state(1, "input_boolean.cold_forecast", "on", "2025-03-20T10:00:00+00:00"),
    _state(2, "sensor.room_temperature", "19", "2025-03-20T20:00:00+00:00"),
]


def test_export_readings_collapse_landings_and_decode(spark):
    states, catalog, sites = _frames(spark, STATES)
    rows = sorted(ingest.export_readings(states, catalog, sites, keep_landing=True).collect(),
                  key=lambda r: (r.site_id, r.data_col, r.ts, r.last_updated))
    got = [(r.site_id, r.data_col, r.ts, r.value, r.day, r.last_updated) for r in rows]
    assert got == [
        (1, "boiler_state", dt.datetime(2025, 3, 20, 10), 1.0, dt.date(2025, 3, 20), "2025-03-20T10:00:00+00:00"),
        (1, "temp_int", dt.datetime(2025, 3, 20, 22, 30), 20.5, dt.date(2025, 3, 20), "2025-03-20T22:30:00+00:00"),
        (1, "temp_int", dt.datetime(2025, 3, 20, 22, 30), 20.5, dt.date(2025, 3, 20), "2025-03-20T22:40:00+00:00"),
        (2, "temp_int", dt.datetime(2025, 3, 20, 20), 19.0, dt.date(2025, 3, 21), "2025-03-20T20:00:00+00:00"),
    ]
    first = [r.first_landed_at for r in rows if r.last_updated == "2025-03-20T22:30:00+00:00"]
    assert first == [L1]


def test_route_drops_unknown_and_output_entities(spark):
    states, catalog, _ = _frames(spark, STATES)
    routed = ingest.route_sensors(states, catalog)
    assert {r.entity_id for r in routed.collect()} == {"sensor.room_temperature", "switch.boiler"}
    assert routed.count() == 9


def test_landing_validation_reasons(spark, scratch):
    states, catalog, _ = _frames(spark, STATES)
    path = f"{scratch}/states"
    states.coalesce(1).write.parquet(path)
    with_ids = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_index"))
    clean, rejected = ingest.landing_validation(with_ids, catalog)
    reasons = sorted((r.entity_id, r.state, r.reason) for r in rejected.collect())
    assert reasons == sorted([
        ("sensor.room_temperature", "20.5", "duplicate"),
        ("sensor.room_temperature", "20.5", "duplicate"),
        ("sensor.room_temperature", "unavailable", "bad_state"),
        ("sensor.room_temperature", "21", "bad_time"),
        ("switch.boiler", "ON", "bad_state"),
        ("binary_sensor.window", "on", "not_input"),
        ("input_boolean.cold_forecast", "on", "not_input"),
    ])
    dup_landings = sorted(r.landed_at for r in rejected.collect() if r.reason == "duplicate")
    assert dup_landings == [L1, L2]
    assert clean.count() == 4
    assert clean.count() + rejected.count() == len(STATES)


def test_state_history_scan_first_list_only(spark):
    body = ('[[{"entity_id":"sensor.room_temperature","state":"20.5","attributes":{},'
            '"last_changed":"2025-03-20T08:10:00+00:00","last_updated":"2025-03-20T08:10:00+00:00"},'
            '{"entity_id":"sensor.room_temperature","state":"unknown",'
            '"last_changed":"2025-03-20T08:20:00+00:00"}],'
            '[{"entity_id":"sensor.other","state":"1","last_changed":"2025-03-20T08:10:00+00:00"}]]')
    rows = [(1, 1, "sensor.room_temperature", "s", "e", dt.datetime(2025, 3, 21), 200, body),
            (2, 1, "sensor.room_temperature", "s", "e", dt.datetime(2025, 3, 21), 200, "[]"),
            (3, 1, "sensor.room_temperature", "s", "e", dt.datetime(2025, 3, 21), 200, "[[]]"),
            (4, 1, "sensor.room_temperature", "s", "e", dt.datetime(2025, 3, 21), 502, "<html>bad gateway</html>"),
            (5, 1, "sensor.room_temperature", "s", "e", dt.datetime(2025, 3, 21), 200, "<html>oops</html>"),
            (6, 1, "sensor.room_temperature", "s", "e", dt.datetime(2025, 3, 21), 200, body)]
    responses = spark.createDataFrame(rows, STATE_RESPONSES)
    got = sorted((r.response_id, r.position, r.state, r.last_updated)
                 for r in ingest.state_history_scan(responses).collect())
    assert got == [(1, 0, "20.5", "2025-03-20T08:10:00+00:00"), (1, 1, "unknown", None),
                   (6, 0, "20.5", "2025-03-20T08:10:00+00:00"), (6, 1, "unknown", None)]
    rejects = sorted((r.response_id, r.reason) for r in ingest.state_response_rejects(responses).collect())
    assert rejects == [(4, "bad_status"), (5, "unparseable")]
    catalog = spark.createDataFrame(CATALOG, SENSOR_CATALOG)
    sites = spark.createDataFrame(SITE_ROWS, SITES)
    readings = ingest.sensor_readings(responses, catalog, sites).collect()
    assert [(r.value, r.ts) for r in readings] == [(20.5, dt.datetime(2025, 3, 20, 8, 10))]


def test_entity_range_filter_uses_utc_days(spark):
    states, catalog, _ = _frames(spark, [
        _state(1, "switch.boiler", "on", "2025-03-23T23:59:59+00:00"),
        _state(1, "switch.boiler", "on", "2025-03-24T00:00:00+00:00"),
        _state(1, "switch.boiler", "on", "2025-03-30T23:59:59.999+00:00"),
        _state(1, "switch.boiler", "on", "2025-03-31T00:30:00+01:00"),
        _state(1, "switch.boiler", "on", "2025-03-31T00:00:00+00:00"),
        _state(1, "binary_sensor.window", "on", "2025-03-25T00:00:00+00:00"),
    ])
    kept = ingest.entity_range_filter(states, catalog, dt.date(2025, 3, 24), dt.date(2025, 3, 30))
    assert sorted(r.last_changed for r in kept.collect()) == [
        "2025-03-24T00:00:00+00:00", "2025-03-30T23:59:59.999+00:00", "2025-03-31T00:30:00+01:00"]


def test_scans_are_spread_only_on_request(spark, sf001):
    from hearthcast.sources.tables import Landing
    assert Landing(spark, sf001, scan_partitions=6).state_changes.rdd.getNumPartitions() == 6
    assert Landing(spark, sf001).state_changes.rdd.getNumPartitions() == \
        spark.read.parquet(f"{sf001}/state_changes.parquet").rdd.getNumPartitions()
