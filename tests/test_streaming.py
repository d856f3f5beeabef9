import datetime as dt

from pyspark.sql import functions as F

from hearthcast import jobs
from hearthcast.operators import ingest, timeseries
from hearthcast.schemas import SENSOR_CATALOG, SITES, STATE_CHANGES
from hearthcast.session import list_names
from hearthcast.streaming import readings as stream

# Invented entities and states, made up for this test.
CATALOG = [(1, "temperature", "sensor.t", "temp_int", "numeric", "input"),
           (1, "boiler", "switch.b", "boiler_state", "binary", "input")]
SITES_ROWS = [(1, "S1", "Europe/Brussels", "export", None, None, dt.datetime(2024, 1, 1))]


def _state(value, minute, landed_day, updated_minute=None):
    changed = f"2025-03-20T10:{minute:02d}:00+00:00"
    updated = f"2025-03-20T10:{(updated_minute or minute):02d}:00+00:00"
    return (1, "sensor.t", value, changed, updated, "{}", dt.datetime(2025, 3, landed_day, 3))


NIGHT1 = [_state("20", 1, 21), _state("22", 2, 21), _state("junk", 3, 21), _state("20", 1, 21)]
NIGHT2 = [_state("20", 1, 22), _state("24", 40, 22), _state("22", 2, 22, updated_minute=5),
          (1, "switch.b", "on", "2025-03-20T10:00:00+00:00", "2025-03-20T10:00:00+00:00", "{}",
           dt.datetime(2025, 3, 22, 3))]


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, STATE_CHANGES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_merge_stream_never_duplicates(spark, scratch):
    landing = f"{scratch}/landing"
    catalog = spark.createDataFrame(CATALOG, SENSOR_CATALOG)
    sites = spark.createDataFrame(SITES_ROWS, SITES)
    table, ckpt = f"{scratch}/readings", f"{scratch}/ckpt"
    _land(spark, landing, NIGHT1, "night1")
    stream.run_merge_stream(spark, f"{landing}/*", catalog, sites, table, ckpt)
    assert stream.readings_view(spark, table).count() == 2
    _land(spark, landing, NIGHT2, "night2")
    stream.run_merge_stream(spark, f"{landing}/*", catalog, sites, table, ckpt)
    stream.run_merge_stream(spark, f"{landing}/*", catalog, sites, table, ckpt)
    got = stream.readings_view(spark, table)
    all_rows = spark.createDataFrame(NIGHT1 + NIGHT2, STATE_CHANGES)
    want = ingest.export_readings(all_rows, catalog, sites).select(
        "site_id", "data_col", "entity_id", "ts", "value", "day")
    assert sorted(got.drop("last_updated").collect()) == sorted(want.collect())
    # Replaying the last batch after a failure changes nothing.
    last = max(stream.committed_batches(spark, table))
    before = sorted(got.collect())
    decoded = stream.decode_batch(spark.createDataFrame(NIGHT2, STATE_CHANGES), catalog, sites)
    stream.merge_readings(spark, decoded, table, last)
    assert sorted(stream.readings_view(spark, table).collect()) == before
    # An attempt that wrote rows but never committed is ignored by readers.
    stale = decoded.select("site_id", "data_col", "entity_id", "ts", "value", "last_updated", "row_key", "day",
                           F.lit(last + 1).cast("long").alias("batch_id"), F.lit("uncommitted").alias("attempt"))
    stale.write.mode("append").partitionBy("day", "batch_id", "attempt").parquet(f"{table}/data")
    assert sorted(stream.readings_view(spark, table).collect()) == before


def test_hourly_stream_equals_batch_means(spark, scratch):
    landing = f"{scratch}/landing"
    catalog = spark.createDataFrame(CATALOG, SENSOR_CATALOG)
    sites = spark.createDataFrame(SITES_ROWS, SITES)
    _land(spark, landing, NIGHT1, "night1")
    _land(spark, landing, NIGHT2, "night2")
    work = f"{scratch}/work"
    got = stream.run_hourly_stream(spark, f"{landing}/*", catalog, sites, work, files_per_trigger=1)
    all_rows = spark.createDataFrame(NIGHT1 + NIGHT2, STATE_CHANGES)
    want = timeseries.hourly_mean(ingest.export_readings(all_rows, catalog, sites))
    assert sorted(got.collect()) == sorted(want.collect())
    again = stream.run_hourly_stream(spark, f"{landing}/*", catalog, sites, work, files_per_trigger=1)
    assert sorted(again.collect()) == sorted(want.collect())


def test_jobs_go_on_in_their_folder_and_merged_files_keep_every_row(spark, scratch):
    # One folder of landed tables; its states arrive in nightly files.
    tables, work = f"{scratch}/tables", f"{scratch}/work"
    spark.createDataFrame(CATALOG, SENSOR_CATALOG).write.parquet(f"{tables}/sensor_catalog.parquet")
    spark.createDataFrame(SITES_ROWS, SITES).write.parquet(f"{tables}/sites.parquet")

    def land(rows):
        spark.createDataFrame(rows, STATE_CHANGES).coalesce(1).write.mode("append").parquet(
            f"{tables}/state_changes.parquet")

    land(NIGHT1)
    assert jobs.readings_merge_stream(spark, tables, work).count() == 2
    table = f"{work}/readings"
    stream.merge_files(spark, table, stream.READINGS_TABLE_SCHEMA)
    stream.merge_files(spark, table, stream.READINGS_TABLE_SCHEMA)  # nothing new: no second copy
    assert len(list_names(spark, f"{table}/merged")) == 1
    assert stream.readings_view(spark, table).count() == 2
    land(NIGHT2)
    got = jobs.readings_merge_stream(spark, tables, work)
    all_rows = spark.createDataFrame(NIGHT1 + NIGHT2, STATE_CHANGES)
    want = ingest.export_readings(all_rows, spark.createDataFrame(CATALOG, SENSOR_CATALOG),
                                  spark.createDataFrame(SITES_ROWS, SITES))
    expected = sorted(want.select("site_id", "data_col", "entity_id", "ts", "value", "day").collect())
    assert sorted(got.drop("last_updated").collect()) == expected
    assert sorted(stream.committed_batches(spark, table)) == [0, 1]  # the second call took one batch: the new file
    stream.merge_files(spark, table, stream.READINGS_TABLE_SCHEMA)
    assert sorted(stream.readings_view(spark, table).drop("last_updated").collect()) == expected
