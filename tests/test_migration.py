"""Moving an installation over: its history files, and the predictions of missed nights."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hearthcast import jobs
from hearthcast.operators.features import feature_columns
from hearthcast.operators.ingest import site_readings
from hearthcast.plans.training import fit_candidate
from hearthcast.sources.tables import Landing


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_files_are_imported_once_and_missed_days_added(spark, small, scratch):
    landing = Landing(spark, small)
    site, zone = landing.sites.where("tz is not null and connector = 'export'").select("site_id", "tz").first()
    folder = f"{scratch}/files/site_id={site}/data_col=temp_int"
    os.makedirs(folder)
    # An invented history file with a blank time, a bad value and a repeated row.
    with open(f"{folder}/temperature.csv", "w", encoding="utf-8") as file:
        file.write("datetime,temp_int\n2025-03-20 09:10:00.5+01:00,19.5\n,20.0\n2025-03-20 10:00:00+01:00,warm\n"
                   "2025-03-20 09:10:00.5+01:00,19.5\n2025-03-01 12:00:00+01:00,18.0\n")
    store = f"{scratch}/store"
    first, last = dt.date(2025, 3, 27), dt.date(2025, 3, 30)
    rows = jobs.history_migration(spark, small, f"{scratch}/files", first, last, store).collect()
    again = jobs.history_migration(spark, small, f"{scratch}/files", first, last, store).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))

    own = [r for r in rows if r["site_id"] == site and r["data_col"] == "temp_int"]
    assert sorted(r["value"] for r in own if r["day"] in (dt.date(2025, 3, 20), dt.date(2025, 3, 1))) == [18.0, 19.5, 19.5]
    landed = (site_readings(landing.state_changes, landing.state_responses, landing.sensor_catalog, landing.sites)
              .where(F.col("day").between(F.lit("2025-03-19").cast("date"), F.lit("2025-03-29").cast("date")))
              .where(~((F.col("site_id") == site) & (F.col("data_col") == "temp_int") & (F.col("day") == "2025-03-20"))))
    assert len(rows) == landed.count() + 3
