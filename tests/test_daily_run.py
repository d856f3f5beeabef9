"""The nightly jobs from landed tables to outbox, with a history that lasts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hearthcast import jobs
from hearthcast.models.registry import save_model
from hearthcast.operators.features import feature_columns
from hearthcast.plans.training import fit_candidate
from hearthcast.session import add_pointer, find_pointer, write_text


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def model(spark):
    """A stand-in for a trained model, fitted on invented rows."""
    n = len(feature_columns())
    rows = [(i, [float((i * (j + 3)) % 7) for j in range(n)], float(i % 2)) for i in range(20)]
    return fit_candidate("logreg", spark.createDataFrame(rows, "site_id long, features array<double>, label double"))


def test_pointers_pass_over_missing_folders(spark, model, scratch):
    assert find_pointer(spark, f"{scratch}/pointers") is None
    write_text(spark, f"{scratch}/pointers/0", "")
    add_pointer(spark, f"{scratch}/pointers", f"{scratch}/gone")
    assert find_pointer(spark, f"{scratch}/pointers") is None
    save_model(model, f"{scratch}/there")
    add_pointer(spark, f"{scratch}/pointers", f"{scratch}/there")
    assert find_pointer(spark, f"{scratch}/pointers") == f"{scratch}/there"


def test_half_hour_clock_changes(spark):
    from hearthcast.functions.times import localize_wall_clock
    rows = [("2025-10-05T02:00", "2025-10-04 15:30"), ("2025-10-05T02:15", "2025-10-04 15:30"),
            ("2025-10-05T02:30", "2025-10-04 15:30"), ("2025-04-06T01:45", None), ("2025-04-06T02:00", "2025-04-05 15:30")]
    table = spark.createDataFrame(rows, "wall string, expected string")
    got = table.select("wall", "expected", F.date_format(
        localize_wall_clock("wall", F.lit("Australia/Lord_Howe")), "yyyy-MM-dd HH:mm").alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]
