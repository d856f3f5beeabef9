"""Read the landing tables with declared schemas."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry CPU-heavy work (JSON bodies, text decoding) right after the scan.
SPREAD_TABLES = ("state_changes", "state_responses", "weather_responses", "sensor_history")


def read_table(spark: SparkSession, base_dir: str, name: str,
               with_row_id: bool = False, scan_partitions: int | None = None) -> DataFrame:
    """Read a landing table with its declared schema.

    ``with_row_id`` adds ``row_file`` and ``row_index``: the file and position
    of each row, a stable identity that survives recomputation, used to tell
    exact copies apart without ranking a whole group of copies in one task.
    ``scan_partitions`` deals the rows to that many tasks after the scan, which
    helps tables that landed as one row group and costs a shuffle.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
    if with_row_id:
        df = df.select("*", F.col("_metadata.file_path").alias("row_file"),
                       F.col("_metadata.row_index").alias("row_index"))
    return df.repartition(scan_partitions) if scan_partitions else df


class Landing:
    """The landing tables of one deployment, read lazily from ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, scan_partitions: int | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.scan_partitions = scan_partitions

    def _read(self, name: str) -> DataFrame:
        parts = self.scan_partitions if name in SPREAD_TABLES else None
        return read_table(self.spark, self.base_dir, name, scan_partitions=parts)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    @cached_property
    def sites(self) -> DataFrame:
        return self._read("sites")

    @cached_property
    def sensor_catalog(self) -> DataFrame:
        return self._read("sensor_catalog")

    @cached_property
    def state_changes(self) -> DataFrame:
        return self._read("state_changes")

    @cached_property
    def state_responses(self) -> DataFrame:
        return self._read("state_responses")

    @cached_property
    def weather_responses(self) -> DataFrame:
        return self._read("weather_responses")

    @cached_property
    def sensor_history(self) -> DataFrame:
        return self._read("sensor_history")

    @cached_property
    def published_predictions(self) -> DataFrame:
        return self._read("published_predictions")


class RecentLanding(Landing):
    """The landing tables, restricted to rows that can hold data of the days ``first`` to ``last``.

    States land after they change and weather calls name their period, so both
    restrictions reach the scans. They leave ``MARGIN`` days on either side for
    the sites' zones; exact days are chosen later.
    """

    MARGIN = dt.timedelta(days=2)

    def __init__(self, landing: Landing, first: dt.date, last: dt.date):
        super().__init__(landing.spark, landing.base_dir, landing.scan_partitions)
        self.first, self.last = first - self.MARGIN, last + self.MARGIN

    def _read(self, name: str) -> DataFrame:
        rows = super()._read(name)
        if name == "state_changes":
            return rows.where(F.col("landed_at") >= F.lit(dt.datetime.combine(self.first, dt.time(0), dt.timezone.utc)))
        if name == "state_responses":
            return rows.where((F.col("end_time") >= self.first.isoformat())
                              & (F.col("start_time") < (self.last + dt.timedelta(days=1)).isoformat()))
        if name == "weather_responses":
            return rows.where((F.col("end_date") >= F.lit(self.first)) & (F.col("start_date") <= F.lit(self.last)))
        return rows
