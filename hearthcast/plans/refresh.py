"""Late landings: find the site days they touch and refresh a stored feature table.

Features are stored with the two hourly tables they come from. A late reading
changes one hourly mean, a late weather response the hours of its period; only
these are computed from landed rows again. Features follow from the small hourly
tables, and only days that came out different are written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, local_hour_start, parse_instant, shift_elapsed_hours
from hearthcast.operators.features import LABEL
from hearthcast.operators.ingest import restrict_data_cols, site_readings
from hearthcast.operators.timeseries import INDOOR_COLS, hourly_mean
from hearthcast.operators.weather import weather_hours
from hearthcast.plans.features import FeatureSettings, features_from_hours
from hearthcast.session import list_names, write_text
from hearthcast.sources.tables import Landing

# A local day D is closed by the nightly run at this hour (UTC) of D + 1.
CLOSE_HOUR_UTC = 6


def day_close(day) -> F.Column:
    """The instant at which day D closes: D + 1 at CLOSE_HOUR_UTC:00 UTC."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros((F.unix_date(d).cast("long") + 1) * F.lit(MICROS_PER_DAY)
                              + F.lit(CLOSE_HOUR_UTC * MICROS_PER_HOUR))


def late_site_days(readings: DataFrame) -> DataFrame:
    """Site days with readings first landed after the day closed: count and latest landing."""
    late = readings.where(F.col("first_landed_at") > day_close("day"))
    return late.groupBy("site_id", "day").agg(F.count(F.lit(1)).alias("n_late"),
                                              F.max("first_landed_at").alias("last_landed"))


# The columns that name what a newer version of a row replaces.
KEYS = {"hours": ["site_id", "data_col", "hour"], "weather": ["response_id"], "features": ["site_id", "day"]}


class FeatureStore:
    """Features of every site and day, and the hourly means and weather they are computed from.

    Tables only grow. Each version adds rows; those of the newest version of a
    key count, and a row marked ``removed`` ends its key. A version counts once
    its marker ``_committed_v<n>`` exists, which is created after everything is
    written, so a refresh that is stopped half-way leaves all tables as they were.
    """

    def __init__(self, spark: SparkSession, path: str, settings: FeatureSettings = FeatureSettings()):
        self.spark, self.path, self.settings = spark, path.rstrip("/"), settings

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        names = list_names(self.spark, folder)
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())

    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        return self._numbers(self.path, "_committed_v")

    def read(self, name: str = "features", pending: int | None = None) -> DataFrame:
        """The rows of a table that count; ``pending`` is a version being written that counts too."""
        versions = self.versions() + ([pending] if pending else [])
        if not versions:
            raise FileNotFoundError(f"no feature table at {self.path!r}")
        rows = self.spark.read.parquet(f"{self.path}/{name}").where(F.col("version").isin(versions))
        newer = (rows.where(F.col("version") > versions[0])
                 .groupBy(*[F.col(c).alias(f"_{c}") for c in KEYS[name]]).agg(F.max("version").alias("_version")))
        replaced = F.col("_version") > F.col("version")
        for c in KEYS[name]:
            replaced = replaced & (F.col(c) == F.col(f"_{c}"))
        return rows.join(newer, replaced, "left_anti").where(~F.col("removed")).drop("version", "removed")

    def _write(self, name: str, version: int, rows: DataFrame) -> DataFrame:
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", F.lit(False))
        path = f"{self.path}/{name}/version={version}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _next_version(self) -> int:
        return max([0, *self.versions(), *self._numbers(f"{self.path}/touched", "version="),
                    *self._numbers(f"{self.path}/hours", "version=")]) + 1

    def _features(self, hours: DataFrame, weather: DataFrame, landing: Landing) -> DataFrame:
        return features_from_hours(hours, weather, landing.sites, self.settings)

    def create(self, landing: Landing) -> None:
        """Store the features of everything landed."""
        v = self._next_version()
        hours = self._write("hours", v, hourly_mean(_indoor_readings(landing)))
        weather = self._write("weather", v, weather_hours(landing.weather_responses))
        self._write("features", v, self._features(hours, weather, landing))
        write_text(self.spark, f"{self.path}/_committed_v{v}", "")

    def refresh(self, landing: Landing, after: _dt.datetime) -> None:
        """Bring the tables up to date with what landed after ``after``."""
        v = self._next_version()
        late = landed(landing, lambda at: at > F.lit(after))
        touched = self._write("touched", v, _indoor_readings(late).select(
            "site_id", "data_col", local_hour_start("ts", "zone").alias("hour")).distinct())
        self._write("hours", v, _hours_again(landing, touched))
        self._write("weather", v, _weather_again(landing.weather_responses, late.weather_responses))

        sites = touched.select("site_id").unionByName(late.weather_responses.select("site_id")).distinct()
        hours, weather, before = (self.read(name, pending).join(sites, "site_id", "left_semi")
                                  for name, pending in (("hours", v), ("weather", v), ("features", None)))
        fresh = self._features(hours, weather, landing)
        values = F.struct(LABEL, "features")
        merged = (before.select("site_id", "day", values.alias("old"))
                  .join(fresh.select("site_id", "day", values.alias("new")), ["site_id", "day"], "full")
                  .where(~F.col("old").eqNullSafe(F.col("new"))))
        self._write("features", v, merged.select("site_id", "day", "new.*", F.col("new").isNull().alias("removed")))
        write_text(self.spark, f"{self.path}/_committed_v{v}", "")


def landed(landing: Landing, chosen) -> Landing:
    """The landing tables with the rows whose time of landing or fetching is ``chosen``."""
    out = Landing(landing.spark, landing.base_dir, landing.scan_partitions)
    out.__dict__["state_changes"] = landing.state_changes.where(chosen(F.col("landed_at")))
    for name in ("state_responses", "weather_responses"):
        out.__dict__[name] = getattr(landing, name).where(chosen(F.col("fetched_at")))
    return out


def landed_until(landing: Landing, cutoff: _dt.datetime) -> Landing:
    """The landing tables as they stood at ``cutoff`` (landed or fetched at or before it)."""
    return landed(landing, lambda at: at <= F.lit(cutoff))


def _indoor_readings(landing: Landing) -> DataFrame:
    return restrict_data_cols(site_readings(landing.state_changes, landing.state_responses,
                                            landing.sensor_catalog, landing.sites), INDOOR_COLS)


def _hours_again(landing: Landing, touched: DataFrame) -> DataFrame:
    """The hourly means of the ``touched`` hours, from all their readings."""
    # An hour with a clock change can last two; its states may lie on two UTC dates.
    dates = touched.select("site_id", F.explode(F.array(
        F.to_date("hour"), F.to_date(shift_elapsed_hours("hour", 2)))).alias("_date")).distinct()
    near = landed(landing, lambda at: F.lit(True))
    near.__dict__["state_changes"] = (landing.state_changes.withColumn("_date", F.to_date(parse_instant("last_changed")))
                                      .join(dates, ["site_id", "_date"], "left_semi").drop("_date"))
    near.__dict__["state_responses"] = landing.state_responses.join(dates, "site_id", "left_semi")
    return hourly_mean(_indoor_readings(near)).join(touched, KEYS["hours"], "left_semi")


def _weather_again(responses: DataFrame, late: DataFrame) -> DataFrame:
    """The hours of every period that was fetched again; the responses fetched earlier are removed."""
    period = ["site_id", "kind", "start_date", "end_date"]
    periods = late.select(*[F.col(c).alias(f"_{c}") for c in period]).distinct()
    same = F.lit(True)
    for c in period:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    affected = responses.join(periods, same, "left_semi")
    rows = weather_hours(affected).withColumn("removed", F.lit(False))
    ended = affected.join(late.select("response_id"), "response_id", "left_anti").select(
        "response_id", F.lit(True).alias("removed"))
    return rows.unionByName(ended, allowMissingColumns=True)
