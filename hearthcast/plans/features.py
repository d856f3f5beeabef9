"""The feature plan: landed tables to labelled daily features, as one lazy plan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.labels import ON_FROM, ON_UNTIL
from hearthcast.operators import features as feat
from hearthcast.operators.ingest import export_readings, site_readings, site_zones
from hearthcast.operators.timeseries import FILL_LIMIT_HOURS, INDOOR_COLS, MA_WINDOWS, fill_hourly, hourly_mean, resample_hourly
from hearthcast.operators.weather import next_day_weather, weather_hours
from hearthcast.plans.weather_gaps import with_borrowed_weather
from hearthcast.sources.tables import Landing


@dataclass(frozen=True)
class FeatureSettings:
    """Parameters of the feature plan; defaults are the production settings."""
    on_until: dt.date = ON_UNTIL
    on_from: dt.date = ON_FROM
    windows: Sequence[int] = MA_WINDOWS
    fill_limit: int = FILL_LIMIT_HOURS
    lead_days: int = 0
    borrow_weather_km: float | None = None  # fill days without weather from the nearest site within this distance


def indoor_series(readings: DataFrame, fill_limit: int = FILL_LIMIT_HOURS) -> tuple[DataFrame, DataFrame]:
    """Gap-filled hourly indoor temperature and humidity as (site_id, ts, temp_int / humid_int)."""
    hourly = resample_hourly(readings, INDOOR_COLS, fill_limit)
    temp = hourly.where(F.col("data_col") == "temp_int").select(
        "site_id", F.col("hour").alias("ts"), F.col("value").alias("temp_int"))
    humid = hourly.where(F.col("data_col") == "humid_int").select(
        "site_id", F.col("hour").alias("ts"), F.col("value").alias("humid_int"))
    return temp, humid


def indoor_hours(readings: DataFrame, fill_limit: int = FILL_LIMIT_HOURS) -> DataFrame:
    """Gap-filled indoor temperature and humidity as one row per site and hour."""
    return filled_hours(hourly_mean(readings, INDOOR_COLS), fill_limit)


def filled_hours(means: DataFrame, fill_limit: int = FILL_LIMIT_HOURS) -> DataFrame:
    """Hourly means of the indoor sensors, gap-filled, as one row per site and hour.

    One fill of both sensors, pivoted by a grouped aggregate; each sensor
    has at most one row per hour, so the pivot keeps every value.
    """
    hourly = fill_hourly(means, fill_limit)
    return (hourly.groupBy("site_id", F.col("hour").alias("ts"))
            .agg(F.max(F.when(F.col("data_col") == "temp_int", F.col("value"))).alias("temp_int"),
                 F.max(F.when(F.col("data_col") == "humid_int", F.col("value"))).alias("humid_int")))


def observed_weather(hours: DataFrame) -> DataFrame:
    """Historical weather rows with a known instant, as the outdoor side of the alignment."""
    return (hours.where((F.col("kind") == "historical") & F.col("ts").isNotNull())
            .select("site_id", "ts", "temp_ext", "humid_ext", "sunshine_duration"))


class HourlyInputs:
    """The aligned inputs of one plan: outdoor, indoor (two views of one series), next-day, zones."""

    def __init__(self, weather: DataFrame, readings: DataFrame, forecast: DataFrame, zones: DataFrame,
                 fill_limit: int = FILL_LIMIT_HOURS):
        self.weather, self.readings, self.forecast, self.zones = weather, readings, forecast, zones
        self.fill_limit = fill_limit

    @property
    def indoor(self) -> DataFrame:
        return indoor_hours(self.readings, self.fill_limit)

    @property
    def temp(self) -> DataFrame:
        return indoor_series(self.readings, self.fill_limit)[0]

    @property
    def humid(self) -> DataFrame:
        return indoor_series(self.readings, self.fill_limit)[1]


def hourly_inputs(readings: DataFrame, hours: DataFrame, sites: DataFrame,
                  settings: FeatureSettings = FeatureSettings()) -> HourlyInputs:
    """The aligned inputs of one plan.

    The weather hours feed two branches (observed and next-day). Partitioning
    them by site once gives both the same exchange, so the response bodies are
    parsed once; the next-day windows are keyed by site and need no further
    shuffle.
    """
    zones = site_zones(sites)
    hours = hours.repartition("site_id")
    return HourlyInputs(observed_weather(hours), readings, next_day_weather(hours, zones), zones,
                        settings.fill_limit)


def landed_weather(landing: Landing, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Weather hours of every site, with borrowed ones where the settings ask for them."""
    hours = weather_hours(landing.weather_responses)
    if settings.borrow_weather_km is None:
        return hours
    return with_borrowed_weather(landing.spark, landing.weather_responses, hours, landing.sites, settings.borrow_weather_km)


def export_inputs(landing: Landing, settings: FeatureSettings = FeatureSettings()) -> HourlyInputs:
    """Inputs built from hub exports only (every site's state_changes rows)."""
    readings = export_readings(landing.state_changes, landing.sensor_catalog, landing.sites)
    return hourly_inputs(readings, landed_weather(landing, settings), landing.sites, settings)


def site_inputs(landing: Landing, settings: FeatureSettings = FeatureSettings()) -> HourlyInputs:
    """Inputs built from each site's own connector (hub exports or history-API responses)."""
    readings = site_readings(landing.state_changes, landing.state_responses,
                             landing.sensor_catalog, landing.sites)
    return hourly_inputs(readings, landed_weather(landing, settings), landing.sites, settings)


def joined_from(inputs: HourlyInputs) -> DataFrame:
    return feat.joined_hours_from_indoor(inputs.weather, inputs.indoor, inputs.forecast)


def wide_features(inputs: HourlyInputs, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    return feat.daily_features_wide(joined_from(inputs), inputs.zones, settings.on_until,
                                    settings.on_from, settings.windows, settings.lead_days)


def feature_table_from(readings: DataFrame, hours: DataFrame, sites: DataFrame,
                       settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Readings and weather hours to one labelled feature row per site and kept day."""
    inputs = hourly_inputs(readings, hours, sites, settings)
    return feat.pack_features(wide_features(inputs, settings), settings.windows)


def features_from_hours(means: DataFrame, weather: DataFrame, sites: DataFrame,
                        settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Hourly means of indoor readings and weather hours to one labelled feature row per site and kept day."""
    zones = site_zones(sites)
    weather = weather.repartition("site_id")
    joined = feat.joined_hours_from_indoor(observed_weather(weather), filled_hours(means, settings.fill_limit),
                                           next_day_weather(weather, zones))
    return feat.pack_features(feat.daily_features_wide(joined, zones, settings.on_until, settings.on_from,
                                                       settings.windows, settings.lead_days), settings.windows)


def feature_table(landing: Landing, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """The flagship table: site_id, day, freezing_on_tomorrow, features[109]."""
    return feat.pack_features(wide_features(site_inputs(landing, settings), settings),
                              settings.windows)
