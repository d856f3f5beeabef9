"""Aligned hours and labelled daily features.

The daily table has 30 aggregates, 4 daily ranges and 75 moving averages:
109 features, plus the season label. Their order is fixed by ``FEATURE_SPECS``
and is the order of the ``features`` array.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthcast.functions.labels import ON_FROM, ON_UNTIL, season_label
from hearthcast.functions.times import DEFAULT_ZONE, local_day
from hearthcast.operators.timeseries import MA_WINDOWS, day_grid, moving_average_columns

# Daily aggregates: output prefix, hourly source measure and aggregate names.
AGGREGATES = (
    ("external_temp", "temp_ext", ("mean", "min", "max")),
    ("internal_temp", "temp_int", ("mean", "min", "max")),
    ("forecast_temp", "temp_forecast", ("mean", "min", "max")),
    ("external_humid", "humid_ext", ("mean", "min", "max")),
    ("internal_humid", "humid_int", ("mean", "min", "max")),
    ("forecast_humid", "humid_forecast", ("mean", "min", "max")),
    ("external_sunshine", "sunshine_duration", ("sum", "mean", "max")),
    ("forecast_sunshine", "sunshine_duration_forecast", ("sum", "mean", "max")),
    ("computed_temp_diff_int_ext", "temp_diff_int_ext", ("mean", "min", "max")),
    ("computed_humid_diff_int_ext", "humid_diff_int_ext", ("mean", "min", "max")),
)

# Daily ranges (max - min) and the aggregate prefix each comes from.
DELTAS = (
    ("internal_temp_delta", "internal_temp"),
    ("internal_humid_delta", "internal_humid"),
    ("external_temp_delta", "external_temp"),
    ("external_humid_delta", "external_humid"),
)

LABEL = "freezing_on_tomorrow"
HOURLY_MEASURES = ("temp_ext", "humid_ext", "sunshine_duration", "temp_int", "humid_int",
                   "temp_forecast", "humid_forecast", "sunshine_duration_forecast")
JOINED_COLUMNS = ("site_id", "ts", *HOURLY_MEASURES, "temp_diff_int_ext", "humid_diff_int_ext")


def aggregate_columns() -> list[str]:
    return [f"{prefix}_{agg}" for prefix, _, aggs in AGGREGATES for agg in aggs]


def sum_columns() -> list[str]:
    return [f"{prefix}_sum" for prefix, _, aggs in AGGREGATES if "sum" in aggs]


def delta_columns() -> list[str]:
    return [name for name, _ in DELTAS]


def averaged_columns() -> list[str]:
    """The 25 columns that get moving averages: non-forecast aggregates, then the ranges."""
    return [c for c in aggregate_columns() if "forecast" not in c] + delta_columns()


def moving_average_names(windows: Sequence[int] = MA_WINDOWS) -> list[str]:
    return [f"{c}_MA{n}" for c in averaged_columns() for n in windows]


def feature_columns(windows: Sequence[int] = MA_WINDOWS) -> list[str]:
    """The 109 feature names in order; the label is not among them."""
    return aggregate_columns() + delta_columns() + moving_average_names(windows)


def feature_specs(windows: Sequence[int] = MA_WINDOWS) -> list[tuple[int, str, str, str, int | None]]:
    """(position, feature, source, aggregate, window) for each feature, positions from 1."""
    specs: list[tuple[str, str, str, int | None]] = []
    for prefix, source, aggs in AGGREGATES:
        specs += [(f"{prefix}_{agg}", source, agg, None) for agg in aggs]
    specs += [(name, prefix, "range", None) for name, prefix in DELTAS]
    specs += [(f"{c}_MA{n}", c, "moving_average", n) for c in averaged_columns() for n in windows]
    return [(i + 1, *s) for i, s in enumerate(specs)]


FEATURE_SPEC_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("feature", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("aggregate", T.StringType(), False),
    T.StructField("window", T.IntegerType(), True),
])


def feature_names(spark: SparkSession, daily_wide: DataFrame | None = None,
                  windows: Sequence[int] = MA_WINDOWS) -> DataFrame:
    """The ordered feature list as a table (109 rows).

    When ``daily_wide`` is given, the list is checked against its columns, so
    the names always describe the table they index.
    """
    specs = feature_specs(windows)
    if daily_wide is not None:
        missing = [s[1] for s in specs if s[1] not in daily_wide.columns]
        if missing:
            raise ValueError(f"daily table lacks feature columns: {missing}")
    return spark.createDataFrame(specs, FEATURE_SPEC_SCHEMA)


def align_hourly(weather: DataFrame, temp: DataFrame, humid: DataFrame,
                 forecast: DataFrame) -> DataFrame:
    """Full outer alignment on (site_id, exact instant) of the four hourly inputs.

    ``weather``: site_id, ts, temp_ext, humid_ext, sunshine_duration (historical, ts known).
    ``temp`` / ``humid``: site_id, ts, temp_int / humid_int. ``forecast``: next-day weather.
    Repeated instants on any side multiply rows.
    """
    keys = ["site_id", "ts"]
    out = (weather.join(temp, keys, "full").join(humid, keys, "full").join(forecast, keys, "full"))
    return out.select(*JOINED_COLUMNS[:-2])


def hourly_differences(aligned: DataFrame) -> DataFrame:
    """Indoor minus outdoor temperature and humidity; null when either is null."""
    return aligned.withColumns({
        "temp_diff_int_ext": F.col("temp_int") - F.col("temp_ext"),
        "humid_diff_int_ext": F.col("humid_int") - F.col("humid_ext"),
    })


def require_temperatures(hours: DataFrame) -> DataFrame:
    """Hours with both indoor and outdoor temperature; other measures may be null."""
    return hours.where(F.col("temp_ext").isNotNull() & F.col("temp_int").isNotNull())


def joined_hours(weather: DataFrame, temp: DataFrame, humid: DataFrame,
                 forecast: DataFrame) -> DataFrame:
    """Ten aligned measures for hours having both temperatures.

    Equal to the full outer alignment filtered on both temperatures, but
    written as inner / left / left joins so no unmatched rows are shuffled.
    """
    keys = ["site_id", "ts"]
    out = (weather.join(temp, keys, "inner").join(humid, keys, "left").join(forecast, keys, "left"))
    out = out.where(F.col("temp_ext").isNotNull() & F.col("temp_int").isNotNull())
    return hourly_differences(out).select(*JOINED_COLUMNS)


def joined_hours_from_indoor(weather: DataFrame, indoor: DataFrame, forecast: DataFrame) -> DataFrame:
    """``joined_hours`` with the indoor series given as one row per hour (temp_int, humid_int).

    Each resampled series has one row per hour, so joining the pivoted indoor
    table equals joining temperature and humidity separately.
    """
    keys = ["site_id", "ts"]
    out = (weather.join(indoor.where(F.col("temp_int").isNotNull()), keys, "inner")
           .join(forecast, keys, "left")
           .where(F.col("temp_ext").isNotNull()))
    return hourly_differences(out).select(*JOINED_COLUMNS)


def _aggregate(name: str, source: str):
    c = F.col(source)
    if name == "mean":
        return F.avg(c)
    if name == "min":
        return F.min(c)
    if name == "max":
        return F.max(c)
    if name == "sum":
        return F.coalesce(F.sum(c), F.lit(0.0))
    raise ValueError(name)


def daily_rollup(joined: DataFrame, zones: DataFrame) -> DataFrame:
    """The 30 aggregates per site and local day; an empty sum is 0, other empty aggregates null."""
    zoned = (joined.join(zones.select("site_id", "zone"), "site_id", "left")
             .withColumn("day", local_day("ts", F.coalesce(F.col("zone"), F.lit(DEFAULT_ZONE)))))
    aggs = [_aggregate(agg, source).alias(f"{prefix}_{agg}")
            for prefix, source, names in AGGREGATES for agg in names]
    return zoned.groupBy("site_id", "day").agg(*aggs)


def daily_ranges(daily: DataFrame) -> DataFrame:
    """Adds the four daily ranges (max - min); forecasts get none."""
    return daily.withColumns({name: F.col(f"{prefix}_max") - F.col(f"{prefix}_min")
                              for name, prefix in DELTAS})


def daily_grid(rollup: DataFrame) -> DataFrame:
    """Every local day of each site's span; days without hours get sums 0 and other columns null."""
    return day_grid(rollup, zero_cols=sum_columns())


def with_moving_averages(grid: DataFrame, windows: Sequence[int] = MA_WINDOWS) -> DataFrame:
    """Adds the 75 trailing means; empty grid days hold a slot."""
    return grid.select("*", *moving_average_columns(averaged_columns(), windows))


def daily_features_wide(joined: DataFrame, zones: DataFrame, on_until: dt.date = ON_UNTIL,
                        on_from: dt.date = ON_FROM, windows: Sequence[int] = MA_WINDOWS,
                        lead_days: int = 0) -> DataFrame:
    """Labelled daily features as separate columns, days without indoor mean dropped last."""
    grid = daily_ranges(daily_grid(daily_rollup(joined, zones)))
    grid = grid.withColumn(LABEL, season_label("day", on_until, on_from, lead_days))
    smoothed = with_moving_averages(grid, windows)
    return smoothed.where(F.col("internal_temp_mean").isNotNull())


def pack_features(wide: DataFrame, windows: Sequence[int] = MA_WINDOWS) -> DataFrame:
    """site_id, day, label and the 109 features as one ordered array."""
    return wide.select("site_id", "day", F.col(LABEL).cast("bigint").alias(LABEL),
                       F.array(*[F.col(c).cast("double") for c in feature_columns(windows)])
                       .alias("features"))


def daily_features(joined: DataFrame, zones: DataFrame, on_until: dt.date = ON_UNTIL,
                   on_from: dt.date = ON_FROM, windows: Sequence[int] = MA_WINDOWS) -> DataFrame:
    """Aligned hours to one labelled row per site and kept local day."""
    return pack_features(daily_features_wide(joined, zones, on_until, on_from, windows), windows)
