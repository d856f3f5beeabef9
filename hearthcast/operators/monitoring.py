"""What an operator watches: silent sensors, boiler use, and how predictions and forecasts turned out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.times import (
    MICROS_PER_HOUR, local_day, local_hour_start, shift_elapsed_hours, site_zone,
)
from hearthcast.operators.timeseries import FILL_LIMIT_HOURS, INDOOR_COLS, hourly_mean, resample_hourly


def day_start(day: Column, zone: Column) -> Column:
    """The instant at which a local day begins."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def _hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def sensor_outages(readings: DataFrame, data_cols: Sequence[str] = INDOOR_COLS,
                   fill_limit: int = FILL_LIMIT_HOURS) -> DataFrame:
    """Unbroken runs of more than ``fill_limit`` hours in which an indoor sensor sent nothing.

    A sensor is watched from its first hour to the last hour in which its site
    sent anything. Only hours with readings are compared, never the readings.
    """
    hours = readings.select("site_id", "data_col", "zone", local_hour_start("ts", F.col("zone")).alias("hour")).distinct()
    last = hours.groupBy("site_id").agg(F.max("hour").alias("last_hour"))
    following = F.lead("hour").over(Window.partitionBy("site_id", "data_col").orderBy("hour"))
    runs = (hours.where(F.col("data_col").isin(list(data_cols))).withColumn("next_hour", following)
            .join(last, "site_id")
            .withColumn("start_hour", shift_elapsed_hours("hour", 1))
            .withColumn("end_hour", F.coalesce("next_hour", shift_elapsed_hours("last_hour", 1)))
            .withColumn("n_hours", _hours_between(F.col("start_hour"), F.col("end_hour")).cast("long"))
            .where(F.col("n_hours") > fill_limit))
    # The first hours are filled; a day is lost when it lies wholly in the rest.
    empty_from = shift_elapsed_hours("start_hour", fill_limit)
    first_day = F.date_add(local_day(F.timestamp_micros(F.unix_micros(empty_from) - 1), F.col("zone")), 1)
    lost = F.greatest(F.datediff(local_day("end_hour", F.col("zone")), first_day), F.lit(0))
    return runs.select("site_id", "data_col", "start_hour", "end_hour", "n_hours",
                       F.col("next_hour").isNull().alias("ongoing"), lost.cast("long").alias("lost_days"))


def state_changes_by_day(readings: DataFrame, data_col: str) -> DataFrame:
    """Per site and local day with readings of an on/off sensor: its first instant, its use and its last value.

    ``on_hours`` covers the time from the first reading to the end of the day.
    Of several readings at one instant the greatest value holds.
    """
    events = (readings.where(F.col("data_col") == data_col)
              .groupBy("site_id", "zone", "day", "ts").agg(F.max("value").alias("value")))
    end = day_start(F.date_add("day", 1), F.col("zone"))
    until = F.coalesce(F.lead("ts").over(Window.partitionBy("site_id", "day").orderBy("ts")), end)
    return (events.withColumn("on_hours", F.col("value") * _hours_between(F.col("ts"), until))
            .groupBy("site_id", "zone", "day")
            .agg(F.min("ts").alias("first_ts"), F.sum("on_hours").alias("on_hours"), F.max("value").alias("max_value"),
                 F.max_by("value", "ts").alias("last_value")))


def boiler_duty_cycle(readings: DataFrame) -> DataFrame:
    """Share of each local day that a site's boiler was on; a value holds until the next reading."""
    by_site = Window.partitionBy("site_id").orderBy("day")
    days = (state_changes_by_day(readings, "boiler_state")
            .withColumn("carried", F.lag("last_value").over(by_site))
            .withColumn("n_days", F.coalesce(F.datediff(F.lead("day").over(by_site), F.col("day")), F.lit(1)))
            .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)))
            .withColumn("day", F.date_add("day", F.col("nth")))
            .withColumn("start", day_start(F.col("day"), F.col("zone")))
            .withColumn("length", _hours_between(F.col("start"), day_start(F.date_add("day", 1), F.col("zone")))))
    before_first = _hours_between(F.col("start"), F.col("first_ts"))
    has_readings = F.col("nth") == 0
    on_hours = F.when(has_readings, F.col("on_hours") + F.coalesce("carried", F.lit(0.0)) * before_first).otherwise(
        F.col("last_value") * F.col("length"))
    known = F.when(has_readings & F.col("carried").isNull(), F.col("length") - before_first).otherwise(F.col("length"))
    return (days.select("site_id", "day", on_hours.alias("on_hours"), known.alias("known_hours"))
            .withColumn("on_share", F.col("on_hours") / F.col("known_hours")))


def boiler_hours(readings: DataFrame) -> DataFrame:
    """For every local clock hour, how long a site's boiler was on and for how long that is known.

    A value holds until the next reading, the last one to the end of its day; of
    several readings at one instant the greatest counts. Readings are windowed
    within their hour only, and hours within their site.
    """
    events = (readings.where(F.col("data_col") == "boiler_state")
              .groupBy("site_id", "zone", local_hour_start("ts", "zone").alias("hour"), "ts")
              .agg(F.max("value").alias("value")))
    until = F.coalesce(F.lead("ts").over(Window.partitionBy("site_id", "hour").orderBy("ts")),
                       shift_elapsed_hours("hour", 1))
    hours = (events.withColumn("on_hours", F.col("value") * _hours_between(F.col("ts"), until))
             .groupBy("site_id", "zone", "hour")
             .agg(F.min("ts").alias("first_ts"), F.sum("on_hours").alias("on_hours"),
                  F.max_by("value", "ts").alias("last_value")))
    by_site = Window.partitionBy("site_id").orderBy("hour")
    end_of_day = day_start(F.date_add(local_day("hour", "zone"), 1), F.col("zone"))
    following = F.coalesce(F.lead("hour").over(by_site), end_of_day)
    n_hours = F.greatest(F.round(_hours_between(F.col("hour"), following)).cast("int"), F.lit(1))
    grown = (hours.withColumn("carried", F.lag("last_value").over(by_site)).withColumn("n_hours", n_hours)
             .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("n_hours") - 1))))
    before_first = _hours_between(F.col("hour"), F.col("first_ts"))
    has_readings = F.col("nth") == 0
    on_hours = F.when(has_readings, F.col("on_hours") + F.coalesce("carried", F.lit(0.0)) * before_first).otherwise(
        F.col("last_value"))
    known = F.when(has_readings & F.col("carried").isNull(), 1 - before_first).otherwise(F.lit(1.0))
    hour = F.timestamp_micros(F.unix_micros("hour") + F.col("nth") * F.lit(MICROS_PER_HOUR))
    return grown.select("site_id", "zone", hour.alias("hour"), on_hours.alias("on_hours"), known.alias("known_hours"))


def comfort_hours(readings: DataFrame, low: float = 19.0, high: float = 22.0) -> DataFrame:
    """Hours per local day with the boiler on and the indoor temperature from ``low`` to ``high``.

    An hour's temperature is its gap-filled mean. ``known_hours`` is the time in
    which both temperature and boiler are known; days without any have no row.
    """
    temperature = (resample_hourly(readings, ["temp_int"]).where(F.col("value").isNotNull())
                   .select("site_id", "hour", F.round("value", 6).between(low, high).alias("in_band")))
    hours = boiler_hours(readings).join(temperature, ["site_id", "hour"])
    return (hours.groupBy("site_id", local_day("hour", "zone").alias("day"))
            .agg(F.sum(F.when(F.col("in_band"), F.col("on_hours")).otherwise(0.0)).alias("comfort_hours"),
                 F.sum("known_hours").alias("known_hours"))
            .where(F.col("known_hours") > 0))


def heat_loss(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """The share of the indoor-outdoor gap that each house loses per hour while its boiler is off.

    It is the slope, through the origin, of the fall in indoor temperature from
    one hour to the next over the mean gap of the two. Filled hours don't count.
    """
    indoor = hourly_mean(readings, ["temp_int"]).select("site_id", "hour", F.col("value").alias("indoor"))
    outdoor = (weather.where((F.col("kind") == "historical") & F.col("ts").isNotNull() & F.col("temp_ext").isNotNull())
               .groupBy("site_id", F.col("ts").alias("hour")).agg(F.avg("temp_ext").alias("outdoor")))
    off = boiler_hours(readings).where((F.col("known_hours") == 1) & (F.col("on_hours") == 0)).select("site_id", "hour")
    by_site = Window.partitionBy("site_id").orderBy("hour")
    gap = F.col("indoor") - F.col("outdoor")
    steps = (indoor.join(outdoor, ["site_id", "hour"]).join(off, ["site_id", "hour"])
             .select("site_id", "hour", F.lead("hour").over(by_site).alias("next_hour"),
                     (F.col("indoor") - F.lead("indoor").over(by_site)).alias("fall"),
                     ((gap + F.lead(gap).over(by_site)) / 2).alias("gap"))
             .where(F.col("next_hour") == shift_elapsed_hours("hour", 1)))
    return (steps.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_steps"),
                 (F.sum(F.col("fall") * F.col("gap")) / F.nullif(F.sum(F.col("gap") * F.col("gap")), F.lit(0.0)))
                 .alias("loss_rate")))


def reading_gaps_by_hub(readings: DataFrame, end: dt.datetime, data_cols: Sequence[str] = INDOOR_COLS,
                        fill_limit: int = FILL_LIMIT_HOURS) -> DataFrame:
    """Hours in which sensors fell silent, with the share of the site's sensors that did so or were silent.

    A sensor is silent in runs of more than ``fill_limit`` hours without readings
    before ``end``. When all sensors fall silent at once, the hub is the likely cause.
    """
    hours = (readings.where(F.col("data_col").isin(list(data_cols)))
             .select("site_id", "data_col", local_hour_start("ts", "zone").alias("hour")).distinct()
             .where(F.col("hour") < F.lit(end)))
    by_sensor = Window.partitionBy("site_id", "data_col").orderBy("hour")
    runs = hours.select("site_id", F.lag("hour").over(by_sensor).isNull().alias("is_first"), "hour",
                        shift_elapsed_hours("hour", 1).alias("start"),
                        F.coalesce(F.lead("hour").over(by_sensor), F.lit(end)).alias("stop"))
    is_gap = F.ceil(_hours_between(F.col("start"), F.col("stop"))) > fill_limit
    # Each sensor counts from just after its first hour; a gap begins at its start and is over at its stop.
    changes = F.filter(F.array(
        F.when(F.col("is_first"), F.struct(F.timestamp_micros(F.unix_micros("hour") + 1).alias("hour"),
                                           F.lit(1).alias("sensors"), F.lit(0).alias("fell"), F.lit(0).alias("silent"))),
        F.when(is_gap, F.struct(F.col("start").alias("hour"), F.lit(0).alias("sensors"), F.lit(1).alias("fell"),
                                F.lit(1).alias("silent"))),
        F.when(is_gap, F.struct(F.col("stop").alias("hour"), F.lit(0).alias("sensors"), F.lit(0).alias("fell"),
                                F.lit(-1).alias("silent")))), lambda c: c.isNotNull())
    so_far = Window.partitionBy("site_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (runs.select("site_id", F.inline(changes)).groupBy("site_id", "hour")
            .agg(*[F.sum(c).alias(c) for c in ("sensors", "fell", "silent")])
            .select("site_id", "hour", "fell", F.sum("sensors").over(so_far).alias("n_sensors"),
                    F.sum("silent").over(so_far).alias("silent"))
            .where(F.col("fell") > 0)
            .select("site_id", "hour", "n_sensors", (F.col("fell") / F.col("n_sensors")).alias("fell_share"),
                    (F.col("silent") / F.col("n_sensors")).alias("silent_share")))


def freezing_flag_agreement(published: DataFrame, readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Whether each site's last published prediction for a day agreed with its own freezing flag."""
    latest = (published.where(F.col("prediction").isNotNull()).groupBy("site_id", F.col("run_date").alias("day"))
              .agg(F.max_by("prediction", F.struct("published_at", "publication_id")).alias("prediction")))
    flags = state_changes_by_day(readings, "freezing_on").drop("zone", "on_hours")
    earlier = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (latest.join(flags, ["site_id", "day"], "full")
            .withColumn("carried", F.last("last_value", ignorenulls=True).over(earlier))
            .where(F.col("prediction").isNotNull())
            .join(zones.select("site_id", "zone"), "site_id", "left"))
    start = day_start(F.col("day"), site_zone("zone"))
    # A reading at the day's very start replaces the carried value at once.
    carried = F.when(F.col("first_ts").isNull() | (F.col("first_ts") > start), F.col("carried"))
    flag = F.greatest(carried, F.col("max_value")).cast("int")
    return (days.select("site_id", F.col("day").alias("run_date"), "prediction", flag.alias("flag_on"))
            .withColumn("agrees", F.col("prediction") == F.col("flag_on")))


def forecast_accuracy(hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean error and mean absolute error of each day's forecast against the weather observed later."""
    measures = {"temp": "temp_ext", "humid": "humid_ext", "sunshine": "sunshine_duration"}
    known = hours.where(F.col("ts").isNotNull())
    forecast = known.where(F.col("kind") == "forecast").select("site_id", "ts", *measures.values())
    observed = known.where(F.col("kind") == "historical").select(
        "site_id", "ts", *[F.col(c).alias(f"observed_{c}") for c in measures.values()])
    errors = {name: F.col(c) - F.col(f"observed_{c}") for name, c in measures.items()}
    means = [kind for name, error in errors.items()
             for kind in (F.avg(error).alias(f"{name}_bias"), F.avg(F.abs(error)).alias(f"{name}_mae"))]
    return (forecast.join(observed, ["site_id", "ts"]).join(zones.select("site_id", "zone"), "site_id", "left")
            .groupBy("site_id", local_day("ts", site_zone("zone")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hours"), *means))


def feature_drift(features: DataFrame, names: Sequence[str], cutoff: dt.date) -> DataFrame:
    """Greatest distance between each feature's distributions before ``cutoff`` and from it on.

    Equal values are counted first. Their running shares are summed within whole
    numbers and shifted by the counts of the smaller ones, so no task holds all
    values of a feature.
    """
    is_recent = F.col("day") >= F.lit(cutoff)
    counts = (features.select(is_recent.alias("recent"), F.posexplode("features").alias("position", "x"))
              .groupBy("position", F.round("x", 6).alias("x"))
              .agg(F.sum((~F.col("recent")).cast("long")).alias("earlier"),
                   F.sum(F.col("recent").cast("long")).alias("recent")))
    known = counts.where(F.col("x").isNotNull()).withColumn("whole", F.floor("x"))
    sizes = known.groupBy("position", "whole").agg(F.sum("earlier").alias("e"), F.sum("recent").alias("r"))
    smaller = Window.partitionBy("position").orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("position")
    offsets = sizes.select("position", "whole", *[f(c) for c in ("e", "r") for f in (
        lambda c: F.coalesce(F.sum(c).over(smaller), F.lit(0)).alias(f"{c}_before"),
        lambda c: F.sum(c).over(every).alias(f"{c}_all"))])
    running = Window.partitionBy("position", "whole").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)

    def share(side: str, short: str) -> Column:
        return (F.col(f"{short}_before") + F.col(f"{side}_so_far")) / F.nullif(F.col(f"{short}_all"), F.lit(0))

    distances = (known.select("position", "whole", F.sum("earlier").over(running).alias("earlier_so_far"),
                              F.sum("recent").over(running).alias("recent_so_far"))
                 .join(offsets, ["position", "whole"])
                 .groupBy("position").agg(F.max(F.abs(share("earlier", "e") - share("recent", "r"))).alias("distance")))
    is_null = F.col("x").isNull()
    totals = counts.groupBy("position").agg(
        *[F.coalesce(F.sum(F.when(cond, F.col(side))), F.lit(0)).alias(f"{prefix}_{side}")
          for prefix, cond in (("n", ~is_null), ("nulls", is_null)) for side in ("earlier", "recent")])
    named = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position") + 1)
    return (totals.join(distances, "position", "left")
            .select(named.alias("feature"), "n_earlier", "n_recent", "nulls_earlier", "nulls_recent", "distance"))
