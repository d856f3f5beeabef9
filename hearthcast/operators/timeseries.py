"""Regular hourly and daily series from irregular readings.

Readings are reduced to hourly means before anything is windowed, so every
window partition holds one sensor's hours (bounded by the time span), not its
raw readings, however chatty the sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.times import MICROS_PER_HOUR, local_hour_start

INDOOR_COLS = ("temp_int", "humid_int")
FILL_LIMIT_HOURS = 2
MA_WINDOWS = (3, 5, 7)
# Width of the buckets used to number readings without one task per sensor.
RANK_BUCKET_MICROS = 60_000_000


def hourly_mean(readings: DataFrame, data_cols: Sequence[str] = INDOOR_COLS) -> DataFrame:
    """Plain mean and count of readings per site, value column and local clock hour.

    ``readings`` needs site_id, data_col, ts, value and zone. ``hour`` is the
    instant at which the local clock hour containing the reading begins.
    """
    return (readings.where(F.col("data_col").isin(list(data_cols)))
            .withColumn("hour", local_hour_start("ts", "zone"))
            .groupBy("site_id", "data_col", "hour")
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")))


def _expand_gaps(rows: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str],
                 zero_cols: Sequence[str], fill_limit: int, step_micros: int | None) -> DataFrame:
    """Emit every step from each row up to (not including) the next row of its series.

    Each generated step keeps the row's values while it is at most
    ``fill_limit`` steps after it and holds null (or 0 for ``zero_cols``)
    afterwards. One window (partitioned by the series keys, over rows that are
    already one per step) replaces a grid of bounds joined back to the data.
    ``step_micros`` None means calendar days on a DATE column.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(time_col)
    nxt = F.lead(time_col).over(w)
    if step_micros is None:
        span = F.datediff(nxt, F.col(time_col))
    else:
        span = F.floor((F.unix_micros(nxt) - F.unix_micros(F.col(time_col))) / F.lit(step_micros))
    steps = rows.withColumn("_steps", F.coalesce(span, F.lit(1)).cast("int"))
    grown = steps.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_steps") - 1)))
    if step_micros is None:
        t = F.date_add(F.col(time_col), F.col("_k"))
    else:
        t = F.timestamp_micros(F.unix_micros(F.col(time_col)) + F.col("_k") * F.lit(step_micros))
    keep = F.col("_k") <= F.lit(fill_limit)
    others = [c for c in rows.columns if c not in (*keys, time_col)]
    out = [F.when(keep, F.col(c)).alias(c) if c in value_cols else
           F.when(keep, F.col(c)).otherwise(F.lit(0.0)).alias(c) if c in zero_cols else F.col(c)
           for c in others]
    return grown.select(*keys, t.alias(time_col), *out)


def time_grid(hourly: DataFrame, keys: Sequence[str] = ("site_id", "data_col"),
              time_col: str = "hour") -> DataFrame:
    """Every elapsed hour from each series' first to last hour; empty hours hold null."""
    rows = hourly.select(*keys, time_col, "value")
    return _expand_gaps(rows, keys, time_col, ["value"], [], 0, MICROS_PER_HOUR)


def bounded_ffill(grid: DataFrame, limit: int = FILL_LIMIT_HOURS,
                  keys: Sequence[str] = ("site_id", "data_col"), time_col: str = "hour") -> DataFrame:
    """Carry each value into at most ``limit`` following empty rows of a gap-free grid.

    Only original values are carried, so filled values never chain.
    """
    w = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(-limit, 0)
    return grid.withColumn("value", F.last("value", ignorenulls=True).over(w))


def resample_hourly(readings: DataFrame, data_cols: Sequence[str] = INDOOR_COLS,
                    limit: int = FILL_LIMIT_HOURS) -> DataFrame:
    """Irregular readings to a gap-filled hourly series: mean, grid, bounded fill."""
    return fill_hourly(hourly_mean(readings, data_cols), limit)


def fill_hourly(means: DataFrame, limit: int = FILL_LIMIT_HOURS) -> DataFrame:
    """Hourly means to a gap-filled series.

    The grid and the fill are one step: each observed hour is expanded up to
    the next observed hour, keeping its mean for ``limit`` hours.
    """
    hourly = means.select("site_id", "data_col", "hour", "value")
    return _expand_gaps(hourly, ("site_id", "data_col"), "hour", ["value"], [], limit, MICROS_PER_HOUR)


def day_grid(daily: DataFrame, keys: Sequence[str] = ("site_id",), day_col: str = "day",
             zero_cols: Sequence[str] = ()) -> DataFrame:
    """Every local day from each series' first to last day; absent days hold null (0 for ``zero_cols``)."""
    values = [c for c in daily.columns if c not in (*keys, day_col) and c not in zero_cols]
    return _expand_gaps(daily, keys, day_col, values, list(zero_cols), 0, None)


def moving_average_columns(columns: Sequence[str], windows: Sequence[int] = MA_WINDOWS,
                           keys: Sequence[str] = ("site_id",), order_col: str = "day"):
    """Trailing means ``<col>_MA<n>`` over the row and the n - 1 rows before it.

    All expressions share one partitioning and ordering, so Spark evaluates
    them in a single Window operator after one exchange.
    """
    base = Window.partitionBy(*keys).orderBy(order_col)
    return [F.avg(c).over(base.rowsBetween(1 - n, 0)).alias(f"{c}_MA{n}")
            for c in columns for n in windows]


def day_coverage(readings: DataFrame) -> DataFrame:
    """First, last and number of distinct local days with readings per site and value column."""
    return (readings.groupBy("site_id", "data_col")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.countDistinct("day").alias("n_days")))


def last_day_slice(readings: DataFrame, keys: Sequence[str] = ("site_id", "data_col")) -> DataFrame:
    """All readings on each series' newest local day.

    The newest day comes from a grouped maximum and is joined back, so a hot
    sensor is never ranked in one task.
    """
    keys = list(keys)
    newest = readings.groupBy(*keys).agg(F.max("day").alias("day"))
    return readings.join(newest, [*keys, "day"], "left_semi")


def time_order(readings: DataFrame, keys: Sequence[str] = ("site_id", "data_col"),
               time_col: str = "ts") -> DataFrame:
    """Number each series' readings 1, 2, ... by ascending time, missing times last.

    Readings are ranked inside one-minute buckets and shifted by the running
    count of earlier buckets, which is computed on the small table of bucket
    counts. No task holds a whole series, however many readings it has.
    """
    keys = list(keys)
    # Missing times share the last bucket, so they are numbered after all others.
    bucket = F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(RANK_BUCKET_MICROS)),
                        F.lit(2**63 - 1).cast("long"))
    tagged = readings.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # Ties on time are ordered by value, so equal rows are the only ones left in any order.
    order = [F.col(time_col).asc_nulls_last()] + ([F.col("value")] if "value" in readings.columns else [])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = tagged.withColumn("_within", F.row_number().over(within))
    return (ranked.join(offsets, [*keys, "_bucket"], "inner")
            .withColumn("seq", (F.col("_offset") + F.col("_within")).cast("bigint"))
            .drop("_bucket", "_offset", "_within"))
