"""Hourly outdoor weather from landed weather-API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.times import DEFAULT_ZONE, local_day, localize_wall_clock, shift_elapsed_hours
from hearthcast.schemas import WEATHER_BODY

SECONDS_PER_HOUR = 3600.0
HOURLY_ARRAYS = ("time", "temperature_2m", "relative_humidity_2m", "sunshine_duration")


def sunshine_hours(seconds) -> F.Column:
    """Sunshine seconds in an hour to hours; null stays null."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return c / F.lit(SECONDS_PER_HOUR)


def _parsed(responses: DataFrame) -> DataFrame:
    """Responses with their parsed body.

    The body is exploded from an array of one, and not just a column, because
    Spark would parse it anew for every filter and field that uses it.
    """
    parsed = F.when(F.col("status") == 200, F.from_json(F.col("body"), WEATHER_BODY))
    sizes = [F.size(F.col(f"_p.hourly.{a}")) for a in HOURLY_ARRAYS]
    arrays_present = F.col("_p.hourly").isNotNull()
    for a in HOURLY_ARRAYS:
        arrays_present = arrays_present & F.col(f"_p.hourly.{a}").isNotNull()
    equal = arrays_present & (sizes[0] == sizes[1]) & (sizes[0] == sizes[2]) & (sizes[0] == sizes[3])
    return (responses.select("*", F.explode(F.array(parsed)).alias("_p"))
            .withColumn("_has_hourly", F.coalesce(F.col("_p.hourly").isNotNull(), F.lit(False)))
            .withColumn("_equal", F.coalesce(equal, F.lit(False))))


def _zip_rows(parsed: DataFrame) -> DataFrame:
    zipped = F.arrays_zip(*[F.col(f"_p.hourly.{a}").alias(a) for a in HOURLY_ARRAYS])
    return (parsed.select("response_id", "site_id", "kind",
                          F.col("_p.timezone").alias("zone"),
                          F.posexplode(zipped).alias("position", "h"))
            .select("response_id", F.col("position").cast("int").alias("position"), "site_id",
                    "kind", "zone", F.col("h.time").alias("datetime"),
                    F.col("h.temperature_2m").alias("temp_ext"),
                    F.col("h.relative_humidity_2m").alias("humid_ext"),
                    sunshine_hours(F.col("h.sunshine_duration")).alias("sunshine_duration")))


def weather_scan(responses: DataFrame) -> DataFrame:
    """Rows of every good response (refetches included), one per array position.

    Responses with an error status, no hourly object or arrays of unequal
    length give no rows.
    """
    good = _parsed(responses.where(F.col("status") == 200)).where(F.col("_equal"))
    return _zip_rows(good).drop("zone")


def sunshine_positions(responses: DataFrame) -> DataFrame:
    """Every position of the sunshine array of status-200 responses, in seconds and hours."""
    parsed = _parsed(responses.where(F.col("status") == 200)).where(F.col("_has_hourly"))
    flat = parsed.select("response_id", F.posexplode(F.col("_p.hourly.sunshine_duration"))
                         .alias("position", "sunshine_seconds"))
    return flat.select("response_id", F.col("position").cast("int").alias("position"),
                       "sunshine_seconds", sunshine_hours("sunshine_seconds").alias("sunshine_hours"))


def localize_times(responses: DataFrame) -> DataFrame:
    """Each wall-clock time of good responses with its instant in the body's zone."""
    rows = _zip_rows(_parsed(responses.where(F.col("status") == 200)).where(F.col("_equal")))
    zone = F.coalesce(F.col("zone"), F.lit(DEFAULT_ZONE))
    return rows.select("response_id", "position", zone.alias("zone"), "datetime",
                       localize_wall_clock("datetime", zone).alias("ts"))


def latest_response_ids(responses: DataFrame) -> DataFrame:
    """response_id of the latest fetch (ties: larger id) of each site, kind and requested period.

    A grouped maximum over the metadata columns: the response bodies are never
    shuffled, and any number of refetches of one period merge map-side.
    """
    latest = (responses.groupBy("site_id", "kind", "start_date", "end_date")
              .agg(F.max(F.struct("fetched_at", "response_id")).alias("_latest")))
    return latest.select(F.col("_latest.response_id").alias("response_id"))


def weather_hours(responses: DataFrame) -> DataFrame:
    """Hourly weather rows with instants that are correct across clock changes.

    Per site, kind and requested period only the latest fetch counts (ties:
    larger response_id); it must be a good response, else the period gives no
    rows. A repeated wall-clock hour gets a null ts; the row stays. Bodies are
    parsed where they are read, and the hourly rows are semi-joined to the
    latest ids.
    """
    good = _parsed(responses.where(F.col("status") == 200)).where(F.col("_equal"))
    rows = _zip_rows(good).join(latest_response_ids(responses), "response_id", "left_semi")
    zone = F.coalesce(F.col("zone"), F.lit(DEFAULT_ZONE))
    # Exploded for the same reason as the body: filters on the instant would work it out again.
    return rows.select("response_id", "position", "site_id", "kind",
                       F.col("datetime").alias("local_time"),
                       F.explode(F.array(localize_wall_clock("datetime", zone))).alias("ts"),
                       "temp_ext", "humid_ext", "sunshine_duration")


def weather_rejects(responses: DataFrame) -> DataFrame:
    """Responses that give no weather rows, with the reason they were set aside."""
    latest = latest_response_ids(responses).withColumn("_latest", F.lit(True))
    parsed = _parsed(responses).join(latest, "response_id", "left")
    reason = (F.when(F.col("_latest").isNull(), F.lit("superseded"))
              .when(F.col("status").isNull() | (F.col("status") != 200), F.lit("bad_status"))
              .when(~F.col("_has_hourly"), F.lit("unparseable"))
              .when(~F.col("_equal"), F.lit("unequal_lengths")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "site_id", "kind", "start_date", "end_date", "status", "reason"))


def union_weather(hours: DataFrame) -> DataFrame:
    """Observed and forecast rows stacked by column name, duplicates and null instants kept."""
    cols = ["site_id", "kind", "ts", "temp_ext", "humid_ext", "sunshine_duration"]
    observed = hours.where(F.col("kind") == "historical").select(*cols)
    forecast = hours.where(F.col("kind") == "forecast").select(*cols)
    return observed.unionByName(forecast, allowMissingColumns=True)


def drop_invalid_time(hours: DataFrame) -> DataFrame:
    """Rows whose instant is known; a repeated wall-clock hour loses both its rows."""
    return hours.where(F.col("ts").isNotNull())


def _with_local_day(hours: DataFrame, zones: DataFrame) -> DataFrame:
    return (hours.join(zones.select("site_id", "zone"), "site_id", "left")
            .withColumn("_day", local_day("ts", F.coalesce(F.col("zone"), F.lit(DEFAULT_ZONE)))))


def drop_first_day(hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows with an instant, minus each site's earliest local day among them."""
    timed = _with_local_day(drop_invalid_time(hours), zones)
    first = F.min("_day").over(Window.partitionBy("site_id"))
    return (timed.withColumn("_first", first).where(F.col("_day") != F.col("_first"))
            .select(*hours.columns))


def next_day_weather(hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Weather of instant t + 24 h placed on instant t.

    Observed rows are used where a local day has any; forecast rows fill the
    local days without observations (normally the run date). Each site's
    earliest local day is dropped first, because shifting it back would fall
    before the observed span. The shift is 24 elapsed hours.
    """
    timed = _with_local_day(drop_invalid_time(hours), zones)
    is_observed = (F.col("kind") == "historical").cast("int")
    day_observed = F.max(is_observed).over(Window.partitionBy("site_id", "_day"))
    used = (timed.withColumn("_observed_day", day_observed)
            .where((F.col("kind") == "historical")
                   | ((F.col("kind") == "forecast") & (F.col("_observed_day") == 0))))
    first = F.min("_day").over(Window.partitionBy("site_id"))
    kept = used.withColumn("_first", first).where(F.col("_day") != F.col("_first"))
    return kept.select("site_id", shift_elapsed_hours("ts", -24).alias("ts"),
                       F.col("temp_ext").alias("temp_forecast"),
                       F.col("humid_ext").alias("humid_forecast"),
                       F.col("sunshine_duration").alias("sunshine_duration_forecast"))
