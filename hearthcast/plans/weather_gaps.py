"""Weather of the nearest site for days on which a site's own weather calls gave none.

The nearest site is searched in widening rings, each with a grid of cells as wide
as the ring, so a site is only compared with those around it. A gap that finds a
donor in one ring takes no part in the next, which keeps dense cities cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.times import local_day, site_zone
from hearthcast.session import new_run_dir

EARTH_RADIUS_KM = 6371.0
MAX_DISTANCE_KM = 50.0
# Widths of the search rings as parts of the greatest distance.
RINGS = (1 / 64, 1 / 8, 1)
METRE_KM = 0.001
MEASURES = ("temp_ext", "humid_ext", "sunshine_duration")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = half_chord(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_chord(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def located(sites: DataFrame) -> DataFrame:
    """Sites with a possible coordinate, and their zone."""
    possible = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return sites.where(possible).select("site_id", site_zone("tz").alias("zone"), "latitude", "longitude")


def _cell(width_km: float) -> list[Column]:
    """The cube of this width that holds a place; cubes have no seams at the poles or the date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / width_km)) for axis in axes]


def weather_by_day(hours: DataFrame, places: DataFrame) -> DataFrame:
    """Hours with a known instant and temperature, with their local day."""
    return (hours.where(F.col("ts").isNotNull() & F.col("temp_ext").isNotNull())
            .join(places.select("site_id", "zone"), "site_id")
            .select("site_id", "kind", local_day("ts", "zone").alias("day"), "ts", *MEASURES))


def missing_days(responses: DataFrame, known: DataFrame) -> DataFrame:
    """Days without weather between the first and last day that a site's calls of one kind asked for."""
    asked = (responses.groupBy("site_id", "kind").agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
             .where(F.col("first") <= F.col("last")))
    return (asked.select("site_id", "kind", F.explode(F.sequence("first", "last")).alias("day"))
            .join(known, ["site_id", "kind", "day"], "left_anti"))


def _nearest(gaps: DataFrame, donors: DataFrame, within_km: float) -> DataFrame:
    """The nearest donor of each gap that has one within this distance."""
    width = within_km + METRE_KM
    around = [F.explode(F.array(*[axis + F.lit(step) for step in (-1, 0, 1)])) for axis in _cell(width)]
    cells = ["cx", "cy", "cz"]
    near = reduce(lambda rows, i: rows.withColumn(cells[i], around[i]), range(3), gaps)
    there = donors.select("zone", "kind", "day", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                          "donor_site_id", *[axis.alias(c) for axis, c in zip(_cell(width), cells)])
    pairs = (near.join(there, ["zone", "kind", "day", *cells])
             .withColumn("distance_km", distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
             .where(F.col("distance_km") <= within_km))
    # Of sites equally near to the metre, the smaller id gives.
    best = F.min(F.struct(F.round("distance_km", 3).alias("metres"), "donor_site_id", "distance_km")).alias("best")
    return pairs.groupBy("site_id", "kind", "day").agg(best).select("site_id", "kind", "day", "best.donor_site_id",
                                                                    "best.distance_km")


def find_donors(spark: SparkSession, responses: DataFrame, hours: DataFrame, sites: DataFrame,
                max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """The donor of every (site_id, kind, day) without weather that has one of the same zone within ``max_km``.

    Sites without a possible coordinate neither give nor take.
    """
    folder = new_run_dir(spark, "weather-gaps")
    places = located(sites)
    weather_by_day(hours, places).select("site_id", "kind", "day").distinct().write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    missing_days(responses, known).join(places, "site_id").write.parquet(f"{folder}/gaps")
    gaps = spark.read.parquet(f"{folder}/gaps")
    # Sites at one place are equally near to all others.
    donors = (known.join(places, "site_id").groupBy("zone", "kind", "day", "latitude", "longitude")
              .agg(F.min("site_id").alias("donor_site_id")))
    found = []
    for i, part in enumerate(RINGS):
        # Inner rings end half a metre early, so that they never part two sites equally near to the metre.
        within = max_km if part == 1 else round(max_km * part, 3) - METRE_KM / 2
        _nearest(gaps, donors, within).write.parquet(f"{folder}/ring-{i}")
        found.append(spark.read.parquet(f"{folder}/ring-{i}"))
        gaps = gaps.join(found[-1], ["site_id", "kind", "day"], "left_anti")
    return reduce(DataFrame.unionByName, found)


def borrowed_weather(donors: DataFrame, hours: DataFrame, sites: DataFrame) -> DataFrame:
    """The donors' weather rows of each gap, under the site that lacks them."""
    given = weather_by_day(hours, located(sites)).withColumnRenamed("site_id", "donor_site_id")
    return donors.join(given, ["donor_site_id", "kind", "day"]).select(
        "site_id", "kind", "day", "ts", *MEASURES, "donor_site_id", "distance_km")


def with_borrowed_weather(spark: SparkSession, responses: DataFrame, hours: DataFrame, sites: DataFrame,
                          max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """``hours`` with the gaps filled; what a site has of a filled day, never a temperature, gives way."""
    donors = find_donors(spark, responses, hours, sites, max_km)
    zones = sites.select("site_id", site_zone("tz").alias("zone"))
    own = (hours.join(zones, "site_id", "left").withColumn("day", local_day("ts", site_zone("zone")))
           .join(donors, ["site_id", "kind", "day"], "left_anti").select(*hours.columns))
    return own.unionByName(borrowed_weather(donors, hours, sites).drop("day", "donor_site_id", "distance_km"),
                           allowMissingColumns=True)
