"""Declared schemas of the landing tables, payloads and outputs."""

from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("installed_at", T.TimestampType()),
])

SENSOR_CATALOG = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("data_col", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("role", T.StringType()),
])

STATE_CHANGES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("last_changed", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

STATE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SENSOR_HISTORY = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("data_col", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

PUBLISHED_PREDICTIONS = T.StructType([
    T.StructField("publication_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("day", T.DateType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

TABLES = {
    "sites": SITES,
    "sensor_catalog": SENSOR_CATALOG,
    "state_changes": STATE_CHANGES,
    "state_responses": STATE_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "sensor_history": SENSOR_HISTORY,
    "published_predictions": PUBLISHED_PREDICTIONS,
}

# A state-history response body: a list of lists of state objects. Only the
# fields read downstream are declared; other object fields are ignored.
STATE_OBJECT = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("last_changed", T.StringType()),
    T.StructField("last_updated", T.StringType()),
])
STATE_BODY = T.ArrayType(T.ArrayType(STATE_OBJECT))

# A weather response body: the zone of its wall-clock times and four
# parallel hourly arrays.
WEATHER_BODY = T.StructType([
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
        T.StructField("sunshine_duration", T.ArrayType(T.DoubleType())),
    ])),
])

# Typed readings produced by ingestion.
READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("data_col", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("day", T.DateType()),
])
