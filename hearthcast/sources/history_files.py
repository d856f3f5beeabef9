"""Import of per-sensor history CSV files into the history store.

An installation for one house keeps a CSV file for each sensor, with a header
and the columns time and value. The files lie in folders named
``site_id=<id>/data_col=<column>``, which tell whose readings they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthcast.functions.times import local_day, parse_history_time, site_zone
from hearthcast.sources.history_store import HistoryStore, new_run_id

FILE_SCHEMA = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("data_col", T.StringType()),
])
# Runs of the store whose names begin like this are imports.
IMPORT = "import-"


def read_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all files with typed ``ts`` and ``value``, the ``file`` and the ``reason`` why a row is unusable."""
    rows = (spark.read.schema(FILE_SCHEMA).option("header", True).csv(folder)
            .withColumnRenamed("datetime", "time_text").withColumnRenamed("value", "value_text")
            .select("*", F.col("_metadata.file_path").alias("file")))
    number = F.expr("try_cast(value_text as double)")
    typed = rows.select("site_id", "data_col", "file", "time_text", "value_text",
                        parse_history_time("time_text").alias("ts"), F.when(~F.isnan(number), number).alias("value"))
    return typed.withColumn("reason", F.when(F.col("ts").isNull(), "no readable time")
                            .when(F.col("value").isNull(), "no readable value"))


def import_history(store: HistoryStore, folder: str, zones: DataFrame, rejects_dir: str) -> DataFrame:
    """Add the files of sensors that no earlier import has brought; returns the rows added.

    Unusable rows are written to ``rejects_dir`` with their reason. A stopped
    import leaves nothing that counts, and the next one starts it again.
    """
    imported = store.read().where(F.col("run_id").startswith(IMPORT)).select("site_id", "data_col").distinct()
    rows = (read_history_files(store.spark, folder).join(imported, ["site_id", "data_col"], "left_anti")
            .join(zones.select("site_id", "zone"), "site_id", "left"))
    rows.where(F.col("reason").isNotNull()).select(
        "site_id", "data_col", "file", "time_text", "value_text", "reason").write.parquet(rejects_dir)
    good = rows.where(F.col("reason").isNull()).withColumn("day", local_day("ts", site_zone("zone")))
    return store.written(store.append(good, IMPORT + new_run_id()))
