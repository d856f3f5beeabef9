"""Continuous ingestion of landed hub states.

Each micro-batch is decoded like ``export_readings`` and merged into a
readings table by row identity (every state column but landed_at, as a
SHA-256 key). The table itself is the de-duplication state, so nothing grows
in executor memory however long the stream runs, and a row landed again on a
later night adds nothing.

Tables only ever grow. Each batch is appended under its own attempt folder
and counts once a commit marker ``_commits/<batch>_<attempt>`` exists; the
marker is created only after the write succeeded. A batch replayed after a
failure carries the same rows (the stream's checkpoint guarantees it), so a
committed batch is skipped and an uncommitted attempt is simply ignored. The
checkpoint makes a restart resume where it stopped. ``merge_files`` gathers the
small files of many batches in few large ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthcast.functions.states import decode_state
from hearthcast.functions.times import local_day, local_hour_start, parse_instant, site_zone
from hearthcast.operators.ingest import STATE_IDENTITY, input_sensors, site_zones
from hearthcast.schemas import STATE_CHANGES
from hearthcast.session import list_names, path_exists, write_text

# Landed files that one batch takes at most, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000

READINGS_TABLE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("data_col", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])
HOURLY_DELTA_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("data_col", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("value_sum", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as a glob."""
    trimmed = path.rstrip("/")
    if trimmed.endswith(".parquet") and not trimmed.endswith("]"):
        return trimmed[:-1] + "[" + trimmed[-1] + "]"
    return trimmed


def read_state_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Landed state rows as a stream with the declared schema; oldest files first."""
    reader = spark.readStream.schema(STATE_CHANGES).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(path))


def row_key() -> F.Column:
    """SHA-256 of the state identity: every column but landed_at."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in STATE_IDENTITY])), 256)


def decode_batch(batch: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """One micro-batch of state rows to keyed readings (one row per identity)."""
    zones = site_zones(sites).select("site_id", "zone")
    routed = batch.join(input_sensors(catalog), ["site_id", "entity_id"], "inner")
    decoded = (routed.withColumn("value", decode_state("kind", "state"))
               .withColumn("ts", parse_instant("last_changed"))
               .where(F.col("value").isNotNull() & F.col("ts").isNotNull())
               .withColumn("row_key", row_key())
               .dropDuplicates(["row_key"]))
    return (decoded.join(zones, "site_id", "left")
            .withColumn("zone", site_zone("zone"))
            .withColumn("day", local_day("ts", "zone")))


def committed_batches(spark: SparkSession, table_path: str) -> dict[int, str]:
    """batch_id -> committed attempt of an append-only batch table."""
    out: dict[int, str] = {}
    for name in list_names(spark, f"{table_path}/_commits"):
        batch, _, attempt = name.partition("_")
        if batch.isdigit() and attempt:
            out.setdefault(int(batch), attempt)
    return out


def _merged_files(spark: SparkSession, table_path: str) -> tuple[int, str | None]:
    """The last batch whose rows were gathered in large files, and their folder; (-1, None) without any."""
    found = [(int(name.partition("_")[0]), name) for name in list_names(spark, f"{table_path}/_merges")]
    last, name = max(found, default=(-1, None))
    return last, name and f"{table_path}/merged/{name}"


def _committed_rows(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    last, merged = _merged_files(spark, table_path)
    commits = [(b, a) for b, a in sorted(committed_batches(spark, table_path).items()) if b > last]
    rows = spark.read.schema(schema).parquet(merged) if merged else spark.createDataFrame([], schema)
    if not commits or not path_exists(spark, f"{table_path}/data"):
        return rows
    newer = spark.read.schema(schema).parquet(f"{table_path}/data").where(F.col("batch_id") > F.lit(last))
    keys = spark.createDataFrame(commits, "batch_id long, attempt string")
    newer = newer.join(keys, ["batch_id", "attempt"], "left_semi").select(*schema.names)
    return rows.select(*schema.names).unionByName(newer) if merged else newer


def merge_files(spark: SparkSession, table_path: str, schema: T.StructType) -> None:
    """Gather the rows of all committed batches in few large files, from which readers then take them.

    Run it between two runs of the stream. It counts once its marker is written;
    the small files are left for the table's owner to remove.
    """
    commits = committed_batches(spark, table_path)
    last, _ = _merged_files(spark, table_path)
    if not commits or max(commits) <= last:
        return
    name = f"{max(commits)}_{uuid.uuid4().hex}"
    rows = _committed_rows(spark, table_path, schema)
    by_day = ["day"] if "day" in schema.names else []
    rows.hint("rebalance", *by_day).write.partitionBy(*by_day).parquet(f"{table_path}/merged/{name}")
    write_text(spark, f"{table_path}/_merges/{name}", "")


def _commit(spark: SparkSession, table_path: str, batch_id: int, attempt: str) -> None:
    write_text(spark, f"{table_path}/_commits/{batch_id}_{attempt}", "")


def read_readings_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows of committed batches of a readings table."""
    return _committed_rows(spark, path, READINGS_TABLE_SCHEMA)


def merge_readings(spark: SparkSession, decoded: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Append the batch's readings whose identity no earlier batch stored; returns them.

    Only the calendar days present in the batch are scanned (partition
    pruning on ``day``); their list is small, bounded by the days a batch spans.
    A batch that is already committed is not written again.
    """
    if batch_id not in committed_batches(spark, table_path):
        decoded = decoded.persist()
        days = [r["day"] for r in decoded.select("day").distinct().collect()]
        stored = (read_readings_table(spark, table_path)
                  .where(F.col("day").isin(days) & (F.col("batch_id") < F.lit(batch_id)))
                  .select("row_key", "day"))
        attempt = uuid.uuid4().hex
        new = (decoded.join(stored, ["row_key", "day"], "left_anti")
               .select("site_id", "data_col", "entity_id", "ts", "value", "last_updated", "row_key", "day",
                       F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt")))
        new.write.mode("append").partitionBy("day", "batch_id", "attempt").parquet(f"{table_path}/data")
        decoded.unpersist()
        _commit(spark, table_path, batch_id, attempt)
    return read_readings_table(spark, table_path).where(F.col("batch_id") == F.lit(batch_id))


def merge_batch_writer(spark: SparkSession, catalog: DataFrame, sites: DataFrame, table_path: str,
                       on_new: Callable[[DataFrame, int], None] | None = None):
    """A foreachBatch function that merges each batch and hands its new rows to ``on_new``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = merge_readings(spark, decode_batch(batch, catalog, sites), table_path, int(batch_id))
        if on_new is not None:
            on_new(new, int(batch_id))
    return write


def run_merge_stream(spark: SparkSession, source_path: str, catalog: DataFrame, sites: DataFrame,
                     table_path: str, checkpoint_path: str, files_per_trigger: int = FILES_PER_BATCH,
                     on_new: Callable[[DataFrame, int], None] | None = None) -> None:
    """Consume everything landed so far (available-now trigger) and stop."""
    stream = read_state_stream(spark, source_path, files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(merge_batch_writer(spark, catalog, sites, table_path, on_new))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def readings_view(spark: SparkSession, table_path: str) -> DataFrame:
    """The readings table as readers see it."""
    return read_readings_table(spark, table_path).select(
        "site_id", "data_col", "entity_id", "ts", "value", "day", "last_updated")


INDOOR = ("temp_int", "humid_int")


def hourly_delta_writer(spark: SparkSession, sites: DataFrame, hourly_path: str):
    """Adds each batch's new indoor readings to the hourly table as (sum, count) deltas."""
    zones = site_zones(sites).select("site_id", "zone")

    def write(new: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, hourly_path):
            return
        attempt = uuid.uuid4().hex
        delta = (new.where(F.col("data_col").isin(list(INDOOR)))
                 .join(zones, "site_id", "left")
                 .withColumn("hour", local_hour_start("ts", site_zone("zone")))
                 .groupBy("site_id", "data_col", "hour")
                 .agg(F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("n"))
                 .withColumn("batch_id", F.lit(batch_id).cast("long"))
                 .withColumn("attempt", F.lit(attempt)))
        delta.write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{hourly_path}/data")
        _commit(spark, hourly_path, batch_id, attempt)
    return write


def hourly_view(spark: SparkSession, hourly_path: str) -> DataFrame:
    """Current hourly means: the sums and counts of all committed batches per site, sensor and hour."""
    deltas = _committed_rows(spark, hourly_path, HOURLY_DELTA_SCHEMA)
    return (deltas.groupBy("site_id", "data_col", "hour")
            .agg((F.sum("value_sum") / F.sum("n")).alias("value"), F.sum("n").cast("bigint").alias("n")))


def run_hourly_stream(spark: SparkSession, source_path: str, catalog: DataFrame, sites: DataFrame,
                      work_path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Maintain indoor hourly means as state rows land; returns the current hourly table."""
    run_merge_stream(spark, source_path, catalog.where(F.col("data_col").isin(list(INDOOR))), sites,
                     f"{work_path}/readings", f"{work_path}/checkpoint", files_per_trigger,
                     hourly_delta_writer(spark, sites, f"{work_path}/hourly"))
    return hourly_view(spark, f"{work_path}/hourly")
