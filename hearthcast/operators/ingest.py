"""From landed hub states and history-API responses to typed readings.

Both sources go through the same steps: route each state to its catalog
sensor, decode its text, parse its instant, collapse rows landed more than
once and derive the local day in the site's zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.states import binary_state, decode_state, numeric_state
from hearthcast.functions.times import local_day, parse_instant, site_zone
from hearthcast.schemas import STATE_BODY

# Every state_changes column but landed_at: two landings of the same state
# object agree on all of them.
STATE_IDENTITY = ("site_id", "entity_id", "state", "last_changed", "last_updated", "attributes")


def site_zones(sites: DataFrame) -> DataFrame:
    """One row per site: its zone (the default zone when unknown) and connector."""
    return sites.select("site_id", site_zone("tz").alias("zone"), "connector")


def input_sensors(catalog: DataFrame) -> DataFrame:
    """Catalog entities that feed readings (role 'input'), one row per site and entity."""
    return (catalog.where(F.col("role") == "input")
            .select("site_id", "entity_id", "sensor", "data_col", "kind"))


def zoned_sensors(catalog: DataFrame, sites: DataFrame, connector: str | None = None) -> DataFrame:
    """Input sensors with their site's zone; of one kind of connector only if given.

    Sites and catalog are both small beside the readings, which then need one
    join for sensor, zone and connector.
    """
    zones = site_zones(sites)
    if connector is not None:
        return input_sensors(catalog).join(zones.where(F.col("connector") == connector).drop("connector"), "site_id")
    return (input_sensors(catalog).join(zones.drop("connector"), "site_id", "left")
            .withColumn("zone", site_zone("zone")))


def route_sensors(states: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tag state rows with their input sensor, value column and decoder kind.

    Rows of entities outside the catalog, and of output entities, are dropped.
    The catalog has one row per sensor. Adaptive execution broadcasts it when
    its measured size allows and otherwise splits the partitions of hot sensors.
    """
    return states.join(input_sensors(catalog), ["site_id", "entity_id"], "inner")


def valid_readings(states: DataFrame, catalog: DataFrame) -> DataFrame:
    """Routed rows with a decodable value: site, value column, time text and value."""
    routed = route_sensors(states, catalog)
    return (routed.select("site_id", "data_col", "last_changed",
                          decode_state("kind", "state").alias("value"))
            .where(F.col("value").isNotNull()))


def numeric_states(states: DataFrame, catalog: DataFrame) -> DataFrame:
    """Numeric input states with their parsed value (null for junk)."""
    routed = route_sensors(states, catalog).where(F.col("kind") == "numeric")
    return routed.select("site_id", "entity_id", "state", numeric_state("state").alias("value"))


def binary_states(states: DataFrame, catalog: DataFrame) -> DataFrame:
    """Binary input states mapped to 1 (on), 0 (off) or null."""
    routed = route_sensors(states, catalog).where(F.col("kind") == "binary")
    return routed.select("site_id", "entity_id", "state", binary_state("state").alias("value"))


def parse_times(states: DataFrame) -> DataFrame:
    """Each state row's last_changed text with the instant it names."""
    return states.select("site_id", "entity_id", "last_changed",
                         parse_instant("last_changed").alias("ts"))


def export_readings(states: DataFrame, catalog: DataFrame, sites: DataFrame,
                    keep_landing: bool = False, connector: str | None = None) -> DataFrame:
    """Typed readings of every site's input sensors from landed hub state rows.

    Rows equal in every column but ``landed_at`` count once. Routing and
    decoding run before the collapse, so rows that can never become readings
    are not shuffled; the collapse is a grouped aggregate whose partial step
    merges copies map-side, so a large group of copies never lands whole in
    one task. Long attribute texts are grouped by their SHA-256 digest.

    Columns: site_id, data_col, entity_id, ts, value, day, zone, and with
    ``keep_landing`` also first_landed_at and last_updated. ``connector``
    restricts the readings to sites of that kind.
    """
    routed = states.join(zoned_sensors(catalog, sites, connector), ["site_id", "entity_id"])
    decoded = (routed
               .withColumn("value", decode_state("kind", "state"))
               .withColumn("ts", parse_instant("last_changed"))
               .where(F.col("value").isNotNull() & F.col("ts").isNotNull()))
    collapsed = (decoded
                 .groupBy("site_id", "entity_id", "state", "last_changed", "last_updated",
                          F.sha2(F.col("attributes"), 256).alias("attributes_digest"),
                          "data_col", "ts", "value", "zone")
                 .agg(F.min("landed_at").alias("first_landed_at")))
    out = collapsed.withColumn("day", local_day("ts", "zone"))
    cols = ["site_id", "data_col", "entity_id", "ts", "value", "day", "zone"]
    if keep_landing:
        cols += ["first_landed_at", "last_updated"]
    return out.select(*cols)


def _parsed_state_responses(responses: DataFrame) -> DataFrame:
    parsed = F.when(F.col("status") == 200, F.from_json(F.col("body"), STATE_BODY))
    return responses.withColumn("parsed", parsed)


def state_history_scan(responses: DataFrame) -> DataFrame:
    """One row per state object in the first inner list of each good response.

    Later inner lists, '[]', '[[]]', error statuses and bodies that do not
    parse give no rows. position is the 0-based place in the first list.
    """
    ok = responses.where(F.col("status") == 200)
    parsed = _parsed_state_responses(ok).where(F.col("parsed").isNotNull())
    flat = parsed.select("response_id", "site_id",
                         F.posexplode(F.get(F.col("parsed"), 0)).alias("position", "obj"))
    return flat.select("response_id", F.col("position").cast("int").alias("position"),
                       "site_id", "obj.entity_id", "obj.state", "obj.last_changed",
                       "obj.last_updated")


def state_response_rejects(responses: DataFrame) -> DataFrame:
    """Responses set aside: a status other than 200, or a body that is not a list of lists."""
    parsed = _parsed_state_responses(responses)
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("bad_status"))
              .when(F.col("parsed").isNull(), F.lit("unparseable")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "site_id", "entity_id", "status", "reason"))


def sensor_readings(responses: DataFrame, catalog: DataFrame, sites: DataFrame,
                    connector: str | None = None) -> DataFrame:
    """Typed readings from landed history-API responses.

    A state object repeated across responses of one site (same entity,
    state, last_changed and last_updated) counts once.
    """
    objects = state_history_scan(responses).select(
        "site_id", "entity_id", "state", "last_changed", "last_updated")
    routed = objects.join(zoned_sensors(catalog, sites, connector), ["site_id", "entity_id"])
    decoded = (routed
               .withColumn("value", decode_state("kind", "state"))
               .withColumn("ts", parse_instant("last_changed"))
               .where(F.col("value").isNotNull() & F.col("ts").isNotNull()))
    distinct = decoded.dropDuplicates(["site_id", "entity_id", "state", "last_changed",
                                       "last_updated"])
    return (distinct.withColumn("day", local_day("ts", "zone"))
            .select("site_id", "data_col", "entity_id", "ts", "value", "day", "zone"))


def site_readings(states: DataFrame, responses: DataFrame, catalog: DataFrame,
                  sites: DataFrame) -> DataFrame:
    """Readings by each site's connector: hub exports for 'export' sites, API responses for 'api' sites."""
    return export_readings(states, catalog, sites, connector="export").unionByName(
        sensor_readings(responses, catalog, sites, connector="api"))


def entity_range_filter(states: DataFrame, catalog: DataFrame, start: dt.date, end: dt.date,
                        entities: DataFrame | None = None) -> DataFrame:
    """State rows of chosen entities with last_changed in [start 00:00Z, end + 1 day 00:00Z).

    ``entities`` (site_id, entity_id) defaults to every input entity of the catalog.
    Bounds are UTC days, as the hub's history request uses them.
    """
    chosen = entities if entities is not None else input_sensors(catalog).select("site_id", "entity_id")
    lo = dt.datetime.combine(start, dt.time(0), dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(0), dt.timezone.utc)
    ts = parse_instant("last_changed")
    # The chosen entities stay as they are: grouped, they would keep a hot sensor's rows in one task.
    return (states.join(chosen, ["site_id", "entity_id"], "left_semi")
            .where((ts >= F.lit(lo)) & (ts < F.lit(hi))))


def judge_states(states_with_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every landed state row with ``reason`` (null for a clean row), data_col, ts and value.

    ``states_with_ids`` carries ``row_file`` and ``row_index`` (see
    ``read_table(with_row_id=True)``). Reasons, first match wins:
    'duplicate' (every copy but the earliest-landed one of rows equal in all
    columns but landed_at), 'not_input', 'bad_time', 'bad_state'.

    The copy that stays clean is chosen by a grouped minimum, so a group of
    copies of any size is merged map-side. Only groups of several rows are
    joined back, which leaves the copies but the first as duplicates.
    """
    columns = ("site_id", "entity_id", "state", "last_changed", "last_updated", "attributes")
    identity = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256).alias("_identity")
    place = F.struct("landed_at", "row_file", "row_index")
    copied = (states_with_ids.groupBy(identity).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    sensors = input_sensors(catalog).select("site_id", "entity_id", "data_col", "kind",
                                            F.lit(True).alias("is_input"))
    checked = (states_with_ids.withColumn("_identity", identity).join(copied, "_identity", "left")
               .join(sensors, ["site_id", "entity_id"], "left")
               .withColumn("ts", parse_instant("last_changed"))
               .withColumn("value", decode_state("kind", "state")))
    reason = (F.when(F.col("_first") != place, F.lit("duplicate"))
              .when(F.col("is_input").isNull(), F.lit("not_input"))
              .when(F.col("ts").isNull(), F.lit("bad_time"))
              .when(F.col("value").isNull(), F.lit("bad_state")))
    return checked.withColumn("reason", reason).drop("_identity", "_first", "is_input", "kind")


REJECT_COLUMNS = ["site_id", "entity_id", "state", "last_changed", "last_updated", "landed_at", "reason"]
CLEAN_COLUMNS = ["site_id", "entity_id", "data_col", "state", "last_changed", "last_updated",
                 "attributes", "landed_at", "ts", "value"]


def landing_validation(states_with_ids: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed state rows into clean rows and rejected rows with one reason each."""
    judged = judge_states(states_with_ids, catalog)
    return split_judged(judged)


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rejected rows) of a judged table."""
    clean = judged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    rejected = judged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return clean, rejected


def restrict_data_cols(readings: DataFrame, data_cols: Iterable[str]) -> DataFrame:
    """Readings of the given value columns only."""
    return readings.where(F.col("data_col").isin(list(data_cols)))
