"""Runnable jobs: each takes a session and the folder of landed tables.

Every function reads the landing tables from ``tables_dir`` (Parquet files
named after the tables), runs one job over all sites and returns its result
as a DataFrame with the documented columns. Jobs that write (history store,
quarantine, model, outbox) write under a fresh folder of the session's
shared checkpoint folder, so reruns never collide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions import labels, times
from hearthcast.operators import features as feat
from hearthcast.operators import ingest, monitoring, timeseries, weather
from hearthcast.plans import features as plan
from hearthcast.session import use_settings
from hearthcast.sources.tables import Landing, RecentLanding

READING_COLS = ["site_id", "data_col", "entity_id", "ts", "value", "day"]
HOUR_COLS = ["site_id", "data_col", "hour", "value"]


def _landing(spark: SparkSession, tables_dir: str) -> Landing:
    use_settings(spark)
    return Landing(spark, tables_dir)


def _export(landing: Landing, **kw) -> DataFrame:
    return ingest.export_readings(landing.state_changes, landing.sensor_catalog, landing.sites, **kw)


# ---------------------------------------------------------------- ingestion

def export_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every site's input sensors from landed hub state rows."""
    return _export(_landing(spark, tables_dir)).select(*READING_COLS)


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from landed history-API responses.

    Responses that are not status 200 or do not parse are set aside, with
    their response_id and reason, in a rejects table of a fresh run folder.
    """
    from hearthcast.session import new_run_dir
    lt = _landing(spark, tables_dir)
    ingest.state_response_rejects(lt.state_responses).write.parquet(new_run_dir(spark, "api-readings") + "/rejects")
    return ingest.sensor_readings(lt.state_responses, lt.sensor_catalog, lt.sites).select(*READING_COLS)


def state_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first inner list of each landed state-history response, flattened to text fields."""
    return ingest.state_history_scan(_landing(spark, tables_dir).state_responses)


def route_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed state rows tagged with their input sensor, value column and decoder kind."""
    lt = _landing(spark, tables_dir)
    return ingest.route_sensors(lt.state_changes, lt.sensor_catalog).select(
        "site_id", "entity_id", "sensor", "data_col", "kind", "state", "last_changed")


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed state rows with a decodable value."""
    lt = _landing(spark, tables_dir)
    return ingest.valid_readings(lt.state_changes, lt.sensor_catalog)


def numeric_state_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric input states parsed to numbers; junk is null."""
    lt = _landing(spark, tables_dir)
    return ingest.numeric_states(lt.state_changes, lt.sensor_catalog)


def binary_state_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary input states mapped to 1, 0 or null."""
    lt = _landing(spark, tables_dir)
    return ingest.binary_states(lt.state_changes, lt.sensor_catalog)


def parse_state_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The instant written in each landed state row's last_changed text."""
    return ingest.parse_times(_landing(spark, tables_dir).state_changes)


def local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's wall-clock time and date in its site's zone."""
    r = _export(_landing(spark, tables_dir))
    return r.select("site_id", "data_col", "ts",
                    times.local_wall_clock("ts", "zone").alias("local_ts"), "day")


def entity_range_filter(spark: SparkSession, tables_dir: str,
                        start: dt.date = dt.date(2025, 3, 24),
                        end: dt.date = dt.date(2025, 3, 30)) -> DataFrame:
    """Landed state rows of the catalog's input entities inside UTC day bounds."""
    lt = _landing(spark, tables_dir)
    return ingest.entity_range_filter(lt.state_changes, lt.sensor_catalog, start, end)


# ---------------------------------------------------------------- weather

def weather_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every good weather response, one per array position, sunshine in hours."""
    return weather.weather_scan(_landing(spark, tables_dir).weather_responses)


def weather_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather per site from the latest fetch of each period, instants across clock changes.

    Rejected responses are set aside with their reason in a rejects table of a
    fresh run folder.
    """
    from hearthcast.session import new_run_dir
    responses = _landing(spark, tables_dir).weather_responses
    weather.weather_rejects(responses).write.parquet(new_run_dir(spark, "weather-hours") + "/rejects")
    return weather.weather_hours(responses)


def localize_dst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather API's wall-clock times as instants in the body's zone."""
    return weather.localize_times(_landing(spark, tables_dir).weather_responses)


def sunshine_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sunshine seconds per hour converted to hours."""
    return weather.sunshine_positions(_landing(spark, tables_dir).weather_responses)


def shift_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly weather instant moved back by 24 elapsed hours."""
    hours = weather.weather_hours(_landing(spark, tables_dir).weather_responses)
    return weather.drop_invalid_time(hours).select(
        "response_id", "position", "ts", times.shift_elapsed_hours("ts", -24).alias("shifted"))


def union_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and forecast weather rows stacked by column name."""
    return weather.union_weather(weather.weather_hours(_landing(spark, tables_dir).weather_responses))


def drop_invalid_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows with a known instant."""
    return weather.drop_invalid_time(weather.weather_hours(_landing(spark, tables_dir).weather_responses))


def drop_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows minus each site's earliest local day."""
    lt = _landing(spark, tables_dir)
    return weather.drop_first_day(weather.weather_hours(lt.weather_responses),
                                  ingest.site_zones(lt.sites))


def next_day_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather of t + 24 h on each hour t."""
    lt = _landing(spark, tables_dir)
    return weather.next_day_weather(weather.weather_hours(lt.weather_responses),
                                    ingest.site_zones(lt.sites))


# ---------------------------------------------------------------- hourly series

def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean and count of indoor readings per site, sensor and local clock hour."""
    return timeseries.hourly_mean(_export(_landing(spark, tables_dir)))


def time_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete hourly grid per indoor sensor; empty hours null."""
    return timeseries.time_grid(timeseries.hourly_mean(_export(_landing(spark, tables_dir))))


def bounded_ffill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly grid with each mean carried into at most two following empty hours."""
    grid = timeseries.time_grid(timeseries.hourly_mean(_export(_landing(spark, tables_dir))))
    return timeseries.bounded_ffill(grid)


def resample_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled hourly indoor temperature and humidity per site."""
    return timeseries.resample_hourly(_export(_landing(spark, tables_dir))).select(*HOUR_COLS)


# ---------------------------------------------------------------- alignment and features

def _export_inputs(spark: SparkSession, tables_dir: str) -> plan.HourlyInputs:
    return plan.export_inputs(_landing(spark, tables_dir))


def align_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer alignment of outdoor, indoor and next-day hours per site."""
    i = _export_inputs(spark, tables_dir)
    return feat.align_hourly(i.weather, i.temp, i.humid, i.forecast)


def hourly_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned hours with indoor-minus-outdoor differences."""
    i = _export_inputs(spark, tables_dir)
    return feat.hourly_differences(feat.align_hourly(i.weather, i.temp, i.humid, i.forecast))


def require_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned hours having both indoor and outdoor temperature."""
    i = _export_inputs(spark, tables_dir)
    aligned = feat.hourly_differences(feat.align_hourly(i.weather, i.temp, i.humid, i.forecast))
    return feat.require_temperatures(aligned)


def joined_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten aligned hourly measures per site."""
    return plan.joined_from(_export_inputs(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty daily aggregates per site and local day."""
    i = _export_inputs(spark, tables_dir)
    return feat.daily_rollup(plan.joined_from(i), i.zones)


def daily_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily max minus min of indoor and outdoor temperature and humidity."""
    i = _export_inputs(spark, tables_dir)
    return feat.daily_ranges(feat.daily_rollup(plan.joined_from(i), i.zones)).select(
        "site_id", "day", *feat.delta_columns())


def season_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed-cut-off cold-season label of each site day."""
    i = _export_inputs(spark, tables_dir)
    return feat.daily_rollup(plan.joined_from(i), i.zones).select(
        "site_id", "day", labels.season_label("day").alias(feat.LABEL))


def tomorrow_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season label of the day after each feature day."""
    i = _export_inputs(spark, tables_dir)
    return feat.daily_rollup(plan.joined_from(i), i.zones).select(
        "site_id", "day", labels.season_label("day", lead_days=1).alias("label"))


def recurring_season_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A winter label recurring every year, plus special dates."""
    i = _export_inputs(spark, tables_dir)
    return feat.daily_rollup(plan.joined_from(i), i.zones).select(
        "site_id", "day", labels.recurring_season_label("day").alias("label"))


def _grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _export_inputs(spark, tables_dir)
    return feat.daily_ranges(feat.daily_grid(feat.daily_rollup(plan.joined_from(i), i.zones)))


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3, 5 and 7 day means of the 25 averaged columns, as one ordered array."""
    smoothed = feat.with_moving_averages(_grid(spark, tables_dir))
    return smoothed.select("site_id", "day", F.array(*feat.moving_average_names()).alias("averages"))


def drop_empty_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site days kept after removing those without indoor mean temperature."""
    smoothed = feat.with_moving_averages(_grid(spark, tables_dir))
    return smoothed.where(F.col("internal_temp_mean").isNotNull()).select("site_id", "day")


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled daily features from hub-export readings."""
    i = _export_inputs(spark, tables_dir)
    return feat.pack_features(plan.wide_features(i))


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered 109 feature names with source measure, aggregate and window."""
    return feat.feature_names(spark, plan.wide_features(_export_inputs(spark, tables_dir)))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: labelled daily features of every site from its own connector."""
    return plan.feature_table(_landing(spark, tables_dir))


def indoor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and local day: indoor temperature mean, min, max and their moving averages."""
    lt = _landing(spark, tables_dir)
    hourly = timeseries.resample_hourly(_export(lt), ("temp_int",))
    zones = ingest.site_zones(lt.sites).select("site_id", "zone")
    daily = (hourly.join(zones, "site_id", "left")
             .withColumn("day", times.local_day("hour", times.site_zone("zone")))
             .groupBy("site_id", "day")
             .agg(F.avg("value").alias("internal_temp_mean"),
                  F.min("value").alias("internal_temp_min"),
                  F.max("value").alias("internal_temp_max")))
    grid = timeseries.day_grid(daily)
    cols = ["internal_temp_mean", "internal_temp_min", "internal_temp_max"]
    smoothed = grid.select("*", *timeseries.moving_average_columns(cols))
    return smoothed.where(F.col("internal_temp_mean").isNotNull()).select(
        "site_id", "day", *cols, *[f"{c}_MA{n}" for c in cols for n in timeseries.MA_WINDOWS])


# ---------------------------------------------------------------- history

def _history(spark: SparkSession, tables_dir: str, run_date: dt.date, store_dir: str | None = None):
    from hearthcast.plans import history as hplan
    from hearthcast.session import new_run_dir
    from hearthcast.sources.history_store import HistoryStore
    store = HistoryStore(spark, store_dir or new_run_dir(spark, "history") + "/store")
    return hplan, hplan.history_context(_landing(spark, tables_dir), store, run_date)


def history_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sensor history read back with typed instants."""
    from hearthcast.sources.history_store import history_csv_scan as scan
    return scan(_landing(spark, tables_dir).sensor_history)


def missing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input sensors of each site without stored history (they need a first-run backfill)."""
    from hearthcast.operators.history import missing_history as missing
    lt = _landing(spark, tables_dir)
    return missing(lt.sensor_catalog, lt.sensor_history)


def new_days_only(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 4, 13)) -> DataFrame:
    """Batch readings of days the history store lacks."""
    hplan, ctx = _history(spark, tables_dir, run_date)
    return hplan.new_days(ctx)


def history_overwrite(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 4, 13),
                      store_dir: str | None = None) -> DataFrame:
    """First-run backfill of sensors without history; returns the rows written."""
    hplan, ctx = _history(spark, tables_dir, run_date, store_dir)
    return hplan.backfill(ctx)


def history_append(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 4, 13),
                   store_dir: str | None = None) -> DataFrame:
    """Append each sensor's newest batch day unless stored; returns the rows appended."""
    hplan, ctx = _history(spark, tables_dir, run_date, store_dir)
    return hplan.append_newest_day(ctx)


def history_sync(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 4, 13),
                 store_dir: str | None = None) -> DataFrame:
    """Daily incremental history sync; returns the rows added.

    Give the same ``store_dir`` every night to keep one history; the default is
    a new, empty store.
    """
    hplan, ctx = _history(spark, tables_dir, run_date, store_dir)
    return hplan.sync(ctx)


def history_migration(spark: SparkSession, tables_dir: str, files_dir: str,
                      first: dt.date = dt.date(2025, 3, 25), last: dt.date = dt.date(2025, 4, 13),
                      store_dir: str | None = None) -> DataFrame:
    """Move an installation over: import its history files, then add what the missed nightly runs would have.

    ``files_dir`` holds the CSV files, ``first`` and ``last`` are the missed run
    dates. Returns every row of the store. Repeating it on the same
    ``store_dir`` adds nothing.
    """
    from hearthcast.plans.history import catch_up
    from hearthcast.session import new_run_dir
    from hearthcast.sources.history_files import import_history
    from hearthcast.sources.history_store import STORE_COLUMNS, HistoryStore
    lt, run_dir = _landing(spark, tables_dir), new_run_dir(spark, "history-migration")
    store = HistoryStore(spark, store_dir or f"{run_dir}/store")
    import_history(store, files_dir, ingest.site_zones(lt.sites), f"{run_dir}/rejects")
    catch_up(lt, store, first, last)
    return store.read().select(*STORE_COLUMNS)


# ---------------------------------------------------------------- ordering and coverage

def day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last and number of local days with readings per site and sensor."""
    return timeseries.day_coverage(_export(_landing(spark, tables_dir)))


def last_day_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings on each sensor's newest local day."""
    return timeseries.last_day_slice(_export(_landing(spark, tables_dir))).select(*READING_COLS)


def time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of each sensor numbered by ascending time."""
    ranked = timeseries.time_order(_export(_landing(spark, tables_dir)))
    return ranked.select("site_id", "data_col", "seq", "ts", "value")


def latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest feature row of each site: the row a daily run scores."""
    from hearthcast.plans.scoring import latest_rows
    return latest_rows(plan.feature_table(_landing(spark, tables_dir)))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site days with readings landed after the nightly run closed them.

    The days are written as recomputation marks to a fresh run folder and
    returned as read back.
    """
    from hearthcast.plans.refresh import late_site_days
    from hearthcast.session import new_run_dir
    marks = new_run_dir(spark, "late-arrivals") + "/marks"
    late_site_days(_export(_landing(spark, tables_dir), keep_landing=True)).write.parquet(marks)
    return spark.read.parquet(marks).select("site_id", "day", "n_late", "last_landed")


def catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's expected sensors missing from the catalog."""
    from hearthcast.plans.validation import missing_catalog_sensors
    lt = _landing(spark, tables_dir)
    return missing_catalog_sensors(lt.sites, lt.sensor_catalog)


def landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine landed state rows that cannot become readings, one reason each.

    Clean readings and the quarantine are written under a fresh run folder;
    the quarantine is returned as read back.
    """
    from hearthcast.plans.validation import validate_and_write
    from hearthcast.session import new_run_dir
    lt = _landing(spark, tables_dir)
    return validate_and_write(spark, lt, new_run_dir(spark, "landing"))


def lookback_window(spark: SparkSession, tables_dir: str,
                    run_date: dt.date = dt.date(2025, 4, 13), length: int = 8) -> DataFrame:
    """Readings of the eight local days before the run date plus the run date's forecast."""
    from hearthcast.plans.scoring import lookback_rows
    lt = RecentLanding(_landing(spark, tables_dir), run_date - dt.timedelta(days=length), run_date)
    return lookback_rows(_export(lt), weather.weather_hours(lt.weather_responses),
                         ingest.site_zones(lt.sites), run_date, length)


def weather_gap_fill(spark: SparkSession, tables_dir: str, max_km: float = 50.0) -> DataFrame:
    """Weather borrowed from the nearest site for days on which a site's own calls gave none."""
    from hearthcast.plans.weather_gaps import borrowed_weather, find_donors
    lt = _landing(spark, tables_dir)
    hours = weather.weather_hours(lt.weather_responses)
    return borrowed_weather(find_donors(spark, lt.weather_responses, hours, lt.sites, max_km), hours, lt.sites)


# ---------------------------------------------------------------- models

RUN_DATE = dt.date(2025, 4, 13)


def _trained(spark: SparkSession, tables_dir: str) -> str:
    from hearthcast.plans.training import ensure_training
    use_settings(spark)
    return ensure_training(spark, tables_dir)


def _features_and_root(spark: SparkSession, tables_dir: str):
    from hearthcast.plans.training import TrainingSettings, materialized_features, training_root
    lt = _landing(spark, tables_dir)
    root = training_root(spark, tables_dir, TrainingSettings())
    return lt, root, materialized_features(spark, lt, root)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split of the feature rows by (site_id, day)."""
    from hearthcast.models.splits import holdout_split as split
    return split(plan.feature_table(_landing(spark, tables_dir))).select("site_id", "day", "split")


def date_cutoff_split(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 4, 8)) -> DataFrame:
    """Train/test split of the feature rows by a date cut-off."""
    from hearthcast.models.splits import date_cutoff_split as split
    return split(plan.feature_table(_landing(spark, tables_dir)), cutoff).select("site_id", "day", "split")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input: ordered features with nulls filled from training rows, and the label."""
    from hearthcast.models.matrix import feature_matrix as matrix
    from hearthcast.plans.training import N_FEATURES
    _, _, data = _features_and_root(spark, tables_dir)
    return matrix(data, data.where(F.col("split") == "train"), N_FEATURES)


def _candidate_test_scores(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from hearthcast.models.evaluate import score
    from hearthcast.plans.training import candidate_model
    lt, root, _ = _features_and_root(spark, tables_dir)
    model, test = candidate_model(spark, lt, root, name)
    return score(model, test).select("site_id", "day", F.col("freezing_on_tomorrow").alias("label"),
                                     "prediction", "p_positive")


def train_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regularised logistic regression fitted on the training rows; test rows scored."""
    return _candidate_test_scores(spark, tables_dir, "logreg")


def train_svm_rbf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RBF-kernel SVM (random Fourier features) with calibrated probabilities; test rows scored."""
    return _candidate_test_scores(spark, tables_dir, "svm_rbf")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of 400 trees; test rows scored."""
    return _candidate_test_scores(spark, tables_dir, "rf")


def train_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees, 400 rounds; test rows scored."""
    return _candidate_test_scores(spark, tables_dir, "gb")


def train_subsampled_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsampled gradient boosting: 400 rounds, rate 0.05, depth 5, 90% rows and features."""
    return _candidate_test_scores(spark, tables_dir, "xgb")


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold F1 of every candidate with mean, population std and the winner."""
    run = _trained(spark, tables_dir)
    return spark.read.parquet(f"{run}/fold_scores")


# Groups of features by the beginning of their names.
FEATURE_GROUPS = ["external_temp", "internal_temp", "forecast_temp", "external_humid", "internal_humid", "forecast_humid",
                  "external_sunshine", "forecast_sunshine", "computed_temp_diff_int_ext", "computed_humid_diff_int_ext"]


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each group of features is worth to the logistic regression, to decide which to leave out."""
    from hearthcast.plans.training import TrainingSettings, ablation, training_root
    lt = _landing(spark, tables_dir)
    return ablation(spark, lt, training_root(spark, tables_dir, TrainingSettings()), FEATURE_GROUPS)


def site_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's own classifier, saved under a fresh run folder, compared with one shared by all sites."""
    from hearthcast.plans import site_models as own
    from hearthcast.session import new_run_dir
    _, _, data = _features_and_root(spark, tables_dir)
    rows = data.withColumn("label", F.col("freezing_on_tomorrow").cast("double"))
    folder = new_run_dir(spark, "site-models") + "/models"
    own.site_models(rows).write.parquet(folder)
    return own.compare(spark.read.parquet(folder), own.shared_hits(rows))


def model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, compare and select the classifier; one row per candidate."""
    run = _trained(spark, tables_dir)
    folds = spark.read.parquet(f"{run}/fold_scores")
    return folds.groupBy("model").agg(F.first("mean_f1").alias("mean_f1"), F.first("std_f1").alias("std_f1"),
                                      F.max("selected").alias("selected"))


def test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and positive-class F1 of the selected model on the test rows."""
    from hearthcast.models.evaluate import confusion, score
    from hearthcast.models.registry import load_model
    run = _trained(spark, tables_dir)
    model, _ = load_model(spark, run)
    _, _, data = _features_and_root(spark, tables_dir)
    test = data.where(F.col("split") == "test").withColumn(
        "label", F.col("freezing_on_tomorrow").cast("double"))
    return confusion(score(model, test))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permutation importance of each feature for the selected model, ranked."""
    return spark.read.parquet(f"{_trained(spark, tables_dir)}/importances")


def run_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of the training run as one row."""
    from hearthcast.plans.records import record_frame
    from hearthcast.models.registry import load_model
    run = _trained(spark, tables_dir)
    _, record = load_model(spark, run)
    return record_frame(spark, record)


def _selected_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hearthcast.models.evaluate import score
    from hearthcast.models.registry import load_model
    run = _trained(spark, tables_dir)
    model, _ = load_model(spark, run)
    _, _, data = _features_and_root(spark, tables_dir)
    return score(model, data.select("site_id", "day", "features"))


def model_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row scored by the saved model, reloaded from its folder."""
    return _selected_scores(spark, tables_dir).select("site_id", "day", "prediction", "p_positive")


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freezing (1) or not (0) for every feature row, by the selected model."""
    return _selected_scores(spark, tables_dir).select("site_id", "day", "prediction")


def predict_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of freezing and of the predicted class for every feature row."""
    return _selected_scores(spark, tables_dir).select("site_id", "day", "prediction", "p_positive",
                                                      "confidence")


def frost_training(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 3, 25), last: dt.date = RUN_DATE,
                   cutoff: dt.date = dt.date(2025, 4, 7), model_dir: str | None = None) -> DataFrame:
    """Predictions of frost from the cut-off on, by a model fitted on earlier nights, beside those of the forecast.

    The model, its run record and both accuracies are saved in ``model_dir``, a new folder.
    """
    from hearthcast.plans.frost import frost_examples, train_frost
    from hearthcast.session import new_run_dir
    lt = _landing(spark, tables_dir)
    return train_frost(spark, frost_examples(spark, lt, first, last), cutoff, model_dir or new_run_dir(spark, "frost-model"))


# ---------------------------------------------------------------- daily run

def _daily(spark: SparkSession, tables_dir: str, run_date: dt.date,
           store_dir: str | None = None) -> tuple[DataFrame, str]:
    from hearthcast.models.registry import load_model
    from hearthcast.plans.prediction import daily_run
    from hearthcast.session import new_run_dir
    run = _trained(spark, tables_dir)
    model, _ = load_model(spark, run)
    out = new_run_dir(spark, "daily")
    return daily_run(spark, _landing(spark, tables_dir), model, out, run_date, store_dir), out


def daily_prediction(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE,
                     store_dir: str | None = None) -> DataFrame:
    """The whole daily run for every site; one prediction per site with feature days.

    ``store_dir`` is the history store that all nightly runs share.
    """
    return _daily(spark, tables_dir, run_date, store_dir)[0]


def prediction_backfill(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 3, 25),
                        last: dt.date = RUN_DATE, store_dir: str | None = None) -> DataFrame:
    """Predictions for every site and run date on which no run published one.

    With the same ``store_dir``, a second run over the same dates adds none.
    """
    from hearthcast.models.registry import load_model
    from hearthcast.plans.backfill import PredictionStore, backfill_predictions
    from hearthcast.session import new_run_dir
    model, _ = load_model(spark, _trained(spark, tables_dir))
    store = PredictionStore(spark, store_dir or new_run_dir(spark, "prediction-backfill"))
    return backfill_predictions(spark, _landing(spark, tables_dir), model, store, first, last)


def prediction_commands(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The two hub commands per site prediction, as written to the outbox."""
    from hearthcast.plans.prediction import COMMAND_SCHEMA
    _, out = _daily(spark, tables_dir, run_date)
    return spark.read.schema(COMMAND_SCHEMA).json(f"{out}/outbox")


def probability_percent(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The published probability of each site's prediction, as a percentage."""
    from hearthcast.functions.reporting import probability_percent as percent
    preds = daily_prediction(spark, tables_dir, run_date)
    return preds.select("site_id", "run_date", "confidence", percent("confidence").alias("percent"))


def status_text(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One status line per site and run."""
    from hearthcast.functions.reporting import status_text as text
    preds = daily_prediction(spark, tables_dir, run_date)
    return preds.select("site_id", "run_date", "prediction", "confidence",
                        text("run_date", "prediction", "confidence").alias("text"))


# ---------------------------------------------------------------- streams and refresh

def readings_merge_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream landed state rows into a readings table merged by row identity.

    A later call with the same ``work_dir`` goes on where the last one stopped
    and reads only files landed since; without it, a new table is made.
    """
    from hearthcast.session import new_run_dir
    from hearthcast.streaming.readings import readings_view, run_merge_stream
    lt = _landing(spark, tables_dir)
    work = work_dir or new_run_dir(spark, "readings-merge")
    run_merge_stream(spark, lt.path("state_changes"), lt.sensor_catalog, lt.sites,
                     f"{work}/readings", f"{work}/checkpoint")
    return readings_view(spark, f"{work}/readings")


def readings_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Indoor hourly means maintained as state rows land; ``work_dir`` as in ``readings_merge_stream``."""
    from hearthcast.session import new_run_dir
    from hearthcast.streaming.readings import run_hourly_stream
    lt = _landing(spark, tables_dir)
    return run_hourly_stream(spark, lt.path("state_changes"), lt.sensor_catalog, lt.sites,
                             work_dir or new_run_dir(spark, "readings-hourly"))


def feature_upsert(spark: SparkSession, tables_dir: str,
                   cutoff: dt.datetime = dt.datetime(2025, 4, 7, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Refresh a feature table stored at the cut-off with everything landed after it."""
    from hearthcast.plans.refresh import FeatureStore, landed_until
    from hearthcast.session import new_run_dir
    lt = _landing(spark, tables_dir)
    store = FeatureStore(spark, new_run_dir(spark, "features") + "/table")
    store.create(landed_until(lt, cutoff))
    store.refresh(lt, cutoff)
    return store.read()


# ---------------------------------------------------------------- rejected responses

def weather_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather responses set aside by the hourly job, one reason each."""
    return weather.weather_rejects(_landing(spark, tables_dir).weather_responses)


def state_response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History-API responses set aside: bad status or a body that is not a list of lists."""
    return ingest.state_response_rejects(_landing(spark, tables_dir).state_responses)


# ---------------------------------------------------------------- monitoring

def _site_readings(landing: Landing) -> DataFrame:
    return ingest.site_readings(landing.state_changes, landing.state_responses, landing.sensor_catalog, landing.sites)


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in which an indoor sensor sent nothing for longer than gaps are filled."""
    return monitoring.sensor_outages(_site_readings(_landing(spark, tables_dir)))


def boiler_duty_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each local day that a site's boiler was on."""
    return monitoring.boiler_duty_cycle(_site_readings(_landing(spark, tables_dir)))


def comfort_hours(spark: SparkSession, tables_dir: str, low: float = 19.0, high: float = 22.0) -> DataFrame:
    """Hours per local day with the boiler on and the indoor temperature in a chosen band."""
    return monitoring.comfort_hours(_site_readings(_landing(spark, tables_dir)), low, high)


def heat_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each house cools while its boiler is off, relative to its distance from the outdoor temperature."""
    lt = _landing(spark, tables_dir)
    return monitoring.heat_loss(_site_readings(lt), weather.weather_hours(lt.weather_responses))


def reading_gaps_by_hub(spark: SparkSession, tables_dir: str,
                        end: dt.datetime = dt.datetime(2025, 4, 14, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Share of a site's sensors that fell silent in the same hour, which tells a dead hub from a dead sensor."""
    return monitoring.reading_gaps_by_hub(_site_readings(_landing(spark, tables_dir)), end)


def freezing_flag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether published predictions agreed with the sites' own freezing flags."""
    lt = _landing(spark, tables_dir)
    return monitoring.freezing_flag_agreement(lt.published_predictions, _site_readings(lt), ingest.site_zones(lt.sites))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of each day's weather forecast against the weather observed later."""
    lt = _landing(spark, tables_dir)
    return monitoring.forecast_accuracy(weather.weather_hours(lt.weather_responses), ingest.site_zones(lt.sites))


def feature_drift(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 4, 8)) -> DataFrame:
    """How far each feature's distribution has moved since the cut-off date."""
    return monitoring.feature_drift(plan.feature_table(_landing(spark, tables_dir)), feat.feature_columns(), cutoff)
