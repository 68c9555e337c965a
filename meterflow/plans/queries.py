"""Named analyses over a data folder of the project's tables.

Each function takes ``(spark, data_dir)``, reads the raw tables it needs from
``<data_dir>/<table>.parquet`` and returns the analysis as a DataFrame, with
the columns documented on the function.  Shared inputs (canonical curves,
daily usage, the clean customer master) are rebuilt from the raw tables by the
same operators every time, so each analysis is self-contained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources import read_table
from meterflow.operators import curves as C
from meterflow.operators import readings as R
from meterflow.operators import customers as M
from meterflow.operators import trend as T
from meterflow.operators import flows as FL
from meterflow.operators import usage as U
from meterflow.operators import occupancy as O
from meterflow.operators import moves as MV
from meterflow.operators import seasonal as SE


# --- shared inputs ---------------------------------------------------------------


def _canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.canonical_curves(read_table(spark, data_dir, "load_curves"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.daily_usage(_canonical(spark, data_dir))


def _clean_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.customer_master_clean(read_table(spark, data_dir, "meter_customers"))


def _communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.meter_attribute(_clean_master(spark, data_dir), "community_id")


def _types(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.meter_attribute(_clean_master(spark, data_dir), "user_type")


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.flow_counts(FL.extract_endpoints(read_table(spark, data_dir, "packet_log")))


def _trend_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "meter_readings")
    return T.project_readings(feed, date_col="read_time", value_col="reading")


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.readings_dedupe(R.valid_readings(read_table(spark, data_dir, "meter_readings")))


# --- packet log ------------------------------------------------------------------


def flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN, OUT, count: capture lines per endpoint pair, busiest first."""
    return FL.flow_report(read_table(spark, data_dir, "packet_log"))


def heavy_flows(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """IN, OUT, count of pairs with more than ``threshold`` lines."""
    return FL.heavy_flows(_flows(spark, data_dir), threshold).select(
        F.col("src").alias("IN"), F.col("dst").alias("OUT"), F.col("packets").alias("count")
    )


def mask_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN, OUT, IN_masked, OUT_masked, count: pairs with ports wildcarded."""
    return FL.mask_ports(_flows(spark, data_dir)).select(
        F.col("src").alias("IN"),
        F.col("dst").alias("OUT"),
        F.col("src_masked").alias("IN_masked"),
        F.col("dst_masked").alias("OUT_masked"),
        F.col("packets").alias("count"),
    )


def fuse_flows(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """src, dst, n_flows, packets: heavy port pairs fused per host pair."""
    return FL.fuse_flows(_flows(spark, data_dir), threshold)


def flow_prefix_rollup(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """level, src, dst, n_flows, packets over the five-level prefix ladder."""
    return FL.flow_prefix_rollup(_flows(spark, data_dir), threshold)


def flow_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """hour, IN, OUT, count."""
    return FL.flow_counts_by_hour(read_table(spark, data_dir, "packet_log"))


def distinct_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """hour, n_lines, est_pairs."""
    return FL.distinct_pairs_by_hour(read_table(spark, data_dir, "packet_log"))


def top_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, est_lines for the twenty busiest source hosts."""
    return FL.top_sources(read_table(spark, data_dir, "packet_log"), 20)


def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN, OUT, start_ts, end_ts, n_lines: traffic of each pair between pauses of half an hour."""
    return FL.flow_sessions(read_table(spark, data_dir, "packet_log"))


def heavy_prefixes(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """level, src, dst, lines, total: the most specific heavy address prefixes."""
    return FL.heavy_prefixes(_flows(spark, data_dir), threshold)


def host_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, rank, sent, received: how central each host is in the traffic."""
    return FL.host_ranks(_flows(spark, data_dir))


# --- reading feed ----------------------------------------------------------------


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """date, mean_value, n: mean of every parsed reading per day."""
    return T.daily_mean(_trend_readings(spark, data_dir))


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """position, date, mean_value: the days with readings, earliest first."""
    return T.order_by_date(daily_mean(spark, data_dir))


def consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """date, delta, flag of the all-meter daily mean."""
    return T.consumption_trend(_trend_readings(spark, data_dir))


def community_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, date, mean_value, delta, flag."""
    feed = read_table(spark, data_dir, "meter_readings").withColumn("meter", F.trim("meter_id"))
    readings = T.project_readings(feed, date_col="read_time", value_col="reading", keep=("meter",))
    return T.community_consumption_trend(readings, _communities(spark, data_dir))


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter, read_ts, value, recv_ts, lateness_s of every valid row."""
    valid, _ = R.readings_ingest(read_table(spark, data_dir, "meter_readings"))
    return valid.drop("value_dec")


def readings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter, read_ts, value, recv_ts, copies."""
    return _deduped(spark, data_dir).drop("value_dec")


def readings_to_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter, date, slots, n_filled."""
    return R.readings_to_curves(_deduped(spark, data_dir)).drop("slots_dec")


def readings_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter, date, n_filled, completeness, first_gap_slot."""
    return R.readings_completeness(_deduped(spark, data_dir))


def reading_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter, date, gap_start_slot, gap_end_slot, n_slots."""
    return R.reading_gap_runs(R.readings_to_curves(_deduped(spark, data_dir)))


def readings_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter, date, n_readings, sum_value, mean_value."""
    return R.readings_daily_usage(_deduped(spark, data_dir))


def readings_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """date, n_rows, n_late, max_lateness_h."""
    return R.readings_late_report(R.valid_readings(read_table(spark, data_dir, "meter_readings")))


def distinct_meters_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """date, n_rows, est_meters."""
    return R.distinct_meters_per_day(R.valid_readings(read_table(spark, data_dir, "meter_readings")))


def curves_readings_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, n_both, n_diff, curve_sum, reading_sum."""
    reading_curves = R.readings_to_curves(_deduped(spark, data_dir))
    return R.curves_readings_reconcile(_canonical(spark, data_dir), reading_curves)


# --- customer master -------------------------------------------------------------


def customer_master_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id .. community_name, conflict: one row per customer."""
    return _clean_master(spark, data_dir)


def community_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, n_customers, n_with_curves, n_with_readings."""
    curve_ids = _canonical(spark, data_dir).select("id")
    reading_ids = R.valid_readings(read_table(spark, data_dir, "meter_readings")).select(F.col("meter").alias("id"))
    return M.community_customers(_clean_master(spark, data_dir), curve_ids, reading_ids)


def orphan_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, n_curve_rows, n_reading_rows of meters unknown to the master."""

    def ids(table: str, col: str) -> DataFrame:
        t = read_table(spark, data_dir, table).select(F.trim(col).alias("id"))
        return t.where(F.col("id").isNotNull() & (F.col("id") != ""))

    return M.orphan_meters(ids("load_curves", "ID"), ids("meter_readings", "meter_id"), ids("meter_customers", "user_id"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, valid_from, valid_to, community_id: where each customer was registered when."""
    periods, _ = M.customer_history(read_table(spark, data_dir, "customer_changes"))
    return periods


# --- load curves -----------------------------------------------------------------


def curve_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, complete, slots, usage: one canonical curve per meter-day."""
    return C.present_curves(_canonical(spark, data_dir))


def curve_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, slots, n_export, n_feed, n_missing, usage of faulty curves filled from the feed."""
    return C.repair_curves(read_table(spark, data_dir, "load_curves"), R.readings_to_curves(_deduped(spark, data_dir)))


def prepare_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """key, id, date, features."""
    return C.prepare_curves(read_table(spark, data_dir, "load_curves"))


def curves_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """date, n."""
    return C.curves_per_date(read_table(spark, data_dir, "load_curves"))


def curves_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, n."""
    return C.curves_per_meter(read_table(spark, data_dir, "load_curves"))


def curve_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, n_rows, n_bad_date, n_bad_cells, n_repeats, n_incomplete, n_days."""
    return C.curve_quality_report(read_table(spark, data_dir, "load_curves"))


def curve_export_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """export_day, n_arrived, n_only_incomplete, n_reexported, max_wait_h."""
    return C.export_latency(read_table(spark, data_dir, "curve_exports"))


def incomplete_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, first_zero_slot, flagged_complete, has_complete_copy."""
    return C.incomplete_curves(read_table(spark, data_dir, "load_curves"))


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, gap_start, gap_end, n_days."""
    return C.meter_gaps(_canonical(spark, data_dir))


def curves_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, ts, value."""
    return C.curves_to_readings(C.present_curves(_canonical(spark, data_dir)))


# --- usage -----------------------------------------------------------------------


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, usage."""
    return _daily(spark, data_dir).drop("usage_dec")


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, month, usage, n_days."""
    return U.monthly_usage(_daily(spark, data_dir)).drop("usage_dec")


def usage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, season, usage, n_days."""
    return U.usage_by_season(_daily(spark, data_dir))


def usage_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, weekday, weekend, mean_usage, n_days."""
    return U.usage_by_weekday(_daily(spark, data_dir))


def usage_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, band, usage, share."""
    return U.usage_by_time_band(_canonical(spark, data_dir))


def usage_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, temp_band, mean_usage, n_days."""
    return U.usage_by_weather(_daily(spark, data_dir), read_table(spark, data_dir, "weather_daily"))


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, n_days, slope, intercept, r2 of daily usage on temperature."""
    return U.weather_sensitivity(_daily(spark, data_dir), read_table(spark, data_dir, "weather_daily"))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """season, band, temp_band, user_type, usage, n_meters, n_days, mean_per_day with all subtotals."""
    return U.usage_cube(_canonical(spark, data_dir), _types(spark, data_dir), read_table(spark, data_dir, "weather_daily"))


def meter_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, slot, mean_value, n_days."""
    return U.meter_load_profile(_canonical(spark, data_dir))


def community_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, date, usage, n_meters."""
    return U.community_daily_usage(_daily(spark, data_dir), _communities(spark, data_dir))


def usage_by_user_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_type, month, usage, n_meters, mean_per_meter."""
    return U.usage_by_user_type_month(U.monthly_usage(_daily(spark, data_dir)), _types(spark, data_dir))


def top_consumers_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, rank, id, total_usage."""
    return U.top_consumers_by_community(_daily(spark, data_dir), _communities(spark, data_dir))


def trend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, usage, fitted, is_anomaly."""
    return U.trend_anomalies(_daily(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, usage, expected, is_anomaly: days unlike their weekday at that time of year."""
    return SE.seasonal_anomalies(_daily(spark, data_dir))


def usage_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """factor, value, effect, n_days: what weekday, temperature and season each change."""
    return SE.usage_factors(_daily(spark, data_dir), read_table(spark, data_dir, "weather_daily"))


def usage_quantiles_by_community_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, n_days, p50, p90, p99."""
    return U.usage_quantiles_by_community(_daily(spark, data_dir), _communities(spark, data_dir))


def meter_daily_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, delta, flag."""
    return T.meter_daily_delta(_daily(spark, data_dir))


# --- occupancy -------------------------------------------------------------------


def move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, delta, prev_delta, event."""
    return O.move_events(_daily(spark, data_dir))


def community_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, month, moves_in, moves_out, net."""
    return O.community_flow(O.move_events(_daily(spark, data_dir)), _communities(spark, data_dir))


def lasting_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, usage_before, usage_after, event: lasting changes of a home's usage level."""
    return MV.lasting_moves(_daily(spark, data_dir))


def community_lasting_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, month, moves_in, moves_out, net, n_registered, each move where the customer lived then."""
    return MV.community_lasting_flow(lasting_moves(spark, data_dir), customer_history(spark, data_dir))


def move_registration_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, event, registered_on, lag_days: lasting moves against contract starts and ends."""
    return MV.move_registration_match(lasting_moves(spark, data_dir), customer_history(spark, data_dir))


def vacancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, month, n_homes, n_vacant, rate."""
    return O.vacancy_rate(_daily(spark, data_dir), _communities(spark, data_dir))


def vacancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, month, rate, prev_month, change."""
    return O.vacancy_trend(O.vacancy_rate(_daily(spark, data_dir), _communities(spark, data_dir)))


def community_vacancy_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, n_homes, n_long, n_short, longest_run: long vacancy apart
    from short absences."""
    return O.vacancy_persistence(_daily(spark, data_dir), _communities(spark, data_dir))


def community_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, month, peak_load, peak_ts, n_meters, load_factor."""
    return O.community_peak_load(_canonical(spark, data_dir), _communities(spark, data_dir))


def typical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, slot, typical, n_curves."""
    return O.typical_profile(_canonical(spark, data_dir), _communities(spark, data_dir))


def typical_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """community_id, slot, n_curves, typical."""
    return O.typical_profile_approx(_canonical(spark, data_dir), _communities(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, user_type, mean_usage, typical_usage, ratio."""
    return O.peer_comparison(_daily(spark, data_dir), _types(spark, data_dir))


def occupancy_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, month, mean_usage, typical_usage, status: which homes are lived in."""
    return O.occupancy_assessment(_daily(spark, data_dir), _clean_master(spark, data_dir), vacancy_rate(spark, data_dir))


def registration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, month, status, registered_days, finding: occupancy against registration."""
    return O.registration_check(occupancy_assessment(spark, data_dir), customer_history(spark, data_dir))


# --- clustering ------------------------------------------------------------------


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, prediction: canonical curves as 96-dimensional points, k = 3."""
    from meterflow.operators.clustering import cluster_rows

    points = C.present_curves(_canonical(spark, data_dir)).select("id", "date", "slots")
    assigned, _ = cluster_rows(points, "slots")
    return assigned.select("id", "date", "prediction")


def cluster_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """key, id, date, prediction: prepared curves clustered on their features."""
    from meterflow.operators.clustering import cluster_rows

    prepared = C.prepare_curves(read_table(spark, data_dir, "load_curves"))
    assigned, _ = cluster_rows(prepared, "features")
    return assigned.select("key", "id", "date", "prediction")


def kmeans_on_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """date, n, prediction: export days clustered by their curve count."""
    from meterflow.operators.clustering import kmeans_on_counts

    return kmeans_on_counts(C.curves_per_date(read_table(spark, data_dir, "load_curves")), "date")


def kmeans_on_meter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, n, prediction: meters clustered by their curve count."""
    from meterflow.operators.clustering import kmeans_on_counts

    return kmeans_on_counts(C.curves_per_meter(read_table(spark, data_dir, "load_curves")), "id")


def customer_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, prediction: meters clustered by their normalised load shape."""
    from meterflow.operators.clustering import customer_shape_clusters as shapes

    return shapes(_canonical(spark, data_dir))


def typical_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, typical_id, distance: the typical customer that each meter resembles most."""
    from meterflow.operators.typical import typical_customers as typical

    return typical(_canonical(spark, data_dir))


# --- regression and forecasts ----------------------------------------------------


def labelled_points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, indices, values of every well-formed labelled line."""
    from meterflow.operators.regression import labelled_points

    points, _ = labelled_points(read_table(spark, data_dir, "train_points"))
    return points


def regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, label, features: daily usage with what was known the day before."""
    from meterflow.operators.regression import regression_points as complete, usage_points

    return complete(usage_points(_daily(spark, data_dir), _types(spark, data_dir), read_table(spark, data_dir, "weather_daily")))


def train_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """prediction, label of the 30% hold-out of the labelled points."""
    from meterflow.operators.regression import sparse_points, train_regressor as fit

    points = sparse_points(read_table(spark, data_dir, "train_points"))
    return fit(points).scored.select("prediction", "label")


def regression_tree_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """tree, weight, node, is_leaf, prediction, feature, threshold, categories,
    left, right, gain of the trained boosted trees."""
    from meterflow.operators.regression import sparse_points, train_regressor as fit, tree_nodes

    run = fit(sparse_points(read_table(spark, data_dir, "train_points")))
    return tree_nodes(spark, run.model)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, usage, forecast, naive over the last 14 dates."""
    from meterflow.operators.regression import forecast_backtest as backtest

    return backtest(_daily(spark, data_dir))


def forecast_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, forecast for the day after each meter's last day."""
    from meterflow.operators.regression import forecast_next_day

    forecasts, _ = forecast_next_day(_daily(spark, data_dir))
    return forecasts


def load_shift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, date, slot, usage, price, planned: each home's cheapest next day under the tariff."""
    from meterflow.operators.tariff import load_shift_plan as plan

    return plan(forecast_usage(spark, data_dir), meter_load_profile(spark, data_dir))


def usage_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, forecast, mean_usage, top_band, advice."""
    from meterflow.operators.regression import forecast_next_day, usage_advice as advise

    from pyspark import StorageLevel

    canonical = _canonical(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    daily = U.daily_usage(canonical)
    forecasts, _ = forecast_next_day(daily)
    return advise(forecasts, daily, U.band_totals(canonical))
