"""Named jobs over a folder of input tables, one function per job.

Each function takes a SparkSession and the folder holding ``gps_pings``,
``landing_files``, ``truck_details`` and ``truck_loads`` as Parquet, and returns
a DataFrame (lazily, except where the job's purpose is to write tables: those
write under a fresh folder below ``spark.checkpoint.dir`` and return what they
read back). Batch semantics (landing hours as batches) are evaluated as one
declarative plan over the whole history; the streaming counterparts live in
:mod:`fleetlake.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators import dimension as dimops
from fleetlake.operators.places import depot_dwell, misattributed_days, observed_depots
from fleetlake.operators.summary import truck_day_summary
from fleetlake.operators.tracks import with_segments
from fleetlake.plans import reports as R
from fleetlake.plans.exports import export_by_date, read_export
from fleetlake.plans.gold import summarize_truck_days as summarize
from fleetlake.plans.silver import labelled_valid, refine, with_batch
from fleetlake.schemas import GOLD_KEYS
from fleetlake.session import configure, new_work_dir
from fleetlake.sources import landing
from fleetlake.sources.dimension_table import (
    add_column_if_missing,
    apply_loads_to_table,
    create_dimension_if_absent,
    read_dimension,
)
from fleetlake.sources.dimension_versions import apply_loads_as_versions, read_versions
from fleetlake.sources.tables import read_input
from fleetlake.streaming import windows as W
from fleetlake.streaming.sinks import read_parquet_table, write_text_file

CUTOFF = "2025-06-16 00:00:00"


def _pings(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    return read_input(spark, d, "gps_pings")


def _dim(spark: SparkSession, d: str) -> DataFrame:
    return read_input(spark, d, "truck_details")


def _refined(spark: SparkSession, d: str, before: str | None = None):
    pings = _pings(spark, d)
    if before:
        pings = pings.filter(F.col("landed_at") < F.lit(before).cast("timestamp"))
    return refine(pings, _dim(spark, d))


def _silver(spark: SparkSession, d: str, before: str | None = None) -> DataFrame:
    return _refined(spark, d, before).silver


def _gold(spark: SparkSession, d: str, before: str | None = None) -> DataFrame:
    return summarize(_silver(spark, d, before))


def _segments(spark: SparkSession, d: str) -> DataFrame:
    return with_segments(_silver(spark, d))


# ------------------------------------------------------------ core pipeline

def refined_silver(spark, d):
    """Clean events of all batches (backfill form of the silver refinement)."""
    return _silver(spark, d)


def refined_quarantine(spark, d):
    return _refined(spark, d).quarantine


def refined_metrics(spark, d):
    return _refined(spark, d).metrics


def summarize_truck_days(spark, d):
    return _gold(spark, d)


def ping_segment_distances(spark, d):
    return R.ping_segment_distances(_segments(spark, d))


def parse_ping_times(spark, d):
    return R.parse_ping_times(_pings(spark, d))


# ------------------------------------------------------------ landing files

def infer_landing_schema(spark, d):
    """Inferred record fields; the schema is also stored for later runs."""
    configure(spark)
    inferred = landing.infer_record_schema(read_input(spark, d, "landing_files"))
    store = new_work_dir(spark, "landing-schema")
    inferred.write.mode("overwrite").parquet(f"{store}/fields")
    stored = read_parquet_table(spark, f"{store}/fields")
    write_text_file(spark, f"{store}/ddl", landing.schema_from_inference(stored.collect()))
    return stored


def corrupt_landing_files(spark, d):
    configure(spark)
    return landing.corrupt_files(read_input(spark, d, "landing_files"))


# ------------------------------------------------------------ dimension

def _dimension_table(spark, d) -> str:
    path = new_work_dir(spark, "truck-dimension")
    create_dimension_if_absent(spark, path, _dim(spark, d))
    return path


def add_vehicle_type_column(spark, d):
    configure(spark)
    path = _dimension_table(spark, d)
    add_column_if_missing(spark, path, "vehicle_type", "string")
    add_column_if_missing(spark, path, "vehicle_type", "string")
    return read_dimension(spark, path)


def load_truck_dimension(spark, d):
    configure(spark)
    path = _dimension_table(spark, d)
    add_column_if_missing(spark, path, "vehicle_type", "string")
    loads = read_input(spark, d, "truck_loads")
    apply_loads_to_table(spark, path, loads)
    return read_dimension(spark, path)


def _stored_versions(spark, d) -> DataFrame:
    configure(spark)
    path = new_work_dir(spark, "truck-versions")
    apply_loads_as_versions(spark, path, _dim(spark, d), read_input(spark, d, "truck_loads"))
    return read_versions(spark, path)


def version_truck_dimension(spark, d):
    """Every version of each truck's attributes, with the time that it held."""
    return _stored_versions(spark, d)


def misattributed_truck_days(spark, d):
    """Distance credited to another driver than the truck had at the time."""
    return misattributed_days(_segments(spark, d), _dim(spark, d), _stored_versions(spark, d))


def depot_dwell_times(spark, d):
    """Seconds that each truck spent at its home depot per day."""
    return depot_dwell(_silver(spark, d), read_input(spark, d, "depot_sites"))


def observed_home_depots(spark, d):
    """The depot that each truck really works around, next to the recorded one."""
    return observed_depots(_silver(spark, d), read_input(spark, d, "depot_sites"))


def validate_truck_loads(spark, d):
    configure(spark)
    return dimops.validate_loads(_dim(spark, d), read_input(spark, d, "truck_loads"))


def _loaded_dimension(spark, d) -> DataFrame:
    return dimops.apply_loads(_dim(spark, d), read_input(spark, d, "truck_loads"))


def refine_pings_with_loaded_dimension(spark, d):
    return refine(_pings(spark, d), _loaded_dimension(spark, d), vehicle_type=True).silver


def daily_distance_by_vehicle_type(spark, d):
    silver = refine(_pings(spark, d), _loaded_dimension(spark, d), vehicle_type=True).silver
    seg = with_segments(silver)
    days = truck_day_summary(seg, GOLD_KEYS + ["vehicle_type"])
    return R.daily_distance_by_vehicle_type(days)


def dimension_attribute_variants(spark, d):
    configure(spark)
    return R.dimension_attribute_variants(_dim(spark, d))


# ------------------------------------------------------------ delivered records

def batch_duplicate_keys(spark, d):
    return R.batch_duplicate_keys(_pings(spark, d))


def batch_duplicate_rows(spark, d):
    return R.batch_duplicate_rows(_pings(spark, d))


def dedup_pings_by_event_id(spark, d):
    return R.dedup_pings_by_event_id(_pings(spark, d))


def conflicting_event_payloads(spark, d):
    return R.conflicting_event_payloads(_pings(spark, d))


def file_ingest_audit(spark, d):
    return R.file_ingest_audit(_pings(spark, d))


def truck_quality_scorecard(spark, d):
    return R.truck_quality_scorecard(_pings(spark, d))


def arrival_delay_by_file(spark, d):
    return R.arrival_delay_by_file(_pings(spark, d))


def approx_arrival_delay_quantiles(spark, d):
    return R.approx_arrival_delay_quantiles(_pings(spark, d))


def approx_heavy_hitter_trucks(spark, d):
    return R.approx_heavy_hitter_trucks(_pings(spark, d))


def approx_distinct_event_ids_per_day(spark, d):
    return R.approx_distinct_event_ids_per_day(_pings(spark, d))


def sample_pings_for_audit(spark, d):
    return R.sample_pings_for_audit(_pings(spark, d))


def redelivered_events(spark, d):
    """Kept rows of a batch whose id an earlier batch already accepted."""
    recs = with_batch(_pings(spark, d))
    lab = labelled_valid(recs)
    payload = ["truck_id", "event_ts", "lat", "lon", "speed_kmh"]
    first = F.max(F.when(F.col("_inserted"), F.struct("source_file", *payload))) \
        .over(Window.partitionBy("event_id"))
    lab = lab.filter(F.col("event_id").isNotNull()).withColumn("_first", first)
    again = lab.filter(F.col("_batch_kept") & ~F.col("_inserted"))
    same = None
    for c in payload:
        e = F.col(c).eqNullSafe(F.col(f"_first.{c}"))
        same = e if same is None else same & e
    return again.select("batch_no", "event_id", "source_file",
                        F.col("_first.source_file").alias("first_source_file"), same.alias("same_payload"))


# ------------------------------------------------------------ clean events

def unknown_truck_pings(spark, d):
    return R.unknown_truck_pings(_silver(spark, d), _dim(spark, d))


def late_ping_report(spark, d):
    return R.late_ping_report(_silver(spark, d))


def out_of_order_pings(spark, d):
    return R.out_of_order_pings(_silver(spark, d))


def timestamp_ties(spark, d):
    return R.timestamp_ties(_silver(spark, d))


def gps_jumps(spark, d):
    return R.gps_jumps(_segments(spark, d))


def ping_gaps(spark, d):
    return R.ping_gaps(_silver(spark, d))


def trip_segmentation(spark, d):
    return R.trip_segmentation(_silver(spark, d))


def stop_detection(spark, d):
    return R.stop_detection(_silver(spark, d))


def speeding_by_truck_day(spark, d):
    return R.speeding_by_truck_day(_silver(spark, d))


def grid_cell_hourly_density(spark, d):
    return R.grid_cell_hourly_density(_silver(spark, d))


def latest_truck_position(spark, d):
    return R.latest_truck_position(_silver(spark, d))


def first_last_position_per_truck_day(spark, d):
    return R.first_last_position_per_truck_day(_silver(spark, d))


def truck_position_as_of(spark, d):
    return R.truck_position_as_of(_silver(spark, d))


def suspect_coordinate_pings(spark, d):
    return R.suspect_coordinate_pings(_silver(spark, d))


def implausible_speed_pings(spark, d):
    return R.implausible_speed_pings(_silver(spark, d))


def quarantine_reason_daily(spark, d):
    return R.quarantine_reason_daily(_refined(spark, d).quarantine)


def dimension_coverage(spark, d):
    return R.dimension_coverage(_silver(spark, d), _dim(spark, d))


def hourly_fleet_activity_profile(spark, d):
    return R.hourly_fleet_activity_profile(_silver(spark, d))


def approx_distinct_trucks_per_region_day(spark, d):
    return R.approx_distinct_trucks_per_region_day(_silver(spark, d))


def approx_speed_quantiles_per_truck(spark, d):
    return R.approx_speed_quantiles_per_truck(_silver(spark, d))


def sample_pings_per_truck(spark, d):
    return R.sample_pings_per_truck(_silver(spark, d))


def truck_lifetime_summary(spark, d):
    return R.truck_lifetime_summary(_segments(spark, d))


def weekly_truck_summary(spark, d):
    return R.weekly_truck_summary(_segments(spark, d))


def stream_hourly_ping_counts(spark, d):
    return W.hourly_counts_by_batch(_silver(spark, d))


def stream_sliding_speed_avg(spark, d):
    return W.sliding_speed(_silver(spark, d))


def stream_session_trips(spark, d):
    return W.session_trips(_silver(spark, d))


# ------------------------------------------------------------ truck days

def fleet_daily_totals(spark, d):
    return R.fleet_daily_totals(_gold(spark, d))


def region_depot_rollup(spark, d):
    return R.region_depot_rollup(_gold(spark, d))


def driver_daily_summary(spark, d):
    return R.driver_daily_summary(_gold(spark, d))


def depot_daily_activity(spark, d):
    return R.depot_daily_activity(_gold(spark, d))


def top_trucks_by_daily_distance(spark, d):
    return R.top_trucks_by_daily_distance(_gold(spark, d))


def truck_distance_rank_in_region(spark, d):
    return R.truck_distance_rank_in_region(_gold(spark, d))


def cumulative_truck_distance(spark, d):
    return R.cumulative_truck_distance(_gold(spark, d))


def make_model_utilization(spark, d):
    return R.make_model_utilization(_gold(spark, d))


def approx_daily_distance_quantiles(spark, d):
    return R.approx_daily_distance_quantiles(_gold(spark, d))


def truck_day_quality_summary(spark, d):
    refined = _refined(spark, d)
    return R.truck_day_quality_summary(summarize(refined.silver), refined.quarantine)


def truck_day_changes_after_late_data(spark, d):
    return R.truck_day_changes(_gold(spark, d, before=CUTOFF), _gold(spark, d))


def export_truck_days_by_date(spark, d):
    """Write truck days into one folder per date, first from the files landed
    before the cut-off, then from all files (replacing only the dates present),
    and read the folders back."""
    path = new_work_dir(spark, "truck-days-by-date")
    export_by_date(_gold(spark, d, before=CUTOFF), path)
    export_by_date(_gold(spark, d), path)
    return read_export(spark, path)


# ------------------------------------------------------------ batch metrics

def daily_quality_trend(spark, d):
    return R.daily_quality_trend(_refined(spark, d).metrics)


def stream_quality_alerts(spark, d):
    return R.stream_quality_alerts(_refined(spark, d).metrics)


def stream_unknown_truck_first_seen(spark, d):
    return W.unknown_truck_first_seen(_silver(spark, d), _dim(spark, d))


def driver_speeding_daily(spark, d):
    return R.driver_speeding_daily(_silver(spark, d))


def truck_idle_share_daily(spark, d):
    return R.truck_idle_share_daily(_silver(spark, d))
