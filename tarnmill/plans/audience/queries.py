"""Entry points for the game event jobs, which read their input tables from a source directory."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.plans.audience import (
    audits,
    enrichment,
    forecasting,
    loading,
    maintenance,
    sessions,
    summaries,
)
from tarnmill.plans.audience.dashboard import AudienceWarehouse
from tarnmill.plans.audience.enrichment import ENRICHED_EVENTS, HOUR_LOOKUP, Enricher
from tarnmill.plans.audience.loading import LOADED_LOGS, LOG_QUARANTINE, RAW_LOGS
from tarnmill.sources.inputs import read_packed_files, read_input, unpack_stage
from tarnmill.sources.table import Table
from tarnmill.streaming.events import LogPipe, merge_enriched
from tarnmill.streaming.runs import ONCE
from tarnmill.workspace import materialize, new_folder_url

log = logging.getLogger(__name__)

TIME_ZONES = {
    "nairobi_time": "Africa/Nairobi",
    "funafuti_time": "Pacific/Funafuti",
    "shanghai_time": "Asia/Shanghai",
    "denver_time": "America/Denver",
}


def load_raw_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw log documents, and register a typed `logs` view of those with an IP address."""
    fields = loading.log_fields()
    documents = _load_raw_table(spark, sf_dir).read()
    parsed = documents.withColumns(fields).select(
        *loading.LINEAGE_COLUMNS, *fields, "raw_log"
    )
    has_address = F.col("ip_address").isNotNull()
    parsed.filter(has_address).drop("agent").createOrReplaceTempView("logs")
    return parsed.withColumns(
        {"raw_log": F.to_json("raw_log"), "in_logs_view": has_address}
    )


def load_new_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental log load twice, and return the rows appended across both runs."""
    base_path = new_folder_url(spark, "loaded-logs")
    stage = unpack_stage(spark, sf_dir, "logs")
    loaded = Table.create_as(
        _read_logs(spark, sf_dir), f"{base_path}/logs", LOADED_LOGS
    )
    quarantine = Table.declare(spark, f"{base_path}/quarantine", LOG_QUARANTINE)
    start_version = loaded.version
    for _ in range(2):
        loading.load_new_files(stage, loaded, quarantine)
    return loaded.read_appended(after=start_version, through=loaded.version)


def enrich_game_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich events with location, local time, weekday and time of day, and store the result."""
    base_path = new_folder_url(spark, "enriched")
    hour_lookup = Table.create_as(
        enrichment.build_hour_lookup(spark), f"{base_path}/hours", HOUR_LOOKUP
    )
    enrich = Enricher(
        _read_ip_ranges(spark, sf_dir),
        enrichment.collect_hour_labels(hour_lookup.read()),
    )
    return Table.create_as(
        enrich(_read_logs(spark, sf_dir)), f"{base_path}/events", ENRICHED_EVENTS
    ).read()


def landing_to_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline end to end, from landed log files to the dashboard's session counts."""
    warehouse = AudienceWarehouse(spark, new_folder_url(spark, "audience"))
    return warehouse.run(
        unpack_stage(spark, sf_dir, "logs"), _read_ip_ranges(spark, sf_dir)
    )


def stream_landed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trigger the streaming load and its downstream merge once, and return daily event counts."""
    base_path = new_folder_url(spark, "continuous")
    pipe = LogPipe(unpack_stage(spark, sf_dir, "logs"), f"{base_path}/loaded")
    enriched = Table.declare(spark, f"{base_path}/events", ENRICHED_EVENTS)
    enrich = Enricher(_read_ip_ranges(spark, sf_dir))
    pipe.start(ONCE).awaitTermination()
    merge_enriched(
        pipe.follow(), enrich, enriched, f"{base_path}/checkpoint", ONCE
    ).awaitTermination()
    return maintenance.compute_daily_counts(enriched=enriched).drop("table_name")


def erase_test_gamer(
    spark: SparkSession, sf_dir: str, login: str = "qa_probe"
) -> DataFrame:
    """Delete a test gamer from the loaded and enriched tables, and report daily row counts."""
    base_path = new_folder_url(spark, "erasure")
    loaded = Table.create_as(
        _read_logs(spark, sf_dir), f"{base_path}/logs", LOADED_LOGS
    )
    enriched = Table.create_as(
        _build_enriched_events(spark, sf_dir), f"{base_path}/events", ENRICHED_EVENTS
    )
    return maintenance.erase_gamer(loaded, enriched, login)


def erase_raw_documents(
    spark: SparkSession, sf_dir: str, text: str = "qa_probe"
) -> DataFrame:
    """Delete every raw log document that references a test gamer in any field."""
    return maintenance.erase_matching_documents(_load_raw_table(spark, sf_dir), text)


def canary_merge_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify on a copy of the log table that the merge is idempotent and picks up new rows."""
    base_path = new_folder_url(spark, "canary")
    loaded = Table.create_as(
        _read_logs(spark, sf_dir), f"{base_path}/logs", LOADED_LOGS
    )
    enriched = Table.declare(spark, f"{base_path}/events", ENRICHED_EVENTS)
    return maintenance.run_canary_check(
        loaded, enriched, Enricher(_read_ip_ranges(spark, sf_dir))
    )


def session_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minutes from each event to the same gamer's next event, longest first."""
    return sessions.compute_session_lengths(_build_enriched_events(spark, sf_dir))


def session_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions by length and local time of day."""
    return sessions.build_session_heatmap(_build_enriched_events(spark, sf_dir))


def approx_session_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 session lengths for each local time of day."""
    return sessions.compute_length_quantiles(_build_enriched_events(spark, sf_dir))


def login_logout_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each login with its logout, so that time between sessions is not counted as playtime."""
    return sessions.sessionize_logs(_read_logs(spark, sf_dir))


def peak_concurrent_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return sessions.compute_hourly_peak_concurrency(
        login_logout_sessions(spark, sf_dir)
    )


def predict_long_sessions(
    spark: SparkSession, sf_dir: str, train_cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Train on sessions before the cutoff, and predict how likely the rest are to last 30+ minutes."""
    labelled = materialize(
        forecasting.label_sessions(login_logout_sessions(spark, sf_dir))
    )
    train_sessions, test_sessions = forecasting.split_by_start_time(
        labelled, train_cutoff
    )
    model = forecasting.LongSessionModel.train(
        train_sessions, new_folder_url(spark, "session-model")
    )
    predictions = model.score(test_sessions)
    errors = forecasting.mean_squared_errors(predictions).first()
    log.info("mean squared error on later sessions: model %s, yardstick %s", *errors)
    return predictions.drop("yardstick_probability")


def gamer_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct cities each gamer has played from."""
    return summaries.get_distinct_gamer_cities(_build_enriched_events(spark, sf_dir))


def time_of_day_tally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by local time of day, highest count first."""
    return summaries.count_events_by_time_of_day(_build_enriched_events(spark, sf_dir))


def gamer_timelines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each gamer's event timestamps into strings, up to 1,000 timestamps per row."""
    return summaries.build_gamer_timelines(_build_enriched_events(spark, sf_dir))


def approx_daily_gamers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active gamers from one stored HLL sketch per day."""
    sketches = summaries.build_daily_sketches(_read_logs(spark, sf_dir))
    sketch_table = Table.create_as(
        sketches, new_folder_url(spark, "daily-gamers"), summaries.DAILY_SKETCHES
    )
    return summaries.estimate_active_gamers(sketch_table.read())


def find_gamer_events(
    spark: SparkSession, sf_dir: str, login_substring: str = "maro"
) -> DataFrame:
    """Search the logs for a gamer by a substring of their login."""
    return summaries.find_gamer_events(_read_logs(spark, sf_dir), login_substring)


def event_times_in_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each distinct event timestamp to local time in the four `TIME_ZONES`."""
    return summaries.convert_to_time_zones(_read_logs(spark, sf_dir), TIME_ZONES)


def locate_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Geolocate every IP address in the logs, keeping unmatched addresses."""
    return enrichment.geolocate_ip_addresses(
        _read_logs(spark, sf_dir), _read_ip_ranges(spark, sf_dir)
    )


def lookup_one_address(
    spark: SparkSession,
    sf_dir: str,
    addresses: Sequence[str] = ("100.41.16.160", "243.7.16.160"),
) -> DataFrame:
    """Look up the ranges, locations and time zones of individual IPs without reading the logs."""
    ranges = _read_ip_ranges(spark, sf_dir).drop("join_key")
    matches = (
        enrichment.lookup_ip_ranges(ranges, address).select(
            F.lit(address).cast("string").alias("ip_address"), "*"
        )
        for address in addresses
    )
    return reduce(DataFrame.union, matches)


def ingest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each log file is loaded, archived, waiting or unreadable."""
    return audits.ingest_status(
        read_packed_files(spark, sf_dir, "logs"), _read_logs(spark, sf_dir)
    )


def reconcile_layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile raw, parsed and enriched row counts with the source files by arrival date."""
    return audits.reconcile_layers(
        read_packed_files(spark, sf_dir, "logs"), _read_ip_ranges(spark, sf_dir)
    )


def enrichment_drop_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report why log rows are dropped during enrichment, by load date."""
    return audits.count_drop_reasons(
        _read_logs(spark, sf_dir), _read_ip_ranges(spark, sf_dir)
    )


def feed_drift_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the log feed's JSON keys by day to detect schema drift."""
    return audits.detect_schema_drift(read_packed_files(spark, sf_dir, "logs"))


def duplicate_event_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the duplicate event keys in the log table."""
    return audits.find_duplicate_events(_read_logs(spark, sf_dir))


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the ingestion lag of log events by load date."""
    return audits.summarize_late_arrivals(_read_logs(spark, sf_dir))


def overlapping_ip_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overlapping IP ranges, which cause fan-out in the enrichment join."""
    return audits.find_overlapping_ranges(_read_ip_ranges(spark, sf_dir))


def _load_raw_table(spark: SparkSession, sf_dir: str) -> Table:
    base_path = new_folder_url(spark, "raw-logs")
    raw = Table.declare(spark, f"{base_path}/logs", RAW_LOGS)
    loading.load_raw(
        unpack_stage(spark, sf_dir, "logs"), raw, f"{base_path}/unreadable_files"
    )
    return raw


def _read_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "game_logs")


def _read_ip_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "ip_locations")


def _build_enriched_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Enricher(_read_ip_ranges(spark, sf_dir))(_read_logs(spark, sf_dir))
