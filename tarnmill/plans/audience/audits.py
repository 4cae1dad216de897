"""Data quality checks for missing, duplicate and late records, from log files to enriched events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.documents import members_at
from tarnmill.functions.times import is_valid_timezone
from tarnmill.operators.changes import find_duplicate_keys
from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.operators.joins import lookup_join
from tarnmill.operators.ranges import RangeIndex
from tarnmill.plans.audience.enrichment import LOG_KEY, build_ip_range_index, with_ipv4
from tarnmill.plans.audience.loading import parse_log_documents, log_fields
from tarnmill.sources.json_files import with_elements
from tarnmill.workspace import materialize

ROWS_PER_FILE = 10


def ingest_status(files: DataFrame, logs: DataFrame) -> DataFrame:
    """Classify each file as `loaded`, `archived` (loaded, then removed), `waiting` or `unreadable`."""
    load_stats = logs.groupBy("log_file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct("load_ltz").alias("load_count"),
        F.max("load_ltz").alias("last_load"),
    )
    load_stats = materialize(load_stats)
    # Only parse files that have not been loaded yet.
    renamed_df = files.withColumnRenamed("relative_path", "log_file_name")
    files_with_stats = lookup_join(renamed_df, load_stats, ["log_file_name"], "left")
    parse_input = files_with_stats.withColumn(
        "body", F.when(F.col("load_count").isNull(), F.col("body"))
    )
    is_readable = F.col("elements").isNotNull().alias("readable")
    staged_files = with_elements(parse_input).select(
        "log_file_name", "last_modified", is_readable
    )
    status = (
        F.when(F.col("readable").isNull(), "archived")
        .when(F.col("loaded_rows") > 0, "loaded")
        .when(F.col("readable"), "waiting")
        .otherwise("unreadable")
    )
    all_files = staged_files.join(load_stats, "log_file_name", "full").fillna(
        0, ["loaded_rows", "load_count"]
    )
    return all_files.select(
        "log_file_name",
        status.alias("status"),
        "last_modified",
        "loaded_rows",
        "load_count",
        "last_load",
    )


def reconcile_layers(
    files: DataFrame, ip_locations: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Reconcile raw, parsed and enriched row counts against the file count for each arrival date."""
    logs = _documents_by_arrival(files).withColumns(log_fields())
    has_time = F.col("datetime_iso8601").isNotNull().alias("has_time")
    counts_by_ip = logs.groupBy("arrival_date", "ip_address", has_time).agg(
        F.count_if(F.coalesce("log_file_row_id", F.lit(1)) == 1).alias("first_rows"),
        F.count("log_file_row_id").alias("rows"),
    )
    daily_counts = (
        _with_range_counts(counts_by_ip, ip_locations)
        .groupBy("arrival_date")
        .agg(
            F.sum("first_rows").alias("files"),
            (F.sum("first_rows") * rows_per_file).alias("expected_rows"),
            F.sum("rows").alias("raw_rows"),
            F.sum(F.expr("if(ip_address IS NULL, 0, rows)")).alias("parsed_rows"),
            F.sum(F.expr("if(has_time, rows * zoned_ranges, 0)")).alias(
                "enriched_rows"
            ),
        )
    )
    expected = F.col("expected_rows")
    return daily_counts.withColumns(
        {
            "raw_ok": F.col("raw_rows") == expected,
            "parsed_ok": F.col("parsed_rows") == expected,
            "enriched_ok": F.col("enriched_rows") <= expected,
        }
    )


def count_drop_reasons(logs: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Count rows per load date by the first enrichment check they fail, or as `enriched` if none."""
    counts_by_ip = logs.groupBy(
        F.col("load_ltz").cast("date").alias("load_date"),
        "ip_address",
        F.col("datetime_iso8601").isNotNull().alias("has_time"),
    ).count()
    outcome = (
        F.when(F.col("ip_address").isNull(), "no_address")
        .when(F.col("ipv4").isNull(), "bad_address")
        .when(F.col("ranges") == 0, "no_range")
        .when(F.col("zoned_ranges") == 0, "no_zone")
        .when(~F.col("has_time"), "no_time")
        .otherwise("enriched")
    )
    classified_df = _with_range_counts(counts_by_ip, ip_locations).withColumn(
        "outcome", outcome
    )
    return classified_df.groupBy("load_date", "outcome").agg(
        F.sum("count").alias("log_rows")
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count events per arrival date where each observed JSON key is present, and where non-null."""
    documents = _documents_by_arrival(files)
    members = with_column_evaluated_once(
        documents, "members", members_at(F.col("raw_log"), "$")
    )
    entries = members.filter(F.col("members").isNotNull()).select(
        "arrival_date",
        F.posexplode_outer("members").alias("position", "json_key", "value"),
    )
    key_counts = materialize(
        entries.groupBy("arrival_date", "json_key").agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("first_entries"),
            F.count("*").alias("with_key"),
            F.count_if(~F.is_variant_null("value")).alias("with_value"),
        )
    )
    # Key cardinality is unbounded but dates are few, so attach all dates to each key as one array.
    daily_counts = key_counts.groupBy("arrival_date").agg(
        F.sum("first_entries").alias("documents")
    )
    date_spine = daily_counts.agg(
        F.collect_list(F.struct("arrival_date", "documents"))
    ).scalar()
    json_keys = (
        key_counts.select("json_key")
        .dropna()
        .distinct()
        .withColumn("calendar", date_spine)
    )
    return (
        json_keys.select("json_key", F.inline("calendar"))
        .join(key_counts, ["arrival_date", "json_key"], "left")
        .select("arrival_date", "json_key", "documents", "with_key", "with_value")
        .fillna(0)
    )


def find_duplicate_events(logs: DataFrame) -> DataFrame:
    """Return duplicate log events with their file and IP counts and first and last load times."""
    duplicates = lookup_join(
        logs, materialize(find_duplicate_keys(logs, LOG_KEY)), LOG_KEY
    )
    return duplicates.groupBy(*LOG_KEY, "copies").agg(
        F.count_distinct("log_file_name").alias("files"),
        F.count_distinct("ip_address").alias("addresses"),
        F.min("load_ltz").alias("first_load"),
        F.max("load_ltz").alias("last_load"),
    )


def summarize_late_arrivals(logs: DataFrame) -> DataFrame:
    """Report late-arriving event counts and the oldest event time, grouped by first load date."""
    event_time = F.col("datetime_iso8601")
    arrival_time = F.col("arrived")
    events = (
        logs.filter(event_time.isNotNull())
        .groupBy(*LOG_KEY)
        .agg(F.min("load_ltz").alias("arrived"))
    )
    return events.groupBy(arrival_time.cast("date").alias("load_date")).agg(
        F.count("*").alias("event_count"),
        F.count_if(arrival_time > event_time + F.expr("INTERVAL 10 MINUTES")).alias(
            "over_ten_minutes"
        ),
        F.count_if(arrival_time > event_time + F.expr("INTERVAL 24 HOURS")).alias(
            "over_one_day"
        ),
        F.min(event_time).alias("oldest_event"),
        F.count_distinct(event_time.cast("date")).alias("event_dates"),
    )


def find_overlapping_ranges(ip_locations: DataFrame) -> DataFrame:
    """Return the pairs of distinct IP ranges that overlap.

    Two ranges overlap if and only if the earlier one contains the start of the later one, so a
    range join finds each pair once without comparing all pairs.
    """
    ranges = ip_locations.select("start_ip_int", "end_ip_int")
    ranges = ranges.filter("start_ip_int <= end_ip_int").distinct()
    index = RangeIndex(
        ranges.toDF("first_start", "first_end"), "first_start", "first_end"
    )
    pairs = index.join(ranges.toDF("second_start", "second_end"), "second_start")
    return pairs.filter(
        "first_start < second_start OR first_end < second_end"
    ).selectExpr(
        "first_start",
        "first_end",
        "second_start",
        "second_end",
        "least(first_end, second_end) - second_start + 1 AS shared_addresses",
        "second_end <= first_end OR first_start = second_start AS nested",
    )


def _documents_by_arrival(files: DataFrame) -> DataFrame:
    arrival_date = F.col("last_modified").cast("date").alias("arrival_date")
    return parse_log_documents(files.select(arrival_date, "body"))


def _with_range_counts(df: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Add `ipv4` and its matching range counts to `df`, whose rows must be distinct.

    `ranges` counts all matches, and `zoned_ranges` counts those with a valid time zone.
    """
    has_valid_timezone = is_valid_timezone(df.sparkSession, "timezone")
    index = build_ip_range_index(
        ip_locations.withColumn("zoned", has_valid_timezone), "zoned"
    )
    return (
        index.join(with_ipv4(df), "ipv4", "left")
        .groupBy(*df.columns, "ipv4")
        .agg(
            F.count("start_ip_int").alias("ranges"),
            F.count_if("zoned").alias("zoned_ranges"),
        )
    )
