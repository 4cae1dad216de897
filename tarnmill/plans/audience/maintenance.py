"""Maintenance operations for the event tables: merge, update, reload, erase and verify."""

import json
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.operators.changes import find_new_rows, delete_where, merge_update
from tarnmill.plans.audience.enrichment import EVENT_KEY, LOG_KEY, Enricher
from tarnmill.plans.audience.loading import LINEAGE_COLUMNS, log_fields
from tarnmill.sources.inputs import local_rows
from tarnmill.sources.table import Table

# The synthetic log row that `run_canary_check` inserts, merges and then deletes.
CANARY_RECORD = {
    "log_file_name": "canary",
    "log_file_row_id": 1,
    "load_ltz": datetime(2025, 1, 1),
    "datetime_iso8601": datetime(2025, 1, 1),
    "user_event": "fake event",
    "user_login": "fake user",
    "ip_address": "10.0.0.1",
}


def find_unmerged_logs(enriched: Table, logs: DataFrame) -> DataFrame:
    """Return log rows whose event key is missing from the enriched table, regardless of age."""
    renamed_logs = logs.withColumnsRenamed(dict(zip(LOG_KEY, EVENT_KEY)))
    return find_new_rows(enriched, renamed_logs, EVENT_KEY).toDF(*logs.columns)


def merge_new_events(enriched: Table, logs: DataFrame, enrich: Enricher) -> None:
    """Run an insert-only merge, filtering out existing events before enrichment."""
    enriched.append(enrich(find_unmerged_logs(enriched, logs)))


def update_ip_addresses(enriched: Table, new_logs: DataFrame) -> None:
    """Update each matched event's IP address from its latest log row, and set `was_matched`."""
    if "was_matched" not in enriched.layout.schema.names:
        enriched.add_column("was_matched", "boolean", default="false")
    updates = new_logs.withColumnsRenamed(dict(zip(LOG_KEY, EVENT_KEY)))
    assignments = {"ip_address": F.col("source.ip_address"), "was_matched": F.lit(True)}
    merge_update(
        enriched,
        updates,
        EVENT_KEY,
        assignments,
        latest_by=["load_ltz", *LINEAGE_COLUMNS],
    )


def reload_with_backup(
    enriched: Table, logs: DataFrame, enrich: Enricher, backup_location: str
) -> Table:
    """Back up the table, overwrite it with the enriched `logs`, and return the backup."""
    backup = enriched.copy_to(backup_location)
    enriched.replace(enrich(logs))
    return backup


def compute_daily_counts(**tables: Table) -> DataFrame:
    """Count events and distinct gamers per UTC day in each of the named enriched tables."""
    table_dfs = (
        table.read().withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    event_date = F.col("game_event_utc").cast("date").alias("event_date")
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", event_date)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("gamer_name").alias("gamer_count"),
        )
    )


def erase_gamer(loaded: Table, enriched: Table, login: str) -> DataFrame:
    """Delete a gamer from both layers, and return daily row counts before and after.

    `login` is matched as a substring in the loaded layer and exactly in the enriched layer.
    """
    loaded_filter = F.col("user_login").contains(login)
    enriched_filter = F.col("gamer_name") == login
    return _delete_and_count(
        "loaded", loaded, loaded_filter, F.col("datetime_iso8601")
    ).union(
        _delete_and_count(
            "enriched", enriched, enriched_filter, F.col("game_event_utc")
        )
    )


def erase_matching_documents(raw: Table, text: str) -> DataFrame:
    """Delete raw documents containing `text` in any field. Return counts as in `erase_gamer`."""
    contains_text = F.to_json("raw_log").contains(
        json.dumps(text, ensure_ascii=False)[1:-1]
    )
    return _delete_and_count(
        "raw", raw, contains_text, log_fields()["datetime_iso8601"]
    )


def run_canary_check(loaded: Table, enriched: Table, enrich: Enricher) -> DataFrame:
    """Show that the merge is idempotent and picks up a new row, and that the row can be deleted.

    Returns the row counts of both tables after each of the four steps.
    """
    steps = []

    def record_counts(step_name: str) -> None:
        steps.append(
            (len(steps) + 1, step_name, loaded.read().count(), enriched.read().count())
        )

    merge_new_events(enriched, loaded.read(), enrich)
    record_counts("first_merge")

    merge_new_events(enriched, loaded.read(), enrich)
    record_counts("rerun")

    loaded.append(
        local_rows(loaded.spark, [tuple(CANARY_RECORD.values())], loaded.layout.columns)
    )
    merge_new_events(enriched, loaded.read(), enrich)
    record_counts("canary")

    delete_where(loaded, F.col("user_login") == CANARY_RECORD["user_login"])
    delete_where(enriched, F.col("gamer_name") == CANARY_RECORD["user_login"])
    record_counts("cleanup")

    schema = "step_no int, step_name string, log_rows bigint, enriched_rows bigint"
    return local_rows(loaded.spark, steps, schema)


def _delete_and_count(
    layer: str, table: Table, condition: Column, event_time: Column
) -> DataFrame:
    def read_event_dates(is_after: bool) -> DataFrame:
        event_date = event_time.cast("date").alias("event_date")
        return table.read().select(
            F.lit(layer).alias("layer"), event_date, F.lit(is_after).alias("after")
        )

    before = read_event_dates(is_after=False)
    delete_where(table, condition)
    rows_before = F.count_if(~F.col("after"))
    rows_after = F.count_if("after")
    return (
        before.union(read_event_dates(is_after=True))
        .groupBy("layer", "event_date")
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_deleted"),
            rows_after.alias("rows_after"),
        )
    )
