"""Inventory of unsold vehicles: ingest dealer deliveries and backfill attributes decoded from VINs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.text import overlong_column
from tarnmill.operators.changes import (
    get_latest_per_key,
    apply_matched_updates,
    apply_upsert,
)
from tarnmill.operators.joins import lookup_join, salted_join
from tarnmill.plans.vehicles.decoding import (
    ATTRIBUTE_COLUMNS,
    BACKFILL_COLUMNS,
    VIN_CODE_POSITIONS,
    resolve_codes,
    with_vin_codes,
)
from tarnmill.plans.vehicles.lookups import Lookups
from tarnmill.reporting import report
from tarnmill.sources import delimited
from tarnmill.sources.inputs import SCHEMAS
from tarnmill.sources.loader import Loader
from tarnmill.sources.stage import Stage
from tarnmill.sources.table import TableLayout, Table
from tarnmill.workspace import materialize

log = logging.getLogger(__name__)

INVENTORY = TableLayout(SCHEMAS["lot_stock"], partition_by="vin")
COLOUR_COLUMNS = ("exterior", "interior")
STOCK_COLUMNS = ("vin", *COLOUR_COLUMNS, *ATTRIBUTE_COLUMNS)

# Inventory layouts with lineage columns (source file and row); the second also has length limits.
LINEAGE_SCHEMA = "relative_path string, row_no bigint"
VARCHAR_STOCK_SCHEMA = ", ".join(
    f"{name} varchar({50 if name in COLOUR_COLUMNS else 25})" for name in STOCK_COLUMNS
)
INVENTORY_WITH_LINEAGE = TableLayout(
    f"{INVENTORY.columns}, {LINEAGE_SCHEMA}", partition_by="vin"
)
LENGTH_LIMITED_INVENTORY = TableLayout(
    f"{VARCHAR_STOCK_SCHEMA}, {LINEAGE_SCHEMA}", partition_by="vin"
)
STOCK_QUARANTINE = TableLayout(
    f"{LINEAGE_SCHEMA}, problem string, overlong_column string, {INVENTORY.columns}"
)


class BackfillResult(NamedTuple):
    """Backfill summary. `verdicts` has one row per pending `vin`, with a null `reason` if filled."""

    pending_before: int
    pending_after: int
    verdicts: DataFrame


def preview_files(files: DataFrame, num_lines: int) -> DataFrame:
    """Return the first lines of each file, split on every comma, to help identify its format."""
    records = delimited.split_records(files, delimited.DEFAULT_FORMAT).filter(
        F.col("row_no") <= num_lines
    )
    return delimited.select_by_position(records, ["c1", "c2", "c3"]).withColumnRenamed(
        "row_no", "line_no"
    )


def profile_files(files: DataFrame) -> DataFrame:
    """For each stock file with records, summarize what a load by header name would pad or drop."""
    known_columns = F.lit(INVENTORY.schema.names)
    field_count_diff = F.array_size("fields") - F.array_size("header")
    records = delimited.split_records(files, delimited.CSV_FORMAT)
    profiles = records.groupBy("relative_path", "header").agg(
        F.count("*").alias("records"),
        F.count_if(field_count_diff < 0).alias("short_records"),
        F.count_if(field_count_diff > 0).alias("long_records"),
    )
    ignored_columns = F.array_join(
        F.array_sort(F.array_except("header", known_columns)), ","
    )
    return profiles.withColumn("ignored_columns", ignored_columns).drop("header")


def read_stock_files(stage: Stage, report_location: str) -> DataFrame:
    """Read VINs and colours from dealer files by header name, and report corrupt files."""
    records = delimited.read_records(stage, delimited.CSV_FORMAT)
    corrupt_files = records.filter(F.col("problem").isNotNull()).select(
        "relative_path", "problem"
    )
    report(corrupt_files, report_location, "damaged stock files")
    valid_records = records.filter(F.col("problem").isNull()).drop("problem")
    return delimited.select_by_header(valid_records, ["vin", *COLOUR_COLUMNS])


def load_stock_files(stage: Stage, inventory: Table, quarantine: Table) -> Loader:
    """Append records from new dealer files, matching columns by header name.

    Corrupt files and records that exceed a column's length limit are quarantined.
    """
    overlong = overlong_column(inventory.layout.lengths)
    problem = F.coalesce("problem", F.concat(overlong, F.lit(" is too long")))

    def parse(listing: DataFrame) -> DataFrame:
        records = delimited.read_records(stage, delimited.CSV_FORMAT, listing)
        stock_records = delimited.select_by_header(records, STOCK_COLUMNS)
        return stock_records.withColumns(
            {"overlong_column": overlong, "problem": problem}
        )

    loader = Loader(inventory, quarantine)
    loader.load(stage, parse)
    return loader


def upsert_stock(inventory: Table, records: DataFrame, listing: DataFrame) -> DataFrame:
    """Upsert the latest record per VIN: update existing vehicles' colours and insert new vehicles.

    `listing` provides each file's arrival time. Only partitions for incoming VINs are rewritten.
    Returns the updated inventory with an `outcome` for each row.
    """
    arrival_times = listing.select("relative_path", "last_modified")
    timestamped = salted_join(
        records.filter(F.col("vin").isNotNull()), arrival_times, ["relative_path"]
    )
    order_columns = ["last_modified", *delimited.LINEAGE_COLUMNS]
    latest = get_latest_per_key(
        timestamped.select("vin", *COLOUR_COLUMNS, *order_columns),
        ["vin"],
        order_columns,
    )
    colour_updates = {
        name: F.coalesce(f"source.{name}", name) for name in COLOUR_COLUMNS
    }
    source = materialize(latest.drop(*order_columns))

    affected_partitions = inventory.partitions_of(source)
    merged = materialize(
        apply_upsert(
            inventory.read(affected_partitions), source, ["vin"], colour_updates
        )
    )
    unaffected_rows = inventory.read_outside(affected_partitions).withColumn(
        "outcome", F.lit("untouched")
    )
    if affected_partitions != set():
        inventory.replace(merged, affected_partitions)
    return merged.unionByName(unaffected_rows)


def pending(stock: DataFrame) -> DataFrame:
    """Return the rows awaiting backfill, identified by a null manufacturer."""
    return stock.filter(F.col("manuf_name").isNull())


def backfill(
    inventory: Table, lookups: Lookups, report_location: str
) -> BackfillResult:
    """Backfill pending rows whose VIN decodes unambiguously and within the column length limits.

    VINs with conflicting decodings or an `overlong_column` are written to the report. Only
    partitions with fillable rows are rewritten.
    """
    layout = inventory.layout
    pending_vins = (
        pending(inventory.read()).groupBy("vin").agg(F.count("*").alias("stock_rows"))
    )
    pending_vins = with_vin_codes(materialize(pending_vins))
    overlong = overlong_column(
        {
            name: limit
            for name, limit in layout.lengths.items()
            if name in BACKFILL_COLUMNS
        }
    )
    overlong = F.when(F.col("reason").isNull(), overlong)
    reason = F.when(overlong.isNotNull(), "overlong").otherwise(F.col("reason"))
    resolved = resolve_codes(pending_vins, lookups)
    resolved = materialize(
        resolved.withColumns({"overlong_column": overlong, "reason": reason})
    )

    code_outcomes = resolved.select(*VIN_CODE_POSITIONS, "reason", "overlong_column")
    vin_outcomes = lookup_join(
        pending_vins, code_outcomes, list(VIN_CODE_POSITIONS), "left"
    )
    rejected = vin_outcomes.filter(F.col("reason").isin("ambiguous", "overlong"))
    report(
        rejected,
        report_location,
        "vehicle numbers whose decodings disagree or do not fit",
    )

    is_fillable = F.col("vin").isNotNull() & F.col("reason").isNull()
    row_counts = (
        vin_outcomes.groupBy(layout.partition(), is_fillable)
        .sum("stock_rows")
        .collect()
    )
    if affected_partitions := {
        partition for partition, fillable, _ in row_counts if fillable
    }:
        decoded = resolved.filter(F.col("reason").isNull())
        updates = {name: F.col(f"source.{name}") for name in BACKFILL_COLUMNS}
        stock = with_vin_codes(inventory.read(affected_partitions))
        is_pending = F.col("manuf_name").isNull()
        inventory.replace(
            apply_matched_updates(
                stock, decoded, list(VIN_CODE_POSITIONS), updates, is_pending
            ),
            affected_partitions,
        )

    pending_before = sum(count for _, _, count in row_counts)
    pending_after = sum(count for _, fillable, count in row_counts if not fillable)
    log.info(
        "pending rows: %d before the backfill, %d after", pending_before, pending_after
    )
    return BackfillResult(pending_before, pending_after, vin_outcomes)


def ingest_stock(stage: Stage, lookups: Lookups, location: str) -> DataFrame:
    """Load dealer files into a `LENGTH_LIMITED_INVENTORY` table under `location` and backfill it.

    Returns all stored rows and rejected records. `outcome` is `filled`, `fill_refused`,
    `unchanged` or `refused`, and `overlong_column` names the first column over its length limit.
    """
    inventory = Table.declare(
        stage.spark, f"{location}/inventory", LENGTH_LIMITED_INVENTORY
    )
    quarantine = Table.declare(stage.spark, f"{location}/quarantine", STOCK_QUARANTINE)
    load_stock_files(stage, inventory, quarantine)
    pending_rows = pending(inventory.read()).select(*delimited.LINEAGE_COLUMNS, "vin")
    vin_outcomes = backfill(inventory, lookups, f"{location}/unfilled").verdicts

    outcome = F.when(F.col("reason").isNull(), "filled")
    outcome = outcome.when(F.col("reason") == "overlong", "fill_refused").alias(
        "outcome"
    )
    row_outcomes = lookup_join(
        pending_rows, vin_outcomes.select("vin", outcome, "overlong_column"), ["vin"]
    )
    stored = inventory.read().join(
        row_outcomes.drop("vin"), list(delimited.LINEAGE_COLUMNS), "left"
    )
    rejected = (
        quarantine.read()
        .dropna(subset="row_no")
        .withColumn("outcome", F.lit("refused"))
    )
    result = stored.fillna({"outcome": "unchanged"}).unionByName(
        rejected.drop("problem")
    )
    return result.select(
        *delimited.LINEAGE_COLUMNS, "outcome", "overlong_column", *STOCK_COLUMNS
    )


def diagnose_undecoded_vins(stock: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the failure reason and row count for each pending VIN that cannot be backfilled."""
    failures = (
        resolve_codes(pending(stock), lookups)
        .select(*VIN_CODE_POSITIONS, "reason")
        .dropna()
    )
    return _count_rows_by_vin_and_reason(pending(stock), materialize(failures))


def _count_rows_by_vin_and_reason(stock: DataFrame, resolved: DataFrame) -> DataFrame:
    vehicles = with_vin_codes(stock.select("vin"))
    with_reasons = lookup_join(
        vehicles,
        resolved.select(*VIN_CODE_POSITIONS, "reason"),
        list(VIN_CODE_POSITIONS),
    )
    return with_reasons.groupBy("vin", *VIN_CODE_POSITIONS, "reason").agg(
        F.count("*").alias("stock_rows")
    )
