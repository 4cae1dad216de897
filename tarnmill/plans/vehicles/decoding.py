"""Decode vehicle identification numbers (VINs) into manufacturer, make, plant, year and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.operators.joins import lookup_join, measure_total_bytes
from tarnmill.plans.vehicles.lookups import Lookups

# The 1-based start position and length of each code within a VIN.
VIN_CODE_POSITIONS = {
    "wmi": (1, 3),
    "vds": (4, 5),
    "model_year_code": (10, 1),
    "plant_code": (11, 1),
}

# (step, lookup table, join keys). Order matters: later join keys come from earlier lookups.
LOOKUP_JOINS = (
    ("maker", "wmi_to_manuf", ["wmi"]),
    ("make", "manuf_to_make", ["manuf_id"]),
    ("plant", "manuf_plants", ["make_id", "plant_code"]),
    ("year", "model_year", ["model_year_code"]),
    ("model", "make_model_vds", ["make_id", "vds"]),
)

# Decoded vehicle attributes, in the inventory table's column order.
ORIGIN_COLUMNS = ("manuf_name", "vehicle_type", "make_name", "plant_name", "model_year")
TRIM_COLUMNS = (
    "desc1",
    "desc2",
    "desc3",
    "desc4",
    "desc5",
    "engine",
    "drive_type",
    "transmission",
    "mpg",
)
ATTRIBUTE_COLUMNS = (*ORIGIN_COLUMNS, "model_name", *TRIM_COLUMNS)

# A backfill preserves the existing `model_name`.
BACKFILL_COLUMNS = (*ORIGIN_COLUMNS, *TRIM_COLUMNS)


def with_vin_codes(vehicles: DataFrame) -> DataFrame:
    """Add the codes in `vin` without normalizing them. Short VINs give truncated or empty codes."""
    return vehicles.withColumns(
        {name: F.substring("vin", *span) for name, span in VIN_CODE_POSITIONS.items()}
    )


def decode(vehicles: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per vehicle and matching decoding, with the `ATTRIBUTE_COLUMNS`.

    Vehicles that fail any lookup are dropped.
    """
    passthrough_cols = [
        name for name in vehicles.columns if name not in ATTRIBUTE_COLUMNS
    ]
    decoded = _join_lookups(
        with_vin_codes(vehicles.select(*passthrough_cols)), lookups, "inner"
    )
    return decoded.select(*passthrough_cols, *ATTRIBUTE_COLUMNS)


def resolve_codes(vehicles: DataFrame, lookups: Lookups) -> DataFrame:
    """Decode each distinct combination of VIN codes once, however many vehicles share it.

    If all matches agree, the row has the `BACKFILL_COLUMNS` and a null `reason`. If they conflict,
    `reason` is `ambiguous`. If there is no full match, it names the first lookup step after which
    no candidate remains.
    """
    candidates = _join_lookups(
        with_vin_codes(vehicles).select(*VIN_CODE_POSITIONS).distinct(), lookups, "left"
    )
    unmatched_steps = [
        F.when(F.col(f"has_{step}").isNull(), i)
        for i, (step, _, _) in enumerate(LOOKUP_JOINS)
    ]
    steps_passed = F.coalesce(*unmatched_steps, F.lit(len(LOOKUP_JOINS)))
    attributes = F.when(steps_passed == len(LOOKUP_JOINS), F.struct(*BACKFILL_COLUMNS))
    match_summary = candidates.groupBy(*VIN_CODE_POSITIONS).agg(
        F.max(steps_passed).alias("passed"),
        F.min(attributes).alias("least"),
        F.max(attributes).alias("most"),
    )
    failed_step = F.get(F.lit([step for step, _, _ in LOOKUP_JOINS]), "passed")
    reason = F.when(F.col("least") != F.col("most"), "ambiguous").otherwise(failed_step)
    return match_summary.select(*VIN_CODE_POSITIONS, reason.alias("reason"), "least.*")


def register_decoder(spark: SparkSession, lookups: Lookups) -> None:
    """Register the SQL table function `decode_vin(vin)` and the `vin_<lookup>` views it reads.

    Call it on a single VIN, or decode a table with `FROM stock, LATERAL decode_vin(stock.vin)`.
    """
    for name, lookup_df in lookups.items():
        lookup_df.createOrReplaceTempView(f"vin_{name}")
    code_exprs = [
        f"substring(number, {start}, {length}) AS {name}"
        for name, (start, length) in VIN_CODE_POSITIONS.items()
    ]
    join_clauses = [
        f"JOIN vin_{lookup_name} USING ({', '.join(join_keys)})"
        for _, lookup_name, join_keys in LOOKUP_JOINS
    ]
    column_defs = [f"{name} STRING" for name in ("vin", *ATTRIBUTE_COLUMNS)]
    select_cols = [
        "model_year_name" if name == "model_year" else name
        for name in ATTRIBUTE_COLUMNS
    ]
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION decode_vin(number STRING)
        RETURNS TABLE ({", ".join(column_defs)})
        RETURN SELECT vin, {", ".join(select_cols)}
        FROM (SELECT number AS vin, {", ".join(code_exprs)}) {" ".join(join_clauses)}"""
    )


def _join_lookups(df: DataFrame, lookups: Lookups, how: str) -> DataFrame:
    """Apply `LOOKUP_JOINS`, flagging matches. Lookups too large to broadcast use salted joins."""
    total_bytes = measure_total_bytes(*lookups.values())
    for step, lookup_name, join_keys in LOOKUP_JOINS:
        lookup_df = lookups[lookup_name].withColumn(f"has_{step}", F.lit(True))
        df = lookup_join(df, lookup_df, join_keys, how, right_bytes=total_bytes)
    return df.withColumnRenamed("model_year_name", "model_year")
