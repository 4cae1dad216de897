"""Read the input tables in a source directory (`sf_dir`) with their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnmill.sources.arrivals import create_stream_reader
from tarnmill.sources.stage import Stage
from tarnmill.workspace import new_folder_url

SCHEMAS = {
    "game_logs": """
        log_file_name string, log_file_row_id bigint, load_ltz timestamp_ntz,
        datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string""",
    "ip_locations": """
        start_ip string, end_ip string, start_ip_int bigint, end_ip_int bigint, join_key bigint,
        city string, region string, country string, timezone string""",
    "stage_files": """
        file_url string, stage string, relative_path string, size_bytes bigint,
        last_modified timestamp_ntz, body string""",
    "lookup_files": "file_name string, body string",
    "raw_posts": "raw_status string, received_at timestamp_ntz",
    "trail_points": "sequence_1 bigint, trail_name string, latitude double, longitude double",
    "places": """
        place_id bigint, name string, amenity string, cuisine string, shop string,
        addr_street string, addr_postcode string, coordinates struct<lng: double, lat: double>""",
    "weather_days": """
        postal_code string, country string, date_valid_std date, avg_temp_f double,
        precip_in double""",
    "lot_stock": """
        vin string, exterior string, interior string, manuf_name string, vehicle_type string,
        make_name string, plant_name string, model_year string, model_name string,
        desc1 string, desc2 string, desc3 string, desc4 string, desc5 string,
        engine string, drive_type string, transmission string, mpg string""",
    "sweatsuits": "color_or_style string, file_name string, price decimal(5, 2)",
    "smoothie_orders": """
        order_uid bigint, ingredients string, name_on_order string, order_filled boolean,
        order_ts timestamp_ntz""",
    "order_forms": """
        form_id bigint, submitted_at timestamp_ntz, form_kind string, name_on_order string,
        picks array<string>, order_uid bigint, order_filled boolean""",
    "landed_files": """
        relative_path string, stage string, landed_at timestamp_ntz, last_modified timestamp_ntz,
        content binary""",
    "store_keys": """
        stage string, host string, bucket string, region string, access_key_id string,
        secret_key string""",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


def read_input(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory `<sf_dir>/<table_name>.parquet` in place."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{sf_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_bytes_per_batch: int = 2**38,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the schema of input table `table_name`."""
    reader = create_stream_reader(spark, SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(source_dir)


def read_packed_files(spark: SparkSession, sf_dir: str, stage: str) -> DataFrame:
    """Read one stage's files from `stage_files`, which stores one file per row.

    The schema matches `Stage.read`, so parsers accept either source.
    """
    return (
        read_input(spark, sf_dir, "stage_files")
        .where(F.col("stage") == stage)
        .drop("stage")
    )


def lookup_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the small lookup files as `relative_path` and `body` columns."""
    return read_input(spark, sf_dir, "lookup_files").withColumnRenamed(
        "file_name", "relative_path"
    )


def unpack_stage(spark: SparkSession, sf_dir: str, stage: str) -> Stage:
    """Write one stage's rows from `stage_files` to shared storage as individual files."""
    target_stage = Stage(spark, new_folder_url(spark, stage))
    target_stage.write(read_packed_files(spark, sf_dir, stage))
    return target_stage


def landed_files(spark: SparkSession, sf_dir: str, stage: str) -> DataFrame:
    """Read one stage's files from `landed_files`, which stores their raw bytes."""
    return (
        read_input(spark, sf_dir, "landed_files")
        .where(F.col("stage") == stage)
        .drop("stage")
    )


def restore_stage(spark: SparkSession, sf_dir: str, stage: str) -> Stage:
    """Restore a stage from `landed_files`, preserving names, bytes and modification times."""
    target_stage = Stage(spark, new_folder_url(spark, stage))
    target_stage.restore(landed_files(spark, sf_dir, stage))
    return target_stage


def local_rows(spark: SparkSession, rows: Sequence[tuple], columns: str) -> DataFrame:
    """Create a small DataFrame via Arrow, embedding the rows in the plan to avoid Python tasks."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
