"""Vehicle jobs that run against the tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnmill.plans.vehicles import decoding, inventory
from tarnmill.plans.vehicles.inventory import INVENTORY
from tarnmill.plans.vehicles.lookups import (
    Lookups,
    load_lookups,
    unpivot_lookups,
    read_lookups,
)
from tarnmill.sources.delimited import LINEAGE_COLUMNS
from tarnmill.sources.inputs import (
    lookup_files,
    read_packed_files,
    read_input,
    restore_stage,
    unpack_stage,
)
from tarnmill.sources.loader import REJECTIONS
from tarnmill.sources.table import Table
from tarnmill.workspace import new_folder_url


def load_vin_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the five VIN lookups into typed tables and return them in long format."""
    return unpivot_lookups(
        load_lookups(lookup_files(spark, sf_dir), new_folder_url(spark, "vin-lookups"))
    )


def preview_lot_files(spark: SparkSession, sf_dir: str, lines: int = 5) -> DataFrame:
    """Preview the first lines of every stock file, before any format is declared."""
    return inventory.preview_files(read_packed_files(spark, sf_dir, "lots"), lines)


def profile_lot_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per stock file and show what a permissive load would silently pad or drop."""
    return inventory.profile_files(read_packed_files(spark, sf_dir, "lots"))


def load_lot_files_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load stock files with varying columns into the inventory and return the rows with lineage."""
    base_url = new_folder_url(spark, "inventory")
    stock = Table.declare(spark, f"{base_url}/stock", inventory.INVENTORY_WITH_LINEAGE)
    quarantine = Table.declare(spark, f"{base_url}/quarantine", REJECTIONS)
    inventory.load_stock_files(unpack_stage(spark, sf_dir, "lots"), stock, quarantine)
    return stock.read().select(*LINEAGE_COLUMNS, "vin", *inventory.COLOUR_COLUMNS)


def stock_intake_with_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and decode dealer files, rejecting records and backfills that exceed length limits."""
    stage = restore_stage(spark, sf_dir, "lots")
    lookups = _read_lookups(spark, sf_dir)
    return inventory.ingest_stock(stage, lookups, new_folder_url(spark, "stock-intake"))


def upsert_lot_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge dealer stock files into the inventory: update existing vehicles and insert new ones."""
    stage = unpack_stage(spark, sf_dir, "lots")
    records = inventory.read_stock_files(stage, new_folder_url(spark, "damaged-lots"))
    listing = read_packed_files(spark, sf_dir, "lots")
    return inventory.upsert_stock(
        _create_inventory_table(spark, sf_dir), records, listing
    ).select("vin", *inventory.COLOUR_COLUMNS, "manuf_name", "outcome")


def decode_vins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every VIN in stock and register the decoder as the SQL function `decode_vin(vin)`."""
    lookups = _read_lookups(spark, sf_dir)
    decoding.register_decoder(spark, lookups)
    return decoding.decode(read_input(spark, sf_dir, "lot_stock"), lookups)


def stock_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct vehicles in stock by make, model and year, using `decode_vin` in SQL."""
    decoding.register_decoder(spark, _read_lookups(spark, sf_dir))
    return spark.sql(
        """SELECT make_name, model_name, model_year, count(DISTINCT stock.vin) AS vehicles
        FROM (SELECT DISTINCT vin FROM {stock}) stock, LATERAL decode_vin(stock.vin)
        GROUP BY make_name, model_name, model_year""",
        stock=read_input(spark, sf_dir, "lot_stock"),
    )


def backfill_lot_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill decoded attributes for inventory rows with a null manufacturer."""
    stock = _create_inventory_table(spark, sf_dir)
    inventory.backfill(
        stock, _read_lookups(spark, sf_dir), new_folder_url(spark, "ambiguous-vins")
    )
    return stock.read()


def undecoded_vin_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the failing lookup for each VIN that the backfill cannot resolve."""
    stock = read_input(spark, sf_dir, "lot_stock")
    return inventory.diagnose_undecoded_vins(stock, _read_lookups(spark, sf_dir))


def _read_lookups(spark: SparkSession, sf_dir: str) -> Lookups:
    return read_lookups(lookup_files(spark, sf_dir))


def _create_inventory_table(spark: SparkSession, sf_dir: str) -> Table:
    stock = read_input(spark, sf_dir, "lot_stock")
    return Table.create_as(stock, new_folder_url(spark, "inventory"), INVENTORY)
