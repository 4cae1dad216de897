"""Cafe order queries over the input tables in a source directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.plans.orders import book, fruit
from tarnmill.sources.inputs import lookup_files, read_input
from tarnmill.sources.stage import Inbox
from tarnmill.sources.table import Table
from tarnmill.workspace import new_folder_url


def load_fruit_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each fruit file atomically, then add a column for search terms."""
    base_url = new_folder_url(spark, "fruit")
    inbox = Inbox(
        lookup_files(spark, sf_dir).filter(F.col("relative_path").startswith("fruit_"))
    )
    options_table = Table.declare(spark, f"{base_url}/options", fruit.FRUIT_OPTIONS)
    fruit.load_fruit(inbox, options_table, f"{base_url}/aborted_files")
    options_table.add_column("search_on", "string")
    return options_table.read()


def place_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert valid order forms into the orders table, with sequence IDs and column defaults."""
    quarantine = Table.declare(
        spark, new_folder_url(spark, "refused-forms"), book.FORM_QUARANTINE
    )
    new_orders = book.place_orders(
        _create_order_book(spark, sf_dir), _read_forms(spark, sf_dir), quarantine
    )
    return new_orders.select(
        "order_uid",
        "form_id",
        "ingredients",
        "name_on_order",
        "order_filled",
        "order_ts",
    )


def pending_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders that have not been filled yet."""
    return book.pending_orders(read_input(spark, sf_dir, "smoothie_orders"))


def fulfil_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the kitchen's status edits into the orders table."""
    orders_table = _create_order_book(spark, sf_dir)
    book.fulfil_orders(orders_table, _read_forms(spark, sf_dir))
    return orders_table.read().drop("form_id")


def frequent_fruit_sets(
    spark: SparkSession, sf_dir: str, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find frequently ordered fruit combinations, as candidates for a set menu."""
    return fruit.find_frequent_itemsets(_read_forms(spark, sf_dir), min_support)


def _read_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "order_forms")


def _create_order_book(spark: SparkSession, sf_dir: str) -> Table:
    orders = read_input(spark, sf_dir, "smoothie_orders")
    return Table.create_as(orders, new_folder_url(spark, "order-book"), book.ORDER_BOOK)
