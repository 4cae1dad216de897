"""Load fruit options and mine frequent itemsets from customer orders."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.text import length_violation_message
from tarnmill.operators.joins import salted_join
from tarnmill.plans.orders.book import order_forms, picks_validation_error
from tarnmill.sources.delimited import TextFormat, read_records
from tarnmill.sources.loader import Loader
from tarnmill.sources.stage import Inbox
from tarnmill.sources.table import TableLayout, Table

FRUIT_FORMAT = TextFormat("%", header_lines=2)
FRUIT_OPTIONS = TableLayout("file_name string, fruit_id bigint, fruit_name varchar(25)")
REJECTED_FILES = TableLayout("file_name string, problem string")


def load_fruit(inbox: Inbox, fruit_table: Table, report_location: str) -> None:
    """Load each new fruit file atomically, then purge it from the inbox.

    A file that is corrupt or has any invalid record is reported as rejected. Rejected files and
    files that arrive during the load stay in the inbox. An interrupted run is safe to retry.
    """
    rejected_table = Table.declare(fruit_table.spark, report_location, REJECTED_FILES)
    loader = Loader(fruit_table, rejected_table, ["file_name"])
    loader.load(
        inbox,
        lambda listing: _validate_files(read_records(inbox, FRUIT_FORMAT, listing)),
    )
    inbox.purge(stored=loader.history().filter(F.col("problem").isNull()))


def _validate_files(records: DataFrame) -> DataFrame:
    """Return all rows from valid files, plus one row per invalid file with its first error."""
    parsed = records.withColumns(
        {"fruit_name": F.get("fields", 0), "id_text": F.get("fields", 1)}
    )
    row_error = (
        F.when(F.array_size("fields") != 2, "it does not have two fields")
        .when(
            ~F.col("id_text").rlike(r"^[0-9]{1,18}\z"), "fruit_id is not a whole number"
        )
        .otherwise(length_violation_message(FRUIT_OPTIONS.lengths))
    )
    message = F.coalesce(
        "problem", F.concat(F.lit("record "), "row_no", F.lit(": "), row_error)
    )
    errors = (
        parsed.withColumn("problem", message)
        .dropna(subset="problem")
        .groupBy("relative_path")
    )
    rejected_files = errors.agg(
        F.min(F.struct("row_no", "problem"))["problem"].alias("problem")
    )
    valid_rows = salted_join(
        parsed, rejected_files.drop("problem"), ["relative_path"], "left_anti"
    )
    return valid_rows.unionByName(rejected_files, allowMissingColumns=True).withColumns(
        {
            "file_name": F.col("relative_path"),
            "fruit_id": F.col("id_text").try_cast("bigint"),
        }
    )


def find_frequent_itemsets(forms: DataFrame, min_support: Fraction) -> DataFrame:
    """Return the fruit itemsets whose support among valid orders is at least `min_support`.

    An order has at most five picks and so at most 32 subsets. Aggregating identical baskets and
    then enumerating their subsets gives exact counts without a candidate search.
    """
    basket = F.array_sort(F.array_distinct("picks")).alias("basket")
    orders = (
        order_forms(forms)
        .filter(picks_validation_error().isNull())
        .select("form_id", basket)
        .distinct()
    )
    basket_counts = orders.groupBy("basket").count()

    bitmasks = F.explode(F.expr("sequence(1, shiftleft(1, size(basket)) - 1)"))
    subset = F.filter("basket", lambda _, index: F.getbit("mask", index) == 1)
    itemsets = basket_counts.withColumn("mask", bitmasks).groupBy(
        subset.alias("fruit_set")
    )
    itemset_counts = itemsets.agg(F.sum("count").alias("baskets"))

    frequency = F.col("baskets")
    total_baskets = basket_counts.agg(F.sum("count")).scalar()
    is_frequent = (
        frequency * min_support.denominator >= total_baskets * min_support.numerator
    )
    return itemset_counts.filter(is_frequent).select(
        F.array_join("fruit_set", " | ").alias("fruits"),
        F.array_size("fruit_set").alias("set_size"),
        frequency,
        (frequency / total_baskets).alias("support"),
    )
