"""Reference data for countries, world regions and currencies."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.sources.delimited import CSV_FORMAT, TextFile, TextFormat
from tarnmill.sources.table import TableLayout, Table

log = logging.getLogger(__name__)

COUNTRIES = TextFile(
    "countries.csv",
    TextFormat("|", "\r", header_lines=1, quoted=True),
    """iso_country_name string, country_name_official string, sovereignty string,
    alpha_code_2digit string, alpha_code_3digit string, numeric_country_code bigint,
    iso_subdivision string, internet_domain_code string""",
)
CURRENCIES = TextFile(
    "currencies.xls",
    CSV_FORMAT,
    """currency_id bigint, currency_char_code string, currency_symbol string,
    currency_digital_code string, currency_digital_name string""",
)
COUNTRY_CURRENCIES = TextFile(
    "country_currencies.xls",
    CSV_FORMAT,
    """country_char_code string, country_numeric_code bigint, country_name string,
    currency_name string, currency_char_code string, currency_numeric_code bigint""",
)


def load(text_file: TextFile, files: DataFrame, location: str) -> DataFrame:
    """Load a file into a table with its declared schema, then read it back to verify the write."""
    Table.create_as(text_file.read(files), location, TableLayout(text_file.columns))
    stored = Table(files.sparkSession, location).read()
    log.info(
        "the table for %s exists at %s with %d rows",
        text_file.name,
        location,
        stored.count(),
    )
    return stored


def with_regions(
    countries: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add `region` by left joining countries to nations on the uppercased country name."""
    regions_by_nation = nations.join(
        regions, F.col("n_regionkey") == F.col("r_regionkey")
    )
    join_condition = F.upper("iso_country_name") == F.col("n_name")
    return countries.join(regions_by_nation, join_condition, "left").select(
        "iso_country_name",
        "country_name_official",
        "alpha_code_2digit",
        F.col("r_name").alias("region"),
    )


def select_code_pairs(country_currencies: DataFrame) -> DataFrame:
    """Return the country-to-currency mapping as `cty_code` and `cur_code`."""
    codes = country_currencies.select("country_char_code", "currency_char_code")
    return codes.toDF("cty_code", "cur_code")


def with_currency_details(code_pairs: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the currency symbol, numeric code and name to each code pair (null if unmatched)."""
    detail_columns = (
        "currency_symbol",
        "currency_digital_code",
        "currency_digital_name",
    )
    enriched = code_pairs.join(
        currencies, F.col("cur_code") == F.col("currency_char_code"), "left"
    )
    return enriched.select(*code_pairs.columns, *detail_columns)
