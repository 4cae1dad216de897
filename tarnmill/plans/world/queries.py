"""Country and weather jobs that run against the tables in a source directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnmill.plans.world import countries, weather
from tarnmill.sources.inputs import lookup_files, read_input
from tarnmill.workspace import new_folder_url


def countries_with_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the country list and add each country's region (view `countries_with_regions`)."""
    files = lookup_files(spark, sf_dir)
    countries_df = countries.load(
        countries.COUNTRIES, files, new_folder_url(spark, "countries")
    )
    nations, regions = (
        read_input(spark, sf_dir, name) for name in ("nation", "region")
    )
    enriched = countries.with_regions(countries_df, nations, regions)
    enriched.createOrReplaceTempView("countries_with_regions")
    return enriched


def country_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both currency files and add details to the code pairs (view `country_currency_codes`)."""
    base_url = new_folder_url(spark, "currencies")
    files = lookup_files(spark, sf_dir)
    currencies = countries.load(countries.CURRENCIES, files, f"{base_url}/currencies")
    currencies_by_country = countries.load(
        countries.COUNTRY_CURRENCIES, files, f"{base_url}/by_country"
    )
    code_pairs = countries.select_code_pairs(currencies_by_country)
    code_pairs.createOrReplaceTempView("country_currency_codes")
    return countries.with_currency_details(code_pairs, currencies)


def mailing_area_codes(
    spark: SparkSession,
    sf_dir: str,
    country: str = "US",
    prefixes: Sequence[str] = ("401", "404"),
) -> DataFrame:
    """Return the postal codes in a mailing area (view `mailing_area`)."""
    postal_codes = weather.mailing_area(_read_weather(spark, sf_dir), country, prefixes)
    postal_codes.createOrReplaceTempView("mailing_area")
    return postal_codes


def weather_history_days(
    spark: SparkSession, sf_dir: str, year: int = 2023
) -> DataFrame:
    """Count history rows per postal code and register `weather_history(code, country)` in SQL."""
    daily_weather = _read_weather(spark, sf_dir)
    weather.register_history_function(daily_weather)
    return weather.count_history_rows(daily_weather, year)


def cafe_weather_by_month(
    spark: SparkSession, sf_dir: str, country: str = "US"
) -> DataFrame:
    """Aggregate monthly weather for every postal code that has a cafe."""
    places = read_input(spark, sf_dir, "places")
    return weather.aggregate_monthly_cafe_weather(
        _read_weather(spark, sf_dir), places, country
    )


def _read_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "weather_days")
