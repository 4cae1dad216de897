"""Daily weather by postal code."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.operators.joins import salted_join


def mailing_area(
    weather: DataFrame, country: str, prefixes: Sequence[str]
) -> DataFrame:
    """Return a country's distinct postal codes that start with any of the prefixes."""
    matches_prefix = reduce(
        or_, map(F.col("postal_code").startswith, prefixes), F.lit(False)
    )
    return (
        weather.filter((F.col("country") == country) & matches_prefix)
        .select("postal_code")
        .distinct()
    )


def count_history_rows(weather: DataFrame, year: int) -> DataFrame:
    """Count total rows, plus rows and distinct days in `year`, per postal code and country."""
    day = F.col("date_valid_std")
    day_in_year = F.when(day.between(date(year, 1, 1), date(year, 12, 31)), day)
    grouped = weather.dropna(subset=["postal_code", "country"]).groupBy(
        "postal_code", "country"
    )
    return grouped.agg(
        F.count("*").alias("history_rows"),
        F.count(day_in_year).alias("rows_in_year"),
        F.count_distinct(day_in_year).alias("days_in_year"),
    )


def register_history_function(weather: DataFrame) -> None:
    """Register the SQL table function `weather_history(postal_code, country)`."""
    weather.createOrReplaceTempView("daily_weather")
    weather.sparkSession.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION weather_history(of_code STRING, in_country STRING)
        RETURNS TABLE
        RETURN SELECT * FROM daily_weather WHERE postal_code = of_code AND country = in_country"""
    )


def aggregate_monthly_cafe_weather(
    weather: DataFrame, places: DataFrame, country: str
) -> DataFrame:
    """Compute monthly wet days and temperature range for every postal code that has a cafe.

    Multiple records for the same day are deduplicated by taking the maximum of each reading.
    """
    cafe_counts = (
        places.filter(F.col("amenity") == "cafe")
        .groupBy(F.col("addr_postcode").alias("postal_code"))
        .agg(F.count("*").alias("cafes"))
    )
    max_readings = [
        F.max(F.nanvl(c, F.lit(None))).alias(c) for c in ("avg_temp_f", "precip_in")
    ]
    country_weather = weather.filter(
        (F.col("country") == country) & F.col("date_valid_std").isNotNull()
    )
    daily_weather = country_weather.groupBy("postal_code", "date_valid_std").agg(
        *max_readings
    )
    month_start = F.trunc("date_valid_std", "month").alias("month_start")
    monthly_weather = daily_weather.groupBy("postal_code", month_start).agg(
        F.count("*").alias("days_reported"),
        F.count_if(F.col("precip_in") > 0).alias("wet_days"),
        F.min("avg_temp_f").alias("low_temp_f"),
        F.max("avg_temp_f").alias("high_temp_f"),
    )
    return salted_join(monthly_weather, cafe_counts, ["postal_code"]).select(
        "postal_code",
        "month_start",
        "cafes",
        "days_reported",
        "wet_days",
        "low_temp_f",
        "high_temp_f",
    )
