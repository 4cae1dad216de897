import math
from datetime import date

import pytest

from tarnmill.plans.world import countries, queries, weather
from tarnmill.sources.inputs import SCHEMAS
from tests.support import assert_same_rows, column, get_physical_plan, rows


@pytest.fixture
def days(frame):
    readings = [
        ("0401", "US", date(2023, 12, 31), 30.0, math.nan),
        ("0401", "US", date(2023, 12, 31), 35.0, 0.0),
        ("0401", "US", date(2023, 12, 1), None, 0.2),
        ("0401", "US", date(2024, 1, 1), math.nan, None),
        ("0401", "US", None, 99.0, 9.0),
        ("0402", "us", date(2022, 1, 1), 1.0, 1.0),
        (None, "US", date(2023, 1, 1), 1.0, 1.0),
    ]
    return frame(readings, SCHEMAS["weather_days"])


def test_postal_code_prefixes_are_matched_literally(days):
    assert column(weather.mailing_area(days, "US", ["04", "9"])) == ["0401"]
    assert weather.mailing_area(days, "US", ["_4", "%"]).isEmpty()
    assert weather.mailing_area(days, "US", []).isEmpty()


def test_mailing_area_filter_is_pushed_down(spark, sf_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "999"})
    assert "StringStartsWith(postal_code,401)" in get_physical_plan(
        queries.mailing_area_codes(spark, sf_dir)
    )


def test_history_row_counts_match_table_function(spark, days):
    counts_df = weather.count_history_rows(days, 2023)
    assert_same_rows(counts_df, [("0401", "US", 5, 3, 2), ("0402", "us", 1, 0, 0)])
    weather.register_history_function(days)
    assert (
        spark.sql("SELECT * FROM weather_history(?, ?)", args=["0401", "US"]).count()
        == 5
    )


def test_monthly_weather_deduplicates_days_using_max_non_nan_readings(days, frame):
    tags = [("cafe", "0401"), ("cafe", "0401"), ("Cafe", "0401")]
    places_df = frame(tags, "amenity string, addr_postcode string")
    assert_same_rows(
        weather.aggregate_monthly_cafe_weather(days, places_df, "US"),
        [
            ("0401", date(2023, 12, 1), 2, 2, 1, 35.0, 35.0),
            ("0401", date(2024, 1, 1), 2, 1, 0, None, None),
        ],
    )


def test_country_join_ignores_case_but_not_whitespace(files, frame):
    countries_df = countries.COUNTRIES.read(
        files({"countries.csv": 'h\r"Peru"\r\r Peru\r'})
    )
    nations_df = frame([(0, "PERU", 1)], SCHEMAS["nation"])
    joined_df = countries.with_regions(
        countries_df, nations_df, frame([(1, "AMERICA")], SCHEMAS["region"])
    )
    region_by_country = dict(rows(joined_df.select("iso_country_name", "region")))
    assert region_by_country == {"Peru": "AMERICA", " Peru": None}
