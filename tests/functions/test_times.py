from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import functions as F

from tarnmill.functions import times
from tests.support import column, evaluate_expression

# A wall-clock time that the session time zone skips when daylight saving time begins.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def test_parse_wall_time_drops_offsets_and_rejects_invalid_timestamps(spark):
    cases = {
        "2024-03-10 02:30:00": DST_GAP_TIME,
        "2024-03-10T02:30:00Z": DST_GAP_TIME,
        "2024-03-10T02:30:00.123456789+02:00": DST_GAP_TIME.replace(microsecond=123456),
        "2024-02-30 10:00:00": None,
        "2024-03-10 24:00:00": None,
        "2024-03-10": None,
        " 2024-03-10 02:30:00": None,
        "2024-03-10 02:30:00\n": None,
        None: None,
    }
    assert evaluate_expression(spark, times.parse_wall_time, cases) == cases


def test_parses_leading_date(spark):
    cases = {
        "2024-02-29T23:00:00-05:00": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
    }
    assert evaluate_expression(spark, times.parse_leading_date, cases) == cases


def test_minutes_between_counts_minute_boundaries_and_ignores_dst(spark):
    start = datetime(2024, 3, 10, 1, 59, 59)
    cases = {
        start: 0,
        start + timedelta(seconds=1): 1,
        DST_GAP_TIME: 31,
        datetime(2024, 3, 11): 1321,
    }
    minutes_since_start = partial(
        times.minutes_between, times.timestamp_ntz_literal(start)
    )
    assert (
        evaluate_expression(spark, minutes_since_start, cases, "timestamp_ntz") == cases
    )


def test_to_local_time_uses_per_row_timezone(spark):
    cases = {
        "UTC": DST_GAP_TIME,
        "America/Denver": datetime(2024, 3, 9, 19, 30),
        "Asia/Kathmandu": datetime(2024, 3, 10, 8, 15),
    }
    assert (
        evaluate_expression(
            spark,
            lambda tz: times.to_local_time(
                times.timestamp_ntz_literal(DST_GAP_TIME), tz
            ),
            cases,
        )
        == cases
    )


def test_only_exact_iana_names_are_valid_timezones(spark):
    cases = {
        "Asia/Tokyo": True,
        "asia/tokyo": False,
        "+02:00": False,
        "PST": False,
        "": False,
    }
    cases |= dict.fromkeys(times.EXTRA_TIMEZONES, True)
    assert (
        evaluate_expression(
            spark, lambda _: times.is_valid_timezone(spark, "value"), cases
        )
        == cases
    )


def test_to_local_time_supports_extra_timezones(spark):
    local_times = evaluate_expression(
        spark,
        lambda tz: times.to_local_time(F.localtimestamp(), tz),
        times.EXTRA_TIMEZONES,
    )
    assert all(local_times.values())


def test_millisecond_text_pads_and_truncates(spark):
    cases = {
        DST_GAP_TIME: "2024-03-10 02:30:00.000",
        DST_GAP_TIME.replace(microsecond=500000): "2024-03-10 02:30:00.500",
        DST_GAP_TIME.replace(microsecond=999999): "2024-03-10 02:30:00.999",
    }
    assert (
        evaluate_expression(spark, times.millisecond_text, cases, "timestamp_ntz")
        == cases
    )


def test_utc_now_returns_utc_with_second_precision(spark):
    [now] = column(spark.range(1).select(times.utc_now()))
    assert now.microsecond == 0
    assert abs(datetime.now(timezone.utc).replace(tzinfo=None) - now) < timedelta(
        minutes=5
    )
