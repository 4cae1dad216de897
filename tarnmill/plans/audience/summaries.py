"""Summaries of game activity by gamer, location and time."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.network import ipv4_number
from tarnmill.functions.text import contains_any_ignore_case
from tarnmill.functions.times import millisecond_text, to_epoch_minutes, to_local_time
from tarnmill.operators.ordering import with_exclusive_prefix_sum
from tarnmill.plans.audience.enrichment import DAY_PARTS
from tarnmill.sources.table import TableLayout

DAILY_SKETCHES = TableLayout("event_date date, event_count bigint, gamers binary")

# 2 ** 14 HyperLogLog registers: about 16 KB a day, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def get_distinct_gamer_cities(events: DataFrame) -> DataFrame:
    """Return the distinct (gamer, city) pairs, treating null as a distinct value."""
    return events.select("gamer_name", "city").distinct()


def count_events_by_time_of_day(events: DataFrame) -> DataFrame:
    """Count events by local time of day, highest count first, with the hours each label covers."""
    hours_by_label = F.map_from_arrays(
        F.lit(list(DAY_PARTS)),
        F.lit([",".join(map(str, hours)) for hours in DAY_PARTS.values()]),
    )
    counts = events.groupBy(F.col("tod_name").alias("time_of_day")).agg(
        F.count("*").alias("tally")
    )
    with_hours = counts.withColumn(
        "hours", F.try_element_at(hours_by_label, "time_of_day")
    )
    return with_hours.orderBy(F.desc("tally"), "time_of_day")


def build_gamer_timelines(events: DataFrame, times_per_piece: int = 1000) -> DataFrame:
    """Concatenate each gamer's sorted local event times into numbered chunks of bounded size."""
    event_counts = events.groupBy(
        "gamer_name", F.col("game_event_ltz").alias("time")
    ).count()
    with_offsets = with_exclusive_prefix_sum(
        event_counts,
        "before",
        "count",
        ["gamer_name"],
        ["time"],
        to_epoch_minutes(F.col("time")),
    )

    # Events that share a timestamp occupy the offsets [start, end), which may span several chunks.
    start = F.col("before")
    end = F.col("before") + F.col("count")
    chunk_ids = F.sequence(
        F.floor(start / times_per_piece) + 1, F.ceil(end / times_per_piece)
    )
    chunk_end = F.col("piece") * times_per_piece
    run_length = F.least(end, chunk_end) - F.greatest(
        start, chunk_end - times_per_piece
    )
    runs = with_offsets.withColumn("piece", F.explode(chunk_ids)).withColumn(
        "copies", run_length.cast("int")
    )

    formatted_times = F.transform(
        F.sort_array(F.collect_list(F.struct("time", "copies"))),
        lambda run: F.array_repeat(millisecond_text(run["time"]), run["copies"]),
    )
    return runs.groupBy("gamer_name", "piece").agg(
        F.sum("copies").alias("event_count"),
        F.array_join(F.flatten(formatted_times), " / ").alias("login_and_logout"),
    )


def find_gamer_events(logs: DataFrame, login_substring: str) -> DataFrame:
    """Return events whose login contains the substring (case-insensitive), with `ipv4` added.

    Events without an IP address are excluded.
    """
    login_matches = contains_any_ignore_case(F.col("user_login"), login_substring)
    return logs.filter(F.col("ip_address").isNotNull() & login_matches).select(
        "user_login",
        "user_event",
        "datetime_iso8601",
        "ip_address",
        ipv4_number(F.col("ip_address")).alias("ipv4"),
    )


def convert_to_time_zones(logs: DataFrame, zones: Mapping[str, str]) -> DataFrame:
    """Convert distinct event timestamps to local time. `zones` maps column names to time zones."""
    timestamps = (
        logs.select(F.col("datetime_iso8601").alias("utc_time")).dropna().distinct()
    )
    return timestamps.withColumns(
        {
            name: to_local_time(F.col("utc_time"), F.lit(zone))
            for name, zone in zones.items()
        }
    )


def build_daily_sketches(logs: DataFrame) -> DataFrame:
    """Return one row per day with an exact `event_count` and a mergeable HLL sketch of `gamers`."""
    valid_logs = logs.dropna(subset=["user_login", "datetime_iso8601"])
    return valid_logs.groupBy(
        F.col("datetime_iso8601").cast("date").alias("event_date")
    ).agg(
        F.count("*").alias("event_count"),
        # Hash the login first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("user_login"), SKETCH_LG_CONFIG_K).alias("gamers"),
    )


def estimate_gamers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct gamers in an inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("event_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("gamers"))
    ).first()[0]


def estimate_active_gamers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active gamers for each day.

    A day may have several sketches, so late-arriving events only require appending a new sketch.
    """
    # Replicate each daily sketch into the seven trailing windows that include its date.
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    daily_count, daily_sketch = (
        F.when(exploded.age == 0, F.col(c)) for c in ("event_count", "gamers")
    )
    estimates = exploded.groupBy(
        F.date_add("event_date", "age").alias("event_date")
    ).agg(
        F.sum(daily_count).alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg(daily_sketch)).alias("daily_gamers"),
        F.hll_sketch_estimate(F.hll_union_agg("gamers")).alias("weekly_gamers"),
    )
    return estimates.filter(F.col("event_count").isNotNull())
