"""Enrich game events with location and local time using IP geolocation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.functions.network import address_block, ipv4_number
from tarnmill.functions.times import is_valid_timezone, to_local_time
from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.operators.ranges import RangeIndex
from tarnmill.sources.table import TableLayout

ENRICHED_EVENTS = TableLayout(
    """ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz,
    city string, region string, country string, gamer_ltz_name string,
    game_event_ltz timestamp_ntz, dow_name string, tod_name string""",
    partition_by="game_event_utc",
)

# The natural key of an event, as named in the log table and in the enriched table.
LOG_KEY = ("user_login", "datetime_iso8601", "user_event")
EVENT_KEY = ("gamer_name", "game_event_utc", "game_event_name")

LOCATION_COLUMNS = ("city", "region", "country", "timezone")

# Time-of-day labels mapped to the local hours they cover.
DAY_PARTS = {
    "Late at night": (0, 1, 2),
    "Toward morning": (3, 4, 5),
    "Early morning": (6, 7, 8),
    "Mid-morning": (9, 10),
    "Late morning": (11, 12),
    "Early afternoon": (13, 14),
    "Mid-afternoon": (15, 16),
    "Late afternoon": (17, 18),
    "Early evening": (19, 20),
    "Late evening": (21, 22, 23),
}
DAY_PART_BY_HOUR = tuple(name for name, hours in DAY_PARTS.items() for _ in hours)
HOUR_LOOKUP = TableLayout("hour bigint, tod_name string")


def build_hour_lookup(spark: SparkSession) -> DataFrame:
    """Build the default 24-row time-of-day lookup table, which teams can store and customize."""
    hours = F.posexplode(F.lit(list(DAY_PART_BY_HOUR))).alias("hour", "tod_name")
    return spark.range(1, numPartitions=1).select(hours)


def collect_hour_labels(lookup: DataFrame) -> list[str]:
    """Collect the lookup's labels in hour order, validating that each hour occurs exactly once."""
    rows = lookup.orderBy("hour").limit(25).collect()
    if [row["hour"] for row in rows] != list(range(24)):
        raise ValueError(
            "the hour lookup must hold each hour from 0 to 23 exactly once"
        )
    return [row["tod_name"] for row in rows]


class Enricher:
    """Transforms batch or streaming log rows into enriched events without a shuffle.

    Each event produces one row per matching IP range with a valid time zone. Events with no such
    range or a null timestamp are dropped; `audits.count_drop_reasons` reports on them.
    """

    def __init__(
        self, ip_locations: DataFrame, hour_labels: Sequence[str] = DAY_PART_BY_HOUR
    ):
        valid_ranges = ip_locations.filter(
            is_valid_timezone(ip_locations.sparkSession, "timezone")
        )
        self._index = build_ip_range_index(valid_ranges, *LOCATION_COLUMNS)
        self._name_by_hour = F.lit(list(hour_labels))

    def __call__(self, logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the pass-through columns in `keep`, followed by the `ENRICHED_EVENTS` columns."""
        timestamped_logs = logs.filter(F.col("datetime_iso8601").isNotNull())
        local_time = to_local_time(F.col("datetime_iso8601"), F.col("timezone"))
        geolocated = self._index.join(with_ipv4(timestamped_logs), "ipv4")
        return geolocated.withColumn("game_event_ltz", local_time).select(
            *keep,
            "ip_address",
            F.col("user_login").alias("gamer_name"),
            F.col("user_event").alias("game_event_name"),
            F.col("datetime_iso8601").alias("game_event_utc"),
            "city",
            "region",
            "country",
            F.col("timezone").alias("gamer_ltz_name"),
            "game_event_ltz",
            F.dayname("game_event_ltz").alias("dow_name"),
            F.get(self._name_by_hour, F.hour("game_event_ltz")).alias("tod_name"),
        )


def build_ip_range_index(ip_locations: DataFrame, *columns: str) -> RangeIndex:
    """Index the IP ranges and the given columns for a range join with `with_ipv4` output."""
    bounds = ("start_ip_int", "end_ip_int")
    return RangeIndex(ip_locations.select(*bounds, *columns), *bounds)


def with_ipv4(df: DataFrame) -> DataFrame:
    """Add an `ipv4` column with the integer value of `ip_address`."""
    return with_column_evaluated_once(df, "ipv4", ipv4_number(F.col("ip_address")))


def lookup_ip_ranges(ip_locations: DataFrame, address: str | None) -> DataFrame:
    """Return the ranges containing an IP address. Its value is constant-folded and pushed down."""
    ip_int = ipv4_number(F.lit(address).cast("string"))
    return ip_locations.filter(
        ip_int.between(F.col("start_ip_int"), F.col("end_ip_int"))
    )


def geolocate_ip_addresses(logs: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Left join each distinct IP address to its matching ranges; unmatched addresses get nulls."""
    columns = ("start_ip", "end_ip", *LOCATION_COLUMNS)
    addresses = with_ipv4(logs.select("ip_address").dropna().distinct())
    geolocated = build_ip_range_index(ip_locations, *columns).join(
        addresses, "ipv4", "left"
    )
    block = address_block(F.col("ipv4")).alias("address_block")
    return geolocated.select("ip_address", "ipv4", block, *columns)
