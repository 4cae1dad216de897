"""Sessionization and playtime metrics derived from each gamer's event sequence.

A shared login such as `guest` can cause heavy data skew, so no window here runs over all of a
gamer's raw events. Events are pre-aggregated by timestamp or by minute, which bounds the window
partition size by the time range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.functions.times import (
    from_epoch_seconds,
    to_epoch_minutes,
    minutes_between,
)
from tarnmill.operators.columns import prepend_key_hash
from tarnmill.operators.ordering import (
    expand_sorted,
    exclusive_prefix_sum,
    with_next_row,
)

# Dashboard labels for the ten-minute session length buckets. The last bucket is open-ended.
LENGTH_LABELS = (
    "< 10 mins",
    "10 to 19 mins",
    "20 to 29 mins",
    "30 to 39 mins",
    "> 40 mins",
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_session_lengths(events: DataFrame) -> DataFrame:
    """Compute the minutes from each event to the gamer's next event (0 if none), longest first."""
    login = F.col("login")
    event_counts = events.groupBy(
        "gamer_name", F.col("game_event_ltz").alias("login")
    ).count()
    with_next = with_next_row(
        event_counts, "next", ["gamer_name"], ["login"], to_epoch_minutes(login)
    )
    # When events share a timestamp, all but one have their next event at that same timestamp.
    logouts = F.expr("stack(2, next.login, 1L, login, count - 1) AS (logout, copies)")
    length = F.coalesce(minutes_between(login, F.col("logout")), F.lit(0))
    sessions = with_next.select("gamer_name", login, logouts)
    with_length = sessions.withColumn("game_session_length", length)
    return expand_sorted(with_length, "copies", [F.desc("game_session_length")])


def active_minutes(events: DataFrame) -> DataFrame:
    """Count `events` per gamer and local `minute`, which is enough to derive session lengths."""
    minute = to_epoch_minutes(F.col("game_event_ltz")).alias("minute")
    return events.groupBy("gamer_name", minute, "tod_name").agg(
        F.count("*").alias("events")
    )


def count_sessions_by_length(
    minute_counts: DataFrame, *group_cols: str, last_length: int | None = None
) -> DataFrame:
    """Return partial counts of `sessions` by length in `minutes` and time of day.

    The input comes from `active_minutes`, so each gamer has at most 1,440 rows per day.
    `group_cols` are additional window partition keys. A gamer's last event starts a session of
    `last_length` minutes, or no session if that is None.
    """
    gamer_window = Window.partitionBy(
        *prepend_key_hash("gamer_name", *group_cols)
    ).orderBy("minute")
    gap = F.lead("minute").over(gamer_window) - F.col("minute")
    gaps = minute_counts.withColumn("gap", F.coalesce(gap, F.lit(last_length)))
    # Within a minute, every event except the last starts a session of length 0.
    lengths = F.expr("stack(2, gap, 1L, 0L, events - 1) AS (minutes, sessions)")
    return gaps.select(*group_cols, "tod_name", lengths).filter(
        "minutes IS NOT NULL AND sessions > 0"
    )


def length_label(minutes: Column) -> Column:
    """Map a duration in minutes to the dashboard's `session_length` bucket label."""
    bucket = F.least(F.floor(minutes / 10), F.lit(len(LENGTH_LABELS) - 1)).cast("int")
    return F.get(F.lit(list(LENGTH_LABELS)), bucket).alias("session_length")


def build_session_heatmap(events: DataFrame) -> DataFrame:
    """Count sessions by length bucket and local time of day.

    Every event except a gamer's last starts a session.
    """
    sessions = count_sessions_by_length(active_minutes(events))
    grouped = sessions.groupBy(length_label(F.col("minutes")), "tod_name")
    return grouped.agg(F.sum("sessions").alias("sessions"))


def compute_length_quantiles(events: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 session lengths for each time of day.

    Lengths are whole minutes, so a histogram is as compact as a sketch and gives exact results.
    """
    day_part_window = Window.partitionBy("tod_name")
    total = F.sum("sessions")
    cumulative_share = total.over(day_part_window.orderBy("minutes")) / total.over(
        day_part_window
    )
    grouped = count_sessions_by_length(active_minutes(events)).groupBy(
        "tod_name", "minutes"
    )
    histogram = grouped.agg(total.alias("sessions")).withColumn(
        "share", cumulative_share
    )
    quantiles = [
        F.min(F.when(F.col("share") >= probability, F.col("minutes"))).alias(name)
        for name, probability in QUANTILES.items()
    ]
    return histogram.groupBy("tod_name").agg(total.alias("sessions"), *quantiles)


def sessionize_logs(logs: DataFrame) -> DataFrame:
    """Return one session per distinct login, closed only if the gamer's next event is a logout."""
    event_type = F.col("user_event")
    events = (
        logs.filter(event_type.isin("login", "logout"))
        .select("user_login", "datetime_iso8601", event_type == "logout")
        .toDF("gamer_name", "time", "ends")
        .dropna()
        .distinct()
    )
    minute = to_epoch_minutes(F.col("time"))
    with_next = with_next_row(events, "next", ["gamer_name"], ["time", "ends"], minute)
    logout = F.when(F.col("next.ends"), F.col("next.time"))
    return with_next.filter(~F.col("ends")).select(
        "gamer_name",
        F.col("time").alias("login_utc"),
        logout.alias("logout_utc"),
        minutes_between(F.col("time"), logout).alias("session_minutes"),
    )


def compute_hourly_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute the hourly peak concurrency of closed sessions, measured at session start times.

    Concurrency is a global running sum of logins minus logouts. It is computed within each minute,
    then across the minutes of each hour, so the unpartitioned window sees only one row per hour.
    """
    closed_sessions = sessions.filter(F.col("logout_utc").isNotNull())
    deltas = F.expr(
        "stack(2, login_utc, 1, 1, logout_utc, -1, 0) AS (time, net, started)"
    )
    timestamp_totals = (
        closed_sessions.select(deltas).groupBy("time").agg(*_span_totals())
    )
    local_peak = F.struct((-F.col("net")).alias("negated"), F.col("time").alias("at"))
    spans = timestamp_totals.withColumn(
        "peak", F.when(F.col("started") > 0, local_peak)
    )

    minute_spans = _roll_up_spans(spans, to_epoch_minutes(F.col("time")))
    hour_spans = _roll_up_spans(minute_spans, F.floor(F.col("time") / 60))
    with_offsets = hour_spans.withColumn(
        "before", exclusive_prefix_sum("net", Window.orderBy("time"))
    )
    return with_offsets.filter(F.col("started") > 0).select(
        from_epoch_seconds(F.col("time") * 3600).alias("hour_start"),
        F.col("started").alias("sessions_started"),
        (F.col("before") - F.col("peak.negated")).alias("peak_sessions"),
        F.col("peak.at").alias("peak_at"),
    )


def _roll_up_spans(spans: DataFrame, parent_span: Column) -> DataFrame:
    """Aggregate consecutive time spans to a coarser granularity.

    Each `peak` is relative to the start of its span. It is negated so that the minimum struct is
    the highest peak, with ties broken by earliest time.
    """
    span_window = Window.partitionBy("span").orderBy("time")
    with_offsets = spans.withColumn("span", parent_span).withColumn(
        "before", exclusive_prefix_sum("net", span_window)
    )
    adjusted_peak = F.col("peak").withField(
        "negated", F.col("peak.negated") - F.col("before")
    )
    grouped = with_offsets.groupBy(F.col("span").alias("time"))
    return grouped.agg(*_span_totals(), F.min(adjusted_peak).alias("peak"))


def _span_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("net", "started")]
