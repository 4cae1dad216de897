"""Incrementally update the dashboard's session counts, even when late events split sessions."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnmill.operators.changes import get_latest_per_key
from tarnmill.operators.joins import lookup_join, measure_total_bytes
from tarnmill.plans.audience.sessions import (
    active_minutes,
    count_sessions_by_length,
    length_label,
)
from tarnmill.sources.table import TableLayout, Table
from tarnmill.streaming.runs import EVERY_FIVE_MINUTES, Schedule, for_each_batch
from tarnmill.workspace import scratch_table

MINUTES_PER_DAY = 1440
SESSION_COUNTS = TableLayout("session_length string, tod_name string, sessions bigint")
ACTIVE_MINUTES = TableLayout(
    "gamer_name string, minute bigint, tod_name string, events bigint, day date",
    partition_by="day",
)
LAST_MINUTES = TableLayout(
    "gamer_name string, minute bigint, tod_name string", partition_by="gamer_name"
)


class LiveHeatmap:
    """Maintains session counts and each gamer's active and latest minutes under `location`.

    The longest session-length bucket is open-ended and starts well below one day. Each event can
    therefore be counted as a session with a one-day lookahead, subtracting one session from the
    longest bucket for each gamer's last event. A batch reads only its own and the adjacent days,
    counts their sessions with and without the new events, and adds the delta to the stored counts.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.counts = Table.declare(spark, f"{location}/counts", SESSION_COUNTS)
        self.minutes = Table.declare(
            spark, f"{location}/active_minutes", ACTIVE_MINUTES
        )
        self.last_minutes = Table.declare(
            spark, f"{location}/last_minutes", LAST_MINUTES
        )
        self._checkpoint = f"{location}/checkpoint"

    def start(
        self, events_df: DataFrame, every: Schedule = EVERY_FIVE_MINUTES
    ) -> StreamingQuery:
        """Start consuming a stream of enriched events."""
        projected_df = events_df.select("gamer_name", "game_event_ltz", "tod_name")
        return for_each_batch(projected_df, self.apply, self._checkpoint, every)

    def apply(self, events_df: DataFrame, batch_label: str) -> None:
        """Process one micro-batch. Counts are written first, as they need the pre-batch minutes."""
        day = F.date_from_unix_date(
            F.floor(F.col("minute") / MINUTES_PER_DAY).cast("int")
        )
        with scratch_table(
            active_minutes(events_df).withColumn("day", day), "new_minutes"
        ) as new_df:
            partitions = self.last_minutes.partitions_of(new_df)
            prev_latest_df = self.last_minutes.read(partitions)
            if not self.counts.has_batch(batch_label):
                self.counts.replace(
                    self._counts_with(new_df, prev_latest_df), batch=batch_label
                )
            if not self.last_minutes.has_batch(batch_label):
                self.last_minutes.replace(
                    _get_latest_minutes(prev_latest_df, new_df), partitions, batch_label
                )
            if not self.minutes.has_batch(batch_label):
                self.minutes.append(new_df, batch=batch_label)

    def rebuild(self, events_df: DataFrame) -> None:
        """Run a full refresh from all events. Use after events have been updated or deleted."""
        for table in (self.counts, self.minutes, self.last_minutes):
            table.truncate()
        self.apply(events_df, f"rebuild#{uuid4().hex}")

    def _counts_with(self, new_df: DataFrame, prev_latest_df: DataFrame) -> DataFrame:
        gamers_df = new_df.select("gamer_name").distinct()
        size_bytes = measure_total_bytes(new_df.select("gamer_name"))

        def filter_to_batch_gamers(df: DataFrame) -> DataFrame:
            join_keys = gamers_df.columns
            return lookup_join(
                df,
                gamers_df,
                join_keys,
                "left_semi",
                null_safe=True,
                right_bytes=size_bytes,
            )

        def explode_signs(df: DataFrame, *signs: int) -> DataFrame:
            return df.withColumn("sign", F.explode(F.lit(list(signs))))

        days_df = explode_signs(new_df.select("day").distinct(), -1, 0, 1).selectExpr(
            "day + sign AS day"
        )
        existing_df = filter_to_batch_gamers(
            self.minutes.read(self.minutes.partitions_of(days_df))
        )
        signed_minutes_df = explode_signs(existing_df, -1, 1).unionByName(
            explode_signs(new_df, 1)
        )
        sessions_df = count_sessions_by_length(
            signed_minutes_df, "sign", last_length=MINUTES_PER_DAY
        )

        prev_latest_df = filter_to_batch_gamers(prev_latest_df)
        signed_latest_df = explode_signs(prev_latest_df, 1).unionByName(
            explode_signs(_get_latest_minutes(prev_latest_df, new_df), -1)
        )
        corrections_df = signed_latest_df.select(
            "sign", "tod_name", F.lit(MINUTES_PER_DAY), F.lit(1)
        )
        deltas_df = sessions_df.union(corrections_df).select(
            length_label(F.col("minutes")),
            "tod_name",
            (F.col("sign") * F.col("sessions")).alias("sessions"),
        )
        grouped = (
            self.counts.read()
            .unionByName(deltas_df)
            .groupBy("session_length", "tod_name")
        )
        return grouped.agg(F.sum("sessions").alias("sessions")).filter(
            F.col("sessions") != 0
        )


def _get_latest_minutes(prev_latest_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        prev_latest_df.union(new_df.select(prev_latest_df.columns)),
        ["gamer_name"],
        ["minute"],
    )
