"""Predict at login whether a gamer's session will be long.

The model smooths each gamer's long-session rate toward the global rate, as if `strength` average
sessions were added to their history. Training selects the strength by leave-one-out
cross-validation on each gamer's sessions. Deviating from the baseline strength incurs a penalty
that does not scale with sample size, so it suppresses noise in small samples but can be
outweighed by evidence in large ones.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.functions.times import timestamp_ntz_literal
from tarnmill.operators.joins import lookup_join
from tarnmill.sources.inputs import local_rows
from tarnmill.sources.table import Table

LONG_SESSION_MINUTES = 30
SMOOTHING_STRENGTHS = (1.0, 2.0, 3.0, 5.0, 8.0, 13.0, 21.0)

# The baseline is the same model with this fixed smoothing strength.
BASELINE_SMOOTHING_STRENGTH = 2.0

# The reduction in total squared error required to justify halving or doubling the strength.
DOUBLING_PENALTY = 1.0


def label_sessions(sessions: DataFrame) -> DataFrame:
    """Return the closed sessions from `sessionize_logs` with an `is_long` label."""
    is_long = (F.col("session_minutes") >= LONG_SESSION_MINUTES).alias("is_long")
    return sessions.dropna(subset="logout_utc").select(
        "gamer_name", "login_utc", is_long
    )


def split_by_start_time(
    sessions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split sessions into those that started before the UTC `cutoff` and the rest."""
    is_before_cutoff = F.col("login_utc") < timestamp_ntz_literal(cutoff)
    return sessions.filter(is_before_cutoff), sessions.filter(~is_before_cutoff)


class LongSessionModel:
    """A model stored under `location` as a table of per-gamer counts and a single-row prior."""

    def __init__(self, spark: SparkSession, location: str):
        self._gamers = Table(spark, f"{location}/gamers").read()
        self.long_share, self.strength = (
            Table(spark, f"{location}/prior").read().first()
        )

    @classmethod
    def train(cls, sessions: DataFrame, location: str) -> "LongSessionModel":
        """Fit the model on `label_sessions` output, save it, and return the saved model."""
        spark = sessions.sparkSession
        counts = sessions.groupBy("gamer_name").agg(
            F.count("*").alias("sessions"), F.count_if("is_long").alias("long_sessions")
        )
        gamers = Table.create_as(counts, f"{location}/gamers").read()
        n_total, n_long = gamers.agg(F.sum("sessions"), F.sum("long_sessions")).first()
        prior_rate = n_long / n_total if n_total else 0.5
        errors = gamers.agg(
            *(_leave_one_out_error(prior_rate, s) for s in SMOOTHING_STRENGTHS)
        ).first()
        _, strength = min(
            (
                (error or 0)
                + DOUBLING_PENALTY * abs(math.log2(s / BASELINE_SMOOTHING_STRENGTH)),
                s,
            )
            for error, s in zip(errors, SMOOTHING_STRENGTHS)
        )
        prior = local_rows(
            spark, [(prior_rate, strength)], "long_share double, strength double"
        )
        Table.create_as(prior, f"{location}/prior")
        return cls(spark, location)

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add the model's `long_probability` and the baseline's `yardstick_probability`."""
        joined = lookup_join(sessions, self._gamers, ["gamer_name"], "left")
        n_long, n_total = (
            F.coalesce(name, F.lit(0)) for name in ("long_sessions", "sessions")
        )
        prediction = _smoothed_rate(
            n_long, n_total, self.long_share, self.strength
        ).alias("long_probability")
        baseline = _smoothed_rate(
            n_long, n_total, self.long_share, BASELINE_SMOOTHING_STRENGTH
        )
        return joined.select(
            *sessions.columns, prediction, baseline.alias("yardstick_probability")
        )


def mean_squared_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the MSE of the model (`model_error`) and baseline (`yardstick_error`).

    `predictions` must contain scored, labelled sessions.
    """
    label = F.col("is_long").cast("double")
    return predictions.agg(
        F.avg(F.pow(F.col("long_probability") - label, 2)).alias("model_error"),
        F.avg(F.pow(F.col("yardstick_probability") - label, 2)).alias(
            "yardstick_error"
        ),
    )


def _smoothed_rate(
    n_long: Column, n_total: Column, prior_rate: float, strength: float
) -> Column:
    return (n_long + strength * prior_rate) / (n_total + strength)


def _leave_one_out_error(prior_rate: float, strength: float) -> Column:
    n_long = F.col("long_sessions")
    n_total = F.col("sessions")
    long_error = 1 - _smoothed_rate(n_long - 1, n_total - 1, prior_rate, strength)
    short_error = _smoothed_rate(n_long, n_total - 1, prior_rate, strength)
    return F.sum(
        n_long * F.pow(long_error, 2) + (n_total - n_long) * F.pow(short_error, 2)
    )
