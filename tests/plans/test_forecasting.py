from collections import Counter
from datetime import datetime
from statistics import fmean

from tarnmill.plans.audience import duckdb_sql, queries
from tarnmill.plans.audience.forecasting import LongSessionModel, mean_squared_errors
from tests.support import assert_same_rows, column, rows, run_sql

SCHEMA = "gamer_name string, is_long boolean"


def test_holdout_error_is_within_tolerance_of_smoothed_baseline(spark, sf_dir):
    sessions = [
        (row["gamer_name"], row["login_utc"], row["session_minutes"] >= 30)
        for row in run_sql(duckdb_sql.PAIRED_SESSIONS_SQL, sf_dir).to_pylist()
        if row["logout_utc"]
    ]
    training = [session for session in sessions if session[1] < datetime(2024, 4, 1)]
    session_counts = Counter(gamer for gamer, _, _ in training)
    long_counts = Counter(gamer for gamer, _, is_long in training if is_long)
    base_rate = long_counts.total() / session_counts.total()

    predictions = rows(queries.predict_long_sessions(spark, sf_dir))
    assert_same_rows([row[:3] for row in predictions], set(sessions) - set(training))
    assert all(0 <= row[3] <= 1 for row in predictions)
    model_mse = fmean(
        (probability - is_long) ** 2 for _, _, is_long, probability in predictions
    )
    baseline_mse = fmean(
        ((long_counts[gamer] + 2 * base_rate) / (session_counts[gamer] + 2) - is_long)
        ** 2
        for gamer, _, is_long, _ in predictions
    )
    assert model_mse <= 1.1 * baseline_mse


def test_saved_model_scores_known_and_unseen_gamers(spark, frame, tmp_path):
    training_df = frame([("a", True), ("a", True), ("b", False), ("b", False)], SCHEMA)
    LongSessionModel.train(training_df, str(tmp_path))
    model = LongSessionModel(spark, str(tmp_path))
    scored_df = model.score(frame([("a", True), ("new", True)], SCHEMA))
    assert dict(rows(scored_df.select("gamer_name", "long_probability"))) == {
        "a": 0.75,
        "new": 0.5,
    }
    assert rows(mean_squared_errors(scored_df)) == [(0.15625, 0.15625)]


def test_probability_defaults_to_half_without_training_data(frame, tmp_path):
    model = LongSessionModel.train(frame([], SCHEMA), str(tmp_path))
    assert column(model.score(frame([("a", True)], SCHEMA)), "long_probability") == [
        0.5
    ]


def test_smoothing_strength_is_tuned_even_on_small_datasets(frame, tmp_path):
    consistent_sessions = [(f"gamer {n}", n % 2 == 0) for n in range(20)] * 3
    assert (
        LongSessionModel.train(
            frame(consistent_sessions, SCHEMA), str(tmp_path)
        ).strength
        == 1
    )
