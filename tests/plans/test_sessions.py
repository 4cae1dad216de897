from datetime import date

import pytest

from tarnmill.plans.audience import duckdb_sql, queries, sessions, summaries
from tarnmill.plans.audience.enrichment import Enricher
from tests.game_data import at, make_event, game_logs, ip_locations
from tests.support import assert_same_rows, column, rows, run_sql


@pytest.fixture(scope="module")
def enriched(spark):
    """Return a factory for one gamer's enriched events on 1 March, when London time equals UTC."""
    enrich = Enricher(ip_locations(spark))
    return lambda gamer, *times: enrich(
        game_logs(spark, *(make_event(gamer, f"03-01 {time}") for time in times))
    )


def test_session_lengths_handle_tied_timestamps_and_sort_descending(enriched):
    null_gamer_events = enriched(None, "10:00:59", "10:00:59", "10:01:00", "12:00")
    lengths = sessions.compute_session_lengths(
        null_gamer_events.union(enriched("a", "09:00"))
    )
    assert column(lengths, "game_session_length") == [119, 1, 0, 0, 0]
    assert_same_rows(
        lengths.filter("game_session_length = 0").drop("game_session_length"),
        [
            (None, at("03-01 10:00:59"), at("03-01 10:00:59")),
            (None, at("03-01 12:00"), None),
            ("a", at("03-01 09:00"), None),
        ],
    )


def test_heatmap_labels_at_bucket_boundaries(enriched):
    events = enriched(
        "a", "06:00:01", "06:00:02", "06:09", "06:19", "06:58", "07:38", "23:00"
    )
    assert dict(rows(sessions.build_session_heatmap(events).drop("tod_name"))) == {
        "< 10 mins": 2,
        "10 to 19 mins": 1,
        "30 to 39 mins": 1,
        "> 40 mins": 2,
    }


def test_timeline_is_chunked_even_across_tied_timestamps(enriched):
    events = enriched(None, "09:00", *["10:00"] * 4, "10:00:00.123999", "11:00")
    times = ("09:00:00.000", "10:00:00.000", "10:00:00.123", "11:00:00.000")
    nine, ten, just_after_ten, eleven = (f"2024-03-01 {time}" for time in times)
    assert_same_rows(
        summaries.build_gamer_timelines(events, times_per_piece=2),
        [
            (None, 1, 2, f"{nine} / {ten}"),
            (None, 2, 2, f"{ten} / {ten}"),
            (None, 3, 2, f"{ten} / {just_after_ten}"),
            (None, 4, 1, eleven),
        ],
    )


def test_sessionize_pairs_login_only_with_immediately_following_logout(spark):
    events = [
        ("08:00", "logout"),
        ("09:00", "login"),
        ("10:00", "login"),
        ("10:00", "login"),
    ]
    events += [
        ("10:05", "timeout"),
        ("10:30", "logout"),
        ("11:00", "logout"),
        ("11:00", "login"),
    ]
    logs = game_logs(
        spark,
        *(make_event("a", f"03-01 {time}", event_type) for time, event_type in events),
    )
    assert_same_rows(
        sessions.sessionize_logs(logs).drop("gamer_name"),
        [
            (at("03-01 09:00"), None, None),
            (at("03-01 10:00"), at("03-01 10:30"), 30),
            (at("03-01 11:00"), at("03-01 11:00"), 0),
        ],
    )


def test_peak_concurrency_counts_carryover_but_not_ended_or_zero_length_sessions(frame):
    intervals = [
        ("00:10", "02:40"),
        ("02:20", "02:30"),
        ("02:30", "02:45"),
        ("05:00", "05:00"),
    ]
    closed_sessions = [
        (at(f"03-10 {login}"), at(f"03-10 {logout}")) for login, logout in intervals
    ]
    open_session = (at("03-10 00:20"), None)
    sessions_df = frame(
        [*closed_sessions, open_session],
        "login_utc timestamp_ntz, logout_utc timestamp_ntz",
    )
    assert_same_rows(
        sessions.compute_hourly_peak_concurrency(sessions_df),
        [
            (at("03-10 00:00"), 1, 1, at("03-10 00:10")),
            (at("03-10 02:00"), 2, 2, at("03-10 02:20")),
            (at("03-10 05:00"), 1, 0, at("03-10 05:00")),
        ],
    )


def test_approx_gamer_counts_are_within_tolerance_of_exact_counts(spark, sf_dir):
    approx_rows = sorted(rows(queries.approx_daily_gamers(spark, sf_dir)))
    exact_rows = (
        run_sql(duckdb_sql.EXACT_DAILY_GAMERS_SQL, sf_dir)
        .sort_by("event_date")
        .to_pylist()
    )
    for (day, event_count, *gamer_counts), exact in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (day, event_count) == (exact["event_date"], exact["event_count"])
        assert gamer_counts == pytest.approx(
            [exact["daily_gamers"], exact["weekly_gamers"]], 0.05, 2
        )


def test_sketches_merge_across_date_ranges_and_late_arriving_data(spark):
    initial_logs = game_logs(
        spark, make_event("", "03-01 10:00"), make_event("a", "03-07 10:00")
    )
    late_logs = game_logs(
        spark,
        make_event("a", "03-01 11:00"),
        make_event("b", "03-08 10:00"),
        make_event(None, None),
    )
    sketches = summaries.build_daily_sketches(initial_logs).union(
        summaries.build_daily_sketches(late_logs)
    )
    assert_same_rows(
        summaries.estimate_active_gamers(sketches),
        [
            (date(2024, 3, 1), 2, 2, 2),
            (date(2024, 3, 7), 1, 1, 2),
            (date(2024, 3, 8), 1, 1, 2),
        ],
    )
    assert (
        summaries.estimate_gamers_between(sketches, date(2024, 3, 1), date(2024, 3, 31))
        == 3
    )
    assert (
        summaries.estimate_gamers_between(sketches, date(2020, 1, 1), date(2020, 1, 2))
        == 0
    )
