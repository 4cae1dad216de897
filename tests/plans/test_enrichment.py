import pytest

from tarnmill.plans.audience import audits, enrichment, queries, summaries
from tarnmill.plans.audience.enrichment import Enricher
from tests.game_data import (
    DENVER,
    KATHMANDU,
    OVERLAPPED,
    UNLISTED,
    ZONELESS,
    at,
    make_event,
    game_logs,
    ip_locations,
)
from tests.support import assert_same_rows, column, get_physical_plan, rows


@pytest.fixture
def logs(spark):
    return game_logs(
        spark,
        make_event("before the change", "03-10 08:59", address=DENVER),
        make_event("after the change", "03-10 09:00", address=DENVER),
        make_event(None, "03-10 18:15", address=KATHMANDU),
        make_event("twice", "03-11 03:00", address=OVERLAPPED),
        make_event("no_time", None),
        make_event("no_zone", None, address=ZONELESS),
        make_event("no_range", "03-10 09:00", address=UNLISTED),
        make_event("bad_address", "03-10 09:00", address="::1"),
        make_event("no_address", "03-10 09:00", address=None),
    )


def test_enrichment_adds_local_time_for_each_matching_ip_range(spark, logs):
    events = Enricher(ip_locations(spark))(logs)
    assert_same_rows(
        events.select("gamer_name", "city", "game_event_ltz", "dow_name", "tod_name"),
        [
            ("before the change", "Denver", at("03-10 01:59"), "Sun", "Late at night"),
            ("after the change", "Denver", at("03-10 03:00"), "Sun", "Toward morning"),
            (None, "Kathmandu", at("03-11 00:00"), "Mon", "Late at night"),
            ("twice", "Denver", at("03-10 21:00"), "Sun", "Late evening"),
            ("twice", "Boulder", at("03-10 21:00"), "Sun", "Late evening"),
        ],
    )


def test_lookup_ip_ranges_returns_all_matches(spark):
    def lookup_cities(address):
        return sorted(
            column(enrichment.lookup_ip_ranges(ip_locations(spark), address), "city")
        )

    assert lookup_cities(OVERLAPPED) == ["Boulder", "Denver"]
    assert lookup_cities(UNLISTED) == lookup_cities("not an address") == []


def test_drop_reasons_count_each_log_row_once(spark, logs):
    reason_counts = dict(
        rows(audits.count_drop_reasons(logs, ip_locations(spark)).drop("load_date"))
    )
    drop_reasons = ("no_time", "no_zone", "no_range", "bad_address", "no_address")
    assert reason_counts == {"enriched": 4} | dict.fromkeys(drop_reasons, 1)


def test_time_of_day_counts_are_sorted_descending(spark, logs):
    assert rows(
        summaries.count_events_by_time_of_day(Enricher(ip_locations(spark))(logs))
    ) == [
        ("Late at night", 2, "0,1,2"),
        ("Late evening", 2, "21,22,23"),
        ("Toward morning", 1, "3,4,5"),
    ]


def test_hour_lookup_requires_each_hour_exactly_once(spark):
    lookup_df = enrichment.build_hour_lookup(spark)
    labels = enrichment.collect_hour_labels(lookup_df)
    assert all(
        labels[hour] == label
        for label, hours in enrichment.DAY_PARTS.items()
        for hour in hours
    )
    for invalid_df in (
        lookup_df.filter("hour <> 7"),
        lookup_df.union(lookup_df.filter("hour = 23")),
    ):
        with pytest.raises(ValueError, match="exactly once"):
            enrichment.collect_hour_labels(invalid_df)


def test_enrichment_avoids_shuffle_prunes_columns_and_pushes_down_filter(spark, sf_dir):
    plan = get_physical_plan(queries.gamer_cities(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "log_file_name" not in plan and "IsNotNull(datetime_iso8601)" in plan


def test_address_lookup_omits_invalid_and_unmatched_addresses(spark, tmp_path):
    ip_locations(spark).write.parquet(f"{tmp_path}/ip_locations.parquet")
    addresses = [
        "010.1.5.9",
        "200.0.0.1",
        "99.0.0.5",
        "10.0.0.256",
        "10.0.0",
        " 10.0.0.1",
        None,
    ]
    assert_same_rows(
        queries.lookup_one_address(spark, str(tmp_path), addresses).select(
            "ip_address", "city"
        ),
        [("010.1.5.9", "Denver"), ("010.1.5.9", "Boulder"), ("200.0.0.1", "Kathmandu")],
    )
