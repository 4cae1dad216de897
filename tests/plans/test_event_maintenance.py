from datetime import date

import pytest

from tarnmill.plans.audience import maintenance
from tarnmill.plans.audience.enrichment import ENRICHED_EVENTS, Enricher
from tarnmill.plans.audience.loading import LOADED_LOGS
from tarnmill.sources.table import Table
from tests.game_data import (
    DENVER,
    LONDON,
    OVERLAPPED,
    make_event,
    game_logs,
    ip_locations,
)
from tests.support import assert_same_rows, column

EXISTING_EVENTS = (make_event("ann", "03-01 10:00"), make_event(None, "03-01 10:00"))
MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


@pytest.fixture(scope="module")
def enrich(spark):
    return Enricher(ip_locations(spark))


@pytest.fixture
def enriched(spark, enrich, tmp_path):
    events = enrich(game_logs(spark, *EXISTING_EVENTS))
    return Table.create_as(events, str(tmp_path / "live"), ENRICHED_EVENTS)


def test_merge_inserts_only_new_events_including_late_arrivals(spark, enrich, enriched):
    duplicate = make_event("ann", "03-01 10:00", address=DENVER)
    logs = game_logs(
        spark,
        *EXISTING_EVENTS,
        duplicate,
        make_event("bob", "01-01 00:00", address=OVERLAPPED)
    )
    for _ in range(2):
        maintenance.merge_new_events(enriched, logs, enrich)
    assert_same_rows(
        enriched.read().select("gamer_name", "city"),
        [("ann", "London"), (None, "London"), ("bob", "Denver"), ("bob", "Boulder")],
    )


def test_ip_address_update_uses_latest_load_and_preserves_location(spark, enriched):
    updates = game_logs(
        spark,
        make_event(
            "ann", "03-01 10:00", address=DENVER, loaded="04-02 00:00", file="a"
        ),
        make_event("ann", "03-01 10:00", address=None, loaded="04-02 00:00", file="b"),
        make_event(
            "ann", "03-01 10:00", address=DENVER, loaded="04-01 00:00", file="z"
        ),
        make_event(None, "03-01 10:00", address=DENVER),
    )
    for _ in range(2):
        maintenance.update_ip_addresses(enriched, updates)
    assert_same_rows(
        enriched.read().select("gamer_name", "ip_address", "city", "was_matched"),
        [("ann", None, "London", True), (None, LONDON, "London", False)],
    )


def test_reload_preserves_previous_rows_in_backup(spark, enrich, enriched, tmp_path):
    logs = game_logs(spark, make_event("bob", "03-02 10:00"))
    backup = maintenance.reload_with_backup(
        enriched, logs, enrich, str(tmp_path / "backup")
    )
    assert_same_rows(
        maintenance.compute_daily_counts(backup=backup, live=enriched),
        [("backup", MARCH_1, 2, 1), ("live", MARCH_2, 1, 1)],
    )


def test_erase_gamer_is_idempotent(spark, enriched, tmp_path):
    logs = game_logs(
        spark, *EXISTING_EVENTS, make_event("joanna", None), make_event("Ann", None)
    )
    loaded = Table.create_as(logs, str(tmp_path / "loaded"), LOADED_LOGS)
    assert_same_rows(
        maintenance.erase_gamer(loaded, enriched, "ann"),
        [
            ("loaded", MARCH_1, 2, 1, 1),
            ("loaded", None, 2, 1, 1),
            ("enriched", MARCH_1, 2, 1, 1),
        ],
    )
    assert set(
        column(maintenance.erase_gamer(loaded, enriched, "ann"), "rows_deleted")
    ) == {0}
