import random

import pytest
from pyspark.errors import StreamingQueryException

from tarnmill.plans.audience.enrichment import Enricher
from tarnmill.plans.audience.sessions import build_session_heatmap
from tarnmill.streaming.heatmap import LiveHeatmap
from tarnmill.streaming.runs import ONCE
from tests.game_data import DENVER, LONDON, make_event, game_logs, ip_locations
from tests.support import assert_same_rows, rows, corrupt_input_files


@pytest.fixture(scope="module")
def enrich(spark):
    return Enricher(ip_locations(spark))


@pytest.fixture
def heatmap(spark, tmp_path):
    return LiveHeatmap(spark, str(tmp_path / "heatmap"))


@pytest.mark.parametrize(
    "after", [False, True], ids=["between the writes", "after both"]
)
def test_late_event_splits_session_exactly_once_after_crash(
    spark, deliver, enrich, heatmap, crash_once, after
):
    def process_events(*times):
        logs = deliver(
            "game_logs",
            game_logs(spark, *(make_event(None, f"03-01 {t}") for t in times)),
        )
        heatmap.start(enrich(logs), ONCE).awaitTermination()

    process_events("10:00", "10:45")
    assert rows(heatmap.counts.read()) == [("> 40 mins", "Mid-morning", 1)]

    crash_once(heatmap.minutes, "append", after)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        process_events("10:22")
    process_events()
    assert rows(heatmap.counts.read()) == [("20 to 29 mins", "Mid-morning", 2)]
    assert heatmap.minutes.read().count() == 3


def test_incremental_result_matches_batch_result(spark, enrich, heatmap):
    rng = random.Random(8)
    hours = [f"03-0{day} {hour}" for day in "1259" for hour in ("00", "07", "23")]
    events = [
        make_event(
            rng.choice([None, "guest", "guest", f"gamer {rng.randrange(12)}"]),
            f"{rng.choice(hours)}:{rng.randrange(0, 60, 7):02}",
            address=rng.choice([LONDON, DENVER]),
        )
        for _ in range(200)
    ]
    for start in range(0, 200, 50):
        heatmap.apply(
            enrich(game_logs(spark, *events[start : start + 50])), f"batch {start}"
        )
    assert_same_rows(
        heatmap.counts.read(),
        rows(build_session_heatmap(enrich(game_logs(spark, *events)))),
    )


def test_batch_skips_minute_partitions_for_distant_dates(spark, enrich, heatmap):
    earlier = [
        make_event("ann", timestamp)
        for timestamp in ("03-01 10:00", "03-09 23:50", "03-20 10:00")
    ]
    earlier += [make_event("bob", "03-01 10:00"), make_event("ann", "03-11 00:05")]
    later = [
        make_event("ann", "03-10 00:10"),
        make_event("ann", "03-10 23:59"),
        make_event("bob", "03-10 12:00"),
    ]
    heatmap.apply(enrich(game_logs(spark, *earlier)), "earlier")
    corrupt_input_files(heatmap.minutes.read({"2024-03-01", "2024-03-20"}))
    heatmap.apply(enrich(game_logs(spark, *later)), "later")
    expected = build_session_heatmap(enrich(game_logs(spark, *earlier, *later)))
    assert_same_rows(heatmap.counts.read(), rows(expected))
