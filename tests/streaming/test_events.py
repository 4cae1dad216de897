import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tarnmill.plans.audience.enrichment import ENRICHED_EVENTS, Enricher
from tarnmill.sources.table import Table
from tarnmill.streaming import events
from tarnmill.streaming.runs import ONCE
from tests.game_data import (
    DENVER,
    OVERLAPPED,
    UNLISTED,
    make_event,
    game_logs,
    ip_locations,
    make_log_json,
)
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def enrich(spark):
    return Enricher(ip_locations(spark))


@pytest.fixture
def enriched(spark, tmp_path):
    return Table.declare(spark, str(tmp_path / "enriched"), ENRICHED_EVENTS)


def test_resumed_pipe_ingests_backlog_and_feeds_merge(
    spark, land, enrich, enriched, checkpoint, tmp_path
):
    # Synthetic corrupt files.
    corrupt_files = {"cut.json": "[", "not packed.json.gz": "[]", "blank.json": ""}
    stage = land({"a.json": make_log_json(("ann", "03-01 10:00")), **corrupt_files})
    pipe = events.LogPipe(stage, str(tmp_path / "pipe"))
    running_pipe = pipe.start(every=timedelta(milliseconds=200))
    running_pipe.query.processAllAvailable()
    running_pipe.stop()

    land(
        {
            "sub folder/b.json": make_log_json(
                ("bob", "03-01 11:00"), ("ann", "03-01 10:00")
            )
        }
    )
    pipe.start(ONCE).awaitTermination()
    assert_same_rows(
        pipe.loaded().select("log_file_name", "log_file_row_id", "user_login"),
        [
            ("a.json", 1, "ann"),
            ("sub folder/b.json", 1, "bob"),
            ("sub folder/b.json", 2, "ann"),
        ],
    )
    assert set(column(pipe.quarantined(), "log_file_name")) == corrupt_files.keys()

    events.merge_enriched(
        pipe.follow(), enrich, enriched, checkpoint, ONCE
    ).awaitTermination()
    assert sorted(column(enriched.read(), "gamer_name")) == ["ann", "bob"]


def test_resumed_pipe_discovers_files_regardless_of_name_size_or_mtime(land, tmp_path):
    body = make_log_json(("ann", "03-01 10:00"))
    stage = land({"a.json": body})
    landing_dir = tmp_path / "landing zone"

    def run_pipe_once():
        pipe = events.LogPipe(stage, str(tmp_path / "pipe"))
        pipe.start(ONCE).awaitTermination()
        return pipe

    run_pipe_once()
    file_names = ["_x.json", ".x.json", "_retry/x.json", "old.json"]
    land(dict.fromkeys(file_names, body) | {"blank.json": ""})
    os.utime(landing_dir / "old.json", (86400, 86400))
    run_pipe_once()
    (landing_dir / "blank.json").unlink()
    pipe = run_pipe_once()
    assert sorted(column(pipe.loaded())) == sorted(["a.json", *file_names])
    assert column(pipe.quarantined()) == ["blank.json"]


def test_running_pipe_discovers_new_files(land, tmp_path):
    pipe = events.LogPipe(land({}), str(tmp_path / "pipe"))
    running_pipe = pipe.start(every=timedelta(milliseconds=200))
    try:
        land({"_late.json": make_log_json(("ann", "03-01 10:00"))})
        deadline = time.monotonic() + 120
        while pipe.loaded().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        running_pipe.stop()
    assert column(pipe.loaded()) == ["_late.json"]


def test_parquet_file_with_old_mtime_is_streamed(
    spark, deliver, enrich, checkpoint, tmp_path
):
    output_dir = str(tmp_path / "appended")
    for backdated in (False, True):
        logs_df = deliver(
            "game_logs", game_logs(spark, make_event("ann", "03-01 10:00")), backdated
        )
        events.append_enriched(
            logs_df, enrich, output_dir, checkpoint, ONCE
        ).awaitTermination()
    assert events.read_appended_events(spark, output_dir).count() == 2


def test_append_resumes_without_data_loss_or_reprocessing(
    spark, deliver, enrich, checkpoint, tmp_path
):
    output_dir = str(tmp_path / "appended")
    for event_time in ("03-09 10:00", "01-01 10:00"):
        logs_df = deliver(
            "game_logs",
            game_logs(
                spark, make_event("ann", event_time), make_event("ann", event_time)
            ),
        )
        events.append_enriched(
            logs_df, enrich, output_dir, checkpoint, ONCE
        ).awaitTermination()
    day_names = column(events.read_appended_events(spark, output_dir), "dow_name")
    assert sorted(day_names) == ["Mon", "Mon", "Sat", "Sat"]


def test_merge_deduplicates_replayed_and_resent_events(
    spark, deliver, enrich, enriched, checkpoint, crash_once
):
    def merge_events(*input_events):
        logs_df = deliver("game_logs", game_logs(spark, *input_events))
        events.merge_enriched(
            logs_df, enrich, enriched, checkpoint, ONCE
        ).awaitTermination()

    crash_once(enriched, "append", after=True)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        merge_events(
            make_event(None, "03-09 10:00"),
            make_event("bob", "01-01 10:00", address=UNLISTED),
        )
    resent_event = make_event(None, "03-09 10:00", address=DENVER)
    merge_events(resent_event, make_event("bob", "01-01 10:00", address=OVERLAPPED))
    stored_df = enriched.read().select("gamer_name", "gamer_ltz_name")
    assert_same_rows(stored_df, [(None, "Europe/London"), ("bob", "America/Denver")])

    version = enriched.version
    merge_events(make_event(None, "03-09 10:00"))
    assert enriched.version == version
