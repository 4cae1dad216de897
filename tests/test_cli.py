import pytest

from tarnmill import cli
from tests.game_data import ip_locations, make_log_json


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_query_result_to_output_folder(spark, sf_dir, tmp_path):
    cli.main(
        ["run", "pending_orders", "--data", sf_dir, "--output", str(tmp_path / "out")]
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_dashboard_prints_heatmap_from_landing_folder(spark, land, tmp_path, capsys):
    ip_locations(spark).write.parquet(str(tmp_path / "ip_locations.parquet"))
    stage = land(
        {"a.json": make_log_json(("ann", "03-01 10:00"), ("ann", "03-01 10:25"))}
    )
    path_args = ["--data", str(tmp_path), "--warehouse", str(tmp_path / "warehouse")]
    cli.main(["dashboard", "--landing", stage.url, *path_args])
    assert "20 to 29 mins|Mid-morning" in capsys.readouterr().out
