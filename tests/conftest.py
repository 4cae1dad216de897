import os
from functools import partial

import pytest

from tarnmill.session import build_session
from tarnmill.sources.inputs import local_rows
from tarnmill.sources.stage import Stage


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Create a DataFrame from tuples and a DDL schema string."""
    return partial(local_rows, spark)


@pytest.fixture(scope="session")
def files(frame):
    """Create a DataFrame with `relative_path` and `body` columns from a dictionary."""
    return lambda bodies: frame(
        list(bodies.items()), "relative_path string, body string"
    )


@pytest.fixture
def land(spark, tmp_path):
    """Write files (name -> text or bytes) to the test's landing directory and return its stage."""

    def write_files(contents):
        landing_dir = tmp_path / "landing zone"
        landing_dir.mkdir(exist_ok=True)
        for name, content in contents.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return Stage(spark, str(landing_dir))

    return write_files


@pytest.fixture
def configure(spark):
    """Override the session configuration for a single test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to exercise the code path for inputs too large to broadcast."""
    monkeypatch.setattr("tarnmill.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def crash_once(monkeypatch):
    """Make the next call to a method raise, either before or after the original method runs."""

    def inject_failure(target, method, after):
        original = getattr(target, method)

        def fail_once(*args, **kwargs):
            monkeypatch.setattr(target, method, original)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("simulated crash")

        monkeypatch.setattr(target, method, fail_once)

    return inject_failure
