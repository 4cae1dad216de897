import os

import pytest

from tarnmill.sources.inputs import stream_input


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to an input table's temp directory and streams it."""

    def append_and_stream(table_name, df, old=False):
        df.write.mode("append").parquet(str(tmp_path / table_name))
        for file in (tmp_path / table_name).iterdir() if old else ():
            os.utime(file, (86400, 86400))
        return stream_input(spark, str(tmp_path / table_name), table_name)

    return append_and_stream


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")
