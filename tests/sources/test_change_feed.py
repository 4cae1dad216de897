import pytest

from tarnmill.sources.change_feed import ChangeFeed
from tarnmill.sources.table import ConsumerLagError, Table
from tests.support import assert_same_rows, rows


@pytest.fixture
def table(spark, tmp_path):
    return Table.create_as(spark.range(1), str(tmp_path))


def test_appends_are_pending_until_consumed(spark, table):
    feed = ChangeFeed(table, "one")
    assert not feed.has_pending()
    table.append(spark.range(2))
    table.append(spark.range(1))
    for _ in range(2):
        assert_same_rows(feed.pending(), [(0, "INSERT"), (0, "INSERT"), (1, "INSERT")])

    consumed_rows = []
    for _ in range(2):
        feed.consume(lambda changes_df: consumed_rows.extend(rows(changes_df)))
    assert len(consumed_rows) == 3 and not feed.has_pending()


def test_offsets_persist_per_consumer_across_restarts(spark, table):
    ChangeFeed(table, "early")
    table.append(spark.range(1))
    reopened_table = Table(spark, table.location)
    assert ChangeFeed(reopened_table, "early").has_pending()
    assert not ChangeFeed(reopened_table, "late").has_pending()


def test_changes_remain_pending_after_consumer_failure(spark, table):
    def fail(_):
        raise RuntimeError("stopped")

    feed = ChangeFeed(table, "one")
    table.append(spark.range(1))
    with pytest.raises(RuntimeError):
        feed.consume(fail)
    assert feed.has_pending()


def test_rewriting_rows_emits_no_changes(table):
    feed = ChangeFeed(table, "one")
    table.replace(table.read())
    assert not feed.has_pending()


def test_truncate_fails_while_consumer_has_pending_changes(spark, table):
    feed = ChangeFeed(table, "one")
    table.append(spark.range(1))
    with pytest.raises(ConsumerLagError):
        table.truncate()
    feed.consume(lambda _: None)
    table.truncate()
    assert table.is_blank()
