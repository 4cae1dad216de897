from uuid import uuid4

import pytest

from tarnmill.sources.catalog import Namespace
from tests.support import assert_same_rows, rows


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, f"test_{uuid4().hex}", str(tmp_path))


def test_inventory_distinguishes_populated_empty_and_missing_tables(namespace, frame):
    for name in ("filled", "replaced"):
        namespace.declare(name, "a int, b string")
        namespace.insert(name, frame([(None,), (None,)], "b string"))
    namespace.declare("replaced", "c date", comment="it's new")
    assert_same_rows(
        namespace.inventory(["filled", "replaced", "missing"]),
        [
            ("filled", True, 2, 2),
            ("replaced", True, 0, 1),
            ("missing", False, None, None),
        ],
    )


def test_insert_applies_defaults_and_enforces_varchar_length(namespace, frame):
    namespace.declare("orders", "name varchar(3), filled boolean DEFAULT false")
    namespace.insert("orders", frame([("abc",)], "name string"))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        namespace.insert("orders", frame([("ok",), ("abcd",)], "name string"))
    assert rows(namespace.read("orders")) == [("abc", False)]


def test_declare_does_not_replace_managed_table(spark, namespace):
    spark.range(1).write.saveAsTable(f"{namespace.name}.theirs")
    with pytest.raises(ValueError, match="managed"):
        namespace.declare("theirs", "id bigint")
    assert namespace.read("theirs").count() == 1
