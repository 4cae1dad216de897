from pyspark.sql import functions as F

from tarnmill.operators.columns import with_column_evaluated_once
from tests.support import get_physical_plan, rows


def test_expensive_expression_is_not_inlined_into_filters(spark):
    hashed = with_column_evaluated_once(
        spark.range(9), "digest", F.sha1(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(hashed.filter("digest > 'a' AND digest < 'f'")).count("sha1(")
        == 1
    )


def test_preserves_rows_when_value_is_null(spark):
    assert rows(
        with_column_evaluated_once(spark.range(1), "none", F.lit(None).cast("int"))
    ) == [(0, None)]
