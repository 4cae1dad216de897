import pytest
from pyspark.sql import functions as F

from tarnmill.functions import documents
from tests.support import evaluate_expression

TEXT_CASES = {
    '"\\u00e9"': "é",
    "7": "7",
    "true": "true",
    '{"a": null}': '{"a":null}',
    "null": None,
}
JSON_TEXT_CASES = {'"null"': '"null"', "[1, null]": "[1,null]", "null": None}
ID_CASES = {
    "9007199254740993": 2**53 + 1,
    '"9007199254740993"': 2**53 + 1,
    "-5": -5,
    '"-5"': None,
    '" 5"': None,
    "5.0": None,
    "true": None,
    "9223372036854775808": None,
}
NUMBER_CASES = {
    "1.5": 1.5,
    "2": 2.0,
    "1e2": 100.0,
    '"1.5"': None,
    "true": None,
    "[1]": None,
}


@pytest.mark.parametrize(
    "read, cases",
    [
        (documents.text_at, TEXT_CASES),
        (documents.json_at, JSON_TEXT_CASES),
        (documents.id_at, ID_CASES),
        (documents.number_at, NUMBER_CASES),
    ],
)
def test_extracts_typed_values(spark, read, cases):
    assert (
        evaluate_expression(spark, lambda text: read(F.parse_json(text), "$"), cases)
        == cases
    )


def test_paths_are_case_sensitive_and_return_null_when_missing(spark):
    cases = {
        '{"a": [{"b": 1}]}': "1",
        '{"A": [{"b": 1}]}': None,
        '{"a": []}': None,
        "3": None,
    }
    assert (
        evaluate_expression(
            spark, lambda t: documents.text_at(F.parse_json(t), "$.a[0].b"), cases
        )
        == cases
    )


def test_array_at_returns_null_for_non_arrays(spark):
    cases = {"[1, null]": 2, "[]": 0, '"[1]"': None, "{}": None}
    sizes = evaluate_expression(
        spark, lambda t: F.array_size(documents.array_at(F.parse_json(t), "$")), cases
    )
    assert sizes == cases
