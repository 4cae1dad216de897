from urllib.parse import quote

from pyspark.sql import functions as F

from tarnmill.functions import text
from tests.support import evaluate_expression


def test_title_case_treats_non_alphanumerics_as_word_boundaries(spark):
    cases = {
        "half-zip TALL 2piece": "Half-Zip Tall 2piece",
        "old/éCRU kid's": "Old/Écru Kid'S",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.title_case, cases) == cases


def test_percent_encoding_follows_rfc_3986(spark):
    names = ["a b+c*~", "é/ü%2F", "?&=#'", "-._"]
    assert evaluate_expression(spark, text.percent_encode, names) == {
        n: quote(n, safe="") for n in names
    }
    with_slashes = evaluate_expression(
        spark, lambda c: text.percent_encode(c, keep_slashes=True), names
    )
    assert with_slashes == {name: quote(name) for name in names}


def test_contains_any_matches_literally_and_ignores_only_ascii_case(spark):
    cases = {"xA.B%y": True, "aXb%": False, "é": True, "É": False, None: None}
    assert (
        evaluate_expression(
            spark, lambda c: text.contains_any_ignore_case(c, "a.b%", "é"), cases
        )
        == cases
    )


def test_parses_only_valid_integers(spark):
    cases = {"007": 7, "-3": -3, "1.0": None, "n/a": None, "1\n": None, "9" * 20: None}
    assert evaluate_expression(spark, text.whole_number, cases) == cases


def test_length_validation_counts_code_points(spark):
    cases = {"😀😀": None, "abc": "value is longer than 2 characters", None: None}
    assert (
        evaluate_expression(
            spark, lambda _: text.length_violation_message({"value": 2}), cases
        )
        == cases
    )


def test_sql_string_literal_escapes_quotes_and_backslashes(spark):
    value = "it's \\z \\' \r\n%_"
    assert (
        spark.range(1).select(F.expr(text.sql_string_literal(value))).first()[0]
        == value
    )
