"""Text expressions."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_any_ignore_case(text: Column, *substrings: str) -> Column:
    """Check whether `text` contains any of the literal `substrings`, ignoring ASCII case."""
    return text.rlike(
        "(?i)" + "|".join(re.escape(substring) for substring in substrings)
    )


def length_violation_message(max_lengths: Mapping[str, int]) -> Column:
    """Return an error message for the first column over its character limit, or null if none."""
    return F.coalesce(
        *(
            F.when(F.length(name) > limit, f"{name} is longer than {limit} characters")
            for name, limit in max_lengths.items()
        )
    )


def overlong_column(max_lengths: Mapping[str, int]) -> Column:
    """Return the name of the first column over its character limit, or null if none."""
    violations = [
        F.when(F.length(name) > limit, name) for name, limit in max_lengths.items()
    ]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace all occurrences of each literal substring, applying `replacements` in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric sequence. Spark's `initcap` splits on spaces only."""

    def capitalize(token: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^[\p{L}\p{N}]"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def percent_encode(text: Column, keep_slashes: bool = False) -> Column:
    """Percent-encode every byte outside the RFC 3986 unreserved character set."""
    # `url_encode` uses HTML form encoding, which handles these characters differently.
    replacements = {"+": "%20", "*": "%2A", "%7E": "~"} | (
        {"%2F": "/"} if keep_slashes else {}
    )
    return replace_literals(F.url_encode(text), replacements)


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer as a `bigint`; null on invalid input or overflow."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
