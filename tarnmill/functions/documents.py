"""Typed accessors for JSON documents stored as `variant`.

Paths such as `$.user.name` or `$.features[0]` are case-sensitive. A missing path or a JSON null
returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_at(document: Column, path: str) -> Column:
    """Extract a value as a `variant`. A JSON null is preserved rather than becoming SQL null."""
    return F.try_variant_get(document, path, "variant")


def text_at(document: Column, path: str) -> Column:
    """Extract a value as text. Strings are unescaped; other values are serialized as JSON."""
    return F.try_variant_get(document, path, "string")


def json_at(document: Column, path: str) -> Column:
    """Extract a value as JSON text. Strings keep their quotes."""
    return F.nullif(F.to_json(value_at(document, path)), F.lit("null"))


def array_at(document: Column, path: str) -> Column:
    """Extract a JSON array as an array of variants, or null for any other type."""
    return F.try_variant_get(document, path, "array<variant>")


def members_at(document: Column, path: str) -> Column:
    """Extract a JSON object as a map, or null for any other type."""
    return F.try_variant_get(document, path, "map<string, variant>")


def id_at(document: Column, path: str) -> Column:
    """Extract a JSON integer or digit string as a `bigint`, with no floating-point conversion."""
    text = text_at(document, path)
    value_type = F.schema_of_variant(value_at(document, path))
    is_integer = (value_type == "BIGINT") | (
        (value_type == "STRING") & text.rlike(r"^[0-9]+\z")
    )
    return F.when(is_integer, text.try_cast("bigint"))


def number_at(document: Column, path: str) -> Column:
    """Extract a JSON number as a `double`. Strings and booleans are not coerced and return null."""
    is_string_or_bool = F.schema_of_variant(value_at(document, path)).isin(
        "STRING", "BOOLEAN"
    )
    return F.when(~is_string_or_bool, F.try_variant_get(document, path, "double"))
