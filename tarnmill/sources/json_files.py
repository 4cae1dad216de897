"""Parse strict JSON (RFC 8259, valid UTF-8, no duplicate object keys) into `variant` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.documents import array_at, value_at
from tarnmill.operators.columns import with_column_evaluated_once

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's limits for a single variant. Text up to `SAFE_VALUE_BYTES` always fits the size limit.
LIMIT_EXCEEDED_MESSAGE = "has an element over 128 MiB or nested over 1,000 deep"
SAFE_VALUE_BYTES = 16 * 2**20


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into `document`, which is null unless the text is one strict JSON value."""
    parsed_df = with_column_evaluated_once(
        df, "_sealed", F.try_parse_json(_sealed(json_col))
    )
    value, checksum = (value_at(F.col("_sealed"), path) for path in ("$[0]", "$[1][0]"))
    return with_column_evaluated_once(
        parsed_df, "document", _verify_checksum(value, checksum, json_col)
    ).drop("_sealed")


def with_collection(files_df: DataFrame, key: str) -> DataFrame:
    """Parse `body` as `with_document` does, and add the array at `key` as `elements`.

    If the document does not fit in one `variant`, the array is parsed element by element and left
    empty in `document`. An element too large to validate fails the job, reporting its file path.
    """
    parsed_df = with_document(files_df, "body")
    unparsed_body = F.when(F.col("document").isNull(), F.col("body"))
    json_strings = F.from_json(_sealed("_rest"), "array<string>", STRICT_OPTIONS)
    parsed_df = with_column_evaluated_once(
        parsed_df.withColumn("_rest", unparsed_body), "_texts", json_strings
    )
    is_single_value = F.get("_texts", 1) == F.format_string("[%d]", F.xxhash64("_rest"))
    root_json = F.when(
        is_single_value & F.col("_rest").rlike(r"^\s*\{"), F.get("_texts", 0)
    )
    parsed_df = with_column_evaluated_once(parsed_df, "_whole", root_json)

    def extract_field(json_text: Column, data_type: str) -> Column:
        return F.from_json(json_text, f"`{key}` {data_type}", STRICT_OPTIONS)[key]

    root_json = F.col("_whole")
    key_prefix = f'"{key}":'
    envelope_json = F.replace(
        root_json,
        F.concat(F.lit(key_prefix), extract_field(root_json, "string")),
        F.lit(f"{key_prefix}[]"),
    )
    parsed_df = with_column_evaluated_once(parsed_df, "_hollow", envelope_json)
    fallback_elements = extract_field(
        F.when(root_json.isNotNull(), F.col("_rest")), "array<variant>"
    )
    parsed_df = with_column_evaluated_once(parsed_df, "_elements", fallback_elements)

    fragments = F.array_append(
        F.coalesce(extract_field(root_json, "array<string>"), F.array()),
        F.col("_hollow"),
    )
    max_fragment_bytes = F.array_max(
        F.transform(fragments, lambda x: F.octet_length(x))
    )
    may_exceed_limit = is_single_value & (
        F.coalesce(max_fragment_bytes, F.octet_length("_rest")) > SAFE_VALUE_BYTES
    )
    error_message = F.concat(
        "relative_path", F.lit(f" has a key twice, or {LIMIT_EXCEEDED_MESSAGE}")
    )
    document = F.coalesce(
        "document",
        F.when(F.col("_elements").isNotNull(), F.try_parse_json("_hollow")),
        F.when(may_exceed_limit, F.raise_error(error_message)),
    )
    parsed_df = with_column_evaluated_once(parsed_df, "document", document)
    elements = F.coalesce("_elements", array_at(F.col("document"), f"$.{key}"))
    parsed_df = with_column_evaluated_once(
        parsed_df, "elements", F.when(F.col("document").isNotNull(), elements)
    )
    return parsed_df.select(*files_df.columns, "document", "elements")


def with_elements(files_df: DataFrame) -> DataFrame:
    """Parse each file's `body` into `elements`, which is null unless it is a valid JSON array.

    Each element is parsed as a separate value, so a file may exceed the `variant` size limit.
    """
    arrays = F.from_json(_sealed("body"), "array<array<variant>>", STRICT_OPTIONS)
    elements = _verify_checksum(
        F.get("_sealed", 0), F.get(F.get("_sealed", 1), 0), "body"
    )
    parsed_df = with_column_evaluated_once(files_df, "_sealed", arrays)
    return with_column_evaluated_once(parsed_df, "elements", elements).drop("_sealed")


def explode_json_arrays(files_df: DataFrame) -> DataFrame:
    """Explode JSON array files into one row per `document`, with a 1-based `row_no`.

    Every file produces at least one row. An empty array yields one row with a null document, and
    an unreadable file yields one row with the error in `problem`.
    """
    body = F.col("body")
    error_message = (
        F.when(F.col("elements").isNotNull(), None)
        .when(body.isNull(), "the file has no readable content")
        .when(~F.is_valid_utf8(body), "the file is not valid UTF-8")
        .when(~body.rlike(r"\S"), "the file is blank")
        .when(~body.rlike(r"^\s*\["), "the top-level value is not an array")
        .otherwise(
            f"the JSON is cut short, malformed, has a key twice, or {LIMIT_EXCEEDED_MESSAGE}"
        )
    )
    file_cols = [name for name in files_df.columns if name != "body"]
    parsed_df = with_elements(files_df).select(
        *file_cols, error_message.alias("problem"), "elements"
    )
    exploded_df = parsed_df.select(
        *file_cols, "problem", F.posexplode_outer("elements").alias("at", "document")
    )
    row_no = (F.col("at").cast("bigint") + 1).alias("row_no")
    return exploded_df.select(*file_cols, row_no, "document", "problem")


def _sealed(json_col: str) -> Column:
    """Wrap the JSON text and its checksum in an array: `[<text>,[<checksum>]]`.

    Spark stops parsing after the first value and ignores trailing content. The text is exactly one
    value only if the checksum is found in the second element of the parsed array.
    """
    checksum = F.xxhash64(json_col).cast("string")
    return F.concat(
        F.lit("["), F.try_validate_utf8(json_col), F.lit(",["), checksum, F.lit("]]")
    )


def _verify_checksum(value: Column, checksum: Column, json_col: str) -> Column:
    return F.when(
        F.try_variant_get(checksum, "$", "bigint") == F.xxhash64(json_col), value
    )
