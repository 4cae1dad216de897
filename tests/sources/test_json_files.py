from pyspark.sql import functions as F

from tarnmill.sources.json_files import (
    explode_json_arrays,
    with_collection,
    with_document,
)
from tests.support import assert_same_rows, column, rows

# Synthetic, deliberately malformed JSON.
MALFORMED_JSON = (
    *(
        "",
        " ",
        "[1",
        "[1,]",
        "[01]",
        "[NaN]",
        "['a']",
        '["\t"]',
        '[{"a": {"b": 1, "b": 2}}]',
    ),
    *("[1] x", "[1]]", "[1][2]", "[1],[2]", "[1],[2]]", "\ufeff[1]", None),
)


def test_malformed_json_yields_null_document(files):
    parsed_df = with_document(
        files({repr(body): body for body in MALFORMED_JSON}), "body"
    )
    assert (
        column(parsed_df.filter(F.col("document").isNotNull()).select("relative_path"))
        == []
    )


def test_any_single_json_value_parses_as_document(files):
    expected_by_body = {
        "null": "null",
        " 1\n": "1",
        '"]"': '"]"',
        '{"a": 1, "A": []}': '{"A":[],"a":1}',
    }
    parsed_df = with_document(files({body: body for body in expected_by_body}), "body")
    assert (
        dict(rows(parsed_df.select("body", F.to_json("document")))) == expected_by_body
    )


def test_each_invalid_file_yields_one_error_row(files):
    invalid_files = {
        repr(body): body for body in (*MALFORMED_JSON, "{}", "null", '"[]"')
    }
    documents_df = explode_json_arrays(files(invalid_files))
    errors_df = documents_df.select("relative_path", "row_no", F.length("problem") > 0)
    assert_same_rows(errors_df, [(name, None, True) for name in invalid_files])


def test_array_elements_of_any_type_are_numbered_and_preserved(files):
    documents_df = explode_json_arrays(
        files({"a": '[{"k": null}, null, "x", "x"]', "none": "\n[ ]\n"})
    )
    assert_same_rows(
        documents_df.withColumn("document", F.to_json("document")),
        [
            ("a", 1, '{"k":null}', None),
            ("a", 2, "null", None),
            ("a", 3, '"x"', None),
            ("a", 4, '"x"', None),
            ("none", None, None, None),
        ],
    )


def test_invalid_utf8_is_rejected(land):
    stage = land({"latin1.json": '["é"]'.encode("latin-1")})
    errors_df = explode_json_arrays(stage.read()).select("problem")
    assert column(errors_df) == ["the file is not valid UTF-8"]


def test_collection_parsing_is_as_strict_as_document_parsing(files):
    valid = [
        '{"k": [1, {"k": []}]}',
        '{"k": "[1]"}',
        '{"k": {}}',
        "{}",
        "[1]",
        '"{}"',
        "null",
    ]
    malformed = ['{"k": [1], "k": [1]}', '{"k": [{"a": 1, "a": 1}]}']
    malformed += ['{"k": [], "b": {"a": 1, "a": 1}}']
    malformed += [
        '{"k": [1]} x',
        '{"k": [1],}',
        '{"k": [01]}',
        '{"k": [NaN]}',
        '{"k": [1]',
        *MALFORMED_JSON,
    ]
    parsed_df = with_collection(
        files({repr(body): body for body in valid + malformed}), "k"
    )
    valid_df = parsed_df.filter(F.col("document").isNotNull()).select(
        "body", F.array_size("elements")
    )
    assert dict(rows(valid_df)) == dict.fromkeys(valid) | {valid[0]: 2}
