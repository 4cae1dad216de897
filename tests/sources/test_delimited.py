import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnmill.sources import delimited
from tarnmill.sources.delimited import CSV_FORMAT, TextFile, TextFormat
from tarnmill.sources.table import TableLayout, Table
from tests.support import assert_same_rows, column, rows


def fields(files, body, text_format):
    return column(delimited.split_records(files({"f": body}), text_format), "fields")


@pytest.mark.parametrize(
    "text_format, body, expected",
    [
        (
            CSV_FORMAT,
            'h\r\n a , "b, ""c""" ,\r\n\r\n"",x"y',
            [["a", 'b, "c"', None], [None, 'x"y']],
        ),
        (CSV_FORMAT, "only a header", []),
        (CSV_FORMAT, None, []),
        (delimited.DEFAULT_FORMAT, ' a ,"b,c"\r\n', [[" a ", '"b', 'c"']]),
        (TextFormat("%", header_lines=2), "title\n\na%1\r\n", [["a", "1\r"]]),
        (TextFormat("=", "^"), "a=1^^b^", [["a", "1"], ["b"]]),
        (TextFormat(None, ";", trimmed=True), " a|b ;\r\nc", [["a|b"], ["\r\nc"]]),
        (TextFormat("|", "\r", quoted=True), '"a|b"| c \r', [["a|b", " c "]]),
    ],
)
def test_split_records_honors_format_options(files, text_format, body, expected):
    assert fields(files, body, text_format) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("a,\"\\'é\t", min_size=1), min_size=1, max_size=5), max_size=30
    )
)
def test_csv_writer_output_round_trips(files, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["header"], *records])
    assert fields(files, buffer.getvalue(), CSV_FORMAT) == records


def test_select_by_header_resolves_columns_per_file(files):
    bodies = {"a": 'B, "A" ,a,other\n1,2,3,4,5\n6', "b": "a\n7,8"}
    assert_same_rows(
        delimited.select_by_header(
            delimited.split_records(files(bodies), CSV_FORMAT), ["a", "b"]
        ),
        [("a", 1, "2", "1"), ("a", 2, None, "6"), ("b", 1, "7", None)],
    )


def test_failed_casts_become_null_and_are_reported(files):
    file = TextFile("wanted.xls", CSV_FORMAT, "id bigint, code string")
    checked_df = file.read_checked(
        files({"wanted.xls": "h\n01,01\nn/a", "other": "h\n5,5"})
    )
    expected = [(1, 1, "01", []), (2, None, None, [("id", "n/a")])]
    assert rows(checked_df.drop("relative_path")) == expected


@pytest.mark.parametrize(
    "text_format",
    [CSV_FORMAT, TextFormat(",", header_lines=2), TextFormat(",", "\r\n")],
)
@pytest.mark.parametrize("split_bytes", [3, 1500, 10**9])
def test_records_are_independent_of_split_size(land, files, text_format, split_bytes):
    lines = "".join(f'{n},"é,{n}"\r\n' + "\n" * (n % 3) for n in range(300))
    bodies = {
        "a.csv": f"\ufeffN,V\n{lines}",
        "b b/+.csv": f"V,N\n{lines}x",
        "_c.csv": f"\n{lines}",
    }
    bodies |= {"small": "n\n1\n2", "empty": "", "d.csv.gz": "\ufeffV\n" + lines * 40}
    # Synthetic corrupt files that start with valid data.
    compressed = gzip.compress(bodies["d.csv.gz"].encode())
    corrupt_files = {
        "cut.csv.gz": compressed[:-9],
        "latin.csv": lines.encode() + b"\xe9",
    }
    stage = land({**bodies, "d.csv.gz": compressed, **corrupt_files})

    records_df = delimited.read_records(stage, text_format, split_bytes=split_bytes)
    expected = [
        (*row, None)
        for row in rows(delimited.split_records(files(bodies), text_format))
    ]
    expected += [
        ("cut.csv.gz", None, None, None, "the archive is damaged"),
        ("latin.csv", None, None, None, "the file is not valid UTF-8"),
    ]
    assert_same_rows(records_df, expected)


def test_read_records_reads_only_listed_files(land):
    stage = land({"new/a": "h\n1", "old/b": "h\n2"})
    new_files_df = stage.list().filter(F.col("relative_path").startswith("new/"))
    assert column(delimited.read_records(stage, CSV_FORMAT, new_files_df)) == ["new/a"]


@pytest.mark.parametrize(
    "content, complaint",
    [(b"h\nFig\nLime", "longer than 3"), (b"h\n\xe9", "not valid UTF-8")],
)
def test_copy_into_aborts_on_length_violation_or_corrupt_file(
    spark, land, tmp_path, content, complaint
):
    table = Table.declare(
        spark, str(tmp_path / "table"), TableLayout("name varchar(3)")
    )
    with pytest.raises(Exception, match=complaint):
        delimited.copy_into(
            table, delimited.read_records(land({"list.csv": content}), CSV_FORMAT)
        )
    assert table.is_blank()


def test_copy_into_casts_fields_and_aborts_on_cast_failure(spark, files, tmp_path):
    def parse_records(body):
        return delimited.split_records(files({"list.csv": body}), CSV_FORMAT)

    layout = TableLayout("id int, name string, ripe boolean", defaults={"ripe": "true"})
    table = Table.declare(spark, str(tmp_path), layout)
    delimited.copy_into(table, parse_records("h\nFig,1"), ["name", "id"])
    delimited.copy_into(table, parse_records("RIPE,Id\nfalse,"), by_name=True)
    with pytest.raises(Exception, match="list.csv, record 2: unfit id"):
        delimited.copy_into(table, parse_records("h\n3,Lime\nfour,Plum"))
    assert_same_rows(table.read(), [(1, "Fig", True), (None, None, False)])
