"""DuckDB SQL fragments shared by the `duckdb_sql` modules of several packages."""


def valid_json_rows(relation: str, column: str) -> str:
    """Build a subquery for the rows where `column` is strictly valid JSON.

    DuckDB's own validation accepts trailing commas and other non-standard syntax.
    """
    return rf"""(
    SELECT * FROM {relation}
    WHERE json_valid({column})
      AND NOT regexp_matches(
          regexp_replace({column}, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
      AND (SELECT count(*) = count(DISTINCT (parent, key))
           FROM json_tree(CASE WHEN json_valid({column}) THEN {column} END)))"""


def stage_rows(stage: str) -> str:
    return f"(SELECT * FROM stage_files WHERE stage = '{stage}')"


def json_array_files(stage: str) -> str:
    valid_files = valid_json_rows(stage_rows(stage), "body")
    return rf"(SELECT * FROM {valid_files} WHERE regexp_matches(body, '^\s*\['))"


def lookup_rows(file_name: str) -> str:
    return f"(SELECT file_name AS relative_path, body FROM lookup_files WHERE file_name = '{file_name}')"


def csv_lines(files: str) -> str:
    """Build a subquery that parses each CSV line into `fields`. The header has `row_no` 0."""
    return rf"""(
    SELECT relative_path,
           row_number() OVER (PARTITION BY relative_path ORDER BY line_no) - 1 AS row_no,
           [nullif(CASE WHEN trim(piece) LIKE '"%"' THEN replace(trim(piece)[2:-2], '""', '"')
                        ELSE trim(piece) END, '')
            FOR piece IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)]
           AS fields
    FROM {files}, unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY t(line, line_no)
    WHERE line <> '' OR line_no = 1)"""


def csv_table(file_name: str, columns: str) -> str:
    """Build a subquery that reads a CSV lookup file.

    `columns` is a space-separated list of names; a `#` suffix marks an integer column.
    """
    fields = [
        (
            f"try_cast(regexp_extract(fields[{index}], '^[+-]?[0-9]+$') AS BIGINT) AS {column[:-1]}"
            if column.endswith("#")
            else f"fields[{index}] AS {column}"
        )
        for index, column in enumerate(columns.split(), start=1)
    ]
    lines = csv_lines(lookup_rows(file_name))
    return f"(SELECT row_no, {', '.join(fields)} FROM {lines} WHERE row_no > 0)"


def is_valid_coordinate(lng: str, lat: str) -> str:
    return f"coalesce({lng} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90, false)"


def round_degrees(value: str) -> str:
    """Build SQL that rounds a double to 8 decimal places via its shortest string representation."""
    return f"try_cast(({value})::VARCHAR AS DECIMAL(11, 8))"


def haversine_metres(lng1: str, lat1: str, lng2: str, lat2: str) -> str:
    return f"""2 * 6371008.8 * asin(sqrt(
        pow(sin(radians({lat2}::DOUBLE - {lat1}::DOUBLE) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
          * pow(sin(radians({lng2}::DOUBLE - {lng1}::DOUBLE) / 2), 2)))"""


def metres_from_cafe(lng: str, lat: str) -> str:
    distance = haversine_metres("(-104.97300245114094)", "39.76471253574085", lng, lat)
    return f"CASE WHEN {is_valid_coordinate(lng, lat)} THEN {distance} END"
