"""Check that each view registered by a query is readable via SQL and matches the query result."""

import pytest

from tarnmill.cli import discover_queries
from tests.support import assert_same_rows, rows

# (query, view, select list applied to both, filter for the result rows expected in the view)
VIEWS = [
    (
        "load_raw_logs",
        "logs",
        "log_file_name, log_file_row_id, user_login",
        "in_logs_view",
    ),
    ("nearest_competitors", "competition", "place_id, name", "true"),
    ("type_trail_points", "typed_trail_points", "*", "true"),
    (
        "export_trail_point_table",
        "exported_trail_points",
        "point_id, user_name",
        "true",
    ),
    ("load_geojson_trails", "geojson_trails", "*", "true"),
    ("trails_and_boundaries", "trails_and_boundaries", "*", "true"),
    ("external_point_documents", "point_documents", "file_name, row_no", "true"),
    ("hashtags_normalized", "hashtags_normalized", "*", "true"),
    ("urls_normalized", "urls_normalized", "*", "true"),
    ("product_catalog", "product_catalog", "*", "true"),
    ("product_catalog", "product_list", "DISTINCT file_name, price", "true"),
    ("website_catalog", "website_catalog", "*", "true"),
    ("countries_with_regions", "countries_with_regions", "*", "true"),
    (
        "country_currencies",
        "country_currency_codes",
        "DISTINCT cty_code, cur_code",
        "true",
    ),
    ("mailing_area_codes", "mailing_area", "*", "true"),
    ("load_sweatband_files", "sweatsuit_sizes", "count(*)", "file_name = 'sizes.txt'"),
    (
        "load_sweatband_files",
        "sweatband_lines",
        "count(*)",
        "file_name = 'band_lines.txt'",
    ),
    (
        "load_sweatband_files",
        "sweatband_coordination",
        "count(*)",
        "file_name LIKE 'band_coord%'",
    ),
]


@pytest.mark.parametrize(
    "query, view, columns, condition", VIEWS, ids=[row[1] for row in VIEWS]
)
def test_sql_view_matches_query_result(spark, sf_dir, query, view, columns, condition):
    spark.catalog.dropTempView(view)
    result_df = discover_queries()[query](spark, sf_dir)
    expected = rows(
        spark.sql(
            f"SELECT {columns} FROM {{result}} WHERE {condition}", result=result_df
        )
    )
    assert expected
    assert_same_rows(spark.sql(f"SELECT {columns} FROM {view}"), expected)
