"""DuckDB SQL equivalents of the shop queries, over views named after the input tables."""

from tarnmill.plans.duckdb_parts import csv_table, stage_rows

PICTURES = stage_rows("images")

PRODUCT_FILE_RECORDS_SQL = """
    SELECT file_name, nullif(fields[1], '') AS field_1, nullif(fields[2], '') AS field_2,
           nullif(fields[3], '') AS field_3
    FROM (SELECT file_name,
                 CASE file_name
                     WHEN 'sizes.txt' THEN [trim(replace(record, e'\\r\\n', ''))]
                     WHEN 'band_lines.txt' THEN [
                         trim(replace(split_part(record, '|', 1), e'\\r\\n', '')),
                         trim(split_part(record, '|', 2)), trim(split_part(record, '|', 3))]
                     WHEN 'band_coordination.txt' THEN split(record, '=')[1:2]
                 END AS fields
          FROM lookup_files,
               unnest(split(body, if(file_name = 'band_coordination.txt', '^', ';'))) t(record))
    WHERE coalesce(field_1, field_2, field_3) IS NOT NULL"""

PRODUCT_NAME = r"""array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
        replace(replace(relative_path, '_', ' '), '.png', ''), '[\pL\pN]+|[^\pL\pN]+')], '')"""

PRODUCT_CATALOG_SQL = f"""
    SELECT {PRODUCT_NAME} AS product_name, sweatsuits.file_name, color_or_style, price, file_url,
           field_1 AS sizes_available
    FROM sweatsuits
    JOIN {PICTURES} ON relative_path = file_name
    JOIN ({PRODUCT_FILE_RECORDS_SQL}) sizes ON sizes.file_name = 'sizes.txt'"""

WEBSITE_CATALOG_SQL = f"""
    WITH records AS ({PRODUCT_FILE_RECORDS_SQL}),
    products AS (SELECT color_or_style, price, file_name, file_url,
                        array_to_string(list_sort(list(sizes_available)), ' | ') AS size_list
                 FROM ({PRODUCT_CATALOG_SQL}) GROUP BY ALL)
    SELECT products.*,
           'Consider: ' || ifnull(bands.field_2 || ' & ' || bands.field_3,
                                  'White, Black or Grey Sweat Accessories') AS upsell_product_desc
    FROM products
    LEFT JOIN {csv_table("upsell_mapping.csv", "style code")} ON style = color_or_style
    LEFT JOIN records sets ON sets.file_name = 'band_coordination.txt' AND sets.field_1 = code
    LEFT JOIN records bands
           ON bands.file_name = 'band_lines.txt' AND bands.field_1 = sets.field_1"""

PRODUCT_CARDS_SQL = f"""
    SELECT DISTINCT color_or_style, file_name,
           printf('Our warm, comfortable, %s sweatsuit!', color_or_style) AS caption,
           printf('$%.2f', price) AS price_label, size_list, upsell_product_desc, file_url
    FROM ({WEBSITE_CATALOG_SQL}) WHERE color_or_style IS NOT NULL"""

PICTURE_GAPS_SQL = f"""
    SELECT coalesce(file_name, relative_path) AS file_name,
           CASE WHEN relative_path IS NULL THEN 'no_picture'
                WHEN products.file_name IS NULL THEN 'no_product'
                WHEN size_bytes = 0 THEN 'empty_picture' END AS problem,
           count(products.file_name) AS product_rows
    FROM (SELECT * FROM sweatsuits WHERE file_name IS NOT NULL) products
    FULL JOIN {PICTURES} ON relative_path = file_name
    WHERE problem IS NOT NULL GROUP BY 1, 2"""

EXPIRING_LINKS_SQL = f"""
    SELECT relative_path,
           concat('https://files.example/images/', replace(url_encode(relative_path), '%2F', '/'),
                  '?expires=', epoch(TIMESTAMP '2024-04-15 01:00:00')::BIGINT) AS link,
           TIMESTAMP '2024-04-15 01:00:00' AS expires_at
    FROM {PICTURES}"""
