"""DuckDB SQL equivalents of the vehicle queries, over views named after the input tables."""

from tarnmill.plans.duckdb_parts import csv_lines, csv_table, stage_rows

LOOKUP_FIELDS = {
    "wmi_to_manuf": "wmi manuf_id# manuf_name country vehicle_type",
    "manuf_to_make": "manuf_id# make_name make_id#",
    "model_year": "model_year_code model_year_name",
    "manuf_plants": "make_id# plant_code plant_name",
    "make_model_vds": """make_id# model_id# model_name vds desc1 desc2 desc3 desc4 desc5
        body_style engine drive_type transmission mpg""",
}
LOOKUP_CTES = ", ".join(
    f"{name} AS {csv_table(f'{name}.csv', fields)}"
    for name, fields in LOOKUP_FIELDS.items()
)

VIN_CODE_EXPRS = "vin[1:3] AS wmi, vin[4:8] AS vds, vin[10:10] AS model_year_code, vin[11:11] AS plant_code"
ORIGIN_COLUMNS = "manuf_name, vehicle_type, make_name, plant_name, model_year"
TRIM_COLUMNS = (
    "desc1, desc2, desc3, desc4, desc5, engine, drive_type, transmission, mpg"
)

LOOKUP_CELLS_SQL = f"WITH {LOOKUP_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, row_no, '{column}' AS column_name, {column}::VARCHAR AS cell
        FROM {name}"""
    for name, fields in LOOKUP_FIELDS.items()
    for column in fields.replace("#", "").split()
)

DECODED_STOCK_SQL = f"""
    WITH {LOOKUP_CTES}
    SELECT vin, exterior, interior, {ORIGIN_COLUMNS}, model_name, {TRIM_COLUMNS}
    FROM (SELECT vin, exterior, interior, {VIN_CODE_EXPRS} FROM lot_stock)
    JOIN wmi_to_manuf USING (wmi)
    JOIN manuf_to_make USING (manuf_id)
    JOIN manuf_plants USING (make_id, plant_code)
    JOIN make_model_vds USING (make_id, vds)
    JOIN (SELECT model_year_code, model_year_name AS model_year FROM model_year)
         USING (model_year_code)"""

DECODINGS = f"(SELECT DISTINCT vin, {ORIGIN_COLUMNS}, {TRIM_COLUMNS} FROM ({DECODED_STOCK_SQL}))"

BACKFILLED_STOCK_SQL = f"""
    WITH clear AS (SELECT * FROM {DECODINGS} QUALIFY count(*) OVER (PARTITION BY vin) = 1)
    SELECT * FROM lot_stock
    WHERE manuf_name IS NOT NULL OR NOT EXISTS (SELECT 1 FROM clear WHERE clear.vin = lot_stock.vin)
    UNION ALL BY NAME
    SELECT exterior, interior, model_name, clear.*
    FROM lot_stock JOIN clear ON clear.vin = lot_stock.vin WHERE lot_stock.manuf_name IS NULL"""

UNDECODED_REASONS_SQL = f"""
    WITH {LOOKUP_CTES},
    makes AS (SELECT wmi, make_id FROM wmi_to_manuf JOIN manuf_to_make USING (manuf_id)),
    plants AS (SELECT wmi, plant_code FROM makes JOIN manuf_plants USING (make_id)),
    pending AS (SELECT vin, {VIN_CODE_EXPRS}, count(*) AS stock_rows FROM lot_stock
                WHERE manuf_name IS NULL AND vin IS NOT NULL GROUP BY ALL)
    SELECT vin, wmi, vds, model_year_code, plant_code,
           CASE WHEN NOT EXISTS (FROM wmi_to_manuf w WHERE w.wmi = pending.wmi) THEN 'maker'
                WHEN NOT EXISTS (FROM makes m WHERE m.wmi = pending.wmi) THEN 'make'
                WHEN NOT EXISTS (FROM plants p WHERE p.wmi = pending.wmi
                                 AND p.plant_code = pending.plant_code) THEN 'plant'
                WHEN NOT EXISTS (FROM model_year y
                                 WHERE y.model_year_code = pending.model_year_code) THEN 'year'
                WHEN decodings IS NULL THEN 'model' ELSE 'ambiguous' END AS reason,
           stock_rows
    FROM pending LEFT JOIN (SELECT vin, count(*) AS decodings FROM {DECODINGS} GROUP BY vin)
         USING (vin)
    WHERE decodings IS DISTINCT FROM 1"""

FILE_PREVIEWS_SQL = rf"""
    SELECT relative_path, row_number() OVER (PARTITION BY relative_path ORDER BY place) AS line_no,
           nullif(split_part(line, ',', 1), '') AS c1, nullif(split_part(line, ',', 2), '') AS c2,
           nullif(split_part(line, ',', 3), '') AS c3
    FROM {stage_rows("lots")},
         unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY t(line, place)
    WHERE line <> '' QUALIFY line_no <= 5"""

STOCK_RECORDS_SQL = f"""
    WITH lines AS {csv_lines(stage_rows("lots"))}
    SELECT relative_path, row_no, fields[list_position(names, 'vin')] AS vin,
           fields[list_position(names, 'exterior')] AS exterior,
           fields[list_position(names, 'interior')] AS interior
    FROM lines
    JOIN (SELECT relative_path, [lower(name) FOR name IN fields] AS names
          FROM lines WHERE row_no = 0) USING (relative_path)
    WHERE row_no > 0"""

UPSERTED_STOCK_SQL = f"""
    WITH latest AS (
        SELECT DISTINCT ON (vin) *
        FROM ({STOCK_RECORDS_SQL}) JOIN {stage_rows("lots")} USING (relative_path)
        WHERE vin IS NOT NULL ORDER BY vin, last_modified DESC, relative_path DESC, row_no DESC)
    SELECT vin, coalesce(latest.exterior, stock.exterior) AS exterior,
           coalesce(latest.interior, stock.interior) AS interior, manuf_name,
           CASE WHEN row_no IS NULL THEN 'untouched' WHEN in_stock THEN 'matched'
                ELSE 'inserted' END AS outcome
    FROM (SELECT *, true AS in_stock FROM lot_stock) stock FULL JOIN latest USING (vin)"""

FILE_PROFILES_SQL = f"""
    WITH lines AS {csv_lines(stage_rows("lots"))},
    headers AS (SELECT relative_path, len(fields) AS width, lower(unnest(fields)) AS name
                FROM lines WHERE row_no = 0),
    layouts AS (SELECT relative_path, width,
                       string_agg(DISTINCT name, ',' ORDER BY name) FILTER (column_name IS NULL)
                       AS ignored
                FROM headers LEFT JOIN (DESCRIBE lot_stock) ON name = column_name GROUP BY ALL)
    SELECT relative_path, count(*) AS records,
           count(*) FILTER (len(fields) < width) AS short_records,
           count(*) FILTER (len(fields) > width) AS long_records,
           coalesce(ignored, '') AS ignored_columns
    FROM lines JOIN layouts USING (relative_path) WHERE row_no > 0 GROUP BY ALL"""

STOCK_BY_MODEL_SQL = f"""
    SELECT make_name, model_name, model_year, count(DISTINCT vin) AS vehicles
    FROM ({DECODED_STOCK_SQL}) GROUP BY ALL"""
