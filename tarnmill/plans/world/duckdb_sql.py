"""DuckDB SQL equivalents of the country and weather queries, run against the input views."""

from tarnmill.plans.duckdb_parts import csv_table, lookup_rows

COUNTRIES_WITH_REGIONS_SQL = rf"""
    SELECT fields[1] AS iso_country_name, fields[2] AS country_name_official,
           fields[4] AS alpha_code_2digit, r_name AS region
    FROM (SELECT [nullif(if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece), '')
                  FOR piece IN regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)]
                 AS fields
          FROM {lookup_rows("countries.csv")}, unnest(split(body, chr(13))[2:]) t(line)
          WHERE line <> '')
    LEFT JOIN (nation JOIN region ON n_regionkey = r_regionkey) ON n_name = upper(fields[1])"""

COUNTRY_CURRENCIES_SQL = f"""
    SELECT cty_code, cur_code, symbol AS currency_symbol, digits AS currency_digital_code,
           full_name AS currency_digital_name
    FROM {csv_table("country_currencies.xls", "cty_code number country currency cur_code")}
    LEFT JOIN {csv_table("currencies.xls", "id cur_code symbol digits full_name")}
         USING (cur_code)"""

MAILING_AREA_SQL = """
    SELECT DISTINCT postal_code FROM weather_days
    WHERE country = 'US' AND left(postal_code, 3) IN ('401', '404')"""

HISTORY_LENGTHS_SQL = """
    SELECT postal_code, country, count(*) AS history_rows,
           count(*) FILTER (year(date_valid_std) = 2023) AS rows_in_year,
           count(DISTINCT date_valid_std) FILTER (year(date_valid_std) = 2023) AS days_in_year
    FROM weather_days WHERE postal_code IS NOT NULL AND country IS NOT NULL GROUP BY ALL"""

MONTHLY_CAFE_WEATHER_SQL = """
    SELECT postal_code, date_trunc('month', date_valid_std)::DATE AS month_start, cafes,
           count(*) AS days_reported, count(*) FILTER (rain > 0) AS wet_days,
           min(temperature) AS low_temp_f, max(temperature) AS high_temp_f
    FROM (SELECT postal_code, date_valid_std,
                 max(avg_temp_f) FILTER (NOT isnan(avg_temp_f)) AS temperature,
                 max(precip_in) FILTER (NOT isnan(precip_in)) AS rain
          FROM weather_days WHERE country = 'US' AND date_valid_std IS NOT NULL GROUP BY ALL)
    JOIN (SELECT addr_postcode AS postal_code, count(*) AS cafes
          FROM places WHERE amenity = 'cafe' GROUP BY ALL) USING (postal_code)
    GROUP BY ALL"""
