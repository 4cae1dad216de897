"""DuckDB reference SQL for the game event queries, run on views named after the input tables."""

from tarnmill.plans.duckdb_parts import json_array_files, stage_rows

IPV4_SQL = r"""
    CASE WHEN regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
          AND list_max(try_cast(split(ip_address, '.') AS BIGINT[])) <= 255
    THEN list_reduce(try_cast(split(ip_address, '.') AS BIGINT[]), lambda a, b: a * 256 + b) END"""

VALID_TIMEZONE_SQL = (
    "coalesce(timezone IN (SELECT name FROM pg_timezone_names()), false)"
)

HOUR_LOOKUP_SQL = """(
    SELECT hour, CASE
        WHEN hour <= 2 THEN 'Late at night' WHEN hour <= 5 THEN 'Toward morning'
        WHEN hour <= 8 THEN 'Early morning' WHEN hour <= 10 THEN 'Mid-morning'
        WHEN hour <= 12 THEN 'Late morning' WHEN hour <= 14 THEN 'Early afternoon'
        WHEN hour <= 16 THEN 'Mid-afternoon' WHEN hour <= 18 THEN 'Late afternoon'
        WHEN hour <= 20 THEN 'Early evening' ELSE 'Late evening' END AS tod_name
    FROM range(24) t(hour))"""

# In these templates, replace `<logs>` with a log relation and `<events>` with enriched events.
ENRICHMENT_SQL_TEMPLATE = f"""(
    SELECT log_file_name, log_file_row_id, load_ltz, ip_address, user_login AS gamer_name,
           user_event AS game_event_name, datetime_iso8601 AS game_event_utc, city, region, country,
           timezone AS gamer_ltz_name, game_event_ltz, strftime(game_event_ltz, '%a') AS dow_name,
           tod_name
    FROM (SELECT *, timezone(timezone, timezone('UTC', datetime_iso8601)) AS game_event_ltz
          FROM (SELECT *, {IPV4_SQL} AS ipv4 FROM <logs>)
          JOIN (SELECT * FROM ip_locations WHERE {VALID_TIMEZONE_SQL})
            ON ipv4 BETWEEN start_ip_int AND end_ip_int)
    JOIN {HOUR_LOOKUP_SQL} ON hour = hour(game_event_ltz))"""

SESSIONS_SQL_TEMPLATE = """(
    SELECT gamer_name, tod_name, game_event_ltz AS login,
           lead(game_event_ltz) OVER (PARTITION BY gamer_name ORDER BY game_event_ltz) AS logout,
           date_diff('minute', login, logout) AS minutes
    FROM <events>)"""

HEATMAP_SQL_TEMPLATE = f"""
    SELECT CASE WHEN minutes >= 40 THEN '> 40 mins' WHEN minutes < 10 THEN '< 10 mins'
                ELSE (minutes // 10) || '0 to ' || (minutes // 10) || '9 mins'
           END AS session_length,
           tod_name, count(*) AS sessions
    FROM {SESSIONS_SQL_TEMPLATE} WHERE logout IS NOT NULL GROUP BY ALL"""

EVENTS_SUBQUERY = ENRICHMENT_SQL_TEMPLATE.replace("<logs>", "game_logs")
SESSIONS_SUBQUERY = SESSIONS_SQL_TEMPLATE.replace("<events>", EVENTS_SUBQUERY)

LOG_ARRAYS_SUBQUERY = json_array_files("logs")

RAW_LOGS_SUBQUERY = rf"""(
    SELECT relative_path AS log_file_name, position AS log_file_row_id, last_modified AS load_ltz,
           element ->> '$.agent' AS agent, element ->> '$.ip_address' AS ip_address,
           element ->> '$.user_event' AS user_event, element ->> '$.user_login' AS user_login,
           try_cast(regexp_extract(
               element ->> '$.datetime_iso8601',
               '^(\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$', 1)
               AS TIMESTAMP) AS datetime_iso8601,
           element::VARCHAR AS raw_log
    FROM {LOG_ARRAYS_SUBQUERY},
         unnest(try(json_extract(body, '$[*]'))) WITH ORDINALITY t(element, position))"""

VALID_LOGS_SUBQUERY = f"""(
    SELECT * FROM {RAW_LOGS_SUBQUERY}
    WHERE coalesce(length(user_event), 0) <= 25
      AND greatest(length(log_file_name), length(user_login), length(ip_address)) <= 100)"""

ENRICHED_EVENTS_SQL = f"SELECT * EXCLUDE (log_file_name, log_file_row_id, load_ltz) FROM {EVENTS_SUBQUERY}"

RAW_LOGS_SQL = f"""
    SELECT * EXCLUDE (load_ltz), ip_address IS NOT NULL AS in_logs_view FROM {RAW_LOGS_SUBQUERY}"""

# Excludes `load_ltz` because it depends on when the job runs.
NEW_LOG_ROWS_SQL = f"""
    SELECT log_file_name, log_file_row_id, datetime_iso8601, user_event, user_login, ip_address
    FROM {VALID_LOGS_SUBQUERY} ANTI JOIN game_logs USING (log_file_name)"""

LANDED_HEATMAP_SQL = HEATMAP_SQL_TEMPLATE.replace(
    "<events>", ENRICHMENT_SQL_TEMPLATE.replace("<logs>", VALID_LOGS_SUBQUERY)
)

SESSION_HEATMAP_SQL = HEATMAP_SQL_TEMPLATE.replace("<events>", EVENTS_SUBQUERY)

SESSION_LENGTHS_SQL = f"""
    SELECT gamer_name, login, logout, coalesce(minutes, 0) AS game_session_length FROM {SESSIONS_SUBQUERY}"""

SESSION_QUANTILES_SQL = f"""
    SELECT tod_name, count(*) AS sessions, quantile_disc(minutes, 0.5) AS p50,
           quantile_disc(minutes, 0.9) AS p90, quantile_disc(minutes, 0.99) AS p99
    FROM {SESSIONS_SUBQUERY} WHERE logout IS NOT NULL GROUP BY ALL"""

PAIRED_SESSIONS_SQL = """
    SELECT user_login AS gamer_name, datetime_iso8601 AS login_utc,
           CASE WHEN lead(user_event) OVER visits = 'logout'
                THEN lead(datetime_iso8601) OVER visits END AS logout_utc,
           date_diff('minute', login_utc, logout_utc) AS session_minutes
    FROM (SELECT DISTINCT user_login, user_event, datetime_iso8601 FROM game_logs
          WHERE user_event IN ('login', 'logout')
            AND user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL)
    WINDOW visits AS (PARTITION BY user_login ORDER BY datetime_iso8601, user_event)
    QUALIFY user_event = 'login'"""

HOURLY_PEAKS_SQL = f"""
    WITH closed AS (SELECT * FROM ({PAIRED_SESSIONS_SQL}) WHERE logout_utc IS NOT NULL)
    SELECT date_trunc('hour', login_utc) AS hour_start, count(*) AS sessions_started,
           max(running) AS peak_sessions,
           first(login_utc ORDER BY running DESC, login_utc) AS peak_at
    FROM (SELECT login_utc,
                 (SELECT count(*) FROM closed other
                  WHERE other.login_utc <= own.login_utc AND own.login_utc < other.logout_utc)
                 AS running
          FROM closed own)
    GROUP BY ALL"""

ERASED_ROWS_SQL = f"""
    SELECT layer, event_date, count(*) AS rows_before,
           count(*) FILTER (erased) AS rows_deleted, rows_before - rows_deleted AS rows_after
    FROM (SELECT 'loaded' AS layer, datetime_iso8601::DATE AS event_date,
                 contains(user_login, 'qa_probe') AS erased FROM game_logs
          UNION ALL
          SELECT 'enriched', game_event_utc::DATE, gamer_name = 'qa_probe' FROM {EVENTS_SUBQUERY})
    GROUP BY layer, event_date"""

ERASED_DOCUMENTS_SQL = f"""
    SELECT 'raw' AS layer, datetime_iso8601::DATE AS event_date, count(*) AS rows_before,
           count(*) FILTER (contains(raw_log, 'qa_probe')) AS rows_deleted,
           rows_before - rows_deleted AS rows_after
    FROM {RAW_LOGS_SUBQUERY} GROUP BY event_date"""

LANDED_EVENT_COUNTS_SQL = f"""
    SELECT game_event_utc::DATE AS event_date, count(*) AS event_count,
           count(DISTINCT gamer_name) AS gamer_count
    FROM (SELECT DISTINCT gamer_name, game_event_utc, game_event_name
          FROM {ENRICHMENT_SQL_TEMPLATE.replace("<logs>", VALID_LOGS_SUBQUERY)})
    GROUP BY ALL"""

CANARY_ROW_SUBQUERY = """(
    SELECT 'canary' AS log_file_name, 1 AS log_file_row_id, TIMESTAMP '2025-01-01' AS load_ltz,
           load_ltz AS datetime_iso8601, 'fake event' AS user_event, 'fake user' AS user_login,
           '10.0.0.1' AS ip_address)"""

CANARY_COUNTS_SQL = f"""
    WITH events AS {EVENTS_SUBQUERY},
    counts AS (
        SELECT (SELECT count(*) FROM game_logs) AS logs, (SELECT count(*) FROM events) AS enriched,
               (SELECT count(*) FROM {ENRICHMENT_SQL_TEMPLATE.replace("<logs>", CANARY_ROW_SUBQUERY)}
                ANTI JOIN events USING (gamer_name, game_event_utc, game_event_name)) AS planted,
               (SELECT count(*) FROM game_logs WHERE user_login = 'fake user') AS fake_logs,
               (SELECT count(*) FROM events WHERE gamer_name = 'fake user') AS fake_events)
    SELECT unnest([1, 2, 3, 4]) AS step_no,
           unnest(['first_merge', 'rerun', 'canary', 'cleanup']) AS step_name,
           unnest([logs, logs, logs + 1, logs - fake_logs]) AS log_rows,
           unnest([enriched, enriched, enriched + planted, enriched - fake_events]) AS enriched_rows
    FROM counts"""

GAMER_CITIES_SQL = f"SELECT DISTINCT gamer_name, city FROM {EVENTS_SUBQUERY}"

TIME_OF_DAY_TALLY_SQL = f"""
    SELECT tod_name AS time_of_day, count(*) AS tally, hours
    FROM {EVENTS_SUBQUERY}
    JOIN (SELECT tod_name, string_agg(hour, ',' ORDER BY hour) AS hours FROM {HOUR_LOOKUP_SQL} GROUP BY ALL)
         USING (tod_name)
    GROUP BY ALL"""

GAMER_TIMELINES_SQL = f"""
    SELECT gamer_name, piece, count(*) AS event_count,
           string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S.%g'), ' / '
                      ORDER BY game_event_ltz) AS login_and_logout
    FROM (SELECT *, (row_number() OVER (PARTITION BY gamer_name ORDER BY game_event_ltz) + 999)
                    // 1000 AS piece
          FROM {EVENTS_SUBQUERY})
    GROUP BY ALL"""

# Exact counts for validating the sketch estimates.
EXACT_DAILY_GAMERS_SQL = """
    WITH visits AS (SELECT datetime_iso8601::DATE AS day, user_login FROM game_logs
                    WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL)
    SELECT day AS event_date, count(*) AS event_count, count(DISTINCT user_login) AS daily_gamers,
           (SELECT count(DISTINCT user_login) FROM visits week
            WHERE week.day BETWEEN visits.day - 6 AND visits.day) AS weekly_gamers
    FROM visits GROUP BY day"""

FOUND_GAMER_EVENTS_SQL = f"""
    SELECT user_login, user_event, datetime_iso8601, ip_address, {IPV4_SQL} AS ipv4
    FROM game_logs WHERE ip_address IS NOT NULL AND user_login ILIKE '%maro%'"""

TIMES_IN_ZONES_SQL = """
    SELECT utc_time, timezone('Africa/Nairobi', instant) AS nairobi_time,
           timezone('Pacific/Funafuti', instant) AS funafuti_time,
           timezone('Asia/Shanghai', instant) AS shanghai_time,
           timezone('America/Denver', instant) AS denver_time
    FROM (SELECT DISTINCT datetime_iso8601 AS utc_time, timezone('UTC', utc_time) AS instant
          FROM game_logs WHERE datetime_iso8601 IS NOT NULL)"""

LOCATED_ADDRESSES_SQL = f"""
    SELECT ip_address, ipv4, ipv4 // 65536 AS address_block,
           start_ip, end_ip, city, region, country, timezone
    FROM (SELECT DISTINCT ip_address, {IPV4_SQL} AS ipv4 FROM game_logs WHERE ip_address IS NOT NULL)
    LEFT JOIN ip_locations ON ipv4 BETWEEN start_ip_int AND end_ip_int"""

INGEST_STATUS_SQL = f"""
    SELECT coalesce(log_file_name, relative_path) AS log_file_name,
           CASE WHEN relative_path IS NULL THEN 'archived'
                WHEN game_logs.log_file_name IS NOT NULL THEN 'loaded'
                WHEN relative_path IN (SELECT relative_path FROM {LOG_ARRAYS_SUBQUERY}) THEN 'waiting'
                ELSE 'unreadable' END AS status,
           last_modified, count(load_ltz) AS loaded_rows, count(DISTINCT load_ltz) AS load_count,
           max(load_ltz) AS last_load
    FROM {stage_rows("logs")} FULL JOIN game_logs ON relative_path = log_file_name
    GROUP BY 1, 2, 3"""

LAYER_COUNTS_SQL = f"""
    WITH raw AS {RAW_LOGS_SUBQUERY}, enriched AS {ENRICHMENT_SQL_TEMPLATE.replace("<logs>", "raw")}
    SELECT *, raw_rows = expected_rows AS raw_ok, parsed_rows = expected_rows AS parsed_ok,
           enriched_rows <= expected_rows AS enriched_ok
    FROM (SELECT arrival_date, files, files * 10 AS expected_rows,
                 (SELECT count(*) FROM raw WHERE load_ltz::DATE = arrival_date) AS raw_rows,
                 (SELECT count(ip_address) FROM raw WHERE load_ltz::DATE = arrival_date)
                 AS parsed_rows,
                 (SELECT count(*) FROM enriched WHERE load_ltz::DATE = arrival_date)
                 AS enriched_rows
          FROM (SELECT last_modified::DATE AS arrival_date, count(*) AS files
                FROM {stage_rows("logs")} GROUP BY ALL))"""

DROP_REASONS_SQL = f"""
    WITH logs AS (SELECT *, {IPV4_SQL} AS ipv4 FROM game_logs),
    found AS (SELECT ipv4, bool_or({VALID_TIMEZONE_SQL}) AS zoned
              FROM logs JOIN ip_locations ON ipv4 BETWEEN start_ip_int AND end_ip_int GROUP BY ipv4)
    SELECT load_ltz::DATE AS load_date,
           CASE WHEN ip_address IS NULL THEN 'no_address' WHEN ipv4 IS NULL THEN 'bad_address'
                WHEN zoned IS NULL THEN 'no_range' WHEN NOT zoned THEN 'no_zone'
                WHEN datetime_iso8601 IS NULL THEN 'no_time' ELSE 'enriched' END AS outcome,
           count(*) AS log_rows
    FROM logs LEFT JOIN found USING (ipv4) GROUP BY ALL"""

FEED_DRIFT_SQL = f"""
    WITH objects AS (SELECT load_ltz::DATE AS arrival_date,
                            try_cast(raw_log::JSON AS MAP(VARCHAR, VARCHAR)) AS members
                     FROM {RAW_LOGS_SUBQUERY} WHERE json_type(raw_log) = 'OBJECT')
    SELECT arrival_date, json_key, count(*) AS documents,
           count(*) FILTER (map_contains(members, json_key)) AS with_key,
           count(members[json_key]) AS with_value
    FROM objects, (SELECT DISTINCT unnest(map_keys(members)) AS json_key FROM objects)
    GROUP BY ALL"""

DUPLICATE_KEYS_SQL = """
    SELECT user_login, datetime_iso8601, user_event, count(*) AS copies,
           count(DISTINCT log_file_name) AS files, count(DISTINCT ip_address) AS addresses,
           min(load_ltz) AS first_load, max(load_ltz) AS last_load
    FROM game_logs
    WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND user_event IS NOT NULL
    GROUP BY ALL HAVING copies > 1"""

LATE_ARRIVALS_SQL = """
    SELECT arrived::DATE AS load_date, count(*) AS event_count,
           count(*) FILTER (delay_us > 600e6) AS over_ten_minutes,
           count(*) FILTER (delay_us > 86400e6) AS over_one_day,
           min(datetime_iso8601) AS oldest_event,
           count(DISTINCT datetime_iso8601::DATE) AS event_dates
    FROM (SELECT datetime_iso8601, min(load_ltz) AS arrived,
                 epoch_us(arrived) - epoch_us(datetime_iso8601) AS delay_us
          FROM game_logs WHERE datetime_iso8601 IS NOT NULL
          GROUP BY user_login, user_event, datetime_iso8601)
    GROUP BY ALL"""

OVERLAPPING_RANGES_SQL = """
    WITH ranges AS (SELECT DISTINCT start_ip_int, end_ip_int FROM ip_locations
                    WHERE start_ip_int <= end_ip_int)
    SELECT *, least(first_end, second_end) - greatest(first_start, second_start) + 1
              AS shared_addresses,
           shared_addresses > least(first_end - first_start, second_end - second_start) AS nested
    FROM ranges a(first_start, first_end)
    JOIN ranges b(second_start, second_end)
      ON first_start <= second_end AND second_start <= first_end
    WHERE first_start < second_start OR (first_start = second_start AND first_end < second_end)"""

LOOKED_UP_ADDRESSES_SQL = """
    SELECT ip_address, ip_locations.* EXCLUDE (join_key)
    FROM (VALUES ('100.41.16.160', 1680412832), ('243.7.16.160', 4077326496)) t(ip_address, number)
    JOIN ip_locations ON number BETWEEN start_ip_int AND end_ip_int"""
