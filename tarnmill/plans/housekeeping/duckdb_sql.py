"""DuckDB SQL equivalents of the housekeeping queries, run on views named after the inputs."""

FOLDER_SUMMARIES_SQL = """
    SELECT stage, regexp_replace(relative_path, '/?[^/]*$', '') AS folder, count(*) AS files,
           count(*) FILTER (size_bytes = 0) AS empty_files, sum(size_bytes)::BIGINT AS total_bytes,
           max(last_modified) AS newest,
           last(relative_path ORDER BY last_modified, relative_path) AS newest_file
    FROM stage_files GROUP BY ALL"""

TABLE_INVENTORY_SQL = """
    SELECT 'logs_backup' AS table_name, false AS table_exists,
           NULL::BIGINT AS row_count, NULL::INTEGER AS column_count""" + "".join(
    f"""
    UNION ALL
    SELECT '{table}', true, count(*), (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER
    FROM {table}"""
    for table in (
        "game_logs",
        "ip_locations",
        "lot_stock",
        "sweatsuits",
        "smoothie_orders",
    )
)
