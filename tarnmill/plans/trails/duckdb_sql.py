"""DuckDB SQL equivalents of the trail queries, over views named after the input tables."""

from tarnmill.plans.duckdb_parts import (
    round_degrees,
    haversine_metres,
    metres_from_cafe,
    is_valid_coordinate,
    stage_rows,
    valid_json_rows,
)

TYPED_POINTS_SQL = f"""
    SELECT sequence_1 AS point_id, trail_name, {round_degrees("latitude")} AS lng,
           {round_degrees("longitude")} AS lat, concat_ws(' ', lng, lat) AS coord_pair,
           concat('POINT(', coord_pair, ')') AS trail_point
    FROM trail_points
    WHERE trail_name IS NOT NULL AND sequence_1 IS NOT NULL
      AND {is_valid_coordinate("latitude", "longitude")}"""

SEGMENTS = f"""(
    SELECT *, coalesce({haversine_metres("last_lng", "last_lat", "lng", "lat")}, 0) AS step
    FROM (SELECT *, row_number() OVER walk AS place, lag(lng) OVER walk AS last_lng,
                 lag(lat) OVER walk AS last_lat
          FROM ({TYPED_POINTS_SQL})
          WINDOW walk AS (PARTITION BY trail_name ORDER BY point_id, lng, lat)))"""

WKT_LINES_SQL = f"""
    SELECT trail_name, count(*) AS point_count,
           concat('LINESTRING(', string_agg(coord_pair, ',' ORDER BY place), ')') AS linestring,
           sum(step) AS trail_length
    FROM {SEGMENTS} GROUP BY ALL"""

GEOJSON_LINES_SQL = f"""
    SELECT trail_name AS feature_name,
           printf('{{"coordinates":[[%s]],"type":"LineString"}}',
                  string_agg(concat_ws(',', lng, lat), '],[' ORDER BY place)) AS geometry,
           sum(step) AS trail_length
    FROM {SEGMENTS} GROUP BY ALL"""

POINT_DISTANCES = f"""(
    SELECT * EXCLUDE (trail_point), {metres_from_cafe("lng", "lat")} AS distance_to_cafe
    FROM ({TYPED_POINTS_SQL}))"""

CLOSEST_POINTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY distance_to_cafe, trail_name, point_id, lng, lat))::INTEGER
           AS nearness,
           trail_name, point_id, concat('POINT(', coord_pair, ')') AS trail_point, distance_to_cafe
    FROM (SELECT DISTINCT * FROM {POINT_DISTANCES}) QUALIFY nearness <= 100"""

EXPORTED_POINTS_SQL = f"""
    SELECT point_id, trail_name, coord_pair, distance_to_cafe,
           if(point_id = 1, 'I am amazing', 'exporter') AS user_name
    FROM {POINT_DISTANCES}"""

NETWORKS_SQL = f"""
    WITH RECURSIVE
    spots AS (SELECT DISTINCT trail_name, lng, lat FROM ({TYPED_POINTS_SQL})),
    meetings AS (SELECT DISTINCT a.trail_name AS one, b.trail_name AS other
                 FROM spots a JOIN spots b USING (lng, lat)),
    reach AS (SELECT one, other FROM meetings
              UNION
              SELECT reach.one, meetings.other
              FROM reach JOIN meetings ON reach.other = meetings.one)
    SELECT one AS trail_name, min(other) AS network_name, count(*) AS network_trails
    FROM reach GROUP BY ALL"""

# Expressions on `line`, a list of [lng, lat] lists.
IS_VALID_LINE = f"len(line) >= 2 AND list_bool_and([{is_valid_coordinate('p[1]', 'p[2]')} FOR p IN line])"
LINE_LENGTH = f"""list_sum([{haversine_metres("line[i][1]", "line[i][2]", "line[i + 1][1]", "line[i + 1][2]")}
    FOR i IN range(1, len(line))])"""
LINE_BOUNDS = f"""
    {round_degrees("list_min([p[1] FOR p IN line])")} AS min_lng,
    {round_degrees("list_max([p[1] FOR p IN line])")} AS max_lng,
    {round_degrees("list_min([p[2] FOR p IN line])")} AS min_lat,
    {round_degrees("list_max([p[2] FOR p IN line])")} AS max_lat"""

GEOJSON_FILES = valid_json_rows(stage_rows("trails"), "body")

FEATURE_LINES = f"""(
    SELECT relative_path, feature_no, feature ->> '$.properties.Name' AS feature_name,
           [[try_cast((p -> '$[0]')::VARCHAR AS DOUBLE), try_cast((p -> '$[1]')::VARCHAR AS DOUBLE)]
            FOR p IN json_extract(feature, '$.geometry.coordinates[*]')] AS line
    FROM {GEOJSON_FILES},
         unnest(try(json_extract(body, '$.features[*]'))) WITH ORDINALITY t(feature, feature_no)
    WHERE (feature ->> '$.geometry.type') = 'LineString' AND {IS_VALID_LINE})"""

FIRST_FEATURES_SQL = f"""
    SELECT relative_path, body ->> '$.features[0].properties.Name' AS feature_name,
           body ->> '$.features[0].geometry.type' AS geometry_type,
           body ->> '$.crs.properties.name' AS specs,
           nullif((body -> '$.features[0].geometry')::VARCHAR, 'null') AS geometry,
           nullif((body -> '$.features[0].properties')::VARCHAR, 'null') AS feature_properties,
           len(line) AS point_count, {LINE_LENGTH} AS trail_length
    FROM {GEOJSON_FILES}
    LEFT JOIN (SELECT relative_path, line FROM {FEATURE_LINES} WHERE feature_no = 1)
         USING (relative_path)"""

FEATURE_POINTS_SQL = f"""
    SELECT relative_path, feature_no, point_no, feature_name,
           {round_degrees("point[1]")} AS lng, {round_degrees("point[2]")} AS lat
    FROM {FEATURE_LINES}, unnest(line) WITH ORDINALITY t(point, point_no)"""

WKT_ROUTES_SQL = rf"""
    WITH parsed AS (
        SELECT relative_path,
               [try_cast(regexp_extract_all(p, '[-+.0-9]+') AS DOUBLE[]) FOR p IN split(body, ',')]
               AS line
        FROM {stage_rows("routes")}
        WHERE regexp_full_match(regexp_replace(body, '[-+]?(\d+\.?\d*|\.\d+)', '0', 'g'),
                                '(?i)\s*linestring\s*\(\s*0\s+0\s*(,\s*0\s+0\s*)+\)\s*'))
    SELECT relative_path, line IS NOT NULL AS is_valid, len(line) AS point_count,
           {LINE_LENGTH} AS route_length, {LINE_BOUNDS}
    FROM {stage_rows("routes")}
    LEFT JOIN (SELECT * FROM parsed WHERE {IS_VALID_LINE}) USING (relative_path)"""

ALL_TRAILS_SQL = f"""
    SELECT 'points' AS trail_source, trail_name AS source_key, trail_name AS feature_name,
           min(lng) AS min_eastwest, max(lng) AS max_eastwest,
           min(lat) AS min_northsouth, max(lat) AS max_northsouth, sum(step) AS trail_length
    FROM {SEGMENTS} GROUP BY trail_name
    UNION ALL
    SELECT 'geojson', relative_path, feature_name, {LINE_BOUNDS}, {LINE_LENGTH}
    FROM {FEATURE_LINES} WHERE feature_no = 1"""

BOUNDING_BOX_SQL = f"""
    SELECT w AS western_edge, e AS eastern_edge, s AS southern_edge, n AS northern_edge,
           format('POLYGON(({{0}} {{3}},{{1}} {{3}},{{1}} {{2}},{{0}} {{2}},{{0}} {{3}}))',
                  w::VARCHAR, e::VARCHAR, s::VARCHAR, n::VARCHAR) AS polygon
    FROM (SELECT min(min_eastwest) AS w, max(max_eastwest) AS e,
                 min(min_northsouth) AS s, max(max_northsouth) AS n
          FROM ({ALL_TRAILS_SQL}))"""
