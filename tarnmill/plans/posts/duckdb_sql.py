"""DuckDB SQL equivalents of the post queries, over views named after the input tables."""

from tarnmill.plans.duckdb_parts import json_array_files, stage_rows, valid_json_rows

TWEET_ID = """
    CASE WHEN regexp_full_match((post -> '$.id')::VARCHAR, '-?[0-9]+|"[0-9]+"')
    THEN try_cast(post ->> '$.id' AS BIGINT) END"""

POST_ARRAYS = json_array_files("posts")

POSTS = rf"""(
    SELECT post, received_at, post ->> '$.user.name' AS user_name,
           {TWEET_ID} AS tweet_id,
           try_cast(regexp_extract(post ->> '$.created_at', '^\d{{4}}-\d\d-\d\d') AS DATE)
           AS created_date
    FROM (SELECT try_cast(raw_status AS JSON) AS post, received_at
          FROM {valid_json_rows("raw_posts", "raw_status")}))"""

HASHTAG_USES = f"""(
    SELECT user_name, tweet_id, created_date, element ->> '$.text' AS hashtag_used
    FROM {POSTS}, unnest(json_extract(post, '$.entities.hashtags[*]')) t(element))"""

HASHTAGS_SQL = f"SELECT user_name, tweet_id, hashtag_used FROM {HASHTAG_USES}"

LINKS_SQL = f"""
    SELECT user_name, tweet_id, element ->> '$.display_url' AS url_used
    FROM {POSTS}, unnest(json_extract(post, '$.entities.urls[*]')) t(element)"""

LEADING_HASHTAGS_SQL = f"""
    SELECT tweet_id, created_date, post ->> '$.entities.hashtags[0].text' AS first_hashtag
    FROM {POSTS} WHERE first_hashtag IS NOT NULL"""

ENTITY_SUMMARIES_SQL = f"""
    SELECT tweet_id, received_at, nullif((post -> '$.entities')::VARCHAR, 'null') AS entities_json,
           CASE WHEN json_type(post, '$.entities.hashtags') = 'ARRAY'
                THEN json_array_length(post, '$.entities.hashtags')::BIGINT END AS hashtag_count,
           CASE WHEN json_type(post, '$.entities.urls') = 'ARRAY'
                THEN json_array_length(post, '$.entities.urls')::BIGINT END AS url_count
    FROM {POSTS}"""

HASHTAG_PAIRS_SQL = f"""
    WITH tagged AS (
        SELECT *, count(*) OVER (PARTITION BY hashtag_used) AS posts
        FROM (SELECT DISTINCT tweet_id, hashtag_used FROM {HASHTAG_USES}
              WHERE tweet_id IS NOT NULL AND hashtag_used IS NOT NULL))
    SELECT tag_a, tag_b, count(*) AS posts_together, posts_a, posts_b
    FROM tagged a(tweet_id, tag_a, posts_a) JOIN tagged b(tweet_id, tag_b, posts_b) USING (tweet_id)
    WHERE tag_a < tag_b GROUP BY ALL"""

# Exact counts to compare with the sketch's estimates.
EXACT_HASHTAG_USES_SQL = f"""
    SELECT hashtag_used, count(*) AS uses FROM {HASHTAG_USES}
    WHERE hashtag_used IS NOT NULL GROUP BY ALL"""

# Omits `problem` because the error message wording is unspecified.
ACCEPTED_FILES_SQL = f"""
    SELECT relative_path, posts IS NOT NULL AS accepted, coalesce(posts, 0)::BIGINT AS post_count
    FROM {stage_rows("posts")}
    LEFT JOIN (SELECT relative_path, try(json_array_length(body)) AS posts FROM {POST_ARRAYS})
         USING (relative_path)"""

FILE_HASHTAGS_SQL = f"""
    SELECT relative_path, post ->> '$.user.name' AS user_name, {TWEET_ID} AS tweet_id,
           element ->> '$.text' AS hashtag_used
    FROM {POST_ARRAYS}, unnest(try(json_extract(body, '$[*]'))) p(post),
         unnest(json_extract(post, '$.entities.hashtags[*]')) t(element)"""
