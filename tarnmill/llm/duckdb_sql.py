"""Brute-force DuckDB reference queries for corpus results, over views named after the inputs."""

BENCHMARK_CONTAMINATION_SQL = r"""
    WITH items AS (
        SELECT row_number() OVER () AS item, *, least(len(words), 5) AS width
        FROM (SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words
              FROM benchmark)
        WHERE len(words) > 0),
    wanted AS (
        SELECT *, count(*) OVER (PARTITION BY item) AS n_item_shingles
        FROM (SELECT DISTINCT item, item_id,
                     unnest([words[n + 1:n + width] FOR n IN range(len(words) - width + 1)]) shingle
              FROM items)),
    held AS (
        SELECT DISTINCT doc_id,
               unnest([words[n + 1:n + width] FOR n IN range(len(words) - width + 1)]) AS shingle
        FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') words FROM documents),
             (SELECT DISTINCT width FROM items))
    SELECT doc_id, item_id, count(*) AS n_shared, n_item_shingles,
           count(*) / n_item_shingles AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item, item_id, n_item_shingles HAVING 5 * n_shared >= 4 * n_item_shingles"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id,
               regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    held AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id,
                     unnest([words[n + 1:n + 3] FOR n IN range(greatest(len(words) - 2, 1))])
                     AS shingle
              FROM worded WHERE len(words) > 0)),
    links AS (
        SELECT one.doc_id, other.doc_id AS partner
        FROM held one JOIN held other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS partner FROM documents
        UNION
        SELECT reached.doc_id, links.partner
        FROM reached JOIN links ON reached.partner = links.doc_id)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(partner) AS component_id,
           doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id)
    GROUP BY doc_id"""
