"""DuckDB SQL equivalents of the order queries, over views named after the input tables."""

VALID_ORDER_FORMS = """(
    SELECT DISTINCT * FROM order_forms
    WHERE form_kind = 'order' AND len(picks) BETWEEN 1 AND 5 AND list_count(picks) = len(picks))"""

LATEST_EDITS = """(
    SELECT DISTINCT ON (order_uid) * FROM order_forms WHERE form_kind = 'kitchen'
    ORDER BY order_uid, submitted_at DESC, form_id DESC)"""

FRUIT_OPTIONS_SQL = """
    SELECT file_name, try_cast(split_part(line, '%', 2) AS BIGINT) AS fruit_id,
           nullif(split_part(line, '%', 1), '') AS fruit_name, NULL::VARCHAR AS search_on
    FROM lookup_files, unnest(split(body, chr(10))[3:]) t(line)
    WHERE starts_with(file_name, 'fruit_') AND line <> ''
    QUALIFY bool_and(regexp_full_match(line, '[^%]{0,25}%[0-9]{0,18}'))
        OVER (PARTITION BY file_name)"""

PLACED_ORDERS_SQL = f"""
    SELECT (SELECT coalesce(max(order_uid), -1) FROM smoothie_orders)
           + 2 * row_number() OVER (ORDER BY submitted_at, form_id) AS order_uid,
           form_id, array_to_string([pick || ' ' FOR pick IN picks], '') AS ingredients,
           name_on_order, false AS order_filled, submitted_at AS order_ts
    FROM {VALID_ORDER_FORMS}
    WHERE length(ingredients) <= 200 AND coalesce(length(name_on_order), 0) <= 100"""

PENDING_ORDERS_SQL = """
    SELECT order_uid, ingredients, name_on_order, order_ts
    FROM smoothie_orders WHERE NOT order_filled"""

ORDER_STATUS = f"""(
    SELECT order_uid, if(form_id IS NULL, book.order_filled, edits.order_filled) AS order_filled,
           form_id AS last_form_id, submitted_at AS last_edit_at
    FROM smoothie_orders book LEFT JOIN {LATEST_EDITS} edits USING (order_uid))"""

FULFILLED_ORDERS_SQL = f"""
    SELECT order_uid, ingredients, name_on_order, status.order_filled, order_ts
    FROM smoothie_orders JOIN {ORDER_STATUS} status USING (order_uid)"""

FREQUENT_SETS_SQL = f"""
    WITH RECURSIVE
    picked AS (SELECT DISTINCT form_id, unnest(picks) AS fruit FROM {VALID_ORDER_FORMS}),
    subsets AS (SELECT form_id, [fruit] AS members FROM picked
                UNION ALL
                SELECT form_id, list_append(members, fruit)
                FROM subsets JOIN picked USING (form_id) WHERE fruit > members[-1])
    SELECT array_to_string(members, ' | ') AS fruits, len(members)::INTEGER AS set_size,
           count(*) AS baskets, count(*) / total AS support
    FROM subsets, (SELECT count(DISTINCT form_id) AS total FROM picked)
    GROUP BY members, total HAVING count(*) * 200 >= total"""
