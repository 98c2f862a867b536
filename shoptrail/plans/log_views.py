"""Shared CTEs for the ``*_SQL`` reference queries in this package.

``ACTION_VIEWS`` starts a WITH clause over the typed action table. ``LINE_VIEWS`` defines the same
CTEs over the valid lines of the raw log.
"""

POPULARITY_ORDER = "click_count DESC, order_count DESC, pay_count DESC"
COUNT_AGGREGATES = """count(*) FILTER (action_type = 'click') AS click_count,
    count(*) FILTER (action_type = 'order') AS order_count,
    count(*) FILTER (action_type = 'pay') AS pay_count"""
SESSION_WINDOW = "(PARTITION BY session_id ORDER BY action_time, action_seq)"
IS_PATH_STEP = "concat(from_page, '>', to_page) IN ('1>2', '2>3', '3>4', '4>5', '5>6')"

_VIEWS = f"""
typed AS (
    SELECT *,
        CASE WHEN click_category_id <> -1 THEN 'click'
             WHEN order_category_ids <> 'null' THEN 'order'
             WHEN pay_category_ids <> 'null' THEN 'pay' END AS action_type,
        CASE WHEN strftime(try_cast(action_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = action_time
                  AND length(action_time) = 19
             THEN try_cast(action_time AS TIMESTAMP) END AS acted_at,
        CASE WHEN search_keyword <> 'null'
             THEN nullif(lower(trim(regexp_replace(search_keyword, ' +', ' ', 'g'), ' ')), '')
             END AS term
    FROM actions
),
timed AS (SELECT * FROM typed WHERE acted_at IS NOT NULL),
originals AS (
    SELECT min(action_seq) FROM actions
    GROUP BY action_date, user_id, session_id, page_id, action_time, city_id,
        coalesce(search_keyword, 'null'),
        coalesce(click_category_id, -1), coalesce(click_product_id, -1),
        coalesce(order_category_ids, 'null'), coalesce(order_product_ids, 'null'),
        coalesce(pay_category_ids, 'null'), coalesce(pay_product_ids, 'null')
),
clicks AS (
    SELECT *, click_category_id::VARCHAR AS category_id FROM typed WHERE action_type = 'click'
),
product_clicks AS (
    SELECT *, click_product_id AS product_id FROM typed WHERE click_product_id <> -1
),
lists AS (
    SELECT *,
        CASE action_type WHEN 'click' THEN click_category_id::VARCHAR
            WHEN 'order' THEN order_category_ids WHEN 'pay' THEN pay_category_ids END AS ids,
        string_split(rtrim(ids, ','), ',') AS category_tokens,
        string_split(CASE action_type WHEN 'order' THEN order_product_ids
            WHEN 'pay' THEN pay_product_ids END, ',') AS product_tokens
    FROM typed
),
mentions AS (
    SELECT *, unnest(category_tokens) AS category_id,
        generate_subscripts(category_tokens, 1) AS item_no
    FROM lists WHERE NOT regexp_full_match(ids, ',+')
),
purchases AS (
    SELECT *, try_cast(token AS BIGINT) AS product_id
    FROM (SELECT *, unnest(product_tokens) AS token FROM lists)
    WHERE regexp_full_match(token, '[0-9]{{1,18}}')
),
league AS (
    SELECT *, row_number() OVER (ORDER BY {POPULARITY_ORDER}, category_id) AS category_rank
    FROM (SELECT category_id, {COUNT_AGGREGATES} FROM mentions GROUP BY ALL)
),
session_ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY category_id ORDER BY click_count DESC, session_id) AS session_rank
    FROM (SELECT category_id, session_id, count(*) AS click_count FROM clicks GROUP BY ALL)
),
moves AS (
    SELECT *, page_id AS from_page, lead(page_id) OVER {SESSION_WINDOW} AS to_page,
        row_number() OVER {SESSION_WINDOW} AS place
    FROM typed
),
rates AS (
    SELECT from_page, to_page, hop_count, view_count, hop_count / view_count AS conversion_rate
    FROM (SELECT from_page, to_page, count(*) AS hop_count FROM moves GROUP BY ALL)
    JOIN (SELECT from_page, count(*) AS view_count FROM moves GROUP BY ALL) USING (from_page)
    WHERE to_page IS NOT NULL
)"""

ACTION_VIEWS = f"WITH RECURSIVE actions AS (SELECT * FROM visit_actions), {_VIEWS}"

LINE_VIEWS = f"""
WITH RECURSIVE checked_lines AS (
    SELECT *, string_split(line_text, chr(9)) AS fields,
        list_filter([2, 4, 7, 8, 13], lambda i: try_cast(fields[i] AS BIGINT) IS NULL
            OR NOT regexp_full_match(fields[i], '[+-]?[0-9]+'))[1] AS bad_place
    FROM action_lines
),
parsed AS (
    SELECT file_name, line_no,
        fields[1] AS action_date, try_cast(fields[2] AS BIGINT) AS user_id,
        fields[3] AS session_id, try_cast(fields[4] AS BIGINT) AS page_id,
        fields[5] AS action_time, fields[6] AS search_keyword,
        try_cast(fields[7] AS BIGINT) AS click_category_id,
        try_cast(fields[8] AS BIGINT) AS click_product_id,
        fields[9] AS order_category_ids, fields[10] AS order_product_ids,
        fields[11] AS pay_category_ids, fields[12] AS pay_product_ids,
        try_cast(fields[13] AS BIGINT) AS city_id
    FROM checked_lines WHERE bad_place IS NULL
),
actions AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS action_seq FROM parsed),
{_VIEWS}"""
