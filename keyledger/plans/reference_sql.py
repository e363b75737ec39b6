"""DuckDB statements that state what some jobs return, used as tests.

Each constant is plain SQL over the shop tables registered as views under
their table names. They are written independently of the Spark plans.
"""

# Orders decoded with the fixed schema: a JSON object whose only fields are
# userName and itemName (string or null), transactionDate and quantity
# (integer, or a string of digits).
DECODED_ORDERS_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS record_ts, decode(value) AS v, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
  FROM order_records WHERE value IS NOT NULL
), t AS (
  SELECT *, json_type(jv, '$.userName') AS tu, json_type(jv, '$.itemName') AS ti,
         json_type(jv, '$.transactionDate') AS tt, json_type(jv, '$.quantity') AS tq,
         json_extract_string(jv, '$.transactionDate') AS st, json_extract_string(jv, '$.quantity') AS sq
  FROM r WHERE json_valid(v) AND json_type(jv) = 'OBJECT' AND regexp_matches(v, '\}\s*$')
), c AS (
  SELECT *,
    CASE WHEN tt IS NULL OR tt = 'NULL' THEN 0
         WHEN tt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(st AS BIGINT)
         WHEN tt = 'VARCHAR' AND regexp_full_match(st, '[0-9]+') THEN TRY_CAST(st AS BIGINT) END AS td,
    CASE WHEN tq IS NULL OR tq = 'NULL' THEN 0
         WHEN tq IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(sq AS BIGINT)
         WHEN tq = 'VARCHAR' AND regexp_full_match(sq, '[0-9]+') THEN TRY_CAST(sq AS BIGINT) END AS qn
  FROM t
  WHERE list_has_all(['userName', 'itemName', 'transactionDate', 'quantity'], json_keys(jv))
    AND coalesce(tu, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(ti, 'NULL') IN ('VARCHAR', 'NULL')
)
SELECT "partition", "offset", record_ts,
       json_extract_string(jv, '$.userName') AS user_name,
       json_extract_string(jv, '$.itemName') AS item_name,
       make_timestamp(td * 1000) AS ts, CAST(qn AS INTEGER) AS quantity
FROM c WHERE td IS NOT NULL AND qn BETWEEN -2147483648 AND 2147483647
"""

CURRENT_USERS_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS k, decode(value) AS v, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
  FROM user_records WHERE key IS NOT NULL
), ok AS (
  SELECT * FROM r
  WHERE v IS NULL OR (
    json_valid(v) AND json_type(jv) = 'OBJECT' AND regexp_matches(v, '\}\s*$')
    AND list_has_all(['name', 'address', 'gender', 'age'], json_keys(jv))
    AND coalesce(json_type(jv, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.address'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.gender'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(jv, '$.age'), 'NULL') = 'NULL'
         OR (json_type(jv, '$.age') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(jv, '$.age') AS BIGINT) BETWEEN -2147483648 AND 2147483647)
         OR (json_type(jv, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(jv, '$.age'), '[0-9]+')
             AND TRY_CAST(json_extract_string(jv, '$.age') AS BIGINT) BETWEEN -2147483648 AND 2147483647)))
), latest AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) = 1
)
SELECT k AS name, json_extract_string(jv, '$.address') AS address,
       json_extract_string(jv, '$.gender') AS gender,
       CAST(coalesce(TRY_CAST(json_extract_string(jv, '$.age') AS BIGINT), 0) AS INTEGER) AS age,
       "timestamp" AS updated_at, "partition" AS source_partition, "offset" AS source_offset
FROM latest WHERE v IS NOT NULL
"""

CURRENT_PRODUCTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS k, decode(value) AS v, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
  FROM product_records WHERE key IS NOT NULL
), ok AS (
  SELECT * FROM r
  WHERE v IS NULL OR (
    json_valid(v) AND json_type(jv) = 'OBJECT' AND regexp_matches(v, '\}\s*$')
    AND list_has_all(['itemName', 'address', 'type', 'price'], json_keys(jv))
    AND coalesce(json_type(jv, '$.itemName'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.address'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.type'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
), latest AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) = 1
)
SELECT k AS item_name, json_extract_string(jv, '$.address') AS address,
       json_extract_string(jv, '$.type') AS type,
       coalesce(TRY_CAST(json_extract_string(jv, '$.price') AS DOUBLE), 0.0) AS price,
       "timestamp" AS updated_at, "partition" AS source_partition, "offset" AS source_offset
FROM latest WHERE v IS NOT NULL
"""

ENRICHED_ORDERS_SQL = f"""
WITH o AS ({DECODED_ORDERS_SQL}), u AS ({CURRENT_USERS_SQL}), i AS ({CURRENT_PRODUCTS_SQL})
SELECT o."partition", o."offset", o.user_name, o.item_name, o.ts, o.quantity,
       u.address AS user_address, u.gender, coalesce(u.age, 0) AS age,
       i.address AS item_address, i.type AS item_type, coalesce(i.price, 0.0) AS item_price,
       o.quantity * coalesce(i.price, 0.0) AS amount
FROM o LEFT JOIN u ON o.user_name = u.name LEFT JOIN i ON o.item_name = i.item_name
"""

LOCAL_SALES_BY_GENDER_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL})
SELECT gender, CAST(sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS DOUBLE) AS amount
FROM e WHERE user_address IS NOT NULL AND user_address = item_address AND gender IS NOT NULL
GROUP BY gender
"""

SALES_BY_REGION_GENDER_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL})
SELECT user_address, gender, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS sum_qty,
       CAST(sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS DOUBLE) AS amount
FROM e WHERE user_address IS NOT NULL GROUP BY user_address, gender
"""

ALL = {
    "decode_order_records": DECODED_ORDERS_SQL,
    "current_users": CURRENT_USERS_SQL,
    "current_products": CURRENT_PRODUCTS_SQL,
    "enriched_orders": ENRICHED_ORDERS_SQL,
    "local_sales_by_gender": LOCAL_SALES_BY_GENDER_SQL,
    "sales_by_region_gender": SALES_BY_REGION_GENDER_SQL,
}

ORDER_RECORD_REJECTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS key_text, decode(value) AS v, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv FROM order_records
), c AS (
  SELECT *, v IS NOT NULL AND json_valid(v) AND json_type(jv) = 'OBJECT' AND regexp_matches(v, '\}\s*$') AS is_obj
  FROM r
), f AS (
  SELECT *,
    is_obj AND list_has_all(['userName', 'itemName', 'transactionDate', 'quantity'], json_keys(jv))
    AND coalesce(json_type(jv, '$.userName'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.itemName'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(jv, '$.transactionDate'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
         OR (json_type(jv, '$.transactionDate') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(jv, '$.transactionDate'), '[0-9]+')
             AND TRY_CAST(json_extract_string(jv, '$.transactionDate') AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(jv, '$.quantity'), 'NULL') = 'NULL'
         OR (json_type(jv, '$.quantity') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
             AND (json_type(jv, '$.quantity') <> 'VARCHAR' OR regexp_full_match(json_extract_string(jv, '$.quantity'), '[0-9]+'))
             AND TRY_CAST(json_extract_string(jv, '$.quantity') AS BIGINT) BETWEEN -2147483648 AND 2147483647)) AS fields_ok
  FROM c
)
SELECT "partition", "offset", key_text,
       CASE WHEN v IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'bad_json' ELSE 'bad_field' END AS reason,
       v AS raw_value
FROM f WHERE v IS NULL OR NOT is_obj OR NOT fields_ok
"""

# Decoded profile and listing versions, one per kept record.
DECODED_USERS_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS record_ts, decode(key) AS name_key, decode(value) AS v, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
  FROM user_records
)
SELECT "partition", "offset", record_ts, name_key,
       json_extract_string(jv, '$.name') AS name, json_extract_string(jv, '$.address') AS address,
       json_extract_string(jv, '$.gender') AS gender,
       CASE WHEN v IS NULL THEN NULL
            ELSE CAST(coalesce(TRY_CAST(json_extract_string(jv, '$.age') AS BIGINT), 0) AS INTEGER) END AS age,
       v IS NULL AS deleted
FROM r
WHERE v IS NULL OR (
    json_valid(v) AND json_type(jv) = 'OBJECT' AND regexp_matches(v, '\}\s*$')
    AND list_has_all(['name', 'address', 'gender', 'age'], json_keys(jv))
    AND coalesce(json_type(jv, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.address'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.gender'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(jv, '$.age'), 'NULL') = 'NULL'
         OR (json_type(jv, '$.age') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
             AND (json_type(jv, '$.age') <> 'VARCHAR' OR regexp_full_match(json_extract_string(jv, '$.age'), '[0-9]+'))
             AND TRY_CAST(json_extract_string(jv, '$.age') AS BIGINT) BETWEEN -2147483648 AND 2147483647)))
"""

DECODED_ITEMS_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS record_ts, decode(key) AS item_key, decode(value) AS v, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
  FROM product_records
)
SELECT "partition", "offset", record_ts, item_key,
       json_extract_string(jv, '$.itemName') AS item_name, json_extract_string(jv, '$.address') AS address,
       json_extract_string(jv, '$.type') AS type,
       CASE WHEN v IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(json_extract_string(jv, '$.price') AS DOUBLE), 0.0) END AS price,
       v IS NULL AS deleted
FROM r
WHERE v IS NULL OR (
    json_valid(v) AND json_type(jv) = 'OBJECT' AND regexp_matches(v, '\}\s*$')
    AND list_has_all(['itemName', 'address', 'type', 'price'], json_keys(jv))
    AND coalesce(json_type(jv, '$.itemName'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.address'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.type'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(jv, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
"""

USER_VERSIONS_SQL = f"""
WITH d AS ({DECODED_USERS_SQL}),
s AS (
  SELECT *, lag(deleted) OVER w AS p_del, lag(name) OVER w AS p_name, lag(address) OVER w AS p_addr,
         lag(gender) OVER w AS p_gender, lag(age) OVER w AS p_age, row_number() OVER w AS rn
  FROM d WHERE name_key IS NOT NULL WINDOW w AS (PARTITION BY name_key ORDER BY "offset")
), e AS (
  SELECT *, NOT deleted AND (rn = 1 OR p_del OR NOT (name IS NOT DISTINCT FROM p_name
         AND address IS NOT DISTINCT FROM p_addr AND gender IS NOT DISTINCT FROM p_gender
         AND age IS NOT DISTINCT FROM p_age)) AS opens
  FROM s
), ev AS (
  SELECT *, lead(record_ts) OVER (PARTITION BY name_key ORDER BY "offset") AS valid_to
  FROM e WHERE opens OR deleted
)
SELECT name_key AS name, address, gender, age, record_ts AS valid_from, valid_to,
       valid_to IS NULL AS is_current, "offset" AS source_offset
FROM ev WHERE opens
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH d AS ({DECODED_ITEMS_SQL}),
s AS (
  SELECT *, lag(deleted) OVER w AS p_del, lag(price) OVER w AS p_price, row_number() OVER w AS rn
  FROM d WHERE item_key IS NOT NULL WINDOW w AS (PARTITION BY item_key ORDER BY "offset")
), e AS (
  SELECT *, NOT deleted AND (rn = 1 OR p_del OR price IS DISTINCT FROM p_price) AS starts FROM s
), ev AS (
  SELECT *, lead(record_ts) OVER (PARTITION BY item_key ORDER BY "offset") AS valid_to
  FROM e WHERE starts OR deleted
), p AS (SELECT * FROM ev WHERE starts)
SELECT item_key AS item_name, price,
       lag(price) OVER (PARTITION BY item_key ORDER BY "offset") AS previous_price,
       record_ts AS valid_from, valid_to, "offset" AS source_offset
FROM p
"""

PARTITION_OFFSETS_SQL = r"""
WITH a AS (SELECT topic, "partition", "offset" FROM order_records UNION ALL
           SELECT topic, "partition", "offset" FROM user_records UNION ALL
           SELECT topic, "partition", "offset" FROM product_records UNION ALL
           SELECT topic, "partition", "offset" FROM word_records)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM a GROUP BY topic, "partition"
"""

ALL_RECORDS_SQL = r"""
SELECT DISTINCT * FROM (SELECT * FROM order_records UNION ALL SELECT * FROM user_records UNION ALL
                        SELECT * FROM product_records UNION ALL SELECT * FROM word_records)
"""

DEDUPE_ARCHIVED_RECORDS_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp" FROM ({ALL_RECORDS_SQL})
"""

PARTITION_BALANCE_SQL = f"""
SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM ({ALL_RECORDS_SQL}) GROUP BY topic, "partition"
"""

HOT_KEY_REPORT_SQL = f"""
WITH k AS (
  SELECT topic, key, count(*) AS records FROM ({ALL_RECORDS_SQL}) WHERE key IS NOT NULL GROUP BY topic, key
), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank,
         sum(records) OVER (PARTITION BY topic) AS total
  FROM k
)
SELECT topic, CAST(rank AS INTEGER) AS rank, decode(key) AS key_text, records,
       records / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 10
"""

PRODUCER_RETRY_DUPLICATES_SQL = f"""
SELECT topic, "partition", min("offset") AS first_offset, count(*) AS copies,
       decode(key) AS key_text, decode(value) AS value_text
FROM ({ALL_RECORDS_SQL})
GROUP BY topic, "partition", key, value, "timestamp" HAVING count(*) >= 2
"""

PARTITION_SCAN_SQL = r"""
SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM order_records WHERE "partition" IN (0, 1)
"""

DELIVERY_REPORT_SQL = r"""
SELECT DISTINCT "partition", "offset", "timestamp",
       CAST(coalesce(octet_length(key), -1) AS INTEGER) AS key_size,
       CAST(coalesce(octet_length(value), -1) AS INTEGER) AS value_size
FROM order_records
"""

CONSUMER_LOG_LINES_SQL = r"""
SELECT DISTINCT "partition", "offset",
       'client : client-1 , topic: ' || topic || ' , partition: ' || "partition" || ' , offset = ' || "offset"
       || ', key = ' || coalesce(decode(key), 'null') || ', value = ' || coalesce(decode(value), 'null') AS line
FROM order_records
"""

ASSIGN_EVENT_TIME_SQL = f"""
WITH o AS ({DECODED_ORDERS_SQL}),
ro AS (SELECT DISTINCT topic, "partition", "offset" FROM order_records)
SELECT ro.topic, ro."partition", ro."offset",
       coalesce(o.ts, TIMESTAMP '2015-11-10 00:00:10') AS event_time
FROM ro LEFT JOIN o ON ro."partition" = o."partition" AND ro."offset" = o."offset"
UNION ALL
SELECT DISTINCT topic, "partition", "offset", TIMESTAMP '2015-12-11 00:00:10' FROM user_records
UNION ALL
SELECT DISTINCT topic, "partition", "offset", TIMESTAMP '2015-12-11 01:00:10' FROM product_records
"""

SAME_REGION_ORDERS_SQL = f"""
SELECT * FROM ({ENRICHED_ORDERS_SQL}) WHERE user_address IS NOT NULL AND user_address = item_address
"""

YOUNG_BUYER_ORDERS_SQL = f"""
SELECT "partition", "offset", item_name, item_type, ts, quantity, item_price, amount
FROM ({ENRICHED_ORDERS_SQL}) WHERE age BETWEEN 18 AND 35 AND item_address IS NOT NULL
"""

ORPHAN_ORDERS_SQL = f"""
WITH o AS ({DECODED_ORDERS_SQL}), u AS ({CURRENT_USERS_SQL}), i AS ({CURRENT_PRODUCTS_SQL})
SELECT o."partition", o."offset", o.user_name, o.item_name, o.ts,
       u.name IS NULL AS missing_user, i.item_name IS NULL AS missing_item
FROM o LEFT JOIN u ON o.user_name = u.name LEFT JOIN i ON o.item_name = i.item_name
WHERE u.name IS NULL OR i.item_name IS NULL
"""

ITEM_SALES_TOTALS_SQL = f"""
WITH o AS ({DECODED_ORDERS_SQL}), i AS ({CURRENT_PRODUCTS_SQL})
SELECT o.item_name, count(*) AS order_count, CAST(sum(o.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(o.quantity * CAST(coalesce(i.price, 0.0) AS DECIMAL(18, 4))) AS DOUBLE) AS amount,
       bool_or(i.item_name IS NOT NULL) AS known
FROM o LEFT JOIN i ON o.item_name = i.item_name
WHERE o.item_name IS NOT NULL GROUP BY o.item_name
"""

DISTINCT_BUYERS_PER_ITEM_SQL = f"""
SELECT item_name, count(DISTINCT user_name) AS buyers, count(*) AS orders
FROM ({DECODED_ORDERS_SQL}) WHERE item_name IS NOT NULL GROUP BY item_name
"""

CATEGORY_ITEM_TOTALS_SQL = f"""
SELECT item_type AS type, item_name, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS DOUBLE) AS amount
FROM ({YOUNG_BUYER_ORDERS_SQL}) WHERE item_type IS NOT NULL GROUP BY item_type, item_name
"""

CATEGORY_RANK_ALL_TIME_SQL = f"""
WITH t AS (
  SELECT item_type AS type, item_name, sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS exact
  FROM ({YOUNG_BUYER_ORDERS_SQL}) WHERE item_type IS NOT NULL GROUP BY item_type, item_name
)
SELECT type, item_name, CAST(exact AS DOUBLE) AS amount,
       CAST(row_number() OVER (PARTITION BY type ORDER BY exact DESC, item_name) AS INTEGER) AS rank
FROM t
"""

LAST_ORDER_BY_ITEM_SQL = f"""
SELECT item_name, ts AS last_ts, quantity AS last_quantity, user_name AS last_user,
       "partition" AS last_partition, "offset" AS last_offset
FROM ({DECODED_ORDERS_SQL}) WHERE item_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
"""

TOP3_ITEMS_PER_CATEGORY_HOURLY_SQL = f"""
WITH t AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts) AS ws, item_type, item_name,
         sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS exact
  FROM ({ENRICHED_ORDERS_SQL}) WHERE item_address IS NOT NULL AND item_type IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ws, item_type ORDER BY exact DESC, item_name) AS rank FROM t
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, item_type AS type,
       CAST(rank AS INTEGER) AS rank, item_name, CAST(exact AS DOUBLE) AS amount
FROM r WHERE rank <= 3
"""

HOURLY_SALES_BY_REGION_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       user_address, count(*) AS order_count,
       CAST(sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS DOUBLE) AS amount
FROM ({ENRICHED_ORDERS_SQL}) WHERE user_address IS NOT NULL GROUP BY ALL
"""

RUNNING_USER_SPEND_SQL = f"""
SELECT "partition", "offset", user_name, ts, amount,
       CAST(sum(quantity * CAST(item_price AS DECIMAL(18, 4))) OVER w AS DOUBLE) AS running_amount,
       count(*) OVER w AS running_orders
FROM ({ENRICHED_ORDERS_SQL}) WHERE user_name IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ts, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_ORDER_REPORT_SQL = f"""
WITH o AS (
  SELECT "partition", "offset", ts,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM ({DECODED_ORDERS_SQL})
)
SELECT "partition", "offset", ts, max_seen_ts,
       epoch_ms(max_seen_ts) - epoch_ms(ts) AS lateness_ms,
       epoch_ms(max_seen_ts) - epoch_ms(ts) > 86400000 AS beyond_retention
FROM o WHERE max_seen_ts > ts
"""

ROUTE_FIXED_SQL = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset, user_name, 1 AS "partition"
FROM ({DECODED_ORDERS_SQL})
"""

# Tokens: lower-cased value split at single spaces, trailing empty tokens dropped.
WORD_TOKENS_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, decode(value) AS v, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
  FROM word_records WHERE value IS NOT NULL
), s AS (
  SELECT "partition", "offset", ts, lower(v) AS lv, rtrim(lower(v), ' ') AS body FROM r
)
SELECT "partition", "offset", CAST(g.i - 1 AS INTEGER) AS position, string_split(body, ' ')[g.i] AS word, ts
FROM s, LATERAL (SELECT unnest(range(1, len(string_split(body, ' ')) + 1)) AS i) g
WHERE NOT (lv <> '' AND body = '')
"""

EXPLODE_WORDS_SQL = WORD_TOKENS_SQL

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({WORD_TOKENS_SQL}) GROUP BY word
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000) * 5000000 + 5000000) AS window_end, word, count(*) AS count
FROM ({WORD_TOKENS_SQL}) GROUP BY ALL
"""

HOPPING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT (epoch_us(ts) // 1000000) * 1000000 AS last_start, word FROM ({WORD_TOKENS_SQL})),
x AS (SELECT last_start - k * 1000000 AS s, word FROM t, range(0, 5) r(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, word, count(*) AS count
FROM x GROUP BY ALL
"""

FLUSHED_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 1000000) * 1000000 + 1000000) AS flush_time, word, count(*) AS count
FROM ({WORD_TOKENS_SQL}) GROUP BY ALL
"""

FLUSHED_WORD_COUNT_BY_PARTITION_SQL = f"""
SELECT "partition", make_timestamp((epoch_us(ts) // 1000000) * 1000000 + 1000000) AS flush_time, word,
       count(*) AS count
FROM ({WORD_TOKENS_SQL}) GROUP BY ALL
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
WITH c AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts) AS ws, word, count(*) AS count
  FROM ({WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY count DESC, word) AS rank FROM c)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, word, count
FROM r WHERE rank <= 10
"""

WORD_COUNT_TEXT_SQL = f"""
SELECT window_start, word,
       'key=' || word || ', value=' || count || ', start=' || epoch_ms(window_start) || ', end='
       || epoch_ms(window_end) || chr(10) AS line
FROM ({WINDOWED_WORD_COUNT_SQL})
"""

ALL.update({
    "order_record_rejects": ORDER_RECORD_REJECTS_SQL,
    "decode_user_records": DECODED_USERS_SQL,
    "decode_product_records": DECODED_ITEMS_SQL,
    "user_versions": USER_VERSIONS_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "partition_offsets": PARTITION_OFFSETS_SQL,
    "dedupe_archived_records": DEDUPE_ARCHIVED_RECORDS_SQL,
    "partition_balance": PARTITION_BALANCE_SQL,
    "hot_key_report": HOT_KEY_REPORT_SQL,
    "producer_retry_duplicates": PRODUCER_RETRY_DUPLICATES_SQL,
    "partition_scan": PARTITION_SCAN_SQL,
    "delivery_report": DELIVERY_REPORT_SQL,
    "consumer_log_lines": CONSUMER_LOG_LINES_SQL,
    "assign_event_time": ASSIGN_EVENT_TIME_SQL,
    "same_region_orders": SAME_REGION_ORDERS_SQL,
    "young_buyer_orders": YOUNG_BUYER_ORDERS_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "item_sales_totals": ITEM_SALES_TOTALS_SQL,
    "distinct_buyers_per_item": DISTINCT_BUYERS_PER_ITEM_SQL,
    "category_item_totals": CATEGORY_ITEM_TOTALS_SQL,
    "category_rank_all_time": CATEGORY_RANK_ALL_TIME_SQL,
    "last_order_by_item": LAST_ORDER_BY_ITEM_SQL,
    "top3_items_per_category_hourly": TOP3_ITEMS_PER_CATEGORY_HOURLY_SQL,
    "hourly_sales_by_region": HOURLY_SALES_BY_REGION_SQL,
    "running_user_spend": RUNNING_USER_SPEND_SQL,
    "late_order_report": LATE_ORDER_REPORT_SQL,
    "route_fixed": ROUTE_FIXED_SQL,
    "explode_words": EXPLODE_WORDS_SQL,
    "running_word_count": RUNNING_WORD_COUNT_SQL,
    "windowed_word_count": WINDOWED_WORD_COUNT_SQL,
    "hopping_word_count": HOPPING_WORD_COUNT_SQL,
    "flushed_word_count": FLUSHED_WORD_COUNT_SQL,
    "flushed_word_count_by_partition": FLUSHED_WORD_COUNT_BY_PARTITION_SQL,
    "top_words_per_window": TOP_WORDS_PER_WINDOW_SQL,
})

CATEGORY_RANKING_DAILY_SQL = f"""
WITH y AS (
  SELECT *, epoch_us(ts) AS us FROM ({YOUNG_BUYER_ORDERS_SQL}) WHERE item_type IS NOT NULL
), x AS (
  SELECT *, (us // 21600000000) * 21600000000 - k * 21600000000 AS ws FROM y, range(0, 4) r(k)
), a AS (
  SELECT ws, item_type, item_name, sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS exact,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         arg_max(ts, (ts, "partition", "offset")) AS last_ts,
         arg_max(quantity, (ts, "partition", "offset")) AS last_quantity,
         arg_max(item_price, (ts, "partition", "offset")) AS price
  FROM x GROUP BY ws, item_type, item_name
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 86400000000) AS window_end,
       item_type AS type, item_name, last_ts, last_quantity, total_quantity, price,
       CAST(exact AS DOUBLE) AS amount,
       CAST(row_number() OVER (PARTITION BY ws, item_type ORDER BY exact DESC, item_name) AS INTEGER) AS rank
FROM a
"""

ENRICH_AS_OF_SQL = f"""
WITH o AS ({DECODED_ORDERS_SQL}), u AS ({DECODED_USERS_SQL}), i AS ({DECODED_ITEMS_SQL}),
ou AS (
  SELECT o.*, u.deleted AS u_del, u.address AS u_addr, u.gender AS u_gender, u.age AS u_age
  FROM o LEFT JOIN u ON u.name_key = o.user_name AND u.record_ts <= o.ts
  QUALIFY row_number() OVER (PARTITION BY o."partition", o."offset"
                             ORDER BY u.record_ts DESC NULLS LAST, u."offset" DESC NULLS LAST) = 1
), oui AS (
  SELECT ou.*, i.deleted AS i_del, i.address AS i_addr, i.type AS i_type, i.price AS i_price
  FROM ou LEFT JOIN i ON i.item_key = ou.item_name AND i.record_ts <= ou.ts
  QUALIFY row_number() OVER (PARTITION BY ou."partition", ou."offset"
                             ORDER BY i.record_ts DESC NULLS LAST, i."offset" DESC NULLS LAST) = 1
)
SELECT "partition", "offset", user_name, item_name, ts, quantity,
       CASE WHEN NOT u_del THEN u_addr END AS user_address,
       CASE WHEN NOT u_del THEN u_gender END AS gender,
       CASE WHEN NOT u_del THEN coalesce(u_age, 0) ELSE 0 END AS age,
       CASE WHEN NOT i_del THEN i_addr END AS item_address,
       CASE WHEN NOT i_del THEN i_type END AS item_type,
       CASE WHEN NOT i_del THEN coalesce(i_price, 0.0) ELSE 0.0 END AS item_price,
       quantity * (CASE WHEN NOT i_del THEN coalesce(i_price, 0.0) ELSE 0.0 END) AS amount,
       coalesce(NOT u_del, false) AS user_found
FROM oui
"""

SALES_BY_REGION_GENDER_AS_OF_SQL = f"""
SELECT user_address, gender, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS sum_qty,
       CAST(sum(quantity * CAST(item_price AS DECIMAL(18, 4))) AS DOUBLE) AS amount
FROM ({ENRICH_AS_OF_SQL}) WHERE user_found AND user_address IS NOT NULL GROUP BY user_address, gender
"""

ALL.update({
    "category_ranking_daily": CATEGORY_RANKING_DAILY_SQL,
    "enrich_as_of": "SELECT * EXCLUDE (user_found) FROM (" + ENRICH_AS_OF_SQL + ")",
    "sales_by_region_gender_as_of": SALES_BY_REGION_GENDER_AS_OF_SQL,
})


def java_hash_sql(s: str) -> str:
    """SQL for h & 0x7fffffff, h the JVM string hash over UTF-16 code units."""
    units = (f"flatten(list_transform(string_split({s}, ''), lambda c: CASE WHEN unicode(c) > 65535 THEN "
             f"[55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] "
             f"ELSE [unicode(c)] END))")
    fold = f"list_reduce({units}, lambda acc, u: (acc * 31 + u) % 4294967296, CAST(0 AS BIGINT))"
    return f"CAST((CASE WHEN {s} = '' THEN 0 ELSE {fold} END) & 2147483647 AS INTEGER)"


# Landing lines split into fields: final CR dropped, split at commas with
# the blanks around them, trailing empty fields dropped.
LANDING_FIELDS_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(orders|users|items)/', 2) AS kind,
         regexp_replace(line, '\r$', '') AS body
  FROM upload_lines
), s AS (
  SELECT *, string_split_regex(body, '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*') AS raw_f,
         regexp_full_match(body, '[ \t\n\x0B\f\r]*') AS blank
  FROM l WHERE kind <> ''
)
SELECT *, CASE WHEN list_position(list_reverse(list_transform(raw_f, lambda x: x <> '')), true) IS NULL THEN []
               ELSE raw_f[1:len(raw_f) - list_position(list_reverse(list_transform(raw_f, lambda x: x <> '')), true) + 1]
          END AS f
FROM s
"""

LANDING_PARSED_SQL = f"""
WITH s AS ({LANDING_FIELDS_SQL}), p AS (
  SELECT *, len(f) AS nf,
    CASE WHEN regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN f[3] END AS tf,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS n_int,
    CASE WHEN regexp_full_match(f[4], '[\\x00-\\x20]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[\\x00-\\x20]*')
         THEN TRY_CAST(trim(f[4], chr(0) || ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS n_dec
  FROM s
), t AS (
  SELECT *, CAST(substr(tf, 1, 4) AS INTEGER) AS y, CAST(substr(tf, 6, 2) AS INTEGER) AS mo,
         CAST(substr(tf, 9, 2) AS INTEGER) AS d, CAST(substr(tf, 12, 2) AS INTEGER) AS h,
         CAST(substr(tf, 15, 2) AS INTEGER) AS mi, CAST(substr(tf, 18, 2) AS INTEGER) AS sec
  FROM p
), v AS (
  SELECT *, CASE WHEN tf IS NOT NULL AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 AND h BETWEEN 0 AND 23
                  AND mi BETWEEN 0 AND 59 AND sec BETWEEN 0 AND 59
             THEN make_timestamp(y, mo, least(d, day(last_day(make_date(y, mo, 1)))), h, mi, sec) END AS ts
  FROM t
)
SELECT *, CASE WHEN blank THEN 'blank' WHEN nf <> 4 THEN 'field_count'
               WHEN kind = 'orders' AND ts IS NULL THEN 'bad_time'
               WHEN kind IN ('orders', 'users') AND NOT coalesce(n_int BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_number'
               WHEN kind = 'items' AND n_dec IS NULL THEN 'bad_number' END AS reason
FROM v
"""

UPLOAD_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, kind, reason, line FROM ({LANDING_PARSED_SQL}) WHERE reason IS NOT NULL
"""

LOAD_ORDER_FILES_SQL = f"""
SELECT file_name, line_no, f[1] AS user_name, f[2] AS item_name, ts, CAST(n_int AS INTEGER) AS quantity,
       {java_hash_sql('f[1]')} % 3 AS "partition",
       '{{"userName":' || to_json(f[1]) || ',"itemName":' || to_json(f[2]) || ',"transactionDate":'
       || epoch_ms(ts) || ',"quantity":' || n_int || '}}' AS value
FROM ({LANDING_PARSED_SQL}) WHERE kind = 'orders' AND reason IS NULL
"""

LOAD_USER_FILES_SQL = f"""
SELECT file_name, line_no, f[1] AS name, f[2] AS address, f[3] AS gender, CAST(n_int AS INTEGER) AS age,
       {java_hash_sql('f[1]')} % 3 AS "partition",
       '{{"name":' || to_json(f[1]) || ',"address":' || to_json(f[2]) || ',"gender":' || to_json(f[3])
       || ',"age":' || n_int || '}}' AS value
FROM ({LANDING_PARSED_SQL}) WHERE kind = 'users' AND reason IS NULL
"""

ROUTE_BY_KEY_SQL = f"""
WITH k AS (SELECT decode(key) AS key_text, min("partition") AS stored_partition
           FROM order_records WHERE key IS NOT NULL GROUP BY 1)
SELECT key_text, {java_hash_sql('key_text')} AS hash, {java_hash_sql('key_text')} % 3 AS partition_3,
       {java_hash_sql('key_text')} % 6 AS partition_6, stored_partition,
       {java_hash_sql('key_text')} % 3 = stored_partition AS matches
FROM k
"""

ALL.update({
    "upload_line_rejects": UPLOAD_LINE_REJECTS_SQL,
    "load_order_files": LOAD_ORDER_FILES_SQL,
    "load_user_files": LOAD_USER_FILES_SQL,
    "route_by_key": ROUTE_BY_KEY_SQL,
})

PROFILE_RECORD_REJECTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS raw_value,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS jv
  FROM (SELECT * FROM user_records UNION ALL SELECT * FROM product_records) WHERE value IS NOT NULL
), kept AS (
  SELECT 'users' AS topic, "partition", "offset" FROM ({DECODED_USERS_SQL})
  UNION ALL SELECT 'items', "partition", "offset" FROM ({DECODED_ITEMS_SQL})
)
SELECT topic, "partition", "offset", key_text,
       CASE WHEN json_type(jv) = 'OBJECT' THEN 'bad_field' ELSE 'bad_json' END AS reason, raw_value
FROM r ANTI JOIN kept USING (topic, "partition", "offset")
"""

SALES_BY_PRICE_PERIOD_SQL = f"""
WITH o AS ({DECODED_ORDERS_SQL}), p AS ({PRODUCT_PRICE_HISTORY_SQL})
SELECT p.item_name, source_offset, price, previous_price, valid_from, valid_to, count(o."offset") AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(quantity * CAST(price AS DECIMAL(18, 4))), 0) AS DOUBLE) AS amount
FROM p LEFT JOIN o ON o.item_name = p.item_name AND o.ts >= valid_from AND (valid_to IS NULL OR o.ts < valid_to)
GROUP BY ALL
"""

LATE_ORDER_RANK_CHANGES_SQL = f"""
WITH y AS (
  SELECT y.*, record_ts, CAST(y.ts AS DATE) AS day, quantity_price
  FROM (SELECT *, quantity * CAST(item_price AS DECIMAL(18, 4)) AS quantity_price FROM ({YOUNG_BUYER_ORDERS_SQL})) y
  JOIN (SELECT "partition", "offset", record_ts FROM ({DECODED_ORDERS_SQL})) USING ("partition", "offset")
  WHERE item_type IS NOT NULL
), close AS (
  SELECT day, item_type, item_name, sum(quantity_price) AS a,
         row_number() OVER (PARTITION BY day, item_type ORDER BY sum(quantity_price) DESC, item_name) AS r
  FROM y WHERE record_ts < day + INTERVAL 1 DAY GROUP BY day, item_type, item_name
), final AS (
  SELECT day, item_type, item_name, sum(quantity_price) AS a,
         row_number() OVER (PARTITION BY day, item_type ORDER BY sum(quantity_price) DESC, item_name) AS r
  FROM y GROUP BY day, item_type, item_name
)
SELECT day, item_type AS type, item_name, CAST(close.a AS DOUBLE) AS close_amount, CAST(close.r AS INTEGER) AS close_rank,
       CAST(final.a AS DOUBLE) AS final_amount, CAST(final.r AS INTEGER) AS final_rank
FROM final LEFT JOIN close USING (day, item_type, item_name)
WHERE close.a IS DISTINCT FROM final.a OR close.r IS DISTINCT FROM final.r
"""

FILES_TO_SALES_REPORT_SQL = f"""
WITH l AS (SELECT *, f[1] AS name FROM ({LANDING_PARSED_SQL}) WHERE reason IS NULL),
o AS (
  SELECT user_name, item_name, ts, quantity FROM ({DECODED_ORDERS_SQL})
  UNION ALL SELECT f[1], f[2], ts, CAST(n_int AS INTEGER) FROM l WHERE kind = 'orders'
), last AS (
  SELECT * FROM l WHERE kind <> 'orders'
  QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY file_name DESC, line_no DESC) = 1
), u AS (
  SELECT name, f[2] AS address FROM last WHERE kind = 'users'
  UNION ALL SELECT name, address FROM ({CURRENT_USERS_SQL}) WHERE name NOT IN (SELECT name FROM last WHERE kind = 'users')
), i AS (
  SELECT name AS item_name, f[3] AS type, n_dec AS price FROM last WHERE kind = 'items'
  UNION ALL SELECT item_name, type, price FROM ({CURRENT_PRODUCTS_SQL})
  WHERE item_name NOT IN (SELECT name FROM last WHERE kind = 'items')
)
SELECT CAST(ts AS DATE) AS sales_date, address AS user_address, type, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS sum_qty,
       CAST(sum(quantity * CAST(coalesce(price, 0) AS DECIMAL(18, 4))) AS DOUBLE) AS amount
FROM o JOIN u ON o.user_name = u.name LEFT JOIN i ON o.item_name = i.item_name
WHERE address IS NOT NULL GROUP BY ALL
"""

ALL.update({
    "profile_record_rejects": PROFILE_RECORD_REJECTS_SQL,
    "sales_by_price_period": SALES_BY_PRICE_PERIOD_SQL,
    "late_order_rank_changes": LATE_ORDER_RANK_CHANGES_SQL,
    "files_to_sales_report": FILES_TO_SALES_REPORT_SQL,
})

TRENDING_WORDS_SQL = f"""
WITH c AS (
  SELECT epoch_us(ts) // 3600000000 AS h, word, count(*) AS count
  FROM ({WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY ALL
), p AS (
  SELECT a.h, a.word, a.count, CAST(coalesce(sum(b.count), 0) AS BIGINT) AS prior_count
  FROM c a LEFT JOIN c b ON a.word = b.word AND b.h BETWEEN a.h - 24 AND a.h - 1 GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY (count + 1) / (prior_count + 24) DESC, word) AS rank FROM p
)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, word, count, prior_count, (count + 1) / (prior_count / 24 + 1) AS score
FROM r WHERE rank <= 10
"""

# A name is deleted if it has a tombstone and no current profile.
ERASE_DELETED_USERS_SQL = f"""
WITH gone AS (
  SELECT decode(key) AS name, max("offset") AS last FROM user_records
  WHERE value IS NULL AND decode(key) NOT IN (SELECT name FROM ({CURRENT_USERS_SQL})) GROUP BY ALL
), named AS (
  SELECT "partition", "offset" FROM ({DECODED_ORDERS_SQL}) WHERE user_name IN (SELECT name FROM gone)
)
SELECT DISTINCT u.* FROM user_records u LEFT JOIN gone ON decode(u.key) = gone.name
WHERE gone.name IS NULL OR u."offset" = gone.last
UNION ALL
SELECT DISTINCT o.* FROM order_records o ANTI JOIN named USING ("partition", "offset")
WHERE decode(o.key) NOT IN (SELECT name FROM gone)
"""

ALL.update({
    "trending_words": TRENDING_WORDS_SQL,
    "erase_deleted_users": ERASE_DELETED_USERS_SQL,
})

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT user_name, item_name FROM ({DECODED_ORDERS_SQL}) WHERE user_name IS NOT NULL AND item_name IS NOT NULL
), n AS (SELECT item_name, count(*) AS buyers FROM b GROUP BY ALL),
p AS (
  SELECT x.item_name, y.item_name AS other_item, count(*) AS common_buyers
  FROM b x JOIN b y ON x.user_name = y.user_name AND x.item_name <> y.item_name GROUP BY ALL HAVING count(*) >= 5
), s AS (
  SELECT p.*, common_buyers / (n.buyers + m.buyers - common_buyers) AS similarity
  FROM p JOIN n ON p.item_name = n.item_name JOIN n m ON p.other_item = m.item_name
)
SELECT item_name, CAST(row_number() OVER (PARTITION BY item_name ORDER BY similarity DESC, other_item) AS INTEGER) AS rank,
       other_item, common_buyers, similarity
FROM s QUALIFY rank <= 10
"""

ALL["items_bought_together"] = ITEMS_BOUGHT_TOGETHER_SQL
