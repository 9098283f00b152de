"""The jobs' results stated as DuckDB SQL over the raw tables (registered as
views under their table names), written independently of the Spark plans
and used to cross-check them.  Each ``<NAME>_SQL`` constant is one query.

Shared layers are CTE fragments; every statement starts with ``WITH``.
"""

# --- shared layers -----------------------------------------------------------

_ENVELOPES = r"""
raw_changes AS (
  SELECT change_id, topic, value FROM db_changes
  UNION ALL SELECT change_id, topic, value FROM catalog_changes
),
dedup_changes AS (
  SELECT change_id, min(topic) AS topic, min(value) AS value
  FROM raw_changes GROUP BY change_id
),
split_changes AS (
  SELECT change_id, string_split(topic, '.') AS p,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM dedup_changes
),
env AS (
  SELECT change_id, p[2] AS database, p[3] AS table_name,
         CASE json_extract_string(j, '$.op') WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert'
              WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS type,
         json_extract_string(j, '$.op') AS op,
         CASE WHEN json_type(j, '$.before') = 'OBJECT' THEN j->'$.before' END AS b,
         CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->'$.after' END AS a
  FROM split_changes
  WHERE len(p) >= 3 AND p[2] = 'shop' AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.op') IN ('c', 'r', 'u', 'd')
),
env_maps AS (
  SELECT change_id, database, table_name, type, op,
         map_from_entries(list_transform(
           list_filter(map_entries(coalesce(b::MAP(VARCHAR, JSON), MAP {})), lambda e: json_type(e.value) <> 'NULL'),
           lambda e: {'key': e.key, 'value': json_extract_string(e.value, '$')})) AS before,
         map_from_entries(list_transform(
           list_filter(map_entries(coalesce(a::MAP(VARCHAR, JSON), MAP {})), lambda e: json_type(e.value) <> 'NULL'),
           lambda e: {'key': e.key, 'value': json_extract_string(e.value, '$')})) AS after
  FROM env
)"""

_RULES = r"""
ranked_rules AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY rule_seq DESC) AS rn
  FROM route_rules
),
rules AS (
  SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend, rule_seq
  FROM ranked_rules WHERE rn = 1 AND op <> 'd'
),
schemas AS (
  SELECT sink_table AS dim_table, string_split(sink_columns, ',') AS columns,
         coalesce(sink_pk, 'id') AS pk, coalesce(sink_extend, '') AS extend
  FROM (SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY rule_seq) AS rn
        FROM route_rules WHERE op <> 'd' AND sink_type = 'hbase') WHERE rn = 1
)"""

_ROUTED = r"""
routed AS (
  SELECT e.change_id, e.table_name, e.type, r.sink_type, r.sink_table,
         map_from_entries(list_filter(map_entries(e.after),
             lambda x: list_contains(string_split(r.sink_columns, ','), x.key))) AS data
  FROM env_maps e LEFT JOIN rules r ON e.table_name = r.source_table AND e.type = r.operate_type
  WHERE e.type <> 'delete'
)"""

_DIMS = r"""
dim_cells AS (
  SELECT r.change_id, r.sink_table AS dim_table, r.data[s.pk] AS id, c.key AS col, c.value AS val
  FROM routed r JOIN schemas s ON r.sink_table = s.dim_table,
       unnest(map_entries(r.data)) AS t(c)
  WHERE r.sink_type = 'hbase' AND r.type IN ('insert', 'update') AND r.data[s.pk] IS NOT NULL
),
dim_latest AS (
  SELECT dim_table, id, col, arg_max(val, change_id) AS val FROM dim_cells GROUP BY ALL
),
dims AS (
  SELECT dim_table, id, map_from_entries(list(struct_pack(key := col, value := val) ORDER BY col)) AS attrs
  FROM dim_latest GROUP BY dim_table, id
),
d_user AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, attrs['gender'] AS gender,
         TRY_CAST(try_strptime(attrs['birthday'], '%Y-%m-%d') AS DATE) AS birthday
  FROM dims WHERE dim_table = 'dim_user_info'
),
d_province AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, attrs['name'] AS name, attrs['area_code'] AS area_code,
         attrs['iso_code'] AS iso_code, attrs['iso_3166_2'] AS iso_3166_2
  FROM dims WHERE dim_table = 'dim_base_province'
),
d_sku AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, TRY_CAST(attrs['spu_id'] AS BIGINT) AS spu_id,
         TRY_CAST(attrs['tm_id'] AS BIGINT) AS tm_id, TRY_CAST(attrs['category3_id'] AS BIGINT) AS category3_id,
         attrs['sku_name'] AS sku_name, TRY_CAST(attrs['price'] AS DECIMAL(16,2)) AS price
  FROM dims WHERE dim_table = 'dim_sku_info'
),
d_spu AS (SELECT TRY_CAST(id AS BIGINT) AS id, attrs['spu_name'] AS spu_name FROM dims WHERE dim_table = 'dim_spu_info'),
d_tm AS (SELECT TRY_CAST(id AS BIGINT) AS id, attrs['tm_name'] AS tm_name FROM dims WHERE dim_table = 'dim_base_trademark'),
d_cat AS (SELECT TRY_CAST(id AS BIGINT) AS id, attrs['name'] AS name FROM dims WHERE dim_table = 'dim_base_category3')"""

_FACTS = r"""
ins AS (SELECT change_id, table_name, after AS m FROM env_maps WHERE type = 'insert'),
o AS (
  SELECT TRY_CAST(m['id'] AS BIGINT) AS id, TRY_CAST(m['province_id'] AS BIGINT) AS province_id,
         TRY_CAST(m['user_id'] AS BIGINT) AS user_id, m['order_status'] AS order_status,
         TRY_CAST(m['total_amount'] AS DECIMAL(16,2)) AS total_amount,
         TRY_CAST(m['activity_reduce_amount'] AS DECIMAL(16,2)) AS activity_reduce_amount,
         TRY_CAST(m['coupon_reduce_amount'] AS DECIMAL(16,2)) AS coupon_reduce_amount,
         TRY_CAST(m['original_total_amount'] AS DECIMAL(16,2)) AS original_total_amount,
         TRY_CAST(m['feight_fee'] AS DECIMAL(16,2)) AS feight_fee,
         m['expire_time'] AS expire_time, m['create_time'] AS create_time, m['operate_time'] AS operate_time,
         try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') AS t
  FROM ins WHERE table_name = 'order_info'
),
l AS (
  SELECT TRY_CAST(m['id'] AS BIGINT) AS id, TRY_CAST(m['order_id'] AS BIGINT) AS order_id,
         TRY_CAST(m['sku_id'] AS BIGINT) AS sku_id, m['sku_name'] AS sku_name,
         TRY_CAST(m['order_price'] AS DECIMAL(16,2)) AS order_price, TRY_CAST(m['sku_num'] AS BIGINT) AS sku_num,
         TRY_CAST(m['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
         TRY_CAST(m['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
         TRY_CAST(m['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
         try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') AS t
  FROM ins WHERE table_name = 'order_detail'
),
pay AS (
  SELECT TRY_CAST(m['id'] AS BIGINT) AS id, TRY_CAST(m['order_id'] AS BIGINT) AS order_id,
         TRY_CAST(m['user_id'] AS BIGINT) AS user_id, TRY_CAST(m['total_amount'] AS DECIMAL(16,2)) AS total_amount,
         m['subject'] AS subject, m['payment_type'] AS payment_type, m['create_time'] AS create_time,
         m['callback_time'] AS callback_time, try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') AS t
  FROM ins WHERE table_name = 'payment_info'
),
pairs AS (
  SELECT o.*, l.id AS d_id, l.sku_id AS d_sku_id, l.sku_name AS d_sku_name, l.order_price AS d_order_price,
         l.sku_num AS d_sku_num, l.split_total_amount AS d_split_total_amount,
         l.split_activity_amount AS d_split_activity_amount, l.split_coupon_amount AS d_split_coupon_amount,
         l.t AS d_t
  FROM o JOIN l ON l.order_id = o.id
   AND l.t >= o.t - INTERVAL 5 SECOND AND l.t <= o.t + INTERVAL 5 SECOND
)"""

_ORDER_WIDE = r"""
ow AS (
  SELECT p.d_id AS detail_id, p.id AS order_id, p.d_sku_id AS sku_id, p.d_sku_num AS sku_num,
         p.province_id, p.user_id, s.spu_id, s.tm_id, s.category3_id, p.d_order_price AS order_price,
         p.total_amount, p.activity_reduce_amount, p.coupon_reduce_amount, p.original_total_amount,
         p.feight_fee, CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee,
         p.d_split_activity_amount AS split_activity_amount, p.d_split_coupon_amount AS split_coupon_amount,
         p.d_split_total_amount AS split_total_amount,
         CASE WHEN s.id IS NOT NULL THEN s.sku_name ELSE p.d_sku_name END AS sku_name,
         p.order_status, p.expire_time, p.create_time, p.operate_time,
         strftime(p.t, '%Y-%m-%d') AS create_date, strftime(p.t, '%H') AS create_hour,
         pr.name AS province_name, pr.area_code AS province_area_code, pr.iso_code AS province_iso_code,
         pr.iso_3166_2 AS province_3166_2_code, u.gender AS user_gender,
         CAST(floor(date_diff('day', u.birthday, DATE '2026-03-09') / 365) AS INTEGER) AS user_age,
         sp.spu_name, tm.tm_name, c.name AS category3_name, p.t AS order_t,
         u.id IS NOT NULL AS hit_user, pr.id IS NOT NULL AS hit_province, s.id IS NOT NULL AS hit_sku,
         sp.id IS NOT NULL AS hit_spu, tm.id IS NOT NULL AS hit_brand, c.id IS NOT NULL AS hit_cat
  FROM pairs p
  LEFT JOIN d_province pr ON pr.id = p.province_id
  LEFT JOIN d_user u ON u.id = p.user_id
  LEFT JOIN d_sku s ON s.id = p.d_sku_id
  LEFT JOIN d_spu sp ON sp.id = s.spu_id
  LEFT JOIN d_tm tm ON tm.id = s.tm_id
  LEFT JOIN d_cat c ON c.id = s.category3_id
),
pw AS (
  SELECT y.id AS payment_id, ow.detail_id, y.order_id, y.user_id, y.total_amount, y.subject, y.payment_type,
         y.create_time AS payment_create_time, y.callback_time, ow.create_time AS order_create_time,
         ow.sku_id, ow.sku_num, ow.province_id, ow.spu_id, ow.tm_id, ow.category3_id, ow.order_price,
         ow.activity_reduce_amount, ow.coupon_reduce_amount, ow.original_total_amount, ow.feight_fee,
         ow.split_feight_fee, ow.split_activity_amount, ow.split_coupon_amount, ow.split_total_amount,
         ow.sku_name, ow.order_status, ow.province_name, ow.province_area_code, ow.province_iso_code,
         ow.province_3166_2_code, ow.user_gender, ow.user_age, ow.spu_name, ow.tm_name, ow.category3_name,
         y.t AS payment_t
  FROM pay y JOIN ow ON ow.order_id = y.order_id
   AND ow.order_t >= y.t - INTERVAL 15 MINUTE AND ow.order_t <= y.t + INTERVAL 5 SECOND
)"""

_LOGS = r"""
parsed AS (
  SELECT line_id, received_at, line, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM log_lines
),
checked AS (
  SELECT *, coalesce(json_type(j, '$.common.mid') = 'VARCHAR'
                     AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'), false) AS valid
  FROM parsed
),
vlogs AS (
  SELECT line_id, received_at, json_extract_string(j, '$.common.mid') AS mid,
         json_extract_string(j, '$.common.uid') AS uid, json_extract_string(j, '$.common.vc') AS vc,
         json_extract_string(j, '$.common.ch') AS ch, json_extract_string(j, '$.common.ar') AS ar,
         json_extract_string(j, '$.common.is_new') AS is_new_raw,
         CAST(json_extract(j, '$.ts') AS BIGINT) AS ts,
         json_extract_string(j, '$.page.page_id') AS page_id,
         json_extract_string(j, '$.page.last_page_id') AS last_page_id,
         json_extract_string(j, '$.page.item') AS item, json_extract_string(j, '$.page.item_type') AS item_type,
         TRY_CAST(json_extract(j, '$.page.during_time') AS BIGINT) AS during_time,
         j->'$.displays' AS displays_json, j->'$.start' AS start_json,
         (json_type(j, '$.start') IS NOT NULL AND json_type(j, '$.start') <> 'NULL'
          AND NOT (json_type(j, '$.start') = 'VARCHAR' AND json_extract_string(j, '$.start') = '')) AS is_start
  FROM checked WHERE valid
),
repaired AS (
  SELECT *, CASE WHEN is_new_raw = '1' AND coalesce(sum(CASE WHEN is_new_raw = '1' THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0
            THEN '0' ELSE is_new_raw END AS is_new
  FROM vlogs
),
pages AS (
  SELECT *, coalesce(last_page_id, '') = '' AS entry FROM repaired WHERE NOT is_start
),
nexts AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(entry) OVER w AS next_entry,
         lead(line_id) OVER w IS NOT NULL AS has_next
  FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts, line_id)
),
classified AS (
  SELECT *, entry AND (NOT has_next OR next_entry OR next_ts >= ts + 10000) AS bounce,
         CASE WHEN entry AND has_next AND next_entry AND next_ts < ts + 10000 THEN 'next_entry'
              WHEN entry AND (NOT has_next OR next_ts >= ts + 10000) THEN 'timeout' END AS reason
  FROM nexts
),
visits AS (
  SELECT * FROM (
    SELECT *, CAST(epoch_ms(ts) AS DATE) AS visit_date,
           row_number() OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, line_id) AS rn
    FROM pages WHERE entry) WHERE rn = 1
),
displays AS (
  SELECT p.line_id, CAST(d.i AS INTEGER) AS pos, p.page_id, p.mid, p.ts,
         json_extract_string(p.displays_json, '$[' || (d.i - 1) || '].display_type') AS display_type,
         json_extract_string(p.displays_json, '$[' || (d.i - 1) || '].item') AS item,
         json_extract_string(p.displays_json, '$[' || (d.i - 1) || '].item_type') AS item_type,
         TRY_CAST(json_extract(p.displays_json, '$[' || (d.i - 1) || '].order') AS BIGINT) AS "order",
         TRY_CAST(json_extract(p.displays_json, '$[' || (d.i - 1) || '].pos_id') AS BIGINT) AS pos_id
  FROM pages p, range(1::BIGINT, (coalesce(json_array_length(p.displays_json), 0) + 1)::BIGINT) AS d(i)
  WHERE json_type(p.displays_json) = 'ARRAY'
),
terms AS (
  SELECT line_id, mid, ts, item AS full_word FROM pages WHERE last_page_id = 'search' AND item IS NOT NULL
)"""

_KEYWORDS = r"""
term_runs AS (
  SELECT line_id, ts, unnest(rl) AS run, unnest(range(1::BIGINT, (len(rl) + 1)::BIGINT)) AS run_no
  FROM (SELECT line_id, ts, flatten(list_transform(regexp_extract_all(full_word, '[\p{L}\p{Nd}]+'),
                 lambda r: regexp_extract_all(r, '\p{Han}+|[^\p{Han}]+'))) AS rl FROM terms)
),
dict AS (SELECT DISTINCT word, length(word) AS n FROM word_dict WHERE length(word) > 0),
han_runs AS (SELECT * FROM term_runs WHERE regexp_full_match(run, '\p{Han}+')),
han_hits AS (
  SELECT h.line_id, h.ts, h.run_no, d.word
  FROM han_runs h, range(1::BIGINT, (length(h.run) + 1)::BIGINT) AS s(i), dict d
  WHERE d.n <= length(h.run) - s.i + 1 AND substring(h.run, s.i, d.n) = d.word
),
kw AS (
  SELECT line_id, ts, lower(run) AS word FROM term_runs WHERE NOT regexp_full_match(run, '\p{Han}+')
  UNION ALL SELECT line_id, ts, word FROM han_hits
  UNION ALL SELECT h.line_id, h.ts, h.run FROM han_runs h
    WHERE NOT EXISTS (SELECT 1 FROM han_hits x WHERE x.line_id = h.line_id AND x.run_no = h.run_no)
),
kw_counts AS (SELECT line_id, ts, word, count(*) AS ct FROM kw GROUP BY line_id, ts, word)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _win(expr: str, size: int) -> str:
    """Window start (epoch ms) of an epoch-ms expression."""
    return f"(({expr}) - ((({expr}) % {size}) + {size}) % {size})"


def _fmt(ms_expr: str) -> str:
    return f"strftime(epoch_ms({ms_expr}), '%Y-%m-%d %H:%M:%S')"


# --- change side -------------------------------------------------------------

NORMALIZE_CHANGES_SQL = _with(_ENVELOPES) + """
SELECT change_id, database, table_name, type, before, after FROM env_maps"""

CURRENT_RULES_SQL = _with(_RULES) + "SELECT * FROM rules"

DIMENSION_SCHEMAS_SQL = _with(_RULES) + "SELECT * FROM schemas"

ROUTE_CHANGES_SQL = _with(_ENVELOPES, _RULES, _ROUTED) + """
SELECT change_id, sink_table, type, data FROM routed WHERE sink_type = 'kafka'"""

UNROUTED_CHANGES_SQL = _with(_ENVELOPES, _RULES, _ROUTED) + """
SELECT change_id, table_name, type,
       CASE WHEN sink_type IS NULL THEN 'no_rule' ELSE 'unsupported_sink' END AS reason, sink_type
FROM routed WHERE sink_type IS NULL OR sink_type NOT IN ('kafka', 'hbase')"""

UPSERT_DIMENSIONS_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS) + "SELECT * FROM dims"

CURRENT_ROWS_SQL = _with(_ENVELOPES) + """,
keyed AS (
  SELECT *, CASE WHEN cardinality(after) > 0 THEN after['id'] ELSE before['id'] END AS id FROM env_maps
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC) AS rn
  FROM keyed WHERE id IS NOT NULL
)
SELECT table_name, id, after AS row, change_id FROM latest WHERE rn = 1 AND type <> 'delete'"""

CHANGE_RETRACTIONS_SQL = _with(_ENVELOPES) + """,
t AS (SELECT * FROM env_maps WHERE table_name = 'base_trademark'),
signed AS (
  SELECT change_id, 1 AS seq, true AS is_add, after AS row FROM t WHERE type = 'insert'
  UNION ALL SELECT change_id, 1, false, before FROM t WHERE type IN ('update', 'delete')
  UNION ALL SELECT change_id, 2, true, after FROM t WHERE type = 'update'
)
SELECT change_id, CAST(seq AS INTEGER) AS seq, is_add, row FROM signed WHERE cardinality(row) > 0"""

BOOTSTRAP_CHANGES_SQL = _with(_ENVELOPES) + """
SELECT change_id, table_name, op,
       row_number() OVER (ORDER BY CASE WHEN op = 'r' THEN 0 ELSE 1 END, change_id) AS pos
FROM env_maps"""

USER_AGES_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS) + """
SELECT id AS user_id, gender, birthday,
       CAST(floor(date_diff('day', birthday, DATE '2026-03-09') / 365) AS INTEGER) AS user_age
FROM d_user"""

ORDER_STATUS_CURRENT_SQL = _with(_ENVELOPES) + """,
oi AS (
  SELECT *, CASE WHEN cardinality(after) > 0 THEN after['id'] ELSE before['id'] END AS id
  FROM env_maps WHERE table_name = 'order_info'
),
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id DESC) AS rn FROM oi WHERE id IS NOT NULL),
counts AS (SELECT id, count(DISTINCT change_id) AS changes FROM oi WHERE id IS NOT NULL GROUP BY id)
SELECT TRY_CAST(l.id AS BIGINT) AS order_id, after['order_status'] AS order_status,
       TRY_CAST(after['user_id'] AS BIGINT) AS user_id, TRY_CAST(after['total_amount'] AS DECIMAL(16,2)) AS total_amount,
       try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
       try_strptime(after['operate_time'], '%Y-%m-%d %H:%M:%S') AS operate_time, c.changes
FROM latest l JOIN counts c ON c.id = l.id WHERE rn = 1 AND type <> 'delete'"""

CART_CURRENT_SQL = _with(_ENVELOPES) + """,
ci AS (
  SELECT *, CASE WHEN cardinality(after) > 0 THEN after['id'] ELSE before['id'] END AS id
  FROM env_maps WHERE table_name = 'cart_info'
),
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id DESC) AS rn FROM ci WHERE id IS NOT NULL)
SELECT TRY_CAST(id AS BIGINT) AS cart_id, TRY_CAST(after['user_id'] AS BIGINT) AS user_id,
       TRY_CAST(after['sku_id'] AS BIGINT) AS sku_id, TRY_CAST(after['sku_num'] AS BIGINT) AS sku_num,
       TRY_CAST(after['cart_price'] AS DECIMAL(16,2)) AS cart_price,
       try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
       try_strptime(after['operate_time'], '%Y-%m-%d %H:%M:%S') AS operate_time
FROM latest WHERE rn = 1 AND type <> 'delete'"""

# --- log side ----------------------------------------------------------------

ARCHIVE_LOGS_SQL = """
SELECT line_id, CAST(timezone('UTC', received_at) AS DATE) AS ingest_date, line FROM log_lines"""

DIRTY_LOGS_SQL = _with(_LOGS) + "SELECT line_id, line FROM checked WHERE NOT valid"

CLEAN_LOGS_SQL = _with(_LOGS) + """
SELECT p.line_id, mid, uid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type, during_time, ts,
       CASE WHEN json_type(p.displays_json) = 'ARRAY' THEN coalesce(
       (SELECT list(struct_pack(display_type := d.display_type, item := d.item, item_type := d.item_type,
                                "order" := d."order", pos_id := d.pos_id) ORDER BY d.pos)
        FROM displays d WHERE d.line_id = p.line_id), []) END AS displays
FROM pages p"""

START_LOGS_SQL = _with(_LOGS) + """
SELECT line_id, mid, uid, vc, ch, ar, is_new, ts, CAST(start_json AS VARCHAR) AS start
FROM repaired WHERE is_start"""

DISPLAY_LOGS_SQL = _with(_LOGS) + "SELECT * FROM displays"

REPAIR_NEW_FLAG_SQL = _with(_LOGS) + "SELECT line_id, mid, ts, is_new_raw, is_new FROM repaired"

ENTRY_PAGES_SQL = _with(_LOGS) + "SELECT line_id, mid, ts, page_id FROM pages WHERE entry"

SEARCH_TERMS_SQL = _with(_LOGS) + "SELECT * FROM terms"

SEARCH_KEYWORDS_SQL = _with(_LOGS, _KEYWORDS) + "SELECT line_id, word, ct FROM kw_counts"

DAILY_VISITS_SQL = _with(_LOGS) + """
SELECT mid, visit_date, line_id, ts, vc, ch, ar, is_new FROM visits"""

BOUNCES_SQL = _with(_LOGS) + "SELECT line_id, mid, ts, reason FROM classified WHERE bounce"

TOKEN_COUNT_SQL = _with(_LOGS) + """
SELECT token, count(*) AS ct
FROM (SELECT unnest(string_split(item, ',')) AS token FROM pages WHERE item_type = 'sku_ids' AND item IS NOT NULL)
WHERE token <> '' GROUP BY token"""

LATE_LOG_ROWS_SQL = _with(_LOGS) + f""",
marked AS (
  SELECT line_id, ts, max(ts) OVER (ORDER BY received_at, line_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 11000 AS watermark,
         {_win('ts', 10000)} + 10000 AS window_end
  FROM vlogs
)
SELECT line_id, ts, watermark, window_end FROM marked WHERE window_end <= watermark"""

# --- order side --------------------------------------------------------------

ORDER_LINES_SQL = _with(_ENVELOPES, _FACTS) + """
SELECT d_id AS detail_id, id AS order_id, d_sku_id AS sku_id, t AS order_create_time, d_t AS detail_create_time
FROM pairs"""

_OW_COLS = """detail_id, order_id, sku_id, sku_num, province_id, user_id, spu_id, tm_id, category3_id, order_price,
total_amount, activity_reduce_amount, coupon_reduce_amount, original_total_amount, feight_fee, split_feight_fee,
split_activity_amount, split_coupon_amount, split_total_amount, sku_name, order_status, expire_time, create_time,
operate_time, create_date, create_hour, province_name, province_area_code, province_iso_code, province_3166_2_code,
user_gender, user_age, spu_name, tm_name, category3_name"""

ORDER_WIDE_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE) + f"SELECT {_OW_COLS} FROM ow"

PAYMENT_WIDE_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE) + "SELECT * EXCLUDE (payment_t) FROM pw"

ORDER_WIDE_UNMATCHED_SQL = _with(_ENVELOPES, _FACTS) + """,
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY t) AS rn FROM l) WHERE rn = 1)
SELECT lines.id AS detail_id, lines.order_id,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN lines.t IS NULL OR o.t IS NULL THEN 'no_time' ELSE 'out_of_window' END AS reason,
       CASE WHEN o.id IS NOT NULL AND lines.t IS NOT NULL AND o.t IS NOT NULL
            THEN epoch(lines.t)::BIGINT - epoch(o.t)::BIGINT END AS gap_seconds
FROM lines LEFT JOIN o ON o.id = lines.order_id
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.d_id = lines.id)"""

DIMENSION_MISSES_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE) + """,
m AS (
  SELECT 'user' AS dim, user_id AS key FROM ow WHERE user_id IS NOT NULL AND NOT hit_user
  UNION ALL SELECT 'province', province_id FROM ow WHERE province_id IS NOT NULL AND NOT hit_province
  UNION ALL SELECT 'sku', sku_id FROM ow WHERE sku_id IS NOT NULL AND NOT hit_sku
  UNION ALL SELECT 'spu', spu_id FROM ow WHERE hit_sku AND spu_id IS NOT NULL AND NOT hit_spu
  UNION ALL SELECT 'brand', tm_id FROM ow WHERE hit_sku AND tm_id IS NOT NULL AND NOT hit_brand
  UNION ALL SELECT 'category3', category3_id FROM ow WHERE hit_sku AND category3_id IS NOT NULL AND NOT hit_cat
)
SELECT dim, key, count(*) AS lines FROM m GROUP BY dim, key"""

PAYMENT_LATENCY_SQL = _with(_ENVELOPES, _FACTS) + """
SELECT y.id AS payment_id, y.order_id, y.t AS payment_create_time, o.t AS order_create_time,
       epoch(y.t)::BIGINT - epoch(o.t)::BIGINT AS latency_seconds,
       coalesce(o.t >= y.t - INTERVAL 15 MINUTE AND o.t <= y.t + INTERVAL 5 SECOND, false) AS in_join
FROM pay y LEFT JOIN o ON o.id = y.order_id"""

# --- statistics and serving --------------------------------------------------

VISITOR_STATS_SQL = _with(_LOGS) + f""",
m AS (
  SELECT vc, ch, ar, is_new, ts, 0 AS uv, 1 AS pv, CASE WHEN entry THEN 1 ELSE 0 END AS sv, 0 AS uj,
         coalesce(during_time, 0) AS dur FROM pages
  UNION ALL SELECT vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM visits
  UNION ALL SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM classified WHERE bounce
),
w AS (SELECT *, {_win('ts', 10000)} AS ws FROM m)
SELECT {_fmt('ws')} AS stt, {_fmt('ws + 10000')} AS edt, vc, ch, ar, is_new,
       sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct, sum(uj)::BIGINT AS uj_ct,
       sum(dur)::BIGINT AS dur_sum, min(ts) AS ts
FROM w GROUP BY ws, vc, ch, ar, is_new"""

_PRODUCT = _LOGS + "," + _ENVELOPES + "," + _RULES + "," + _ROUTED + "," + _DIMS + "," + _FACTS + "," + _ORDER_WIDE + f""",
ev AS (
  SELECT TRY_CAST(item AS BIGINT) AS sku_id, ts, 'display' AS kind, NULL::BIGINT AS n,
         NULL::DECIMAL(16,2) AS amt, NULL::BIGINT AS oid, NULL AS appraise
  FROM displays WHERE item_type = 'sku_id'
  UNION ALL SELECT TRY_CAST(item AS BIGINT), ts, 'click', NULL, NULL, NULL, NULL
  FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id'
  UNION ALL SELECT TRY_CAST(m['sku_id'] AS BIGINT), epoch_ms(try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S')),
         CASE table_name WHEN 'favor_info' THEN 'favor' WHEN 'cart_info' THEN 'cart' ELSE 'comment' END,
         NULL, NULL, NULL, m['appraise']
  FROM ins WHERE table_name IN ('favor_info', 'cart_info', 'comment_info')
  UNION ALL SELECT TRY_CAST(m['sku_id'] AS BIGINT), epoch_ms(try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S')),
         'refund', NULL, TRY_CAST(m['refund_amount'] AS DECIMAL(16,2)), TRY_CAST(m['order_id'] AS BIGINT), NULL
  FROM ins WHERE table_name = 'order_refund_info'
  UNION ALL SELECT sku_id, epoch_ms(order_t), 'order', sku_num, order_price, order_id, NULL FROM ow
  UNION ALL SELECT sku_id, epoch_ms(payment_t), 'payment', NULL, order_price, order_id, NULL FROM pw
),
agg AS (
  SELECT {_win('ts', 100000)} AS ws, sku_id,
         count(*) FILTER (WHERE kind = 'display') AS display_ct,
         count(*) FILTER (WHERE kind = 'click') AS click_ct,
         count(*) FILTER (WHERE kind = 'favor') AS favor_ct,
         count(*) FILTER (WHERE kind = 'cart') AS cart_ct,
         coalesce(sum(n) FILTER (WHERE kind = 'order'), 0)::BIGINT AS order_sku_num,
         coalesce(sum(amt) FILTER (WHERE kind = 'order'), 0)::DECIMAL(26,2) AS order_amount,
         count(DISTINCT oid) FILTER (WHERE kind = 'order') AS order_ct,
         coalesce(sum(amt) FILTER (WHERE kind = 'payment'), 0)::DECIMAL(26,2) AS payment_amount,
         count(DISTINCT oid) FILTER (WHERE kind = 'payment') AS paid_order_ct,
         coalesce(sum(amt) FILTER (WHERE kind = 'refund'), 0)::DECIMAL(26,2) AS refund_amount,
         count(DISTINCT oid) FILTER (WHERE kind = 'refund') AS refund_order_ct,
         count(*) FILTER (WHERE kind = 'comment') AS comment_ct,
         count(*) FILTER (WHERE kind = 'comment' AND appraise = '1201') AS good_comment_ct,
         min(ts) AS ts
  FROM ev WHERE sku_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
ps AS (
  SELECT {_fmt('ws')} AS stt, {_fmt('ws + 100000')} AS edt, a.sku_id, s.sku_name, s.price AS sku_price,
         s.spu_id, sp.spu_name, s.tm_id, tm.tm_name, s.category3_id, c.name AS category3_name,
         display_ct, click_ct, favor_ct, cart_ct, order_sku_num, order_amount, order_ct, payment_amount,
         paid_order_ct, refund_amount, refund_order_ct, comment_ct, good_comment_ct, a.ts
  FROM agg a LEFT JOIN d_sku s ON s.id = a.sku_id LEFT JOIN d_spu sp ON sp.id = s.spu_id
  LEFT JOIN d_tm tm ON tm.id = s.tm_id LEFT JOIN d_cat c ON c.id = s.category3_id
)"""

PRODUCT_STATS_SQL = _with(_PRODUCT) + "SELECT * FROM ps"

PROVINCE_STATS_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE) + f""",
w AS (SELECT *, {_win('epoch_ms(order_t)', 10000)} AS ws FROM ow WHERE order_t IS NOT NULL)
SELECT {_fmt('ws')} AS stt, {_fmt('ws + 10000')} AS edt, province_id,
       max(province_name) AS province_name, max(province_area_code) AS province_area_code,
       max(province_iso_code) AS province_iso_code, max(province_3166_2_code) AS province_3166_2_code,
       sum(split_total_amount)::DECIMAL(26,2) AS order_amount, count(DISTINCT order_id) AS order_count,
       epoch_ms(now())::BIGINT AS ts
FROM w GROUP BY ws, province_id"""

KEYWORD_STATS_SQL = _with(_LOGS, _KEYWORDS) + f""",
w AS (SELECT *, {_win('ts', 10000)} AS ws FROM kw_counts)
SELECT {_fmt('ws')} AS stt, {_fmt('ws + 10000')} AS edt, word AS keyword, sum(ct)::BIGINT AS ct,
       'search' AS source, epoch_ms(now())::BIGINT AS ts
FROM w GROUP BY ws, word"""

DAILY_GMV_SQL = _with(_PRODUCT) + """
SELECT 20260305 AS day, coalesce(sum(order_amount), 0)::DECIMAL(36,2) AS gmv
FROM ps WHERE substring(stt, 1, 10) = '2026-03-05'"""

TOP_BRANDS_SQL = _with(_PRODUCT) + """
SELECT CAST(row_number() OVER (ORDER BY amt DESC, tm_name ASC NULLS LAST) AS INTEGER) AS rank, tm_name,
       amt AS order_amount
FROM (SELECT tm_name, sum(order_amount)::DECIMAL(36,2) AS amt FROM ps
      WHERE substring(stt, 1, 10) = '2026-03-05' GROUP BY tm_name)
QUALIFY rank <= 5"""

TOP_CATEGORIES_SQL = _with(_PRODUCT) + """
SELECT CAST(row_number() OVER (ORDER BY amt DESC, category3_id ASC NULLS LAST, category3_name ASC NULLS LAST) AS INTEGER) AS rank,
       category3_id, category3_name, amt AS order_amount
FROM (SELECT category3_id, category3_name, sum(order_amount)::DECIMAL(36,2) AS amt FROM ps
      WHERE substring(stt, 1, 10) = '2026-03-05' GROUP BY ALL HAVING sum(order_amount) > 0)
QUALIFY rank <= 5"""

TOP_SPUS_SQL = _with(_PRODUCT) + """
SELECT CAST(row_number() OVER (ORDER BY amt DESC, spu_id ASC NULLS LAST, spu_name ASC NULLS LAST) AS INTEGER) AS rank,
       spu_id, spu_name, amt AS order_amount, oc AS order_ct
FROM (SELECT spu_id, spu_name, sum(order_amount)::DECIMAL(36,2) AS amt, sum(order_ct)::BIGINT AS oc FROM ps
      WHERE substring(stt, 1, 10) = '2026-03-05' GROUP BY ALL HAVING sum(order_amount) > 0)
QUALIFY rank <= 5"""

REFUND_RATE_BY_BRAND_SQL = _with(_PRODUCT) + """
SELECT CAST(substring(stt, 1, 10) AS DATE) AS day, tm_id, max(tm_name) AS tm_name,
       sum(order_amount)::DECIMAL(36,2) AS order_amount, sum(refund_amount)::DECIMAL(36,2) AS refund_amount,
       CASE WHEN sum(order_amount) <> 0 THEN sum(refund_amount)::DOUBLE / sum(order_amount)::DOUBLE END AS refund_rate
FROM ps GROUP BY 1, 2"""

# --- reports -----------------------------------------------------------------

COMMENT_QUALITY_BY_SPU_SQL = _with(_ENVELOPES, _FACTS) + """
SELECT TRY_CAST(m['spu_id'] AS BIGINT) AS spu_id, count(*) AS comments,
       count(*) FILTER (WHERE m['appraise'] = '1201') AS good, count(*) FILTER (WHERE m['appraise'] = '1203') AS bad,
       (count(*) FILTER (WHERE m['appraise'] = '1201'))::DOUBLE / count(*) AS good_rate
FROM ins WHERE table_name = 'comment_info' GROUP BY 1"""

PAYMENT_TYPE_DAILY_SQL = _with(_ENVELOPES, _FACTS) + """
SELECT CAST(t AS DATE) AS day, payment_type, count(DISTINCT id) AS payments,
       sum(total_amount)::DECIMAL(26,2) AS amount
FROM pay WHERE t IS NOT NULL GROUP BY 1, 2"""

HOURLY_GMV_SQL = _with(_ENVELOPES, _FACTS) + """
SELECT strftime(t, '%Y-%m-%d') AS create_date, strftime(t, '%H') AS create_hour,
       count(DISTINCT id) AS orders, count(*) AS lines, sum(d_split_total_amount)::DECIMAL(26,2) AS amount
FROM pairs GROUP BY 1, 2"""

BOUNCE_RATE_DAILY_SQL = _with(_LOGS) + """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, ch, count(*) AS entries, count(*) FILTER (WHERE bounce) AS bounces,
       (count(*) FILTER (WHERE bounce))::DOUBLE / count(*) AS bounce_rate
FROM classified WHERE entry GROUP BY 1, 2"""

PAGE_TRANSITIONS_SQL = _with(_LOGS) + """
SELECT CASE WHEN entry THEN NULL ELSE last_page_id END AS from_page, page_id AS to_page, count(*) AS views,
       sum(coalesce(during_time, 0))::BIGINT AS dur_sum
FROM pages GROUP BY 1, 2"""

DISPLAY_CLICK_THROUGH_SQL = _with(_LOGS) + """,
e AS (
  SELECT TRY_CAST(item AS BIGINT) AS sku_id, ts, 1 AS d, 0 AS c FROM displays WHERE item_type = 'sku_id'
  UNION ALL SELECT TRY_CAST(item AS BIGINT), ts, 0, 1 FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id'
)
SELECT sku_id, CAST(epoch_ms(ts) AS DATE) AS day, sum(d)::BIGINT AS displays, sum(c)::BIGINT AS clicks,
       CASE WHEN sum(d) > 0 THEN sum(c)::DOUBLE / sum(d) END AS ctr
FROM e WHERE sku_id IS NOT NULL GROUP BY 1, 2"""

NEW_VISITOR_SHARE_SQL = _with(_LOGS) + """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, ch, count(DISTINCT mid) AS devices,
       count(DISTINCT mid) FILTER (WHERE is_new = '1') AS new_devices,
       (count(DISTINCT mid) FILTER (WHERE is_new = '1'))::DOUBLE / count(DISTINCT mid) AS share
FROM repaired GROUP BY 1, 2"""

DEVICE_ACTIVITY_DAILY_SQL = _with(_LOGS) + """
SELECT mid, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS page_views, count(*) FILTER (WHERE entry) AS entries,
       count(*) FILTER (WHERE bounce) AS bounces, sum(coalesce(during_time, 0))::BIGINT AS dur_sum,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM classified GROUP BY 1, 2"""

KEYWORD_DAILY_TOP_SQL = _with(_LOGS, _KEYWORDS) + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY ct DESC, keyword) AS INTEGER) AS rank, keyword, ct
FROM (SELECT CAST(epoch_ms(ts) AS DATE) AS day, word AS keyword, sum(ct)::BIGINT AS ct FROM kw_counts GROUP BY 1, 2)
QUALIFY rank <= 10"""

USER_ORDER_SUMMARY_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE) + """
SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(split_total_amount)::DECIMAL(26,2) AS amount, min(order_t) AS first_order_time,
       max(user_gender) AS user_gender, max(user_age) AS user_age
FROM ow GROUP BY user_id"""

SKU_SALES_DAILY_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE) + """,
a AS (
  SELECT sku_id, create_date, sum(sku_num)::BIGINT AS units, sum(split_total_amount)::DECIMAL(26,2) AS amount,
         count(DISTINCT order_id) AS orders
  FROM ow GROUP BY 1, 2
)
SELECT a.sku_id, a.create_date, s.sku_name, a.units, a.amount, a.orders FROM a LEFT JOIN d_sku s ON s.id = a.sku_id"""


CHANNEL_SALES_SQL = _with(_LOGS, _ENVELOPES, _FACTS) + """,
placed AS (
  SELECT change_id, m['user_id'] AS buyer, try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') AS t,
         TRY_CAST(m['total_amount'] AS DECIMAL(16,2)) AS amount
  FROM ins WHERE table_name = 'order_info'
),
came AS (
  SELECT change_id, ch FROM placed JOIN repaired r ON r.uid = buyer AND r.ts <= epoch_ms(t)
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY r.ts DESC, r.line_id DESC) = 1
)
SELECT CAST(t AS DATE) AS day, ch, count(*) AS orders, count(DISTINCT buyer) AS buyers,
       coalesce(sum(amount), 0)::DECIMAL(26,2) AS amount
FROM placed LEFT JOIN came USING (change_id) WHERE t IS NOT NULL GROUP BY 1, 2"""

PRICE_AUDIT_SQL = _with(_ENVELOPES, _FACTS) + """,
sold AS (
  SELECT change_id, m, try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') AS t,
         TRY_CAST(m['order_price'] AS DECIMAL(16,2)) AS price
  FROM ins WHERE table_name = 'order_detail'
),
priced AS (
  SELECT e.change_id, coalesce(e.after['id'], e.before['id']) AS id, e.type, TRY_CAST(e.after['price'] AS DECIMAL(16,2)) AS price,
         CAST(c.captured_at AS TIMESTAMP) AS since
  FROM env_maps e JOIN (SELECT DISTINCT change_id, captured_at FROM db_changes UNION SELECT change_id, captured_at FROM catalog_changes) c
    USING (change_id) WHERE e.table_name = 'sku_info'
),
valued AS (
  SELECT sold.*, p.price AS catalog, p.type FROM sold LEFT JOIN priced p ON p.id = m['sku_id'] AND p.since <= t
  QUALIFY row_number() OVER (PARTITION BY sold.change_id ORDER BY p.change_id DESC NULLS LAST) = 1
),
found AS (SELECT *, CASE WHEN type <> 'delete' THEN catalog END AS in_force FROM valued WHERE t IS NOT NULL AND price IS NOT NULL)
SELECT TRY_CAST(m['id'] AS BIGINT) AS detail_id, TRY_CAST(m['sku_id'] AS BIGINT) AS sku_id, t AS create_time, price AS order_price,
       in_force AS catalog_price, ((price - in_force) * TRY_CAST(m['sku_num'] AS BIGINT))::DECIMAL(26,2) AS overcharged
FROM found WHERE price IS DISTINCT FROM in_force"""


# --- streaming final results --------------------------------------------------

_ARRIVAL = r"""
arrival AS (
  SELECT r.*, max(ts) OVER (ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_valid,
         CASE WHEN is_new_raw = '1' AND coalesce(sum(CASE WHEN is_new_raw = '1' THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0
              THEN '0' ELSE is_new_raw END AS is_new_arrival
  FROM repaired r
),
arr_pages AS (
  SELECT *, coalesce(last_page_id, '') = '' AS entry,
         max(ts) OVER (ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_page
  FROM arrival WHERE NOT is_start
),
s_visits AS (
  SELECT * FROM (
    SELECT *, CAST(epoch_ms(ts) AS DATE) AS visit_date,
           row_number() OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE) ORDER BY ts, line_id) AS rn
    FROM arr_pages WHERE entry AND (prior_valid IS NULL OR ts >= prior_valid - 11000)) WHERE rn = 1
),
s_bpages AS (SELECT * FROM arr_pages WHERE prior_page IS NULL OR ts >= prior_page - 1000),
s_nexts AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(entry) OVER w AS next_entry, lead(line_id) OVER w IS NOT NULL AS has_next
  FROM s_bpages WINDOW w AS (PARTITION BY mid ORDER BY ts, line_id)
),
s_bounces AS (
  SELECT *, CASE WHEN has_next AND next_entry AND next_ts < ts + 10000 THEN 'next_entry' ELSE 'timeout' END AS reason
  FROM s_nexts WHERE entry AND (NOT has_next OR next_entry OR next_ts >= ts + 10000)
)"""

STREAM_CLEAN_LOGS_SQL = _with(_LOGS, _ARRIVAL) + """
SELECT p.line_id, mid, uid, vc, ch, ar, is_new_arrival AS is_new, page_id, last_page_id, item, item_type, during_time, ts,
       CASE WHEN json_type(p.displays_json) = 'ARRAY' THEN coalesce(
       (SELECT list(struct_pack(display_type := d.display_type, item := d.item, item_type := d.item_type,
                                "order" := d."order", pos_id := d.pos_id) ORDER BY d.pos)
        FROM displays d WHERE d.line_id = p.line_id), []) END AS displays
FROM arrival p WHERE NOT is_start"""

STREAM_DAILY_VISITS_SQL = _with(_LOGS, _ARRIVAL) + """
SELECT mid, visit_date, line_id, ts, vc, ch, ar, is_new_arrival AS is_new FROM s_visits"""

STREAM_BOUNCES_SQL = _with(_LOGS, _ARRIVAL) + "SELECT line_id, mid, ts, reason FROM s_bounces"

STREAM_VISITOR_STATS_SQL = _with(_LOGS, _ARRIVAL) + f""",
ok AS (SELECT line_id FROM arr_pages WHERE prior_page IS NULL OR {_win('ts', 10000)} + 10000 > prior_page - 11000),
m AS (
  SELECT vc, ch, ar, is_new, ts, 0 AS uv, 1 AS pv, CASE WHEN entry THEN 1 ELSE 0 END AS sv, 0 AS uj,
         coalesce(during_time, 0) AS dur FROM arr_pages WHERE line_id IN (SELECT line_id FROM ok)
  UNION ALL SELECT vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM s_visits WHERE line_id IN (SELECT line_id FROM ok)
  UNION ALL SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM s_bounces WHERE line_id IN (SELECT line_id FROM ok)
),
w AS (SELECT *, {_win('ts', 10000)} AS ws FROM m)
SELECT {_fmt('ws')} AS stt, {_fmt('ws + 10000')} AS edt, vc, ch, ar, is_new,
       sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct, sum(uj)::BIGINT AS uj_ct,
       sum(dur)::BIGINT AS dur_sum, min(ts) AS ts
FROM w GROUP BY ws, vc, ch, ar, is_new"""

STREAM_KEYWORD_STATS_SQL = _with(_LOGS, _ARRIVAL) + "," + _KEYWORDS.replace(
    "FROM terms)", "FROM s_terms)") .replace("term_runs AS (", f"""s_terms AS (
  SELECT line_id, mid, ts, item AS full_word FROM arr_pages
  WHERE last_page_id = 'search' AND item IS NOT NULL
    AND (prior_page IS NULL OR {_win('ts', 10000)} + 10000 > prior_page - 1000)
),
term_runs AS (""", 1) + f""",
w AS (SELECT *, {_win('ts', 10000)} AS ws FROM kw_counts)
SELECT {_fmt('ws')} AS stt, {_fmt('ws + 10000')} AS edt, word AS keyword, sum(ct)::BIGINT AS ct,
       'search' AS source, epoch_ms(now())::BIGINT AS ts
FROM w GROUP BY ws, word"""


STREAM_ROUTE_CHANGES_SQL = ROUTE_CHANGES_SQL

STREAM_UPSERT_DIMENSIONS_SQL = UPSERT_DIMENSIONS_SQL

_STREAM_ORDERS = r"""
so AS (SELECT change_id AS pos, TRY_CAST(m['id'] AS BIGINT) AS id,
              epoch_ms(try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S')) AS tm
       FROM ins WHERE table_name = 'order_info'),
sl AS (SELECT change_id AS pos, TRY_CAST(m['id'] AS BIGINT) AS id,
              epoch_ms(try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S')) AS tm
       FROM ins WHERE table_name = 'order_detail'),
seq AS (SELECT pos, 'o' AS kind, tm FROM so UNION ALL SELECT pos, 'l', tm FROM sl),
marks AS (
  SELECT pos, kind, tm,
         max(CASE WHEN kind = 'o' THEN tm END) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS om,
         max(CASE WHEN kind = 'l' THEN tm END) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lm
  FROM seq
),
late AS (SELECT pos FROM marks WHERE om IS NOT NULL AND lm IS NOT NULL AND tm < least(om, lm) - 1),
sow AS (
  SELECT ow.*, greatest(so.pos, sl.pos) AS arrival
  FROM ow JOIN so ON so.id = ow.order_id JOIN sl ON sl.id = ow.detail_id
  WHERE so.pos NOT IN (SELECT pos FROM late) AND sl.pos NOT IN (SELECT pos FROM late)
)"""

STREAM_ORDER_WIDE_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE, _STREAM_ORDERS) + """
SELECT detail_id, order_id, sku_id, user_id, province_id, split_total_amount, create_time, sku_name, tm_name,
       province_name FROM sow"""

_STREAM_PAYMENTS = r"""
sp AS (SELECT change_id AS pos, TRY_CAST(m['id'] AS BIGINT) AS id FROM ins WHERE table_name = 'payment_info'),
pseq AS (
  SELECT sp.pos, 'p' AS kind, epoch_ms(y.t) AS tm, y.id AS pid, NULL::BIGINT AS did FROM pay y JOIN sp ON sp.id = y.id
  UNION ALL SELECT arrival, 'w', epoch_ms(order_t), NULL, detail_id FROM sow
),
pmarks AS (
  SELECT *, max(CASE WHEN kind = 'p' THEN tm END) OVER (ORDER BY pos RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
            max(CASE WHEN kind = 'w' THEN tm END) OVER (ORDER BY pos RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM pseq
),
plate AS (SELECT * FROM pmarks WHERE pm IS NOT NULL AND wm IS NOT NULL AND tm < least(pm, wm) - 1),
spw AS (
  SELECT * FROM pw
  WHERE payment_id NOT IN (SELECT pid FROM plate WHERE pid IS NOT NULL)
    AND detail_id IN (SELECT detail_id FROM sow)
    AND detail_id NOT IN (SELECT did FROM plate WHERE did IS NOT NULL)
)"""

STREAM_PAYMENT_WIDE_SQL = _with(
    _ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE, _STREAM_ORDERS, _STREAM_PAYMENTS) + """
SELECT payment_id, detail_id, order_id, user_id, total_amount, payment_create_time, order_create_time, order_price
FROM spw"""

STREAM_PROVINCE_STATS_SQL = _with(_ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE, _STREAM_ORDERS) + f""",
pr AS (
  SELECT *, epoch_ms(order_t) AS tm,
         max(epoch_ms(order_t)) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM sow
),
w AS (SELECT *, {_win('tm', 10000)} AS ws FROM pr
      WHERE tm IS NOT NULL AND (prior IS NULL OR {_win('tm', 10000)} + 10000 > prior - 1000))
SELECT {_fmt('ws')} AS stt, {_fmt('ws + 10000')} AS edt, province_id,
       max(province_name) AS province_name, max(province_area_code) AS province_area_code,
       max(province_iso_code) AS province_iso_code, max(province_3166_2_code) AS province_3166_2_code,
       sum(split_total_amount)::DECIMAL(26,2) AS order_amount, count(DISTINCT order_id) AS order_count,
       epoch_ms(now())::BIGINT AS ts
FROM w GROUP BY ws, province_id"""

STREAM_LOSS_REPORT_SQL = _with(_LOGS, _ARRIVAL, _ENVELOPES, _RULES, _ROUTED, _DIMS, _FACTS, _ORDER_WIDE, _STREAM_ORDERS,
                               _STREAM_PAYMENTS) + f""",
events AS (
  SELECT table_name AS input, change_id AS pos, epoch_ms(try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S')) AS tm
  FROM ins WHERE table_name IN ('favor_info', 'cart_info', 'comment_info', 'order_refund_info')
  UNION ALL SELECT 'order_wide', arrival, epoch_ms(order_t) FROM sow
  UNION ALL SELECT 'payment_wide', greatest(sp.pos, sow.arrival), epoch_ms(try_strptime(payment_create_time, '%Y-%m-%d %H:%M:%S'))
  FROM spw JOIN sp ON sp.id = spw.payment_id JOIN sow ON sow.detail_id = spw.detail_id
),
prior AS (
  SELECT *, max(tm) OVER (PARTITION BY input ORDER BY pos RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM events
),
judged AS (
  SELECT 'stream_daily_visits' AS job, 'page_log' AS input, ts AS tm, ts < prior_valid - 11000 AS late FROM arr_pages
  UNION ALL SELECT 'stream_bounces', 'page_log', ts, ts < prior_page - 1000 FROM arr_pages
  UNION ALL SELECT 'stream_visitor_stats', 'page_log', ts, {_win('ts', 10000)} + 10000 <= prior_page - 11000 FROM arr_pages
  UNION ALL SELECT 'stream_keyword_stats', 'page_log', ts, {_win('ts', 10000)} + 10000 <= prior_page - 1000 FROM arr_pages
  UNION ALL SELECT 'stream_product_stats', 'page_log', ts, {_win('ts', 100000)} + 100000 <= prior_page - 2000 FROM arr_pages
  UNION ALL SELECT 'stream_order_wide', CASE kind WHEN 'o' THEN 'order_info' ELSE 'order_detail' END, tm,
                   om IS NOT NULL AND lm IS NOT NULL AND tm < least(om, lm) - 1 FROM marks
  UNION ALL SELECT 'stream_payment_wide', CASE kind WHEN 'p' THEN 'payment_info' ELSE 'order_wide' END, tm,
                   pm IS NOT NULL AND wm IS NOT NULL AND tm < least(pm, wm) - 1 FROM pmarks
  UNION ALL SELECT 'stream_province_stats', 'order_wide', tm, {_win('tm', 10000)} + 10000 <= prior - 1000
            FROM prior WHERE input = 'order_wide'
  UNION ALL SELECT 'stream_product_stats', input, tm, {_win('tm', 100000)} + 100000 <= prior - 2000 FROM prior
)
SELECT job, input, CAST(epoch_ms(tm) AS DATE) AS day, count(*) AS rows_read, count(*) FILTER (late) AS rows_late
FROM judged WHERE tm IS NOT NULL GROUP BY ALL"""



def statements() -> dict[str, str]:
    """All statements keyed by query name."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(sql, str)}
