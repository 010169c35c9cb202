"""The batch jobs restated in DuckDB SQL.

Each constant states what one job returns, over the folder's tables
registered as views under their own names (``impression_messages``,
``click_messages``, ``joined_click_messages``, ``ad_window_counts``,
``offset_commits``). The tests run them in DuckDB and compare the rows with
the Spark jobs: an independent decoder (DuckDB's JSON functions instead of
Spark's VARIANT) and an independent policy rule (a recursive CTE instead of
the clustered scan).
"""

from __future__ import annotations

from adpulse.schemas import CLICK, IMPRESSION, JOINED_CLICK, RecordSchema

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"
_INT = "('BIGINT', 'UBIGINT')"


def _jt(f: str) -> str:
    return f"json_type(j, '$.{f}')"


def _str(f: str) -> str:
    return f"CASE WHEN {_jt(f)} = 'VARCHAR' THEN json_extract_string(j, '$.{f}') END"


def _millis(f: str) -> str:
    return f"CASE WHEN {_jt(f)} IN {_INT} THEN epoch_ms(CAST(json_extract_string(j, '$.{f}') AS BIGINT)) END"


def _iso(f: str) -> str:
    return (f"CASE WHEN {_jt(f)} = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{f}'), '{_ISO}') "
            f"THEN CAST(CAST(json_extract_string(j, '$.{f}') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END")


def _value(f: str, kind: str) -> str:
    if kind == "string":
        return _str(f)
    if kind == "millis":
        return _millis(f)
    return f"COALESCE({_millis(f)}, {_iso(f)})"


def _badly_typed(f: str, kind: str) -> str:
    if kind == "string":
        ok = f"{_jt(f)} IN ('VARCHAR', 'NULL')"
    elif kind == "millis":
        ok = f"{_jt(f)} IN ('BIGINT', 'UBIGINT', 'NULL')"
    else:
        ok = f"({_jt(f)} IN ('BIGINT', 'UBIGINT', 'NULL') OR {_iso(f)} IS NOT NULL)"
    return f"({_jt(f)} IS NOT NULL AND NOT {ok})"


def _status(schema: RecordSchema) -> str:
    names = ", ".join(f"'{n}'" for n in schema.names)
    bad = " OR ".join(_badly_typed(n, k) for n, k in schema.fields)
    missing = " OR ".join(f"COALESCE({_jt(n)}, 'NULL') = 'NULL'" for n in schema.required)
    return (f"CASE WHEN value IS NULL THEN 'null_payload' WHEN j IS NULL THEN 'malformed' "
            f"WHEN NOT list_has_all([{names}], json_keys(j)) THEN 'malformed' "
            f"WHEN {bad} THEN 'malformed' WHEN {missing} THEN 'missing_required' ELSE 'ok' END")


def _source(name: str, table: str) -> str:
    """Rows of a message table with ``j``: the payload when it is one valid
    UTF-8 JSON object without repeated keys, else null."""
    return f"""{name} AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT'
                      AND len(json_keys(s)) = len(list_distinct(json_keys(s))) THEN s END AS j
  FROM (SELECT *, try(decode(value)) AS s FROM {table})
)"""


def _decoded(name: str, src: str, schema: RecordSchema) -> str:
    cols = ",\n    ".join(f"{_value(n, k)} AS \"{n}\"" for n, k in schema.fields)
    return f"""{name} AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_time, "key", value, j,
    {cols},
    {_status(schema)} AS status
  FROM {src}
)"""


IMP = _source("imp_src", "impression_messages") + ",\n" + _decoded("imp", "imp_src", IMPRESSION)
CLK = _source("clk_src", "click_messages") + ",\n" + _decoded("clk", "clk_src", CLICK)
JCK = _source("jck_src", "joined_click_messages") + ",\n" + _decoded("jck", "jck_src", JOINED_CLICK)

_ATTRS = 'requestId, adId, userId, deviceId, inventoryId'
_ATTR_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _ATTRS.split(", "))
_PAIR = 'impId, requestId, adId, userId, deviceId, inventoryId, impTimestamp, clickUrl, "timestamp"'


def _policy(name: str, pairs: str, micros: int) -> str:
    """Kept (impId, us) of the policy rule: earliest, then the next at least
    W after the last kept one."""
    return f"""{name} AS (
  SELECT impId, min(us) AS us FROM {pairs} GROUP BY impId
  UNION ALL
  SELECT k.impId, min(p.us) FROM {name} k JOIN {pairs} p ON p.impId = k.impId AND p.us >= k.us + {micros}
  GROUP BY k.impId
)"""


# Exact dedup keeps the smallest row of a group, as the batch jobs do.
_DEDUP = f""",
imp_x AS (
  SELECT impId, {_ATTRS}, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY impId, "timestamp" ORDER BY {_ATTR_ORDER}) AS rn FROM imp) WHERE rn = 1
),
clk_x AS (
  SELECT impId, clickUrl, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY impId, "timestamp" ORDER BY clickUrl ASC NULLS FIRST) AS rn FROM clk)
  WHERE rn = 1
),
pairs_x AS (
  SELECT i.impId, {', '.join('i.' + a for a in _ATTRS.split(', '))}, i."timestamp" AS impTimestamp,
         c.clickUrl, c."timestamp"
  FROM imp_x i JOIN clk_x c ON i.impId = c.impId
)"""


def _valid(tag: str = "", imp: str = "imp", clk: str = "clk", imp_s: int = 60, click_s: int = 60) -> str:
    """The validity rules over two decoded topics; ``tag`` ends all names."""
    return f""",
imp_p{tag} AS (
  SELECT impId, {_ATTRS}, "timestamp", epoch_us("timestamp") AS us FROM (
    SELECT *, row_number() OVER (PARTITION BY impId, "timestamp" ORDER BY {_ATTR_ORDER}) AS rn
    FROM {imp} WHERE impId IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1
),
clk_p{tag} AS (
  SELECT impId, clickUrl, "timestamp", epoch_us("timestamp") AS us, n AS "rows" FROM (
    SELECT *, row_number() OVER (PARTITION BY impId, "timestamp" ORDER BY clickUrl ASC NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY impId, "timestamp") AS n
    FROM {clk} WHERE impId IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1
),
{_policy("imp_kept" + tag, "imp_p" + tag, imp_s * 1_000_000)},
{_policy("clk_kept" + tag, "clk_p" + tag, click_s * 1_000_000)},
vimp{tag} AS (SELECT p.* FROM imp_p{tag} p JOIN (SELECT DISTINCT * FROM imp_kept{tag}) k USING (impId, us)),
vclk_dedup{tag} AS (SELECT p.* FROM clk_p{tag} p JOIN (SELECT DISTINCT * FROM clk_kept{tag}) k USING (impId, us)),
vclk{tag} AS (
  SELECT c.impId, {', '.join('i.' + a for a in _ATTRS.split(', '))}, i."timestamp" AS impTimestamp,
         c.clickUrl, c."timestamp"
  FROM vclk_dedup{tag} c JOIN vimp{tag} i ON i.impId = c.impId AND i.us <= c.us AND c.us < i.us + {imp_s * 1_000_000}
),
outcomes{tag} AS (
  SELECT c.impId, c."timestamp", c."rows",
    CASE WHEN EXISTS (SELECT 1 FROM vclk{tag} v WHERE v.impId = c.impId AND v."timestamp" = c."timestamp") THEN 'valid'
         WHEN NOT EXISTS (SELECT 1 FROM vimp{tag} i WHERE i.impId = c.impId) THEN 'no_impression'
         WHEN NOT EXISTS (SELECT 1 FROM vclk_dedup{tag} d WHERE d.impId = c.impId AND d.us = c.us) THEN 'suppressed'
         ELSE 'outside_window' END AS outcome
  FROM clk_p{tag} c
)"""


_VALID = _valid()
_WIN = "time_bucket(INTERVAL 2 MINUTE, {t})"

DECODE_IMPRESSIONS = f"WITH {IMP}\nSELECT impId, {_ATTRS}, \"timestamp\" FROM imp"
DECODE_CLICKS = f"WITH {CLK}\nSELECT impId, clickUrl, \"timestamp\" FROM clk"
DECODE_JOINED_CLICKS = (f"WITH {JCK}\nSELECT impId, {_ATTRS}, clickUrl, impTimestamp, \"timestamp\" FROM jck")

DECODE_TOPIC_STATUS = f"""WITH {IMP}, {CLK}, {JCK},
allst AS (
  SELECT topic, "partition", "offset", status FROM imp WHERE topic = 'impression-event'
  UNION ALL SELECT topic, "partition", "offset", status FROM clk WHERE topic = 'click-event'
  UNION ALL SELECT topic, "partition", "offset", status FROM jck WHERE topic = 'joined-click-event'
  UNION ALL SELECT topic, "partition", "offset", 'unknown_topic' FROM (
    SELECT topic, "partition", "offset" FROM impression_messages UNION ALL
    SELECT topic, "partition", "offset" FROM click_messages UNION ALL
    SELECT topic, "partition", "offset" FROM joined_click_messages)
  WHERE topic IS NULL OR topic NOT IN ('impression-event', 'click-event', 'joined-click-event')
)
SELECT DISTINCT topic, "partition", "offset", status FROM allst"""

DEDUP_IMPRESSIONS_EXACT = f"WITH {IMP}, {CLK}{_DEDUP}\nSELECT * FROM imp_x"
DEDUP_CLICKS_EXACT = f"WITH {IMP}, {CLK}{_DEDUP}\nSELECT * FROM clk_x"
JOIN_CLICKS_EXACT = f"WITH {IMP}, {CLK}{_DEDUP}\nSELECT {_PAIR} FROM pairs_x"
CLICKS_PER_AD_WINDOW = f"""WITH {IMP}, {CLK}{_DEDUP}
SELECT {_WIN.format(t='"timestamp"')} AS window_start,
       {_WIN.format(t='"timestamp"')} + INTERVAL 2 MINUTE AS window_end, adId, count(*) AS "count"
FROM pairs_x WHERE "timestamp" IS NOT NULL GROUP BY ALL"""
JOIN_FANOUT = f"""WITH {IMP}, {CLK}{_DEDUP}
SELECT impId, adId, "timestamp", count(*) AS "count" FROM pairs_x GROUP BY ALL"""
ATTRIBUTE_CLICKS_INTERVAL = f"""WITH {IMP}, {CLK}{_DEDUP}
SELECT {_PAIR} FROM pairs_x
WHERE impTimestamp <= "timestamp" AND "timestamp" < impTimestamp + INTERVAL 60 SECOND"""
IMPRESSION_DELIVERIES = f"WITH {IMP}\nSELECT impId, \"timestamp\", count(*) AS \"count\" FROM imp GROUP BY ALL"
CLICK_DELIVERIES = f"WITH {CLK}\nSELECT impId, \"timestamp\", count(*) AS \"count\" FROM clk GROUP BY ALL"

VALID_IMPRESSIONS = f"WITH RECURSIVE {IMP}, {CLK}{_VALID}\nSELECT impId, {_ATTRS}, \"timestamp\" FROM vimp"
DEDUP_CLICKS_POLICY = f"WITH RECURSIVE {IMP}, {CLK}{_VALID}\nSELECT impId, clickUrl, \"timestamp\" FROM vclk_dedup"
VALID_CLICKS = f"WITH RECURSIVE {IMP}, {CLK}{_VALID}\nSELECT {_PAIR} FROM vclk"
REJECTED_CLICKS = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID}
SELECT impId, "timestamp", outcome AS reason, "rows" FROM outcomes WHERE outcome <> 'valid'"""
CLICK_OUTCOMES_DAILY = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID}
SELECT CAST("timestamp" AS DATE) AS day, outcome, count(*) AS clicks FROM outcomes GROUP BY ALL"""
ORPHAN_CLICKS = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID}
SELECT impId, "timestamp", clickUrl, "rows" FROM clk_p
WHERE impId NOT IN (SELECT impId FROM imp WHERE impId IS NOT NULL)"""
IMPRESSIONS_PER_AD_WINDOW = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID}
SELECT {_WIN.format(t='"timestamp"')} AS window_start,
       {_WIN.format(t='"timestamp"')} + INTERVAL 2 MINUTE AS window_end, adId, count(*) AS impressions
FROM vimp GROUP BY ALL"""
COUNT_VALID_CLICKS = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID}
SELECT {_WIN.format(t='"timestamp"')} AS window_start,
       {_WIN.format(t='"timestamp"')} + INTERVAL 2 MINUTE AS window_end, adId, count(*) AS "count"
FROM vclk GROUP BY ALL"""
LIVE_VALID_CLICKS_PER_AD = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID}
SELECT adId, count(*) AS "count" FROM vclk GROUP BY ALL"""
CTR_PER_AD_WINDOW = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID},
i AS (SELECT {_WIN.format(t='"timestamp"')} AS ws, adId, count(*) AS n FROM vimp GROUP BY ALL),
c AS (SELECT {_WIN.format(t='"timestamp"')} AS ws, adId, count(*) AS n FROM vclk GROUP BY ALL)
SELECT COALESCE(i.ws, c.ws) AS window_start, COALESCE(i.ws, c.ws) + INTERVAL 2 MINUTE AS window_end,
       CASE WHEN i.ws IS NOT NULL THEN i.adId ELSE c.adId END AS adId,
       COALESCE(i.n, 0) AS impressions, COALESCE(c.n, 0) AS clicks,
       CASE WHEN COALESCE(i.n, 0) > 0 THEN COALESCE(c.n, 0) / i.n END AS ctr
FROM i FULL OUTER JOIN c ON i.ws = c.ws AND i.adId IS NOT DISTINCT FROM c.adId"""
INVENTORY_DAILY_PERFORMANCE = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID},
i AS (SELECT CAST("timestamp" AS DATE) AS d, inventoryId, count(*) AS n FROM vimp GROUP BY ALL),
c AS (SELECT CAST("timestamp" AS DATE) AS d, inventoryId, count(*) AS n FROM vclk GROUP BY ALL)
SELECT COALESCE(i.d, c.d) AS day, CASE WHEN i.d IS NOT NULL THEN i.inventoryId ELSE c.inventoryId END AS inventoryId,
       COALESCE(i.n, 0) AS impressions, COALESCE(c.n, 0) AS clicks,
       CASE WHEN COALESCE(i.n, 0) > 0 THEN COALESCE(c.n, 0) / i.n END AS ctr
FROM i FULL OUTER JOIN c ON i.d = c.d AND i.inventoryId IS NOT DISTINCT FROM c.inventoryId"""
CTR_BY_EXPOSURE = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID},
shown AS (SELECT impId, "timestamp", adId, row_number() OVER (PARTITION BY userId, adId ORDER BY "timestamp", impId) AS exposure
          FROM vimp WHERE userId IS NOT NULL AND adId IS NOT NULL),
clicked AS (SELECT DISTINCT impId, impTimestamp FROM vclk)
SELECT adId, exposure, count(*) AS impressions, count(c.impId) AS clicks, count(c.impId) / count(*) AS ctr
FROM shown s LEFT JOIN clicked c ON s.impId = c.impId AND s."timestamp" = c.impTimestamp GROUP BY ALL"""
_POLICIES = [(a, b) for a in (30, 60, 300) for b in (30, 60, 300)]
COMPARE_POLICIES = f"""WITH RECURSIVE {IMP}, {CLK}{''.join(_valid(f'_{a}_{b}', imp_s=a, click_s=b) for a, b in _POLICIES)},
n AS ({' UNION ALL '.join(f'SELECT {a} AS imp_valid_s, {b} AS click_dedup_s, adId FROM vclk_{a}_{b}' for a, b in _POLICIES)}),
every AS (SELECT p.imp_valid_s, p.click_dedup_s, a.adId FROM (SELECT DISTINCT adId FROM n) a,
          (VALUES {', '.join(map(str, _POLICIES))}) p(imp_valid_s, click_dedup_s)),
per AS (SELECT imp_valid_s, click_dedup_s, adId, count(*) AS n FROM n GROUP BY ALL)
SELECT e.imp_valid_s, e.click_dedup_s, e.adId, COALESCE(p.n, 0) AS clicks, COALESCE(p.n, 0) - COALESCE(c.n, 0) AS change
FROM every e
LEFT JOIN per p ON p.imp_valid_s = e.imp_valid_s AND p.click_dedup_s = e.click_dedup_s AND p.adId IS NOT DISTINCT FROM e.adId
LEFT JOIN per c ON c.imp_valid_s = 60 AND c.click_dedup_s = 60 AND c.adId IS NOT DISTINCT FROM e.adId"""

# What each hour's first report saw: every record that had arrived, under an id of that hour's own.
_SEEN = """{name} AS (SELECT x.* REPLACE (x.impId || '#' || epoch(h.hour)::BIGINT AS impId) FROM {src} x JOIN hours h
  ON x."timestamp" < h.hour + INTERVAL 1 HOUR AND x.broker_time <= h.hour + INTERVAL 3720 SECOND)"""
HOURLY_VALID_CLICKS_PER_AD = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID},
hours AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour FROM clk WHERE "timestamp" IS NOT NULL),
{_SEEN.format(name='imp_then', src='imp')}, {_SEEN.format(name='clk_then', src='clk')}{_valid('_then', 'imp_then', 'clk_then')},
both_times AS (
  SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, adId, 0 AS first, 1 AS last FROM vclk
  UNION ALL SELECT time_bucket(INTERVAL 1 HOUR, "timestamp"), adId, 1, 0 FROM vclk_then
  WHERE string_split(impId, '#')[-1]::BIGINT = epoch(time_bucket(INTERVAL 1 HOUR, "timestamp"))::BIGINT)
SELECT hour, adId, sum(first)::BIGINT AS first_clicks, sum(last)::BIGINT AS clicks,
       (sum(last) - sum(first))::BIGINT AS correction FROM both_times GROUP BY ALL"""

AUDIT_ENRICHMENT = f"""WITH {IMP}, {CLK}, {JCK}{_DEDUP},
due AS (SELECT DISTINCT impId, impTimestamp, "timestamp", 1 AS due FROM pairs_x
        WHERE impTimestamp IS NOT NULL AND "timestamp" IS NOT NULL),
found AS (SELECT impId, impTimestamp, "timestamp", count(*) AS n FROM (
  SELECT DISTINCT "partition", "offset", impId, impTimestamp, "timestamp" FROM jck WHERE status = 'ok') GROUP BY ALL)
SELECT impId, impTimestamp, "timestamp",
       CASE WHEN due IS NULL THEN 'unexpected' WHEN n IS NULL THEN 'missing' ELSE 'repeated' END AS status,
       COALESCE(n, 0) AS published
FROM due FULL OUTER JOIN found USING (impId, impTimestamp, "timestamp") WHERE due IS NULL OR n IS DISTINCT FROM 1"""

CLICK_BURSTS_PER_DEVICE = """WITH actors AS (
  SELECT 'device' AS actor_type, deviceId AS actor_id, adId, impId, "timestamp" AS t FROM landed_joined_clicks
  WHERE deviceId <> '00000000-0000-0000-0000-000000000000'
  UNION SELECT 'user', userId, adId, impId, "timestamp" FROM landed_joined_clicks WHERE userId IS NOT NULL),
bursts AS (SELECT a.actor_type, a.actor_id, a.adId, a.t, count(DISTINCT b.impId) AS n, list(DISTINCT b.impId) AS ids
  FROM (SELECT DISTINCT actor_type, actor_id, adId, t FROM actors) a JOIN actors b
    ON a.actor_type = b.actor_type AND a.actor_id = b.actor_id AND a.adId IS NOT DISTINCT FROM b.adId
   AND b.t >= a.t AND b.t < a.t + INTERVAL 10 SECOND
  GROUP BY ALL HAVING count(DISTINCT b.impId) >= 5)
SELECT actor_type, actor_id, adId, max(n) AS peak, len(list_distinct(flatten(list(ids)))) AS impressions,
       min(t) AS first_burst
FROM bursts GROUP BY ALL"""
CLICK_BUDGETS = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID},
ranked AS (SELECT CAST("timestamp" AS DATE) AS day, adId, "timestamp" AS t,
                  row_number() OVER (PARTITION BY CAST("timestamp" AS DATE), adId ORDER BY "timestamp") AS n
           FROM vclk WHERE adId IS NOT NULL)
SELECT day, adId, max(t) FILTER (WHERE n = 20) AS reached_at, count(*) AS clicks, count(*) - 20 AS over
FROM ranked GROUP BY ALL HAVING count(*) >= 20"""
CLICK_RINGS = """WITH RECURSIVE rows AS (
  SELECT userId AS u, nullif(deviceId, '00000000-0000-0000-0000-000000000000') AS d, impId, "timestamp" FROM landed_joined_clicks),
links AS (SELECT DISTINCT u, d FROM rows WHERE u IS NOT NULL AND d IS NOT NULL),
met AS (SELECT DISTINCT a.u, b.u AS v FROM links a JOIN links b USING (d)),
reach AS (SELECT u, v FROM met UNION SELECT r.u, m.v FROM reach r JOIN met m ON m.u = r.v),
ring AS (SELECT u, min(v) AS ring_id FROM reach GROUP BY u HAVING count(*) >= 2),
ids AS (SELECT 'user' AS id_type, u AS id, ring_id FROM ring UNION SELECT 'device', d, ring_id FROM links JOIN ring USING (u)),
clicks AS (SELECT id_type, id, count(*) AS clicks FROM (
  SELECT 'user' AS id_type, u AS id, impId, "timestamp" FROM rows UNION SELECT 'device', d, impId, "timestamp" FROM rows) GROUP BY ALL)
SELECT id_type, id, ring_id, count(*) FILTER (WHERE id_type = 'user') OVER ring AS ring_users,
       count(*) FILTER (WHERE id_type = 'device') OVER ring AS ring_devices, clicks
FROM ids JOIN clicks USING (id_type, id) WINDOW ring AS (PARTITION BY ring_id)"""

_LETTERS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_BUSIEST = "(SELECT userId FROM {t} WHERE userId IS NOT NULL GROUP BY userId ORDER BY count(*) DESC, userId LIMIT 1)"
_RECORD = """concat_ws('/', topic, "partition", "offset") AS rec"""
ERASE_USER_DATA = f"""WITH {IMP}, {CLK}, {JCK},
users AS ({' UNION '.join(_BUSIEST.format(t=t) for t in ('imp', 'jck', 'landed_joined_clicks'))}),
held AS (
  SELECT 'impression_messages' AS source, {_RECORD}, userId, value, [impId, try(decode("key"))] AS ids FROM imp
  UNION ALL SELECT 'click_messages', {_RECORD}, NULL, value, [impId, try(decode("key"))] FROM clk
  UNION ALL SELECT 'joined_click_messages', {_RECORD}, userId, value, [impId] FROM jck
  UNION ALL SELECT 'landed_joined_clicks', row_number() OVER ()::VARCHAR, userId, NULL, [impId] FROM landed_joined_clicks),
named AS (SELECT h.*, u.userId AS who FROM held h JOIN users u
          ON h.userId = u.userId OR contains(hex(value), hex('"' || u.userId || '"'))),
carried AS (SELECT source, rec, translate(trim(id, ' '), {_LETTERS}) AS id FROM (SELECT source, rec, unnest(ids) AS id FROM held)),
owned AS (SELECT DISTINCT who, id FROM named JOIN carried USING (source, rec) WHERE id IS NOT NULL),
gone AS (SELECT source, rec, who FROM named UNION SELECT source, rec, who FROM carried JOIN owned USING (id))
SELECT u.userId, s.source, count(g.rec) AS records
FROM users u CROSS JOIN (SELECT DISTINCT source FROM held) s
LEFT JOIN gone g ON g.who = u.userId AND g.source = s.source GROUP BY ALL"""


def _recovered(src: str, schema: RecordSchema) -> str:
    """Rejected records of one topic, rebuilt from what they surely mean."""
    def sent(f: str) -> str:
        return f"CASE WHEN json_type(o, '$.{f}') <> 'NULL' THEN json_extract(o, '$.{f}') END"

    def time(v: str) -> str:
        text = f"json_extract_string({v}, '$')"
        return (f"CASE WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({text}, '[0-9]+') "
                f"THEN COALESCE(to_json(TRY_CAST({text} AS BIGINT)), {v}) ELSE {v} END")

    parts = []
    for name, kind in schema.fields:
        other = {"impId": "imp_id", "timestamp": "timestamp_ms"}.get(name)
        v = f"COALESCE({sent(name)}{f', {sent(other)}' if other else ''}"
        v += """, to_json(try(decode("key"))))""" if name == "impId" and schema is not JOINED_CLICK else ")"
        parts.append(f"'{name}', {v if kind == 'string' else time(v)}")
    lenient = RecordSchema(schema.topic, tuple((n, k if k == "string" else "instant") for n, k in schema.fields), schema.required)
    return f"""{src}_o AS (
  SELECT * EXCLUDE (j), CASE WHEN j IS NOT NULL THEN j WHEN json_valid(s) AND json_type(s) = 'ARRAY' AND json_array_length(s) = 1
    AND json_type(s, '$[0]') = 'OBJECT' AND len(json_keys(s, '$[0]')) = len(list_distinct(json_keys(s, '$[0]')))
    THEN json_extract(s, '$[0]') END AS o
  FROM {src}_src WHERE {_status(schema)} IN ('malformed', 'missing_required')),
{src}_m AS (SELECT *, json_object({', '.join(parts)}) AS j FROM {src}_o WHERE o IS NOT NULL),
{_decoded(src + '_back', src + '_m', lenient)}"""


_BACK = """SELECT DISTINCT topic, "partition", "offset", impId, {ids}, {rest}, "timestamp" FROM {src}_back WHERE status = 'ok'"""
_NO_IDS = ", ".join(f"NULL AS {c}" for c in _ATTRS.split(", "))
RECOVER_QUARANTINED = f"""WITH {IMP}, {CLK}, {JCK},
{_recovered('imp', IMPRESSION)}, {_recovered('clk', CLICK)}, {_recovered('jck', JOINED_CLICK)}
{_BACK.format(src='imp', ids=_ATTRS, rest='NULL AS impTimestamp, NULL AS clickUrl')}
UNION ALL {_BACK.format(src='clk', ids=_NO_IDS, rest='NULL, clickUrl')}
UNION ALL {_BACK.format(src='jck', ids=_ATTRS, rest='impTimestamp, clickUrl')}"""

UNIQUE_CLICKERS_PER_AD_DAY = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID}
SELECT CAST("timestamp" AS DATE) AS day, adId, count(DISTINCT userId) AS users, count(*) AS clicks
FROM vclk GROUP BY ALL"""
TOP_ADS_BY_VALID_CLICKS = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID},
per AS (SELECT CAST("timestamp" AS DATE) AS day, adId, count(*) AS clicks FROM vclk WHERE adId IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY clicks DESC, adId ASC) AS rk FROM per)
SELECT day, CAST(rk AS INTEGER) AS "rank", adId, clicks FROM ranked WHERE rk <= 10"""
IMPRESSION_REPEAT_SHARE = f"""WITH RECURSIVE {IMP}, {CLK}{_VALID},
flag AS (SELECT p.*, k.us IS NOT NULL AS kept FROM imp_p p LEFT JOIN (SELECT DISTINCT * FROM imp_kept) k USING (impId, us))
SELECT CAST("timestamp" AS DATE) AS day, inventoryId, count(*) AS seen, count(*) FILTER (WHERE kept) AS kept,
       (count(*) - count(*) FILTER (WHERE kept)) / count(*) AS repeat_share
FROM flag GROUP BY ALL"""

_JDEDUP = f""",
jx AS (
  SELECT impId, {_ATTRS}, clickUrl, impTimestamp, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY impId, impTimestamp, "timestamp"
                                 ORDER BY {_ATTR_ORDER}, clickUrl ASC NULLS FIRST) AS rn
    FROM jck WHERE impId IS NOT NULL AND impTimestamp IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1
)"""
DEDUP_JOINED_CLICKS = f"WITH {JCK}{_JDEDUP}\nSELECT {_PAIR} FROM jx"
TOTAL_CLICKS_PER_AD = f"WITH {JCK}{_JDEDUP}\nSELECT adId, count(*) AS \"count\" FROM jx GROUP BY ALL"
JOINED_CLICK_ANOMALIES = f"""WITH {JCK}{_JDEDUP},
fan AS (SELECT impId, "timestamp" FROM jx GROUP BY ALL HAVING count(*) > 1)
SELECT adId, count(*) AS clicks, count(*) FILTER (WHERE "timestamp" < impTimestamp) AS "before",
       count(*) FILTER (WHERE "timestamp" >= impTimestamp + INTERVAL 60 SECOND) AS expired,
       count(*) FILTER (WHERE (impId, "timestamp") IN (SELECT (impId, "timestamp") FROM fan)) AS fanout
FROM jx GROUP BY ALL"""
JOINED_CLICKS_PER_AD_WINDOW = f"""WITH {JCK}
SELECT {_WIN.format(t='"timestamp"')} AS window_start,
       {_WIN.format(t='"timestamp"')} + INTERVAL 2 MINUTE AS window_end, adId, count(*) AS "count", '' AS "time"
FROM jck WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

_STORED = """stored AS (
  SELECT "window"."start" AT TIME ZONE 'UTC' AS window_start, max("window"."end" AT TIME ZONE 'UTC') AS window_end,
         adId, max("count") AS "count"
  FROM ad_window_counts GROUP BY "window"."start", adId
)"""
DAILY_AD_TOTALS = f"""WITH {_STORED}
SELECT CAST(window_start AS DATE) AS day, adId, sum("count") AS clicks, count(*) AS windows FROM stored GROUP BY ALL"""
AUDIT_WINDOW_COUNTS = f"""WITH {JCK}, {_STORED},
re AS (SELECT {_WIN.format(t='"timestamp"')} AS window_start, adId, count(*) AS n
       FROM jck WHERE "timestamp" IS NOT NULL GROUP BY ALL),
j AS (
  SELECT COALESCE(s.window_start, re.window_start) AS window_start,
         CASE WHEN s.window_start IS NOT NULL THEN s.adId ELSE re.adId END AS adId,
         s."count" AS stored_count, re.n AS recomputed_count
  FROM stored s FULL OUTER JOIN re ON s.window_start = re.window_start AND s.adId IS NOT DISTINCT FROM re.adId
)
SELECT window_start, adId, stored_count, recomputed_count,
       COALESCE(recomputed_count, 0) - COALESCE(stored_count, 0) AS diff
FROM j WHERE window_start >= (SELECT min(window_start) FROM re) AND window_start <= (SELECT max(window_start) FROM stored)"""
UPSERT_WINDOW_COUNTS = f"""WITH {JCK}, {_STORED},
re AS (SELECT {_WIN.format(t='"timestamp"')} AS window_start, adId, count(*) AS n
       FROM jck WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT COALESCE(re.window_start, s.window_start) AS window_start,
       COALESCE(re.window_start, s.window_start) + INTERVAL 2 MINUTE AS window_end,
       CASE WHEN re.window_start IS NOT NULL THEN re.adId ELSE s.adId END AS adId,
       CASE WHEN re.window_start IS NOT NULL THEN re.n ELSE s."count" END AS "count", '' AS "time"
FROM stored s FULL OUTER JOIN re ON s.window_start = re.window_start AND s.adId IS NOT DISTINCT FROM re.adId"""

_ALL = f"""{IMP}, {CLK}, {JCK},
okrec AS (
  SELECT DISTINCT topic, "partition", "offset", broker_time, "timestamp" AS t FROM imp WHERE status = 'ok' AND topic = 'impression-event'
  UNION SELECT DISTINCT topic, "partition", "offset", broker_time, "timestamp" FROM clk WHERE status = 'ok' AND topic = 'click-event'
  UNION SELECT DISTINCT topic, "partition", "offset", broker_time, "timestamp" FROM jck WHERE status = 'ok' AND topic = 'joined-click-event'
)"""
LATE_ARRIVALS = f"""WITH {_ALL},
d AS (SELECT topic, date_trunc('hour', broker_time) AS hour,
             (epoch_us(broker_time) // 1000) - (epoch_us(t) // 1000) AS delay FROM okrec)
SELECT topic, hour, count(*) AS records, count(*) FILTER (WHERE delay > 60000) AS late_60s,
       count(*) FILTER (WHERE delay > 120000) AS late_120s, count(*) FILTER (WHERE delay < 0) AS early,
       max(delay) AS max_delay_ms
FROM d GROUP BY ALL"""


def _null_rates(alias: str, schema: RecordSchema) -> str:
    parts = []
    for n in schema.names:
        parts.append(f"""SELECT '{schema.topic}' AS topic, '{n}' AS field, count(*) AS records,
       count(*) FILTER (WHERE "{n}" IS NULL) AS null_records,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE "{n}" IS NULL)) / count(*) END AS null_share
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM {alias} WHERE status = 'ok' AND topic = '{schema.topic}')""")
    return "\nUNION ALL ".join(parts)


FIELD_NULL_RATES = (f"WITH {IMP}, {CLK}, {JCK}\n" + _null_rates("imp", IMPRESSION) + "\nUNION ALL "
                    + _null_rates("clk", CLICK) + "\nUNION ALL " + _null_rates("jck", JOINED_CLICK))
QUARANTINE_COUNTS = f"""WITH {IMP}, {CLK}, {JCK},
st AS (
  SELECT DISTINCT topic, "partition", "offset", broker_time,
    CASE WHEN topic = 'impression-event' THEN status ELSE 'unknown_topic' END AS status FROM imp
  UNION SELECT DISTINCT topic, "partition", "offset", broker_time,
    CASE WHEN topic = 'click-event' THEN status ELSE 'unknown_topic' END FROM clk
  UNION SELECT DISTINCT topic, "partition", "offset", broker_time,
    CASE WHEN topic = 'joined-click-event' THEN status ELSE 'unknown_topic' END FROM jck
),
per AS (SELECT topic, status, date_trunc('hour', broker_time) AS hour, count(*) AS records FROM st GROUP BY ALL)
SELECT topic, status, hour, records, records / sum(records) OVER (PARTITION BY topic, hour) AS share
FROM per QUALIFY status <> 'ok'"""

_MSGS = """msgs AS (
  SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp") FROM (
    SELECT * FROM impression_messages UNION ALL SELECT * FROM click_messages
    UNION ALL SELECT * FROM joined_click_messages)
)"""
REDELIVERY_RATE = f"""WITH {_MSGS},
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, value FROM msgs),
r AS (SELECT topic, count(*) AS "rows" FROM msgs GROUP BY ALL),
p AS (SELECT topic, count(*) AS records, count(DISTINCT value) AS payloads,
             count(*) FILTER (WHERE value IS NULL) AS tombstones FROM recs GROUP BY ALL)
SELECT topic, "rows", records, "rows" - records AS repeated_rows, payloads,
       records - tombstones - payloads AS redelivered, tombstones,
       (records - tombstones - payloads) / records AS redelivered_share
FROM r JOIN p USING (topic)"""
OFFSET_RANGES = f"""WITH {_MSGS}
SELECT topic, "partition", count(*) AS "rows", count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM msgs GROUP BY ALL"""
CONFLICTING_REDELIVERIES = f"""WITH {IMP},
ok AS (SELECT DISTINCT ON ("partition", "offset") * FROM imp WHERE status = 'ok')
SELECT impId, "timestamp", count(DISTINCT ({_ATTRS})) AS variants, count(*) AS "rows"
FROM ok GROUP BY ALL HAVING count(DISTINCT ({_ATTRS})) >= 2"""
CONSUMER_LAG = f"""WITH {_MSGS},
c AS (SELECT DISTINCT * REPLACE (committed_at AT TIME ZONE 'UTC' AS committed_at) FROM offset_commits),
last AS (SELECT query_name, topic, "partition", max(batch_id) AS last_batch FROM c GROUP BY ALL),
lc AS (SELECT l.*, c.next_offset AS committed_offset, c.committed_at FROM last l
       JOIN c USING (query_name, topic, "partition") WHERE c.batch_id = l.last_batch),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM msgs)
SELECT lc.query_name, lc.topic, lc."partition", lc.last_batch, lc.committed_offset, lc.committed_at,
       COALESCE((SELECT max(o."offset") + 1 FROM offs o WHERE o.topic = lc.topic AND o."partition" = lc."partition"
                 AND o."offset" >= lc.committed_offset), lc.committed_offset) AS end_offset,
       (SELECT count(*) FROM offs o WHERE o.topic = lc.topic AND o."partition" = lc."partition"
        AND o."offset" >= lc.committed_offset) AS pending
FROM lc"""
REPLAY_MICRO_BATCH = f"""WITH {_MSGS},
c AS (SELECT DISTINCT * FROM offset_commits WHERE query_name = 'enrich-joined-click'),
b AS (SELECT max(batch_id) AS b FROM c),
cur AS (SELECT topic, "partition", next_offset AS end_offset FROM c WHERE batch_id = (SELECT b FROM b)),
prev AS (SELECT topic, "partition", max_by(next_offset, batch_id) AS start_offset FROM c
         WHERE batch_id < (SELECT b FROM b) GROUP BY ALL),
rng AS (SELECT cur.*, prev.start_offset FROM cur LEFT JOIN prev USING (topic, "partition"))
SELECT DISTINCT ON (m.topic, m."partition", m."offset") m.topic, m."partition", m."offset", m."key", m.value, m."timestamp"
FROM msgs m JOIN rng USING (topic, "partition")
WHERE (rng.start_offset IS NULL OR m."offset" >= rng.start_offset) AND m."offset" < rng.end_offset"""
JOINED_FORMAT_COUNTS = f"""WITH {JCK},
f AS (
  SELECT DISTINCT ON ("partition", "offset") "partition",
    CASE WHEN topic <> 'joined-click-event' OR topic IS NULL THEN 'unknown_topic'
         WHEN status <> 'ok' THEN status
         WHEN json_type(j, '$.impTimestamp') = 'VARCHAR' AND json_type(j, '$.timestamp') = 'VARCHAR' THEN 'iso'
         WHEN json_type(j, '$.impTimestamp') IN {_INT} AND json_type(j, '$.timestamp') IN {_INT} THEN 'millis'
         ELSE 'mixed' END AS format
  FROM jck
)
SELECT "partition", format, count(*) AS records FROM f GROUP BY ALL"""
REPORT_CLICKS_PER_AD = f"""WITH {JCK},
c AS (SELECT {_WIN.format(t='"timestamp"')} AS window_start, adId, count(*) AS n
      FROM jck WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, adId, n AS "count", '' AS "time" FROM c
WHERE window_start + INTERVAL 2 MINUTE <= (SELECT max("timestamp") FROM jck) - INTERVAL 120 SECOND"""

INGEST_IMPRESSIONS = f"""WITH {IMP}
SELECT DISTINCT "partition", "offset", impId, {_ATTRS}, "timestamp" FROM imp WHERE status = 'ok'"""
INGEST_CLICKS = f"""WITH {CLK}
SELECT DISTINCT "partition", "offset", impId, clickUrl, "timestamp" FROM clk WHERE status = 'ok'"""
INGEST_JOINED_CLICKS = f"""WITH {JCK}
SELECT DISTINCT "partition", "offset", impId, {_ATTRS}, clickUrl, impTimestamp, "timestamp" FROM jck WHERE status = 'ok'"""

QUARANTINED_RECORDS = f"""WITH {IMP}, {CLK}, {JCK}
SELECT DISTINCT topic, "partition", "offset", value, status FROM (
  SELECT topic, "partition", "offset", value,
         CASE WHEN topic = 'impression-event' THEN status ELSE 'unknown_topic' END AS status FROM imp
  UNION ALL SELECT topic, "partition", "offset", value,
         CASE WHEN topic = 'click-event' THEN status ELSE 'unknown_topic' END FROM clk
  UNION ALL SELECT topic, "partition", "offset", value,
         CASE WHEN topic = 'joined-click-event' THEN status ELSE 'unknown_topic' END FROM jck)
WHERE status <> 'ok'"""

BY_JOB = {
    "compare_policies": COMPARE_POLICIES,
    "hourly_valid_clicks_per_ad": HOURLY_VALID_CLICKS_PER_AD,
    "audit_enrichment": AUDIT_ENRICHMENT,
    "click_bursts_per_device": CLICK_BURSTS_PER_DEVICE,
    "click_budgets": CLICK_BUDGETS,
    "click_rings": CLICK_RINGS,
    "erase_user_data": ERASE_USER_DATA,
    "recover_quarantined": RECOVER_QUARANTINED,
    "ctr_by_exposure": CTR_BY_EXPOSURE,
    "quarantined_records": QUARANTINED_RECORDS,
    "ingest_impressions": INGEST_IMPRESSIONS,
    "ingest_clicks": INGEST_CLICKS,
    "ingest_joined_clicks": INGEST_JOINED_CLICKS,
    "decode_impressions": DECODE_IMPRESSIONS,
    "decode_clicks": DECODE_CLICKS,
    "decode_joined_clicks": DECODE_JOINED_CLICKS,
    "decode_topic_status": DECODE_TOPIC_STATUS,
    "dedup_impressions_exact": DEDUP_IMPRESSIONS_EXACT,
    "dedup_clicks_exact": DEDUP_CLICKS_EXACT,
    "join_clicks_exact": JOIN_CLICKS_EXACT,
    "clicks_per_ad_window": CLICKS_PER_AD_WINDOW,
    "join_fanout": JOIN_FANOUT,
    "attribute_clicks_interval": ATTRIBUTE_CLICKS_INTERVAL,
    "impression_deliveries": IMPRESSION_DELIVERIES,
    "click_deliveries": CLICK_DELIVERIES,
    "valid_impressions": VALID_IMPRESSIONS,
    "dedup_clicks_policy": DEDUP_CLICKS_POLICY,
    "valid_clicks": VALID_CLICKS,
    "rejected_clicks": REJECTED_CLICKS,
    "click_outcomes_daily": CLICK_OUTCOMES_DAILY,
    "orphan_clicks": ORPHAN_CLICKS,
    "impressions_per_ad_window": IMPRESSIONS_PER_AD_WINDOW,
    "count_valid_clicks": COUNT_VALID_CLICKS,
    "valid_clicks_per_ad_window": COUNT_VALID_CLICKS,
    "live_valid_clicks_per_ad": LIVE_VALID_CLICKS_PER_AD,
    "ctr_per_ad_window": CTR_PER_AD_WINDOW,
    "inventory_daily_performance": INVENTORY_DAILY_PERFORMANCE,
    "unique_clickers_per_ad_day": UNIQUE_CLICKERS_PER_AD_DAY,
    "top_ads_by_valid_clicks": TOP_ADS_BY_VALID_CLICKS,
    "impression_repeat_share": IMPRESSION_REPEAT_SHARE,
    "dedup_joined_clicks": DEDUP_JOINED_CLICKS,
    "total_clicks_per_ad": TOTAL_CLICKS_PER_AD,
    "joined_click_anomalies": JOINED_CLICK_ANOMALIES,
    "joined_clicks_per_ad_window": JOINED_CLICKS_PER_AD_WINDOW,
    "daily_ad_totals": DAILY_AD_TOTALS,
    "audit_window_counts": AUDIT_WINDOW_COUNTS,
    "upsert_window_counts": UPSERT_WINDOW_COUNTS,
    "late_arrivals": LATE_ARRIVALS,
    "field_null_rates": FIELD_NULL_RATES,
    "quarantine_counts": QUARANTINE_COUNTS,
    "redelivery_rate": REDELIVERY_RATE,
    "offset_ranges": OFFSET_RANGES,
    "conflicting_redeliveries": CONFLICTING_REDELIVERIES,
    "consumer_lag": CONSUMER_LAG,
    "replay_micro_batch": REPLAY_MICRO_BATCH,
    "joined_format_counts": JOINED_FORMAT_COUNTS,
    "report_clicks_per_ad": REPORT_CLICKS_PER_AD,
}
