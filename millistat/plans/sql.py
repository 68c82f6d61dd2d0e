"""The jobs' results stated in DuckDB SQL.

Each constant states, as plain brute-force SQL over the tables registered
as views under their own names, what one job returns.  The tests run both
and compare.  They are deliberately naive (direct medians over raw rows,
joins on conditions) so they share nothing with the Spark plans.
"""

# White space as Java's Unicode-aware \s sees it, in RE2 syntax.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

VALID_CALLS = """
SELECT DISTINCT call_id, event_ts, api_type, millis FROM service_calls
WHERE event_ts IS NOT NULL AND api_type IS NOT NULL AND millis IS NOT NULL
"""

FEED_CALLS_SQL = VALID_CALLS

_TRIMMED = rf"regexp_replace(EventDate, '^{_WS}+|{_WS}+$', '', 'g')"
_ISO = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?))?"
        r"(?:Z| UTC|[+-][0-9]{2}:[0-9]{2})?$")
_TIME = f"regexp_extract({_TRIMMED}, '{_ISO}', 2)"
_ISO_TS = (
    f"CASE WHEN regexp_extract({_TRIMMED}, '{_ISO}', 1) <> '' THEN "
    f"TRY_CAST(regexp_extract({_TRIMMED}, '{_ISO}', 1) || ' ' || "
    f"CASE WHEN {_TIME} = '' THEN '00:00:00' WHEN length({_TIME}) = 5 THEN {_TIME} || ':00' ELSE {_TIME} END "
    "AS TIMESTAMP) END"
)
_PHRASE = rf"(?i)(API{_WS}+\p{{Nd}}+){_WS}+time taken millis{_WS}*={_WS}*([0-9]+)"
_TOKENS_KEY = r"(API \p{Nd}+)"
_TOKENS_MS = r"millis = ([0-9]+)"

PARSED_PHRASE = f"""
SELECT line_id, {_ISO_TS} AS event_ts,
       NULLIF(regexp_extract(EventComments, '{_PHRASE}', 1), '') AS api_type,
       TRY_CAST(NULLIF(regexp_extract(EventComments, '{_PHRASE}', 2), '') AS BIGINT) AS millis
FROM latency_log
"""

PARSED_TOKENS = f"""
SELECT line_id, {_ISO_TS} AS event_ts,
       NULLIF(regexp_extract(EventComments, '{_TOKENS_KEY}', 1), '') AS api_type,
       TRY_CAST(NULLIF(regexp_extract(EventComments, '{_TOKENS_MS}', 1), '') AS BIGINT) AS millis
FROM latency_log
"""

LOG_TO_CALLS_TABLE_SQL = f"""
SELECT line_id, event_ts, api_type, millis FROM ({PARSED_PHRASE}) p
WHERE event_ts IS NOT NULL AND api_type IS NOT NULL AND millis IS NOT NULL
"""

TOKENS_CALLS_TABLE_SQL = f"""
SELECT line_id, event_ts, api_type, millis FROM ({PARSED_TOKENS}) p
WHERE event_ts IS NOT NULL AND api_type IS NOT NULL AND millis IS NOT NULL
"""

EVENT_TIME_PARSE_SQL = f"""
SELECT line_id, COALESCE({_ISO_TS}, try_strptime({_TRIMMED}, '%d/%m/%Y %H:%M:%S')) AS event_ts
FROM latency_log
"""

PARSE_REJECT_COUNTS_SQL = f"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE event_ts IS NOT NULL AND api_type IS NOT NULL AND millis IS NOT NULL) AS calls,
       count(*) FILTER (WHERE event_ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE event_ts IS NOT NULL AND (api_type IS NULL OR millis IS NULL)) AS bad_comment
FROM ({PARSED_PHRASE}) p
"""


def _daily(calls: str) -> str:
    return f"""
SELECT CAST(event_ts AS DATE) AS event_date, api_type,
       quantile_cont(millis, 0.5) AS median_ms, min(millis) AS min_ms, max(millis) AS max_ms
FROM ({calls}) c GROUP BY 1, 2
"""


DAILY_LATENCY_STATS_SQL = _daily(VALID_CALLS)
LOG_DAILY_STATS_SQL = _daily(LOG_TO_CALLS_TABLE_SQL)

MONTHLY_MEDIAN_SQL = f"""
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, api_type,
       quantile_cont(millis, 0.5) AS median_ms
FROM ({VALID_CALLS}) c GROUP BY 1, 2
"""

MONTHLY_MIN_MAX_SQL = f"""
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, api_type,
       min(millis) AS min_ms, max(millis) AS max_ms
FROM ({VALID_CALLS}) c GROUP BY 1, 2
"""

def _aligned(grain: str, label_format: str, values: dict[str, str]) -> str:
    """Per API, one list per statistic over every bucket holding any call, nulls in place."""
    cols = ", ".join(f"{expr} AS {name}" for name, expr in values.items())
    lists = ", ".join(f"list(CAST(s.{name} AS DOUBLE) ORDER BY x.bucket) AS {name}" for name in values)
    return f"""
WITH s AS (
  SELECT CAST(date_trunc('{grain}', event_ts) AS DATE) AS bucket, api_type, {cols}
  FROM ({VALID_CALLS}) c GROUP BY 1, 2
),
x AS (SELECT DISTINCT bucket FROM s),
a AS (SELECT DISTINCT api_type FROM s)
SELECT a.api_type, list(strftime(x.bucket, '{label_format}') ORDER BY x.bucket) AS labels, {lists}
FROM a CROSS JOIN x LEFT JOIN s ON s.api_type = a.api_type AND s.bucket = x.bucket
GROUP BY a.api_type
"""


DAILY_ALIGNED_SERIES_SQL = _aligned("day", "%Y-%m-%d", {"values": "quantile_cont(millis, 0.5)"})
DAILY_EXTREME_SERIES_SQL = _aligned("day", "%Y-%m-%d", {"min_values": "min(millis)", "max_values": "max(millis)"})
MONTHLY_ALIGNED_SERIES_SQL = _aligned("month", "%b %Y", {"values": "quantile_cont(millis, 0.5)"})
MONTHLY_EXTREME_SERIES_SQL = _aligned("month", "%b %Y", {"min_values": "min(millis)", "max_values": "max(millis)"})


YOY_MEDIAN_SQL = f"""
SELECT api_type, CAST(year(event_ts) AS INTEGER) AS year, CAST(month(event_ts) AS INTEGER) AS month_num,
       monthname(event_ts) AS month_name, quantile_cont(millis, 0.5) AS median_ms
FROM ({VALID_CALLS}) c GROUP BY 1, 2, 3, 4
"""

_CLOCK = "['12AM-6AM','6AM-12PM','12PM-6PM','6PM-12AM']"
_NAMED = ("['00:00-06:00 (Night)','06:00-12:00 (Morning)','12:00-18:00 (Afternoon)',"
          "'18:00-24:00 (Evening)']")

TIMEFRAME_DAILY_MEDIAN_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) // 6 AS INTEGER) AS frame_idx,
       {_CLOCK}[hour(event_ts) // 6 + 1] AS timeframe, api_type, quantile_cont(millis, 0.5) AS median_ms
FROM ({VALID_CALLS}) c GROUP BY 1, 2, 3, 4
"""

HOURLY_MEDIAN_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS hour, api_type,
       quantile_cont(millis, 0.5) AS median_ms
FROM ({VALID_CALLS}) c GROUP BY 1, 2, 3
"""

_RANKED_DAYS = f"""
SELECT event_date, api_type, max_ms,
       CAST(row_number() OVER (PARTITION BY api_type ORDER BY max_ms DESC, event_date) AS INTEGER) AS day_rank
FROM (SELECT CAST(event_ts AS DATE) AS event_date, api_type, max(millis) AS max_ms
      FROM ({VALID_CALLS}) c GROUP BY 1, 2) d
"""

SLOWEST_DAYS_RANKED_SQL = f"SELECT * FROM ({_RANKED_DAYS}) r WHERE day_rank <= 5"

SLOWEST_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY max_ms DESC, api_type, event_date) AS position,
       event_date, api_type, max_ms, day_rank
FROM ({SLOWEST_DAYS_RANKED_SQL}) t
"""

API_CATALOGUE_SQL = f"""
SELECT api_type, CAST(row_number() OVER (ORDER BY api_type) - 1 AS INTEGER) AS ordinal,
       CAST((row_number() OVER (ORDER BY api_type) - 1) % 12 AS INTEGER) AS slot
FROM (SELECT DISTINCT api_type FROM ({VALID_CALLS}) c) a
"""

YEAR_CATALOGUE_SQL = f"""
SELECT year, CAST(row_number() OVER (ORDER BY year) - 1 AS INTEGER) AS ordinal,
       CAST((row_number() OVER (ORDER BY year) - 1) % 8 AS INTEGER) AS slot
FROM (SELECT DISTINCT CAST(year(event_ts) AS INTEGER) AS year FROM ({VALID_CALLS}) c) y
"""


def _summary(calls: str) -> str:
    return f"""
WITH s AS (SELECT count(*) AS records, count(DISTINCT api_type) AS apis,
                  min(CAST(event_ts AS DATE)) AS first_date, max(CAST(event_ts AS DATE)) AS last_date
           FROM ({calls}) c)
SELECT records, apis, first_date, last_date, CAST(last_date - first_date AS INTEGER) AS span_days,
       format('{{:,}}', records) AS records_label,
       CASE WHEN last_date - first_date < 365 THEN CAST(last_date - first_date AS VARCHAR) || 'd'
            ELSE CAST((last_date - first_date) // 365 AS VARCHAR) || 'y '
                 || CAST(((last_date - first_date) % 365) // 30 AS VARCHAR) || 'm' END AS span_label,
       strftime(first_date, '%b %Y') || ' – ' || strftime(last_date, '%b %Y') AS range_label
FROM s
"""


DATASET_SUMMARY_SQL = _summary(VALID_CALLS)
REPORT_A_SUMMARY_SQL = _summary(LOG_TO_CALLS_TABLE_SQL)

DATE_SPINE_SQL = f"""
SELECT CAST(d AS DATE) AS event_date, strftime(CAST(d AS DATE), '%Y-%m-%d') AS day_label
FROM (SELECT unnest(generate_series(min(CAST(event_ts AS DATE)), max(CAST(event_ts AS DATE)), INTERVAL 1 DAY)) AS d
      FROM ({VALID_CALLS}) c HAVING count(*) > 0) s
"""

CALENDAR_COLUMNS_SQL = f"""
SELECT call_id, CAST(event_ts AS DATE) AS event_date, CAST(date_trunc('month', event_ts) AS DATE) AS month_start,
       CAST(month(event_ts) AS INTEGER) AS month_num, monthname(event_ts) AS month_name,
       CAST(year(event_ts) AS INTEGER) AS year, CAST(hour(event_ts) AS INTEGER) AS hour,
       CAST(hour(event_ts) // 6 AS INTEGER) AS frame_idx, {_CLOCK}[hour(event_ts) // 6 + 1] AS timeframe
FROM ({VALID_CALLS}) c
"""

_WINDOW_CALLS = f"""
SELECT * FROM ({VALID_CALLS}) v
WHERE event_ts >= TIMESTAMP '2022-07-01 00:00:00' AND event_ts < TIMESTAMP '2025-12-01 00:00:00'
"""

TIMEFRAME_GRID_SQL = f"""
WITH c AS ({_WINDOW_CALLS}),
m AS (SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) // 6 AS INTEGER) AS frame_idx,
             api_type, quantile_cont(millis, 0.5) AS median_ms FROM c GROUP BY 1, 2, 3),
d AS (SELECT CAST(unnest(generate_series(min(CAST(event_ts AS DATE)), max(CAST(event_ts AS DATE)),
                                          INTERVAL 1 DAY)) AS DATE) AS event_date FROM c),
a AS (SELECT DISTINCT api_type FROM c),
f AS (SELECT CAST(unnest(range(0, 4)) AS INTEGER) AS frame_idx)
SELECT d.event_date, f.frame_idx, {_CLOCK}[f.frame_idx + 1] AS timeframe, a.api_type, m.median_ms
FROM d CROSS JOIN f CROSS JOIN a
LEFT JOIN m ON m.event_date = d.event_date AND m.frame_idx = f.frame_idx AND m.api_type = a.api_type
"""

_YOY = f"""
SELECT api_type, CAST(year(event_ts) AS INTEGER) AS year, CAST(month(event_ts) AS INTEGER) AS month_num,
       quantile_cont(millis, 0.5) AS median_ms
FROM ({VALID_CALLS}) c GROUP BY 1, 2, 3
"""

YOY_GRID_OBSERVED_SQL = f"""
WITH m AS ({_YOY}), p AS (SELECT DISTINCT api_type, year FROM m),
g AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month_num)
SELECT p.api_type, p.year, g.month_num, m.median_ms
FROM p CROSS JOIN g
LEFT JOIN m ON m.api_type = p.api_type AND m.year = p.year AND m.month_num = g.month_num
"""

YOY_GRID_ALL_YEARS_SQL = f"""
WITH m AS ({_YOY}), a AS (SELECT DISTINCT api_type FROM m), y AS (SELECT DISTINCT year FROM m),
g AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month_num)
SELECT a.api_type, y.year, g.month_num, m.median_ms
FROM a CROSS JOIN y CROSS JOIN g
LEFT JOIN m ON m.api_type = a.api_type AND m.year = y.year AND m.month_num = g.month_num
"""

_SCHEMES = "SELECT DISTINCT scheme, frame_idx, start_hour, end_hour, label FROM frame_schemes"

FRAME_ASSIGNMENT_SQL = f"""
SELECT c.call_id, f.scheme, f.frame_idx, f.label
FROM ({VALID_CALLS}) c JOIN ({_SCHEMES}) f
  ON hour(c.event_ts) >= f.start_hour AND hour(c.event_ts) < f.end_hour
"""

CUSTOM_FRAME_MEDIANS_SQL = f"""
SELECT f.scheme, CAST(c.event_ts AS DATE) AS event_date, f.frame_idx, f.label, c.api_type,
       quantile_cont(c.millis, 0.5) AS median_ms
FROM ({VALID_CALLS}) c JOIN ({_SCHEMES}) f
  ON hour(c.event_ts) >= f.start_hour AND hour(c.event_ts) < f.end_hour
GROUP BY 1, 2, 3, 4, 5
"""

_KEPT = f"""
SELECT r.request_id, r.top_k, r.frame_scheme, c.*
FROM report_requests r JOIN ({VALID_CALLS}) c
  ON (r.include_apis IS NULL OR COALESCE(list_contains(r.include_apis, c.api_type), false))
 AND (r.exclude_apis IS NULL OR NOT COALESCE(list_contains(r.exclude_apis, c.api_type), false))
 AND (r.range_start IS NULL OR c.event_ts >= r.range_start)
 AND (r.range_end IS NULL OR c.event_ts < r.range_end)
"""

REQUEST_SELECTION_COUNTS_SQL = f"""
SELECT r.request_id, count(k.call_id) AS calls, count(DISTINCT k.api_type) AS apis
FROM report_requests r LEFT JOIN ({_KEPT}) k ON k.request_id = r.request_id
GROUP BY r.request_id
"""

SAVED_REQUEST_DAILY_MEDIANS_SQL = f"""
SELECT request_id, CAST(event_ts AS DATE) AS event_date, api_type, quantile_cont(millis, 0.5) AS median_ms
FROM ({_KEPT}) k GROUP BY 1, 2, 3
"""

SAVED_REQUEST_YOY_GRID_SQL = f"""
WITH m AS (
  SELECT request_id, api_type, CAST(year(event_ts) AS INTEGER) AS year,
         CAST(month(event_ts) AS INTEGER) AS month_num, quantile_cont(millis, 0.5) AS median_ms
  FROM ({_KEPT}) k GROUP BY 1, 2, 3, 4
),
p AS (SELECT DISTINCT request_id, api_type, year FROM m),
g AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month_num)
SELECT p.request_id, p.api_type, p.year, g.month_num, m.median_ms
FROM p CROSS JOIN g
LEFT JOIN m ON m.request_id = p.request_id AND m.api_type = p.api_type AND m.year = p.year
           AND m.month_num = g.month_num
"""

SAVED_REQUEST_SLOWEST_DAYS_SQL = f"""
SELECT request_id, api_type, day_rank, event_date, max_ms FROM (
  SELECT request_id, api_type, event_date, max_ms, top_k,
         CAST(row_number() OVER (PARTITION BY request_id, api_type ORDER BY max_ms DESC, event_date) AS INTEGER)
           AS day_rank
  FROM (SELECT request_id, top_k, api_type, CAST(event_ts AS DATE) AS event_date, max(millis) AS max_ms
        FROM ({_KEPT}) k GROUP BY 1, 2, 3, 4) d) r
WHERE day_rank <= top_k
"""

SAVED_REQUEST_FRAME_MEDIANS_SQL = f"""
SELECT k.request_id, CAST(k.event_ts AS DATE) AS event_date, f.frame_idx, f.label, k.api_type,
       quantile_cont(k.millis, 0.5) AS median_ms
FROM ({_KEPT}) k JOIN ({_SCHEMES}) f
  ON f.scheme = k.frame_scheme AND hour(k.event_ts) >= f.start_hour AND hour(k.event_ts) < f.end_hour
GROUP BY 1, 2, 3, 4, 5
"""

REPORT_B_DAILY_MEDIAN_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, api_type, quantile_cont(millis, 0.5) AS median_ms
FROM ({TOKENS_CALLS_TABLE_SQL}) c GROUP BY 1, 2
"""

REPORT_B_YOY_MEDIAN_SQL = f"""
SELECT api_type, CAST(year(event_ts) AS INTEGER) AS year, CAST(month(event_ts) AS INTEGER) AS month_num,
       monthname(event_ts) AS month_name, quantile_cont(millis, 0.5) AS median_ms
FROM ({TOKENS_CALLS_TABLE_SQL}) c GROUP BY 1, 2, 3, 4
"""

REPORT_B_FRAME_MEDIANS_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) // 6 AS INTEGER) AS frame_idx,
       {_NAMED}[hour(event_ts) // 6 + 1] AS time_window, api_type, quantile_cont(millis, 0.5) AS median_ms
FROM ({TOKENS_CALLS_TABLE_SQL}) c GROUP BY 1, 2, 3, 4
"""

REPORT_B_SLOWEST_DAYS_SQL = f"""
SELECT event_date, api_type, max_ms, day_rank FROM (
  SELECT event_date, api_type, max_ms,
         CAST(row_number() OVER (PARTITION BY api_type ORDER BY max_ms DESC, event_date) AS INTEGER) AS day_rank
  FROM (SELECT CAST(event_ts AS DATE) AS event_date, api_type, max(millis) AS max_ms
        FROM ({TOKENS_CALLS_TABLE_SQL}) c GROUP BY 1, 2) d) r
WHERE day_rank <= 5
"""


YOY_MATRIX_SQL = f"""
WITH m AS ({_YOY}), p AS (SELECT DISTINCT api_type, year FROM m),
g AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month_num)
SELECT p.api_type, p.year, list(m.median_ms ORDER BY g.month_num) AS months
FROM p CROSS JOIN g
LEFT JOIN m ON m.api_type = p.api_type AND m.year = p.year AND m.month_num = g.month_num
GROUP BY p.api_type, p.year
"""

TIMEFRAME_SERIES_SQL = f"""
SELECT frame_idx, timeframe, api_type,
       list(strftime(event_date, '%Y-%m-%d') ORDER BY event_date) AS labels,
       list(median_ms ORDER BY event_date) AS "values"
FROM ({TIMEFRAME_GRID_SQL}) g
GROUP BY frame_idx, timeframe, api_type
"""

# Twice the median is a whole number, so half-up rounding to hundredths of a
# second is integer arithmetic on it.
_CENTS = "((CAST(2 * median_ms AS BIGINT) + 10) // 20)"
DURATION_LABELS_SQL = f"""
SELECT event_date, api_type, median_ms,
       CASE WHEN median_ms IS NULL THEN 'N/A'
            WHEN median_ms < 1000 THEN
                 (CASE WHEN median_ms = floor(median_ms) THEN CAST(CAST(median_ms AS BIGINT) AS VARCHAR)
                       ELSE CAST(median_ms AS VARCHAR) END) || 'ms'
            ELSE printf('%d.%02ds', {_CENTS} // 100, {_CENTS} % 100) END AS median_label
FROM ({DAILY_LATENCY_STATS_SQL}) d
"""

YOY_COMPARISON_SQL = f"""
WITH m AS (SELECT api_type, month(event_ts) AS month_num, year(event_ts) AS year, quantile_cont(millis, 0.5) AS ms
           FROM ({VALID_CALLS}) c GROUP BY ALL)
SELECT a.api_type, a.month_num, a.year, b.year AS base_year, a.ms AS median_ms, b.ms AS base_ms,
       a.ms / nullif(b.ms, 0) AS ratio
FROM m a JOIN m b ON a.api_type = b.api_type AND a.month_num = b.month_num AND b.year < a.year
"""

LATENCY_PATTERNS_SQL = f"""
WITH c AS (SELECT api_type, millis, 'month' AS kind, month(event_ts) AS slot FROM ({VALID_CALLS}) c
           UNION ALL SELECT api_type, millis, 'frame', hour(event_ts) // 6 FROM ({VALID_CALLS}) c),
s AS (SELECT api_type, kind, slot, quantile_cont(millis, 0.5) AS slot_ms FROM c GROUP BY ALL),
r AS (SELECT s.api_type, s.kind, s.slot, quantile_cont(c.millis, 0.5) AS rest_ms FROM s JOIN c
      ON s.api_type = c.api_type AND s.kind = c.kind AND s.slot <> c.slot GROUP BY ALL)
SELECT api_type, kind, slot, slot_ms, rest_ms, slot_ms / nullif(rest_ms, 0) AS uplift
FROM s LEFT JOIN r USING (api_type, kind, slot)
"""

REPORT_RECONCILIATION_SQL = f"""
WITH a AS (SELECT CAST(event_ts AS DATE) AS event_date, api_type, count(*) AS n, quantile_cont(millis, 0.5) AS ms
           FROM ({LOG_TO_CALLS_TABLE_SQL}) c GROUP BY ALL),
b AS (SELECT CAST(event_ts AS DATE) AS event_date, api_type, count(*) AS n, quantile_cont(millis, 0.5) AS ms
      FROM ({TOKENS_CALLS_TABLE_SQL}) c GROUP BY ALL)
SELECT event_date, api_type, coalesce(a.n, 0) AS calls_a, coalesce(b.n, 0) AS calls_b, a.ms AS median_a, b.ms AS median_b
FROM a FULL JOIN b USING (event_date, api_type)
"""

INCIDENT_DRILLDOWN_SQL = f"""
WITH c AS ({VALID_CALLS}),
d AS (SELECT api_type, CAST(event_ts AS DATE) AS d, max(millis) AS top FROM c GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY api_type ORDER BY top DESC, d) AS day_rank FROM d QUALIFY day_rank <= 5),
p AS (SELECT k.api_type, day_rank, min(event_ts) AS peak_ts FROM k JOIN c
      ON c.api_type = k.api_type AND CAST(event_ts AS DATE) = d AND millis = top GROUP BY ALL)
SELECT p.api_type, day_rank, date_trunc('hour', event_ts) AS hour_start, peak_ts, count(*) AS calls,
       quantile_cont(millis, 0.5) AS median_ms, max(millis) AS max_ms
FROM p JOIN c ON c.api_type = p.api_type AND event_ts >= date_trunc('hour', peak_ts) - INTERVAL 24 HOUR
            AND event_ts < date_trunc('hour', peak_ts) + INTERVAL 24 HOUR
GROUP BY ALL
"""

HOURLY_GRID_SQL = f"""
WITH c AS (SELECT *, CAST(event_ts AS DATE) AS event_date, hour(event_ts) AS h FROM ({VALID_CALLS}) c),
days AS (SELECT CAST(unnest(generate_series(DATE '2022-07-01', DATE '2025-11-30', INTERVAL 1 DAY)) AS DATE) AS event_date
         UNION SELECT event_date FROM c),
slots AS (SELECT * FROM days, (SELECT DISTINCT api_type FROM c), (SELECT unnest(range(24)) AS h)),
m AS (SELECT event_date, api_type, h, quantile_cont(millis, 0.5) AS ms FROM c GROUP BY ALL)
SELECT event_date, api_type, list(ms ORDER BY h) AS values
FROM slots LEFT JOIN m USING (event_date, api_type, h) GROUP BY ALL
"""

NIGHTLY_REPORT_RUNS_SQL = f"""
WITH calls AS ({LOG_TO_CALLS_TABLE_SQL}),
arrived AS (SELECT l.ingest_ts::DATE AS run_date, c.event_ts::DATE AS event_date, c.api_type, c.millis
                 FROM calls c JOIN latency_log l USING (line_id)),
runs AS (SELECT DISTINCT run_date, event_date, api_type FROM arrived)
SELECT r.run_date, r.event_date, r.api_type, count(*) AS calls, median(a.millis) AS median_ms
FROM runs r JOIN arrived a ON a.event_date = r.event_date AND a.api_type = r.api_type AND a.run_date <= r.run_date
GROUP BY ALL
"""

AUDITED_LOG_LOAD_SQL = f"""
WITH p AS (SELECT p.*, l.host, l.ingest_ts, l.EventDate, l.EventComments FROM ({PARSED_PHRASE}) p JOIN latency_log l USING (line_id)),
c AS (SELECT host, ingest_ts::DATE AS ingest_date,
             CASE WHEN event_ts IS NULL THEN 'bad_time' WHEN api_type IS NULL OR millis IS NULL THEN 'bad_comment'
                  WHEN row_number() OVER (PARTITION BY host, EventDate, EventComments ORDER BY ingest_ts, line_id) > 1
                  THEN 'replay' ELSE 'call' END AS class FROM p)
SELECT host, ingest_date, count(*) AS lines, count(*) FILTER (class = 'call') AS calls,
       count(*) FILTER (class = 'replay') AS replays, count(*) FILTER (class = 'bad_time') AS bad_time,
       count(*) FILTER (class = 'bad_comment') AS bad_comment
FROM c GROUP BY ALL
"""

DAILY_BASELINE_CHECK_SQL = f"""
WITH c AS (SELECT event_ts::DATE AS event_date, api_type, millis FROM ({VALID_CALLS}) v),
d AS (SELECT event_date, api_type, median(millis) AS median_ms FROM c GROUP BY ALL),
u AS (SELECT d.event_date, d.api_type, count(*) AS usual_calls, median(c.millis) AS usual_ms
      FROM d JOIN c ON c.api_type = d.api_type AND c.event_date BETWEEN d.event_date - 28 AND d.event_date - 1 GROUP BY ALL)
SELECT event_date, api_type, median_ms, coalesce(usual_calls, 0) AS usual_calls, usual_ms,
       median_ms / nullif(usual_ms, 0) AS ratio
FROM d LEFT JOIN u USING (event_date, api_type)
"""

LATENCY_LEVEL_SHIFTS_SQL = f"""
WITH c AS (SELECT event_ts::DATE AS event_date, api_type, millis FROM ({VALID_CALLS}) v),
d AS (SELECT event_date, api_type, median(millis) AS m,
             row_number() OVER (PARTITION BY api_type ORDER BY event_date) AS i, count(*) OVER (PARTITION BY api_type) AS n
      FROM c GROUP BY event_date, api_type),
s AS (SELECT t.api_type, t.event_date AS shift_date, t.n, sum(sign(b.m - a.m))::BIGINT AS score
      FROM d t JOIN d a ON a.api_type = t.api_type AND a.i < t.i JOIN d b ON b.api_type = t.api_type AND b.i >= t.i
      GROUP BY t.api_type, t.event_date, t.n QUALIFY row_number() OVER (PARTITION BY t.api_type ORDER BY abs(score) DESC, t.event_date) = 1)
SELECT s.api_type, shift_date, score, least(1, 2 * exp(-6.0 * score::DOUBLE * score / (n::DOUBLE * n * n + n * n))) AS p_value,
       median(millis) FILTER (event_date < shift_date) AS before_ms, median(millis) FILTER (event_date >= shift_date) AS after_ms
FROM s JOIN c USING (api_type) GROUP BY ALL
"""

CAPACITY_CHECK_SQL = f"""
WITH c AS (SELECT api_type, event_ts, millis, count(*) OVER (ORDER BY event_ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING
                                                             AND INTERVAL 1 MICROSECOND PRECEDING) AS load
           FROM ({VALID_CALLS}) v)
SELECT api_type, (hour(event_ts) // 6)::INT AS frame_idx, load, count(*) AS calls, median(millis) AS median_ms
FROM c GROUP BY ALL
"""
