"""What the queries return, stated independently as SQL for DuckDB over the same tables.

Each constant is one statement over views named like the stored tables
(``log_lines``, ``log_files``, ...). They restate the line grammar from
scratch (trailing blanks stripped, split on white-space runs, tokens 0, 1,
2, 3 and 5, the ISO time of day) and use the default parameters of the
Spark queries. The test suite runs both and compares the rows.

DuckDB's regex engine is RE2, so only patterns without Java-only syntax are
used here; Java-specific validation (saved configurations) has no statement.
"""

from __future__ import annotations

from logsift.functions.params import time_of_day_ns

WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"
TIME_RE = r"^([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{0,9}))?)?$"
PATTERN = r"[\d]+"
LO = time_of_day_ns("23:51:59.824")
HI = time_of_day_ns("23:53:23.748")


def utf16_len(x: str) -> str:
    return rf"(length({x}) + length(regexp_replace({x}, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"


def _time_group(i: int) -> str:
    return f"regexp_extract(t[1], '{TIME_RE}', {i})"


# One row per line_id with its parsed fields: the base of every statement below.
PARSED = f"""
WITH lines AS (
  SELECT line_id, any_value(file_id) AS file_id, any_value(host) AS host, any_value(line_no) AS line_no,
         any_value(value) AS value, make_timestamp(epoch_us(min(ingested_at))) AS first_ingested_at,
         make_timestamp(epoch_us(max(ingested_at))) AS last_ingested_at,
         count(*) AS deliveries
  FROM log_lines GROUP BY line_id),
body AS (SELECT *, regexp_replace(value, '{WS}+$', '') AS b FROM lines),
tok AS (SELECT *, regexp_split_to_array(b, '{WS}+') AS t FROM body),
parsed AS (
  SELECT line_id, file_id, host, line_no, value, first_ingested_at, last_ingested_at, deliveries,
    coalesce(len(t), 0) AS n_tokens, t[1] AS time_text, t[2] AS thread, t[3] AS level, t[4] AS logger, t[6] AS msg_token,
    CASE WHEN coalesce(len(t), 0) >= 6 THEN regexp_extract(b, '(?s)^(?:{NON_WS}*{WS}+){{5}}(.*)$', 1) END AS message,
    CASE WHEN regexp_matches(t[1], '{TIME_RE}') THEN
      (CAST({_time_group(1)} AS BIGINT) * 3600 + CAST({_time_group(2)} AS BIGINT) * 60
       + coalesce(TRY_CAST({_time_group(3)} AS BIGINT), 0)) * 1000000000
       + CAST(rpad({_time_group(4)}, 9, '0') AS BIGINT)
    END AS time_ns
  FROM tok),
files AS (SELECT file_id, lower(trim(host)) AS file_host, log_date FROM log_files)
"""

WELL_FORMED = "n_tokens >= 6 AND time_ns IS NOT NULL"
HIT = f"regexp_matches(msg_token, '{PATTERN}')"
ERROR_HIT = f"{WELL_FORMED} AND level = 'ERROR' AND {HIT}"
IN_WINDOW = f"time_ns > {LO} AND time_ns < {HI}"


def _hms(seconds: str) -> str:
    return f"printf('%02d:%02d:%02d', ({seconds}) // 3600, (({seconds}) % 3600) // 60, ({seconds}) % 60)"


def _hm(time_ns: str) -> str:
    return f"printf('%02d:%02d', ({time_ns}) // 3600000000000, (({time_ns}) // 60000000000) % 60)"


LEVEL_COUNTS_IN_WINDOW = PARSED + f"SELECT level, count(*) AS n FROM parsed WHERE {WELL_FORMED} AND {IN_WINDOW} AND {HIT} GROUP BY level"

LEVEL_COUNTS_IN_WINDOW_FULL_MESSAGE = (
    PARSED
    + f"SELECT level, count(*) AS n FROM parsed WHERE {WELL_FORMED} AND {IN_WINDOW} AND regexp_matches(message, '{PATTERN}') GROUP BY level"
)

BUSIEST_ERROR_SECONDS = (
    PARSED
    + f"SELECT split_part(time_text, '.', 1) AS bucket, count(*) AS n FROM parsed WHERE {ERROR_HIT} GROUP BY 1 ORDER BY n DESC, bucket"
)

BUSIEST_ERROR_INTERVALS = (
    PARSED
    + f"SELECT {_hms('time_ns // 1000000000')} AS bucket, count(*) AS n FROM parsed WHERE {ERROR_HIT} GROUP BY 1 ORDER BY n DESC, bucket"
)

TOP_K_ERROR_SECONDS = PARSED + f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, bucket) AS INTEGER) AS rank, bucket, n FROM (
  SELECT split_part(time_text, '.', 1) AS bucket, count(*) AS n FROM parsed WHERE {ERROR_HIT} GROUP BY 1)
QUALIFY rank <= 10
"""

LEVEL_COUNTS = PARSED + "SELECT level, count(*) AS n FROM parsed WHERE n_tokens >= 3 GROUP BY level"

LEVEL_COUNTS_SHARDED = (
    PARSED
    + "SELECT CAST(CASE WHEN level = 'INFO' THEN 1 ELSE 0 END AS INTEGER) AS shard, level, count(*) AS n "
    "FROM parsed WHERE n_tokens >= 3 GROUP BY level"
)

RUN_SELECTED_REPORT = PARSED + f"SELECT level AS key, count(*) AS value FROM parsed WHERE {WELL_FORMED} AND {IN_WINDOW} AND {HIT} GROUP BY level"

LONGEST_MESSAGE_BY_LEVEL = PARSED + f"SELECT level, max({utf16_len('msg_token')}) AS max_len FROM parsed WHERE n_tokens >= 6 GROUP BY level"

LONGEST_MATCHING_MESSAGE = (
    PARSED + f"SELECT level, max({utf16_len('msg_token')}) AS max_len FROM parsed WHERE n_tokens >= 6 AND {HIT} GROUP BY level"
)

LONGEST_PATTERN_INSTANCE = PARSED + f"""
SELECT level, match_len, msg_len FROM (
  SELECT level,
         list_max(list_transform(regexp_extract_all(msg_token, '{PATTERN}', 0), lambda x: {utf16_len('x')})) AS match_len,
         {utf16_len('msg_token')} AS msg_len
  FROM parsed WHERE n_tokens >= 6 AND {HIT})
QUALIFY row_number() OVER (PARTITION BY level ORDER BY match_len DESC, msg_len DESC) = 1
"""

PATTERN_INSTANCE_COUNTS = PARSED + f"""
SELECT level, instance, count(*) AS n FROM (
  SELECT level, unnest(regexp_extract_all(msg_token, '{PATTERN}', 0)) AS instance
  FROM parsed WHERE {WELL_FORMED} AND {IN_WINDOW})
WHERE instance <> '' GROUP BY level, instance
"""

LEVEL_COUNTS_BY_INTERVAL = PARSED + f"""
SELECT interval_id, level, count(*) AS n FROM parsed
JOIN (VALUES ('a', {time_of_day_ns('00:00')}, {time_of_day_ns('08:00')}),
             ('b', {time_of_day_ns('06:00')}, {time_of_day_ns('18:00')}),
             ('c', {time_of_day_ns('16:00')}, {time_of_day_ns('23:59:59.999')})) AS iv(interval_id, lo, hi)
  ON time_ns > lo AND time_ns < hi
WHERE {WELL_FORMED} AND {HIT} GROUP BY interval_id, level
"""

LEVEL_COUNTS_BY_WINDOW_TABLE = PARSED + f""",
win AS (
  SELECT window_id, set_name,
    CASE WHEN regexp_matches(start_time, '{TIME_RE}') THEN
      (CAST(regexp_extract(start_time, '{TIME_RE}', 1) AS BIGINT) * 3600 + CAST(regexp_extract(start_time, '{TIME_RE}', 2) AS BIGINT) * 60
       + coalesce(TRY_CAST(regexp_extract(start_time, '{TIME_RE}', 3) AS BIGINT), 0)) * 1000000000
       + CAST(rpad(regexp_extract(start_time, '{TIME_RE}', 4), 9, '0') AS BIGINT) END AS lo,
    CASE WHEN regexp_matches(end_time, '{TIME_RE}') THEN
      (CAST(regexp_extract(end_time, '{TIME_RE}', 1) AS BIGINT) * 3600 + CAST(regexp_extract(end_time, '{TIME_RE}', 2) AS BIGINT) * 60
       + coalesce(TRY_CAST(regexp_extract(end_time, '{TIME_RE}', 3) AS BIGINT), 0)) * 1000000000
       + CAST(rpad(regexp_extract(end_time, '{TIME_RE}', 4), 9, '0') AS BIGINT) END AS hi
  FROM time_windows)
SELECT window_id, set_name, level, count(*) AS n FROM parsed JOIN win ON time_ns > lo AND time_ns < hi
WHERE {WELL_FORMED} AND {HIT} GROUP BY window_id, set_name, level
"""

QUARANTINE_MALFORMED_LINES = PARSED + """
SELECT line_id, value, CASE WHEN n_tokens < 3 THEN 'no_level' WHEN n_tokens < 6 THEN 'no_message' ELSE 'bad_time' END AS reason
FROM parsed WHERE n_tokens < 6 OR time_ns IS NULL
"""

DEDUPE_REDELIVERED_LINES = PARSED + """
SELECT line_id, file_id, host, line_no, value, first_ingested_at, last_ingested_at, deliveries FROM parsed
"""

PARSE_LOG_LINES = PARSED + """
SELECT line_id, parsed.file_id, host, line_no, value, first_ingested_at, files.log_date, time_text, time_ns, thread,
       level, logger, msg_token, message
FROM parsed LEFT JOIN files USING (file_id)
"""

SEARCH_LOG_LINES = PARSED + f"""
SELECT line_id, parsed.file_id, line_no, files.log_date, value FROM parsed LEFT JOIN files USING (file_id)
WHERE {WELL_FORMED} AND {HIT} ORDER BY parsed.file_id, line_no
"""

RANK_SAVED_COUNTS = r"""
SELECT run_id, split_part(value, chr(9), 1) AS bucket, CAST(substr(value, strpos(value, chr(9)) + 1) AS BIGINT) AS n
FROM saved_counts
WHERE strpos(value, chr(9)) > 0
  AND regexp_matches(substr(value, strpos(value, chr(9)) + 1), '^-?[0-9]+$')
  AND TRY_CAST(substr(value, strpos(value, chr(9)) + 1) AS BIGINT) IS NOT NULL
ORDER BY run_id, n DESC, bucket
"""

# ---------------------------------------------------------------- breakdowns

LEVEL_COUNTS_BY_HOST = PARSED + """
SELECT file_host AS host, level, count(*) AS n FROM parsed LEFT JOIN files USING (file_id)
WHERE n_tokens >= 3 GROUP BY file_host, level
"""

LEVEL_COUNTS_BY_APP = PARSED + """
SELECT app, level, count(*) AS n FROM parsed LEFT JOIN log_files USING (file_id)
WHERE n_tokens >= 3 GROUP BY app, level
"""

LEVEL_COUNTS_BY_DAY = PARSED + """
SELECT log_date, level, count(*) AS n FROM parsed LEFT JOIN files USING (file_id)
WHERE n_tokens >= 3 GROUP BY log_date, level
"""

DAILY_LEVEL_SHARE = PARSED + """
SELECT log_date, level, n, n / sum(n) OVER (PARTITION BY log_date) AS share FROM (
  SELECT log_date, level, count(*) AS n FROM parsed JOIN files USING (file_id)
  WHERE n_tokens >= 3 AND log_date IS NOT NULL GROUP BY log_date, level)
"""

DAY_OVER_DAY_LEVEL_CHANGE = PARSED + """,
daily AS (SELECT log_date, level, count(*) AS n FROM parsed JOIN files USING (file_id)
          WHERE n_tokens >= 3 AND log_date IS NOT NULL GROUP BY log_date, level)
SELECT d.log_date, d.level, d.n, coalesce(p.n, 0) AS prev_n, d.n - coalesce(p.n, 0) AS change
FROM daily d LEFT JOIN daily p ON p.level = d.level AND p.log_date = d.log_date - INTERVAL 1 DAY
"""

HOURLY_LEVEL_HEATMAP = PARSED + """
SELECT CAST(time_ns // 3600000000000 AS INTEGER) AS hour, level, count(*) AS n FROM parsed
WHERE n_tokens >= 3 AND time_ns IS NOT NULL GROUP BY 1, 2
"""

LEVEL_COUNTS_BY_LOGGER = PARSED + "SELECT logger, level, count(*) AS n FROM parsed WHERE n_tokens >= 4 GROUP BY logger, level"

HOST_LEVEL_PIVOT = PARSED + """
SELECT file_host AS host,
  count(*) FILTER (WHERE level = 'TRACE') AS "TRACE", count(*) FILTER (WHERE level = 'DEBUG') AS "DEBUG",
  count(*) FILTER (WHERE level = 'INFO') AS "INFO", count(*) FILTER (WHERE level = 'WARN') AS "WARN",
  count(*) FILTER (WHERE level = 'ERROR') AS "ERROR",
  count(*) FILTER (WHERE level NOT IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR')) AS other
FROM parsed LEFT JOIN files USING (file_id) WHERE n_tokens >= 3 GROUP BY file_host
"""

LEVEL_COUNTS_ROLLUP = PARSED + """
SELECT CASE grouping(file_host, level) WHEN 0 THEN 'host_level' WHEN 1 THEN 'host' ELSE 'total' END AS grouping,
       file_host AS host, level, count(*) AS n
FROM parsed LEFT JOIN files USING (file_id) WHERE n_tokens >= 3 GROUP BY ROLLUP (file_host, level)
"""

THREAD_ACTIVITY = PARSED + """
SELECT file_host AS host, thread, count(*) AS lines, count(*) FILTER (WHERE level = 'ERROR') AS error_lines,
  arg_min(time_text, (time_ns, time_text)) FILTER (WHERE time_ns IS NOT NULL) AS first_time,
  arg_min(time_text, (-time_ns, time_text)) FILTER (WHERE time_ns IS NOT NULL) AS last_time
FROM parsed LEFT JOIN files USING (file_id) WHERE n_tokens >= 3 GROUP BY file_host, thread
"""

BUSIEST_ERROR_SECONDS_BY_DATE = PARSED + f"""
SELECT log_date, bucket, n, CAST(row_number() OVER (PARTITION BY log_date ORDER BY n DESC, bucket) AS INTEGER) AS rank FROM (
  SELECT log_date, split_part(time_text, '.', 1) AS bucket, count(*) AS n
  FROM parsed LEFT JOIN files USING (file_id) WHERE {ERROR_HIT} GROUP BY 1, 2)
"""

PATTERN_HIT_RATE_BY_LEVEL = PARSED + f"""
SELECT level, count(*) AS lines, count(*) FILTER (WHERE {HIT}) AS matching,
       count(*) FILTER (WHERE {HIT}) / count(*) AS rate
FROM parsed WHERE n_tokens >= 6 GROUP BY level
"""

MESSAGE_TEMPLATE_COUNTS = PARSED + """
SELECT level, regexp_replace(message, '[0-9]+', '<N>', 'g') AS template, count(*) AS n, count(DISTINCT host) AS distinct_hosts
FROM parsed WHERE n_tokens >= 6 GROUP BY 1, 2
"""

TOP_ERROR_TEMPLATES = PARSED + """
SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date ORDER BY n DESC, template) AS INTEGER) AS rank, template, n FROM (
  SELECT log_date, regexp_replace(message, '[0-9]+', '<N>', 'g') AS template, count(*) AS n
  FROM parsed JOIN files USING (file_id)
  WHERE n_tokens >= 6 AND level = 'ERROR' AND log_date IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 10
"""

LONGEST_MESSAGES_TOP_K = PARSED + f"""
SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY msg_len DESC, line_id) AS INTEGER) AS rank,
       line_id, msg_len, msg_token
FROM (SELECT level, line_id, {utf16_len('msg_token')} AS msg_len, msg_token FROM parsed WHERE n_tokens >= 6)
QUALIFY rank <= 5
"""

NONSTANDARD_LEVELS = PARSED + """
SELECT level, count(*) AS n, min(line_id) AS example_line_id,
       upper(level) IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR') AS case_variant
FROM parsed WHERE n_tokens >= 3 AND level NOT IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR') GROUP BY level
"""

MESSAGE_LENGTH_HISTOGRAM = PARSED + f"""
SELECT level, CAST(pow(2, floor(log2(msg_len) + 1e-9)) AS BIGINT) AS bucket_lo, count(*) AS n
FROM (SELECT level, {utf16_len('msg_token')} AS msg_len FROM parsed WHERE n_tokens >= 6) GROUP BY 1, 2
"""

# ---------------------------------------------------------------- audits and sequences

MANIFEST_RECONCILE = """
SELECT f.file_id, 'no_lines' AS issue, CAST(0 AS BIGINT) AS lines FROM log_files f
WHERE NOT EXISTS (SELECT 1 FROM log_lines l WHERE l.file_id = f.file_id)
UNION ALL
SELECT file_id, 'not_listed', count(DISTINCT line_id) FROM log_lines l
WHERE NOT EXISTS (SELECT 1 FROM log_files f WHERE f.file_id = l.file_id) GROUP BY file_id
"""

LINE_NUMBER_GAPS = """
SELECT file_id, prev + 1 AS gap_start, line_no - 1 AS gap_end, line_no - 1 - prev AS missing FROM (
  SELECT file_id, line_no, coalesce(lag(line_no) OVER (PARTITION BY file_id ORDER BY line_no), 0) AS prev
  FROM (SELECT DISTINCT file_id, line_no FROM log_lines))
WHERE line_no > prev + 1
"""

OUT_OF_ORDER_LINES = PARSED + """
SELECT line_id, file_id, line_no, time_text, earlier - time_ns AS behind_ns FROM (
  SELECT *, max(time_ns) OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM parsed WHERE time_ns IS NOT NULL)
WHERE time_ns < earlier
"""

FIRST_LAST_ERROR_PER_FILE = PARSED + """
SELECT file_id, count(*) AS errors,
  min(line_no) AS first_line_no, arg_min(line_id, (line_no, line_id)) AS first_line_id,
  max(line_no) AS last_line_no, arg_max(line_id, (line_no, line_id)) AS last_line_id,
  arg_max(value, (line_no, line_id)) AS last_value
FROM parsed WHERE n_tokens >= 3 AND level = 'ERROR' GROUP BY file_id
"""

RUNNING_ERROR_TOTALS = PARSED + f"""
SELECT log_date, minute, errors,
       sum(errors) OVER (PARTITION BY log_date ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_errors
FROM (SELECT log_date, {_hm('time_ns')} AS minute, count(*) AS errors FROM parsed JOIN files USING (file_id)
      WHERE level = 'ERROR' AND time_ns IS NOT NULL AND log_date IS NOT NULL GROUP BY 1, 2)
"""

ERROR_SPIKE_MINUTES = PARSED + f"""
SELECT host, log_date, minute, errors, mean, stddev FROM (
  SELECT *, avg(errors) OVER (PARTITION BY host) AS mean, stddev_pop(errors) OVER (PARTITION BY host) AS stddev FROM (
    SELECT file_host AS host, log_date, {_hm('time_ns')} AS minute, count(*) AS errors FROM parsed JOIN files USING (file_id)
    WHERE level = 'ERROR' AND time_ns IS NOT NULL AND log_date IS NOT NULL GROUP BY 1, 2, 3))
WHERE errors > mean + 3 * stddev
"""

LATE_LINES = PARSED + """
SELECT line_id, file_id, make_timestamp(ev_us) AS event_time, first_ingested_at,
       CAST(floor((epoch_us(first_ingested_at) - ev_us) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT *, (date_diff('day', DATE '1970-01-01', log_date) * 86400000000 + time_ns // 1000) AS ev_us
      FROM parsed JOIN files USING (file_id) WHERE time_ns IS NOT NULL AND log_date IS NOT NULL)
WHERE epoch_us(first_ingested_at) - ev_us > 3600000000
"""

FILE_INGEST_AUDIT = PARSED + """
SELECT f.file_id, f.host, coalesce(count(p.line_id), 0) AS lines, coalesce(sum(p.deliveries), 0) AS deliveries,
  count(p.line_id) FILTER (WHERE p.n_tokens < 6 OR p.time_ns IS NULL) AS malformed,
  max(p.line_no) AS max_line_no, min(p.first_ingested_at) AS first_arrival, max(p.last_ingested_at) AS last_arrival,
  CAST(floor(max(epoch_us(p.first_ingested_at) - (date_diff('day', DATE '1970-01-01', f.log_date) * 86400000000 + p.time_ns // 1000))
             FILTER (WHERE p.time_ns IS NOT NULL) / 1000000) AS BIGINT) AS max_delay_seconds
FROM log_files f LEFT JOIN parsed p ON p.file_id = f.file_id GROUP BY f.file_id, f.host, f.log_date
"""

ERROR_BURSTS = PARSED + """
SELECT host, log_date, min(time_ns) AS start_ns, max(time_ns) AS end_ns, count(*) AS errors FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR time_ns - prev > 10000000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY host, log_date ORDER BY time_ns, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM (SELECT file_host AS host, log_date, time_ns, line_id,
               lag(time_ns) OVER (PARTITION BY file_host, log_date ORDER BY time_ns, line_id) AS prev
        FROM parsed JOIN files USING (file_id)
        WHERE n_tokens >= 3 AND level = 'ERROR' AND time_ns IS NOT NULL AND log_date IS NOT NULL))
GROUP BY host, log_date, burst HAVING count(*) >= 5
"""

REPEATED_MESSAGE_RUNS = PARSED + """
SELECT file_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS repeats,
       any_value(level) AS level, any_value(message) AS message FROM (
  SELECT *, sum(CASE WHEN prev_no IS NULL OR prev_no <> line_no - 1 OR prev_level <> level OR prev_logger <> logger
                          OR prev_message <> message THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT *, lag(line_no) OVER w AS prev_no, lag(level) OVER w AS prev_level, lag(logger) OVER w AS prev_logger,
               lag(message) OVER w AS prev_message
        FROM parsed WHERE n_tokens >= 6 WINDOW w AS (PARTITION BY file_id ORDER BY line_no)))
GROUP BY file_id, run HAVING count(*) >= 2
"""

STACK_TRACE_EVENTS = PARSED + r"""
, marked AS (
  SELECT line_id, file_id, line_no, value,
         coalesce(regexp_matches(value, '^(?:\t|[ \t\n\x0B\f\r]*Caused by:|[ \t\n\x0B\f\r]*\.\.\.)'), false) AS cont,
         line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS island
  FROM parsed),
headed AS (
  SELECT *, max(CASE WHEN NOT cont THEN line_no END) OVER (PARTITION BY file_id, island ORDER BY line_no
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head_no
  FROM marked)
SELECT h.line_id AS head_line_id, c.file_id, c.head_no AS head_line_no, count(*) AS frames,
  rtrim(string_split(arg_max(c.value, c.line_no) FILTER (WHERE strpos(c.value, 'Caused by: ') > 0), 'Caused by: ')[-1],
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS root_cause,
  concat_ws(chr(10), any_value(h.value), string_agg(c.value, chr(10) ORDER BY c.line_no)) AS text
FROM headed c JOIN marked h ON h.file_id = c.file_id AND h.line_no = c.head_no
WHERE c.cont AND c.head_no IS NOT NULL GROUP BY h.line_id, c.file_id, c.head_no
"""

# ---------------------------------------------------------------- batch maintenance and streams

UPSERT_PARSED_LOGS = PARSED + """
SELECT line_id, first_ingested_at, deliveries_seen AS deliveries, level, time_ns, msg_token FROM parsed
JOIN (SELECT line_id, count(DISTINCT ingested_at) AS deliveries_seen FROM log_lines GROUP BY line_id) USING (line_id)
"""

STREAMING_PARSE_WITH_RESTART = PARSED + """
SELECT line_id, parsed.file_id, files.log_date, level, time_ns, msg_token FROM parsed LEFT JOIN files USING (file_id)
"""

STREAMING_ERROR_SECONDS = PARSED + f"""
SELECT log_date, split_part(time_text, '.', 1) AS bucket, count(*) AS n FROM parsed LEFT JOIN files USING (file_id)
WHERE {ERROR_HIT} GROUP BY 1, 2
"""

WRITE_PARTITIONED_LOGS = PARSED + """
SELECT log_date, file_host AS host, count(*) AS lines FROM parsed LEFT JOIN files USING (file_id) GROUP BY 1, 2
"""

EXCEPTION_CLASS_COUNTS = """
SELECT exception, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM (
  SELECT line_id, unnest(regexp_extract_all(' ' || value, '[^A-Za-z0-9_$.]((?:[A-Za-z_$][A-Za-z0-9_$]*\\.)*(?:[A-Za-z_$][A-Za-z0-9_$]*)?(?:Exception|Error))(?:$|[^A-Za-z0-9_$.]|\\.$|\\.[^A-Za-z_$])', 1)) AS exception
  FROM (SELECT DISTINCT line_id, value FROM log_lines WHERE value IS NOT NULL))
GROUP BY exception
"""

HOST_SILENCE_GAPS = PARSED + """,
active AS (
  SELECT DISTINCT file_host AS host, log_date + to_minutes(time_ns // 60000000000) AS m FROM parsed JOIN files USING (file_id)
  WHERE n_tokens >= 3 AND time_ns IS NOT NULL AND log_date IS NOT NULL),
gaps AS (
  SELECT host, m, lead(m) OVER (PARTITION BY host ORDER BY m) AS following,
         coalesce(following, (SELECT max(m) FROM active) + INTERVAL 1 MINUTE) AS until FROM active)
SELECT host, m + INTERVAL 1 MINUTE AS silent_from, until - INTERVAL 1 MINUTE AS silent_to,
       date_diff('minute', m, until) - 1 AS minutes, following IS NOT NULL AS ended
FROM gaps WHERE date_diff('minute', m, until) - 1 >= 30
"""

SAVED_COUNT_QUARANTINE = r"""
SELECT count_line_id, run_id, part_file, line_no, value,
       CASE WHEN strpos(value, chr(9)) = 0 THEN 'no_tab' ELSE 'bad_count' END AS reason
FROM saved_counts
WHERE strpos(value, chr(9)) = 0
   OR NOT regexp_matches(substr(value, strpos(value, chr(9)) + 1), '^-?[0-9]+$')
   OR TRY_CAST(substr(value, strpos(value, chr(9)) + 1) AS BIGINT) IS NULL
"""

ERROR_BURST_TEMPLATES = PARSED + """,
errs AS (
  SELECT file_host AS host, log_date, time_ns, line_id, regexp_replace(message, '[0-9]+', '<N>', 'g') AS template,
         lag(time_ns) OVER (PARTITION BY file_host, log_date ORDER BY time_ns, line_id) AS prev
  FROM parsed JOIN files USING (file_id)
  WHERE n_tokens >= 3 AND level = 'ERROR' AND time_ns IS NOT NULL AND log_date IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR time_ns - prev > 10000000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY host, log_date ORDER BY time_ns, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM errs),
bursts AS (
  SELECT host, log_date, burst, min(time_ns) AS start_ns, count(*) AS errors FROM numbered
  GROUP BY 1, 2, 3 HAVING count(*) >= 5),
per_template AS (
  SELECT b.host, b.log_date, b.start_ns, b.errors, n.template, count(*) AS n
  FROM numbered n JOIN bursts b USING (host, log_date, burst) GROUP BY 1, 2, 3, 4, 5)
SELECT host, log_date, start_ns, errors,
       CAST(row_number() OVER (PARTITION BY host, log_date, start_ns ORDER BY n DESC, template NULLS LAST) AS INTEGER) AS rank,
       template, n
FROM per_template QUALIFY rank <= 3
"""

FLEET_INCIDENTS = f"""
WITH bursts AS ({ERROR_BURSTS}),
opening AS (
  SELECT DISTINCT log_date, start_ns FROM bursts b WHERE NOT EXISTS (
    SELECT 1 FROM bursts o WHERE o.log_date = b.log_date AND o.start_ns < b.start_ns AND o.end_ns >= b.start_ns)),
placed AS (
  SELECT b.*, (SELECT max(start_ns) FROM opening o WHERE o.log_date = b.log_date AND o.start_ns <= b.start_ns) AS opened
  FROM bursts b)
SELECT log_date, opened AS start_ns, max(end_ns) AS end_ns, min(host) FILTER (start_ns = opened) AS first_host,
       count(DISTINCT host) AS hosts, count(*) AS bursts, CAST(sum(errors) AS BIGINT) AS errors
FROM placed GROUP BY log_date, opened
"""

BURST_PRECURSORS = PARSED + f""",
bursts AS ({ERROR_BURSTS}),
candidates AS (
  SELECT file_host AS host, log_date, time_ns, level, regexp_replace(message, '[0-9]+', '<N>', 'g') AS template
  FROM parsed JOIN files USING (file_id) WHERE {WELL_FORMED} AND level <> 'ERROR' AND log_date IS NOT NULL),
flagged AS (
  SELECT *, EXISTS (SELECT 1 FROM bursts b WHERE b.host = c.host AND b.log_date = c.log_date
                    AND b.start_ns > c.time_ns AND b.start_ns - c.time_ns <= 300000000000) AS soon
  FROM candidates c)
SELECT level, template, count(*) AS lines, count(*) FILTER (soon) AS early,
       count(*) FILTER (soon) / count(*) / (SELECT count(*) FILTER (soon) / count(*) FROM flagged) AS lift
FROM flagged GROUP BY level, template HAVING count(*) FILTER (soon) > 0
"""

NEW_ERROR_TEMPLATES = PARSED + """,
errs AS (
  SELECT line_id, log_date, file_host, regexp_replace(message, '[0-9]+', '<N>', 'g') AS template
  FROM parsed JOIN files USING (file_id) WHERE n_tokens >= 6 AND level = 'ERROR' AND log_date IS NOT NULL),
span AS (SELECT template, min(log_date) AS first_date, max(log_date) AS last_date FROM errs GROUP BY template)
SELECT template, first_date, count(*) AS lines, count(DISTINCT file_host) AS hosts, last_date, min(line_id) AS example_line_id
FROM errs JOIN span USING (template)
WHERE log_date = first_date AND first_date > (SELECT min(log_date) FROM errs) GROUP BY template, first_date, last_date
"""

LOG_WORD_INDEX = PARSED + rf""",
bodies AS (
  SELECT line_id, file_id, line_no, regexp_extract(value, '^{NON_WS}*') AS start,
         CASE WHEN regexp_matches(start, '{TIME_RE}') THEN substr(value, length(start) + 1) ELSE value END AS body
  FROM parsed WHERE value IS NOT NULL),
words AS (
  SELECT DISTINCT line_id, file_id, line_no, lower(unnest(regexp_extract_all(body, '[\p{{L}}\p{{M}}\p{{N}}]+'))) AS word FROM bodies)
SELECT word, file_id, count(*) AS lines, min(line_no) AS first_line_no FROM words GROUP BY word, file_id
"""

MERGED_LOG_TIMELINE = PARSED + """,
timed AS (
  SELECT line_id, file_id, line_no, value,
         coalesce(last_value(time_ns IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS carried
  FROM parsed WHERE value IS NOT NULL)
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY carried, file_id, line_no, line_id) AS position,
       line_id, file_host AS host, carried AS time_ns, value
FROM timed JOIN files USING (file_id) WHERE log_date IS NOT NULL
"""

STATEMENTS = {
    "fleet_incidents": FLEET_INCIDENTS,
    "burst_precursors": BURST_PRECURSORS,
    "new_error_templates": NEW_ERROR_TEMPLATES,
    "log_word_index": LOG_WORD_INDEX,
    "merged_log_timeline": MERGED_LOG_TIMELINE,
    "level_counts_in_window": LEVEL_COUNTS_IN_WINDOW,
    "busiest_error_seconds": BUSIEST_ERROR_SECONDS,
    "level_counts": LEVEL_COUNTS,
    "level_counts_sharded": LEVEL_COUNTS_SHARDED,
    "longest_message_by_level": LONGEST_MESSAGE_BY_LEVEL,
    "run_selected_report": RUN_SELECTED_REPORT,
    "rank_saved_counts": RANK_SAVED_COUNTS,
    "parse_log_lines": PARSE_LOG_LINES,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES,
    "level_counts_by_interval": LEVEL_COUNTS_BY_INTERVAL,
    "pattern_instance_counts": PATTERN_INSTANCE_COUNTS,
    "busiest_error_intervals": BUSIEST_ERROR_INTERVALS,
    "longest_matching_message": LONGEST_MATCHING_MESSAGE,
    "longest_pattern_instance": LONGEST_PATTERN_INSTANCE,
    "level_counts_in_window_full_message": LEVEL_COUNTS_IN_WINDOW_FULL_MESSAGE,
    "top_k_error_seconds": TOP_K_ERROR_SECONDS,
    "level_counts_by_window_table": LEVEL_COUNTS_BY_WINDOW_TABLE,
    "search_log_lines": SEARCH_LOG_LINES,
    "dedupe_redelivered_lines": DEDUPE_REDELIVERED_LINES,
    "level_counts_by_host": LEVEL_COUNTS_BY_HOST,
    "level_counts_by_day": LEVEL_COUNTS_BY_DAY,
    "busiest_error_seconds_by_date": BUSIEST_ERROR_SECONDS_BY_DATE,
    "daily_level_share": DAILY_LEVEL_SHARE,
    "hourly_level_heatmap": HOURLY_LEVEL_HEATMAP,
    "level_counts_by_logger": LEVEL_COUNTS_BY_LOGGER,
    "thread_activity": THREAD_ACTIVITY,
    "host_level_pivot": HOST_LEVEL_PIVOT,
    "level_counts_rollup": LEVEL_COUNTS_ROLLUP,
    "longest_messages_top_k": LONGEST_MESSAGES_TOP_K,
    "pattern_hit_rate_by_level": PATTERN_HIT_RATE_BY_LEVEL,
    "message_template_counts": MESSAGE_TEMPLATE_COUNTS,
    "top_error_templates": TOP_ERROR_TEMPLATES,
    "stack_trace_events": STACK_TRACE_EVENTS,
    "exception_class_counts": EXCEPTION_CLASS_COUNTS,
    "message_length_histogram": MESSAGE_LENGTH_HISTOGRAM,
    "nonstandard_levels": NONSTANDARD_LEVELS,
    "file_ingest_audit": FILE_INGEST_AUDIT,
    "manifest_reconcile": MANIFEST_RECONCILE,
    "line_number_gaps": LINE_NUMBER_GAPS,
    "late_lines": LATE_LINES,
    "out_of_order_lines": OUT_OF_ORDER_LINES,
    "repeated_message_runs": REPEATED_MESSAGE_RUNS,
    "error_bursts": ERROR_BURSTS,
    "first_last_error_per_file": FIRST_LAST_ERROR_PER_FILE,
    "running_error_totals": RUNNING_ERROR_TOTALS,
    "error_spike_minutes": ERROR_SPIKE_MINUTES,
    "day_over_day_level_change": DAY_OVER_DAY_LEVEL_CHANGE,
    "write_partitioned_logs": WRITE_PARTITIONED_LOGS,
    "upsert_parsed_logs": UPSERT_PARSED_LOGS,
    "merge_daily_level_counts": LEVEL_COUNTS_BY_DAY,
    "streaming_parse_with_restart": STREAMING_PARSE_WITH_RESTART,
    "streaming_level_counts": LEVEL_COUNTS,
    "streaming_error_seconds": STREAMING_ERROR_SECONDS,
    "host_silence_gaps": HOST_SILENCE_GAPS,
    "saved_count_quarantine": SAVED_COUNT_QUARANTINE,
    "level_counts_by_app": LEVEL_COUNTS_BY_APP,
    "error_burst_templates": ERROR_BURST_TEMPLATES,
}
