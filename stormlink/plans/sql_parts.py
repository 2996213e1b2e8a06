"""DuckDB SQL fragments used to state, independently of Spark, what the jobs return.

The jobs' tests run these statements over the same tables (registered as views named
``departures``, ``weather_events`` and ``stored_examples``) and compare the answers. The
nearest-match statement is a brute-force formulation: every event within the tolerance is a
candidate and the tie rules become one ranking.
"""

from __future__ import annotations

from stormlink.functions.vocab import SEVERITIES, WEATHER_TYPES
from stormlink.sources.stored import VALUE_PATTERN

_TEXT_COLS = ("source_file", "carrier", "flight_date", "tail_number", "dest", "sched_time", "actual_time", "wheels_off")
NOT_FOOTER = "NOT (" + " OR ".join(f"coalesce(starts_with({c}, ' SOURCE'), false)" for c in _TEXT_COLS) + ")"

DATA_LINES = f"""data_lines AS (
  SELECT *, substr(source_file, 1, 3) AS origin,
         try_strptime(flight_date || ' ' || sched_time, '%m/%d/%Y %H:%M') AS sched_ts
  FROM departures
  WHERE {NOT_FOOTER}
)"""

PARSED = """parsed AS (
  SELECT source_file, line_no, exported_at, origin, carrier, CAST(flight_number AS BIGINT) AS flight_number,
         tail_number, dest, sched_ts, dep_delay, carrier_delay, weather_delay, nas_delay, security_delay,
         late_aircraft_delay
  FROM data_lines WHERE sched_ts IS NOT NULL
)"""

EVERY_K = "replace(airport_code, 'K', '')"
PREFIX_K = "CASE WHEN regexp_full_match(airport_code, 'K.{3}') THEN substr(airport_code, 2) ELSE airport_code END"


def weather_cte(name: str = "wx", airport: str = EVERY_K) -> str:
    return f"""{name} AS (
  SELECT TRY_CAST(regexp_extract(event_id, '^W-([0-9]+)$', 1) AS BIGINT) AS wx_id,
         {airport} AS airport, wx_type, severity,
         try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS start_ts,
         try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS end_ts,
         precip, time_zone
  FROM weather_events
  WHERE regexp_full_match(start_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND regexp_full_match(end_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)"""


WEATHER = weather_cte()

LOCAL_WEATHER = """wx_local AS (
  SELECT wx_id, airport, wx_type, severity,
         timezone(time_zone, start_ts AT TIME ZONE 'UTC') AS start_ts,
         timezone(time_zone, end_ts AT TIME ZONE 'UTC') AS end_ts,
         precip, time_zone
  FROM wx WHERE time_zone IS NOT NULL
)"""


def nearest_ctes(events: str = "wx", same_year: bool = True, how: str = "inner") -> str:
    """CTEs ending in ``best``: one row per parsed departure line (``rid``) with its match.

    With ``how='inner'`` only matched lines appear; with ``'left'`` unmatched lines carry nulls.
    """
    year = "AND year(d.sched_ts) = year(w.start_ts)" if same_year else ""
    join = "JOIN" if how == "inner" else "LEFT JOIN"
    return f"""dep AS (
  SELECT *, row_number() OVER () AS rid FROM parsed
),
ev AS (
  SELECT * FROM {events}
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND wx_id IS NOT NULL AND airport IS NOT NULL
),
cand AS (
  SELECT d.*, w.wx_id, w.airport AS wx_airport, w.wx_type, w.severity, w.start_ts, w.end_ts, w.precip,
         abs(epoch_us(w.start_ts) - epoch_us(d.sched_ts)) AS dist,
         w.start_ts >= d.sched_ts AS is_succ
  FROM dep d {join} ev w
    ON d.origin = w.airport {year}
   AND w.start_ts > d.sched_ts - INTERVAL 1 HOUR
   AND w.start_ts < d.sched_ts + INTERVAL 1 HOUR
),
best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (
    PARTITION BY rid
    ORDER BY dist, is_succ,
             CASE WHEN is_succ THEN epoch_us(end_ts) ELSE -epoch_us(end_ts) END,
             CASE WHEN is_succ THEN wx_id ELSE -wx_id END) = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


TRAINING_ROWS = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes()).strip()


def _features_sql(t: str = "wx_type", s: str = "severity", p: str = "precip") -> str:
    flags = [f"CASE WHEN {t} = '{v}' THEN 1.0 ELSE 0.0 END" for v in WEATHER_TYPES]
    flags += [f"CASE WHEN {s} = '{v}' THEN 1.0 ELSE 0.0 END" for v in SEVERITIES]
    return "list_value(" + ", ".join(flags + [f"CAST(coalesce({p}, 0.0) AS DOUBLE)"]) + ")"


FEATURES = _features_sql()


def _stored_cte() -> str:
    pat = VALUE_PATTERN.replace("'", "''")
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"""stored AS (
  SELECT run_dir, label, value, ok AND sched_ts IS NOT NULL AND precip IS NOT NULL AS parsed,
         airport, sched_ts, wx_type, severity, precip
  FROM (
    SELECT run_dir, label, value, coalesce(regexp_matches(value, '{pat}'), false) AS ok,
      CASE WHEN regexp_matches(value, '{pat}') THEN regexp_extract(value, '{pat}', 1) END AS airport,
      CASE WHEN regexp_matches(value, '{pat}') AND regexp_full_match(regexp_extract(value, '{pat}', 2), '{iso}')
           THEN try_strptime(regexp_extract(value, '{pat}', 2), '%Y-%m-%d %H:%M:%S') END AS sched_ts,
      CASE WHEN regexp_matches(value, '{pat}') THEN regexp_extract(value, '{pat}', 3) END AS wx_type,
      CASE WHEN regexp_matches(value, '{pat}') THEN regexp_extract(value, '{pat}', 4) END AS severity,
      CASE WHEN regexp_matches(value, '{pat}') THEN TRY_CAST(coalesce(nullif(regexp_extract(value, '{pat}', 5), ''),
           regexp_extract(value, '{pat}', 6)) AS DOUBLE) END AS precip
    FROM stored_examples))"""


STORED = _stored_cte()

NEWEST_RUN = """newest AS (
  SELECT run_dir FROM (SELECT DISTINCT run_dir FROM stored_examples)
  ORDER BY TRY_CAST(regexp_extract(run_dir, '([0-9]+)$', 1) AS BIGINT) DESC NULLS LAST, run_dir DESC LIMIT 1)"""
