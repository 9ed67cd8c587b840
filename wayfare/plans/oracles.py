"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a standalone query over the raw tables registered as views
under their own names. They are written from the job definitions, not from
the Spark code, and the tests compare the Spark jobs with them.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared parts

# Alerts: one row per alert_id, time in either format, unreadable rows dropped.
PREPARED_ALERTS = """
prepared AS (
  SELECT *, CAST(ts AS DATE) AS day FROM (
    SELECT *, coalesce(try_strptime(alert_time, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(alert_time, '%Y/%m/%d %H:%M:%S')) AS ts
    FROM (SELECT DISTINCT ON (alert_id) * FROM alerts ORDER BY alert_id)
  ) WHERE ts IS NOT NULL
)"""

OFFICES = """
offices AS (
  SELECT DISTINCT trim(office_name) AS office_name,
         CASE WHEN suffix(trim(station_name), ' Station') THEN trim(station_name)
              ELSE trim(station_name) || ' Station' END AS station_name
  FROM office_map
)"""

ATTRIBUTED = PREPARED_ALERTS + "," + OFFICES + """,
attributed AS (
  SELECT p.alert_id, o.office_name, p.day, p.entity_id, p.station_name, p.category, p.priority
  FROM prepared p JOIN offices o ON p.station_name = o.station_name
)"""

# Current listing per station code: the row with the highest list_no.
STATIONS = """
stations AS (
  SELECT station_code, arg_max(station_name, list_no) AS station_name,
         arg_max(lat, list_no) AS lat, arg_max(lon, list_no) AS lon
  FROM station_codes GROUP BY station_code
)"""

# Metro taps: readable time, listed station, one row per tap_id.
METRO = STATIONS + """,
metro AS (
  SELECT DISTINCT ON (tap_id) tap_id, trim(card_id) AS card_id,
         try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts,
         CASE WHEN kind IN ('metro_in', '21') THEN 'metro_in' ELSE 'metro_out' END AS kind,
         substr(terminal_id, 1, 6) AS station_code, line
  FROM fare_taps
  WHERE kind IN ('metro_in', '21', 'metro_out', '22')
    AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
    AND substr(terminal_id, 1, 6) IN (SELECT station_code FROM stations)
  ORDER BY tap_id
)"""

P, C = "DATE '2027-01-03'", "DATE '2026-12-01'"

# ---------------------------------------------------------------- alerts

ALERT_TOTALS_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT count(*) FILTER (WHERE day = {P}) AS alerts,
       count(DISTINCT entity_id) FILTER (WHERE day = {P}) AS entities,
       count(*) FILTER (WHERE day = {P} AND priority = 'urgent') AS urgent_alerts,
       count(DISTINCT entity_id) FILTER (WHERE day = {P} AND priority = 'urgent') AS urgent_entities,
       count(*) AS cum_alerts, count(DISTINCT entity_id) AS cum_entities,
       count(*) FILTER (WHERE priority = 'urgent') AS cum_urgent_alerts,
       count(DISTINCT entity_id) FILTER (WHERE priority = 'urgent') AS cum_urgent_entities
FROM prepared WHERE day BETWEEN {C} AND {P}
"""

ALERTS_BY_DAY_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT day, count(*) AS alerts, count(DISTINCT entity_id) AS entities FROM prepared GROUP BY day
"""

ALERTS_BY_CATEGORY_DAY_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT category, day, count(*) AS n FROM prepared GROUP BY category, day
"""

ALERT_ENTITY_DAYS_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT entity_id, category, day FROM prepared
"""

ALERTS_BY_STATION_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT station_name, day, count(*) AS n FROM prepared GROUP BY station_name, day
"""

ALERTS_BY_HOUR_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT day, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n FROM prepared GROUP BY day, hour(ts)
"""

ALERTS_BY_CATEGORY_PRIORITY_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT category, priority, count(*) AS n FROM prepared GROUP BY category, priority
"""

STATION_ENTITY_COUNTS_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT station_name, count(DISTINCT entity_id) AS entities
FROM prepared WHERE priority = 'urgent' GROUP BY station_name
"""

SCORE_HISTOGRAM_SQL = """
WITH a AS (SELECT DISTINCT ON (alert_id) * FROM alerts ORDER BY alert_id),
s AS (SELECT TRY_CAST(trim(score) AS DECIMAL(38,18)) AS v FROM a)
SELECT CAST(trunc(v * 1000) / 1000 AS DECIMAL(12,3)) AS bucket, count(*) AS n
FROM s WHERE v IS NOT NULL GROUP BY 1
"""

HOURLY_VS_CUMULATIVE_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) FILTER (WHERE day = {P}) AS day_alerts,
       count(*) AS cum_alerts
FROM prepared WHERE day BETWEEN {C} AND {P} GROUP BY hour(ts)
"""

ENTITY_STATION_SETS_SQL = """
WITH a AS (SELECT DISTINCT ON (alert_id) * FROM alerts ORDER BY alert_id)
SELECT entity_id, priority,
       coalesce(string_agg(DISTINCT station_name, ';' ORDER BY station_name)
                FILTER (WHERE station_name <> ''), '') AS stations,
       count(*) AS alerts
FROM a WHERE priority = 'urgent' GROUP BY entity_id, priority
"""

THEFT_ALERT_SUMMARY_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT entity_id, count(*) AS n,
       string_agg(strftime(ts, '%Y-%m-%d %H:%M:%S') || '->' || coalesce(station_name, ''), ';'
                  ORDER BY ts, alert_id) AS trail
FROM prepared GROUP BY entity_id
"""

ATTRIBUTE_ALERTS_SQL = f"""
WITH {ATTRIBUTED}
SELECT * FROM attributed
"""

CLEAN_OFFICE_MAP_SQL = f"""
WITH {OFFICES}
SELECT * FROM offices
"""

OFFICE_ENTITY_SUMMARY_SQL = f"""
WITH {ATTRIBUTED}
SELECT office_name, entity_id, count(DISTINCT station_name) AS stations, count(*) AS alerts
FROM attributed GROUP BY office_name, entity_id
"""

ENTITY_OFFICE_SPREAD_SQL = f"""
WITH {ATTRIBUTED}
SELECT entity_id, string_agg(DISTINCT office_name, ';' ORDER BY office_name) AS offices,
       count(DISTINCT office_name) AS n_offices
FROM attributed GROUP BY entity_id
"""


def _period_vs_cumulative(source: str, key: str, active_only: bool) -> str:
    having = "HAVING count(*) FILTER (WHERE day = %s) > 0" % P if active_only else ""
    return f"""
SELECT {key}, count(*) FILTER (WHERE day = {P}) AS alerts,
       count(DISTINCT entity_id) FILTER (WHERE day = {P}) AS entities,
       count(*) AS cum_alerts, count(DISTINCT entity_id) AS cum_entities
FROM {source} WHERE day BETWEEN {C} AND {P} GROUP BY {key} {having}
"""


OFFICE_VS_CUMULATIVE_SQL = f"WITH {ATTRIBUTED}" + _period_vs_cumulative(
    "attributed", "office_name", False)
CATEGORY_VS_CUMULATIVE_SQL = f"WITH {PREPARED_ALERTS}" + _period_vs_cumulative(
    "prepared", "category", False)
STATION_VS_CUMULATIVE_SQL = f"WITH {PREPARED_ALERTS}" + _period_vs_cumulative(
    "prepared", "station_name", True)

CHANNEL_ENTITY_COUNTS_SQL = f"""
WITH {PREPARED_ALERTS}, d AS (SELECT * FROM prepared WHERE day = {P})
SELECT count(DISTINCT entity_id) FILTER (WHERE channel = 'scored') AS scored_entities,
       count(DISTINCT entity_id) FILTER (WHERE channel = 'scored' AND device_class = 'gate')
         AS scored_gate_entities,
       count(DISTINCT entity_id) FILTER (WHERE channel = 'scored')
         - count(DISTINCT entity_id) FILTER (WHERE channel = 'scored' AND device_class = 'gate')
         AS scored_other,
       count(DISTINCT entity_id) FILTER (WHERE channel = 'exact') AS exact_entities
FROM d
"""

FALSE_ALARM_COUNTS_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT count(*) FILTER (WHERE p.device_class = 'gate') AS gate,
       count(*) FILTER (WHERE p.device_class <> 'gate') AS other
FROM prepared p JOIN reviews r ON p.alert_id = r.alert_id
WHERE p.day = {P} AND p.channel = 'scored' AND r.is_valid = 1 AND r.tag = 'false_alarm'
"""

CLOSED_ALERTS = f"""
{PREPARED_ALERTS},
closed_ids AS (
  SELECT DISTINCT alert_id FROM reviews
  WHERE is_valid = 1 AND tag IS NOT NULL AND tag <> 'false_alarm'
),
day_alerts AS (
  SELECT p.*, p.alert_id IN (SELECT alert_id FROM closed_ids) AS closed
  FROM prepared p WHERE p.day = {P}
)"""

CLOSED_BY_PRIORITY_SQL = f"""
WITH {CLOSED_ALERTS}
SELECT priority, count(DISTINCT entity_id) AS entities FROM day_alerts WHERE closed GROUP BY priority
"""

PENDING_BY_PRIORITY_SQL = f"""
WITH {CLOSED_ALERTS}
SELECT priority, count(DISTINCT entity_id) AS entities FROM day_alerts WHERE NOT closed
GROUP BY priority
"""

OFFICE_SCORECARD_SQL = f"""
WITH {CLOSED_ALERTS}, {OFFICES},
platform_ids AS (SELECT DISTINCT alert_id FROM reviews WHERE is_valid = 1 AND tag = 'platform_closed'),
d AS (
  SELECT o.office_name, a.entity_id, a.priority, a.closed,
         a.alert_id IN (SELECT alert_id FROM platform_ids) AS platform
  FROM day_alerts a JOIN offices o ON a.station_name = o.station_name
),
s AS (
  SELECT office_name,
         count(DISTINCT (priority, entity_id)) FILTER (WHERE NOT closed) AS pending,
         count(DISTINCT entity_id) FILTER (WHERE closed) AS closed,
         count(DISTINCT entity_id) FILTER (WHERE platform) AS platform_closed
  FROM d GROUP BY office_name
)
SELECT * FROM s WHERE pending > 0 AND closed > 0 AND platform_closed > 0
"""

PLATFORM_CLOSED_TOTAL_SQL = f"""
WITH {PREPARED_ALERTS}, {OFFICES}
SELECT count(DISTINCT entity_id) AS entities FROM prepared p
WHERE p.day = {P}
  AND p.station_name IN (SELECT station_name FROM offices)
  AND p.alert_id IN (SELECT alert_id FROM reviews WHERE is_valid = 1 AND tag = 'platform_closed')
"""

REGISTRY = """
registry AS (
  SELECT TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS id,
         min(try_strptime(split_part(line, ',', 2), '%Y-%m-%d %H:%M:%S')) AS created
  FROM feed_lines
  WHERE feed = 'registry' AND len(string_split(rtrim(line, ','), ',')) = 2
    AND TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NOT NULL
    AND try_strptime(split_part(line, ',', 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1
)"""

TIME_TO_CLOSE_SQL = f"""
WITH {REGISTRY},
a AS (SELECT DISTINCT ON (alert_id) * FROM alerts ORDER BY alert_id),
r AS (
  SELECT alert_id, make_timestamp((updated_epoch + 8 * 3600) * 1000000) AS review_time
  FROM reviews WHERE is_valid = 1 AND approval_type = 'closed'
),
t AS (
  SELECT DISTINCT a.entity_id, r.review_time, a.registry_id, g.created
  FROM r JOIN a ON r.alert_id = a.alert_id JOIN registry g ON g.id = a.registry_id
)
SELECT entity_id, review_time, registry_id, CAST(review_time AS DATE) AS close_day,
       (epoch_us(review_time) - epoch_us(created)) // 1000000 AS seconds
FROM t
"""

# ---------------------------------------------------------------- fare taps

STATION_IO_COUNTS_SQL = f"""
WITH {STATIONS},
t AS (
  SELECT DISTINCT ON (tap_id) tap_id, kind, substr(terminal_id, 1, 6) AS station_code
  FROM fare_taps WHERE substr(terminal_id, 1, 6) IN (SELECT station_code FROM stations)
  ORDER BY tap_id
)
SELECT station_code, count(*) FILTER (WHERE kind IN ('metro_in', '21')) AS entries,
       count(*) FILTER (WHERE kind IN ('metro_out', '22')) AS exits
FROM t GROUP BY station_code
"""

DAILY_FLOW_SQL = f"""
WITH {METRO}
SELECT CAST(ts AS DATE) AS day, station_code,
       count(*) FILTER (WHERE kind = 'metro_in') AS entries,
       count(*) FILTER (WHERE kind = 'metro_out') AS exits
FROM metro GROUP BY 1, 2
"""

NETWORK_SLOT_FLOW_SQL = """
WITH t AS (
  SELECT DISTINCT ON (tap_id) try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts
  FROM fare_taps WHERE kind IN ('metro_in', '21') ORDER BY tap_id
)
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start, count(*) AS n
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

STATION_SLOT_FLOW_EXPORT_SQL = f"""
WITH {METRO}
SELECT station_code, CASE WHEN kind = 'metro_in' THEN 'in' ELSE 'out' END AS direction,
       time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start, count(*) AS n
FROM metro GROUP BY 1, 2, 3
"""

ENTRIES_ANY_STATION = """
entries AS (
  SELECT DISTINCT ON (tap_id) tap_id, trim(card_id) AS card_id,
         try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts
  FROM fare_taps
  WHERE kind IN ('metro_in', '21') AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
  ORDER BY tap_id
)"""

DAY_GROUP_INTENSITY_SQL = f"""
WITH {ENTRIES_ANY_STATION},
daily AS (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM entries GROUP BY 1),
groups(day_group, day) AS (VALUES
  ('eve', DATE '2026-12-24'), ('christmas', DATE '2026-12-25'), ('new_year', DATE '2027-01-01'),
  ('ordinary', DATE '2026-12-14'), ('ordinary', DATE '2026-12-15'), ('ordinary', DATE '2026-12-16'),
  ('ordinary', DATE '2026-12-17'), ('ordinary', DATE '2026-12-18'))
SELECT day_group, count(*) AS n_days, avg(n) AS mean_daily
FROM daily JOIN groups USING (day) GROUP BY day_group
"""

HOURLY_PROFILE_SQL = f"""
WITH {ENTRIES_ANY_STATION},
c AS (SELECT CAST(ts AS DATE) AS day, hour(ts) AS hour, count(*) AS n FROM entries GROUP BY 1, 2)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS n_days, avg(n) AS mean FROM c GROUP BY hour
"""

SLOT_PROFILE_SQL = f"""
WITH {METRO},
c AS (
  SELECT station_code, CAST(ts AS DATE) AS day,
         strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M') AS slot, count(*) AS n
  FROM metro WHERE kind = 'metro_in' GROUP BY 1, 2, 3
)
SELECT station_code, slot, count(*) AS days, sum(n) // count(*) AS mean FROM c GROUP BY 1, 2
"""

FLOW_SERIES_EXPORT_SQL = f"""
WITH {METRO},
s AS (
  SELECT station_code, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start
  FROM metro
  WHERE kind = 'metro_in'
    AND CAST(ts AS TIME) > TIME '07:00:00' AND CAST(ts AS TIME) <= TIME '23:00:00'
)
SELECT station_code, slot_start, CAST(slot_start AS DATE) AS day,
       CASE WHEN CAST(slot_start AS DATE) IN (DATE '2026-12-24', DATE '2026-12-25', DATE '2027-01-01')
            THEN 'holiday'
            WHEN dayofweek(slot_start) IN (0, 6) THEN 'weekend' ELSE 'workday' END AS day_type,
       count(*) AS flow
FROM s GROUP BY 1, 2
"""

EXITS_FROM_SIX = f"""
{METRO},
x AS (SELECT * FROM metro WHERE kind = 'metro_out' AND hour(ts) >= 6)"""

HOLIDAY_STATION_COMPARISON_SQL = f"""
WITH {EXITS_FROM_SIX},
c AS (SELECT station_code, CAST(ts AS DATE) AS day, count(*) AS n FROM x GROUP BY 1, 2),
b AS (
  SELECT station_code, count(*) AS baseline_days, avg(n) AS baseline_mean FROM c
  WHERE day IN (DATE '2026-12-04', DATE '2026-12-11', DATE '2026-12-18') GROUP BY 1
),
h AS (SELECT station_code, n AS holiday_count FROM c WHERE day = DATE '2026-12-25')
SELECT station_code, baseline_days, baseline_mean, holiday_count FROM b JOIN h USING (station_code)
"""

SLOT_COUNTS = f"""
{EXITS_FROM_SIX},
c AS (
  SELECT station_code, CAST(ts AS DATE) AS day,
         strftime(time_bucket(INTERVAL 5 MINUTE, ts), '%H:%M') AS slot, count(*) AS n
  FROM x GROUP BY 1, 2, 3
)"""

HOLIDAY_SLOT_COMPARISON_SQL = f"""
WITH {SLOT_COUNTS},
b AS (
  SELECT station_code, slot, avg(n) AS baseline_mean FROM c
  WHERE day IN (DATE '2026-12-04', DATE '2026-12-11', DATE '2026-12-18') GROUP BY 1, 2
),
h AS (SELECT station_code, slot, n AS holiday_count FROM c WHERE day = DATE '2026-12-25')
SELECT station_code, slot, holiday_count, baseline_mean FROM h JOIN b USING (station_code, slot)
"""


def _day_columns(days: dict[str, str]) -> str:
    return ",\n".join(f"  max(n) FILTER (WHERE day = DATE '{d}') AS {k}" for k, d in days.items())


SIX_DAYS = {"o1": "2026-12-04", "o2": "2026-12-11", "o3": "2026-12-18", "h": "2026-12-25",
            "n1": "2026-12-28", "n2": "2027-01-04"}

SIX_DAY_PIVOT = f"""
{SLOT_COUNTS},
p AS (
  SELECT station_code, slot,
{_day_columns(SIX_DAYS)}
  FROM c GROUP BY 1, 2
),
k AS (SELECT * FROM p WHERE o1 IS NOT NULL AND o2 IS NOT NULL AND o3 IS NOT NULL
      AND h IS NOT NULL AND n1 IS NOT NULL AND n2 IS NOT NULL)"""

HOLIDAY_FORECAST_SQL = f"""
WITH {SIX_DAY_PIVOT}
SELECT station_code, slot, (o1 + o2 + o3) // 3 AS old_avg, (n1 + n2) // 2 AS new_avg,
       h AS holiday_count,
       CASE WHEN (o1 + o2 + o3) // 3 = 0 THEN NULL
            ELSE (((n1 + n2) // 2) * h) // ((o1 + o2 + o3) // 3) END AS forecast
FROM k
"""

HOLIDAY_FORECAST_UPLIFT_SQL = f"""
WITH {SIX_DAY_PIVOT}
SELECT station_code, slot, o1, o2, o3, h, n1, n2,
       (((3 * h) // (o1 + o2 + o3)) * (n1 + n2)) // 2 AS forecast
FROM k
"""

HOLIDAY_FORECAST_POOLED_SQL = f"""
WITH {SLOT_COUNTS},
p AS (
  SELECT station_code, slot,
{_day_columns({"o1": "2026-12-04", "o2": "2026-12-18", "h": "2026-12-25", "n": "2026-12-28"})}
  FROM c GROUP BY 1, 2
)
SELECT station_code, slot, o1, o2, h, n, ((n * h) // (o1 + o2)) * 2 AS forecast
FROM p WHERE o1 IS NOT NULL AND o2 IS NOT NULL AND h IS NOT NULL AND n IS NOT NULL
"""

NETWORK_PEAK_HOURS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (tap_id) try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts
  FROM fare_taps WHERE kind IN ('metro_in', '21', 'metro_out', '22') ORDER BY tap_id
),
s AS (
  SELECT CASE WHEN hour(ts) < 1 THEN CAST(ts AS DATE) - 1 ELSE CAST(ts AS DATE) END AS day,
         time_bucket(INTERVAL 15 MINUTE, ts) AS slot, count(*) AS n
  FROM t WHERE ts IS NOT NULL AND (hour(ts) >= 6 OR hour(ts) < 1) GROUP BY 1, 2
),
h AS (
  SELECT a.day, a.slot AS hour_start, sum(b.n) AS hour_flow,
         arg_max(b.slot, (b.n, -epoch(b.slot))) AS peak_slot, max(b.n) AS peak_slot_flow
  FROM s a JOIN s b ON a.day = b.day AND b.slot >= a.slot AND b.slot < a.slot + INTERVAL 60 MINUTE
  GROUP BY a.day, a.slot
),
d AS (SELECT day, sum(n) AS day_flow FROM s GROUP BY day)
SELECT day, arg_max(hour_start, (hour_flow, -epoch(hour_start))) AS hour_start,
       max(hour_flow) AS hour_flow,
       arg_max(peak_slot, (hour_flow, -epoch(hour_start))) AS peak_slot,
       arg_max(peak_slot_flow, (hour_flow, -epoch(hour_start))) AS peak_slot_flow,
       any_value(day_flow) AS day_flow, max(hour_flow) / any_value(day_flow) AS share
FROM h JOIN d USING (day) GROUP BY day
"""

CLEAN_METRO_TAPS_SQL = f"""
WITH {STATIONS}
SELECT DISTINCT trim(card_id) AS card_id, try_strptime(tap_time, '%Y%m%d%H%M%S') AS tap_time,
       CASE WHEN kind IN ('metro_in', '21') THEN 'metro_in' ELSE 'metro_out' END AS kind,
       coalesce(s.station_name, CASE WHEN s.station_code IS NULL THEN nullif(trim(t.station_name), '') END)
         AS station_name
FROM fare_taps t LEFT JOIN stations s ON s.station_code = substr(t.terminal_id, 1, 6)
WHERE kind IN ('metro_in', '21', 'metro_out', '22')
  AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
  AND length(terminal_id) > 6 AND trim(card_id) <> ''
  AND coalesce(s.station_name, CASE WHEN s.station_code IS NULL THEN nullif(trim(t.station_name), '') END)
      IS NOT NULL
"""

RESOLVE_STATION_NAMES_SQL = f"""
WITH {STATIONS},
t AS (SELECT DISTINCT ON (tap_id) * FROM fare_taps
      WHERE kind IN ('metro_in', '21', 'metro_out', '22') ORDER BY tap_id)
SELECT t.tap_id, substr(t.terminal_id, 1, 6) AS station_code,
       CASE WHEN s.station_code IS NOT NULL THEN s.station_name
            ELSE nullif(trim(t.station_name), '') END AS station_name,
       s.station_code IS NOT NULL AS resolved
FROM t LEFT JOIN stations s ON s.station_code = substr(t.terminal_id, 1, 6)
"""

METRO_TRIPS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (tap_id) tap_id, trim(card_id) AS card_id,
         try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts,
         kind IN ('metro_in', '21') AS is_in, substr(terminal_id, 1, 6) AS place, line
  FROM fare_taps WHERE kind IN ('metro_in', '21', 'metro_out', '22')
    AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
  ORDER BY tap_id
),
s AS (
  SELECT *, lead(ts) OVER w AS nts, lead(is_in) OVER w AS nin, lead(place) OVER w AS nplace
  FROM t WINDOW w AS (PARTITION BY card_id ORDER BY ts, tap_id)
)
SELECT tap_id AS in_tap_id, card_id, ts AS in_time, line AS in_line, place AS in_station,
       nts AS out_time, nplace AS out_station, (epoch_us(nts) - epoch_us(ts)) // 1000000 AS seconds
FROM s WHERE is_in AND NOT nin AND epoch_us(nts) - epoch_us(ts) <= 10800000000
"""

METRO_TRIP_SIGNATURES_SQL = """
WITH trips AS (""" + METRO_TRIPS_SQL + """)
SELECT in_time, in_line, in_station, out_station, out_time, count(*) AS n_trips,
       count(DISTINCT card_id) AS n_cards
FROM trips GROUP BY 1, 2, 3, 4, 5
"""

CONSECUTIVE_LEGS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (tap_id) tap_id, trim(card_id) AS card_id,
         try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts, kind, substr(terminal_id, 1, 6) AS place
  FROM fare_taps WHERE kind IS NOT NULL AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
  ORDER BY tap_id
),
s AS (
  SELECT *, lead(tap_id) OVER w AS d_id, lead(ts) OVER w AS d_ts, lead(kind) OVER w AS d_kind,
         lead(place) OVER w AS d_place
  FROM t WINDOW w AS (PARTITION BY card_id, CAST(ts AS DATE) ORDER BY ts, tap_id)
)
SELECT card_id, tap_id AS o_tap_id, ts AS o_time, kind AS o_kind, place AS o_place,
       d_id AS d_tap_id, d_ts AS d_time, d_kind, d_place,
       (epoch_us(d_ts) - epoch_us(ts)) // 1000000 AS seconds
FROM s WHERE d_id IS NOT NULL AND epoch_us(d_ts) - epoch_us(ts) <= 10800000000
"""

# ---------------------------------------------------------------- device feed

TIMED_TELEMETRY = """
timed AS (
  SELECT *,
    CASE WHEN e >= TIMESTAMP '2000-01-01' THEN e END AS event_ts,
    CASE WHEN r >= TIMESTAMP '2000-01-01' THEN r END AS received_ts
  FROM (
    SELECT *,
      coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), try_strptime(event_time, '%Y%m%d%H%M%S'),
               try_strptime(event_time, '%Y/%m/%d %H:%M:%S')) AS e,
      coalesce(try_strptime(receive_time, '%Y-%m-%d %H:%M:%S'),
               try_strptime(receive_time, '%Y%m%d%H%M%S'),
               try_strptime(receive_time, '%Y/%m/%d %H:%M:%S')) AS r
    FROM telemetry
  )
)"""

DEDUP_TELEMETRY = """
d AS (SELECT DISTINCT feed, folder_day, mac, event_time, idno, payload FROM telemetry)"""

DAILY_FEED_VOLUME_SQL = f"""
WITH {DEDUP_TELEMETRY},
raw AS (SELECT feed, folder_day, count(*) AS raw_rows FROM telemetry GROUP BY 1, 2)
SELECT feed, folder_day, raw_rows, count(*) AS distinct_rows
FROM raw JOIN d USING (feed, folder_day) GROUP BY feed, folder_day, raw_rows
"""

RECORDS_PER_DEVICE_SQL = f"""
WITH {DEDUP_TELEMETRY}
SELECT feed, folder_day, mac, count(*) AS n FROM d GROUP BY 1, 2, 3
"""

VALID_READS_PER_DEVICE_SQL = f"""
WITH {DEDUP_TELEMETRY}
SELECT feed, folder_day, mac, count(*) AS all_rows,
       count(*) FILTER (WHERE idno IS NOT NULL AND idno <> 'null') AS valid_rows
FROM d GROUP BY 1, 2, 3
"""

NORMALIZE_EVENT_TIMES_SQL = f"""
WITH {TIMED_TELEMETRY}
SELECT folder_day, feed, mac, event_time, event_ts, received_ts, event_ts IS NULL AS bad_time
FROM timed
"""

DEVICE_LATENCY_SQL = f"""
WITH {TIMED_TELEMETRY}
SELECT mac, count(*) AS n,
       avg(trunc((epoch_us(received_ts) - epoch_us(event_ts)) / 60000000.0)) AS mean_minutes
FROM timed WHERE event_ts IS NOT NULL AND received_ts IS NOT NULL GROUP BY mac
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH lat AS ({DEVICE_LATENCY_SQL})
SELECT CAST(round_even(mean_minutes, 0) AS BIGINT) AS bucket, count(*) AS devices
FROM lat GROUP BY 1
"""

PARTITION_DAY_DRIFT_SQL = f"""
WITH {TIMED_TELEMETRY}
SELECT folder_day, count(*) AS rows,
       count(*) FILTER (WHERE strftime(event_ts, '%Y-%m-%d') = folder_day) AS inside,
       count(*) FILTER (WHERE strftime(event_ts, '%Y-%m-%d') <> folder_day) AS outside,
       count(*) FILTER (WHERE event_ts IS NULL) AS unparsed
FROM timed GROUP BY folder_day
"""

# ---------------------------------------------------------------- raw lines

FIELD_COUNT_PROFILE_SQL = """
SELECT feed,
       CAST(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN 0
                 ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS INTEGER)
         AS n_fields,
       count(*) AS n_lines
FROM feed_lines GROUP BY 1, 2
"""

GPS_FIXES = """
latest AS (
  SELECT row_key, "column" AS q, arg_max(decode(value), cell_ts) AS v
  FROM gps_cells GROUP BY row_key, "column"
),
fixes AS (
  SELECT row_key, substr(row_key, 1, 9) AS vehicle_id,
         try_strptime(max(v) FILTER (WHERE q = 'rt:T'), '%Y-%m-%d %H:%M:%S') AS fix_time,
         TRY_CAST(trim(max(v) FILTER (WHERE q = 'rt:LAT')) AS DOUBLE) AS lat,
         TRY_CAST(trim(max(v) FILTER (WHERE q = 'rt:LON')) AS DOUBLE) AS lon,
         TRY_CAST(trim(max(v) FILTER (WHERE q = 'rt:SPD')) AS INTEGER) AS speed
  FROM latest GROUP BY row_key
)"""

GPS_FIXES_FROM_CELLS_SQL = f"""
WITH {GPS_FIXES}
SELECT * FROM fixes WHERE fix_time IS NOT NULL
"""

DROP_REPEATED_READINGS_SQL = """
WITH r AS (
  SELECT sensor_id, from_name, to_name, flow, try_strptime(read_time, '%Y-%m-%d %H:%M:%S') AS read_time
  FROM section_readings WHERE try_strptime(read_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
s AS (
  SELECT *, row_number() OVER w AS rn, lag(flow) OVER w AS pflow
  FROM r WINDOW w AS (PARTITION BY from_name, to_name ORDER BY read_time, sensor_id)
)
SELECT sensor_id, from_name, to_name, flow, read_time FROM s
WHERE rn = 1 OR flow IS DISTINCT FROM pflow
"""

QUERIES = {
    "alert_totals": ALERT_TOTALS_SQL,
    "alerts_by_day": ALERTS_BY_DAY_SQL,
    "alerts_by_category_day": ALERTS_BY_CATEGORY_DAY_SQL,
    "alert_entity_days": ALERT_ENTITY_DAYS_SQL,
    "alerts_by_station": ALERTS_BY_STATION_SQL,
    "alerts_by_hour": ALERTS_BY_HOUR_SQL,
    "alerts_by_category_priority": ALERTS_BY_CATEGORY_PRIORITY_SQL,
    "station_entity_counts": STATION_ENTITY_COUNTS_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "hourly_vs_cumulative": HOURLY_VS_CUMULATIVE_SQL,
    "entity_station_sets": ENTITY_STATION_SETS_SQL,
    "theft_alert_summary": THEFT_ALERT_SUMMARY_SQL,
    "attribute_alerts": ATTRIBUTE_ALERTS_SQL,
    "clean_office_map": CLEAN_OFFICE_MAP_SQL,
    "office_entity_summary": OFFICE_ENTITY_SUMMARY_SQL,
    "entity_office_spread": ENTITY_OFFICE_SPREAD_SQL,
    "office_vs_cumulative": OFFICE_VS_CUMULATIVE_SQL,
    "category_vs_cumulative": CATEGORY_VS_CUMULATIVE_SQL,
    "station_vs_cumulative": STATION_VS_CUMULATIVE_SQL,
    "channel_entity_counts": CHANNEL_ENTITY_COUNTS_SQL,
    "false_alarm_counts": FALSE_ALARM_COUNTS_SQL,
    "closed_by_priority": CLOSED_BY_PRIORITY_SQL,
    "pending_by_priority": PENDING_BY_PRIORITY_SQL,
    "office_scorecard": OFFICE_SCORECARD_SQL,
    "platform_closed_total": PLATFORM_CLOSED_TOTAL_SQL,
    "time_to_close": TIME_TO_CLOSE_SQL,
    "station_io_counts": STATION_IO_COUNTS_SQL,
    "daily_flow": DAILY_FLOW_SQL,
    "network_slot_flow": NETWORK_SLOT_FLOW_SQL,
    "station_slot_flow_export": STATION_SLOT_FLOW_EXPORT_SQL,
    "day_group_intensity": DAY_GROUP_INTENSITY_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "slot_profile": SLOT_PROFILE_SQL,
    "flow_series_export": FLOW_SERIES_EXPORT_SQL,
    "holiday_station_comparison": HOLIDAY_STATION_COMPARISON_SQL,
    "holiday_slot_comparison": HOLIDAY_SLOT_COMPARISON_SQL,
    "holiday_forecast": HOLIDAY_FORECAST_SQL,
    "holiday_forecast_uplift": HOLIDAY_FORECAST_UPLIFT_SQL,
    "holiday_forecast_pooled": HOLIDAY_FORECAST_POOLED_SQL,
    "network_peak_hours": NETWORK_PEAK_HOURS_SQL,
    "clean_metro_taps": CLEAN_METRO_TAPS_SQL,
    "resolve_station_names": RESOLVE_STATION_NAMES_SQL,
    "metro_trips": METRO_TRIPS_SQL,
    "metro_trip_signatures": METRO_TRIP_SIGNATURES_SQL,
    "consecutive_legs": CONSECUTIVE_LEGS_SQL,
    "daily_feed_volume": DAILY_FEED_VOLUME_SQL,
    "records_per_device": RECORDS_PER_DEVICE_SQL,
    "valid_reads_per_device": VALID_READS_PER_DEVICE_SQL,
    "normalize_event_times": NORMALIZE_EVENT_TIMES_SQL,
    "device_latency": DEVICE_LATENCY_SQL,
    "latency_histogram": LATENCY_HISTOGRAM_SQL,
    "partition_day_drift": PARTITION_DAY_DRIFT_SQL,
    "field_count_profile": FIELD_COUNT_PROFILE_SQL,
    "gps_fixes_from_cells": GPS_FIXES_FROM_CELLS_SQL,
    "drop_repeated_readings": DROP_REPEATED_READINGS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL returning the job's rows."""
    return dict(QUERIES)


# ---------------------------------------------------------------- bus boardings


def _plate(col: str) -> str:
    p = f"replace(CASE WHEN {col} IN ('', 'null') THEN NULL ELSE {col} END, ' ', '')"
    return (f"CASE WHEN {p} IS NULL THEN NULL "
            f"WHEN suffix({p}, 'D') AND length({p}) >= 6 THEN '粤B' || right({p}, 6) "
            f"WHEN NOT suffix({p}, 'D') AND length({p}) >= 5 THEN '粤B' || right({p}, 5) ELSE {p} END")


def _blank(col: str) -> str:
    return f"CASE WHEN {col} IN ('', 'null') THEN NULL ELSE {col} END"


BUS = f"""
bus_taps AS (
  SELECT DISTINCT ON (tap_id) tap_id, trim(card_id) AS card_id,
         try_strptime(tap_time, '%Y%m%d%H%M%S') AS tap_time, {_plate('device')} AS vehicle_id
  FROM fare_taps
  WHERE kind = 'bus_board' AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
    AND trim(card_id) <> ''
  ORDER BY tap_id
),
arr AS (
  SELECT DISTINCT ON (arrival_id) arrival_id, {_plate('plate')} AS vehicle_id,
         make_timestamp((coalesce(arrive_epoch, depart_epoch) + 28800) * 1000000) AS arrival_time,
         CASE lower(trim(direction)) WHEN 'up' THEN 1 WHEN 'down' THEN 2
              ELSE TRY_CAST({_blank('direction')} AS INTEGER) END AS direction_code,
         {_blank('line_id')} AS line_id, {_blank('run_id')} AS run_id, {_blank('stop_id')} AS stop_id
  FROM bus_arrivals ORDER BY arrival_id
),
rs AS (
  SELECT line_id, direction_code, stop_id, min(stop_order) AS stop_order,
         arg_min(stop_name, stop_order) AS stop_name, arg_min(lat, stop_order) AS lat,
         arg_min(lon, stop_order) AS lon
  FROM route_stops GROUP BY 1, 2, 3
),
enriched AS (
  SELECT a.*, rs.stop_name, rs.stop_order, rs.lat, rs.lon
  FROM arr a JOIN rs USING (line_id, direction_code, stop_id)
  WHERE a.vehicle_id IS NOT NULL AND a.arrival_time IS NOT NULL AND a.direction_code IS NOT NULL
    AND a.run_id IS NOT NULL AND a.stop_id IS NOT NULL
    AND rs.stop_name <> '' AND rs.lat <> 0 AND rs.lon <> 0
),
boarded AS (
  SELECT t.tap_id, t.card_id, t.tap_time, t.vehicle_id, e.line_id, e.direction_code, e.run_id,
         e.stop_id, e.stop_name, e.stop_order, e.lat, e.lon, e.arrival_time,
         abs(epoch(e.arrival_time) - epoch(t.tap_time))::BIGINT AS gap_s
  FROM bus_taps t JOIN enriched e ON e.vehicle_id = t.vehicle_id
   AND abs(epoch(e.arrival_time) - epoch(t.tap_time)) < 1800
  QUALIFY row_number() OVER (PARTITION BY t.tap_id
                             ORDER BY abs(epoch(e.arrival_time) - epoch(t.tap_time)),
                                      e.arrival_time, e.arrival_id) = 1
)"""

BUS_BOARDING_STOPS_SQL = f"""
WITH {BUS}
SELECT * FROM boarded
"""

MATCH_COVERAGE_SQL = f"""
WITH {BUS}
SELECT (SELECT count(DISTINCT tap_id) FROM bus_taps) AS tap_rows,
       (SELECT count(DISTINCT vehicle_id) FROM bus_taps) AS tap_vehicles,
       (SELECT count(DISTINCT arrival_id) FROM enriched) AS arrival_rows,
       (SELECT count(DISTINCT vehicle_id) FROM enriched) AS arrival_vehicles,
       (SELECT count(*) FROM (SELECT DISTINCT vehicle_id FROM bus_taps
                              INTERSECT SELECT DISTINCT vehicle_id FROM enriched)) AS both_vehicles
"""

BOARDINGS = f"""
{BUS}, {STATIONS},
all_boardings AS (
  SELECT * FROM (
    SELECT DISTINCT ON (tap_id) trim(card_id) AS card_id, tap_id,
           try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts, 'metro' AS mode,
           substr(terminal_id, 1, 6) AS station_id
    FROM fare_taps
    WHERE kind IN ('metro_in', '21') AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
    ORDER BY tap_id
  ) m JOIN (SELECT station_code AS station_id, lat, lon FROM stations) s USING (station_id)
  UNION ALL
  SELECT card_id, tap_id, tap_time AS ts, 'bus' AS mode, stop_id AS station_id, lat, lon
  FROM boarded
),
seq AS (
  SELECT *, CAST(ts AS DATE) AS day,
         lag(ts) OVER w AS pts, lag(tap_id) OVER w AS ptap, lag(station_id) OVER w AS pstation,
         lag(mode) OVER w AS pmode
  FROM all_boardings WINDOW w AS (PARTITION BY card_id, CAST(ts AS DATE) ORDER BY ts, tap_id)
),
candidates AS (
  SELECT card_id, day, 'home' AS role, tap_id, ts, mode, station_id, lat, lon,
         CAST(NULL AS BIGINT) AS gap_s
  FROM seq WHERE pts IS NULL
  UNION ALL
  SELECT card_id, day, 'work', tap_id, ts, mode, station_id, lat, lon,
         (epoch_us(ts) - epoch_us(pts)) // 1000000
  FROM seq WHERE pts IS NOT NULL AND epoch_us(ts) - epoch_us(pts) >= 10800000000
)"""

DAILY_ANCHOR_CANDIDATES_SQL = f"""
WITH {BOARDINGS}
SELECT * FROM candidates
"""

LONG_GAP_LINKS_SQL = f"""
WITH {BOARDINGS}
SELECT card_id, day, ptap AS from_tap_id, pts AS from_time, pstation AS from_station,
       pmode AS from_mode, tap_id AS to_tap_id, ts AS to_time, station_id AS to_station,
       mode AS to_mode, (epoch_us(ts) - epoch_us(pts)) // 1000000 AS gap_s
FROM seq WHERE pts IS NOT NULL AND epoch_us(ts) - epoch_us(pts) >= 10800000000
"""

MONTHLY_HOME_WORK_ANCHORS_SQL = f"""
WITH {BOARDINGS},
v AS (
  SELECT card_id, role, station_id, count(*) AS visits, any_value(lat) AS lat, any_value(lon) AS lon
  FROM candidates GROUP BY 1, 2, 3
),
d AS (
  SELECT a.card_id, a.role, a.station_id, b.visits AS o_visits,
         round(2 * 6378137.0 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))), 4)
           AS dist
  FROM v a JOIN v b ON a.card_id = b.card_id AND a.role = b.role AND a.station_id <> b.station_id
),
s AS (
  SELECT v.*, v.visits + coalesce((SELECT sum(o_visits) FROM d WHERE d.card_id = v.card_id
         AND d.role = v.role AND d.station_id = v.station_id AND dist > 0 AND dist < 2000), 0)
         AS score
  FROM v
)
SELECT card_id, role, station_id, lat, lon, visits, score FROM s
WHERE score > 10
QUALIFY row_number() OVER (PARTITION BY card_id, role ORDER BY score DESC, visits DESC, station_id) = 1
"""

# ---------------------------------------------------------------- transfers


def _nfields(line: str = "line") -> str:
    s = f"regexp_replace({line}, ',+$', '')"
    return f"(CASE WHEN {s} = '' THEN 0 ELSE len(string_split({s}, ',')) END)"


TRANSFERS = f"""
{STATIONS},
mt AS (
  SELECT DISTINCT ON (tap_id) tap_id, trim(card_id) AS card_id,
         try_strptime(tap_time, '%Y%m%d%H%M%S') AS ts,
         CASE WHEN kind IN ('metro_in', '21') THEN 'metro_in' ELSE 'metro_out' END AS kind,
         CASE WHEN s.station_code IS NOT NULL THEN s.station_name
              ELSE nullif(trim(t.station_name), '') END AS station
  FROM fare_taps t LEFT JOIN stations s ON s.station_code = substr(t.terminal_id, 1, 6)
  WHERE kind IN ('metro_in', '21', 'metro_out', '22')
    AND try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL
  ORDER BY tap_id
),
trips AS (
  SELECT trim(split_part(line, ',', 1)) AS card_id,
         try_strptime(split_part(line, ',', 6), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts,
         split_part(line, ',', 8) AS board,
         CASE WHEN {_nfields()} = 17 THEN split_part(line, ',', 14) END AS alight,
         file_name, line_no
  FROM feed_lines
  WHERE feed = 'bus_trips' AND {_nfields()} >= 9
    AND try_strptime(split_part(line, ',', 6), '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
),
ev AS (
  SELECT 'metro_to_bus' AS direction, card_id, ts, 0 AS src, tap_id AS oid, '' AS ofile,
         station AS board, station AS alight
  FROM mt WHERE kind = 'metro_out'
  UNION ALL SELECT 'metro_to_bus', card_id, ts, 1, line_no, file_name, board, alight FROM trips
  UNION ALL
  SELECT 'bus_to_metro', card_id, ts, 0, tap_id, '', station, station FROM mt WHERE kind = 'metro_in'
  UNION ALL SELECT 'bus_to_metro', card_id, ts, 1, line_no, file_name, board, alight FROM trips
),
nx AS (
  SELECT *, lead(ts) OVER w AS nts, lead(src) OVER w AS nsrc, lead(board) OVER w AS nboard
  FROM ev WINDOW w AS (PARTITION BY direction, card_id, CAST(ts AS DATE) ORDER BY ts, src, oid, ofile)
),
pairs AS (
  SELECT direction, card_id, ts AS from_time,
         CASE WHEN direction = 'metro_to_bus' THEN board ELSE alight END AS from_station,
         nts AS to_time, nboard AS to_station, (epoch_us(nts) - epoch_us(ts)) // 60000000 AS gap_min
  FROM nx
  WHERE ((direction = 'metro_to_bus' AND src = 0 AND nsrc = 1)
         OR (direction = 'bus_to_metro' AND src = 1 AND nsrc = 0))
    AND (epoch_us(nts) - epoch_us(ts)) // 60000000 <= 40
)"""

TRANSFER_FLOWS_SQL = f"""
WITH {TRANSFERS}
SELECT * FROM pairs
"""

TRANSFERS_BY_STATION_SQL = f"""
WITH {TRANSFERS},
m AS (SELECT direction, CASE WHEN direction = 'metro_to_bus' THEN from_station ELSE to_station END
             AS metro_station FROM pairs)
SELECT direction, metro_station, false AS is_total, count(*) AS n FROM m GROUP BY 1, 2
UNION ALL
SELECT direction, NULL, true, count(*) FROM m GROUP BY 1
"""

TRANSFERS_BY_HOUR_SQL = f"""
WITH {TRANSFERS}
SELECT direction, CAST(hour(from_time) AS INTEGER) AS hour, count(*) AS n FROM pairs GROUP BY 1, 2
"""

TRANSFER_MATRIX_SQL = f"""
WITH {TRANSFERS}
SELECT direction, from_station, to_station, count(*) AS n FROM pairs
WHERE NOT (direction = 'bus_to_metro' AND coalesce(from_station, '') = '')
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- network feeds

GATES = """
g AS (
  SELECT * FROM (SELECT DISTINCT ON (device_id, slot_time) * FROM gate_counts
                 ORDER BY device_id, slot_time)
  WHERE try_strptime(slot_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

GATE_COUNT_RECONCILIATION_SQL = f"""
WITH {METRO}, {GATES},
card AS (
  SELECT station_code, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start,
         count(*) FILTER (WHERE kind = 'metro_in') AS card_in,
         count(*) FILTER (WHERE kind = 'metro_out') AS card_out
  FROM metro GROUP BY 1, 2
),
gate AS (
  SELECT station_code,
         time_bucket(INTERVAL 15 MINUTE, try_strptime(slot_time, '%Y-%m-%d %H:%M:%S')) AS slot_start,
         coalesce(sum(entries), 0) AS gate_in, coalesce(sum(exits), 0) AS gate_out
  FROM g GROUP BY 1, 2
)
SELECT station_code, slot_start, card_in, card_out, gate_in, gate_out
FROM card JOIN gate USING (station_code, slot_start) WHERE card_in > 0 AND card_out > 0
"""

INTERCHANGE = f"""
ic AS (
  SELECT split_part(line, ',', 3) AS station_name, split_part(line, ',', 1) AS date,
         split_part(line, ',', 6) AS slot,
         CAST(trunc({' + '.join(f"coalesce(TRY_CAST(split_part(line, ',', {i}) AS DECIMAL(20,6)), 0)"
                                 for i in range(8, 16))}) AS BIGINT) AS flow
  FROM feed_lines
  WHERE feed = 'interchange' AND {_nfields()} >= 15
    AND try_strptime(split_part(line, ',', 1), '%Y/%m/%d') IS NOT NULL
),
ic_profile AS (
  SELECT station_name, slot, avg(total) AS mean
  FROM (SELECT station_name, date, slot, sum(flow) AS total FROM ic GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)"""

INTERCHANGE_PROFILE_SQL = f"""
WITH {INTERCHANGE}
SELECT * FROM ic_profile
"""

STATION_PEAKS = f"""
{GATES}, {INTERCHANGE},
gd AS (
  SELECT station_name, CAST(try_strptime(slot_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         strftime(time_bucket(INTERVAL 15 MINUTE, try_strptime(slot_time, '%Y-%m-%d %H:%M:%S')),
                  '%H:%M') AS slot,
         coalesce(sum(entries), 0) AS e, coalesce(sum(exits), 0) AS x
  FROM g GROUP BY 1, 2, 3
),
load AS (
  SELECT gp.station_name, gp.slot,
         CAST(trunc(gp.e) AS BIGINT) + CAST(trunc(gp.x) AS BIGINT)
           + coalesce(CAST(trunc(i.mean) AS BIGINT), 0) AS load,
         CAST(substr(gp.slot, 1, 2) AS INTEGER) * 60 + CAST(substr(gp.slot, 4, 2) AS INTEGER) AS m
  FROM (SELECT station_name, slot, avg(e) AS e, avg(x) AS x FROM gd GROUP BY 1, 2) gp
  LEFT JOIN ic_profile i USING (station_name, slot)
),
hours AS (
  SELECT a.station_name, a.m AS hm, sum(b.load) AS hour_flow,
         arg_max(b.m, (b.load, -b.m)) AS pm, max(b.load) AS peak_slot_flow
  FROM load a JOIN load b ON a.station_name = b.station_name AND b.m >= a.m AND b.m < a.m + 60
  GROUP BY 1, 2
),
best AS (
  SELECT station_name, arg_max(hm, (hour_flow, -hm)) AS hm, max(hour_flow) AS hour_flow,
         arg_max(pm, (hour_flow, -hm)) AS pm, arg_max(peak_slot_flow, (hour_flow, -hm)) AS psf
  FROM hours GROUP BY 1
),
peaks AS (
  SELECT b.station_name, printf('%02d:%02d', b.hm // 60, b.hm % 60) AS hour_start, b.hour_flow,
         printf('%02d:%02d', b.pm // 60, b.pm % 60) AS peak_slot, b.psf AS peak_slot_flow,
         d.day_flow, b.hour_flow / d.day_flow AS share
  FROM best b JOIN (SELECT station_name, sum(load) AS day_flow FROM load GROUP BY 1) d
    USING (station_name)
)"""

STATION_PEAK_HOURS_SQL = f"""
WITH {STATION_PEAKS}
SELECT * FROM peaks
"""

PEAK_HOUR_FACTOR_SQL = f"""
WITH {STATION_PEAKS}
SELECT station_name, hour_start, peak_slot, peak_slot_flow, hour_flow,
       CASE WHEN peak_slot_flow <> 0 THEN hour_flow / (4.0 * peak_slot_flow) END AS factor
FROM peaks
"""

SECTION_FLOW_PROFILES_SQL = f"""
WITH {STATIONS},
r AS (
  SELECT sensor_id, from_name, to_name, flow,
         try_strptime(read_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM section_readings WHERE try_strptime(read_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS rn, lag(flow) OVER w AS pflow
    FROM r WINDOW w AS (PARTITION BY from_name, to_name ORDER BY ts, sensor_id)
  ) WHERE rn = 1 OR flow IS DISTINCT FROM pflow
),
ops AS (
  SELECT a.station_code AS from_code, b.station_code AS to_code, k.ts, k.flow
  FROM kept k
  JOIN stations a ON a.station_name = replace(k.from_name, 'Fåvnen Terrace', 'Fånven Terrace')
  JOIN stations b ON b.station_name = replace(k.to_name, 'Fåvnen Terrace', 'Fånven Terrace')
),
pos AS (SELECT station_code, row_number() OVER (ORDER BY station_code) - 1 AS p FROM stations),
sl AS (
  SELECT split_part(line, ',', 1) AS from_id, split_part(line, ',', 2) AS to_id,
         greatest(0, CAST(trunc(CAST(split_part(line, ',', 3) AS DECIMAL(38,10))) AS BIGINT)) AS flow,
         CAST(strptime(split_part(line, ',', 7), '%d/%m/%Y') AS TIMESTAMP)
           + INTERVAL 4 HOUR + CAST(split_part(line, ',', 5) AS INTEGER) * INTERVAL 15 MINUTE AS ts
  FROM feed_lines
  WHERE feed = 'settlement' AND {_nfields()} = 7
    AND TRY_CAST(split_part(line, ',', 3) AS DECIMAL(38,10)) IS NOT NULL
    AND TRY_CAST(split_part(line, ',', 5) AS INTEGER) BETWEEN 0 AND 84
    AND try_strptime(split_part(line, ',', 7), '%d/%m/%Y') IS NOT NULL
    AND starts_with(split_part(line, ',', 1), '1')
),
settle AS (
  SELECT a.station_code AS from_code, b.station_code AS to_code, sl.ts, sl.flow
  FROM sl
  JOIN pos a ON regexp_matches(sl.from_id, '^1[0-9]+$') AND a.p = CAST(substr(sl.from_id, 2) AS INTEGER)
  JOIN pos b ON regexp_matches(sl.to_id, '^1[0-9]+$') AND b.p = CAST(substr(sl.to_id, 2) AS INTEGER)
),
both_feeds AS (SELECT 'ops' AS feed, * FROM ops UNION ALL SELECT 'settlement', * FROM settle)
SELECT feed, from_code, to_code, slot, avg(total) AS mean_flow FROM (
  SELECT feed, from_code, to_code, CAST(ts AS DATE) AS day,
         strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M') AS slot,
         coalesce(sum(flow), 0) AS total
  FROM both_feeds GROUP BY 1, 2, 3, 4, 5
) GROUP BY 1, 2, 3, 4
"""

VEHICLE_MILEAGE_SQL = f"""
WITH {GPS_FIXES},
f AS (
  SELECT *, CAST(fix_time AS DATE) AS day,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, row_number() OVER w AS rn
  FROM fixes WHERE fix_time IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id, CAST(fix_time AS DATE) ORDER BY fix_time, row_key)
)
SELECT vehicle_id, day, CAST(sum(CAST(
  CASE WHEN rn > 1 AND lat IS NOT NULL AND lon IS NOT NULL AND plat IS NOT NULL AND plon IS NOT NULL
            AND lat <> 0 AND lon <> 0 AND plat <> 0 AND plon <> 0
       THEN round(2 * 6378.137 * asin(sqrt(
              pow(sin(radians(lat - plat) / 2), 2)
              + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))), 3)
       ELSE 0 END AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS km
FROM f GROUP BY 1, 2
"""

VALIDATE_FEED_LINES_SQL = f"""
WITH v AS (
  SELECT feed, file_name, line_no, CAST({_nfields()} AS INTEGER) AS n_fields,
    CASE feed
      WHEN 'bus_trips' THEN CASE
        WHEN {_nfields()} < 9 THEN 'fewer than 9 fields'
        WHEN try_strptime(split_part(line, ',', 6), '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL
          THEN 'bad boarding time' END
      WHEN 'interchange' THEN CASE
        WHEN {_nfields()} < 15 THEN 'fewer than 15 fields'
        WHEN try_strptime(split_part(line, ',', 1), '%Y/%m/%d') IS NULL THEN 'bad day' END
      WHEN 'settlement' THEN CASE
        WHEN {_nfields()} <> 7 THEN 'not 7 fields'
        WHEN TRY_CAST(split_part(line, ',', 3) AS DECIMAL(38,10)) IS NULL THEN 'flow not a decimal'
        WHEN coalesce(TRY_CAST(split_part(line, ',', 5) AS INTEGER) BETWEEN 0 AND 84, false) = false
          THEN 'slot index not 0-84'
        WHEN try_strptime(split_part(line, ',', 7), '%d/%m/%Y') IS NULL THEN 'bad date' END
      WHEN 'registry' THEN CASE
        WHEN {_nfields()} <> 2 THEN 'not 2 fields'
        WHEN TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NULL THEN 'id not an integer'
        WHEN try_strptime(split_part(line, ',', 2), '%Y-%m-%d %H:%M:%S') IS NULL
          THEN 'bad create time' END
      ELSE 'unknown feed' END AS reason
  FROM feed_lines
)
SELECT feed, file_name, line_no, n_fields, reason IS NULL AS ok, reason FROM v
"""


def _forecast_sheet() -> str:
    def direction(kinds: str, tag: str) -> str:
        return f"""
{tag}_x AS (
  SELECT * FROM metro WHERE kind = '{kinds}' AND hour(ts) >= 6
),
{tag}_c AS (
  SELECT station_code, CAST(ts AS DATE) AS day,
         strftime(time_bucket(INTERVAL 5 MINUTE, ts), '%H:%M') AS slot, count(*) AS n
  FROM {tag}_x GROUP BY 1, 2, 3
),
{tag}_cmp AS (
  SELECT h.station_code, h.slot, h.n AS cnt, b.mean AS normal FROM
    (SELECT station_code, slot, n FROM {tag}_c WHERE day = DATE '2026-12-25') h JOIN
    (SELECT station_code, slot, avg(n) AS mean FROM {tag}_c
     WHERE day IN (DATE '2026-12-04', DATE '2026-12-11', DATE '2026-12-18') GROUP BY 1, 2) b
    USING (station_code, slot)
),
{tag}_p AS (
  SELECT station_code, slot,
{_day_columns(SIX_DAYS)}
  FROM {tag}_c GROUP BY 1, 2
),
{tag}_f AS (
  SELECT station_code, slot, (o1 + o2 + o3) // 3 AS old, (n1 + n2) // 2 AS new,
         CASE WHEN (o1 + o2 + o3) // 3 = 0 THEN NULL
              ELSE (((n1 + n2) // 2) * h) // ((o1 + o2 + o3) // 3) END AS predict
  FROM {tag}_p WHERE o1 IS NOT NULL AND o2 IS NOT NULL AND o3 IS NOT NULL AND h IS NOT NULL
    AND n1 IS NOT NULL AND n2 IS NOT NULL
)"""
    return f"""
WITH {METRO}, {direction('metro_in', 'i')}, {direction('metro_out', 'o')}
SELECT station_code, slot, ic.cnt AS in_count, CAST(trunc(ic.normal) AS BIGINT) AS normal_in,
       oc.cnt AS out_count, CAST(trunc(oc.normal) AS BIGINT) AS normal_out,
       fi.old AS old_in, fi.new AS new_in, fi.predict AS predict_in,
       fo.old AS old_out, fo.new AS new_out, fo.predict AS predict_out
FROM i_cmp ic JOIN o_cmp oc USING (station_code, slot) JOIN i_f fi USING (station_code, slot)
JOIN o_f fo USING (station_code, slot)
"""


FORECAST_SHEET_SQL = _forecast_sheet()

QUERIES.update({
    "bus_boarding_stops": BUS_BOARDING_STOPS_SQL,
    "match_coverage": MATCH_COVERAGE_SQL,
    "daily_anchor_candidates": DAILY_ANCHOR_CANDIDATES_SQL,
    "long_gap_links": LONG_GAP_LINKS_SQL,
    "monthly_home_work_anchors": MONTHLY_HOME_WORK_ANCHORS_SQL,
    "transfer_flows": TRANSFER_FLOWS_SQL,
    "transfers_by_station": TRANSFERS_BY_STATION_SQL,
    "transfers_by_hour": TRANSFERS_BY_HOUR_SQL,
    "transfer_matrix": TRANSFER_MATRIX_SQL,
    "gate_count_reconciliation": GATE_COUNT_RECONCILIATION_SQL,
    "interchange_profile": INTERCHANGE_PROFILE_SQL,
    "station_peak_hours": STATION_PEAK_HOURS_SQL,
    "peak_hour_factor": PEAK_HOUR_FACTOR_SQL,
    "section_flow_profiles": SECTION_FLOW_PROFILES_SQL,
    "vehicle_mileage": VEHICLE_MILEAGE_SQL,
    "validate_feed_lines": VALIDATE_FEED_LINES_SQL,
    "forecast_sheet": FORECAST_SHEET_SQL,
})

# ---------------------------------------------------------------- streams (final state)

STATION_ENTRY_STREAM_SQL = f"""
WITH {METRO}
SELECT station_code, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS n
FROM metro WHERE kind = 'metro_in' GROUP BY 1, 2
"""

ALERT_COUNT_STREAM_SQL = f"""
WITH {PREPARED_ALERTS}
SELECT station_name, day, count(*) AS alerts, count(DISTINCT entity_id) AS entities
FROM prepared GROUP BY 1, 2
"""

DEVICE_LATENCY_STREAM_SQL = f"""
WITH {TIMED_TELEMETRY}
SELECT mac, folder_day, count(*) AS n,
       avg(trunc((epoch_us(received_ts) - epoch_us(event_ts)) / 60000000.0)) AS mean_minutes
FROM timed WHERE event_ts IS NOT NULL AND received_ts IS NOT NULL GROUP BY 1, 2
"""

QUERIES.update({
    "station_entry_stream": STATION_ENTRY_STREAM_SQL,
    "alert_count_stream": ALERT_COUNT_STREAM_SQL,
    "device_latency_stream": DEVICE_LATENCY_STREAM_SQL,
})

FARE_TAP_INGEST_SQL = f"""
WITH {STATIONS}
SELECT DISTINCT ON (tap_id) tap_id, trim(card_id) AS card_id,
       try_strptime(tap_time, '%Y%m%d%H%M%S') AS tap_time,
       CASE kind WHEN '21' THEN 'metro_in' WHEN '22' THEN 'metro_out' ELSE kind END AS kind,
       TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount,
       TRY_CAST(trim(balance) AS DECIMAL(12,2)) AS balance,
       CASE WHEN kind IN ('metro_in', '21', 'metro_out', '22')
             AND substr(terminal_id, 1, 6) IN (SELECT station_code FROM stations)
            THEN substr(terminal_id, 1, 6) END AS station_code,
       line, device, CAST(try_strptime(tap_time, '%Y%m%d%H%M%S') AS DATE) AS day
FROM fare_taps
WHERE try_strptime(tap_time, '%Y%m%d%H%M%S') IS NOT NULL AND kind IS NOT NULL
  AND trim(card_id) <> ''
ORDER BY tap_id
"""

QUERIES["fare_tap_ingest"] = FARE_TAP_INGEST_SQL

# ---------------------------------------------------------------- added jobs

STATION_ENTRY_PEAK_HOURS_SQL = f"""
WITH {METRO},
c AS (
  SELECT station_code, CAST(ts AS DATE) AS day,
         strftime(time_bucket(INTERVAL 15 MINUTE, ts), '%H:%M') AS slot, count(*) AS n
  FROM metro WHERE kind = 'metro_in' GROUP BY 1, 2, 3
),
prof AS (
  SELECT station_code, slot, sum(n) // count(*) AS mean,
         CAST(substr(slot, 1, 2) AS INTEGER) * 60 + CAST(substr(slot, 4, 2) AS INTEGER) AS m
  FROM c GROUP BY 1, 2
),
hours AS (
  SELECT a.station_code, a.m AS hm, sum(b.mean) AS hour_flow,
         arg_max(b.m, (b.mean, -b.m)) AS pm, max(b.mean) AS psf
  FROM prof a JOIN prof b ON a.station_code = b.station_code AND b.m >= a.m AND b.m < a.m + 60
  GROUP BY 1, 2
),
best AS (
  SELECT station_code, arg_max(hm, (hour_flow, -hm)) AS hm, max(hour_flow) AS hour_flow,
         arg_max(pm, (hour_flow, -hm)) AS pm, arg_max(psf, (hour_flow, -hm)) AS psf
  FROM hours GROUP BY 1
)
SELECT b.station_code, printf('%02d:%02d', b.hm // 60, b.hm % 60) AS hour_start, b.hour_flow,
       printf('%02d:%02d', b.pm // 60, b.pm % 60) AS peak_slot, b.psf AS peak_slot_flow,
       d.day_flow, b.hour_flow / d.day_flow AS share
FROM best b JOIN (SELECT station_code, sum(mean) AS day_flow FROM prof GROUP BY 1) d USING (station_code)
"""

FIRST_BOARDINGS_SQL = f"""
WITH {BOARDINGS}
SELECT card_id, day, tap_id, ts, mode, station_id, lat, lon FROM seq WHERE pts IS NULL
"""

QUERIES.update({
    "station_entry_peak_hours": STATION_ENTRY_PEAK_HOURS_SQL,
    "first_boardings": FIRST_BOARDINGS_SQL,
})

METRO_OD_MATRIX_SQL = """
WITH trips AS (""" + METRO_TRIPS_SQL + """)
SELECT CAST(in_time AS DATE) AS day, in_station, out_station, count(*) AS trips,
       count(DISTINCT card_id) AS cards, avg(seconds) AS mean_seconds
FROM trips GROUP BY 1, 2, 3
"""

STOP_BOARDING_COUNTS_SQL = f"""
WITH {BUS}
SELECT line_id, direction_code, stop_id, stop_name, CAST(tap_time AS DATE) AS day,
       CAST(hour(tap_time) AS INTEGER) AS hour, count(*) AS boardings
FROM boarded GROUP BY 1, 2, 3, 4, 5, 6
"""

QUERIES.update({
    "metro_od_matrix": METRO_OD_MATRIX_SQL,
    "stop_boarding_counts": STOP_BOARDING_COUNTS_SQL,
})

GATE_FAULT_SUMMARY_SQL = f"""
WITH {GATES},
d AS (
  SELECT station_code, CAST(try_strptime(slot_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         device_id, count(*) AS slots, count(*) FILTER (WHERE status = 'fault') AS faults
  FROM g GROUP BY 1, 2, 3
)
SELECT station_code, day, sum(slots)::BIGINT AS device_slots, sum(faults)::BIGINT AS fault_slots,
       count(*) AS devices, count(*) FILTER (WHERE faults > 0) AS faulty_devices,
       sum(faults) / sum(slots) AS fault_share
FROM d GROUP BY 1, 2
"""

QUERIES["gate_fault_summary"] = GATE_FAULT_SUMMARY_SQL
