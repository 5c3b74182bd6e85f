"""Reference SQL (DuckDB dialect) stating what the telemetry jobs return.

Each constant reads the raw tables as views named ``telemetry`` and
``failures`` and is used by the tests to check the Spark jobs row by row.
"""

GAUGES_SQL = [
    "cpu_usage_pct", "memory_usage_pct", "disk_io_read_mbps", "disk_io_write_mbps",
    "network_latency_ms", "network_packet_loss_pct", "disk_usage_pct", "swap_usage_pct",
    "load_avg_1m", "load_avg_5m", "load_avg_15m", "temperature_celsius",
]

_NAN_FIXED = ",\n".join(
    f"  CASE WHEN isnan({g}) THEN NULL ELSE {g} END AS {g}" for g in GAUGES_SQL + ["server_age_days"])

CLEAN_TELEMETRY_CTE = f"""
WITH dedup AS (
  SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
), clean AS (
  SELECT reading_id, server_id, coalesce("timestamp", received_at) AS "timestamp", received_at,
  client_id, datacenter_region, server_type, os_version,
{_NAN_FIXED},
  error_log_count_1h, warning_log_count_1h, crash_log_count_1h, app_restart_count_1h,
  kernel_panic_count_24h, last_maintenance_date, historical_failure_count,
  "timestamp" IS NULL AS ts_imputed
  FROM dedup
)"""

_W = "PARTITION BY server_id ORDER BY \"timestamp\", reading_id"
_FILL = ",\n".join(
    f"  coalesce({g}, last_value({g} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
    f" first_value({g} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {g}"
    for g in GAUGES_SQL)

GAP_FILLED_CTE = CLEAN_TELEMETRY_CTE + f""", filled AS (
  SELECT reading_id, server_id, "timestamp",
{_FILL}
  FROM clean WINDOW w AS ({_W})
)"""

TELEMETRY_INGEST_SQL = CLEAN_TELEMETRY_CTE + " SELECT * FROM clean"

GAP_FILL_SQL = GAP_FILLED_CTE + " SELECT * FROM filled"

ERROR_RATIO_SQL = CLEAN_TELEMETRY_CTE + """
SELECT reading_id, error_log_count_1h::DOUBLE /
  CASE WHEN error_log_count_1h + warning_log_count_1h = 0 THEN 1
       ELSE error_log_count_1h + warning_log_count_1h END AS error_ratio
FROM clean"""

DAYS_SINCE_MAINTENANCE_SQL = CLEAN_TELEMETRY_CTE + """
, parsed AS (
  SELECT reading_id, "timestamp",
    coalesce(try_strptime(last_maintenance_date, '%Y-%m-%d'),
             try_strptime(last_maintenance_date, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(last_maintenance_date, '%Y-%m-%d %H:%M:%S')) AS m
  FROM clean)
SELECT reading_id,
  coalesce(date_diff('microsecond', m, "timestamp") / 86400000000.0, 999.0) AS days_since_maintenance
FROM parsed"""

FAILURE_RATE_NORM_SQL = CLEAN_TELEMETRY_CTE + """
SELECT reading_id,
  CASE WHEN server_age_days + 1 = 0 THEN NULL
       ELSE historical_failure_count / (server_age_days + 1) END AS failure_rate_norm
FROM clean"""

RESTART_SPIKE_SQL = CLEAN_TELEMETRY_CTE + """
, cut AS (SELECT quantile_cont(app_restart_count_1h, 0.95) AS cutoff FROM clean)
SELECT reading_id, CASE WHEN app_restart_count_1h > cutoff THEN 1 ELSE 0 END AS restart_spike,
  cutoff::DOUBLE AS cutoff
FROM clean, cut"""

_CORE = ["cpu_usage_pct", "memory_usage_pct", "disk_io_read_mbps", "disk_io_write_mbps",
         "network_latency_ms", "temperature_celsius", "load_avg_5m",
         "error_log_count_1h", "crash_log_count_1h"]
_ROC = ",\n".join(
    f"  coalesce({m} - lag({m}, 1) OVER w, 0)::DOUBLE AS {m}_velocity,\n"
    f"  (coalesce({m} - lag({m}, 1) OVER w, 0) - coalesce(lag({m}, 1) OVER w - lag({m}, 2) OVER w, 0))::DOUBLE"
    f" AS {m}_acceleration" for m in _CORE)

RATE_OF_CHANGE_SQL = GAP_FILLED_CTE + f""", joined AS (
  SELECT f.*, c.error_log_count_1h, c.crash_log_count_1h FROM filled f JOIN clean c USING (reading_id))
SELECT reading_id,
{_ROC}
FROM joined WINDOW w AS ({_W})"""

CRASH_DENSITY_SQL = CLEAN_TELEMETRY_CTE + f"""
SELECT reading_id, sum(crash_log_count_1h) OVER ({_W} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)::DOUBLE
  AS crash_density_24h
FROM clean"""

LATEST_SNAPSHOT_SQL = CLEAN_TELEMETRY_CTE + """
SELECT server_id, reading_id, "timestamp", client_id, cpu_usage_pct FROM clean
QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY "timestamp" DESC, reading_id DESC) = 1"""

_STAND_IN_CTE = GAP_FILLED_CTE + f""", ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY "timestamp" DESC, reading_id DESC) AS rn,
  count(*) OVER (PARTITION BY server_id) AS readings FROM filled
), means AS (
  SELECT server_id, avg(cpu_usage_pct) / 100 AS score,
    CASE WHEN max(readings) >= 24 THEN avg(temperature_celsius) / 100 END AS seq
  FROM ranked WHERE rn <= 6 GROUP BY server_id
), scores AS (SELECT * FROM means WHERE score IS NOT NULL)"""

_TIER = """CASE WHEN score >= 0.7 THEN 'CRITICAL' WHEN score >= 0.5 THEN 'HIGH'
  WHEN score >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END"""

RISK_TIER_SQL = _STAND_IN_CTE + f"""
SELECT server_id, round(score, 4) AS failure_prob, score >= 0.35 AS alert, {_TIER} AS risk_tier FROM scores"""

RISK_BLEND_SQL = _STAND_IN_CTE + """
, m AS (SELECT avg(seq) AS mseq FROM scores)
SELECT server_id, score AS tabular, seq AS sequence,
  0.6 * score + 0.4 * coalesce(seq, mseq, 0.5) AS blend FROM scores, m"""

_WINDOW_CTE = _STAND_IN_CTE + f""", win AS (
  SELECT server_id, round(score, 4) AS failure_probability, {_TIER} AS risk_tier,
    TIMESTAMP '2024-03-18 00:00:00' + to_hours(CASE WHEN score >= 0.7 THEN 0 WHEN score >= 0.5 THEN 4
      WHEN score >= 0.35 THEN 24 ELSE 168 END) AS scheduled_maintenance,
    score >= 0.7 AS alert_immediately,
    round(round(score, 4) * 8, 2) AS estimated_downtime_prevented_h
  FROM scores
), sched AS (
  SELECT *, ((row_number() OVER (ORDER BY failure_probability DESC, server_id) - 1) // 10)::BIGINT
    AS maintenance_slot FROM win
)"""

MAINTENANCE_WINDOW_SQL = _WINDOW_CTE + " SELECT * EXCLUDE (maintenance_slot) FROM sched"

MAINTENANCE_SCHEDULE_SQL = _WINDOW_CTE + " SELECT * FROM sched"

TOP_RISK_SERVERS_SQL = _WINDOW_CTE + """
SELECT row_number() OVER (ORDER BY failure_probability DESC, server_id)::INT AS rank,
  * EXCLUDE (maintenance_slot) FROM sched ORDER BY rank LIMIT 10"""

FLEET_SUMMARY_SQL = _WINDOW_CTE + """
SELECT count(*) AS servers_evaluated,
  count(*) FILTER (WHERE risk_tier = 'CRITICAL') AS critical,
  count(*) FILTER (WHERE risk_tier = 'HIGH') AS high,
  count(*) FILTER (WHERE risk_tier = 'MEDIUM') AS medium,
  count(*) FILTER (WHERE risk_tier = 'LOW') AS low,
  round(coalesce(sum(estimated_downtime_prevented_h::DECIMAL(20, 2)), 0), 1)::DOUBLE
    AS total_downtime_prevented_h
FROM sched"""


_COLS28 = ["reading_id", "server_id", "timestamp", "received_at", "client_id", "datacenter_region",
           "server_type", "os_version"] + GAUGES_SQL + [
    "error_log_count_1h", "warning_log_count_1h", "crash_log_count_1h", "app_restart_count_1h",
    "kernel_panic_count_24h", "last_maintenance_date", "historical_failure_count", "server_age_days"]

MISSING_RATE_GATE_SQL = CLEAN_TELEMETRY_CTE + """
, c AS (SELECT count(*) AS n, """ + ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in _COLS28) + """ FROM clean)
, l AS (UNPIVOT c ON """ + ", ".join(f'"{c}"' for c in _COLS28) + """ INTO NAME column_name VALUE null_count)
SELECT column_name, null_count::BIGINT AS null_count, null_count / n AS null_share, null_count / n <= 0.25 AS passes,
  bool_and(null_count / n <= 0.25) OVER () AS gate_passes FROM l"""

_FAILURES_CTE = """, fl AS (SELECT DISTINCT server_id, failed_at FROM failures),
labels AS (SELECT c.reading_id, c.server_id, c."timestamp",
  CASE WHEN EXISTS (SELECT 1 FROM fl WHERE fl.server_id = c.server_id AND fl.failed_at >= c."timestamp"
    AND fl.failed_at <= c."timestamp" + INTERVAL 6 HOUR) THEN 1 ELSE 0 END::INT AS label FROM clean c)"""

FAILURE_LABELS_SQL = CLEAN_TELEMETRY_CTE + _FAILURES_CTE + " SELECT * FROM labels"

CLASS_WEIGHTS_SQL = CLEAN_TELEMETRY_CTE + _FAILURES_CTE + """
, g AS (SELECT label, count(*) AS readings FROM labels GROUP BY label)
SELECT label, readings, (SELECT sum(readings) FROM g) / ((SELECT count(*) FROM g) * readings) AS class_weight,
  coalesce((SELECT sum(readings) FROM g WHERE label = 0), 0) / greatest(coalesce((SELECT sum(readings) FROM g WHERE label = 1), 0), 1)
    AS pos_weight FROM g"""

DATASET_PROFILE_SQL = CLEAN_TELEMETRY_CTE + _FAILURES_CTE + """
SELECT (SELECT count(*) FROM clean) AS readings, (SELECT count(DISTINCT server_id) FROM clean) AS servers,
  (SELECT avg(label) FROM labels)::DOUBLE AS failure_rate,
  (SELECT sum(""" + " + ".join(f'("{c}" IS NULL)::INT' for c in _COLS28) + """) FROM clean) / (28.0 * (SELECT count(*) FROM clean))
    AS missing_share"""

_DICT = """
, d AS (SELECT DISTINCT 'server_type' AS column_name, coalesce(server_type, 'None') AS value FROM {src}
  UNION SELECT DISTINCT 'os_version', coalesce(os_version, 'None') FROM {src}
  UNION SELECT DISTINCT 'datacenter_region', coalesce(datacenter_region, 'None') FROM {src}
  UNION SELECT DISTINCT 'client_id', coalesce(client_id, 'None') FROM {src})
, dict AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM d)"""

CATEGORY_DICTIONARY_SQL = CLEAN_TELEMETRY_CTE + _DICT.format(src="clean") + " SELECT * FROM dict"

CATEGORY_ENCODE_SQL = CLEAN_TELEMETRY_CTE + """, fit AS (SELECT * FROM clean WHERE "timestamp" < TIMESTAMP '2024-03-11 00:00:00')""" + _DICT.format(src="fit") + """
SELECT c.reading_id,
  coalesce((SELECT code FROM dict WHERE column_name = 'server_type' AND value = coalesce(c.server_type, 'None')), 0) AS type_code,
  coalesce((SELECT code FROM dict WHERE column_name = 'os_version' AND value = coalesce(c.os_version, 'None')), 0) AS os_code,
  coalesce((SELECT code FROM dict WHERE column_name = 'datacenter_region' AND value = coalesce(c.datacenter_region, 'None')), 0) AS region_code,
  coalesce((SELECT code FROM dict WHERE column_name = 'client_id' AND value = coalesce(c.client_id, 'None')), 0) AS client_code
FROM clean c"""

_STATS = ", ".join(f"avg({g}) AS {g}_m, CASE WHEN stddev_pop({g}) = 0 THEN 1 ELSE stddev_pop({g}) END AS {g}_s"
                   for g in GAUGES_SQL)

STANDARDIZE_SQL = GAP_FILLED_CTE + """
, st AS (SELECT """ + _STATS + """ FROM filled WHERE "timestamp" < TIMESTAMP '2024-03-11 00:00:00')
SELECT reading_id, """ + ", ".join(f"({g} - {g}_m) / {g}_s AS {g}_z" for g in GAUGES_SQL) + """ FROM filled, st"""

CLIENT_STANDARDIZE_SQL = GAP_FILLED_CTE + """
, fc AS (SELECT f.*, c.client_id FROM filled f JOIN clean c USING (reading_id))
, st AS (SELECT """ + _STATS + """ FROM fc WHERE "timestamp" < TIMESTAMP '2024-03-11 00:00:00')
, cs AS (SELECT client_id, """ + _STATS + """ FROM fc WHERE "timestamp" < TIMESTAMP '2024-03-11 00:00:00' GROUP BY client_id)
SELECT fc.reading_id, fc.client_id, """ + ", ".join(
    f"(fc.{g} - coalesce(cs.{g}_m, st.{g}_m)) / CASE WHEN cs.{g}_m IS NULL THEN st.{g}_s ELSE cs.{g}_s END AS {g}_z"
    for g in GAUGES_SQL) + """
FROM fc LEFT JOIN cs USING (client_id), st"""
