"""DuckDB SQL queries that compute the expected results of the telemetry jobs."""

from millrace.plans.sql import ascii_lower, json_object, json_string

SEVERITY_EXPR = json_string(json_object("record_attributes"), "$.severity_text")

_RECORDS_CTE = f"""
records AS (
    SELECT *, record_value AS message, {SEVERITY_EXPR} AS severity, {json_object("resource_attributes")} AS resource,
           {json_string("resource", '$."service.name"')} AS service_name,
           {json_string("resource", '$."service.container.name"')} AS container_name,
           {json_string("resource", '$."executable.type"')} = 'NOTEBOOK' AS from_notebook
    FROM (SELECT DISTINCT * FROM telemetry_records))"""

_LAST_HOUR_FILTER = "from_notebook AND logged_at > '2026-06-30 11:00:00' AND logged_at <= '2026-06-30 12:00:00'"

READINGS_CTE = """
readings AS (
    SELECT DISTINCT record_id, warehouse_name, logged_at, credits_used FROM telemetry_records
    WHERE record_type = 'METERING' AND warehouse_name IS NOT NULL AND credits_used IS NOT NULL)"""


def _recency_rank(partition_key: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_key} ORDER BY logged_at DESC, record_id DESC)::INT AS recency"


def _metric(name: str) -> str:
    path = f"'$.metrics.{name}'"
    return f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> {path})::DOUBLE END"


RECENT_LOGS_AND_EVENTS = f"""
WITH {_RECORDS_CTE}
SELECT record_id, record_type, {_recency_rank("record_type")}, logged_at, severity, message, service_name, container_name
FROM records WHERE {_LAST_HOUR_FILTER} QUALIFY recency <= CASE record_type WHEN 'LOG' THEN 100 WHEN 'EVENT' THEN 20 END"""

LOG_SEARCH = f"""
WITH {_RECORDS_CTE}
SELECT record_id, logged_at, record_type, severity, message FROM records
WHERE {_LAST_HOUR_FILTER} AND contains(message, '[AUDIT]')"""

SERVICE_ERRORS = f"""
WITH {_RECORDS_CTE}
SELECT record_id, service_name, {_recency_rank("service_name")}, logged_at, severity, message FROM records
WHERE service_name IS NOT NULL AND severity IN ('ERROR', 'WARN', 'WARNING') QUALIFY recency <= 20"""

RECENT_SERVICE_STATES = f"""
WITH {_RECORDS_CTE}
SELECT record_id, service_name, container_name, logged_at, message AS state, {_recency_rank("service_name")} FROM records
WHERE record_type = 'EVENT' AND service_name IS NOT NULL AND logged_at <= '2026-06-30 12:00:00' QUALIFY recency <= 5"""

STRUCTURED_LOG_METRICS = f"""
WITH {_RECORDS_CTE},
logs AS (SELECT *, {json_object("message")} AS body FROM records WHERE record_type = 'LOG' AND from_notebook)
SELECT record_id, logged_at, {json_string("body", "$.event")} AS event_name, {_metric("mse")} AS mse,
       {_metric("r2")} AS r2,
       CASE WHEN json_type(body, '$.metrics') = 'OBJECT' THEN len(json_keys(body, '$.metrics'))::INT END AS metric_count
FROM logs WHERE body IS NOT NULL"""

LOG_LEVEL_VOLUME = f"""
WITH levels(level, rank) AS (VALUES
    ('TRACE', 1), ('DEBUG', 2), ('INFO', 3), ('WARN', 4), ('ERROR', 5), ('CRITICAL', 6)),
logs AS (
    SELECT strlen(record_value) AS bytes,
           CASE {ascii_lower(SEVERITY_EXPR)} WHEN 'trace' THEN 1 WHEN 'debug' THEN 2 WHEN 'info' THEN 3 WHEN 'warn' THEN 4
                WHEN 'warning' THEN 4 WHEN 'error' THEN 5 WHEN 'critical' THEN 6 WHEN 'fatal' THEN 6 END AS loudness
    FROM telemetry_records WHERE record_type = 'LOG')
SELECT level, count(loudness) AS kept_rows, coalesce(sum(bytes), 0)::BIGINT AS kept_bytes,
       100 * count(loudness) / (SELECT nullif(count(*), 0) FROM logs) AS kept_pct
FROM levels LEFT JOIN logs ON loudness >= rank GROUP BY level"""

RECENT_METERING = f"""
SELECT record_id, service_type, {_recency_rank("service_type")}, logged_at AS start_time,
       logged_at + INTERVAL 1 HOUR AS end_time, warehouse_name, credits_used
FROM (SELECT DISTINCT * FROM telemetry_records WHERE record_type = 'METERING') QUALIFY recency <= 20"""

COST_SPIKE_ALERTS = f"""
WITH {READINGS_CTE}
SELECT record_id, 'cost-spike-' || record_id AS alert_id, warehouse_name, logged_at, credits_used,
       avg(credits_used) OVER warehouse AS average_credits, credits_used / nullif(average_credits, 0) AS multiplier,
       'Cost spike detected: ' || credits_used || ' credits at ' || strftime(logged_at, '%Y-%m-%d %H:%M:%S') AS message,
       TIMESTAMP '2026-06-30 12:00:00' AS detected_at, false AS alert_sent
FROM readings WHERE logged_at BETWEEN '2026-05-31 12:00:00' AND '2026-06-30 12:00:00'
WINDOW warehouse AS (PARTITION BY warehouse_name)
QUALIFY credits_used * count(*) OVER warehouse > 2 * sum(credits_used) OVER warehouse"""

TASK_RUN_HISTORY = """
SELECT run_id, task_name,
       row_number() OVER (PARTITION BY task_name ORDER BY scheduled_time DESC, run_id DESC)::INT AS recency,
       state, error_message, scheduled_time, completed_time
FROM (SELECT DISTINCT * FROM task_runs) WHERE scheduled_time >= '2026-06-30 11:50:00' QUALIFY recency <= 5"""
