"""DuckDB reference queries that compute each streaming job's expected final table in a single batch."""

from millrace.plans.feed.sql import VALIDATED_ORDERS_CTE
from millrace.plans.sql import ascii_lower, tokens
from millrace.plans.telemetry.sql import READINGS_CTE, SEVERITY_EXPR
from millrace.plans.tickets.sql import ROUTED_CTE

STREAM_TICKET_ROUTING = f"WITH {ROUTED_CTE} SELECT ticket_id, received_at, priority, routing_queue, sla_flag FROM routed"

STREAM_INDEX_REFRESH = f"""
WITH {ROUTED_CTE},
words AS (SELECT ticket_id, unnest({tokens("ticket_text")}) AS term FROM routed)
SELECT ticket_id, term, count(*) AS term_count, sum(count(*)) OVER (PARTITION BY ticket_id)::BIGINT AS doc_length
FROM words GROUP BY 1, 2"""

STREAM_ORDER_MERGE = f"""
WITH {VALIDATED_ORDERS_CTE},
spans AS (
    SELECT order_id, min(feed_id) AS first_feed_id, max(feed_id) AS last_feed_id, count(*) AS versions
    FROM valid GROUP BY 1)
SELECT s.order_id, a.customer_name, a.order_date, z.total_amount, a.quantity, z.status, first_feed_id, last_feed_id,
       versions
FROM spans s JOIN valid a ON a.feed_id = first_feed_id JOIN valid z ON z.feed_id = last_feed_id"""

STREAM_LOG_INGEST = f"""
SELECT record_id, logged_at, logged_at::DATE AS log_date, record_type, {SEVERITY_EXPR} AS severity, resource_attributes,
       record_value
FROM telemetry_records
WHERE record_type <> 'LOG' OR {ascii_lower("severity")} IN ('info', 'warn', 'warning', 'error', 'critical', 'fatal')"""

STREAM_COST_ALERTS = f"""
WITH {READINGS_CTE},
checked AS (SELECT *, time_bucket(INTERVAL 6 HOUR, logged_at) + INTERVAL 6 HOUR AS check_time FROM readings),
spans AS (
    SELECT c.warehouse_name, c.check_time, sum(r.credits_used) AS credits, count(*) AS n
    FROM (SELECT DISTINCT warehouse_name, check_time FROM checked) c
    JOIN readings r ON r.warehouse_name = c.warehouse_name
                   AND r.logged_at >= c.check_time - INTERVAL 30 DAY AND r.logged_at < c.check_time
    GROUP BY 1, 2)
SELECT record_id, warehouse_name, logged_at, check_time, credits_used, credits / n AS average_credits,
       credits_used / nullif(average_credits, 0) AS multiplier
FROM checked JOIN spans USING (warehouse_name, check_time) WHERE credits_used * n > 2 * credits"""
