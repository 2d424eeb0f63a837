"""DuckDB reference queries that produce the expected results of the manufacturing jobs."""

from millrace.plans.sql import elements

_OEE_EXPR = "availability_pct * performance_pct * quality_pct"
_MATERIALS = elements("work_orders", "materials")
_DELIVERIES = elements("work_orders", "deliveries")
_ISSUES = elements("work_orders", "issues")


def _pct(expr: str) -> str:
    return f"round((100 * {expr})::DECIMAL(30, 9), 1)::DOUBLE"


_OEE_PERCENTAGES = f"""{_pct(f"avg({_OEE_EXPR})")} AS oee_pct, {_pct("avg(availability_pct)")} AS avg_availability,
       {_pct("avg(performance_pct)")} AS avg_performance, {_pct("avg(quality_pct)")} AS avg_quality"""

PLANT_DATA_LOAD = f"""
WITH stored(kind, plant_id, oee) AS (
    SELECT 'production', plant_id, {_OEE_EXPR} FROM daily_production
    UNION ALL SELECT 'order', plant_id, NULL FROM work_orders
    UNION ALL SELECT 'material', plant_id, NULL FROM {_MATERIALS}
    UNION ALL SELECT 'delivery', plant_id, NULL FROM {_DELIVERIES}
    UNION ALL SELECT 'issue', plant_id, NULL FROM {_ISSUES}
    UNION ALL SELECT 'user', code_scope, NULL FROM master_codes WHERE code_type = 'plant_user')
SELECT plant_id, count(*) FILTER (kind = 'production') AS production_rows,
       count(*) FILTER (kind = 'order') AS work_order_rows, count(*) FILTER (kind = 'material') AS material_rows,
       count(*) FILTER (kind = 'delivery') AS delivery_rows, count(*) FILTER (kind = 'issue') AS issue_rows,
       count(*) FILTER (kind = 'user') AS assignment_rows, count(oee) AS oee_rows, avg(oee) AS mean_oee
FROM stored GROUP BY 1"""

PLANT_DASHBOARD = f"""
WITH dated AS (
    SELECT *, max(production_date) OVER (PARTITION BY plant_id) AS latest_date FROM daily_production
    WHERE production_date BETWEEN '2026-05-05' AND '2026-06-30' AND plant_id IS NOT NULL),
weeks AS (
    SELECT plant_id, latest_date, (latest_date - production_date) // 7 AS back, 100 * avg({_OEE_EXPR}) AS oee,
           (coalesce(sum(good_units_produced), 0) // count(DISTINCT production_date))::BIGINT AS units
    FROM dated GROUP BY ALL),
d AS (SELECT plant_id, count(*) AS n, count(*) FILTER (e.on_time) AS kept FROM {_DELIVERIES} GROUP BY 1)
SELECT c.plant_id, c.latest_date, c.oee AS oee_pct, if(p.back IS NULL, 0, c.oee - p.oee) AS oee_delta,
       c.units AS units_per_day, coalesce(c.units - p.units, 0) AS units_delta, coalesce(d.n, 0) AS deliveries,
       coalesce(d.kept, 0) AS on_time_deliveries, 100 * d.kept / d.n AS on_time_pct,
       (SELECT count(*) FROM {_ISSUES} i WHERE i.plant_id = c.plant_id AND e.status = 'Open') AS open_issues,
       (SELECT count(*) FROM work_orders w WHERE w.plant_id = c.plant_id AND material_status <> 'Available')
           AS at_risk_orders
FROM weeks c LEFT JOIN weeks p ON p.plant_id = c.plant_id AND p.back = 1 LEFT JOIN d ON d.plant_id = c.plant_id
WHERE c.back = 0"""

OEE_DROP_DRIVERS = f"""
WITH this_week AS (
    FROM daily_production WHERE production_date BETWEEN '2026-06-23' AND '2026-06-30' AND plant_id IS NOT NULL),
now AS (SELECT plant_id, {_OEE_PERCENTAGES} FROM this_week GROUP BY 1),
was AS (
    SELECT plant_id, {_OEE_PERCENTAGES} FROM daily_production
    WHERE production_date BETWEEN '2026-06-15' AND '2026-06-22' GROUP BY 1),
falls AS (
    SELECT plant_id, unnest(['availability', 'performance', 'quality']) AS factor,
           round(10 * unnest([was.avg_availability - now.avg_availability, was.avg_performance - now.avg_performance,
                              was.avg_quality - now.avg_quality])) AS tenths
    FROM now JOIN was USING (plant_id))
SELECT now.plant_id, now.oee_pct, was.oee_pct AS earlier_oee_pct, now.avg_availability, now.avg_performance,
       now.avg_quality,
       (SELECT factor FROM falls f WHERE f.plant_id = now.plant_id AND tenths > 0 ORDER BY tenths DESC, factor LIMIT 1)
           AS main_driver,
       (SELECT line_name FROM this_week t WHERE t.plant_id = now.plant_id AND line_name IS NOT NULL
        GROUP BY 1 ORDER BY coalesce(sum(downtime_minutes), 0) DESC, line_name LIMIT 1) AS downtime_line,
       (SELECT count(*) FROM {_ISSUES} i
        WHERE i.plant_id = now.plant_id AND e.created_at::DATE BETWEEN '2026-06-23' AND '2026-06-30') AS new_issues
FROM now LEFT JOIN was ON was.plant_id = now.plant_id"""

GOVERNED_PRODUCTION_METRICS = f"""
WITH tagged AS (
    SELECT *, unnest(['line', 'date', 'product', 'shift']) AS dimension,
           unnest([line_name, production_date::VARCHAR, product_name, shift_name]) AS dimension_value
    FROM daily_production)
SELECT plant_id, dimension, dimension_value, avg({_OEE_EXPR}) AS oee, avg(availability_pct) AS availability,
       avg(performance_pct) AS performance, avg(quality_pct) AS quality, sum(good_units_produced)::BIGINT AS throughput,
       100 * sum(scrapped_units) / nullif(sum(total_units_produced), 0) AS scrap_rate,
       sum(downtime_minutes)::BIGINT AS total_downtime_minutes
FROM tagged GROUP BY 1, 2, 3"""

WORK_ORDER_METRICS = """
WITH tagged AS (
    SELECT *, unnest(['status', 'line']) AS dimension, unnest([status, production_line]) AS dimension_value
    FROM work_orders)
SELECT plant_id, dimension, dimension_value, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
       count(*) FILTER (status = 'At Risk' OR material_status = 'Shortage') AS at_risk_count
FROM tagged GROUP BY 1, 2, 3"""

ISSUE_METRICS = f"""
SELECT plant_id, e.issue_type, e.severity, count(*) AS issue_count,
       count(*) FILTER (e.status = 'Open') AS open_issue_count,
       avg(date_diff('hour', date_trunc('hour', e.created_at), date_trunc('hour', e.resolved_at)))
           AS avg_resolution_hours
FROM {_ISSUES} GROUP BY 1, 2, 3"""

# Requires a `viewers` table with each user's email and role.
ROW_ACCESS_METRICS = f"""
WITH facts AS (
    SELECT plant_id, true AS produced, good_units_produced AS units, {_OEE_EXPR} AS oee, 0 AS open FROM daily_production
    UNION ALL
    SELECT plant_id, false, NULL, NULL, len([i FOR i IN issues IF i.status = 'Open']) FROM work_orders),
entitled AS (
    SELECT DISTINCT user_email, user_role,
           (SELECT list(code_scope ORDER BY code_scope) FROM master_codes
            WHERE code_type = 'plant_user' AND code = user_email) AS assigned
    FROM viewers)
SELECT user_email, user_role, count(*) FILTER (produced) AS production_rows,
       count(DISTINCT plant_id) FILTER (produced) AS plants, sum(units)::BIGINT AS throughput, avg(oee) AS oee,
       count(*) FILTER (NOT produced) AS work_order_count, coalesce(sum(open), 0)::BIGINT AS open_issues
FROM entitled LEFT JOIN facts ON user_role IN ('ACCOUNTADMIN', 'SYSADMIN') OR list_contains(assigned, plant_id)
GROUP BY 1, 2"""

DIMENSION_PICK_LISTS = """
SELECT 'daily_production' AS source_table, plant_id, line_name, product_name FROM daily_production
UNION SELECT 'work_orders', plant_id, production_line, product_name FROM work_orders"""

LINE_OEE_AND_UTILIZATION = f"""
WITH lines AS (
    SELECT plant_id, line_name, {_pct(f"avg({_OEE_EXPR})")} AS oee_pct, sum(good_units_produced)::BIGINT AS good_units,
           sum(downtime_minutes)::BIGINT AS downtime_minutes, round(100 * avg(availability_pct), 9) AS utilization_pct
    FROM daily_production WHERE production_date BETWEEN '2026-06-23' AND '2026-06-30' GROUP BY 1, 2)
SELECT *, CASE WHEN utilization_pct >= 80 THEN 'High' WHEN utilization_pct >= 60 THEN 'Medium'
               WHEN utilization_pct < 60 THEN 'Low' END AS utilization_band,
       row_number() OVER (PARTITION BY plant_id ORDER BY oee_pct NULLS LAST, line_name NULLS LAST)::INT AS worst_rank
FROM lines"""

OEE_BREAKDOWN = f"""
SELECT plant_id, {_OEE_PERCENTAGES}
FROM daily_production WHERE production_date BETWEEN '2026-06-23' AND '2026-06-30' GROUP BY 1"""

OEE_WEEKLY_TREND = f"""
SELECT plant_id, date_trunc('week', production_date)::DATE AS week_start, {_OEE_PERCENTAGES},
       85 AS target_pct, oee_pct >= 85 AS meets_target
FROM daily_production WHERE production_date BETWEEN '2026-05-05' AND '2026-06-30' GROUP BY 1, 2"""

THROUGHPUT_VS_AVERAGE = """
WITH weeks AS (
    SELECT plant_id, date_trunc('week', production_date)::DATE AS week_start,
           coalesce(sum(good_units_produced), 0)::BIGINT AS throughput
    FROM daily_production WHERE production_date <= '2026-06-30' GROUP BY 1, 2)
SELECT w.*, count(p.week_start)::INT AS prior_weeks, avg(p.throughput) AS prior_average,
       100 * w.throughput / nullif(prior_average, 0) AS pct_of_average
FROM weeks w
LEFT JOIN weeks p ON p.plant_id IS NOT DISTINCT FROM w.plant_id AND w.week_start - p.week_start BETWEEN 7 AND 28
GROUP BY 1, 2, 3"""

LINE_DAILY_VS_TARGET = f"""
SELECT plant_id, line_name, production_date, sum(good_units_produced)::BIGINT AS good_units,
       100 * avg({_OEE_EXPR}) AS oee_pct, 150 AS target_units, good_units - 150 AS gap_units
FROM daily_production WHERE production_date BETWEEN '2026-06-16' AND '2026-06-30' GROUP BY 1, 2, 3"""

_ON_TIME_METRICS = """count(*) AS deliveries, count(*) FILTER (e.on_time) AS on_time_count,
       100 * on_time_count / count(*) AS on_time_pct, 95 AS target_pct,
       20 * on_time_count >= 19 * count(*) AS meets_target"""

ON_TIME_DELIVERY = f"SELECT plant_id, product_name, {_ON_TIME_METRICS} FROM {_DELIVERIES} GROUP BY 1, 2"

ON_TIME_WEEKLY_TREND = f"""
WITH weeks AS (
    SELECT plant_id, date_trunc('week', e.promise_date)::DATE AS week_start, {_ON_TIME_METRICS}
    FROM {_DELIVERIES} WHERE e.promise_date IS NOT NULL GROUP BY 1, 2)
SELECT *, coalesce(on_time_pct - lag(on_time_pct) OVER (PARTITION BY plant_id ORDER BY week_start), 0) AS change_pts
FROM weeks"""

AT_RISK_DELIVERIES = f"""
SELECT wo_id, place AS delivery_no, plant_id, product_name, e.promise_date, e.estimated_ship, e.risk_reason,
       (e.promise_date - DATE '2026-06-30')::INT AS days_until_due
FROM {_DELIVERIES} WHERE NOT e.on_time"""

OPEN_ISSUE_AGING = f"""
SELECT wo_id, place AS issue_no, plant_id, production_line, e.issue_id, e.issue_type, e.severity, e.description,
       date_diff('hour', date_trunc('hour', e.created_at), TIMESTAMP '2026-06-30 12:00:00') AS hours_open,
       row_number() OVER (PARTITION BY plant_id
                          ORDER BY list_position(['High', 'Medium', 'Low'], e.severity) NULLS LAST,
                                   e.created_at NULLS LAST, wo_id, place) AS queue_position
FROM {_ISSUES} WHERE e.status = 'Open'"""

LINE_ISSUE_LOG = f"""
SELECT wo_id, place AS issue_no, plant_id, production_line, e.issue_id, e.issue_type, e.description, e.severity,
       e.status, e.created_at,
       row_number() OVER (PARTITION BY plant_id, production_line ORDER BY e.created_at DESC, wo_id, place)
           AS log_position
FROM {_ISSUES} WHERE e.created_at BETWEEN '2026-06-23 00:00:00' AND '2026-06-30 12:00:00'"""

_DUE_DATE_FILTER = "due_date BETWEEN '2026-07-04' AND '2026-07-11'"

WORK_ORDERS_DUE = f"""
SELECT * EXCLUDE (materials, deliveries, issues),
       coalesce(len([m FOR m IN materials IF m.qty_on_hand < m.qty_required]), 0)::INT AS shortages
FROM work_orders WHERE {_DUE_DATE_FILTER}"""

MATERIAL_AVAILABILITY_CHECK = f"""
WITH o AS (
    SELECT plant_id, DATE '2026-07-06' AS target_date, count(*) FILTER ({_DUE_DATE_FILTER}) AS orders_due,
           count(*) FILTER ({_DUE_DATE_FILTER} AND material_status IS DISTINCT FROM 'Available') AS orders_at_risk
    FROM work_orders GROUP BY 1),
m AS (
    SELECT plant_id, count(*) AS n, count(*) FILTER (e.qty_on_hand < e.qty_required) AS short,
           count(*) FILTER (e.qty_on_hand >= e.qty_required) AS enough
    FROM {_MATERIALS} GROUP BY 1)
SELECT o.*, coalesce(n, 0) AS materials, coalesce(short, 0) AS shortages, coalesce(100 * enough / n, 0) AS available_pct
FROM o LEFT JOIN m ON m.plant_id IS NOT DISTINCT FROM o.plant_id"""

MATERIAL_SHORTAGES = f"""
SELECT wo_id, place AS material_no, plant_id, e.material_name, e.qty_required - e.qty_on_hand AS qty_short,
       e.expected_resolution, e.impact_severity
FROM {_MATERIALS} WHERE e.qty_required > e.qty_on_hand"""

MATERIAL_AVAILABILITY_BY_LINE = f"""
SELECT plant_id, production_line, count(*) AS orders_due, string_agg(wo_id, ',' ORDER BY due_date, wo_id) AS due_orders,
       count(*) FILTER (material_status LIKE '%Available%') AS orders_available,
       100 * orders_available / count(*) AS availability_pct
FROM work_orders WHERE {_DUE_DATE_FILTER} AND production_line IS NOT NULL GROUP BY 1, 2"""
