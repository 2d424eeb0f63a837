"""DuckDB SQL queries that compute the expected results of the supply-chain jobs."""

from millrace.plans.sql import ascii_lower, elements

_SHIPMENTS_CTE = f"""
shipped AS (
    SELECT order_id, sales_region, status, priority, place, e.*, (e.ship_date - order_date)::INT AS days,
           CASE WHEN status = 'backordered' THEN false ELSE e.ship_date <= requested_ship_date END AS on_time
    FROM {elements("sales_orders", "shipments")})"""

_LINE_METRICS = """sum(total_amount) AS total_revenue, sum(quantity) AS total_quantity,
       avg(unit_price) AS avg_unit_price, avg(discount_pct) AS avg_discount"""

REGIONAL_ORDER_METRICS = f"""
WITH {_SHIPMENTS_CTE},
o AS (SELECT sales_region, count(*) AS total_orders FROM sales_orders GROUP BY 1),
l AS (SELECT sales_region, {_LINE_METRICS} FROM order_lines JOIN sales_orders USING (order_id) GROUP BY 1),
s AS (
    SELECT sales_region, count(fulfillment_id) AS n, sum(shipping_cost) AS cost, avg(shipping_cost) AS mean_cost,
           avg(days) AS mean_days, count(*) FILTER (on_time) AS punctual
    FROM shipped GROUP BY 1)
SELECT o.*, l.* EXCLUDE (sales_region), coalesce(s.n, 0) AS total_fulfillments, s.cost AS total_shipping_cost,
       s.mean_cost AS avg_shipping_cost, s.mean_days AS avg_days_to_ship, coalesce(s.punctual, 0) AS on_time_count
FROM o
LEFT JOIN l ON l.sales_region IS NOT DISTINCT FROM o.sales_region
LEFT JOIN s ON s.sales_region IS NOT DISTINCT FROM o.sales_region"""

REVENUE_BREAKDOWN = f"""
WITH sold AS (FROM order_lines LEFT JOIN sales_orders USING (order_id))
SELECT 'region' AS breakdown, sales_region, NULL::DATE AS order_month, NULL::VARCHAR AS category,
       NULL::VARCHAR AS channel, count(*) AS line_count, {_LINE_METRICS}
FROM sold GROUP BY 2
UNION ALL
SELECT 'month', NULL, date_trunc('month', order_date)::DATE, NULL, NULL, count(*), {_LINE_METRICS} FROM sold GROUP BY 3
UNION ALL
SELECT 'category_channel', NULL, NULL, category, channel, count(*), {_LINE_METRICS} FROM sold GROUP BY 4, 5"""

TOP_CUSTOMERS = """
SELECT row_number() OVER (ORDER BY sum(total_amount) DESC, customer_name)::INT AS customer_rank, customer_name,
       sum(total_amount) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM sales_orders LEFT JOIN order_lines USING (order_id)
GROUP BY customer_name HAVING total_revenue IS NOT NULL QUALIFY customer_rank <= 5"""

SHIPPING_PERFORMANCE = f"""
WITH {_SHIPMENTS_CTE},
tagged AS (
    SELECT *, unnest(['warehouse', 'carrier', 'priority']) AS dimension,
           unnest([warehouse, carrier, priority]) AS dimension_value
    FROM shipped)
SELECT dimension, dimension_value, count(fulfillment_id) AS total_fulfillments,
       count(*) FILTER (on_time) AS on_time_count, 100 * on_time_count / nullif(total_fulfillments, 0) AS on_time_pct,
       avg(days) AS avg_days_to_ship, avg(shipping_cost) AS avg_shipping_cost, sum(shipping_cost) AS total_shipping_cost
FROM tagged GROUP BY 1, 2"""

FULFILLMENT_FACTS = f"""
WITH {_SHIPMENTS_CTE}
SELECT order_id, place AS shipment_no, fulfillment_id, ship_date, warehouse, carrier, shipping_cost,
       days AS days_to_ship, on_time
FROM shipped WHERE status IS DISTINCT FROM 'cancelled'"""

ORDER_COUNTS_WITH_NOTES = f"""
WITH noted AS (
    SELECT order_id, bool_or(e.note_type IN ('issue', 'escalation')) AS problem,
           count(*) FILTER (e.note_type = 'feedback') AS feedback,
           bool_or(contains({ascii_lower("e.note_content")}, 'delay')) AS delayed
    FROM {elements("sales_orders", "notes")} GROUP BY 1),
billed AS (SELECT order_id, sum(total_amount) AS amount FROM order_lines GROUP BY 1)
SELECT channel, status, count(*) AS total_orders, count(*) FILTER (problem) AS orders_with_issues,
       coalesce(sum(feedback), 0)::BIGINT AS feedback_notes, count(*) FILTER (delayed) AS delayed_orders,
       coalesce(sum(amount) FILTER (delayed), 0) AS delayed_revenue
FROM sales_orders LEFT JOIN noted USING (order_id) LEFT JOIN billed USING (order_id) GROUP BY 1, 2"""

OPEN_ESCALATIONS = f"""
WITH notes AS {elements("sales_orders", "notes")}
SELECT order_id, customer_name, sales_rep, order_date, status, priority, place AS note_no, e.note_content
FROM notes n
WHERE e.note_type = 'escalation'
  AND NOT EXISTS (FROM notes r WHERE r.order_id = n.order_id AND r.place > n.place AND r.e.note_type = 'resolution')"""

CATEGORY_ISSUE_RATES = f"""
WITH noted AS (
    SELECT order_id, bool_or(e.note_type IN ('issue', 'escalation')) AS problem,
           bool_or(e.note_type = 'resolution') AS resolution
    FROM {elements("sales_orders", "notes")} GROUP BY 1)
SELECT category, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (problem) AS orders_with_issues,
       count(DISTINCT order_id) FILTER (problem AND resolution) AS resolved_orders,
       100 * orders_with_issues / count(DISTINCT order_id) AS issue_pct
FROM order_lines JOIN sales_orders USING (order_id) LEFT JOIN noted USING (order_id) GROUP BY 1"""

DAILY_PRODUCT_GRID = """
WITH grid AS (
    SELECT unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM sales_orders))::DATE
               AS sale_date,
           code AS material_number, label AS product_name
    FROM master_codes WHERE code_type = 'material' AND code_scope = 'E'),
sold AS (
    SELECT order_date AS sale_date, material_number, line_item_id, total_amount
    FROM order_lines JOIN sales_orders USING (order_id))
SELECT sale_date, material_number, product_name, count(line_item_id) AS line_count,
       coalesce(sum(total_amount), 0) AS total_sales
FROM grid LEFT JOIN sold USING (sale_date, material_number) GROUP BY ALL"""

EXACT_DISTINCT_METRICS = """
WITH sold AS (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period
    FROM order_lines JOIN sales_orders USING (order_id) WHERE order_date IS NOT NULL)
SELECT category, period, count(*) AS line_count, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_number) AS customers
FROM sold GROUP BY 1, 2"""


def _escape_html(expr: str) -> str:
    return f"replace(replace(replace(coalesce({expr}::VARCHAR, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


ORDER_REPORT_PARTS = f"""
WITH listed AS (
    SELECT order_id, count(*) AS n, sum(total_amount) AS total,
           string_agg('<tr><td>' || {_escape_html("product_name")} || '</td><td>' || {_escape_html("category")} || '</td><td>'
                      || {_escape_html("quantity")} || '</td><td>$' || {_escape_html("unit_price")} || '</td><td>'
                      || {_escape_html("discount_pct")} || '%</td><td>$' || {_escape_html("total_amount")} || '</td></tr>',
                      '' ORDER BY line_item_id) AS line_rows
    FROM order_lines GROUP BY 1)
SELECT order_id, 'ORDER_' || order_id || '_2026-06-30_12_00.html' AS file_name, coalesce(n, 0) AS line_count,
       coalesce(len(shipments), 0) AS shipment_count, coalesce(line_rows, '<p>No line items found</p>') AS line_rows,
       if(total < 0, '-', '') || format('{{:,}}', trunc(abs(total))::BIGINT) || right(total::VARCHAR, 3) AS total_text
FROM sales_orders LEFT JOIN listed USING (order_id)"""

_CSV_TABLES = (
    ("orders", "SELECT * EXCLUDE (shipments, notes) FROM sales_orders", "net_value"),
    ("lines", "FROM order_lines", "total_amount"),
    (
        "shipments",
        f"SELECT order_id, e.* FROM {elements('sales_orders', 'shipments')}",
        "shipping_cost",
    ),
    (
        "notes",
        f"SELECT order_id, e.* FROM {elements('sales_orders', 'notes')}",
        "NULL::DECIMAL(10, 2)",
    ),
)

_IS_NULL = "(COLUMNS(*) IS NULL)::INT"
_TEXT_LENGTH = "if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), 0)"


def _sum_cells(query: str, cell_expr: str) -> str:
    return f"(SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT FROM (SELECT {cell_expr} FROM ({query})))"


FLAT_TABLE_AUDIT = "\nUNION ALL".join(f"""
SELECT '{table_name}' AS table_name, count(*) AS row_count, {_sum_cells(query, _IS_NULL)} AS null_cells,
       {_sum_cells(query, _TEXT_LENGTH)} AS text_chars, sum({amount_expr}) AS amount_total
FROM ({query})""" for table_name, query, amount_expr in _CSV_TABLES)

DELAY_REASONS_AND_RESOLUTIONS = f"""
WITH noted AS (
    SELECT order_id, status, place, e.*, {ascii_lower("e.note_content")} AS folded
    FROM {elements("sales_orders", "notes")}),
delays AS (
    SELECT d.*, a.note_content AS answer,
           CASE WHEN d.folded LIKE '%weather%' THEN 'weather' WHEN d.folded LIKE '%supplier%' THEN 'supplier'
                WHEN regexp_matches(d.folded, 'carrier|driver') THEN 'carrier'
                WHEN regexp_matches(d.folded, 'congestion|hub') THEN 'congestion' ELSE 'other' END AS reason,
           CASE WHEN a.place IS NULL THEN 'unresolved' WHEN a.folded LIKE '%refund%' THEN 'refund'
                WHEN regexp_matches(a.folded, 'replacement|fresh') THEN 'replacement'
                WHEN a.folded LIKE '%credit%' THEN 'credit' WHEN a.folded LIKE '%recount%' THEN 'recount'
                ELSE 'other' END AS resolution
    FROM noted d LEFT JOIN noted a ON a.order_id = d.order_id AND a.place > d.place AND a.note_type = 'resolution'
    WHERE d.note_type IN ('issue', 'escalation') AND d.folded LIKE '%delay%'
    QUALIFY row_number() OVER (PARTITION BY d.order_id, d.place ORDER BY a.place) = 1)
SELECT reason, resolution, count(*) AS delay_notes, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (status = 'backordered') AS backordered_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY reason) AS share_of_reason,
       first(note_content ORDER BY order_id, place) AS example_delay,
       first(answer ORDER BY order_id, place) AS example_resolution
FROM delays GROUP BY reason, resolution"""
