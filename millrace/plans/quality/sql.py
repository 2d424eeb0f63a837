"""DuckDB reference queries that produce the expected results of the data quality jobs."""

from millrace.plans.sql import elements
from millrace.sources.schemas import RAW_SCHEMAS

SOURCE_SCHEMA_TESTS = """
WITH results(test_name, failures, failing_rows) AS (
    SELECT 'line_order_present', count(*), count(*) FROM order_lines WHERE order_id IS NULL
    UNION ALL SELECT 'line_amount_present', count(*), count(*) FROM order_lines WHERE total_amount IS NULL
    UNION ALL SELECT 'line_grain', count(*), sum(n) FROM (
        SELECT count(*) AS n FROM order_lines WHERE order_id IS NOT NULL AND item_number IS NOT NULL
        GROUP BY order_id, item_number HAVING n > 1)
    UNION ALL SELECT 'production_grain', count(*), sum(n) FROM (
        SELECT count(*) AS n FROM daily_production
        WHERE plant_id IS NOT NULL AND line_name IS NOT NULL AND shift_name IS NOT NULL
        GROUP BY plant_id, line_name, production_date, shift_name HAVING n > 1)
    UNION ALL SELECT 'link_unique', count(*), sum(n) FROM (
        SELECT count(*) AS n FROM crm_accounts WHERE erp_link IS NOT NULL GROUP BY erp_link HAVING n > 1)
    UNION ALL SELECT 'status_accepted', count(DISTINCT status), count(*) FROM sales_orders
        WHERE status NOT IN ('completed', 'shipped', 'processing', 'cancelled', 'backordered')
    UNION ALL SELECT 'priority_accepted', count(DISTINCT priority), count(*) FROM sales_orders
        WHERE priority NOT IN ('standard', 'expedited', 'rush'))
SELECT test_name, failures, coalesce(failing_rows, 0)::BIGINT AS failing_rows, failures = 0 AS passed FROM results"""

_CHECK_CONSTRAINTS = (
    ("positive_price", "order_lines", "unit_price > 0"),
    ("nonnegative_quantity", "order_lines", "quantity >= 0"),
    ("quantity_limit", "order_lines", "quantity <= 100000"),
    ("name_length", "order_lines", "length(product_name) >= 3"),
    ("name_not_null", "order_lines", "product_name IS NOT NULL"),
    (
        "valid_status",
        "sales_orders",
        "status IN ('completed', 'shipped', 'processing', 'cancelled', 'backordered')",
    ),
    ("ship_after_order", "sales_orders", "order_date < requested_ship_date"),
)

CONSTRAINT_REPORT = "\nUNION ALL".join(f"""
SELECT '{name}' AS constraint_name, '{table}' AS table_name, $${clause}$$ AS check_clause, count(*) AS rows_checked,
       count(*) FILTER (({clause}) IS FALSE) AS violations, count(*) FILTER (({clause}) IS NULL) AS unknown_rows,
       violations = 0 AS can_add
FROM {table}""" for name, table, clause in _CHECK_CONSTRAINTS)

_RELATIONSHIPS = (
    ("line_order", "order_lines", "order_id", "sales_orders", "order_id"),
    (
        "line_material",
        "order_lines",
        "material_number",
        "(FROM master_codes WHERE code_type = 'material')",
        "code",
    ),
    (
        "order_customer",
        "sales_orders",
        "customer_number",
        "erp_customers",
        "customer_number",
    ),
    (
        "account_customer",
        "crm_accounts",
        "erp_link",
        "erp_customers",
        "customer_number",
    ),
    (
        "opportunity_account",
        "crm_opportunities",
        "account_id",
        "crm_accounts",
        "account_id",
    ),
)

RELATIONSHIP_TESTS = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS relationship, c.{key}::VARCHAR AS missing_key, count(*) AS child_rows FROM {child} c
WHERE c.{key} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{parent_key} = c.{key}) GROUP BY c.{key}"""
    for name, child, key, parent, parent_key in _RELATIONSHIPS
)

JOIN_FANOUT_AUDIT = f"""
WITH sides(join_name, join_key, is_left) AS (
    SELECT 'lines_to_shipments', order_id::VARCHAR, true FROM order_lines
    UNION ALL SELECT 'lines_to_shipments', order_id::VARCHAR, false FROM {elements("sales_orders", "shipments")}
    UNION ALL SELECT 'orders_to_accounts', customer_number, true FROM sales_orders
    UNION ALL SELECT 'orders_to_accounts', erp_link, false FROM crm_accounts
    UNION ALL SELECT 'customers_to_companies', country_code, true FROM erp_customers
    UNION ALL SELECT 'customers_to_companies', code_scope, false FROM master_codes WHERE code_type = 'company')
SELECT join_name, join_key, count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows,
       left_rows * right_rows AS joined_rows, left_rows * (right_rows - 1) AS extra_rows
FROM sides WHERE join_key IS NOT NULL GROUP BY join_name, join_key HAVING left_rows >= 1 AND right_rows >= 2"""

ROW_COUNT_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in RAW_SCHEMAS
)
