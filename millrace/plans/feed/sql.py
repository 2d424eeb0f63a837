"""DuckDB reference queries that produce the expected results of the feed jobs."""

from millrace.plans.sql import divide_half_up


def _cast_if_matches_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def _parse_bigint_sql(expr: str) -> str:
    return _cast_if_matches_sql(expr, "-?[0-9]{1,18}", "BIGINT")


def _parse_date_sql(expr: str) -> str:
    return f"CASE WHEN {expr} >= '0001' THEN {_cast_if_matches_sql(expr, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 'DATE')} END"


VALIDATED_ORDERS_CTE = f"""
typed AS (
    SELECT feed_id, batch_id, received_at, raw, {_parse_bigint_sql("order_id")} AS order_id, customer_name,
           {_parse_date_sql("order_date")} AS order_date,
           {_cast_if_matches_sql("total_amount", "-?[0-9]{1,8}([.][0-9]{1,2})?", "DECIMAL(10, 2)")} AS total_amount,
           {_parse_bigint_sql("quantity")} AS quantity, status
    FROM order_feed raw),
screened AS (
    SELECT *, CASE WHEN order_id IS NULL AND raw.order_id IS NOT NULL THEN ['CAST', 'order_id']
                   WHEN order_date IS NULL AND raw.order_date IS NOT NULL THEN ['CAST', 'order_date']
                   WHEN total_amount IS NULL AND raw.total_amount IS NOT NULL THEN ['CAST', 'total_amount']
                   WHEN quantity IS NULL AND raw.quantity IS NOT NULL THEN ['CAST', 'quantity']
                   WHEN length(customer_name) > 50 THEN ['LENGTH', 'customer_name']
                   WHEN length(status) > 20 THEN ['LENGTH', 'status']
                   WHEN order_id IS NULL THEN ['NOT_NULL', 'order_id']
                   WHEN customer_name IS NULL THEN ['NOT_NULL', 'customer_name']
                   WHEN order_date IS NULL THEN ['NOT_NULL', 'order_date'] END AS fault,
           fault[1] AS error_code, fault[2] AS error_column,
           coalesce(error_code NOT IN ('CAST', 'LENGTH'), true) AS readable
    FROM typed),
valid AS (FROM screened WHERE fault IS NULL)"""

_VALUE_COLUMNS = (
    "v.order_id, v.customer_name, v.order_date, v.total_amount, v.quantity, v.status"
)

ORDER_QUARANTINE_LOAD = f"""
WITH {VALIDATED_ORDERS_CTE}
SELECT feed_id, s.fault IS NULL AS accepted, s.error_code, s.error_column, {_VALUE_COLUMNS}
FROM screened s LEFT JOIN valid v USING (feed_id)"""

ORDER_ERROR_INSPECT = f"""
WITH {VALIDATED_ORDERS_CTE}
SELECT feed_id, error_code, error_column,
       error_column || CASE error_code
           WHEN 'NOT_NULL' THEN ' is required'
           WHEN 'LENGTH' THEN ' is over ' || if(error_column = 'status', 20, 50) || ' characters'
           ELSE ' cannot be read as ' || CASE error_column WHEN 'order_date' THEN 'date'
                                              WHEN 'total_amount' THEN 'decimal(10,2)' ELSE 'bigint' END
       END AS error_message,
       CASE error_column WHEN 'order_id' THEN raw.order_id WHEN 'customer_name' THEN raw.customer_name
            WHEN 'order_date' THEN raw.order_date WHEN 'total_amount' THEN raw.total_amount
            WHEN 'quantity' THEN raw.quantity ELSE raw.status END AS bad_value,
       raw.order_id AS original_order_id, raw.customer_name AS original_customer_name,
       raw.order_date AS original_order_date, raw.total_amount AS original_total_amount,
       count(*) OVER (PARTITION BY fault) AS same_errors
FROM screened WHERE fault IS NOT NULL"""

ORDER_ERROR_REPLAY = f"""
WITH {VALIDATED_ORDERS_CTE},
landed AS (
    SELECT * REPLACE (coalesce(customer_name, 'UNKNOWN') AS customer_name),
           if(fault IS NULL, 'LOADED', 'RECOVERED') AS outcome
    FROM screened
    WHERE fault IS NULL OR (readable AND order_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL))
SELECT feed_id, coalesce(v.outcome, 'REJECTED') AS outcome, {_VALUE_COLUMNS}
FROM order_feed LEFT JOIN landed v USING (feed_id)"""

ORDER_MERGE_UPSERT = f"""
WITH {VALIDATED_ORDERS_CTE},
target AS (FROM valid WHERE received_at < '2026-06-01'),
changes AS (
    FROM screened WHERE received_at >= '2026-06-01' AND readable AND order_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY order_id))
SELECT t.feed_id, t.order_id, t.customer_name, t.order_date,
       if(c.feed_id IS NULL, t.total_amount, c.total_amount) AS total_amount, t.quantity,
       if(c.feed_id IS NULL, t.status, c.status) AS status, if(c.feed_id IS NULL, 'KEPT', 'UPDATED') AS action
FROM target t LEFT JOIN changes c ON c.order_id = t.order_id
UNION ALL
SELECT feed_id, {_VALUE_COLUMNS}, 'INSERTED' FROM changes v
WHERE fault IS NULL AND order_id NOT IN (SELECT order_id FROM target)"""

ORDER_CHECKED_UPDATE = f"""
WITH {VALIDATED_ORDERS_CTE},
proposed AS (
    SELECT *, {divide_half_up("total_amount::DECIMAL(20, 2)", "quantity::HUGEINT - 8", 2)}::DECIMAL(10, 2) AS new_amount,
           CASE WHEN status IS DISTINCT FROM 'PENDING' THEN 'UNTOUCHED'
                WHEN quantity = 8 AND total_amount IS NOT NULL THEN 'DIVISION_BY_ZERO'
                WHEN new_amount < 0 THEN 'CHECK' ELSE 'UPDATED' END AS outcome
    FROM valid WHERE coalesce(total_amount, 0) >= 0)
SELECT feed_id, order_id, quantity, total_amount AS old_amount,
       if(outcome = 'UPDATED', new_amount, total_amount) AS total_amount, outcome
FROM proposed"""

STRICT_BATCH_INSERT = f"""
WITH {VALIDATED_ORDERS_CTE},
marked AS (SELECT *, fault IS NOT NULL OR coalesce(total_amount < 0, false) AS bad FROM screened)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
       min(feed_id) FILTER (bad) AS first_bad_feed_id,
       bad_rows = 0 AS committed, if(bad_rows = 0, count(*), 0) AS landed_rows,
       if(bad_rows = 0, coalesce(sum(total_amount), 0), 0) AS landed_amount
FROM marked GROUP BY batch_id"""

_WEIGHT = _cast_if_matches_sql(
    "weight_kg", "-?[0-9]{1,6}([.][0-9]{1,2})?", "DECIMAL(8, 2)"
)
_SHIPMENT_ERROR = """
    CASE WHEN unreadable THEN 'CAST' WHEN length(customer_name) > 50 OR length(priority) > 10 THEN 'LENGTH'
         WHEN id IS NULL OR customer_name IS NULL OR day IS NULL THEN 'NOT_NULL'
         WHEN weight <= 0 OR priority NOT IN ('LOW', 'MEDIUM', 'HIGH') THEN 'CHECK' END"""

SHIPMENT_LOAD_AND_RECOVER = f"""
WITH typed AS (
    SELECT feed_id, {_parse_bigint_sql("order_id")} AS id, customer_name, {_WEIGHT} AS weight,
           {_parse_date_sql("ship_date")} AS day, priority,
           (id IS NULL) <> (order_id IS NULL) OR (weight IS NULL) <> (weight_kg IS NULL)
               OR (day IS NULL) <> (ship_date IS NULL) AS unreadable
    FROM order_feed),
first_try AS (SELECT feed_id, {_SHIPMENT_ERROR} AS first_error FROM typed),
repaired AS (
    SELECT * REPLACE (coalesce(customer_name, 'UNKNOWN') AS customer_name, abs(weight) AS weight,
                      if(priority NOT IN ('LOW', 'MEDIUM', 'HIGH'), 'MEDIUM', priority) AS priority)
    FROM typed),
landed AS (FROM repaired WHERE {_SHIPMENT_ERROR} IS NULL)
SELECT feed_id, first_error,
       CASE WHEN first_error IS NULL THEN 'LOADED' WHEN id IS NULL THEN 'REJECTED' ELSE 'RECOVERED' END AS outcome,
       id AS order_id, customer_name, weight AS weight_kg, day AS ship_date, priority
FROM first_try LEFT JOIN landed USING (feed_id)"""
