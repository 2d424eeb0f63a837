"""DuckDB SQL queries that compute the expected results of the revenue jobs."""

from millrace.plans.sql import bm25_scores, elements, divide_half_up, search_rank

CUSTOMER_MASTER = """
SELECT c.customer_number, c.customer_name, c.customer_name_2, c.street, c.city, c.postal_code, c.country_code,
       n.label AS country_name,
       CASE c.industry_code WHEN 'MACH' THEN 'Machinery' WHEN 'META' THEN 'Metals' WHEN 'AUTO' THEN 'Automotive'
            WHEN 'ELEC' THEN 'Electronics' WHEN 'CHEM' THEN 'Chemicals' WHEN 'TECH' THEN 'Technology'
            ELSE c.industry_code END AS industry_name,
       CASE c.account_group WHEN 'ZDOM' THEN 'Domestic' WHEN 'ZINT' THEN 'International' ELSE 'Other' END
           AS customer_type,
       k.code AS company_code, k.label AS company_name, k.currency AS company_currency,
       a.account_id AS crm_account_id, a.account_name AS crm_account_name, a.industry AS crm_industry,
       a.annual_revenue AS crm_annual_revenue, a.owner_name AS crm_owner_name, a.created_date AS crm_created_date,
       a.account_id IS NOT NULL AS is_linked
FROM erp_customers c
LEFT JOIN master_codes n ON n.code_type = 'country' AND n.code_scope = 'E' AND n.code = c.country_code
LEFT JOIN master_codes k ON k.code_type = 'company' AND k.code_scope = c.country_code
LEFT JOIN crm_accounts a ON a.erp_link = c.customer_number"""

ORDER_LINES_ENRICHED = """
SELECT l.line_item_id, l.order_id, l.item_number, l.material_number, l.quantity, l.unit_price, l.plant_id,
       o.order_date, o.customer_number, o.order_type, o.company_code, o.currency, o.net_value,
       m.label AS material_description, m.material_group, m.unit_of_measure, m.weight_unit,
       CASE m.material_type WHEN 'FERT' THEN 'Finished Goods' WHEN 'ROH' THEN 'Raw Material'
            WHEN 'HALB' THEN 'Semi-Finished' ELSE m.material_type END AS material_type_name,
       (l.quantity::DECIMAL(19, 3) * l.unit_price)::DECIMAL(25, 5) AS line_total,
       (l.quantity::DECIMAL(19, 3) * m.gross_weight)::DECIMAL(27, 6) AS total_weight
FROM order_lines l
JOIN sales_orders o ON o.order_id = l.order_id
LEFT JOIN master_codes m ON m.code_type = 'material' AND m.code_scope = 'E' AND m.code = l.material_number"""

OPPORTUNITY_ENRICHED = f"""
WITH primary_contact AS (
    SELECT account_id, e FROM {elements("crm_accounts", "contacts")}
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY e.contact_id NULLS LAST, place) = 1)
SELECT d.opportunity_id, d.opportunity_name, d.account_id, d.amount, d.stage_name, d.close_date, d.created_date,
       CASE WHEN d.stage_name = 'Closed Won' THEN 'WON' WHEN d.stage_name = 'Closed Lost' THEN 'LOST'
            WHEN d.stage_name IN ('Negotiation', 'Proposal') THEN 'LATE_STAGE' ELSE 'EARLY_STAGE' END AS stage_category,
       (d.close_date - d.created_date)::INT AS days_to_close,
       a.account_name, a.erp_link, a.industry, a.billing_country, a.owner_name,
       p.e.first_name || ' ' || p.e.last_name AS contact_name, p.e.email AS contact_email, p.e.title AS contact_title
FROM crm_opportunities d
JOIN crm_accounts a ON a.account_id = d.account_id
LEFT JOIN primary_contact p ON p.account_id = d.account_id"""

_SOLD = """
sold AS (
    SELECT o.order_id, o.customer_number, o.order_date, o.currency, o.company_code, l.line_item_id, l.product_name,
           l.material_number, l.quantity, l.quantity::DECIMAL(19, 3) * l.unit_price AS line_total
    FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id),
deals AS (
    SELECT a.erp_link, d.* FROM crm_opportunities d JOIN crm_accounts a ON a.account_id = d.account_id
    WHERE a.erp_link IS NOT NULL)"""

CUSTOMER_360 = f"""
WITH {_SOLD},
erp AS (
    SELECT customer_number, count(DISTINCT order_id) AS orders, count(DISTINCT material_number) AS materials,
           sum(line_total) AS value, min(order_date) AS first_order, max(order_date) AS last_order
    FROM sold GROUP BY 1),
crm AS (
    SELECT erp_link, count(*) AS deals, count(*) FILTER (stage_name = 'Closed Won') AS wins,
           sum(amount) FILTER (stage_name = 'Closed Won') AS won,
           avg(close_date - created_date) FILTER (stage_name = 'Closed Won') AS days,
           sum(amount) FILTER (stage_name IS NULL OR stage_name NOT IN ('Closed Won', 'Closed Lost')) AS open
    FROM deals GROUP BY 1)
SELECT m.customer_number, m.company_code, m.crm_account_id, m.customer_name,
       coalesce(erp.orders, 0) AS total_orders, coalesce(erp.materials, 0) AS unique_materials,
       coalesce(erp.value, 0) AS order_value, erp.first_order, erp.last_order,
       coalesce(crm.deals, 0) AS opportunities, coalesce(crm.wins, 0) AS won_deals, coalesce(crm.won, 0) AS won_revenue,
       crm.days AS avg_days_to_close, coalesce(crm.open, 0) AS open_amount,
       CASE WHEN erp.orders > 0 AND crm.wins > 0 THEN 'Active - Both Systems'
            WHEN erp.orders > 0 THEN 'Active - ERP Only' WHEN crm.wins > 0 THEN 'Active - CRM Only'
            ELSE 'Inactive' END AS engagement_status
FROM ({CUSTOMER_MASTER}) m
LEFT JOIN erp ON erp.customer_number = m.customer_number
LEFT JOIN crm ON crm.erp_link = m.customer_number"""

_PAIRS = f"""{_SOLD},
erp AS (
    SELECT customer_number, date_trunc('month', order_date)::DATE AS month, s.currency, company_code,
           count(DISTINCT order_id) AS orders, sum(line_total) AS revenue,
           sum(quantity::DECIMAL(19, 3) * m.gross_weight) AS weight
    FROM sold s
    LEFT JOIN master_codes m ON m.code_type = 'material' AND m.code_scope = 'E' AND m.code = s.material_number
    GROUP BY ALL),
crm AS (
    SELECT erp_link, date_trunc('month', close_date)::DATE AS month, count(*) AS deals, sum(amount) AS revenue
    FROM deals WHERE stage_name = 'Closed Won' GROUP BY ALL),
pairs AS (
    SELECT coalesce(erp.customer_number, crm.erp_link) AS customer_number,
           coalesce(erp.month, crm.month) AS revenue_month,
           erp.currency, erp.company_code, erp.orders, erp.weight, crm.deals,
           erp.revenue AS erp_sum, crm.revenue AS crm_sum,
           coalesce(erp.revenue, 0) AS erp_revenue, coalesce(crm.revenue, 0) AS crm_revenue,
           erp_revenue - crm_revenue::DECIMAL(38, 5) AS revenue_variance
    FROM erp FULL JOIN crm ON erp.customer_number = crm.erp_link AND erp.month = crm.month)"""

REVENUE_SUMMARY = f"""
WITH {_PAIRS}
SELECT p.customer_number, c.customer_name, revenue_month, currency, company_code, coalesce(orders, 0) AS erp_orders,
       erp_revenue, coalesce(weight, 0) AS total_weight, coalesce(deals, 0) AS crm_deals, crm_revenue, revenue_variance,
       CASE WHEN erp_sum IS NULL THEN 'CRM Only' WHEN crm_sum IS NULL THEN 'ERP Only' ELSE 'Both Systems' END
           AS data_source
FROM pairs p LEFT JOIN erp_customers c ON c.customer_number = p.customer_number"""

MEDALLION_BUILD = f"""
WITH tested(model, column_name, value) AS (
    SELECT 'customer_master', 'customer_number', customer_number FROM ({CUSTOMER_MASTER})
    UNION ALL SELECT 'order_lines_enriched', 'order_id', order_id::VARCHAR FROM ({ORDER_LINES_ENRICHED})
    UNION ALL SELECT 'opportunity_enriched', 'opportunity_id', opportunity_id FROM ({OPPORTUNITY_ENRICHED})
    UNION ALL SELECT 'customer_360', 'customer_number', customer_number FROM ({CUSTOMER_360})
    UNION ALL SELECT 'customer_360', 'engagement_status', engagement_status FROM ({CUSTOMER_360})
    UNION ALL SELECT 'revenue_summary', 'revenue_month', revenue_month::VARCHAR FROM ({REVENUE_SUMMARY})),
counted AS (SELECT *, count(*) AS n FROM tested GROUP BY ALL),
tests(model, column_name, test_name) AS (VALUES
    ('customer_master', 'customer_number', 'not_null'), ('customer_master', 'customer_number', 'unique'),
    ('opportunity_enriched', 'opportunity_id', 'not_null'), ('opportunity_enriched', 'opportunity_id', 'unique'),
    ('customer_360', 'customer_number', 'not_null'), ('customer_360', 'customer_number', 'unique'),
    ('order_lines_enriched', 'order_id', 'not_null'), ('revenue_summary', 'revenue_month', 'not_null'),
    ('customer_360', 'engagement_status', 'accepted_values'))
SELECT model, column_name, test_name, coalesce(sum(n), 0)::BIGINT AS model_rows,
       coalesce(sum(CASE WHEN test_name = 'not_null' AND value IS NULL THEN n
                         WHEN test_name = 'unique' AND value IS NOT NULL AND n > 1 THEN 1
                         WHEN test_name = 'accepted_values' AND value NOT IN (
                             'Active - Both Systems', 'Active - ERP Only', 'Active - CRM Only', 'Inactive') THEN 1
                    END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN counted USING (model, column_name) GROUP BY model, column_name, test_name"""

NET_REVENUE_FACT = """
SELECT l_orderkey AS order_id, l_linenumber AS line_number, o_custkey AS customer_id, o_orderdate::DATE AS order_date,
       p_name AS product_name, p_type AS category, l_quantity AS quantity, p_retailprice AS unit_price,
       l_discount AS discount, l_quantity * p_retailprice AS line_total,
       l_quantity * p_retailprice * (1 - coalesce(l_discount, 0)) AS net_revenue
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey"""

_QUARTER = f"""{_PAIRS},
quarter AS (
    SELECT *, CASE WHEN erp_revenue = 0 AND crm_revenue = 0 THEN 0 WHEN erp_revenue = 0 THEN 100
                   ELSE {divide_half_up("100 * abs(revenue_variance)", "erp_revenue", 1)} END::DECIMAL(38, 1) AS variance_pct,
           variance_pct > 10 AS flagged
    FROM pairs WHERE revenue_month BETWEEN '2026-01-01' AND '2026-03-01')"""

REVENUE_RECONCILIATION = f"""
WITH {_QUARTER}
SELECT customer_number, revenue_month, currency, company_code, erp_revenue, crm_revenue, revenue_variance,
       variance_pct, flagged
FROM quarter"""

RECONCILIATION_SUMMARY = f"""
WITH {_QUARTER},
known AS (FROM quarter WHERE customer_number IS NOT NULL),
gaps AS (
    SELECT abs(sum(erp_revenue) - any_value(crm_revenue)::DECIMAL(38, 5)) AS gap
    FROM known GROUP BY customer_number, revenue_month HAVING bool_or(flagged)),
standing AS (
    SELECT bool_or(flagged) AS off, count(orders) AS erp, count(deals) AS crm FROM known GROUP BY customer_number)
SELECT count(*) AS customers, count(*) FILTER (NOT off) AS matching_customers,
       count(*) FILTER (off) AS flagged_customers,
       count(*) FILTER (crm = 0) AS erp_only_customers, count(*) FILTER (erp = 0) AS crm_only_customers,
       avg((NOT off)::INT) AS match_rate, (SELECT coalesce(sum(gap), 0) FROM gaps) AS unreconciled_amount
FROM standing"""

RECONCILIATION_DRILLDOWN = f"""
WITH {_QUARTER},
entries(side, entry_id, customer_number, entry_date, description, amount, currency) AS (
    SELECT 'ERP', line_item_id::VARCHAR, customer_number, order_date, product_name, line_total::DECIMAL(25, 5), currency
    FROM sold
    UNION ALL
    SELECT 'CRM', opportunity_id, erp_link, close_date, opportunity_name, amount::DECIMAL(25, 5), NULL
    FROM deals WHERE stage_name = 'Closed Won')
FROM entries
WHERE entry_date BETWEEN '2026-01-01' AND '2026-03-31'
  AND customer_number IN (SELECT customer_number FROM quarter WHERE flagged)"""

VARIANCE_CAUSES = f"""
WITH {_QUARTER}
SELECT customer_number, revenue_month, currency, company_code, revenue_variance,
       CASE WHEN currency <> 'USD' THEN 'CURRENCY'
            WHEN EXISTS (FROM pairs p WHERE p.customer_number = q.customer_number
                         AND abs(date_diff('month', p.revenue_month, q.revenue_month)) = 1
                         AND sign(p.revenue_variance) * sign(q.revenue_variance) = -1) THEN 'TIMING'
            WHEN orders IS NULL OR deals IS NULL THEN 'MISSING_DATA' ELSE 'UNEXPLAINED' END AS cause
FROM quarter q WHERE flagged"""

_CUSTOMER_LOOKUPS = """
lookups AS (
    SELECT customer_number, customer_name,
           EXISTS (FROM master_codes WHERE code_type = 'country' AND code = country_code AND code_scope = 'E'
                   AND label IS NOT NULL) AS has_country,
           EXISTS (FROM master_codes WHERE code_type = 'company' AND code_scope = country_code
                   AND label IS NOT NULL) AS has_company
    FROM erp_customers)"""

_DEALS_PER_ACCOUNT = """
per_account AS (
    SELECT a.account_id, a.account_name, a.erp_link, a.industry, a.owner_name, a.annual_revenue, a.created_date,
           count(d.opportunity_id) AS opportunities, coalesce(sum(d.amount), 0) AS all_amount,
           count(*) FILTER (d.stage_name = 'Closed Won') AS won_deals,
           coalesce(sum(d.amount) FILTER (d.stage_name = 'Closed Won'), 0) AS won_amount
    FROM crm_accounts a LEFT JOIN crm_opportunities d ON d.account_id = a.account_id GROUP BY ALL)"""

ONBOARDING_CHECK = f"""
WITH {_CUSTOMER_LOOKUPS}, {_DEALS_PER_ACCOUNT},
measured AS (
    SELECT *, (DATE '2026-06-30' - created_date)::INT AS days_in_crm,
           (SELECT count(*) FROM sales_orders o WHERE o.customer_number = erp_link
            AND o.order_id IN (SELECT order_id FROM order_lines)) AS erp_orders
    FROM per_account LEFT JOIN lookups ON customer_number = erp_link),
judged AS (
    SELECT account_id, account_name, erp_link, won_deals, won_amount, erp_orders, days_in_crm,
           CASE WHEN erp_orders > 0 AND has_country AND has_company THEN 'COMPLETE'
                WHEN erp_link IS NOT NULL THEN 'LINKED_INCOMPLETE'
                WHEN won_deals > 0 OR annual_revenue > 1000000 OR days_in_crm > 90 THEN 'UNLINKED_INVESTIGATE'
                ELSE 'UNLINKED_OK' END AS status
    FROM measured)
SELECT *, CASE status WHEN 'UNLINKED_INVESTIGATE' THEN 1 WHEN 'LINKED_INCOMPLETE' THEN 2 WHEN 'COMPLETE' THEN 3
               ELSE 4 END AS urgency,
       count(*) OVER (PARTITION BY status) AS status_accounts
FROM judged"""

ONBOARDING_SUMMARY = f"""
SELECT status, urgency, count(*) AS accounts, sum(won_deals)::BIGINT AS won_deals, sum(won_amount) AS won_amount
FROM ({ONBOARDING_CHECK}) GROUP BY ALL"""

MASTER_DATA_GAPS = f"""
WITH {_CUSTOMER_LOOKUPS}
SELECT account_id, account_name, customer_number, customer_name,
       if(has_country, 'OK', 'MISSING') AS country_lookup, if(has_company, 'OK', 'MISSING') AS company_lookup
FROM crm_accounts JOIN lookups ON customer_number = erp_link WHERE NOT has_country OR NOT has_company"""

UNLINKED_ACCOUNTS_AT_RISK = f"""
WITH {_DEALS_PER_ACCOUNT}
SELECT account_id, account_name, industry, owner_name, annual_revenue, erp_link IS NULL AS link_is_null, opportunities,
       all_amount AS amount_at_risk, won_deals, won_amount, won_deals > 0 AS urgent
FROM per_account WHERE coalesce(erp_link, '') = ''"""

UNLINKED_WON_ACCOUNTS = """
SELECT account_id, account_name, owner_name, count(*) AS won_deals, coalesce(sum(amount), 0) AS won_amount
FROM crm_accounts JOIN crm_opportunities USING (account_id)
WHERE erp_link IS NULL AND stage_name = 'Closed Won' GROUP BY ALL"""

ACCOUNT_VARIANCE = f"""
WITH {_DEALS_PER_ACCOUNT},
compared AS (
    SELECT account_id, account_name, erp_link, won_deals, won_amount AS won_total, count(o.order_id) AS erp_orders,
           coalesce(sum(o.net_value), 0) AS erp_total
    FROM per_account LEFT JOIN sales_orders o ON o.customer_number = erp_link
    WHERE erp_link <> '' AND won_deals > 0 GROUP BY ALL)
SELECT *, won_total - erp_total AS revenue_delta,
       CASE WHEN erp_total = 0 AND won_total > 0 THEN 100 WHEN won_total = 0 THEN 0
            ELSE {divide_half_up("100 * abs(won_total - erp_total)", "greatest(won_total, erp_total)", 1)}
       END::DECIMAL(38, 1) AS variance_pct,
       CASE WHEN erp_total = 0 AND won_total > 0 THEN 'NO ERP ORDERS'
            WHEN greatest(won_total, erp_total) > 0 AND 10 * abs(won_total - erp_total) > greatest(won_total, erp_total)
            THEN 'VARIANCE > 10%' ELSE 'OK' END AS flag
FROM compared"""

CROSS_SYSTEM_HEALTH_CHECK = f"""
WITH unlinked AS ({UNLINKED_ACCOUNTS_AT_RISK}), variances AS ({ACCOUNT_VARIANCE}),
scorecard AS (
    SELECT (SELECT count(*) FROM unlinked) AS unlinked_accounts,
           (SELECT coalesce(sum(amount_at_risk), 0) FROM unlinked) AS amount_at_risk,
           (SELECT coalesce(sum(won_amount), 0) FROM unlinked) AS won_at_risk,
           count(*) AS accounts_compared, count(*) FILTER (flag = 'NO ERP ORDERS') AS no_order_accounts,
           count(*) FILTER (flag = 'VARIANCE > 10%') AS variance_accounts,
           coalesce(sum(revenue_delta) FILTER (flag <> 'OK'), 0) AS flagged_delta
    FROM variances)
SELECT *, CASE WHEN won_at_risk > 0 OR no_order_accounts > 0 THEN 'FAIL'
               WHEN unlinked_accounts > 0 OR variance_accounts > 0 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM scorecard"""

CUSTOMERS_WITH_RECENT_ORDERS = """
SELECT c.customer_number, o.order_id, c.customer_name, o.order_date
FROM erp_customers c
LEFT JOIN sales_orders o ON o.customer_number = c.customer_number AND o.order_date >= '2026-01-01'"""

TOP_DEALS_PER_OWNER = """
SELECT opportunity_id, owner_name, account_id, stage_name, amount,
       rank() OVER (PARTITION BY owner_name ORDER BY amount DESC)::INT AS deal_rank
FROM crm_opportunities JOIN crm_accounts USING (account_id) WHERE amount IS NOT NULL QUALIFY deal_rank <= 3"""

CONTACT_LOOKUP = f"""
SELECT account_id, place AS contact_no, account_name, e.contact_id, e.first_name, e.last_name, e.title, e.phone
FROM {elements("crm_accounts", "contacts")} WHERE e.email = 'buying@cooperative.example'"""

_DIRECTORY = f"""
SELECT account_id, place AS contact_no, concat_ws(' ', e.first_name, e.last_name) AS display_name, display_name AS text,
       e.email, e.title, account_name
FROM {elements("crm_accounts", "contacts")}"""

CONTACT_DIRECTORY_SEARCH = f"""
SELECT query_text, {search_rank("query_text", "account_id, contact_no")}, account_id, contact_no, display_name, email,
       title, account_name, score
FROM {bm25_scores(_DIRECTORY, "SELECT input_query AS query_text FROM agent_runs")}
WHERE email IS NOT NULL QUALIFY result_rank <= 5"""

_CUSTOMER_NAMES = """
SELECT customer_number, customer_name, concat_ws(' ', customer_name, customer_name_2) AS text FROM erp_customers"""

ERP_LINK_SUGGESTIONS = f"""
WITH stray AS (FROM crm_accounts ANTI JOIN erp_customers ON erp_link = customer_number)
SELECT account_id, account_name, erp_link, {search_rank("account_id", "customer_number")}, customer_number,
       customer_name, score
FROM stray JOIN {bm25_scores(_CUSTOMER_NAMES, "SELECT account_name AS query_text FROM stray")}
  ON query_text = account_name
QUALIFY result_rank <= 3"""

DEAL_FULFILLMENT_TRACKING = """
SELECT opportunity_id, stage_name, amount, close_date, c.customer_number, order_id, order_date,
       (order_date - close_date)::INT AS days_to_order,
       list_min([s.ship_date FOR s IN shipments IF s.ship_date <= DATE '2026-06-30']) AS first_ship_date,
       CASE WHEN c.customer_number IS NULL THEN 'UNLINKED' WHEN order_id IS NULL THEN 'NO_ORDER'
            WHEN first_ship_date IS NULL THEN 'ORDERED' ELSE 'SHIPPED' END AS progress,
       coalesce(stage_name = 'Closed Won' AND order_id IS NULL, false) AS fulfillment_risk
FROM crm_opportunities LEFT JOIN crm_accounts USING (account_id)
LEFT JOIN erp_customers c ON c.customer_number = erp_link
LEFT JOIN (FROM sales_orders WHERE order_date <= '2026-06-30' AND status IS DISTINCT FROM 'cancelled') o
    ON o.customer_number = c.customer_number AND order_date >= close_date
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY order_date, order_id) = 1"""
