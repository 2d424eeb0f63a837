"""Explicit schemas for the raw tables. Schemas are never inferred from files.

Jobs rely only on the row keys documented below. Any other value may be null, misspelled or an orphaned reference.
"""

RAW_SCHEMAS = {
    # Small lookup tables; one row per code_type, code and code_scope.
    "master_codes": """
        code_type string, code string, code_scope string, label string, currency string,
        material_type string, material_group string, unit_of_measure string, weight_unit string,
        gross_weight decimal(13,3)""",
    # One row per customer_number.
    "erp_customers": """
        customer_number string, customer_name string, customer_name_2 string, country_code string,
        city string, street string, postal_code string, industry_code string, account_group string""",
    # One row per account_id. erp_link is a manually entered customer_number.
    "crm_accounts": """
        account_id string, account_name string, erp_link string, industry string, billing_country string,
        annual_revenue decimal(18,2), owner_name string, created_date date,
        contacts array<struct<contact_id: string, first_name: string, last_name: string, email: string,
                              title: string, phone: string>>""",
    # One row per opportunity_id.
    "crm_opportunities": """
        opportunity_id string, opportunity_name string, account_id string, amount decimal(18,2),
        stage_name string, close_date date, opportunity_type string, lead_source string, created_date date""",
    # One row per order_id. net_value comes from the order header and is not the sum of the order lines.
    "sales_orders": """
        order_id bigint, customer_number string, customer_name string, sales_region string, order_date date,
        requested_ship_date date, status string, priority string, channel string, sales_rep string,
        company_code string, order_type string, currency string, net_value decimal(15,2),
        shipments array<struct<fulfillment_id: bigint, ship_date: date, warehouse: string,
                               shipping_cost: decimal(10,2), carrier: string>>,
        notes array<struct<note_type: string, note_content: string>>""",
    # One row per line_item_id.
    "order_lines": """
        line_item_id bigint, order_id bigint, item_number string, material_number string,
        product_name string, category string, quantity decimal(13,3), unit_price decimal(11,2),
        discount_pct decimal(5,2), total_amount decimal(12,2), currency string, plant_id string,
        storage_location string""",
    # Reseller records as unvalidated strings; one row per feed_id. A higher feed_id is newer.
    "order_feed": """
        feed_id bigint, batch_id bigint, received_at timestamp_ntz, order_id string, customer_name string,
        order_date string, total_amount string, quantity string, status string, ship_date string,
        weight_kg string, priority string""",
    # Usually one row per line, day and shift. The _pct columns hold fractions.
    "daily_production": """
        production_date date, plant_id string, plant_name string, line_name string, product_name string,
        shift_name string, availability_pct double, performance_pct double, quality_pct double,
        good_units_produced bigint, total_units_produced bigint, scrapped_units bigint,
        downtime_minutes bigint""",
    # One row per wo_id.
    "work_orders": """
        wo_id string, product_name string, production_line string, quantity bigint, due_date date,
        status string, material_status string, plant_id string,
        materials array<struct<material_name: string, qty_required: bigint, qty_on_hand: bigint,
                               expected_resolution: date, impact_severity: string>>,
        deliveries array<struct<promise_date: date, estimated_ship: date, on_time: boolean,
                                risk_reason: string>>,
        issues array<struct<issue_id: string, issue_type: string, description: string, severity: string,
                            status: string, created_at: timestamp_ntz, resolved_at: timestamp_ntz>>""",
    # Ticket version history; rows with the same ticket_id and received_at are duplicates.
    "support_tickets": """
        ticket_id string, received_at timestamp_ntz, customer_name string, customer_account_tier string,
        ticket_text string, expected_output string,
        model_replies array<struct<model_name: string, predicted: string>>""",
    # Agent traces for evaluation questions; rows with the same trace_id are duplicates.
    "agent_runs": """
        trace_id bigint, run_name string, input_query string, ground_truth_data string, agent_output string,
        status string, agent_spec string,
        tool_calls array<struct<tool_name: string, tool_output: string, error_text: string,
                                duration_ms: bigint>>""",
    # Logs, events, gauges and hourly metering; rows with the same record_id are duplicates.
    "telemetry_records": """
        record_id bigint, logged_at timestamp_ntz, ingested_at timestamp_ntz, record_type string,
        record_attributes string, resource_attributes string, record_value string, warehouse_name string,
        service_type string, credits_used decimal(18,6)""",
    # Scheduled job runs; rows with the same run_id are duplicates.
    "task_runs": """
        run_id bigint, task_name string, state string, error_message string, scheduled_time timestamp_ntz,
        completed_time timestamp_ntz""",
    # Staff search queries over order notes; one row per question_id. Queries with the same intent share a need_code.
    "note_questions": """
        question_id bigint, asked_at timestamp_ntz, question_text string, question_kind string, need_code string""",
    # Human relevance judgments per question and note; may contain duplicate or conflicting labels.
    "note_marks": "question_id bigint, order_id bigint, note_no bigint, relevant boolean",
    # Order, line and product source tables for the net revenue fact table. Orders and products have unique keys.
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double""",
}
