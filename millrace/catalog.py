"""Registry of the jobs available through the CLI, grouped by business area."""

from millrace.plans.assistants import evaluation, judging, traces
from millrace.plans.feed import changes, loads
from millrace.plans.manufacturing import (
    deliveries,
    governed,
    issues,
    materials,
    overview,
    production,
    tables,
)
from millrace.plans.notes import keyword_search, semantic_search
from millrace.plans.quality import audits
from millrace.plans.revenue import (
    accounts,
    build,
    directory,
    fulfillment,
    health,
    models,
    onboarding,
    reconciliation,
)
from millrace.plans.supply_chain import csv_load, delays, kpis, orders, reports
from millrace.plans.telemetry import cost, logs, tasks
from millrace.plans.tickets import (
    classification,
    experiments,
    learning,
    replies,
    routing,
    scorecards,
)
from millrace.streaming import orders as order_streams
from millrace.streaming import telemetry as telemetry_streams
from millrace.streaming import tickets as ticket_streams

AREAS = {
    "Revenue": (
        build.medallion_build,
        models.customer_master,
        models.order_lines_enriched,
        models.opportunity_enriched,
        models.customer_360,
        models.revenue_summary,
        build.net_revenue_fact,
        reconciliation.revenue_reconciliation,
        reconciliation.reconciliation_summary,
        reconciliation.reconciliation_drilldown,
        reconciliation.variance_causes,
        onboarding.onboarding_check,
        onboarding.onboarding_summary,
        onboarding.master_data_gaps,
        health.cross_system_health_check,
        health.account_variance,
        health.unlinked_accounts_at_risk,
        health.unlinked_won_accounts,
        accounts.customers_with_recent_orders,
        accounts.top_deals_per_owner,
        accounts.contact_lookup,
        directory.contact_directory_search,
        directory.erp_link_suggestions,
        fulfillment.deal_fulfillment_tracking,
    ),
    "Data quality": (
        audits.row_count_audit,
        audits.source_schema_tests,
        audits.constraint_report,
        audits.relationship_tests,
        audits.join_fanout_audit,
    ),
    "Reseller feed": (
        loads.order_quarantine_load,
        loads.order_error_inspect,
        loads.order_error_replay,
        loads.shipment_load_and_recover,
        loads.strict_batch_insert,
        changes.order_merge_upsert,
        changes.order_checked_update,
    ),
    "Supply chain": (
        kpis.regional_order_metrics,
        kpis.revenue_breakdown,
        kpis.top_customers,
        kpis.shipping_performance,
        orders.fulfillment_facts,
        orders.order_counts_with_notes,
        orders.open_escalations,
        orders.category_issue_rates,
        delays.delay_reasons_and_resolutions,
        orders.daily_product_grid,
        orders.approx_distinct_metrics,
        reports.order_reports,
        csv_load.supply_chain_csv_load,
    ),
    "Order notes": (
        keyword_search.note_search_corpus,
        keyword_search.note_search_index,
        keyword_search.note_search,
        keyword_search.note_search_filtered,
        semantic_search.note_search_semantic,
        semantic_search.note_search_quality,
    ),
    "Manufacturing": (
        tables.plant_data_load,
        overview.plant_dashboard,
        overview.oee_drop_drivers,
        governed.governed_production_metrics,
        governed.work_order_metrics,
        governed.issue_metrics,
        governed.dimension_pick_lists,
        governed.row_access_metrics,
        production.line_oee_and_utilization,
        production.oee_breakdown,
        production.oee_weekly_trend,
        production.throughput_vs_average,
        production.line_daily_vs_target,
        production.linear_regression_eval,
        deliveries.on_time_delivery,
        deliveries.on_time_weekly_trend,
        deliveries.at_risk_deliveries,
        issues.open_issue_aging,
        issues.line_issue_log,
        materials.material_availability_check,
        materials.work_orders_due,
        materials.material_shortages,
        materials.material_availability_by_line,
    ),
    "Support tickets": (
        routing.ticket_routing,
        routing.ticket_routing_incremental,
        routing.routing_distribution,
        routing.ticket_cascade,
        classification.ticket_full_classification,
        replies.model_reply_parse,
        replies.enum_adherence,
        replies.critical_misses,
        scorecards.weighted_field_score,
        scorecards.model_scorecard,
        scorecards.field_accuracy_matrix,
        scorecards.model_selection,
        scorecards.version_comparison,
        experiments.multi_model_evaluation,
        experiments.sampled_evaluation,
        learning.keyword_rule_tuning,
        learning.ticket_classifier_learned,
    ),
    "Assistant runs": (
        evaluation.agent_evaluation,
        evaluation.tool_selection_score,
        evaluation.execution_efficiency_score,
        evaluation.groundedness_score,
        judging.judged_answer_scores,
        judging.judged_run_comparison,
        traces.eval_dataset_load,
        traces.tool_calls_flatten,
        traces.agent_spec_patch,
        traces.agent_change_log_apply,
    ),
    "Telemetry": (
        cost.cost_spike_alerts,
        cost.recent_metering,
        logs.recent_logs_and_events,
        logs.log_search,
        logs.service_errors,
        logs.recent_service_states,
        logs.structured_log_metrics,
        logs.log_level_volume,
        tasks.task_run_history,
    ),
    "Streams": (
        ticket_streams.stream_ticket_routing,
        ticket_streams.stream_index_refresh,
        telemetry_streams.stream_log_ingest,
        telemetry_streams.stream_cost_alerts,
        order_streams.stream_order_merge,
    ),
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
