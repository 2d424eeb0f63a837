"""Maps each job to the reference SQL that defines its expected result."""

import importlib

from millrace.catalog import JOBS

# Reference queries that cover only a subset of a job's columns are named differently from the job.
PARTIAL_SQL = {
    "order_reports": "ORDER_REPORT_PARTS",
    "supply_chain_csv_load": "FLAT_TABLE_AUDIT",
    "agent_spec_patch": "PATCHED_INSTRUCTIONS",
}
JOBS_WITH_TABLE_ARG = {
    "note_search",
    "note_search_filtered",
    "row_access_metrics",
    "agent_change_log_apply",
}
JOBS_TESTED_WITHOUT_SQL = {
    "approx_distinct_metrics",
    "note_search_semantic",
    "note_search_quality",
    "field_accuracy_matrix",
    "linear_regression_eval",
    "sampled_evaluation",
    "keyword_rule_tuning",
    "ticket_classifier_learned",
    "judged_answer_scores",
    "judged_run_comparison",
}


def get_reference_sql(job_name: str) -> str:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"),
        PARTIAL_SQL.get(job_name, job_name.upper()),
    )
