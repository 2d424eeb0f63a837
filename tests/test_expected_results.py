"""Compare job output with the DuckDB reference SQL on the sample, messy and empty datasets."""

import pytest

from millrace.catalog import JOBS
from millrace.plans.manufacturing import governed
from millrace.plans.manufacturing import sql as manufacturing_sql
from millrace.sources.literals import create_dataframe
from tests.expected import (
    JOBS_WITH_TABLE_ARG,
    JOBS_TESTED_WITHOUT_SQL,
    get_reference_sql,
)
from tests.support import (
    assert_matches_sql,
    create_duckdb_views,
    run_cases_concurrently,
)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if name not in JOBS_WITH_TABLE_ARG | JOBS_TESTED_WITHOUT_SQL
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, messy_dir, empty_dir, name):
    def check_job(session, input_dir):
        result_df = JOBS[name](session, input_dir)
        assert_matches_sql(
            result_df, create_duckdb_views(input_dir), get_reference_sql(name)
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if node in plan
        ]

    run_cases_concurrently(spark, check_job, [sample_dir, messy_dir, empty_dir])


@pytest.mark.parametrize("name", ["note_search", "note_search_filtered"])
def test_search_matches_reference_sql(spark, data_dir, name):
    query_texts = [
        "shipping delays",
        "REFUND credit refund",
        "CAFÉ",
        "order",
        "no-such-word",
        "…",
        "order",
        None,
    ]
    queries_df = create_dataframe(
        spark, [(text,) for text in query_texts], "query_text string"
    )
    connection = create_duckdb_views(data_dir).register(
        "search_queries", queries_df.toArrow()
    )
    assert_matches_sql(
        JOBS[name](spark, data_dir, queries_df), connection, get_reference_sql(name)
    )


def test_row_access_matches_reference_sql(spark, data_dir):
    extra_viewers = [
        ("nobody", "VIEWER"),
        ("root", "SYSADMIN"),
        ("a@plants.example", "ACCOUNTADMIN"),
        ("c", None),
        (None, "VIEWER"),
    ]
    viewers_df = governed.get_assigned_viewers(spark, data_dir)
    viewers_df = viewers_df.union(
        create_dataframe(spark, extra_viewers, "user_email string, user_role string")
    )
    connection = create_duckdb_views(data_dir).register("viewers", viewers_df.toArrow())
    result_df = governed.row_access_metrics(spark, data_dir, viewers_df)
    assert_matches_sql(result_df, connection, manufacturing_sql.ROW_ACCESS_METRICS)
