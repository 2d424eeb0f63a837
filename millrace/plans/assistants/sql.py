"""Expected results of the assistant jobs, in DuckDB SQL."""

from millrace.plans.sql import json_object, json_string


def _numbers(text_expr: str) -> str:
    # Regex matches cannot overlap, so removing the commas from 1,2,3 takes two passes.
    for _ in range(2):
        text_expr = rf"regexp_replace({text_expr}, '([0-9]),([0-9])', '\1\2', 'g')"
    return f"regexp_extract_all(coalesce({text_expr}, ''), '[0-9]+(?:[.][0-9]+)?')"


def _join_list_sql(list_expr: str) -> str:
    return f"coalesce(array_to_string({list_expr}, ','), '')"


_TRACES_CTE = f"""
parsed AS (
    SELECT *, {json_object("ground_truth_data")} AS truth, coalesce(tool_calls, []) AS made
    FROM (SELECT DISTINCT * FROM agent_runs)),
listed AS (
    SELECT *, coalesce(json_type(truth, '$.ground_truth_invocations') = 'ARRAY', false) AS usable,
           [n FOR n IN json_extract_string(truth, '$.ground_truth_invocations[*].tool_name') IF n IS NOT NULL]
               AS expected,
           [c.tool_name FOR c IN made IF c.tool_name IS NOT NULL] AS names,
           list_distinct({_numbers("agent_output")}) AS stated,
           flatten([{_numbers("c.tool_output")} FOR c IN made]) AS given
    FROM parsed),
measured AS (
    SELECT *, [n FOR n, i IN names IF list_position(names, n) = i] AS called,
           len([c FOR c IN made IF c.error_text IS NOT NULL])::INT AS failed_calls,
           len([n FOR n IN stated IF list_contains(given, n)])::INT AS grounded_numbers
    FROM listed),
traces AS (
    SELECT *, (greatest(len(made) - len(expected), 0) + failed_calls)::INT AS waste,
           CASE WHEN called = expected THEN 1.0 WHEN list_has_any(called, expected) THEN 0.5 ELSE 0.0 END AS selection,
           CASE waste WHEN 0 THEN 1.0 WHEN 1 THEN 0.5 ELSE 0.0 END AS efficiency,
           CASE WHEN grounded_numbers = len(stated) THEN 1.0 WHEN grounded_numbers > 0 THEN 0.5 ELSE 0.0 END
               AS grounding
    FROM measured)"""

EVAL_DATASET_LOAD = f"""
WITH {_TRACES_CTE}
SELECT input_query, ground_truth_data, count(*) AS traces, usable,
       CASE WHEN usable THEN {_join_list_sql("expected")} END AS expected_tools,
       CASE WHEN usable THEN len(expected)::INT END AS expected_count,
       CASE WHEN usable THEN {json_string("truth", "$.ground_truth_output")} END AS expected_answer
FROM traces GROUP BY ALL"""

TOOL_SELECTION_SCORE = f"""
WITH {_TRACES_CTE},
compared AS (
    SELECT *, list_sort(list_distinct([n FOR n IN expected IF NOT list_contains(called, n)])) AS missing,
           list_sort([n FOR n IN called IF NOT list_contains(expected, n)]) AS extra
    FROM traces WHERE usable)
SELECT trace_id, run_name, selection AS score, {_join_list_sql("missing")} AS missing_tools, {_join_list_sql("extra")} AS extra_tools,
       len(missing) = 0 AND len(extra) = 0 AND called <> expected AS misordered
FROM compared"""

EXECUTION_EFFICIENCY_SCORE = f"""
WITH {_TRACES_CTE}
SELECT trace_id, run_name, len(expected)::INT AS expected_calls, len(made)::INT AS calls, failed_calls, waste,
       efficiency AS score, coalesce(list_sum([c.duration_ms FOR c IN made]), 0)::BIGINT AS duration_ms
FROM traces WHERE usable"""

GROUNDEDNESS_SCORE = f"""
WITH {_TRACES_CTE}
SELECT trace_id, run_name, len(stated)::INT AS answer_numbers, grounded_numbers, grounding AS score FROM traces"""

AGENT_EVALUATION = f"""
WITH {_TRACES_CTE},
scores AS (
    SELECT run_name, input_query, unnest(['tool_selection', 'execution_efficiency', 'groundedness']) AS metric,
           unnest([selection, efficiency, grounding]) AS score
    FROM traces WHERE usable),
questions AS (SELECT run_name, metric, input_query, avg(score) AS mean FROM scores GROUP BY ALL),
deltas AS (
    SELECT q.run_name, metric, avg(q.mean - b.mean) AS delta
    FROM questions q JOIN questions b USING (metric, input_query) WHERE b.run_name = 'baseline' GROUP BY ALL)
SELECT run_name, metric, count(*) AS traces, avg(score) AS mean_score, count(*) FILTER (score = 0) AS low_count,
       count(*) FILTER (score = 0.5) AS medium_count, count(*) FILTER (score = 1) AS high_count, delta
FROM scores LEFT JOIN deltas USING (run_name, metric) GROUP BY ALL"""

TOOL_CALLS_FLATTEN = """
WITH traces AS (SELECT DISTINCT * FROM agent_runs),
calls AS (SELECT trace_id, unnest(tool_calls) AS e, generate_subscripts(tool_calls, 1)::INT AS call_no FROM traces)
SELECT trace_id, call_no, run_name, e.tool_name, e.duration_ms,
       CASE WHEN call_no IS NOT NULL THEN e.error_text IS NOT NULL END AS failed
FROM traces LEFT JOIN calls USING (trace_id)"""

PATCHED_INSTRUCTIONS = f"""
WITH specs AS (SELECT trace_id, {json_object("agent_spec")} AS spec FROM (SELECT DISTINCT * FROM agent_runs))
SELECT trace_id, spec IS NOT NULL AS patched,
       CASE WHEN patched THEN concat({json_string("spec", "$.instructions.orchestration")},
                                     ' Ask for the badge number first.') END AS orchestration,
       CASE WHEN patched THEN 'Answer in one paragraph.' END AS response,
       {json_string("spec", "$.instructions.system")} AS system_text,
       CASE WHEN patched THEN array_to_string(list_sort(list_distinct(json_keys(spec) || ['instructions'])), ',') END
           AS top_keys
FROM specs"""
