"""DuckDB reference queries that compute the expected results of the ticket jobs."""

from millrace.plans.sql import (
    ascii_lower,
    elements,
    divide_half_up,
    json_object,
    json_string,
)
from millrace.plans.tickets.taxonomy import (
    FULL_REPLY_ALLOWED_VALUES,
    ALLOWED_VALUES,
    ESCALATION_KEYWORDS,
)


def _classify_priority(text: str) -> str:
    return f"""CASE WHEN regexp_matches({text}, 'halted|injur') THEN 'P1-Critical'
            WHEN regexp_matches({text}, 'regulator|executive|penalty') THEN 'P2-High'
            WHEN contains({text}, 'catalog') THEN 'P4-Low' ELSE 'P3-Standard' END"""


_UNQUOTED_TEXT = "array_to_string([line FOR line IN split(folded, chr(10)) IF NOT starts_with(line, '>')], chr(10))"

_VERSIONS_CTE = f"versions AS (SELECT DISTINCT *, {ascii_lower('ticket_text')} AS folded FROM support_tickets)"

ROUTED_CTE = f"""{_VERSIONS_CTE},
routed AS (
    SELECT *, {_classify_priority("folded")} AS priority,
           CASE WHEN contains(folded, 'defect') THEN 'QA' WHEN contains(folded, 'warranty') THEN 'Warranty'
                WHEN contains(folded, 'shipment') THEN 'Logistics' WHEN contains(folded, 'price') THEN 'Sales'
                ELSE 'TechServ' END AS routing_queue,
           priority IN ('P1-Critical', 'P2-High') AS sla_flag
    FROM versions QUALIFY received_at = max(received_at) OVER (PARTITION BY ticket_id))"""

TICKET_ROUTING = f"""
WITH {ROUTED_CTE}
SELECT ticket_id, received_at, priority, routing_queue, sla_flag,
       concat_ws(',', CASE WHEN contains(folded, 'halted') THEN 'production_line_down' END,
                 CASE WHEN contains(folded, 'injur') THEN 'safety_incident' END,
                 CASE WHEN contains(folded, 'regulator') THEN 'regulatory_deadline' END,
                 CASE WHEN contains(folded, 'executive') THEN 'executive_involvement' END,
                 CASE WHEN contains(folded, 'penalty') THEN 'contractual_risk' END) AS escalation_indicators,
       TIMESTAMP '2026-06-30 12:00:00' AS classified_at
FROM routed"""

TICKET_ROUTING_INCREMENTAL = f"""
WITH {_VERSIONS_CTE},
stored AS (
    FROM versions WHERE received_at < '2026-06-29 12:00:00'
    QUALIFY received_at = max(received_at) OVER (PARTITION BY ticket_id)),
arrived AS (
    FROM versions WHERE received_at BETWEEN '2026-06-29 12:00:00' AND '2026-06-30 12:00:00'
    QUALIFY received_at = max(received_at) OVER (PARTITION BY ticket_id)),
merged AS (
    SELECT ticket_id,
           CASE WHEN s.received_at IS NULL THEN 'NEW'
                WHEN a.received_at IS NOT NULL AND a.ticket_text IS DISTINCT FROM s.ticket_text THEN 'CHANGED'
                ELSE 'KEPT' END AS action,
           if(action = 'KEPT', s.folded, a.folded) AS text
    FROM stored s FULL JOIN arrived a USING (ticket_id))
SELECT ticket_id, {_classify_priority("text")} AS priority,
       if(action = 'KEPT', TIMESTAMP '2026-06-29 12:00:00', TIMESTAMP '2026-06-30 12:00:00') AS classified_at, action
FROM merged"""

ROUTING_DISTRIBUTION = f"""
WITH {ROUTED_CTE}
SELECT DISTINCT priority, routing_queue, count(*) OVER (PARTITION BY priority, routing_queue) AS tickets,
       count(*) OVER (PARTITION BY priority) AS priority_tickets,
       count(*) OVER (PARTITION BY routing_queue) AS queue_tickets
FROM routed"""

TICKET_CASCADE = f"""
WITH {ROUTED_CTE}
SELECT ticket_id, priority AS first_priority, sla_flag AS rechecked,
       if(sla_flag, {_classify_priority(_UNQUOTED_TEXT)}, priority) AS final_priority
FROM routed"""

MULTI_MODEL_EVALUATION = f"""
WITH {_VERSIONS_CTE},
asked AS (
    SELECT ticket_id, received_at, unnest(['subject_only', 'full_text', 'unquoted']) AS model_name,
           {json_string(json_object("expected_output"), "$.priority")} AS expected_priority,
           unnest([split_part(folded, chr(10), 1), folded, {_UNQUOTED_TEXT}]) AS text
    FROM versions WHERE expected_output IS NOT NULL),
scored AS (
    SELECT * EXCLUDE (text), {_classify_priority("text")} AS predicted_priority,
           if(expected_priority = predicted_priority, 1, 0) AS score
    FROM asked)
SELECT *, avg(score) OVER (PARTITION BY model_name) AS run_mean FROM scored"""

_SCORED_FIELDS = ("priority", "division", "issue_type", "customer_segment", "sla_flag")
_FIELD_MATCHES = ", ".join(
    f"if((label ->> '{field}') = (reply ->> '{field}'), 1, 0) AS {field}"
    for field in _SCORED_FIELDS
)

_REPLIES_CTE = f"""
replies AS (
    SELECT ticket_id, received_at, place AS reply_no, e.model_name, expected_output,
           {json_object("expected_output")} AS label, {json_object("e.predicted")} AS reply
    FROM {elements("(SELECT DISTINCT * FROM support_tickets)", "model_replies")}),
tests AS (
    SELECT *, {_FIELD_MATCHES}, 0.4 * priority + 0.3 * division + 0.2 * issue_type + 0.1 * sla_flag AS score
    FROM replies WHERE expected_output IS NOT NULL)"""

_TEXT_FIELDS = (
    "division",
    "issue_type",
    "priority",
    "priority_reasoning",
    "routing_queue",
    "product_family",
    "customer_segment",
    "suggested_response_template",
)
_INDICATORS = "json_extract(reply, '$.escalation_indicators[*]')"
_HAS_INDICATORS = "json_type(reply, '$.escalation_indicators') = 'ARRAY'"

MODEL_REPLY_PARSE = f"""
WITH {_REPLIES_CTE}
SELECT ticket_id, received_at, reply_no, model_name, reply IS NOT NULL AS readable,
       {", ".join(json_string("reply", f"$.{field}") + f" AS {field}" for field in _TEXT_FIELDS)},
       CASE reply ->> 'sla_flag' WHEN 'true' THEN true WHEN 'false' THEN false END AS sla_flag,
       CASE WHEN {_HAS_INDICATORS} THEN
           coalesce(array_to_string([v ->> '$' FOR v IN {_INDICATORS} IF json_type(v) = 'VARCHAR'], ','), '')
       END AS escalation_indicators
FROM replies"""

_ENUM_CHECKS = ", ".join(
    f"(reply ->> '{field}') IN {allowed}" for field, allowed in ALLOWED_VALUES.items()
)

ENUM_ADHERENCE = f"""
WITH {_REPLIES_CTE},
checked AS (
    SELECT model_name, unnest({[*ALLOWED_VALUES, "escalation_indicators"]}) AS field,
           unnest([{_ENUM_CHECKS}, {_HAS_INDICATORS} AND len({_INDICATORS})
                   = len([v FOR v IN {_INDICATORS} IF (v ->> '$') IN {tuple(ESCALATION_KEYWORDS)}])]) AS adheres
    FROM replies)
SELECT model_name, field, count(*) AS replies, count(*) FILTER (adheres) AS adherent, adherent / count(*) AS adherence
FROM checked GROUP BY 1, 2"""

CRITICAL_MISSES = f"""
WITH {_REPLIES_CTE}
SELECT ticket_id, received_at, reply_no, model_name, {json_string("reply", "$.priority")} AS predicted_priority
FROM replies WHERE (label ->> 'priority') = 'P1-Critical' AND predicted_priority <> 'P1-Critical'"""

WEIGHTED_FIELD_SCORE = f"""
WITH {_REPLIES_CTE}
SELECT ticket_id, received_at, reply_no, model_name, score::DECIMAL(2, 1) AS score,
       'Priority: ' || if(priority = 1, 'PASS', 'FAIL') || ' | Division: ' || if(division = 1, 'PASS', 'FAIL')
       || ' | Issue Type: ' || if(issue_type = 1, 'PASS', 'FAIL') || ' | SLA Flag: ' || if(sla_flag = 1, 'PASS', 'FAIL')
           AS feedback
FROM tests"""


def _rounded_mean(value: str) -> str:
    return f"{divide_half_up(f'sum({value})', 'count(*)', 3)}::DECIMAL(4, 3)"


_COST_TIER = """CASE WHEN model_name IN ('budget_a', 'budget_b') THEN 1
            WHEN model_name IN ('premium_v1', 'premium_v2') THEN 3 WHEN model_name = 'flagship' THEN 4 ELSE 2 END"""

MODEL_SCORECARD = f"""
WITH {_REPLIES_CTE},
models AS (
    SELECT model_name, count(*) AS tests, {_rounded_mean("priority")} AS priority_acc, {_rounded_mean("division")} AS division_acc,
           {_rounded_mean("issue_type")} AS issue_type_acc, {_rounded_mean("customer_segment")} AS segment_acc,
           {_rounded_mean("sla_flag")} AS sla_flag_acc, {_rounded_mean("score")} AS composite, {_COST_TIER} AS cost_tier
    FROM tests GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY composite DESC, model_name NULLS LAST)::INT AS model_rank FROM models"""

MODEL_SELECTION = f"""
WITH {_REPLIES_CTE},
models AS (
    SELECT model_name, {_rounded_mean("score")} AS composite, {_COST_TIER} AS cost_tier,
           avg(priority) FILTER ((label ->> 'priority') = 'P1-Critical') AS p1_recall,
           coalesce(p1_recall = 1, false) AS full_p1_recall, composite > 0.85 AS above_floor
    FROM tests GROUP BY 1)
SELECT *, above_floor AND row_number() OVER (
              PARTITION BY above_floor ORDER BY cost_tier, composite DESC, model_name NULLS LAST) = 1 AS cheapest_pick
FROM models"""

_ACCURACIES_CTE = f"""{_REPLIES_CTE},
accuracies AS (
    SELECT model_name, field, {_rounded_mean("hit")} AS accuracy
    FROM (SELECT model_name, unnest({list(_SCORED_FIELDS)}) AS field, unnest([{", ".join(_SCORED_FIELDS)}]) AS hit FROM tests)
    GROUP BY 1, 2)"""

VERSION_COMPARISON = f"""
WITH {_ACCURACIES_CTE},
weights(field, weight) AS (VALUES
    ('priority', 0.4), ('division', 0.3), ('issue_type', 0.2), ('sla_flag', 0.1), ('customer_segment', 0.0))
SELECT w.field, weight, v1.accuracy AS v1_accuracy, v2.accuracy AS v2_accuracy,
       (v2.accuracy - v1.accuracy)::DECIMAL(4, 3) AS delta, (v1.accuracy * weight)::DECIMAL(5, 4) AS v1_contribution,
       (v2.accuracy * weight)::DECIMAL(5, 4) AS v2_contribution,
       sum((v2.accuracy - v1.accuracy) * weight) OVER ()::DECIMAL(5, 4) AS total_improvement
FROM weights w
LEFT JOIN accuracies v1 ON v1.field = w.field AND v1.model_name = 'premium_v1'
LEFT JOIN accuracies v2 ON v2.field = w.field AND v2.model_name = 'premium_v2'"""

FIELD_ACCURACIES = f"""
WITH {_ACCURACIES_CTE}
SELECT field, list(accuracy ORDER BY model_name NULLS LAST) FROM accuracies GROUP BY 1 ORDER BY 1"""

_FULL_REPLY_CHECKS = " AND ".join(
    f"regexp_full_match({json_string('reply', f'$.{field}')}, '{FULL_REPLY_ALLOWED_VALUES.get(field, '.*')}', 's')"
    for field in _TEXT_FIELDS
    if field not in ALLOWED_VALUES
)

TICKET_FULL_CLASSIFICATION = f"""
WITH {_REPLIES_CTE},
latest AS (SELECT ticket_id, max(received_at) AS received_at FROM support_tickets GROUP BY 1),
first_valid AS (
    FROM replies
    WHERE reply_no <= 3 AND {_FULL_REPLY_CHECKS} AND json_type(reply, '$.sla_flag') = 'BOOLEAN'
        AND len([v FOR v IN [{_ENUM_CHECKS}] IF v]) = {len(ALLOWED_VALUES)} AND {_HAS_INDICATORS}
        AND len({_INDICATORS}) = len([v FOR v IN {_INDICATORS} IF (v ->> '$') IN {tuple(ESCALATION_KEYWORDS)}])
    QUALIFY reply_no = min(reply_no) OVER (PARTITION BY ticket_id, received_at))
SELECT ticket_id, reply IS NOT NULL AS accepted, coalesce(reply_no, 3) AS attempts,
       {", ".join(f"reply ->> '{field}' AS {field}" for field in _TEXT_FIELDS[:-1])},
       (reply ->> 'sla_flag')::BOOLEAN AS sla_flag,
       CASE WHEN accepted THEN coalesce(array_to_string([v ->> '$' FOR v IN {_INDICATORS}], ','), '') END
           AS escalation_indicators,
       reply ->> 'suggested_response_template' AS suggested_response_template
FROM latest LEFT JOIN first_valid USING (ticket_id, received_at)"""
