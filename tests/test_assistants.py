"""Tests for agent spec patching and evaluation. All questions, answers and judge responses are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.operators.classify import make_model_classifier
from millrace.operators.json_patch import patch_documents
from millrace.plans.assistants import evaluation, judging, traces
from millrace.sources.literals import create_dataframe
from millrace.sources.raw import read_raw
from millrace.sources.stored import StoredTable
from tests.support import (
    create_duckdb_views,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    make_source,
)

GROUND_TRUTH = json.dumps(
    {
        "ground_truth_invocations": [{"tool_name": "reader"}],
        "ground_truth_output": "The count.",
    }
)


def make_trace(trace_id, run_name="baseline", answer="It is 7.", **overrides):
    defaults = {
        "input_query": "How many?",
        "ground_truth_data": GROUND_TRUTH,
        "tool_calls": [{"tool_name": "reader", "tool_output": "7"}],
    }
    return {
        "trace_id": trace_id,
        "run_name": run_name,
        "agent_output": answer,
        **defaults,
        **overrides,
    }


def test_patch_preserves_other_fields(spark, data_dir):
    original_specs = dict(
        create_duckdb_views(data_dir)
        .sql("SELECT trace_id, agent_spec FROM agent_runs")
        .fetchall()
    )
    for row in traces.agent_spec_patch(spark, data_dir).collect():
        if not row.patched:
            assert row.patched_spec == original_specs[row.trace_id]
            continue
        spec = json.loads(original_specs[row.trace_id])
        instructions = (
            spec.get("instructions")
            if isinstance(spec.get("instructions"), dict)
            else {}
        )
        patched_fields = {"orchestration": row.orchestration, "response": row.response}
        assert json.loads(row.patched_spec) == {
            **spec,
            "instructions": {**instructions, **patched_fields},
        }


def test_patch_creates_parent_objects_at_any_depth(spark):
    documents_df = create_dataframe(
        spark, [('{"a": {"b": 1, "keep": [1, null]}, "note": "x"}',)], "spec string"
    )
    patched = (
        patch_documents(
            documents_df, "spec", {"a.b.c": 'say "hi"'}, {"note": "y", "new.note": "z"}
        )
        .first()
        .spec
    )
    assert json.loads(patched) == {
        "a": {"b": {"c": 'say "hi"'}, "keep": [1, None]},
        "note": "xy",
        "new": {"note": "z"},
    }
    with pytest.raises(ValueError, match="only once"):
        patch_documents(documents_df, "spec", {"a": "x"}, {"a.b": "y"})


def test_patch_preserves_unmodified_values_verbatim(spark):
    limits_json = (
        f'[1e400, 0.{"1234" * 11}, 1.50, -0, {"9" * 5000}, {{"a": 1, "a": "\\ud800"}}]'
    )
    specs = [
        f'{{"limits": {limits_json}, "instructions": {{"system": "Größe"}} }}',
        '{"a": NaN}',
        "{} {}",
        "[]",
        None,
    ]
    source = make_source(
        spark,
        agent_runs=[
            make_trace(trace_id, agent_spec=spec) for trace_id, spec in enumerate(specs)
        ],
    )
    valid_row, *invalid_rows = (
        traces.agent_spec_patch(spark, source).orderBy("trace_id").collect()
    )
    assert limits_json in valid_row.patched_spec and (
        valid_row.system_text,
        valid_row.top_keys,
    ) == ("Größe", "instructions,limits")
    assert [(row.patched, row.patched_spec, row.top_keys) for row in invalid_rows] == [
        (False, s, None) for s in specs[1:]
    ]


def test_change_log_is_applied_per_document_in_order(spark):
    spec = '{"rate": 1e400, "instructions": {"a.b": "old", "n": 3, "z": null}}'
    specs = [spec, spec, spec, '{"instructions": 7}', "{"]
    source = make_source(
        spark,
        agent_runs=[
            make_trace(trace_id, agent_spec=text) for trace_id, text in enumerate(specs)
        ]
        * 2,
    )
    change_log = [
        (0, 2, "a.b", "+", True),
        (0, 1, "a.b", "new", False),
        (1, 1, "a.b", "!", True),
        (1, 2, "n", "x", True),
    ]
    change_log += [
        (3, 1, "", None, False),
        (3, 2, None, "lost", True),
        (4, 1, "a", "b", True),
        (9, 1, "a", "b", True),
    ]
    change_log = create_dataframe(
        spark,
        change_log,
        "trace_id long, change_no int, field string, text string, appends boolean",
    )
    patched_df = traces.agent_change_log_apply(spark, source, change_log)
    assert collect_sorted_rows(patched_df.drop("patched_spec")) == [
        (0, 2, True, "a.b=new+"),
        (1, 2, True, "a.b=old!|n=x"),
        (2, 0, False, None),
        (3, 2, True, "="),
        (4, 1, False, None),
    ]
    documents = dict(collect_sorted_rows(patched_df, "trace_id", "patched_spec"))
    expected = {
        "rate": Decimal("1e400"),
        "instructions": {"a.b": "new+", "n": 3, "z": None},
    }
    assert json.loads(documents[0], parse_float=Decimal) == expected and (
        documents[2],
        documents[4],
    ) == (spec, "{")


def test_rescoring_overwrites_only_selected_runs(spark, out_dir):
    initial_traces = [
        make_trace(1),
        make_trace(2, "tuned"),
        make_trace(3, "tuned"),
        make_trace(4, ground_truth_data="{"),
    ]
    evaluation.agent_evaluation(
        spark, make_source(spark, agent_runs=initial_traces), out_dir
    )
    updated_source = make_source(
        spark, agent_runs=[make_trace(1, answer="9"), make_trace(5, "tuned", "7 or 8")]
    )
    report_df = evaluation.agent_evaluation(
        spark, updated_source, out_dir, runs=["tuned"]
    ).filter("metric = 'groundedness'")
    assert collect_sorted_rows(
        report_df, "run_name", "traces", "mean_score", "delta"
    ) == [("baseline", 1, 1, 0), ("tuned", 1, 0.5, -0.5)]
    assert collect_sorted_rows(
        StoredTable(spark, f"{out_dir}/trace_scores").read().filter("NOT usable"),
        "trace_id",
    ) == [(4,)]


def test_custom_judge_scores_each_trace_once(spark, out_dir):
    prompt_count = spark.sparkContext.accumulator(0)

    def score_prompts(prompts):
        prompt_count.add(len(prompts))
        responses = {
            "good": '{"correctness": 0.9, "logical_consistency": 1}',
            "wild": '{"correctness": 7}',
            "odd": "Hm.",
        }
        return [
            responses[json.loads(prompt.splitlines()[-1])["answer"]]
            for prompt in prompts
        ]

    source = make_source(
        spark,
        agent_runs=[make_trace(1, answer="good")] * 2
        + [make_trace(2, answer="wild"), make_trace(3, answer="odd")],
    )
    scores_df = judging.judged_answer_scores(
        spark, source, out_dir, make_model_classifier(lambda: score_prompts)
    )
    assert collect_sorted_rows(scores_df, "trace_id", *judging.CRITERIA) == [
        (1, 0.9, 1),
        (2, None, None),
        (3, None, None),
    ]
    assert prompt_count.value == 3


def test_default_judge_scores_against_tool_output_and_ground_truth(spark):
    failed_calls = [{"tool_name": "reader", "tool_output": "7", "error_text": ""}]
    runs = [
        make_trace(1),
        make_trace(2, answer="7\nor 8"),
        make_trace(3, answer=None),
        make_trace(4, "tuned", tool_calls=failed_calls),
        make_trace(5, "tuned", ground_truth_data=None),
        make_trace(6, "other", answer="banana"),
        make_trace(7, "other", answer="The count is many."),
    ]
    source = make_source(spark, agent_runs=runs)
    scores = collect_sorted_rows(
        judging.judged_answer_scores(spark, source), "trace_id", *judging.CRITERIA
    )
    assert scores == [
        (1, 1, 1),
        (2, 0.5, 0.5),
        (3, 0, 0),
        (4, 0, 0),
        (5, None, 1),
        (6, 0, 0),
        (7, 1, 0.5),
    ]
    comparison_df = judging.judged_run_comparison(spark, source).filter(
        "run_name = 'tuned'"
    )
    assert collect_sorted_rows(comparison_df, "metric", "traces", "delta") == [
        ("correctness", 1, -0.5),
        ("logical_consistency", 2, 0),
    ]


def test_irrelevant_answers_score_below_recorded_answers_with_same_tool_calls(
    spark, sample_dir
):
    recorded_df = read_raw(spark, sample_dir, "agent_runs")
    recorded_scores, irrelevant_scores = (
        judging.judged_answer_scores(spark, {"agent_runs": runs_df})
        .groupBy()
        .avg(*judging.CRITERIA)
        .first()
        for runs_df in (
            recorded_df,
            recorded_df.withColumn("agent_output", F.lit("banana")),
        )
    )
    assert min(recorded_scores) > 0.3 and irrelevant_scores == (0, 0)


def test_every_trace_is_scored(spark, data_dir):
    scores = collect_sorted_rows(
        judging.judged_answer_scores(spark, data_dir), "trace_id", "logical_consistency"
    )
    expected = (
        create_duckdb_views(data_dir)
        .sql("SELECT DISTINCT trace_id FROM agent_runs ORDER BY 1")
        .fetchall()
    )
    assert [row[:1] for row in scores] == expected
    assert all(0 <= consistency <= 1 for _, consistency in scores)


def test_tool_selection_score_prunes_tool_output_column(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        assert "tool_output" not in get_executed_plan(
            evaluation.tool_selection_score(spark, sample_dir)
        )
