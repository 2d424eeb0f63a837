"""Jobs over agent traces: evaluation datasets, tool calls and agent specs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import json_elements, json_string, json_value
from millrace.operators.json_patch import (
    apply_changes,
    patch_documents,
    get_string_members,
)
from millrace.operators.reshape import (
    compute_once,
    explode_structs,
    prune_array_fields,
    parse_json_objects,
)
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import resolve_output_folder

# Default patch for the agent instructions.
SET_FIELDS = {"instructions.response": "Answer in one paragraph."}
APPEND_FIELDS = {"instructions.orchestration": " Ask for the badge number first."}


def read_traces(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Return deduplicated traces with ``trace_id`` and the given columns."""
    return read_raw(spark, source, "agent_runs").select("trace_id", *columns).distinct()


def read_runs_with_tool_calls(
    spark: SparkSession, source: Source, *fields: str
) -> DataFrame:
    """Return the raw agent runs, including duplicates, with ``tool_calls`` pruned to the given fields."""
    return prune_array_fields(
        read_raw(spark, source, "agent_runs"), "tool_calls", *fields
    )


def with_ground_truth(df: DataFrame) -> DataFrame:
    """Add a ``ground_truth`` struct with the expected ``tools`` (in call order) and the expected ``answer``.

    The struct is null unless ``ground_truth_data`` is a JSON object with an array of invocations.
    """
    invocations = json_elements("_truth", "ground_truth_invocations")
    tools = F.array_compact(
        F.transform(
            invocations, lambda call: json_value(call, "tool_name", as_type="string")
        )
    )
    ground_truth = F.struct(
        tools.alias("tools"),
        json_string("_truth", "ground_truth_output").alias("answer"),
    )
    parsed_df = parse_json_objects(df, _truth="ground_truth_data")
    return compute_once(
        parsed_df, "ground_truth", F.when(invocations.isNotNull(), ground_truth)
    ).drop("_truth")


def eval_dataset_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write each distinct question with its parsed ground truth. Rows with malformed JSON are flagged as unusable."""
    key_cols = ["input_query", "ground_truth_data"]
    questions_df = (
        read_traces(spark, source, *key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("traces"))
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, out_dir)}/eval_dataset")
    return table.replace(with_ground_truth(questions_df)).select(
        *key_cols,
        "traces",
        F.isnotnull("ground_truth").alias("usable"),
        F.array_join("ground_truth.tools", ",").alias("expected_tools"),
        F.array_size("ground_truth.tools").alias("expected_count"),
        F.col("ground_truth.answer").alias("expected_answer"),
    )


def tool_calls_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Explode traces into one row per tool call. A trace without calls yields one row with null call columns."""
    runs_df = read_runs_with_tool_calls(
        spark, source, "tool_name", "error_text", "duration_ms"
    )
    traces_df = runs_df.select("trace_id", "run_name", "tool_calls").distinct()
    calls_df = explode_structs(
        traces_df, "tool_calls", ["trace_id", "run_name"], "call_no", outer=True
    )
    failed = F.when(F.isnotnull("call_no"), F.isnotnull("error_text"))
    return calls_df.select(
        "trace_id",
        "call_no",
        "run_name",
        "tool_name",
        "duration_ms",
        failed.alias("failed"),
    )


def agent_spec_patch(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    set_fields: Mapping[str, str] = SET_FIELDS,
    append_fields: Mapping[str, str] = APPEND_FIELDS,
) -> DataFrame:
    """Patch the given fields in each trace's JSON agent spec, and write the specs with their extracted instructions."""
    patched_df = patch_documents(
        _read_agent_specs(spark, source), "patched_spec", set_fields, append_fields
    )
    report_df = patched_df.withColumn(
        "instructions", _get_patched_members("instructions")
    ).select(
        "trace_id",
        "patched",
        "patched_spec",
        "instructions.orchestration",
        "instructions.response",
        F.col("instructions.system").alias("system_text"),
        F.array_join(F.sort_array(F.map_keys(_get_patched_members())), ",").alias(
            "top_keys"
        ),
    )
    return StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/patched_specs"
    ).replace(report_df)


def agent_change_log_apply(
    spark: SparkSession, source: Source, changes: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Apply each trace's instruction changes to its JSON agent spec in order, and write the patched specs.

    ``changes`` has the columns ``trace_id``, ``change_no``, ``field`` (instruction name), ``text`` and ``appends``.
    """
    changes_df = changes.withColumn("path", F.array(F.lit("instructions"), "field"))
    entries = F.map_entries(
        F.map_filter(
            _get_patched_members("instructions"), lambda _, text: text.isNotNull()
        )
    )
    kv_pairs = F.transform(
        F.sort_array(entries),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    report_df = apply_changes(
        _read_agent_specs(spark, source), "patched_spec", changes_df, "trace_id"
    ).select(
        "trace_id",
        "changes",
        "patched",
        "patched_spec",
        F.array_join(kv_pairs, "|").alias("instructions_text"),
    )
    return StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/changed_specs"
    ).replace(report_df)


def _read_agent_specs(spark: SparkSession, source: Source) -> DataFrame:
    return read_traces(spark, source, "agent_spec").withColumnRenamed(
        "agent_spec", "patched_spec"
    )


def _get_patched_members(*keys: str) -> Column:
    return get_string_members(F.when(F.col("patched"), F.col("patched_spec")), *keys)
