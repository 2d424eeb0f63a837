import re
from pathlib import Path

import pytest

from millrace import cli
from millrace.catalog import JOBS
from millrace.sources.literals import create_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_every_job_is_listed_and_described(capsys):
    cli.main(["list"])
    assert re.findall(r"^  (\w+) +\S", capsys.readouterr().out, re.MULTILINE) == list(
        JOBS
    )
    for name in JOBS:
        cli.main(["describe", name])
    assert "queries (required)" in capsys.readouterr().out


def test_parameters_are_parsed_by_type(spark, messy_dir, out_dir):
    set_args = ["--set", "as_of=2026-05-01T08:00", "--set", 'lines=["L1"]']
    cli.main(["run", "work_orders_due", messy_dir, *set_args, "--save", out_dir])
    due_df = (
        spark.read.parquet(out_dir)
        .selectExpr("production_line", "month(due_date)")
        .distinct()
    )
    assert collect_sorted_rows(due_df) == [("L1", 5)]


def test_dataframe_parameter_is_loaded_from_parquet_path(
    spark, messy_dir, out_dir, capsys
):
    create_dataframe(spark, [("urgent refund",)], "query_text string").write.parquet(
        out_dir
    )
    cli.main(
        ["run", "note_search", messy_dir, "--set", f"queries={out_dir}", "--set", "k=2"]
    )
    assert capsys.readouterr().out.count("urgent refund") == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["top_customers", "raw", "--set", "n=3"], "no parameter n"),
        (["plant_dashboard", "raw", "--set", "as_of=today"], "cannot read as_of"),
        (["note_search", "raw"], "needs --set queries"),
    ],
)
def test_invalid_parameters_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert complaint in capsys.readouterr().err


def test_readme_examples_run(spark, messy_dir, out_dir, monkeypatch):
    monkeypatch.setattr("millrace.session.build_session", lambda cores: spark)
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    examples = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    exec(examples.replace("/data/raw", messy_dir).replace("/data/marts", out_dir), {})
