"""Test that rerunning a job after a failure before any of its writes gives the same result as a clean run."""

import inspect
import itertools
from collections import defaultdict
from pathlib import Path

import pytest

from millrace.catalog import JOBS
from millrace.sources.dated import DatePartitionedTable
from millrace.sources.stored import StoredTable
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

JOBS_WITH_OUT_DIR = [
    name
    for name, job in JOBS.items()
    if "out_dir" in inspect.signature(job).parameters
    and name not in JOBS_WITH_TABLE_ARG | JOBS_TESTED_WITHOUT_SQL
]


@pytest.fixture
def write_counters(tmp_path, monkeypatch):
    """Count the writes under each ``tmp_path/<n>`` directory and make the n-th write fail."""
    counters = defaultdict(lambda: itertools.count(1))

    def inject_failure(write):
        def write_or_fail(table, *args, **kwargs):
            fail_at = int(Path(table.path).relative_to(tmp_path).parts[0])
            if next(counters[fail_at]) == fail_at:
                raise RuntimeError("stopped on purpose")
            return write(table, *args, **kwargs)

        return write_or_fail

    monkeypatch.setattr(StoredTable, "_write", inject_failure(StoredTable._write))
    monkeypatch.setattr(
        DatePartitionedTable, "append", inject_failure(DatePartitionedTable.append)
    )
    return counters


@pytest.mark.parametrize("name", JOBS_WITH_OUT_DIR)
def test_job_recovers_from_failure_at_any_write(
    spark, messy_dir, tmp_path, write_counters, name
):
    def run_job(session, fail_at):
        return JOBS[name](session, messy_dir, out_dir=str(tmp_path / str(fail_at)))

    def check_rerun(session, fail_at):
        if fail_at:
            with pytest.raises(Exception, match="stopped on purpose"):
                run_job(session, fail_at)
        # Once a merge is committed, the action column describes the rerun's merge, so exclude it.
        columns = (
            "* EXCLUDE (action)"
            if name == "order_merge_upsert" and fail_at in (0, write_count)
            else "*"
        )
        assert_matches_sql(
            run_job(session, fail_at),
            create_duckdb_views(messy_dir),
            f"SELECT {columns} FROM ({get_reference_sql(name)})",
        )

    run_job(spark, fail_at=0)
    write_count = next(write_counters[0]) - 1
    run_cases_concurrently(spark, check_rerun, range(write_count + 1))
