"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import AREAS, JOBS
from millrace.session import build_session
from millrace.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action != "run":
        print(
            _format_job_list()
            if args.action == "list"
            else _describe_job(JOBS[args.job])
        )
        return

    job = JOBS[args.job]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session(args.cores)
    try:
        job_kwargs = _build_job_arguments(spark, job, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    result_df = job(spark, args.source, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="show what a job does and its parameters"
    )
    describe.add_argument("job", choices=JOBS, metavar="job")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("source", help="folder of the raw tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to show (default: 20)",
    )
    run.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores; omit under spark-submit",
    )
    return parser


def _format_job_list() -> str:
    lines = []
    for area, jobs in AREAS.items():
        lines += [
            area,
            *(
                f"  {job.__name__:<30} {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
            "",
        ]
    return "\n".join(lines)


def _describe_job(job: Callable) -> str:
    lines = [inspect.getdoc(job), ""]
    for name, parameter in _get_job_parameters(job).items():
        if parameter.default is parameter.empty:
            lines.append(f"  {name} (required)")
        elif callable(parameter.default):
            lines.append(f"  {name} (a function; pass it from Python)")
        else:
            lines.append(f"  {name} = {parameter.default}")
    return "\n".join(lines)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``source``."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _build_job_arguments(
    spark: SparkSession, job: Callable, settings: Sequence[str]
) -> dict[str, object]:
    parameters = _get_job_parameters(job)
    hints = typing.get_type_hints(job)
    job_kwargs = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it takes: {', '.join(parameters) or 'none'}"
            )
        try:
            job_kwargs[name] = _parse_argument(spark, text, hints[name])
        except (TypeError, ValueError) as exc:
            raise ValueError(f"cannot read {name}={text}: {exc}") from exc
    for name, parameter in parameters.items():
        if parameter.default is parameter.empty and name not in job_kwargs:
            raise ValueError(f"{job.__name__} needs --set {name}=...")
    return job_kwargs


def _parse_argument(spark: SparkSession, text: str, hint: object) -> object:
    """Parse a value by type hint: strings as is, DataFrames from a Parquet path, dates as ISO 8601, others as JSON."""
    parsers = {
        str: str,
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        DataFrame: spark.read.parquet,
        Pace: lambda json_text: Pace(**json.loads(json_text)),
    }
    allowed_types = (
        typing.get_args(hint)
        if typing.get_origin(hint) in (UnionType, typing.Union)
        else (hint,)
    )
    return next(
        (parse for arg_type, parse in parsers.items() if arg_type in allowed_types),
        json.loads,
    )(text)
