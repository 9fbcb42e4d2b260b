"""Command-line interface: ``python -m onsetflow JOB --input FOLDER [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from pyspark.sql import DataFrame

from onsetflow.plans.cohort import jobs as cohort
from onsetflow.plans.datasets import jobs as datasets
from onsetflow.plans.evaluation import jobs as evaluation
from onsetflow.plans.features import jobs as features
from onsetflow.plans.ingest import jobs as ingest
from onsetflow.plans.notes import jobs as notes
from onsetflow.plans.profiling import jobs as profiling
from onsetflow.plans.risk import jobs as risk
from onsetflow.session import build_session
from onsetflow.sources.inputs import locate_input
from onsetflow.sources.schemas import SCHEMAS
from onsetflow.sources.store import Store
from onsetflow.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    cohort,
    features,
    datasets,
    notes,
    risk,
    evaluation,
    profiling,
    streaming,
)


def available_jobs() -> dict[str, Job]:
    """Return the public functions of the ``jobs`` modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _get_value_parser(default: object) -> Callable[[str], object]:
    """Return the parser for an option, based on its default value.

    String options are used as is, and all others are parsed as JSON. For a dataclass option, the
    JSON object overrides individual fields.
    """
    if default is None or isinstance(default, str):
        return str
    if is_dataclass(default):
        return lambda text: replace(default, **json.loads(text))
    return json.loads


def _table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, location


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="onsetflow", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder with one <table>.parquet each"
        )
        subparser.add_argument(
            "--table",
            type=_table_location,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="read one table from another location",
        )
        subparser.add_argument(
            "--output", help="folder for the results; without it, show a few rows"
        )
        for option, default in _get_job_defaults(job).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_get_value_parser(default),
                default=default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = available_jobs()
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    inputs = {table: locate_input(args.input, table) for table in SCHEMAS} | dict(
        args.table
    )
    job_kwargs = {name: getattr(args, name) for name in _get_job_defaults(job)}
    job_writes_output = "output" in inspect.signature(job).parameters
    if job_writes_output:
        job_kwargs["output"] = args.output

    spark = build_session()
    result = job(spark, inputs, **job_kwargs)
    if args.output is None:
        result.show(truncate=40)
    elif not job_writes_output:
        Store(spark, args.output).table(args.job).replace(result)
