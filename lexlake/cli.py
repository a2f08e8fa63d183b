"""Command-line interface: ``python -m lexlake <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from lexlake.jobs import collect_jobs
from lexlake.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job and write its result as Parquet, or show its first rows."""
    jobs = jobs or collect_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, master, result_dir = (
        options.pop(name) for name in ("job", "master", "result")
    )
    result_df = jobs[job_name](build_session(master), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexlake", description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result", help="a new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if it is not configured elsewhere"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter that has a default, inferring its type from that default."""
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if default is inspect.Parameter.empty:
            continue
        default_values = default if isinstance(default, tuple) else [default]
        value_type = type(default_values[0])
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type={datetime: datetime.fromisoformat, type(None): str}.get(
                value_type, value_type
            ),
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help=(
                None
                if default is None
                else f"default: {', '.join(map(str, default_values))}"
            ),
        )
