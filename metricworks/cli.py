"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from metricworks.jobs import JOBS, JOBS_BY_CATEGORY
from metricworks.session import build_session
from metricworks.sources.outputs import JobOutput

_MAX_DISPLAY_ROWS = 50
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "*"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result.

    If the job does not write its own tables and ``--output`` is set, the result is published under
    the job's name.
    """
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("metricworks").setLevel(logging.INFO)
    spark = build_session(f"metricworks {job.__name__}", dict(options.pop("conf")))

    output_path = (
        None if "output" in inspect.signature(job).parameters else options.pop("output")
    )
    result = job(spark, **options)
    if output_path:
        result = JobOutput(spark, output_path).publish(job.__name__, result)
    result.show(_MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="metricworks",
        description="Product metrics, usage billing and experiment analysis on Spark.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    type_hints = typing.get_type_hints(job)
    required = {
        name for name, p in parameters.items() if p.default is inspect.Parameter.empty
    }
    parser.add_argument(
        "--source", required=True, help="input folder, or catalog:DATABASE"
    )
    parser.add_argument(
        "--output", required="output" in required, help="folder for tables and reports"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    for name, parameter in parameters.items():
        if parameter.kind is not inspect.Parameter.KEYWORD_ONLY:
            continue
        option_kwargs = (
            {"required": True}
            if name in required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, **option_kwargs, **_OPTION_TYPES.get(type_hints[name], {})
        )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _format_job_list() -> str:
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines.append(f"\n{category}:")
        lines.extend(
            f"  {job.__name__}\n      {job.__doc__.splitlines()[0]}" for job in jobs
        )
    return "\n".join(lines)
