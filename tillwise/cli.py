"""Command-line interface for running jobs. Options are generated from each job's function signature."""

import inspect
import json
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import chain
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

import tillwise
from tillwise.jobs import JOBS_BY_SUBJECT, MODEL_CONSUMER_JOBS
from tillwise.models.boosting import Boosting
from tillwise.session import build_session

log = logging.getLogger(__name__)

NOW = "now"

Subjects = Mapping[str, Sequence[Callable]]


def main(
    argv: Sequence[str] | None = None, subjects: Subjects = JOBS_BY_SUBJECT
) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    options = vars(build_parser(subjects).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(tillwise.__name__).setLevel(logging.INFO)
    if (
        "as_of" in options
        and options["as_of"] is inspect.signature(job).parameters["as_of"].default
    ):
        log.warning(
            "Running as of %s, the default. For current figures pass --as-of %s.",
            options["as_of"],
            NOW,
        )

    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=False)


def build_parser(subjects: Subjects = JOBS_BY_SUBJECT) -> ArgumentParser:
    """Build a parser with one subcommand per job. The current time is captured once so all ``now`` values match."""
    now = datetime.now().replace(microsecond=0)

    def time(text: str) -> datetime:
        return now if text == NOW else datetime.fromisoformat(text)

    parser_kwargs = {"formatter_class": RawDescriptionHelpFormatter}
    parser = ArgumentParser(
        prog="tillwise",
        description=tillwise.__doc__,
        epilog=_format_job_list(subjects),
        **parser_kwargs,
    )
    subparsers = parser.add_subparsers(
        metavar="JOB", required=True, help="one of the jobs below"
    )
    for job in chain(*subjects.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), **parser_kwargs
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            # Without a warehouse, a job's published output would be lost when the application exits.
            is_required = (
                parameter.name == "warehouse_dir" and job not in MODEL_CONSUMER_JOBS
            )
            _add_option(
                subparser,
                (
                    parameter.replace(default=parameter.empty)
                    if is_required
                    else parameter
                ),
                time,
            )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="save the whole result as Parquet in a new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --output",
        )
    return parser


def _add_option(
    parser: ArgumentParser,
    parameter: inspect.Parameter,
    parse_time: Callable[[str], datetime],
) -> None:
    """Add a CLI option for a job parameter, skipping types that can only be passed from Python."""
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    default = parameter.default
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    option_kwargs = (
        {"required": True}
        if default is parameter.empty
        else {"default": default, "help": f"default: {default}"}
    )
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type is Boosting:
        parser.add_argument(
            flag,
            metavar="JSON",
            type=lambda text: replace(default, **json.loads(text)),
            **option_kwargs,
        )
    elif get_origin(param_type) is tuple:
        parser.add_argument(
            flag, nargs="+", type=get_args(param_type)[0], **option_kwargs
        )
    elif param_type is datetime:
        parser.add_argument(
            flag, metavar=f"TIME|{NOW}", type=parse_time, **option_kwargs
        )
    elif param_type in (str, int, float):
        parser.add_argument(flag, type=param_type, **option_kwargs)


def _format_job_list(subjects: Subjects) -> str:
    lines = []
    for subject, jobs in subjects.items():
        lines += [
            "",
            f"{subject}:",
            *(f"  {job.__name__:32}{job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    return "\n".join(lines)
