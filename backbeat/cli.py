"""Command-line interface with one subcommand per job and the job's options exposed as flags."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Sequence
from datetime import datetime
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from backbeat.functions import utc
from backbeat.plans.catalog import Job, jobs
from backbeat.session import build_session


def moment(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    return utc.as_utc(datetime.fromisoformat(text))


_CONVERTERS = {str: str, int: int, float: float, datetime: moment}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="backbeat", description="Feature pipeline jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = _get_help_text(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--work", help="folder for stores, outputs and checkpoints"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; by default it is shown"
        )
        for option in _get_job_options(job):
            if _is_option_group(option):
                group = subparser.add_argument_group(
                    option.name, _get_help_text(option.default)
                )
                for field in dataclasses.fields(option.default):
                    _add_flag(
                        group,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_flag(subparser, option.name, option.annotation, option.default)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Exceptions propagate, so a failed job exits with a non-zero status."""
    args = vars(build_parser().parse_args(argv))
    job, options = args["job"], {}
    for option in _get_job_options(job):
        if _is_option_group(option):
            values = {
                field.name: args[field.name]
                for field in dataclasses.fields(option.default)
            }
            options[option.name] = dataclasses.replace(option.default, **values)
        elif option.name in args:
            options[option.name] = args[option.name]
    result = job(
        spark or build_session(args["master"]), args["data"], args["work"], **options
    )
    if args["output"]:
        result.write.parquet(args["output"])
    else:
        result.show(truncate=False)


def _get_help_text(obj: object) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _is_option_group(option: inspect.Parameter) -> bool:
    """Return whether an option is a dataclass of scalar fields, each of which gets its own flag."""
    return dataclasses.is_dataclass(option.default) and all(
        _unwrap_optional(field.type) in (bool, *_CONVERTERS)
        for field in dataclasses.fields(option.default)
    )


def _unwrap_optional(annotation: object) -> object:
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    return annotation


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a flag for an option. Callables and feature definitions are skipped and must be set from Python."""
    annotation = _unwrap_optional(annotation)
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is Sequence:
        kwargs = {"type": _CONVERTERS[typing.get_args(annotation)[0]], "nargs": "+"}
    elif annotation in _CONVERTERS:
        kwargs = {"type": _CONVERTERS[annotation]}
    else:
        return
    default_text = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=f"default: {default_text}",
        **kwargs,
    )
