"""Command-line interface: `python -m plumbline <job> --source <folder> [options]`."""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from plumbline.registry import Job, all_jobs
from plumbline.session import build_session
from plumbline.settings import Settings


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per setting and keyword parameter."""
    parser = argparse.ArgumentParser(prog="plumbline", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; shown if left out"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if _takes_settings(job):
            for field in dataclasses.fields(Settings):
                _add_option(subparser, field.name, field.type, field.default)
        for parameter in _keyword_only_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write its result as Parquet, or show it if no output is set."""
    job, options = args.function, vars(args)
    job_kwargs = {
        parameter.name: options[parameter.name]
        for parameter in _keyword_only_parameters(job)
    }
    if _takes_settings(job):
        settings_kwargs = {
            field.name: options[field.name] for field in dataclasses.fields(Settings)
        }
        job_kwargs["settings"] = Settings(**settings_kwargs)
    result_df = job(spark, args.source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse arguments and run the selected job in a new session. `jobs` overrides the registry."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)


def _takes_settings(job: Job) -> bool:
    return "settings" in inspect.signature(job).parameters


def _keyword_only_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    """Add an option, parsing `X | None` as X, `tuple[X, ...]` as 1+ X, and a dataclass as JSON."""
    origin = typing.get_origin(arg_type)
    if origin in (types.UnionType, tuple):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif issubclass(arg_type, date):
        kwargs = {"type": arg_type.fromisoformat}
    elif dataclasses.is_dataclass(arg_type):
        kwargs = {"type": lambda text: arg_type(**json.loads(text)), "metavar": "JSON"}
    else:
        kwargs = {"type": arg_type}
    if origin is tuple:
        kwargs["nargs"] = "+"
    display_default = " ".join(map(str, default)) if origin is tuple else default
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help=f"default: {display_default}", **kwargs
    )
