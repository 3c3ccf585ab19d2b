"""Command-line interface with one subcommand per job and one option per keyword-only argument."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import Any

from pyspark.sql import SparkSession

from cohortkeep import Settings, __version__
from cohortkeep.jobs import Job, discover_all_jobs
from cohortkeep.session import build_session
from cohortkeep.sources import sinks
from cohortkeep.sources.files import read_json_objects
from cohortkeep.sources.versions import get_latest_version, publish

RESULT_FORMATS = {"parquet": sinks.as_table, "csv": sinks.as_csv, "json": sinks.as_json}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser, deriving subcommands and options from the job signatures."""
    parser = argparse.ArgumentParser(prog="cohortkeep")
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_all_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=inspect.getdoc(inspect.getmodule(job)),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    type_hints = typing.get_type_hints(job)
    subparser.add_argument("data_dir", help="the folder of input tables")
    if "output_dir" in parameters:
        subparser.add_argument(
            "output_dir", help="the folder for the job's own outputs"
        )
    subparser.add_argument(
        "--result-dir", help="also publish the result in this folder"
    )
    subparser.add_argument("--result-format", choices=RESULT_FORMATS, default="parquet")
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_argparse_kwargs_for(type_hints[name])
            )


def _argparse_kwargs_for(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` kwargs. Empty string options parse as None."""
    is_union = typing.get_origin(annotation) in (UnionType, typing.Union)
    members = typing.get_args(annotation) if is_union else (annotation,)
    base_types = {typing.get_origin(member) or member for member in members}
    if Settings in base_types:
        return {"help": "a JSON file with the settings that differ from the defaults"}
    if bool in base_types:
        return {"action": argparse.BooleanOptionalAction}
    if Sequence in base_types:
        return {"nargs": "*"}
    if datetime in base_types:
        return {"type": datetime.fromisoformat}
    return {"type": next(iter(base_types & {int, float}), lambda value: value or None)}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run a job and print its output paths, or a preview of the result if there are none."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortkeep").setLevel(logging.INFO)
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir", None)
    make_sink = RESULT_FORMATS[options.pop("result_format")]
    spark = spark or build_session()
    if "settings" in options:
        options["settings"] = Settings(
            **next(read_json_objects(spark, options["settings"]), {})
        )

    result = job(spark, **options)

    versions = (
        [get_latest_version(spark, options["output_dir"])]
        if "output_dir" in options
        else []
    )
    if result_dir:
        versions.append(publish(spark, result_dir, result=make_sink(result)))
    output_paths = [version.path("") for version in versions if version]
    if output_paths:
        print(*output_paths, sep="\n")
    else:
        result.show(truncate=False)
