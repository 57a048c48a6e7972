"""Command-line interface: `python -m wardflow JOB DATA_DIR [options]`.

Options are generated from each job function's keyword parameters, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from wardflow.plans import (
    datasets,
    evaluation,
    extraction,
    feeds,
    grids,
    loading,
    measurements,
    modelling,
    similarity,
    stays,
    study,
)
from wardflow.session import build_session
from wardflow.settings import StudySettings

_JOB_MODULES = (
    extraction,
    loading,
    stays,
    measurements,
    grids,
    datasets,
    modelling,
    study,
    evaluation,
    similarity,
    feeds,
)
_JSON_OPTIONS = {StudySettings: StudySettings.from_json, Mapping[str, str]: json.loads}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    value_type = _JSON_OPTIONS.get(value_type, value_type)
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=value_type, required=True)
    else:
        parser.add_argument(flag, type=value_type, default=parameter.default)


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="wardflow", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in discover_jobs(modules).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="DIR", help="new folder for the result, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_dir = options.pop("save")
    spark = build_session()
    result = job(spark, **options)
    if output_dir:
        result.write.parquet(output_dir)
        result = spark.read.parquet(output_dir)
    result.show(truncate=40)
