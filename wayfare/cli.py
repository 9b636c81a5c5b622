"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wayfare import plans
from wayfare.session import build_session
from wayfare.storage import MissingInputError
from wayfare.streaming import bus, follow, metro, taxi

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs defined in `plans` and the streaming job modules, keyed by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return discover_jobs(*modules, metro, bus, taxi, follow)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        return {"action": "store_true"}
    options = (
        {"nargs": "+"}
        if get_origin(arg_type) is Sequence
        else {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}
    )
    return {**options, "required": parameter.default is parameter.empty}


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayfare", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(offered.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its start",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the arguments and run the selected job from `offered`, which defaults to all transit jobs."""
    offered = offered or get_all_jobs()
    parser = _build_parser(offered)
    options = vars(parser.parse_args(argv))
    job = offered[options.pop("job")]
    output_path = options.pop("save")
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **options)
    except MissingInputError as error:
        parser.exit(1, f"{error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
