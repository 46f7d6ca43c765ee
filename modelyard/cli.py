"""Command-line interface for listing and running plans."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame

from modelyard import plans
from modelyard.session import get_session

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public ``(spark, data_dir, ...)`` functions in :mod:`modelyard.plans`, by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _options(plan: Plan) -> list[inspect.Parameter]:
    parameters = inspect.signature(plan).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_option_converter(option: inspect.Parameter) -> Callable[[str], Any]:
    """Return the argparse converter: the type for numbers and strings, otherwise a JSON parser."""
    if option.annotation in (int, float, str):
        return option.annotation
    return (
        str
        if option.default is None and str in get_args(option.annotation)
        else json.loads
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in discover_plans().items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--data", required=True, help="folder of the source tables"
        )
        command.add_argument("--output", help="folder of the tables that jobs write")
        command.add_argument(
            "--result", help="write the result here as Parquet, not to the screen"
        )
        for option in _options(plan):
            default_text = (
                str(option.default) if len(str(option.default)) < 80 else "see the plan"
            )
            command.add_argument(
                "--" + option.name.replace("_", "-"),
                type=_get_option_converter(option),
                default=option.default,
                help=f"default: {default_text}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected plan."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    plan = discover_plans()[args["plan"]]
    options = {option.name: args[option.name] for option in _options(plan)}
    result = plan(get_session(), args["data"], args["output"], **options)
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show(truncate=40)
