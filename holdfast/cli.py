"""Command-line interface: ``holdfast <job> <data_dir> [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from holdfast.learning.families import Family, family_named
from holdfast.learning.model_store import UnknownModelError
from holdfast.plans import (
    audits,
    comparison,
    datasets,
    deliveries,
    evaluation,
    exploration,
    features,
    insights,
    payments,
    preprocessing,
    sampling,
    scoring,
    searches,
    selection,
    totals,
    training,
    usage,
)
from holdfast.session import build_session
from holdfast.sources.exports import InputError
from holdfast.streaming import jobs as streams

JOB_MODULES = (
    audits,
    deliveries,
    payments,
    usage,
    datasets,
    exploration,
    sampling,
    preprocessing,
    features,
    totals,
    training,
    searches,
    comparison,
    selection,
    scoring,
    insights,
    evaluation,
    streams,
)


def _is_job(function: Callable[..., Any]) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _option_settings(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        annotation = next(arg for arg in get_args(annotation) if arg is not NoneType)
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_option_settings(*get_args(annotation))}
    return {
        "type": {date: date.fromisoformat, Family: family_named}.get(
            annotation, annotation
        )
    }


def _shown(default: Any) -> str:
    if isinstance(default, tuple):
        return " ".join(map(_shown, default))
    return default.name if isinstance(default, Family) else str(default)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        _, _, *options = inspect.signature(job).parameters.values()
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help=(
                    None
                    if option.default is None
                    else f"default: {_shown(option.default)}"
                ),
                **_option_settings(option.annotation),
            )
        subparser.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job, then show the first rows or write the full result to Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (InputError, UnknownModelError) as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
    return 0
