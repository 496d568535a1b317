"""Run a job from the command line: ``python -m slatewise risk_dashboard --data <folder> --local 8``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from slatewise import plans
from slatewise.session import build_session
from slatewise.sources.versions import publish
from slatewise.workspace import scratch_scope


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``slatewise.plans`` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                jobs[name] = function
    return jobs


def _parse_option_value(text: str, default: Any) -> Any:
    """Parse an option based on the type of its default, falling back to JSON and then to the raw string."""
    if isinstance(default, str):
        return text
    if isinstance(default, datetime):
        return datetime.fromisoformat(text)
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    return replace(default, **value) if is_dataclass(default) else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slatewise", description="Run a job, or without one, list them all."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="the folder of raw tables")
    parser.add_argument(
        "--output",
        help="the folder for the result and for whatever else the job writes",
    )
    parser.add_argument("--models", help="the folder of saved models")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs or not args.data:
        parser.error("name one of the listed jobs, and its --data folder")

    job = jobs[args.job]
    defaults = job.__kwdefaults__ or {}
    dir_options = {"output_dir": args.output, "model_dir": args.models}
    options = {
        name: directory for name, directory in dir_options.items() if name in defaults
    }
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            parser.error(
                f"{args.job} has no option '{name}'; it has {', '.join(defaults) or 'none'}"
            )
        options[name] = (
            None
            if raw_value == "null"
            else _parse_option_value(raw_value, defaults[name])
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("slatewise").setLevel(logging.INFO)
    spark = build_session(args.local)
    with scratch_scope(spark):
        result_df = job(spark, args.data, **options)
        (
            publish(result_df, f"{args.output}/results/{args.job}")
            if args.output
            else result_df
        ).show()
