"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from txnrisk.plans import (
    analysis,
    backtesting,
    cleaning,
    end_to_end,
    explanation,
    features,
    geolocation,
    importing,
    ingestion,
    modelling,
    preparation,
    rebalancing,
    scoring,
)
from txnrisk.session import build_session
from txnrisk.sources.storage import write_table
from txnrisk.streaming import monitoring

JOB_MODULES = (
    importing,
    ingestion,
    cleaning,
    geolocation,
    features,
    analysis,
    preparation,
    rebalancing,
    modelling,
    backtesting,
    explanation,
    scoring,
    end_to_end,
    monitoring,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in `modules` that take `spark` and `data_dir` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Transaction-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result-dir",
            help="write the returned table into this folder instead of showing its start",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type={"int": int, "float": float}.get(
                    parameter.annotation.removesuffix(" | None"), str
                ),
                required=is_required,
                default=None if is_required else parameter.default,
                help=(
                    None
                    if is_required or parameter.default is None
                    else "default: %(default)s"
                ),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job in a session configured by `spark-submit` or the Spark defaults."""
    arguments = vars(_build_parser(modules).parse_args(argv))
    job_name = arguments.pop("job")
    result_dir = arguments.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    result_df = discover_jobs(modules)[job_name](build_session(), **arguments)
    if result_dir is None:
        result_df.show()
    else:
        write_table(result_df, result_dir, job_name)
