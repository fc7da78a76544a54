"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tillroll.catalog import Job, all_jobs
from tillroll.plans import end_to_end
from tillroll.session import build_session
from tillroll.storage.warehouse import Warehouse

EXIT_BLOCKED = 3

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

# With their defaults, a scheduled run would write to temporary storage or treat stale data as fresh.
_ALWAYS_REQUIRED = ("warehouse_dir", "as_of")


def _option_settings(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    value_type = next(
        (arg for arg in get_args(parameter.annotation) if arg is not NoneType),
        parameter.annotation,
    )
    settings = {"type": _PARSERS.get(value_type, value_type)}
    if get_origin(parameter.annotation) is Sequence:
        settings["nargs"] = "+"
    if (
        parameter.default is inspect.Parameter.empty
        or parameter.name in _ALWAYS_REQUIRED
    ):
        return settings | {"required": True}
    return settings | {"default": parameter.default, "help": "default: %(default)s"}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Marketplace payment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_settings(parameter)
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
    return parser


def _is_blocked(job_name: str, result: DataFrame, warehouse_dir: str | None) -> bool:
    if job_name == "quality_gate":
        return result.first()["run_blocked"]
    if job_name == "warehouse_end_to_end":
        return end_to_end.was_blocked(Warehouse(result.sparkSession, warehouse_dir))
    return False


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. Return ``EXIT_BLOCKED`` if it saved its results but a blocking check failed."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    result = jobs[job_name](build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=40)
    return (
        EXIT_BLOCKED
        if _is_blocked(job_name, result, options.get("warehouse_dir"))
        else 0
    )
