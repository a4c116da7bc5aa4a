"""Command-line interface for scheduled jobs: ``python -m shotwise <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shotwise.plans import (
    classification,
    clustering,
    defects,
    detectors,
    ingest,
    labelling,
    production,
    quality,
    reports,
    results,
    scoring,
    sensors,
    sequences,
    training_sets,
    upkeep,
    vibration,
    weekly,
)
from shotwise.session import build_session
from shotwise.streaming import jobs as streams

_MODULES = (
    ingest,
    quality,
    reports,
    sensors,
    production,
    vibration,
    defects,
    labelling,
    clustering,
    training_sets,
    detectors,
    classification,
    sequences,
    weekly,
    scoring,
    results,
    upkeep,
    streams,
)
_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="shotwise", description="Analytics for injection-moulding shots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__.splitlines()[0].replace("%", "%%"),
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result-dir",
            help="new folder for the result; without it the first rows are shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            type_ = (get_args(param.annotation) or [param.annotation])[0]
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if type_ is bool
                else {"type": _PARSERS.get(type_, type_)}
            )
            if get_origin(param.annotation) is Sequence:
                kwargs["nargs"] = "+"
            # Cycle and streaming jobs store their progress in the warehouse, so they need a stable out_dir to resume.
            kwargs["required"] = param.name == "out_dir" and (
                name.endswith("_cycle") or name.startswith("stream_")
            )
            option = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                option, default=param.default, help="default: %(default)s", **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shotwise").setLevel(logging.INFO)
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
