"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

import fieldledger
from fieldledger.operators.isolation import RowFunction
from fieldledger.session import build_session, disposable_scratch
from fieldledger.sinks.run import log
from fieldledger.streaming.batches import Pace


def _parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    datetime: {"type": _parse_datetime},
    datetime | None: {"type": _parse_datetime},
    date | None: {"type": date.fromisoformat},
    Sequence[int]: {"nargs": "*", "type": int},
    Sequence[str]: {"nargs": "*"},
    RowFunction: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def jobs() -> dict[str, Callable]:
    """Return the exported functions whose first parameters are `spark` and `input_dir`, keyed by name."""
    exported = {name: getattr(fieldledger, name) for name in fieldledger.__all__}
    return {
        name: job
        for name, job in exported.items()
        if inspect.isfunction(job)
        and list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Pace:
        for pace_parameter in inspect.signature(Pace).parameters.values():
            _add_option(subparser, pace_parameter)
        return
    if parameter.default is inspect.Parameter.empty:
        default_kwargs = {"required": True}
    elif parameter.name == "run_time":
        default_kwargs = {"default": datetime.now(UTC), "help": "default: now"}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        flag, **_OPTION_TYPES.get(parameter.annotation, {}), **default_kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldledger", description=fieldledger.__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code: 1 if any step of `full_sync_run` failed, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, rows_to_show = (
        options.pop(key) for key in ("job", "save_result", "show")
    )
    if "files_per_batch" in options:
        options["pace"] = Pace(*map(options.pop, inspect.signature(Pace).parameters))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = spark or build_session()
    with disposable_scratch(spark):
        result_df = jobs()[job_name](spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        elif rows_to_show:
            result_df.show(rows_to_show, truncate=40)
        return int(
            job_name == "full_sync_run"
            and not result_df.filter(~result_df["success"]).isEmpty()
        )
