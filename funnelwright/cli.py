"""Command-line interface: one subcommand per job, with an option for each of the job's keyword arguments."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from funnelwright import jobs
from funnelwright.months import parse_day
from funnelwright.operators.ranking import sort_report
from funnelwright.rules import Rules
from funnelwright.session import build_session
from funnelwright.sources.dataset import Dataset
from funnelwright.sources.sinks import export
from funnelwright.sources.workspace import releasing

_CONFIG_SECTIONS = ("rules", "tables", "columns", "computed", "options")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelwright", description="Marketing-funnel analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _add_common_options(subparser)
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def _add_common_options(subparser: argparse.ArgumentParser) -> None:
    common = subparser.add_argument_group("input and result")
    common.add_argument(
        "--data",
        metavar="FOLDER",
        help="the folder that holds <table>.<format> for each table",
    )
    common.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "csv"],
        help="of the tables",
    )
    common.add_argument(
        "--config",
        type=Path,
        metavar="FILE",
        help=f"JSON with any of: {', '.join(_CONFIG_SECTIONS)}",
    )
    common.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    common.add_argument(
        "--export-format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    common.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="sort the result by these columns",
    )
    common.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to show"
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.kind is param.KEYWORD_ONLY and param.name != "rules"
    ]


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` options for a parameter, based on the first type in its annotation."""
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    options = {
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }
    if get_origin(param_type) is Mapping:
        return options | {
            "type": partial(_parse_mapping, get_args(param_type)[1]),
            "metavar": "NAME=VALUE;...",
        }
    if get_origin(param_type) is Sequence:
        param_type, options["nargs"] = get_args(param_type)[0], "*"
    if param_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    return options | {"type": _get_value_parser(param_type)}


def _get_value_parser(kind: type) -> Callable[[str], Any]:
    if get_origin(kind) is Sequence:
        return lambda text: [
            _get_value_parser(get_args(kind)[0])(item) for item in text.split(",")
        ]
    return parse_day if kind is date else kind


def _parse_mapping(kind: type, text: str) -> dict[str, Any]:
    entries = (entry.split("=") for entry in text.split(";"))
    return {
        name.strip(): _get_value_parser(kind)(value.strip()) for name, value in entries
    }


def _read_config(path: Path | None) -> dict[str, Any]:
    config = json.loads(path.read_text("utf-8")) if path else {}
    unknown_sections = sorted(set(config) - set(_CONFIG_SECTIONS))
    if unknown_sections:
        raise ValueError(f"unknown sections: {', '.join(unknown_sections)}")
    return config


@releasing
def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        config = _read_config(args.config)
        rules = Rules.from_mapping(config.pop("rules", {}))
    except (OSError, ValueError, TypeError) as error:
        parser.error(f"--config: {error}")
    if args.data is None and "tables" not in config:
        parser.error("give --data, or name catalog tables in --config")

    job = getattr(jobs, args.job)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if "rules" in inspect.signature(job).parameters:
        job_kwargs["rules"] = rules

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("funnelwright").setLevel(logging.INFO)
    try:
        result_df = job(
            build_session(), Dataset(args.data, args.format, **config), **job_kwargs
        )
    except ValueError as error:
        print(f"funnelwright: {error}", file=sys.stderr)
        return 1
    if args.order_by:
        result_df = sort_report(result_df, args.order_by)
    if args.export:
        export(result_df, args.export, args.export_format)
    else:
        result_df.show(args.show, truncate=False)
    return 0
