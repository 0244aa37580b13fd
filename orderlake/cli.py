"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from orderlake.jobs import JOBS
from orderlake.session import build_session
from orderlake.sources.files import Location
from orderlake.sources.json_lines import write_json_lines
from orderlake.streaming.runner import TriggerConfig


def _parse_datetime(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


_TYPE_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: _parse_datetime,
}


def _make_optional_parser(parse: Callable[[str], object]) -> Callable[[str], object]:
    def optional(text: str) -> object:
        return None if text == "none" else parse(text)

    return optional


def _get_argparse_kwargs(annotation: object) -> dict | None:
    """Return argparse kwargs for a type annotation, or None if the CLI does not support it."""
    if annotation is bool:
        return {"action": "store_true"}
    arg_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    for arg_type in arg_types:
        if get_origin(arg_type) is Sequence:
            return {"type": _TYPE_PARSERS[get_args(arg_type)[0]], "nargs": "+"}
        if arg_type in _TYPE_PARSERS:
            return {
                "type": (
                    _make_optional_parser(_TYPE_PARSERS[arg_type])
                    if NoneType in arg_types
                    else _TYPE_PARSERS[arg_type]
                )
            }
    return None


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = _get_argparse_kwargs(parameter.annotation)
    if parameter.annotation is TriggerConfig:
        subparser.add_argument(
            "--follow", action="store_true", help="keep polling for new input"
        )
        subparser.add_argument(
            "--interval", default=TriggerConfig.interval, help="default: %(default)s"
        )
        subparser.add_argument(
            "--batch-size", type=int, help="files or Kafka messages per batch"
        )
        compaction_kwargs = {
            "type": _make_optional_parser(int),
            "default": TriggerConfig.fold_every,
        }
        subparser.add_argument(
            "--fold-every", help="batches between merges of loads", **compaction_kwargs
        )
    elif kwargs and parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, **kwargs)
    elif kwargs:
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="orderlake", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "source", nargs="+", help="folders of tables; the first one wins"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master; default: that of spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--json", help="write the whole result to a new folder as JSON lines"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print or export its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, source_dirs, master, num_rows, output_dir = (
        options.pop(key) for key in ("job", "source", "master", "show", "json")
    )
    if "follow" in options:
        options["pace"] = TriggerConfig(
            *(options.pop(field.name) for field in fields(TriggerConfig))
        )
    spark = build_session(master)
    result_df = JOBS[job_name](
        spark, source_dirs[0] if len(source_dirs) == 1 else source_dirs, **options
    )
    if result_df is not None and output_dir:
        write_json_lines(result_df, Location(spark, output_dir), replace=False)
    elif result_df is not None:
        result_df.show(num_rows, truncate=False)
