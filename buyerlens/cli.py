"""Command-line interface: ``buyerlens JOB DATA_DIR [options]``.

A job is any public function of ``(spark, data_dir)`` in the modules below that returns a
DataFrame. CLI options are generated from its keyword-only parameters, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from buyerlens.plans import (
    currency,
    daily,
    dashboard,
    database,
    estimates,
    ingest,
    insights,
    loyalty,
    predictions,
    profiles,
    quality,
    sales,
    segmentation,
    storage,
    tagging,
)
from buyerlens.session import build_session
from buyerlens.streaming import customers as streamed_customers
from buyerlens.streaming import ingest as streamed_ingest
from buyerlens.streaming import sales as streamed_sales

JOB_MODULES = (
    daily,
    segmentation,
    currency,
    profiles,
    sales,
    dashboard,
    insights,
    loyalty,
    estimates,
    quality,
    ingest,
    tagging,
    database,
    predictions,
    streamed_customers,
    streamed_sales,
    streamed_ingest,
    storage,
)

# By default Spark trims CSV text and escapes quotes with backslashes, which other tools misread.
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.kind is not parameter.KEYWORD_ONLY
        and parameter.default is parameter.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    """Add the CLI flag for a parameter. A dataclass expands to one flag per field."""
    if dataclasses.is_dataclass(arg_type):
        for field in dataclasses.fields(arg_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    kwargs, display_default = {}, default
    if get_origin(arg_type) is tuple:
        kwargs["nargs"], arg_type, display_default = (
            "*",
            get_args(arg_type)[0],
            ", ".join(map(str, default)),
        )
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = {date: date.fromisoformat, Decimal: _amount}.get(
            arg_type, arg_type
        )
        kwargs["metavar"] = arg_type.__name__.upper()
    help_text = None if default is None else f"default: {display_default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _resolve_option_values(job: Job, args: Mapping[str, Any]) -> dict[str, Any]:
    def resolve_value(option: inspect.Parameter) -> Any:
        arg_type = option.annotation
        if dataclasses.is_dataclass(arg_type):
            return arg_type(
                **{
                    field.name: args[field.name]
                    for field in dataclasses.fields(arg_type)
                }
            )
        return args[option.name]

    return {option.name: resolve_value(option) for option in _get_job_options(job)}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="buyerlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.set_defaults(function=job)
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        for option in _get_job_options(job):
            _add_option(job_parser, option.name, option.annotation, option.default)
        output_group = job_parser.add_argument_group("the result")
        output_group.add_argument(
            "--show", type=int, default=20, metavar="N", help="print N rows"
        )
        output_group.add_argument(
            "--save", metavar="PATH", help="write all rows to a new folder instead"
        )
        output_group.add_argument("--format", choices=_WRITE_OPTIONS, default="parquet")
        job_parser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting, in place of a recommended one; may be repeated",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, and save or show its result."""
    job = args.function
    result_df = job(spark, args.data_dir, **_resolve_option_values(job, vars(args)))
    if args.save:
        result_df.write.save(args.save, args.format, **_WRITE_OPTIONS[args.format])
    else:
        result_df.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("buyerlens").setLevel(logging.INFO)
    run(build_session(settings=dict(args.conf)), args)
