"""Run a job from the command line. A job's options are the parameters of its function."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from finishline.errors import DataError
from finishline.plans import (
    activity,
    ingest,
    live,
    modelling,
    relational,
    reports,
    selection,
    series,
    splits,
    steps,
    stored_features,
    workflows,
)
from finishline.session import build_session

_MODULES = (ingest, activity, steps, series, relational, stored_features, splits)
_MODULES += (modelling, selection, workflows, reports, live)


def all_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_options(job: Callable[..., DataFrame]) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters after ``spark`` and ``data_dir``, expanding config dataclasses into their fields."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if is_dataclass(config := parameter.default):
            fields = inspect.signature(type(config)).parameters.values()
            yield from (
                field.replace(default=getattr(config, field.name)) for field in fields
            )
        else:
            yield parameter


def _build_job_kwargs(job: Callable[..., DataFrame], options: dict) -> dict:
    """Convert parsed options to the job's keyword arguments, rebuilding config dataclasses from their fields."""
    kwargs = dict(options)
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(config := parameter.default):
            kwargs[name] = replace(
                config,
                **{field: kwargs.pop(field) for field in vars(config).keys() & options},
            )
    return kwargs


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        parse_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        parse_kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        parse_kwargs = {
            "type": (
                datetime.date.fromisoformat
                if param_type is datetime.date
                else param_type
            )
        }
    help_text = (
        None
        if required or parameter.default is None
        else f"default: {parameter.default!s:.80}"
    )
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag,
        required=required,
        default=argparse.SUPPRESS,
        help=help_text,
        **parse_kwargs,
    )


def build_parser(
    modules: Sequence[ModuleType] = _MODULES, program: str = "finishline"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, show the first rows",
        )
        for parameter in _get_job_options(job):
            _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _MODULES,
    program: str = "finishline",
) -> int:
    """Run the requested job. Return exit code 1 if it fails on invalid data or a missing or already existing path."""
    options = vars(build_parser(modules, program).parse_args(argv))
    job = all_jobs(modules)[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("finishline").setLevel(logging.INFO)
    try:
        result = job(build_session(), **_build_job_kwargs(job, options))
    except (DataError, FileExistsError, FileNotFoundError) as error:
        print(f"{job.__name__} stopped: {error}", file=sys.stderr)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show()
    return 0
