"""Command-line interface: ``tillcast JOB DATA_DIR [options]``, with one option per keyword-only job parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tillcast.catalog import JOBS, Job
from tillcast.session import build_session


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data_dir")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    result_df = job(build_session(options.pop("master")), data_dir, **options)
    if result_df is None:
        return
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog="Dates are ISO text. Lists and groups of settings are JSON; settings left out keep their defaults.",
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the tables as NAME.parquet"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not give one"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=lambda text, parameter=parameter: _parse_option(text, parameter),
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {json.dumps(parameter.default, default=_json_default)}"
                ),
            )


def _json_default(value: Any) -> Any:
    return (
        dataclasses.asdict(value)
        if dataclasses.is_dataclass(value)
        else value.isoformat()
    )


def _parse_option(text: str, parameter: inspect.Parameter) -> Any:
    target_type = _unwrap_optional(parameter.annotation)
    try:
        return _convert_to_type(
            text if target_type in (str, date, datetime) else json.loads(text),
            target_type,
            parameter.default,
        )
    except (KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {text!r}: {error!r}") from error


def _convert_to_type(value: Any, target_type: Any, default: Any = None) -> Any:
    """Convert decoded JSON to the annotated type. Omitted dataclass fields take their values from ``default``."""
    target_type = _unwrap_optional(target_type)
    if value is None:
        return None
    if target_type in (date, datetime):
        return target_type.fromisoformat(value)
    if get_origin(target_type) is Sequence and isinstance(value, list):
        return tuple(
            _convert_to_type(element, get_args(target_type)[0]) for element in value
        )
    if get_origin(target_type) is Mapping and isinstance(value, dict):
        return {
            key: _convert_to_type(element, get_args(target_type)[1])
            for key, element in value.items()
        }
    if dataclasses.is_dataclass(target_type) and isinstance(value, dict):
        field_types = get_type_hints(target_type)
        overrides = {
            name: _convert_to_type(
                field, field_types[name], getattr(default, name, None)
            )
            for name, field in value.items()
        }
        return (
            dataclasses.replace(default, **overrides)
            if isinstance(default, target_type)
            else target_type(**overrides)
        )
    if type(value) is target_type or (target_type is float and type(value) is int):
        return target_type(value)
    raise TypeError(f"expected {target_type}")


def _unwrap_optional(annotation: Any) -> Any:
    if isinstance(annotation, UnionType):
        return next(member for member in get_args(annotation) if member is not NoneType)
    return annotation
