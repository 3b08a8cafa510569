"""Command-line interface: ``python -m tillcast <job> --data <folder>``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

import tillcast
from tillcast import plans, streaming
from tillcast.errors import SettingsError, TillcastError
from tillcast.session import build_session
from tillcast.sources.published import publish

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return discover_jobs(modules)


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Job]:
    """Find the public functions in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _apply_overrides(
    current: Mapping[str, object], overrides: Mapping[str, object], key_path: str
) -> dict[str, object]:
    """Apply overrides recursively. For a dataclass, a TOML table overrides only the fields it specifies."""
    result = dict(current)
    for name, value in overrides.items():
        if name not in current:
            raise SettingsError(
                f"{key_path} has no setting '{name}'. It has: {', '.join(current) or 'none'}."
            )
        is_table = is_dataclass(current[name]) or isinstance(current[name], Mapping)
        if is_table != isinstance(value, dict):
            raise SettingsError(
                f"{key_path}.{name} must be {'a table' if is_table else 'one value'}."
            )
        if is_dataclass(current[name]):
            field_values = {
                field.name: getattr(current[name], field.name)
                for field in fields(current[name])
            }
            value = replace(
                current[name],
                **_apply_overrides(field_values, value, f"{key_path}.{name}"),
            )
        result[name] = tuple(value) if isinstance(value, list) else value
    return result


def resolve_job_arguments(job: Job, toml_overrides: Sequence[str]) -> dict[str, object]:
    """Build a job's keyword arguments by applying each TOML string to its defaults, in order."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    job_kwargs = {parameter.name: parameter.default for parameter in parameters}
    for toml_text in toml_overrides:
        try:
            job_kwargs = _apply_overrides(
                job_kwargs, tomllib.loads(toml_text), job.__name__
            )
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(
                f"Settings must be TOML, with text in quotes: {error}"
            ) from error
    if missing := [
        name for name, value in job_kwargs.items() if value is inspect.Parameter.empty
    ]:
        raise SettingsError(f"{job.__name__} needs a value for: {', '.join(missing)}.")
    return job_kwargs


def _build_parser(
    jobs_by_name: Mapping[str, Job], package: ModuleType
) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in sorted(jobs_by_name.items())
    )
    parser = argparse.ArgumentParser(
        prog=package.__name__,
        description=package.__doc__.splitlines()[0],
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument("--out", help="the folder to publish results in")
    parser.add_argument(
        "--settings", type=Path, help="a TOML file with the job's keyword arguments"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one line of such a file",
    )
    parser.add_argument(
        "--master", help="a Spark master such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one forecasting job and return the exit code."""
    return run_job(jobs(), tillcast, argv)


def run_job(
    jobs_by_name: Mapping[str, Job],
    package: ModuleType,
    argv: Sequence[str] | None = None,
) -> int:
    """Run the job selected by ``argv``, show the first rows of its result and return the exit code."""
    args = _build_parser(jobs_by_name, package).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        file_overrides = (
            [args.settings.read_text(encoding="utf-8")] if args.settings else []
        )
        job_kwargs = resolve_job_arguments(
            jobs_by_name[args.job], [*file_overrides, *args.set]
        )
        accepts_out_dir = "out_dir" in job_kwargs
        if args.out and accepts_out_dir:
            job_kwargs["out_dir"] = args.out
        spark = build_session(
            args.master, dict(setting.partition("=")[::2] for setting in args.conf)
        )
        result_df = jobs_by_name[args.job](spark, args.data, **job_kwargs)
        if args.out and not accepts_out_dir:
            result_df = publish(result_df, args.out)
        result_df.show(truncate=False)
    except TillcastError as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 1
    return 0
