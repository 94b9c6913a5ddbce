"""Run a job from the command line: ``idlewatch <job> <source> [options]``."""

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from idlewatch import plans
from idlewatch.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return the jobs from all modules in ``idlewatch.plans``, sorted by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= discover_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def discover_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    n_rows = options.pop("show")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(n_rows, truncate=False)


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="idlewatch", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder of Parquet tables or of CSV logs")
        subparser.add_argument(
            "--result", help="new folder in which to save the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if none is given"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": ast.literal_eval, "nargs": "+"}
    else:
        kwargs = {"type": ast.literal_eval if isinstance(default, int | float) else str}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)
