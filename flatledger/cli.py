"""Command-line interface: `python -m flatledger <job> --source <folder> [--output <folder>] [options]`.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
import json
from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from flatledger.plans import (
    archive,
    changes,
    crawl,
    duplicates,
    exchange,
    learning,
    lifecycle,
    market,
    monitoring,
    quality,
    repair,
    reports,
    revisions,
    web_pages,
    weekly,
)
from flatledger.portal import Portal
from flatledger.session import build_session, local_settings
from flatledger.sources.files import write_table
from flatledger.streaming import captures, fetcher, snapshots

_JOB_MODULES = [
    weekly,
    revisions,
    archive,
    crawl,
    changes,
    reports,
    exchange,
    monitoring,
    repair,
    quality,
    lifecycle,
    market,
    duplicates,
    learning,
    web_pages,
    captures,
    snapshots,
    fetcher,
]

# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date | None: {"type": date.fromisoformat, "metavar": "DATE"},
    list[date] | None: {"type": date.fromisoformat, "nargs": "+", "metavar": "DATE"},
    dict[str, str] | None: {"type": json.loads, "metavar": "JSON"},
    Portal: {"type": lambda text: Portal(**json.loads(text)), "metavar": "JSON"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name. A job is a public function whose only required parameters are `spark` and `source`."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "source",
                ]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flatledger", description="Track flat adverts over time on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for what the job stores; without it a few rows are shown",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, with settings for that",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                flag = "--" + parameter.name.replace("_", "-")
                kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run a single job. If the job does not write its own output, write its result to `<output>/<job>`."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    cores = options.pop("local")
    output = options["output"]
    job = discover_jobs()[name]
    job_writes_output = "output" in inspect.signature(job).parameters
    if not job_writes_output:
        del options["output"]

    result = job(
        build_session(f"flatledger {name}", local_settings(cores) if cores else None),
        **options,
    )
    if not output:
        result.show(truncate=60)
    elif not job_writes_output:
        write_table(result, f"{output}/{name}")
