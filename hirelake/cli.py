"""Command-line interface for running jobs. Options come from each job's parameters and help from its docstring."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from hirelake.jobs import discover_jobs, get_job_options
from hirelake.session import build_session
from hirelake.sources.storage import Folder
from hirelake.streaming.runner import Pace


def _parse_optional_int(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)


_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "float": {"type": float},
    "int": {"type": int},
    "int | None": {"type": _parse_optional_int},
    "str": {},
    "str | None": {},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
}

# Writer options that preserve values exactly in each output format.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}

_OUTPUT_HELP = "where the changes go: LOCATION itself, or a new folder for a branch; without it this is a trial run"


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    if option.annotation == "Pace":
        subparser.add_argument(
            "--every",
            help="keep running and look for new files at this interval, such as '1 minute'",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="the most files in one micro-batch"
        )
    elif option.default is option.empty:
        subparser.add_argument(
            flag, required=True, **_ARGPARSE_KWARGS_BY_TYPE[option.annotation]
        )
    else:
        help_text = _OUTPUT_HELP if option.name == "output" else "default: %(default)s"
        subparser.add_argument(
            flag,
            default=option.default,
            help=help_text,
            **_ARGPARSE_KWARGS_BY_TYPE[option.annotation],
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hirelake", description="Hiring analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "location", metavar="LOCATION", help="the folder that holds the tables"
        )
        for option in get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=_FORMAT_OPTIONS, help="of --save"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print or save its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, location, path, file_format, n_rows = (
        options.pop(key) for key in ("job", "location", "save", "format", "show")
    )
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))

    spark = build_session()
    # Missing tables are read as empty, so a mistyped location would otherwise produce an empty report.
    if options.get("output") != location and not Folder(spark, location).exists():
        parser.error(f"there is no folder {location}")
    result = job(spark, location, **options)
    if path:
        result.write.save(path, file_format, **_FORMAT_OPTIONS[file_format])
    else:
        result.show(n_rows, truncate=60)
    if "output" in options and options["output"] is None:
        print(f"This was a trial run. To keep its changes, add: --output {location}")
