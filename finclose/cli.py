"""Command-line interface: ``python -m finclose JOB INPUT_DIR [options]``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from finclose.catalogue import Job, all_jobs
from finclose.functions.periods import DateRange
from finclose.plans.deliveries import close_deliveries
from finclose.session import build_session
from finclose.sources.workspace import save_table


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="finclose", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name, help="a path to read from")
            else:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
                )
        subparser.add_argument(
            "--save-result",
            metavar="DIR",
            help=f"write the result to DIR/{name}_result",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N rows of the result",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line. ``jobs`` defaults to the accounting jobs."""
    parser = build_parser(
        jobs or all_jobs() | {close_deliveries.__name__: close_deliveries}
    )
    options = vars(parser.parse_args(argv))
    job, result_dir, rows_to_show = (
        options.pop(name) for name in ("job", "save_result", "show")
    )
    result = job(build_session(f"finclose {job.__name__}"), **options)
    if result_dir:
        result = save_table(result, result_dir, f"{job.__name__}_result")
    if rows_to_show:
        result.show(rows_to_show, truncate=40)


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    default = param.default
    if param.name == "output_dir":
        return {"required": True, "help": "the folder for the job's tables"}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, DateRange):
        return {
            "type": DateRange.parse,
            "default": default,
            "help": "a year, or FIRST..LAST; default: all rows",
        }
    if isinstance(default, tuple):
        parse = int if param.annotation == Sequence[int] else str
        return {
            "nargs": "+",
            "type": parse,
            "default": default,
            "help": f"default: {' '.join(default) or 'all'}",
        }
    parse = date.fromisoformat if isinstance(default, date) else type(default)
    return {"type": parse, "default": default, "help": "default: %(default)s"}
