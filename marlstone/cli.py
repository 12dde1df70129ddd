"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from marlstone.catalog import get_all_jobs, summary
from marlstone.session import build_session


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marlstone", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs()).items()):
        subparser = subparsers.add_parser(
            name, help=summary(job).replace("%", "%%"), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result",
            help="write the job's rows to this new Parquet folder instead of showing some",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_string = parameter.annotation in (str, str | None)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_string else json.loads,
                metavar="PATH" if is_string else "JSON",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=None if is_string else "default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("marlstone").setLevel(logging.INFO)
    result_df = job(build_session(job.__name__), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
