"""Run a predefined corpus job: ``python -m meterflow.llm <job> <data_dir> --output <folder>``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from meterflow.llm import queries
from meterflow.session import build_session
from meterflow.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="meterflow.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name, help=job.__doc__.replace("%", "%%")
            )
            job_parser.set_defaults(job=job)
            job_parser.add_argument("data_dir", help="folder of the corpus tables")
            job_parser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
