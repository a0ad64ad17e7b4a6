"""`python -m tillwatch.llm JOB DATA_DIR`: run a text processing job."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillwatch.llm import jobs
from tillwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print or save its result."""
    parser = ArgumentParser(prog="tillwatch.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            job_parser = subparsers.add_parser(name, help=job.__doc__)
            job_parser.add_argument(
                "data_dir", help="folder that holds the tables as <name>.parquet"
            )
            job_parser.add_argument(
                "--save", metavar="PATH", help="new Parquet folder for the result"
            )
            job_parser.add_argument(
                "--master", help="Spark master; leave it out under spark-submit"
            )
            job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(build_session(options.master), options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
