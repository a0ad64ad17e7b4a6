"""The `tillwatch` CLI: run a job on stored tables, or run and inspect the streaming monitor."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import catalog
from tillwatch.session import build_session
from tillwatch.streaming import monitor
from tillwatch.streaming.monitor import MonitorConfig
from tillwatch.streaming.progress import logged_progress

# Optional job parameters, mapped to their type converter and help text.
_JOB_OPTIONS = {
    "output_dir": (
        str,
        "folder for the tables, models and checkpoints that the job stores",
    ),
    "as_of": (
        datetime.fromisoformat,
        "moment for which a panel is drawn; UTC without a zone",
    ),
    "cutoff": (
        datetime.fromisoformat,
        "end of the history to learn from, or to expire",
    ),
    "seed": (int, "seed of a random draw"),
    "segments": (int, "least number of parts in which messages are replayed"),
    "reuse": (
        json.loads,
        "true to use the stored model or filter, false to build a new version",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(_options: Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.jobs(area).items():
            print(f"  {name:<32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    job = catalog.jobs()[options.job]
    job_kwargs = {
        name: vars(options)[name]
        for name in _JOB_OPTIONS
        if vars(options)[name] is not None
    }
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"{options.job} does not take {', '.join(map(_flag, unsupported))}"
        )
    result_df = job(_create_session(options), options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show(result_df, options)


def _run_monitor(options: Namespace) -> None:
    config = _load_config(options)
    spark = _create_session(options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    with logged_progress(spark):
        monitor.run_monitor(spark, config, options.drain)


def _recover(options: Namespace) -> None:
    monitor.recover(_create_session(options), _load_config(options))


def _show_ledger(options: Namespace) -> None:
    ledger_df = monitor.ledger(
        monitor.count_output_rows(_create_session(options), _load_config(options))
    )
    _show(ledger_df.orderBy("window_start", "route", ascending=False), options)


def _show_dashboard(options: Namespace) -> None:
    as_of = options.as_of or datetime.now(timezone.utc)
    for title, panel_df in monitor.read_dashboard_panels(
        _create_session(options), _load_config(options), as_of
    ).items():
        print(title)
        _show(panel_df, options)


def _build_parser() -> ArgumentParser:
    spark_parent = ArgumentParser(add_help=False)
    spark_parent.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    spark_parent.add_argument(
        "--conf", action="append", default=[], metavar="NAME=VALUE"
    )
    monitor_parent = ArgumentParser(add_help=False, parents=[spark_parent])
    monitor_parent.add_argument(
        "config", type=Path, help="JSON file that describes the monitor"
    )
    display_parent = ArgumentParser(add_help=False)
    display_parent.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    parser = ArgumentParser(
        prog="tillwatch", description="Payment monitoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    jobs_parser = subparsers.add_parser(
        "jobs", help="list the jobs and what each is for"
    )
    jobs_parser.set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parent, display_parent], help="run a job on tables"
    )
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    for name, (converter, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(_flag(name), type=converter, help=help_text)
    run_parser.set_defaults(command=_run_job)

    monitor_parser = subparsers.add_parser(
        "monitor", parents=[monitor_parent], help="run the live monitor"
    )
    monitor_parser.add_argument(
        "--drain", action="store_true", help="end once the source is worked off"
    )
    monitor_parser.set_defaults(command=_run_monitor)

    recover_parser = subparsers.add_parser(
        "recover", parents=[monitor_parent], help="add late payments, recount"
    )
    recover_parser.set_defaults(command=_recover)

    report_parents = [monitor_parent, display_parent]
    ledger_parser = subparsers.add_parser(
        "ledger", parents=report_parents, help="compare stored and logged rows"
    )
    ledger_parser.set_defaults(command=_show_ledger)

    dashboard_parser = subparsers.add_parser(
        "dashboard", parents=report_parents, help="print the four panels"
    )
    dashboard_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="by default, now"
    )
    dashboard_parser.set_defaults(command=_show_dashboard)
    return parser


def _create_session(options: Namespace) -> SparkSession:
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _load_config(options: Namespace) -> MonitorConfig:
    return MonitorConfig.from_dict(
        json.loads(options.config.read_text(encoding="utf-8"))
    )


def _show(df: DataFrame, options: Namespace) -> None:
    df.show(options.rows, truncate=False)


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
