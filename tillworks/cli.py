"""Run the shop's jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.names import Selectors
from tillworks.plans.catalog import deploy, listing
from tillworks.plans.catalog import queries as catalog_queries
from tillworks.plans.learning import queries as learning_queries
from tillworks.plans.logs import queries as log_queries
from tillworks.plans.runs import monitor, outcomes
from tillworks.plans.runs import queries as run_queries
from tillworks.plans.sales import queries as sales_queries
from tillworks.plans.sales import report
from tillworks.session import build_session
from tillworks.sources import filesystem
from tillworks.sources.sinks import table_sink
from tillworks.sources.tables import (
    read_table,
    read_tables,
    read_table_all_columns,
    stream_table,
)
from tillworks.streaming import queries as stream_queries
from tillworks.streaming.jobs import DEFAULT_INTERVAL, DEFAULT_ALLOWED_LATENESS
from tillworks.streaming.logs import LogFollower

log = logging.getLogger("tillworks")

EXIT_BAD_INPUT = 2
DRAIN_HELP = "for the last run of a stream: also write the rows that have not settled"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the ``queries`` modules, by name. Each takes a session and a data folder."""
    modules = (
        sales_queries,
        catalog_queries,
        run_queries,
        log_queries,
        stream_queries,
        learning_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the threshold report and its run log from delivered files."""
    folders = report.ReportFolders(
        args.reports,
        args.logs,
        args.quarantine or filesystem.join(args.logs, "quarantine"),
    )
    inputs = args.params, args.customers, args.sales
    report.run_report_from_files(
        spark, *inputs, folders, args.infer_schema, args.single_file
    )
    log.info("The report is in %s", args.reports)


def _deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a folder of specs into the catalog, and write the hand-over mapping."""
    jobs = deploy.deploy(
        read_table(spark, args.data, "listing_pages"),
        args.specs,
        args.mapping,
        args.out,
        args.strict,
    )
    jobs.groupBy("action").count().show()


def _list(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview the job listing and select jobs by name."""
    selection = listing.list_and_select(
        read_table_all_columns(spark, args.data, "listing_pages"),
        args.out,
        Selectors(
            args.name, args.contains, args.regex, args.in_list, not args.match_case
        ),
        spec_dir=args.specs,
        repo_only=args.repo_only,
        write_full_mapping=args.write_full_mapping,
        write_mapping=args.write_mapping,
        mapping_path=args.mapping,
        n_preview=args.preview,
    )
    selection.preview.show(args.preview, truncate=False)
    selection.jobs.show(args.preview, truncate=False)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> int:
    """Follow handed-over jobs to their outcomes. Exits with 1 if any run failed or timed out."""
    tables = read_tables(spark, args.data, "run_launches", "run_polls", "run_outputs")
    result = monitor.monitor(
        *tables, args.out, args.mappings, args.job_id, args.timeout, args.log_base
    )
    result.outcomes.groupBy("outcome").count().show()
    return result.exit_code


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deploy the specs, then report the latest run of each deployed job."""
    run_queries.deploy_then_monitor(
        spark, args.data, args.out, args.skip_deploy
    ).groupBy("outcome").count().show()


def _tail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the log chunks into the line table OUT/lines. A later call with the same OUT resumes."""
    follower = LogFollower(spark, args.out, timedelta(seconds=args.settle))
    chunks = stream_table(
        spark, args.data, "log_chunks", stream_queries.FILES_PER_BATCH
    )
    running = follower.follow(chunks, interval=args.interval)
    try:
        running.awaitTermination(args.seconds)
    finally:
        running.stop()
    log.info(
        "The logs have %d lines", follower.resume(chunks, drain=args.drain).count()
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any named query, store its rows in OUT/result and show the first of them."""
    query = discover_queries()[args.name]
    offered = {"out_dir": args.out, "drain": args.drain}
    options = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(query).parameters
    }
    table_sink(
        query(spark, args.data, **options), filesystem.join(args.out, "result")
    ).show()


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job. Its name and help come from the function that runs it."""
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, reads_tables: bool = True, **options
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **options,
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="override a Spark setting",
        )
        if reads_tables:
            sub.add_argument(
                "--data", required=True, help="folder that holds the tables"
            )
            sub.add_argument(
                "--out", required=True, help="folder for results and stored state"
            )
        return sub

    sub = command(_report, reads_tables=False)
    sub.add_argument(
        "--params", required=True, help="YAML file, or a folder with base.yaml"
    )
    sub.add_argument("--customers", required=True, help="CSV file or folder")
    sub.add_argument("--sales", required=True, help="JSON file or folder")
    sub.add_argument("--reports", required=True, help="folder for the report")
    sub.add_argument("--logs", required=True, help="folder for run.log")
    sub.add_argument(
        "--quarantine", help="table for unusable input (default: LOGS/quarantine)"
    )
    sub.add_argument(
        "--infer-schema",
        action="store_true",
        help="infer types and pass extra fields through",
    )
    sub.add_argument(
        "--single-file",
        action="store_true",
        help="write one part, in the order of the input",
    )

    sub = command(_deploy)
    sub.add_argument("--specs", required=True, help="folder of job specs")
    sub.add_argument(
        "--mapping",
        required=True,
        help="folder, or .json file, for the name-to-id mapping",
    )
    sub.add_argument("--strict", action="store_true", help="fail on a corrupt spec")

    sub = command(_list)
    sub.add_argument("--name", default="", help="select this whole name")
    sub.add_argument("--contains", default="", help="select names with this text")
    sub.add_argument(
        "--regex", default="", help="select names in which this pattern is found"
    )
    sub.add_argument(
        "--in-list", default="", help="select the names of this comma list"
    )
    sub.add_argument("--match-case", action="store_true")
    sub.add_argument(
        "--repo-only", action="store_true", help="keep only jobs with a spec in --specs"
    )
    sub.add_argument("--specs", help="folder of job specs")
    sub.add_argument(
        "--write-full-mapping",
        action="store_true",
        help="write all jobs to OUT/full_mapping",
    )
    sub.add_argument(
        "--write-mapping",
        action="store_true",
        help="replace the hand-over with the selection",
    )
    sub.add_argument("--mapping", help="path of the hand-over (default: OUT/mapping)")
    sub.add_argument(
        "--preview",
        type=int,
        default=listing.DEFAULT_PREVIEW_SIZE,
        help="entries to show",
    )

    sub = command(_monitor)
    jobs = sub.add_mutually_exclusive_group(required=True)
    jobs.add_argument("--mappings", help="mapping file or folder")
    jobs.add_argument("--job-id", type=int)
    sub.add_argument(
        "--timeout",
        type=float,
        default=outcomes.DEFAULT_TIMEOUT_S,
        help="seconds per run",
    )
    sub.add_argument(
        "--log-base",
        default=outcomes.DEFAULT_LOG_BASE,
        help="log folder of clusters that name none",
    )

    command(_release).add_argument(
        "--skip-deploy", action="store_true", help="restart at the second stage"
    )

    sub = command(_tail)
    sub.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between looks for new chunks"
    )
    sub.add_argument(
        "--settle",
        type=float,
        default=DEFAULT_ALLOWED_LATENESS.total_seconds(),
        help="seconds a chunk may lag",
    )
    sub.add_argument("--drain", action="store_true", help=DRAIN_HELP)
    sub.add_argument(
        "--seconds", type=int, help="how long to follow (default: until stopped)"
    )

    purposes = "\n".join(
        f"{name}: {query.__doc__}" for name, query in discover_queries().items()
    )
    sub = command(
        _query, epilog=purposes, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    sub.add_argument("name", choices=discover_queries(), metavar="NAME")
    sub.add_argument("--drain", action="store_true", help=DRAIN_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0, 1 if a monitored run was bad, or 2 for unusable input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = dict(setting.split("=", 1) for setting in args.conf)
        return (
            args.run(
                SparkSession.getActiveSession() or build_session(settings=settings),
                args,
            )
            or 0
        )
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return EXIT_BAD_INPUT
