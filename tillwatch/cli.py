"""Command-line interface. See `python -m tillwatch --help`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch.catalog import discover_jobs
from tillwatch.errors import CheckFailed
from tillwatch.functions.clock import utc_now
from tillwatch.ingest.files import read_page_files
from tillwatch.models.listings import sort_for_display
from tillwatch.models.marts import MARTS
from tillwatch.monitoring.efficiency import score_task_runs
from tillwatch.plans.refresh import refresh
from tillwatch.plans.shop import Shop
from tillwatch.plans.stages import register_views
from tillwatch.quality.constraints import Constraint, parse_constraints
from tillwatch.quality.gate_journal import GateRunLog
from tillwatch.reports.stored import REPORTS, build_report_from_store
from tillwatch.session import build_session
from tillwatch.settings import ALERTING_SETTINGS, Settings
from tillwatch.sources.descriptions import Descriptions
from tillwatch.sources.folders import Folder
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import literal_table, table_path
from tillwatch.streaming.jobs import STREAMS

logger = logging.getLogger("tillwatch")

# Maps each option of the `run` command to the job parameter it sets.
_JOB_OPTIONS = {
    "output": "output_dir",
    "settings": "settings",
    "tests": "extra_tests",
    "descriptions": "descriptions",
    "run_time": "run_time",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if a data check failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(args)
    except CheckFailed as error:
        logger.error("%s", error)
        return 1
    return 0


def _list_jobs(args: Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def _import_pages(args: Namespace) -> None:
    spark = _get_session(args)
    read_page_files(spark, args.pages).write.parquet(
        table_path(args.input, "api_responses")
    )
    if args.no_checkouts:
        literal_table(spark, [], SCHEMAS["checkouts"]).write.parquet(
            table_path(args.input, "checkouts")
        )


def _refresh(args: Namespace) -> None:
    settings = _load_settings(args, Settings())
    result = refresh(
        _get_session(args),
        args.input,
        args.output,
        settings,
        from_documents=args.from_documents,
        incremental=args.incremental,
        extra_tests=_load_extra_tests(args),
        stop_after=args.stop_after,
    )
    task_scores = score_task_runs(result.journal.task_runs(), settings.targets).orderBy(
        "log_id"
    )
    task_scores.select(
        "task_id", "records_processed", "processing_rate_per_minute", "sla_compliance"
    ).show(100)
    result.raise_if_failed()
    if args.database and result.succeeded:
        result.store.publish_views(args.database, _load_descriptions(args))


def _run_job(args: Namespace) -> None:
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    for flag, parameter in _JOB_OPTIONS.items():
        if getattr(args, flag) and parameter not in parameters:
            raise SystemExit(f"{args.job} has no use for --{flag.replace('_', '-')}")
    settings = _load_settings(
        args, parameters["settings"].default if "settings" in parameters else Settings()
    )
    available_kwargs = {
        "output_dir": args.output,
        "settings": settings,
        "extra_tests": _load_extra_tests(args),
        "descriptions": _load_descriptions(args),
        "run_time": args.run_time or utc_now(),
        "strict": True,
    }
    job_kwargs = {
        name: value for name, value in available_kwargs.items() if name in parameters
    }
    result_df = job(_get_session(args), args.input, **job_kwargs)
    _save_or_show(
        sort_for_display(args.job, result_df) if args.job in MARTS else result_df, args
    )


def _run_stream(args: Namespace) -> None:
    spark = _get_session(args)
    shop = Shop(spark, args.input, _load_settings(args, Settings()))
    job = STREAMS[args.stream].under(Folder(spark, args.output), shop)
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else {}
    job.start(job.landed(Folder(spark, args.landing)), **trigger).awaitTermination()
    if (result_df := job.result()) is not None:
        _save_or_show(result_df, args)


def _show_report(args: Namespace) -> None:
    _save_or_show(
        build_report_from_store(
            _open_store(args),
            args.report,
            _load_settings(args, ALERTING_SETTINGS).cutoffs,
        ),
        args,
    )


def _show_mart(args: Namespace) -> None:
    _save_or_show(sort_for_display(args.mart, _open_store(args).read(args.mart)), args)


def _show_gate_history(args: Namespace) -> None:
    runs = GateRunLog(_open_store(args)).read(_load_settings(args, Settings()).targets)
    _save_or_show(runs.orderBy("log_id", ascending=False), args)


def _run_sql(args: Namespace) -> None:
    register_views(_open_store(args))
    _save_or_show(_get_session(args).sql(args.query), args)


def _list_superseded(args: Namespace) -> None:
    for path in _open_store(args).superseded():
        print(path)


def _open_store(args: Namespace) -> TableStore:
    return TableStore.at(_get_session(args), args.output)


def _get_session(args: Namespace) -> SparkSession:
    config = dict(setting.split("=", 1) for setting in args.conf)
    return SparkSession.getActiveSession() or build_session(args.master, config)


def _load_settings(args: Namespace, defaults: Settings) -> Settings:
    return (
        defaults.with_toml(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else defaults
    )


def _load_extra_tests(args: Namespace) -> list[Constraint]:
    return (
        parse_constraints(args.tests.read_text(encoding="utf-8")) if args.tests else []
    )


def _load_descriptions(args: Namespace) -> Descriptions:
    return Descriptions(
        args.descriptions.read_text(encoding="utf-8") if args.descriptions else ""
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.format(args.format).option("header", True).save(args.save)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    settings_parser = ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--settings",
        type=Path,
        help="TOML file that overrides masking, weights, cutoffs or limits",
    )
    tests_parser = ArgumentParser(add_help=False)
    tests_parser.add_argument(
        "--tests", type=Path, help="TOML file with further declared tests"
    )
    tests_parser.add_argument(
        "--descriptions",
        type=Path,
        help="TOML file with further table and column descriptions",
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        help="write all rows to this new folder instead of showing the first ones",
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=25, help="how many rows to show"
    )

    parser = ArgumentParser(
        prog="tillwatch", description="Customer value and fraud-risk analytics."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs, "list the jobs")

    import_parser = add_command(
        "import-pages", _import_pages, "turn saved JSON pages into a new response table"
    )
    import_parser.add_argument(
        "pages", help="folder with users/*.json and carts/*.json"
    )
    import_parser.add_argument("input", help="folder of the input tables")
    import_parser.add_argument(
        "--no-checkouts",
        action="store_true",
        help="the shop keeps no checkout log; add an empty one",
    )

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "refresh all tables, or resume a stopped refresh",
        settings_parser,
        tests_parser,
    )
    refresh_parser.add_argument("input", help="folder of the input tables")
    refresh_parser.add_argument("output", help="folder of the refreshed tables")
    refresh_parser.add_argument(
        "--from-documents",
        action="store_true",
        help="start from api_users and api_carts",
    )
    refresh_parser.add_argument(
        "--incremental",
        action="store_true",
        help="merge the input into the stored raw tables",
    )
    refresh_parser.add_argument(
        "--stop-after", metavar="STAGE", help="pause after this stage"
    )
    refresh_parser.add_argument(
        "--database",
        help="once every test has passed, point this database's views at the tables",
    )

    run_parser = add_command(
        "run",
        _run_job,
        "run one job on the input tables",
        settings_parser,
        tests_parser,
        output_parser,
    )
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument("input", help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job maintains"
    )
    run_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time to stamp on merges and alerts (now)",
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "run a streaming job on Parquet files as they land",
        settings_parser,
        output_parser,
    )
    stream_parser.add_argument(
        "stream", choices=STREAMS, metavar="stream", help=", ".join(STREAMS)
    )
    stream_parser.add_argument(
        "input", help="folder of the input tables that the job looks customers up in"
    )
    stream_parser.add_argument("landing", help="folder in which the files land")
    stream_parser.add_argument(
        "output", help="folder under which the job keeps its checkpoint and tables"
    )
    stream_parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running instead of stopping when caught up",
    )

    report_parser = add_command(
        "report",
        _show_report,
        "show a report from the refreshed marts",
        settings_parser,
        output_parser,
    )
    report_parser.add_argument(
        "report", choices=REPORTS, metavar="report", help=", ".join(REPORTS)
    )
    report_parser.add_argument("output", help="folder of the refreshed tables")

    mart_parser = add_command(
        "mart",
        _show_mart,
        "show a refreshed mart, most important rows first",
        output_parser,
    )
    mart_parser.add_argument("mart", choices=MARTS)
    mart_parser.add_argument("output", help="folder of the refreshed tables")

    history_parser = add_command(
        "gate-history",
        _show_gate_history,
        "show the gate's verdict and time in each run",
        settings_parser,
        output_parser,
    )
    history_parser.add_argument("output", help="folder of the refreshed tables")

    sql_parser = add_command(
        "sql", _run_sql, "query the refreshed tables with Spark SQL", output_parser
    )
    sql_parser.add_argument("output", help="folder of the refreshed tables")
    sql_parser.add_argument("query")

    superseded_parser = add_command(
        "superseded",
        _list_superseded,
        "list the folders of replaced tables, which may be removed",
    )
    superseded_parser.add_argument("output", help="folder of the refreshed tables")
    return parser
