"""Command-line entry point: python -m lotbook COMMAND. On a cluster, pass this file to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotbook.jobs.exports import export_from_database
from lotbook.jobs.load import sheet_load_and_export
from lotbook.plans.views.catalog import apply_view_order
from lotbook.plans.views.in_database import monthly_return_sql
from lotbook.plans.views.published import TABLE_NAME, register_published_views
from lotbook.registry import named_jobs
from lotbook.session import build_session
from lotbook.sources.csv_files import write_sorted_csv
from lotbook.sources.database import PASSWORD_VARIABLE, Database
from lotbook.sources.datasets import overwrite_parquet, read_sectors, stream_table
from lotbook.streaming.monitors import EditLateness, ReviewDeadlines, StopBreachAlerts
from lotbook.streaming.sheets import SheetLoad
from lotbook.streaming.trades import AccountWinRate, MonthlyReturn, TradeUpserts

MAX_DISPLAY_ROWS = 60

# Streaming job name -> (job class, source table).
STREAMS = {
    "sheet_load": (SheetLoad, "sheet_pulls"),
    "trade_upserts": (TradeUpserts, "trade_edits"),
    "monthly_return": (MonthlyReturn, "trade_edits"),
    "account_win_rate": (AccountWinRate, "trades"),
    "stop_breach_alerts": (StopBreachAlerts, "trade_edits"),
    "review_deadlines": (ReviewDeadlines, "trade_edits"),
    "edit_lateness": (EditLateness, "trade_edits"),
}


def _add_jdbc_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--jdbc-url",
        required=required,
        help=f"the password is read from {PASSWORD_VARIABLE}",
    )
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-driver", metavar="CLASS")
    parser.add_argument(
        "--jdbc-property", action="append", default=[], metavar="NAME=VALUE"
    )


def _build_database(options: argparse.Namespace) -> Database:
    return Database.with_login(
        options.jdbc_url, options.jdbc_user, options.jdbc_driver, options.jdbc_property
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotbook", description="Load, check and analyse stock-trade logs."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs that 'run' offers")

    load = subparsers.add_parser(
        "load", help="load each sheet's newest response and export the dashboard files"
    )
    load.add_argument("pulls", help="Parquet table of stored responses")
    load.add_argument(
        "output", help="folder for the trade table, the report and the CSV exports"
    )
    load.add_argument(
        "--catalog-database",
        help="also put the views into this database of Spark's catalog",
    )
    _add_jdbc_arguments(load, required=False)
    load.add_argument(
        "--jdbc-table", default=TABLE_NAME, help="the database table to reload as well"
    )
    load.add_argument(
        "--jdbc-view",
        default="monthly_return",
        help="the name of the monthly return in that database",
    )
    load.set_defaults(handle=_handle_load)

    sql = subparsers.add_parser("sql", help="query the views that a load has published")
    sql.add_argument("published", help="the load's output folder")
    sql.add_argument("query")
    sql.set_defaults(handle=_handle_sql)

    export = subparsers.add_parser(
        "export", help="export tables or views of a database as sorted CSV"
    )
    export.add_argument(
        "output", help="each export goes to a folder of its name below this one"
    )
    export.add_argument("names", nargs="+", metavar="name")
    _add_jdbc_arguments(export, required=True)
    export.add_argument(
        "--split-by", help="a whole-number column by which to fetch in parallel"
    )
    export.set_defaults(handle=_handle_export)

    run = subparsers.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", choices=named_jobs(), metavar="job")
    run.add_argument("data", help="folder with the input tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--output", help="folder for the result; without it, the first rows are shown"
    )
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.set_defaults(handle=_handle_run)

    stream = subparsers.add_parser(
        "stream", help="keep a stored table current from arriving files"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("data", help="folder with the input tables")
    stream.add_argument(
        "output",
        help="folder for the job's tables and checkpoint; name it again to resume",
    )
    stream.add_argument(
        "--every",
        help="such as '1 minute'; without it, the job ends once it has caught up",
    )
    stream.set_defaults(handle=_handle_stream)
    return parser


def _handle_load(spark: SparkSession, options: argparse.Namespace) -> None:
    database = _build_database(options) if options.jdbc_url else None
    sheet_load_and_export(
        spark, options.pulls, options.output, database, options.jdbc_table
    )
    if database and not database.exists(spark, options.jdbc_view):
        database.replace_view(
            spark, options.jdbc_view, monthly_return_sql(options.jdbc_table)
        )
    if options.catalog_database:
        register_published_views(spark, options.output, options.catalog_database)


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_published_views(spark, options.published)
    spark.sql(options.query).show(MAX_DISPLAY_ROWS, truncate=40)


def _handle_export(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in options.names:
        export_from_database(
            spark, _build_database(options), name, options.output, options.split_by
        )


def _handle_list() -> None:
    for job, job_fn in named_jobs().items():
        print(
            job,
            *(
                f"{name}={'' if default is None else default}"
                for name, default in _get_job_parameters(job).items()
            ),
        )
        print("   ", inspect.getdoc(job_fn).splitlines()[0])


def _get_job_parameters(job: str) -> dict:
    """Return a job's parameters and their defaults, excluding the session and data directory."""
    return {
        param.name: param.default
        for param in list(inspect.signature(named_jobs()[job]).parameters.values())[2:]
    }


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    defaults = _get_job_parameters(options.job)
    parameters = {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise SystemExit(
                f"{options.job} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}."
            )
        parameters[name] = (
            raw_value if defaults[name] is None else type(defaults[name])(raw_value)
        )
    result_df = named_jobs()[options.job](spark, options.data, **parameters)
    if not options.output:
        apply_view_order(options.job, result_df).show(MAX_DISPLAY_ROWS, truncate=40)
    elif options.format == "csv":
        write_sorted_csv(result_df, options.output)
    else:
        overwrite_parquet(result_df, options.output)


def _handle_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class, source_table = STREAMS[options.job]
    lookups = (
        [read_sectors(spark, options.data)] if job_class is StopBreachAlerts else []
    )
    job = job_class(spark, options.output, *lookups)
    job.start(
        stream_table(spark, options.data, source_table), options.every
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _handle_list()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotbook").setLevel(logging.INFO)
    options.handle(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


if __name__ == "__main__":
    main()
