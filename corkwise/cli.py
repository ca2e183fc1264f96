"""Command-line interface: `python -m corkwise --help`."""

import inspect
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from corkwise.analysis.charts import PRICE_CAP, Segment
from corkwise.plans.chart_job import ChartWriteError, clean_export, write_chart_tables
from corkwise.plans.warehouse_job import (
    ReportSettings,
    load_and_report,
    load_warehouse,
    run_reports,
)
from corkwise.session import build_session
from corkwise.sources.exports import ExportLayoutError, watch_exports
from corkwise.sources.tables import read_table, stream_table, with_origin
from corkwise.sources.versioned import VersionedTable
from corkwise.streaming.current import CurrentVersions, WineryLeaders
from corkwise.streaming.ingest import ExportIngest, ReviewDeduplicator, WarehouseLoader
from corkwise.streaming.summaries import DailyLoadMonitor, ValueByCountry
from corkwise.warehouse.constraints import (
    BrokenConstraintError,
    check_constraints,
    enforce_constraints,
)
from corkwise.warehouse.database import ReviewDatabase, UnusableTargetError
from corkwise.warehouse.load import WarehouseStore
from corkwise.warehouse.model import flatten
from corkwise.warehouse.repair import repair

log = logging.getLogger("corkwise")

_QUERY_PACKAGES = ("plans", "warehouse", "analysis", "quality", "models", "streaming")
_STREAMING_JOBS = {
    "exports": ExportIngest,
    "deduplicate": ReviewDeduplicator,
    "warehouse": WarehouseLoader,
    "corrections": CurrentVersions,
    "leaders": WineryLeaders,
    "value": ValueByCountry,
    "monitor": DailyLoadMonitor,
}

_EXPECTED_ERRORS = (
    FileNotFoundError,
    BrokenConstraintError,
    ChartWriteError,
    ExportLayoutError,
    UnusableTargetError,
)

# Registers a subcommand, given its name and handler.
_AddCommand = Callable[[str, Callable[[Namespace], None]], ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the registered `queries` modules, keyed by name."""
    modules = [
        import_module(f"corkwise.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(options: Namespace) -> None:
    """Rebuild the warehouse from a folder of CSV exports."""
    spark = _create_session(options)
    load_warehouse(
        spark, options.exports, options.database, options.location, options.keep_others
    )


def _load_and_report(options: Namespace) -> None:
    """Rebuild the warehouse from a folder of CSV exports and run the seven reports."""
    spark = _create_session(options)
    settings = _report_settings(options)
    reports = load_and_report(
        spark, options.exports, options.database, options.location, settings
    )
    _write_or_show_all(reports, options.output)


def _report(options: Namespace) -> None:
    """Run the seven reports on a loaded warehouse."""
    _write_or_show_all(
        run_reports(_open_store(options).read(), _report_settings(options)),
        options.output,
    )


def _append(options: Namespace) -> None:
    """Add a delivery to a loaded warehouse, unless its label has been loaded before."""
    store = _open_store(options)
    if store.find(options.label):
        log.info("%s has been loaded already", options.label)
    else:
        feed_df = with_origin(read_table(store.spark, options.data_dir, "review_feed"))
        log.info("Appended %d reviews", store.append(feed_df, options.label).count())
    _publish(store, options.database)


def _compact(options: Namespace) -> None:
    """Rewrite a warehouse's many loads as one, and list the folders that it no longer needs."""
    store = _open_store(options)
    store.compact()
    _publish(store, options.database)
    print(*store.unused_paths(), sep="\n")


def _check(options: Namespace) -> None:
    """Check a loaded warehouse's constraints; fail if a key or a unique name is broken."""
    enforce_constraints(check_constraints(_open_store(options).read()))


def _flatten(options: Namespace) -> None:
    """Export a loaded warehouse as one wide table."""
    _write_or_show(flatten(_open_store(options).read()), options.output)


def _repair(options: Namespace) -> None:
    """Merge a loaded warehouse's repeated members and reviews, and clear its dangling keys."""
    store = _open_store(options)
    log.info("%d reviews remain", repair(store.read(), store).count())
    _publish(store, options.database)


def _clean(options: Namespace) -> None:
    """Clean a folder of CSV exports of any layout and write the table `reviews`."""
    dialect = options.separator, options.encoding
    clean_df = clean_export(
        _create_session(options), options.exports, *dialect, options.output
    )
    _write_or_show(clean_df, f"{options.output}/reviews")


def _charts(options: Namespace) -> None:
    """Clean a folder of CSV exports and write the five chart tables."""
    spark = _create_session(options)
    segment = Segment(options.country, options.grape)
    dialect = {"separator": options.separator, "encoding": options.encoding}
    write_chart_tables(
        spark,
        options.exports,
        options.output,
        segment,
        options.cap,
        options.points,
        **dialect,
    ).show(truncate=False)


def _watch(options: Namespace) -> None:
    """Start a streaming job, or resume it where it stopped."""
    spark = _create_session(options)
    if options.job == "exports":
        stream_df = watch_exports(spark, options.source, options.files_per_batch)
    else:
        stream_df = stream_table(
            spark, options.source, "review_feed", options.files_per_batch
        )
    job = _STREAMING_JOBS[options.job](spark, options.folder)
    job.start(stream_df, options.every).awaitTermination()


def _list(_: Namespace) -> None:
    """List the queries that `run` knows."""
    for name, query in named_queries().items():
        print(f"{name:31}{inspect.getdoc(query)}")


def _run(options: Namespace) -> None:
    """Run one query on a folder of Parquet tables."""
    query = named_queries()[options.query]
    _write_or_show(query(_create_session(options), options.data_dir), options.output)


def _create_session(options: Namespace) -> SparkSession:
    return build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )


def _open_store(options: Namespace) -> WarehouseStore:
    store = WarehouseStore(_create_session(options), options.location)
    if not store.current():
        raise FileNotFoundError(f"No warehouse has been loaded into {options.location}")
    return store


def _publish(store: WarehouseStore, database_name: str | None) -> None:
    if database_name:
        database = ReviewDatabase(store.spark, database_name)
        if not store.spark.catalog.databaseExists(database_name):
            database.recreate(store.path)
        database.publish(store.current())


def _report_settings(options: Namespace) -> ReportSettings:
    return ReportSettings(
        *[getattr(options, field.name) for field in fields(ReportSettings)]
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        VersionedTable(df.sparkSession, output_dir).replace(df)
    else:
        df.show(truncate=60)


def _write_or_show_all(tables: Mapping[str, DataFrame], output_dir: str | None) -> None:
    for name, df in tables.items():
        print(name)
        _write_or_show(df, output_dir and f"{output_dir}/{name}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="corkwise", description="Wine review analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        return subparser

    _add_warehouse_commands(add)
    _add_other_commands(add)
    return parser


def _add_warehouse_commands(add: _AddCommand) -> None:
    load_cmd = add("load", _load)
    load_report_cmd = add("load-and-report", _load_and_report)
    for command in (load_cmd, load_report_cmd):
        command.add_argument("exports", help="folder of CSV exports")
        command.add_argument("database", help="catalog database to drop and recreate")
        command.add_argument("--location", help="folder for the warehouse's files")
    load_cmd.add_argument(
        "--keep-others", action="store_true", help="allow and keep unrelated tables"
    )

    report_cmd = add("report", _report)
    check_cmd = add("check", _check)
    flatten_cmd = add("flatten", _flatten)
    append_cmd = add("append", _append)
    compact_cmd = add("compact", _compact)
    repair_cmd = add("repair", _repair)
    for command in (
        report_cmd,
        check_cmd,
        flatten_cmd,
        append_cmd,
        compact_cmd,
        repair_cmd,
    ):
        command.add_argument("location", help="folder with the warehouse's files")
    flatten_cmd.add_argument("output", help="folder for the wide table")
    append_cmd.add_argument("data_dir", help="folder with the table review_feed")
    append_cmd.add_argument("label", help="name of the delivery, such as 2024-03")
    for command in (append_cmd, compact_cmd, repair_cmd):
        command.add_argument("--database", help="catalog database to bring up to date")

    for command in (load_report_cmd, report_cmd):
        _add_output_option(command)
        for field in fields(ReportSettings):
            flag = f"--{field.name.replace('_', '-')}"
            help_text = field.metadata["help"]
            command.add_argument(
                flag, type=field.type, default=field.default, help=help_text
            )


def _add_other_commands(add: _AddCommand) -> None:
    clean_cmd = add("clean", _clean)
    charts_cmd = add("charts", _charts)
    for command in (clean_cmd, charts_cmd):
        command.add_argument("exports", help="folder of CSV exports")
        command.add_argument("output", help="folder for the tables")
        command.add_argument(
            "--separator", default=";", help="character between fields"
        )
        command.add_argument("--encoding", default="ISO-8859-1", help="such as UTF-8")
    charts_cmd.add_argument(
        "--points", action="store_true", help="also write the single points"
    )
    charts_cmd.add_argument(
        "--country", default=Segment.country, help="country of the segment"
    )
    charts_cmd.add_argument(
        "--grape", default=Segment.grape, help="pattern for its varieties"
    )
    charts_cmd.add_argument(
        "--cap", type=float, default=PRICE_CAP, help="highest price charted"
    )

    watch_cmd = add("watch", _watch)
    watch_cmd.add_argument("job", choices=_STREAMING_JOBS)
    watch_cmd.add_argument(
        "source", help="drop folder for `exports`, else the folder with the feed"
    )
    watch_cmd.add_argument("folder", help="folder for the job's progress and output")
    watch_cmd.add_argument(
        "--every", help="such as '1 minute'; leave out to stop once caught up"
    )
    watch_cmd.add_argument(
        "--files-per-batch", type=int, default=1000, help="most files in a batch"
    )

    add("list", _list)
    run_cmd = add("run", _run)
    run_cmd.add_argument("query", choices=named_queries(), metavar="query")
    run_cmd.add_argument("data_dir", help="folder with the input tables")
    _add_output_option(run_cmd)


def _add_output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="folder to write to instead of showing the first rows"
    )
