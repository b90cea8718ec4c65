"""Command-line interface with one subcommand per job. Exits with a non-zero status on any failure."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from reelwright.functions.coercion import ISO_DATES
from reelwright.jobs import ingest, publishing, updates
from reelwright.jobs.daily import DailyLoader, list_dated_extracts
from reelwright.jobs.star_schema import StarSchema
from reelwright.jobs.withdrawal import NamedLoads
from reelwright.operators.imputation import FILL_STRATEGIES
from reelwright.plans.summaries import summarize
from reelwright.queries import GROUPS, all_queries, get_group_queries
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MOVIE_COLUMNS, MOVIE_SCHEMA, MOVIE_TABLE
from reelwright.session import start_session
from reelwright.sources.extracts import describe_structure, read_documents, read_extract
from reelwright.sources.scratch import store
from reelwright.sources.warehouse import ConnectorTableStore, TableStore, Warehouse
from reelwright.streaming.ingest import LandingIngest
from reelwright.streaming.replay import drain, file_stream
from reelwright.streaming.tables import (
    CurrentMovies,
    DailyGenrePopularity,
    GenreDistribution,
    TrendingMovies,
)

Command = Callable[[SparkSession, Namespace], None]

_BATCH_TABLES = {"movies": updates.LiveCatalog, "genre-trend": updates.LiveGenreTrend}
_STREAM_TABLES = {
    "movies": CurrentMovies,
    "genre-popularity": DailyGenrePopularity,
    "trending": TrendingMovies,
}

_OPTIONS = {
    "--extract": {
        "required": True,
        "nargs": "+",
        "help": "CSV files, folders or patterns",
    },
    "--dates": {
        "nargs": "+",
        "default": ISO_DATES,
        "metavar": "LAYOUT",
        "help": "the accepted layouts of release dates, such as dd/MM/yyyy (default: yyyy-MM-dd)",
    },
    "--load": {"required": True, "help": "the name of a load, such as its date"},
    "--landing": {
        "required": True,
        "help": "the folder that extracts are delivered to",
    },
    "--snapshot": {"required": True, "help": "the location of the Parquet snapshot"},
    "--updates": {
        "required": True,
        "help": "a folder of Parquet files with edits and removals",
    },
    "--warehouse": {"required": True, "help": "the folder that holds the tables"},
    "--database": {
        "default": "movies",
        "help": "their database in the catalog (default: %(default)s)",
    },
    "--connector": {
        "metavar": "FORMAT",
        "help": "keep the tables in another system, through this Spark connector",
    },
    "--option": {
        "action": "append",
        "default": [],
        "nargs": 2,
        "metavar": ("KEY", "VALUE"),
        "help": "an option of the connector; {table} in the value stands for a table's name",
    },
    "--state": {
        "required": True,
        "help": "the folder in which this job keeps its table and its progress",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, with a batch every so often, such as "5 minutes"',
    },
    "--latest-year": {
        "type": int,
        "default": DEFAULT_RULES.latest_year,
        "help": "leave out later movies",
    },
    "--first-trend-year": {
        "type": int,
        "default": DEFAULT_RULES.first_trend_year,
        "help": "start the trend here",
    },
    "--fill": {
        "choices": sorted(FILL_STRATEGIES),
        "default": DEFAULT_RULES.fill_strategy,
        "help": "how to fill gaps",
    },
    "--sigmas": {
        "type": float,
        "default": DEFAULT_RULES.sigmas,
        "help": "the outlier limit",
    },
    "--data": {
        "required": True,
        "help": "the folder with movie.parquet and the other input tables",
    },
    "--output": {"help": "a new folder to write the result to as Parquet"},
    "--rows": {
        "type": int,
        "default": 40,
        "help": "how many rows to show (default: %(default)s)",
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database")
_RULE_OPTIONS = ("--latest-year", "--first-trend-year", "--fill", "--sigmas")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
    elif args.command == "describe":
        print(inspect.getdoc(all_queries()[args.name]))
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("reelwright").setLevel(logging.INFO)
        args.run(start_session(args.master), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reelwright",
        description="Ingest, clean and analyse a movie catalog on Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    def add_table_store_command(name: str, handler: Command, *options: str) -> None:
        store_group = add_command(
            name, handler, *options, "--database", "--option"
        ).add_mutually_exclusive_group(required=True)
        for option in ("--warehouse", "--connector"):
            store_group.add_argument(option, **_OPTIONS[option] | {"required": False})

    add_table_store_command(
        "run", _run, "--extract", "--dates", "--snapshot", *_RULE_OPTIONS
    )
    add_command("check-extract", _check_extract, "--extract", "--rows")
    add_table_store_command("ingest", _ingest, "--extract", "--dates", "--snapshot")
    add_table_store_command("ingest-strictly", _ingest_strictly, "--extract", "--dates")
    add_command(
        "ingest-widening", _ingest_widening, "--extract", "--dates", *_WAREHOUSE_OPTIONS
    )
    add_command(
        "ingest-named",
        _ingest_named,
        "--extract",
        "--dates",
        "--load",
        *_WAREHOUSE_OPTIONS,
    )
    add_command("withdraw", _withdraw, "--load", *_WAREHOUSE_OPTIONS, *_RULE_OPTIONS)
    add_table_store_command("load-snapshot", _load_snapshot, "--snapshot")
    add_command("load-days", _load_days, "--landing", "--dates", *_WAREHOUSE_OPTIONS)
    add_table_store_command("analyze", _analyze, *_RULE_OPTIONS)
    add_command("release", _release, *_WAREHOUSE_OPTIONS, *_RULE_OPTIONS)
    add_command("compact", _compact, *_WAREHOUSE_OPTIONS)
    add_command("merge-snapshot", _merge_snapshot, "--snapshot", "--state", "--output")
    add_command("refresh-star", _refresh_star, "--snapshot", *_WAREHOUSE_OPTIONS)
    batch_parser = add_command(
        "apply-updates",
        _apply_updates,
        "--updates",
        "--state",
        *_WAREHOUSE_OPTIONS,
        "--output",
    )
    batch_parser.add_argument("table", choices=_BATCH_TABLES)
    add_command(
        "follow-landing",
        _follow_landing,
        "--landing",
        "--dates",
        "--state",
        *_WAREHOUSE_OPTIONS,
        "--every",
    )
    add_command(
        "follow-loads",
        _follow_loads,
        "--state",
        *_WAREHOUSE_OPTIONS,
        *_RULE_OPTIONS,
        "--every",
    )
    stream_parser = add_command(
        "follow-updates", _follow_updates, "--updates", "--state", "--every", "--output"
    )
    stream_parser.add_argument("table", choices=_STREAM_TABLES)
    add_command("query", _query, "--data", "--output", "--rows").add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    subparsers.add_parser("list", help="Name the ready-made queries.")
    describe_parser = subparsers.add_parser(
        "describe", help="Say what a ready-made query returns."
    )
    describe_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest an extract, then publish the three summary tables."""
    publishing.ingest_and_analyze(
        _get_tables(spark, args),
        args.extract,
        args.snapshot,
        _build_rules(args),
        args.dates,
    )


def _check_extract(spark: SparkSession, args: Namespace) -> None:
    """Show extract files with missing columns or ragged records, and fail if there are any."""
    file_stats_df = describe_structure(
        read_documents(spark, args.extract), MOVIE_COLUMNS
    )
    malformed_files = store(
        file_stats_df.filter(
            (col("ragged_records") > 0) | (col("missing_columns") != "")
        )
    )
    if malformed_files.row_count:
        malformed_files.rows.orderBy("file_name").show(args.rows, truncate=60)
        raise SystemExit(f"irregular files: {malformed_files.row_count}")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse an extract, replace the snapshot and append to the movie table."""
    ingest.ingest_extract(
        _get_tables(spark, args), args.extract, args.snapshot, args.dates
    )


def _ingest_strictly(spark: SparkSession, args: Namespace) -> None:
    """Append an extract's valid records to the movie table and its invalid records to the quarantine table."""
    raw_df = read_extract(spark, args.extract, MOVIE_COLUMNS)
    ingest.ingest_strictly(_get_tables(spark, args), raw_df, date_layouts=args.dates)


def _ingest_widening(spark: SparkSession, args: Namespace) -> None:
    """Append an extract to the movie table, evolving the schema to include any new columns."""
    ingest.ingest_widening(_get_warehouse(spark, args), args.extract, args.dates)


def _ingest_named(spark: SparkSession, args: Namespace) -> None:
    """Append an extract to the movie table as a named load that can be rolled back."""
    NamedLoads(_get_warehouse(spark, args)).append(
        args.load, ingest.read_movies(spark, args.extract, args.dates)
    )


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back a named load from the movie table and rebuild the three summary tables."""
    warehouse = _get_warehouse(spark, args)
    NamedLoads(warehouse).withdraw(args.load)
    publishing.analyze(warehouse, _build_rules(args))


def _load_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Append a published snapshot to the movie table."""
    ingest.load_snapshot(_get_tables(spark, args), args.snapshot)


def _load_days(spark: SparkSession, args: Namespace) -> None:
    """Load each dated directory (e.g. 2024-03-01) exactly once, resuming from the last run."""
    DailyLoader(_get_warehouse(spark, args), date_layouts=args.dates).run(
        list_dated_extracts(spark, args.landing)
    )


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Clean the movie data and rebuild the three summary tables."""
    table_store = (
        _get_tables(spark, args)
        if args.connector
        else _require_loaded_warehouse(spark, args)
    )
    publishing.analyze(table_store, _build_rules(args))


def _release(spark: SparkSession, args: Namespace) -> None:
    """Atomically publish the three summary tables as views in the database <database>_released."""
    summaries = summarize(
        _require_loaded_warehouse(spark, args).read(MOVIE_TABLE), _build_rules(args)
    )
    publishing.ReleasePublisher(
        Warehouse(spark, f"{args.database}_released", f"{args.warehouse}/released")
    ).publish(summaries)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the movie table partitioned by release year, dropping exact duplicates. The old files are kept."""
    ingest.compact_movies(_require_loaded_warehouse(spark, args))


def _merge_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Merge a snapshot into a table with one row per movie."""
    table = updates.MergedSnapshots(spark, args.state)
    table.merge(spark.read.parquet(args.snapshot))
    _export(table.read(), args)


def _refresh_star(spark: SparkSession, args: Namespace) -> None:
    """Upsert a snapshot into the dashboard star schema, preserving existing surrogate keys."""
    StarSchema(_get_warehouse(spark, args)).refresh(spark.read.parquet(args.snapshot))


def _apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of updates to a table, initializing it from the movie table on the first run."""
    table = _BATCH_TABLES[args.table](spark, args.state)
    table.start_from(_require_loaded_warehouse(spark, args).read(MOVIE_TABLE))
    table.apply(spark.read.parquet(args.updates))
    _export(table.read(), args)


def _follow_landing(spark: SparkSession, args: Namespace) -> None:
    """Ingest the files that have landed since the last run, each exactly once."""
    job = LandingIngest(
        _get_warehouse(spark, args), args.state, date_layouts=args.dates
    )
    _run_stream(job.follow(args.landing), args)


def _follow_loads(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the published genre summary with the loads appended since the last run."""
    warehouse = _require_loaded_warehouse(spark, args)
    summary = GenreDistribution(warehouse, args.state, rules=_build_rules(args))
    _run_stream(
        summary.follow(file_stream(spark).table(warehouse.qualify(MOVIE_TABLE))), args
    )


def _follow_updates(spark: SparkSession, args: Namespace) -> None:
    """Stream the updates that have arrived since the last run into a table."""
    table = _STREAM_TABLES[args.table](spark, args.state)
    updates_df = (
        file_stream(spark)
        .schema(spark.read.parquet(args.updates).schema)
        .parquet(args.updates)
    )
    _run_stream(table.follow(updates_df), args)
    _export(table.read(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory, and show or write its result."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        _export(result_df, args)
    else:
        result_df.show(args.rows, truncate=60)


def _list_queries() -> None:
    for group in GROUPS:
        print(group)
        for name, query in get_group_queries(group).items():
            print(f"  {name:31}{inspect.getdoc(query).splitlines()[0]}")


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        drain(writer)


def _export(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)


def _get_tables(spark: SparkSession, args: Namespace) -> TableStore:
    return (
        ConnectorTableStore(spark, args.connector, dict(args.option))
        if args.connector
        else _get_warehouse(spark, args)
    )


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


def _require_loaded_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = _get_warehouse(spark, args)
    warehouse.require_table(MOVIE_TABLE, MOVIE_SCHEMA)
    return warehouse


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        latest_year=args.latest_year,
        first_trend_year=args.first_trend_year,
        fill_strategy=args.fill,
        sigmas=args.sigmas,
    )
