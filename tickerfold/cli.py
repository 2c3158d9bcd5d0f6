"""Command-line interface. Secrets are read from the environment to keep them out of shell history and process lists."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import WIDE_DATASETS
from tickerfold.jobs import exporting, maintenance, runs
from tickerfold.plans import catalog, reports, requests
from tickerfold.plans.symbols import DEFAULT_COUNT, parse_symbols
from tickerfold.queries.directory import QUERIES
from tickerfold.reads import Reader
from tickerfold.session import build_session
from tickerfold.sources.database import Database
from tickerfold.sources.landing import Landing
from tickerfold.sources.service import HttpService, RecordedService, Service
from tickerfold.sources.store import Store

API_KEY_ENV_VAR = "TICKERFOLD_API_KEY"
DATABASE_ENV_VARS = {"user": "TICKERFOLD_DB_USER", "password": "TICKERFOLD_DB_PASSWORD"}

_MODES = {
    "price_targets_only": "fetch and append price targets only",
    "repair_targets": "first remove copies from the stored price targets",
    "peers_only": "fetch peer lists and merge them into the stored ones",
    "peers_with_data": "fetch peer lists, and stage each peer's statements and ratios",
    "replace_peers": "fetch peer lists and replace the stored ones",
    "staged_only": "load staged CSV files without fetching",
    "watchlist": "the daily run: also merge the peer lists, and leave the extracts as they are",
    "resume": "skip the requests that the store's fetch log already answers",
}

_VIEWS: dict[str, Callable[[Reader, argparse.Namespace], DataFrame]] = {
    "companies": lambda reader, args: reader.companies(),
    "metrics": lambda reader, args: reader.metrics(args.metric_type),
    "financials": lambda reader, args: reader.financials(
        args.metric_type, args.last_year, args.quarter
    ),
    "time-series": lambda reader, args: reader.time_series(
        args.metrics, args.first_year, args.last_year, args.period
    ),
    "search": lambda reader, args: reader.search(args.search),
    "peers": lambda reader, args: reader.peers(),
    "peer-metrics": lambda reader, args: reports.format_peer_comparison(
        reader.peer_metrics()
    ),
    "price-targets": lambda reader, args: reports.price_targets(
        reader.price_targets(), "symbol"
    ),
    "estimates": lambda reader, args: reader.estimates(),
    "counts": lambda reader, args: reader.row_counts(),
    "holdings": lambda reader, args: reader.holdings().orderBy("symbol", "table_name"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    result_df = args.command(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    symbols = (
        spark.read.parquet(args.symbol_table)
        if args.symbol_table
        else parse_symbols(args.symbols, args.limit)
    )
    options = runs.RunOptions(
        symbols=symbols,
        staged_folder=args.staged_folder,
        years=range(args.first_year, args.last_year + 1),
        run_date=args.run_date,
        datasets=WIDE_DATASETS,
        **{mode: getattr(args, mode) for mode in _MODES},
    )
    return runs.run(
        Store(spark, args.store, args.buckets), _build_service(spark, args), options
    )


def _build_service(spark: SparkSession, args: argparse.Namespace) -> Service | None:
    if args.replay:
        return RecordedService(Landing(spark, args.replay).responses())
    if not args.service_url:
        return None
    if API_KEY_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {API_KEY_ENV_VAR} to the key of the data service.")
    return HttpService(
        args.service_url, os.environ[API_KEY_ENV_VAR], args.concurrency, args.pause
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store, args.buckets)
    return runs.load_landing(
        store, Landing(spark, args.landing), args.run_date, WIDE_DATASETS
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _VIEWS[args.view](Reader(Store(spark, args.store), args.symbols), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(spark, args.jdbc_url, credentials, args.connections)
    return exporting.export_store(Store(spark, args.store), database, WIDE_DATASETS)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return maintenance.compact_store(
        Store(spark, args.store), args.run_date, WIDE_DATASETS
    )


def _copy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return maintenance.copy_store(
        Store(spark, args.store),
        args.to,
        args.run_date,
        WIDE_DATASETS,
        args.bucket_mb << 20,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](spark, args.landing)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerfold", description="Company financial data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    today = datetime.now(timezone.utc).date()

    def add_command(
        name: str, handler: Callable[..., DataFrame], summary: str, **kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to print when there is no --output",
        )
        return subparser

    run = add_command("run", _run, "Fetch from the data service and load a store.")
    run.add_argument("--symbols", help="comma-separated tickers")
    run.add_argument(
        "--symbol-table",
        help="Parquet table with a symbol column, instead of --symbols",
    )
    run.add_argument(
        "--limit",
        type=int,
        default=DEFAULT_COUNT,
        help="default tickers to take when none are given",
    )
    for mode, help_text in _MODES.items():
        run.add_argument(
            f"--{mode.replace('_', '-')}", action="store_true", help=help_text
        )
    run.add_argument(
        "--staged-folder",
        help="CSV files for --staged-only; by default the store's own",
    )
    run.add_argument(
        "--service-url",
        help=f"address of the data service, whose key is in {API_KEY_ENV_VAR}",
    )
    run.add_argument(
        "--replay",
        metavar="LANDING",
        help="answer requests from this folder's fetch log instead",
    )
    run.add_argument(
        "--concurrency",
        type=int,
        default=HttpService.concurrency,
        help="requests in flight",
    )
    run.add_argument(
        "--pause",
        type=float,
        default=HttpService.pause,
        help="seconds to wait after each request",
    )

    load = add_command("load", _load, "Load a landing folder into a store.")

    show = add_command("show", _show, "Answer a question from a store.")
    show.add_argument("view", choices=_VIEWS)
    show.add_argument(
        "--symbols", help="comma-separated tickers; by default all companies"
    )
    show.add_argument("--metric-type", default="income")
    show.add_argument(
        "--metrics",
        type=lambda text: text.split(","),
        default="revenue,netincome,ebitda",
    )
    show.add_argument(
        "--search",
        action="append",
        default=[],
        help="words that a text must hold; may be repeated",
    )
    show.add_argument("--quarter", help="such as Q2")
    show.add_argument("--period", choices=catalog.PERIOD_FILTERS, default="quarter")

    export = add_command(
        "export", _export, "Bring a relational database up to date with a store."
    )
    credential_env_vars = " and ".join(DATABASE_ENV_VARS.values())
    export.add_argument(
        "--jdbc-url",
        required=True,
        help=f"address of the database, whose login is in {credential_env_vars}",
    )
    export.add_argument(
        "--connections", type=int, default=Database.connections, help="use 1 for SQLite"
    )

    compact = add_command(
        "compact", _compact, "Merge the small files that appends have left in a store."
    )

    copy = add_command(
        "copy",
        _copy,
        "Copy a store's current rows to a new one, whose buckets fit their size.",
    )
    copy.add_argument("--to", required=True, help="root folder of the new store")
    copy.add_argument(
        "--bucket-mb",
        type=int,
        default=maintenance.TARGET_BUCKET_BYTES >> 20,
        help="mean size to stay within",
    )

    query_help = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    help_options = {
        "epilog": query_help,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query = add_command(
        "query", _query, "Run a ready-made query on a landing folder.", **help_options
    )
    query.add_argument("name", choices=QUERIES, metavar="name")

    for subparser in (run, load, show, export, compact, copy):
        subparser.add_argument(
            "--store", required=True, help="root folder of the store"
        )
    for subparser in (load, query):
        subparser.add_argument(
            "--landing", required=True, help="folder of landed Parquet tables"
        )
    for subparser in (run, load):
        subparser.add_argument(
            "--buckets", type=int, help="buckets of new tables; by default one per core"
        )
    for subparser in (run, load, compact, copy):
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=today,
            help="date of undated documents",
        )
    for subparser in (run, show):
        subparser.add_argument("--first-year", type=int, default=requests.YEARS[0])
        subparser.add_argument(
            "--last-year", "--year", type=int, default=requests.YEARS[-1]
        )
    return parser
