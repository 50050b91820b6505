"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import WarehouseLedger
from tallyhouse.catalog import discover_queries
from tallyhouse.functions.dates import Period
from tallyhouse.loads import feeds, inference, outcomes, source_layer, strict
from tallyhouse.marts import balance_turnover, exchange, jobs, loan_holidays
from tallyhouse.plans.daily_load import run_daily_load, run_trial_load
from tallyhouse.plans.loan_reload import LOAN_HOLIDAY_MART_V2
from tallyhouse.plans.month_end import close_month
from tallyhouse.plans.reconciliation import reconcile_snapshot
from tallyhouse.quality import inspection, repairs
from tallyhouse.session import build_session
from tallyhouse.sources.csv import CYRILLIC, WESTERN
from tallyhouse.sources.extracts import read_extract, stream_extracts
from tallyhouse.sources.jdbc import Connection
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import keyed, matching, postings

Command = Callable[[Warehouse, Namespace], DataFrame | None]

COPIED_TABLES = {spec.name: spec for spec in schemas.COPIED_TABLES}
LIVE_TABLES = {
    str(table.changes): table
    for table in (
        keyed.CURRENT_BALANCES,
        keyed.UNIQUE_CLIENTS,
        postings.LIVE_TURNOVER,
        postings.LIVE_BALANCES,
    )
}
STREAMS = (
    "postings",
    "turnover",
    "live-balances",
    "balances",
    "clients",
    "alerts",
    "holidays",
)

ARGUMENTS: dict[str, dict[str, Any]] = {
    "inbox": {"help": "folder of CSV deliveries"},
    "extracts": {"help": "folder of Parquet extracts"},
    "folder": {
        "help": "folder of Parquet extracts or, for reports and checks, a warehouse"
    },
    "arrivals": {
        "help": "folder with a sub-folder of arriving Parquet files per table"
    },
    "path": {"help": "CSV file or folder"},
    "name": {},
    "day": {"type": date.fromisoformat},
    "first": {"type": date.fromisoformat, "help": "first day"},
    "last": {
        "type": date.fromisoformat,
        "nargs": "?",
        "help": "last day, by default the first",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day after the reported month",
    },
    "table": {"choices": COPIED_TABLES},
    "repair": {"choices": ("clients", "openings")},
    "stream": {"choices": STREAMS},
    "connection": {"help": "name of a JDBC connection in the settings"},
    "parameters": {
        "nargs": "*",
        "help": "such as day=2018-01-09 or period=2018-01-01..2018-01-31",
    },
    "--fallback": {
        "choices": (WESTERN, CYRILLIC),
        "default": WESTERN,
        "help": "if not UTF-8",
    },
    "--dates": {
        "action": "append",
        "metavar": "FEED=MASK",
        "help": "a feed's own date mask",
    },
    "--posting-dates": {
        "default": feeds.POSTINGS.date_mask,
        "help": "the postings' date mask",
    },
    "--run-time": {
        "type": int,
        "help": "the scheduler's time for the log, in epoch seconds",
    },
    "--no-snapshot": {
        "action": "store_true",
        "help": "open from last month's close alone",
    },
    "--second-copy": {
        "action": "store_true",
        "help": f"use {LOAN_HOLIDAY_MART_V2} as the loan mart",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a day with conflicting closing sums",
    },
    "--separator": {"default": ";"},
    "--legacy": {"action": "store_true", "help": "follow the legacy rules"},
    "--again": {
        "action": "store_true",
        "help": "also append deliveries that are stored already",
    },
    "--keep": {
        "action": "store_true",
        "help": "store the repair instead of only counting it",
    },
    "--append": {"action": "store_true", "help": "add to the database table"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int, "default": 1000},
    "--opening-day": {
        "type": date.fromisoformat,
        "help": "snapshot that live balances start from",
    },
}

COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given `ARGUMENTS` keys."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


FORMAT_OPTIONS = ("--fallback", "--dates", "--posting-dates")


def _configure_feeds(args: Namespace) -> list[feeds.Feed]:
    date_masks = dict(setting.partition("=")[::2] for setting in args.dates or ())
    return feeds.with_date_masks(
        {feeds.POSTINGS.name: args.posting_dates, **date_masks}
    )


def _get_loan_mart_spec(args: Namespace) -> schemas.TableSpec:
    return LOAN_HOLIDAY_MART_V2 if args.second_copy else schemas.LOAN_HOLIDAY_MART


def _rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    table = warehouse.open(table_name)
    return (
        LIVE_TABLES[table_name].read(warehouse)
        if table_name in LIVE_TABLES
        else table.read()
    )


@command()
def create_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Create the detail, mart and log tables if they do not exist."""
    warehouse.create_tables()


@command()
def reset(warehouse: Warehouse, args: Namespace) -> None:
    """Truncate the detail tables and the turnover mart."""
    warehouse.reset_detail()


@command("name")
def truncate(warehouse: Warehouse, args: Namespace) -> None:
    """Truncate table `layer.name`, preserving its schema."""
    warehouse.open(args.name).truncate()


@command("inbox", *FORMAT_OPTIONS)
def load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load new deliveries of the six bank feeds."""
    return run_daily_load(warehouse, args.inbox, args.fallback, _configure_feeds(args))


@command("inbox", *FORMAT_OPTIONS, "--run-time")
def strict_load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the six bank feeds, rejecting any delivery with an invalid value or a duplicate key."""
    run_time = None
    if args.run_time is not None:
        run_time = datetime.fromtimestamp(args.run_time, timezone.utc).replace(
            tzinfo=None
        )
    return strict.run_strict_load(
        warehouse, args.inbox, args.fallback, _configure_feeds(args), run_time
    )


@command("inbox", *FORMAT_OPTIONS)
def trial_load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create, load and reset the detail tables in a scratch warehouse."""
    return run_trial_load(
        warehouse.spark, args.inbox, args.fallback, _configure_feeds(args)
    )


@command()
def posting_outcomes(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Summarize the load outcomes of all lines in the latest posting delivery."""
    return outcomes.summarize_posting_outcomes(warehouse)


@command("inbox", "--again")
def load_loans(warehouse: Warehouse, args: Namespace) -> None:
    """Append new deal and product deliveries."""
    source_layer.load_deals_and_products(warehouse, args.inbox, again=args.again)


@command("path")
def load_currency_names(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the currency name lookup table."""
    source_layer.load_currency_names(warehouse, args.path)


@command("inbox", "--separator", "--fallback")
def stage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Recreate a staging table from each CSV feed in a folder, inferring the schema."""
    return inference.stage_folder(warehouse, args.inbox, args.separator, args.fallback)


@command("table", "extracts")
def copy_extract(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a source table with its Parquet extract."""
    spec = COPIED_TABLES[args.table]
    warehouse.table(spec).replace(read_extract(warehouse.spark, args.extracts, spec))


@command("table", "connection")
def pull(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a source table with the database table of the same name, read over JDBC."""
    spec = COPIED_TABLES[args.table]
    connection = Connection.named(warehouse.spark, args.connection)
    warehouse.table(spec).replace(
        connection.read(spec.name, split_by=next(iter(spec.columns)))
    )


@command("name", "connection", "--append")
def push(warehouse: Warehouse, args: Namespace) -> None:
    """Write table `layer.name` to a database over JDBC."""
    connection = Connection.named(warehouse.spark, args.connection)
    write = connection.append if args.append else connection.replace
    write(_rows(warehouse, args.name), args.name.partition(".")[2])


@command("first", "last", "--legacy")
def turnover(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute account turnover for a date range."""
    period = Period(args.first, args.last or args.first)
    jobs.fill_turnover(
        warehouse, WarehouseLedger(warehouse), period, legacy=args.legacy
    )


@command("day", "--legacy")
def seed(warehouse: Warehouse, args: Namespace) -> None:
    """Seed the balance mart from a day's delivered snapshot; --legacy gives the same result."""
    jobs.seed_balances(warehouse, WarehouseLedger(warehouse), args.day)


@command("first", "last", "--legacy")
def balances(warehouse: Warehouse, args: Namespace) -> None:
    """Roll the stored balances forward over a date range."""
    period = Period(args.first, args.last or args.first)
    jobs.fill_balances(
        warehouse, WarehouseLedger(warehouse), period, legacy=args.legacy
    )


@command("run_date", "--legacy")
def form101(warehouse: Warehouse, args: Namespace) -> None:
    """Build Form 101 from the stored marts."""
    jobs.fill_form_101(
        warehouse, WarehouseLedger(warehouse), args.run_date, legacy=args.legacy
    )


@command("path")
def export_form101(warehouse: Warehouse, args: Namespace) -> None:
    """Export the stored Form 101 to a CSV file."""
    exchange.export_form_101(warehouse, args.path)


@command("path")
def import_form101(warehouse: Warehouse, args: Namespace) -> None:
    """Import an exported, possibly edited Form 101 into the secondary report table."""
    exchange.import_form_101(warehouse, args.path)


@command("inbox", "run_date", *FORMAT_OPTIONS, "--no-snapshot")
def close(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run or resume the month-end close."""
    inputs = args.inbox, args.run_date, args.fallback, _configure_feeds(args)
    return close_month(warehouse, *inputs, use_snapshot=not args.no_snapshot)


@command("day", "path", *FORMAT_OPTIONS)
def reconcile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reconcile a day's computed balances against a partial snapshot, for the next close."""
    (feed,) = (
        feed for feed in _configure_feeds(args) if feed.table is schemas.BALANCES
    )
    ledger = WarehouseLedger(warehouse)
    return reconcile_snapshot(
        warehouse, ledger, args.day, args.path, args.fallback, feed
    )


@command("--second-copy")
def loan_holiday_mart(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the loan-holiday mart from the stored sources."""
    sources = loan_holidays.LoanSources.stored(warehouse)
    loan_holidays.rebuild_loan_holiday_mart(
        warehouse, sources, _get_loan_mart_spec(args)
    )


@command()
def balance_turnover_mart(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the balance-turnover mart from the stored sources."""
    sources = balance_turnover.BalanceSources.stored(warehouse)
    balance_turnover.rebuild_balance_turnover_mart(warehouse, sources)


@command("--second-copy")
def check(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List data quality violations in the client, daily sum and loan tables."""
    return inspection.find_violations(warehouse, _get_loan_mart_spec(args))


@command("repair", "--keep", "--strict")
def repair(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate client versions or correct daily opening sums."""
    if args.repair == "clients":
        proposal = repairs.propose_client_dedupe(warehouse)
    else:
        proposal = repairs.propose_opening_repair(warehouse, strict=args.strict)
    proposal.changes().show()
    if args.keep:
        proposal.keep()
    else:
        proposal.discard()


@command("stream", "arrivals", "--every", "--files-per-batch", "--opening-day")
def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming query that updates a table from incoming files."""
    ledger = WarehouseLedger(warehouse)

    def read_stream(spec: schemas.TableSpec) -> DataFrame:
        folder = f"{args.arrivals}/{spec.name}"
        return stream_extracts(warehouse.spark, folder, spec, args.files_per_batch)

    match args.stream:
        case "postings":
            start_query = postings.ingest_postings
            inputs = [read_stream(schemas.POSTINGS)]
        case "turnover":
            start_query = postings.maintain_turnover
            inputs = [read_stream(schemas.POSTINGS), ledger.accounts, ledger.rates]
        case "live-balances":
            if args.opening_day is None:
                raise SystemExit("live balances need --opening-day")
            start_query = postings.maintain_live_balances
            inputs = [
                read_stream(schemas.POSTINGS),
                ledger.accounts,
                ledger.snapshots,
                args.opening_day,
            ]
        case "balances":
            start_query = keyed.upsert_balances
            inputs = [read_stream(schemas.BALANCES)]
        case "clients":
            start_query = keyed.dedupe_clients
            inputs = [read_stream(schemas.CLIENTS)]
        case "alerts":
            start_query = matching.raise_continuity_alerts
            inputs = [read_stream(schemas.DAILY_SUMS)]
        case _:
            start_query = matching.match_holidays
            inputs = [read_stream(schemas.DEALS), read_stream(schemas.HOLIDAYS)]
    start_query(warehouse, *inputs, every=args.every).awaitTermination()


@command("name")
def show(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show table `layer.name`, or the `log` or `audit` table."""
    log_table = {"log": warehouse.log, "audit": warehouse.audit}.get(args.name)
    if log_table:
        return log_table.read().orderBy("event_datetime", ascending=False)
    return _rows(warehouse, args.name)


@command("name")
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact table `layer.name` into fewer files after many small appends."""
    table = warehouse.open(args.name)
    table.replace(table.read())


@command()
def unused_folders(warehouse: Warehouse, args: Namespace) -> None:
    """List data folders that are no longer referenced by any table. Nothing is deleted."""
    for table_name in warehouse.table_names():
        for folder in warehouse.open(table_name).unused_folders():
            print(folder)


@command("name", "folder", "parameters")
def query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    query_fn = discover_queries().get(args.name)
    if query_fn is None:
        raise SystemExit(f"there is no query {args.name}; `query --help` lists them")
    query_params = dict(list(inspect.signature(query_fn).parameters.items())[2:])
    raw_values = dict(parameter.partition("=")[::2] for parameter in args.parameters)
    if not raw_values.keys() <= query_params.keys():
        raise SystemExit(
            f"{args.name} takes {', '.join(query_params) or 'no parameters'}"
        )
    kwargs = {
        name: _parse_as_type_of(query_params[name].default, text)
        for name, text in raw_values.items()
    }
    return query_fn(warehouse.spark, args.folder, **kwargs)


def _parse_as_type_of(default: Any, text: str) -> Any:
    """Parse `text` into a value of the same type as `default`."""
    if isinstance(default, bool):
        return {"true": True, "false": False}[text.lower()]
    if isinstance(default, Period):
        return Period(*map(date.fromisoformat, text.split("..")))
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="tallyhouse", description="A bank ledger warehouse on Spark."
    )
    parser.add_argument("-w", "--warehouse", help="the warehouse's folder")
    parser.add_argument(
        "-o", "--output", help="write the result to this new Parquet folder"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name, help_text = handler.__name__.replace("_", "-"), inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and write or display its result, if any."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not args.warehouse and args.run not in (query, trial_load):
        parser.error("this command needs --warehouse")
    spark = spark or build_session(args.master)
    warehouse = (
        Warehouse(spark, args.warehouse) if args.warehouse else Warehouse.scratch(spark)
    )
    result_df = args.run(warehouse, args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=False)
