"""Command-line interface with one subcommand per job, to be run manually, by cron or by an orchestrator."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame

from pricetrail import schemas
from pricetrail.operators.extraction import build_refetch_plan
from pricetrail.operators.filters import FREE_SHIPPING_LIMIT
from pricetrail.operators.validation import is_flagged_entry, is_flagged_rule
from pricetrail.plans import archiving, config_checks, daily, importing, loading
from pricetrail.plans.steps import STEPS
from pricetrail.plans.workspace import Workspace
from pricetrail.queries.catalog import QUERIES
from pricetrail.session import create_session, temporary_results
from pricetrail.sources.config_files import read_alert_config, read_search_config
from pricetrail.sources.files import Location, empty_dataframe
from pricetrail.sources.inputs import read_files, stream_files
from pricetrail.streaming.figures import DailyPrices, LiveAlerts
from pricetrail.streaming.listings import (
    FirstSightings,
    ListingPresence,
    PriceChanges,
    RowFilters,
)
from pricetrail.streaming.pages import FetchHealth, PageListings

# Maps each streaming job name to its class and input schema.
STREAMS = {
    "page-listings": (PageListings, schemas.SEARCH_PAGES),
    "fetch-health": (FetchHealth, schemas.SEARCH_PAGES),
    "row-filters": (RowFilters, schemas.RAW_LISTINGS),
    "first-sightings": (FirstSightings, schemas.RAW_LISTINGS),
    "price-changes": (PriceChanges, schemas.RAW_LISTINGS),
    "listing-presence": (ListingPresence, schemas.RAW_LISTINGS),
    "daily-prices": (DailyPrices, schemas.PRODUCTS_FILTERED),
    "alerts": (LiveAlerts, schemas.PRICE_ANALYSIS),
}

OPTIONS = {
    "--workspace": {"help": "folder of the tables and hand-over files"},
    "--searches": {"help": "the search list, a JSON array"},
    "--rules": {"help": "the alert rules, a JSON array"},
    "--pages": {"help": "landed search pages"},
    "--raw-listings": {
        "help": "flat listings to filter in place of the snapshots; needs --searches"
    },
    "--format": {
        "choices": ["parquet", "json", "orc"],
        "default": "parquet",
        "help": "format of the input rows",
    },
    "--date": {"type": date.fromisoformat, "help": "the search date to run"},
    "--start": {
        "type": date.fromisoformat,
        "help": "first date (default: the earliest saved)",
    },
    "--end": {
        "type": date.fromisoformat,
        "help": "last date (default: the latest saved)",
    },
    "--load-date": {
        "type": date.fromisoformat,
        "help": "date stamped on new rows (default: today)",
    },
    "--steps": {
        "nargs": "+",
        "choices": [name for name in STEPS if name != "extract"],
        "default": daily.BACKFILL_STEPS,
        "help": "default: all but export and message",
    },
    "--free-shipping-limit": {
        "type": float,
        "default": FREE_SHIPPING_LIMIT,
        "help": "default: %(default)s",
    },
    "--prior-days": {
        "action": "store_true",
        "help": "compare each day with the days before it only",
    },
    "--keep-days": {
        "type": int,
        "default": archiving.RETENTION_DAYS,
        "help": "default: %(default)s",
    },
    "--requests": {"help": "new folder for the requests as JSON Lines"},
    "--run-id": {
        "help": "a run started again under the same id skips its finished steps"
    },
    "--no-export": {"action": "store_true", "help": "write no folder per product"},
    "--retries": {
        "type": int,
        "default": daily.Retry.times,
        "help": "further tries of a failed step",
    },
    "--retry-delay": {
        "type": float,
        "default": daily.Retry.delay_seconds,
        "help": "seconds between tries",
    },
    "--batches": {
        "help": "staged batches as JSON Lines, in folders named batch_id=<id>"
    },
    "--replace": {
        "action": "store_true",
        "help": "replace stored dates instead of refusing them",
    },
    "--listings": {"help": "an earlier listing table"},
    "--figures": {"help": "an earlier figures table"},
    "--day-files": {"help": "a folder of files named <date>-raw_data.json"},
    "--job": {"choices": list(STREAMS)},
    "--source": {"help": "folder in which Parquet files land"},
    "--every": {
        "help": "interval between batches, such as '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int},
    "--name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of the names shown by list-queries",
    },
    "--data": {"help": "folder of the input tables"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print the first rows)"
    },
}


def plan_requests(options: argparse.Namespace) -> None:
    """Write the pending page requests for a date (initially the first page of every search)."""
    spark = create_session()
    pages = empty_dataframe(spark, schemas.SEARCH_PAGES)
    if options.pages and Location(spark, options.pages).exists():
        pages = read_files(spark, options.pages, schemas.SEARCH_PAGES, options.format)
    build_refetch_plan(pages, _load_entries(options), options.date).write.json(
        options.requests
    )


def run_day(options: argparse.Namespace) -> None:
    """Run the daily pipeline for one date, from landed pages to the alert message."""
    workspace = _open_workspace(options)
    daily.run_day(
        workspace,
        options.date,
        read_files(
            workspace.spark, options.pages, schemas.SEARCH_PAGES, options.format
        ),
        _load_entries(options),
        _load_rules(options),
        load_date=options.load_date,
        free_shipping_limit=options.free_shipping_limit,
        run_id=options.run_id,
        retry=daily.Retry(options.retries, options.retry_delay),
        export=not options.no_export,
        include_today=not options.prior_days,
    )


def backfill(options: argparse.Namespace) -> None:
    """Rerun pipeline steps for a range of saved dates, without refetching."""
    workspace = _open_workspace(options)
    raw_path = options.raw_listings
    daily.backfill(
        workspace,
        options.start,
        options.end,
        rules=options.rules and _load_rules(options),
        steps=options.steps,
        raw_listings=raw_path
        and read_files(workspace.spark, raw_path, schemas.RAW_LISTINGS, options.format),
        entries=options.searches and _load_entries(options),
        load_date=options.load_date,
        free_shipping_limit=options.free_shipping_limit,
        retry=daily.Retry(options.retries, options.retry_delay),
        include_today=not options.prior_days,
    )


def load_batches(options: argparse.Namespace) -> None:
    """Load staged batches of filtered listings into the listing table."""
    workspace = _open_workspace(options)
    load = loading.replace_dates if options.replace else loading.load_batches
    batches = loading.read_staged_batches(workspace.spark, options.batches)
    load(workspace, batches, options.load_date or date.today())


def repair_figures(options: argparse.Namespace) -> None:
    """Recompute daily stats for the dates on which they are inconsistent with the stored listings."""
    workspace = _open_workspace(options)
    listings = workspace.listings.read(
        workspace.listings.dates(options.start, options.end)
    )
    loading.repair_figures(workspace, listings, options.load_date or date.today())


def archive(options: argparse.Namespace) -> None:
    """Archive listings older than the retention period, after loading their daily stats."""
    workspace = _open_workspace(options)
    archiving.archive_old_listings(
        workspace, options.load_date or date.today(), options.keep_days
    )


def import_history(options: argparse.Namespace) -> None:
    """Import historical tables or daily files into a workspace."""
    workspace = _open_workspace(options)
    for path, table in (
        (options.listings, workspace.listings),
        (options.figures, workspace.figures),
    ):
        if path:
            importing.import_table(workspace, table, workspace.spark.read.parquet(path))
    if options.day_files:
        importing.import_day_files(workspace, options.day_files)


def check_config(options: argparse.Namespace) -> int:
    """Validate the search and alert config files; exit with status 1 if an entry or rule is flagged."""
    workspace = _open_workspace(options)
    num_flagged_entries = (
        config_checks.check_search_file(workspace, options.searches)
        .filter(is_flagged_entry())
        .count()
    )
    num_flagged_rules = (
        config_checks.check_rule_file(workspace, options.rules)
        .filter(is_flagged_rule())
        .count()
    )
    print(
        f"flagged entries: {num_flagged_entries}, flagged rules: {num_flagged_rules}; see {workspace.root.path}/reports"
    )
    return 1 if num_flagged_entries or num_flagged_rules else 0


def stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files land, resuming from its last checkpoint."""
    workspace = _open_workspace(options)
    job_class, schema = STREAMS[options.job]
    static_inputs = []
    if job_class is RowFilters:
        static_inputs = [_load_entries(options), options.free_shipping_limit]
    elif job_class is LiveAlerts:
        static_inputs = [_load_rules(options)]
    source = stream_files(
        workspace.spark, options.source, schema, options.files_per_batch
    )
    job_dir = workspace.root / "streams" / options.job
    job_class(workspace.spark, job_dir.path, *static_inputs).start(
        source, options.every
    ).awaitTermination()


def query(options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    result = QUERIES[options.name](create_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def list_queries(options: argparse.Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, function in QUERIES.items():
        print(f"{name:28}{_docstring_summary(function)}")


_RUN_OPTIONS = [
    "--format",
    "--load-date",
    "--free-shipping-limit",
    "--prior-days",
    "--retries",
    "--retry-delay",
]

# Maps each subcommand to its required and optional flags.
COMMANDS = {
    plan_requests: (["--date", "--searches", "--requests"], ["--pages", "--format"]),
    run_day: (
        ["--workspace", "--date", "--pages", "--searches", "--rules"],
        ["--run-id", "--no-export", *_RUN_OPTIONS],
    ),
    backfill: (
        ["--workspace"],
        [
            "--start",
            "--end",
            "--steps",
            "--rules",
            "--raw-listings",
            "--searches",
            *_RUN_OPTIONS,
        ],
    ),
    load_batches: (["--workspace", "--batches"], ["--replace", "--load-date"]),
    repair_figures: (["--workspace"], ["--start", "--end", "--load-date"]),
    archive: (["--workspace"], ["--keep-days", "--load-date"]),
    import_history: (["--workspace"], ["--listings", "--figures", "--day-files"]),
    check_config: (["--workspace", "--searches", "--rules"], []),
    stream: (
        ["--workspace", "--job", "--source"],
        [
            "--every",
            "--files-per-batch",
            "--searches",
            "--rules",
            "--free-shipping-limit",
        ],
    ),
    query: (["--name", "--data"], ["--output"]),
    list_queries: ([], []),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="pricetrail", description="Build and watch price histories with Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (required, optional) in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for flag in required + optional:
            subparser.add_argument(flag, required=flag in required, **OPTIONS[flag])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricetrail").setLevel(logging.INFO)
    with (
        nullcontext()
        if options.command is list_queries
        else temporary_results(create_session())
    ):
        return options.command(options) or 0


def _open_workspace(options: argparse.Namespace) -> Workspace:
    return Workspace(create_session(), options.workspace)


def _load_entries(options: argparse.Namespace) -> DataFrame:
    if not options.searches:
        raise SystemExit("this job needs --searches")
    return read_search_config(create_session(), options.searches)


def _load_rules(options: argparse.Namespace) -> DataFrame:
    if not options.rules:
        raise SystemExit("this job needs --rules")
    return read_alert_config(create_session(), options.rules)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
