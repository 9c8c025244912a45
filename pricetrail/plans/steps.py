"""The steps of the daily job. Each reads the stored output of its upstream step and is safe to rerun.

A step can process any number of dates at once. The date is part of every key and alerts never look ahead,
so one pass over many dates gives the same result as running them one at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricetrail.functions.dates import distinct_dates, on_dates, shift_date
from pricetrail.operators import extraction, filters
from pricetrail.operators.alerts import (
    build_digest_blocks,
    evaluate_rules,
    measure_alert_history,
    may_exceed_write_capacity,
)
from pricetrail.operators.figures import HistorySizes, compute_daily_figures
from pricetrail.operators.groups import (
    count_and_find_oversized,
    get_group_limit,
    sum_and_find_oversized,
)
from pricetrail.operators.rules import RuleProfile, profile_rules, skipped_rules
from pricetrail.operators.validation import get_valid_rows
from pricetrail.plans import loading
from pricetrail.plans.workspace import Workspace
from pricetrail.session import run_concurrently, materialise, parsed_once

# Up to this many dates, writing one file per task and date is cheaper than repartitioning by date.
_FEW_DATES_THRESHOLD = 7


@dataclass(frozen=True)
class RunContext:
    """The inputs and settings of a run. An input may be omitted if no selected step reads it."""

    workspace: Workspace
    dates: Sequence[date]
    load_date: date = field(default_factory=date.today)
    free_shipping_limit: float = filters.FREE_SHIPPING_LIMIT
    pages: DataFrame | None = None
    entries: DataFrame | None = None
    rules: DataFrame | None = None
    # Flat listings to filter instead of the workspace's snapshots. Requires ``entries``.
    raw_listings: DataFrame | None = None
    # Row count of the largest search per date in ``raw_listings``, if precomputed.
    largest_searches: Mapping[date, int] | None = None
    # Whether a date is included in the average it is compared against.
    include_today: bool = True
    # Results of `profile_rules` for ``rules`` and `measure_alert_history` for the stored figures, if precomputed.
    profile: RuleProfile | None = None
    sizes: HistorySizes | None = None
    # Upper bound on output rows per search (``extract``) or per product, keyed by completed step and date.
    bounds: dict[str, dict[date, int]] = field(default_factory=dict)

    def need(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"this step needs the run's {name}")
        return df

    def crowded_dates(self, step: str) -> list[date]:
        """Return the dates on which the output of ``step`` may contain groups too large for one task."""
        step_bounds = self.bounds.get(step, {})
        group_limit = get_group_limit(self.workspace.spark)
        return [
            day
            for day in self.dates
            if day not in step_bounds or step_bounds[day] > group_limit
        ]


def extract(run: RunContext) -> None:
    """Parse the landed pages into raw snapshots, and store unreadable pages separately.

    Past dates can't be refetched, so a date whose pages have been deleted keeps its existing snapshot.
    """
    parsed_df, observation = (
        extraction.parse_listings(run.need("pages").filter(on_dates(run.dates))),
        Observation(),
    )
    parsed_df = materialise(
        parsed_df.observe(
            observation, extraction.max_listings_per_search().alias("rows")
        ),
        "parsed-pages",
    )
    workspace = run.workspace
    snapshots = extraction.extract_snapshots(parsed_df, run.need("entries"))
    dates = set(run.dates).difference(workspace.snapshots.dates())
    if len(dates) < len(run.dates):
        dates.update(distinct_dates(parsed_df))
    run_concurrently(
        workspace.spark,
        lambda: workspace.unreadable_pages.replace(
            extraction.unreadable_pages(parsed_df), dates
        ),
        lambda: workspace.snapshots.replace(
            snapshots,
            dates,
            keep_empty=True,
            clustered=len(dates) <= _FEW_DATES_THRESHOLD,
        ),
    )
    run.bounds["extract"] = dict.fromkeys(dates, observation.get["rows"])


def filter_listings(run: RunContext) -> None:
    """Filter the raw listings and stage the result for loading."""
    if run.raw_listings is None:
        snapshots = run.workspace.snapshots.read(run.dates)
        filtered_df = filters.filter_snapshots(
            snapshots, run.free_shipping_limit, run.crowded_dates("extract")
        )
        entries = (
            snapshots.select("item_id").distinct()
            if run.entries is None
            else run.entries
        )
        max_search_sizes = run.bounds.get("extract")
    else:
        entries, max_search_sizes = run.need("entries"), run.largest_searches
        listings = run.raw_listings.filter(on_dates(run.dates))
        filtered_df = filters.filter_listings(
            listings, entries, run.free_shipping_limit, max_search_sizes
        )
    if max_search_sizes and run.entries is not None:
        entry_count, entries_per_product = filters.count_entries(entries)
        run.bounds["filter"] = {
            day: max_rows * entries_per_product
            for day, max_rows in max_search_sizes.items()
        }
    else:
        entry_count = entries.count()
    run.workspace.filtered.write(filtered_df, entry_count, run.dates)


def export_products(run: RunContext) -> None:
    """Export the filtered listings to one directory per product."""
    run.workspace.product_export.write(
        run.workspace.filtered.read(run.dates), run.dates, run.crowded_dates("filter")
    )


def load_listings(run: RunContext) -> None:
    """Append filtered listings for dates not yet in the listings table, and quarantine invalid rows."""
    workspace = run.workspace
    with parsed_once(
        workspace.filtered.read(run.dates).withColumn(
            "batch_id", F.lit(None).cast("long")
        )
    ) as filtered_df:
        valid_df = loading.with_load_date(get_valid_rows(filtered_df), run.load_date)
        report = loading.load_dates(
            workspace, workspace.listings, valid_df, run.dates, clustered=True
        )
        loading.quarantine(workspace, filtered_df, run.dates)
    filter_bounds = run.bounds.get("filter", {})
    run.bounds["load_listings"] = {
        day: filter_bounds[day] for day in report.accepted if day in filter_bounds
    }


def analyse(run: RunContext) -> None:
    """Compute figures from the listings table. If a load was rejected, the previously loaded rows are used."""
    write_figures(
        run.workspace,
        run.workspace.listings.read(run.dates),
        run.dates,
        run.crowded_dates("load_listings"),
    )


def load_figures(run: RunContext) -> None:
    """Append figures for dates not yet in the figures table."""
    workspace = run.workspace
    figures = loading.with_load_date(
        workspace.figure_batches.read(run.dates), run.load_date
    )
    loading.load_dates(workspace, workspace.figures, figures, run.dates, clustered=True)


def raise_alerts(run: RunContext) -> None:
    """Evaluate the rules against the figures table, listing only the partitions in their lookback window."""
    rules = run.need("rules")
    table = run.workspace.figures
    profile = run.profile or profile_rules(rules)
    history_dates = table.dates(
        shift_date(min(run.dates), -profile.longest_period), max(run.dates)
    )
    write_alerts(
        run.workspace,
        table.read(history_dates),
        rules,
        run.dates,
        run.include_today,
        profile,
        run.sizes,
    )


def write_messages(run: RunContext) -> None:
    """Write a message for each date with alerts, and remove stale messages for dates with none."""
    workspace = run.workspace
    alerts = workspace.alerts.read(run.dates)
    if row_counts := workspace.alerts.counted_rows(run.dates):
        alert_count, oversized = sum_and_find_oversized(
            row_counts, get_group_limit(workspace.spark)
        )
    else:
        alert_count, oversized = count_and_find_oversized(alerts, ["search_date"])
    workspace.messages.write(
        build_digest_blocks(alerts, (alert_count, oversized)),
        run.dates,
        in_order=oversized is None,
    )


def write_figures(
    workspace: Workspace,
    listings: DataFrame,
    dates: Sequence[date] | None = None,
    skewed_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Compute, stage and return the figures for ``dates``, which defaults to all dates in ``listings``."""
    selected_df = listings if dates is None else listings.filter(on_dates(dates))
    workspace.figure_batches.replace(
        compute_daily_figures(selected_df, skewed_dates), dates or ()
    )
    return workspace.figure_batches.read(dates)


def write_alerts(
    workspace: Workspace,
    figures: DataFrame,
    rules: DataFrame,
    dates: Sequence[date],
    include_today: bool = True,
    profile: RuleProfile | None = None,
    sizes: HistorySizes | None = None,
) -> DataFrame:
    """Overwrite each date's alert file, even if the result is empty, and return the saved alerts."""

    def save_alerts() -> None:
        if dates:
            rule_profile = profile or profile_rules(rules)
            history_sizes = sizes or measure_alert_history(figures, dates, rule_profile)
            alerts = evaluate_rules(
                figures,
                rules,
                min(dates),
                max(dates),
                include_today,
                rule_profile,
                history_sizes,
            )
            is_large = may_exceed_write_capacity(
                figures, dates, rule_profile, history_sizes
            )
            workspace.alerts.replace(
                alerts.filter(on_dates(dates)), dates, keep_empty=True, counted=is_large
            )

    run_concurrently(
        workspace.spark,
        save_alerts,
        lambda: workspace.report_rows("skipped_rules", skipped_rules(rules)),
    )
    return workspace.alerts.read(dates)


STEPS: dict[str, Callable[[RunContext], None]] = {
    "extract": extract,
    "filter": filter_listings,
    "load_listings": load_listings,
    "analyse": analyse,
    "load_figures": load_figures,
    "alert": raise_alerts,
    "message": write_messages,
    # No step depends on the export, so it runs last to avoid blocking the others.
    "export": export_products,
}
