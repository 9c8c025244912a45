"""The daily job and its backfill."""

import json
import logging
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from pricetrail.functions.dates import within_dates
from pricetrail.operators.figures import HistorySizes
from pricetrail.operators.filters import FREE_SHIPPING_LIMIT, largest_searches
from pricetrail.operators.rules import RuleProfile
from pricetrail.plans.steps import STEPS, RunContext
from pricetrail.plans.workspace import Workspace
from pricetrail.session import temporary_results
from pricetrail.sources.files import Location

log = logging.getLogger(__name__)

BACKFILL_STEPS = ("filter", "load_listings", "analyse", "load_figures", "alert")


@dataclass(frozen=True)
class Retry:
    """The maximum number of retries for a failed step and the delay between attempts."""

    times: int = 3
    delay_seconds: float = 120


def run_day(
    workspace: Workspace,
    run_date: date,
    pages: DataFrame,
    entries: DataFrame,
    rules: DataFrame,
    load_date: date | None = None,
    free_shipping_limit: float = FREE_SHIPPING_LIMIT,
    run_id: str | None = None,
    retry: Retry = Retry(),
    export: bool = True,
    include_today: bool = True,
) -> DataFrame:
    """Run the pipeline for one date, from landed pages to alert message, and return its alerts.

    Rerunning a date leaves both warehouse tables unchanged. Reusing a ``run_id`` also skips completed
    steps. ``export`` writes one directory per product, and no other step depends on it.
    If ``include_today`` is false, rules compare the date against earlier days only.
    """
    run = RunContext(
        workspace,
        [run_date],
        load_date or date.today(),
        free_shipping_limit,
        pages,
        entries,
        rules,
    )
    steps = [name for name in STEPS if export or name != "export"]
    run_steps(replace(run, include_today=include_today), steps, run_id, retry)
    return workspace.alerts.read(run.dates)


def backfill(
    workspace: Workspace,
    start: date | None = None,
    end: date | None = None,
    rules: DataFrame | None = None,
    steps: Collection[str] = BACKFILL_STEPS,
    raw_listings: DataFrame | None = None,
    entries: DataFrame | None = None,
    load_date: date | None = None,
    free_shipping_limit: float = FREE_SHIPPING_LIMIT,
    retry: Retry = Retry(),
    include_today: bool = True,
    profile: RuleProfile | None = None,
    sizes: HistorySizes | None = None,
) -> DataFrame:
    """Run ``steps`` for the stored dates from ``start`` to ``end`` inclusive, and return their alerts.

    Only dates with input for the first selected step are processed. The filter step reads the workspace's
    snapshots, or flat ``raw_listings`` with their ``entries``. Past dates can't be refetched, so a
    backfill never runs the extract step. See `run_day` for ``include_today``.
    Backfills over the same rules, dates and stored figures can reuse the rule ``profile`` and the
    ``sizes`` from `measure_alert_history`, since neither depends on the comparison mode.
    """
    if "extract" in steps:
        raise ValueError("a backfill never runs the extraction")
    if "alert" in steps and rules is None:
        raise ValueError("the alert step needs rules")
    if "load_figures" in steps and sizes:
        raise ValueError("loading figures would outdate the given sizes")
    run = RunContext(
        workspace,
        [],
        load_date or date.today(),
        free_shipping_limit,
        None,
        entries,
        rules,
        raw_listings,
    )
    run = replace(run, include_today=include_today, profile=profile, sizes=sizes)
    run = _with_saved_dates(run, _sort_steps(steps)[0], start, end)
    run_steps(run, steps, retry=retry)
    return workspace.alerts.read(run.dates)


def run_steps(
    run: RunContext,
    steps: Collection[str],
    run_id: str | None = None,
    retry: Retry = Retry(),
) -> list[str]:
    """Run the given steps in pipeline order and return the names of those that ran.

    With a ``run_id``, each step writes a completion marker, so a restart for the same dates skips it.
    The marker stores the step's `RunContext.bounds`, so downstream steps don't have to count its output.
    """
    pending_steps = _sort_steps(steps)
    if not run.dates:
        return []
    date_range = f"{min(run.dates)}_{max(run.dates)}"
    marker_dir = run.workspace.root / "runs" / run_id / date_range if run_id else None
    completed_steps = [
        name for name in pending_steps if marker_dir and (marker_dir / name).exists()
    ]
    pending_steps = [name for name in pending_steps if name not in completed_steps]
    run = replace(
        run,
        bounds={name: _read_step_marker(marker_dir / name) for name in completed_steps},
    )
    for name in pending_steps:
        log.info("step %s for %s", name, date_range)
        with temporary_results(run.workspace.spark):
            _run_step_with_retry(name, run, retry)
        if marker_dir:
            _write_step_marker(marker_dir / name, run.bounds.get(name, {}))
    return pending_steps


def _write_step_marker(marker: Location, bounds: Mapping[date, int]) -> None:
    marker.write_text(
        json.dumps({day.isoformat(): max_rows for day, max_rows in bounds.items()})
    )


def _read_step_marker(marker: Location) -> dict[date, int]:
    """Read a step's bounds. An empty or truncated marker still marks the step complete, but gives no bounds."""
    try:
        return {
            date.fromisoformat(day): max_rows
            for day, max_rows in json.loads(marker.read_text()).items()
        }
    except json.JSONDecodeError:
        return {}


def _run_step_with_retry(name: str, run: RunContext, retry: Retry) -> None:
    for retries_left in range(retry.times, -1, -1):
        try:
            STEPS[name](run)
            return
        except (AnalysisException, ValueError):
            # Not retryable: an invalid column or missing input would fail the same way again.
            raise
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "step %s failed; %d more tries", name, retries_left, exc_info=True
            )
            time.sleep(retry.delay_seconds)


def _sort_steps(steps: Collection[str]) -> list[str]:
    if not steps or not STEPS.keys() >= set(steps):
        raise ValueError(f"choose steps from {', '.join(STEPS)}")
    return [name for name in STEPS if name in steps]


def _with_saved_dates(
    run: RunContext, first_step: str, start: date | None, end: date | None
) -> RunContext:
    if first_step == "filter" and run.raw_listings is not None:
        max_search_sizes = largest_searches(
            run.raw_listings.filter(within_dates(start, end))
        )
        return replace(
            run, dates=list(max_search_sizes), largest_searches=max_search_sizes
        )
    workspace = run.workspace
    input_table_by_step = {
        "filter": workspace.snapshots,
        "export": workspace.filtered.table,
        "load_listings": workspace.filtered.table,
        "analyse": workspace.listings,
        "load_figures": workspace.figure_batches,
        "alert": workspace.figures,
        "message": workspace.alerts,
    }
    return replace(run, dates=input_table_by_step[first_step].dates(start, end))
