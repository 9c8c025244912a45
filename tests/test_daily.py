"""Tests for the daily job and backfill: output files, reruns, retries and restarts."""

from dataclasses import replace

import pytest

from pricetrail.plans import daily
from pricetrail.plans.steps import STEPS, RunContext
from pricetrail.plans.workspace import Workspace
from pricetrail.sources.snapshots import build_snapshot_records
from tests.building import (
    make_response_body,
    list_data_files,
    day,
    make_search_entry,
    make_price_stats,
    read_json_lines,
    page,
    raw,
    result,
    make_alert_rule,
    stored,
)
from tests.comparing import assert_same_rows, get_sorted_column

NO_DELAY_RETRY = daily.Retry(delay_seconds=0)


@pytest.fixture
def run(frames, workspace):
    """Return the run context for a day on which the kettle's mean price has doubled to 20000."""
    workspace.figures.append(frames.figures(make_price_stats(0, 10000.0)))
    results = [
        result(price=19000),
        result(price=21000),
        result(title="Combo"),
        result(price=20000, seller=None),
    ]
    pages = frames.pages(
        page(search_date=day(1), body=make_response_body(results, 4)),
        page(search_date=day(1), item_id=2, body=None),
    )
    entries = frames.entries(
        make_search_entry(keywords=["combo"]), make_search_entry(item_id=2)
    )
    rules = frames.rules(make_alert_rule(), make_alert_rule(alert_period=0))
    return RunContext(
        workspace, [day(1)], day(2), pages=pages, entries=entries, rules=rules
    )


def run_day(context):
    return daily.run_day(
        context.workspace,
        *context.dates,
        context.pages,
        context.entries,
        context.rules,
        context.load_date,
        retry=NO_DELAY_RETRY,
    )


def list_warehouse_files(workspace):
    return list_data_files(workspace.listings.root) + list_data_files(
        workspace.figures.root
    )


def make_flaky_step(times, error=OSError):
    """Return a step that raises `error` on its first `times` calls and tracks its call count."""

    def step(context):
        step.calls += 1
        if step.calls <= times:
            raise error("step failed")

    step.calls = 0
    return step


def test_daily_job_runs_end_to_end_and_rerun_leaves_warehouse_unchanged(run, frames):
    workspace = run.workspace
    assert_same_rows(
        run_day(run).select("new_value", "old_value", "variation"),
        [(20000.0, 15000.0, 0.25)],
    )
    assert get_sorted_column(workspace.unreadable_pages.read(), "item_id") == [2]
    assert [
        len(record["listings"]) for record in read_json_lines(workspace.snapshots.root)
    ] == [4]
    assert (
        workspace.product_export.read_product(day(1), "kitchen", "kettle").count() == 3
    )
    assert get_sorted_column(workspace.quarantine.read(), "reason") == [
        "seller_id is null"
    ]
    assert get_sorted_column(workspace.listings.read(), "load_date") == [day(2), day(2)]
    assert [
        row["reason"]
        for row in read_json_lines(workspace.root / "reports" / "skipped_rules")
    ] == ["bad_period"]
    (message_file,) = list_data_files(workspace.messages.table.root)
    assert "kitchen kettle | mean | 1 | 20000.00 | 15000.00" in message_file.read_text()

    files_before_rerun = list_warehouse_files(workspace)
    assert run_day(
        replace(run, rules=frames.rules(make_alert_rule(alert_threshold=0.3)))
    ).isEmpty()
    assert (
        list_warehouse_files(workspace) == files_before_rerun
        and workspace.quarantine.read().count() == 1
    )
    assert list_data_files(workspace.messages.table.root) == []


def test_daily_job_and_backfill_can_exclude_current_day_from_baseline(run):
    def read_message():
        return "".join(
            part.read_text()
            for part in list_data_files(run.workspace.messages.table.root)
        )

    daily.run_day(
        run.workspace,
        day(1),
        run.pages,
        run.entries,
        run.rules,
        retry=NO_DELAY_RETRY,
        include_today=False,
    )
    assert [row["old_value"] for row in read_json_lines(run.workspace.alerts.root)] == [
        10000.0
    ]
    assert "20000.00 | 10000.00 | 0.500" in read_message()
    for options, expected_average in [
        ({}, "15000.00"),
        ({"include_today": False}, "10000.00"),
    ]:
        daily.backfill(
            run.workspace,
            rules=run.rules,
            steps=["alert", "message"],
            retry=NO_DELAY_RETRY,
            **options,
        )
        assert f"20000.00 | {expected_average}" in read_message()


def test_day_without_pages_writes_empty_alert_file_and_no_message(run):
    assert run_day(replace(run, dates=[day(5)])).isEmpty()
    assert [
        path.stat().st_size
        for path in list_data_files(run.workspace.alerts.folder(day(5)))
    ] == [0]
    assert run.workspace.listings.dates() == run.workspace.messages.table.dates() == []


def test_snapshot_is_overwritten_only_when_pages_exist(run, frames):
    def extract_and_count_listings(pages):
        daily.run_steps(replace(run, pages=pages), ["extract"], retry=NO_DELAY_RETRY)
        return sum(
            len(record["listings"])
            for record in read_json_lines(run.workspace.snapshots.root)
        )

    assert extract_and_count_listings(run.pages) == 4
    assert extract_and_count_listings(frames.pages()) == 4
    assert (
        extract_and_count_listings(
            frames.pages(page(search_date=day(1), body=make_response_body([], 0)))
        )
        == 0
    )


def test_price_stats_use_stored_rows_after_rejected_load(run, frames):
    run.workspace.listings.append(
        frames.stored(stored(search_date=day(1), price=5000.0))
    )
    assert get_sorted_column(run_day(run), "new_value") == [5000.0]


def test_restart_resumes_after_last_completed_step(run, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(STEPS, "load_figures", make_flaky_step(times=4))
        daily.run_steps(run, STEPS, "first-try", NO_DELAY_RETRY)
    assert (run.workspace.listings.dates(), run.workspace.figures.dates()) == (
        [day(1)],
        [day(0)],
    )

    resumed_steps = daily.run_steps(
        replace(run, pages=None), STEPS, "first-try", NO_DELAY_RETRY
    )
    assert resumed_steps == ["load_figures", "alert", "message", "export"]
    assert run.workspace.listings.read().count() == 2
    assert (
        len(list_data_files(run.workspace.alerts.root))
        == len(read_json_lines(run.workspace.alerts.root))
        == 1
    )


def test_reusing_run_id_for_another_date_does_not_skip_steps(run, monkeypatch):
    monkeypatch.setitem(STEPS, "export", make_flaky_step(times=0))
    executed_steps = [
        daily.run_steps(replace(run, dates=[day(offset)]), ["export"], "nightly")
        for offset in (1, 1, 2)
    ]
    assert executed_steps == [["export"], [], ["export"]]


def test_failed_step_is_retried_three_times(run, monkeypatch):
    monkeypatch.setitem(STEPS, "export", make_flaky_step(times=3))
    assert daily.run_steps(run, ["export"], retry=NO_DELAY_RETRY) == ["export"]
    assert STEPS["export"].calls == 4


def test_invalid_input_error_is_not_retried(run, monkeypatch):
    monkeypatch.setitem(STEPS, "export", make_flaky_step(times=1, error=ValueError))
    with pytest.raises(ValueError):
        daily.run_steps(run, ["export"], retry=NO_DELAY_RETRY)
    assert STEPS["export"].calls == 1


def test_backfill_matches_running_each_date_sequentially(spark, frames, tmp_path):
    listings = frames.raw(
        *(
            raw(search_date=day(offset), price=10000.0 + 700 * offset**2)
            for offset in (1, 2, 4, 9)
        )
    )
    rules = frames.rules(make_alert_rule(alert_period=3))
    batched, sequential = (
        Workspace(spark, str(tmp_path / name)) for name in ("together", "one-by-one")
    )
    for workspace in (batched, sequential):
        workspace.snapshots.replace(
            build_snapshot_records(listings, frames.entries(make_search_entry()))
        )
        workspace.figures.append(
            frames.figures(make_price_stats(2, 500.0), make_price_stats(5, 1.0))
        )

    alerts = daily.backfill(
        batched, day(0), day(6), rules, load_date=day(9), retry=NO_DELAY_RETRY
    )
    for offset in (1, 2, 4):
        daily.backfill(
            sequential,
            day(offset),
            day(offset),
            rules,
            load_date=day(9),
            retry=NO_DELAY_RETRY,
        )

    assert get_sorted_column(alerts, "new_value") == [500.0, 21200.0]
    assert (
        batched.listings.dates() == batched.alerts.dates() == [day(1), day(2), day(4)]
    )
    for table_name in ("listings", "figures", "alerts"):
        assert_same_rows(
            getattr(batched, table_name).read(), getattr(sequential, table_name).read()
        )


def test_backfill_runs_only_selected_steps(frames, workspace):
    workspace.listings.append(frames.stored(stored(), stored(search_date=day(3))))
    daily.backfill(
        workspace, start=day(1), steps=["load_figures", "analyse"], retry=NO_DELAY_RETRY
    )
    assert (workspace.figures.dates(), workspace.alerts.dates()) == ([day(3)], [])


@pytest.mark.parametrize(
    "steps", [["extract", "filter"], ["unknown"], [], ["filter", "alert"]]
)
def test_backfill_rejects_invalid_steps_and_alerts_without_rules(workspace, steps):
    with pytest.raises(ValueError):
        daily.backfill(workspace, steps=steps)
