"""Alerts on stored daily price stats, alert digests, and rule tuning reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import alert_tuning, blind_spots
from pricetrail.functions.dates import distinct_dates, latest_date
from pricetrail.operators import alerts
from pricetrail.operators.rules import profile_rules
from pricetrail.plans.daily import backfill
from pricetrail.plans.steps import write_alerts
from pricetrail.plans.workspace import Workspace
from pricetrail.queries.tables import open_table, open_tables
from pricetrail.queries.trial import RETRY, create_seeded_workspace
from pricetrail.schemas import PRODUCT_DAY_KEYS
from pricetrail.session import materialise


def alerts_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alerts for the latest date with daily stats."""
    daily_stats, rules = _open_figures_and_rules(spark, data_dir)
    return write_alerts(
        Workspace.scratch(spark, "alerts"),
        daily_stats,
        rules,
        distinct_dates(daily_stats)[-1:],
    )


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alerts for every date with daily stats."""
    daily_stats, rules = _open_figures_and_rules(spark, data_dir)
    return write_alerts(
        Workspace.scratch(spark, "alerts"),
        daily_stats,
        rules,
        distinct_dates(daily_stats),
    )


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a digest for each date with alerts and return the numbered message blocks."""
    blocks = alerts.build_digest_blocks(
        materialise(
            alerts.evaluate_rules(*_open_figures_and_rules(spark, data_dir)), "alerts"
        )
    )
    Workspace.scratch(spark, "messages").messages.write(blocks)
    return blocks


def alerts_prior_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for all dates, excluding each day from its own baseline."""
    return alerts.evaluate_rules(
        *_open_figures_and_rules(spark, data_dir), include_today=False
    )


def reissue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate all alert files and messages with a baseline of prior days only; return added and removed alerts."""
    workspace = create_seeded_workspace(spark, data_dir, "price_analysis")
    rules = open_table(spark, data_dir, "alert_config")
    dates = workspace.figures.dates()
    profile = profile_rules(rules)
    history_sizes = (
        alerts.measure_alert_history(workspace.figures.read(), dates, profile)
        if dates
        else None
    )
    run_backfill = partial(
        backfill,
        workspace,
        rules=rules,
        steps=["alert", "message"],
        retry=RETRY,
        profile=profile,
        sizes=history_sizes,
    )
    diff_columns = ["rule_id", *PRODUCT_DAY_KEYS, "variation"]
    before = materialise(run_backfill().select(diff_columns), "first-alerts")
    after = run_backfill(include_today=False).select(diff_columns)
    blocks_by_date = {
        day: manifest["blocks"]
        for day, manifest in workspace.messages.manifests().items()
    }
    return alert_tuning.compare_alerts(before, after, blocks_by_date)


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the changes flagged by each rule persisted or reverted within a week."""
    daily_stats, rules = _open_figures_and_rules(spark, data_dir)
    return alert_tuning.alert_outcomes(
        alerts.evaluate_rules(daily_stats, rules), daily_stats
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alerts on consecutive days into episodes per rule and product."""
    return alert_tuning.alert_episodes(
        alerts.evaluate_rules(*_open_figures_and_rules(spark, data_dir))
    )


def suspect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that may be false positives caused by failed or missing pages."""
    pages, search_config = open_tables(spark, data_dir, "search_pages", "search_config")
    return blind_spots.find_incomplete_fetch_alerts(
        *_open_figures_and_rules(spark, data_dir), pages, search_config
    )


def silent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configured products that cannot trigger alerts because they have no stats for the latest date."""
    return blind_spots.find_stale_products(
        *open_tables(spark, data_dir, "search_config", "price_analysis")
    )


def rule_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule comparison for the latest date, including those that trigger no alert."""
    daily_stats, rules = _open_figures_and_rules(spark, data_dir)
    return alerts.compute_rule_variations(daily_stats, rules, latest_date(daily_stats))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored products each alert rule covers, including rules that cover none."""
    return alert_tuning.rule_coverage(
        *open_tables(spark, data_dir, "alert_config", "price_analysis")
    )


def trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-, 3- and 7-day averages of each product's four metrics, as used for alerting."""
    return alert_tuning.trailing_averages(open_table(spark, data_dir, "price_analysis"))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alerts over a grid of metrics, periods and thresholds."""
    return alert_tuning.threshold_backtest(
        open_table(spark, data_dir, "price_analysis")
    )


def _open_figures_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return open_tables(spark, data_dir, "price_analysis", "alert_config")
