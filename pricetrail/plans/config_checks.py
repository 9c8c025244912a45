"""Checks to run after editing a configuration file. Invalid entries are reported without failing the job."""

from pyspark.sql import DataFrame

from pricetrail.operators.validation import (
    check_alert_config,
    check_search_config,
    is_flagged_entry,
    is_flagged_rule,
)
from pricetrail.plans.workspace import Workspace
from pricetrail.sources.config_files import read_alert_config, read_search_config


def check_search_file(workspace: Workspace, path: str) -> DataFrame:
    """Return every search entry with its validation flags, and write the flagged entries to a report."""
    results_df = check_search_config(read_search_config(workspace.spark, path))
    workspace.report_rows("flagged_searches", results_df.filter(is_flagged_entry()))
    return results_df


def check_rule_file(workspace: Workspace, path: str) -> DataFrame:
    """Return every alert rule with its verdict and scope, and write the flagged rules to a report."""
    results_df = check_alert_config(read_alert_config(workspace.spark, path))
    workspace.report_rows("flagged_rules", results_df.filter(is_flagged_rule()))
    return results_df
