"""Tests for the core physical plans: predicate pushdown, pruning and shuffle counts."""

import re

import pytest
from pyspark.sql import functions as F

from pricetrail.functions.dates import on_dates
from pricetrail.operators.alerts import evaluate_rules
from pricetrail.operators.figures import compute_daily_figures
from pricetrail.operators.filters import filter_listings
from pricetrail.operators.groups import GROUP_LIMIT_SETTING
from pricetrail.sources.inputs import read_table, read_tables
from tests.building import (
    day,
    make_search_entry,
    make_price_stats,
    raw,
    make_alert_rule,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def find_file_scans(plan, table_name):
    return [
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    ]


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_filter_listings_pushes_down_predicates_and_shuffles_by_key_once(
    spark, odd_data, plan_of
):
    plan = plan_of(
        filter_listings(*read_tables(spark, odd_data, "raw_listings", "search_config"))
    )
    (scan,) = find_file_scans(plan, "raw_listings")
    assert "EqualTo(item_condition,new)" in scan and "saved_at" not in scan
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_single_date_figures_prune_partitions_and_columns(
    spark, odd_data, workspace, plan_of
):
    workspace.listings.append(read_table(spark, odd_data, "products_filtered"))
    plan = plan_of(
        compute_daily_figures(workspace.listings.read().filter(on_dates([day(1)])))
    )
    (scan,) = find_file_scans(plan, "products_filtered")
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-02", scan)
    assert (
        "ReadSchema: struct<price:double,product_category:string,product_name:string>"
        in scan
    )
    assert plan.count("Exchange") == 1 and "partial_" in plan


def test_single_date_alerts_scan_only_required_dates(spark, small_sample, plan_of):
    figures_df, rules_df = read_tables(
        spark, small_sample, "price_analysis", "alert_config"
    )
    plan = plan_of(evaluate_rules(figures_df, rules_df, day(170), day(170)))
    for scan in find_file_scans(plan, "price_analysis"):
        date_filters = set(re.findall(r"(\w+)\(search_date,", scan))
        assert date_filters in ({"EqualTo"}, {"GreaterThanOrEqual", "LessThanOrEqual"})
    assert (
        set(re.findall(r"RangeFrame, ([^,]+),", plan)) == {"unboundedpreceding$()"}
        and "NestedLoop" not in plan
    )


def test_full_history_alerts_scan_prices_once(spark, small_sample, plan_of):
    plan = plan_of(
        evaluate_rules(
            *read_tables(spark, small_sample, "price_analysis", "alert_config")
        )
    )
    assert (
        sum("price_mean" in scan for scan in find_file_scans(plan, "price_analysis"))
        == 1
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_rules_with_same_metric_and_period_share_moving_average(frames, plan_of):
    plan = plan_of(
        evaluate_rules(
            frames.figures(make_price_stats(0, 1.0)),
            frames.rules(make_alert_rule(), make_alert_rule(rule_id=2)),
        )
    )
    assert plan.index("Generate inline(rules") < plan.index("Window")


def test_rules_for_skewed_product_span_partitions_without_shuffling_histories(
    frames, plan_of, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rules_df = frames.rules(
        *(
            make_alert_rule(rule_id=rule_id, product_name="kettle")
            for rule_id in range(20_000)
        )
    )
    alerts_df = evaluate_rules(
        frames.figures(make_price_stats(0, 1.0), make_price_stats(1, 2.0)), rules_df
    )
    assert "Exchange" not in plan_of(alerts_df).split("SortMergeJoin")[0]
    partition_sizes = count_rows_per_partition(alerts_df)
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 10_000


@pytest.mark.parametrize("dates", [1, 23])
def test_skewed_search_entry_is_split_across_partitions(
    spark, frames, configure, tmp_path, dates
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure(GROUP_LIMIT_SETTING, 5_000)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.maxPartitionBytes", "1MB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64KB")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64KB")
    row_id = F.col("id")
    generated_columns = {
        "item_id": F.when(row_id % 3 == 0, 0).otherwise(row_id % 200),
        "price": row_id + 1e6,
    }
    generated_columns["search_date"] = F.date_add(
        F.lit(day(0)), (row_id % dates).cast("int")
    )
    default_columns = {name: F.lit(value) for name, value in raw().items()}
    listings_df = spark.range(90_000, numPartitions=12).withColumns(
        default_columns | generated_columns
    )
    listings_df.write.parquet(str(tmp_path / "raw"))

    entries_df = frames.entries(
        *(make_search_entry(item_id=item_id) for item_id in range(200))
    )
    filtered_df = filter_listings(spark.read.parquet(str(tmp_path / "raw")), entries_df)
    partition_sizes = count_rows_per_partition(filtered_df)
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000
