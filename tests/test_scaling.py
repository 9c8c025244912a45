"""Test how partition sizes, driver load and disk usage scale with input size."""

import gzip
import time

import pytest
from pyspark.sql import functions as F

from pricetrail.analytics import alert_tuning
from pricetrail.operators.alerts import build_digest_blocks, evaluate_rules
from pricetrail.operators.groups import GROUP_LIMIT_SETTING, TASK_ROWS_SETTING
from pricetrail.operators.rules import attach_rules, profile_rules
from pricetrail.plans import daily
from pricetrail.schemas import LISTING, SEARCH_KEYS
from pricetrail.session import materialise
from pricetrail.sources.files import PLAIN_JSON_SETTING
from pricetrail.sources.product_files import ProductExport
from pricetrail.sources.snapshots import flatten_snapshots, build_snapshot_records
from pricetrail.streaming.figures import LiveAlerts
from tests.building import (
    list_data_files,
    day,
    make_search_entry,
    make_price_stats,
    read_json_lines,
    raw,
    make_alert_rule,
    stored,
)
from tests.comparing import assert_same_rows, get_sorted_column


def generate_rows(spark, count, template_row, **column_overrides):
    literal_columns = {name: F.lit(value) for name, value in template_row.items()}
    # Materialise the rows so that constant folding cannot eliminate a literal join key.
    return materialise(
        spark.range(count).withColumns(literal_columns | column_overrides).drop("id")
    )


def make_prefixed_id(prefix, id_col):
    return F.concat(F.lit(prefix), id_col.cast("string"))


def generate_rising_price_stats(spark, products, days):
    offset = (F.col("id") % days).cast("int")
    column_overrides = {
        "search_date": F.date_add(F.lit(day(0)), offset),
        "price_mean": offset + 1.0,
    }
    product_name = make_prefixed_id("p", F.floor(F.col("id") / days))
    return generate_rows(
        spark,
        products * days,
        make_price_stats(0, 1.0),
        product_name=product_name,
        **column_overrides,
    )


def searches(spark, count, days, results):
    id_col = F.col("id")
    search_date = F.date_add(
        F.lit(day(0)), (F.floor(id_col / count) % days).cast("int")
    )
    listings_df = generate_rows(
        spark,
        count * days * results,
        raw(),
        item_id=id_col % count,
        search_date=search_date,
    )
    return listings_df, generate_rows(
        spark,
        count,
        make_search_entry(keywords=["combo"]),
        item_id=id_col,
        product_name=make_prefixed_id("p", id_col),
    )


def make_five_alert_rules(frames):
    return frames.rules(
        *(
            make_alert_rule(rule_id=period, alert_period=period)
            for period in range(1, 6)
        )
    )


def count_rows_per_partition(df):
    return get_sorted_column(df.groupBy(F.spark_partition_id()).count(), "count")


def spy_on_writes(table, monkeypatch):
    """Return a list that collects the row count of each Spark partition written to ``table``."""
    original_save, partition_sizes = table._save, []

    def save_spy(df, *args):
        partition_sizes.extend(count_rows_per_partition(df))
        original_save(df, *args)

    monkeypatch.setattr(table, "_save", save_spy)
    return partition_sizes


def assert_compressed(table):
    compressed_contents = [path.read_bytes() for path in list_data_files(table.root)]
    assert 3 * sum(map(len, compressed_contents)) < sum(
        len(gzip.decompress(content)) for content in compressed_contents
    )


def test_partitioning_export_by_product_adds_limited_overhead(spark, workspace):
    def time_export(products):
        start_time = time.monotonic()
        workspace.product_export.write(
            generate_rows(
                spark,
                6000,
                stored(),
                product_name=make_prefixed_id("p", F.col("id") % products),
            )
        )
        return time.monotonic() - start_time

    baseline_seconds = time_export(1)
    assert time_export(6000) < 3 * baseline_seconds + 10
    root = workspace.product_export.table.root
    assert (
        len({path.parent for path in list_data_files(root)})
        == len(read_json_lines(root))
        == 6000
    )


def test_export_supports_non_local_filesystem(spark, frames, tmp_path, configure):
    configure("fs.viewfs.mounttable.exports.link./store", tmp_path.as_uri())
    export = ProductExport(spark, "viewfs://exports/store/products")
    export.write(frames.stored(stored(), stored(product_name="a/b")))
    assert get_sorted_column(export.read(), "product_name") == ["a/b", "kettle"]
    assert (
        len({path.parent for path in list_data_files(tmp_path)})
        == len(read_json_lines(tmp_path))
        == 2
    )


def test_export_read_avoids_one_task_per_product(spark, workspace, configure):
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    configure("spark.sql.sources.parallelPartitionDiscovery.parallelism", 10_000)
    sc = spark.sparkContext
    export = workspace.product_export
    num_products = 40 * sc.defaultParallelism
    export.write(
        generate_rows(
            spark,
            num_products,
            stored(),
            product_name=make_prefixed_id("p", F.col("id")),
        )
    )
    sc.setLocalProperty("spark.jobGroup.id", "reading-export")
    try:
        assert get_sorted_column(export.read(), "product_name") == sorted(
            f"p{i}" for i in range(num_products)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("reading-export")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )
        < num_products / 4
    )


def test_export_read_fails_on_malformed_record(frames, workspace):
    workspace.product_export.write(frames.stored(stored()))
    (part_file,) = list_data_files(workspace.product_export.table.root)
    # The malformed record is synthetic test data.
    part_file.write_text('{"title": "cut o\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        workspace.product_export.read().collect()


def test_compresses_large_alert_files_but_not_messages(
    spark, frames, workspace, configure
):
    def backfill_alerts():
        return daily.backfill(
            workspace, rules=frames.rules(make_alert_rule()), steps=["alert", "message"]
        ).collect()

    workspace.figures.append(generate_rising_price_stats(spark, products=200, days=3))
    uncompressed_alerts = backfill_alerts()
    assert len(read_json_lines(workspace.alerts.root)) == 400
    configure(PLAIN_JSON_SETTING, 1000)
    assert_same_rows(backfill_alerts(), uncompressed_alerts, tolerance=0)
    assert_compressed(workspace.alerts)
    assert workspace.alerts.dates() == [day(0), day(1), day(2)]
    assert (
        list_data_files(workspace.messages.table.root)[0]
        .read_text()
        .startswith("Subject: ")
    )


def test_alert_episode_partitions_scale_with_rule_fan_out(spark, frames, configure):
    configure(TASK_ROWS_SETTING, 2000)
    alerts_df = evaluate_rules(
        generate_rising_price_stats(spark, products=2000, days=5),
        make_five_alert_rules(frames),
    )
    partition_sizes = count_rows_per_partition(alert_tuning.alert_episodes(alerts_df))
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 600


def test_large_backfill_compresses_intermediate_files(
    spark, frames, workspace, configure
):
    configure(PLAIN_JSON_SETTING, 1000)
    listings_df, entries_df = searches(spark, count=100, days=2, results=10)
    daily.backfill(
        workspace,
        rules=frames.rules(make_alert_rule()),
        raw_listings=listings_df,
        entries=entries_df,
    )
    assert_compressed(workspace.filtered.table)
    assert_compressed(workspace.figure_batches)
    assert get_sorted_column(workspace.figures.read(), "price_count") == [10] * 200
    assert workspace.filtered.read_product(day(1), "kitchen", "p7").count() == 10


def test_large_streaming_alert_batch_is_upserted_in_small_partitions(
    spark, frames, tmp_path, configure, monkeypatch
):
    configure(TASK_ROWS_SETTING, 2000)
    job = LiveAlerts(spark, str(tmp_path), make_five_alert_rules(frames))
    partition_sizes = []
    original_upsert = job.alerts.upsert

    def upsert_spy(df, *args, **kwargs):
        partition_sizes.extend(count_rows_per_partition(df))
        original_upsert(df, *args, **kwargs)

    monkeypatch.setattr(job.alerts, "upsert", upsert_spy)
    job.process(generate_rising_price_stats(spark, products=2000, days=5), 0)
    assert (
        job.read().count() == sum(partition_sizes) == 40_000
        and max(partition_sizes) < 2400
    )


def test_large_snapshots_reuse_shuffle_to_write_few_compressed_files(
    spark, workspace, configure
):
    configure(PLAIN_JSON_SETTING, 1000)
    configure(TASK_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    listings_df, entries_df = searches(spark, count=100, days=10, results=10)
    snapshots_df = build_snapshot_records(listings_df, entries_df)
    workspace.snapshots.replace(snapshots_df, clustered=True)
    partition_sizes = count_rows_per_partition(snapshots_df)
    assert (
        max(partition_sizes) < 100
        and len(list_data_files(workspace.snapshots.root)) <= len(partition_sizes) + 10
    )
    assert_compressed(workspace.snapshots)
    columns = [*SEARCH_KEYS, *LISTING.names]
    assert_same_rows(
        flatten_snapshots(workspace.snapshots.read()).select(columns),
        listings_df.select(columns),
    )


def test_digest_blocks_for_many_dates_are_numbered_in_small_partitions(
    spark, frames, configure
):
    configure(TASK_ROWS_SETTING, 1000)
    blocks_df = build_digest_blocks(
        evaluate_rules(
            generate_rising_price_stats(spark, products=20, days=301),
            make_five_alert_rules(frames),
        )
    )
    partition_sizes = count_rows_per_partition(
        blocks_df.filter(F.col("block_no") <= F.col("block_count"))
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2500


def test_alert_outcome_lookup_uses_small_partitions(
    spark, frames, configure, monkeypatch
):
    configure(TASK_ROWS_SETTING, 2000)
    original_aggregate = alert_tuning.aggregate_with_median
    partition_sizes = []

    def aggregate_spy(df, *args, **kwargs):
        partition_sizes.extend(count_rows_per_partition(df))
        return original_aggregate(df, *args, **kwargs)

    monkeypatch.setattr(alert_tuning, "aggregate_with_median", aggregate_spy)
    stats_df = generate_rising_price_stats(spark, products=2000, days=5)
    outcomes_df = alert_tuning.alert_outcomes(
        evaluate_rules(stats_df, frames.rules(make_alert_rule())), stats_df
    )
    assert_same_rows(outcomes_df, [(1, "up", 8000, 2000, 6000, 0, 2000, 1.0)])
    assert sum(partition_sizes) == 2000 * (3 + 2 + 1) and max(partition_sizes) < 1200


def test_alert_backfill_uses_small_partitions(
    spark, frames, workspace, configure, monkeypatch
):
    configure(TASK_ROWS_SETTING, 2000)
    original_replace = workspace.alerts.replace
    partition_sizes = []

    def replace_spy(df, *args, **kwargs):
        partition_sizes.extend(count_rows_per_partition(df))
        original_replace(df, *args, **kwargs)

    monkeypatch.setattr(workspace.alerts, "replace", replace_spy)
    workspace.figures.append(generate_rising_price_stats(spark, products=2000, days=5))
    alerts_df = daily.backfill(
        workspace, rules=make_five_alert_rules(frames), steps=["alert"]
    )
    assert (
        alerts_df.count() == sum(partition_sizes) == 40_000
        and max(partition_sizes) < 2400
    )
    assert len(list_data_files(workspace.alerts.root)) == 5


def test_lookback_partition_size_stays_bounded_as_product_count_grows(
    spark, frames, configure
):
    configure(TASK_ROWS_SETTING, 2000)
    for num_products in (1000, 4000):
        stats_df = generate_rising_price_stats(spark, num_products, days=5)
        partition_sizes = count_rows_per_partition(
            evaluate_rules(stats_df, make_five_alert_rules(frames), include_today=False)
        )
        assert sum(partition_sizes) == 20 * num_products and max(partition_sizes) < 2400


def test_streaming_alerts_and_stats_are_written_in_small_partitions(
    spark, frames, tmp_path, configure, monkeypatch
):
    configure(TASK_ROWS_SETTING, 2000)
    configure(GROUP_LIMIT_SETTING, 2000)
    job = LiveAlerts(spark, str(tmp_path), frames.rules(make_alert_rule()))
    stats_partition_sizes = spy_on_writes(job.figures, monkeypatch)
    alert_partition_sizes = spy_on_writes(job.alerts, monkeypatch)
    job.process(generate_rising_price_stats(spark, products=3000, days=3), 0)
    job.process(frames.figures(make_price_stats(0, 3.0, product_name="p7")), 1)
    assert sum(stats_partition_sizes) == 9001 and max(stats_partition_sizes) < 2000
    assert (
        sum(alert_partition_sizes) == 6000 + 3001 and max(alert_partition_sizes) < 2000
    )
    updated_df = (
        job.read()
        .filter(F.col("product_name") == "p7")
        .select("search_date", "new_value", "old_value")
    )
    assert_same_rows(
        updated_df, [(day(0), 1.0, 2.0), (day(0), 3.0, 2.0), (day(2), 3.0, 2.5)]
    )
    assert job.read().count() == 6001


def test_long_backfill_writes_small_partitions_without_splitting_dates(
    spark, frames, workspace, configure, monkeypatch
):
    configure(TASK_ROWS_SETTING, 1000)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1MB")
    workspace.figures.append(generate_rising_price_stats(spark, products=400, days=12))
    partition_sizes = spy_on_writes(workspace.alerts, monkeypatch)
    rules_df = frames.rules(
        make_alert_rule(),
        *(make_alert_rule(rule_id=rule_id, alert_threshold=9.0) for rule_id in (2, 3)),
    )
    alerts_df = daily.backfill(workspace, rules=rules_df, steps=["alert"])
    assert (
        alerts_df.count() == sum(partition_sizes) == 4400
        and max(partition_sizes) <= 1000
    )
    assert (
        len(list_data_files(workspace.alerts.root))
        == len(workspace.alerts.dates())
        == 12
    )


def test_long_history_with_many_rules_is_split_across_partitions(
    spark, frames, configure
):
    configure(TASK_ROWS_SETTING, 10_000)
    configure(GROUP_LIMIT_SETTING, 10_000)
    rules_df = frames.rules(
        *(
            make_alert_rule(rule_id=days, alert_period=days, product_name="p0")
            for days in range(1, 41)
        )
    )
    alerts_df = evaluate_rules(
        generate_rising_price_stats(spark, products=1, days=3001),
        rules_df,
        include_today=False,
    )
    expected_average = (
        F.greatest(F.col("new_value") - F.col("alert_period"), F.lit(1))
        + F.col("new_value")
        - 1
    ) / 2
    partition_sizes = count_rows_per_partition(
        alerts_df.filter(F.col("old_value") == expected_average)
    )
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 60_000


def test_rule_skew_on_one_product_does_not_replicate_other_histories(
    spark, frames, configure
):
    configure(GROUP_LIMIT_SETTING, 2500)
    skewed_rules = [
        make_alert_rule(rule_id=rule_id, product_name="p0") for rule_id in range(40)
    ]
    rules_df = frames.rules(
        *skewed_rules,
        *(make_alert_rule(rule_id=rule_id) for rule_id in (100, 200, 300)),
    )
    stats_df = generate_rising_price_stats(spark, products=11, days=5)
    series_df = attach_rules(stats_df, stats_df, rules_df, profile_rules(rules_df))
    assert series_df.filter(F.col("product_name") != "p0").count() == 50
    assert series_df.select(F.explode("rules")).count() == 5 * (40 + 3 * 11)
