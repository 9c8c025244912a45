"""Tests for the built-in queries on sample, edge-case and empty tables, including parity with their reference SQL."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pricetrail.queries.catalog import QUERIES
from pricetrail.queries.sql import has_statement
from tests.comparing import assert_matches_sql

QUERY_CATALOGUE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Queries with a fallback execution path for groups that are too large for a single task.
SCALABLE_QUERIES = [
    "alert_digest",
    "alert_outcomes",
    "alerts_for_day",
    "alerts_prior_days",
    "analyse_prices",
    "attribute_prices",
    "cheapest_offers",
    "filter_accuracy",
    "filter_funnel",
    "filter_listings",
    "free_shipping_limit_sweep",
    "keyword_candidates",
    "offer_term_premiums",
    "outlier_bounds",
    "per_product_export",
    "price_rollup",
    "repeated_listing_effect",
    "search_config_check",
    "seller_price_position",
    "stream_daily_prices",
    "threshold_backtest",
]

# Physical plan nodes for all-pairs joins, row-at-a-time Python UDFs and table broadcasts.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "BroadcastExchange",
)


@pytest.fixture(scope="class")
def written(spark):
    """Record the DataFrames written by each Spark session."""
    dfs_by_session = defaultdict(list)
    df_class = type(spark.range(0))
    original_write_getter = df_class.write.fget

    def record_write(df):
        dfs_by_session[df.sparkSession].append(df)
        return original_write_getter(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(record_write))
        yield dfs_by_session


@pytest.fixture(scope="class")
def result_of(request, spark, tables, written):
    """Yield a result lookup for the class's selected queries, run concurrently because small jobs use few cores."""

    def run_query(name):
        session = spark.newSession()
        for key, value in request.cls.settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, tables)

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(selected_queries)
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def tables(request):
    return request.getfixturevalue(request.cls.data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnTheSampleTables:
    data, settings = "small_sample", {}

    def test_result_matches_sql(self, result_of, tables, name):
        assert_matches_sql(result_of(name), name, tables)


@pytest.mark.parametrize("name", QUERIES)
class TestOnOddTablesWithoutBroadcasts:
    data = "odd_data"
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }

    def test_result_matches_sql_and_all_plans_avoid_unscalable_nodes(
        self, result_of, tables, written, capsys, name
    ):
        result_df = result_of(name)
        if has_statement(name):
            assert_matches_sql(result_df, name, tables)
        for df in (*written[result_df.sparkSession], result_df):
            df.explain()
        plan = capsys.readouterr().out
        assert [node for node in UNSCALABLE_NODES if node in plan] == []


@pytest.mark.parametrize("name", QUERIES)
class TestOnEmptyTables:
    data, settings = "no_data", {}

    def test_handles_empty_input(self, result_of, name):
        rows = result_of(name).collect()
        if name == "threshold_backtest":
            assert [row.alerts for row in rows] == [0] * 60
        else:
            assert rows == []

    def test_schema_matches_documentation(self, result_of, name):
        section = (
            QUERY_CATALOGUE_PATH.read_text(encoding="utf-8")
            .split(f"### {name}\n")[1]
            .split("##")[0]
        )
        assert result_of(name).dtypes == re.findall(
            r"`(\w+)` (\w+)", section.split("Returns:")[1]
        )
