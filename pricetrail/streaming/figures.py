"""Streaming jobs that maintain daily price statistics and their alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.dates import distinct_dates, on_dates, shift_date
from pricetrail.operators.alerts import evaluate_rules, may_exceed_write_capacity
from pricetrail.operators.groups import join_totals, repartition_by_date
from pricetrail.operators.medians import aggregate_with_median
from pricetrail.operators.rules import profile_rules
from pricetrail.schemas import (
    ALERTS,
    DAILY_FIGURES,
    DATE,
    DOUBLE,
    LONG,
    PRICE_ANALYSIS,
    PRODUCT_KEYS,
    PRODUCT_DAY_KEYS,
    TEXT,
    extend_schema,
    make_struct,
)
from pricetrail.sources.dated_table import DatedTable
from pricetrail.streaming.job import TableMergeJob, format_batch_name

PRICE_COUNTS = make_struct(
    search_date=DATE,
    product_category=TEXT,
    product_name=TEXT,
    price=DOUBLE,
    rows=LONG,
    load_date=DATE,
)


class DailyPrices(TableMergeJob):
    """Maintain daily price statistics per product over all filtered listings received so far.

    An exact median needs every price, and one product may have too many for a state store record.
    Price counts are stored in a table instead, and each batch recomputes its products and dates from it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.prices = DatedTable(spark, f"{folder}/prices", PRICE_COUNTS)
        self.figures = DatedTable(
            spark,
            f"{folder}/figures",
            extend_schema(DAILY_FIGURES, last_load_date=DATE),
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        grouped = batch.groupBy(*PRODUCT_DAY_KEYS, "price")
        return grouped.agg(
            F.count("*").alias("rows"), F.max("load_date").alias("load_date")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch_dates = distinct_dates(batch)
        affected_keys = batch.select(*PRODUCT_DAY_KEYS).distinct()
        has_only_new_dates = set(batch_dates).isdisjoint(self.prices.dates())
        self.prices.append(batch, once=format_batch_name(batch_id))
        price_counts = self.prices.read(batch_dates)
        daily_stats = aggregate_with_median(
            (
                price_counts
                if has_only_new_dates
                else join_totals(
                    price_counts, affected_keys, PRODUCT_DAY_KEYS, "left_semi"
                )
            ),
            PRODUCT_DAY_KEYS,
            "price",
            "price_median",
            F.sum("rows").cast("int").alias("price_count"),
            (F.sum(F.col("price") * F.col("rows")) / F.sum("rows")).alias("price_mean"),
            F.min("price").alias("price_min"),
            F.max("load_date").alias("last_load_date"),
            weight="rows",
            superset=price_counts,
        )
        self.figures.upsert(
            daily_stats, affected_keys, batch_dates, once=format_batch_name(batch_id)
        )

    def read(self) -> DataFrame:
        return self.figures.read()


class LiveAlerts(TableMergeJob):
    """Maintain alerts over all price statistics so far. A late row updates the alerts whose averages include it."""

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame):
        super().__init__(spark, folder)
        self.rules = rules
        self.profile = profile_rules(rules)
        self.reach = self.profile.longest_period
        self.figures = DatedTable(spark, f"{folder}/figures", PRICE_ANALYSIS)
        self.alerts = DatedTable(spark, f"{folder}/alerts", ALERTS)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch_dates = distinct_dates(batch)
        if not batch_dates:
            return
        has_late_data = bool(self.figures.dates(batch_dates[0]))
        self.figures.append(
            repartition_by_date(batch), once=format_batch_name(batch_id), clustered=True
        )
        affected_dates = [
            day
            for day in self.figures.dates()
            if any(
                0 <= (day - batch_date).days <= self.reach for batch_date in batch_dates
            )
        ]
        products = batch.select(*PRODUCT_KEYS).distinct()
        history = self.figures.read(
            self.figures.dates(
                shift_date(affected_dates[0], -self.reach), affected_dates[-1]
            )
        )
        affected_history = (
            join_totals(history, products, PRODUCT_KEYS, "left_semi")
            if has_late_data
            else history
        )
        alerts = evaluate_rules(
            affected_history,
            self.rules,
            affected_dates[0],
            affected_dates[-1],
            profile=self.profile,
        )
        stale_keys = products.hint("rebalance")
        is_large = may_exceed_write_capacity(history, affected_dates, self.profile)
        self.alerts.upsert(
            alerts.filter(on_dates(affected_dates)),
            stale_keys,
            affected_dates,
            once=format_batch_name(batch_id),
            counted=is_large,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
