"""Validate alert rules and match them to products."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.figures import HistorySizes, measure_history
from pricetrail.operators.groups import get_group_limit, repartition_for_load
from pricetrail.schemas import ALERT_CONFIG, METRICS, PRODUCT_KEYS
from pricetrail.session import materialise

# Matches any category or name in a rule. The comparison is exact: "ALL" is treated as a literal.
WILDCARD = "all"

RULE_COLUMNS = ["rule_id", "alert_type", "alert_period", "alert_threshold"]
SCOPE_KEYS = ["scope_category", "scope_name"]

_WILDCARD_SALT_BUCKETS = 256

# Each rule replicates its product's history. Size estimates assume at least this many rows per copy.
_MIN_ROWS_PER_RULE = 250


def invalid_rule_reason() -> Column:
    """Return the first reason a rule can't be evaluated, or null if it is valid."""
    return (
        F.when(
            reduce(or_, (F.col(name).isNull() for name in ALERT_CONFIG.names)),
            "missing_field",
        )
        .when(~F.col("alert_type").isin(*METRICS), "bad_type")
        .when(F.col("alert_period") < 1, "bad_period")
        .when(F.col("alert_threshold") < 0, "bad_threshold")
    )


def get_valid_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(invalid_rule_reason().isNull())


def skipped_rules(rules: DataFrame) -> DataFrame:
    """Return the rules excluded from evaluation, with a ``reason`` column."""
    return rules.withColumn("reason", invalid_rule_reason()).filter(
        F.col("reason").isNotNull()
    )


class RuleProfile(NamedTuple):
    """Statistics on the valid rules, including the longest lookback in days and the maximum rules per scope."""

    longest_period: int
    largest_scope: int
    # An estimate, used only for task sizing.
    rules_per_product: float


def profile_rules(rules: DataFrame) -> RuleProfile:
    scopes = get_valid_rules(rules).groupBy(*PRODUCT_KEYS)
    scopes = scopes.agg(
        F.max("alert_period").alias("period"), F.count("*").alias("rules")
    )
    any_category, any_name = (F.col(name) == WILDCARD for name in PRODUCT_KEYS)
    # A product belongs to one scope of each type, and a single category may contain most products.
    rules_per_product = sum(
        F.coalesce(
            agg_func(F.when(category_filter & name_filter, F.col("rules"))), F.lit(0)
        )
        for category_filter in (any_category, ~any_category)
        for name_filter, agg_func in ((any_name, F.max), (~any_name, F.avg))
    )
    return RuleProfile(
        *(
            value or 0
            for value in scopes.agg(
                F.max("period"), F.max("rules"), rules_per_product
            ).first()
        )
    )


def explode_scopes(products: DataFrame) -> DataFrame:
    """Explode each row into the scopes that match its product: exact, category only, name only and full wildcard."""
    scopes = [
        F.struct(category.alias("scope_category"), name.alias("scope_name"))
        for category in (F.col("product_category"), F.lit(WILDCARD))
        for name in (F.col("product_name"), F.lit(WILDCARD))
    ]
    return products.select("*", F.inline(F.array_distinct(F.array(*scopes))))


def rename_to_scope_keys(rules: DataFrame) -> DataFrame:
    return rules.withColumnsRenamed(dict(zip(PRODUCT_KEYS, SCOPE_KEYS)))


def match_rules_to_products(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per product and matching rule, using an equi-join on the scope.

    A scope with a wildcard name matches a whole category or all products, so its join key is salted
    and its rules are replicated to every salt bucket. Spark's size estimates miss this replication,
    so a sort-merge join is forced to prevent a broadcast.
    """
    any_name = F.col("scope_name") == WILDCARD
    product_salt = F.when(
        any_name, F.pmod(F.hash(*PRODUCT_KEYS), _WILDCARD_SALT_BUCKETS)
    ).otherwise(0)
    rule_salts = F.sequence(
        F.lit(0), F.when(any_name, _WILDCARD_SALT_BUCKETS - 1).otherwise(0)
    )
    return (
        explode_scopes(products.select(*PRODUCT_KEYS).distinct())
        .withColumn("salt", product_salt)
        .join(
            rename_to_scope_keys(rules)
            .withColumn("salt", F.explode(rule_salts))
            .hint("merge"),
            [*SCOPE_KEYS, "salt"],
        )
        .select(*PRODUCT_KEYS, *RULE_COLUMNS)
    )


def attach_rules(
    history: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    profile: RuleProfile,
    sizes: HistorySizes | None = None,
) -> DataFrame:
    """Join the ``history`` of ``products`` to their ``rules``, with one copy per metric and averaging period.

    Both sides grow with the number of products, so this uses a sort-merge join. The history is shuffled
    before the fan-out, and a window by product and ``lot`` needs no further shuffle. If a product's history
    rows times its rule count is too large for one task, its rules are hashed into salt buckets (``lot``) and
    its history is replicated to each. The partition count is based on the size after the fan-out, since that
    is what the window sorts. Callers may pass precomputed ``sizes`` for this history or a superset of it.
    """
    sizes = sizes or measure_history(history, F.lit(True))
    rules_per_bucket = max(
        1, get_group_limit(rules.sparkSession) // max(sizes.longest, _MIN_ROWS_PER_RULE)
    )
    matched_rules_df, estimated_rows = match_rules_to_products(
        products, rules
    ), sizes.rows * max(1, profile.rules_per_product)
    if profile.largest_scope > rules_per_bucket:
        join_keys = [*PRODUCT_KEYS, "lot"]
        num_buckets = F.coalesce("lots", F.lit(1))
        skewed_df = _find_skewed_products(matched_rules_df, sizes.products)
        estimated_rows = max(
            estimated_rows, skewed_df.agg(F.sum("load")).first()[0] or 0
        )
        replicated_df, matched_rules_df = (
            df.join(skewed_df.drop("load"), PRODUCT_KEYS, "left")
            for df in (history, matched_rules_df)
        )
        replicated_df = replicated_df.withColumn(
            "lot", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ).drop("lots")
        matched_rules_df = matched_rules_df.withColumn(
            "lot", F.pmod(F.hash("rule_id"), num_buckets)
        )
    else:
        join_keys, replicated_df, matched_rules_df = (
            PRODUCT_KEYS,
            history,
            matched_rules_df.withColumn("lot", F.lit(0)),
        )
    grouped_rules = repartition_for_load(
        matched_rules_df, join_keys, estimated_rows
    ).groupBy(*PRODUCT_KEYS, "lot", "alert_type", "alert_period")
    grouped_rules = grouped_rules.agg(
        F.collect_list(F.struct("rule_id", "alert_threshold")).alias("rules")
    )
    return repartition_for_load(replicated_df, join_keys, estimated_rows).join(
        grouped_rules.hint("merge"), join_keys
    )


def _find_skewed_products(matched_rules_df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Find products that need multiple salt buckets (``lots``), materialised so Spark knows the result is small."""
    counts_df = (
        matched_rules_df.groupBy(*PRODUCT_KEYS)
        .agg(F.count("*").alias("rules"))
        .join(sizes, PRODUCT_KEYS)
    )
    estimated_rows = F.col("rules") * F.greatest("rows", F.lit(_MIN_ROWS_PER_RULE))
    num_buckets = F.least(
        "rules", F.ceil(estimated_rows / get_group_limit(matched_rules_df.sparkSession))
    ).cast("int")
    bucket_counts_df = counts_df.select(
        *PRODUCT_KEYS,
        num_buckets.alias("lots"),
        (F.col("rules") * F.col("rows")).alias("load")
    )
    return materialise(bucket_counts_df.filter(F.col("lots") > 1), "crowded-products")
