"""Estimate an offer's fair price: its entry's price level times the effects of its title, condition and terms.

The effects are shared by all entries and fitted by ridge regression on log prices. Placeholder
prices such as 1 or 9999999 carry no signal and are excluded from the fit.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import date_literal
from pricetrail.functions.prices import clamp
from pricetrail.functions.text import fold_case_and_accents, extract_words
from pricetrail.models.features import (
    CONVERGENCE_PARAMS,
    bigrams,
    categorical_token,
    with_features,
)
from pricetrail.operators.groups import join_totals
from pricetrail.operators.medians import aggregate_with_median, with_group_median
from pricetrail.session import materialise

OFFER_KEYS = ["item_id", "listing_id"]
FEATURE_COLUMNS = [
    "title",
    "item_condition",
    "installments_rate",
    "shipping_free",
    "seller_id",
]

# A log price further than this from its entry's level (a factor of 33) is treated as a placeholder.
_MAX_EFFECT = 3.5

# Regularisation halves the estimated effect of a token seen on about this many offers.
_SHRINKAGE_OFFERS = 4.0


def train(listings: DataFrame, cutoff: date | None, path: str) -> int:
    """Train on rows up to and including ``cutoff`` and save effects and levels to the new directory ``path``.

    Returns the number of training iterations.
    """
    offers = (
        _known(listings, cutoff)
        .groupBy(*OFFER_KEYS, *FEATURE_COLUMNS)
        .agg(F.avg(F.log("price")).alias("log_price"))
    )
    examples = _with_tokens(
        with_group_median(offers, ["item_id"], "log_price", "usual", listings)
    )
    examples = examples.select(
        "item_id",
        "tokens",
        "log_price",
        (F.col("log_price") - F.col("usual")).alias("label"),
    )
    examples = materialise(examples, "priced-offers")
    inliers = examples.filter(F.abs("label") < _MAX_EFFECT).select("tokens", "label")
    # One neutral example allows the model to be fitted even when there is no history.
    neutral_example = listings.sparkSession.range(1, numPartitions=1).select(
        F.array().cast("array<string>"), F.lit(0.0)
    )
    penalty = _SHRINKAGE_OFFERS / (examples.count() + 1)
    estimator = LinearRegression(
        regParam=penalty, standardization=False, **CONVERGENCE_PARAMS
    )
    model = estimator.fit(with_features(inliers.union(neutral_example)))
    model.save(f"{path}/effects")

    # Subtract the effects so that bundles and accessories also inform their entry's price level.
    adjusted = _with_effect(examples, path).withColumn(
        "plain", F.col("log_price") - F.col("effect")
    )
    aggregate_with_median(
        adjusted, ["item_id"], "plain", "level", superset=examples
    ).write.parquet(f"{path}/levels")
    return model.summary.totalIterations


def get_new_offers(listings: DataFrame, cutoff: date | None) -> DataFrame:
    """Return offers first seen after ``cutoff``, as of their first day. Price never affects which row supplies features."""
    null_count = sum(F.col(name).isNull().cast("int") for name in FEATURE_COLUMNS)
    return (
        _filter_priced_listings(listings)
        .groupBy(*OFFER_KEYS)
        .agg(
            F.min("search_date").alias("first_seen"),
            F.min(F.struct("search_date", "price"))["price"].alias("price"),
            F.min(F.struct("search_date", null_count, *FEATURE_COLUMNS)).alias("first"),
        )
        .filter(F.col("first_seen") > date_literal(cutoff))
        .select(
            *OFFER_KEYS,
            "first_seen",
            "price",
            *(f"first.{name}" for name in FEATURE_COLUMNS),
        )
    )


def predict(offers: DataFrame, path: str) -> DataFrame:
    """Predict ``fair_price`` for offers whose entry has a price level in the saved model."""
    levels = offers.sparkSession.read.schema("item_id long, level double").parquet(
        f"{path}/levels"
    )
    return (
        _with_effect(_with_tokens(offers), path)
        .join(levels, "item_id")
        .select(
            *OFFER_KEYS,
            "first_seen",
            "price",
            F.exp(F.col("level") + F.col("effect")).alias("fair_price"),
        )
    )


def evaluate_holdout(
    predictions: DataFrame, listings: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return one row with the mean absolute log error of the predictions and of a per-entry median baseline."""
    medians = aggregate_with_median(
        _known(listings, cutoff), ["item_id"], "price", "median", superset=listings
    )
    return join_totals(predictions, medians, ["item_id"]).agg(
        F.count("*").alias("offers"),
        F.avg(F.abs(F.log("fair_price") - F.log("price"))).alias("model_error"),
        F.avg(F.abs(F.log("median") - F.log("price"))).alias("baseline_error"),
    )


def _filter_priced_listings(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("listing_id").isNotNull() & (F.col("price") > 0))


def _known(listings: DataFrame, cutoff: date | None) -> DataFrame:
    return _filter_priced_listings(listings).filter(
        F.col("search_date") <= date_literal(cutoff)
    )


def _with_effect(offers: DataFrame, path: str) -> DataFrame:
    scored = LinearRegressionModel.load(f"{path}/effects").transform(
        with_features(offers)
    )
    return scored.withColumn("effect", clamp(F.col("prediction"), _MAX_EFFECT))


def _with_tokens(offers: DataFrame) -> DataFrame:
    title_words = F.col("words")
    categorical_tokens = F.array(
        categorical_token("condition", F.col("item_condition")),
        categorical_token("interest_free", F.col("installments_rate") == 0),
        categorical_token("free_shipping", F.col("shipping_free")),
        categorical_token("seller", F.col("seller_id")),
        categorical_token("opening", F.get(title_words, 0)),
    )
    tokenized = offers.withColumn(
        "words",
        F.coalesce(extract_words(fold_case_and_accents(F.col("title"))), F.array()),
    )
    return tokenized.withColumn(
        "tokens", F.concat(categorical_tokens, title_words, bigrams(title_words))
    )
