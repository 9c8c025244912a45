"""Classify search results as the product itself, a bundle, an accessory or unrelated, using reviews as labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import date_literal
from pricetrail.functions.prices import clamp
from pricetrail.functions.text import (
    distinct_words,
    fold_case_and_accents,
    extract_words,
)
from pricetrail.models.features import (
    CONVERGENCE_PARAMS,
    categorical_token,
    with_features,
)
from pricetrail.operators.medians import with_group_median
from pricetrail.schemas import KINDS

RESULT_KEYS = ["item_id", "listing_id"]


def tokenize_results(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per entry and offer with the model's input ``tokens``.

    Tokens encode title words outside the search terms, the fraction of search terms matched, and the
    price relative to the entry's median. None identifies the product, so they generalise to new entries.
    """
    offers = (
        listings.dropna(subset="listing_id")
        .groupBy(*RESULT_KEYS)
        .agg(F.max("title").alias("title"), F.avg(F.log("price")).alias("level"))
    )
    entry_tokens = entries.select(
        "item_id",
        distinct_words(fold_case_and_accents(F.col("search_terms"))).alias("wanted"),
    )
    title_words = F.col("words")
    search_words = F.coalesce("wanted", F.array())
    match_ratio = F.try_divide(
        F.size(F.array_intersect(search_words, title_words)), F.size(search_words)
    )
    price_bucket = F.round(4 * clamp(F.col("level") - F.col("usual_level"), 3))
    categorical_tokens = F.array(
        categorical_token("price", price_bucket),
        categorical_token("price_band", F.round(price_bucket / 4)),
        categorical_token(
            "search_words", F.when(F.size(title_words) > 0, F.round(3 * match_ratio))
        ),
        categorical_token(
            "opening",
            F.get(F.array_except(F.slice(title_words, 1, 1), search_words), 0),
        ),
    )
    extra_words = F.transform(
        F.array_except(title_words, search_words),
        lambda word: F.translate(word, "123456789", "0" * 9),
    )
    return (
        with_group_median(offers, ["item_id"], "level", "usual_level", listings)
        .withColumn(
            "words",
            F.coalesce(extract_words(fold_case_and_accents(F.col("title"))), F.array()),
        )
        .join(entry_tokens, "item_id", "left")
        .select(*RESULT_KEYS, F.concat(categorical_tokens, extra_words).alias("tokens"))
    )


def train(
    results: DataFrame, reviews: DataFrame, cutoff: date | None, path: str
) -> int:
    """Train on reviews up to and including ``cutoff`` and save the model to the new directory ``path``.

    Returns the number of training iterations.
    """
    label = (
        (F.array_position(F.lit(list(KINDS)), F.col("verdict")) - 1)
        .cast("double")
        .alias("label")
    )
    weighted_labels = (
        reviews.filter(
            F.col("verdict").isin(*KINDS)
            & (F.col("reviewed_on") <= date_literal(cutoff))
        )
        .groupBy(*RESULT_KEYS, label)
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # A weak prior keeps every class possible, even one with no reviews yet.
    prior = results.sparkSession.range(len(KINDS), numPartitions=1).select(
        F.array().cast("array<string>").alias("tokens"),
        F.col("id").cast("double").alias("label"),
        F.when(F.col("id") == 0, 0.2).otherwise(0.1).alias("weight"),
    )
    examples = (
        results.join(weighted_labels, RESULT_KEYS)
        .select(prior.columns)
        .unionByName(prior)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, standardization=False, **CONVERGENCE_PARAMS
    )
    model = estimator.fit(with_features(examples))
    model.save(path)
    return model.summary.totalIterations


def predict(results: DataFrame, path: str) -> DataFrame:
    """Predict each result's most likely kind and its probability using the saved model."""
    return (
        LogisticRegressionModel.load(path)
        .transform(with_features(results))
        .select(
            *RESULT_KEYS,
            F.lit(list(KINDS))[F.col("prediction").cast("int")].alias("predicted_kind"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    )


def held_out_errors(
    predictions: DataFrame, reviews: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return one row counting later reviews of offers unseen in training, model errors and "single" baseline errors."""
    is_after_cutoff = F.col("reviewed_on") > date_literal(cutoff)
    holdout = reviews.filter(is_after_cutoff & F.col("verdict").isin(*KINDS)).join(
        reviews.filter(~is_after_cutoff).select(*RESULT_KEYS).distinct(),
        RESULT_KEYS,
        "left_anti",
    )
    return holdout.join(predictions, RESULT_KEYS).agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("verdict") != F.col("predicted_kind")).alias("model_errors"),
        F.count_if(F.col("verdict") != KINDS[0]).alias("baseline_errors"),
    )
