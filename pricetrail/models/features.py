"""Helpers that build text tokens and hash them into feature vectors for the ML jobs."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 2**15

# Train until the objective converges to this tolerance, with effectively no iteration limit.
CONVERGENCE_PARAMS = {"tol": 1e-4, "maxIter": 2**31 - 1}


def categorical_token(name: str, value: Column) -> Column:
    """Encode a categorical feature as a token such as ``condition=used``; null is its own category."""
    return F.concat_ws("=", F.lit(name), F.coalesce(value.cast("string"), F.lit("?")))


def bigrams(words: Column) -> Column:
    """Pair each word with the next, to distinguish "lote de 6" from "lote de 2" and "funda para" from "con funda"."""
    return F.transform(
        words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add a binary ``features`` vector by hashing the ``tokens`` column."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(df)
