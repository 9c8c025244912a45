"""Helpers for tokenisation, text normalisation and safe folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = r"\p{L}+"
LETTERS_AND_DIGITS = r"[\p{L}\p{Nd}]+"


def extract_words(text: Column, pattern: str = LETTERS_AND_DIGITS) -> Column:
    """Extract all matches of ``pattern`` from the lower-cased text, in order and including duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def distinct_words(text: Column, pattern: str = LETTERS_AND_DIGITS) -> Column:
    return F.array_distinct(extract_words(text, pattern))


def fold_case_and_accents(text: Column) -> Column:
    """Lower-case the text and strip accents, whether precomposed or combining.

    Spark has no function for canonical decomposition, but bundles ICU. ASCII text skips this step.
    """
    lowered = F.lower(text)
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), lowered, F.lit(False)
    )
    return F.when(
        F.octet_length(text) > F.length(text),
        F.regexp_replace(decomposed, r"\p{M}+", ""),
    ).otherwise(lowered)


def encode_spaces(search_terms: Column) -> Column:
    """Encode spaces as ``%20`` for a search request, leaving all other characters unchanged."""
    return F.replace(search_terms, F.lit(" "), F.lit("%20"))


def safe_folder_name(text: Column) -> Column:
    """Build a folder name that is valid on any file system and unique to ``text``.

    A short ASCII slug keeps the name readable. A hash of the full text distinguishes names that
    differ only in case, accents or punctuation, and an empty name from a null one.
    """
    slug = F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "-"), 1, 48)
    return F.coalesce(
        F.concat(slug, F.lit("_"), F.substring(F.sha2(text, 256), 1, 24)),
        F.lit("missing"),
    )
