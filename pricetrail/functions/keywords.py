"""Exclusion keywords: hand-written regular expressions, matched against lower-cased titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.logic import null_as_false

# Accented letters count as word characters for \b and \w, and only a line feed ends a line.
_FLAGS = "(?Ud)"

# A keyword without these characters is a literal or a pipe-separated list of literals.
_REGEX_METACHARS = r"[\\^$.?*+()\[\]{}]"

# Backreferences, quoting and special groups may change their meaning inside a larger pattern.
_NOT_MERGEABLE = r"\\[1-9kQ]|\(\?"


def is_valid_pattern(keyword: Column) -> Column:
    """Check whether the keyword compiles as a regex; false for null. Meant for the search config, not listings."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), keyword
    ).isNotNull()


def valid_keywords(keywords: Column) -> Column:
    """Return the distinct keywords that are valid regexes, or an empty array for null input."""
    return F.filter(F.array_distinct(F.coalesce(keywords, F.array())), is_valid_pattern)


def compile_exclusions(keywords: Column) -> Column:
    """Compile valid keywords into an equivalent struct of literal ``texts`` and regex ``patterns``.

    Most keywords are literals, for which a substring search is many times faster. The rest are
    merged into one alternation where possible, as Spark caches only the last pattern it compiled.
    """
    literals = F.filter(keywords, lambda keyword: ~keyword.rlike(_REGEX_METACHARS))
    unmergeable = F.filter(keywords, lambda keyword: keyword.rlike(_NOT_MERGEABLE))
    mergeable = F.sort_array(F.array_except(keywords, F.concat(literals, unmergeable)))
    alternation = F.concat(F.lit("(?:"), F.array_join(mergeable, ")|(?:"), F.lit(")"))
    return F.struct(
        F.flatten(F.transform(literals, lambda keyword: F.split(keyword, r"\|"))).alias(
            "texts"
        ),
        F.when(F.size(mergeable) > 0, F.array_append(unmergeable, alternation))
        .otherwise(unmergeable)
        .alias("patterns"),
    )


def matches(text: Column, pattern: Column) -> Column:
    """Check whether a valid pattern matches anywhere in ``text``; null for null text."""
    return F.regexp_instr(text, F.concat(F.lit(_FLAGS), pattern)) > 0


def is_excluded(title: Column, exclusions: Column) -> Column:
    """Check whether any compiled exclusion matches anywhere in the lower-cased title; never null."""

    def matches_any(text: Column) -> Column:
        has_literal_match = F.exists(
            exclusions["texts"], lambda literal: text.contains(literal)
        )
        return has_literal_match | F.exists(
            exclusions["patterns"], lambda pattern: matches(text, pattern)
        )

    # Wrap the title in an array so that it is lower-cased once rather than once per keyword.
    return null_as_false(F.exists(F.array(F.lower(title)), matches_any))
