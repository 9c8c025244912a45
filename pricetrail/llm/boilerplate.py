"""Line deduplication by per-host frequency, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.frames import document_key, join_by_document_key, with_struct_fields
from pricetrail.operators.groups import join_totals
from pricetrail.session import materialise

_WHITESPACE = " \t\r\f\v"


def drop_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of their host's pages and on at least ``min_pages``.

    Replaces ``text`` and adds ``dropped_lines`` (zero-based line numbers) and ``n_lines`` (before dropping).
    Lines are split on ``\\n`` and compared with surrounding whitespace trimmed. A line counts once per
    page, and every occurrence of a boilerplate line on that host is removed. Blank lines are kept.

    Every row counts as a page, including duplicates and rows without text. Null hosts form one group.
    Null text stays null and has no lines; a page that is all boilerplate becomes empty. A line exactly
    at the ratio is kept. Counts are keyed by host and line to avoid skew from large hosts.
    Empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    pages = docs.select(
        document_key(host_col).alias("key"), F.xxhash64(host_col).alias("host"), "text"
    )
    pages = pages.withColumn(
        "lines", F.transform(F.split("text", "\n"), _host_line_hash)
    )
    boilerplate = materialise(
        _frequent_lines(pages, max_ratio, min_pages), "boilerplate"
    )

    numbered_lines = pages.select(
        "key", F.posexplode_outer("lines").alias("number", "line")
    )
    dropped_lines = numbered_lines.join(boilerplate, "line", "left_semi").groupBy("key")
    dropped_lines = dropped_lines.agg(
        F.sort_array(F.collect_set("number")).alias("dropped_lines")
    )
    annotated_docs = join_by_document_key(docs, dropped_lines, document_key(host_col))
    return with_struct_fields(
        annotated_docs,
        F.transform(F.array(F.split("text", "\n")), _remove_dropped_lines)[0],
    )


def _host_line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.when(trimmed != "", F.xxhash64("host", trimmed))


def _frequent_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    lines = pages.select(
        "host", F.explode_outer(F.array_distinct("lines")).alias("line")
    ).dropna()
    repeated = (
        lines.groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    return (
        join_totals(repeated, totals, ["host"])
        .filter(F.col("pages") / F.col("total") > max_ratio)
        .select("line")
    )


def _remove_dropped_lines(lines: Column) -> Column:
    drop_indices = F.coalesce("dropped_lines", F.array())
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.struct(
        F.when(
            lines.isNotNull(),
            F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n"),
        ).alias("text"),
        drop_indices.alias("dropped_lines"),
        F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
    )
