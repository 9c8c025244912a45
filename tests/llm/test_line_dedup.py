"""Tests for removing boilerplate lines based on the fraction of a host's pages that contain them."""

from collections import Counter

from pyspark.sql import functions as F

from pricetrail.llm import queries
from pricetrail.llm.boilerplate import drop_boilerplate_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def compute_reference_line_dedup(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> list[tuple]:
    def split_lines(text: str | None) -> list[str]:
        return [] if text is None else text.split("\n")

    pages_per_host = Counter(host for _, host, _ in rows)
    distinct_lines_by_page = (
        {(host, line.encode().strip()) for line in split_lines(text)}
        for _, host, text in rows
    )
    pages_per_line = Counter(pair for pairs in distinct_lines_by_page for pair in pairs)
    boilerplate = {
        pair
        for pair, n in pages_per_line.items()
        if pair[1] and n >= min_pages and n / pages_per_host[pair[0]] > max_ratio
    }
    results = []
    for doc_id, host, text in rows:
        content_lines = [
            line
            for line in split_lines(text)
            if (host, line.encode().strip()) not in boilerplate
        ]
        results.append(
            (
                doc_id,
                host,
                text and "\n".join(content_lines),
                len(split_lines(text)),
                len(split_lines(text)) - len(content_lines),
            )
        )
    return results


def test_detects_boilerplate_per_host(spark):
    rows = [
        (1, "a", "menu\nfirst\n\nhalf"),
        (2, "a", " menu\r\nsecond\n\nmenu\nhalf"),
        (3, "a", "menu"),
        (4, "a", "echo\necho\necho\n"),
        (5, "b", "menu\nthird"),
        (6, "b", None),
    ]
    cleaned_df = drop_boilerplate_lines(
        spark.createDataFrame(rows, SCHEMA), max_ratio=0.5, min_pages=2
    )
    expected = [
        (1, "first\n\nhalf", [0]),
        (2, "second\n\nhalf", [0, 3]),
        (3, "", [0]),
        (4, "echo\necho\necho\n", []),
        (5, "menu\nthird", []),
        (6, None, []),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "dropped_lines"), expected)


def test_handles_edge_case_documents(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents()).withColumn(
        "source", F.when(F.col("doc_id") == 5, "named")
    )
    cleaned_df = drop_boilerplate_lines(
        with_conflicting_columns(docs_df), max_ratio=0.1
    ).filter("lines = 'mine'")
    actual_df = cleaned_df.select(
        "doc_id", "source", "text", "n_lines", F.size("dropped_lines")
    )
    expected = compute_reference_line_dedup(
        docs_df.select("doc_id", "source", "text").collect(), 0.1, 3
    )
    assert_same_rows(actual_df, expected)
    assert sum(row[-1] for row in expected) == 3


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_line_dedup_query_on_sample_data(spark, small_sample):
    rows = read_rows(small_sample, "documents", "doc_id", "source", "text")
    result_df = queries.line_dedup(spark, small_sample)
    assert_same_rows(result_df, compute_reference_line_dedup(rows, 0.02, 3))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
