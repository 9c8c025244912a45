"""End-to-end tests from raw documents to packed sequences. All texts, including toxic examples, are synthetic."""

import pytest

import corpus_pipeline
from pricetrail.llm.tables import SCHEMAS
from pricetrail.session import materialise
from tests.comparing import get_sorted_column
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(30, "item")
FOOTER = "Printed on recycled pixels."


def write_tables(spark, data_dir, **rows_by_table: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame(rows_by_table.get(name, []), SCHEMAS[name]).coalesce(
            2
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a corpus where documents 0-19 are toxic, 200 and 201 duplicate 50, and 202 contains the benchmark item."""
    texts = [
        generate_text(60, doc_id)
        + " dimwit" * (doc_id < 20)
        + f"\n{FOOTER}" * (doc_id % 2)
        for doc_id in range(200)
    ]
    texts += [
        texts[50],
        f"{FOOTER}\n{texts[50]}",
        f"{generate_text(40, 'host')} {ITEM}",
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "xx", "site", len(text)) for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, 1, int(doc_id < 20)) for doc_id in range(5, 150)],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = outputs[name] = materialise(stage(spark, docs_df, planted))
    assert (
        get_sorted_column(outputs["toxicity"], "doc_id")
        == get_sorted_column(outputs["line_dedup"], "doc_id")
        == list(range(20, 203))
    )
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) > 0
        for row in outputs["line_dedup"].collect()
    )
    assert get_sorted_column(outputs["near_dedup"], "doc_id") == [*range(20, 200), 202]
    assert get_sorted_column(outputs["decontamination"], "doc_id") == list(
        range(20, 200)
    )
    assert get_sorted_column(outputs["packing"].filter("start = 0"), "doc_id") == list(
        range(20, 200)
    )


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, planted):
    docs_df = make_documents_df(spark, make_edge_case_documents()).selectExpr(
        "*", "CAST(NULL AS string) AS source", "'mine' AS toxicity"
    )
    docs_df = with_conflicting_columns(docs_df)
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, planted))
        assert docs_df.columns == input_columns and set(docs_df.first()[3:]) == {"mine"}
    assert (
        corpus_pipeline.pack(spark, docs_df, planted).filter("start = 0").count()
        == docs_df.count()
    )


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
