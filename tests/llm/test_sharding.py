"""Tests for shard assignment using a weighted hash tree."""

import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from pricetrail.llm import queries
from pricetrail.llm.sharding import (
    HashTree,
    Shard,
    assign_shards,
    even_layout,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    encoded,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)

KEYS = np.arange(120_000, dtype=np.uint64)

UNEVEN_SHARDS = [
    Shard("north", "a", 0, 3, 3),
    Shard("north", "a", 1),
    Shard("north", "b", 2, 0.5, 2),
    Shard("south", "a", 3, 2, 2),
    Shard("west", "a", 4),
    Shard("west", "b", 5, 0),
    Shard("west", "b", 6),
]


def find_shard_reassignments(
    old_layout: list[Shard], new_layout: list[Shard]
) -> set[tuple[int, int]]:
    pairs = zip(
        HashTree(old_layout).place(KEYS).tolist(),
        HashTree(new_layout).place(KEYS).tolist(),
    )
    return {(old, new) for old, new in pairs if old != new}


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "layout", [UNEVEN_SHARDS, even_layout(1), even_layout(17), even_layout(40)]
)
def test_keys_are_distributed_by_shard_weight(layout):
    weights = np.array([shard.weight for shard in layout])
    expected = KEYS.size * weights / weights.sum()
    actual = np.bincount(HashTree(layout).place(KEYS), minlength=weights.size)
    assert (abs(actual - expected) <= 4 * np.sqrt(expected)).all()


@pytest.mark.parametrize("shards", [1, 4, 15, 16, 40, 48])
def test_adding_shard_moves_keys_from_every_shard_to_new_shard_only(shards):
    assert find_shard_reassignments(even_layout(shards), even_layout(shards + 1)) == {
        (old, shards) for old in range(shards)
    }


def test_reducing_weight_only_moves_keys_off_that_shard():
    assert {
        old
        for old, _ in find_shard_reassignments(
            UNEVEN_SHARDS, [replace(UNEVEN_SHARDS[0], weight=1), *UNEVEN_SHARDS[1:]]
        )
    } == {0}


def test_adding_rack_does_not_move_keys_between_other_regions():
    reassignments = find_shard_reassignments(
        UNEVEN_SHARDS, [*UNEVEN_SHARDS, Shard("west", "c", 7)]
    )
    assert reassignments and all(max(pair) >= 4 for pair in reassignments)


def test_assignment_is_independent_of_layout_order():
    assert not find_shard_reassignments(UNEVEN_SHARDS, UNEVEN_SHARDS[::-1])


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard("r", "a", 0, 0)],
        [Shard("r", "a", 0, 2, 1)],
        UNEVEN_SHARDS + UNEVEN_SHARDS[:1],
    ],
)
def test_rejects_invalid_layouts(layout):
    with pytest.raises(ValueError):
        HashTree(layout)


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = make_edge_case_documents() + [(7, f"hot {i % 50}") for i in range(500)]
    write_shards(
        assign_shards(
            with_conflicting_columns(make_documents_df(spark, rows)), UNEVEN_SHARDS
        ),
        str(tmp_path / "shards"),
    )
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in written if row.row == "mine"], rows
    )
    assert len({(row.doc_id, row.shard) for row in written}) == len(dict(rows))
    assert_contiguous_slots(written)


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), UNEVEN_SHARDS).collect() == []


def test_query_on_sample_data(spark, small_sample):
    result = queries.hash_tree_shards(spark, small_sample).collect()
    rows = read_rows(small_sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(encoded(text)) + 16, zlib.crc32(encoded(text)), "key")
        for doc_id, text in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert {row.shard for row in result} == set(range(40))
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(result)
