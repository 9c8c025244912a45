"""Round-trip tests for configuration files, snapshots and exports."""

import json
import time
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pricetrail.operators.groups import GROUP_LIMIT_SETTING
from pricetrail.plans.config_checks import check_rule_file, check_search_file
from pricetrail.schemas import (
    FILTERED_LISTINGS,
    LISTING,
    LOADABLE_LISTINGS,
    SEARCH_KEYS,
)
from pricetrail.sources.config_files import (
    read_alert_config,
    read_search_config,
    write_search_config,
)
from pricetrail.sources.inputs import read_tables
from pricetrail.sources.snapshots import (
    SNAPSHOT,
    flatten_snapshots,
    build_snapshot_records,
    read_daily_archive,
)
from tests.building import (
    list_data_files,
    day,
    make_search_entry,
    read_json_lines,
    raw,
    stored,
)
from tests.comparing import assert_same_rows, get_sorted_column
from tests.odd_tables import PRODUCTS

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
EDGE_CASE_PRODUCTS = [
    *PRODUCTS,
    ("..", "_hidden"),
    ("*", "ñ" * 300),
    (None, "missing"),
    ("missing", None),
]


def make_edge_case_listings(**overrides):
    return [
        stored(product_category=category, product_name=name, **overrides)
        for category, name in EDGE_CASE_PRODUCTS
    ]


def test_handwritten_config_entries_are_assigned_ids_in_file_order(spark):
    entries = read_search_config(spark, str(EXAMPLES_DIR / "searches.json"))
    expected = [(0, "cocina", 4), (1, "herramientas", 0)]
    assert_same_rows(
        entries.select("item_id", "product_category", F.size("keywords")), expected
    )
    rules = read_alert_config(spark, str(EXAMPLES_DIR / "rules.json"))
    assert_same_rows(
        rules.select("rule_id", "alert_type"), [(0, "median"), (1, "count"), (2, "min")]
    )


@pytest.mark.parametrize("size", [0, 1, 25_000])
def test_search_config_is_written_as_one_json_array_across_ordered_part_files(
    spark, frames, tmp_path, configure, size
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.maxPartitionBytes", "100KB")
    configure(GROUP_LIMIT_SETTING, 50_000)
    ids = list(range(0, 3 * size, 3))
    write_search_config(
        frames.entries(
            *(make_search_entry(item_id=item_id) for item_id in reversed(ids))
        ),
        f"{tmp_path}/list",
    )
    part_files = list_data_files(tmp_path)
    assert len(part_files) > min(size, 2)
    assert [
        entry["item_id"]
        for entry in json.loads("".join(part.read_text() for part in part_files))
    ] == ids
    assert_same_rows(
        read_search_config(spark, f"{tmp_path}/list").select("file_pos", "item_id"),
        enumerate(ids),
    )


@pytest.mark.parametrize("indent", [None, 0, 4])
def test_json_delimiters_inside_strings_are_parsed_as_text(spark, tmp_path, indent):
    texts = ['a"],[{', "back\\", '\\"', " x , y ", "line\nbreak\u2028"]
    entries = [
        {"name": text, "keywords": texts, "notes": {"deep": [[1, 2], {}]}}
        for text in texts
    ]
    (tmp_path / "searches.json").write_text(
        json.dumps(entries, indent=indent, ensure_ascii=False), newline="\r\n"
    )
    actual = read_search_config(spark, str(tmp_path / "searches.json")).select(
        "file_pos", "product_name", "keywords"
    )
    assert_same_rows(
        actual, [(position, text, texts) for position, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "entries",
    [[{"item_id": 1}, {"name": "added by hand"}], [{"item_id": 4}, {"item_id": 4}]],
)
def test_partially_missing_or_duplicate_ids_raise(spark, tmp_path, entries):
    (tmp_path / "searches.json").write_text(json.dumps(entries))
    with pytest.raises(ValueError, match="item_id"):
        read_search_config(spark, str(tmp_path / "searches.json"))


def test_rule_with_wrong_field_type_is_reported_without_affecting_others(
    workspace, tmp_path
):
    valid_rule = {
        "category": "all",
        "name": "all",
        "period": 7,
        "type": "min",
        "threshold": 1,
    }
    (tmp_path / "rules.json").write_text(
        json.dumps([valid_rule | {"period": "a week"}, valid_rule, valid_rule]),
        encoding="utf-8-sig",
    )
    checked_rules = check_rule_file(workspace, str(tmp_path / "rules.json"))
    assert_same_rows(
        checked_rules.select("file_pos", "verdict"),
        [(0, "missing_field"), (1, "ok"), (2, "repeated")],
    )
    assert sorted(
        row["file_pos"]
        for row in read_json_lines(workspace.root / "reports" / "flagged_rules")
    ) == [0, 2]


def test_flagged_entries_are_reported(workspace, tmp_path):
    keyword_lists = [[], ["(x2"], ["SET"], None]
    entries = [
        {
            "search_terms": "a",
            "category": "b",
            "name": str(keywords),
            "keywords": keywords,
        }
        for keywords in keyword_lists
    ]
    (tmp_path / "searches.json").write_text(json.dumps(entries, indent=4))
    checked_entries = check_search_file(workspace, str(tmp_path / "searches.json"))
    flags = ("bad_keyword", "upper_case_keyword", "missing_field")
    flagged_ids = [
        get_sorted_column(checked_entries.filter(flag), "item_id") for flag in flags
    ]
    assert flagged_ids == [[1], [2], [3]]
    assert len(read_json_lines(workspace.root / "reports" / "flagged_searches")) == 3


# Synthetic malformed files.
@pytest.mark.parametrize(
    "text",
    ['[{"name": "a"},', "", "{}", "[][]", "[{} {}]", "[{},]", '[{"a": b}]', "[{}] x"],
)
def test_config_that_is_not_a_json_array_raises(spark, tmp_path, text):
    (tmp_path / "searches.json").write_text(text)
    with pytest.raises(Exception, match="not a JSON array"):
        read_search_config(spark, str(tmp_path / "searches.json")).collect()


def test_large_searches_are_split_into_records_without_loss(
    spark, frames, odd_data, workspace
):
    listings, entries = read_tables(spark, odd_data, "raw_listings", "search_config")
    listings = listings.union(
        frames.raw(*[raw(price=0.1 + 0.2)] * 60, raw(**dict.fromkeys(LISTING.names)))
    )
    workspace.snapshots.replace(
        build_snapshot_records(listings, entries, per_record=20)
    )

    assert (
        max(
            len(record["listings"])
            for record in read_json_lines(workspace.snapshots.root)
        )
        == 20
    )
    columns = [*SEARCH_KEYS, *LISTING.names]
    expected = listings.join(entries, "item_id").select(columns)
    assert_same_rows(
        flatten_snapshots(workspace.snapshots.read()).select(columns),
        expected,
        tolerance=0,
    )


def test_daily_archive_is_read_as_snapshots(spark, tmp_path):
    listing = {
        "id": "L1",
        "title": "Pava",
        "condition": "new",
        "price": 5,
        "installments_rate": None,
        "seller_id": 12,
    }
    search_entry = {
        "search_terms": "pava",
        "keywords": ["set"],
        "category": "cocina",
        "name": "pava",
    }
    entries = [search_entry | {"data": []}, search_entry | {"data": [listing] * 3}]
    (tmp_path / "2024-01-03-raw_data.json").write_text(json.dumps(entries))
    (tmp_path / "2024-01-03-alerts.json").write_text("[]")

    snapshots = read_daily_archive(spark, str(tmp_path), per_record=2)
    assert (
        snapshots.schema.simpleString() == SNAPSHOT.simpleString()
        and snapshots.count() == 2
    )
    listings = flatten_snapshots(snapshots).select(
        *SEARCH_KEYS, "product_category", *LISTING.names
    )
    assert_same_rows(
        listings,
        [(day(2), 1, "cocina", "L1", "Pava", "new", 5.0, None, "12", None)] * 3,
    )


@pytest.mark.parametrize("indent", [None, 2])
def test_large_archive_file_is_read_in_splits(
    spark, tmp_path, configure, both_routes, indent
):
    configure("spark.sql.files.maxPartitionBytes", "4KB")
    sizes = [0, 700, 1, 0, 2, 0]
    listings_per_search = [
        [{"id": f"L{i}", "title": 'x}, {"id": ]'} for i in range(size)]
        for size in sizes
    ]
    entries = [
        {"name": str(position), "data": data}
        for position, data in enumerate(listings_per_search)
    ]
    (tmp_path / "2024-01-01-raw_data.json").write_text(
        json.dumps(entries, indent=indent)
    )
    (tmp_path / "2024-01-02-raw_data.json").write_text("[]")
    listings = flatten_snapshots(read_daily_archive(spark, str(tmp_path)))
    expected = [
        (position, str(position), *listing.values())
        for position, data in enumerate(listings_per_search)
        for listing in data
    ]
    assert_same_rows(
        listings.select("item_id", "product_name", "listing_id", "title"), expected
    )


def test_truncated_archive_file_raises(spark, tmp_path):
    # Synthetic truncated file.
    (tmp_path / "2024-01-01-raw_data.json").write_text(
        '[{"name": "a", "data": [{"id": "A"}, {"id": "B"'
    )
    with pytest.raises(ValueError, match="cut off"):
        read_daily_archive(spark, str(tmp_path))


def test_export_writes_one_partition_per_product_for_edge_case_names(frames, workspace):
    export = workspace.product_export
    listings = frames.stored(*make_edge_case_listings(), stored(search_terms="other"))
    export.write(listings)
    assert len(
        {str(path.parent).lower() for path in list_data_files(export.table.root)}
    ) == len(EDGE_CASE_PRODUCTS)
    assert_same_rows(export.read(), listings.select(LOADABLE_LISTINGS.names))
    assert get_sorted_column(
        export.read_product(day(0), "kitchen", "kettle"), "search_terms"
    ) == ["other", "steel kettle"]
    assert get_sorted_column(
        export.read_product(day(0), "jardín", ""), "product_name"
    ) == [""]
    assert export.read_product(day(0), "kitchen", "unknown").isEmpty()


def test_reexport_overwrites_only_exported_date(frames, workspace):
    export = workspace.product_export
    export.write(
        frames.stored(stored(), stored(search_date=day(1), product_name="dropped"))
    )
    export.write(frames.stored(stored(search_date=day(1), product_name="added")))
    assert get_sorted_column(export.read(), "product_name") == ["added", "kettle"]


def test_export_tasks_commit_independently_and_retry_without_duplicates(
    frames, workspace
):
    table = workspace.product_export.table
    staging_dir = Path(table.root.path, "_writes")

    def fail_once_then_wait_for_task_commit(batches):
        yield from batches
        task = TaskContext.get()
        deadline = time.monotonic() + 20
        if task.partitionId() == 0 and task.attemptNumber() == 0:
            raise OSError("executor lost")
        while task.partitionId() == 0 and not list(
            staging_dir.glob("*/new/search_date=*/*/*/part-*")
        ):
            if time.monotonic() > deadline:
                raise TimeoutError("no folder is in place before the job ends")

    listings = frames.stored(
        *(stored(product_name=name) for name in "abcdefghijkl")
    ).repartition(3, "product_name")
    flaky_df = listings.mapInArrow(fail_once_then_wait_for_task_commit, listings.schema)
    table.replace(
        flaky_df.withColumns({"category": F.lit("c"), "name": F.col("product_name")}),
        clustered=True,
    )
    assert_same_rows(
        workspace.product_export.read(), listings.select(LOADABLE_LISTINGS.names)
    )


def test_reading_product_from_filtered_listings_scans_one_file(frames, workspace):
    workspace.filtered.write(
        frames.of(FILTERED_LISTINGS, make_edge_case_listings(item_id=1)), products=1000
    )
    assert len(list_data_files(workspace.filtered.table.root)) > 1
    for category, name in EDGE_CASE_PRODUCTS[::2]:
        product_df = workspace.filtered.read_product(day(0), category, name)
        assert len(product_df.inputFiles()) == 1
        assert_same_rows(
            product_df.select("product_category", "product_name"), [(category, name)]
        )
