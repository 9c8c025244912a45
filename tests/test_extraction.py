"""Tests for page parsing, fetch deduplication, pagination and result truncation."""

from pricetrail.operators import extraction
from pricetrail.operators.attributes import extract_listing_attributes
from pricetrail.schemas import LISTING
from pricetrail.sources.snapshots import flatten_snapshots
from tests.building import (
    make_response_body,
    day,
    make_search_entry,
    make_timestamp,
    page,
    result,
)
from tests.comparing import assert_same_rows, get_sorted_column


def extract_listings(frames, *pages):
    entries = frames.entries(
        *(make_search_entry(item_id=item_id) for item_id in range(10))
    )
    return flatten_snapshots(
        extraction.extract_snapshots(
            extraction.parse_listings(frames.pages(*pages)), entries
        )
    )


def make_full_page(primary_results, **overrides):
    return page(body=make_response_body([result()] * 50, primary_results), **overrides)


def test_page_is_readable_only_if_body_is_single_valid_json_value(frames):
    # Synthetic malformed responses.
    malformed_bodies = [
        None,
        "",
        " ",
        "<html></html>",
        '{"site_id": "XX", "results": [{',
        '{"site_id": "XX"',
        '{"site_id": "X',
    ]
    malformed_bodies += [
        '{"site_id": "XX"} trailing',
        '{"site_id": "XX"}}',
        "{}{}",
        "{'site_id': 'XX'}",
        '{"other": NaN}',
    ]
    malformed_bodies += [
        '{"site_id":"A","results":[{"id":"x"}]},"more":1',
        '{"site_id":"A"},"complete":true}<html>',
    ]
    malformed_bodies += [
        "{},{}",
        '{}],"more":[1',
        "{}]}",
        '{"site_id": tru}',
        '{"results": [{"id": "x"}',
    ]
    pages = [page(body=body) for body in malformed_bodies] + [
        page(body=' {"error": "busy"}\n'),
        page(body=make_response_body([], 0)),
    ]
    actual = extraction.extract_page_metadata(frames.pages(*pages)).select(
        "readable", "site_id", "result_count"
    )
    assert_same_rows(
        actual,
        [(False, None, None)] * len(malformed_bodies)
        + [(True, None, None), (True, "XX", 0)],
    )


def test_nested_fields_are_flattened_and_missing_fields_are_null(frames):
    results = [
        result(title='Pava "eléctrica"\n', price=12.5, seller={"id": 12345678901}),
        result(installments=None, seller={"id": "0012", "nickname": "x"}, shipping={}),
        None,
    ]
    assert_same_rows(
        extract_listings(frames, page(body=make_response_body(results, 3))).select(
            "result_pos", *LISTING.names
        ),
        [
            (0, "L1", 'Pava "eléctrica"\n', "new", 12.5, 12.5, "12345678901", False),
            (1, "L1", "Steel kettle", "new", 10000.0, None, "0012", None),
            (2, None, None, None, None, None, None, None),
        ],
    )


def test_single_page_search_is_truncated_to_primary_results(frames):
    primary_results = {1: 30, 2: 50, 3: None, 4: 0, 5: -3}
    pages = [
        make_full_page(primary_results[item_id], item_id=item_id, page_offset=offset)
        for item_id in primary_results
        for offset in (0, 50)
    ]
    assert_same_rows(
        extract_listings(frames, *pages).groupBy("item_id").count(),
        [(1, 30), (2, 50), (3, 50)],
    )


def test_multi_page_search_is_not_truncated_or_deduplicated(frames):
    listings = extract_listings(
        frames, make_full_page(60), make_full_page(3, page_offset=50)
    )
    assert_same_rows(listings.groupBy("page_offset").count(), [(0, 50), (50, 50)])


def test_only_subsequent_pages_require_successful_http_status(frames):
    statuses = {0: 500, 50: 500, 100: None, 150: 200, -50: 200}
    pages = [
        make_full_page(200, page_offset=offset, http_status=status)
        for offset, status in statuses.items()
    ]
    assert set(get_sorted_column(extract_listings(frames, *pages), "page_offset")) == {
        0,
        150,
    }


def test_latest_fetch_is_selected_even_if_unreadable(frames):
    def make_fetch(listing_id, **overrides):
        return page(body=make_response_body([result(id=listing_id)], 1), **overrides)

    listings = extract_listings(
        frames,
        make_fetch("latest", page_id=2, fetched_at=make_timestamp(9)),
        make_fetch("same time", page_id=1, fetched_at=make_timestamp(9)),
        make_fetch("earlier", page_id=3, fetched_at=make_timestamp(8)),
        make_fetch("overtaken", page_id=4, item_id=2),
        page(page_id=5, item_id=2, body=None),
    )
    assert get_sorted_column(listings, "listing_id") == ["latest"]


def test_search_missing_first_page_or_config_entry_yields_no_listings(frames):
    assert extract_listings(
        frames, make_full_page(100, page_offset=50), make_full_page(10, item_id=77)
    ).isEmpty()


def test_request_plan_paginates_up_to_result_count_inclusive(frames):
    pages = [
        page(item_id=count, body=make_response_body([], count))
        for count in (49, 50, 51, 100, 120)
    ] + [page(body=None)]
    entries = [
        make_search_entry(item_id=row["item_id"], search_terms="café  a&b+c")
        for row in pages
    ]
    plan = extraction.build_request_plan(frames.pages(*pages), frames.entries(*entries))
    assert_same_rows(
        plan.groupBy("item_id").count(),
        [(1, 1), (49, 1), (50, 1), (51, 2), (100, 3), (120, 3)],
    )
    assert set(get_sorted_column(plan, "encoded_terms")) == {"café%20%20a&b+c"}


def test_missing_and_failed_pages_are_counted_and_planned_for_refetch(frames):
    pages = frames.pages(
        make_full_page(150),
        make_full_page(150, page_offset=50),
        make_full_page(150, page_offset=50, http_status=429),
        page(page_offset=150, body=make_response_body([], 150)),
        make_full_page(150, page_offset=200),
    )
    completeness = extraction.check_fetch_completeness(pages).drop(
        "search_date", "item_id"
    )
    assert_same_rows(completeness, [(5, 4, 2, 1, 1, 1, False)])
    refetch_plan = extraction.build_refetch_plan(
        pages, frames.entries(make_search_entry())
    ).select("page_offset", "reason", "fetches")
    assert_same_rows(refetch_plan, [(50, "failed", 2), (100, "missing", 0)])


def test_refetch_plan_requests_first_page_for_search_without_pages(frames):
    pages = frames.pages(page())
    entries = frames.entries(make_search_entry(), make_search_entry(item_id=2))

    def get_refetch_requests(*run_date):
        plan = extraction.build_refetch_plan(pages, entries, *run_date)
        return plan.select("search_date", "item_id", "page_offset", "reason")

    assert_same_rows(get_refetch_requests(), [(day(0), 2, 0, "missing")])
    assert_same_rows(
        get_refetch_requests(day(1)),
        [(day(1), 1, 0, "missing"), (day(1), 2, 0, "missing")],
    )


def test_result_count_overflowing_int32_is_treated_as_null(frames):
    pages = frames.pages(page(body=make_response_body([], 2**31)))
    entries = frames.entries(make_search_entry())
    assert_same_rows(
        extraction.build_request_plan(pages, entries).select(
            "page_offset", "primary_results"
        ),
        [(0, None)],
    )
    assert extraction.build_refetch_plan(pages, entries).isEmpty()


def test_duplicate_attributes_keep_last_value_even_if_null(frames):
    pairs = [
        ("BRAND", "a"),
        ("COLOR", "red"),
        (None, "x"),
        ("BRAND", "b"),
        ("COLOR", None),
        ("brand", "c"),
    ]
    results = [
        result(
            attributes=[{"id": key, "value_name": value} for key, value in pairs]
            + [None]
        ),
        result(),
    ]
    actual = extract_listing_attributes(
        frames.pages(page(body=make_response_body(results, 2)))
    )
    expected = [("BRAND", "b", 2), ("COLOR", None, 2), ("brand", "c", 1)]
    assert_same_rows(
        actual.select("attribute_id", "attribute_value", "occurrences"), expected
    )
