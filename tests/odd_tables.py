"""Generate small, seeded tables that cover input edge cases.

The tables include nulls in every nullable column, duplicates, ties, gaps, boundary values, and names
that break paths or collide when concatenated. They are skewed so that one search entry, product and
seller each hold over a third of the rows. All data, including the malformed responses, is synthetic.
"""

from random import Random

from tests.building import (
    make_response_body,
    day,
    make_search_entry,
    make_price_stats,
    make_timestamp,
    page,
    raw,
    result,
    make_alert_rule,
    stored,
)

PRODUCTS = [
    ("kitchen", "kettle"),
    ("kitchen", "Kettle"),
    ("kitchen", "all"),
    ("a b", "c"),
    ("a", "b c"),
    ("all", "0700"),
    ("jardín", ' 110/220v 50%="x" '),
    ("jardín", ""),
]
KEYWORDS = [
    ["combo", "dos ", r"x ?[2-9]\b"],
    ["^funda", "tapa|cámara", None, "tapa|cámara"],
    [],
    None,
    ["(x2", "COMBO"],
]
TITLES = [
    "Steel kettle",
    "STEEL KETTLE combo",
    "steel kettle x2",
    "steel kettle x20",
    "Dos kettles",
    "Funda steel kettle",
    "kettle con funda",
    "Cámara steel",
    "ca\N{COMBINING ACUTE ACCENT}mara\N{NO-BREAK SPACE}steel",
    'line\nbreak\t"quoted" \\ \N{TEACUP WITHOUT HANDLE}',
    "0700",
    "",
]
PRICES = [
    0.0,
    1.0,
    7999.99,
    8000.0,
    9000.0,
    9500.5,
    10000.0,
    10000.0,
    10400.0,
    11000.0,
    16000.0,
    9999999.0,
]
SELLERS = ["007", "007", "007", "7", "12", "", "99"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"paging": {"primary_results": 80}, "results": [',
    '{"error": "x"}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "search_config": _generate_search_entries(),
        "alert_config": _generate_alert_rules(rng),
        "search_pages": _generate_pages(rng),
        "raw_listings": _inject_duplicates(
            rng, [_generate_raw_listing(rng) for _ in range(1500)]
        ),
        "staged_listings": _inject_duplicates(rng, _generate_batches(rng)),
        "products_filtered": _inject_duplicates(
            rng,
            [
                _generate_stored_listing(rng, [0, 1, 2, 4, 7, 8, 13, 20, 51])
                for _ in range(900)
            ],
        ),
        "price_analysis": _inject_duplicates(rng, _generate_price_stats(rng)),
        "listing_reviews": _generate_reviews(rng),
    }


def _choose_with_skew(rng: Random, choices: list) -> object:
    return choices[0] if rng.random() < 0.35 else rng.choice(choices)


def _inject_nulls(rng: Random, row: dict, *non_nullable: str) -> dict:
    return {
        column: (
            None if column not in non_nullable and rng.random() < 0.04 else row[column]
        )
        for column in row
    }


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_product_fields(product: tuple) -> dict:
    return {"product_category": product[0], "product_name": product[1]}


def _generate_offer(rng: Random) -> dict:
    values = {"title": TITLES, "price": PRICES, "seller_id": SELLERS}
    listing_id = f"L{int(rng.paretovariate(0.3)) % 150}"
    return {"listing_id": listing_id} | {key: rng.choice(values[key]) for key in values}


def _generate_search_entries() -> list[dict]:
    products = [*PRODUCTS, PRODUCTS[0], (None, "kettle"), ("kitchen", "ñ" * 51)]
    terms = ["steel kettle", "CAMARA  steel", "a&b +c", "steel kettle", " ", None]
    return [
        make_search_entry(
            item_id=2 * i + 1,
            search_terms=terms[i % 6],
            keywords=KEYWORDS[i % 5],
            **_make_product_fields(product),
        )
        for i, product in enumerate(products)
    ]


def _generate_alert_rules(rng: Random) -> list[dict]:
    scopes = [
        ("all", "all"),
        ("kitchen", "all"),
        ("all", "kettle"),
        ("ALL", "all"),
        ("kitchen ", "all"),
        *PRODUCTS,
    ]
    rules = [
        make_alert_rule(
            **_make_product_fields(_choose_with_skew(rng, scopes)),
            alert_period=rng.choice([1, 1, 3, 7, 90, 0, 2**31 - 1]),
            alert_type=rng.choice(["count", "mean", "median", "min", "min", "MAX"]),
            alert_threshold=rng.choice([0.0, 0.001, 0.05, 0.25, 0.25, -0.1]),
        )
        for _ in range(24)
    ]
    rules = [_inject_nulls(rng, row) for row in rules]
    return [row | {"rule_id": 3 * i} for i, row in enumerate(rules + rules[:3])]


def _generate_search_result(rng: Random) -> dict | None:
    offer = _generate_offer(rng)
    attributes = [
        {
            "id": rng.choice(["BRAND", "brand", "COLOR", None]),
            "value_name": rng.choice(["Rojo", " rojo ", "", None]),
        }
        for _ in range(rng.randrange(5))
    ]
    search_result = result(
        id=offer["listing_id"],
        title=offer["title"],
        price=offer["price"],
        seller={"id": rng.choice(["007", 7, 123456789012])},
        installments=rng.choice([{"rate": 0}, {"rate": 9.5}, {"rate": 9.5}, {}]),
        attributes=attributes,
    )
    return None if rng.random() < 0.02 else _inject_nulls(rng, search_result)


def _generate_pages(rng: Random) -> list[dict]:
    def generate_body() -> str | None:
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_BODIES)
        results = [_generate_search_result(rng) for _ in range(rng.randrange(12))]
        return make_response_body(
            results, rng.choice([None, -1, 0, 3, 50, 51, 100, 100, 149])
        )

    return [
        page(
            item_id=_choose_with_skew(rng, list(range(1, 24, 2))),
            search_date=day(rng.choice([50, 51, 52, 53])),
            page_offset=rng.choice([0, 0, 0, 50, 50, 100, 150, 75, -50]),
            http_status=rng.choice([200, 200, 200, 200, 429, 500, None]),
            fetched_at=make_timestamp(rng.randrange(1200, 1260) / 2),
            body=generate_body(),
        )
        for _ in range(300)
    ]


def _generate_raw_listing(rng: Random) -> dict:
    row = raw(
        item_id=_choose_with_skew(rng, list(range(1, 20, 2)) + [98]),
        search_date=day(rng.choice([20, 21, 22, 25, 29, 30, 34, 35])),
        saved_at=make_timestamp(rng.randrange(3)),
        item_condition=rng.choice(["new"] * 9 + ["used", "New", "new "]),
        installments_rate=rng.choice([0.0, 9.5, 9.5, 9.5, 30.0]),
        shipping_free=rng.random() < 0.3,
        **_generate_offer(rng),
    )
    if rng.random() < 0.02:
        row["title"] = "é" * 129
    return _inject_nulls(rng, row, "item_id", "search_date", "saved_at")


def _generate_stored_listing(rng: Random, day_offsets: list[int]) -> dict:
    day_offset = rng.choice(day_offsets)
    return stored(
        search_date=day(day_offset),
        load_date=day(day_offset + rng.randrange(3)),
        search_terms=rng.choice(["steel kettle", "kettle"]),
        **_make_product_fields(_choose_with_skew(rng, PRODUCTS)),
        **_generate_offer(rng),
    )


def _generate_batches(rng: Random) -> list[dict]:
    day_offsets_by_batch = {
        1: [3],
        2: [3, 5],
        4: [5, 6],
        5: [9, 13],
        7: [9],
        8: [6, 10],
        9: [10],
    }
    rows = [
        _inject_nulls(rng, _generate_stored_listing(rng, day_offsets), "search_date")
        | {"batch_id": batch_id}
        for batch_id, day_offsets in day_offsets_by_batch.items()
        for _ in range(25)
    ]
    invalid_rows = [
        _generate_stored_listing(rng, [0]) | {"batch_id": batch_id, "title": "é" * 129}
        for batch_id in (1, 3)
    ]
    return rows + invalid_rows


def _generate_price_stats(rng: Random) -> list[dict]:
    def generate_price() -> float:
        return (
            rng.choice([0.0, 50.0, 400.0])
            if rng.random() < 0.1
            else rng.randrange(400, 440) / 4
        )

    day_offsets = [
        offset
        for offset in range(53)
        if not 22 <= offset <= 31 and offset not in (4, 13, 51)
    ]
    return [
        make_price_stats(
            rng.choice(day_offsets),
            generate_price(),
            price_count=rng.randrange(4),
            price_median=generate_price(),
            price_min=rng.choice([0.0, generate_price(), generate_price()]),
            **_make_product_fields(_choose_with_skew(rng, PRODUCTS)),
        )
        for _ in range(420)
    ]


def _generate_reviews(rng: Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "item_id": _choose_with_skew(rng, [1, 3, 5]),
            "listing_id": _generate_offer(rng)["listing_id"],
            "reviewed_on": day(rng.randrange(20, 45)),
            "verdict": rng.choice(
                ["single", "single", "bundle", "accessory", "Single", None]
            ),
        }
        for review_id in range(80)
    ]
