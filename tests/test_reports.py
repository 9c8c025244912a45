"""Test the analytics reports on small inputs with hand-calculated expected results."""

import math

from pricetrail.analytics import (
    alert_tuning,
    blind_spots,
    filter_effects,
    history,
    keywords,
    listings,
    markets,
    missed_offers,
    searches,
    sellers,
    warehouse,
)
from pricetrail.operators import attributes, filters, validation
from pricetrail.operators.alerts import evaluate_rules
from pricetrail.schemas import LISTING_REVIEWS, PRODUCT_KEYS
from pricetrail.sources.inputs import read_table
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
    staged,
    stored,
)
from tests.comparing import assert_same_rows, get_sorted_column


def make_price_series(prices, **overrides):
    """Build daily price stats rows from a mapping of day offsets to prices."""
    return [
        make_price_stats(offset, float(price), **overrides)
        for offset, price in prices.items()
    ]


def make_stored_listings(**prices_by_listing):
    """Build stored listing rows from a mapping of day offsets to prices for each listing ID."""
    return [
        stored(listing_id=listing_id, search_date=day(offset), price=float(price))
        for listing_id, prices in prices_by_listing.items()
        for offset, price in prices.items()
    ]


class TestHistory:
    def test_forward_fills_earliest_loaded_stats_for_seven_days(self, frames):
        stats_df = frames.figures(
            *make_price_series({0: 5, 10: 7}),
            make_price_stats(0, 1.0, load_date=day(3)),
        )
        filled_df = history.forward_fill_price_history(stats_df).select(
            "search_date", "price_mean"
        )
        assert_same_rows(
            filled_df, zip(map(day, range(11)), [5.0] * 8 + [None, None, 7.0])
        )

    def test_top_movers_require_consecutive_weeks(self, frames):
        prices_by_product = {
            "b": {0: 10, 7: 20},
            "a": {6: 1, 13: 2},
            "down": {0: 8, 8: 2},
        }
        prices_by_product |= {"same": {0: 3, 7: 3}, "gap": {-1: 1, 7: 9}}
        stats_df = frames.figures(
            *(
                row
                for name in prices_by_product
                for row in make_price_series(prices_by_product[name], product_name=name)
            )
        )
        movers_df = history.top_movers(stats_df).select(
            "direction", "mover_rank", "product_name", "price_ratio"
        )
        assert_same_rows(
            movers_df,
            [("up", 1, "a", 2.0), ("up", 2, "b", 2.0), ("down", 1, "down", 0.25)],
        )

    def test_record_lows_exclude_ties_and_zero_prices(self, frames):
        lows_df = history.record_lows(
            frames.figures(*make_price_series({0: 10, 1: 12, 2: 10, 3: 0, 5: 8}))
        )
        assert_same_rows(
            lows_df.drop(*PRODUCT_KEYS), [(day(5), 8.0, 10.0, day(0), 5, 0.8)]
        )

    def test_price_trends_fit_exponential_growth_exactly(self, frames):
        doubling = make_price_series(
            {offset: 100 * 2 ** (offset / 30) for offset in (0, 1, 2, 10, 11, 45, 60)}
        )
        too_short = make_price_series(dict.fromkeys(range(6), 5), product_name="short")
        trends_df = history.price_trends(frames.figures(*doubling, *too_short))
        assert_same_rows(
            trends_df.drop(*PRODUCT_KEYS),
            [(7, day(60), 2.0, 400.0, 1.0)],
            tolerance=1e-7,
        )

    def test_smoothing_decays_per_calendar_day(self, frames):
        smoothed_df = history.smoothed_prices(
            frames.figures(*make_price_series({0: 100, 1: 200, 3: 30}))
        )
        assert_same_rows(
            smoothed_df.select("gap_days", "smoothed"),
            [(None, 100.0), (1, 130.0), (2, 79.0)],
        )

    def test_anomaly_detection_tolerates_small_deviations_from_constant_price(
        self, frames
    ):
        baseline = dict.fromkeys(range(7), 100)
        stats_df = frames.figures(
            *make_price_series(baseline | {7: 103.5}),
            *make_price_series(baseline | {7: 96}, product_name="fell"),
        )
        assert_same_rows(
            history.robust_price_anomalies(stats_df).select("product_name", "score"),
            [("fell", -4.0)],
        )


class TestListings:
    def test_validity_intervals_span_gaps_and_split_on_every_price_change(self, frames):
        assert_same_rows(
            listings.price_validity_intervals(
                frames.stored(*make_stored_listings(A={0: 5, 4: 5, 6: 7, 7: 5}))
            ).drop("listing_id"),
            [
                (day(0), day(6), day(4), 5.0, None, 2),
                (day(6), day(7), day(6), 7.0, 5.0, 1),
                (day(7), None, day(7), 5.0, 7.0, 1),
            ],
        )

    def test_discount_is_false_when_it_only_reverts_recent_increase(self, frames):
        discounted_rows = make_stored_listings(
            undone={0: 80, 29: 100, 30: 80},
            real={0: 80, 29: 100, 31: 80},
            tenth={0: 100, 1: 90},
        )
        discounts_df = listings.false_discounts(
            frames.stored(
                *discounted_rows, *make_stored_listings(stale={0: 100, 31: 10})
            )
        )
        expected = [("undone", 80.0, True), ("real", 100.0, False)]
        assert_same_rows(
            discounts_df.select("listing_id", "low_30d", "is_false"), expected
        )

    def test_churn_counts_reappearing_listing_as_new(self, frames):
        churn_df = listings.listing_churn(
            frames.stored(
                *make_stored_listings(
                    A={0: 5, 3: 6, 4: 6}, B={0: 5, 4: 1}, C={3: 9, 4: 8}
                )
            )
        )
        assert_same_rows(
            churn_df.drop(*PRODUCT_KEYS),
            [(day(3), day(0), 2, 1, 1, 1, 0, 0), (day(4), day(3), 3, 1, 0, 0, 1, 1)],
        )

    def test_classifies_all_four_min_price_change_causes(self, frames):
        causes_df = listings.min_price_change_causes(
            frames.stored(
                *make_stored_listings(A={0: 9, 1: 8, 2: 8, 3: 8, 4: 10}, B={2: 5})
            )
        )
        expected = [
            ("A", "price_cut"),
            ("B", "new_listing"),
            ("B", "listing_gone"),
            ("A", "price_rise"),
        ]
        assert [
            (row.listing_id, row.cause)
            for row in causes_df.orderBy("search_date").collect()
        ] == expected

    def test_survival_treats_active_listings_as_censored(self, frames):
        rows = make_stored_listings(
            old={0: 1, 20: 1},
            A={1: 1},
            B={1: 1, 5: 1},
            young={18: 1, 20: 1},
            paused={2: 1, 17: 1},
        )
        survival_df = listings.listing_survival(frames.stored(*rows)).drop(
            "product_category"
        )
        assert_same_rows(survival_df, [(0, 4, 1, 0.75), (4, 2, 1, 0.375)])


class TestMarkets:
    def test_price_index_ignores_unmatched_listings(self, frames):
        rows = make_stored_listings(
            A={0: 10, 1: 40}, B={0: 7, 1: 7}, dear={1: 9000}, alone={5: 3}
        )
        index_df = markets.category_price_index(frames.stored(*rows)).select(
            "matched_listings", "price_index"
        )
        assert_same_rows(index_df, [(0, 100.0), (2, 200.0), (0, 200.0)])

    def test_rollup_computes_median_per_level(self, frames):
        listings_df = frames.stored(
            *make_stored_listings(A={0: 1, 6: 1}, B={0: 4}),
            stored(listing_id="A", product_name="all", price=10.0),
        )
        rollup_df = markets.price_rollup(listings_df)
        assert_same_rows(
            rollup_df.select(
                "rollup_level",
                "product_name",
                "listing_rows",
                "listings",
                "price_median",
            ),
            [
                ("product", "kettle", 3, 2, 1.0),
                ("product", "all", 1, 1, 10.0),
                ("category", "all", 4, 2, 2.5),
                ("total", "all", 4, 2, 2.5),
            ],
        )

    def test_cheapest_offers_break_ties_by_listing_id(self, frames):
        listings_df = frames.stored(
            *make_stored_listings(b={0: 2}, B={0: 2}, C={0: 6}, D={0: 9}, free={0: 0}),
            *make_stored_listings(C={0: 70}),
        )
        cheapest_df = markets.cheapest_offers(listings_df).select(
            "offer_rank", "listing_id", "offers", "median_ratio"
        )
        assert_same_rows(
            cheapest_df, [(1, "B", 4, 0.5), (2, "b", 4, 0.5), (3, "C", 4, 1.5)]
        )

    def test_seller_position_uses_min_price_and_concentration_uses_offer_count(
        self, frames
    ):
        top_seller_rows = [
            row | {"seller_id": "07"}
            for row in make_stored_listings(A={0: 10, 1: 10}, B={0: 50}, C={0: 90})
        ]
        listings_df = frames.stored(*top_seller_rows, stored(seller_id="7", price=30.0))
        assert_same_rows(
            sellers.seller_price_position(listings_df),
            [("07", 1, 1, 1, 0.5), ("7", 1, 1, 0, 1.5)],
        )
        assert_same_rows(
            sellers.seller_concentration(listings_df).drop(*PRODUCT_KEYS),
            [(day(0), 4, 2, 0.625, "07", 0.75)],
        )


class TestSearchesAndFilters:
    def test_listing_counts_include_searches_with_no_results(self, frames):
        raw_df = frames.raw(
            raw(), raw(listing_id=None), raw(item_id=9, search_date=day(4))
        )
        counts_df = searches.listing_counts(raw_df, frames.entries(make_search_entry()))
        assert_same_rows(
            counts_df,
            [(day(0), 1, 2, 1, 1, None, False), (day(4), 1, 0, 0, 0, 2, True)],
        )

    def test_search_terms_match_literally_ignoring_case_and_accents(self, frames):
        titles = [
            "1.7 ELECTRICAS",
            "ele\N{COMBINING ACUTE ACCENT}ctrica 1.7",
            "eléctrica 127",
            None,
        ]
        entries_df = frames.entries(make_search_entry(search_terms=" Eléctrica  1.7"))
        raw_df = frames.raw(*(raw(title=title) for title in titles))
        assert_same_rows(
            searches.search_term_match(raw_df, entries_df), [(1, 4, 2, 0.5)]
        )

    def test_connected_components_are_transitive_and_exclude_removed_searches(
        self, frames
    ):
        item_ids_by_listing = {
            "A": (3, 2),
            "B": (2, 1),
            "C": (3, 9),
            "D": (9, 4),
            None: (4, 1),
        }
        raw_df = frames.raw(
            *(
                raw(listing_id=listing_id, item_id=item_id)
                for listing_id in item_ids_by_listing
                for item_id in item_ids_by_listing[listing_id]
            )
        )
        components_df = searches.search_connected_components(
            raw_df,
            frames.entries(
                *(make_search_entry(item_id=item_id) for item_id in (1, 2, 3, 4))
            ),
        )
        assert_same_rows(
            components_df, [(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1), (4, 4, 1, 1)]
        )

    def test_keyword_hits_report_unmatched_redundant_and_invalid_keywords(self, frames):
        raw_df = frames.raw(
            raw(title="Kit combo"), raw(title="kit", search_date=day(2))
        )
        assert_same_rows(
            keywords.keyword_hits(
                raw_df,
                frames.entries(
                    make_search_entry(
                        keywords=["kit", "combo", "kit", "KIT", "(", None]
                    )
                ),
            ),
            [
                (1, "kit", True, 2, 1, day(2)),
                (1, "combo", True, 1, 0, day(0)),
                (1, "KIT", True, 0, 0, None),
                (1, "(", False, 0, 0, None),
            ],
        )

    def test_suggests_keywords_from_price_outlier_titles(self, frames):
        outliers = [
            raw(title="Tapa tapa kettle", price=900.0),
            raw(title="combo kettle", price=50000.0),
        ] * 5
        raw_df = frames.raw(*[raw()] * 20, *outliers, raw(title="kettle con tapa"))
        candidates_df = keywords.keyword_candidates(
            raw_df, frames.entries(make_search_entry(keywords=["combo"]))
        )
        assert_same_rows(candidates_df, [(1, 1, "tapa", 6, 5)])

    def test_higher_free_shipping_limit_drops_more_listings(self, frames):
        raw_df = frames.raw(
            *(raw(price=price, shipping_free=True) for price in (10.0, 10.0, 40.0))
        )
        assert_same_rows(
            filter_effects.free_shipping_limit_sweep(raw_df, limits=[10, 40, 41]).drop(
                "item_id"
            ),
            [
                (10, 3, 0, 20.0, 10.0, 10.0),
                (40, 1, 2, 40.0, 40.0, 40.0),
                (41, 0, 3, None, None, None),
            ],
        )


class TestAlertsAndWarehouse:
    def test_episode_ends_on_day_without_alert_or_data(self, frames):
        stats_df = frames.figures(
            *make_price_series({0: 2, 1: 1, 2: 0, 3: 0, 4: 1, 6: 1, 7: 2})
        )
        episodes_df = alert_tuning.alert_episodes(
            evaluate_rules(stats_df, frames.rules(make_alert_rule()))
        )
        expected = [(day(1), 2, math.inf), (day(4), 1, 0.5), (day(7), 1, 0.25)]
        assert_same_rows(
            episodes_df.select("first_date", "episode_days", "peak_variation"), expected
        )

    def test_backtest_alert_counts_match_rule_evaluation(self, spark, frames, odd_data):
        stats_df = read_table(spark, odd_data, "price_analysis")
        trials = alert_tuning.threshold_backtest(stats_df).collect()
        rules_df = frames.rules(
            *(
                make_alert_rule(rule_id=rule_id, **trial.asDict())
                for rule_id, trial in enumerate(trials)
            )
        )
        alert_counts_df = evaluate_rules(stats_df, rules_df).groupBy("rule_id").count()
        assert_same_rows(
            alert_counts_df,
            [
                (rule_id, trial.alerts)
                for rule_id, trial in enumerate(trials)
                if trial.alerts
            ],
        )

    def test_products_without_stats_on_latest_date_are_stale(self, frames):
        entries_df = frames.entries(
            *(
                make_search_entry(product_name=name)
                for name in ("kettle", "gone", "gone", "never", None)
            )
        )
        stats_df = frames.figures(
            make_price_stats(9, 1.0),
            make_price_stats(2, 1.0, product_name="gone"),
            make_price_stats(2, 1.0, product_name="x"),
        )
        stale_df = blind_spots.find_stale_products(entries_df, stats_df).drop(
            "product_category"
        )
        assert_same_rows(stale_df, [("gone", 2, day(2), 7), ("never", 1, None, None)])

    def test_flags_alert_when_any_search_for_its_product_is_incomplete(self, frames):
        stats_df = frames.figures(*make_price_series({0: 1, 1: 2, 2: 4, 3: 8}))
        entries_df = frames.entries(make_search_entry(), make_search_entry(item_id=2))
        pages_df = frames.pages(
            page(search_date=day(1)),
            page(search_date=day(1), item_id=2),
            page(search_date=day(2)),
        )
        flagged_df = blind_spots.find_incomplete_fetch_alerts(
            stats_df, frames.rules(make_alert_rule()), pages_df, entries_df
        )
        assert_same_rows(
            flagged_df.select("search_date", "searches", "incomplete_searches"),
            [(day(2), 2, 1)],
        )

    def test_load_calendar_derives_next_step_from_last_completed_stage(self, frames):
        def make_daily_rows(row_factory, num_days):
            return [row_factory(search_date=day(offset)) for offset in range(num_days)]

        stage_dfs = [
            frames.pages(*make_daily_rows(page, 5)),
            frames.raw(*make_daily_rows(raw, 4)),
            frames.staged(*make_daily_rows(staged, 3)),
        ]
        stage_dfs += [
            frames.stored(*make_daily_rows(stored, 2)),
            frames.figures(*make_price_series({0: 1, 6: 1})),
        ]
        calendar_df = warehouse.load_calendar(*stage_dfs)
        steps = [row.next_step for row in calendar_df.orderBy("search_date").collect()]
        assert steps == ["done", "analyse", "load", "filter", "extract", "lost", "done"]

    def test_reconciles_stats_only_on_dates_with_listings(self, frames):
        listings_df = frames.stored(
            *(
                stored(product_name=name, price=5.0)
                for name in ("missing", "doubled", "compared")
            )
        )
        stats_rows = [
            make_price_stats(0, 5.0, product_name=name)
            for name in ("doubled", "doubled", "surplus")
        ]
        stats_rows += [
            make_price_stats(0, 5.0009, product_name="compared", price_min=5.002),
            make_price_stats(1, 5.0),
        ]
        reconciled_df = warehouse.reconcile_daily_stats(
            listings_df, frames.figures(*stats_rows)
        )
        assert get_sorted_column(
            reconciled_df.filter("verdict = product_name"), "verdict"
        ) == get_sorted_column(reconciled_df, "product_name")
        flags_df = reconciled_df.select("count_ok", "mean_ok", "median_ok", "min_ok")
        assert_same_rows(flags_df, [(True, True, True, False), *[(None,) * 4] * 3])


def test_attribute_prices_use_latest_fetch_of_matching_new_condition_offers(frames):
    def make_offer(listing_id, price, brand, **overrides):
        return result(
            id=listing_id,
            price=price,
            attributes=[{"id": "BRAND", "value_name": brand}],
            **overrides,
        )

    initial_offers = [
        make_offer("A", 99, "Old"),
        make_offer("B", 30, " ACME"),
        make_offer("C", 1, "x", condition="used"),
        make_offer("D", 1, "x"),
    ]
    pages_df = frames.pages(
        page(body=make_response_body(initial_offers, 3)),
        page(
            body=make_response_body([make_offer("A", 10, "Acme")], 1),
            fetched_at=make_timestamp(8),
        ),
        page(body=make_response_body([make_offer("E", 1, "acme")], 1), http_status=500),
    )
    assert_same_rows(
        attributes.attribute_prices(pages_df), [(1, "BRAND", "acme", 2, 20.0, 10.0)]
    )


def test_offer_term_premiums_are_relative_to_search_median(frames):
    prices = {1: (5.0, 10.0, 12.0), 2: (70.0, 100.0, 150.0)}
    terms = (
        {"item_condition": "used"},
        {},
        {"installments_rate": 0.0, "shipping_free": True},
    )
    rows = [
        raw(item_id=item_id, price=price, **overrides)
        for item_id in prices
        for price, overrides in zip(prices[item_id], terms)
    ]
    entries_df = frames.entries(make_search_entry(), make_search_entry(item_id=2))
    premiums_df = filter_effects.offer_term_premiums(
        frames.raw(*rows, raw(price=0.0)), entries_df
    )
    expected = [
        (False, False, False, 2, 0.6),
        (True, False, False, 2, 1.0),
        (True, True, True, 2, 1.35),
    ]
    assert_same_rows(premiums_df.drop("product_category"), expected)


def test_duplicate_impact_deduplicates_listings_by_lowest_price(frames):
    rows = [stored(price=price) for price in (2.0, 8.0, 8.0)] + [
        stored(listing_id="L2", price=4.0)
    ]
    impact_df = warehouse.repeated_listing_effect(
        frames.stored(*rows, stored(search_date=day(1)))
    )
    assert_same_rows(
        impact_df.drop(*PRODUCT_KEYS), [(day(0), 4, 2, 1, 5.5, 6.0, 3.0, 3.0)]
    )


def test_rule_coverage_counts_products_categories_and_current_products(frames):
    stats_df = frames.figures(
        make_price_stats(0, 1.0),
        make_price_stats(5, 1.0),
        make_price_stats(2, 1.0, product_name="lid"),
        make_price_stats(3, 1.0, product_category="camping"),
    )
    scopes = [
        {},
        {"product_category": "kitchen"},
        {"product_name": "lid"},
        {"product_name": "ALL"},
    ]
    rules_df = frames.rules(
        *(
            make_alert_rule(rule_id=rule_id, **scope)
            for rule_id, scope in enumerate(scopes)
        )
    )
    expected = [
        (0, 3, 2, 1, day(5)),
        (1, 2, 1, 1, day(5)),
        (2, 1, 1, 0, day(2)),
        (3, 0, 0, 0, None),
    ]
    assert_same_rows(alert_tuning.rule_coverage(rules_df, stats_df), expected)


def test_trailing_averages_include_duplicates_and_use_calendar_day_windows(frames):
    stats_df = frames.figures(
        *make_price_series({0: 100, 1: 10, 5: 4, 8: 1}), make_price_stats(8, 3.0)
    )
    averages_df = alert_tuning.trailing_averages(stats_df).filter(
        f"search_date = '{day(8)}'"
    )
    expected = [(1, 2, 2.0), (3, 3, 8 / 3), (7, 4, 4.5)]
    assert_same_rows(
        averages_df.select("period_days", "window_rows", "avg_min"), expected
    )


def test_outlier_bounds_are_computed_after_other_filters(frames):
    rows = [raw(price=price) for price in (10.0, 10.0, 10.0, 10.0, 20.0)] + [
        raw(price=1e6, item_condition="used")
    ]
    bounds_df = filters.outlier_bounds(
        frames.raw(*rows, raw(search_date=day(1), price=3.0)),
        frames.entries(make_search_entry()),
    )
    expected = [
        (day(0), 1, 5, 10.0, math.sqrt(20), 0, 1, 10.0, 10.0),
        (day(1), 1, 1, 3.0, None, 0, 0, 3.0, 3.0),
    ]
    assert_same_rows(bounds_df, expected)


def test_table_validation_checks_nulls_and_byte_lengths_per_batch(frames):
    staged_df = frames.staged(
        staged(title=None), staged(title="é" * 129), staged(batch_id=2, title="é" * 128)
    )
    checks_df = validation.check_table_definition(staged_df)
    expected = [(1, "title", 2, 1, 1, 258, False), (2, "title", 1, 0, 0, 256, True)]
    assert_same_rows(checks_df.filter("column_name = 'title'"), expected)
    assert checks_df.filter("NOT passed").count() == 1


def test_filter_funnel_counts_each_row_under_first_rejection_reason(frames):
    violations = {
        "item_condition": None,
        "title": "Combo",
        "shipping_free": True,
        "installments_rate": 0.0,
    }
    rows = [
        raw(price=10.0, **dict(list(violations.items())[start:]))
        for start in (0, 1, 1, 2, 3)
    ]
    raw_df = frames.raw(
        *rows, *[raw(price=10.0)] * 4, raw(price=20.0), raw(price=None), raw(item_id=9)
    )
    entries_df = frames.entries(make_search_entry(keywords=["combo"]))
    funnel_df = filters.filter_funnel(
        raw_df, entries_df, filters.removed_listings(raw_df, entries_df)
    )
    assert_same_rows(funnel_df, [(day(0), 1, 11, 1, 2, 1, 1, 1, 5)])


def test_filter_accuracy_uses_latest_valid_review_per_listing(frames):
    review_rows = [
        ("A", day(0), "bundle"),
        ("A", day(1), "single"),
        ("A", day(2), None),
    ]
    review_rows += [
        ("B", day(0), "single"),
        ("B", day(0), "bundle"),
        ("C", day(0), "single"),
    ]
    reviews_df = frames.tuples(
        LISTING_REVIEWS.toDDL(),
        [(review_id, 1, *review) for review_id, review in enumerate(review_rows)],
    )
    rows = [raw(listing_id="A")] * 3 + [
        raw(listing_id="A", title="Combo"),
        raw(listing_id="B"),
        raw(listing_id="B"),
    ]
    raw_df = frames.raw(
        *rows, raw(listing_id="C", item_condition="used"), raw(listing_id="unreviewed")
    )
    accuracy_df = filter_effects.filter_accuracy(
        raw_df, frames.entries(make_search_entry(keywords=["combo"])), reviews_df
    )
    assert_same_rows(accuracy_df, [(1, 2, 3, 1, 2, 0, 0.6, 0.75)])


def test_offer_is_missed_on_days_when_only_other_searches_return_it(frames):
    raw_df = frames.raw(
        raw(title="unrelated"),
        *(
            raw(
                item_id=7,
                title="KETTLE, stéel",
                search_date=day(offset),
                price=9.0 + offset,
            )
            for offset in (0, 1, 4)
        ),
        raw(item_id=5, search_date=day(1), price=None),
        raw(item_id=7, listing_id="L2", title="Steel kettles"),
        raw(item_id=7, listing_id="L3", price=None),
    )
    missed_df = missed_offers.missed_offers(
        raw_df,
        frames.entries(
            make_search_entry(), make_search_entry(item_id=2, search_terms="?")
        ),
    )
    assert_same_rows(
        missed_df,
        [(1, "L1", 2, day(4), 5, 10.0, True), (1, "L3", 1, day(0), 7, None, False)],
    )


def test_alert_is_sustained_when_next_week_prices_are_closer_to_new_value(frames):
    follow_up_prices = {
        "lasting": {2: 20, 3: 20, 8: 1},
        "tie": {8: 17.5},
        "too late": {9: 20},
    }
    histories = (
        make_price_series({0: 10, 1: 20} | follow_up_prices[name], product_name=name)
        for name in follow_up_prices
    )
    stats_df = frames.figures(*(row for rows in histories for row in rows))
    outcomes_df = alert_tuning.alert_outcomes(
        evaluate_rules(stats_df, frames.rules(make_alert_rule())), stats_df
    )
    assert_same_rows(outcomes_df, [(1, "up", 3, 3, 1, 1, 1, 0.5)])
