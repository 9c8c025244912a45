"""Brute-force reference implementations of the jobs whose results can't be expressed in SQL."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from statistics import fmean, median, stdev

import numpy as np
from pyspark.sql import Row


def group_by_key(
    rows: Iterable, key: Callable, value: Callable = lambda row: row
) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return groups


def product(row: Row) -> tuple:
    return row.product_category, row.product_name


def filter_priced_offers(listings: list[Row]) -> list[Row]:
    return [
        row for row in listings if row.listing_id is not None and (row.price or 0) > 0
    ]


def filter_priced_new_listings(listings: list[Row]) -> list[Row]:
    return [
        row for row in listings if row.item_condition == "new" and row.price is not None
    ]


def filter_outliers_until_converged(listings: list[Row]) -> list[tuple]:
    eligible = filter_priced_new_listings(listings)
    results = []
    for search_key, prices in group_by_key(
        eligible, lambda row: (row.search_date, row.item_id), lambda row: row.price
    ).items():
        remaining, passes = prices, 0
        while len(remaining) > 1:
            centre, max_deviation = median(remaining), 2.000000001 * stdev(remaining)
            inliers = [
                price for price in remaining if abs(price - centre) <= max_deviation
            ]
            if inliers == remaining:
                break
            remaining, passes = inliers, passes + 1
        results.append(
            (
                *search_key,
                len(prices),
                passes,
                len(remaining),
                fmean(remaining),
                median(remaining),
                min(remaining),
            )
        )
    return results


def compute_price_tiers(listings: list[Row]) -> list[tuple]:
    eligible = (
        row for row in filter_priced_offers(listings) if row.item_condition == "new"
    )
    tiers = []
    for item_id, rows in group_by_key(eligible, lambda row: row.item_id).items():
        prices = [
            min(offer_prices)
            for offer_prices in group_by_key(
                rows, lambda row: row.listing_id, lambda row: row.price
            ).values()
        ]
        log_median = median(map(math.log, prices))
        centroids, clusters = {
            1: log_median - math.log(5),
            2: log_median,
            3: log_median + math.log(3),
        }, None
        while True:
            new_clusters = group_by_key(
                prices,
                lambda price: min(
                    centroids, key=lambda tier: abs(math.log(price) - centroids[tier])
                ),
            )
            if new_clusters == clusters:
                break
            clusters = new_clusters
            centroids.update(
                {
                    tier: fmean(map(math.log, tier_prices))
                    for tier, tier_prices in clusters.items()
                }
            )
        for tier, tier_prices in clusters.items():
            tiers.append(
                (
                    item_id,
                    tier,
                    len(tier_prices),
                    math.exp(centroids[tier]),
                    min(tier_prices),
                    max(tier_prices),
                )
            )
    return tiers


def compute_segment_cost(levels: list[float]) -> float:
    mean = fmean(levels)
    return 0.05 + sum((level - mean) ** 2 for level in levels)


def compute_min_segmentation_cost(levels: list[float]) -> float:
    @cache
    def compute_min_suffix_cost(start: int) -> float:
        ends = range(start + 1, len(levels) + 1)
        return min(
            (
                compute_segment_cost(levels[start:end]) + compute_min_suffix_cost(end)
                for end in reversed(ends)
            ),
            default=0.0,
        )

    return compute_min_suffix_cost(0)


def compute_seller_markups(listings: list[Row]) -> list[tuple]:
    priced = (row for row in listings if row.price > 0)
    observations = group_by_key(
        priced,
        lambda row: (product(row), row.seller_id),
        lambda row: math.log(row.price),
    )
    sellers = group_by_key(observations, lambda pair: pair[1])
    effects = [*sellers, *{pair[0] for pair in observations}]
    design_matrix = [[effect in pair for effect in effects] for pair in observations]
    targets = [fmean(log_prices) for log_prices in observations.values()] + [0.0] * len(
        sellers
    )
    solution = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(len(sellers), len(effects))]), targets
    )[0]
    return [
        (seller, len(sellers[seller]), math.exp(log_markup))
        for seller, log_markup in zip(sellers, solution)
    ]


def find_predecessors(listings: list[Row]) -> dict[tuple, dict[str, float]]:
    """Map each offer and its first date to all its predecessors and their Jaccard title similarity."""
    predecessors = defaultdict(dict)
    for product_seller_key, rows in group_by_key(
        listings, lambda row: (*product(row), row.seller_id)
    ).items():
        offers = group_by_key(rows, lambda row: row.listing_id)
        dates = {
            offer: sorted(row.search_date for row in offers[offer]) for offer in offers
        }
        titles = {offer: min(row.title for row in offers[offer]) for offer in offers}
        tokens = {
            offer: set(re.findall(r"[^\W_]+", titles[offer].lower()))
            for offer in offers
        }
        for new in offers:
            for old in offers:
                intersection_size = len(tokens[new] & tokens[old])
                union_size = len(tokens[new] | tokens[old])
                if (
                    1 <= (dates[new][0] - dates[old][-1]).days <= 3
                    and intersection_size
                    and 10 * intersection_size >= 7 * union_size
                ):
                    predecessors[*product_seller_key, new, dates[new][0]][old] = (
                        intersection_size / union_size
                    )
    return predecessors


def find_component_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return {node: root for node, root in roots.items() if node != root}
