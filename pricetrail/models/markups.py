"""Estimate each seller's overall markup, controlling for the price levels of the products it sells.

A seller's log price for a product is modelled as the product's level plus the seller's markup, with
a ridge penalty on the markups. The optimal level is always the mean log price net of markups, so only
the markups are unknown. Their linear system is solved by conjugate gradients: vectors have one row per
seller, the matrix-vector product is a join, and only a few aggregates are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricetrail.operators.groups import build_oversized_predicate, with_group_totals
from pricetrail.schemas import PRODUCT_KEYS
from pricetrail.session import materialise, make_iteration_materialiser

# The penalty makes the system diagonally dominant, so the largest residual bounds the error of every log markup.
TOLERANCE = 1e-8


def estimate_seller_markups(
    listings: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each seller's number of ``products`` and ``markup``; 1.05 means 5% more expensive than others."""
    seller_prices = (
        listings.filter(F.col("price") > 0)
        .groupBy(*PRODUCT_KEYS, "seller_id")
        .agg(F.avg(F.log("price")).alias("y"))
    )
    seller_prices = materialise(seller_prices, "seller-prices")
    is_oversized = build_oversized_predicate(seller_prices, PRODUCT_KEYS)
    materialise_state = make_iteration_materialiser("markups")
    state = materialise_state(_init_solver_state(seller_prices, is_oversized))
    residual, direction, effect, scale = map(
        F.col, ("residual", "direction", "effect", "scale")
    )
    output_columns = ["seller_id", "products", F.exp("log_markup").alias("markup")]
    if state.isEmpty():
        return state.select(output_columns)

    metric_exprs = [
        F.max(F.abs(residual)).alias("worst"),
        F.sum(direction * effect).alias("curvature"),
        F.sum(residual * residual / scale).alias("norm"),
        F.sum(residual * effect / scale).alias("overlap"),
        F.sum(effect * effect / scale).alias("effect_norm"),
    ]
    while True:
        observation = Observation()
        state = materialise_state(
            _with_effect(state, seller_prices, is_oversized).observe(
                observation, *metric_exprs
            )
        )
        metrics = observation.get
        if metrics["worst"] <= tolerance:
            return state.select(output_columns)

        # Derive the next residual's norm from these metrics to avoid a second pass per iteration.
        alpha = metrics["norm"] / metrics["curvature"]
        beta = max(
            0.0,
            1
            - (2 * alpha * metrics["overlap"] - alpha**2 * metrics["effect_norm"])
            / metrics["norm"],
        )
        next_residual = residual - alpha * effect
        state = state.withColumns(
            {
                "log_markup": F.col("log_markup") + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / scale + beta * direction,
            }
        )


def _init_solver_state(
    seller_prices: DataFrame, is_oversized: Column | None
) -> DataFrame:
    """Initialise log markups to zero. ``scale`` is the diagonal preconditioner, which balances large and small sellers."""
    return (
        with_group_totals(
            seller_prices,
            PRODUCT_KEYS,
            is_oversized,
            level=F.avg("y"),
            sellers=F.count("*"),
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("products"),
            (1 + F.sum(1 - 1 / F.col("sellers"))).alias("scale"),
            F.sum(F.col("y") - F.col("level")).alias("residual"),
        )
        .withColumns(
            {"log_markup": F.lit(0.0), "direction": F.col("residual") / F.col("scale")}
        )
    )


def _with_effect(
    state: DataFrame, seller_prices: DataFrame, is_oversized: Column | None
) -> DataFrame:
    """Add the matrix-vector product ``effect``: the decrease in residuals if the markups move by ``direction``."""
    directions = seller_prices.join(state.select("seller_id", "direction"), "seller_id")
    shifts = with_group_totals(
        directions, PRODUCT_KEYS, is_oversized, shift=F.avg("direction")
    ).select("seller_id", "shift")
    state_columns = ("products", "scale", "residual", "log_markup", "direction")
    return (
        state.unionByName(shifts, allowMissingColumns=True)
        .groupBy("seller_id")
        .agg(
            *(F.max(name).alias(name) for name in state_columns),
            F.sum("shift").alias("absorbed")
        )
        .select(
            "seller_id",
            *state_columns,
            ((F.col("products") + 1) * F.col("direction") - F.col("absorbed")).alias(
                "effect"
            )
        )
    )
