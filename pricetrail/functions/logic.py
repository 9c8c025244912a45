"""Helpers for predicates and sort orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce ``condition`` to false, so that negating it keeps the rows where it was null."""
    return F.coalesce(condition, F.lit(False))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters read its result instead of recomputing it.

    Spark inlines an expression into every filter that uses it, but can't push those filters past a generator.
    """
    return F.explode(F.array(expr))


def nulls_last(*names: str) -> list[Column]:
    """Return struct fields that make ``min(struct(...))`` order by ``names`` with nulls last."""
    return [
        field
        for name in names
        for field in (F.col(name).isNull().alias(f"{name}_is_null"), F.col(name))
    ]
