"""Small general-purpose expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BPS = 10_000


def change_bps(new: Column | str, old: Column | str) -> Column:
    """Return the relative change from ``old`` to ``new`` in basis points; null when ``old`` is 0."""
    return (F.try_divide(new, old) - 1) * BPS


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``. Unlike ``greatest``, this preserves nulls."""
    return (
        F.when(value > limit, float(limit))
        .when(value < -limit, float(-limit))
        .otherwise(value)
    )


def first_match(
    cases: Iterable[tuple[str | Column, str | Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching ``(label, condition)`` pair. Conditions may be columns or SQL strings."""
    labels = [
        F.when(F.expr(condition) if isinstance(condition, str) else condition, label)
        for label, condition in cases
    ]
    return F.coalesce(*labels, F.lit(otherwise))
