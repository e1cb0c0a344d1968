"""Range checks and binning over half-open intervals."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Column | float | None


def in_range(value: Column, low: Bound, high: Bound) -> Column:
    """Check whether ``low <= value < high``. A null bound means unbounded; a null value returns false."""
    low, high = F.lit(low), F.lit(high)
    return (
        value.isNotNull()
        & (low.isNull() | (value >= low))
        & (high.isNull() | (value < high))
    )


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bin containing the value. Edges are inclusive lower bounds; nulls are preserved."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"edges must ascend: {list(edges)}")
    label_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        label_expr = label_expr.when(value < edge, label)
    return label_expr.otherwise(labels[-1])
