"""Binning of numeric values into labelled bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from metricworks.functions.columns import ColumnOrName, as_column


def left_closed_band(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    default: str = "unknown",
) -> Column:
    """Bin values into ``[a, b)`` intervals. The last bin also includes its upper edge.

    Null and out-of-range values get the ``default`` label.
    """
    value = as_column(value)
    band = when(value.isNull() | ~value.between(edges[0], edges[-1]), default)
    for upper, label in zip(edges[1:-1], labels[:-1], strict=True):
        band = band.when(value < upper, label)
    return band.otherwise(labels[-1])


def right_closed_band(
    value: ColumnOrName, cutoffs: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bin values into ``(a, b]`` intervals. The first and last bins are unbounded."""
    value = as_column(value)
    band = when(value > cutoffs[-1], labels[-1])
    for upper, label in zip(cutoffs, labels[:-1], strict=True):
        band = band.when(value <= upper, label)
    return band
