"""The Jaccard threshold and its derived bounds, computed with integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if their ``width``-word shingle sets meet the Jaccard ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or self.ratio[1] > 10**9:
            raise ValueError(
                "need a positive width and a threshold in (0, 1] of up to nine places"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Return whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length guaranteed to overlap every linked set, in any shingle order."""
        numerator, denominator = self.ratio
        return (
            call_function("div", size * (denominator - numerator), lit(denominator)) + 1
        )
