"""The exact distribution of the Mann-Whitney U statistic when there are no ties.

Of all splits of m + n values into samples of m and n, the number with U = k is the coefficient of
q ** k in the product of (1 - q ** (n + i)) / (1 - q ** i) for i from 1 to m. A table of these
counts has m * n entries, too many when comparing a small sample with millions of units. The
Bostan-Mori (2021) recurrence halves k at each step instead, so the cost is logarithmic in k.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_splits_up_to(m: int, n: int, u: int) -> int:
    """Count the splits into samples of sizes ``m`` and ``n`` whose U statistic is at most ``u``."""
    m, n = sorted((m, n))
    # The generating function is a sparse numerator (exponent -> coefficient) over factors
    # 1 - q ** degree. An extra factor 1 - q makes the counts cumulative.
    numerator, degrees = Counter({0: 1}), [1, *range(1, m + 1)]
    for i in range(1, m + 1):
        numerator.subtract(
            {k + n + i: coeff for k, coeff in numerator.items() if k + n + i <= u}
        )
    while u > 0:
        # Multiply numerator and denominator by 1 + q ** degree to make each odd degree even. Then
        # keep only the terms with the same parity as u and substitute q for q ** 2.
        for degree in degrees:
            if degree % 2:
                numerator.update({k + degree: coeff for k, coeff in numerator.items()})
        degrees = [degree if degree % 2 else degree // 2 for degree in degrees]
        numerator = Counter(
            {
                k // 2: coeff
                for k, coeff in numerator.items()
                if k <= u and k % 2 == u % 2
            }
        )
        u //= 2
    return numerator[u]


def exact_p_value(m: int, n: int, u: int, alternative: str) -> float:
    """Return the fraction of splits at least as extreme as the first sample's statistic ``u``."""
    # The distribution is symmetric, so the upper tail is the lower tail of the other sample.
    bound = {"less": u, "greater": m * n - u, "two-sided": min(u, m * n - u)}[
        alternative
    ]
    tails = 2 if alternative == "two-sided" else 1
    return min(tails * count_splits_up_to(m, n, bound) / math.comb(m + n, m), 1.0)


def append_exact_p_values(
    batches: Iterator[pa.RecordBatch], alternative: str
) -> Iterator[pa.RecordBatch]:
    """Append ``exact_p`` to each batch of tests; it is null unless ``p_method`` is ``exact``."""
    # Cache results, since small segments often share the same sample sizes and statistics.
    cached_p_value = lru_cache(maxsize=100_000)(exact_p_value)
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("n_a", "n_b", "u_statistic", "p_method")
        )
        p_values = [
            cached_p_value(m, n, int(u), alternative) if method == "exact" else None
            for m, n, u, method in zip(*columns)
        ]
        yield batch.append_column("exact_p", pa.array(p_values, pa.float64()))
