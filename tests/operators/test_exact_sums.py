"""Test exact sums and means against Fraction arithmetic, and order-independent imputation."""

import math
import random
import struct
from fractions import Fraction
from itertools import permutations

import pytest

from metricworks.operators.exact_sums import ExactSums
from metricworks.plans.games.catalog import (
    game_catalog_duplicate_rows,
    game_catalog_prepare,
)
from metricworks.sources.schemas import GAME_CATALOG
from metricworks.sources.scratch import materialize
from tests.frames import make_df, get_physical_plan, source

LARGEST, SMALLEST = 1.7976931348623157e308, 5e-324
EDGE_CASE_GROUPS = [
    [0.01, 0.21, 0.11],
    [1e100, 1.0, -1e100],
    [LARGEST, LARGEST, -LARGEST, SMALLEST],
    [LARGEST, LARGEST],
    [SMALLEST, 0.0],
    [-SMALLEST * 3, -0.0],
    [0.0],
    [0.1, -0.1],
    # Sums at and just above the midpoint between two adjacent doubles.
    [2.0**53, 1.0],
    [2.0**53, 1.0, SMALLEST],
    *([math.nextafter(2.0**power, 0), 2.0**power] for power in range(-1060, 1021, 20)),
]


def round_to_double(exact):
    try:
        return float(exact)
    except OverflowError:
        return math.inf if exact > 0 else -math.inf


def generate_groups(rng):
    for _ in range(150):
        doubles = struct.unpack("<9d", rng.randbytes(72))
        yield [value for value in doubles if math.isfinite(value)]
        yield [round(rng.uniform(-1, 3), 2) for _ in range(rng.randint(1, 40))]


def test_sums_and_means_are_correctly_rounded_regardless_of_partitioning(spark):
    rng = random.Random(0)
    groups = dict(enumerate([*EDGE_CASE_GROUPS, *generate_groups(rng)]))
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rng.shuffle(rows)
    totals = {key: sum(map(Fraction, values)) for key, values in groups.items()}
    expected = [
        (
            key,
            "x",
            len(values),
            1,
            round_to_double(totals[key]),
            round_to_double(totals[key] / len(values)),
        )
        for key, values in groups.items()
    ]

    def compute_sums(batch, num_partitions):
        df = make_df(spark, "place int, x double", batch).repartition(num_partitions)
        return ExactSums.of(df, ["x"], ["place"])

    stored = ExactSums(materialize(compute_sums(rows[:999], 3).table))
    for sums in (compute_sums(rows, 1), compute_sums(rows[999:], 7).merge(stored)):
        assert sorted(sums.totals().collect()) == expected
    assert "Python" not in get_physical_plan(stored.totals())


def test_sums_and_means_handle_null_and_non_finite_values(spark):
    rows = [(None, math.inf, math.inf, math.nan, 1), (None, 1.0, -math.inf, 1.0, 2)]
    df = make_df(spark, "a double, b double, c double, d double, `e.f` int", rows)
    actual = sorted(ExactSums.of(df, df.columns).totals().collect())
    assert [(row["count"], str(row.sum), str(row.mean)) for row in actual] == [
        (0, "None", "None"),
        (2, "inf", "inf"),
        (2, "nan", "nan"),
        (2, "nan", "nan"),
        (2, "3.0", "1.5"),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_catalog_duplicates_are_independent_of_row_order(spark, partitions):
    game = {"game_name": "go", "genre": "puzzle", "year_of_release": 2006.0}
    orderings = list(permutations(["0.01", "0.21", "0.11", None]))
    rows = [
        game | {"platform": str(ordering), "eu_sales": sales}
        for ordering in orderings
        for sales in ordering
    ]
    (df,) = source(spark, {GAME_CATALOG: rows}).values()
    tables = {
        GAME_CATALOG.name: df.repartition(5) if partitions > 1 else df.coalesce(1)
    }

    duplicates_df = game_catalog_duplicate_rows(spark, tables).select(
        "platform", "eu_sales", "copy_no"
    )
    expected = [
        (str(ordering), 0.11, copy_no) for ordering in orderings for copy_no in (1, 2)
    ]
    assert sorted(duplicates_df.collect()) == sorted(expected)
    assert game_catalog_prepare(spark, tables).count() == 3 * len(orderings)
