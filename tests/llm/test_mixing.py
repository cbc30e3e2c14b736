"""Tests for mix targets against iterative reallocation, and for systematic sampling guarantees."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from metricworks.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.comparison import assert_same_rows
from tests.frames import make_df, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

DDL = "doc_id bigint, source string, text string"
# Sorted by code point, nulls last.
SOURCES = ["Z", "a", "b10", "b2", "hot", "é", None]


def reference_mix_targets(sizes, weights, budget, max_repeats):
    targets = {}
    remaining_budget = budget * sum(sizes.values())
    while sources := sizes.keys() - targets.keys():
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sources
        )
        allocations = {
            source: budget_per_weight * weights[source] for source in sources
        }
        capped = {
            s: max_repeats * sizes[s]
            for s in sources
            if allocations[s] > max_repeats * sizes[s]
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    sources = rng.choices(SOURCES, [1, 5, 9, 3, 30, 6, 4], k=1500)
    rows = [
        (n, source, "wo\x1crd\v" * rng.randint(0, 90))
        for n, source in enumerate(sources)
    ]
    return make_df(spark, DDL, [*rows, (1500, "hot", "long " * 50_000)])


@pytest.mark.usefixtures("either_size")
def test_sources_meet_their_targets(corpus):
    plan = plan_mix(corpus, MixConfig((5, 2, 1), budget=1.5)).collect()
    word_counts = {
        row.doc_id: len(row.text.encode().split()) for row in corpus.collect()
    }
    assert {row.doc_id: row.size for row in plan} == word_counts

    rows_by_source = {
        source: [row for row in plan if row.source == source] for source in SOURCES
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_mix_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), 1.5, 2)
    for source, rows in rows_by_source.items():
        rate = targets[source] / sizes[source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - targets[source]) < max(row.size for row in rows)


@pytest.mark.usefixtures("as_if_large")
def test_mix_matches_plan_regardless_of_partitioning(corpus):
    config = MixConfig((1,), budget=0.7, seed=4)
    planned_copies = {
        row.doc_id: row.copies
        for row in plan_mix(corpus, config).collect()
        if row.copies
    }
    mixed_df = mix_documents(corpus.repartition(5), config)
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == planned_copies
    )
    # One shuffle for the documents and one for the mix plan.
    assert get_physical_plan(mixed_df).count("Exchange hashpartitioning") == 2


def test_handles_edge_case_rows_and_named_weights(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, None, "z"),
        (3, "mute", ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DDL, [*rows, (4, "unlisted", "x")]), "copies", "document"
    )
    mixed_df = mix_documents(
        docs_df, MixConfig({"a": 1, None: 1, "mute": 1}, budget=9, max_repeats=3)
    )
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "source", "text").collect(), rows[1:4] * 3
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))


def test_copy_counts_match_sequential_systematic_sampling(corpus):
    plan = {
        row.doc_id: row
        for row in plan_mix(corpus, MixConfig((5, 2, 1), 0.8, seed=3)).collect()
    }
    hashes = corpus.select(
        "doc_id",
        xxhash64(lit(3), "doc_id", "source", xxhash64("text")),
        xxhash64(lit(3), "source"),
    ).collect()
    running_totals = {}
    for doc_id, _, offset in sorted(
        hashes, key=lambda row: (plan[row[0]].size, row[1])
    ):
        row = plan[doc_id]
        previous_total = running_totals.get(row.source, Fraction(offset % 10**9, 10**9))
        running_totals[row.source] = previous_total + round(
            Fraction(row.target / row.source_size), 9
        )
        assert row.copies == math.floor(running_totals[row.source]) - math.floor(
            previous_total
        )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(make_df(spark, DDL, []), MixConfig((1,))).collect() == []
