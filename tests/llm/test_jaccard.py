"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from metricworks.llm.jaccard import Similarity, near_duplicates, prefixes
from metricworks.llm.jaccard.blocks import Blocks
from metricworks.llm.jaccard.components import connected_components
from metricworks.llm.jaccard.shingles import shingle_sets
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import make_documents, generate_words


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_groups(rows, similarity):
    sets = {doc_id: extract_shingles(text, similarity.width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    links = dict.fromkeys(sets, 0)
    percent = round(100 * similarity.threshold)
    for (a_id, a), (b_id, b) in combinations(sets.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            links[a_id], links[b_id] = links[a_id] + 1, links[b_id] + 1
            if groups[a_id] is not groups[b_id]:
                merged = groups[a_id] | groups[b_id]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(groups[doc_id]), links[doc_id])
        for doc_id in sets
    ]


def generate_near_duplicates(rng):
    """Generate exact copies, chained edits, texts sharing a passage, and sliding-window texts."""
    texts = []
    for size, n_variants in [
        (3, 4),
        (12, 20),
        (40, 30),
        (150, 120),
        (3000, 4),
        *[(60, 1)] * 40,
    ]:
        variants = [generate_words(rng, size)]
        for _ in range(n_variants - 1):
            edited = list(rng.choice(variants))
            pos = rng.randrange(size)
            edited[pos : pos + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 2)
            )
            variants.append(edited)
        texts += variants
    passage = generate_words(rng, 60)
    chain = generate_words(rng, 300)
    texts += [passage + generate_words(rng, rng.randint(1, 30)) for _ in range(60)]
    texts += [chain[pos : pos + 100] for pos in range(0, 200, 6)] + [texts[30]] * 150
    return list(zip(rng.sample(range(-50, 5000), len(texts)), map(" ".join, texts)))


def test_shingle_hashes_preserve_set_sizes_and_overlaps():
    long_word = "w" * 70
    texts = ["", " \t", "a", "A\vb", "a b", "a b a b a b", "é É\x1c", "a\0 a"]
    texts += [f"{long_word}1 {long_word}2 {long_word}1"]
    texts += [" ".join("x" * size + suffix for size in range(70) for suffix in "ab")]
    for width in (1, 3):
        hashes, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], width)
        result = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
        expected = [extract_shingles(text, width) for text in texts]
        assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
        for i, j in combinations(range(len(texts)), 2):
            assert len(result[i] & result[j]) == len(expected[i] & expected[j])


@pytest.mark.parametrize(
    "similarity, block_sets, size",
    [(Similarity(4, 0.85), 8, "as_if_large"), (Similarity(2, 0.6), 256, "spark")],
)
def test_counts_each_link_exactly_once(
    spark, request, monkeypatch, similarity, block_sets, size
):
    request.getfixturevalue(size)
    monkeypatch.setattr("metricworks.llm.jaccard.blocks._BLOCKS_VISITED_IN_FULL", 0)
    rows = generate_near_duplicates(random.Random(block_sets))
    join = partial(
        near_duplicates, make_documents(spark, rows), similarity, block_sets=block_sets
    )
    expected = reference_jaccard_groups(rows, similarity)
    assert_same_rows(join(count_links=True).drop("listings").collect(), expected)
    assert_same_rows(join().drop("listings").collect(), [row[:3] for row in expected])


def test_shuffled_sets_scale_linearly_with_cluster_size(spark, monkeypatch):
    rng = random.Random(2)
    original_method = Blocks._seats
    shuffled_counts = Counter()
    template = generate_words(rng, 200)

    def count_assignments(blocks, probes, within_blocks):
        assignments = original_method(blocks, probes, within_blocks)
        shuffled_counts[size] += assignments.count()
        return assignments

    def make_near_duplicate():
        pos = rng.randrange(len(template))
        return " ".join(
            [*template[:pos], *generate_words(rng, 1), *template[pos + 1 :]]
        )

    monkeypatch.setattr(Blocks, "_seats", count_assignments)
    for size in (8000, 16_000):
        docs = make_documents(
            spark, [(doc_id, make_near_duplicate()) for doc_id in range(size)]
        )
        result = near_duplicates(docs, Similarity(4, 0.85))
        assert result.groupBy("component_id").count().collect() == [(0, size)]
        assert shuffled_counts[size] < 1.3 * size


@pytest.mark.parametrize("most_at_once", [4096, 4])
def test_counts_private_shingles_in_one_or_two_stages(spark, monkeypatch, most_at_once):
    monkeypatch.setattr(prefixes, "_MOST_BUCKETS_AT_ONCE", most_at_once)
    rows = [*generate_near_duplicates(random.Random(1)), (-99, None)]
    doc_freq = Counter(
        shingle for _, text in rows for shingle in extract_shingles(text, 3)
    )
    expected = Counter(
        n for n, text in rows for s in extract_shingles(text, 3) if doc_freq[s] == 1
    )
    # At this threshold all shingles are checked for uniqueness.
    docs = make_documents(spark, rows).repartition(5)
    similarity = Similarity(3, 0.5)
    result = prefixes.count_private_shingles(docs, similarity, doc_freq.total())
    assert dict(result.groupBy("doc_id").sum("private").collect()) == expected


def test_empty_input_has_no_groups(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    words = [str(number) for number in range(400_000)]
    rows = [
        *[(1, None), (2, ""), (3, " \n"), (None, "a b c d")],
        *[(4, "a b c d"), (5, "A b c d e"), (6, "a b c x y")],
        *[(7, "p q"), (7, "p q"), (8, "r"), (8, "q p")],
        *[
            (9, " ".join(words)),
            (10, " ".join(words[70_000:])),
            (11, " ".join(words[:300_000])),
        ],
    ]
    docs = make_documents(spark, rows, "component_id")
    assert_same_rows(
        near_duplicates(docs, Similarity(1, 0.8), count_links=True).collect(),
        [
            *[(1, 0, 1, 0, 1), (2, 0, 2, 0, 1), (3, 0, 3, 0, 1), (None, 4, None, 0, 1)],
            *[(4, 4, 4, 1, 1), (5, 5, 4, 1, 1), (6, 5, 6, 0, 1)],
            *[(7, 2, 7, 1, 2), (8, 2, 7, 1, 2)],
            *[(9, 400_000, 9, 1, 1), (10, 330_000, 9, 1, 1), (11, 300_000, 11, 0, 1)],
        ],
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (7, 7),
        (None, 3),
    ]
    expected = dict.fromkeys(range(1, 20), 0) | dict.fromkeys(range(51, 100), 50)
    assert (
        dict(connected_components(make_df(spark, "a int, b int", edges)).collect())
        == expected
    )
