"""Test the perfect hash, and compare exact deduplication with a dict-based reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from metricworks.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    extend_index,
    match_history,
    sha256,
)
from metricworks.llm.perfect_hash import PerfectHash
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents


def reference_exact_dedup(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].add(doc_id)
    for ids in groups.values():
        keep_id = max(ids - {None}, default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 0
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 4 * count + 192


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.zeros((2, 4), np.uint64))


@pytest.mark.parametrize(
    "digest, size",
    [
        (sha256, "as_if_large"),
        (lambda content: bytes([len(content) % 3]) * 32, "spark"),
    ],
    ids=["sha256", "colliding"],
)
def test_groups_duplicates_by_normalised_bytes(spark, request, digest, size):
    request.getfixturevalue(size)
    rng = random.Random(5)
    long_text = "long " * 500_000
    texts = ["".join(rng.choices("aAbé É", k=rng.randint(0, 5))) for _ in range(900)]
    texts += ["Hot"] * 450 + [None, None, long_text, long_text.upper(), long_text + "!"]
    rows = list(zip(rng.sample(range(-100, 9000), len(texts)), texts))
    rows += [rows[0], (9001, "hot"), (9001, "same id"), (None, "hot"), (None, "no id")]
    result = find_exact_duplicates(
        make_documents(spark, rows, "keep_id", "content"), digest=digest
    )
    assert_same_rows(
        result.drop("digest", "listings").collect(), reference_exact_dedup(rows)
    )


def test_persisted_index_deduplicates_new_batch(spark, tmp_path):
    history = make_documents(
        spark, [(1, "old"), (2, "OLD"), (3, "other"), (None, "new")]
    )
    build_index(history).write.parquet(str(tmp_path / "index"))
    batch = make_documents(spark, [(7, "Old"), (8, "new"), (9, "New"), (10, "fresh")])
    assert_same_rows(
        match_history(
            batch, history, spark.read.parquet(str(tmp_path / "index"))
        ).collect(),
        [(7, 2, False), (8, 9, False), (9, 9, True), (10, 10, True)],
    )


def test_extend_index_preserves_canonical_ids_and_adds_new_texts(spark):
    history = make_documents(spark, [(1, "old"), (2, "OLD")])
    added = make_documents(
        spark, [(7, "Old"), (8, "new"), (9, "New"), (10, None), (None, "no id")]
    )
    index = build_index(history.limit(0))
    for batch in (history, added, added):
        index = extend_index(index, batch)
    latest = make_documents(spark, [(20, "oLd"), (21, "NEW"), (22, ""), (23, "no id")])
    assert_same_rows(
        match_history(latest, history.union(added), index).collect(),
        [(20, 2, False), (21, 9, False), (22, 10, False), (23, 23, True)],
    )


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (None, "b"), (5, "c")]
    docs = make_documents(spark, rows, "kept", "listings")
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.select("doc_id", "text").collect(), [rows[1], *rows[4:]])


@pytest.mark.usefixtures("either_size")
def test_dedup_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        (5, "b"),
        (1, "abc"),
        (1, "ABC"),
        (1, "É"),
        (1, "é"),
    ]
    rows += [(2, "lost"), (2, None), (3, "LOST"), (None, "")]
    deduped = drop_exact_duplicates(make_documents(spark, rows)).collect()
    result = [
        (row.doc_id, (row.text or "").encode().lower().decode(), row.digest)
        for row in deduped
    ]
    expected = [
        (None, "a"),
        (5, "b"),
        (1, "abc"),
        (1, "É"),
        (1, "é"),
        (2, ""),
        (3, "lost"),
    ]
    assert_same_rows(result, [(*row, "extra") for row in expected])


def test_dedup_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []
