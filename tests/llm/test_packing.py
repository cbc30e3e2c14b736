"""Tests for sequence packing: tokenizers library parity, a best-fit baseline and round trips."""

import bisect
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from metricworks.llm.packing import (
    assemble_sequences,
    cut_pieces,
    pack_pieces,
    plan_patterns,
)
from metricworks.llm.packing.nnls import SparseColumns, nnls
from metricworks.llm.packing.patterns import full_patterns
from metricworks.llm.pretrained import ByteLevelBpe
from metricworks.llm.queries import BYTE_BPE_FILE, packed_pieces
from metricworks.llm.tables import DOCUMENTS
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import make_documents, with_conflicting_columns, generate_words


@pytest.fixture(scope="module")
def file():
    return Path(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


def reference_pieces(tokenizer_path, rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            tokens = ids[max(stop - capacity, 0) : stop]
            yield doc_id, piece, stop - len(tokens), len(tokens), struct.pack(
                f"<{len(tokens)}I", *tokens
            )


def reference_best_fit_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity):
    plan = plan_patterns(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    assert Counter(chain.from_iterable(plan.elements())) == Counter(lengths)
    assert all(0 < sum(pattern) <= capacity for pattern in plan)
    return plan.total()


@pytest.mark.parametrize("seed", range(20))
def test_nnls_matches_brute_force_over_column_subsets(seed):
    rng = np.random.default_rng(seed)
    dense = rng.integers(-1, 3, (4, 7)).astype(float)
    target = rng.normal(1, 3, 4)
    errors = [np.linalg.norm(target)]
    for subset in chain.from_iterable(
        combinations(range(7), size) for size in range(1, 5)
    ):
        weights = np.linalg.lstsq(dense[:, subset], target)[0].clip(0)
        errors.append(np.linalg.norm(dense[:, subset] @ weights - target))
    weights = nnls(SparseColumns(np.indices(dense.shape)[0], dense), target)
    assert weights.min() >= 0
    assert np.linalg.norm(dense @ weights - target) == pytest.approx(
        min(errors), abs=1e-8
    )


@pytest.mark.parametrize("capacity", [1, 2, 7, 12])
def test_every_full_pattern_is_listed_once(capacity):
    candidates = combinations_with_replacement(range(capacity, -1, -1), 3)
    expected = [list(pattern) for pattern in candidates if sum(pattern) == capacity]
    assert sorted(full_patterns(capacity).tolist()) == sorted(expected)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 5, 90]), min_size=1, max_size=24))
def test_plan_assigns_each_piece_exactly_once(counts):
    lengths = [length for length, count in enumerate(counts, 1) for _ in range(count)]
    sequence_count = count_planned_sequences(lengths, len(counts))
    assert sequence_count <= 1.03 * reference_best_fit_count(lengths, len(counts)) + 1


@pytest.mark.parametrize("capacity", [128, 1031])
def test_plan_outperforms_best_fit_on_exact_fit_triples(capacity):
    rng, lengths = random.Random(capacity), []
    for _ in range(3000):
        pair = [rng.randint(capacity // 4 + 1, capacity * 3 // 8) for _ in range(2)]
        lengths += [*pair, capacity - sum(pair)]
    assert (
        count_planned_sequences(lengths, capacity)
        < 3050
        < 3200
        < reference_best_fit_count(lengths, capacity)
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = np.random.default_rng(0).integers(10**10, 10**11, 65)
    plan = plan_patterns(histogram)
    assert len(plan) < 5 * 64
    assert sum(
        sum(pattern) * count for pattern, count in plan.items()
    ) == histogram @ range(65)


def test_edge_case_documents_round_trip_through_sequences(spark, file):
    rng = random.Random(4)
    texts = [" ".join(generate_words(rng, rng.randint(1, 30))) for _ in range(150)]
    texts += [
        None,
        "",
        " a" * 31,
        " a" * 32,
        "é😀<|endoftext|>!",
        " ".join(generate_words(rng, 50_000)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    pieces_df = cut_pieces(
        make_documents(spark, rows, "ids", "length"), ByteLevelBpe(file), 32, end_id=2
    )
    expected = list(reference_pieces(file, rows, 32))
    assert_same_rows(pieces_df.collect(), expected)

    actual = []
    for row in assemble_sequences(pack_pieces(pieces_df, 32), 32, pad_id=7).collect():
        assert row.ids[4 * row.n_tokens :] == b"\7\0\0\0" * (32 - row.n_tokens)
        for offset, length, *piece_key in row.segments:
            actual.append((*piece_key, row.ids[4 * offset : 4 * (offset + length)]))
    assert_same_rows(
        actual, [(doc_id, piece, ids) for doc_id, piece, *_, ids in expected]
    )


def test_long_whitespace_run_matches_tokenizers_library(file):
    text = "a" + " " * 1_100_000 + "b"
    expected = Tokenizer.from_file(str(file)).encode(text).ids
    assert ByteLevelBpe(file).encode([text]).ids.tolist() == expected


def test_tokenizer_with_normalizer_matches_tokenizers_library(file):
    text = "Lower  CASE, please"
    tokenizer_path = file.with_name("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert ByteLevelBpe(tokenizer_path).encode([text]).ids.tolist() == expected


@pytest.mark.usefixtures("as_if_large")
def test_distributes_skewed_length_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [5] * 3000 + [*range(1, 17)] * 20 + [None, 0, -1, 17]
    pieces_df = with_conflicting_columns(
        make_df(spark, "length int", zip(lengths)), "offset", "lane", "rank"
    )
    packed_rows = (
        pack_pieces(pieces_df, 16).withColumn("task", spark_partition_id()).collect()
    )
    assert Counter(row.length for row in packed_rows) == Counter(lengths)
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        -1,
        17,
    }
    assert {row.rank for row in packed_rows} == {"extra"}
    count_gapless_sequences(
        [row for row in packed_rows if row.sequence_id is not None], 16
    )
    assert max(Counter(row.task for row in packed_rows).values()) < len(lengths) / 3


def test_packs_sample_corpus_at_least_as_well_as_best_fit(spark, sample_tables, file):
    docs_df = DOCUMENTS.read(spark, sample_tables)
    expected = reference_pieces(file, docs_df.select("doc_id", "text").collect(), 1024)
    packed_rows = packed_pieces(spark, sample_tables).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*r[:4], zlib.crc32(r[4])) for r in expected]
    )
    sequence_count = count_gapless_sequences(packed_rows, 1024)
    assert sequence_count <= reference_best_fit_count(
        [row.length for row in packed_rows], 1024
    )
    assert packed_pieces(spark, {"documents": docs_df.limit(0)}).collect() == []
