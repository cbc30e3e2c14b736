"""Test token alignment against a reference that maps each byte to its token in both encodings."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metricworks.llm.alignment import (
    TokenizerPair,
    count_links,
    encode_both,
    summarise_alignment,
    with_alignment,
)
from metricworks.llm.alignment.merge_path import align, find_diagonal_splits
from metricworks.llm.pretrained import ByteLevelBpe, SentencePiece
from metricworks.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE, token_alignments
from metricworks.llm.tables import DOCUMENTS
from metricworks.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, generate_words

RNG = random.Random(5)
FRAGMENTS = [
    *" \n\t.1é中😀\0",
    "  ",
    "'ll",
    "the",
    " Straße",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
TEXTS = ["".join(RNG.choices(FRAGMENTS, k=size)) for size in range(60)]
TEXTS += [None, " ", "a▁b", " ".join(generate_words(RNG, 40_000))]
ROWS = [*enumerate(TEXTS), *[(9, TEXTS[9])] * 30, (None, TEXTS[20])]


@pytest.fixture(scope="module")
def files():
    return [
        str(Path(os.environ["TOKENIZER_DIR"], n))
        for n in (BYTE_BPE_FILE, PIECE_MODEL_FILE)
    ]


@pytest.fixture(scope="module")
def pair(files):
    return TokenizerPair(
        ByteLevelBpe(files[0], specials_as_text=True), SentencePiece(files[1])
    )


@pytest.fixture(scope="module")
def encoded(spark, pair):
    docs = make_documents(spark, ROWS, "a_ids", "groups", "n_best", "serial", "pair")
    return materialize(encode_both(docs, pair))


@pytest.fixture(scope="module")
def plain_alignment(files):
    a_tokenizer = Tokenizer.from_file(files[0])
    b_tokenizer = SentencePieceProcessor(files[1])
    a_tokenizer.encode_special_tokens = True

    def decode_piece(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        is_byte = b_tokenizer.is_byte(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = b_tokenizer.encode(text or "")
        b_bytes = list(map(decode_piece, b_ids))
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return [], [], [], []
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        # A byte-level token has one character per byte.
        byte_to_token = [
            [i for i, t in enumerate(side) for _ in t] for side in (a.tokens, b_bytes)
        ]
        links = sorted(set(zip(*byte_to_token)))
        steps = pairwise([*links, (len(a.ids), len(b_ids))])
        return (
            a.ids,
            b_ids,
            links,
            [(i, j) for prev, (i, j) in steps if prev == (i - 1, j - 1)],
        )

    return align_text


def reference_summaries(align_text, rows):
    aligned = [align_text(text) for _, text in rows]
    pairs = [[(a[i], b[j]) for i, j in links] for a, b, links, _ in aligned]
    counts = Counter(id_pair for id_pairs in pairs for id_pair in id_pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (a, b, _, stops), id_pairs in zip(rows, aligned, pairs):
        groups = ";".join(
            ",".join(map(str, a[i:a_stop])) + "|" + ",".join(map(str, b[j:b_stop]))
            for (i, j), (a_stop, b_stop) in pairwise([(0, 0), *stops])
        )
        n_best = sum(counts[id_pair] == max_counts[id_pair[1]] for id_pair in id_pairs)
        yield doc_id, len(a), len(b), len(stops), len(id_pairs), n_best, sum(
            map(counts.get, id_pairs)
        ), groups


@settings(max_examples=200, deadline=None, database=None)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)), st.integers(1, 90))
def test_align_finds_overlaps_and_shared_boundaries_for_any_chunk_size(
    a_cuts, b_cuts, steps
):
    a = sorted(a_cuts | {40})
    b = sorted(b_cuts | {40})
    merged = sorted([(end, "a") for end in a] + [(end, "b") for end in b])
    a_counts = accumulate((side == "a" for _, side in merged), initial=0)
    assert find_diagonal_splits(
        np.array(a), np.array(b), np.arange(len(merged) + 1)
    ).tolist() == list(a_counts)

    result = align(np.array(a), np.array(b), steps)
    spans = product(enumerate(pairwise([0, *a])), enumerate(pairwise([0, *b])))
    links = [
        (i, j)
        for (i, left), (j, right) in spans
        if left[0] < right[1] and right[0] < left[1]
    ]
    assert list(zip(result.link_a, result.link_b)) == links
    stops = [(a.index(end) + 1, b.index(end) + 1) for end in a if end in b]
    assert list(zip(result.a_stops, result.b_stops)) == stops


def test_alignment_matches_reference_on_edge_cases(encoded, pair, plain_alignment):
    result = with_alignment(encoded, pair).collect()
    assert len(result) == len(ROWS)
    for row in result:
        assert (row.a_tokens, row.b_tokens, row.links, row.groups) == plain_alignment(
            row.text
        )


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 10**6])
def test_summaries_are_independent_of_broadcast_limit(
    encoded, pair, plain_alignment, broadcast_pairs
):
    counts = count_links(encoded, pair)
    result = summarise_alignment(encoded, pair, counts, broadcast_pairs=broadcast_pairs)
    summaries = result.select(
        "doc_id", *result.columns[-7:], "serial", "pair"
    ).collect()
    expected = reference_summaries(plain_alignment, ROWS)
    assert_same_rows(summaries, [(*row, "extra", "extra") for row in expected])


@pytest.mark.parametrize("kept", ["doc_id < 150", "false"])
def test_query_matches_reference_on_sample_documents(
    spark, sample_tables, plain_alignment, kept
):
    docs = DOCUMENTS.read(spark, sample_tables).filter(kept)
    expected = reference_summaries(
        plain_alignment, docs.select("doc_id", "text").collect()
    )
    hashed = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in expected
    ]
    assert_same_rows(token_alignments(spark, {"documents": docs}).collect(), hashed)


def test_corpus_without_tokens_has_zero_counts(spark, pair):
    encoded = encode_both(make_documents(spark, [(1, None), (2, "")]), pair)
    result = summarise_alignment(encoded, pair, count_links(encoded, pair)).collect()
    assert [row[-7:] for row in result] == [(0, 0, 0, 0, 0, 0, "")] * 2
