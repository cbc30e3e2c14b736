"""Test that fingerprints are homomorphic hashes of paragraph multisets."""

import hashlib
import math
import struct
from operator import mul

import pytest

from metricworks.llm.fingerprints import (
    compare_revisions,
    fingerprint_similarity,
    update_fingerprint,
    with_fingerprint,
)
from metricworks.llm.neighbours import with_next_text
from metricworks.llm.queries import revision_fingerprints
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import make_documents


def make_paragraphs(start, stop):
    return "\n".join(f"Paragraph {number}." for number in range(start, stop))


def compute_fingerprints(spark, *texts):
    docs = make_documents(spark, [(None, text) for text in texts], "fingerprint")
    return [
        bytes(row[0]) for row in with_fingerprint(docs).select("fingerprint").collect()
    ]


def test_fingerprint_depends_on_content_and_multiplicity_but_not_order(spark):
    long_text = make_paragraphs(0, 150_000)
    equivalent = ["a\nb\na", "b\n\na\na\n", "a\nb\na"]
    different = ["a\nb", "a\nb\nb", "A\nb\na", "ab\na", long_text, long_text + "!"]
    fingerprints = compute_fingerprints(spark, None, "", "\n", *equivalent, *different)
    assert not any(b"".join(fingerprints[:3]))
    assert len(set(fingerprints[3:6])) == 1
    assert len(set(fingerprints)) == 2 + len(different)
    assert compute_fingerprints(spark) == []


def test_incremental_update_matches_full_rehash(spark):
    edits = [("a\nb\nb", "c\nd", "b"), ("a", None, "a"), (None, "a", None)]
    docs = with_fingerprint(
        make_df(spark, "text string, more string, less string", edits)
    )
    updated = update_fingerprint("fingerprint", "more", "less")
    result = docs.select(
        updated,
        fingerprint_similarity(updated, updated),
        fingerprint_similarity(updated, "fingerprint"),
    ).collect()
    assert [bytes(row[0]) for row in result] == compute_fingerprints(
        spark, "d\nc\nb\na", "", "a"
    )
    assert [row[1:] for row in result[1:]] == [(1, 0), (1, 0)]


def test_similarity_estimates_paragraph_overlap(spark):
    shifts = [0, 10, 50, 100]
    rows = [
        (make_paragraphs(0, 100), make_paragraphs(shift, 100 + shift), None)
        for shift in shifts
    ]
    docs = make_df(spark, "text string, revision string, other string", rows)
    result = compare_revisions(docs, "revision", "other").collect()
    assert [row.near_revision for row in result] == pytest.approx(
        [1, 0.9, 0.5, 0], abs=0.15
    )
    assert {row.near_other for row in result} == {0}
    revised = compute_fingerprints(spark, *[row.revision for row in result])
    assert [bytes(row.revised_fingerprint) for row in result] == revised


def reference_lanes(text):
    lanes = [0] * 320
    for line in filter(None, (text or "").encode().split(b"\n")):
        digest = hashlib.shake_128(line).digest(288)
        signs = [
            1 if bit == "1" else -1 for bit in f"{int.from_bytes(digest[256:]):0256b}"
        ]
        lanes = list(
            map(sum, zip(lanes, [*struct.unpack("<64I", digest[:256]), *signs]))
        )
    return lanes


def test_revision_fingerprints_match_reference(spark):
    def fingerprint(text):
        return struct.pack(
            "<320I", *(lane % 2**32 for lane in reference_lanes(text))
        ).hex()

    def cosine(*texts):
        left, right = (reference_lanes(text)[64:] for text in texts)
        norms = math.hypot(*left) * math.hypot(*right)
        return (
            max(sum(map(mul, left, right)) / norms, 0.0)
            if norms
            else float(left == right)
        )

    texts = [
        None,
        "",
        "é\n\né\n😀",
        make_paragraphs(0, 40),
        make_paragraphs(20, 70),
        make_paragraphs(0, 40),
    ]
    rows = [
        (n % 3 or None, text, texts[n - 1], texts[n - 2])
        for n, text in enumerate(texts)
    ]
    df = make_df(
        spark, "doc_id bigint, text string, edited string, next_text string", rows
    )
    expected = [
        (doc_id, len(text or ""), hashlib.sha256((edited or "").encode()).hexdigest())
        + (
            fingerprint(text),
            fingerprint(edited),
            cosine(text, edited),
            cosine(text, next_text),
        )
        for doc_id, text, edited, next_text in rows
    ]
    assert_same_rows(revision_fingerprints(df).collect(), expected)
    assert revision_fingerprints(df.limit(0)).isEmpty()


def test_repeated_paragraphs_do_not_cancel_out(spark):
    rows = [("keep", "keep" + "\nspam" * 65_536, None)]
    docs = make_df(spark, "text string, revision string, other string", rows)
    result = compare_revisions(docs, "revision", "other").first()
    assert (
        result.fingerprint != result.revised_fingerprint and result.near_revision < 0.25
    )


@pytest.mark.parametrize("size", [0, 1, 300])
def test_next_text_follows_id_order_and_wraps_around(spark, size):
    ids = [None, -5, 7, 7, *range(10, 200), *range(2**62 + 1, 2**62 + 107)][:size]
    rows = [(doc_id, f"{i:03d}") for i, doc_id in enumerate(ids)]
    expected = [
        (*row, next_text) for row, (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]
    result = with_next_text(
        make_documents(spark, rows[::-1], "place", "range", "next_text")
    )
    assert_same_rows(result.collect(), expected)
