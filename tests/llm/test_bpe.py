"""Test BPE token ids against tiktoken and check that decoding round-trips exactly."""

import base64
import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from metricworks.llm.bpe import as_uint32_bytes, decoded, encode_texts
from metricworks.llm.bpe.coding import pretokenize_chunks
from metricworks.llm.queries import RANK_FILE, load_multilingual_tokenizer
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import make_documents

FRAGMENTS = [*" \n\t'.!a1é中😀\x1c\x85\u00a0", "  ", "'re", "'ll", "the", " Straße"]
FRAGMENTS.append("<|endoftext|>")


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected(tokenizer):
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": tokenizer.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 21, 65, 300])
        )
    )
)
def test_merges_match_tiktoken_for_short_and_long_pieces(tokenizer, expected, runs):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    (ids,) = tokenizer.encode_single_chunks(pa.array([text, ""]))
    assert ids.to_pylist() == [expected(text), []]


@pytest.mark.usefixtures("either_size")
def test_chunked_encoding_matches_whole_text_encoding(spark, tokenizer, expected):
    rng = random.Random(6)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in range(0, 600, 2)]
    # Overlapping chunks of these texts have no pre-token boundary in common.
    texts += ["x" * 500, "so " + " " * 200 + "far"]
    rows = [
        *enumerate(texts),
        (None, texts[90]),
        (-1, None),
        (90, texts[90]),
        (90, texts[91]),
    ]
    chunked_tokenizer = replace(tokenizer, chunk_chars=37, overlap_chars=28)
    encoded = encode_texts(
        make_documents(spark, rows, "token_ids", "text_key"), chunked_tokenizer
    )
    decoded_text = decoded("token_ids", tokenizer.vocabulary).cast("string")
    assert_same_rows(
        encoded.select("doc_id", "token_ids", decoded_text, "text_key").collect(),
        [(doc_id, expected(text or ""), text or "", "extra") for doc_id, text in rows],
    )


def test_merges_only_chunks_without_a_shared_boundary(spark, tokenizer, expected):
    text = "so on " * 500 + "x" * 250 + " so on" * 500
    chunked_tokenizer = replace(tokenizer, chunk_chars=100, overlap_chars=20)
    keyed = make_df(spark, "text_key binary, text string", [(b"", text)])
    sizes = sorted(
        len(row.text) for row in pretokenize_chunks(keyed, chunked_tokenizer).collect()
    )
    assert len(sizes) == 60 and sizes[-2:] == [120, 420]
    encoded = encode_texts(make_documents(spark, [(1, text)]), chunked_tokenizer)
    assert encoded.first().token_ids == expected(text)


def test_chunk_merge_propagates_boundary_shifts(spark, tokenizer):
    # With three-digit pre-tokens, chunks can agree on boundaries that are wrong for the whole text.
    digit_tokenizer = replace(
        tokenizer, pattern=r"\d{1,3}|\D", chunk_chars=30, overlap_chars=12
    )
    text = "a" + "1234567890" * 10
    (unchunked_ids,) = digit_tokenizer.encode_single_chunks(pa.array([text]))
    encoded = encode_texts(make_documents(spark, [(1, text)]), digit_tokenizer)
    assert encoded.first().token_ids == unchunked_ids[0].as_py()


def test_encodes_very_long_text(spark, tokenizer, expected):
    text = "".join(random.Random(7).choices(FRAGMENTS, k=400_000))
    encoded = encode_texts(make_documents(spark, [(1, text)]), tokenizer)
    assert encoded.first().token_ids == expected(text)


def test_handles_null_ids_and_empty_input(spark, tokenizer):
    ids = make_df(spark, "ids array<int>", [(None,), ([],), ([1, 258],)])
    packed = [bytes(value) for (value,) in ids.select(as_uint32_bytes("ids")).collect()]
    assert packed == [b"", b"", b"\1\0\0\0\2\1\0\0"]
    assert tokenizer.vocabulary.decode(pa.array([None, [0]])).to_pylist() == [b"", b"!"]
    assert encode_texts(make_documents(spark, []), tokenizer).isEmpty()
