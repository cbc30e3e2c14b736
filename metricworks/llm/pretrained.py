"""A common interface for pretrained tokenizers.

A tokenizer stores its file contents and is serialized with the job, so executors do not need a
copy of the file. Each task builds the encoder once.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from metricworks.llm.batches import binary_array, sizes_to_offsets, to_byte_buffer
from metricworks.llm.bpe.chunks import SPLIT_PATTERN

# Byte-level vocabularies map these bytes to themselves, and the rest in order starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "▁"


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with each start offset and a final end offset."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> Tokens:
        """Build a batch from one sequence of token ids per text."""
        arrays = [np.asarray(ids, np.uint32) for ids in ([], *sequences)]
        return cls(
            np.concatenate(arrays), sizes_to_offsets([len(ids) for ids in sequences])
        )

    @classmethod
    def unpack(cls, packed: pa.Array, dtype: str) -> Tokens:
        """Deserialize the output of ``pack``."""
        buffer, offsets = to_byte_buffer(packed)
        return cls(buffer.view(dtype), offsets // np.dtype(dtype).itemsize)

    def pack(self, dtype: str) -> pa.Array:
        """Serialize each text's ids to binary, which Spark transfers much faster than arrays."""
        return binary_array(
            self.ids.astype(dtype), self.offsets * np.dtype(dtype).itemsize
        )

    def emptied(self, mask: np.ndarray) -> Tokens:
        """Return a copy in which the texts selected by ``mask`` have no tokens."""
        counts = np.diff(self.offsets)
        return Tokens(
            self.ids[np.repeat(~mask, counts)], sizes_to_offsets(counts * ~mask)
        )


class PretrainedTokenizer(ABC):
    """Base class for tokenizers in which every token maps to a byte sequence."""

    def __init__(self, file: str | Path):
        self._content = Path(file).read_bytes()

    def __getstate__(self) -> dict[str, Any]:
        # Cached encoders are cheaper to rebuild than to serialize and send.
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    @abstractmethod
    def encode(self, texts: list[str]) -> Tokens:
        """Encode texts to token ids without truncating or adding special tokens."""

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The byte sequence of each token, indexed by token id."""

    def decode(self, tokens: Tokens) -> pa.Array:
        """Decode each text by concatenating the bytes of its tokens."""
        buffer, offsets = to_byte_buffer(self.spellings.take(tokens.ids))
        return binary_array(buffer, offsets[tokens.offsets])


class ByteLevelBpe(PretrainedTokenizer):
    """A byte-level BPE tokenizer that loads a ``tokenizers`` file and matches that library's ids.

    Special token strings in the input are encoded as special tokens, or as ordinary text if
    ``specials_as_text`` is set.
    """

    def __init__(self, file: str | Path, *, specials_as_text: bool = False):
        super().__init__(file)
        self._specials_as_text = specials_as_text

    def encode(self, texts: list[str]) -> Tokens:
        return Tokens.of([self._encode_one(text) for text in texts])

    @cached_property
    def spellings(self) -> pa.Array:
        remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in self._definition["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        return pa.array([bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)])

    def _encode_one(self, text: str) -> Sequence[int]:
        if self._by_rank is None:
            return self._library.encode(text, add_special_tokens=False).ids
        allowed = set() if self._specials_as_text else "all"
        try:
            return self._by_rank.encode_to_numpy(
                text, allowed_special=allowed, disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            return self._library.encode(text, add_special_tokens=False).ids

    @cached_property
    def _definition(self) -> dict[str, Any]:
        return json.loads(self._content)

    @cached_property
    def _specials(self) -> dict[str, int]:
        return {
            token["content"]: token["id"] for token in self._definition["added_tokens"]
        }

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding | None:
        """An equivalent tiktoken encoder (five times as fast), or None for non-standard BPE."""
        if not _is_standard_bpe(self._definition):
            return None
        special_ids = set(self._specials.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.spellings.to_pylist())
            if token and rank not in special_ids
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._specials,
        )


class SentencePiece(PretrainedTokenizer):
    """A ``sentencepiece`` tokenizer. Special token strings are encoded as ordinary text."""

    def encode(self, texts: list[str]) -> Tokens:
        return Tokens.of(self._processor.encode(texts, num_threads=1))

    @cached_property
    def spellings(self) -> pa.Array:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_PIECE_SPACE, " ").encode()

        return pa.array(map(id_to_bytes, range(len(self._processor))), pa.binary())

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)


def _is_standard_bpe(config: dict[str, Any]) -> bool:
    """Return whether the config uses only the default split pattern and merges in token id order."""
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tok.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["special"]
            for token in config["added_tokens"]
        ),
    ]
    if (
        any(unsupported)
        or pre_tok.get("type") != "ByteLevel"
        or not pre_tok.get("use_regex", True)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return len(regular_tokens) == 256 + len(merge_ids) and bool(
        (np.diff(merge_ids) > 0).all()
    )
