"""Distributed byte-level BPE that produces the same token ids as a sequential encoder.

Long texts are split into overlapping chunks, which are pre-tokenised independently. A chunk that
starts inside a pre-token initially has incorrect boundaries. Because the split pattern has no
lookbehind, adjacent chunks agree from their first shared boundary onwards. Chunks are aligned at
these shared boundaries (seams), and the pre-tokens between them are encoded. Single-chunk texts
need no alignment and are pre-tokenised and encoded in the task that reads them.
"""

from metricworks.llm.bpe.chunks import Tokenizer
from metricworks.llm.bpe.coding import as_uint32_bytes, decoded, encode_texts
from metricworks.llm.bpe.vocabulary import Vocabulary

__all__ = ["Tokenizer", "Vocabulary", "as_uint32_bytes", "decoded", "encode_texts"]
