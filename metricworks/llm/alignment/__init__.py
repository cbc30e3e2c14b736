"""Token alignment between two tokenizers applied to the same text.

Model distillation and embedding transfer to a new vocabulary both require knowing which tokens
cover the same bytes. A link is a pair of tokens whose byte ranges overlap. Token boundaries shared
by both tokenizers split a text into groups, each of which decodes to the same bytes on both sides.
"""

from metricworks.llm.alignment.encoding import (
    TokenizerPair,
    encode_both,
    with_alignment,
)
from metricworks.llm.alignment.statistics import count_links, summarise_alignment

__all__ = [
    "TokenizerPair",
    "count_links",
    "encode_both",
    "summarise_alignment",
    "with_alignment",
]
