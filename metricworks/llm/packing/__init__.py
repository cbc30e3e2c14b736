"""Pack tokenised documents into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose
size is independent of the corpus. This follows Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Spark then ranks the pieces within each length, and a piece's rank
determines its position in the plan.
"""

from metricworks.llm.packing.patterns import plan_patterns
from metricworks.llm.packing.pieces import cut_pieces
from metricworks.llm.packing.placement import assemble_sequences, pack_pieces

__all__ = ["assemble_sequences", "cut_pieces", "pack_pieces", "plan_patterns"]
