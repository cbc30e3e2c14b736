"""An exact similarity self-join on word shingles, using the grouped prefix join of Bouros et al."""

from metricworks.llm.jaccard.join import drop_near_duplicates, near_duplicates
from metricworks.llm.jaccard.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicates"]
