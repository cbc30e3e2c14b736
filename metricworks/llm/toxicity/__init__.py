"""Weakly supervised toxicity scoring, based on data programming (Ratner et al.)."""

from metricworks.llm.toxicity.classifier import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from metricworks.llm.toxicity.voters import STANDARD_VOTERS, Voter

__all__ = [
    "STANDARD_VOTERS",
    "ToxicityModel",
    "Voter",
    "drop_toxic",
    "score_toxicity",
    "train_toxicity_model",
]
