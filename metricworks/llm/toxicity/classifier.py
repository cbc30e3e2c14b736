"""A linear toxicity classifier trained on the label model's posteriors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from metricworks.llm.batches import (
    list_array,
    sizes_to_offsets,
    segment_ids,
    iter_text_slices,
    with_computed_columns,
)
from metricworks.llm.descent import adam
from metricworks.llm.tables import pack_row, text_or_empty
from metricworks.llm.toxicity.label_model import UNLABELLED, LabelModel
from metricworks.llm.toxicity.mining import mine_lexicons, find_discriminative_terms
from metricworks.llm.toxicity.terms import Matches
from metricworks.llm.toxicity.voters import (
    STANDARD_VOTERS,
    Evidence,
    Voter,
    strengths_to_votes,
)
from metricworks.sources.scratch import materialize

THRESHOLD = 0.7

# Ridge penalties. A voter pools many terms and is trusted sooner than any one of them.
_VOTER_PENALTY = 0.02
_TERM_PENALTY = 4.0
_BIAS_PENALTY = 0.02
# Without evidence to the contrary, a text is clean.
_PRIOR_BIAS = -4.0
_STEPS, _LEARNING_RATE = 400, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the strengths of ``voters`` and then of ``terms``.

    ``label_model`` is the teacher, kept for its account of each voter; scoring does not use it.
    """

    voters: tuple[Voter, ...]
    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        features = _features(texts, self.voters, self.terms)
        return _predict(features, len(texts), self.weights, self.bias)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Sequence[Voter] = STANDARD_VOTERS,
    max_labelled: int = 10_000,
    max_unlabelled: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Learn to score texts from ``voters``, and from ``labels`` of ``doc_id`` and ``toxic`` if any.

    1. From at most ``max_labelled`` labelled documents, lexicons are mined as further voters.
    2. All voters vote on every document, and the label model is fitted to the counts of the votes.
    3. Its posteriors label at most ``max_unlabelled`` more documents. On these and the labelled
       ones the classifier is fitted, over the voters and all telling terms.

    Texts stay on the executors. Labels other than 0 and 1, or without a document, are ignored, and
    of contradicting labels toxic wins. Copies of a text count once in the sample. The same rows
    give the same model, and no rows give one that finds everything clean. Runs jobs when called.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    unlabelled = texts.select("doc_id", lit(UNLABELLED).alias("label"))
    drawn = _sample_documents(unlabelled, max_unlabelled, seed)
    if labels is not None:
        given = labels.select("doc_id", col("toxic").cast("int").alias("label"))
        drawn = drawn.union(
            _sample_documents(given.filter("label in (0, 1)"), max_labelled, seed)
        )
    label = col("label")
    strongest = F.max("label").alias("label")
    # At most max_labelled + max_unlabelled rows.
    drawn = broadcast(materialize(drawn.groupBy("doc_id").agg(strongest)))
    sample = materialize(texts.join(drawn, "doc_id").groupBy("text").agg(strongest))

    labelled = sample.filter(label != UNLABELLED).withColumn(
        "target", label.cast("double")
    )
    voters = (*voters, *mine_lexicons(labelled))
    label_model = _fit_label_model(texts.join(drawn, "doc_id", "left"), voters)

    def posterior(some: pa.Array) -> list[np.ndarray]:
        return [
            label_model.posterior(strengths_to_votes(Evidence.of(some, voters).voters))
        ]

    target = when(label == UNLABELLED, col("posterior")).otherwise(label)
    taught = materialize(
        with_computed_columns(sample, posterior, ["text"], "posterior double").select(
            "text", target.alias("target")
        )
    )
    terms = tuple(find_discriminative_terms(taught))
    return ToxicityModel(
        voters, terms, *_fit_linear(taught, voters, terms), label_model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``, 1 from ``threshold`` on, without a shuffle.

    The score depends on the whole ``text`` and nothing else. A null or empty text gets that of a
    text with no sign of toxicity. Every row is scored, repeated ones and those without an id too,
    and an empty table stays empty. A score on the threshold is toxic. Input columns of the two
    names, such as the ``score`` of ``identify_language``, are replaced: rename them to keep them.
    """

    def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.scores(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return with_computed_columns(docs, score, ["text"], "score double, predicted int")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows, unchanged, that ``score_toxicity`` does not predict to be toxic."""
    scored = score_toxicity(pack_row(docs, "text"), model, threshold=threshold)
    return scored.filter(col("predicted") == 0).select("row.*")


def _sample_documents(rows: DataFrame, most: int, seed: int) -> DataFrame:
    order = [xxhash64(lit(seed), "doc_id"), "doc_id", desc("label")]
    return rows.filter(isnotnull("doc_id")).orderBy(*order).limit(most)


def _fit_label_model(docs: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    def vote(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                row.tobytes()
                for row in strengths_to_votes(Evidence.of(texts, voters).voters)
            ]
        ]

    # One row per combination of votes that occurs, however large the corpus is.
    tallies = (
        with_computed_columns(docs, vote, ["text"], "votes binary")
        .groupBy("votes", coalesce("label", lit(UNLABELLED)).alias("label"))
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    votes = np.frombuffer(b"".join(tallies["votes"].to_pylist()), np.int8).reshape(
        -1, len(voters)
    )
    return LabelModel.fit(
        votes, tallies["count"].to_numpy(), tallies["label"].to_numpy()
    )


def _fit_linear(
    sample: DataFrame, voters: Sequence[Voter], terms: Sequence[str]
) -> tuple[np.ndarray, float]:
    """The weights and bias that minimise the penalised cross-entropy against the targets."""
    rows = (
        sample.select(xxhash64("text").alias("key"), "target", "text")
        .mapInArrow(
            partial(_feature_rows, voters=voters, terms=terms),
            "key bigint, target double, features array<bigint>, strengths array<double>",
        )
        .toArrow()
        .sort_by("key")
    )
    lists = rows["features"].combine_chunks()
    strengths = rows["strengths"].combine_chunks()
    text = segment_ids(lists.value_lengths().to_numpy())
    features = Matches(text, lists.flatten().to_numpy(), strengths.flatten().to_numpy())
    targets = rows["target"].to_numpy()
    penalties = np.repeat([_VOTER_PENALTY, _TERM_PENALTY], [len(voters), len(terms)])
    weights = np.zeros(len(penalties))
    bias = np.array([_PRIOR_BIAS])

    def gradients() -> list[np.ndarray]:
        errors = _predict(features, len(targets), weights, bias[0]) - targets
        at_weights = np.bincount(
            features.term, errors[text] * features.count, len(weights)
        )
        at_bias = errors.sum() + _BIAS_PENALTY * (bias - _PRIOR_BIAS)
        return [at_weights + penalties * weights, at_bias]

    adam([weights, bias], gradients, _STEPS, _LEARNING_RATE)
    return weights, float(bias[0])


def _feature_rows(
    batches: Iterator[pa.RecordBatch], voters: Sequence[Voter], terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        features = _features(texts, voters, terms)
        order = np.argsort(features.text, kind="stable")
        offsets = sizes_to_offsets(np.bincount(features.text, minlength=len(texts)))
        yield (
            rows.select(["key", "target"])
            .append_column("features", list_array(features.term[order], offsets))
            .append_column("strengths", list_array(features.count[order], offsets))
        )


def _features(
    texts: pa.Array, voters: Sequence[Voter], terms: Sequence[str]
) -> Matches:
    """The non-zero strengths, with voters numbered first and terms after them."""
    evidence = Evidence.of(texts, voters, terms)
    text, voter = np.nonzero(evidence.voters)
    by_term = evidence.terms._replace(term=evidence.terms.term + len(voters))
    by_voter = Matches(text, voter, evidence.voters[text, voter])
    return Matches(*map(np.concatenate, zip(by_voter, by_term)))


def _predict(
    features: Matches, texts: int, weights: np.ndarray, bias: float
) -> np.ndarray:
    sums = np.bincount(features.text, weights[features.term] * features.count, texts)
    return 0.5 + 0.5 * np.tanh((sums + bias) / 2)
