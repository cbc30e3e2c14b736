"""Tests for the label model on simulated voters and the classifier on held-out synthetic texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from metricworks.llm.toxicity import (
    Voter,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from metricworks.llm.toxicity.label_model import UNLABELLED, LabelModel
from metricworks.llm.toxicity.mining import find_discriminative_terms
from metricworks.llm.toxicity.voters import (
    CLEAR,
    FAINT,
    SILENT,
    Evidence,
    strengths_to_votes,
)
from tests.frames import make_df
from tests.llm.corpus import make_documents, generate_words

RNG = random.Random(2)
# Synthetic stem that simulates abusive words in a language no built-in lexicon covers.
UNKNOWN_STEM = "zorg"


def generate_text_with_terms(*terms, count=60):
    return " ".join(
        RNG.sample([*generate_words(RNG, count), *terms], count + len(terms))
    )


def generate_toxic_words(doc_id):
    if doc_id % 10 == 0:
        return RNG.choices(["Idiot!", "moron", "“loser”", "pathetic"], k=3)
    return [UNKNOWN_STEM + word for word in generate_words(RNG, 3 * (doc_id % 10 == 1))]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark,
        [(n, generate_text_with_terms(*generate_toxic_words(n))) for n in range(900)]
        + [(None, None)],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 10 < 2)) for n in range(300)] + [
        (5, None),
        (None, 1),
        (9999, 1),
        (0, 0),
    ]
    return train_toxicity_model(
        corpus, make_df(spark, "doc_id bigint, toxic int", labels)
    )


def test_votes_depend_on_match_density():
    voters = [Voter("words", ("bad", "évil*")), Voter("pattern", pattern="!{2}")]
    texts = ["", "badly évil", "«Bad» — ÉVILS!!", "bad bad" + " fine" * 900]
    assert strengths_to_votes(Evidence.of(pa.array(texts), voters).voters).tolist() == [
        [SILENT, SILENT],
        [SILENT, SILENT],
        [CLEAR, FAINT],
        [FAINT, SILENT],
    ]


def test_accuracies_and_correlations_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    rates = np.where(is_toxic[:, None], [0.7, 0.6, 0.5, 0.4], [0.01, 0.02, 0.01, 0.1])
    flagged = rng.random(rates.shape) < rates
    # Add two voters that duplicate the least accurate one.
    flagged = flagged[:, [0, 1, 2, 3, 3, 3]]
    votes, counts = np.unique(flagged * CLEAR, axis=0, return_counts=True)
    model = LabelModel.fit(votes, counts, np.full(len(counts), UNLABELLED))

    assert model.accuracies == pytest.approx(
        [is_toxic[mask].mean() for mask in flagged.T], abs=0.03
    )
    assert model.dependence[3, 4] > 100 * model.dependence[0, 1]
    assert model.posterior(np.array([[SILENT] * 3 + [CLEAR] * 3]))[0] < 0.2


def test_classifies_held_out_documents(corpus, model):
    predictions = score_toxicity(corpus.filter("doc_id >= 300"), model).collect()
    assert [row.predicted for row in predictions] == [
        int(row.doc_id % 10 < 2) for row in predictions
    ]


def test_scores_and_filters_edge_case_rows(spark, model):
    clean_text = " ".join(generate_words(RNG, 400_000))
    toxic_tail_text = clean_text + " idiot moron" * 4000
    rows = [
        (1, None),
        (2, ""),
        (3, f"{clean_text} idiot"),
        (4, toxic_tail_text),
        *[(None, "idiot moron")] * 2,
    ]
    docs_df = make_documents(spark, rows, "score", "predicted")
    predictions = score_toxicity(docs_df, model).select("score", "predicted").collect()
    assert [row.predicted for row in predictions] == [0, 0, 0, 1, 1, 1]
    assert 0 <= predictions[0].score == predictions[1].score < 0.1

    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert non_toxic_df.select("doc_id", "score").collect() == [
        (n, "extra") for n in (1, 2, 3)
    ]


def test_trains_with_weak_supervision_only(corpus):
    texts = [
        generate_text_with_terms("idiot", "moron", "loser", "pathetic"),
        generate_text_with_terms(),
    ]
    assert (train_toxicity_model(corpus).scores(pa.array(texts)) >= 0.7).tolist() == [
        True,
        False,
    ]


def expand_word_terms(word):
    return [word, *(f"{word[:length]}*" for length in range(3, min(len(word), 13)))]


def test_discriminative_terms_match_reference_including_rare_terms(spark):
    # Over 50,000 terms occur more often in the toxic texts than the discriminative term does.
    common_words = [f"{number:06d}"[::-1] + "filler" for number in range(8000)]
    texts = [
        " ".join(common_words[start : start + 200]) for start in range(0, 8000, 200)
    ]
    rows = [(text, target) for text in texts for target in [0.0, 1.0] * 6]
    rows += [("zorgle", 1.0)] * 5 + [
        (generate_text_with_terms(count=n * 9), n % 4 / 3) for n in range(80)
    ]

    toxic_support, support = Counter(), Counter()
    for text, target in rows:
        words = text.split()
        for term, form_count in Counter(
            t for word in set(words) for t in expand_word_terms(word)
        ).items():
            support[term] += (
                weight := min(form_count * 2 / max(len(words) / 200, 2), 3)
            )
            toxic_support[term] += weight * target
    expected = [
        t
        for t in support
        if round(toxic_support[t], 6) >= max(5, 0.6 * round(support[t], 6))
    ]
    assert (
        sum(count > 5 for count in toxic_support.values()) > 50_000
        and "zorgle" in expected
    )
    assert find_discriminative_terms(
        make_df(spark, "text string, target double", rows)
    ) == sorted(expected)


def test_scores_match_reference_logistic_model(model):
    def reference_score(text):
        words = re.findall(r"\w+", text.lower())
        term_counts = Counter(
            term for word in words for term in expand_word_terms(word)
        )
        feature_counts = [
            sum(term_counts[term] for term in voter.terms)
            + len(re.findall(voter.pattern or "$.", text))
            for voter in model.voters
        ]
        feature_counts += [term_counts[term] for term in model.terms]
        strengths = np.minimum(np.array(feature_counts) / max(len(words) / 200, 2), 1)
        return 1 / (1 + math.exp(-model.bias - strengths @ model.weights))

    texts = [
        generate_text_with_terms(
            *generate_toxic_words(n), *["shut up"] * (n % 3), count=20 * n
        )
        for n in range(42)
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(make_documents(spark, []))
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
    assert model.scores(pa.array(["idiot moron"]))[0] < 0.1
