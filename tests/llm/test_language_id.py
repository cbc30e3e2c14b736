"""Test the GRU's gradients against finite differences and its accuracy on unseen texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from metricworks.llm.gru import PAD, ByteGru
from metricworks.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
    sample_training_windows,
)
from tests.frames import make_df
from tests.llm.corpus import make_documents, generate_words

# Synthetic languages. The first two have the same letter frequencies but differ in letter order.
SYLLABLES = {"up": "ab cd ef", "down": "ba dc fe", "wide": "жи ло ю"}
RNG = random.Random(1)


def generate_text(language, n_words):
    return " ".join(generate_words(RNG, n_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, 40), lang) for lang in ["up"] * 300 + ["down", "wide"] * 20
    ]
    edge_cases = [
        (None, "up"),
        ("", "blank"),
        ("12 34", "digits"),
        ("no language", None),
        rows[0],
    ]
    return make_df(spark, "text string, lang string", rows + edge_cases)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_windows=240, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*[weight.astype(float) for weight in ByteGru.random(3, 4, rng)])
    windows = np.array([[5, 9, 5, 7], [9, 7, PAD, PAD]])
    classes = np.array([2, 0])

    def loss():
        probs = network.label(windows)[classes, :, np.arange(2)]
        return -np.log(probs[windows != PAD]).mean()

    for weight, gradient in zip(network, network.gradients(windows, classes)):
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            base_loss = loss()
            weight[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weight[index] -= 1e-7


def test_padding_does_not_change_predictions(model):
    window = np.frombuffer(b"ab cd fe", np.uint8).astype(np.uint16)[None]
    padded = np.pad(window, [(0, 0), (0, 9)], constant_values=PAD)
    assert model.network.label(padded)[:, :8] == pytest.approx(
        model.network.label(window), 1e-4
    )


def test_classifies_unseen_texts_and_edge_cases(spark, model):
    unseen = [(lang, generate_text(lang, 12)) for lang in [*SYLLABLES] * 20]
    # This text starts in one language, but most of it is in another.
    unseen.append(
        ("down", f"{generate_text('up', 3000)} {generate_text('down', 450_000)}")
    )
    edge_cases = [(-1, None), (-2, ""), (-3, "42 — ?!"), (None, None), (-2, "")]
    docs = make_documents(
        spark,
        [*enumerate(text for _, text in unseen), *edge_cases],
        "score",
        "lang_pred",
    )
    result = identify_language(docs, model).drop("text").collect()

    assert model.languages == ("down", "up", "wide")
    assert [row.lang_pred for row in result] == [lang for lang, _ in unseen] + [
        "und"
    ] * len(edge_cases)
    assert all(0.5 < row.score <= 1 for row in result[: len(unseen)])
    assert {(row.score, row.row) for row in result[len(unseen) :]} == {(0, "extra")}
    assert identify_language(docs.limit(0), model).isEmpty()


def test_batching_does_not_change_probabilities(model):
    texts = [
        generate_text("up", 70),
        generate_text("wide", 3),
        "",
        generate_text("down", 50),
    ]
    unbatched = np.vstack([model.probabilities(pa.array([text])) for text in texts])
    assert model.probabilities(pa.array(texts)) == pytest.approx(unbatched, abs=1e-5)


def test_partitioning_does_not_change_the_model(labelled):
    baseline, repartitioned = (
        train_language_model(df, steps=2) for df in (labelled, labelled.repartition(3))
    )
    assert all(
        np.array_equal(a, b) for a, b in zip(baseline.network, repartitioned.network)
    )


def test_predicts_undetermined_without_training_data(labelled):
    languages, scores = train_language_model(labelled.limit(0)).predict(
        pa.array(["ab"])
    )
    assert (languages[0], scores[0]) == ("und", 0)


def test_probabilities_match_bytewise_reference(model):
    embedding, recurrent, readout, bias = model.network

    def iter_states(window, direction):
        state = np.zeros(recurrent.shape[-1])
        for byte in window:
            x_proj = embedding[:, byte + 257 * direction]
            h_proj = state @ recurrent[:, direction]
            update, reset = (x_proj[:2] + h_proj[:2]).clip(0, 1)
            state = (1 - update) * state + update * np.tanh(
                x_proj[2] + reset * h_proj[2]
            )
            yield state

    text = f"{generate_text('up', 30)} {generate_text('wide', 20)}"
    probs = []
    for start in range(0, len(text.encode()), 128):
        window = text.encode()[start : start + 128]
        for forward, backward in zip(
            iter_states(window, 0), [*iter_states(window[::-1], 1)][::-1]
        ):
            exp_logits = np.exp(readout[0] @ forward + readout[1] @ backward + bias)
            probs.append(exp_logits / exp_logits.sum())
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        np.mean(probs, 0), abs=1e-4
    )


def test_ties_resolve_to_first_language(model):
    uniform_network = model.network._replace(
        readout=model.network.readout * 0, bias=model.network.bias * 0
    )
    languages, scores = LanguageModel(model.languages, uniform_network).predict(
        pa.array(["ab"])
    )
    assert (languages[0], scores[0]) == ("down", pytest.approx(1 / 3))


def test_sample_covers_every_language_and_all_parts_of_long_text(spark):
    long_text = "".join(
        letter * 123 + f"{i:05d}" for letter in "abc" for i in range(2000)
    )
    rows = [
        (long_text, "long"),
        ("one word", "rare"),
        *[("the same again", "copied")] * 40_000,
    ]
    labelled = make_df(spark, "text string, lang string", rows)
    sample = sample_training_windows(labelled, max_windows=90).to_pylist()
    prefix_counts = Counter((row["lang"], row["window"][:1]) for row in sample)
    expected_long_counts = {("long", letter): 10 for letter in (b"a", b"b", b"c")}
    assert prefix_counts == {
        ("copied", b"t"): 1,
        ("rare", b"o"): 1,
        **expected_long_counts,
    }
    assert sample_training_windows(labelled, 1)["lang"].to_pylist() == [
        "copied",
        "long",
        "rare",
    ]
