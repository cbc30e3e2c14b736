"""Language identification with a byte-level recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    when,
    xxhash64,
)

from metricworks.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    to_byte_buffer,
    with_computed_columns,
)
from metricworks.llm.descent import adam
from metricworks.llm.gru import PAD, ByteGru
from metricworks.operators.joins import join_lookup
from metricworks.operators.ordering import top_k
from metricworks.sources.scratch import materialize_observed

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_TRAIN_BATCH_SIZE = 96
_LEARNING_RATE = 0.03
# Windows per batch, sized so that their hidden states just fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of probabilities averaged over each text's bytes.

        Each text is split into consecutive windows, so its result is independent of the batch.
        """
        windows, text_index, lengths = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.add.at(
                sums,
                text_index[batch],
                self.network.label(windows[batch]).sum(axis=1).T,
            )
        return sums / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = self.probabilities(texts)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        score = np.minimum(probs.max(axis=1), 1) * has_letter
        return np.where(has_letter, predictions, UNDETERMINED), score


def train_language_model(
    labelled_docs: DataFrame,
    *,
    max_windows: int = 64_000,
    hidden: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on at most ``max_windows`` windows of ``text``, labelled by ``lang``.

    Sampling is stratified: every language gets an equal quota of at least one window. Within a
    language, windows of distinct texts are sampled uniformly, regardless of text length or
    duplicates. Rows with no language or no letters are ignored, and a model trained on no rows
    always predicts ``und``. Training is deterministic for the same input rows.
    """
    sample = sample_training_windows(labelled_docs, max_windows, seed)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.random(len(languages), hidden, rng)
    if len(languages):
        windows, _, _ = _split_into_windows(
            sample["window"].combine_chunks().cast(pa.binary())
        )
        sample_weights = 1 / (np.bincount(labels)[labels] * len(languages))

        def compute_gradients() -> ByteGru:
            batch_indices = rng.choice(
                len(windows), _TRAIN_BATCH_SIZE, p=sample_weights
            )
            return network.gradients(windows[batch_indices], labels[batch_indices])

        adam(network, compute_gradients, steps, _LEARNING_RATE)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 to 1, to each row, without a shuffle.

    The full ``text`` is scored. Null texts and texts without letters get ``und`` with score 0. Ties
    go to the language that sorts first, and duplicate rows each get a prediction. Empty input
    returns no rows, and existing columns with either name are overwritten.
    """
    return with_computed_columns(
        docs, model.predict, ["text"], "lang_pred string, score double"
    )


def sample_training_windows(
    labelled_docs: DataFrame, max_windows: int, seed: int = 0
) -> pa.Table:
    """Return the training sample for ``train_language_model`` as ``lang`` and ``window`` bytes."""
    rows = labelled_docs.filter(isnotnull("lang") & col("text").rlike(_LETTER)).select(
        "lang",
        col("text").cast("binary").alias("content"),
        (xxhash64(lit(seed), "text") / 2.0**64 + 0.5).alias("draw"),
        ceil(octet_length("text") / WINDOW_BYTES).alias("windows"),
    )
    by_language = rows.drop("content").distinct().groupBy("lang")
    language_stats, metrics = materialize_observed(
        by_language.agg(F.sum("windows").alias("total"), F.min("draw").alias("lowest"))
    )
    windows_per_language = max(max_windows // max(metrics["rows"], 1), 1)
    # Sample evenly spaced windows from a random start in each text; one per language starts at 0.
    stride = greatest(col("total") / windows_per_language, lit(1.0))
    start = when(col("draw") > col("lowest"), col("draw")).otherwise(0.0)
    num_samples = ceil(col("windows") / stride - start)
    offset = floor((start + col("turn")) * stride).cast("int") * WINDOW_BYTES
    candidates = (
        join_lookup(rows, language_stats, ["lang"])
        .filter(num_samples > 0)
        .withColumn("turn", explode(sequence(lit(0), num_samples - 1)))
        .select("lang", substring("content", offset + 1, WINDOW_BYTES).alias("window"))
        .filter(length("window") > 0)
        .distinct()
    )
    sample = top_k(
        candidates, windows_per_language, [xxhash64("window"), col("window")], ["lang"]
    ).drop("place")
    return sample.toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded byte windows, each window's text index, and the text lengths in bytes."""
    content, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_index = segment_ids(window_counts)
    remaining_bytes = (
        lengths[text_index]
        - (np.arange(len(text_index)) - sizes_to_offsets(window_counts)[text_index])
        * WINDOW_BYTES
    )
    windows = np.full((len(text_index), WINDOW_BYTES), PAD, np.uint16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = content
    return windows, text_index, lengths
