"""Language-agnostic mining of terms that distinguish toxic texts in a training sample.

A sample has a ``text`` column and a ``target`` column, the probability that the text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from metricworks.llm.batches import iter_text_slices
from metricworks.llm.toxicity.terms import Matches, Words
from metricworks.llm.toxicity.voters import FEWEST_HITS, Voter, required_hits

# Cap on the support (distinct matching words) from one text, and the minimum support per term.
_SUPPORT_PER_TEXT, _LEAST_SUPPORT = 3, 5
_MIN_PRECISION = 0.6


def find_discriminative_terms(sample: DataFrame) -> list[str]:
    """Return the sorted terms that meet the support and precision thresholds for toxic texts.

    Every word and stem in the sample is counted, so frequent terms cannot displace rare ones.
    """
    toxic_support, total_support = (
        F.round(F.sum(name), 6).alias(name) for name in ("toxic", "support")
    )
    discriminative_terms = (
        sample.select("text", "target")
        .mapInArrow(_total_support, "term string, toxic double, support double")
        .groupBy("term")
        .agg(toxic_support, total_support)
        .filter(col("toxic") >= col("support") * _MIN_PRECISION)
        .filter(col("toxic") >= _LEAST_SUPPORT)
    )
    return sorted(discriminative_terms.toArrow()["term"].to_pylist())


def mine_lexicons(labelled: DataFrame) -> list[Voter]:
    """Build a word voter and a stem voter that together cover the toxic texts in a sample.

    Terms are selected greedily by marginal gain, so a benign word that happens to occur in toxic
    texts is skipped once those texts are covered. Ties go to the longer term.
    """
    terms = sorted(
        find_discriminative_terms(labelled),
        key=lambda term: (-len(term.rstrip("*")), term),
    )
    support_table = _compute_term_support(labelled, terms).toArrow().sort_by("key")
    _, text_idx = np.unique(support_table["key"].to_numpy(), return_inverse=True)
    term_idx = support_table["term"].to_numpy()
    support = support_table["support"].to_numpy()
    is_toxic = support_table["target"].to_numpy() >= 0.5

    uncovered = np.full(len(text_idx), float(FEWEST_HITS))
    # A single hit in a non-toxic text is only a FAINT vote, so it costs far less than several.
    cost = np.bincount(
        term_idx, support**2 / FEWEST_HITS * ~is_toxic, len(terms)
    ).astype(float)
    # Among terms with equal coverage, prefer the one that matches more words.
    cost -= np.bincount(term_idx, support * is_toxic, len(terms)) / (support.sum() + 1)
    selected: list[str] = []
    while terms:
        coverage = np.minimum(support, uncovered[text_idx]) * is_toxic
        gains = np.bincount(term_idx, coverage, len(terms)) - cost
        best_idx = int(gains.argmax())
        if gains[best_idx] < FEWEST_HITS + 1:
            break
        selected.append(terms[best_idx])
        uncovered[text_idx[term_idx == best_idx]] -= coverage[term_idx == best_idx]
        cost[[_terms_overlap(terms[best_idx], other) for other in terms]] = np.inf
    stems = tuple(term for term in selected if term.endswith("*"))
    lexicons = {
        "mined_words": tuple(t for t in selected if t not in stems),
        "mined_stems": stems,
    }
    return [Voter(name, lexicon) for name, lexicon in lexicons.items() if lexicon]


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether any word could match both terms."""
    shorter, longer = sorted((left, right), key=lambda term: len(term.rstrip("*")))
    stem = shorter.removesuffix("*")
    return (
        left == right or stem != shorter and stem != longer and longer.startswith(stem)
    )


def _compute_term_support(sample: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the ``support`` per matching (text, term), with the text's ``key`` and ``target``."""
    keyed = sample.select(xxhash64("text").alias("key"), "target", "text")
    schema = "key bigint, target double, term bigint, support double"
    return keyed.mapInArrow(partial(_count_support, terms=terms), schema)


def _total_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        words = Words(texts)
        targets = batch["target"].to_numpy()
        for terms, matches in words.all_matches():
            text_idx, term_idx, support = _sparse_support_entries(words, matches)
            weights = {"toxic": support * targets[text_idx], "support": support}
            sums = {
                name: np.bincount(term_idx, values).astype(float)
                for name, values in weights.items()
            }
            yield pa.record_batch({"term": terms, **sums})


def _count_support(
    batches: Iterator[pa.RecordBatch], terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        words = Words(texts)
        text_idx, term_idx, support = _sparse_support_entries(
            words, words.matches(terms)
        )
        text_metadata = {name: batch[name].take(text_idx) for name in ("key", "target")}
        yield pa.record_batch(text_metadata | {"term": term_idx, "support": support})


def _sparse_support_entries(
    words: Words, matches: Matches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and support of each matching (text, term) pair."""
    pairs, word_counts = np.unique(
        matches.text << 32 | matches.term, return_counts=True
    )
    # Down-weight matches in long texts, where a word is more likely to occur by chance.
    support = word_counts * (FEWEST_HITS / required_hits(words))[pairs >> 32]
    return pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(support, _SUPPORT_PER_TEXT)
