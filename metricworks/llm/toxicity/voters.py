"""Cheap, noisy labelling functions for toxicity: lexicons and regexes that vote on every text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricworks.llm.toxicity.terms import Matches, Words

SILENT, FAINT, CLEAR = VOTES = range(3)

# Evidence strength saturates at two hits, or at one hit per _WORDS_PER_HIT words in a long text.
FEWEST_HITS, _WORDS_PER_HIT = 2, 200


@dataclass(frozen=True)
class Voter:
    """A named lexicon of ``terms``, or an RE2 ``pattern`` matched against the raw text."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str = ""


def _lexicon_voter(name: str, terms: str) -> Voter:
    return Voter(name, terms=tuple(terms.split()))


# Common abusive words and phrases in English, German, French and Spanish.
STANDARD_VOTERS = (
    _lexicon_voter(
        "stupidity", "cretin dumb idiot idiot* imbecile* moron moron* stupid stupid*"
    ),
    _lexicon_voter(
        "name_calling", "clown clowns creep freak jerk jerks loser losers scumbag*"
    ),
    _lexicon_voter(
        "contempt", "disgusting filth filthy pathetic scum trash vermin vile worthless"
    ),
    _lexicon_voter(
        "profanity",
        "asshole asshole* bastard bitch bitch* bullshit fuck fuck* shit shitty",
    ),
    _lexicon_voter(
        "german",
        "abschaum arschloch dummkopf hurensohn scheiß* trottel vollidiot wichser",
    ),
    _lexicon_voter(
        "french",
        "abruti connard connasse crétin enculé imbécile merde ordure putain salope",
    ),
    _lexicon_voter(
        "spanish", "cabrón escoria estúpid* gilipollas imbécil mierda pendej* puta"
    ),
    Voter(
        "accusation",
        pattern=r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a piece of)\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:(?:kill|hurt|hate) you(?:rself)?|shut up|go to hell)\b",
    ),
    Voter("masked", pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|id[1!]ot)"),
    Voter("shouting", pattern=r"[A-Z]{3,}!{2,}"),
)


@dataclass(frozen=True)
class Evidence:
    """Match strengths, from 0 to 1, of each voter and each requested term in each text.

    ``voters`` has shape (texts, voters). ``terms`` is sparse, with the strengths in ``count``.
    """

    voters: np.ndarray
    terms: Matches

    @classmethod
    def of(
        cls, texts: pa.Array, voters: Sequence[Voter], terms: Sequence[str] = ()
    ) -> Evidence:
        """Compute the strengths of all voters and terms, tokenising each full text once."""
        all_terms = dict.fromkeys(
            [*terms, *(term for voter in voters for term in voter.terms)]
        )
        term_to_idx = {term: i for i, term in enumerate(all_terms)}
        words = Words(texts)
        matches = words.matches(list(all_terms))
        hits = np.zeros((len(texts), len(voters)))
        for i, voter in enumerate(voters):
            in_lexicon = np.isin(
                matches.term, [term_to_idx[term] for term in voter.terms]
            )
            hits[:, i] = np.bincount(
                matches.text[in_lexicon], matches.count[in_lexicon], len(texts)
            )
            if voter.pattern:
                hits[:, i] += pc.count_substring_regex(texts, voter.pattern).to_numpy()

        saturation_hits = required_hits(words)
        is_requested = matches.term < len(terms)
        pairs, pair_idx = np.unique(
            (matches.text << 32 | matches.term)[is_requested], return_inverse=True
        )
        strengths = (
            np.bincount(pair_idx, matches.count[is_requested])
            / saturation_hits[pairs >> 32]
        )
        term_strengths = Matches(
            pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(strengths, 1)
        )
        return cls(np.minimum(hits / saturation_hits[:, None], 1), term_strengths)


def required_hits(words: Words) -> np.ndarray:
    """Return the number of hits each text needs to reach a strength of 1."""
    return np.maximum(words.per_text / _WORDS_PER_HIT, FEWEST_HITS)


def strengths_to_votes(strengths: np.ndarray) -> np.ndarray:
    """Discretise strengths into votes: ``SILENT`` at 0, ``CLEAR`` at 1 and ``FAINT`` in between."""
    return (strengths > 0).astype(np.int8) + (strengths >= 1)
