"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

A text's log-odds are a bias plus the summed weights of its matches, normalized by the square root of
its length. Matches inside an exception phrase are ignored. Scoring does not require a shuffle.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from shelfmark.llm.boosting import sigmoid
from shelfmark.llm.folding import TextNormalizer
from shelfmark.llm.rows import text_or_empty

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.3
PREFIX_WILDCARD = "*"

# Common English insults with initial weights: high for unambiguous abuse, low for words with benign uses.
SEED_TERMS = {
    "asshole*": 4.0,
    "bastard*": 3.0,
    "bitch*": 4.0,
    "clown": 2.0,
    "cretin": 4.0,
    "disgusting": 2.0,
    "dumb": 2.0,
    "fuck*": 4.0,
    "go to hell": 4.0,
    "idiot*": 4.0,
    "imbecile*": 4.0,
    "jerk": 2.0,
    "kill yourself": 6.0,
    "loser": 3.0,
    "moron*": 4.0,
    "pathetic": 2.0,
    "scum": 3.0,
    "shut up": 2.0,
    "stupid": 3.0,
    "trash": 2.0,
    "worthless": 2.0,
}
# Allowlist of phrases in which the seed terms are benign.
EXCEPTION_PHRASES = (
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
    "trash collection",
)

_TYPICAL_WORD_COUNT = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the exception phrases that suppress them. A trailing ``*`` matches any suffix."""

    weights: Mapping[str, float] = field(default_factory=lambda: dict(SEED_TERMS))
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    bias: float = -4.0


class TermMatcher:
    """Matches terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]) -> None:
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(self._folder.words(term)):
                pattern = (
                    f" {normalized}"
                    if term.endswith(PREFIX_WILDCARD)
                    else f" {normalized} "
                )
                self._automaton.add_word(
                    pattern, (term_id, len(pattern), len(normalized))
                )
        self._automaton.make_automaton()

    def rates(self, text: str) -> dict[int, float]:
        """Return length-normalized term frequencies by term index, ignoring matches inside exception phrases."""
        if not len(self._automaton):
            return {}
        words = self._folder.words(text)
        matches, excluded = [], set()
        for end_index, (term_id, pattern_length, term_length) in self._automaton.iter(
            f" {' '.join(words)} "
        ):
            span = range(
                end_index - pattern_length + 2,
                end_index - pattern_length + 2 + term_length,
            )
            if term_id is None:
                excluded.update(span)
            else:
                matches.append((term_id, span))
        counts = Counter(
            term_id
            for term_id, span in matches
            if not (excluded and excluded.issuperset(span))
        )
        length_norm = math.sqrt(1 + len(words) / _TYPICAL_WORD_COUNT)
        return {term_id: count / length_norm for term_id, count in counts.items()}


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return a score from 0 to 1. Texts with no matches, including empty ones, are scored on the bias alone."""
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, lexicon.exceptions)
        for texts in batches:
            batch_rates = (matcher.rates(text.as_py() or "") for text in texts)
            weighted_sums = [
                sum(weights[term_id] * rate for term_id, rate in rates.items())
                for rates in batch_rates
            ]
            yield pa.array(sigmoid(lexicon.bias + np.array(weighted_sums, float)))

    return score(make_valid_utf8(text))


def with_toxicity(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    Only the text is read, so duplicate rows get the same score. Null text is treated as empty.
    """
    scored = documents.withColumn("score", toxicity_score(text_or_empty(), lexicon))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that score below ``threshold``, leaving their columns unchanged."""
    return documents.filter(toxicity_score(text_or_empty(), lexicon) < threshold)
