"""Character-level Markov models that distinguish random strings from identifiers, using only DataFrame functions.

Two first-order chains are estimated from labelled tokens. A token's score is the mean, over its
character bigrams, of the log-likelihood ratio between the chains.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    position,
    regexp_extract_all,
    regexp_replace,
    sha1,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
)

from shelfmark.llm.expressions import let
from shelfmark.llm.rows import document_key, text_or_empty
from shelfmark.llm.sampling import sample_by_hash

MAX_SAMPLE_DOCUMENTS = 500

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 represents all characters outside the alphabet and has its own class.
_STATE_TO_CLASS = (
    0,
    *(
        class_id
        for class_id, characters in enumerate(_CHARACTER_CLASSES, 1)
        for _ in characters
    ),
)
_NUM_STATES = len(_STATE_TO_CLASS)
# Minimum weight of the class-level estimate in a transition's smoothed probability.
_BACKOFF = 0.25


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings to ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio in nats: positive suggests random; tokens under two characters score 0."""
        lookup_table = split(lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<double>"
        )

        def sum_log_ratios(ratios: Column) -> Column:
            return aggregate(
                _extract_transitions(token),
                lit(0.0),
                lambda acc, transition: acc + ratios[transition],
            )

        return let(lookup_table, sum_log_ratios) / greatest(length(token) - 1, lit(1))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains from ``token`` and ``is_random``; rows with a null in either are ignored.

    Only the two tables of transition counts are collected to the driver. Without samples every score is 0.
    """
    transitions = samples.select(
        col("is_random").cast("boolean").alias("is_random"),
        explode(_extract_transitions(col("token"))).alias("step"),
    )
    counts = {False: Counter(), True: Counter()}
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    probability_pairs = zip(
        _smoothed_transition_probabilities(counts[True]),
        _smoothed_transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_identifier), 4)
            for p_random, p_identifier in probability_pairs
        )
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic ``token`` and ``is_random`` samples for a corpus that has no hand-labelled tokens.

    Words from up to ``max_documents`` documents are joined, up to three at a time, into identifiers in common
    naming styles, so the model learns the corpus's own languages. Each phrase's digest, in an encoding
    commonly used for secret keys, provides a random sample.
    """
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    sample = sample_by_hash(texts, col("key"), max_documents)
    word_groups = regexp_extract_all(
        "text", lit(r"\b[A-Za-z]++(?:[^A-Za-z]++[A-Za-z]++){0,2}"), 0
    )
    phrases = (
        sample.repartition(documents.sparkSession.sparkContext.defaultParallelism)
        .select(explode(word_groups).alias("phrase"))
        .select(regexp_replace(lower("phrase"), "[^a-z]+", " ").alias("phrase"))
    )
    phrase = col("phrase")
    digest = sha1("phrase")
    phrase_hash = crc32("phrase")
    identifier_variants = [
        *(translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
        translate(initcap(phrase), " ", ""),
        translate(initcap(phrase), " ", "_"),
        translate(upper(phrase), " ", "_"),
        concat(translate(initcap(phrase), " ", ""), (phrase_hash % 101).cast("string")),
        concat_ws(
            "_", translate(phrase, " ", "_"), (phrase_hash % 2039).cast("string")
        ),
    ]
    base64 = translate(F.base64(unhex(digest)), "=", "")
    alphanumeric = translate(base64, "+/", "")
    random_variants = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    labelled_tokens = [
        struct(
            array(*variants)[(phrase_hash % len(variants)).cast("int")].alias("token"),
            lit(is_random).alias("is_random"),
        )
        for variants, is_random in (
            (identifier_variants, False),
            (random_variants, True),
        )
    ]
    return phrases.select(inline(array(*labelled_tokens)))


def _extract_transitions(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        next_states = F.slice(states, 2, greatest(size(states) - 1, lit(0)))
        return transform(
            next_states,
            lambda next_state, index: states[index] * _NUM_STATES + next_state,
        )

    return let(
        transform(
            split(token, ""), lambda character: position(character, lit(_ALPHABET))
        ),
        encode_transitions,
    )


def _smoothed_transition_probabilities(counts: Counter) -> list[float]:
    """Return transition probabilities smoothed towards class-level estimates, more strongly for rare states."""
    class_sizes = Counter(_STATE_TO_CLASS)
    state_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (state, next_state), count in counts.items():
        state_totals[state] += count
        class_pair_counts[_STATE_TO_CLASS[state], _STATE_TO_CLASS[next_state]] += count
        class_totals[_STATE_TO_CLASS[state]] += count

    def estimate_probability(state: int, next_state: int) -> float:
        source_class = _STATE_TO_CLASS[state]
        target_class = _STATE_TO_CLASS[next_state]
        class_estimate = (
            class_pair_counts[source_class, target_class] / class_sizes[target_class]
            + 1
        ) / (class_totals[source_class] + _NUM_STATES)
        state_estimate = (counts[state, next_state] + _NUM_STATES * class_estimate) / (
            state_totals[state] + _NUM_STATES
        )
        return _BACKOFF * class_estimate + (1 - _BACKOFF) * state_estimate

    return [
        estimate_probability(state, next_state)
        for state in range(_NUM_STATES)
        for next_state in range(_NUM_STATES)
    ]
