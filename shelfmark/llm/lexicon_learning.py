"""Learn a toxicity lexicon's terms and weights from labelled documents, in any language.

Spark counts every word and word stem by label and keeps those over-represented in toxic texts. Their
weights are then fitted jointly, so that a word which only co-occurs with toxic terms gets zero weight.
"""

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    concat,
    desc,
    explode,
    lit,
    log,
    make_valid_utf8,
    max_by,
    substring,
    when,
    xxhash64,
)

from shelfmark.llm.boosting import sigmoid
from shelfmark.llm.folding import TextNormalizer
from shelfmark.llm.rows import text_or_empty
from shelfmark.llm.sampling import sample_labelled_examples
from shelfmark.llm.toxicity import PREFIX_WILDCARD, Lexicon, TermMatcher
from shelfmark.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EXAMPLES = 50_000
STEM_LENGTHS = range(4, 9)

_MIN_TOXIC_TEXTS = 3
_MIN_LIFT = 8.0
_SPARSITY_PENALTY = 1.0
_PRIOR_PENALTY = 0.1
_COORDINATE_DESCENT_PASSES = 40


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    initial_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Refit ``initial_lexicon`` to ``labels.toxic`` and add every candidate term with a positive fitted weight.

    At most ``max_examples`` labelled documents are used. Duplicate texts count once, as toxic if any
    of them is. If either class is missing from the sample, ``initial_lexicon`` is returned unchanged.
    """
    texts = documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    sample = sample_labelled_examples(texts, labels, "toxic", max_examples)
    examples = materialize(sample.groupBy("text").agg(F.max("label").alias("label")))
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return initial_lexicon

    normalizer = TextNormalizer()
    priors = {
        " ".join(normalizer.words(term))
        + PREFIX_WILDCARD * term.endswith(PREFIX_WILDCARD): weight
        for term, weight in initial_lexicon.weights.items()
    }
    terms = list(
        dict.fromkeys(
            [
                *priors,
                *_select_candidate_terms(examples, label_counts[1], label_counts[0]),
            ]
        )
    )
    features = (
        _compute_term_rates(examples, terms, initial_lexicon.exceptions)
        .limit(max_examples)
        .toArrow()
        .sort_by("order")
    )
    bias, *weights = _fit_logistic_regression(
        features,
        np.array([initial_lexicon.bias, *(priors.get(term, 0.0) for term in terms)]),
    ).tolist()
    fitted_weights = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight > 0
    }
    return replace(initial_lexicon, weights=fitted_weights, bias=bias)


def _select_candidate_terms(
    examples: DataFrame, toxic_count: int, clean_count: int
) -> list[str]:
    """Return the words and stems that are far more frequent in toxic texts than in clean ones, most discriminative first.

    Among terms that match the same set of words, only the most specific is kept.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for batch in batches:
            clean_counts, toxic_counts = counters = Counter(), Counter()
            for text, label in zip(
                batch["text"], batch["label"].to_pylist(), strict=True
            ):
                counters[label].update(set(normalizer.words(text.as_py())))
            words = list(clean_counts.keys() | toxic_counts.keys())
            counts = [
                pa.array([counter.get(word, 0) for word in words], pa.int64())
                for counter in counters
            ]
            yield pa.record_batch(
                [pa.array(words, pa.string()), *counts], ["word", "clean", "toxic"]
            )

    label_sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    stems = [
        when(
            F.length("word") >= length,
            concat(substring("word", 1, length), lit(PREFIX_WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    lift = (col("toxic") / toxic_count) / ((col("clean") + 0.5) / clean_count)
    specificity = F.length("term") - 1.5 * col("term").endswith(PREFIX_WILDCARD).cast(
        "int"
    )
    candidates = (
        examples.mapInArrow(count_words, "word string, clean long, toxic long")
        .groupBy("word")
        .agg(*label_sums)
        .select(explode(array("word", *stems)).alias("term"), "*")
        .dropna()
        .groupBy("term")
        .agg(*label_sums, bit_xor(xxhash64("word")).alias("words"))
        .filter((col("toxic") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT))
        .groupBy("words", "clean", "toxic")
        .agg(max_by("term", specificity).alias("term"))
        .orderBy(desc(col("toxic") * log(lift)), "term")
    )
    return [row.term for row in candidates.collect()]


def _compute_term_rates(
    examples: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> DataFrame:
    """Return each example's label and the rates of the terms that it contains."""

    @arrow_udf("terms array<int>, rates array<float>")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, exceptions)
        for texts in batches:
            rates_per_text = [matcher.rates(text.as_py()) for text in texts]
            term_indices = pa.array(
                [list(term_rates) for term_rates in rates_per_text],
                pa.list_(pa.int32()),
            )
            rates = pa.array(
                [list(term_rates.values()) for term_rates in rates_per_text],
                pa.list_(pa.float32()),
            )
            yield pa.StructArray.from_arrays([term_indices, rates], ["terms", "rates"])

    matched = examples.select(
        xxhash64("text").alias("order"), "label", match_terms("text").alias("found")
    )
    return materialize(matched.select("order", "label", "found.*"))


def _fit_logistic_regression(features: pa.Table, priors: np.ndarray) -> np.ndarray:
    """Fit a sparse, non-negative logistic regression by coordinate descent and return its bias and weights.

    All coefficients are regularised towards their priors, so an initial term absent from the examples keeps its weight.
    """
    labels = features["label"].to_numpy()
    term_indices = pc.list_flatten(features["terms"]).to_numpy()
    term_order = np.argsort(term_indices, kind="stable")
    split_points = np.searchsorted(term_indices[term_order], np.arange(len(priors) - 1))
    rows_by_feature = np.split(
        pc.list_parent_indices(features["terms"]).to_numpy()[term_order], split_points
    )
    rates_by_feature = np.split(
        pc.list_flatten(features["rates"]).to_numpy()[term_order].astype(float),
        split_points,
    )
    rows_by_feature[0], rates_by_feature[0] = np.arange(len(labels)), np.ones(
        len(labels)
    )

    weights = priors.copy()
    log_odds = np.zeros(len(labels))
    for weight, rows, rates in zip(
        weights, rows_by_feature, rates_by_feature, strict=True
    ):
        log_odds[rows] += weight * rates
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for index, (rows, rates) in enumerate(
            zip(rows_by_feature, rates_by_feature, strict=True)
        ):
            predicted = sigmoid(log_odds[rows])
            gradient = rates @ (predicted - labels[rows]) + _PRIOR_PENALTY * (
                weights[index] - priors[index]
            )
            gradient += _SPARSITY_PENALTY * (index > 0 and priors[index] == 0)
            hessian = rates**2 @ (predicted * (1 - predicted)) + _PRIOR_PENALTY
            step = min(
                max(-gradient / hessian, -1.0, -weights[index] if index else -1.0), 1.0
            )
            weights[index] += step
            log_odds[rows] += step * rates
    return weights
