"""Quality filtering with two fixed checks and boosted trees trained on document statistics.

Statistics are computed map-side, once per text; only the labels are shuffled. Monotonic constraints help
the trees generalise beyond the training data: more symbols or more repetition never raise a score.
"""

import string
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, greatest, lit

from shelfmark.llm.boosting import BoostingSettings, TreeEnsemble, fit_boosted_trees
from shelfmark.llm.rows import text_or_empty, with_struct_fields
from shelfmark.llm.sampling import sample_labelled_examples
from shelfmark.llm.words import (
    WordIndex,
    iter_text_batches,
    to_binary_array,
    ranges_to_mask,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_SCORE = 0.5
MAX_EXAMPLES = 100_000

CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    *CHARACTER_CLASSES,
)
# Model features, as (numerator, denominator, monotonic constraint).
FEATURE_SPECS = (
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_digits", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_words", None, 0),
)


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the exact counts named in ``STATISTICS``; all are 0 for a null or blank text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs
    more than once, and ``n_echo_words`` counts words equal to the preceding word.
    """

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_text_statistics(texts: pa.Array) -> pa.Array:
        batch_stats = [
            _compute_statistics(WordIndex(batch)) for batch in iter_text_batches(texts)
        ]
        columns = [
            np.concatenate([stats[name] for stats in batch_stats])
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return with_struct_fields(documents, compute_text_statistics(text_or_empty()))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Fit boosted trees to ``labels.quality`` (1 is good) on a sample of at most ``max_examples`` labelled rows.

    Without usable labels every score is 0.5, and only the fixed checks reject documents.
    """
    features = statistics.select("doc_id", _build_feature_vector().alias("features"))
    examples = (
        sample_labelled_examples(features, labels, "quality", max_examples)
        .limit(max_examples)
        .toArrow()
    )
    sorted_examples = examples.sort_by("doc_id")
    constraints = [constraint for _, _, constraint in FEATURE_SPECS]
    return fit_boosted_trees(
        _to_feature_matrix(sorted_examples["features"].combine_chunks()),
        sorted_examples["label"].to_numpy(),
        constraints,
        settings,
    )


def with_quality_prediction(
    statistics: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``base_failed``, ``quality_score`` and ``kept`` to a DataFrame of text statistics.

    A text fails the fixed checks if it has fewer than ten words (including null text) or over 20% of its
    words are in repeated n-grams. Otherwise it is kept if its score is at least ``min_score``. Rows are
    scored independently, so duplicate rows get the same result.
    """

    @arrow_udf("double")
    def predict_score(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(features)))

    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored = statistics.withColumns(
        {
            "base_failed": base_failed,
            "quality_score": predict_score(_build_feature_vector()),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_score") >= min_score)
    )


def _build_feature_vector() -> Column:
    return array(
        *[
            col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)
            for numerator, denominator, _ in FEATURE_SPECS
        ]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_SPECS))


def _compute_statistics(words: WordIndex) -> dict[str, np.ndarray]:
    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    byte_to_class = bytearray(256)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        for byte in characters.encode():
            byte_to_class[byte] = class_id
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(byte_to_class), np.uint8
    )
    continuation_bytes = count_bytes_per_text((words.data & 0xC0) == 0x80)

    word_ids, _ = words.numbered()
    repeats_previous = np.zeros(len(word_ids), bool)
    repeats_previous[1:] = (word_ids[1:] == word_ids[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )
    texts = to_binary_array(words.data, words.text_offsets).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(words.ends - words.starts) - continuation_bytes,
        "n_lines": np.array([len(lines) for lines in lines_per_text], np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": words.per_text(_repeated_ngram_mask(words, word_ids)),
        "n_echo_words": words.per_text(repeats_previous),
    } | {
        name: count_bytes_per_text(byte_classes == class_id)
        for class_id, name in enumerate(CHARACTER_CLASSES, 1)
    }


def _repeated_ngram_mask(words: WordIndex, numbers: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    key_columns = [
        words.owner[starts].astype(np.int32),
        *(numbers[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    ngram_keys = to_binary_array(
        np.stack(key_columns, axis=1).ravel(),
        np.arange(len(starts) + 1) * 4 * len(key_columns),
    )
    codes = ngram_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    return ranges_to_mask(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(numbers)
    )
