"""Detect credentials in text using only built-in DataFrame functions.

Three regexes match well-known secret formats. In addition, every long token is scored by Markov
models and reported if it is much more likely to be a random string than an identifier. Every step
is a row-level expression, so a scan needs no shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfmark.llm.expressions import let, cumulative_sums
from shelfmark.llm.markov import RandomnessModel
from shelfmark.llm.rows import text_or_empty


class SecretPattern(NamedTuple):
    """A regex whose full match is reported if its single capture group, the value, has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)
RANDOM_KIND = "random"
MIN_RANDOM_LENGTH = 20
MIN_LOG_RATIO = 0.4


def with_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = MIN_RANDOM_LENGTH,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start`` and ``end``, with 0-based, end-exclusive code point offsets.

    Each known pattern yields leftmost, non-overlapping matches, and a span covers the full match, so
    an assignment's span runs from its keyword to the end of its value. A token of at least ``min_length``
    characters that contains a letter has kind ``random`` if it scores at least ``min_log_ratio`` and no
    known pattern already covers it. Spans are sorted by start, then by kind in ``SECRET_PATTERNS`` order.
    Null or empty text gives an empty array. Rows are scanned independently, so duplicates get the same result.
    """
    token_pattern = SecretPattern(
        RANDOM_KIND, rf"([A-Za-z0-9+/_-]{{{min_length},}})", min_length
    )
    kinds = lit(
        [secret_pattern.kind for secret_pattern in (*SECRET_PATTERNS, token_pattern)]
    )

    def is_random_token(span: Column) -> Column:
        return span.value.rlike("[A-Za-z]") & (model.score(span.value) >= min_log_ratio)

    def drop_covered_tokens(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            # Matches of the same pattern never overlap, so any covering span is within a short lookback.
            previous_ends = [
                get(spans, index - lag).end
                for lag in range(1, len(SECRET_PATTERNS) + 1)
            ]
            return (span.order < len(SECRET_PATTERNS)) | (
                span.end > greatest(lit(0), *previous_ends)
            )

        return F.filter(spans, should_keep)

    def scan_text(text: Column) -> Column:
        pattern_spans = [
            _find_match_spans(text, secret_pattern, pattern_index)
            for pattern_index, secret_pattern in enumerate(SECRET_PATTERNS)
        ]
        random_spans = F.filter(
            _find_match_spans(text, token_pattern, len(SECRET_PATTERNS)),
            is_random_token,
        )
        return transform(
            let(sort_array(concat(*pattern_spans, random_spans)), drop_covered_tokens),
            lambda span: struct(
                kinds[span.order].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    return documents.withColumn("secrets", let(text_or_empty(), scan_text))


def _find_match_spans(
    text: Column, secret_pattern: SecretPattern, pattern_index: int
) -> Column:
    """Return the ``start``, ``order``, ``end`` and ``value`` of each secret that matches a pattern.

    Spark does not expose match offsets, so they are computed as cumulative sums of match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, secret_pattern.pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array().cast("array<int>")),
            build_span,
        )

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        value = regexp_extract(match, secret_pattern.pattern, 1)
        return struct(
            start.alias("start"),
            lit(pattern_index).alias("order"),
            end.alias("end"),
            value.alias("value"),
        )

    spans = let(
        regexp_extract_all(text, lit(secret_pattern.pattern), 0), locate_matches
    )
    return F.filter(spans, lambda span: length(span.value) >= secret_pattern.min_length)
