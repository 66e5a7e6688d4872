"""Licence detection by sentence rules (after German, Manabe and Inoue, 2010), using only DataFrame functions.

A text is split into sentences, each is normalised and mapped to the known licence sentences in it,
and the sequence of their identifiers is matched against ordered rules. Every step is a row-level
expression, so detection needs no shuffle and introduces no partition skew.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfmark.functions.columns import case_when, struct_array_literal
from shelfmark.llm.expressions import let
from shelfmark.llm.licence_catalog import (
    LICENCE_CATEGORIES,
    KEYWORDS,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
)
from shelfmark.llm.rows import text_or_empty, with_struct_fields

MAX_GAP = 2

_UNKNOWN_SENTENCE_ID = "?"
# Notices are line-wrapped, so only closing punctuation or a blank line ends a sentence; "v. 2.0" does not.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"


def with_licences(
    documents: DataFrame,
    rules: Sequence[tuple[str, Sequence[str]]] = LICENCE_RULES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Add ``licences`` (sorted names), ``licence_category`` and ``licence_sentences`` (identifiers in order).

    A rule matches when its sentences occur in order, with at most ``max_gap`` unknown sentences
    between two of them. The category is the strictest match in ``LICENCE_CATEGORIES``. It is ``unrecognised``
    if licence sentences are found but no category matches, and ``none`` if there are no licence sentences, as
    for a null or empty text. Rows are processed independently, so duplicate rows get the same result.
    """

    def build_result(sentence_ids: Column, licences: Column) -> Column:
        known_ids = array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID)
        category_cases = [
            (arrays_overlap(licences, lit(list(names))), name)
            for name, names in LICENCE_CATEGORIES.items()
        ]
        category = case_when(
            [*category_cases, (size(known_ids) > 0, "unrecognised")], "none"
        )
        fields = {
            "licences": licences,
            "licence_category": category,
            "licence_sentences": known_ids,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def detect_licences(sentence_ids: Column) -> Column:
        return let(
            _match_rules(sentence_ids, rules, max_gap),
            lambda licences: build_result(sentence_ids, licences),
        )

    return with_struct_fields(
        documents, let(identify_sentences(text_or_empty()), detect_licences)
    )


def identify_sentences(text: Column) -> Column:
    """Return the identifiers of a text's sentences in order, with ``?`` for each unknown one."""

    def identify_sentence(sentence: Column) -> Column:
        is_candidate = reduce(
            operator.or_, [sentence.contains(keyword) for keyword in KEYWORDS]
        )
        return when(
            is_candidate, let(_normalise_sentence(sentence), _match_sentence_patterns)
        ).otherwise(lit([_UNKNOWN_SENTENCE_ID]))

    return flatten(
        transform(split(lower(text), _SENTENCE_END_PATTERN), identify_sentence)
    )


def _normalise_sentence(sentence: Column) -> Column:
    return replace(
        regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "), lit("licenc"), lit("licens")
    )


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the identifiers matched in a normalised sentence; clauses without full stops can yield several."""
    pattern_positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(priority).alias("order"),
            lit(identifier).alias("identifier"),
        )
        for priority, (identifier, pattern) in enumerate(SENTENCE_PATTERNS.items())
    ]

    def deduplicate_by_position(matches: Column) -> Column:
        first_matches = F.filter(
            matches,
            lambda match, index: ~match.place.eqNullSafe(get(matches, index - 1).place),
        )
        return when(size(matches) > 0, first_matches.identifier).otherwise(
            lit([_UNKNOWN_SENTENCE_ID])
        )

    return let(
        sort_array(F.filter(array(*pattern_positions), lambda match: match.place > 0)),
        deduplicate_by_position,
    )


def _match_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, Sequence[str]]], max_gap: int
) -> Column:
    gap_pattern = rf"(?: {re.escape(_UNKNOWN_SENTENCE_ID)}){{0,{max_gap}}} "
    patterns = [
        (name, rf"(?<!\S){gap_pattern.join(map(re.escape, sentences))}(?!\S)")
        for name, sentences in rules
    ]

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = struct(
            regexp_replace(state.rest, rule.pattern, lit("!")).alias("rest"),
            array_union(state.found, array(rule.licence)).alias("found"),
        )
        return when(regexp_like(state.rest, rule.pattern), next_state).otherwise(state)

    empty_array = array().cast("array<string>")
    initial_state = struct(
        array_join(sentence_ids, " ").alias("rest"), empty_array.alias("found")
    )
    ordered_rules = struct_array_literal(patterns, "licence string, pattern string")
    licences = aggregate(
        ordered_rules, initial_state, apply_rule, lambda state: sort_array(state.found)
    )
    return when(
        exists(sentence_ids, lambda identifier: identifier != _UNKNOWN_SENTENCE_ID),
        licences,
    ).otherwise(empty_array)
