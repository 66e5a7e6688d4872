"""URL filtering with explicit allow/block rules, falling back to path templates learned per host."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    try_divide,
    when,
)

from shelfmark.functions.columns import case_when, unique_column_name
from shelfmark.llm.expressions import let
from shelfmark.llm.path_templates import (
    TemplateSettings,
    learn_templates,
    mask_path_variables,
)
from shelfmark.llm.rows import with_struct_fields, word_count
from shelfmark.operators.joins import salted_join
from shelfmark.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MIN_PURITY = 0.7

# Words typical of gambling, pharmacy, loan and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
_MAX_SYMBOLS_PER_WORD = 0.25


class Rule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def looks_like_spam(html: Column) -> Column:
    """Return whether a page's visible text has spam words or a high symbol-to-word ratio; null if it has no words.

    Individual labels are noisy, so a template is blocked only when most of its pages are flagged.
    """

    def is_spam(text: Column) -> Column:
        num_words = word_count(text)
        is_symbol_heavy = (
            try_divide(regexp_count(text, lit("[#*$%&|!]")), num_words)
            > _MAX_SYMBOLS_PER_WORD
        )
        return is_symbol_heavy | text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")

    return let(regexp_replace(html.cast("string"), _MARKUP_PATTERN, " "), is_spam)


def with_url_verdicts(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    min_purity: float = MIN_PURITY,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to a DataFrame with ``url``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a URL is
    blocked when the smoothed fraction of bad pages in its template is at least ``min_purity``. ``is_bad``
    labels the pages, and is null where unknown; an unlabelled page inherits its template's verdict.

    URLs that are null or lack ``://`` get an empty host and path and are allowed, since such pages are
    unrelated. Duplicate rows each count as an observation and get the same verdict. If present, the
    ``page_id`` column salts the join so that very common URLs do not cause skew.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, _URL_PARTS_PATTERN, 2)
    key_fields = host.alias("host"), mask_path_variables(path).alias("outline")
    learned_templates = learn_templates(
        pages.select(*key_fields, when(host != "", is_bad).alias("is_bad")), settings
    )

    join_key = unique_column_name(pages, "outline_key")
    result_col = unique_column_name(pages, "result")
    templates = learned_templates.select(
        struct("host", "outline").alias(join_key),
        struct("template", "purity").alias(result_col),
    )
    salt_col = "page_id" if "page_id" in pages.columns else "url"
    joined = salted_join(
        pages.withColumn(join_key, struct(*key_fields)),
        materialize(templates),
        join_key,
        salt_col,
    )
    template = col(result_col)

    def build_verdict(url_host: Column, url_path: Column) -> Column:
        matched_rule = _match_most_specific_rule(rules, url_host, url_path)
        verdict = coalesce(
            matched_rule.verdict,
            when(template.purity >= min_purity, BLOCK).otherwise(ALLOW),
        )
        fields = {
            "host": url_host,
            "path": url_path,
            "rule": matched_rule.rule,
            "verdict": verdict,
        }
        fields |= {"template": template.template, "purity": template.purity}
        return struct(*[value.alias(field) for field, value in fields.items()])

    return with_struct_fields(
        joined, let(path, lambda url_path: build_verdict(col(join_key).host, url_path))
    ).drop(join_key, result_col)


def _match_most_specific_rule(
    rules: Sequence[Rule], host: Column, path: Column
) -> Column:
    cases = [
        (
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return (
        case_when(cases)
        if cases
        else lit(None).cast("struct<rule: string, verdict: string>")
    )
