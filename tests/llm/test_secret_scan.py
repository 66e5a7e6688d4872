"""Tests that known secret patterns yield exact spans and that the Markov models also detect random tokens.

All credentials are synthetic.
"""

import hashlib
import random
import re
import string
from collections import Counter

from pyspark.sql.functions import col

from shelfmark.llm.markov import fit_randomness_model, generate_training_samples
from shelfmark.llm.queries import read_corpus_table, secret_findings
from shelfmark.llm.secret_scan import with_secrets
from tests.llm.corpus import make_edge_case_texts, read_stored_rows, make_texts_df
from tests.support import collect_column, make_df, collect_by_key, records

SAMPLES_SCHEMA = "token string, is_random boolean"
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_secret_spans(row):
    return [tuple(span.values()) for span in row["secrets"]]


def test_pattern_spans_match_reference_on_edge_cases_and_fuzzed_texts(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "AKIA",
        "ABC123",
        "0123abcd" * 2,
        "f",
        "😀",
        "é",
        "\n",
        *"=:'\"  ",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    boundary_texts = [
        "token=1234567 token=12345678",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        "a" * 31,
    ]
    rows = [
        *make_edge_case_texts(),
        (99, "é passwd:abcdefgh" * 20_000),
        *enumerate(fuzzed_texts + boundary_texts, 100),
    ]
    result_rows = records(
        with_secrets(
            make_texts_df(spark, rows),
            fit_randomness_model(make_df(spark, SAMPLES_SCHEMA, [])),
        )
    )
    expected = Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)
    assert (
        Counter((row["doc_id"], *get_secret_spans(row)) for row in result_rows)
        == expected
    )


def test_randomness_scores_reflect_training_samples(spark):
    samples = [
        ("abab" * 50, False),
        ("aabb" * 50, True),
        (None, True),
        ("", False),
        ("bbbb", None),
    ]
    model = fit_randomness_model(make_df(spark, SAMPLES_SCHEMA, samples))
    tokens_df = make_texts_df(spark, enumerate(["ababab", "aaabbb", "a", ""]))
    non_random_score, random_score, *short_token_scores = collect_column(
        tokens_df.withColumn("score", model.score(col("text"))), "score", "doc_id"
    )
    assert non_random_score < 0 < random_score and short_token_scores == [0, 0]


def test_detects_unseen_keys_and_ignores_identifiers(spark, tiny_dir):
    model = fit_randomness_model(
        generate_training_samples(read_corpus_table(spark, tiny_dir, "documents"))
    )
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.hexdigits[:16],
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 31)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        "internationalization",
        "getUserAccountBalanceById",
        "DEFAULT_CONNECTION_TIMEOUT",
        "src/main/resources/templates",
        "quarterly-revenue-report-2024",
        "AbstractSingletonProxyFactory",
        "12345678901234567890123",
    ]
    texts = [f"né {token}." for token in keys + identifiers] + [f"token = {keys[0]}"]
    rows_by_id = collect_by_key(
        with_secrets(make_texts_df(spark, enumerate(texts)), model), "doc_id"
    )
    detected = [
        get_secret_spans(rows_by_id[doc_id]) == [("random", 3, 3 + len(key))]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(detected) / len(detected) >= 0.97
    assert [
        identifier
        for doc_id, identifier in enumerate(identifiers, len(keys))
        if get_secret_spans(rows_by_id[doc_id])
    ] == []
    assert get_secret_spans(rows_by_id[len(texts) - 1]) == [
        ("assign", 0, 8 + len(keys[0]))
    ]


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        "é Token: 'AKIA" + "B" * 12 + "'",
        "password = 1234567",
        "secret=" + "a" * 32,
    ]
    make_texts_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = secret_findings(spark, str(tmp_path))
    expected = ["assign:2:26,access:10:26", "", "assign:0:39,hex:7:39"]
    assert collect_column(findings_df, "spans", "doc_id") == expected
    assert collect_column(findings_df, "base_sha256", "doc_id") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows_by_id = collect_by_key(secret_findings(spark, sample_dir), "doc_id")
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans, row = reference_spans(text), rows_by_id[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row["spans"] == ",".join(formatted_spans)
