"""Tests for URL filtering: explicit rules take precedence over learned templates. All hosts and pages are synthetic."""

import random
from collections import Counter
from functools import partial
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from shelfmark.llm import path_templates, url_filter
from shelfmark.llm.queries import URL_RULES
from shelfmark.llm.url_filter import looks_like_spam, with_url_verdicts
from shelfmark.operators.joins import salted_join
from tests.event_log import measured
from tests.llm.corpus import generate_text, collect_row_counts, split_words
from tests.support import collect_column, make_df, collect_by_key, session_settings

SCHEMA = "url string, spam boolean"
NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_slug(seed):
    return "-".join(generate_text(seed, 4).replace(",", "").replace(".", "").split())


def digits_to_letters_sql(number_expr):
    return f"translate(string({number_expr}), '0123456789', 'ghijklmnop')"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 2_000
    cases = [
        (
            "http://WWW.Example.NET/en/X?q=/de/#top",
            "www.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "ftp://É.example.com/de/\n://x",
            "É.example.com",
            "/de/\n://x",
            "example.com/de/",
            "block",
        ),
        ("://a.org/fr/#", "a.org", "/fr/", "org/fr/", "allow"),
        (f"http://deep.test{deep_path}", "deep.test", deep_path, None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 20,
    ]
    verdicts_df = with_url_verdicts(
        make_df(spark, "url string", [case[:1] for case in cases]),
        isnull("url"),
        URL_RULES,
    )
    assert collect_row_counts(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)


@pytest.fixture(scope="module")
def learnt(spark):
    rows = [
        *(
            (f"http://shop.test/{lang}/ads/{n}", n < 19)
            for lang in ("de", "en")
            for n in range(20)
        ),
        *(
            (f"http://shop.test/{lang}/news/{lang}-{make_slug(n)}", False)
            for lang in ("de", "en")
            for n in range(20)
        ),
        *((f"http://paper.test/en/ads/{n}", False) for n in range(20)),
        *(
            (f"http://cross.test/{a}/{b}/{n}", (a == "a") == (b == "x"))
            for a in "ab"
            for b in "xy"
            for n in range(15)
        ),
        ("http://shop.test/en/ads/999", None),
        ("http://shop.test/en/news/never-seen", None),
        ("http://paper.test/lone", True),
        ("http://new.test/f/123e4567-e89b-12d3-a456-426614174000.pdf", None),
        ("http://new.test/f/00112233445566778899aabbccddeeff.pdf", None),
    ]
    rows_by_url = collect_by_key(
        with_url_verdicts(make_df(spark, SCHEMA, rows), col("spam")), "url"
    )
    get_outcome = itemgetter("template", "verdict", "purity")
    return {
        url.removeprefix("http://"): get_outcome(row)
        for url, row in rows_by_url.items()
    }


def test_merges_similar_branches_and_applies_template_verdict_to_unlabelled_urls(
    learnt,
):
    expected_purity = pytest.approx((38 + 2 * 38 / 82) / 42)
    assert learnt["shop.test/en/ads/999"] == (
        "/{de,en}/ads/<n>",
        "block",
        expected_purity,
    )
    assert learnt["shop.test/en/news/never-seen"][:2] == ("/{de,en}/news/*", "allow")


def test_verdicts_are_per_host_and_single_spam_page_does_not_block(learnt):
    assert learnt["paper.test/en/ads/1"][1] == learnt["paper.test/lone"][1] == "allow"
    assert learnt["new.test/f/00112233445566778899aabbccddeeff.pdf"] == (
        "/f/<id>.pdf",
        "allow",
        0,
    )


def test_does_not_merge_branches_that_differ_only_in_deeper_segments(learnt):
    verdicts = [
        learnt[f"cross.test/{branch}/1"][1] for branch in ("a/x", "a/y", "b/x", "b/y")
    ]
    assert verdicts == ["block", "allow", "allow", "block"]


def test_large_host_yields_few_templates_covering_all_urls(spark):
    rows = [
        (
            f"http://big.test/user/{make_slug(n // 3)}/{'ads' if n % 3 else 'home'}",
            n % 3 > 0,
        )
        for n in range(1_500)
    ]
    verdicts_df = with_url_verdicts(make_df(spark, SCHEMA, rows), col("spam"))
    expected = {("/user/*/ads", "block"): 1_000, ("/user/*/home", "allow"): 500}
    assert collect_row_counts(verdicts_df, "template", "verdict") == expected


@pytest.mark.parametrize(
    ("is_spam", "own", "others"), [(True, "block", "allow"), (False, "allow", "block")]
)
def test_small_section_of_large_host_is_classified_by_its_own_labels(
    spark, is_spam, own, others
):
    section_expr = f"CASE WHEN id < 900 THEN 'casino' WHEN id < 9000 THEN {digits_to_letters_sql('id div 900')} ELSE 'news' END"
    url_expr = f"concat('http://huge.test/', {section_expr}, '/', id) AS url"
    verdicts_df = with_url_verdicts(
        spark.range(1_000_000).selectExpr("id", url_expr), (col("id") < 900) == is_spam
    )
    counts_df = verdicts_df.groupBy(col("template") == "/casino/<n>", "verdict").count()
    assert set(map(tuple, counts_df.collect())) == {
        (True, own, 900),
        (False, others, 999_100),
    }


def test_host_with_many_path_shapes_retains_discriminative_segment(spark):
    section_expr = f"if(id % 40 = 0, 'ads', {digits_to_letters_sql('id % 40')})"
    url_expr = f"concat('http://wide.test/', {digits_to_letters_sql('id div 40 % 50')}, '/', {section_expr}, '/', id) AS url"
    verdicts_df = with_url_verdicts(
        spark.range(100_000).selectExpr("id", url_expr), col("id") % 40 == 0
    )
    assert collect_row_counts(verdicts_df, "template", "verdict") == {
        ("/*/ads/<n>", "block"): 2_500,
        ("/*/*/<n>", "allow"): 97_500,
    }


def test_splitting_large_nodes_across_tasks_preserves_results(spark, monkeypatch):
    rng = random.Random(1)
    paths = [
        rng.choices(["", "a", "b", "é", "ads", make_slug(n)], k=rng.randint(0, 3))
        for n in range(1_500)
    ]
    rows = [
        (
            "/".join(["http://mixed.test", *path]),
            rng.choice([None, rng.random() < 0.2 + 0.7 * ("ads" in path)]),
        )
        for path in paths
    ]
    rows += [(f"http://flat.test/{make_slug(n)}", n % 2 == 0) for n in range(100)] * 3
    compute_verdicts = partial(
        with_url_verdicts, make_df(spark, SCHEMA, rows), col("spam")
    )
    baseline_df = compute_verdicts()
    flat_host_counts = collect_row_counts(
        baseline_df.filter("host = 'flat.test'"), "template", "verdict"
    )
    assert flat_host_counts == {("/*", "allow"): 150, ("/*2", "block"): 150}
    monkeypatch.setattr(path_templates, "_SHAPES_PER_TASK", 6)
    assert collect_row_counts(compute_verdicts()) == collect_row_counts(baseline_df)


def test_skewed_url_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        url_filter, "salted_join", partial(salted_join, rows_per_task=500)
    )
    pages_df = spark.range(60_000).selectExpr(
        "id AS page_id", "if(id % 2 = 0, 'http://a.test/home', NULL) AS url"
    )
    with session_settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        verdicts_df = with_url_verdicts(pages_df, lit(False))
        partition_sizes = collect_column(
            verdicts_df.groupBy(spark_partition_id(), "verdict").count(), "count"
        )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_deep_path_is_not_shuffled_once_per_segment(spark, tmp_path):
    url = "http://deep.test/" + "/".join(split_words(generate_text(1, 2_000)))
    with session_settings(spark, NO_BROADCAST_OR_AQE_SETTINGS), measured(
        spark, tmp_path
    ) as metrics:
        verdicts_df = with_url_verdicts(
            make_df(spark, SCHEMA, [(url, False)]), col("spam")
        )
        assert collect_column(verdicts_df, "template") == ["/*" * 2_000]
    assert metrics.shuffled_bytes < 50 * len(url)


def test_spam_label_uses_only_visible_text(spark):
    pages = [
        None,
        "<p></p>",
        "<p>Casino night</p>",
        "<p>a$$$ b###</p>",
        "<script>casino</script>Tea &amp; cake",
        "a <",
    ]
    labelled_df = make_df(spark, "n int, html string", enumerate(pages)).withColumn(
        "bad", looks_like_spam(col("html"))
    )
    assert collect_column(labelled_df, "bad", "n") == [
        None,
        None,
        True,
        True,
        False,
        False,
    ]
