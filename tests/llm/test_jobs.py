"""What all corpus jobs and operators share: SQL statements, empty tables, clashing columns and plans."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, lit, rand, struct, to_json

from shelfmark.llm import queries
from shelfmark.llm.__main__ import main
from shelfmark.llm.exact_dedup import mark_exact_duplicates
from shelfmark.llm.licences import with_licences
from shelfmark.llm.markov import fit_randomness_model, generate_training_samples
from shelfmark.llm.mixing import plan_mix
from shelfmark.llm.packing import cut_pieces, pack_pieces
from shelfmark.llm.quality import (
    fit_quality_model,
    with_quality_prediction,
    with_text_statistics,
)
from shelfmark.llm.secret_scan import with_secrets
from shelfmark.llm.simhash import near_duplicate_groups
from shelfmark.llm.substring_dedup import remove_repeated_passages
from shelfmark.llm.toxicity import Lexicon, with_toxicity
from shelfmark.llm.url_filter import with_url_verdicts
from shelfmark.operators.concurrency import map_concurrently
from tests.llm.corpus import (
    LABELS_SCHEMA,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import SQL_STATEMENTS, assert_same_table, make_df, session_settings

JOBS = {
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, quality_score double",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string, "
    "template string, purity double",
    queries.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.licence_findings: "doc_id bigint, licences array<string>, licence_category string, "
    "licence_sentences array<string>",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string, n_random bigint",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}


def judge_quality(documents):
    statistics = with_text_statistics(documents)
    labels = with_conflicting_columns(
        make_df(documents.sparkSession, LABELS_SCHEMA, [(1, 1, 0), (2, 0, 1)])
    )
    return with_quality_prediction(statistics, fit_quality_model(statistics, labels))


def scan_secrets(documents):
    return with_secrets(
        documents, fit_randomness_model(generate_training_samples(documents))
    )


OPERATORS = {
    "simhash": near_duplicate_groups,
    "cutting": cut_pieces,
    "placing": lambda table: pack_pieces(
        table.withColumns({"piece": lit(0), "length": col("doc_id") * 100})
    ),
    "quality": judge_quality,
    "passages": remove_repeated_passages,
    "mixing": lambda table: plan_mix(table, **queries.MIX_SETTINGS),
    "urls": lambda table: with_url_verdicts(
        table, col("doc_id") > 1, queries.URL_RULES
    ),
    "exact": mark_exact_duplicates,
    "licences": with_licences,
    "secrets": scan_secrets,
    "toxicity": lambda table: with_toxicity(table, Lexicon()),
}


@pytest.mark.parametrize("job", [queries.exact_duplicates, queries.repeated_passages])
def test_job_matches_its_statement(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
        )
        assert_same_table(
            job(spark, sample_dir).toArrow(),
            connection.sql(SQL_STATEMENTS[job.__name__]).to_arrow_table(),
        )


@pytest.mark.parametrize("rows", [0, 2])
def test_jobs_keep_their_columns_on_empty_tables_and_rows_of_nulls(
    spark, tmp_path, rows
):
    folder = write_corpus(tmp_path, [{}] * rows, [{}] * rows, [{}] * rows)

    def outline(job):
        result = job(spark, folder)
        return ", ".join(map(" ".join, result.dtypes)), len(result.collect())

    assert map_concurrently(spark, outline, JOBS) == [
        (columns, rows) for columns in JOBS.values()
    ]


def test_no_result_depends_on_row_order_or_partitioning(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "pages"):
        dealt = (
            queries.read_corpus_table(spark, sample_dir, name)
            .repartition(5)
            .sortWithinPartitions(rand(1))
        )
        dealt.write.parquet(str(tmp_path / f"{name}.parquet"))

    def results(folder):
        return map_concurrently(
            spark, lambda job: Counter(map(repr, job(spark, folder).collect())), JOBS
        )

    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        rearranged = results(str(tmp_path))
    compared = zip(JOBS, results(sample_dir), rearranged, strict=True)
    assert [job.__name__ for job, usual, other in compared if usual != other] == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_with_clashing_names_change_no_result(spark, name):
    rows = [
        (number, generate_text(number // 2, 30), "web", f"http://a.test/{number}")
        for number in range(1, 5)
    ]
    documents = make_df(
        spark, "doc_id long, text string, source string, url string", rows
    )
    plain, clashing = map_concurrently(
        spark, OPERATORS[name], [documents, with_conflicting_columns(documents)]
    )
    as_text = to_json(struct(*plain.columns)).alias("fields")
    assert (
        collect_row_counts(clashing.select(as_text))
        == collect_row_counts(plain.select(as_text))
        != Counter()
    )


@pytest.mark.parametrize(
    "job", [queries.licence_findings, queries.secret_findings, queries.toxicity_scores]
)
def test_scans_read_two_columns_and_shuffle_nothing(spark, tiny_dir, job, capsys):
    job(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_the_url_verdicts_leave_the_pages_where_they_are(spark, tiny_dir, capsys):
    queries.url_verdicts(spark, tiny_dir).explain("formatted")
    assert "ReadSchema: struct<page_id:bigint,url:string>" in capsys.readouterr().out


def test_the_command_line_stores_a_jobs_result(spark, tmp_path):
    folder = write_corpus(
        tmp_path, [{"doc_id": 1, "text": "Released under the MIT License."}]
    )
    main(["licence_findings", "--data-dir", folder, "--output-dir", folder])
    assert spark.read.parquet(
        f"{folder}/results/licence_findings"
    ).first().licences == ["MIT"]
