"""Tests for ingestion: row counts, partition overwrites and incremental weather loads."""

import json

import pytest

from shelfmark.ingest import weather
from shelfmark.ingest.extract import land_extract
from shelfmark.ingest.feeds import land_feed, parse_bodies
from shelfmark.ingest.products import catalog_products, shop_variants
from shelfmark.sources.sinks import write_json_lines
from shelfmark.sources.tables import read_table
from tests.event_log import measured
from tests.support import (
    assert_same_rows,
    collect_column,
    list_data_files,
    get_expected_rows,
    make_df,
    records,
    session_settings,
)


def make_retail_extract(spark, *timestamps):
    base_row = {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "",
        "quantity": 1,
        "price": 1,
    }
    rows = [
        base_row | {"row_id": i, "invoice_date": ts} for i, ts in enumerate(timestamps)
    ]
    return make_df(spark, "retail_extract", rows)


def make_parsed_pages(spark, *bodies):
    rows = [(i, "any", body, "2024-01-01") for i, body in enumerate(bodies)]
    return parse_bodies(make_df(spark, "product_feeds", rows))


def make_weather_feeds(spark, *responses):
    rows = [
        (response_id, place, {"time": days}, f"2024-03-{response_id:02}")
        for response_id, place, days in responses
    ]
    return make_df(spark, "weather_feeds", rows)


def test_new_extract_overwrites_only_matching_year_partitions(spark, tmp_path):
    first_load = land_extract(
        make_retail_extract(spark, "2022-05-01", "2023-05-01", "2023-06-01", "junk"),
        str(tmp_path / "sales"),
    )
    assert (first_load.rows_read, first_load.rows_kept, first_load.rows_removed) == (
        4,
        3,
        1,
    )
    second_load = land_extract(
        make_retail_extract(spark, "2023-07-01"), str(tmp_path / "sales")
    )
    assert [
        ts.month for ts in collect_column(second_load.stored.read(), "invoice_date")
    ] == [5, 7]


@pytest.mark.parametrize(
    ("good", "rows"),
    [(['{"products": [{"_id": "1"}, {"_id": "1"}, {}]}', "{}"], 2), ([], 0)],
)
def test_malformed_pages_are_skipped_and_counted(spark, tmp_path, good, rows):
    # Synthetic payloads, deliberately malformed.
    feed_df = make_parsed_pages(spark, None, '{"products": [', "<html>", *good)
    result = land_feed(
        feed_df, catalog_products, lambda df: write_json_lines(df, tmp_path / "catalog")
    )
    assert (result.stored.row_count, result.bodies, result.unreadable) == (
        rows,
        3 + len(good),
        3,
    )


def test_json_output_includes_null_fields(spark, tmp_path):
    write_json_lines(
        catalog_products(make_parsed_pages(spark, '{"products": [{}]}')), tmp_path
    )
    [record] = [
        json.loads(line)
        for path in tmp_path.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert (record["product_id"], record["brands"], record["eco_score_grade"]) == (
        "new-0-1",
        "",
        None,
    )


def test_duplicate_key_or_type_mismatch_does_not_drop_page(spark):
    body = '{"products": [{"id": 1, "id": 2, "variants": [{"grams": {"kg": 1}, "price": "1.50"}]}]}'
    [variant] = records(shop_variants(make_parsed_pages(spark, body)))
    assert (variant["product_id"], variant["weight_g"], variant["price_gbp"]) == (
        2,
        None,
        1.5,
    )


def test_long_text_is_not_truncated(spark):
    text = "aqua, " * 500_000
    body = json.dumps({"products": [{"ingredients_text": text}]})
    assert collect_column(
        catalog_products(make_parsed_pages(spark, body)), "ingredients_text"
    ) == [text]


def test_only_new_and_refetched_weather_months_are_written(spark, tmp_path):
    initial_responses = [
        (1, "York", ["2024-01-01", "2024-01-02"]),
        (2, "York", ["2024-02-01"]),
    ]
    weather.land_weather(make_weather_feeds(spark, *initial_responses), str(tmp_path))
    files_before = list_data_files(tmp_path)

    stored = weather.land_weather(
        make_weather_feeds(spark, *initial_responses, (3, "YORK", ["2024-01-09"])),
        str(tmp_path),
    )
    assert [
        day.isoformat() for day in collect_column(stored.read(), "weather_date")
    ] == ["2024-01-09", "2024-02-01"]
    files_after = list_data_files(tmp_path)
    assert [
        name.startswith("month=2024-02/place=york")
        for name in files_before & files_after
    ] == [True]

    assert (
        weather.land_weather(
            make_weather_feeds(spark, *initial_responses), str(tmp_path)
        ).row_count
        == 0
    )
    assert list_data_files(tmp_path) == files_after


def test_interrupted_incremental_weather_load_matches_full_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feeds_df = read_table(spark, awkward_dir, "weather_feeds")
    weather.land_weather(feeds_df.filter("response_id > 12"), str(tmp_path))

    def write_partial_then_fail(df, *args, **kwargs):
        write_json_lines(df.limit(3), *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(weather, "write_json_lines", write_partial_then_fail)
        weather.land_weather(feeds_df, str(tmp_path))
    landed_df = weather.land_weather(
        feeds_df.filter("response_id <= 12"), str(tmp_path)
    ).read()
    assert_same_rows(
        records(landed_df.drop("place", "month")),
        get_expected_rows("ingest_weather", awkward_dir),
    )


def test_weather_write_and_read_use_fewer_tasks_than_files(spark, tmp_path):
    daily = {
        "time": ["2024-01-31", "2024-02-01"],
        "temperature_2m_max": [float("inf"), 0.1],
        "weathercode": [2**62],
    }
    places = ["", 'a/"b"\n', "é=%41+", *(f"Town {i}" for i in range(197))]
    feeds_df = make_df(
        spark,
        "weather_feeds",
        [(i, place, daily, "2024-03-01") for i, place in enumerate(places)],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}), measured(
        spark, tmp_path
    ) as metrics:
        stored = weather.land_weather(feeds_df, str(tmp_path / "wet + dry"))
        landed_rows = sorted(stored.read().collect())
    assert metrics.tasks < len(list_data_files(tmp_path / "wet + dry")) == 400
    assert [row[:-2] for row in landed_rows] == sorted(
        weather.build_daily_weather(feeds_df).collect()
    )
    assert landed_rows == sorted(
        spark.read.json(stored.path, stored.schema)
        .select(*stored.schema.names)
        .collect()
    )


def test_restart_preserves_completed_weather_files(spark, tmp_path, monkeypatch):
    feeds_df = make_weather_feeds(spark, (1, "York", ["2024-01-01", "2024-02-01"]))

    def write_january_then_fail(df, *args, **kwargs):
        write_json_lines(df.filter("month = '2024-01'"), *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(weather, "write_json_lines", write_january_then_fail)
        weather.land_weather(feeds_df, str(tmp_path))
    [january_file] = list_data_files(tmp_path)
    assert collect_column(
        weather.land_weather(feeds_df, str(tmp_path)).read(), "month"
    ) == ["2024-01", "2024-02"]
    assert january_file in list_data_files(tmp_path)


def test_tiny_partitions_overwrite_default_writer_output_with_null_and_escaped_keys(
    spark, tmp_path
):
    keys = [None, "a b+c%41/=é", *map(str, range(260))]
    old_df = make_df(spark, "key string, no int", [(key, 0) for key in keys[:4]])
    new_df = make_df(spark, "key string, no int", [(key, 1) for key in keys])
    write_json_lines(old_df, tmp_path, ["key"])
    stored = write_json_lines(
        new_df, tmp_path, ["key"], tiny_partitions=True, keep_other_partitions=True
    )
    assert stored.row_count == len(keys)
    assert_same_rows(records(stored.read()), records(new_df))
