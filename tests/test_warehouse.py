"""Tests for the persisted star schema and the incrementally loaded tables."""

import itertools
from contextlib import contextmanager
from datetime import date

import pytest

from shelfmark.plans.star_schema import star_schema_build
from shelfmark.sources import incremental, keyed_table
from shelfmark.sources.sinks import write_parquet
from shelfmark.sources.tables import read_table
from shelfmark.warehouse.history import CustomerHistory
from shelfmark.warehouse.mart import DailySalesMart
from shelfmark.warehouse.queries import (
    daily_sales_mart,
    dim_customer_history,
    fact_transaction_upsert,
)
from shelfmark.warehouse.star import FACT_DATE_COLUMNS, KEY_COLUMNS, Star
from shelfmark.warehouse.upsert import SalesLedger
from tests.support import (
    assert_same_rows,
    collect_column,
    list_data_files,
    get_expected_rows,
    make_df,
    records,
)


def make_retail_extract(spark, *lines):
    defaults = {"invoice_no": "1", "stock_code": "A", "description": "", "price": 2}
    rows = [
        defaults
        | {
            "row_id": row_id,
            "ingested_at": f"2024-06-{row_id:02}",
            "invoice_date": invoice_date,
            "quantity": quantity,
        }
        for row_id, invoice_date, quantity in lines
    ]
    return make_df(spark, "retail_extract", rows)


def make_address_changes(spark, *changes):
    rows = [
        {
            "record_id": record_id,
            "customer_id": "c",
            "updated_at": updated_at,
            "postcode_area": area,
        }
        for record_id, updated_at, area in changes
    ]
    return make_df(spark, "crm_customers", rows)


def test_star_schema_writes_all_tables_and_rerun_overwrites_them(
    spark, awkward_dir, tmp_path
):
    first_result = records(star_schema_build(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        records(
            star_schema_build(
                spark, awkward_dir, str(tmp_path), run_date=date(2025, 1, 1)
            )
        ),
        first_result,
    )
    tables = {
        name: spark.read.parquet(str(tmp_path / "warehouse" / name))
        for name in KEY_COLUMNS
    }
    assert set(collect_column(tables["dim_product"], "valid_from")) == {
        date(2025, 1, 1)
    }
    assert (
        tables["dim_product"]
        .filter("NOT (gtin <=> if(source_system = 'catalog', product_id, NULL))")
        .isEmpty()
    )
    for fact in FACT_DATE_COLUMNS:
        assert all(
            name.startswith("month=")
            for name in list_data_files(tmp_path / "warehouse" / fact)
        )
        for dimension in ("dim_product", "dim_customer", "dim_channel", "dim_calendar"):
            key = KEY_COLUMNS[dimension]
            if key in tables[fact].columns:
                assert set(collect_column(tables[fact], key)) - {"UNKNOWN"} <= set(
                    collect_column(tables[dimension], key)
                )


def test_late_arriving_record_splits_existing_validity_period(spark, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))
    history.merge(
        make_address_changes(spark, (1, "2024-01-01", "LS6"), (2, "2024-03-01", "LS6"))
    )
    assert collect_column(history.read(), "valid_to") == [date(9999, 12, 31)]
    history.merge(make_address_changes(spark, (3, "2024-02-01", "L1")))
    periods_df = (
        history.read()
        .orderBy("version_no")
        .selectExpr("geo_region", "month(valid_from)", "month(valid_to)")
    )
    assert periods_df.collect() == [
        ("Yorkshire", 1, 2),
        ("North West", 2, 3),
        ("Yorkshire", 3, 12),
    ]


def test_history_merge_handles_overlapping_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    crm_df = read_table(spark, awkward_dir, "crm_customers")
    history = CustomerHistory(spark, str(tmp_path))
    for condition in ("record_id > 300", "false", "record_id < 200", "record_id > 100"):
        history.merge(crm_df.filter(condition))
    assert_same_rows(
        records(history.read()), get_expected_rows("dim_customer_history", awkward_dir)
    )


def test_correction_rewrites_only_affected_partitions_and_deletes_survive_replay(
    spark, empty_dir, tmp_path
):
    ledger = SalesLedger(spark, str(tmp_path), Star(spark, empty_dir).dim_customer())
    initial_df = make_retail_extract(
        spark, (1, "2024-01-05", 1), (2, "2024-02-05", 2), (3, "2024-03-05", 3)
    )
    ledger.apply(initial_df)
    files_before = list_data_files(tmp_path / "table")
    ledger.apply(
        make_retail_extract(
            spark,
            (4, "2024-02-05", 20),
            (5, "2024-03-05", 0),
            (6, "2024-01-05", 99_999),
        )
    )
    assert collect_column(ledger.read(), "quantity") == [1, 20]
    rewritten_partitions = sorted(
        name.split("/")[0]
        for name in list_data_files(tmp_path / "table") - files_before
    )
    assert rewritten_partitions == ["invoice_month=2024-02", "invoice_month=2024-03"]
    ledger.apply(initial_df)
    assert collect_column(ledger.read(), "quantity") == [1, 20]


@contextmanager
def stopping_in_write(monkeypatch, number):
    """Simulate a partial write: table write `number` (1-based) writes one row, then raises InterruptedError."""
    write_counter = itertools.count(1)

    def failing_write(df, path, *args, **kwargs):
        if next(write_counter) != number:
            return write_parquet(df, path, *args, **kwargs)
        write_parquet(df.limit(1), path, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "write_parquet", failing_write)
        patch.setattr(keyed_table, "write_parquet", failing_write)
        yield


@pytest.mark.parametrize(
    ("job", "write"),
    [(dim_customer_history, 2), (fact_transaction_upsert, 2), (daily_sales_mart, 4)],
)
def test_job_recovers_from_interrupted_write_without_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch, job, write
):
    with stopping_in_write(monkeypatch, write):
        job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        records(job(spark, awkward_dir, str(tmp_path), loads=1)),
        get_expected_rows(job.__name__, awkward_dir),
    )


def test_read_after_interrupted_write_returns_last_committed_load_without_writing(
    spark, empty_dir, tmp_path, monkeypatch
):
    def open_ledger():
        return SalesLedger(spark, str(tmp_path), Star(spark, empty_dir).dim_customer())

    open_ledger().apply(
        make_retail_extract(spark, (1, "2024-01-05", 1), (2, "2024-01-06", 2))
    )
    with stopping_in_write(monkeypatch, 1):
        open_ledger().apply(make_retail_extract(spark, (3, "2024-01-05", 30)))
    files_before = list_data_files(tmp_path)
    assert collect_column(open_ledger().read(), "quantity") == [1, 2]
    assert list_data_files(tmp_path) == files_before


def test_mart_drops_day_when_its_last_line_is_deleted(spark, empty_dir, tmp_path):
    builder = Star(spark, empty_dir)
    mart = DailySalesMart(
        spark,
        str(tmp_path / "mart"),
        SalesLedger(spark, str(tmp_path / "ledger"), builder.dim_customer()),
    )
    lines = [
        (1, "2024-01-05", 1),
        (2, "2024-02-05", 2),
        (3, "2024-01-05", 0),
        (4, "2024-02-05", 5),
    ]
    for num_lines, expected in (
        (2, [(1, 1, "eBay UK"), (2, 2, "eBay UK")]),
        (4, [(2, 5, "eBay UK")]),
    ):
        mart.catch_up(make_retail_extract(spark, *lines[:num_lines]))
        daily_df = mart.read(
            builder.dim_product(), builder.dim_channel(), builder.dim_calendar()
        ).orderBy("sale_date")
        assert (
            daily_df.selectExpr(
                "month(sale_date)", "units_sold", "channel_name"
            ).collect()
            == expected
        )


def test_loads_resume_from_high_water_mark(spark):
    loads = incremental.split_pending_loads(
        spark.range(1, 11), "id", progress="4", loads=2
    )
    assert [(collect_column(load_df, "id"), end) for load_df, end in loads] == [
        ([4, 5, 6, 7], "7"),
        ([8, 9, 10], "10"),
    ]
