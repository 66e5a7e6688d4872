"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.operators import joins
from shelfmark.sources import keyed_table
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.streaming import extract, sales, stock
from shelfmark.streaming.runner import read_inbox_stream
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_expected_rows,
    make_df,
    records,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one Parquet file to the inbox and returns the stream and output directory."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_batch(table_name, rows):
        pq.write_table(
            make_arrow_table(table_name, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        return read_inbox_stream(spark, inbox, table_name, files_per_batch=1), str(
            tmp_path / "out"
        )

    return write_batch


def make_invoice_line(
    invoice_no, line_no, invoice_date, quantity, revenue, **overrides
):
    defaults = {"stock_code": "A", "customer_id": "c", "ingested_at": "2024-08-07"}
    sale_fields = {
        "invoice_date": invoice_date,
        "quantity": quantity,
        "net_revenue_gbp": revenue,
    }
    return (
        defaults
        | sale_fields
        | {"invoice_no": invoice_no, "line_no": line_no}
        | overrides
    )


def count(snapshot_id, day, stock_on_hand):
    defaults = {
        "product_id": "A",
        "warehouse_id": "W",
        "reorder_point": 5,
        "ingested_at": "2024-09-01",
    }
    return defaults | {
        "snapshot_id": snapshot_id,
        "snapshot_date": date(2024, 8, day),
        "stock_on_hand": stock_on_hand,
    }


def test_weekly_sales_deduplicates_lines_and_recovers_from_failure(
    deliver, monkeypatch
):
    sale_line = make_invoice_line("1", 1, "2024-08-06", 3, 30)
    return_line = make_invoice_line("1", 2, "2024-08-06", -1, None)
    sales.maintain_weekly_sales(*deliver("invoice_lines", [sale_line, sale_line]))

    def raise_interrupted(*_args):
        raise InterruptedError

    stream_args = deliver(
        "invoice_lines",
        [sale_line, return_line, make_invoice_line("2", 1, "2022-01-05", 2, 5)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(keyed_table.files, "write_document", raise_interrupted)
        sales.maintain_weekly_sales(*stream_args)
    assert sorted(
        tuple(row) for row in sales.maintain_weekly_sales(*stream_args).collect()
    ) == [
        ("A", date(2022, 1, 3), 1, 2, 0, 5, 1),
        ("A", date(2024, 8, 5), 2, 3, 1, 30, 0),
    ]


def test_invoice_split_across_batches_counts_as_one_order(deliver):
    return_line = make_invoice_line("1", 1, "2024-08-06", -1, -10, is_return=True)
    [before] = records(
        sales.maintain_customer_activity(*deliver("invoice_lines", [return_line]))
    )
    assert (
        before["order_count"],
        before["last_purchase_at"],
        before["bought_recently"],
    ) == (0, None, False)

    deliver(
        "invoice_lines", [make_invoice_line("1", 2, "2024-03-05", 1, 30), return_line]
    )
    [after] = records(
        sales.maintain_customer_activity(
            *deliver("invoice_lines", [make_invoice_line("1", 3, "2024-03-01", 1, 30)])
        )
    )
    assert (
        after["order_count"],
        after["lifetime_value_gbp"],
        after["loyalty_tier"],
    ) == (1, 50, "Silver")
    assert (
        after["first_purchase_at"].day,
        after["last_purchase_at"].day,
        after["bought_recently"],
    ) == (1, 5, True)


@pytest.mark.parametrize(
    ("few_keys", "is_flooded"),
    [(joins.MAX_BROADCAST_ROWS, False), (0, False), (0, True)],
)
def test_null_keys_duplicate_keys_and_empty_batches_are_consistent_across_query_plans(
    deliver, monkeypatch, few_keys, is_flooded
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", few_keys)
    monkeypatch.setattr(sales, "has_hot_key", lambda *_args: is_flooded)
    null_key_lines = [
        make_invoice_line("1", None, "2024-08-06", 1, 1),
        make_invoice_line(None, 1, "2024-08-06", 1, 10),
    ]
    august_line, july_line = (
        make_invoice_line("1", 5_000, day, 1, 100)
        for day in ("2024-08-06", "2024-07-06")
    )
    for rows in (
        [*null_key_lines * 2, august_line],
        [make_invoice_line("2", 1, None, 1, 1_000)],
        [*null_key_lines, july_line],
        [july_line],
    ):
        stream_args = deliver("invoice_lines", rows)
    [customer] = records(sales.maintain_customer_activity(*stream_args))
    assert (
        customer["order_count"],
        customer["lifetime_value_gbp"],
        customer["first_purchase_at"].month,
    ) == (3, 122, 8)


def test_weekly_sales_merge_handles_null_amounts_null_keys_and_empty_batches(
    deliver, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    null_revenue_line = make_invoice_line(
        "1", 1, "2024-08-06", 3, None, ingested_at=None
    )
    null_key_line = make_invoice_line("1", None, "2024-08-05", -1, -2)
    invalid_lines = [
        make_invoice_line("2", 1, "2024-08-06", 1, 1, stock_code=None),
        make_invoice_line("2", 2, "2024-08-06", None, 1),
    ]
    empty_sku_line = make_invoice_line("3", 1, "2024-08-06", 0, None, stock_code="")
    for rows in (
        [null_revenue_line, null_key_line, null_key_line],
        invalid_lines,
        [null_revenue_line, null_key_line, empty_sku_line],
    ):
        stream_args = deliver("invoice_lines", rows)
    assert sorted(
        tuple(row) for row in sales.maintain_weekly_sales(*stream_args).collect()
    ) == [
        ("", date(2024, 8, 5), 1, 0, 0, 0, 0),
        ("A", date(2024, 8, 5), 3, 3, 2, -4, 2),
    ]


def test_line_is_late_only_when_ingested_over_24_hours_after_event_time(deliver):
    ingestion_times = ["2024-08-12 23:59:59", "2024-08-12 23:59:59.000001", None]
    rows = [
        make_invoice_line("1", line_no, "2024-08-11 23:59:59", 1, 1, ingested_at=time)
        for line_no, time in enumerate(ingestion_times)
    ]
    [week] = records(sales.maintain_weekly_sales(*deliver("invoice_lines", rows)))
    assert (week["week_start"], week["line_count"], week["late_lines"]) == (
        date(2024, 8, 5),
        3,
        1,
    )


def test_late_snapshots_update_stockout_start_but_not_current_position(deliver):
    def process_snapshots(*snapshots):
        row = stock.maintain_stock_alerts(
            *deliver("stock_snapshots", snapshots)
        ).first()
        return (
            row.snapshot_date.day,
            row.alert,
            row.stockout_since and row.stockout_since.day,
        )

    assert process_snapshots(count(1, 1, 0), count(2, 5, 0)) == (5, "stockout", 1)
    assert process_snapshots(count(7, 3, 9)) == (5, "stockout", 5)
    assert process_snapshots(count(6, 3, 0)) == (5, "stockout", 5)
    assert process_snapshots(count(8, 5, 16)) == (5, "overstock", None)


def test_extract_is_split_into_clean_and_quarantined_rows_without_duplicates(
    deliver, awkward_dir
):
    rows = awkward.generate_all_tables(seed=1)["retail_extract"]
    extract.validate_extract(*deliver("retail_extract", rows[150:]))
    stream_args = deliver("retail_extract", rows[:150])
    extract.validate_extract(*stream_args)
    validated = extract.validate_extract(*stream_args)

    expected_clean = get_expected_rows("ingest_retail_extract", awkward_dir)
    assert_same_rows(records(validated.clean), expected_clean)
    clean_row_ids = {row["row_id"] for row in expected_clean}
    expected_quarantine = make_arrow_table(
        "retail_extract", [row for row in rows if row["row_id"] not in clean_row_ids]
    )
    assert_same_rows(
        records(validated.quarantine.drop("outcome")), expected_quarantine.to_pylist()
    )
    assert sum(row["row_count"] for row in records(validated.outcomes())) == len(rows)


def test_keyed_table_upserts_are_correct_across_snapshots_and_replays(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(
        spark,
        str(tmp_path),
        make_df(spark, schema, []).schema,
        ["key"],
        batches_per_snapshot=3,
    )
    assert table.read().isEmpty()
    expected = {}
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6, 6, 7):
        changes = {batch_id % 2: batch_id, 10 + batch_id: batch_id}
        table.upsert(make_df(spark, schema, changes.items()), batch_id)
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert len([path for path in tmp_path.iterdir() if path.is_dir()]) == 4
