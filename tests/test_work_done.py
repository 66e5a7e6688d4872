"""Tests that jobs limit scans of the largest table and that incremental work scales with the load size."""

import pyarrow.parquet as pq
import pytest

from shelfmark import catalog
from shelfmark.features.demand import compute_weekly_totals_with_category
from shelfmark.operators import joins
from shelfmark.sources.inputs import standardize_sales
from shelfmark.sources.workspace import materialize
from shelfmark.streaming import sales, stock
from shelfmark.streaming.runner import read_inbox_stream
from shelfmark.warehouse.history import CustomerHistory
from shelfmark.warehouse.star import Star
from shelfmark.warehouse.upsert import SalesLedger
from tests.event_log import measured
from tests.support import make_df, session_settings

STORED_ROWS = 20_000
TIMESTAMP_FROM_ID_SQL = "TIMESTAMP_NTZ '2022-01-01' + make_dt_interval(int(id % 600))"


def generated(spark, table_name, **column_exprs):
    """Generate STORED_ROWS rows of an input table from SQL expressions, leaving unspecified columns null."""
    fields = make_df(spark, table_name, []).dtypes
    columns = [
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in fields
    ]
    return spark.range(STORED_ROWS).selectExpr(*columns)


@pytest.mark.parametrize(
    ("job", "table", "most_scans"),
    [
        ("weekly_refresh", "invoice_lines", 10),
        ("customer_rfm", "invoice_lines", 2),
        ("inventory_features", "invoice_lines", 1),
        ("group_demand_trends", "invoice_lines", 1),
        ("fact_transaction_upsert", "retail_extract", 4),
        ("channel_sales_mart", "retail_extract", 2),
    ],
)
def test_largest_table_scan_count_is_bounded(
    spark, tiny_dir, tmp_path, job, table, most_scans
):
    with measured(spark, tmp_path) as metrics:
        catalog.discover_jobs()[job](spark, tiny_dir).toArrow()
    row_count = pq.read_metadata(f"{tiny_dir}/{table}.parquet").num_rows
    assert 1 <= metrics.rows_read(f"{table}.parquet") / row_count <= most_scans


def test_small_merge_writes_only_affected_customers(spark, tmp_path):
    crm_df = generated(
        spark,
        "crm_customers",
        record_id="id",
        customer_id="id",
        updated_at=TIMESTAMP_FROM_ID_SQL,
    )
    history = CustomerHistory(spark, str(tmp_path / "history"))
    history.merge(crm_df)
    with measured(spark, tmp_path) as metrics:
        history.merge(crm_df.where("record_id % 200 = 0").fillna({"gender": "F"}))
    assert metrics.written == 100 and metrics.shuffled < STORED_ROWS / 20
    assert dict(history.read().groupBy("gender").count().collect()) == {
        "F": 100,
        None: STORED_ROWS - 100,
    }


def test_correction_writes_affected_partition_once(spark, empty_dir, tmp_path):
    constant_exprs = {
        "stock_code": "'A'",
        "description": "''",
        "quantity": "1",
        "price": "2",
    }
    per_row_exprs = {
        "row_id": "id",
        "invoice_no": "id",
        "invoice_date": TIMESTAMP_FROM_ID_SQL,
        "ingested_at": TIMESTAMP_FROM_ID_SQL,
    }
    lines_df = generated(spark, "retail_extract", **constant_exprs, **per_row_exprs)
    ledger = SalesLedger(
        spark, str(tmp_path / "ledger"), Star(spark, empty_dir).dim_customer()
    )
    ledger.apply(lines_df)
    with measured(spark, tmp_path) as metrics:
        assert ledger.apply(lines_df.where("row_id = 1")) == ["2022-01"]
    assert metrics.written == ledger.entries(["2022-01"]).count() < STORED_ROWS / 15


@pytest.mark.parametrize(
    "job",
    [
        sales.maintain_weekly_sales,
        sales.maintain_customer_activity,
        stock.maintain_stock_alerts,
    ],
)
def test_single_row_batch_writes_and_shuffles_few_rows_without_python_udfs(
    spark, tmp_path, job
):
    table_name = (
        "stock_snapshots" if job is stock.maintain_stock_alerts else "invoice_lines"
    )
    key_exprs = dict.fromkeys(
        [
            "invoice_no",
            "stock_code",
            "customer_id",
            "snapshot_id",
            "product_id",
            "warehouse_id",
        ],
        "id",
    )
    timestamp_exprs = dict.fromkeys(
        ["invoice_date", "snapshot_date", "ingested_at"], TIMESTAMP_FROM_ID_SQL
    )
    input_df = generated(
        spark,
        table_name,
        line_no="1",
        quantity="1",
        stock_on_hand="1",
        **key_exprs,
        **timestamp_exprs,
    )

    def write_batch(condition):
        input_df.where(f"{input_df.columns[0]} {condition}").write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        return read_inbox_stream(spark, tmp_path / "inbox", table_name), str(
            tmp_path / "out"
        )

    job(*write_batch("<> 7"))
    stream_args = write_batch("= 7")
    with measured(spark, tmp_path) as metrics:
        result_df = job(*stream_args)
    assert (
        0 < metrics.written <= 3
        and metrics.shuffled < 50
        and result_df.count() == STORED_ROWS
    )
    assert not any(
        keyword in operator
        for operator in metrics.operators
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.fixture
def large_batch(spark, tmp_path, monkeypatch):
    """Return a function that writes invoice lines as one batch, with broadcast joins and AQE coalescing disabled."""

    def write_batch(lines_df):
        lines_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return read_inbox_stream(spark, tmp_path / "inbox", "invoice_lines"), str(
            tmp_path / "out"
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_scale_conf):
        yield write_batch


def test_large_batch_shuffles_each_line_once_to_count_orders(
    spark, tmp_path, large_batch
):
    key_exprs = {
        "invoice_no": "id DIV 20",
        "line_no": "id % 20",
        "customer_id": "id DIV 200",
    }
    lines_df = generated(
        spark,
        "invoice_lines",
        invoice_date="'2024-08-06'",
        net_revenue_gbp="1",
        **key_exprs,
    )
    sales.maintain_customer_activity(*large_batch(lines_df.where("line_no = 0")))
    stream_args = large_batch(lines_df)
    with measured(spark, tmp_path) as metrics:
        result_df = sales.maintain_customer_activity(*stream_args)
    assert metrics.shuffled < 1.4 * STORED_ROWS
    assert result_df.groupBy("order_count", "lifetime_value_gbp").count().collect() == [
        (10, 200, 100)
    ]
    assert len(list(tmp_path.glob("out/streams/*/lines/*/part-*"))) == 2
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_hot_key_duplicates_are_dropped_before_shuffle(
    spark, tmp_path, large_batch, monkeypatch
):
    monkeypatch.setattr(sales, "ROWS_PER_SLICE", STORED_ROWS // 10)
    stream_args = large_batch(
        generated(
            spark,
            "invoice_lines",
            invoice_no="1",
            line_no="1",
            customer_id="1",
            invoice_date="'2024-08-06'",
        )
    )
    with measured(spark, tmp_path) as metrics:
        result_df = sales.maintain_customer_activity(*stream_args)
    assert metrics.shuffled < 100 and result_df.first().order_count == 1


def test_skewed_invoice_is_distributed_across_tasks(
    spark, tmp_path, large_batch, monkeypatch
):
    monkeypatch.setattr(sales, "ROWS_PER_TASK", STORED_ROWS // 10)
    key_exprs = {"invoice_no": "1", "line_no": "id", "customer_id": "1"}
    lines_df = generated(
        spark, "invoice_lines", invoice_date="'2024-08-06'", **key_exprs
    )
    assert (
        sales.maintain_customer_activity(*large_batch(lines_df)).first().order_count
        == 1
    )
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/streams/*/lines/*/part-*")
    ]
    assert sum(rows_per_task) == STORED_ROWS and max(rows_per_task) < STORED_ROWS / 3


def test_weekly_sales_merge_shuffles_new_and_existing_rows_once(
    spark, tmp_path, large_batch
):
    key_exprs = {
        "invoice_no": "lpad(id, 5, '0')",
        "line_no": "1",
        "stock_code": f"id % {STORED_ROWS // 2}",
    }
    lines_df = generated(
        spark, "invoice_lines", invoice_date="'2024-08-06'", quantity="3", **key_exprs
    )
    sales.maintain_weekly_sales(
        *large_batch(lines_df.where(f"invoice_no < {STORED_ROWS // 2}"))
    )
    stream_args = large_batch(
        lines_df.where(f"invoice_no >= {STORED_ROWS // 2} AND int(stock_code) % 2 = 0")
    )
    with measured(spark, tmp_path) as metrics:
        result_df = sales.maintain_weekly_sales(*stream_args)
    existing_count = STORED_ROWS // 2
    new_count = STORED_ROWS // 4
    assert (
        metrics.shuffled < 1.05 * (existing_count + 2 * new_count)
        and metrics.written == 2 * new_count
    )
    assert dict(result_df.groupBy("units_sold").count().collect()) == {
        6: new_count,
        3: existing_count - new_count,
    }


def test_weekly_sales_does_not_shuffle_full_timestamps(spark, tmp_path, large_batch):
    def measure_shuffle_bytes(day, seconds):
        sold_at_expr = f"TIMESTAMP_NTZ '{day}' + make_dt_interval(0, 0, 0, {seconds})"
        timestamp_exprs = {
            "invoice_date": sold_at_expr,
            "ingested_at": f"{sold_at_expr} + INTERVAL 1 HOUR",
        }
        key_exprs = {
            "invoice_no": f"concat('{day}', id DIV 20)",
            "line_no": "id % 20",
            "stock_code": "'A'",
        }
        stream_args = large_batch(
            generated(
                spark, "invoice_lines", quantity="1", **key_exprs, **timestamp_exprs
            )
        )
        (tmp_path / day).mkdir()
        with measured(spark, tmp_path / day) as metrics:
            sales.maintain_weekly_sales(*stream_args)
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(
        "2024-08-06", seconds="id * 3.141593"
    ) < 1.15 * measure_shuffle_bytes("2024-07-06", seconds="0")


def test_aggregating_weekly_totals_shuffles_one_row_per_sku(spark, tmp_path):
    lines_df = generated(
        spark,
        "invoice_lines",
        stock_code="id % 101",
        invoice_date=TIMESTAMP_FROM_ID_SQL,
        quantity="1",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weekly_df = materialize(
            compute_weekly_totals_with_category(standardize_sales(lines_df))
        )
    with measured(spark, tmp_path) as metrics:
        units_by_sku = dict(weekly_df.groupBy("stock_code").sum("units_sold").collect())
    assert (
        metrics.shuffled == len(units_by_sku) == 101
        and sum(units_by_sku.values()) == STORED_ROWS
    )
