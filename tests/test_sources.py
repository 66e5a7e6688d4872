"""Tests for readers, sinks and the shared checkpoint directory."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmark.sources import files, sinks, workspace
from shelfmark.sources.inputs import standardize_columns, standardize_sales
from shelfmark.sources.tables import read_with_inferred_schema
from tests.support import collect_column, make_df, records


def test_columns_are_renamed_only_when_standard_name_is_missing(spark):
    schema = "sku_id string, category string, category_l1 string, invoice_date string, score double"
    df = standardize_columns(
        make_df(spark, schema, [("A", "raw", "tidy", "2024-01-02", float("nan"))])
    )
    assert records(df) == [
        {
            "stock_code": "A",
            "category": "raw",
            "category_l1": "tidy",
            "invoice_date": datetime(2024, 1, 2),
            "score": None,
        }
    ]


def test_missing_revenue_defaults_to_quantity_times_price(spark):
    schema = "stock_code string, invoice_date date, quantity int, unit_price_gbp double"
    [line] = records(
        standardize_sales(make_df(spark, schema, [("A", "2024-01-02", 3, 1.1)]))
    )
    assert (line["net_revenue_gbp"], line["is_return"], line["channel"]) == (
        Decimal("3.30"),
        False,
        None,
    )


@pytest.mark.parametrize("write", [sinks.write_parquet, sinks.write_json_lines])
def test_sinks_support_full_and_dynamic_partition_overwrite(spark, tmp_path, write):
    schema = "part int, text string, at timestamp_ntz"
    first_df = make_df(
        spark, schema, [(1, "", "2024-03-31 01:30:00.123456"), (2, None, None)]
    )
    result = write(first_df, tmp_path / "table", ["part"])
    assert (result.row_count, records(result.read().orderBy("part"))) == (
        2,
        records(first_df),
    )

    second_df = make_df(spark, schema, [(2, "new", None)])
    assert collect_column(
        write(
            second_df, tmp_path / "table", ["part"], keep_other_partitions=True
        ).read(),
        "text",
    ) == ["", "new"]
    assert collect_column(
        write(second_df, tmp_path / "table", ["part"]).read(), "text"
    ) == ["new"]


def test_missing_or_truncated_json_document_returns_none(spark, tmp_path):
    path = tmp_path / "deep" / "note.json"
    assert files.read_json_document(spark, path) is None
    files.write_document(spark, path, {"é": [1]})
    assert files.read_json_document(spark, path) == {"é": [1]}
    (tmp_path / "cut.json").write_text('{"a": ')
    assert files.read_json_document(spark, tmp_path / "cut.json") is None


def test_missing_or_corrupt_table_returns_none(spark, tmp_path):
    # Write plain text to simulate a corrupt Parquet file.
    (tmp_path / "sku_costs.parquet").write_text("corrupt")
    assert read_with_inferred_schema(spark, str(tmp_path), "sku_costs") is None
    assert read_with_inferred_schema(spark, str(tmp_path), "run_logs") is None


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )
    assert Path(workspace.resolve_output_dir(spark, None)).parent == checkpoint_dir


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
