"""Stock alerts derived from a stream of warehouse inventory snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from shelfmark.functions.columns import case_when
from shelfmark.operators.grouping import last_per_key
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.workspace import materialize
from shelfmark.streaming.runner import catch_up
from shelfmark.warehouse.facts import is_overstock

_POSITION_KEY = ["product_id", "warehouse_id"]
_SNAPSHOT_KEY = [*_POSITION_KEY, "snapshot_date"]
_SNAPSHOT_ORDER_COLUMNS = ["ingested_at", "snapshot_id"]


def get_latest_positions(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest stock position and alert per product and warehouse, given one snapshot per day."""
    latest_first_window = Window.partitionBy(*_POSITION_KEY).orderBy(
        desc("snapshot_date")
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stock = col("stock_on_hand")
    reorder_point = col("reorder_point")
    alert_rules = [
        (stock <= 0, "stockout"),
        (stock < reorder_point, "reorder"),
        (is_overstock(stock, reorder_point), "overstock"),
    ]
    return (
        snapshots_df.withColumn("age", row_number().over(latest_first_window))
        .withColumn("out_since", F.max(stock).over(latest_first_window) <= 0)
        .withColumn(
            "stockout_since",
            F.min(when(col("out_since"), col("snapshot_date"))).over(unbounded_window),
        )
        .filter("age = 1")
        .select(
            *_SNAPSHOT_KEY,
            stock,
            reorder_point,
            case_when(alert_rules, "ok").alias("alert"),
            "stockout_since",
        )
    )


def maintain_stock_alerts(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Update the stored stock positions and alerts from a stream of snapshots.

    The latest snapshot for each day is also stored, because a late correction can change a stockout's
    start date. Positions are recomputed only for the products and warehouses in each batch.
    """
    spark = snapshots.sparkSession
    path = f"{output_dir}/streams/stock_alerts"
    valid_df = snapshots.dropna(subset=["product_id", "stock_on_hand"]).select(
        *_SNAPSHOT_KEY, "stock_on_hand", "reorder_point", *_SNAPSHOT_ORDER_COLUMNS
    )
    snapshots_table = KeyedTable(
        spark, f"{path}/counts", valid_df.schema, _SNAPSHOT_KEY, _SNAPSHOT_ORDER_COLUMNS
    )
    alerts_table = KeyedTable(
        spark, f"{path}/table", get_latest_positions(valid_df).schema, _POSITION_KEY
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(
            last_per_key(batch_df, _SNAPSHOT_KEY, _SNAPSHOT_ORDER_COLUMNS)
        )
        snapshots_table.upsert(changes_df, batch_id)
        alerts_table.upsert(
            get_latest_positions(
                snapshots_table.read(only=changes_df.select(*_POSITION_KEY))
            ),
            batch_id,
        )

    catch_up(
        spark,
        valid_df.writeStream.foreachBatch(apply_batch).option(
            "checkpointLocation", f"{path}/checkpoint"
        ),
    )
    return alerts_table.read()
