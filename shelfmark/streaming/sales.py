"""Streaming aggregations over invoice lines: weekly demand per SKU and activity per customer.

New and redelivered lines can arrive arbitrarily late, which rules out a watermark, so the streaming query
is stateless. Instead, processed line keys are stored partitioned by invoice month, and each batch is
deduplicated against only the months it contains. Its new lines are then merged into the stored totals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when
from pyspark.sql.types import StructType

from shelfmark import settings
from shelfmark.functions.columns import is_true
from shelfmark.functions.dates import day_of, month_label, week_start
from shelfmark.functions.numbers import round_money, total
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.joins import ROWS_PER_TASK, has_hot_key, filter_by_keys
from shelfmark.operators.ordering import ROWS_PER_SLICE
from shelfmark.rules.crm import bought_recently, loyalty_tier
from shelfmark.sources import files
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.tables import read_parquet_folders
from shelfmark.sources.workspace import materialize
from shelfmark.streaming.runner import catch_up

ALLOWED_LATENESS_HOURS = 24

_LINE_KEY = ("invoice_no", "line_no")
_ORDER_KEY = ("invoice_no", "customer_id")

# An invoice's lines are shuffled together in pages of this size, so a very large invoice still spreads across tasks.
_LINES_PER_PAGE = 64

_WEEKLY_TOTALS_SCHEMA = """
    stock_code string, week_start date, line_count bigint, units_sold bigint, units_returned bigint,
    net_revenue_gbp decimal(18,2), late_lines bigint
"""
_CUSTOMER_TOTALS_SCHEMA = """
    customer_id string, order_count bigint, first_purchase_at timestamp_ntz, last_purchase_at timestamp_ntz,
    lifetime_value_gbp decimal(18,2)
"""


@dataclass(frozen=True)
class _Aggregator:
    """Functions that aggregate a column within a batch and merge the result with the stored value, if any."""

    reduce: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


_SUM = _Aggregator(total, lambda delta, stored: delta + coalesce(stored, lit(0)))
_MONEY_SUM = _Aggregator(
    total, lambda delta, stored: round_money(_SUM.merge(delta, stored))
)
_MIN = _Aggregator(F.min, least)
_MAX = _Aggregator(F.max, greatest)


def maintain_weekly_sales(lines: DataFrame, output_dir: str) -> DataFrame:
    """Update the weekly totals per SKU from a stream of invoice lines, counting each line exactly once."""
    path = f"{output_dir}/streams/weekly_sales"

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return _deduplicate_lines(batch_df, path, batch_id).select(
            "stock_code",
            week_start("invoice_date").alias("week_start"),
            lit(1).alias("line_count"),
            expr("greatest(quantity, 0) AS units_sold"),
            expr("greatest(-quantity, 0) AS units_returned"),
            "net_revenue_gbp",
            "late_lines",
        )

    # Replace the two timestamps with a date and a late flag, which is all that is needed, to reduce shuffle size.
    late_flag = expr(
        f"int(ingested_at - invoice_date > INTERVAL {ALLOWED_LATENESS_HOURS} HOURS) AS late_lines"
    )
    valid_df = lines.dropna(subset=["stock_code", "invoice_date", "quantity"]).select(
        *_LINE_KEY,
        "stock_code",
        day_of("invoice_date").alias("invoice_date"),
        late_flag,
        "quantity",
        "net_revenue_gbp",
    )
    sum_aggregators = dict.fromkeys(
        ["line_count", "units_sold", "units_returned", "late_lines"], _SUM
    )
    table = KeyedTable(
        lines.sparkSession,
        f"{path}/table",
        StructType.fromDDL(_WEEKLY_TOTALS_SCHEMA),
        ["stock_code", "week_start"],
    )
    return _run_incremental_aggregation(
        valid_df,
        compute_deltas,
        sum_aggregators | {"net_revenue_gbp": _MONEY_SUM},
        table,
        path,
    )


def maintain_customer_activity(
    lines: DataFrame, output_dir: str, run_date: date = settings.RUN_DATE
) -> DataFrame:
    """Update each customer's order count, lifetime value and loyalty tier from a stream of invoice lines.

    An order is counted when its first purchase line arrives. An invoice's lines can span months, so
    order keys are stored in a single partition. Loyalty tier and recent activity are derived at read time.
    """
    path = f"{output_dir}/streams/customer_activity"
    is_purchase = ~is_true("is_return")

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_lines_df = _deduplicate_lines(batch_df, path, batch_id)
        orders_df = new_lines_df.filter(is_purchase).select(*_ORDER_KEY)
        new_orders_df = _deduplicate_across_batches(
            orders_df, _ORDER_KEY, lit("all"), f"{path}/orders", batch_id
        )
        return new_lines_df.select(
            "customer_id",
            *[
                when(is_purchase, col("invoice_date")).alias(f"{prefix}_purchase_at")
                for prefix in ("first", "last")
            ],
            col("net_revenue_gbp").alias("lifetime_value_gbp"),
        ).unionByName(
            new_orders_df.select("customer_id", lit(1).alias("order_count")),
            allowMissingColumns=True,
        )

    valid_df = lines.dropna(subset=["customer_id", "invoice_date"]).select(
        *_LINE_KEY, "customer_id", "invoice_date", "is_return", "net_revenue_gbp"
    )
    aggregators = {
        "order_count": _SUM,
        "first_purchase_at": _MIN,
        "last_purchase_at": _MAX,
        "lifetime_value_gbp": _MONEY_SUM,
    }
    table = KeyedTable(
        lines.sparkSession,
        f"{path}/table",
        StructType.fromDDL(_CUSTOMER_TOTALS_SCHEMA),
        ["customer_id"],
    )
    return _run_incremental_aggregation(
        valid_df, compute_deltas, aggregators, table, path
    ).withColumns(
        {
            "loyalty_tier": loyalty_tier("lifetime_value_gbp"),
            "bought_recently": bought_recently("last_purchase_at", run_date),
        }
    )


def _deduplicate_lines(batch_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Deduplicate invoice lines within the batch and against earlier batches."""
    page = expr(f"line_no DIV {_LINES_PER_PAGE}")
    return _deduplicate_across_batches(
        materialize(batch_df),
        _LINE_KEY,
        month_label("invoice_date"),
        f"{path}/lines",
        batch_id,
        page,
    )


def _deduplicate_across_batches(
    rows: DataFrame,
    keys: Sequence[str],
    period: Column,
    path: str,
    batch_id: int,
    page: Column | None = None,
) -> DataFrame:
    """Return one row per key not seen in an earlier batch, and store the batch's keys partitioned by ``period``.

    ``rows`` must be materialized, and rows with equal keys must be exact duplicates. Keys are stored with their
    batch ID, so a replayed batch ignores the keys written by its previous attempt.

    Deduplication and the join to the stored keys share one shuffle. If given, ``page`` must be derived from the
    keys, and rows are partitioned by invoice and page, which improves compression and later partial aggregation
    per order or customer. If heavy duplication would skew that partitioning, the full key is used instead.
    """
    spark = rows.sparkSession
    page_keys = ["invoice_no", "page"]
    batch_col = lit(batch_id).cast("bigint").alias("batch")
    period_counts = dict(rows.groupBy(period.alias("period")).count().collect())

    def read_seen_keys() -> DataFrame:
        partition_paths = [f"{path}/period={label}" for label in period_counts]
        existing_paths = [
            partition_path
            for partition_path in partition_paths
            if files.exists(spark, partition_path)
        ]
        stored_keys_df = read_parquet_folders(
            spark, existing_paths, rows.select(*keys, batch_col).schema
        ).filter(col("batch") < batch_id)
        return (
            filter_by_keys(stored_keys_df, rows, keys, exact=False)
            if existing_paths
            else stored_keys_df
        ).select(*keys)

    def can_partition_by_page() -> bool:
        return page is not None and not has_hot_key(
            rows.withColumn("page", page), page_keys, ROWS_PER_SLICE
        )

    seen_keys_df, partition_by_page = run_concurrently(
        spark, read_seen_keys, can_partition_by_page
    )
    if partition_by_page:
        # Let the join reuse a shuffle on a subset of its keys. This only affects the stream's cloned session.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        rows, seen_keys_df = rows.withColumn("page", page).repartition(
            *page_keys
        ), seen_keys_df.withColumn("page", page)
    flagged_df = materialize(
        _flag_known_rows(rows.dropDuplicates(seen_keys_df.columns), seen_keys_df).drop(
            "page"
        )
    )
    # Each task writes one file per period, so coalesce to avoid small files.
    num_partitions = 1 + sum(period_counts.values()) // ROWS_PER_TASK
    batch_keys_df = flagged_df.select(
        *keys, batch_col, period.alias("period")
    ).coalesce(num_partitions)
    batch_keys_df.sortWithinPartitions("period", *keys).write.mode(
        "append"
    ).partitionBy("period").parquet(path)
    return flagged_df.filter("NOT is_known").drop("is_known")


def _flag_known_rows(rows: DataFrame, known_df: DataFrame) -> DataFrame:
    """Add ``is_known``, true if the row matches a row of ``known_df`` on all of its columns. Nulls never match."""
    matches_df = known_df.alias("known")
    for name in known_df.columns:
        matches_df = matches_df.filter(
            col(f"known.{name}") == col(f"arrived.{name}").outer()
        )
    return rows.alias("arrived").withColumn("is_known", matches_df.exists())


def _run_incremental_aggregation(
    stream: DataFrame,
    compute_deltas: Callable[[DataFrame, int], DataFrame],
    aggregators: Mapping[str, _Aggregator],
    table: KeyedTable,
    path: str,
) -> DataFrame:
    """Run a streaming query that merges each batch's deltas with the stored totals and upserts the result.

    The aggregated deltas and the stored rows are co-partitioned by key, so the join needs no extra shuffle.
    """

    def aggregate_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*table.keys).agg(
            *[
                aggregator.reduce(name).alias(name)
                for name, aggregator in aggregators.items()
            ]
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = compute_deltas(batch_df, batch_id)
        aggregated_df = aggregate_by_key(deltas_df)
        stored_df = table.read(only=deltas_df, before_batch=batch_id, exact=False)
        merged_cols = [
            aggregator.merge(aggregated_df[name], stored_df[name]).alias(name)
            for name, aggregator in aggregators.items()
        ]
        table.upsert(
            aggregated_df.join(stored_df, list(table.keys), "left").select(
                *table.keys, *merged_cols
            ),
            batch_id,
        )

    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    catch_up(stream.sparkSession, writer)
    return table.read()
