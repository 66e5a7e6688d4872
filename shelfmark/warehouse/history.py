"""SCD Type 2 customer dimension: one row per customer and period of unchanged attributes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from shelfmark.functions.dates import day_of
from shelfmark.functions.keys import surrogate_key
from shelfmark.operators.grouping import last_per_key
from shelfmark.rules.crm import RECORD_ORDER_COLUMNS
from shelfmark.sources.incremental import split_pending_loads
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.workspace import materialize
from shelfmark.warehouse.dimensions import (
    CUSTOMER_ATTRIBUTES,
    OPEN_END_DATE,
    geo_region,
)

# ``records`` lists the latest CRM record of each day that a version covers. A late-arriving record
# can split a version, in which case the second half starts on the next of these days.
_SCHEMA = """
    customer_id string,
    versions array<struct<
        version_no: int, postcode_area: string, age_band: string, gender: string, acquisition_channel: string,
        geo_region: string, valid_from: date, valid_to: date, is_current: boolean,
        records: array<struct<updated_at: timestamp_ntz, record_id: bigint>>
    >>
"""


class CustomerHistory:
    """The persisted dimension. A customer's versions are nested in one row, so a load writes only the affected customers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(_SCHEMA)
        self._version_fields = schema["versions"].dataType.elementType.names
        self._table = KeyedTable(spark, path, schema, ["customer_id"])

    def read(self) -> DataFrame:
        """Return one row per customer version. ``valid_to`` is exclusive and equals the next ``valid_from``."""
        customer_key = surrogate_key("customer_id").alias("customer_key")
        return (
            self._table.read()
            .select(customer_key, "customer_id", inline("versions"))
            .drop("records")
        )

    def catch_up(self, crm_df: DataFrame, num_loads: int = 1) -> None:
        """Merge the records after the last committed watermark, in ``num_loads`` batches by ``record_id``."""
        for batch_df, watermark in split_pending_loads(
            crm_df, "record_id", self._table.progress, num_loads
        ):
            self._merge(batch_df, watermark)

    def merge(self, batch_df: DataFrame) -> None:
        """Merge any batch of CRM records idempotently. Late-arriving records correct the validity periods."""
        self._merge(batch_df, self._table.progress)

    def _merge(self, batch_df: DataFrame, watermark: str | None) -> None:
        valid_df = batch_df.filter(isnotnull("customer_id"))
        incoming_df = materialize(
            valid_df.select("customer_id", *CUSTOMER_ATTRIBUTES, *RECORD_ORDER_COLUMNS)
        )
        stored_versions_df = self._table.read(only=incoming_df).select(
            "customer_id", inline("versions")
        )
        existing_df = stored_versions_df.select(
            "customer_id", *CUSTOMER_ATTRIBUTES, inline("records")
        )
        # The collected array stays small: a customer has at most one version per day.
        versions_agg = collect_list(struct(*self._version_fields)).alias("versions")
        self._table.upsert(
            build_customer_versions(existing_df.unionByName(incoming_df))
            .groupBy("customer_id")
            .agg(versions_agg),
            progress=watermark,
        )


def build_customer_versions(records_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from customers' CRM records.

    Only the latest record of each day is used. Deduplication happens before the shuffle, so window
    partitions hold at most one row per day even for a heavily skewed customer.
    """
    daily_df = last_per_key(
        records_df.withColumn("day", day_of("updated_at")),
        ["customer_id", "day"],
        RECORD_ORDER_COLUMNS,
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version_no")
    )
    return (
        daily_df.withColumn(
            "opens", ~attributes.eqNullSafe(lag(attributes).over(customer_window))
        )
        .withColumn("version_no", count_if("opens").over(customer_window).cast("int"))
        .groupBy("customer_id", "version_no", *CUSTOMER_ATTRIBUTES)
        .agg(
            F.min("day").alias("valid_from"),
            sort_array(collect_list(struct(*RECORD_ORDER_COLUMNS))).alias("records"),
        )
        .withColumns(
            {
                "geo_region": geo_region("postcode_area"),
                "valid_to": coalesce(next_valid_from, lit(OPEN_END_DATE)),
                "is_current": next_valid_from.isNull(),
            }
        )
    )
