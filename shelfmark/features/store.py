"""Feature store for named feature tables and their metadata, plus the feature registry."""

from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.model_names import CHURN, FORECAST, INVENTORY, SEGMENTATION
from shelfmark.sources import files
from shelfmark.sources.sinks import WriteResult, write_parquet
from shelfmark.sources.tables import create_literal_table


class FeatureMetadata(NamedTuple):
    """Registry metadata for a single feature."""

    name: str
    feature_type: str
    leakage_risk: str
    refresh_cadence: str
    consumers: list[str]
    source: str

    def entry(self) -> dict[str, Any]:
        """Return the metadata as a dict, including the feature's description and formula."""
        description, formula = FEATURE_DEFINITIONS[self.name]
        return {**self._asdict(), "description": description, "formula": formula}


# Registered features: name, type, target leakage risk, refresh cadence, consuming models, source.
FEATURE_REGISTRY = (
    FeatureMetadata(
        "total_units_sold_12m",
        "numeric",
        "none",
        "monthly",
        [FORECAST, INVENTORY],
        "invoice_lines",
    ),
    FeatureMetadata(
        "total_revenue_12m",
        "numeric",
        "none",
        "monthly",
        [FORECAST, SEGMENTATION],
        "invoice_lines",
    ),
    FeatureMetadata(
        "avg_unit_price",
        "numeric",
        "none",
        "weekly",
        [FORECAST, CHURN],
        "invoice_lines",
    ),
    FeatureMetadata(
        "price_cv", "numeric", "none", "weekly", [FORECAST], "invoice_lines"
    ),
    FeatureMetadata(
        "return_rate", "numeric", "none", "monthly", [INVENTORY], "invoice_lines"
    ),
    FeatureMetadata(
        "is_seasonal", "boolean", "none", "monthly", [FORECAST], "invoice_lines"
    ),
    FeatureMetadata(
        "rolling_28d_units", "numeric", "low", "daily", [FORECAST], "invoice_lines"
    ),
    FeatureMetadata(
        "rolling_28d_cv",
        "numeric",
        "low",
        "daily",
        [FORECAST, INVENTORY],
        "invoice_lines",
    ),
    FeatureMetadata(
        "abc_class", "categorical", "none", "monthly", [INVENTORY], "invoice_lines"
    ),
    FeatureMetadata(
        "xyz_class",
        "categorical",
        "none",
        "weekly",
        [INVENTORY, FORECAST],
        "invoice_lines",
    ),
    FeatureMetadata(
        "days_cover", "numeric", "none", "daily", [INVENTORY], "sku_inventory"
    ),
    FeatureMetadata(
        "stockout_probability", "numeric", "none", "daily", [INVENTORY], "sku_inventory"
    ),
    FeatureMetadata(
        "recency_days",
        "numeric",
        "none",
        "daily",
        [SEGMENTATION, CHURN],
        "invoice_lines",
    ),
    FeatureMetadata(
        "frequency",
        "numeric",
        "none",
        "monthly",
        [SEGMENTATION, CHURN],
        "invoice_lines",
    ),
    FeatureMetadata(
        "monetary_value",
        "numeric",
        "none",
        "monthly",
        [SEGMENTATION, CHURN],
        "invoice_lines",
    ),
    FeatureMetadata(
        "r_score", "numeric", "none", "monthly", [SEGMENTATION, CHURN], "invoice_lines"
    ),
    FeatureMetadata(
        "f_score", "numeric", "none", "monthly", [SEGMENTATION, CHURN], "invoice_lines"
    ),
    FeatureMetadata(
        "m_score", "numeric", "none", "monthly", [SEGMENTATION, CHURN], "invoice_lines"
    ),
    FeatureMetadata(
        "days_between_orders", "numeric", "none", "monthly", [CHURN], "invoice_lines"
    ),
    FeatureMetadata(
        "category_breadth",
        "numeric",
        "none",
        "monthly",
        [SEGMENTATION, CHURN],
        "invoice_lines",
    ),
    FeatureMetadata(
        "price_band", "categorical", "none", "monthly", [SEGMENTATION], "invoice_lines"
    ),
    FeatureMetadata("month_sin", "numeric", "none", "daily", [FORECAST], "calendar"),
    FeatureMetadata("month_cos", "numeric", "none", "daily", [FORECAST], "calendar"),
)

# Description and formula for each registered feature.
FEATURE_DEFINITIONS = {
    "total_units_sold_12m": (
        "Units sold in the last twelve months",
        "sum(max(quantity, 0))",
    ),
    "total_revenue_12m": (
        "Revenue before returns in the last twelve months",
        "sum(max(net_revenue_gbp, 0))",
    ),
    "avg_unit_price": (
        "Mean price of a line in the last twelve months",
        "avg(unit_price_gbp)",
    ),
    "price_cv": (
        "How much the price varies, relative to its level",
        "stddev(unit_price_gbp) / avg_unit_price",
    ),
    "return_rate": (
        "Share of lines that are returns",
        "count_if(is_return) / count(is_return)",
    ),
    "is_seasonal": (
        "Whether sales differ much between months",
        "stddev(monthly units) / avg(monthly units) > 0.3",
    ),
    "rolling_28d_units": (
        "Net units of the last four trading weeks",
        "sum(weekly quantity) over 4 weeks",
    ),
    "rolling_28d_cv": (
        "How uneven those four weeks were",
        "stddev(weekly quantity) / avg(weekly quantity)",
    ),
    "abc_class": (
        "Rank of a SKU by revenue",
        "running revenue share: A up to 0.2, B up to 0.5, else C",
    ),
    "xyz_class": (
        "Rank of a SKU by steadiness",
        "variation of weekly units: X under 0.5, Y under 1, else Z",
    ),
    "days_cover": (
        "Days that the stock will last",
        "max(stock_on_hand / avg_daily_demand, 0)",
    ),
    "stockout_probability": (
        "Chance of running out before a delivery",
        "P(normal lead-time demand > stock_on_hand)",
    ),
    "recency_days": (
        "Whole days since the last purchase",
        "last trading day - max(invoice_date)",
    ),
    "frequency": ("Purchases in the last 365 days", "count(distinct invoice_date)"),
    "monetary_value": ("Spend in the last 365 days", "sum(net_revenue_gbp)"),
    "r_score": (
        "Recency from 1 to 5, the latest buyers highest",
        "6 - quintile of recency_days",
    ),
    "f_score": ("Frequency from 1 to 5", "quintile of frequency"),
    "m_score": ("Spend from 1 to 5", "quintile of monetary_value"),
    "days_between_orders": (
        "A customer's usual wait between orders",
        "avg(whole days from one order to the next)",
    ),
    "category_breadth": (
        "Number of categories ever bought",
        "count(distinct category_l1)",
    ),
    "price_band": (
        "Price level of a SKU",
        "mean price: Budget under 5, Mid under 20, Premium under 50, else Luxury",
    ),
    "month_sin": (
        "Month as a point on a circle, first coordinate",
        "sin(2 * pi * month / 12)",
    ),
    "month_cos": (
        "Month as a point on a circle, second coordinate",
        "cos(2 * pi * month / 12)",
    ),
}


class FeatureStore:
    """Saves and loads feature tables by name under ``output_dir/features``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._root = f"{output_dir}/features"

    def save(self, name: str, df: DataFrame) -> WriteResult:
        """Overwrite a feature table. Metadata is written last, so a partially written table cannot be loaded."""
        write_result = write_parquet(df, f"{self._root}/{name}")
        columns = df.columns
        metadata = {
            "name": name,
            "row_count": write_result.row_count,
            "column_count": len(columns),
            "columns": columns,
            "types": dict(df.dtypes),
            "schema": df.schema.jsonValue(),
            "created_at": datetime.now(UTC).isoformat(),
            "registry": [
                feature.entry()
                for feature in FEATURE_REGISTRY
                if feature.name in columns
            ],
        }
        files.write_document(self._spark, self._metadata_path(name), metadata)
        return write_result

    def load(self, name: str) -> DataFrame:
        """Load a saved feature table; raise ``LookupError`` for an unknown name."""
        schema = StructType.fromJson(self.metadata(name)["schema"])
        return self._spark.read.schema(schema).parquet(f"{self._root}/{name}")

    def metadata(self, name: str) -> dict[str, Any]:
        """Return a saved table's row and column counts, schema, creation time and registry entries."""
        metadata = files.read_json_document(self._spark, self._metadata_path(name))
        if metadata is None:
            raise LookupError(f"No feature table named {name!r} in {self._root}")
        return metadata

    def catalog(self) -> DataFrame:
        """Return the feature registry as a DataFrame."""
        schema = """
            name string, feature_type string, leakage_risk string, refresh_cadence string,
            consumers array<string>, source string, description string, formula string
        """
        return create_literal_table(
            self._spark,
            [feature.entry().values() for feature in FEATURE_REGISTRY],
            schema,
        )

    def _metadata_path(self, name: str) -> str:
        return f"{self._root}/{name}/_features.json"
