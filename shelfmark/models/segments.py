"""Customer segmentation: k-means on standardized features, with clusters named by customer value."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, get, lit

from shelfmark.features.customers import RFM_MEASURES
from shelfmark.model_names import SEGMENTATION
from shelfmark.models import kmeans, scaling
from shelfmark.models.artifacts import ModelArtifactStore
from shelfmark.operators.grouping import with_totals
from shelfmark.sources.sinks import WriteResult

# Segment names in descending order of customer value. Additional segments are numbered.
SEGMENT_NAMES = ("Champions", "Loyal", "Growth", "At Risk", "Dormant", "Reactivation")

NUM_SEGMENTS = 5
SEED = 42


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation model. Centroids are sorted by descending customer value and indexed by segment ID."""

    scales: dict[str, scaling.ScalerParams]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "Segmentation":
        """Load the model written by ``save``."""
        model_json = ModelArtifactStore(spark, output_dir, SEGMENTATION).load_document(
            "model"
        )
        scales = {
            name: scaling.ScalerParams(*params)
            for name, params in model_json["scales"].items()
        }
        return cls(scales, model_json["centres"])

    @property
    def names(self) -> list[str]:
        """Return the segment names in centroid order."""
        fallback_names = [
            f"Segment {i + 1}" for i in range(len(SEGMENT_NAMES), len(self.centres))
        ]
        return [*SEGMENT_NAMES[: len(self.centres)], *fallback_names]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Assign each customer in a feature table to the segment with the nearest centroid."""
        segment_name = get(lit(self.names).cast("array<string>"), col("segment_id"))
        return _assign_clusters(customers, self.scales, self.centres).withColumn(
            "segment_name", segment_name
        )


def fit(
    customers: DataFrame, segments: int = NUM_SEGMENTS, seed: int = SEED
) -> Segmentation:
    """Fit k-means on a stored or materialized customer feature table, without removing outliers."""
    scales = scaling.fit_scalers(
        customers,
        scaling.compute_fill_values(
            customers, scaling.get_customer_numeric_features(customers)
        ),
    )
    scaled_cols = scaling.standardize_features(scales)
    centres = kmeans.fit_centroids(
        customers.withColumns(scaled_cols),
        list(scaled_cols),
        "customer_id",
        segments,
        seed,
    )
    clusters = _aggregate_rfm_means(
        _assign_clusters(customers, scales, centres), "segment_id"
    ).collect()
    clusters.sort(
        key=lambda c: (
            -c.avg_monetary_value,
            -c.avg_frequency,
            c.avg_recency_days,
            c.segment_id,
        )
    )
    return Segmentation(scales, [centres[cluster.segment_id] for cluster in clusters])


def profiles(assignments: DataFrame) -> DataFrame:
    """Return each segment's size and its mean recency, frequency and monetary value."""
    totals = assignments.agg(count("*").alias("total_customers"))
    ranked = assignments.withColumn("segment_rank", col("segment_id") + 1)
    return with_totals(
        _aggregate_rfm_means(ranked, "segment_name", "segment_rank"), totals
    )


def summary(assignments: DataFrame) -> DataFrame:
    """Return a one-row summary with the customer count and the largest segment."""
    return (
        assignments.groupBy("segment_name")
        .count()
        .agg(
            lit(SEGMENTATION).alias("model_name"),
            expr("coalesce(sum(count), 0) AS entity_count"),
            expr("min(struct(-count, segment_name)).segment_name AS largest_segment"),
        )
    )


def save(model: Segmentation, customers: DataFrame, output_dir: str) -> WriteResult:
    """Write the segment assignments, the model, and a summary with the segment profiles."""
    store = ModelArtifactStore(customers.sparkSession, output_dir, SEGMENTATION)
    write_result = store.save_table("assignments", model.assign(customers))
    assignments = write_result.read()
    profile_rows = sorted(
        profiles(assignments).collect(), key=lambda segment: segment.segment_rank
    )
    store.save_document("model", {**asdict(model), "names": model.names})
    store.save_summary(
        summary(assignments), profiles=[segment.asDict() for segment in profile_rows]
    )
    return write_result


def _assign_clusters(
    customers: DataFrame,
    scales: dict[str, scaling.ScalerParams],
    centres: kmeans.Centroids,
) -> DataFrame:
    scaled_cols = scaling.standardize_features(scales)
    segment_id = kmeans.nearest_centroid(list(scaled_cols), centres)["cluster"].alias(
        "segment_id"
    )
    return customers.withColumns(scaled_cols).select(
        "customer_id", *RFM_MEASURES, segment_id
    )


def _aggregate_rfm_means(assignments: DataFrame, *keys: str) -> DataFrame:
    return assignments.groupBy(*keys).agg(
        count("*").alias("customers"),
        avg("recency_days").alias("avg_recency_days"),
        avg("frequency").alias("avg_frequency"),
        expr("double(sum(monetary_value)) / count(*) AS avg_monetary_value"),
    )
