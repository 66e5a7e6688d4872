"""Churn prediction: a logistic regression on purchases, CRM attributes and campaign response."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exp,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shelfmark.functions.columns import bucketize
from shelfmark.model_names import CHURN
from shelfmark.models import churn_data, logistic, scaling
from shelfmark.models.artifacts import ModelArtifactStore
from shelfmark.models.metrics import compute_classification_metrics
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.grouping import with_totals
from shelfmark.sources.sinks import WriteResult
from shelfmark.sources.tables import create_literal_table
from shelfmark.sources.workspace import materialize

CATEGORICAL_FEATURES = (
    "channel_preference",
    "purchase_frequency_trend",
    "preferred_season",
    "loyalty_tier",
    "age_band",
    "gender",
    "acquisition_channel",
    "preferred_category",
)

# Columns of the customer feature table used to derive the labels and model features.
FEATURES = (*scaling.CUSTOMER_NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "is_active")

# Exclusive upper bound on the churn probability for each risk band.
RISK_BAND_THRESHOLDS = {"Low": 0.4, "Medium": 0.7}
HIGHEST_RISK_BAND = "High"

NUM_TOP_FEATURES = 15
NUM_RISK_FACTORS = 3


@dataclass(frozen=True)
class ChurnModel:
    """A fitted model with weights for standardized numeric features and a table of weights for categorical levels.

    If the training data had a single class, ``only_class`` is set and there are no weights.
    """

    scales: dict[str, scaling.ScalerParams]
    factors: list[str]
    intercept: float
    weights: dict[str, float]
    level_weights: DataFrame
    only_class: bool | None = None

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "ChurnModel":
        """Load a model written by ``save``."""
        store = ModelArtifactStore(spark, output_dir, CHURN)
        params = store.load_document("model")
        scales = {
            name: scaling.ScalerParams(*scale)
            for name, scale in params["scales"].items()
        }
        return cls(
            **{
                **params,
                "scales": scales,
                "level_weights": store.load_table("level_weights"),
            }
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``risk_band``, and replace each feature with its log-odds contribution.

        Categorical levels not seen in training contribute zero.
        """
        imputed = customers.withColumns({name: _level(name) for name in self.factors})
        standardized = scaling.standardize_features(self.scales)
        terms = {
            name: weight * standardized[f"z_{name}"]
            for name, weight in self.weights.items()
        }
        terms |= {name: coalesce(name, lit(0.0)) for name in self.factors}
        probability = 1 / (1 + exp(-sum(map(col, terms), lit(self.intercept))))
        return (
            logistic.encode_factor_levels(
                imputed, self.factors, self.level_weights, "weight"
            )
            .withColumns(terms)
            .withColumn(
                "churn_probability",
                probability if self.only_class is None else lit(float(self.only_class)),
            )
            .withColumn(
                "risk_band",
                bucketize("churn_probability", RISK_BAND_THRESHOLDS, HIGHEST_RISK_BAND),
            )
        )

    def strongest_inputs(
        self, count: int = NUM_TOP_FEATURES
    ) -> list[tuple[str, float]]:
        """Return the features with the largest absolute weights; a positive weight increases churn risk."""
        named_weights = self.level_weights.select(
            concat_ws("=", "factor", "level").alias("name"), "weight"
        )
        top_levels = (
            named_weights.orderBy(F.abs("weight").desc(), "name").limit(count).collect()
        )
        return sorted(
            [*self.weights.items(), *map(tuple, top_levels)],
            key=lambda item: (-abs(item[1]), item[0]),
        )[:count]


def build_examples(
    customers: DataFrame, contacts: DataFrame | None = None
) -> DataFrame:
    """Add labels, a train/test split and campaign response to a stored or materialized customer feature table."""
    examples = churn_data.with_stratified_split(churn_data.with_churn_labels(customers))
    feature_cols = [
        *scaling.get_customer_numeric_features(customers),
        *_get_categorical_features(customers),
    ]
    examples = examples.select("customer_id", "churned", "is_test", *feature_cols)
    return materialize(
        examples
        if contacts is None
        else churn_data.with_response_rates(examples, contacts)
    )


def fit(examples: DataFrame) -> ChurnModel:
    """Fit the model and scalers on the training split, imputing numeric nulls with the median over all customers."""
    numeric_cols = [
        name
        for name in (*scaling.CUSTOMER_NUMERIC_FEATURES, *churn_data.RESPONSE_RATES)
        if name in examples.columns
    ]
    categorical_cols = _get_categorical_features(examples)
    training = examples.filter("NOT is_test").withColumns(
        {name: _level(name) for name in categorical_cols}
    )
    scales, (classes,) = run_concurrently(
        examples.sparkSession,
        lambda: scaling.fit_scalers(
            training, scaling.compute_fill_values(examples, numeric_cols)
        ),
        training.agg(collect_set("churned")).first,
    )
    if len(classes) < 2:
        empty_weights = create_literal_table(
            examples.sparkSession, [], "factor string, level string, weight double"
        )
        return ChurnModel(scales, [], 0.0, {}, empty_weights, only_class=any(classes))
    standardized = dict(
        zip(numeric_cols, scaling.standardize_features(scales).values(), strict=True)
    )
    prepared = training.withColumns({**standardized, "label": col("churned")})
    return ChurnModel(
        scales,
        categorical_cols,
        *logistic.fit(prepared, numeric_cols, categorical_cols),
    )


def scores(model: ChurnModel, examples: DataFrame) -> DataFrame:
    """Return each customer's label, test-set flag, churn probability and risk band."""
    return model.score(examples).select(
        "customer_id", "churned", "is_test", "churn_probability", "risk_band"
    )


def get_top_risk_factors(
    model: ChurnModel, examples: DataFrame, count: int = NUM_RISK_FACTORS
) -> DataFrame:
    """Return the ``count`` features that most increase each customer's log-odds relative to the training mean.

    ``base_log_odds``, these contributions and ``other_contribution`` sum to the customer's log-odds. A model
    trained on a single class has no features and produces no rows.
    """
    features = [*model.weights, *model.factors]
    scored = materialize(model.score(examples))
    _, *means = (
        scored.filter("NOT is_test").agg(F.count("*"), *map(avg, features)).first()
    )
    neg_contributions = [
        struct(mean - col(name), lit(name))
        for name, mean in zip(features, means, strict=True)
    ]
    ranked = sort_array(
        array(*neg_contributions).cast(
            "array<struct<shortfall: double, factor: string>>"
        )
    )
    other_contribution = aggregate(
        F.slice("ranked.shortfall", count + 1, len(features)),
        lit(0.0),
        lambda acc, x: acc - x,
    )
    return (
        scored.withColumn("ranked", ranked)
        .withColumn("other_contribution", other_contribution)
        .select("*", posexplode(F.slice("ranked", 1, count)).alias("place", "top"))
        .select(
            "customer_id",
            (col("place") + 1).alias("factor_rank"),
            "top.factor",
            (0 - col("top.shortfall")).alias("contribution"),
            "other_contribution",
            lit(model.intercept + sum(means)).alias("base_log_odds"),
            "churn_probability",
        )
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return the overall churn rate, along with ranking and accuracy metrics on the test set."""
    totals = scored.selectExpr(
        "count(*) AS customer_count", "coalesce(avg(int(churned)), 0) AS positive_rate"
    )
    test_metrics = compute_classification_metrics(
        scored.filter("is_test"), "churned", "churn_probability"
    )
    return with_totals(test_metrics, totals).select(
        *totals.columns, *test_metrics.columns
    )


def get_feature_importances(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return the model's top features as a DataFrame, ranked by absolute coefficient."""
    rows = [
        (rank, *item) for rank, item in enumerate(model.strongest_inputs(), start=1)
    ]
    return create_literal_table(
        spark, rows, "driver_rank int, feature string, coefficient double"
    )


def summary(scored: DataFrame) -> DataFrame:
    """Return a single-row summary with the model name, customer count and churn rate."""
    return scored.agg(
        lit(CHURN).alias("model_name"),
        F.count("*").alias("entity_count"),
        expr("avg(int(churned)) AS positive_rate"),
    )


def save(model: ChurnModel, examples: DataFrame, output_dir: str) -> WriteResult:
    """Save the scores, the model, and a summary with test-set metrics and the top features."""
    store = ModelArtifactStore(examples.sparkSession, output_dir, CHURN)
    write_result = store.save_table("scores", scores(model, examples))
    store.save_table("level_weights", model.level_weights)
    store.save_document(
        "model",
        {name: value for name, value in vars(model).items() if name != "level_weights"},
    )
    store.save_summary(
        evaluate_predictions(write_result.read()),
        model_name=CHURN,
        strongest_inputs=dict(model.strongest_inputs()),
    )
    return write_result


def _get_categorical_features(customers: DataFrame) -> list[str]:
    return [name for name in CATEGORICAL_FEATURES if name in customers.columns]


def _level(column: str) -> Column:
    return expr(f"coalesce({column}, 'Unknown')")
