"""Evaluation metrics for forecasts and classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, lit

from shelfmark.functions.columns import ColumnLike, as_column
from shelfmark.functions.numbers import safe_divide, total
from shelfmark.operators.ordering import with_running_totals
from shelfmark.sources.workspace import materialize


def mape(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Aggregate the mean absolute percentage error, as a fraction, over nonzero actuals; 0 if there are none."""
    abs_error = F.abs(as_column(actual) - as_column(predicted))
    return coalesce(avg(safe_divide(abs_error, actual)), lit(0.0))


def compute_classification_metrics(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return the row count, the exact ROC AUC, and the accuracy at a threshold of 0.5.

    AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counting as half.
    It is computed from a running count of negatives by score, which avoids generating the pairs.
    """
    counts_by_score_df = materialize(
        scored_df.groupBy(col(probability_col).alias("score")).agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    concordant_pairs = expr("sum(positives * (running_negatives - negatives / 2))")
    row_count = total(expr("positives + negatives"))
    return with_running_totals(counts_by_score_df, ["score"], ["negatives"]).agg(
        row_count.alias("test_count"),
        coalesce(
            safe_divide(
                concordant_pairs, expr("double(sum(positives)) * sum(negatives)")
            ),
            lit(0.5),
        ).alias("roc_auc"),
        safe_divide(
            expr("sum(if(score >= 0.5, positives, negatives))"), row_count
        ).alias("accuracy"),
    )
