"""Tests for churn labels, the train/test split and the fitted model, using a Newton solver as the reference."""

import json
from collections import Counter

import numpy as np
import pytest

from shelfmark.models import churn, churn_data, logistic
from shelfmark.models.builders import build_churn_examples
from shelfmark.models.metrics import compute_classification_metrics
from shelfmark.models.queries import (
    churn_drivers,
    churn_evaluation,
    churn_labels_split,
    churn_risk_factors,
    churn_scores,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    get_expected_rows,
    make_df,
    collect_by_key,
    records,
)

LABEL_INPUT_SCHEMA = "customer_id string, is_active boolean, recency_days int, purchase_frequency_trend string"


def make_customers(spark, rows):
    return make_df(
        spark, LABEL_INPUT_SCHEMA, [(f"c{i:03}", *row) for i, row in enumerate(rows)]
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def output_dir(data_dir, tmp_path_factory):
    return tmp_path_factory.mktemp("churn")


@pytest.fixture(scope="module")
def scored(spark, data_dir, output_dir):
    return records(churn_scores(spark, data_dir, str(output_dir)))


@pytest.fixture(scope="module")
def optimum(data_dir, scored):
    """Return the reference fit as (weights by feature, probability per customer, values by feature)."""
    customers_by_id = {row["customer_id"]: {} for row in scored}
    for name in (
        "customer_feature_store",
        "customer_model_inputs",
        "campaign_engagement",
    ):
        for row in get_expected_rows(name, data_dir):
            customers_by_id[row["customer_id"]] |= row
    customers = list(customers_by_id.values())
    train_mask = np.array([not row["is_test"] for row in scored])

    features = {}
    for name in [
        name for name in customers[0] if name.startswith("z_") or name.endswith("_rate")
    ]:
        values = np.array([customer[name] for customer in customers])
        features[name.removeprefix("z_")] = (values - values[train_mask].mean()) / (
            values[train_mask].std() or 1
        )
    for name in churn.CATEGORICAL_FEATURES:
        levels = np.array(
            [
                "Unknown" if customer[name] is None else customer[name]
                for customer in customers
            ]
        )
        features |= {
            f"{name}={level}": levels == level for level in set(levels[train_mask])
        }

    design_matrix = np.column_stack([np.ones(len(customers)), *features.values()])
    weights = brute_force.fit_logistic_weights(
        design_matrix[train_mask],
        np.array([row["churned"] for row in scored])[train_mask],
    )
    return (
        dict(zip(features, weights[1:], strict=True)),
        1 / (1 + np.exp(-design_matrix @ weights)),
        features,
    )


def test_probabilities_match_reference_fit(scored, optimum):
    assert [row["churn_probability"] for row in scored] == pytest.approx(
        optimum[1], abs=1e-5
    )
    for row in scored:
        probability = row["churn_probability"]
        assert row["risk_band"] == (
            "High" if probability >= 0.7 else "Medium" if probability >= 0.4 else "Low"
        )


def test_top_drivers_match_reference_fit(spark, data_dir, optimum):
    drivers = records(churn_drivers(spark, data_dir).orderBy("driver_rank"))
    for row in drivers:
        assert row["coefficient"] == pytest.approx(optimum[0][row["feature"]], abs=1e-5)
    expected_magnitudes = sorted(map(abs, optimum[0].values()), reverse=True)[:15]
    assert [abs(row["coefficient"]) for row in drivers] == pytest.approx(
        expected_magnitudes, abs=1e-5
    )


def test_risk_factors_are_top_centred_contributions_and_reconcile_with_score(
    spark, data_dir, scored, optimum
):
    weights, _, features = optimum
    train_mask = np.array([not row["is_test"] for row in scored])
    contributions = Counter()
    for name, values in features.items():
        contributions[name.split("=")[0]] += weights[name] * (
            values - values[train_mask].mean()
        )
    risk_factors = {
        (row["customer_id"], row["factor_rank"]): row
        for row in records(churn_risk_factors(spark, data_dir))
    }
    assert len(contributions) == 20 and len(risk_factors) == 3 * len(scored)
    for i, customer in enumerate(scored):
        rows = [risk_factors[customer["customer_id"], rank] for rank in (1, 2, 3)]
        top_contributions = [row["contribution"] for row in rows]
        assert top_contributions == pytest.approx(
            sorted(term[i] for term in contributions.values())[:-4:-1], abs=1e-4
        )
        assert top_contributions == pytest.approx(
            [contributions[row["factor"]][i] for row in rows], abs=1e-4
        )
        log_odds = (
            rows[0]["base_log_odds"]
            + sum(top_contributions)
            + rows[0]["other_contribution"]
        )
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
            customer["churn_probability"]
        )


def test_evaluation_matches_brute_force_metrics(spark, data_dir, scored):
    test_rows = [row for row in scored if row["is_test"]]
    pos_scores, neg_scores = (
        [row["churn_probability"] for row in test_rows if row["churned"] == label]
        for label in (True, False)
    )
    expected = {
        "customer_count": len(scored),
        "positive_rate": np.mean([row["churned"] for row in scored]),
        "test_count": len(test_rows),
        "roc_auc": np.mean(
            [(a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores]
        ),
        "accuracy": np.mean(
            [(row["churn_probability"] >= 0.5) == row["churned"] for row in test_rows]
        ),
    }
    assert_same_rows(records(churn_evaluation(spark, data_dir)), [expected])


def test_labels_match_reference_and_split_holds_out_quarter_of_each_class(
    spark, data_dir, scored
):
    split_df = churn_labels_split(spark, data_dir)
    assert_same_rows(
        records(split_df.drop("is_test")), get_expected_rows("churn_labels", data_dir)
    )
    assert set(collect_column(split_df.filter("is_test"), "customer_id")) == {
        r["customer_id"] for r in scored if r["is_test"]
    }
    test_counts = Counter(row["churned"] for row in scored if row["is_test"])
    for label, class_size in Counter(row["churned"] for row in scored).items():
        assert abs(test_counts[label] - class_size / 4) < 1


def test_reloaded_model_reproduces_scores(spark, data_dir, output_dir, scored):
    reloaded_model = churn.ChurnModel.load(spark, str(output_dir))
    assert_same_rows(
        records(churn.scores(reloaded_model, build_churn_examples(spark, data_dir))),
        scored,
    )
    summary = json.loads(
        (output_dir / "models" / "churn_prediction" / "summary.json").read_text()
    )
    assert 0 <= summary["roc_auc"] <= 1 and len(summary["strongest_inputs"]) == 15


def test_empty_input_returns_no_scores_and_neutral_metrics(spark, empty_dir):
    assert (
        churn_scores(spark, empty_dir).count()
        == churn_drivers(spark, empty_dir).count()
        == 0
    )
    assert churn_risk_factors(spark, empty_dir).count() == 0
    assert tuple(churn_evaluation(spark, empty_dir).first()) == (0, 0.0, 0, 0.5, None)


@pytest.mark.parametrize(
    ("rows", "rule", "churned"),
    [
        ([(True, 1, "stable")] * 10 + [(None, 1, "stable")] * 10, "crm_flag", 10),
        (
            [(True, day, "stable") for day in range(20)] + [(False, 0, "declining")],
            "recency_or_trend",
            7,
        ),
        ([(True, day, "declining") for day in range(7)], "recency_median", 3),
    ],
)
def test_label_rule_falls_back_when_a_class_is_too_small(spark, rows, rule, churned):
    labelled_rows = records(churn_data.with_churn_labels(make_customers(spark, rows)))
    assert {row["label_rule"] for row in labelled_rows} == {rule}
    assert sum(row["churned"] for row in labelled_rows) == churned


def test_inactivity_over_180_days_is_churn_without_crm_flag(spark):
    df = make_customers(
        spark, [(None, 180, "stable")] * 10 + [(None, 181, "stable")] * 12
    ).drop("is_active")
    assert Counter(collect_column(churn_data.with_churn_labels(df), "churned")) == {
        False: 10,
        True: 12,
    }


def test_split_is_independent_of_row_order_and_id_order(spark):
    df = churn_data.with_churn_labels(
        make_customers(spark, [(i < 80, i, "stable") for i in range(200)])
    )
    test_ids = collect_column(
        churn_data.with_stratified_split(df).filter("is_test"), "customer_id"
    )
    assert test_ids == collect_column(
        churn_data.with_stratified_split(df.repartition(7)).filter("is_test"),
        "customer_id",
    )
    assert (
        len(test_ids) == 50 and len({customer_id[:3] for customer_id in test_ids}) > 12
    )


def test_held_out_labels_and_levels_do_not_leak_into_training(spark):
    def fit_and_score(test_label):
        train_rows = [(f"t{i}", i % 3 == 0, False, i, "web") for i in range(30)]
        schema = "customer_id string, churned boolean, is_test boolean, recency_days int, channel_preference string"
        df = make_df(
            spark, schema, [*train_rows, ("new", test_label, True, 5, "unseen")]
        )
        model = churn.fit(df)
        return model, collect_by_key(churn.scores(model, df), "customer_id")

    (model, scores), (_, flipped_scores) = fit_and_score(True), fit_and_score(False)
    assert collect_column(model.level_weights, "level") == ["web"]
    assert scores["new"]["churn_probability"] == pytest.approx(
        flipped_scores["new"]["churn_probability"]
    )
    assert scores["new"]["churn_probability"] == pytest.approx(
        scores["t5"]["churn_probability"]
    )


@pytest.mark.parametrize("label", [True, False])
def test_single_class_training_set_predicts_that_class_for_all_customers(spark, label):
    schema = "customer_id string, churned boolean, is_test boolean, recency_days int, gender string"
    df = make_df(
        spark, schema, [("a", label, False, 1, "F"), ("b", not label, True, 9, None)]
    )
    model = churn.fit(df)
    assert (
        collect_column(churn.scores(model, df), "churn_probability")
        == [float(label)] * 2
    )
    assert (
        model.strongest_inputs()
        == churn.get_top_risk_factors(model, df).collect()
        == []
    )


@pytest.mark.parametrize(
    ("levels", "broadcast_rows"), [(3, 1_000), (700, 1_000), (700, 10)]
)
def test_fit_converges_at_any_cardinality_with_outlier_and_single_class_partitions(
    spark, monkeypatch, levels, broadcast_rows
):
    rng = np.random.default_rng(2)
    x = np.append(rng.normal(size=2_000), 400)
    level_ids = np.arange(2_001) % levels
    labels = np.append(
        rng.random(2_000) < 1 / (1 + np.exp(-x[:-1] - level_ids[:-1] % 3)), False
    )
    rows = zip(
        labels.tolist(),
        x.tolist(),
        (f"{level_id:03}" for level_id in level_ids),
        strict=True,
    )
    df = make_df(spark, "label boolean, x double, level string", rows).repartition(
        4, "label"
    )

    monkeypatch.setattr(logistic, "MAX_BROADCAST_ROWS", broadcast_rows)
    model = logistic.fit(df, ["x"], ["level"])
    expected = brute_force.fit_logistic_weights(
        np.column_stack([np.ones(len(x)), x, np.eye(levels)[level_ids]]), labels
    )
    actual = [
        model.intercept,
        model.weights["x"],
        *collect_column(model.level_weights, "weight", "level"),
    ]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError):
        logistic.fit(
            make_df(spark, "label boolean, x double", [(True, 1.0), (False, -1.0)]),
            ["x"],
            [],
        )


def test_fit_does_not_stop_early_when_outlier_forces_small_initial_steps(spark):
    x = np.append(np.linspace(-0.01, 0.01, 2_000), 10_000)
    df = make_df(
        spark, "label boolean, x double", [(value > 0, value) for value in x.tolist()]
    )
    expected = brute_force.fit_logistic_weights(
        np.column_stack([np.ones(len(x)), x]), x > 0
    )
    assert logistic.fit(df, ["x"], []).weights["x"] == pytest.approx(expected[1])


def test_roc_auc_counts_tied_scores_as_half(spark):
    df = make_df(
        spark,
        "label boolean, chance double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
    )
    assert tuple(compute_classification_metrics(df, "label", "chance").first()) == (
        4,
        0.875,
        0.75,
    )
    assert (
        compute_classification_metrics(df.filter("label"), "label", "chance")
        .first()
        .roc_auc
        == 0.5
    )
