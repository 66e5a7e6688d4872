"""Tests for customer segmentation and customer reports, using a converged NumPy k-means as the reference."""

import json
from collections import Counter

import numpy as np
import pytest

from shelfmark.features.builders import build_customer_features
from shelfmark.models import kmeans, segments
from shelfmark.models.queries import churn_scores, customer_segments, segment_profiles
from shelfmark.reports.queries import customer_actions, customer_mix
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    make_df,
    collect_by_key,
    records,
)

SEGMENT_NAMES = ["Champions", "Loyal", "Growth", "At Risk", "Dormant"]
RFM_SCHEMA = "customer_id string, recency_days int, frequency bigint, monetary_value decimal(18,2)"


def assert_good_clustering(points, labels, k):
    assert sorted(set(labels)) == list(range(k))
    distances = brute_force.squared_distances(
        points, [points[labels == label].mean(axis=0) for label in range(k)]
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert assigned_distances.sum() <= 1.05 * brute_force.best_kmeans_cost(points, k)


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("segments")


@pytest.fixture(scope="module")
def assigned(spark, sample_dir, output_dir):
    return collect_by_key(
        customer_segments(spark, sample_dir, str(output_dir)), "customer_id"
    )


def test_segmentation_converges_with_low_cost(sample_dir, assigned):
    feature_rows = get_expected_rows("customer_model_inputs", sample_dir)
    labels = np.array(
        [assigned[row.pop("customer_id")]["segment_id"] for row in feature_rows]
    )
    assert len(labels) == len(assigned)
    assert_good_clustering(
        np.array([list(row.values()) for row in feature_rows]), labels, 5
    )


def test_kmeans_clusters_large_input_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.lognormal(size=(30_000, 3)), [[900, 900, 900]]])
    points -= points.mean(axis=0)
    df = make_df(
        spark,
        "id int, x double, y double, z double",
        [(i, *row) for i, row in enumerate(points.tolist())],
    )
    centroids = kmeans.fit_centroids(df, list("xyz"), "id", k=5, seed=1)
    labels = brute_force.squared_distances(points, np.array(centroids)).argmin(axis=1)
    assert_good_clustering(points, labels, 5)
    assert (labels == labels[-1]).sum() == 1
    assert np.allclose(
        centroids,
        kmeans.fit_centroids(df.repartition(5), list("xyz"), "id", k=5, seed=1),
    )


def test_profiles_match_assignments_and_rank_by_descending_monetary_value(
    spark, sample_dir, assigned
):
    members = brute_force.group_rows(
        list(assigned.values()), "segment_name", "customer_id"
    )
    expected = [
        {
            "segment_name": name,
            "segment_rank": rank,
            "customers": len(members[name]),
            "total_customers": len(assigned),
        }
        | {
            f"avg_{metric}": np.mean(
                [float(member[metric]) for member in members[name]]
            )
            for metric in ("recency_days", "frequency", "monetary_value")
        }
        for rank, name in enumerate(SEGMENT_NAMES, start=1)
    ]
    assert_same_rows(records(segment_profiles(spark, sample_dir)), expected)
    assert expected == sorted(
        expected, key=lambda segment: -segment["avg_monetary_value"]
    )


def test_loaded_model_reproduces_assignments(spark, sample_dir, output_dir, assigned):
    model = segments.Segmentation.load(spark, str(output_dir))
    assert (
        collect_by_key(
            model.assign(build_customer_features(spark, sample_dir)), "customer_id"
        )
        == assigned
    )
    summary = json.loads(
        (output_dir / "models" / "customer_segmentation" / "summary.json").read_text()
    )
    assert [profile["segment_name"] for profile in summary["profiles"]] == SEGMENT_NAMES


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    identical_customers = [(f"c{i}", 9, 1, 10) for i in range(20)]
    df = make_df(
        spark,
        RFM_SCHEMA,
        [*identical_customers, ("rich", 1, 5, 900), ("gap", 9, None, 10)],
    )
    actual = records(segments.fit(df).assign(df))
    assert Counter(row["segment_name"] for row in actual) == {
        "Champions": 1,
        "Loyal": 21,
    }


def test_extra_segments_get_numbered_names(spark):
    df = make_df(spark, RFM_SCHEMA, [(f"c{i}", 1, 1, 10 * i) for i in range(7)])
    actual = collect_by_key(segments.fit(df, segments=7).assign(df), "customer_id")
    assert [actual[f"c{i}"]["segment_name"] for i in reversed(range(7))] == [
        *SEGMENT_NAMES,
        "Reactivation",
        "Segment 7",
    ]


def test_customer_actions_and_mix_match_segment_and_churn_models(spark, awkward_dir):
    segment_by_customer = collect_by_key(
        customer_segments(spark, awkward_dir), "customer_id"
    )
    churn_by_customer = collect_by_key(churn_scores(spark, awkward_dir), "customer_id")
    customers = get_expected_rows("customer_rfm", awkward_dir)
    action_by_segment = dict(
        zip(
            SEGMENT_NAMES,
            ["reward", "upsell", "nurture", "win_back", "reactivate"],
            strict=True,
        )
    )
    action_by_band = {"High": "win_back", "Medium": "re_engage", "Low": "nurture"}

    expected_actions = []
    for customer in customers:
        segment, risk = (
            segment_by_customer[customer["customer_id"]]["segment_name"],
            churn_by_customer[customer["customer_id"]],
        )
        expected_actions.append(
            {
                name: customer[name]
                for name in ("customer_id", "r_score", "f_score", "m_score")
            }
            | {name: risk[name] for name in ("churn_probability", "risk_band")}
            | {"segment_name": segment, "segment_action": action_by_segment[segment]}
            | {"retention_action": action_by_band[risk["risk_band"]]}
        )
    assert_same_rows(records(customer_actions(spark, awkward_dir)), expected_actions)

    counts = Counter(("segment", row["segment_name"]) for row in expected_actions)
    counts.update(
        {
            ("risk_band", band): sum(
                row["risk_band"] == band for row in expected_actions
            )
            for band in action_by_band
        }
    )
    top_customer = min(
        customers,
        key=lambda customer: (-customer["monetary_value"], customer["customer_id"]),
    )
    common_fields = {
        "total_customers": len(customers),
        "top_customer_id": top_customer["customer_id"],
        "top_monetary_value": top_customer["monetary_value"],
    }
    expected_mix = [
        {
            "dimension": dimension,
            "member": member,
            "customers": count,
            "share_pct": 100 * count / len(customers),
        }
        | common_fields
        for (dimension, member), count in counts.items()
    ]
    assert_same_rows(records(customer_mix(spark, awkward_dir)), expected_mix)


def test_empty_input_returns_only_zero_count_risk_bands(spark, empty_dir):
    assert customer_segments(spark, empty_dir).count() == 0
    actual = sorted(tuple(row) for row in customer_mix(spark, empty_dir).collect())
    assert actual == [
        ("risk_band", band, 0, 0.0, 0, None, None) for band in ("High", "Low", "Medium")
    ]


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        kmeans.fit_centroids(
            spark.range(50).selectExpr("id", "double(id) AS x"),
            ["x"],
            "id",
            k=3,
            seed=1,
        )


def test_kmeans_restarts_are_ranked_on_full_dataset(spark):
    """Four small clusters lie near a very large one, so only a fit that covers them all gives each a centroid."""
    df = spark.range(60_000).selectExpr(
        "id", "if(id < 12, id % 4 + 1, 0) + id * 1e-9D AS x"
    )
    assert sorted(
        round(x) for [x] in kmeans.fit_centroids(df, ["x"], "id", k=5, seed=1)
    ) == [0, 1, 2, 3, 4]
