"""Test RFM scoring, approximate quartiles and customer clustering."""

from decimal import Decimal

import numpy as np
import pytest

from cupel.analytics import rfm
from cupel.models.layers import build_extract_layers
from cupel.operators.frames import create_small_dataframe
from tests import shop


def make_customers_df(spark, rfm_metrics):
    return create_small_dataframe(
        spark,
        [
            (i, days, orders, Decimal(spend))
            for i, (days, orders, spend) in enumerate(rfm_metrics)
        ],
        "customer_id long, days_since_last_order int, total_orders long, lifetime_spend dec(38,2)",
    )


@pytest.fixture(scope="module")
def real_customers(spark, extracts):
    return build_extract_layers(spark, str(extracts / "sf0.01"))["customer_orders"]


def test_scores_use_positional_quartile_thresholds(spark):
    scores_df = rfm.rfm_scores(
        make_customers_df(spark, [(n, n, n) for n in (1, 2, 3, 4)] + [(None, 0, 0)])
    )
    assert sorted(scores_df.collect()) == [
        (0, 4, 1, 1, "AT_RISK"),
        (1, 4, 1, 1, "AT_RISK"),
        (2, 3, 2, 2, "AT_RISK"),
        (3, 2, 3, 3, "LOYAL"),
    ]


@pytest.mark.parametrize(
    "days, expected", [([5, 5, None], [4, 4, 1]), ([None, None], [2, 2])]
)
def test_missing_recency(spark, days, expected):
    scores_df = rfm.rfm_scores(
        make_customers_df(spark, [(recency, 1, 1) for recency in days])
    )
    assert shop.column(scores_df, "recency_score") == expected


def test_approx_quartiles_are_within_tolerance_with_exact_counts(real_customers):
    buyers = real_customers.filter("total_orders > 0").collect()
    quartiles = rfm.compute_approx_quartiles(real_customers).collect()
    assert len(quartiles) == 9
    for row in quartiles:
        column = rfm.RFM_METRIC_COLUMNS[row.measure]
        values = [buyer[column] for buyer in buyers if buyer[column] is not None]
        rank = row.quartile / 4 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.customer_count == len(values) and row.cut in values
        assert sum(value < row.cut for value in values) <= rank + tolerance
        assert (
            row.at_or_below
            == sum(value <= row.cut for value in values)
            >= rank - tolerance
        )


def test_clusters_converge_fit_better_than_segments_and_are_ordered_by_spend(
    real_customers,
):
    metrics_df = (
        real_customers.select("customer_id", *rfm.RFM_METRIC_COLUMNS.values())
        .dropna()
        .distinct()
    )
    rows = metrics_df.join(
        rfm.rfm_clusters(real_customers), "customer_id", "full"
    ).collect()
    assert len(rows) == len({row.customer_id for row in rows})
    features = np.array([row[1:4] for row in rows], dtype=float)
    features[:, 1:] = np.log1p(features[:, 1:])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroid_distances(label_col):
        labels, assignments = np.unique(
            [row[label_col] for row in rows], return_inverse=True
        )
        centroids = np.array(
            [features[assignments == i].mean(axis=0) for i in range(len(labels))]
        )
        sq_dists = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return (
            centroids,
            sq_dists[np.arange(len(assignments)), assignments],
            sq_dists.min(axis=1),
        )

    centroids, assigned_sq_dists, nearest_sq_dists = compute_centroid_distances(
        "cluster_no"
    )
    assert len(centroids) == 4 and list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (assigned_sq_dists == nearest_sq_dists).mean() >= 0.95
    assert assigned_sq_dists.sum() <= compute_centroid_distances("rfm_segment")[1].sum()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(spark, distinct):
    spends = [100] * 40 + [100 + n for n in range(distinct)]
    clusters_df = rfm.rfm_clusters(
        make_customers_df(spark, [(9, 1, spend) for spend in spends])
    )
    assert shop.column(clusters_df, "cluster_no") == [spend - 99 for spend in spends]
