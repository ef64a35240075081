"""Evaluate the late delivery model on held-out shipments."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, isnotnull, to_date, when

from cupel.analytics import delivery_risk
from cupel.analytics.delivery_risk import late_delivery_risk
from cupel.models.layers import build_extract_layers
from tests import shop

CUTOFF = date(2024, 1, 1)


@pytest.fixture(scope="module")
def shipments(spark, extracts):
    return build_extract_layers(spark, str(extracts / "sf0.01"))[
        "fact_shipment_performance"
    ]


@pytest.fixture(scope="module")
def rated(shipments):
    return late_delivery_risk(shipments, CUTOFF).collect()


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_model_outperforms_carrier_delay_rate_baseline(shipments, rated):
    train_df = shipments.filter(
        (to_date("ship_date") < CUTOFF) & isnotnull("delivery_date")
    )
    delay_rates = dict(
        train_df.groupBy("carrier").agg(avg(col("is_delayed").cast("int"))).collect()
    )
    labeled_rows = [row for row in rated if row.was_delayed is not None]
    labels = [row.was_delayed for row in labeled_rows]
    baseline_auc = area_under_curve(
        [delay_rates.get(row.carrier, 0.1) for row in labeled_rows], labels
    )
    assert area_under_curve([row.risk for row in labeled_rows], labels) > baseline_auc
    assert all(0 <= row.risk <= 1 for row in rated)


def test_post_dispatch_outcomes_do_not_leak_into_risk_scores(shipments, rated):
    is_before_cutoff = to_date("ship_date") < CUTOFF
    outcome_columns = (
        "delivery_date",
        "delivery_days",
        "is_delayed",
        "shipment_status",
        "shipping_speed",
    )
    masked_df = shipments.withColumns(
        {name: when(is_before_cutoff, col(name)) for name in outcome_columns}
    )
    rescored_df = late_delivery_risk(masked_df, CUTOFF).select("shipment_id", "risk")
    assert dict(rescored_df.collect()) == {row.shipment_id: row.risk for row in rated}


def test_risk_scores_converge_at_default_tolerance(shipments, rated, monkeypatch):
    monkeypatch.setattr(delivery_risk, "TOLERANCE", delivery_risk.TOLERANCE / 100)
    reference_scores = dict(
        late_delivery_risk(shipments, CUTOFF).select("shipment_id", "risk").collect()
    )
    assert (
        max(abs(row.risk - reference_scores[row.shipment_id]) for row in rated) < 1e-3
    )


def test_shipments_with_unique_ids_are_scored_without_training_data(spark):
    shipment_overrides = [
        {"shipment_id": 1, "carrier": None, "delivery_date": None},
        {},
        {},
    ]
    fact_df = shop.build_layers(spark, shipments=shipment_overrides)[
        "fact_shipment_performance"
    ]
    assert late_delivery_risk(fact_df, CUTOFF).collect() == [(1, None, None, 0.5)]
