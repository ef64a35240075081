"""Tests for the governance reports built for publishing."""

import pytest

from cupel.crosscheck import SqlStatementRegistry
from cupel.plans import publish, steps
from cupel.run import Run
from cupel.sources.extract import EXTRACT_DATE, read_bronze, read_table
from tests import shop
from tests.compare import connect


@pytest.fixture
def views(spark, extracts):
    folder = str(extracts / "sf0.001")
    names = publish.CatalogViews._fields
    return publish.CatalogViews(*(read_table(spark, folder, name) for name in names))


def test_overview_shows_no_anomalies_after_clean_run(spark, warehouse, views):
    for discount, expected_anomalies in (("150", 1), ("0", 0)):
        layers = shop.build_layers(spark, order_items=[{"discount": discount}])
        steps.log_anomalies(warehouse, layers, Run(shop.AS_OF))
        overview_df = publish.build_governance_reports(warehouse, views)[
            "governance_overview"
        ]
        assert overview_df.first().anomalies == expected_anomalies


def test_metric_trend_includes_every_metric(warehouse, views):
    trend_df = publish.build_governance_reports(warehouse, views)["metric_trend"]
    published_df, logged_df = (
        df.groupBy("metric_name").count() for df in (trend_df, views[-1])
    )
    assert sorted(published_df.collect()) == sorted(logged_df.collect())
