"""Test that shuffle partitions stay small for large inputs, regardless of compression ratio."""

import re

import pytest

from cupel.crosscheck import SqlStatementRegistry
from cupel.operators import skew
from cupel.queries import QUERIES
from tests import shop
from tests.compare import assert_matches, connect


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return shop.write_extract(spark, tmp_path_factory.mktemp("shop"))


@pytest.fixture
def merged_shuffles(spark, folder, as_if_large, monkeypatch):
    """Validate a query's result and return the first key of each shuffle that AQE coalesced."""
    monkeypatch.setattr(skew, "SIZED_INPUT_BYTES", 0, raising=False)

    def get_coalesced_shuffle_keys(query_name):
        result_df = QUERIES[query_name](spark, folder)
        assert_matches(
            result_df, connect(folder).sql(SqlStatementRegistry().text(query_name))
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return set(
            re.findall(
                r"AQEShuffleRead coalesced\n.*\n.*hashpartitioning\((\w+)#", plan
            )
        )

    return get_coalesced_shuffle_keys


def test_relationship_violations_shuffles_are_not_coalesced(merged_shuffles):
    assert merged_shuffles("relationship_violations") == set()


def test_unique_violations_shuffles_are_not_coalesced(merged_shuffles):
    assert merged_shuffles("unique_violations") == set()


def test_top_products_order_id_shuffle_is_not_coalesced(merged_shuffles):
    assert "order_id" not in merged_shuffles("top_products")


def test_dim_products_has_no_aggregation_buffers_per_product_and_order(
    spark, folder, merged_shuffles
):
    assert "order_id" not in merged_shuffles("dim_products")
    plan = (
        QUERIES["dim_products"](spark, folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    agg_functions = re.findall(
        r"keys=\[product_id#\w+, order_id#\w+\], functions=\[(.*?)\]", plan
    )
    assert set(agg_functions) == {""}


def test_dim_customers_order_id_shuffle_is_not_coalesced(merged_shuffles):
    assert "order_id" not in merged_shuffles("dim_customers")
