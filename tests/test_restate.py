"""Test that restated tables match a full rebuild and change counts match multiset differences."""

from collections import Counter

import pytest

from cupel.crosscheck import SqlStatementRegistry
from cupel.plans import steps
from cupel.plans.restate import ORDER_DEPENDENT_TABLES, restate
from cupel.sources.extract import EXTRACT_DATE, read_bronze, read_table
from cupel.sources.warehouse import DERIVED_TABLES
from tests.compare import assert_matches, connect


def fetch_row_multiset(conn, model):
    relation = conn.sql(SqlStatementRegistry().text(model))
    non_double_cols = [
        name
        for name, dtype in zip(relation.columns, relation.types)
        if str(dtype) != "DOUBLE"
    ]
    return Counter(relation.select(*non_double_cols).fetchall())


def test_restatement_is_resumable_idempotent_and_reversible(
    spark, extracts, warehouse, monkeypatch
):
    extract_dir = str(extracts / "sf0.001")
    bronze = read_bronze(spark, extract_dir)
    prior_df = read_table(spark, extract_dir, "orders_prior")
    prior_conn = connect(extract_dir)
    current_conn = connect(extract_dir)
    prior_conn.sql("CREATE OR REPLACE VIEW bronze_orders AS FROM bronze_orders_prior")
    expected = {}
    for model in (name.removeprefix("customer_") for name in ORDER_DEPENDENT_TABLES):
        before = fetch_row_multiset(prior_conn, model)
        after = fetch_row_multiset(current_conn, model)
        expected[model] = (
            before.total(),
            (before - after).total(),
            (after - before).total(),
            after.total(),
        )

    def run_restatement(*order_snapshots):
        rows = restate(warehouse, bronze, *order_snapshots, EXTRACT_DATE).collect()
        return {row.model: row[1:] for row in rows}

    def fail_on_second_scoring(warehouse, *args, score_customers=steps.score_customers):
        if warehouse.derived("customer_rfm_scores").labels():
            raise InterruptedError
        return score_customers(warehouse, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(steps, "score_customers", fail_on_second_scoring)
        run_restatement(prior_df, bronze["orders"])
    for _ in range(2):
        assert run_restatement(prior_df, bronze["orders"]) == expected
        for name in DERIVED_TABLES:
            assert len(warehouse.derived(name).labels()) == 1 + (
                name in ORDER_DEPENDENT_TABLES
            )
    assert (
        warehouse.read_consistent()["stg_orders"].count() == expected["stg_orders"][-1]
    )

    assert run_restatement(bronze["orders"], prior_df) == {
        name: row[::-1] for name, row in expected.items()
    }
    restored_df = warehouse.read("fact_sales").drop("_loaded_at")
    assert_matches(
        restored_df, prior_conn.sql(SqlStatementRegistry().text("fact_sales"))
    )
