"""Check that queries return the same columns, types and rows as their DuckDB reference SQL."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from cupel.crosscheck import SqlStatementRegistry
from cupel.models.layers import MODEL_KEYS
from cupel.queries import QUERIES
from tests import shop
from tests.compare import assert_matches, connect

STATEMENTS = SqlStatementRegistry()

# Column to skew in each table: about a third of the rows get the same value.
HOT_COLUMNS = {
    "bronze_customers": "email",
    "bronze_orders": "customer_id",
    "bronze_order_items": "product_id",
    "bronze_payments": "order_id",
    "bronze_shipments": "order_id",
}

JOIN_QUERIES = (
    *MODEL_KEYS,
    "relationship_violations",
    "detect_anomalies",
    "rfm_scores",
    "duplicate_customer_groups",
    "net_order_changes",
    "merge_order_changes",
)


def roughen(name: str, table: pa.Table) -> pa.Table:
    """Inject key skew, nulls in every column, and duplicate rows into a bronze table."""
    if not name.startswith("bronze_"):
        return table
    rng = random.Random(name)
    rows = table.to_pylist()
    for row in rows[1:]:
        if name in HOT_COLUMNS and rng.random() < 1 / 3:
            row[HOT_COLUMNS[name]] = rows[0][HOT_COLUMNS[name]]
        row.update({column: None for column in row if rng.random() < 0.03})
    return pa.Table.from_pylist(
        rows + rng.choices(rows, k=len(rows) // 10), table.schema
    )


@pytest.fixture(scope="module")
def rough_extract(extracts, tmp_path_factory):
    return shop.copy_extract(
        extracts / "sf0.001", tmp_path_factory.mktemp("rough"), roughen
    )


@pytest.fixture(scope="module")
def comparisons(spark, extracts, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    extract_dir = str(extracts / "sf0.001")

    def compare(name):
        assert_matches(
            QUERIES[name](spark, extract_dir),
            connect(extract_dir).sql(STATEMENTS.text(name)),
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_large_table_plans_match_sql_on_dirty_data(
    spark, rough_extract, as_if_large, setting, name
):
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    expected = connect(rough_extract).sql(STATEMENTS.text(name))
    assert_matches(QUERIES[name](spark, rough_extract), expected)
