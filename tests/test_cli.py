"""End-to-end tests for the warehouse CLI."""

import json

import pytest

from cupel.cli import main
from cupel.sources.warehouse import Warehouse
from tests import shop


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    shop.write_landing_files(base_dir / "landing", **shop.ONE_ROW_PER_FEED)
    assert cupel(base_dir, "run", base_dir / "landing", "--as-of", shop.AS_OF) == 0
    return base_dir


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, str(folder / "warehouse"))


def cupel(base_dir, command, *args):
    return main([command, *map(str, (base_dir / "warehouse", *args))])


def test_rerun_is_idempotent(folder):
    files_before = set(folder.glob("warehouse/**/*.parquet"))
    assert cupel(folder, "run", folder / "landing", "--as-of", shop.AS_OF) == 0
    assert cupel(folder, "ingest", folder / "landing", "--once") == 0
    assert set(folder.glob("warehouse/**/*.parquet")) == files_before


def test_quality_failures_return_nonzero_exit_code(folder, extracts, tmp_path, capsys):
    assert cupel(folder, "expect") == 0
    assert cupel(folder, "expect", "--extract", extracts / "sf0.001") == 1
    assert cupel(tmp_path, "refresh", "--extract", extracts / "sf0.001") == 1
    assert "gold      SKIPPED GATE 1 FAILED" in capsys.readouterr().out


def test_column_tests_can_be_configured(folder, capsys):
    entry = dict(
        test="accepted_values", model="stg_orders", column="channel", allowed=["phone"]
    )
    (folder / "tests.json").write_text(json.dumps([entry]))
    assert cupel(folder, "test", "--config", folder / "tests.json") == 1
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "FAILED model=stg_orders column_name=channel test=accepted_values failures=1",
        "1 failed",
    ]


def test_governance_reports_are_published(folder, warehouse):
    entry = {"metric": "UNITS", "table": "order_items", "aggregate": "sum(quantity)"}
    (folder / "metrics.json").write_text(json.dumps([entry]))
    assert cupel(folder, "metrics", "--config", folder / "metrics.json") == 0
    assert cupel(folder, "tag", "--derived-pii") == 0
    assert cupel(folder, "publish", "governance") == 0

    def read_report(name):
        return warehouse.report(name).read()

    assert read_report("governance_overview").collect() == [(19, 20, 14, 38, 38, 0)]
    assert read_report("metric_scorecard").collect() == [(35, 0, 38)]
    assert (
        shop.column(read_report("layer_reconciliation"), "counts_match") == ["Yes"] * 3
    )
    assert shop.column(read_report("table_inventory"), "row_count") == [1] * 20


def test_layers_are_exposed_as_sql_views_with_tags(spark, folder, capsys):
    statement = "SELECT sum(quantity) AS units FROM gold.fact_sales NATURAL JOIN bronze.order_items"
    assert cupel(folder, "tag") == 0
    assert cupel(folder, "views", "--sql", statement) == 0
    assert "|units|\n+-----+\n|2    |" in capsys.readouterr().out
    properties = dict(spark.sql("SHOW TBLPROPERTIES gold.dim_dates").collect())
    assert properties["DATA_CLASSIFICATION"] == "PUBLIC"
    assert spark.catalog.getTable("gold.dim_dates").description.startswith(
        "A calendar day"
    )
    assert ("year_num", "int", "The calendar year.") in spark.sql(
        "DESC gold.dim_dates"
    ).collect()


def test_full_sql_result_is_stored(folder, warehouse):
    statement = "SELECT explode(sequence(1, 1500)) AS number FROM gold.fact_sales"
    assert cupel(folder, "views", "--sql", statement) == 0
    assert warehouse.report("sql").read().count() == 1500


def test_live_tables(folder, warehouse):
    assert cupel(folder, "live", "--once") == 0
    assert (
        "RocksDB"
        in (folder / "warehouse/checkpoints/daily_revenue/offsets/0").read_text()
    )
    assert shop.column(warehouse.live_daily_revenue.read(), "net_revenue") == [180]
    assert shop.column(warehouse.live_payment_outcomes.read(), "payment_outcome") == [
        "CLEAN"
    ]


def test_analyses_and_violations_are_published(folder, warehouse):
    assert cupel(folder, "publish", "analyses", "--as-of", shop.AS_OF) == 0
    assert cupel(folder, "publish", "violations") == 0
    for subject, row_count in (("analyses", 1), ("violations", 0)):
        manifest = warehouse.report(f"{subject}_manifest").read()
        assert shop.column(manifest, "row_count") == [row_count] * 4


def test_publish_requires_prior_refresh(spark, tmp_path, caplog):
    assert cupel(tmp_path, "publish", "business") == 1
    assert "run a refresh" in caplog.text


def test_extract_query_result_is_stored(folder, warehouse, extracts):
    assert cupel(folder, "query", extracts / "sf0.001", "feed_freshness") == 0
    assert warehouse.report("query_feed_freshness").read().count() == 6


def test_snapshot_merge_is_idempotent(folder, warehouse, extracts):
    snapshot_paths = [
        extracts / f"sf0.001/bronze_{name}.parquet"
        for name in ("orders_prior", "orders")
    ]
    for _ in range(2):
        assert cupel(folder, "merge", *snapshot_paths) == 0
        assert len(warehouse.merged_orders.labels()) == 2


def test_governance_handles_missing_feeds(spark, tmp_path):
    shop.write_landing_files(tmp_path / "landing", orders=[{}])
    assert cupel(tmp_path, "backfill", tmp_path / "landing") == 0
    assert cupel(tmp_path, "metrics") == 0
    assert cupel(tmp_path, "publish", "governance") == 0
    reconciliation_df = (
        Warehouse(spark, str(tmp_path / "warehouse"))
        .report("layer_reconciliation")
        .read()
    )
    assert ("ORDERS", 1, 0, 0, "No") in reconciliation_df.collect()


def test_restatement_preserves_configured_descriptions(spark, extracts, tmp_path):
    extract_dir = extracts / "sf0.001"
    config_path = tmp_path / "descriptions.json"
    config_path.write_text(
        json.dumps([{"model": "fact_sales", "description": "A sale."}])
    )
    snapshot_paths = [
        extract_dir / f"bronze_{name}.parquet" for name in ("orders", "orders_prior")
    ]
    common_args = ("--extract", extract_dir, "--as-of", shop.AS_OF)
    assert cupel(tmp_path, "describe", "--config", config_path, *common_args) == 0
    assert cupel(tmp_path, "restate", *snapshot_paths, *common_args) == 0
    assert cupel(tmp_path, "publish", "dictionary") == 0
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    restatement_row = (
        warehouse.report("restatement").read().filter("model = 'fact_sales'").first()
    )
    entry = (
        "gold",
        "fact_sales",
        "*",
        None,
        None,
        restatement_row.rows_after,
        "A sale.",
    )
    assert entry in warehouse.report("data_dictionary").read().collect()
