"""Tests that large builds minimize shuffle and write volume without changing the results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from cupel.crosscheck import SqlStatementRegistry
from cupel.governance import dictionary, glossary, inventory
from cupel.models.layers import Layers
from cupel.plans.rebuild import rebuild_selection
from cupel.plans.restate import count_changes
from cupel.queries import QUERIES
from cupel.run import Run
from cupel.sources import buckets
from cupel.sources.extract import read_bronze
from cupel.sources.warehouse import (
    GOLD_MODELS,
    ORDER_KEYED_SILVER_MODELS,
    SILVER_MODELS,
    Warehouse,
)
from tests import shop
from tests.compare import assert_matches, connect


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return shop.write_extract(spark, tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="module")
def built(spark, folder, tmp_path_factory):
    """Build a warehouse with a reduced bucket size so the small test dataset is bucketed."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(buckets, "INPUT_BYTES_PER_BUCKET", 8 * 1024, raising=False)
        rebuild_selection(warehouse, Run(shop.AS_OF), bronze=read_bronze(spark, folder))
    return warehouse


def get_shuffles(df):
    """Return the partition keys and column names of each hash shuffle in the physical plan."""

    def walk_plan(node):
        description = node.simpleString(100)
        if description.startswith("Exchange hashpartitioning"):
            yield re.findall(r"(\w+)#", description), set(node.schema().fieldNames())
        children = node.children()
        for index in range(children.size()):
            yield from walk_plan(children.apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan().initialPlan()))


def test_large_build_enables_bucketing_automatically(built, folder):
    for name in (*ORDER_KEYED_SILVER_MODELS, "fact_sales"):
        assert ".buckets" in built.derived(name).location()
    for name in (*ORDER_KEYED_SILVER_MODELS, *GOLD_MODELS):
        expected = connect(folder).sql(SqlStatementRegistry().text(name))
        assert_matches(built.read(name).drop("_loaded_at"), expected)


def test_identically_bucketed_versions_are_compared_without_shuffle(
    spark, warehouse, setting
):
    setting(buckets.BUCKETS_SETTING, "4")
    table = warehouse.derived("fact_sales")
    base_df = spark.range(100).select(
        col("id").alias("order_id"), lit(1).alias("units")
    )
    table.replace(base_df.union(base_df.filter("order_id = 50")), "before")
    updated_df = base_df.filter("order_id > 2").withColumn(
        "units", expr("if(order_id < 8, NULL, 1)")
    )
    table.replace(updated_df, "after")
    changes_df = count_changes(table.read("before"), table.read("after"))
    assert get_shuffles(changes_df) == []
    assert changes_df.collect() == [(101, 9, 5, 97)]


@pytest.mark.parametrize("name", ["fact_sales", "fact_shipment_performance"])
def test_customer_join_shuffles_only_key_columns_of_orders(
    built, folder, as_if_large, name
):
    df = Layers.over(built.read_all(SILVER_MODELS), shop.AS_OF)[name]
    shuffled_columns = set().union(*(columns for _, columns in get_shuffles(df)))
    assert "customer_state" in shuffled_columns
    assert shuffled_columns.isdisjoint(
        {"order_date", "order_total", "channel", "carrier", "sum"}
    )
    assert_matches(df, connect(folder).sql(SqlStatementRegistry().text(name)))


@pytest.mark.parametrize("name", ["stg_order_items", "dim_customers"])
def test_models_use_zstd_and_compact_parquet_encodings(built, name):
    path = built.read(name).select("_metadata.file_path").first()[0]
    id_metadata = pq.read_metadata(path.removeprefix("file:")).row_group(0).column(0)
    assert id_metadata.compression == "ZSTD"
    assert {"DELTA_BINARY_PACKED", "RLE_DICTIONARY"} & set(id_metadata.encodings)


@pytest.mark.parametrize("name", ["daily_sales", "fact_daily_revenue"])
def test_daily_sums_are_not_shuffled_per_customer_or_product(spark, folder, name):
    df = QUERIES[name](spark, folder)
    composite_date_keys = [
        keys for keys, _ in get_shuffles(df) if keys[0].endswith("_date") and keys[1:]
    ]
    assert {keys[-1] for keys in composite_date_keys} == {"gid"}
    assert_matches(df, connect(folder).sql(SqlStatementRegistry().text(name)))


@pytest.mark.parametrize("name", ORDER_KEYED_SILVER_MODELS)
def test_silver_bucketing_does_not_shuffle_derived_columns(
    spark, folder, as_if_large, name
):
    layers = Layers.over(read_bronze(spark, folder), shop.AS_OF)
    layers.buckets = 4
    bucketed_df = layers[name].repartition(4, "order_id")
    shuffled_columns = set().union(
        *(columns for _, columns in get_shuffles(bucketed_df))
    )
    assert "order_id" in shuffled_columns
    assert shuffled_columns.isdisjoint(
        {"is_high_value", "line_total", "days_to_payment", "shipping_speed"}
    )
    assert_matches(bucketed_df, connect(folder).sql(SqlStatementRegistry().text(name)))


def test_bucketed_models_preserve_descriptions_and_file_metadata(built):
    tables = dictionary.data_dictionary(built).filter("column_name = '*'").collect()
    assert {row.model: row.description for row in tables} == glossary.TABLE_DESCRIPTIONS
    sales_df = built.read("fact_sales")
    assert ".buckets" in sales_df.inputFiles()[0]
    assert (
        dictionary.get_table_description(sales_df)
        == glossary.TABLE_DESCRIPTIONS["fact_sales"]
    )
    assert (
        inventory.build_table_catalog({"fact_sales": sales_df}).first().row_count
        == sales_df.count()
    )
