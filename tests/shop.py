"""Test data builders for a small shop. All people and contact details are fictional."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.models.layers import Layers
from cupel.operators.frames import create_small_dataframe
from cupel.sources.feeds import FEEDS
from cupel.sources.warehouse import Warehouse

AS_OF = date(2024, 6, 30)

# One valid row per feed. Together they pass every quality gate.
VALID_ROWS = {
    "customers": (
        1,
        "Ada",
        "Example",
        "ada@example.com",
        "555-0100",
        "Exampleton",
        "qa",
        "00100",
        "vip",
        "2024-01-01 09:00:00",
    ),
    "orders": (10, 1, "2024-06-01", "completed", "web", "180.00"),
    "order_items": (100, 10, 5, 2, "100.00", "20.00"),
    "products": (5, "Kite", "Toys", "Outdoor", "Acme", "100.00", "60.00", 500),
    "payments": (200, 10, "paypal", "180.00", "2024-06-01", "completed"),
    "shipments": (
        300,
        10,
        "Post",
        "T1",
        "2024-06-02 23:00:00",
        "2024-06-07 01:00:00",
        "delivered",
    ),
}

# Empty overrides that produce the default valid row for every feed.
ONE_ROW_PER_FEED = {feed: [{}] for feed in FEEDS}

_PARSERS = {
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def make_record(feed: str, overrides: dict) -> dict:
    """Return the feed's valid row with overrides applied. Amounts, dates and times are strings."""
    defaults = dict(zip(FEEDS[feed].columns, VALID_ROWS[feed]))
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def table(spark: SparkSession, feed: str, *row_overrides: dict) -> DataFrame:
    """Build a bronze DataFrame with one `make_record` row per set of overrides."""

    def parse_value(name, value):
        parser = _PARSERS.get(FEEDS[feed].columns[name].partition("(")[0])
        return parser(value) if parser and value is not None else value

    rows = [
        [parse_value(*field) for field in make_record(feed, overrides).items()]
        for overrides in row_overrides
    ]
    return create_small_dataframe(spark, rows, FEEDS[feed].schema)


def bronze(spark: SparkSession, **feed_overrides: list[dict]) -> dict[str, DataFrame]:
    """Build all six bronze tables. Unspecified feeds default to a single valid row."""
    return {feed: table(spark, feed, *feed_overrides.get(feed, [{}])) for feed in FEEDS}


def build_layers(spark: SparkSession, **feed_overrides: list[dict]) -> Layers:
    """Build the model layers from the tables returned by `bronze`."""
    return Layers.over(bronze(spark, **feed_overrides), AS_OF)


def write_extract(spark: SparkSession, output_dir: Path) -> str:
    """Write 200 orders with skewed customer and product keys, plus duplicate, null and orphan ids."""

    def make_ids(count):
        return [*range(count), 1, 2, None]

    def make_skewed_key(i, num_keys):
        return 1 if i % 3 == 0 else i % num_keys

    feed_overrides = {
        "customers": [
            {
                "customer_id": key,
                "email": f"c{i % 58}@example.com",
                "state": f"s{i % 7}",
            }
            for i, key in enumerate(make_ids(60))
        ],
        "products": [
            {"product_id": key, "cost_price": f"{i}.25"}
            for i, key in enumerate(make_ids(40))
        ],
        "orders": [
            {
                "order_id": key,
                "customer_id": make_skewed_key(i, 64),
                "order_date": f"2024-06-{1 + i % 9:02d}" if i % 50 else None,
                "status": ("completed", "returned", "cancelled", None)[i % 4],
                "total_amount": f"{i * 31 - 20}.10",
            }
            for i, key in enumerate([*make_ids(200), 5, 6])
        ],
        "order_items": [
            {
                "order_item_id": key,
                "order_id": i % 204 if i % 97 else None,
                "product_id": make_skewed_key(i, 44) if i % 89 else None,
                "quantity": 1 + i % 5,
            }
            for i, key in enumerate(make_ids(500))
        ],
        "payments": [
            {"payment_id": key, "order_id": i % 203}
            for i, key in enumerate(make_ids(250))
        ],
        "shipments": [
            {"shipment_id": key, "order_id": i} for i, key in enumerate(make_ids(202))
        ],
    }
    for feed, df in bronze(spark, **feed_overrides).items():
        df.coalesce(2).write.parquet(str(output_dir / f"bronze_{feed}.parquet"))
    return str(output_dir)


def append(warehouse: Warehouse, label: str, **feed_overrides: list[dict]) -> None:
    """Append rows to the specified bronze tables in the warehouse."""
    for feed, row_overrides in feed_overrides.items():
        batch_df = table(warehouse.spark, feed, *row_overrides).withColumn(
            "file_path", lit(label)
        )
        warehouse.bronze(feed).append(batch_df, label)


def write_landing_files(landing_dir: Path, **feed_overrides: list[dict]) -> None:
    """Write one CSV file for each specified feed."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for feed, row_overrides in feed_overrides.items():
        with (landing_dir / f"{feed}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, list(FEEDS[feed].columns))
            writer.writeheader()
            writer.writerows(
                make_record(feed, overrides) for overrides in row_overrides
            )


def make_column_overrides(
    column: str, values, key_column: str | None = None
) -> list[dict]:
    """Return one override of `column` per value, numbering `key_column` from 0 if given."""
    return [
        {column: value, **({key_column: i} if key_column else {})}
        for i, value in enumerate(values)
    ]


def column(df: DataFrame, name: str, order: str | None = None) -> list:
    """Collect a column's values, sorted by `order` (the first column by default)."""
    return [row[name] for row in df.orderBy(order or df.columns[0]).collect()]


def copy_extract(source: Path, target: Path, transform) -> str:
    """Copy an extract's warehouse tables, applying `transform(name, table)` to each."""
    target.mkdir(exist_ok=True)
    for pattern in ("bronze_*", "landing_*", "metric_*", "table_catalog*", "tag_*"):
        for path in source.glob(pattern):
            transformed: pa.Table = transform(path.stem, pq.read_table(path))
            pq.write_table(transformed, target / path.name)
    return str(target)
