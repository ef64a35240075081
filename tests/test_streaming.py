"""Test exactly-once stream processing across batch boundaries, crashes and restarts."""

import os
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from cupel.models import facts
from cupel.sources.dialects import STRICT
from cupel.sources.landing import LandingFile, LandingFolder
from cupel.sources.tables import AppendTable, KeyedTable
from cupel.sources.warehouse import Warehouse
from cupel.streaming import change_feed, ingest, live_totals, watch
from cupel.streaming.micro_batches import await_all
from tests import shop


@pytest.fixture
def root(tmp_path) -> Path:
    landing_dir = tmp_path / "landing [é] 50%"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def crash_after(monkeypatch):
    """Return a runner that crashes a job after a table write, before the micro-batch commits."""

    def run_with_crash(table_class, method_name, job):
        original_write = getattr(table_class, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise InterruptedError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(table_class, method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job()

    return run_with_crash


def collect_backfill_counts(report_df):
    return {row.feed: row[1:] for row in report_df.collect() if row.total_rows}


def test_backfill_loads_each_file_once_regardless_of_age(spark, root, warehouse):
    landing = LandingFolder(spark, str(root))
    assert collect_backfill_counts(ingest.backfill(landing, warehouse)) == {}
    shop.write_landing_files(root / "monday", orders=[{}, {}, {"total_amount": "many"}])
    assert collect_backfill_counts(ingest.backfill(landing, warehouse)) == {
        "orders": (2, 2)
    }

    shop.write_landing_files(
        root / "old {copy}", orders=[{"status": None}], products=[{}]
    )
    os.utime(root / "old {copy}" / "orders.csv", (10**9, 10**9))
    assert collect_backfill_counts(ingest.backfill(landing, warehouse)) == {
        "orders": (1, 3),
        "products": (1, 1),
    }
    assert collect_backfill_counts(ingest.backfill(landing, warehouse)) == {
        "orders": (0, 3),
        "products": (0, 1),
    }
    assert sorted(ingest.get_load_history(warehouse).collect()) == [
        ("orders", "monday/orders.csv", 2, 10, 10, 0),
        ("orders", "old {copy}/orders.csv", 1, 10, 10, 1),
        ("products", "old {copy}/products.csv", 1, 5, 5, 0),
    ]
    rejected_row = ("orders", "monday/orders.csv", "10", "total_amount", "many")
    assert warehouse.quarantine.read().collect() == [rejected_row]


def test_ingest_retry_after_mid_batch_crash_adds_no_duplicates(
    spark, root, warehouse, crash_after
):
    landing = LandingFolder(spark, str(root), split_above=200)
    shop.write_landing_files(root, orders=[{}] * 9 + [{"order_id": "x"}], payments=[{}])
    crash_after(AppendTable, "append", lambda: ingest.backfill(landing, warehouse))
    assert collect_backfill_counts(ingest.backfill(landing, warehouse)) == {
        "orders": (0, 9),
        "payments": (0, 1),
    }
    assert warehouse.quarantine.read().count() == 1


def test_hidden_files_load_once_even_if_more_arrive_before_a_retry(
    spark, root, warehouse, crash_after
):
    landing = LandingFolder(spark, str(root))
    shop.write_landing_files(root / "_eu", orders=[{}])
    (root / "10:30 orders.csv").write_text("header\n1" + "," * 21_000)
    crash_after(AppendTable, "append", lambda: ingest.backfill(landing, warehouse))
    shop.write_landing_files(root / ".late", orders=[{}])
    for _ in range(2):
        ingest.backfill(landing, warehouse)
        paths = shop.column(warehouse.bronze("orders").read(), "file_path")
        assert paths == [".late/orders.csv", "10:30 orders.csv", "_eu/orders.csv"]


def test_missing_file_is_rejected_and_remaining_files_load(spark, root, warehouse):
    shop.write_landing_files(root, orders=[{}], products=[{}])
    feed_by_path = {
        "orders.csv": "orders",
        "gone/orders.csv": "orders",
        "products.csv": "products",
    }
    files = [LandingFile(path, 99, feed) for path, feed in feed_by_path.items()]
    ingest.load_files(LandingFolder(spark, str(root)), warehouse, files, "batch")
    assert [warehouse.read(feed).count() for feed in ("orders", "products")] == [1, 1]
    (rejected_file,) = warehouse.refused_files.read().collect()
    assert (
        rejected_file.file_path == "gone/orders.csv"
        and "FileNotFound" in rejected_file.reason
    )


def test_transient_error_propagates_without_rejecting_files(
    spark, root, warehouse, monkeypatch
):
    def raise_timeout(*args):
        raise PySparkException("timed out")

    shop.write_landing_files(root, orders=[{}])
    monkeypatch.setattr(LandingFolder, "records", raise_timeout)
    with pytest.raises(PySparkException, match="timed out"):
        ingest.load_feed(LandingFolder(spark, str(root)), warehouse, "orders", "batch")
    assert warehouse.refused_files.batches() == 0


def wait_for_batches(*tables):
    deadline = time.monotonic() + 120
    while not all(table.batches() for table in tables):
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_backfill_skips_files_processed_by_streaming_ingest(spark, root, warehouse):
    landing = LandingFolder(spark, str(root), STRICT)
    query = ingest.start_ingest(
        landing, warehouse, every="100 milliseconds", files_per_batch=1
    )
    try:
        shop.write_landing_files(
            root.parent / "upload", orders=[{}], payments=[{}, {"amount": "N/A"}]
        )
        (root.parent / "upload").rename(root / "upload")
        wait_for_batches(warehouse.bronze("orders"), warehouse.refused_files)
        shop.write_landing_files(root.parent / "upload", products=[{}])
        (root.parent / "upload").rename(root / "_hidden")
        wait_for_batches(warehouse.bronze("products"))
    finally:
        query.stop()
    assert collect_backfill_counts(ingest.backfill(landing, warehouse)) == {
        "orders": (0, 1),
        "products": (0, 1),
    }
    assert shop.column(warehouse.refused_files.read(), "file_path") == [
        "upload/payments.csv"
    ]


def test_change_feed_delivers_each_row_exactly_once(
    spark, warehouse, tmp_path, crash_after
):
    consumer = Warehouse(spark, str(tmp_path / "consumer"))

    def consume_changes():
        await_all(*change_feed.start_change_feeds(warehouse, consumer, every=None))

    shop.append(warehouse, "before", orders=[{}, {}])
    crash_after(AppendTable, "append", consume_changes)
    shop.append(
        warehouse,
        "after",
        orders=shop.make_column_overrides("order_id", [None, 10, 12]),
    )
    for _ in range(2):
        consume_changes()
        stats_by_feed = {
            row.feed: row[1:]
            for row in change_feed.summarize_consumer_tables(consumer).collect()
        }
        assert (stats_by_feed["orders"], stats_by_feed["payments"]) == (
            (5, 1, 2, 12),
            (0, 0, 0, None),
        )
    assert Counter(consumer.read("orders").collect()) == Counter(
        warehouse.read("orders").collect()
    )


def test_refresh_runs_once_per_change_and_keeps_tables_if_quality_gates_fail(
    warehouse, crash_after
):
    def refresh_if_changed():
        await_all(watch.start_refresh_on_change(warehouse, shop.AS_OF, every=None))

    shop.append(warehouse, "first", **shop.ONE_ROW_PER_FEED)
    crash_after(AppendTable, "append", refresh_if_changed)
    refresh_if_changed()
    shop.append(warehouse, "header only", orders=[])
    refresh_if_changed()
    shop.append(warehouse, "repeat", orders=[{}], payments=[{}, {}])
    refresh_if_changed()
    refresh_if_changed()

    first_run, second_run = warehouse.refresh_log.read().orderBy("batch_no").collect()
    assert first_run[3:9] == ("PASSED", "PASSED", "PASSED", 1, 1, 180)
    assert second_run[3:9] == ("FAILED", "SKIPPED", "SKIPPED", 1, 1, 180)
    assert {feed: n for feed, n in second_run.new_rows.items() if n} == {
        "orders": 1,
        "payments": 2,
    }
    assert warehouse.profile_log.read().count() == 2 * 135


def make_random_rows(seed, **choices):
    rng = random.Random(seed)
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(90)
    ]


def stream_in_batches(warehouse, crash_after, start_stream, feed, rows):
    def run_stream():
        await_all(start_stream(warehouse, every=None))

    shop.append(warehouse, "early", **{feed: rows[:40]})
    run_stream()
    shop.append(warehouse, "late", **{feed: rows[40:85]})
    crash_after(KeyedTable, "upsert", run_stream)
    shop.append(warehouse, "latest", **{feed: rows[85:]})
    run_stream()


def test_streaming_daily_revenue_matches_batch_fact_table(
    spark, warehouse, crash_after
):
    orders = make_random_rows(
        1,
        order_id=[None, *range(12)],
        customer_id=[None, 1, 1, 1, 2, 3],
        order_date=[None, "2001-01-01", *(f"2024-06-0{day}" for day in range(1, 6))],
        status=[None, " cancelled", "Returned", "completed"],
        total_amount=[None, "-1", "0", "7.25", "19.99", "120"],
    )
    stream_in_batches(
        warehouse, crash_after, live_totals.start_daily_revenue, "orders", orders
    )
    live_df = warehouse.live_daily_revenue.read()
    batch_df = facts.aggregate_daily_orders(
        shop.build_layers(spark, orders=orders)["stg_orders"]
    )
    assert Counter(live_df.collect()) == Counter(
        batch_df.select(live_df.columns).collect()
    )


def test_restart_with_new_checkpoint_does_not_double_count(
    warehouse, tmp_path, monkeypatch
):
    shop.append(warehouse, "all", orders=[{}])
    for checkpoint in (tmp_path / "lost", tmp_path / "new"):
        monkeypatch.setattr(
            warehouse, "checkpoint", lambda stream, path=checkpoint: str(path)
        )
        await_all(live_totals.start_daily_revenue(warehouse, every=None))
    assert shop.column(warehouse.live_daily_revenue.read(), "total_orders") == [1]


def test_streaming_payment_outcomes_match_batch_fact_table(
    spark, warehouse, crash_after
):
    payments = make_random_rows(
        2,
        order_id=[None, *range(30)],
        payment_date=[None, "2001-01-01", "2024-06-01"],
        status=[None, " failed", "Refunded", "completed", "pending"],
        amount=[None, "-1", "0", "7.25", "19.99"],
    )
    stream_in_batches(
        warehouse, crash_after, live_totals.start_payment_outcomes, "payments", payments
    )
    layers = shop.build_layers(
        spark,
        orders=shop.make_column_overrides("order_id", range(30)),
        payments=payments,
    )
    attempted_df = layers["fact_payment_summary"].filter("total_payment_attempts > 0")
    batch_df = attempted_df.select(
        "order_id",
        "total_payment_attempts",
        "total_amount_completed",
        "total_amount_refunded",
        "last_payment_date",
        "payment_outcome",
    )
    assert Counter(warehouse.live_payment_outcomes.read().collect()) == Counter(
        batch_df.collect()
    )
