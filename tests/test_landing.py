"""Tests for routing and parsing landing files. The malformed records below are synthetic."""

import csv
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from cupel.operators.frames import create_small_dataframe
from cupel.scratch import checkpoint_to_parquet
from cupel.sources import routing, schemas, split_csv
from cupel.sources.dialects import LENIENT, STRICT
from cupel.sources.feeds import ORDERS, SHIPMENTS
from cupel.sources.landing import LandingFile, LandingFolder
from tests import shop


@pytest.fixture
def root(tmp_path):
    """Create a landing folder whose name must not affect routing or be treated as a glob."""
    folder = tmp_path / "shipments [é] 50%"
    folder.mkdir()
    return folder


def read_feed_records(landing, feed):
    files = [
        LandingFile(*row) for row in landing.files().collect() if row.feed == feed.name
    ]
    return landing.records(feed, files)


def write(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(text.encode(errors="surrogateescape"))


@pytest.fixture(params=[10**9, 0], ids=["whole files", "split files"])
def load(request, spark, root):
    def load_files(feed, files, dialect=LENIENT):
        write(root, files)
        landing = LandingFolder(spark, str(root), dialect, split_above=request.param)
        return landing.sort_out(
            feed, checkpoint_to_parquet(read_feed_records(landing, feed), "records")
        )

    return load_files


def test_files_are_routed_to_all_matching_feeds(spark, root):
    expected = {
        ("orders.csv", "orders"),
        ("a+b é/orders_v2.csv", "orders"),
        ("order_items.csv", "order_items"),
        ("payments/batch 7.csv", "payments"),
        ("payments_for_orders.csv", "payments"),
        ("payments_for_orders.csv", "orders"),
        ("_eu/customers.csv", "customers"),
        (".customers.csv", "customers"),
        ("orders_backup.csv", None),
        ("orders.csv.tmp", None),
        ("Customers.CSV", None),
    }
    for name, _ in expected:
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text("header\n")
    files_df = LandingFolder(spark, str(root)).files().select("file_path", "feed")
    assert Counter(files_df.collect()) == Counter(expected)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_lenient_dialect_parses_fields(load, ending):
    records = [
        "any,header",
        ' 1 , 2 , 2024-02-29 , "a,""b""" ," two\nlines\t", 12.50 ',
        '2,NULL,null,"N/A",n/a,""',
        "3,4",
        "",
        '4,5,2024-06-01,Véluna,"x\r\ny",+.5,surplus,fields',
    ]
    valid_df, rejected_df, _ = load(
        ORDERS, {"day 1/orders.csv": ending.join(records) + ending}
    )
    assert rejected_df.isEmpty()
    assert valid_df.orderBy("order_id").collect() == [
        ("day 1/orders.csv", None, None, None, None, None, None),
        (
            "day 1/orders.csv",
            1,
            2,
            date(2024, 2, 29),
            'a,"b"',
            " two\nlines\t",
            Decimal("12.5"),
        ),
        ("day 1/orders.csv", 2, None, None, None, None, None),
        ("day 1/orders.csv", 3, 4, None, None, None, None),
        (
            "day 1/orders.csv",
            4,
            5,
            date(2024, 6, 1),
            "Véluna",
            "x\r\ny",
            Decimal("0.5"),
        ),
    ]


def test_parser_trims_only_spaces_and_loses_no_data(load):
    wide_record = "4,,,a\rb" + "," * 21_000
    records = [
        "",
        "1,,,A\uffffB,\tweb\t",
        "\t2",
        "\x003",
        "  ",
        wide_record,
        '5,,,"open',
    ]
    files = {
        "orders.csv": "\n".join(records) + "\n",
        "orders_2.csv": "order_id\n\n6,,, a\t \r\n",
    }
    valid_df, rejected_df, _ = load(ORDERS, files)
    assert Counter(
        valid_df.select("order_id", "status", "sales_channel").collect()
    ) == {
        (1, "A\uffffB", "\tweb\t"): 1,
        (4, "a\rb", None): 1,
        (6, "a\t", None): 1,
        (None, None, None): 2,
    }
    assert sorted(row.bad_value for row in rejected_df.collect()) == [
        "\x003",
        "\t2",
        '5,,,"open',
    ]


def test_hidden_files_are_loaded(load):
    names = [
        "orders.csv",
        "_orders.csv",
        ".orders.csv",
        "_eu/orders.csv",
        "10:30 é+ orders.csv",
    ]
    valid_df, _, _ = load(
        ORDERS, {name: f"order_id\n{i}\n" for i, name in enumerate(names)}
    )
    assert shop.column(valid_df, "file_path", order="order_id") == names


def test_records_with_type_mismatches_are_rejected(load):
    errors_by_record = {
        "12x,1,never": ("12x", "order_id", "12x"),
        "1,9223372036854775808": ("1", "customer_id", "9223372036854775808"),
        "2,1.5": ("2", "customer_id", "1.5"),
        "3,1,2023-02-29": ("3", "order_date", "2023-02-29"),
        "N/A,1,2024-6-1": (None, "order_date", "2024-6-1"),
        "4,1,,,,1e3": ("4", "total_amount", "1e3"),
        "5,1,,,,10000000000.00": ("5", "total_amount", "10000000000.00"),
        "6,1,,,,1.005": ("6", "total_amount", "1.005"),
        '7,1,,,," 1"': ("7", "total_amount", " 1"),
    }
    valid_df, rejected_df, _ = load(
        ORDERS, {"orders.csv": "\n".join(["header", *errors_by_record, "8"])}
    )
    assert [row.order_id for row in valid_df.collect()] == [8]
    assert set(rejected_df.collect()) == {
        ("orders", "orders.csv", *error) for error in errors_by_record.values()
    }


def test_strict_dialect_rejects_entire_file_on_any_malformed_record(load):
    valid_csv = 'header\n1,2,NULL,"",2024-06-01 23:59:59,,N/A\n'
    files = {
        "shipments.csv": valid_csv,
        "shipments_short.csv": valid_csv + "1,2,a,b,,\n",
        "shipments_long.csv": valid_csv + "1,2,a,b,,,c,\n",
        "shipments_word.csv": valid_csv
        + "1,NULL,a,b,,,c\n1,2,a,b,2024-06-01 24:00:00,,c\n",
        "shipments_blank.csv": valid_csv + "\n",
        "shipments_none.csv": "header\n",
    }
    valid_df, _, rejected_files_df = load(SHIPMENTS, files, STRICT)
    shipped_at = datetime(2024, 6, 1, 23, 59, 59)
    assert valid_df.collect() == [
        ("shipments.csv", 1, 2, "NULL", None, shipped_at, None, "N/A")
    ]
    assert sorted(rejected_files_df.drop("feed").collect()) == [
        ("shipments_blank.csv", 1, "wrong number of fields in: "),
        ("shipments_long.csv", 1, "wrong number of fields in: 1,2,a,b,,,c,"),
        ("shipments_short.csv", 1, "wrong number of fields in: 1,2,a,b,,"),
        ("shipments_word.csv", 2, "order_id can't hold 'NULL'"),
    ]


def test_parser_handles_split_boundaries_inside_quoted_fields(spark, root, setting):
    rng = random.Random(5)
    tokens = ["\n", "\n\n", '"', '""', ",", '",\n"', "word ", "\n7,8,2024-01-01,"]
    texts = {
        n: f"<{''.join(rng.choices(tokens, k=rng.randrange(9)))}>" for n in range(400)
    }
    texts[400] = "<" + "a record longer than several splits\n" * 60 + ">"
    with (root / "orders.csv").open("w", newline="") as file:
        file.write('"two line\nheader"\n401,1,,a 7" stray quote\n')
        csv.writer(file).writerows(
            (n, 1, None, text, text, 1) for n, text in texts.items()
        )

    setting("spark.sql.files.maxPartitionBytes", "700")
    records_df = read_feed_records(
        LandingFolder(spark, str(root), split_above=0), ORDERS
    )
    actual = records_df.select("order_id", "status").collect()
    assert sorted(actual) == [*texts.items(), (401, 'a 7" stray quote')]


def test_split_and_unsplit_reads_match_on_random_bytes(spark, root, setting):
    rng = random.Random(7)
    tokens = [
        *'\n\n\n,,,"  \t\r7x',
        "\r\n",
        '""',
        "\0",
        "\uffff",
        "\ufeff",
        "\udcff",
        "order_id",
    ]
    texts = ("".join(rng.choices(tokens, k=rng.randrange(80))) for _ in range(30))
    write(root, {f"orders_{i}.csv": text for i, text in enumerate(texts)})
    unsplit_rows = read_feed_records(LandingFolder(spark, str(root)), ORDERS).collect()
    setting("spark.sql.files.maxPartitionBytes", "48")
    split_rows = read_feed_records(
        LandingFolder(spark, str(root), split_above=0), ORDERS
    ).collect()
    assert Counter(split_rows) == Counter(unsplit_rows) and len(unsplit_rows) > 100


def test_large_file_without_multiline_records_is_not_shuffled(
    spark, root, setting, capsys
):
    setting("spark.sql.files.maxPartitionBytes", "3000")
    shop.write_landing_files(root, orders=[{"status": "a, b"}] * 300)
    records_df = read_feed_records(
        LandingFolder(spark, str(root), split_above=0), ORDERS
    )
    records_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert records_df.rdd.getNumPartitions() > 3
    assert shop.column(records_df, "status") == ["a, b"] * 300


def test_oversized_record_with_unclosed_quote_is_rejected_line_by_line(
    spark, root, monkeypatch
):
    monkeypatch.setattr(split_csv, "MAX_RECORD_BYTES", 100)
    lines = ['2,,,"open', *map(str, range(3, 90))]
    write(root, {"orders.csv": "\n".join(["order_id", "1", *lines])})
    landing = LandingFolder(spark, str(root), split_above=0)
    valid_df, rejected_df, _ = landing.sort_out(
        ORDERS, read_feed_records(landing, ORDERS)
    )
    assert shop.column(valid_df, "order_id") == [1]
    assert shop.column(rejected_df, "bad_value", order="bad_value") == sorted(lines)


def test_freshness_ignores_header_only_files_and_truncates_to_seconds(spark):
    now = datetime(2024, 7, 1)
    records = [
        ("orders.csv", 1, datetime(2024, 6, 1), "header"),
        ("orders.csv", 2, datetime(2024, 6, 30, 23, 59, 58, 100), "1"),
        ("payments.csv", 1, now, "header"),
        ("payments.csv", 5, datetime(2024, 7, 1, 0, 0, 2, 900_000), "1"),
        ("products.csv", 1, now, "header"),
    ]
    freshness_df = routing.feed_freshness(
        create_small_dataframe(spark, records, schemas.LANDING_RECORDS_SCHEMA), now
    )
    actual = {
        row.feed: (row.files, row.freshness_seconds) for row in freshness_df.collect()
    }
    assert len(actual) == 6
    assert (actual["orders"], actual["payments"], actual["products"]) == (
        (1, 1),
        (1, -2),
        (0, None),
    )
