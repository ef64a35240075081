"""Quality gates that run before silver, before gold, and after gold.

There are two sets: enforcing gates can stop a refresh, while the lighter advisory gates only
report failures. All checks in a gate run, even if some fail.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cupel.functions.numbers import coalesce_zero
from cupel.models import vocabulary
from cupel.quality.measures import (
    Measure,
    Tables,
    duplicate_count,
    empty_table_flag,
    evaluate_measures,
    negative_count,
    null_count,
    orphan_count,
    duplicated_value_count,
    row_count,
    invalid_row_count,
)
from cupel.sources.feeds import FEEDS
from cupel.sources.warehouse import SILVER_MODELS


@dataclass(frozen=True)
class Check:
    """A check that the sum of the `observed` measures equals the sum of `expected` (0 if empty).

    With `must_exceed`, the observed sum must be strictly greater instead.
    """

    name: str
    observed: Sequence[Measure]
    expected: Sequence[Measure] = ()
    must_exceed: bool = False


class GateResult(NamedTuple):
    """A gate's failed check count and a message listing the failures."""

    failed_checks: int
    message: str

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


@dataclass(frozen=True)
class QualityGate:
    """An ordered set of checks. A failed `blocking` gate stops the next layer from being built."""

    number: int
    checks: Sequence[Check]
    blocking: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the checks, so a retry never reuses results from a different gate."""
        return f"gate{self.number}-{zlib.crc32(repr(self.checks).encode()):08x}"

    def check(self, tables: Tables) -> DataFrame:
        """Return one row per check: `check_no`, `check_name`, `observed`, `expected`, `passed`."""
        labeled_measures = [
            (check_no, check.name, check.must_exceed, side, measure)
            for check_no, check in enumerate(self.checks, start=1)
            for side, measures in (
                ("observed", check.observed),
                ("expected", check.expected),
            )
            for measure in measures
        ]
        label_schema = (
            "check_no int, check_name string, must_exceed boolean, side string"
        )
        agg_exprs = [
            coalesce_zero(F.sum(when(col("side") == side, col("value")))).alias(side)
            for side in ("observed", "expected")
        ]
        observed = col("observed")
        expected = col("expected")
        passed = when(col("must_exceed"), observed > expected).otherwise(
            observed == expected
        )
        return (
            evaluate_measures(tables, labeled_measures, label_schema)
            .groupBy("check_no", "check_name", "must_exceed")
            .agg(*agg_exprs)
            .select(
                "check_no", "check_name", observed, expected, passed.alias("passed")
            )
        )

    def verdict(self, results_df: DataFrame) -> GateResult:
        """Summarize the output of `check`, listing the failures in check order."""
        failures = sorted(
            results_df.filter(~col("passed")).collect(), key=lambda row: row.check_no
        )
        if not failures:
            return GateResult(
                0, f"GATE {self.number} PASSED: all {len(self.checks)} checks hold"
            )
        details = "; ".join(
            f"{row.check_name}: {row.observed}"
            + (f", not {row.expected}" if row.expected else "")
            for row in failures
        )
        count = len(failures)
        return GateResult(
            count, f"GATE {self.number} FAILED ({count} checks): {details}"
        )


class GateSet(NamedTuple):
    """The bronze, silver and gold quality gates for a refresh."""

    bronze: QualityGate
    silver: QualityGate
    gold: QualityGate


def _not_null_check(table: str, *columns: str) -> Check:
    return Check(
        f"{table} rows without {' or '.join(columns)}", [null_count(table, *columns)]
    )


def _no_empty_tables_check(name: str, *tables: str) -> Check:
    return Check(name, [empty_table_flag(table) for table in tables])


def _has_rows_check(table: str) -> Check:
    return Check(f"{table} rows", [row_count(table)], must_exceed=True)


def _row_count_match_check(table: str, source: str) -> Check:
    return Check(
        f"{table} rows against {source}", [row_count(table)], [row_count(source)]
    )


def _unique_key_check(feed: str) -> Check:
    duplicate_keys = duplicated_value_count(feed, FEEDS[feed].key, null_is_value=True)
    return Check(f"repeated ids in {feed}", [duplicate_keys])


def _one_row_per_key_check(feed: str) -> Check:
    duplicate_rows = duplicate_count(feed, FEEDS[feed].key, null_is_surplus=True)
    return Check(f"{feed} rows beyond one per id", [duplicate_rows])


def _foreign_key_check(table: str, column: str, parent: str) -> Check:
    orphans = orphan_count(table, column, parent, null_is_orphan=True)
    return Check(f"{table} rows without a match in {parent}", [orphans])


def _accepted_values_check(table: str, column: str) -> Check:
    invalid_rows = invalid_row_count(table, column, vocabulary.ACCEPTED_VALUES[column])
    return Check(f"{table} rows with an unknown {column}", [invalid_rows])


_NON_NEGATIVE_TOTALS_CHECK = Check(
    "stg_orders rows with a negative total",
    [negative_count("stg_orders", "total_amount")],
)

ENFORCING_GATES = GateSet(
    bronze=QualityGate(
        1,
        [
            _not_null_check("orders", "order_id", "customer_id"),
            _not_null_check("customers", "customer_id", "email"),
            _no_empty_tables_check("empty bronze tables", *FEEDS),
            *map(_unique_key_check, ("orders", "customers", "products")),
        ],
        blocking=True,
    ),
    silver=QualityGate(
        2,
        [
            _foreign_key_check("stg_orders", "customer_id", "stg_customers"),
            _foreign_key_check("stg_order_items", "order_id", "stg_orders"),
            _foreign_key_check("stg_payments", "order_id", "stg_orders"),
            _not_null_check("stg_orders", "order_id", "customer_id", "order_date"),
            _NON_NEGATIVE_TOTALS_CHECK,
            _no_empty_tables_check("empty silver tables", *SILVER_MODELS),
        ],
        blocking=True,
    ),
    gold=QualityGate(
        3,
        [
            _row_count_match_check("fact_sales", "stg_orders"),
            _row_count_match_check("dim_customers", "stg_customers"),
            _row_count_match_check("dim_products", "stg_products"),
            _no_empty_tables_check("dim_dates is empty", "dim_dates"),
            _row_count_match_check("fact_shipment_performance", "stg_shipments"),
            _row_count_match_check("fact_payment_summary", "stg_orders"),
            _no_empty_tables_check("fact_daily_revenue is empty", "fact_daily_revenue"),
            _not_null_check("fact_sales", "order_id"),
            _not_null_check("fact_shipment_performance", "shipment_id"),
            _not_null_check("fact_payment_summary", "order_id"),
            _not_null_check("fact_daily_revenue", "revenue_date"),
            _accepted_values_check("dim_customers", "loyalty_tier"),
            _accepted_values_check("fact_payment_summary", "payment_outcome"),
            _no_empty_tables_check(
                "empty core gold tables", "fact_sales", "dim_customers", "dim_products"
            ),
        ],
    ),
)

ADVISORY_GATES = GateSet(
    bronze=QualityGate(
        1,
        [
            *map(_has_rows_check, FEEDS),
            _not_null_check("customers", "customer_id"),
            _not_null_check("orders", "order_id"),
            *map(_one_row_per_key_check, ("customers", "orders")),
        ],
    ),
    silver=QualityGate(
        2,
        [
            _foreign_key_check("stg_orders", "customer_id", "stg_customers"),
            _foreign_key_check("stg_order_items", "order_id", "stg_orders"),
            _foreign_key_check("stg_order_items", "product_id", "stg_products"),
            _NON_NEGATIVE_TOTALS_CHECK,
        ],
    ),
    gold=QualityGate(
        3,
        [
            *map(_has_rows_check, ("dim_customers", "dim_products", "fact_sales")),
            _not_null_check("dim_customers", "customer_id"),
        ],
    ),
)

GATE_SETS = {"enforcing": ENFORCING_GATES, "advisory": ADVISORY_GATES}
