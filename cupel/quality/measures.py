"""Measures: the aggregates underlying every gate, metric, expectation and column test.

A measure is a SQL aggregate over one view of a table: its rows, a column's value counts, or its
unmatched foreign keys. Measures over the same rows share a single scan, and a key column is counted
in one shuffle together with all foreign keys that reference it. Counts are partially aggregated
before that shuffle, so skewed values add no extra cost.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode

from cupel.functions.text import sql_text
from cupel.operators.frames import create_small_dataframe, union_all

Tables = Mapping[str, DataFrame]

_ORPHAN_CONDITION = "value IS NULL OR count_if(origin = 0) = 0"


@dataclass(frozen=True)
class RowsView:
    """A view of all rows in a table."""

    table: str


@dataclass(frozen=True)
class ValueCountsView:
    """A view of each distinct `value` in a column, including null, with its `occurrences` count."""

    table: str
    column: str

    def read(self, tables: Tables) -> DataFrame:
        grouped = tables[self.table].groupBy(col(self.column).alias("value"))
        return grouped.agg(count("*").alias("occurrences"))


@dataclass(frozen=True)
class UnmatchedValuesView:
    """Like `ValueCountsView`, but only values with no matching parent key. Nulls never match."""

    table: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Measure:
    """An integer-valued aggregate over a table. Custom metrics are instances of this class.

    For value-based views, the aggregate references `$view.value` and `$view.occurrences`. Both are
    null in rows that belong only to other views in the same aggregation.
    """

    view: RowsView | ValueCountsView | UnmatchedValuesView
    aggregate: str


def row_count(table: str) -> Measure:
    """Count all rows."""
    return Measure(RowsView(table), "count(*)")


def empty_table_flag(table: str) -> Measure:
    """Return a measure that is 1 if the table is empty and 0 otherwise."""
    return Measure(RowsView(table), "if(count(*) = 0, 1, 0)")


def null_count(table: str, *columns: str) -> Measure:
    """Count rows where any of the columns is null."""
    return Measure(
        RowsView(table),
        f"count_if({' OR '.join(f'{name} IS NULL' for name in columns)})",
    )


def negative_count(table: str, column: str) -> Measure:
    """Count rows with a negative value. Zeros and nulls are not counted."""
    return Measure(RowsView(table), f"count_if({column} < 0)")


def invalid_row_count(table: str, column: str, allowed: Iterable[str]) -> Measure:
    """Count rows whose value is not in `allowed`, ignoring nulls."""
    return Measure(
        RowsView(table), f"count_if({column} NOT IN ({_to_sql_list(allowed)}))"
    )


def last_write_time(table: str) -> Measure:
    """Measure the latest modification time of the table's non-empty files, in Unix seconds."""
    return Measure(
        RowsView(table), "unix_seconds(max(_metadata.file_modification_time))"
    )


def distinct_count(table: str, column: str) -> Measure:
    """Count distinct non-null values."""
    return Measure(ValueCountsView(table, column), "count($view.value)")


def invalid_value_count(table: str, column: str, allowed: Iterable[str]) -> Measure:
    """Count distinct values not in `allowed`, ignoring nulls."""
    invalid_value_sql = f"if({column} NOT IN ({_to_sql_list(allowed)}), {column}, NULL)"
    return Measure(RowsView(table), f"count(DISTINCT {invalid_value_sql})")


def duplicated_value_count(
    table: str, column: str, null_is_value: bool = False
) -> Measure:
    """Count distinct values that occur more than once."""
    null_filter = "" if null_is_value else " AND $view.value IS NOT NULL"
    return Measure(
        ValueCountsView(table, column), f"count_if($view.occurrences > 1{null_filter})"
    )


def duplicate_count(table: str, column: str, null_is_surplus: bool = False) -> Measure:
    """Count duplicate rows after the first per non-null value, plus nulls if `null_is_surplus`."""
    return Measure(
        ValueCountsView(table, column),
        f"{_sum_occurrences_sql(null_is_surplus)} - count($view.value)",
    )


def orphan_count(
    table: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    null_is_orphan: bool = False,
) -> Measure:
    """Count rows whose foreign key has no match in `parent`. `parent_column` defaults to `column`."""
    view = UnmatchedValuesView(table, column, parent, parent_column or column)
    return Measure(view, _sum_occurrences_sql(null_is_orphan))


def evaluate_measures(
    tables: Tables, labeled_measures: Sequence[tuple], label_schema: str
) -> DataFrame:
    """Evaluate `labeled_measures`, a sequence of `(*labels, measure)` tuples.

    Returns one row per tuple, with the label columns defined by `label_schema` and a `value` column.
    """
    measure_ids: dict[Measure, int] = {}
    label_rows = [
        (*labels, measure_ids.setdefault(measure, len(measure_ids)))
        for *labels, measure in labeled_measures
    ]
    measures_by_view = defaultdict(dict)
    for measure, measure_id in measure_ids.items():
        measures_by_view[_get_base_view(measure.view)][measure_id] = measure

    maps_df = union_all(
        _compute_measures(tables, base_view, measures)
        for base_view, measures in measures_by_view.items()
    )
    values_df = maps_df.select(explode("values").alias("measure_no", "value"))
    labels_df = create_small_dataframe(
        values_df.sparkSession, label_rows, f"{label_schema}, measure_no int"
    )
    return broadcast(labels_df).join(values_df, "measure_no").drop("measure_no")


def _get_base_view(
    view: RowsView | ValueCountsView | UnmatchedValuesView,
) -> RowsView | ValueCountsView:
    return (
        ValueCountsView(view.parent, view.parent_column)
        if isinstance(view, UnmatchedValuesView)
        else view
    )


def _compute_measures(
    tables: Tables,
    base_view: RowsView | ValueCountsView,
    measures: Mapping[int, Measure],
) -> DataFrame:
    """Return a single row containing a map from measure ID to value."""
    agg_exprs = {
        measure_id: measure.aggregate for measure_id, measure in measures.items()
    }
    if isinstance(base_view, RowsView):
        df = tables[base_view.table]
    else:
        views = list(
            dict.fromkeys([base_view, *(measure.view for measure in measures.values())])
        )
        df = _count_values_across_views(tables, views)
        for measure_id, measure in measures.items():
            agg_exprs[measure_id] = measure.aggregate.replace(
                "$view", f"view{views.index(measure.view)}"
            )
    map_args = ", ".join(
        f"{measure_id}, CAST({expr} AS BIGINT)"
        for measure_id, expr in agg_exprs.items()
    )
    return df.agg(F.expr(f"map({map_args})").alias("values"))


def _count_values_across_views(
    tables: Tables, views: Sequence[ValueCountsView | UnmatchedValuesView]
) -> DataFrame:
    """Return one row per value with a `view<n>` struct per view. The parent key view must be first."""
    keys_df = union_all(
        tables[view.table].selectExpr(f"{view.column} AS value", f"{index} AS origin")
        for index, view in enumerate(views)
    )

    def build_view_struct(index):
        count_sql = f"count_if(origin = {index})"
        condition = (
            f"{count_sql} > 0"
            if index == 0
            else f"{count_sql} > 0 AND ({_ORPHAN_CONDITION})"
        )
        return F.expr(
            f"if({condition}, struct(value, {count_sql} AS occurrences), NULL) AS view{index}"
        )

    return keys_df.groupBy("value").agg(*map(build_view_struct, range(len(views))))


def _sum_occurrences_sql(include_nulls: bool) -> str:
    null_filter = "" if include_nulls else " FILTER (WHERE $view.value IS NOT NULL)"
    return f"coalesce(sum($view.occurrences){null_filter}, 0)"


def _to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(map(sql_text, values))
