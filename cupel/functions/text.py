"""Text cleaning. Trimming removes only ASCII spaces; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_set,
    lower,
    sort_array,
    trim,
    upper,
)


def upper_trimmed(column: str) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(column))


def lower_trimmed(column: str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(column))


def concat_distinct(column: str) -> Column:
    """Aggregate distinct non-null values into a comma-separated string, in code point order.

    Intended for low-cardinality columns such as payment methods: the aggregation buffer holds
    one copy of each value per group, regardless of the group's row count.
    """
    return array_join(sort_array(collect_set(column)), ", ")


def sql_text(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
