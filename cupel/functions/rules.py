"""Column expressions for business rules: null-safe flags and first-match classification."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def coalesce_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return coalesce(condition, lit(False))


def classify_first_match(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first matching condition, or `default` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
