"""CSV record parsing: field splitting, type casting and malformed record detection.

Spark's CSV reader drops blank records, trims tabs, and fails on very wide records. Fields are
therefore split with SQL expressions, using the same ones regardless of file size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cupel.functions.text import sql_text
from cupel.sources.feeds import Feed

# Placeholder column name for record-level parse errors.
WHOLE_RECORD = "*"

# Only spaces may precede a field's opening quote. Inside it, a doubled quote is an escaped quote.
_OPEN_QUOTE_PATTERN = r' *+"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>{_OPEN_QUOTE_PATTERN}"| *+(?!"))[^,]*+'
UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"

# The accepted format for each type. A cast alone would also accept '1e3' or '2024-6', and would
# silently round away fractions of a cent.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "decimal": r"[+-]?(?=\.?\d)\d*(?:\.\d{0,2}0*)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options.

    `null_words` are the values read as null. With `all_or_nothing`, a single parse error or field
    count mismatch rejects the entire file.
    """

    null_words: tuple[str, ...]
    all_or_nothing: bool


LENIENT = Dialect(("", "NULL", "null", "N/A", "n/a"), all_or_nothing=False)
STRICT = Dialect(("",), all_or_nothing=True)
DIALECTS = {"lenient": LENIENT, "strict": STRICT}


def parse_records(records_df: DataFrame, feed: Feed, dialect: Dialect) -> DataFrame:
    """Parse records into `file_path`, the feed's typed columns and `fault` (null if valid).

    `records_df` has `file_path`, `record` (without its line terminator) and the `unclosed` flag.
    The `fault` struct holds the record's first field and the leftmost value that failed to parse.
    A blank record is one empty field. An unclosed quote is an error in every dialect.
    """
    typed_df = _with_cleaned_fields(records_df, feed, dialect).selectExpr(
        "*",
        *(
            f"{_try_cast_sql(f'{name}_text', dtype)} AS {name}"
            for name, dtype in feed.columns.items()
        ),
    )

    def build_error_case(condition, column_name, bad_value):
        details = f"{feed.key}_text record_key, '{column_name}' column_name, {bad_value} bad_value"
        return f"WHEN {condition} THEN struct({details})"

    error_cases = [build_error_case("unclosed", WHOLE_RECORD, "record")] + [
        build_error_case(
            f"{name}_text IS NOT NULL AND {name} IS NULL", name, f"{name}_text"
        )
        for name, dtype in feed.columns.items()
        if dtype != "string"
    ]
    if dialect.all_or_nothing:
        error_cases.append(
            build_error_case(
                f"size(fields) != {len(feed.columns)}", WHOLE_RECORD, "record"
            )
        )
    return typed_df.selectExpr(
        "file_path", *feed.columns, f"CASE {' '.join(error_cases)} END AS fault"
    )


def _with_cleaned_fields(
    records_df: DataFrame, feed: Feed, dialect: Dialect
) -> DataFrame:
    """Add the `fields` array and a cleaned `<name>_text` column for each feed column.

    Each step is a separate projection so that its code is generated once. Nesting the steps
    produces a method of over 8,000 bytes, which the JVM interprets instead of JIT-compiling.
    """
    null_values = f"array({', '.join(map(sql_text, dialect.null_words))})"
    quoted_split = (
        f"regexp_extract_all(',' || record, {sql_text(f',({_FIELD_PATTERN})')})"
    )
    simple_split = f"split(record, ',', {len(feed.columns) + 1})"
    # The generator blocks predicate pushdown, so each record is split only once.
    fields_expr = f"explode(array(if(contains(record, '\"'), {quoted_split}, {simple_split}))) AS fields"
    text_columns = [f"{name}_text" for name in feed.columns]
    projections = (
        [
            f"trim(get(fields, {index})) AS {col}"
            for index, col in enumerate(text_columns)
        ],
        [f"{_unquote_sql(col)} AS {col}" for col in text_columns],
        [
            f"if(array_contains({null_values}, {col}), NULL, {col}) AS {col}"
            for col in text_columns
        ],
    )
    df = records_df.selectExpr("*", fields_expr)
    for projection in projections:
        df = df.selectExpr(*records_df.columns, "fields", *projection)
    return df


def _unquote_sql(field: str) -> str:
    """Return SQL that strips a quoted field's enclosing quotes and unescapes doubled quotes."""
    unquoted = f"replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"')"
    return f"if({field} LIKE '\"%\"', {unquoted}, {field})"


def _try_cast_sql(column: str, dtype: str) -> str:
    """Return SQL that casts a string column to `dtype`, yielding null for invalid values."""
    if dtype == "string":
        return column
    pattern = sql_text(rf"\A{TYPE_PATTERNS[dtype.partition('(')[0]]}\z")
    return f"if({column} RLIKE {pattern}, try_cast({column} AS {dtype}), NULL)"
