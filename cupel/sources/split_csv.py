"""Record boundary detection for CSV files whose quoted fields may contain line breaks.

Each `records_from_*` function returns `file_path`, `record` and an `unclosed` quote flag for every
record after the header, including blank ones. They differ only in how they distribute the work.

An input split of a large file may start inside a quoted field, which can't be detected from the
split alone. Records in each split are therefore numbered for both start states. One summary row
per split then resolves the actual state, and lines are assembled into records by record number.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from cupel.operators.skew import skew_aware_lookup
from cupel.scratch import checkpoint_to_parquet
from cupel.sources.dialects import UNCLOSED_QUOTE_PATTERN

# A multiline record above this size is treated as having an unclosed quote. Its lines are rejected
# individually, since concatenating them could put the rest of a huge file into one row.
MAX_RECORD_BYTES = 8 * 1024**2

# Matches a field in a file's full text. An unclosed field extends to the final line terminator.
_FIELD_PATTERN = r'(?: *+"(?:[^"\n]++|\n(?!\z)|"")*+)?+[^,\n]*+'
# Fast path: a line without quotes is a complete record, so its fields don't need to be matched.
_RECORD_PATTERN = (
    rf'(?:\A\uFEFF)?+(?!\z)([^"\n]*+(?!")|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n?'
)

_SPLIT_KEYS = ["file_path", "split"]


def records_from_texts(texts_df: DataFrame) -> DataFrame:
    """Extract records from small files, each given as one `text` value, without a shuffle."""
    matches = regexp_extract_all("text", lit(_RECORD_PATTERN))
    numbered_df = texts_df.select(
        "file_path", posexplode(matches).alias("record_no", "text")
    )
    return _to_records(numbered_df.filter(col("record_no") > 0))


def find_single_line_record_files(lines_df: DataFrame, header_token: str) -> DataFrame:
    """Return the files with one record per line and `header_token` on the first line only."""
    has_token = _contains_word(header_token)
    line_no = col("line_no")
    file_stats_df = (
        lines_df.withColumn(
            "line_no", when(col("split") == 0, monotonically_increasing_id())
        )
        .groupBy("file_path")
        .agg(
            bool_or(_leaves_quote_open()).alias("has_breaks"),
            count_if(has_token).alias("headers"),
            (F.min(when(has_token, line_no)) == F.min(line_no)).alias(
                "header_is_first"
            ),
        )
    )
    return file_stats_df.filter(
        "NOT has_breaks AND headers = 1 AND header_is_first"
    ).select("file_path")


def records_from_single_lines(lines_df: DataFrame, header_token: str) -> DataFrame:
    """Extract one record per non-header line, without a shuffle.

    Only valid for files returned by `find_single_line_record_files`, which may be of any size.
    """
    return _to_records(lines_df.filter(~_contains_word(header_token)))


def records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Extract records from any files, including those with multiline records.

    `lines_df` has `file_path`, `split` (the input split's byte offset) and each line's `text`.
    """
    lines_df = checkpoint_to_parquet(_number_within_splits(lines_df), "csv-lines")
    start_states_df = checkpoint_to_parquet(
        _compute_split_start_states(lines_df), "csv-splits"
    )
    started_open = col("started_open")
    record_no = col("records_before") + _choose_column(
        started_open, "no_if_open", "no_if_closed"
    )
    numbered_df = lines_df.join(start_states_df, _SPLIT_KEYS).filter(record_no > 0)
    is_single_line = _choose_column(started_open, "whole_if_open", "whole_if_closed")

    record_key = struct("file_path", record_no.alias("number")).alias("record")
    fragments_df = numbered_df.filter(~is_single_line).select(
        record_key, *_SPLIT_KEYS, "line_no", "text"
    )
    return _to_records(numbered_df.filter(is_single_line)).union(
        _assemble_multiline_records(checkpoint_to_parquet(fragments_df, "csv-parts"))
    )


def _assemble_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Assemble multiline records, checking sizes first so no task collects an oversized one."""
    sizes_df = fragments_df.groupBy("record").agg(
        F.sum(octet_length("text") + 1).alias("bytes")
    )
    flagged_df = skew_aware_lookup(
        fragments_df, "record", sizes_df.filter(col("bytes") > MAX_RECORD_BYTES)
    )
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "text")))
    grouped = flagged_df.filter("bytes IS NULL").groupBy("record", "file_path")
    assembled_df = _to_records(
        grouped.agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    oversized_df = _to_records(flagged_df.filter("bytes IS NOT NULL")).withColumn(
        "unclosed", lit(True)
    )
    return assembled_df.union(oversized_df)


def _to_records(df: DataFrame) -> DataFrame:
    text = col("text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return df.select(
        "file_path", record.alias("record"), _leaves_quote_open().alias("unclosed")
    )


def _leaves_quote_open() -> Column:
    return col("text").contains('"') & col("text").rlike(UNCLOSED_QUOTE_PATTERN)


def _contains_word(word: str) -> Column:
    return col("text").contains(word) | col("text").contains(word.upper())


def _number_within_splits(lines_df: DataFrame) -> DataFrame:
    """Annotate each line for both quote states its split can start in: `closed` and `open`.

    `open_if_*` is the quote state after the line, `ends_if_*` flags the last line of a record,
    `whole_if_*` flags a single-line record, and `no_if_*` is the record number within the split.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    lines_df = lines_df.withColumns(
        {
            "line_no": monotonically_increasing_id(),
            "open_if_closed": _leaves_quote_open(),
            "open_if_open": concat(lit('"'), "text").rlike(UNCLOSED_QUOTE_PATTERN),
        }
    )
    lines_df = _propagate_quote_state(lines_df, split_window)
    flags, record_numbers = {}, {}
    for state, starts_open in (("closed", False), ("open", True)):
        ends_open = col(f"open_if_{state}")
        is_continuation = lag(ends_open, 1, starts_open).over(split_window)
        flags |= {
            f"ends_if_{state}": ~ends_open,
            f"whole_if_{state}": ~is_continuation & ~ends_open,
        }
        record_numbers[f"no_if_{state}"] = count_if(f"ends_if_{state}").over(
            preceding_window
        )
    return lines_df.withColumns(flags).withColumns(record_numbers)


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each split starts inside a quoted field and how many records precede it."""
    file_window = Window.partitionBy("file_path").orderBy("split")
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        *(
            max_by(name, "line_no").alias(name)
            for name in ("open_if_closed", "open_if_open")
        ),
        *(count_if(name).alias(name) for name in ("ends_if_closed", "ends_if_open")),
    )
    splits_df = _propagate_quote_state(splits_df, file_window).withColumn(
        "started_open", lag("open_if_closed", 1, False).over(file_window)
    )
    record_count = _choose_column(col("started_open"), "ends_if_open", "ends_if_closed")
    records_before = F.sum(record_count).over(file_window) - record_count
    return splits_df.select(
        *_SPLIT_KEYS, "started_open", records_before.alias("records_before")
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make `open_if_closed` and `open_if_open` relative to the window start, not the segment start.

    Each segment (a line or a split) preserves the quote state, flips it, or forces a fixed value.
    The state after a segment is therefore the last forced state, or the initial state if there is
    none, with all subsequent flips applied.
    """
    if_closed = col("open_if_closed")
    if_open = col("open_if_open")
    flipped = col("flipped")
    forced_state = last(
        when(if_closed == if_open, if_closed != flipped), ignorenulls=True
    )
    return (
        segments_df.withColumn(
            "flipped", count_if(if_closed & ~if_open).over(window) % 2 == 1
        )
        .withColumn("forced", forced_state.over(window))
        .withColumns(
            {
                "open_if_closed": coalesce("forced", lit(False)) != flipped,
                "open_if_open": coalesce("forced", lit(True)) != flipped,
            }
        )
        .drop("flipped", "forced")
    )


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return when(condition, col(if_true)).otherwise(col(if_false))
