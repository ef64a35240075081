"""Helpers for running numpy code in Spark tasks on size-bounded blocks of rows."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.folders import Folder
from cupel.scratch import create_scratch_dir

Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Maximum rows and text bytes per block. Texts are never split, so the last row may overflow.
BLOCK_ROWS = 8192
BLOCK_BYTES = 1 << 20

# Each batch is copied several times in the JVM and Python, so Spark's 64 MiB default wastes memory.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 1 << 23

# Above this many buffered partial counts, a task merges them and flushes if over half remain.
MAX_PENDING_COUNTS = 1 << 20

_contexts_with_library = weakref.WeakSet()


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[Columns]], Iterable[Columns]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each partition's blocks to any number of rows. The text column, if any, must be first."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        _use_shared_allocator()
        blocks = (
            block
            for batch in batches
            for block in _iter_blocks(batch.columns, block_bytes)
        )
        return (_to_record_batch(columns, arrow_schema) for columns in func(blocks))

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


class Annotation(NamedTuple):
    """Columns computed by `function` per block of `inputs`. A text input must be listed first."""

    inputs: Sequence[Column | str]
    function: Callable[..., Columns]
    schema: str
    block_bytes: int = BLOCK_BYTES


def annotate(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the output columns of a single `Annotation`."""
    return annotate_together(df, Annotation(inputs, func, schema, block_bytes))


def annotate_together(df: DataFrame, *annotations: Annotation) -> DataFrame:
    """Add the columns of all annotations in one Python worker; chained calls would need several.

    Only the input columns are sent to Python. Output columns replace existing ones of the same name.
    """
    _prepare_session(df.sparkSession)
    schemas = {
        make_temp_column_name(): StructType.fromDDL(spec.schema) for spec in annotations
    }
    udf_columns = map(_apply_annotation_udf, annotations, schemas.values())
    # A generator blocks predicate pushdown, so each UDF runs once however its results are used.
    results = inline(array(struct(*udf_columns))).alias(*schemas)
    fields = {
        name: col(temp_col)[name]
        for temp_col, schema in schemas.items()
        for name in schema.names
    }
    return df.select("*", results).drop(*fields).withColumns(fields).drop(*schemas)


def count_values(
    df: DataFrame,
    extract_values: Callable[..., Iterable[tuple[int, np.ndarray]]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the 64-bit values extracted from all blocks, returning `group`, `value` and `count`.

    `extract_values` yields (group, values) pairs. Each task pre-aggregates before the shuffle,
    so a frequent value costs one row per task.
    """

    def merge_counts(tables):
        grouped = pa.concat_tables(tables).group_by(
            ["group", "value"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            ["group", "value", "count"]
        )

    def count_partition(blocks):
        pending, pending_rows = [], 0
        for block in blocks:
            for group, values in extract_values(*block):
                distinct, counts = pc.value_counts(values.view(np.int64)).flatten()
                groups = np.full(len(counts), group, np.int64)
                pending.append(
                    pa.table({"group": groups, "value": distinct, "count": counts})
                )
                pending_rows += len(counts)
                if pending_rows > MAX_PENDING_COUNTS:
                    pending = [merge_counts(pending)]
                    if len(pending[0]) > MAX_PENDING_COUNTS // 2:
                        yield pending.pop().columns
                    pending_rows = sum(map(len, pending))
        if pending:
            yield merge_counts(pending).columns

    partial_counts = map_blocks(
        df, count_partition, "group long, value long, count long", block_bytes
    )
    return partial_counts.groupBy("group", "value").agg(F.sum("count").alias("count"))


def broadcast_value(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a value of bounded size to the executors. Workers cache it across tasks."""
    return df.sparkSession.sparkContext.broadcast(value)


def make_temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def _apply_annotation_udf(annotation: Annotation, spark_schema: StructType) -> Column:
    inputs, func, _, block_bytes = annotation
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        _use_shared_allocator()
        batches = [
            _to_record_batch(func(*block), arrow_schema)
            for block in _iter_blocks(columns, block_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(process_batch, spark_schema)(*inputs)


def _use_shared_allocator() -> None:
    """Let Arrow reuse memory freed by numpy. Separate allocators would each retain their peak."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def _iter_blocks(columns: Sequence[pa.Array], block_bytes: int) -> Iterator[Columns]:
    first_column = columns[0]
    if not len(first_column):
        return
    row_sizes = np.full(len(first_column), max(block_bytes // BLOCK_ROWS, 1))
    if first_column.type in (
        pa.string(),
        pa.large_string(),
        pa.binary(),
        pa.large_binary(),
    ):
        row_sizes = np.maximum(
            row_sizes, pc.binary_length(first_column).fill_null(0).to_numpy()
        )
    block_ids = (np.cumsum(row_sizes) - row_sizes) // block_bytes
    offsets = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(first_column)]
    for start, end in zip(offsets, offsets[1:]):
        yield [column[start:end] for column in columns]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def cast_column(column, dtype):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    arrays = [
        cast_column(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_session(spark: SparkSession) -> None:
    # DataFrames are lazy, so the setting must outlive this call. An explicitly set value is kept.
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers, even if only the driver has it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A library imported from an archive was already distributed with `--py-files`.
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_dir(spark, "library"))
    filename = f"cupel{make_temp_column_name()}.zip"
    folder.write_bytes(filename, archive.getvalue())
    context.addPyFile(folder.path_to(filename))
    _contexts_with_library.add(context)
