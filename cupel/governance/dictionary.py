"""Store descriptions in each model's Parquet metadata and build a data dictionary from them.

Column descriptions are Spark comments, visible in `DESCRIBE`. Parquet has no table comment, so the
table description is stored in the first column's metadata and used as the view's comment.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.folders import escape_glob_path
from cupel.governance import glossary
from cupel.models.layers import MODEL_KEYS
from cupel.operators.frames import create_small_dataframe
from cupel.quality.profile import WHOLE_TABLE
from cupel.quality.suites import GOLD_TESTS, SILVER_TESTS
from cupel.session import map_concurrently
from cupel.sources.tables import TableNotFoundError
from cupel.sources.warehouse import LAYER_BY_TABLE, Warehouse

COMMENT = "comment"
TABLE_COMMENT = "table_comment"

_DICTIONARY_SCHEMA = (
    "layer string, model string, column_name string, data_type string, tests string, "
    "row_count bigint, description string"
)

# (model, column) -> description. The column `*` denotes the table itself.
Descriptions = Mapping[tuple[str, str], str]


class DescriptionOverride(NamedTuple):
    """A configured description. Applies to the table if no column is specified."""

    model: str
    description: str
    column: str = WHOLE_TABLE


def save_description_overrides(
    warehouse: Warehouse, entries: Iterable[DescriptionOverride], label: str
) -> None:
    """Upsert overrides that replace the built-in descriptions in subsequent builds."""
    updates = {(entry.model, entry.column): entry.description for entry in entries}
    if unknown_models := {model for model, _ in updates} - MODEL_KEYS.keys():
        raise ValueError(f"there is no model {min(unknown_models)}")
    if updates:
        rows = [
            (*key, text)
            for key, text in (_load_description_overrides(warehouse) | updates).items()
        ]
        schema = "model string, column_name string, description string"
        warehouse.descriptions.replace(
            create_small_dataframe(warehouse.spark, rows, schema), label
        )


def load_descriptions(warehouse: Warehouse) -> Descriptions:
    """Return the built-in table and model-specific column descriptions with overrides applied."""
    tables = {
        (model, WHOLE_TABLE): text
        for model, text in glossary.TABLE_DESCRIPTIONS.items()
    }
    return (
        tables
        | glossary.MODEL_COLUMN_DESCRIPTIONS
        | _load_description_overrides(warehouse)
    )


def with_description_metadata(
    df: DataFrame, model: str, descriptions: Descriptions
) -> DataFrame:
    """Add descriptions to a model's schema metadata so they are persisted in its files."""
    columns = []
    for field in df.schema:
        metadata = {
            key: value for key, value in field.metadata.items() if key != TABLE_COMMENT
        }
        if text := descriptions.get(
            (model, field.name), glossary.COLUMN_DESCRIPTIONS.get(field.name)
        ):
            metadata[COMMENT] = text
        if not columns:
            metadata[TABLE_COMMENT] = descriptions[model, WHOLE_TABLE]
        columns.append(col(field.name).alias(field.name, metadata=metadata))
    return df.select(columns)


def get_table_description(df: DataFrame) -> str | None:
    """Return the table description from the first column's metadata, if present."""
    return df.schema[0].metadata.get(TABLE_COMMENT)


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Build the data dictionary from the stored models.

    Each model has a `*` row with its row count, plus one row per column with its type and tests.
    """
    tests = defaultdict(list)
    for test in (*SILVER_TESTS, *GOLD_TESTS):
        tests[test.model, test.column].append(test.name)

    def describe_model(model):
        if not (folder := warehouse.derived(model).location()):
            raise TableNotFoundError(f"{model} was never built")
        df = warehouse.spark.read.parquet(escape_glob_path(folder))
        entries = [(WHOLE_TABLE, None, None, df.count(), get_table_description(df))]
        for field in df.drop("_loaded_at").schema:
            dtype = field.dataType.simpleString()
            test_names = sorted(tests.get((model, field.name), ()))
            entries.append(
                (
                    field.name,
                    dtype,
                    ", ".join(test_names) or None,
                    None,
                    field.metadata.get(COMMENT),
                )
            )
        return [(LAYER_BY_TABLE[model], model, *entry) for entry in entries]

    by_model = map_concurrently(warehouse.spark, MODEL_KEYS, describe_model)
    return create_small_dataframe(
        warehouse.spark, sum(by_model.values(), []), _DICTIONARY_SCHEMA
    )


def _load_description_overrides(warehouse: Warehouse) -> dict[tuple[str, str], str]:
    rows = (
        warehouse.descriptions.read().collect()
        if warehouse.descriptions.labels()
        else []
    )
    return {(model, column): text for model, column, text in rows}
