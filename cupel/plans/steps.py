"""Refresh pipeline steps. Each step persists its output and can run independently.

Steps are idempotent: a step is a no-op if its output already exists for the same run, so an
interrupted job can be resumed by rerunning it.
"""

import logging
from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, uuid

from cupel.analytics import anomalies, rfm
from cupel.functions.dates import timestamp_literal
from cupel.governance import dictionary, tags
from cupel.models.layers import Layers
from cupel.models.rollups import SORT_AGGREGATE_SETTINGS
from cupel.operators.frames import create_small_dataframe
from cupel.operators.skew import get_common_bucket_count, inherit_key_distribution
from cupel.quality import metrics, profile
from cupel.quality.gates import QualityGate, GateResult
from cupel.quality.measures import Tables
from cupel.run import Run, compute_files_digest
from cupel.session import default_settings, map_concurrently
from cupel.sources import schemas
from cupel.sources.buckets import choose_bucket_count
from cupel.sources.feeds import FEEDS
from cupel.sources.tables import TableNotFoundError
from cupel.sources.warehouse import (
    ORDER_KEYED_FACTS,
    GOLD_MODELS,
    ORDER_KEYED_SILVER_MODELS,
    LAYER_BY_TABLE,
    RFM_SCORES,
    SILVER_MODELS,
    Warehouse,
)

logger = logging.getLogger(__name__)

# Sentinel row count logged for a missing or unreadable table.
UNREADABLE_ROW_COUNT = -1


class InputChangedError(ValueError):
    """Raised when a run is resumed with different input tables than it started with."""


def begin_run(
    warehouse: Warehouse, run: Run, bronze: Tables | None = None
) -> tuple[Run, Tables]:
    """Pin a run to a bronze snapshot and return the run with the snapshot's tables.

    Uses `bronze` if given, otherwise the warehouse's bronze layer. A resumed run reuses the as-of
    date, start time and batches of its first attempt, so all its tables and logs describe the same
    rows. Data that arrived since then is left for the next run.
    """
    files_digest = None if bronze is None else compute_files_digest(bronze)
    if not warehouse.runs.has(run.run_id):
        input_state = files_digest or run.input_state or warehouse.bronze_state()
        timestamps = {
            "as_of": run.as_of.isoformat(),
            "started_at": run.started_at.isoformat(),
        }
        warehouse.runs.add(
            run.run_id, {**timestamps, "state": input_state, "files": files_digest}
        )
    first_attempt = warehouse.runs.get(run.run_id)
    if first_attempt["files"] != files_digest:
        raise InputChangedError(
            f"run {run.run_id} was started on other files; start a new run"
        )
    as_of = date.fromisoformat(first_attempt["as_of"])
    started_at = first_attempt["started_at"]
    run = Run(
        as_of, run.run_id, datetime.fromisoformat(started_at), first_attempt["state"]
    )
    return run, warehouse.read_bronze(run.input_state) if bronze is None else bronze


def run_gate(
    warehouse: Warehouse, tables: Tables, run: Run, gate: QualityGate
) -> GateResult:
    """Run a gate's checks, append them to the gate log, and return the gate result."""
    label = f"{run.label}-{gate.version}"
    if not warehouse.gate_log.has(label):
        checks_df = gate.check(tables).withColumn("gate_no", lit(gate.number))
        warehouse.gate_log.append(
            _with_run_metadata(checks_df, run, "checked_at"), label
        )
    gate_result = gate.verdict(warehouse.gate_log.read(label))
    logger.info(gate_result.message)
    return gate_result


def log_profile(warehouse: Warehouse, tables: Tables, run: Run) -> DataFrame:
    """Append bronze table profiles to the profile log and return this run's rows."""
    profile_df = profile.profile_tables({feed: tables[feed] for feed in FEEDS})
    warehouse.profile_log.append(
        _with_run_metadata(profile_df, run, "profiled_at"), run.run_id
    )
    return warehouse.profile_log.read(run.run_id)


def build_models(
    warehouse: Warehouse,
    layers: Layers,
    run: Run,
    model_names: Collection[str] = (*SILVER_MODELS, *GOLD_MODELS),
) -> None:
    """Overwrite the named models, silver before gold, and update `layers` with the stored tables."""
    descriptions = dictionary.load_descriptions(warehouse)

    def build_model(name, buckets):
        table = warehouse.derived(name, buckets)
        if not table.has(run.label):
            df = layers[name].withColumn(
                "_loaded_at", timestamp_literal(run.started_at)
            )
            df = dictionary.with_description_metadata(
                tags.with_pii_metadata(df, name), name, descriptions
            )
            source = "stg_orders" if name in ORDER_KEYED_FACTS else name
            table.replace(inherit_key_distribution(layers[source], df), run.label)
        return table.read(run.label)

    if silver := [name for name in SILVER_MODELS if name in model_names]:
        feeds = [name.removeprefix("stg_") for name in ORDER_KEYED_SILVER_MODELS]
        buckets = choose_bucket_count(
            warehouse.spark, [layers[feed] for feed in feeds if feed in layers]
        )
        layers.buckets = buckets
        layers.update(
            map_concurrently(
                warehouse.spark, silver, partial(build_model, buckets=buckets)
            )
        )
    if gold := [name for name in GOLD_MODELS if name in model_names]:
        buckets = get_common_bucket_count(
            "order_id", *(layers[name] for name in ORDER_KEYED_SILVER_MODELS)
        )
        with default_settings(
            warehouse.spark, SORT_AGGREGATE_SETTINGS if buckets else {}
        ):
            layers.update(
                map_concurrently(
                    warehouse.spark, gold, partial(build_model, buckets=buckets)
                )
            )


def log_anomalies(warehouse: Warehouse, layers: Layers, run: Run) -> dict[str, int]:
    """Append anomalies detected in silver to the anomaly log and return the count per rule."""
    if not warehouse.anomaly_log.has(run.run_id):
        anomalies_df = anomalies.detect_anomalies(layers).withColumn(
            "anomaly_id", uuid()
        )
        warehouse.anomaly_log.append(
            _with_run_metadata(anomalies_df, run, "detected_at"), run.run_id
        )
    rule_counts_df = (
        warehouse.anomaly_log.read(run.run_id).groupBy("anomaly_type").count()
    )
    counts = dict.fromkeys(anomalies.ANOMALY_TYPES, 0) | dict(rule_counts_df.collect())
    totals_df = create_small_dataframe(
        warehouse.spark, counts.items(), "anomaly_type string, flag_count bigint"
    )
    warehouse.detection_log.append(
        _with_run_metadata(totals_df, run, "detected_at"), run.run_id
    )
    logger.info("anomalies flagged: %s", counts)
    return counts


def score_customers(warehouse: Warehouse, customers: DataFrame, run: Run) -> DataFrame:
    """Compute RFM scores from the customer dimension, overwrite the scores table and return it."""
    table = warehouse.derived(RFM_SCORES)
    if not table.has(run.label):
        scores_df = rfm.rfm_scores(customers)
        table.replace(
            scores_df.withColumn("scored_at", timestamp_literal(run.started_at)),
            run.label,
        )
    return table.read(run.label)


def count_table_rows(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Count the rows of every layer table, using `tables` and falling back to the stored table."""

    def count_rows(name):
        try:
            return (tables[name] if name in tables else warehouse.read(name)).count()
        except TableNotFoundError:
            return UNREADABLE_ROW_COUNT
        except (PySparkException, Py4JJavaError):
            logger.warning("%s can't be read", name, exc_info=True)
            return UNREADABLE_ROW_COUNT

    counts = map_concurrently(warehouse.spark, LAYER_BY_TABLE, count_rows)
    rows = [
        (LAYER_BY_TABLE[name].upper(), name.upper(), count)
        for name, count in counts.items()
    ]
    return create_small_dataframe(
        warehouse.spark, rows, "layer string, table_name string, row_count bigint"
    )


def log_run_summary(warehouse: Warehouse, tables: Tables, run: Run) -> DataFrame:
    """Append the output of `count_table_rows` to the run summary log and return this run's rows."""
    log = warehouse.run_summary_log
    if not log.has(run.run_id):
        log.append(
            _with_run_metadata(
                count_table_rows(warehouse, tables), run, "run_timestamp"
            ),
            run.run_id,
        )
    return log.read(run.run_id)


def log_metrics(
    warehouse: Warehouse,
    tables: Tables,
    run: Run,
    bindings: Sequence[metrics.MetricBinding] = metrics.METRIC_BINDINGS,
) -> DataFrame:
    """Store the bindings, append their metrics to the metric log, and return this run's rows."""
    warehouse.metric_bindings.replace(
        metrics.build_binding_catalog(warehouse.spark, bindings), run.label
    )
    metrics_df = metrics.compute_metrics(tables, run.started_at, bindings)
    warehouse.metric_log.append(metrics_df, run.run_id)
    return warehouse.metric_log.read(run.run_id)


def set_tags(warehouse: Warehouse, new_tags: Iterable[tags.Tag], run: Run) -> DataFrame:
    """Upsert tags into the stored tag table and return all of its rows."""
    existing_df = warehouse.tags.read_or_empty(schemas.TAG_REFERENCES_SCHEMA)
    warehouse.tags.replace(tags.upsert_tags(existing_df, new_tags), run.label)
    return warehouse.tags.read()


def _with_run_metadata(df: DataFrame, run: Run, timestamp_column: str) -> DataFrame:
    return df.withColumns(
        {"run_id": lit(run.run_id), timestamp_column: timestamp_literal(run.started_at)}
    )
