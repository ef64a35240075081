"""Refresh pipeline from bronze to certified gold. A failed blocking gate stops promotion."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cupel.models.layers import Layers
from cupel.operators.frames import create_small_dataframe
from cupel.plans import steps
from cupel.quality.gates import ENFORCING_GATES, GateSet, GateResult
from cupel.quality.measures import Tables
from cupel.run import Run
from cupel.session import run_concurrently
from cupel.sources.warehouse import GOLD_MODELS, RFM_SCORES, SILVER_MODELS, Warehouse

STEPS = (
    "gate_1",
    "profile",
    "silver",
    "anomalies",
    "gate_2",
    "gold",
    "enrich",
    "gate_3",
)

PASSED = "PASSED"
FAILED = "FAILED"
DONE = "DONE"
SKIPPED = "SKIPPED"


class StepOutcome(NamedTuple):
    """The result of a pipeline step. `failed_checks` is set only for gates that ran."""

    status: str
    failed_checks: int | None
    message: str


def refresh(
    warehouse: Warehouse,
    run: Run,
    gates: GateSet = ENFORCING_GATES,
    bronze: Tables | None = None,
) -> dict[str, StepOutcome]:
    """Run the eight pipeline steps and return their outcomes in order, keyed by step name.

    Gates and models read a consistent snapshot of the warehouse's bronze layer, or of the six
    tables in `bronze`, even during ingestion. Steps downstream of a failed blocking gate are
    skipped and their tables are left unchanged. Calling this again with the same run ID resumes
    the run on the same snapshot.
    """
    run, bronze = steps.begin_run(warehouse, run, bronze)
    outcomes = list(_run_steps(warehouse, bronze, run, gates))
    failures = [outcome.message for outcome in outcomes if outcome.status == FAILED]
    outcomes += [
        StepOutcome(SKIPPED, None, failures[-1]) for _ in STEPS[len(outcomes) :]
    ]
    return dict(zip(STEPS, outcomes, strict=True))


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: dict[str, StepOutcome]
) -> DataFrame:
    """Convert the result of `refresh` to a DataFrame with one numbered row per step."""
    rows = [
        (STEPS.index(step) + 1, step, *outcome) for step, outcome in outcomes.items()
    ]
    schema = (
        "step_no int, step string, status string, failed_checks int, message string"
    )
    return create_small_dataframe(spark, rows, schema)


def _run_steps(
    warehouse: Warehouse, bronze: Tables, run: Run, gates: GateSet
) -> Iterator[StepOutcome]:
    """Yield outcomes in `STEPS` order. Each gate runs concurrently with a step it doesn't block."""
    layers = Layers.over(bronze, run.as_of)

    def run_gate_with_step(gate, concurrent_step):
        return run_concurrently(
            warehouse.spark,
            lambda: steps.run_gate(warehouse, layers, run, gate),
            concurrent_step,
        )

    def enrich():
        layers[RFM_SCORES] = steps.score_customers(
            warehouse, layers["dim_customers"], run
        )
        steps.log_run_summary(warehouse, layers, run)

    gate_result, _ = run_gate_with_step(
        gates.bronze, lambda: steps.log_profile(warehouse, layers, run)
    )
    yield _gate_outcome(gate_result)
    yield _done_outcome(f"profiled {len(bronze)} bronze tables")
    if gates.bronze.blocking and not gate_result.passed:
        return

    steps.build_models(warehouse, layers, run, SILVER_MODELS)
    yield _built_outcome(SILVER_MODELS)
    gate_result, anomaly_counts = run_gate_with_step(
        gates.silver, lambda: steps.log_anomalies(warehouse, layers, run)
    )
    yield _done_outcome(
        "flagged "
        + ", ".join(f"{count} {rule}" for rule, count in anomaly_counts.items())
    )
    yield _gate_outcome(gate_result)
    if gates.silver.blocking and not gate_result.passed:
        return

    steps.build_models(warehouse, layers, run, GOLD_MODELS)
    yield _built_outcome(GOLD_MODELS)
    gate_result, _ = run_gate_with_step(gates.gold, enrich)
    yield _done_outcome("scored the customers and logged the row counts")
    yield _gate_outcome(gate_result)


def _gate_outcome(result: GateResult) -> StepOutcome:
    return StepOutcome(
        PASSED if result.passed else FAILED, result.failed_checks, result.message
    )


def _built_outcome(models: Sequence[str]) -> StepOutcome:
    return _done_outcome(f"built {', '.join(models)}")


def _done_outcome(message: str) -> StepOutcome:
    return StepOutcome(DONE, None, message)
