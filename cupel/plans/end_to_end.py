"""End-to-end job from the landing folder to certified gold tables."""

from datetime import date

from cupel.plans.refresh import StepOutcome, refresh
from cupel.quality.gates import ENFORCING_GATES, GateSet
from cupel.run import Run
from cupel.sources.landing import LandingFolder
from cupel.sources.warehouse import Warehouse
from cupel.streaming.ingest import load_pending_files


def run_landing_to_gold(
    landing: LandingFolder,
    warehouse: Warehouse,
    as_of: date,
    gates: GateSet = ENFORCING_GATES,
) -> dict[str, StepOutcome]:
    """Ingest pending files, refresh the warehouse and return the outcome of each step.

    The run is identified by the date and the bronze state, so an interrupted job resumes where it
    stopped and a rerun with no new data is a no-op.
    """
    load_pending_files(landing, warehouse)
    return refresh(warehouse, Run.for_state(as_of, warehouse.bronze_state()), gates)
